"""Properties over generated inputs: numbering, idempotent loads, repeat-insensitive facts."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airepi.operators.relational import assign_ids
from airepi.plans import dimensions, facts, staging
from airepi.schemas import AIRPORTS_RAW, DIM_AIRLINE, FLIGHTS_LANDED
from table_rows import rows_of

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

codes = st.text(alphabet="ABCXYZabc019 ", min_size=0, max_size=6)


@SETTINGS
@given(
    keys=st.lists(codes, min_size=0, max_size=40, unique=True),
    start=st.integers(0, 1000),
)
def test_ids_are_consecutive_in_key_order(spark, keys, start):
    df = spark.createDataFrame([(k,) for k in keys], "k STRING").repartition(3)
    got = sorted((r.id, r.k) for r in assign_ids(df, ["k"], "id", start).collect())
    expected = list(zip(range(start + 1, start + 1 + len(keys)), sorted(keys, key=lambda k: k.encode())))
    assert got == expected


def flights_from(rows):
    out = []
    for callsign, icao24, dest, day in rows:
        values = dict.fromkeys(FLIGHTS_LANDED.fieldNames())
        values.update(
            callsign=callsign, icao24=icao24, destination=dest, lastseen=f"2021-01-{day:02d} 10:00:00+00:00",
            day=f"2021-01-{day:02d} 00:00:00+00:00", source_file="flights_202101_000a.csv.gz",
        )
        out.append(tuple(values[f] for f in FLIGHTS_LANDED.fieldNames()))
    return out


flight_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.sampled_from(["TAP1", "tap2", "N12AB", "DLH3 "])),
        st.one_of(st.none(), st.sampled_from(["a1", "a2", "a3"])),
        st.sampled_from(["LPPT", "EDDF", "ZZZZ"]),
        st.integers(1, 3),
    ),
    min_size=1,
    max_size=25,
)


@SETTINGS
@given(rows=flight_rows, repeat=st.integers(0, 24))
def test_repeating_a_flight_changes_no_fact(spark, rows, repeat):
    airports = staging.stage_airports(
        spark.createDataFrame(
            [(1, "LPPT", *[None] * 6, "PT", *[None] * 5), (2, "EDDF", *[None] * 6, "DE", *[None] * 5)], AIRPORTS_RAW
        )
    )
    once = staging.stage_flights(spark.createDataFrame(flights_from(rows), FLIGHTS_LANDED))
    twice = staging.stage_flights(
        spark.createDataFrame(flights_from(rows + [rows[repeat % len(rows)]]), FLIGHTS_LANDED)
    )
    assert rows_of(facts.fact_airport_arrivals(once, airports)) == rows_of(facts.fact_airport_arrivals(twice, airports))
    assert rows_of(facts.fact_airline_flights(once)) == rows_of(facts.fact_airline_flights(twice))


@SETTINGS
@given(rows=flight_rows)
def test_second_airline_load_adds_nothing(spark, rows):
    staged = staging.stage_flights(spark.createDataFrame(flights_from(rows), FLIGHTS_LANDED))
    first = dimensions.new_airlines(staged, spark.createDataFrame([], DIM_AIRLINE))
    loaded = spark.createDataFrame(first.collect(), DIM_AIRLINE)
    assert dimensions.new_airlines(staged, loaded).count() == 0
    assert loaded.select(F.count_distinct("code")).first()[0] == loaded.count()
