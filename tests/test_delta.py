"""Later loads into a built warehouse, files that land again, loads that break rules, aircraft summaries."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F
from airepi.plans import aircraft, delta, facts, pipeline, staging
from airepi.plans.warehouse import Warehouse
from airepi.session import run_folder
from table_rows import rows_of
from test_golden import AIRPORTS, CASES, FLIGHTS, airport, feeds, flight


def in_file(row, name):
    return (*row[:-1], name)


# The flights of the first file, and made-up later ones: late, repeated, of a new airline, of an unknown airport.
FILES = {
    "a.csv.gz": FLIGHTS,
    "b.csv.gz": [FLIGHTS[0], flight("TAP9", "a9", "EDDF", "LPPT", "2021-01-31 10:00:00+00:00"), flight("NEW1", "b1", "LPPT", "GCLP", "2021-02-03 10:00:00+00:00")],
    "c.csv.gz": [flight("NEW2", "b2", "LPPT", "FYWH", "2021-03-01 10:00:00+00:00"), FLIGHTS[2]],
}
LANDED = {name: [in_file(row, name) for row in rows] for name, rows in FILES.items()}


def landed(*names):
    return list(itertools.chain.from_iterable(LANDED[n] for n in names))


def tables(wh, names=(*pipeline.STAGING_TABLES, *pipeline.FACT_TABLES)):
    return {t: rows_of(wh.read(t)) for t in names}


@pytest.fixture(scope="module")
def whole(spark):
    wh = Warehouse(spark, run_folder(spark, "t-whole"))
    pipeline.build_warehouse(spark, feeds(spark, flights=landed(*LANDED), airports=[*AIRPORTS, airport(9, "GCLP", "ES")]), wh)
    return tables(wh)


def test_loads_in_parts_give_the_tables_of_one_load(spark, whole):
    wh = Warehouse(spark, run_folder(spark, "t-delta"))
    pipeline.build_warehouse(spark, feeds(spark, flights=landed("a.csv.gz"), cases=CASES[:2]), wh)
    ids = {r.code: r.id for r in wh.read("dim_airline").collect()}
    delta.load_delta(spark, feeds(spark, flights=landed("a.csv.gz", "b.csv.gz")), wh)
    # The airport of an earlier flight is listed only now, and the last file has come.
    everything = feeds(spark, flights=landed(*LANDED), airports=[*AIRPORTS, airport(9, "GCLP", "ES")])
    report = {r.table_name: (r.rows_before, r.rows_after) for r in delta.load_delta(spark, everything, wh).collect()}
    assert tables(wh) == whole
    assert report["flights_staging"] == (12, 14)
    later = {r.code: r.id for r in wh.read("dim_airline").collect()}
    assert ids.items() <= later.items() and later["NEW"] == max(ids.values()) + 1
    again = delta.load_delta(spark, everything, wh).collect()
    assert all(r.rows_before == r.rows_after for r in again)
    assert tables(wh) == whole


def test_a_load_that_stopped_half_way_is_made_good(spark, whole, monkeypatch):
    wh = Warehouse(spark, run_folder(spark, "t-delta-stopped"))
    everything = feeds(spark, flights=landed(*LANDED), airports=[*AIRPORTS, airport(9, "GCLP", "ES")])
    pipeline.build_warehouse(spark, feeds(spark, flights=landed("a.csv.gz")), wh)
    with monkeypatch.context() as stopped:
        stopped.setattr(pipeline, "stage_feeds", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError, match="lost"):
            delta.load_delta(spark, everything, wh)
    delta.load_delta(spark, everything, wh)
    assert tables(wh) == whole


def test_aircraft_of_any_period_come_from_daily_summaries(spark, sf001):
    table = lambda name: spark.read.parquet(f"{sf001}/{name}.parquet")
    flights, airports = staging.stage_flights(table("flights")), staging.stage_airports(table("airports"))
    wh = Warehouse(spark, run_folder(spark, "t-aircraft"))
    odd = F.pmod(F.xxhash64("arrival_at", "transponder_id"), F.lit(2)) == 1
    for part in (flights.where(odd), flights.where(~odd), flights.where(odd).limit(50)):  # late and repeated flights
        aircraft.add_aircraft(wh, part, airports)
    found = {(r.country_iso2, r.period): r.aircraft_estimate for r in aircraft.aircraft_by_period(wh.read(aircraft.TABLE)).collect()}
    exact = {}
    for r in facts.arrivals_at_known_airports(flights, airports).distinct().collect():
        day = str(r.fk_date)
        for period in (f"{day[:4]}-{day[4:6]}", day[:4], "all"):
            exact.setdefault((r.country_iso2, period), set()).add(r.transponder_id)
    exact = {key: len(ids - {None}) for key, ids in exact.items()}
    assert found.keys() == exact.keys()
    assert all(abs(found[key] - n) <= 0.05 * n + 1 for key, n in exact.items())
