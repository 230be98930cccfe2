"""Physical plans: lookups are broadcast, filters and column pruning reach the scan, no Python UDFs."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F

from table_rows import rows_of
from airepi.jobs import analyses, common, inspection
from airepi.operators.profiling import repeated_records


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_arrivals_fact_broadcasts_airports_and_prunes_columns(spark, sf001):
    plan = plan_text(common.airport_arrivals(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters:")]
    assert any("IsNotNull(destination)" in line and "IsNotNull(lastseen)" in line for line in pushed)
    # Only the three flight columns the fact needs are read.
    assert "ReadSchema: struct<icao24:string,destination:string,lastseen:string>" in plan


def test_country_fact_filters_reach_the_scan(spark, sf001):
    plan = plan_text(common.country_covid(spark, sf001))
    assert "GreaterThan(cumulative_cases,0)" in plan


@pytest.mark.parametrize(
    "job",
    [
        analyses.cases_arrivals_correlation,
        analyses.world_cases_vs_vaccination,
        analyses.rolling_cases_7day,
        analyses.tweet_keyword_daily,
        inspection.flight_duplicates,
        inspection.case_consistency,
    ],
)
def test_no_python_in_the_plan(spark, sf001, job):
    plan = plan_text(job(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_distinct_count_spreads_a_hot_airport(spark, sf001):
    # The first aggregation shuffles on (day, country, airport, aircraft), not on the airport alone,
    # so one airport receiving a large share of flights is split across tasks.
    plan = plan_text(common.airport_arrivals(spark, sf001))
    assert "hashpartitioning(fk_date" in plan and "transponder_id" in plan.split("hashpartitioning(fk_date", 1)[1][:200]


def test_lookups_too_large_to_broadcast_give_the_same_rows(spark, odd):
    expected = rows_of(common.airport_arrivals(spark, odd))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = common.airport_arrivals(spark, odd)
        plan = plan_text(shuffled)
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
        assert rows_of(shuffled) == expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_aircraft_estimate_keeps_sketches_that_grow_with_their_aircraft(spark, sf001):
    plan = plan_text(inspection.approx_distinct_aircraft(spark, sf001))
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan


def test_repeated_flights_are_not_shuffled_whole(spark, sf001):
    plan = inspection.flight_duplicates(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    exchanged = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanged and not any("registration" in line or "latitude_1" in line for line in exchanged)


def test_records_are_repeated_only_if_all_their_columns_are_equal(spark):
    # Made-up records: texts and nulls that change places, empty texts, zeros with a sign.
    records = [
        ("k", "a", None, 0.0), ("k", "a", None, -0.0), ("k", None, "a", 0.0), ("k", "a", "", 0.0),
        ("k", "ab", "c", 1.5), ("k", "a", "bc", 1.5), ("k", "a", "bc", None), ("k", "1:a", "-", 1.5), ("k", "-", "1:a", 1.5),
        (None, None, None, None), (None, None, None, None), (None, None, None, float("nan")), (None, None, None, float("nan")),
        ("k", "é", "x", 2.0), ("k", "é", "x", 2.0), ("k", "é", "x", 2.0),
    ]
    rows = [(*record, f"file {n % 2}" if n else None) for n, record in enumerate(records)]
    df = spark.createDataFrame(rows, "key STRING, one STRING, two STRING, number DOUBLE, file STRING")
    files = [F.count_distinct("file").alias("files")]
    whole = repeated_records(df, ["key", "one", "two", "number"], files).select("key", "copies", "files")
    found = repeated_records(df, ["key"], files, ["one", "two", "number"])
    assert rows_of(found) == rows_of(whole)
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == sorted(map(str, [("k", 2, 1), (None, 2, 2), (None, 2, 2), ("k", 3, 2)]))
