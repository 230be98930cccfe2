"""Loads that fail, stop, repeat or add; streams that start with nothing; ranks that do not settle."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from airepi import streaming
from airepi.jobs import analyses as jobs
from airepi.jobs import inspection
from airepi.operators.graph import weighted_pagerank
from airepi.operators.quality import DataQualityError
from airepi.plans import analyses, pipeline, staging
from airepi.plans.warehouse import Warehouse
from airepi.schemas import AIRPORTS_PICKED, AIRPORTS_RAW
from airepi.session import run_folder
from airepi.sources import readers
from table_rows import rows_of
from test_golden import AIRPORTS, FLIGHTS, airport, feeds, flight, rows_of_list
from test_streaming import JAN, land

FACTS = pipeline.FACT_TABLES


def facts_of(wh):
    return {t: rows_of(wh.read(t)) for t in FACTS}


def test_corrected_feed_loads_after_a_failed_key_check(spark):
    wh = Warehouse(spark, run_folder(spark, "t-conflict"))
    with pytest.raises(DataQualityError, match="dim_airport"):
        pipeline.build_warehouse(spark, feeds(spark, airports=[*AIRPORTS, airport(5, "LPPT", "ES")]), wh)
    pipeline.build_warehouse(spark, feeds(spark), wh)
    clean = Warehouse(spark, run_folder(spark, "t-clean"))
    pipeline.build_warehouse(spark, feeds(spark), clean)
    assert facts_of(wh) == facts_of(clean)
    assert rows_of(wh.read("dim_airport")) == rows_of(clean.read("dim_airport"))


def test_restart_skips_finished_stages_and_facts_can_be_added(spark):
    wh = Warehouse(spark, run_folder(spark, "t-restart"))
    pipeline.build_warehouse(spark, feeds(spark), wh, stop_after="dimension_gate", load="january")
    wh.journal.clear()
    pipeline.build_warehouse(spark, feeds(spark), wh, load="january")
    assert sorted({table for table, *_ in wh.journal}) == sorted(FACTS)
    once = facts_of(wh)
    for _ in range(2):  # the repeated call finds everything finished
        pipeline.build_warehouse(spark, feeds(spark), wh, load="february", append_facts=True)
    assert facts_of(wh) == {t: rows + rows for t, rows in once.items()}


def test_run_log_counts_the_rows_that_are_stored(spark):
    wh = Warehouse(spark, run_folder(spark, "t-log"))
    pipeline.build_warehouse(spark, feeds(spark), wh)
    log = {r.table_name: r.rows_received for r in wh.write_run_log("first").collect()}
    assert log == {t: wh.row_count(t) for t in pipeline.ALL_TABLES}


def test_malformed_arrival_times_fail_or_are_set_aside_and_counted(spark):
    flights = [*FLIGHTS, flight("TAP9", "a9", "EDDF", "LPPT", "31/01/2021 08:00")]
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        pipeline.build_warehouse(spark, feeds(spark, flights=flights), Warehouse(spark, run_folder(spark, "t-bad")))
    wh = Warehouse(spark, run_folder(spark, "t-aside"))
    report = pipeline.build_warehouse(spark, feeds(spark, flights=flights), wh, set_aside_malformed=True)
    counts = {r.table_name: r.row_count for r in report.collect()}
    assert (counts["flights_rejected"], counts["flights_staging"]) == (1, 9)


def test_arrivals_stream_starts_without_destinations(spark, tmp_path):
    root = run_folder(spark, "t-stream-empty")
    (tmp_path / "landing").mkdir()
    airports = staging.stage_airports(spark.createDataFrame([airport(1, "LPPT", "PT")], AIRPORTS_RAW))
    wh = Warehouse(spark, f"{root}/wh")
    run = lambda: streaming.maintain_airport_arrivals(spark, f"{tmp_path}/landing", airports, wh, f"{root}/cp")
    land(f"{tmp_path}/landing", "flights_202012_000a.csv.gz", [tuple([None] * len(JAN[0]))])
    assert run().count() == 0
    land(f"{tmp_path}/landing", "flights_202101_000a.csv.gz", JAN[:1])
    land(f"{tmp_path}/landing", "flights_202101_000b.csv.gz", JAN)
    assert [tuple(r) for r in run().collect()] == [(20210130, "PT", "LPPT", 2)]


def test_files_with_another_header_fail(spark):
    folder = run_folder(spark, "t-headers")
    names = [f.name for f in AIRPORTS_PICKED.fields]
    first = spark.createDataFrame([tuple("1" for _ in names)], ", ".join(f"{n} STRING" for n in names))
    for i, columns in enumerate((names, names[::-1])):
        first.select(*columns).coalesce(1).write.option("header", True).csv(f"{folder}/part{i}")
    assert readers.read_csv_recursive(spark, f"{folder}/part1", "*.csv", AIRPORTS_PICKED).count() == 1
    with pytest.raises(Exception, match="header"):
        readers.read_csv_recursive(spark, folder, "*.csv", AIRPORTS_PICKED).collect()


def test_ranks_that_have_not_settled_raise_and_leave_nothing_cached(spark):
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("c", "b", 1.0)], "src STRING, dst STRING, weight DOUBLE")
    spark.catalog.clearCache()
    with pytest.raises(RuntimeError, match="2 iterations"):
        weighted_pagerank(edges, max_iter=2)
    assert weighted_pagerank(edges).agg(F.sum("rank")).first()[0] == pytest.approx(1)
    assert spark.sparkContext._jsc.sc().getPersistentRDDs().isEmpty()


def test_preview_shows_rows_of_the_table(spark, sf001):
    shown = inspection.preview_flights(spark, sf001)
    flights = spark.read.parquet(f"{sf001}/flights.parquet").select(*shown.columns)
    assert sum(rows_of(shown).values()) == 20
    assert not rows_of(shown) - rows_of(flights)


def test_analyses_read_the_flights_once_and_one_month_only(spark, sf001):
    for job in (jobs.airline_recovery, jobs.arrivals_vs_2019):
        plan = job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert sum("FileScan" in line and "lastseen" in line for line in plan.splitlines()) == 1
    edges = analyses.route_edges(jobs.flights_of_month(spark, sf001, 202106), 202106)
    plan = edges._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(lastseen,2021-06-01)" in plan and "<= 2021-07-01" in plan


def test_reports_of_the_hand_made_load(spark):
    wh = Warehouse(spark, run_folder(spark, "t-reports"))
    pipeline.build_warehouse(spark, feeds(spark), wh)
    arrivals, planes, covid, calendar = (wh.read(t) for t in (*FACTS, "v_dim_date"))
    daily = analyses.airline_daily(planes)
    jan, feb = 20210131, 20210201
    expected = {
        "country_arrivals": (analyses.country_arrivals(arrivals).select("country_iso2", "fk_date", "arrivals"),
                             [("PT", jan, 2), ("DE", jan, 1), ("NA", jan, 1), ("PT", feb, 1), ("DE", feb, 0)]),
        "airline_daily": (daily.select("airline_code", "fk_date", "planes"),
                          [("TAP", jan, 2), ("", jan, 1), ("hvc", jan, 1), ("TAP", feb, 1), ("DLH", feb, 0)]),
        "world_cases_vs_flights": (analyses.world_cases_vs_flights(covid, arrivals), [(jan, 13, 4), (feb, -2, 1)]),
        "world_cases_vs_vaccination": (analyses.world_cases_vs_vaccination(covid), [(jan, 13, 100), (feb, -2, 100)]),
        "country_vaccination": (
            analyses.country_vaccination(covid, calendar, "PT").select("fk_date", "new_cases", "people_vaccinated_per_hundred"),
            [(jan, 10, 1.5), (feb, -2, None)],
        ),
        "country_cases": (analyses.country_cases(covid, calendar, "PT", "year").select("year_number", "new_cases"), [(2021, 8)]),
        "airline_vs_cases": (analyses.airline_vs_cases(daily, covid, analyses.busiest_airline(daily), "PT"),
                             [(jan, "TAP", 2, 10), (feb, "TAP", 1, -2)]),
        # Portugal: arrivals 2 and 1 beside cases 10 and -2; Namibia has a single day.
        "cases_arrivals_correlation": (
            analyses.cases_arrivals_correlation(arrivals, covid).select("country_iso2", "r", "days"), [("PT", 1.0, 2), ("NA", None, 1)]
        ),
    }
    for name, (found, rows) in expected.items():
        assert rows_of(found) == rows_of_list(rows), name
