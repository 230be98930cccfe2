"""The monthly load: stage, gate, load dimensions, gate, load facts, gate.

One Spark application replaces the scheduler's task chain. Staging tables are
written once and read back, so the raw flight files are scanned once and the
three downstream statements read compact Parquet. A failed gate raises and no
later step runs. New dimension rows are checked before they are stored, so a
load that failed on bad keys succeeds with a corrected feed. A load with a name
records its finished stages, and a restart under that name skips them.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airepi import functions as fn
from airepi.operators.quality import check_not_empty, check_unique_keys
from airepi.plans import dimensions, facts, staging
from airepi.plans.warehouse import Warehouse
from airepi.schemas import REPORT_ROW_COUNT

STAGING_TABLES = [
    "flights_staging",
    "airports_staging",
    "covid_staging",
    "vaccination_staging",
    "countries_staging",
]
DIMENSION_TABLES = ["v_dim_date", "dim_country", "dim_airport", "dim_airline"]
FACT_TABLES = ["f_airportarrivals", "f_airlineflights", "f_countrycovid"]
ALL_TABLES = STAGING_TABLES + DIMENSION_TABLES + FACT_TABLES

# Stage names accepted by ``stop_after``.
STAGES = ("staging", "staging_gate", "dimensions", "dimension_gate", "facts", "fact_gate")


@dataclass
class Feeds:
    """The raw feeds of one load, however they were read."""

    flights: DataFrame
    airports: DataFrame
    cases: DataFrame
    vaccinations: DataFrame
    countries: DataFrame


def run_together(steps: list[Callable[[], None]], max_workers: int = 4) -> None:
    """Run independent table loads as concurrent Spark jobs; re-raise the first failure.

    Each step writes its own table, so they share no output. Submitting them
    together lets the scheduler fill the cluster with several small jobs
    instead of running them one after another.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(step) for step in steps]
    for f in futures:
        f.result()


def stage_feeds(feeds: Feeds, wh: Warehouse) -> None:
    """Write the four small staging tables (airports, cases, vaccinations, countries)."""
    run_together(
        [
            lambda: wh.overwrite("airports_staging", staging.stage_airports(feeds.airports)),
            lambda: wh.overwrite("covid_staging", staging.stage_cases(feeds.cases)),
            lambda: wh.overwrite("vaccination_staging", staging.stage_vaccinations(feeds.vaccinations)),
            lambda: wh.overwrite("countries_staging", staging.stage_countries(feeds.countries)),
        ]
    )


def append_new(wh: Warehouse, table: str, rows: DataFrame, key: str) -> None:
    """Append new dimension rows after checking that no key among them repeats."""
    check_unique_keys([(table, rows, key)])
    wh.append(table, rows)


def load_dimensions(spark: SparkSession, wh: Warehouse, flights: DataFrame | None = None) -> None:
    """Calendar view, then append new countries, airports and airlines (independent loads).

    Airlines come from ``flights``, by default from all staged ones.
    """
    read = wh.read
    flights = read("flights_staging") if flights is None else flights
    run_together(
        [
            lambda: wh.overwrite("v_dim_date", dimensions.dim_date(spark)),
            lambda: append_new(
                wh, "dim_country", dimensions.new_countries(read("countries_staging"), read("dim_country")), "iso2"
            ),
            lambda: append_new(
                wh, "dim_airport", dimensions.new_airports(read("airports_staging"), read("dim_airport")), "code"
            ),
            lambda: append_new(
                wh, "dim_airline", dimensions.new_airlines(flights, read("dim_airline")), "code"
            ),
        ]
    )


def load_facts(wh: Warehouse, append: bool = False) -> None:
    """Replace the three facts from the staging tables, or add to them (independent loads)."""
    flights = wh.read("flights_staging")
    write = wh.append if append else wh.overwrite
    run_together(
        [
            lambda: write(
                "f_airportarrivals", facts.fact_airport_arrivals(flights, wh.read("airports_staging"))
            ),
            lambda: write("f_airlineflights", facts.fact_airline_flights(flights)),
            lambda: write(
                "f_countrycovid",
                facts.fact_country_covid(
                    wh.read("covid_staging"), wh.read("vaccination_staging"), wh.read("countries_staging")
                ),
            ),
        ]
    )


def row_counts(spark: SparkSession, wh: Warehouse, tables: list[str] = ALL_TABLES) -> DataFrame:
    """One row per table: table_name, row_count, counted in one job over all tables."""
    parts = [wh.read(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for t in tables]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return spark.createDataFrame(report.collect(), REPORT_ROW_COUNT)


def stage_day_keyed_flights(feeds: Feeds, wh: Warehouse, set_aside: bool) -> None:
    """Write staged flights; those whose arrival time is no date go to ``flights_rejected`` or fail the load."""
    flights = staging.stage_flights(feeds.flights)
    if set_aside:
        day = fn.date_key_from_timestamp("arrival_at", strict=False)
        malformed = F.col("arrival_at").isNotNull() & day.isNull()
        wh.overwrite("flights_rejected", flights.where(malformed))
        flights = flights.where(~malformed)
    wh.overwrite("flights_staging", flights)


def check_staging(spark: SparkSession, wh: Warehouse) -> None:
    """Fail if flights, case reports or vaccinations are empty."""
    check_not_empty(spark, [(t, wh.read(t)) for t in ("flights_staging", "covid_staging", "vaccination_staging")])


def check_dimensions(spark: SparkSession, wh: Warehouse) -> None:
    """Fail if a dimension is empty or repeats a key."""
    keys = {"dim_country": "iso2", "dim_airport": "code", "dim_airline": "code"}
    check_not_empty(spark, [(t, wh.read(t)) for t in keys])
    check_unique_keys([(t, wh.read(t), key) for t, key in keys.items()])


def check_facts(spark: SparkSession, wh: Warehouse) -> None:
    """Fail if a fact is empty."""
    check_not_empty(spark, [(t, wh.read(t)) for t in FACT_TABLES])


def build_warehouse(
    spark: SparkSession,
    feeds: Feeds,
    wh: Warehouse,
    stop_after: str | None = None,
    load: str | None = None,
    append_facts: bool = False,
    set_aside_malformed: bool = False,
) -> DataFrame:
    """Run the whole load into ``wh`` and return rows per table.

    ``stop_after`` names a stage in :data:`STAGES` after which the run stops,
    as an interrupted run would. With a name for the ``load``, finished stages
    are recorded in the warehouse, and running again under that name starts
    with the first unfinished one; appended facts could otherwise be added
    twice. Facts are replaced unless ``append_facts``. A flight whose arrival
    time is not a date fails the load; with ``set_aside_malformed`` such rows
    are stored in ``flights_rejected`` and counted in the report.

    Flights that come with their ``source_file`` are recorded by file, so that
    :func:`airepi.plans.delta.load_delta` can add later files.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(f"unknown stage {stop_after!r}; expected one of {STAGES}")

    def stage_all() -> None:
        stage_day_keyed_flights(feeds, wh, set_aside_malformed)
        stage_feeds(feeds, wh)

    def finish() -> None:
        check_facts(spark, wh)
        if "source_file" in feeds.flights.columns:
            wh.record_files(feeds.flights.select("source_file").distinct(), "done", mode="overwrite")

    steps: list[Callable[[], object]] = [
        stage_all,
        lambda: check_staging(spark, wh),
        lambda: load_dimensions(spark, wh),
        lambda: check_dimensions(spark, wh),
        lambda: load_facts(wh, append_facts),
        finish,
    ]
    finished = wh.finished_stages(load) if load else set()
    tables = ["flights_rejected"] if set_aside_malformed else []
    for stage, step in zip(STAGES, steps, strict=True):
        if stage not in finished:
            step()
            if load:
                wh.finish_stage(load, stage)
        tables += {"staging": STAGING_TABLES, "dimensions": DIMENSION_TABLES, "facts": FACT_TABLES}.get(stage, [])
        if stage == stop_after:
            break
    return row_counts(spark, wh, tables)
