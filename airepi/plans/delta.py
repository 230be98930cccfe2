"""The monthly load into a warehouse that is already built.

Only files that have not been loaded are staged, and only the days they touch
are counted again, from the staged flights of those days' months. So a late or
repeated flight corrects its own day, and the facts do not depend on how the
files were divided between loads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airepi.operators.profiling import content_fingerprint
from airepi.plans import facts, pipeline, staging
from airepi.plans.warehouse import PARTITION_COLUMN, Warehouse, month_of

REPORT = "table_name STRING, rows_before BIGINT, rows_after BIGINT"
REPORTED = [t for t in pipeline.ALL_TABLES if t != "v_dim_date"]


def replace_days(wh: Warehouse, table: str, days: DataFrame, rows: DataFrame) -> None:
    """Replace a fact's rows of the given ``days`` (fk_date) with ``rows``; other days stay.

    The months of those days are written anew, by way of a table aside, since a
    stored table can't be overwritten while it is read.
    """
    months = [r[0] for r in days.select(month_of(table)).distinct().collect()]  # a number per month
    if not months:
        return
    kept = wh.read(table, months=months).join(days, "fk_date", "left_anti")
    aside = Warehouse(wh.spark, f"{wh.root}/_days-{uuid.uuid4().hex[:12]}")
    aside.overwrite(table, kept.unionByName(rows))
    wh.replace_months(table, aside.read(table), months)
    aside.drop(table)


def update_flight_facts(wh: Warehouse, fresh: DataFrame, airports_before: DataFrame) -> None:
    """Count the days of ``fresh`` staged flights again, and those of airports whose entry has changed.

    ``airports_before`` holds the known airports that the stored fact was built with.
    """
    airports = wh.read("airports_staging")
    known = facts.known_airports(airports)
    changed = known.exceptAll(airports_before).union(airports_before.exceptAll(known)).select(
        F.col("code").alias("arrival_airport_id")
    )
    touched = facts.with_arrival_day(fresh).select("fk_date").distinct()
    if not changed.isEmpty():
        affected = wh.read("flights_staging").join(changed.distinct(), "arrival_airport_id", "left_semi")
        touched = touched.union(facts.with_arrival_day(affected).select("fk_date")).distinct()
    days = touched.checkpoint(eager=True)
    months = [r[0] for r in days.select(month_of("f_airportarrivals")).distinct().collect()]
    flights = facts.with_arrival_day(wh.read("flights_staging", months=months)).join(days, "fk_date", "left_semi")
    flights = flights.drop("fk_date")
    pipeline.run_together(
        [
            lambda: replace_days(wh, "f_airportarrivals", days, facts.fact_airport_arrivals(flights, airports)),
            lambda: replace_days(wh, "f_airlineflights", days, facts.fact_airline_flights(flights)),
        ]
    )


def update_country_fact(wh: Warehouse) -> None:
    """Replace the months of the country fact that the staged reports give other rows for.

    Reports are published whole each time, with corrections to past days, and are small.
    """
    table = "f_countrycovid"
    built = facts.fact_country_covid(
        wh.read("covid_staging"), wh.read("vaccination_staging"), wh.read("countries_staging")
    )

    def prints(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(month_of(table).alias(PARTITION_COLUMN)).agg(content_fingerprint(built.columns).alias(name))

    both = prints(built, "new").join(prints(wh.read(table), "old"), PARTITION_COLUMN, "full")
    months = [r[0] for r in both.where(~F.col("new").eqNullSafe(F.col("old"))).select(PARTITION_COLUMN).collect()]
    if months:
        wh.replace_months(table, built.where(month_of(table).isin(months)), months)


def load_delta(spark: SparkSession, feeds: pipeline.Feeds, wh: Warehouse) -> DataFrame:
    """Add what has landed since the last load; rows per table before and after.

    ``feeds`` holds everything that has landed, flights with their ``source_file``;
    files that the warehouse has recorded are skipped. Staged flights and
    dimensions only gain rows, and existing ids stay. The checks of a full load
    apply. A second load with nothing new changes nothing.

    New files are recorded as started before their rows are added and as done at
    the end. If the last load stopped in between, some of its rows may be there,
    so staging and facts are built again from all files.
    """
    before = dict(pipeline.row_counts(spark, wh, REPORTED).collect())
    done = wh.recorded_files("done")
    if not wh.recorded_files("started").join(done, "source_file", "left_anti").isEmpty():
        pipeline.build_warehouse(spark, feeds, wh)
    else:
        pending = feeds.flights.join(done, "source_file", "left_anti")
        files = pending.select("source_file").distinct().checkpoint(eager=True)
        airports_before = facts.known_airports(wh.read("airports_staging")).checkpoint(eager=True)
        aside = Warehouse(spark, f"{wh.root}/_delta-{uuid.uuid4().hex[:12]}")
        aside.overwrite("flights_staging", staging.stage_flights(pending))
        fresh = aside.read("flights_staging")
        if not files.isEmpty():
            wh.record_files(files, "started")
            wh.append("flights_staging", fresh)
        pipeline.stage_feeds(feeds, wh)
        pipeline.check_staging(spark, wh)
        pipeline.load_dimensions(spark, wh, fresh)
        pipeline.check_dimensions(spark, wh)
        update_flight_facts(wh, fresh, airports_before)
        update_country_fact(wh)
        pipeline.check_facts(spark, wh)
        wh.record_files(files, "done")
        aside.drop("flights_staging")
    after = dict(pipeline.row_counts(spark, wh, REPORTED).collect())
    return spark.createDataFrame([(t, before[t], after[t]) for t in REPORTED], REPORT)
