"""Dimension builders: calendar, country, airport and airline.

Country, airport and airline dimensions are insert-only: a load appends rows
whose key is not in the dimension yet and numbers them after the current
largest id, so existing rows keep their ids and a repeated load adds nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airepi import functions as fn
from airepi.operators.relational import anti_join_new_keys, assign_ids

# Calendar bounds: 15 * 365 + 1 days from 2018-01-01, which ends on 2032-12-28.
CALENDAR_START = dt.date(2018, 1, 1)
CALENDAR_DAYS = 15 * 365

AIRLINE_PLACEHOLDER_NAME = "TODO: Enrich"


def dim_date(
    spark: SparkSession,
    start: dt.date = CALENDAR_START,
    days: int = CALENDAR_DAYS,
    pad_names: bool = False,
) -> DataFrame:
    """One calendar row per day from ``start`` to ``start + days`` inclusive.

    Columns: date_id (yyyyMMdd), full_date, year, ISO week, day of year,
    quarter, month, month name, day of week (Sunday = 1), day name, weekday
    flag and month-end flag. Names are unpadded unless ``pad_names``.
    """
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    return calendar_columns(spark.range(0, days + 1, numPartitions=1).select(d.alias("full_date")), pad_names)


def calendar_columns(days: DataFrame, pad_names: bool = False) -> DataFrame:
    """The calendar's columns for every row of ``days``, a table with a ``full_date``."""
    fd = F.col("full_date")
    return days.select(
        fn.date_key(fd).alias("date_id"),
        fd,
        F.year(fd).alias("year_number"),
        fn.iso_week(fd).alias("year_week_number"),
        F.dayofyear(fd).alias("year_day_number"),
        F.quarter(fd).alias("qtr_number"),
        F.month(fd).alias("month_number"),
        fn.month_name(fd, pad_names).alias("month_name"),
        fn.day_of_week(fd).alias("week_day_number"),
        fn.day_name(fd, pad_names).alias("day_name"),
        fn.is_weekday(fd).alias("day_is_weekday"),
        fn.is_month_end(fd).alias("day_is_last_of_month"),
    )


def _next_ids(candidates: DataFrame, existing: DataFrame, order: list[str], start: int) -> DataFrame:
    return assign_ids(candidates, order, "id", start)


def max_id(existing: DataFrame) -> int:
    """Largest id in a dimension, 0 when it is empty (a one-row action)."""
    row = existing.agg(F.max("id").alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0


def new_countries(countries_staging: DataFrame, existing: DataFrame) -> DataFrame:
    """Unseen countries (by iso2) with new ids, ordered by iso2, name, iso3."""
    candidates = (
        countries_staging.where(F.col("alpha_2").isNotNull())
        .select("name", F.col("alpha_2").alias("iso2"), F.col("alpha_3").alias("iso3"))
        .distinct()
    )
    fresh = anti_join_new_keys(candidates, existing, "iso2")
    return _next_ids(fresh, existing, ["iso2", "name", "iso3"], max_id(existing)).select(
        F.col("id").cast("int"), "name", "iso2", "iso3"
    )


def new_airports(airports_staging: DataFrame, existing: DataFrame) -> DataFrame:
    """Unseen airports (by code) with new ids, ordered by code then the other columns.

    Whole-row distinct: two versions of a new code both load, which the
    unique-key gate then reports.
    """
    candidates = (
        airports_staging.where(F.col("code").isNotNull())
        .select(
            F.col("id").alias("ref_id"),
            "code",
            "type",
            "name",
            "municipality",
            F.col("iso_country").alias("country_iso2"),
        )
        .distinct()
    )
    fresh = anti_join_new_keys(candidates, existing, "code")
    order = ["code", "ref_id", "type", "name", "municipality", "country_iso2"]
    return _next_ids(fresh, existing, order, max_id(existing)).select(
        F.col("id").cast("int"), "ref_id", "code", "type", "name", "municipality", "country_iso2"
    )


def airline_codes(flights_staging: DataFrame) -> DataFrame:
    """Distinct airline codes of callsigns ('' included)."""
    return (
        flights_staging.where(F.col("callsign").isNotNull())
        .select(fn.airline_code("callsign").alias("code"))
        .distinct()
    )


def new_airlines(flights_staging: DataFrame, existing: DataFrame) -> DataFrame:
    """Unseen airline codes with the placeholder name and new ids in byte order of code."""
    fresh = anti_join_new_keys(airline_codes(flights_staging), existing, "code").withColumn(
        "name", F.lit(AIRLINE_PLACEHOLDER_NAME)
    )
    return _next_ids(fresh, existing, ["code"], max_id(existing)).select(
        F.col("id").cast("int"), "code", "name"
    )


# ---------------------------------------------------------------- airport history (type 6)

# Attributes whose changes open a new version of an airport.
AIRPORT_TRACKED = ["ref_id", "type", "name", "municipality", "country_iso2"]


def airport_snapshot(airports_staging: DataFrame) -> DataFrame:
    """One row per airport code of a feed snapshot (code, tracked attributes).

    A code listed twice with different attributes keeps the smallest
    attribute tuple, so each load is one version per code.
    """
    rows = airports_staging.where(F.col("code").isNotNull()).select(
        "code",
        F.col("id").alias("ref_id"),
        "type",
        "name",
        "municipality",
        F.col("iso_country").alias("country_iso2"),
    )
    return rows.groupBy("code").agg(F.min(F.struct(*AIRPORT_TRACKED)).alias("a")).select("code", "a.*")


def _changed(old: str, new: str) -> F.Column:
    cond = F.lit(False)
    for c in AIRPORT_TRACKED:
        cond = cond | ~F.col(f"{old}.{c}").eqNullSafe(F.col(f"{new}.{c}"))
    return cond


def airport_scd6(history: DataFrame, snapshot: DataFrame, load_date: str) -> DataFrame:
    """Merge one monthly airport snapshot into the type 6 airport history.

    history columns: id, code, the tracked attributes, current_type,
    current_name, current_municipality, current_country_iso2, valid_from,
    valid_to, is_current, version. A changed airport gets its current row
    closed (valid_to = load_date - 1 day) and a new current version (type 2);
    every row of the airport carries the latest values in its ``current_*``
    columns (type 1); the historical columns keep what was true at the time.
    New airports start at version 1; airports missing from the snapshot stay
    as they are. Ids continue after the largest id in ``history``.
    """
    day = F.to_date(F.lit(load_date))
    current = history.where(F.col("is_current") == 1).alias("h")
    snap = snapshot.alias("s")
    matched = current.join(snap, F.col("h.code") == F.col("s.code"), "full")
    changes = matched.where(F.col("h.code").isNull() | (F.col("s.code").isNotNull() & _changed("h", "s")))
    new_versions = changes.select(
        F.col("s.code").alias("code"),
        *[F.col(f"s.{c}").alias(c) for c in AIRPORT_TRACKED],
        day.alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(1).alias("is_current"),
        (F.coalesce(F.col("h.version"), F.lit(0)) + 1).alias("version"),
    )
    closing = changes.where(F.col("h.code").isNotNull()).select(F.col("h.code").alias("code"), F.lit(1).alias("_close"))
    kept = (
        history.join(closing, "code", "left")
        .withColumn(
            "valid_to",
            F.when((F.col("_close") == 1) & (F.col("is_current") == 1), F.date_sub(day, 1)).otherwise(F.col("valid_to")),
        )
        .withColumn("is_current", F.when(F.col("_close") == 1, F.lit(0)).otherwise(F.col("is_current")))
        .drop("_close")
    )
    fresh = assign_ids(new_versions, ["code", "version"], "id", max_id(history)).withColumn("id", F.col("id").cast("int"))
    versions = kept.select(
        "id", "code", *AIRPORT_TRACKED, "valid_from", "valid_to", "is_current", "version"
    ).unionByName(fresh.select("id", "code", *AIRPORT_TRACKED, "valid_from", "valid_to", "is_current", "version"))
    latest = versions.where(F.col("is_current") == 1).select(
        "code", *[F.col(c).alias(f"current_{c}") for c in ["type", "name", "municipality", "country_iso2"]]
    )
    return versions.join(latest, "code", "left").select(
        "id",
        "code",
        *AIRPORT_TRACKED,
        "current_type",
        "current_name",
        "current_municipality",
        "current_country_iso2",
        "valid_from",
        "valid_to",
        "is_current",
        "version",
    )


def airport_history_as_of(history: DataFrame, date: str) -> DataFrame:
    """The airports as they were on ``date``, from the history of :func:`airport_scd6`."""
    day = F.to_date(F.lit(date))
    valid = (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") >= day))
    return history.where(valid).select(
        F.col("ref_id").cast("bigint").alias("ref_id"), "code", "type", "name", "municipality", "country_iso2"
    )


def empty_airport_history(spark: SparkSession) -> DataFrame:
    """An airport history with no rows, in the column order of :func:`airport_scd6`."""
    return spark.createDataFrame(
        [],
        "id INT, code STRING, ref_id INT, type STRING, name STRING, municipality STRING, country_iso2 STRING, "
        "current_type STRING, current_name STRING, current_municipality STRING, current_country_iso2 STRING, "
        "valid_from DATE, valid_to DATE, is_current INT, version INT",
    )


# ---------------------------------------------------------------- airline names


def enrich_airline_names(dim_airline: DataFrame, reference: DataFrame) -> DataFrame:
    """Replace placeholder airline names with names from a reference (code, name).

    Only rows still carrying the placeholder change; ids and codes stay. A
    code missing from the reference keeps the placeholder. The reference is
    reduced to one name per code (the smallest) so it cannot multiply rows.
    """
    names = reference.where(F.col("code").isNotNull() & F.col("name").isNotNull()).groupBy("code").agg(
        F.min("name").alias("_ref_name")
    )
    joined = dim_airline.join(names, "code", "left")
    name = F.when(F.col("name") == AIRLINE_PLACEHOLDER_NAME, F.coalesce("_ref_name", "name")).otherwise(F.col("name"))
    return joined.select("id", "code", name.alias("name"))
