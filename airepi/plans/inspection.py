"""Inspection of the landed feeds: unknown codes, late and repeated rows, inconsistent reports.

These jobs validate a landing before it is loaded and explain rows that the
facts drop (flights to unknown airports, case reports with unresolved codes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airepi import functions as fn
from airepi.operators.profiling import null_profile, repeated_records
from airepi.operators.relational import duplicate_keys, top_k
from airepi.plans.facts import with_arrival_day
from airepi.schemas import FLIGHTS_RAW


def airport_duplicate_keys(airports: DataFrame) -> DataFrame:
    """Airport codes (``ident`` exactly, null as one group) on more than one feed row."""
    return duplicate_keys(airports, "ident", "n")


def country_series(cases: DataFrame, countries: DataFrame, iso2: str) -> DataFrame:
    """Case rows whose country name equals the name of the country list row with ``iso2``.

    The name is looked up in the country list by a semi join, not fetched to
    the driver; the result is ordered by report date.
    """
    names = countries.where(F.col("alpha_2") == iso2).select(F.col("name").alias("_name")).distinct()
    rows = cases.join(names, cases["country"] == names["_name"], "left_semi")
    return rows.orderBy("date_reported")


def unknown_airports(flights_staging: DataFrame, airports: DataFrame) -> DataFrame:
    """Arrival codes of staged flights that match no airport code, with rows and aircraft.

    Aggregates per code first (the hub collapses to one row per task), then
    removes the known codes.
    """
    per_code = flights_staging.groupBy("arrival_airport_id").agg(
        F.count(F.lit(1)).alias("flights"), F.count_distinct("transponder_id").alias("aircraft")
    )
    known = airports.where(F.col("ident").isNotNull()).select(F.col("ident").alias("arrival_airport_id")).distinct()
    return per_code.join(known, "arrival_airport_id", "left_anti")


def unmatched_country_codes(cases: DataFrame, vaccinations: DataFrame, countries: DataFrame) -> DataFrame:
    """Case and vaccination country codes the country list cannot resolve (null included)."""
    alpha2 = countries.where(F.col("alpha_2").isNotNull()).select(F.col("alpha_2").alias("_code")).distinct()
    alpha3 = countries.where(F.col("alpha_3").isNotNull()).select(F.col("alpha_3").alias("_code")).distinct()
    case_codes = cases.groupBy(F.col("country_code").alias("code")).agg(F.count(F.lit(1)).alias("n_rows"))
    vacc_codes = vaccinations.groupBy(F.col("iso_code").alias("code")).agg(F.count(F.lit(1)).alias("n_rows"))
    bad_cases = case_codes.join(alpha2, case_codes["code"] == alpha2["_code"], "left_anti")
    bad_vacc = vacc_codes.join(alpha3, vacc_codes["code"] == alpha3["_code"], "left_anti")
    return bad_cases.select(F.lit("cases").alias("source"), "code", "n_rows").unionByName(
        bad_vacc.select(F.lit("vaccinations").alias("source"), "code", "n_rows")
    )


def late_flight_rows(flights: DataFrame) -> DataFrame:
    """Per landed file: its rows and how many belong to another month than the file's."""
    row_month = F.replace(F.substring("day", 1, 7), F.lit("-"), F.lit(""))
    late = F.coalesce(row_month != fn.file_month("source_file"), F.lit(True))
    return flights.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(late).alias("late_rows")
    )


def flight_duplicates(flights: DataFrame) -> DataFrame:
    """Flight records repeated within or across files: copies and distinct files per record."""
    shown = ["callsign", "icao24", "lastseen", "destination"]
    others = [f.name for f in FLIGHTS_RAW.fields if f.name not in shown]
    return repeated_records(flights, shown, [F.count_distinct("source_file").alias("files")], others)


def flight_null_profile(flights: DataFrame) -> DataFrame:
    """Null counts of the seventeen landed flight columns."""
    return null_profile(flights, [f.name for f in FLIGHTS_RAW.fields] + ["source_file"])


def case_consistency(cases: DataFrame) -> DataFrame:
    """Case reports whose running total differs from the previous report plus new cases.

    Exact repeats count once. A date with two different reports of one country
    is returned whole, with a null previous total. A report after a date with
    several totals is returned, with a null previous total too, if it agrees
    with none of them.
    """
    rows = cases.where(F.col("country_code").isNotNull()).distinct()
    per_date = rows.groupBy("country_code", "date_reported").agg(
        F.count(F.lit(1)).alias("versions"), F.collect_set("cumulative_cases").alias("totals")
    )
    by_country = Window.partitionBy("country_code").orderBy("date_reported")
    start = F.array(F.lit(0).cast("bigint"))
    before = per_date.select(
        "country_code", "date_reported", "versions", F.coalesce(F.lag("totals").over(by_country), start).alias("before")
    )
    conflict = F.col("versions") > 1
    agrees = F.exists("before", lambda total: total + F.col("new_cases") == F.col("cumulative_cases"))
    return (
        rows.join(before, ["country_code", "date_reported"])
        .where(conflict | ~agrees)
        .select(
            "country_code",
            "date_reported",
            "new_cases",
            "cumulative_cases",
            F.when(~conflict & (F.size("before") == 1), F.get("before", F.lit(0))).cast("bigint").alias("previous_cumulative"),
        )
    )


def airport_arrival_movements(flights_staging: DataFrame, airports: DataFrame) -> DataFrame:
    """Landings (distinct aircraft and arrival time) and distinct aircraft per known airport and day."""
    known = airports.where(F.col("ident").isNotNull()).select(F.col("ident").alias("arrival_airport_id")).distinct()
    flights = with_arrival_day(
        flights_staging.where(F.col("transponder_id").isNotNull()).select(
            "arrival_airport_id", "arrival_at", "transponder_id"
        )
    )
    landed = flights.join(known, "arrival_airport_id", "left_semi")
    per_aircraft = landed.groupBy("fk_date", F.col("arrival_airport_id").alias("airport_code"), "transponder_id").agg(
        F.count_distinct("arrival_at").alias("landings")
    )
    return per_aircraft.groupBy("fk_date", "airport_code").agg(
        F.sum("landings").alias("movements"), F.count("*").alias("aircraft")
    )


def country_route_traffic(flights_staging: DataFrame, airports_staging: DataFrame) -> DataFrame:
    """Distinct aircraft per day between each pair of countries (domestic pairs included)."""
    located = (
        airports_staging.where(F.col("code").isNotNull() & F.col("iso_country").isNotNull())
        .select("code", "iso_country")
        .distinct()
    )
    origin = located.select(F.col("code").alias("depart_airport_id"), F.col("iso_country").alias("origin_iso2"))
    dest = located.select(F.col("code").alias("arrival_airport_id"), F.col("iso_country").alias("dest_iso2"))
    flights = with_arrival_day(
        flights_staging.select("depart_airport_id", "arrival_airport_id", "arrival_at", "transponder_id")
    )
    routed = flights.join(origin, "depart_airport_id").join(dest, "arrival_airport_id")
    return routed.groupBy("fk_date", "origin_iso2", "dest_iso2").agg(
        F.count_distinct("transponder_id").alias("nr_planes")
    )


def top_callsigns(flights_staging: DataFrame, k: int = 10) -> DataFrame:
    """Callsign groups ranked by distinct count, row frequency, then callsign."""
    profile = flights_staging.groupBy("callsign").agg(
        F.count_distinct("callsign").alias("n_distinct"), F.count(F.lit(1)).alias("n_rows")
    )
    return top_k(profile, [F.desc("n_distinct"), F.desc("n_rows"), F.asc("callsign")], k)


def latest_flights(flights: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` flights with the latest day, in a total order."""
    order = [
        F.desc("day"),
        F.desc_nulls_last("lastseen"),
        F.asc_nulls_last("callsign"),
        F.asc_nulls_last("icao24"),
        F.asc_nulls_last("origin"),
        F.asc_nulls_last("destination"),
    ]
    cols = ["callsign", "icao24", "origin", "destination", "firstseen", "lastseen", "day"]
    return top_k(flights.select(*cols), order, k)
