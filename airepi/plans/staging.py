"""Staging transforms: raw feeds into the six staging tables.

Each function is a pure DataFrame transform; ``sources`` reads the feeds and
``plans.warehouse`` writes the results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airepi import functions as fn
from airepi.schemas import VACCINATION_ELEMENT

# Raw flight column -> staged column, in staging order.
FLIGHT_RENAMES = [
    ("callsign", "callsign"),
    ("icao24", "transponder_id"),
    ("registration", "aircraft_id"),
    ("typecode", "aircraft_type"),
    ("origin", "depart_airport_id"),
    ("destination", "arrival_airport_id"),
    ("firstseen", "depart_at"),
    ("lastseen", "arrival_at"),
]


def stage_flights(raw: DataFrame) -> DataFrame:
    """Rename eight raw columns and keep flights that have a destination.

    Null origins, null times and unknown airports stay; nothing is
    deduplicated. The filter reaches the Parquet or CSV scan as a pushed
    ``IsNotNull(destination)``.
    """
    return raw.where(F.col("destination").isNotNull()).select(
        *[F.col(src).alias(dst) for src, dst in FLIGHT_RENAMES]
    )


def stage_airports(raw: DataFrame) -> DataFrame:
    """Pick id, ident (as code), type, name, iso_country and municipality by name.

    Empty text becomes null; the country code 'NA' stays text.
    """

    def text(c: str):
        return F.when(F.col(c) == "", F.lit(None).cast("string")).otherwise(F.col(c))

    return raw.select(
        F.col("id").cast("int").alias("id"),
        text("ident").alias("code"),
        text("type").alias("type"),
        text("name").alias("name"),
        text("iso_country").alias("iso_country"),
        text("municipality").alias("municipality"),
    )


def stage_cases(raw: DataFrame) -> DataFrame:
    """Case reports unchanged, eight lower-case columns."""
    return raw.select(
        "date_reported",
        "country_code",
        "country",
        "who_region",
        F.col("new_cases").cast("bigint"),
        F.col("cumulative_cases").cast("bigint"),
        F.col("new_deaths").cast("bigint"),
        F.col("cumulative_deaths").cast("bigint"),
    )


def stage_vaccinations(raw: DataFrame) -> DataFrame:
    """One row per element of each country's ``data`` array, with country and iso_code.

    Fields are taken by name. A null or empty array gives no row; a date that
    appears twice gives two rows. ``inline`` runs inside the scan's stage.
    """
    fields = [f.name for f in VACCINATION_ELEMENT.fields]
    return raw.select("country", "iso_code", F.inline("data")).select(*fields, "country", "iso_code")


def stage_countries(raw: DataFrame) -> DataFrame:
    """The country list as it is: name, alpha_2, alpha_3 (the row without alpha_2 included)."""
    return raw.select("name", "alpha_2", "alpha_3")


def stage_tweets(raw: DataFrame) -> DataFrame:
    """Posts with a location: date, keywords joined by ',', the location's country, tweet_id.

    A present location with a null country stays; a null keyword list becomes ''.
    """
    return raw.where(F.col("location").isNotNull()).select(
        F.col("date"),
        fn.join_keywords("keywords").alias("keywords"),
        F.col("location.country").alias("country"),
        F.col("tweet_id").cast("bigint").alias("tweet_id"),
    )
