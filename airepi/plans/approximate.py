"""Cheap estimates for quick looks at very large flight volumes, and samples for exploration."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from airepi import functions as fn
from airepi.plans.analyses import country_arrivals
from airepi.plans.facts import known_airports, with_arrival_day


def approx_distinct_aircraft(
    flights_staging: DataFrame, airports_staging: DataFrame, relative_error: float = 0.02
) -> DataFrame:
    """HyperLogLog estimate of distinct aircraft per day and known airport.

    Same groups as the arrivals fact, in one shuffle of sketches instead of the
    two shuffles of an exact distinct count. A sketch grows with its aircraft up
    to a fixed size, so the many groups with a few landings take little memory.
    """
    # The standard error of a sketch with 2^k registers is 1.04 / sqrt(2^k).
    registers_log2 = min(21, max(4, math.ceil(2 * math.log2(1.04 / relative_error))))
    flights = with_arrival_day(
        flights_staging.where(F.col("arrival_airport_id").isNotNull()).select(
            "arrival_airport_id", "arrival_at", "transponder_id"
        )
    )
    airports = known_airports(airports_staging).select(
        F.col("code").alias("arrival_airport_id"), F.col("iso_country").alias("country_iso2")
    )
    joined = flights.join(airports, "arrival_airport_id")
    return joined.groupBy("fk_date", "country_iso2", F.col("arrival_airport_id").alias("airport_code")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("transponder_id", registers_log2)).alias("aircraft_estimate")
    )


def approx_arrivals_quantiles(arrivals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of each country's daily arrivals.

    ``percentile_approx`` keeps a bounded summary per country, so a country
    with a very long series never gathers its values in one place.
    """
    daily = country_arrivals(arrivals)
    q = F.percentile_approx("arrivals", [0.5, 0.9], accuracy)
    return (
        daily.groupBy("country_iso2")
        .agg(F.count(F.lit(1)).alias("days"), q.alias("q"))
        .select("country_iso2", "days", F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"))
    )


def top_airlines(flights_staging: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Airline codes with at least ``min_share`` of staged flights that have a callsign.

    The counts are exact: a per-code count is combined on the map side, so
    it costs one small shuffle of one row per code and task, cheaper than
    any sketch would save. The share uses a window over the per-code table,
    one row per code.
    """
    per_code = (
        flights_staging.where(F.col("callsign").isNotNull())
        .groupBy(fn.airline_code("callsign").alias("airline_code"))
        .agg(F.count(F.lit(1)).alias("flights_estimate"))
    )
    total = F.sum("flights_estimate").over(Window.partitionBy())
    return (
        per_code.withColumn("_total", total)
        .where(F.col("flights_estimate") >= F.lit(min_share) * F.col("_total"))
        .select("airline_code", "flights_estimate")
    )


def sample_flights_by_month(flights_staging: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each staged flight kept independently with probability ``fraction``, with its arrival month.

    Bernoulli sampling keeps every month's share in expectation; the same seed
    over the same input gives the same sample.
    """
    return flights_staging.sample(withReplacement=False, fraction=fraction, seed=seed).withColumn(
        "month", F.substring("arrival_at", 1, 7)
    )
