"""Distinct aircraft over any period, from one small mergeable summary per airport and day.

An aircraft that arrives on many days counts once in a month, so daily counts
can't be added up. HyperLogLog sketches can be merged instead: a month, a year
or a country is answered from the stored sketches, without the flights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airepi import functions as fn
from airepi.plans.facts import arrivals_at_known_airports
from airepi.plans.loads import merge_months
from airepi.plans.warehouse import Warehouse
from airepi.session import shared_dir

TABLE = "aircraft_summaries"
KEYS = ["fk_date", "country_iso2", "airport_code"]

#: Base-2 logarithm of a sketch's buckets: 4,096 of them keep the standard error at 1.6 %.
SKETCH_SIZE = 12


def aircraft_summaries(flights_staging: DataFrame, airports_staging: DataFrame) -> DataFrame:
    """A sketch of the aircraft that arrived at each known airport on each day."""
    arrivals = arrivals_at_known_airports(flights_staging, airports_staging)
    return arrivals.groupBy(*KEYS).agg(F.hll_sketch_agg("transponder_id", SKETCH_SIZE).alias("aircraft"))


def add_aircraft(wh: Warehouse, flights_staging: DataFrame, airports_staging: DataFrame) -> None:
    """Add flights to the stored summaries without reading earlier flights.

    A day that has a summary already gets the union of both, so late flights are
    added to their day and repeated ones change nothing.
    """
    shared_dir(wh.spark)
    new = aircraft_summaries(flights_staging, airports_staging).checkpoint(eager=True)
    months = [r[0] for r in new.select(fn.month_key("fk_date")).distinct().collect()]  # a number per month
    if not wh.exists(TABLE):
        wh.overwrite(TABLE, new)
    elif months:
        stored = wh.read(TABLE, months=months).join(new.select(*KEYS), KEYS, "left_semi")
        merged = stored.unionByName(new).groupBy(*KEYS).agg(F.hll_union_agg("aircraft").alias("aircraft"))
        merge_months(wh, TABLE, merged.checkpoint(eager=True), KEYS)


def aircraft_by_period(summaries: DataFrame) -> DataFrame:
    """Estimated distinct aircraft per country in each month ('2021-03'), each year ('2021') and overall ('all').

    The error is below 5 % in nearly all rows (three standard errors).
    """
    day = F.col("fk_date").cast("string")
    month = F.concat_ws("-", F.substring(day, 1, 4), F.substring(day, 5, 2))
    monthly = summaries.groupBy("country_iso2", month.alias("month")).agg(F.hll_union_agg("aircraft").alias("aircraft"))
    periods = F.array(F.col("month"), F.substring("month", 1, 4), F.lit("all"))
    return (
        monthly.select("country_iso2", F.explode(periods).alias("period"), "aircraft")
        .groupBy("country_iso2", "period")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("aircraft")).alias("aircraft_estimate"))
    )
