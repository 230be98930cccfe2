"""Report jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airepi.jobs.common import (
    airline_flights,
    airport_arrivals,
    country_covid,
    new_warehouse,
    staged_airports,
    staged_flights,
    table,
)
from airepi.jobs.model import FACT_AIRPORT_ARRIVALS_SQL, FACT_COUNTRY_COVID_SQL
from airepi.plans import aircraft, dimensions, inspection, reports, series, staging
from airepi.session import run_folder

#: Keywords whose use is followed by default.
KEYWORDS = ("lockdown", "mask", "vaccine")


def airport_scd6(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport dimension's history over all monthly snapshots of the airport list."""
    snapshots = table(spark, data_dir, "airport_snapshots").withColumnRenamed("ident", "code")
    dates = sorted(r[0] for r in snapshots.select("snapshot_date").distinct().collect())  # one a month
    history = dimensions.empty_airport_history(spark)
    for date in dates:
        month = dimensions.airport_snapshot(snapshots.where(F.col("snapshot_date") == date))
        history = dimensions.airport_scd6(history, month, str(date)).checkpoint(eager=True)
    return history


def airport_history_as_of(spark: SparkSession, data_dir: str, date: str = "2021-10-15") -> DataFrame:
    """The airport dimension as it was on a given date."""
    return dimensions.airport_history_as_of(airport_scd6(spark, data_dir), date)


def enrich_airline_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airline dimension of a first load, with names from the airline list."""
    wh = new_warehouse(spark, "enrich_airline_names")
    wh.append("dim_airline", dimensions.new_airlines(staged_flights(spark, data_dir), wh.read("dim_airline")))
    return dimensions.enrich_airline_names(wh.read("dim_airline"), table(spark, data_dir, "airlines"))


def covid_dashboard_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country fact published as one flat table for dashboard tools."""
    wh = new_warehouse(spark, "covid_dashboard_table")
    countries = dimensions.new_countries(staging.stage_countries(table(spark, data_dir, "countries")), wh.read("dim_country"))
    path = f"{wh.root}/covid_dashboard"
    reports.covid_dashboard(country_covid(spark, data_dir), countries).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def flight_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file, how many flights reach the arrivals fact; the others are kept with their reason."""
    rows = reports.flights_with_reason(table(spark, data_dir, "flights"), table(spark, data_dir, "airports"))
    rows.where("reason <> 'loaded'").write.parquet(f"{run_folder(spark, 'reconciliation')}/flights_quarantine")
    return reports.load_reconciliation(rows)


def posts_keyword_vs_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily use of chosen keywords beside new cases per country."""
    return reports.keyword_use_and_cases(table(spark, data_dir, "tweets"), country_covid(spark, data_dir), KEYWORDS)


def epidemic_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each country's waves began, peaked and ended, and their cases."""
    return reports.epidemic_waves(country_covid(spark, data_dir))


def fleet_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each airline's 2019 fleet flew in each later month."""
    return reports.fleet_retention(staged_flights(spark, data_dir))


def imported_case_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each country was exposed each day to cases abroad through incoming flights."""
    traffic = inspection.country_route_traffic(staged_flights(spark, data_dir), staged_airports(spark, data_dir))
    return reports.imported_case_exposure(traffic, country_covid(spark, data_dir))


def arrivals_by_vaccination_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far air travel had recovered at each level of vaccination."""
    return reports.arrivals_by_vaccination_level(
        airport_arrivals(spark, data_dir),
        staging.stage_vaccinations(table(spark, data_dir, "vaccinations")),
        staging.stage_countries(table(spark, data_dir, "countries")),
    )


def cases_forecast(spark: SparkSession, data_dir: str, month: str = "2021-12") -> DataFrame:
    """Each country's daily new cases forecast for a month."""
    return reports.cases_forecast(country_covid(spark, data_dir), month)


def arrivals_with_airport_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrivals per airport with the airport's country and type as they were on the day."""
    return reports.arrivals_with_airport_history(staged_flights(spark, data_dir), table(spark, data_dir, "airport_snapshots"))


def aircraft_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aircraft per country, month, year and overall, from stored daily summaries.

    The summaries are stored year by year, as flights come in.
    """
    wh = new_warehouse(spark, "aircraft_by_period")
    flights, airports = staged_flights(spark, data_dir), staged_airports(spark, data_dir)
    for later in (F.col("arrival_at") < "2021", F.col("arrival_at") >= "2021"):
        aircraft.add_aircraft(wh, flights.where(later), airports)
    return aircraft.aircraft_by_period(wh.read(aircraft.TABLE))


def epidemic_flight_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each country was by air traffic from where the epidemic began."""
    traffic = inspection.country_route_traffic(staged_flights(spark, data_dir), staged_airports(spark, data_dir))
    return reports.epidemic_flight_distance(traffic, country_covid(spark, data_dir))


def correlation_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each country's cases and arrivals really move together."""
    return series.correlation_significance(airport_arrivals(spark, data_dir), country_covid(spark, data_dir))


def trend_weekday_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each country's daily arrivals and new cases split into trend, weekday pattern and rest."""
    return series.trend_weekday_split(airport_arrivals(spark, data_dir), country_covid(spark, data_dir))


def airline_vs_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airline's traffic in the epidemic beside a mix of airlines that flew like it in 2019."""
    return series.airline_vs_peers(airline_flights(spark, data_dir), table(spark, data_dir, "airlines"))


# ---------------------------------------------------------------- DuckDB statements of the reports

ARRIVALS_WITH_AIRPORT_HISTORY_SQL = """
WITH snapshots AS (
  SELECT ident, TRY_CAST(strftime(snapshot_date, '%Y%m%d') AS INTEGER) AS since,
         struct_pack(country := iso_country, kind := type) AS airport
  FROM airport_snapshots WHERE ident IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ident, snapshot_date
                             ORDER BY id NULLS LAST, type NULLS LAST, iso_country NULLS LAST) = 1
), counts AS (
  SELECT TRY_CAST(replace(substr(lastseen, 1, 10), '-', '') AS INTEGER) AS fk_date, destination,
         count(DISTINCT icao24) AS nr_arrivals
  FROM flights WHERE destination IS NOT NULL AND lastseen IS NOT NULL GROUP BY 1, 2
), dated AS (
  SELECT fk_date, destination, nr_arrivals,
         coalesce(arg_max(airport, since) FILTER (WHERE since <= fk_date), arg_min(airport, since)) AS airport
  FROM counts JOIN snapshots ON destination = ident GROUP BY 1, 2, 3
)
SELECT fk_date, destination AS airport_code, airport.country AS country_iso2, airport.kind AS type, nr_arrivals FROM dated
"""

CORRELATION_SIGNIFICANCE_SQL = f"""
WITH x AS (
  SELECT country_iso2, fk_date, sum(nr_arrivals) AS x FROM ({FACT_AIRPORT_ARRIVALS_SQL}) GROUP BY 1, 2
), y AS (
  SELECT country_iso2, fk_date, sum(new_cases) AS y FROM ({FACT_COUNTRY_COVID_SQL}) GROUP BY 1, 2
), pairs AS (
  SELECT country_iso2, x, y, row_number() OVER (PARTITION BY country_iso2 ORDER BY fk_date) AS i,
         count(*) OVER (PARTITION BY country_iso2) AS days
  FROM x JOIN y USING (country_iso2, fk_date)
), shifts AS (
  SELECT a.country_iso2, a.days, (b.i - a.i + a.days) % a.days AS shift,
         CASE WHEN stddev_pop(a.x) > 0 AND stddev_pop(b.y) > 0 THEN corr(a.x, b.y) END AS r
  FROM pairs a JOIN pairs b ON a.country_iso2 = b.country_iso2 GROUP BY 1, 2, 3
), unshifted AS (SELECT country_iso2, r AS r0 FROM shifts WHERE shift = 0)
SELECT country_iso2, days, r0 AS r, CASE WHEN r0 IS NOT NULL
         THEN count(*) FILTER (WHERE shift = 0 OR abs(r) >= abs(r0) - 1e-9) / days END AS p
FROM shifts JOIN unshifted USING (country_iso2) GROUP BY country_iso2, days, r0
"""

_AROUND = """OVER (PARTITION BY series, country_iso2 ORDER BY day
                 RANGE BETWEEN INTERVAL 10 DAYS PRECEDING AND INTERVAL 10 DAYS FOLLOWING)"""

TREND_WEEKDAY_SPLIT_SQL = f"""
WITH series AS (
  SELECT 'arrivals' AS series, country_iso2, fk_date, CAST(sum(nr_arrivals) AS BIGINT) AS value
  FROM ({FACT_AIRPORT_ARRIVALS_SQL}) GROUP BY 2, 3
  UNION ALL
  SELECT 'new_cases', country_iso2, fk_date, CAST(sum(new_cases) AS BIGINT) FROM ({FACT_COUNTRY_COVID_SQL}) GROUP BY 2, 3
), days AS (
  SELECT *, CAST(strptime(CAST(fk_date AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM series WHERE value IS NOT NULL
), smooth AS (
  SELECT *, year(day) AS y, dayofweek(day) AS w, value - median(value) {_AROUND} AS distance FROM days
), typical AS (
  SELECT series, country_iso2, y, w, median(distance) AS typical FROM smooth GROUP BY 1, 2, 3, 4
), effects AS (
  SELECT *, typical - avg(typical) OVER (PARTITION BY series, country_iso2, y) AS effect FROM typical
), split AS (
  SELECT series, country_iso2, fk_date, value, effect, median(value - effect) {_AROUND} AS trend
  FROM smooth JOIN effects USING (series, country_iso2, y, w)
)
SELECT series, country_iso2, fk_date, value, round(trend, 6) AS trend, round(effect, 6) AS weekday_effect,
       round(value - trend - effect, 6) AS rest
FROM split
"""
