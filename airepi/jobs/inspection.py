"""Inspection, profiling, estimate and sampling jobs over the landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airepi.jobs.analyses import DEFAULT_COUNTRY
from airepi.jobs.common import airport_arrivals, staged_airports, staged_flights, table
from airepi.jobs.model import FACT_AIRPORT_ARRIVALS_SQL, STAGE_FLIGHTS_SQL
from airepi.operators.relational import preview
from airepi.plans import approximate, inspection


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport codes on more than one row of the airport feed."""
    return inspection.airport_duplicate_keys(table(spark, data_dir, "airports"))


def country_series(spark: SparkSession, data_dir: str, iso2: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's case report rows, selected by its listed name, in date order."""
    return inspection.country_series(table(spark, data_dir, "case_reports"), table(spark, data_dir, "countries"), iso2)


def unknown_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival codes of staged flights missing from the airport list."""
    return inspection.unknown_airports(staged_flights(spark, data_dir), table(spark, data_dir, "airports"))


def unmatched_country_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case and vaccination country codes the country list cannot resolve."""
    return inspection.unmatched_country_codes(
        table(spark, data_dir, "case_reports"), table(spark, data_dir, "vaccinations"), table(spark, data_dir, "countries")
    )


def late_flight_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per landed flight file that belong to another month."""
    return inspection.late_flight_rows(table(spark, data_dir, "flights"))


def flight_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records that occur more than once."""
    return inspection.flight_duplicates(table(spark, data_dir, "flights"))


def flight_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts per flight column."""
    return inspection.flight_null_profile(table(spark, data_dir, "flights"))


def case_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case reports whose running total disagrees with the previous report."""
    return inspection.case_consistency(table(spark, data_dir, "case_reports"))


def airport_arrival_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landings and distinct aircraft per known airport and day."""
    return inspection.airport_arrival_movements(staged_flights(spark, data_dir), table(spark, data_dir, "airports"))


def country_route_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aircraft per day between each pair of countries."""
    return inspection.country_route_traffic(staged_flights(spark, data_dir), staged_airports(spark, data_dir))


def top_callsigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent staged callsigns."""
    return inspection.top_callsigns(staged_flights(spark, data_dir))


def latest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten flights with the latest day."""
    return inspection.latest_flights(table(spark, data_dir, "flights"))


def preview_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Any twenty flight rows."""
    return preview(table(spark, data_dir, "flights"), 20)


def approx_distinct_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct aircraft per airport and day."""
    return approximate.approx_distinct_aircraft(staged_flights(spark, data_dir), staged_airports(spark, data_dir))


def approx_arrivals_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of daily arrivals per country."""
    return approximate.approx_arrivals_quantiles(airport_arrivals(spark, data_dir))


def approx_top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airlines with at least one percent of staged flights."""
    return approximate.top_airlines(staged_flights(spark, data_dir))


def sample_flights_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent Bernoulli sample of staged flights with their month."""
    return approximate.sample_flights_by_month(staged_flights(spark, data_dir))


# ---------------------------------------------------------------- DuckDB statements of the results

DUPLICATE_KEYS_SQL = "SELECT ident, count(*) AS n FROM airports GROUP BY ident HAVING count(*) > 1"

COUNTRY_SERIES_SQL = """
SELECT * FROM case_reports
WHERE country IN (SELECT name FROM countries WHERE alpha_2 = 'NA')
"""

UNKNOWN_AIRPORTS_SQL = """
SELECT destination AS arrival_airport_id, count(*) AS flights, count(DISTINCT icao24) AS aircraft
FROM flights WHERE destination IS NOT NULL
  AND destination NOT IN (SELECT ident FROM airports WHERE ident IS NOT NULL)
GROUP BY 1
"""

UNMATCHED_COUNTRY_CODES_SQL = """
SELECT 'cases' AS source, country_code AS code, count(*) AS n_rows FROM case_reports
WHERE country_code IS NULL OR country_code NOT IN (SELECT alpha_2 FROM countries WHERE alpha_2 IS NOT NULL)
GROUP BY 2
UNION ALL
SELECT 'vaccinations', iso_code, count(*) FROM vaccinations
WHERE iso_code IS NULL OR iso_code NOT IN (SELECT alpha_3 FROM countries WHERE alpha_3 IS NOT NULL)
GROUP BY 2
"""

LATE_FLIGHT_ROWS_SQL = """
SELECT source_file, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(replace(substr(day, 1, 7), '-', '')
                                       <> regexp_extract(source_file, 'flights_(\\d{6})', 1), true)) AS late_rows
FROM flights GROUP BY 1
"""

FLIGHT_DUPLICATES_SQL = """
SELECT callsign, icao24, lastseen, destination, count(*) AS copies, count(DISTINCT source_file) AS files
FROM flights
GROUP BY callsign, number, icao24, registration, typecode, origin, destination, firstseen, lastseen, day,
         latitude_1, longitude_1, altitude_1, latitude_2, longitude_2, altitude_2
HAVING count(*) > 1
"""

FLIGHT_NULL_PROFILE_SQL = """
SELECT column_name, nulls, rows FROM (
  UNPIVOT (SELECT count(*) AS rows, count(*) - count(callsign) AS callsign, count(*) - count(number) AS number,
                  count(*) - count(icao24) AS icao24, count(*) - count(registration) AS registration,
                  count(*) - count(typecode) AS typecode, count(*) - count(origin) AS origin,
                  count(*) - count(destination) AS destination, count(*) - count(firstseen) AS firstseen,
                  count(*) - count(lastseen) AS lastseen, count(*) - count(day) AS day,
                  count(*) - count(latitude_1) AS latitude_1, count(*) - count(longitude_1) AS longitude_1,
                  count(*) - count(altitude_1) AS altitude_1, count(*) - count(latitude_2) AS latitude_2,
                  count(*) - count(longitude_2) AS longitude_2, count(*) - count(altitude_2) AS altitude_2,
                  count(*) - count(source_file) AS source_file
           FROM flights)
  ON COLUMNS(* EXCLUDE (rows)) INTO NAME column_name VALUE nulls
)
"""

CASE_CONSISTENCY_SQL = """
WITH rows AS (SELECT DISTINCT * FROM case_reports WHERE country_code IS NOT NULL),
per_date AS (SELECT country_code, date_reported, count(*) AS versions, list(DISTINCT cumulative_cases) AS totals
             FROM rows GROUP BY 1, 2),
prev AS (SELECT *, coalesce(lag(totals) OVER (PARTITION BY country_code ORDER BY date_reported), [0]) AS before
         FROM per_date)
SELECT r.country_code, r.date_reported, r.new_cases, r.cumulative_cases,
       CASE WHEN p.versions = 1 AND len(p.before) = 1 THEN p.before[1] END AS previous_cumulative
FROM rows r JOIN prev p ON r.country_code = p.country_code AND r.date_reported = p.date_reported
WHERE p.versions > 1 OR NOT list_contains(p.before, r.cumulative_cases - r.new_cases)
"""

_DAY_KEY = "TRY_CAST(replace(substr(lastseen, 1, 10), '-', '') AS INTEGER)"

AIRPORT_ARRIVAL_MOVEMENTS_SQL = f"""
SELECT {_DAY_KEY} AS fk_date, destination AS airport_code,
       count(DISTINCT (icao24, lastseen)) AS movements, count(DISTINCT icao24) AS aircraft
FROM flights
WHERE destination IN (SELECT ident FROM airports WHERE ident IS NOT NULL)
  AND icao24 IS NOT NULL AND {_DAY_KEY} IS NOT NULL
GROUP BY 1, 2
"""

COUNTRY_ROUTE_TRAFFIC_SQL = f"""
WITH located AS (SELECT DISTINCT nullif(ident, '') AS code, nullif(iso_country, '') AS iso
                 FROM airports WHERE nullif(ident, '') IS NOT NULL AND nullif(iso_country, '') IS NOT NULL)
SELECT {_DAY_KEY} AS fk_date, o.iso AS origin_iso2, d.iso AS dest_iso2, count(DISTINCT f.icao24) AS nr_planes
FROM flights f JOIN located o ON f.origin = o.code JOIN located d ON f.destination = d.code
WHERE {_DAY_KEY} IS NOT NULL
GROUP BY 1, 2, 3
"""

TOP_CALLSIGNS_SQL = f"""
SELECT callsign, count(DISTINCT callsign) AS n_distinct, count(*) AS n_rows
FROM ({STAGE_FLIGHTS_SQL}) GROUP BY callsign
ORDER BY n_distinct DESC, n_rows DESC, callsign ASC NULLS FIRST LIMIT 10
"""

LATEST_FLIGHTS_SQL = """
SELECT callsign, icao24, origin, destination, firstseen, lastseen, day FROM flights
ORDER BY day DESC, lastseen DESC NULLS LAST, callsign ASC NULLS LAST, icao24 ASC NULLS LAST,
         origin ASC NULLS LAST, destination ASC NULLS LAST
LIMIT 10
"""

APPROX_TOP_AIRLINES_SQL = f"""
WITH c AS (SELECT regexp_extract(callsign, '[A-Za-z]{{3}}', 0) AS airline_code, count(*) AS flights_estimate
           FROM ({STAGE_FLIGHTS_SQL}) WHERE callsign IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE flights_estimate >= 0.01 * (SELECT sum(flights_estimate) FROM c)
"""

# The exact arrivals fact, which the distinct-aircraft estimate approximates.
APPROX_DISTINCT_AIRCRAFT_EXACT_SQL = FACT_AIRPORT_ARRIVALS_SQL
