"""Jobs that build the star schema: staging, dimensions, facts, gates and the full load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airepi.jobs.common import (
    airline_flights,
    airport_arrivals,
    country_covid,
    feeds,
    new_warehouse,
    staged_airports,
    staged_flights,
    table,
)
from airepi.operators import quality
from airepi.plans import dimensions, facts, pipeline, staging
from airepi.plans.warehouse import Warehouse
from airepi.schemas import (
    AIRPORTS_PICKED,
    CASES_RAW,
    COUNTRIES_RAW,
    DIM_AIRLINE,
    DIM_AIRPORT,
    DIM_COUNTRY,
    TWEETS_RAW,
    VACCINATIONS_RAW,
    WAREHOUSE_SPEC,
)
from airepi.sources.readers import (
    read_csv_by_name,
    read_csv_feed,
    read_flight_csv,
    read_json_document,
    read_json_lines,
)

# ---------------------------------------------------------------- staging


def stage_flight_files(spark: SparkSession, flight_files: str, wh: Warehouse) -> DataFrame:
    """Stage headed gzip CSV flight files (a glob or folder) into ``flights_staging``.

    The files are read with the declared schema, so there is no inference
    scan; the staged table is replaced, never appended.
    """
    wh.overwrite("flights_staging", staging.stage_flights(read_flight_csv(spark, flight_files)))
    return wh.read("flights_staging")


def stage_post_files(spark: SparkSession, posts_root: str, wh: Warehouse) -> DataFrame:
    """Stage gzip JSON-lines posts found anywhere under ``posts_root`` into ``tweets_staging``."""
    wh.overwrite("tweets_staging", staging.stage_tweets(read_json_lines(spark, posts_root, TWEETS_RAW)))
    return wh.read("tweets_staging")


def stage_vaccination_file(spark: SparkSession, document: str, wh: Warehouse) -> DataFrame:
    """Stage the per-country vaccination JSON array document into ``vaccination_staging``."""
    raw = read_json_document(spark, document, VACCINATIONS_RAW)
    wh.overwrite("vaccination_staging", staging.stage_vaccinations(raw))
    return wh.read("vaccination_staging")


def stage_feed_files(
    spark: SparkSession,
    airports_csv: str,
    cases_csv: str,
    vaccinations_json: str,
    countries_csv: str,
    wh: Warehouse,
) -> DataFrame:
    """Stage the four small feeds from their landed files and report rows written per table.

    CSV feeds are read with a header and doubled-quote escaping; airports are
    picked by header name, so the feed may carry more columns. Empty fields
    become null and the code 'NA' stays text.
    """
    airports = read_csv_by_name(spark, airports_csv, AIRPORTS_PICKED)
    stage = pipeline.Feeds(
        flights=None,
        airports=airports,
        cases=read_csv_feed(spark, cases_csv, CASES_RAW),
        vaccinations=read_json_document(spark, vaccinations_json, VACCINATIONS_RAW),
        countries=read_csv_feed(spark, countries_csv, COUNTRIES_RAW),
    )
    pipeline.stage_feeds(stage, wh)
    tables = ["airports_staging", "covid_staging", "vaccination_staging", "countries_staging"]
    return pipeline.row_counts(spark, wh, tables)


def stage_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the airport list: six columns picked by name, empty text as null."""
    wh = new_warehouse(spark, "stage_airports")
    wh.overwrite("airports_staging", staged_airports(spark, data_dir))
    return wh.read("airports_staging")


STAGE_AIRPORTS_SQL = """
SELECT id, nullif(ident, '') AS code, nullif(type, '') AS type, nullif(name, '') AS name,
       nullif(iso_country, '') AS iso_country, nullif(municipality, '') AS municipality
FROM airports
"""

STAGE_FLIGHTS_SQL = """
SELECT callsign, icao24 AS transponder_id, registration AS aircraft_id, typecode AS aircraft_type,
       origin AS depart_airport_id, destination AS arrival_airport_id,
       firstseen AS depart_at, lastseen AS arrival_at
FROM flights WHERE destination IS NOT NULL
"""

STAGE_VACCINATIONS_SQL = """
SELECT e.date, e.total_vaccinations, e.people_vaccinated, e.total_vaccinations_per_hundred,
       e.people_vaccinated_per_hundred, e.daily_vaccinations, e.daily_vaccinations_per_million,
       e.daily_vaccinations_raw, e.people_fully_vaccinated, e.people_fully_vaccinated_per_hundred,
       country, iso_code
FROM (SELECT country, iso_code, unnest(data) AS e FROM vaccinations)
"""

STAGE_TWEETS_SQL = """
SELECT date, coalesce(array_to_string(list_filter(keywords, lambda k: k IS NOT NULL), ','), '') AS keywords,
       location.country AS country, tweet_id
FROM tweets WHERE location IS NOT NULL
"""

STAGE_FEEDS_SQL = """
SELECT 'airports_staging' AS table_name, count(*) AS row_count FROM airports
UNION ALL SELECT 'covid_staging', count(*) FROM case_reports
UNION ALL SELECT 'vaccination_staging', coalesce(sum(len(data)), 0) FROM vaccinations
UNION ALL SELECT 'countries_staging', count(*) FROM countries
"""

# ---------------------------------------------------------------- dimensions


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the country dimension from the country list."""
    wh = new_warehouse(spark, "dim_country")
    countries = staging.stage_countries(table(spark, data_dir, "countries"))
    wh.append("dim_country", dimensions.new_countries(countries, wh.read("dim_country")))
    return wh.read("dim_country")


def dim_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the airport dimension from the staged airport list."""
    wh = new_warehouse(spark, "dim_airport")
    wh.append("dim_airport", dimensions.new_airports(staged_airports(spark, data_dir), wh.read("dim_airport")))
    return wh.read("dim_airport")


def dim_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the airline dimension from codes in staged callsigns."""
    wh = new_warehouse(spark, "dim_airline")
    wh.append("dim_airline", dimensions.new_airlines(staged_flights(spark, data_dir), wh.read("dim_airline")))
    return wh.read("dim_airline")


DIM_COUNTRY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY iso2, name, iso3) AS INTEGER) AS id, name, iso2, iso3
FROM (SELECT DISTINCT name, alpha_2 AS iso2, alpha_3 AS iso3 FROM countries WHERE alpha_2 IS NOT NULL)
"""

DIM_AIRPORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY code, ref_id NULLS FIRST, type NULLS FIRST, name NULLS FIRST,
                                         municipality NULLS FIRST, country_iso2 NULLS FIRST) AS INTEGER) AS id,
       ref_id, code, type, name, municipality, country_iso2
FROM (SELECT DISTINCT id AS ref_id, nullif(ident, '') AS code, nullif(type, '') AS type, nullif(name, '') AS name,
             nullif(municipality, '') AS municipality, nullif(iso_country, '') AS country_iso2
      FROM airports WHERE nullif(ident, '') IS NOT NULL)
"""

DIM_AIRLINE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY code) AS INTEGER) AS id, code, 'TODO: Enrich' AS name
FROM (SELECT DISTINCT regexp_extract(callsign, '[A-Za-z]{3}', 0) AS code
      FROM flights WHERE destination IS NOT NULL AND callsign IS NOT NULL)
"""

# ---------------------------------------------------------------- facts


def fact_airport_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aircraft per day and known airport, written partitioned by month."""
    wh = new_warehouse(spark, "fact_airport_arrivals")
    wh.overwrite("f_airportarrivals", airport_arrivals(spark, data_dir))
    return wh.read("f_airportarrivals")


def fact_airline_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aircraft per day, airline and route, written partitioned by month."""
    wh = new_warehouse(spark, "fact_airline_flights")
    wh.overwrite("f_airlineflights", airline_flights(spark, data_dir))
    return wh.read("f_airlineflights")


def fact_country_covid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily case figures of known countries with same-day vaccination figures, written."""
    wh = new_warehouse(spark, "fact_country_covid")
    wh.overwrite("f_countrycovid", country_covid(spark, data_dir))
    return wh.read("f_countrycovid")


def fact_social_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct posts per day, country and supplied sentiment, written partitioned by month."""
    wh = new_warehouse(spark, "fact_social_daily")
    wh.overwrite("f_socialdaily", facts.fact_social_daily(table(spark, data_dir, "tweets")))
    return wh.read("f_socialdaily")


# Day key of a text timestamp, as the facts compute it.
_DAY_KEY = "TRY_CAST(replace(substr({c}, 1, 10), '-', '') AS INTEGER)"

FACT_AIRPORT_ARRIVALS_SQL = f"""
SELECT {_DAY_KEY.format(c="f.lastseen")} AS fk_date, a.iso_country AS country_iso2, a.code AS airport_code,
       CAST(count(DISTINCT f.icao24) AS INTEGER) AS nr_arrivals
FROM flights f
JOIN (SELECT DISTINCT nullif(ident, '') AS code, nullif(iso_country, '') AS iso_country FROM airports
      WHERE nullif(ident, '') IS NOT NULL AND nullif(iso_country, '') IS NOT NULL) a
  ON f.destination = a.code
WHERE {_DAY_KEY.format(c="f.lastseen")} IS NOT NULL
GROUP BY 1, 2, 3
"""

FACT_AIRLINE_FLIGHTS_SQL = f"""
SELECT {_DAY_KEY.format(c="lastseen")} AS fk_date, regexp_extract(callsign, '[A-Za-z]{{3}}', 0) AS airline_code,
       destination AS arrival_code, origin AS departure_code,
       CAST(count(DISTINCT icao24) AS INTEGER) AS nr_planes
FROM flights
WHERE destination IS NOT NULL AND callsign IS NOT NULL AND {_DAY_KEY.format(c="lastseen")} IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

COUNTRY_COVID_FIGURES_SQL = """
WITH cases AS (
  SELECT * FROM case_reports
  WHERE cumulative_cases > 0 AND country_code IN (SELECT alpha_2 FROM countries WHERE alpha_2 IS NOT NULL)
), vacc AS (
  SELECT k.alpha_2 AS v_iso2, e.date AS v_date, e.people_vaccinated, e.people_vaccinated_per_hundred,
         e.people_fully_vaccinated, e.people_fully_vaccinated_per_hundred
  FROM (SELECT iso_code, unnest(data) AS e FROM vaccinations) v
  JOIN (SELECT DISTINCT alpha_2, alpha_3 FROM countries WHERE alpha_3 IS NOT NULL AND alpha_2 IS NOT NULL) k
    ON v.iso_code = k.alpha_3
)
SELECT TRY_CAST(replace(c.date_reported, '-', '') AS INTEGER) AS fk_date, c.country_code AS country_iso2,
       CAST(c.new_cases AS INTEGER) AS new_cases, CAST(c.cumulative_cases AS INTEGER) AS cumulative_cases,
       CAST(c.new_deaths AS INTEGER) AS new_deaths, CAST(c.cumulative_deaths AS INTEGER) AS cumulative_deaths,
       CAST(round(v.people_vaccinated) AS BIGINT) AS people_vaccinated, v.people_vaccinated_per_hundred,
       CAST(round(v.people_fully_vaccinated) AS BIGINT) AS people_fully_vaccinated,
       v.people_fully_vaccinated_per_hundred
FROM cases c LEFT JOIN vacc v ON c.country_code = v.v_iso2 AND c.date_reported = v.v_date
"""

FACT_COUNTRY_COVID_SQL = f"""
SELECT * REPLACE (TRY_CAST(people_vaccinated AS INTEGER) AS people_vaccinated,
                  TRY_CAST(people_fully_vaccinated AS INTEGER) AS people_fully_vaccinated)
FROM ({COUNTRY_COVID_FIGURES_SQL})
"""

FACT_SOCIAL_DAILY_SQL = """
SELECT TRY_CAST(replace(date, '-', '') AS INTEGER) AS fk_date, upper(trim(location.country)) AS country_iso2,
       sentiment, count(DISTINCT tweet_id) AS n_posts
FROM tweets
WHERE location IS NOT NULL AND date IS NOT NULL AND TRY_CAST(replace(date, '-', '') AS INTEGER) IS NOT NULL
GROUP BY 1, 2, 3
"""

# ---------------------------------------------------------------- gates


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the tables of a first load in load order; raises on the first empty one."""
    wh = new_warehouse(spark, "check_not_empty")
    pipeline.build_warehouse(spark, feeds(spark, data_dir), wh)
    gated = [
        "flights_staging",
        "covid_staging",
        "vaccination_staging",
        "dim_country",
        "dim_airport",
        "dim_airline",
        "f_airportarrivals",
        "f_airlineflights",
        "f_countrycovid",
    ]
    return quality.check_not_empty(spark, [(t, wh.read(t)) for t in gated])


def _first_load_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three keyed dimensions of a first load, computed without writing."""
    return {
        "dim_country": dimensions.new_countries(
            staging.stage_countries(table(spark, data_dir, "countries")), _empty(spark, DIM_COUNTRY)
        ),
        "dim_airport": dimensions.new_airports(staged_airports(spark, data_dir), _empty(spark, DIM_AIRPORT)),
        "dim_airline": dimensions.new_airlines(staged_flights(spark, data_dir), _empty(spark, DIM_AIRLINE)),
    }


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated keys of the three dimensions after a first load; raises if there are any."""
    dims = _first_load_dimensions(spark, data_dir)
    return quality.check_unique_keys(
        [
            ("dim_country", dims["dim_country"], "iso2"),
            ("dim_airport", dims["dim_airport"], "code"),
            ("dim_airline", dims["dim_airline"], "code"),
        ]
    )


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL and width violations of every constrained table of a first load."""
    dims = _first_load_dimensions(spark, data_dir)
    built = {
        "airports_staging": staged_airports(spark, data_dir),
        "countries_staging": staging.stage_countries(table(spark, data_dir, "countries")),
        **dims,
        "f_airportarrivals": airport_arrivals(spark, data_dir),
        "f_airlineflights": airline_flights(spark, data_dir),
        "f_countrycovid": country_covid(spark, data_dir),
    }
    reports = [quality.constraint_report(name, built[name], WAREHOUSE_SPEC[name]) for name in WAREHOUSE_SPEC]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# ---------------------------------------------------------------- the load


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole monthly load into an empty warehouse; rows per table."""
    wh = new_warehouse(spark, "build_warehouse")
    return pipeline.build_warehouse(spark, feeds(spark, data_dir), wh)


def resume_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load stopped after the dimension gate, then started again; rows per table."""
    wh = new_warehouse(spark, "resume_warehouse_build")
    pipeline.build_warehouse(spark, feeds(spark, data_dir), wh, stop_after="dimension_gate", load="first")
    return pipeline.build_warehouse(spark, feeds(spark, data_dir), wh, load="first")


def stage_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the four small feeds from the landed tables; rows written per table."""
    wh = new_warehouse(spark, "stage_feeds")
    pipeline.stage_feeds(feeds(spark, data_dir), wh)
    return pipeline.row_counts(
        spark, wh, ["airports_staging", "covid_staging", "vaccination_staging", "countries_staging"]
    )


def stage_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the nested vaccination table into staged rows."""
    wh = new_warehouse(spark, "stage_vaccinations")
    wh.overwrite("vaccination_staging", staging.stage_vaccinations(table(spark, data_dir, "vaccinations")))
    return wh.read("vaccination_staging")



# ---------------------------------------------------------------- run metadata


def run_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two monthly loads into one warehouse (a first load, then a rerun), with the run log.

    The log holds one row per table write: run_id, table_name, action,
    loaded_at and rows_received. On the rerun the dimensions receive no rows
    and the facts are replaced with the same rows.
    """
    wh = new_warehouse(spark, "run_audit_log")
    log = None
    for run_id in ("load-1", "load-2"):
        pipeline.build_warehouse(spark, feeds(spark, data_dir), wh)
        log = wh.write_run_log(run_id)
    return log


# ---------------------------------------------------------------- DuckDB statements of the gates and the load

STAGE_COUNTRIES_SQL = "SELECT name, alpha_2, alpha_3 FROM countries"

# Each warehouse table of a first load, as DuckDB computes it from the landed tables.
TABLE_SQL = {
    "flights_staging": STAGE_FLIGHTS_SQL,
    "airports_staging": STAGE_AIRPORTS_SQL,
    "covid_staging": "SELECT * FROM case_reports",
    "vaccination_staging": STAGE_VACCINATIONS_SQL,
    "countries_staging": STAGE_COUNTRIES_SQL,
    "v_dim_date": "SELECT * FROM range(5476)",
    "dim_country": DIM_COUNTRY_SQL,
    "dim_airport": DIM_AIRPORT_SQL,
    "dim_airline": DIM_AIRLINE_SQL,
    "f_airportarrivals": FACT_AIRPORT_ARRIVALS_SQL,
    "f_airlineflights": FACT_AIRLINE_FLIGHTS_SQL,
    "f_countrycovid": FACT_COUNTRY_COVID_SQL,
}


def _counts_sql(tables: list[str], with_passed: bool = False) -> str:
    passed = ", count(*) > 0 AS passed" if with_passed else ""
    return "\nUNION ALL\n".join(
        f"SELECT '{t}' AS table_name, count(*) AS row_count{passed} FROM ({TABLE_SQL[t]})" for t in tables
    )


BUILD_WAREHOUSE_SQL = _counts_sql(pipeline.ALL_TABLES)

RESUME_WAREHOUSE_BUILD_SQL = BUILD_WAREHOUSE_SQL

CHECK_NOT_EMPTY_SQL = _counts_sql(
    [
        "flights_staging",
        "covid_staging",
        "vaccination_staging",
        "dim_country",
        "dim_airport",
        "dim_airline",
        "f_airportarrivals",
        "f_airlineflights",
        "f_countrycovid",
    ],
    with_passed=True,
)

CHECK_UNIQUE_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences "
    f"FROM ({TABLE_SQL[t]}) GROUP BY {k} HAVING count(*) > 1"
    for t, k in (("dim_country", "iso2"), ("dim_airport", "code"), ("dim_airline", "code"))
)


def _constraint_sql(table: str, column: str, width: int | None, not_null: bool) -> str:
    nulls = f"count(*) FILTER (WHERE {column} IS NULL)" if not_null else "0"
    wide = f"count(*) FILTER (WHERE strlen(CAST({column} AS VARCHAR)) > {width})" if width is not None else "0"
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({nulls} AS BIGINT) AS null_violations, "
        f"CAST({wide} AS BIGINT) AS width_violations FROM ({TABLE_SQL[table]})"
    )


CHECK_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    _constraint_sql(t, c, w, nn) for t, spec in WAREHOUSE_SPEC.items() for c, (w, nn) in spec.items()
)
