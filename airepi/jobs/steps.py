"""Single steps of the load run on their own over the whole landed tables.

Each job exposes one step of the model (a projection, a filter, a join, an
aggregate, a sort, a write) so that a load can be inspected step by step and
each step can be checked on its own.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airepi import functions as fn
from airepi.jobs.common import (
    country_covid,
    country_covid_figures,
    new_warehouse,
    staged_airports,
    staged_flights,
    table,
)
from airepi.jobs.model import (
    COUNTRY_COVID_FIGURES_SQL,
    FACT_AIRPORT_ARRIVALS_SQL,
    FACT_COUNTRY_COVID_SQL,
    STAGE_AIRPORTS_SQL,
    STAGE_FLIGHTS_SQL,
    STAGE_VACCINATIONS_SQL,
)
from airepi.operators import relational
from airepi.operators.relational import assign_ids
from airepi.plans import dimensions, facts, pipeline, staging
from airepi.plans.facts import known_airports, vaccinations_by_iso2, with_arrival_day
from airepi.sources.sinks import write_parquet

DEFAULT_COUNTRY = "NA"

# ---------------------------------------------------------------- projections and filters


def country_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country code list as (name, alpha_2, alpha_3); 'NA' is a code."""
    return staging.stage_countries(table(spark, data_dir, "countries"))


def project_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every flight with eight columns renamed to the staging names (no row filter)."""
    return table(spark, data_dir, "flights").select(
        *[F.col(src).alias(dst) for src, dst in staging.FLIGHT_RENAMES]
    )


def project_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six staged airport columns picked by name, empty text as null."""
    return staged_airports(spark, data_dir)


def project_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post with its location's country lifted beside date, keywords and tweet_id."""
    return table(spark, data_dir, "tweets").select(
        "date", "keywords", F.col("location.country").alias("country"), "tweet_id"
    )


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per vaccination report element, with the country and code repeated."""
    return staging.stage_vaccinations(table(spark, data_dir, "vaccinations"))


def project_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct airline codes of staged callsigns beside the placeholder airline name."""
    return dimensions.airline_codes(staged_flights(spark, data_dir)).withColumn(
        "name", F.lit(dimensions.AIRLINE_PLACEHOLDER_NAME)
    )


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights that have a destination, all columns."""
    return table(spark, data_dir, "flights").where(F.col("destination").isNotNull())


def filter_struct_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose location is present (its country may still be null)."""
    return table(spark, data_dir, "tweets").where(F.col("location").isNotNull())


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case reports with a positive running total and a country code."""
    return table(spark, data_dir, "case_reports").where(
        (F.col("cumulative_cases") > 0) & F.col("country_code").isNotNull()
    )


def filter_equals(spark: SparkSession, data_dir: str, iso2: str = DEFAULT_COUNTRY) -> DataFrame:
    """Case reports of one country, selected by the exact name the country list gives it."""
    countries = table(spark, data_dir, "countries")
    names = countries.where(F.col("alpha_2") == iso2).select(F.col("name").alias("_name")).distinct()
    cases = table(spark, data_dir, "case_reports")
    return cases.join(names, cases["country"] == names["_name"], "left_semi")


def filter_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged flights with a callsign, filtered on the day key and airline code derived from them."""
    derived = staged_flights(spark, data_dir).select(
        fn.date_key_from_timestamp("arrival_at").alias("fk_date"),
        fn.airline_code("callsign").alias("airline_code"),
        "arrival_airport_id",
        "depart_airport_id",
        "transponder_id",
    )
    return derived.where(F.col("fk_date").isNotNull() & F.col("airline_code").isNotNull())


# ---------------------------------------------------------------- joins


def join_flights_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged flights to known airports with the airport's country (an inner join)."""
    flights = with_arrival_day(staged_flights(spark, data_dir)).select(
        "fk_date", "arrival_airport_id", "transponder_id"
    )
    airports = known_airports(staged_airports(spark, data_dir)).select(
        F.col("code").alias("arrival_airport_id"), F.col("iso_country").alias("country_iso2")
    )
    return flights.join(airports, "arrival_airport_id")


def join_cases_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case reports whose code is in the country list, with the three-letter code added."""
    codes = table(spark, data_dir, "countries").where(F.col("alpha_2").isNotNull()).select("alpha_2", "alpha_3")
    cases = table(spark, data_dir, "case_reports")
    return cases.join(codes, cases["country_code"] == codes["alpha_2"]).drop("alpha_2")


def join_vaccinations_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged vaccination rows with their two-letter code; unresolved codes keep a null."""
    return vaccinations_by_iso2(
        staging.stage_vaccinations(table(spark, data_dir, "vaccinations")),
        staging.stage_countries(table(spark, data_dir, "countries")),
    )


def join_cases_vaccinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country fact's rows: known countries' case reports with same-day vaccination figures."""
    return country_covid_figures(spark, data_dir)


def anti_join_new_keys(spark: SparkSession, data_dir: str, since: str = "2021-01-01") -> DataFrame:
    """Airline codes first seen in flights arriving on or after ``since`` (keys new to the dimension)."""
    flights = staged_flights(spark, data_dir)
    earlier = dimensions.airline_codes(flights.where(F.col("arrival_at") < since))
    later = dimensions.airline_codes(flights.where(F.col("arrival_at") >= since))
    return relational.anti_join_new_keys(later, earlier, "code")


# ---------------------------------------------------------------- aggregates, numbering, sorts


def count_distinct_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct aircraft per arrival airport code and day over all staged flights."""
    flights = with_arrival_day(staged_flights(spark, data_dir))
    return relational.count_distinct_by(flights, ["arrival_airport_id", "fk_date"], "transponder_id", "aircraft")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight rows with whole-row repeats removed."""
    return table(spark, data_dir, "flights").distinct()


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the landed tables, in one job."""
    names = ["flights", "airports", "countries", "case_reports", "vaccinations", "tweets", "file_manifest", "load_ledger"]
    parts = [table(spark, data_dir, n).agg(F.lit(n).alias("table_name"), F.count(F.lit(1)).alias("row_count")) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def callsign_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged callsign (null as one group) with its distinct count and row frequency."""
    return staged_flights(spark, data_dir).groupBy("callsign").agg(
        F.count_distinct("callsign").alias("n_distinct"), F.count(F.lit(1)).alias("n_rows")
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (callsign, aircraft, destination, arrival time) records numbered 1..n in that order."""
    cols = ["callsign", "icao24", "destination", "lastseen"]
    records = table(spark, data_dir, "flights").select(*cols).distinct()
    return assign_ids(records, cols, "id", 0).select("id", *cols)


def sort_ascending(spark: SparkSession, data_dir: str, iso2: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's daily new cases in date order."""
    rows = country_covid(spark, data_dir).where(F.col("country_iso2") == iso2)
    return rows.groupBy("fk_date").agg(F.sum("new_cases").cast("bigint").alias("new_cases")).orderBy(F.asc("fk_date"))


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country fact, newest day first."""
    return country_covid_figures(spark, data_dir).orderBy(F.desc("fk_date"), "country_iso2")


# ---------------------------------------------------------------- tables, views, writes


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the warehouse tables twice around a country load: existing data is left alone."""
    wh = new_warehouse(spark, "create_tables")
    wh.create_tables()
    wh.append("dim_country", dimensions.new_countries(staging.stage_countries(table(spark, data_dir, "countries")),
                                                      wh.read("dim_country")))
    wh.create_tables()
    return pipeline.row_counts(spark, wh, pipeline.ALL_TABLES)


def create_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport arrivals fact published as the temporary view ``f_airportarrivals``."""
    flights, airports = staged_flights(spark, data_dir), staged_airports(spark, data_dir)
    facts.fact_airport_arrivals(flights, airports).createOrReplaceTempView("f_airportarrivals")
    return spark.table("f_airportarrivals")


def sink_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage flights to Parquet twice at one path: the second write replaces the first."""
    path = f"{new_warehouse(spark, 'sink_parquet').root}/flights_staging"
    write_parquet(staged_flights(spark, data_dir), path)
    write_parquet(staged_flights(spark, data_dir), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- column functions over whole tables


def airline_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct staged callsign with the airline code derived from it and its row count."""
    return (
        staged_flights(spark, data_dir)
        .where(F.col("callsign").isNotNull())
        .groupBy("callsign")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("callsign", fn.airline_code("callsign").alias("airline_code"), "n_rows")
    )


def date_key_from_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged flights per arrival day key (text timestamp to yyyyMMdd); no arrival time is one group."""
    return (
        staged_flights(spark, data_dir)
        .groupBy(fn.date_key_from_timestamp("arrival_at").alias("fk_date"))
        .agg(F.count(F.lit(1)).alias("flights"))
    )


def date_key_from_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case reports per report day key (yyyy-MM-dd text to yyyyMMdd)."""
    return (
        table(spark, data_dir, "case_reports")
        .groupBy(fn.date_key_from_date("date_reported").alias("fk_date"))
        .agg(F.count(F.lit(1)).alias("reports"))
    )


def join_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's keywords joined into one text (nulls skipped, no list gives '')."""
    return table(spark, data_dir, "tweets").select("tweet_id", fn.join_keywords("keywords").alias("keywords"))


def narrow_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vaccination head counts rounded to whole people, per report element, those of the whole world included."""
    staged = staging.stage_vaccinations(table(spark, data_dir, "vaccinations"))
    return staged.select(
        "iso_code",
        "date",
        fn.whole_number("people_vaccinated").alias("people_vaccinated"),
        fn.whole_number("people_fully_vaccinated").alias("people_fully_vaccinated"),
    )


# ---------------------------------------------------------------- calendar functions over the reported days


def _calendar(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Calendar columns of every day with a case report."""
    days = table(spark, data_dir, "case_reports").select(F.to_date("date_reported").alias("full_date")).distinct()
    return dimensions.calendar_columns(days).withColumn("month_day_number", F.day("full_date")).select("date_id", *columns)


def date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, day of year, quarter, month and day of month of each day."""
    return _calendar(
        spark, data_dir, "year_number", "year_day_number", "qtr_number", "month_number", "month_day_number"
    )


def iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO week number of each day, beside its calendar year."""
    return _calendar(spark, data_dir, "year_number", "year_week_number")


def date_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full English month and day names of each day."""
    return _calendar(spark, data_dir, "month_name", "day_name")


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of week of each day, Sunday = 1 to Saturday = 7."""
    return _calendar(spark, data_dir, "week_day_number")


def is_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday flag of each day: 0 on Saturday and Sunday, else 1."""
    return _calendar(spark, data_dir, "day_is_weekday")


def is_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end flag of each day: 1 on the last day of its month."""
    return _calendar(spark, data_dir, "day_is_last_of_month")


def coalesce_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every country-day with a case report or a vaccination report, keys taken from either side.

    Daily new cases of listed countries and the largest people_vaccinated
    reported that day are joined in full, so vaccination-only days appear too.
    """
    countries = staging.stage_countries(table(spark, data_dir, "countries"))
    cases = table(spark, data_dir, "case_reports")
    known = countries.where(F.col("alpha_2").isNotNull()).select("alpha_2").distinct()
    daily_cases = (
        cases.join(known, cases["country_code"] == known["alpha_2"], "left_semi")
        .groupBy(F.col("country_code").alias("c_iso2"), F.col("date_reported").alias("c_date"))
        .agg(F.sum("new_cases").cast("bigint").alias("new_cases"))
    )
    vacc = (
        vaccinations_by_iso2(staging.stage_vaccinations(table(spark, data_dir, "vaccinations")), countries)
        .where(F.col("alpha_2").isNotNull())
        .groupBy(F.col("alpha_2").alias("v_iso2"), F.col("date").alias("v_date"))
        .agg(F.max("people_vaccinated").alias("people_vaccinated"))
    )
    joined = daily_cases.join(
        vacc, (daily_cases["c_iso2"] == vacc["v_iso2"]) & (daily_cases["c_date"] == vacc["v_date"]), "full"
    )
    return joined.select(
        fn.date_key_from_date(F.coalesce("c_date", "v_date")).alias("fk_date"),
        F.coalesce("c_iso2", "v_iso2").alias("country_iso2"),
        "new_cases",
        fn.whole_number("people_vaccinated").alias("people_vaccinated"),
    )


# ---------------------------------------------------------------- DuckDB statements of the results

COUNTRY_LOOKUP_SQL = "SELECT name, alpha_2, alpha_3 FROM countries"

PROJECT_FLIGHTS_SQL = STAGE_FLIGHTS_SQL.replace("WHERE destination IS NOT NULL", "")

PROJECT_AIRPORTS_SQL = STAGE_AIRPORTS_SQL

PROJECT_NESTED_SQL = "SELECT date, keywords, location.country AS country, tweet_id FROM tweets"

FLATTEN_RECORDS_SQL = STAGE_VACCINATIONS_SQL

PROJECT_LITERAL_SQL = """
SELECT DISTINCT regexp_extract(callsign, '[A-Za-z]{3}', 0) AS code, 'TODO: Enrich' AS name
FROM flights WHERE destination IS NOT NULL AND callsign IS NOT NULL
"""

FILTER_NOT_NULL_SQL = "SELECT * FROM flights WHERE destination IS NOT NULL"

FILTER_STRUCT_NOT_NULL_SQL = "SELECT * FROM tweets WHERE location IS NOT NULL"

FILTER_POSITIVE_SQL = "SELECT * FROM case_reports WHERE cumulative_cases > 0 AND country_code IS NOT NULL"

FILTER_EQUALS_SQL = "SELECT * FROM case_reports WHERE country IN (SELECT name FROM countries WHERE alpha_2 = 'NA')"

_DAY = "TRY_CAST(replace(substr(lastseen, 1, 10), '-', '') AS INTEGER)"

FILTER_DERIVED_SQL = f"""
SELECT {_DAY} AS fk_date, regexp_extract(callsign, '[A-Za-z]{{3}}', 0) AS airline_code,
       destination AS arrival_airport_id, origin AS depart_airport_id, icao24 AS transponder_id
FROM flights WHERE destination IS NOT NULL AND callsign IS NOT NULL AND {_DAY} IS NOT NULL
"""

JOIN_FLIGHTS_AIRPORTS_SQL = f"""
SELECT f.destination AS arrival_airport_id, {_DAY} AS fk_date, f.icao24 AS transponder_id, a.iso AS country_iso2
FROM flights f
JOIN (SELECT DISTINCT nullif(ident, '') AS code, nullif(iso_country, '') AS iso FROM airports
      WHERE nullif(ident, '') IS NOT NULL AND nullif(iso_country, '') IS NOT NULL) a ON f.destination = a.code
WHERE {_DAY} IS NOT NULL
"""

JOIN_CASES_COUNTRIES_SQL = """
SELECT c.*, k.alpha_3 FROM case_reports c JOIN countries k ON c.country_code = k.alpha_2
"""

JOIN_VACCINATIONS_COUNTRIES_SQL = f"""
SELECT v.*, k.alpha_2 FROM ({STAGE_VACCINATIONS_SQL}) v
LEFT JOIN (SELECT DISTINCT alpha_2, alpha_3 FROM countries WHERE alpha_3 IS NOT NULL) k ON v.iso_code = k.alpha_3
"""

JOIN_CASES_VACCINATIONS_SQL = COUNTRY_COVID_FIGURES_SQL

_CODES = "SELECT DISTINCT regexp_extract(callsign, '[A-Za-z]{{3}}', 0) AS code FROM flights " \
         "WHERE destination IS NOT NULL AND callsign IS NOT NULL AND lastseen {cmp} '2021-01-01'"

ANTI_JOIN_NEW_KEYS_SQL = (
    f"SELECT code FROM ({_CODES.format(cmp='>=')}) WHERE code NOT IN ({_CODES.format(cmp='<')})"
)

COUNT_DISTINCT_BY_SQL = f"""
SELECT destination AS arrival_airport_id, {_DAY} AS fk_date, count(DISTINCT icao24) AS aircraft
FROM flights WHERE destination IS NOT NULL AND {_DAY} IS NOT NULL GROUP BY 1, 2
"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM flights"

COUNT_ROWS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}"
    for t in ["flights", "airports", "countries", "case_reports", "vaccinations", "tweets", "file_manifest", "load_ledger"]
)

CALLSIGN_PROFILE_SQL = f"""
SELECT callsign, count(DISTINCT callsign) AS n_distinct, count(*) AS n_rows FROM ({STAGE_FLIGHTS_SQL}) GROUP BY callsign
"""

SURROGATE_KEYS_SQL = """
SELECT row_number() OVER (ORDER BY callsign NULLS FIRST, icao24 NULLS FIRST, destination NULLS FIRST,
                                   lastseen NULLS FIRST) AS id, callsign, icao24, destination, lastseen
FROM (SELECT DISTINCT callsign, icao24, destination, lastseen FROM flights)
"""

SORT_ASCENDING_SQL = f"""
SELECT fk_date, CAST(sum(new_cases) AS BIGINT) AS new_cases FROM ({FACT_COUNTRY_COVID_SQL})
WHERE country_iso2 = 'NA' GROUP BY 1
"""

SORT_DESCENDING_SQL = COUNTRY_COVID_FIGURES_SQL

REPORTED_DAYS_SQL = """
WITH days AS (
  SELECT DISTINCT CAST(date_reported AS DATE) AS d FROM case_reports
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS full_date, CAST(year(d) AS INTEGER) AS year_number,
       CAST(weekofyear(d) AS INTEGER) AS year_week_number, CAST(dayofyear(d) AS INTEGER) AS year_day_number,
       CAST(quarter(d) AS INTEGER) AS qtr_number, CAST(month(d) AS INTEGER) AS month_number,
       monthname(d) AS month_name, CAST(dayofweek(d) + 1 AS INTEGER) AS week_day_number, dayname(d) AS day_name,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 0 ELSE 1 END AS day_is_weekday,
       CASE WHEN d = last_day(d) THEN 1 ELSE 0 END AS day_is_last_of_month
FROM days
"""

CREATE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, "
    + ("(SELECT count(*) FROM (SELECT DISTINCT * FROM countries WHERE alpha_2 IS NOT NULL))" if t == "dim_country" else "0")
    + " AS row_count"
    for t in pipeline.ALL_TABLES
    if t != "v_dim_date"
) + "\nUNION ALL\nSELECT 'v_dim_date', 0"

CREATE_VIEW_SQL = FACT_AIRPORT_ARRIVALS_SQL

SINK_PARQUET_SQL = STAGE_FLIGHTS_SQL

AIRLINE_CODE_SQL = f"""
SELECT callsign, regexp_extract(callsign, '[A-Za-z]{{3}}', 0) AS airline_code, count(*) AS n_rows
FROM ({STAGE_FLIGHTS_SQL}) WHERE callsign IS NOT NULL GROUP BY callsign
"""

DATE_KEY_FROM_TIMESTAMP_SQL = f"""
SELECT TRY_CAST(replace(substr(arrival_at, 1, 10), '-', '') AS INTEGER) AS fk_date, count(*) AS flights
FROM ({STAGE_FLIGHTS_SQL}) GROUP BY 1
"""

DATE_KEY_FROM_DATE_SQL = """
SELECT TRY_CAST(replace(date_reported, '-', '') AS INTEGER) AS fk_date, count(*) AS reports FROM case_reports GROUP BY 1
"""

JOIN_KEYWORDS_SQL = """
SELECT tweet_id, coalesce(array_to_string(list_filter(keywords, lambda k: k IS NOT NULL), ','), '') AS keywords
FROM tweets
"""

NARROW_TO_INT_SQL = f"""
SELECT iso_code, date, CAST(round(people_vaccinated) AS BIGINT) AS people_vaccinated,
       CAST(round(people_fully_vaccinated) AS BIGINT) AS people_fully_vaccinated
FROM ({STAGE_VACCINATIONS_SQL})
"""

DATE_PARTS_SQL = f"SELECT date_id, year_number, year_day_number, qtr_number, month_number, date_id % 100 AS month_day_number FROM ({REPORTED_DAYS_SQL})"
ISO_WEEK_SQL = f"SELECT date_id, year_number, year_week_number FROM ({REPORTED_DAYS_SQL})"
DATE_NAMES_SQL = f"SELECT date_id, month_name, day_name FROM ({REPORTED_DAYS_SQL})"
DAY_OF_WEEK_SQL = f"SELECT date_id, week_day_number FROM ({REPORTED_DAYS_SQL})"
IS_WEEKDAY_SQL = f"SELECT date_id, day_is_weekday FROM ({REPORTED_DAYS_SQL})"
IS_MONTH_END_SQL = f"SELECT date_id, day_is_last_of_month FROM ({REPORTED_DAYS_SQL})"

COALESCE_KEYS_SQL = f"""
WITH c AS (
  SELECT country_code AS iso2, date_reported AS d, CAST(sum(new_cases) AS BIGINT) AS new_cases FROM case_reports
  WHERE country_code IN (SELECT alpha_2 FROM countries WHERE alpha_2 IS NOT NULL) GROUP BY 1, 2
), v AS (
  SELECT alpha_2 AS iso2, date AS d, max(people_vaccinated) AS pv FROM ({JOIN_VACCINATIONS_COUNTRIES_SQL})
  WHERE alpha_2 IS NOT NULL GROUP BY 1, 2
)
SELECT TRY_CAST(replace(coalesce(c.d, v.d), '-', '') AS INTEGER) AS fk_date, coalesce(c.iso2, v.iso2) AS country_iso2,
       c.new_cases, CAST(round(v.pv) AS BIGINT) AS people_vaccinated
FROM c FULL JOIN v ON c.iso2 = v.iso2 AND c.d = v.d
"""
