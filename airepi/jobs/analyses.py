"""Analysis jobs over the facts: daily series, comparisons with 2019, correlations.

The facts are computed from the landed tables inside each job's plan; in a
warehouse they would be read from the stored fact tables instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airepi.jobs.common import (
    airline_flights,
    airport_arrivals,
    country_covid,
    country_covid_figures,
    staged_flights,
    table,
)
from airepi.jobs.model import (
    COUNTRY_COVID_FIGURES_SQL,
    FACT_AIRLINE_FLIGHTS_SQL,
    FACT_AIRPORT_ARRIVALS_SQL,
    FACT_COUNTRY_COVID_SQL,
)
from airepi.plans import analyses, dimensions, facts, models, staging
from airepi.session import shared_dir

# The country the single-country reports look at by default (Namibia's code, a real code).
DEFAULT_COUNTRY = "NA"


def country_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily arrivals per country."""
    return analyses.country_arrivals(airport_arrivals(spark, data_dir))


def airline_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity per airline."""
    return analyses.airline_daily(airline_flights(spark, data_dir))


def world_cases_vs_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide daily new cases beside worldwide daily arrivals."""
    return analyses.world_cases_vs_flights(country_covid(spark, data_dir), airport_arrivals(spark, data_dir))


def world_cases_vs_vaccination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worldwide daily new cases beside people vaccinated, carried forward per country."""
    return analyses.world_cases_vs_vaccination(country_covid_figures(spark, data_dir))


def country_vaccination(spark: SparkSession, data_dir: str, iso2: str = DEFAULT_COUNTRY) -> DataFrame:
    """One country's daily vaccination shares beside its new cases."""
    return analyses.country_vaccination(country_covid(spark, data_dir), dimensions.dim_date(spark), iso2)


def country_cases(spark: SparkSession, data_dir: str, iso2: str = DEFAULT_COUNTRY, grain: str = "month") -> DataFrame:
    """One country's new cases and deaths per calendar period."""
    return analyses.country_cases(country_covid(spark, data_dir), dimensions.dim_date(spark), iso2, grain)


def airline_vs_cases(spark: SparkSession, data_dir: str, iso2: str = DEFAULT_COUNTRY) -> DataFrame:
    """The busiest airline's daily activity beside one country's daily new cases."""
    shared_dir(spark)
    daily = analyses.airline_daily(airline_flights(spark, data_dir)).checkpoint(eager=True)
    return analyses.airline_vs_cases(daily, country_covid(spark, data_dir), analyses.busiest_airline(daily), iso2)


def cases_arrivals_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the correlation of daily new cases with daily arrivals."""
    return analyses.cases_arrivals_correlation(airport_arrivals(spark, data_dir), country_covid(spark, data_dir))


def arrivals_cases_lag_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, the lag (0 to 21 days) at which arrivals best predict new cases."""
    return analyses.arrivals_cases_lag_scan(airport_arrivals(spark, data_dir), country_covid(spark, data_dir))


def cases_on_arrivals_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per country, a line predicting new cases two weeks later from daily arrivals."""
    return analyses.cases_on_arrivals_regression(airport_arrivals(spark, data_dir), country_covid(spark, data_dir))


def arrivals_vs_2019(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly arrivals per country in 2020 and 2021 against 2019."""
    return analyses.arrivals_vs_2019(airport_arrivals(spark, data_dir))


def airline_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly activity per airline in 2020 and 2021 against 2019."""
    return analyses.airline_recovery(airline_flights(spark, data_dir))


def busiest_airports_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest airports of each month."""
    return analyses.busiest_airports_monthly(airport_arrivals(spark, data_dir))


def rolling_cases_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day mean of new cases per country and day."""
    return analyses.rolling_cases_7day(country_covid(spark, data_dir))


def vaccination_daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free daily people vaccinated per country."""
    return analyses.vaccination_daily_filled(
        staging.stage_vaccinations(table(spark, data_dir, "vaccinations")), table(spark, data_dir, "countries")
    )


def flights_of_month(spark: SparkSession, data_dir: str, month: int) -> DataFrame:
    """The airline flights fact of one month (yyyyMM), reading only that month's flights."""
    first = dt.date(month // 100, month % 100, 1)
    after = (first + dt.timedelta(days=31)).replace(day=1)
    # Times are ISO text, so this range reaches the scan of the raw flights.
    in_month = staged_flights(spark, data_dir).where(F.col("arrival_at").between(str(first), str(after)))
    return facts.fact_airline_flights(in_month)


def route_network_rank(spark: SparkSession, data_dir: str, month: int = 202106) -> DataFrame:
    """Airports ranked by weighted PageRank in one month's route network."""
    return analyses.route_network_rank(flights_of_month(spark, data_dir, month), month)


def tweet_keyword_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per day and normalised keyword."""
    return analyses.tweet_keyword_daily(table(spark, data_dir, "tweets"))


def tweets_vs_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts beside new cases per country and day."""
    return analyses.tweets_vs_cases(
        facts.fact_social_daily(table(spark, data_dir, "tweets")), country_covid(spark, data_dir)
    )


def tweet_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment learned from keywords and language, predicted for every distinct post."""
    return models.sentiment_model(table(spark, data_dir, "tweets"))


def arrivals_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's daily arrivals per airport, forecast from the last weeks of history."""
    return models.forecast_arrivals(airport_arrivals(spark, data_dir))


def forecast_backtest(spark: SparkSession, data_dir: str, month: int = 202111) -> DataFrame:
    """Error of the arrivals forecast for a known month, beside a weekday-mean baseline."""
    return models.forecast_backtest(airport_arrivals(spark, data_dir), month)


# ---------------------------------------------------------------- DuckDB statements of the results

_FACTS = f"""
WITH fa AS ({FACT_AIRPORT_ARRIVALS_SQL}),
ff AS ({FACT_AIRLINE_FLIGHTS_SQL}),
fc AS ({FACT_COUNTRY_COVID_SQL}),
x AS (SELECT country_iso2, fk_date, CAST(sum(nr_arrivals) AS BIGINT) AS arrivals FROM fa GROUP BY 1, 2),
y AS (SELECT country_iso2, fk_date, CAST(sum(new_cases) AS BIGINT) AS nc FROM fc GROUP BY 1, 2)
"""


def _day(c: str) -> str:
    return f"CAST(strptime(CAST({c} AS VARCHAR), '%Y%m%d') AS DATE)"


COUNTRY_ARRIVALS_SQL = _FACTS + "SELECT country_iso2, fk_date, arrivals FROM x"

AIRLINE_DAILY_SQL = _FACTS + (
    "SELECT airline_code, fk_date, CAST(sum(nr_planes) AS BIGINT) AS planes FROM ff GROUP BY 1, 2"
)

WORLD_CASES_VS_FLIGHTS_SQL = _FACTS + """,
c AS (SELECT fk_date, CAST(sum(new_cases) AS BIGINT) AS new_cases FROM fc GROUP BY 1),
a AS (SELECT fk_date, CAST(sum(nr_arrivals) AS BIGINT) AS arrivals FROM fa GROUP BY 1)
SELECT coalesce(c.fk_date, a.fk_date) AS fk_date, c.new_cases, a.arrivals FROM c FULL JOIN a ON c.fk_date = a.fk_date
"""

WORLD_CASES_VS_VACCINATION_SQL = _FACTS + f""",
days AS (SELECT fk_date, CAST(sum(new_cases) AS BIGINT) AS new_cases FROM fc GROUP BY 1),
pv AS (SELECT country_iso2, fk_date, max(people_vaccinated) AS pv FROM ({COUNTRY_COVID_FIGURES_SQL})
       WHERE people_vaccinated IS NOT NULL GROUP BY 1, 2),
carried AS (SELECT d.fk_date, p.country_iso2, arg_max(p.pv, p.fk_date) AS v
            FROM days d JOIN pv p ON p.fk_date <= d.fk_date GROUP BY 1, 2)
SELECT d.fk_date, d.new_cases, CAST(s.total AS BIGINT) AS people_vaccinated
FROM days d LEFT JOIN (SELECT fk_date, sum(v) AS total FROM carried GROUP BY 1) s ON d.fk_date = s.fk_date
"""

COUNTRY_VACCINATION_SQL = _FACTS + f"""
SELECT fk_date, {_day("fk_date")} AS full_date, new_cases, people_vaccinated_per_hundred,
       people_fully_vaccinated_per_hundred
FROM fc WHERE country_iso2 = 'NA' AND fk_date BETWEEN 20180101 AND 20321228
"""

COUNTRY_CASES_SQL = _FACTS + """
SELECT CAST(fk_date // 10000 AS INTEGER) AS year_number, CAST((fk_date // 100) % 100 AS INTEGER) AS month_number,
       CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths
FROM fc WHERE country_iso2 = 'NA' AND fk_date BETWEEN 20180101 AND 20321228 GROUP BY 1, 2
"""

AIRLINE_VS_CASES_SQL = _FACTS + """,
top AS (SELECT airline_code FROM ff WHERE airline_code <> '' GROUP BY 1
        ORDER BY sum(nr_planes) DESC, airline_code ASC LIMIT 1),
d AS (SELECT airline_code, fk_date, CAST(sum(nr_planes) AS BIGINT) AS planes FROM ff
      WHERE airline_code IN (SELECT airline_code FROM top) GROUP BY 1, 2),
k AS (SELECT fk_date, CAST(sum(new_cases) AS BIGINT) AS new_cases FROM fc WHERE country_iso2 = 'NA' GROUP BY 1)
SELECT d.fk_date, d.airline_code, d.planes, k.new_cases FROM d LEFT JOIN k ON d.fk_date = k.fk_date
"""

CASES_ARRIVALS_CORRELATION_SQL = _FACTS + """
SELECT x.country_iso2,
       CASE WHEN count(*) >= 2 AND stddev_samp(x.arrivals) > 0 AND stddev_samp(y.nc) > 0
            THEN corr(x.arrivals, y.nc) END AS r,
       count(*) AS days
FROM x JOIN y ON x.country_iso2 = y.country_iso2 AND x.fk_date = y.fk_date
GROUP BY 1
"""

ARRIVALS_CASES_LAG_SCAN_SQL = _FACTS + f""",
pairs AS (
  SELECT x.country_iso2, l.lag, x.arrivals, y.nc
  FROM x, range(0, 22) AS l(lag), y
  WHERE y.country_iso2 = x.country_iso2 AND {_day("y.fk_date")} = {_day("x.fk_date")} + CAST(l.lag AS INTEGER)
),
per AS (
  SELECT country_iso2, lag, corr(arrivals, nc) AS r, count(*) AS days FROM pairs GROUP BY 1, 2
  HAVING count(*) >= 3 AND stddev_samp(arrivals) > 0 AND stddev_samp(nc) > 0
)
SELECT country_iso2, CAST(lag AS INTEGER) AS best_lag, r, days FROM (
  SELECT *, row_number() OVER (PARTITION BY country_iso2 ORDER BY r DESC, lag ASC) AS rn FROM per
) WHERE rn = 1
"""

CASES_ON_ARRIVALS_REGRESSION_SQL = _FACTS + f""",
pairs AS (
  SELECT x.country_iso2, CAST(x.arrivals AS DOUBLE) AS xv, CAST(y.nc AS DOUBLE) AS yv
  FROM x JOIN y ON y.country_iso2 = x.country_iso2 AND {_day("y.fk_date")} = {_day("x.fk_date")} + 14
)
SELECT country_iso2, count(*) AS n,
       CASE WHEN count(*) >= 3 AND var_samp(xv) > 0 THEN regr_intercept(yv, xv) END AS intercept,
       CASE WHEN count(*) >= 3 AND var_samp(xv) > 0 THEN regr_slope(yv, xv) END AS slope,
       CASE WHEN count(*) >= 3 AND var_samp(xv) > 0 AND var_samp(yv) > 0 THEN regr_r2(yv, xv) END AS r2
FROM pairs GROUP BY 1
"""

ARRIVALS_VS_2019_SQL = _FACTS + """,
m AS (SELECT country_iso2, CAST(fk_date // 10000 AS INTEGER) AS year, CAST((fk_date // 100) % 100 AS INTEGER) AS month,
             CAST(sum(nr_arrivals) AS BIGINT) AS arrivals FROM fa GROUP BY 1, 2, 3)
SELECT m.country_iso2, m.year, m.month, m.arrivals, b.arrivals AS arrivals_2019,
       CASE WHEN b.arrivals <> 0 THEN m.arrivals / b.arrivals END AS ratio
FROM m LEFT JOIN m b ON b.country_iso2 = m.country_iso2 AND b.month = m.month AND b.year = 2019
WHERE m.year IN (2020, 2021)
"""

AIRLINE_RECOVERY_SQL = _FACTS + """,
m AS (SELECT airline_code, CAST(fk_date // 10000 AS INTEGER) AS year, CAST((fk_date // 100) % 100 AS INTEGER) AS month,
             CAST(sum(nr_planes) AS BIGINT) AS planes FROM ff GROUP BY 1, 2, 3)
SELECT m.airline_code, m.year, m.month, m.planes, b.planes AS planes_2019,
       CASE WHEN b.planes <> 0 THEN m.planes / b.planes END AS ratio
FROM m LEFT JOIN m b ON b.airline_code = m.airline_code AND b.month = m.month AND b.year = 2019
WHERE m.year IN (2020, 2021)
"""

BUSIEST_AIRPORTS_MONTHLY_SQL = _FACTS + """,
m AS (SELECT CAST(fk_date // 100 AS INTEGER) AS month, airport_code, country_iso2,
             CAST(sum(nr_arrivals) AS BIGINT) AS arrivals FROM fa GROUP BY 1, 2, 3)
SELECT month, CAST(rank AS INTEGER) AS rank, airport_code, country_iso2, arrivals FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY arrivals DESC, airport_code ASC) AS rank FROM m
) WHERE rank <= 5
"""

ROLLING_CASES_7DAY_SQL = _FACTS + f"""
SELECT a.country_iso2, a.fk_date, sum(coalesce(b.nc, 0)) / 7.0 AS new_cases_7d
FROM y a JOIN y b ON a.country_iso2 = b.country_iso2
  AND {_day("b.fk_date")} BETWEEN {_day("a.fk_date")} - 6 AND {_day("a.fk_date")}
GROUP BY 1, 2
"""

VACCINATION_DAILY_FILLED_SQL = """
WITH rows AS (
  SELECT k.alpha_2, k.alpha_3, CAST(e.date AS DATE) AS date, e.people_vaccinated AS pv, e.people_fully_vaccinated AS pfv
  FROM (SELECT iso_code, unnest(data) AS e FROM vaccinations) v
  JOIN (SELECT DISTINCT alpha_2, alpha_3 FROM countries WHERE alpha_3 IS NOT NULL) k ON v.iso_code = k.alpha_3
  WHERE e.date IS NOT NULL
), per_day AS (
  SELECT alpha_2, alpha_3, date, max(pv) AS pv, max(pfv) AS pfv FROM rows GROUP BY 1, 2, 3
), grid AS (
  SELECT alpha_2, alpha_3, CAST(unnest(generate_series(min(date), DATE '2021-12-31', INTERVAL 1 DAY)) AS DATE) AS date
  FROM per_day GROUP BY 1, 2
)
SELECT g.alpha_2 AS country_iso2, g.date,
       CAST(round(last_value(p.pv IGNORE NULLS) OVER w) AS BIGINT) AS people_vaccinated,
       CAST(round(last_value(p.pfv IGNORE NULLS) OVER w) AS BIGINT) AS people_fully_vaccinated
FROM grid g LEFT JOIN per_day p ON g.alpha_3 = p.alpha_3 AND g.date = p.date
WINDOW w AS (PARTITION BY g.alpha_3 ORDER BY g.date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

TWEET_KEYWORD_DAILY_SQL = """
SELECT date, keyword, count(DISTINCT tweet_id) AS n_posts FROM (
  SELECT date, tweet_id, regexp_replace(lower(trim(kw)), '^#+', '') AS keyword
  FROM (SELECT date, tweet_id, unnest(keywords) AS kw FROM tweets WHERE date IS NOT NULL)
) WHERE keyword IS NOT NULL AND keyword <> '' GROUP BY 1, 2
"""

TWEETS_VS_CASES_SQL = _FACTS + """,
p AS (SELECT TRY_CAST(replace(date, '-', '') AS INTEGER) AS fk_date, upper(trim(location.country)) AS country_iso2,
             count(DISTINCT tweet_id) AS n_posts
      FROM tweets WHERE location IS NOT NULL AND date IS NOT NULL AND location.country IS NOT NULL
        AND TRY_CAST(replace(date, '-', '') AS INTEGER) IS NOT NULL
      GROUP BY 1, 2, sentiment)
SELECT coalesce(p.fk_date, y.fk_date) AS fk_date, coalesce(p.country_iso2, y.country_iso2) AS country_iso2,
       p.n_posts, y.nc AS new_cases
FROM (SELECT fk_date, country_iso2, CAST(sum(n_posts) AS BIGINT) AS n_posts FROM p GROUP BY 1, 2) p
FULL JOIN y ON p.fk_date = y.fk_date AND p.country_iso2 = y.country_iso2
"""
