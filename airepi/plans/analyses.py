"""Trend and correlation analyses over the facts.

Facts of different grain are aggregated to a common grain before they are
combined, so case counts are never multiplied by the number of airports.
Series windows are partitioned by country or airline (a few hundred days per
partition); windows over the whole calendar run on one row per day only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airepi import functions as fn
from airepi.operators.graph import weighted_pagerank
from airepi.operators.relational import top_k_per_group
from airepi.operators.stats import pearson, regression_line

# ---------------------------------------------------------------- daily series


def country_arrivals(arrivals: DataFrame) -> DataFrame:
    """Aircraft-airport days per country and day (sum of nr_arrivals over its airports)."""
    return arrivals.groupBy("country_iso2", "fk_date").agg(F.sum("nr_arrivals").cast("bigint").alias("arrivals"))


def airline_daily(airline_flights: DataFrame) -> DataFrame:
    """Aircraft-route days per airline (exact code, '' included) and day."""
    return airline_flights.groupBy("airline_code", "fk_date").agg(F.sum("nr_planes").cast("bigint").alias("planes"))


def daily_cases(country_covid: DataFrame) -> DataFrame:
    """New cases per country and day, summed over the fact's rows (repeats count)."""
    return country_covid.groupBy("country_iso2", "fk_date").agg(F.sum("new_cases").cast("bigint").alias("new_cases"))


def world_cases_vs_flights(country_covid: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Worldwide new cases and arrivals per day; a side without rows that day is null."""
    cases = country_covid.groupBy("fk_date").agg(F.sum("new_cases").cast("bigint").alias("new_cases"))
    flights = arrivals.groupBy("fk_date").agg(F.sum("nr_arrivals").cast("bigint").alias("arrivals"))
    return cases.join(flights, "fk_date", "full").select("fk_date", "new_cases", "arrivals")


def world_cases_vs_vaccination(country_covid: DataFrame) -> DataFrame:
    """Worldwide new cases per day beside the sum of each country's last people_vaccinated.

    One pass over the fact aggregated per country and day. Instead of a
    country-by-day grid, each country contributes the change of its carried
    value on the days it reports (against its previous reported value); a
    running sum of those changes over the calendar, one row per day, gives
    the worldwide carried total.
    """
    daily = country_covid.groupBy("country_iso2", "fk_date").agg(
        F.sum("new_cases").alias("nc"), F.max("people_vaccinated").alias("pv")
    )
    before = Window.partitionBy("country_iso2").orderBy("fk_date").rowsBetween(Window.unboundedPreceding, -1)
    previous = F.last("pv", ignorenulls=True).over(before)
    changes = daily.select(
        "fk_date",
        "nc",
        F.when(F.col("pv").isNotNull(), F.col("pv") - F.coalesce(previous, F.lit(0))).alias("delta"),
        F.when(F.col("pv").isNotNull() & previous.isNull(), 1).otherwise(0).alias("first_report"),
    )
    per_day = changes.groupBy("fk_date").agg(
        F.sum("nc").cast("bigint").alias("new_cases"),
        F.sum("delta").alias("delta"),
        F.sum("first_report").alias("first_reports"),
    )
    calendar = Window.orderBy("fk_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "fk_date",
        "new_cases",
        F.when(
            F.sum("first_reports").over(calendar) > 0,
            F.sum(F.coalesce("delta", F.lit(0))).over(calendar),
        )
        .cast("bigint")
        .alias("people_vaccinated"),
    )


def _with_calendar(country_covid: DataFrame, calendar: DataFrame) -> DataFrame:
    """Join the calendar, broadcast only when its size is proven small (5,476 days by default)."""
    return country_covid.join(calendar, country_covid["fk_date"] == calendar["date_id"])


def country_vaccination(country_covid: DataFrame, calendar: DataFrame, iso2: str) -> DataFrame:
    """One country's fact rows with calendar dates and vaccination shares."""
    rows = country_covid.where(F.col("country_iso2") == iso2)
    return _with_calendar(rows, calendar).select(
        "fk_date",
        "full_date",
        "new_cases",
        "people_vaccinated_per_hundred",
        "people_fully_vaccinated_per_hundred",
    )


# Calendar periods accepted by ``country_cases``.
GRAINS = {
    "month": ["year_number", "month_number"],
    "quarter": ["year_number", "qtr_number"],
    "week": ["year_number", "year_week_number"],
    "year": ["year_number"],
    "day": ["date_id"],
}


def country_cases(country_covid: DataFrame, calendar: DataFrame, iso2: str, grain: str = "month") -> DataFrame:
    """One country's new cases and deaths summed per calendar period."""
    keys = GRAINS[grain]
    rows = country_covid.where(F.col("country_iso2") == iso2)
    return (
        _with_calendar(rows, calendar)
        .groupBy(*keys)
        .agg(
            F.sum("new_cases").cast("bigint").alias("new_cases"),
            F.sum("new_deaths").cast("bigint").alias("new_deaths"),
        )
    )


def busiest_airline(daily: DataFrame) -> DataFrame:
    """The airline with the most planes over all its days, ties to the smaller code; '' excluded."""
    return (
        daily.where(F.col("airline_code") != "")
        .groupBy("airline_code")
        .agg(F.sum("planes").alias("total"))
        .orderBy(F.desc("total"), F.asc("airline_code"))
        .limit(1)
        .select("airline_code")
    )


def airline_vs_cases(daily: DataFrame, country_covid: DataFrame, airline: DataFrame, iso2: str) -> DataFrame:
    """Activity per day (``daily``) of the airline(s) in ``airline`` beside one country's new cases."""
    daily = daily.join(airline, "airline_code")
    cases = daily_cases(country_covid.where(F.col("country_iso2") == iso2)).select("fk_date", "new_cases")
    return daily.join(cases, "fk_date", "left").select("fk_date", "airline_code", "planes", "new_cases")


def paired_series(arrivals: DataFrame, country_covid: DataFrame, lag_days: int = 0) -> DataFrame:
    """Pairs (x = arrivals on day d, y = new cases on day d + lag) per country."""
    x = country_arrivals(arrivals).withColumn("day", fn.date_of_key("fk_date"))
    y = daily_cases(country_covid).select(
        F.col("country_iso2").alias("y_country"), fn.date_of_key("fk_date").alias("y_day"), "new_cases"
    )
    return x.join(
        y, (x["country_iso2"] == y["y_country"]) & (F.date_add(x["day"], lag_days) == y["y_day"])
    ).select(
        "country_iso2", "fk_date", F.col("arrivals").cast("double").alias("x"), F.col("new_cases").cast("double").alias("y")
    )


def cases_arrivals_correlation(arrivals: DataFrame, country_covid: DataFrame) -> DataFrame:
    """Sample Pearson correlation of daily arrivals with same-day new cases, per country."""
    pairs = paired_series(arrivals, country_covid)
    return pairs.groupBy("country_iso2").agg(
        pearson("x", "y").alias("r"), F.count(F.lit(1)).alias("days")
    )


def arrivals_cases_lag_scan(
    arrivals: DataFrame, country_covid: DataFrame, max_lag: int = 21, min_pairs: int = 3
) -> DataFrame:
    """Per country, the lag 0..max_lag at which arrivals correlate best with later new cases.

    Each arrivals row is repeated once per lag (a fixed factor), then joined
    to the case series on (country, day + lag): one shuffle join for all lags.
    """
    x = (
        country_arrivals(arrivals)
        .withColumn("day", fn.date_of_key("fk_date"))
        .withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
        .withColumn("y_day", F.date_add(F.col("day"), F.col("lag")))
    )
    y = daily_cases(country_covid).select(
        F.col("country_iso2").alias("y_country"), fn.date_of_key("fk_date").alias("y_day2"), "new_cases"
    )
    pairs = x.join(y, (x["country_iso2"] == y["y_country"]) & (x["y_day"] == y["y_day2"]))
    per_lag = (
        pairs.groupBy("country_iso2", "lag")
        .agg(
            pearson(F.col("arrivals").cast("double"), F.col("new_cases").cast("double")).alias("r"),
            F.count(F.lit(1)).alias("days"),
        )
        .where((F.col("days") >= min_pairs) & F.col("r").isNotNull())
    )
    best = top_k_per_group(per_lag, ["country_iso2"], [F.desc("r"), F.asc("lag")], 1)
    return best.select("country_iso2", F.col("lag").cast("int").alias("best_lag"), "r", "days")


def cases_on_arrivals_regression(
    arrivals: DataFrame, country_covid: DataFrame, lead_days: int = 14, min_pairs: int = 3
) -> DataFrame:
    """Per country, least squares of new cases ``lead_days`` later on daily arrivals."""
    pairs = paired_series(arrivals, country_covid, lead_days)
    return pairs.groupBy("country_iso2").agg(F.count(F.lit(1)).alias("n"), *regression_line("x", "y", min_pairs))


# ---------------------------------------------------------------- monthly comparisons


def _monthly_vs_2019(monthly: DataFrame, key: str, value: str) -> DataFrame:
    """Each month of 2020 and 2021 beside the same month of 2019, from one pass over ``monthly``."""
    year = F.col("year")
    months = monthly.where(year.between(2019, 2021)).groupBy(key, "month").agg(
        F.max(F.when(year == 2019, F.col(value))).alias(f"{value}_2019"),
        F.collect_list(F.when(year > 2019, F.struct("year", value))).alias("recent"),  # two at most
    )
    return months.select(key, "month", f"{value}_2019", F.explode("recent").alias("r")).select(
        key,
        "r.year",
        "month",
        F.col(f"r.{value}").alias(value),
        f"{value}_2019",
        F.try_divide(F.col(f"r.{value}").cast("double"), F.col(f"{value}_2019").cast("double")).alias("ratio"),
    )


def _year_month(fk_date: Column) -> list[Column]:
    return [
        (fk_date / 10000).cast("int").alias("year"),
        ((fk_date / 100).cast("int") % 100).alias("month"),
    ]


def arrivals_vs_2019(arrivals: DataFrame) -> DataFrame:
    """Monthly arrivals per country in 2020 and 2021 against the same month of 2019."""
    monthly = (
        arrivals.select("country_iso2", *_year_month(F.col("fk_date")), "nr_arrivals")
        .groupBy("country_iso2", "year", "month")
        .agg(F.sum("nr_arrivals").cast("bigint").alias("arrivals"))
    )
    return _monthly_vs_2019(monthly, "country_iso2", "arrivals")


def airline_recovery(airline_flights: DataFrame) -> DataFrame:
    """Monthly planes per airline in 2020 and 2021 against the same month of 2019."""
    monthly = (
        airline_flights.select("airline_code", *_year_month(F.col("fk_date")), "nr_planes")
        .groupBy("airline_code", "year", "month")
        .agg(F.sum("nr_planes").cast("bigint").alias("planes"))
    )
    return _monthly_vs_2019(monthly, "airline_code", "planes")


def busiest_airports_monthly(arrivals: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` airports with most arrivals in each month (ties by code)."""
    monthly = arrivals.groupBy(fn.month_key("fk_date").alias("month"), "airport_code", "country_iso2").agg(
        F.sum("nr_arrivals").cast("bigint").alias("arrivals")
    )
    top = top_k_per_group(monthly, ["month"], [F.desc("arrivals"), F.asc("airport_code")], k)
    return top.select("month", F.col("rank").cast("int"), "airport_code", "country_iso2", "arrivals")


def rolling_cases_7day(country_covid: DataFrame, days: int = 7) -> DataFrame:
    """Mean daily new cases over the ``days`` calendar days ending on each reported day.

    A range window over the day number counts missing days as 0.
    """
    daily = daily_cases(country_covid).withColumn(
        "day_no", F.unix_date(fn.date_of_key("fk_date"))
    )
    w = Window.partitionBy("country_iso2").orderBy("day_no").rangeBetween(-(days - 1), 0)
    return daily.select(
        "country_iso2",
        "fk_date",
        (F.sum(F.coalesce("new_cases", F.lit(0))).over(w) / F.lit(float(days))).alias("new_cases_7d"),
    )


def vaccination_daily_filled(
    vaccination_staging: DataFrame, countries: DataFrame, end_date: str = "2021-12-31"
) -> DataFrame:
    """Gap-free daily people vaccinated per country, carrying the last report forward.

    Each country's calendar runs from its first report to ``end_date``; the
    two measures are carried separately, each from its latest non-null value.
    """
    codes = countries.where(F.col("alpha_3").isNotNull()).select("alpha_2", "alpha_3").distinct()
    rows = vaccination_staging.join(codes, vaccination_staging["iso_code"] == codes["alpha_3"]).select(
        "alpha_2",
        "alpha_3",
        F.to_date("date").alias("date"),
        "people_vaccinated",
        "people_fully_vaccinated",
    ).where(F.col("date").isNotNull())
    # The three-letter code tells countries without a two-letter one apart.
    names = rows.groupBy("alpha_3").agg(F.max("alpha_2").alias("country_iso2"))
    per_day = rows.groupBy("alpha_3", "date").agg(
        F.max("people_vaccinated").alias("pv"), F.max("people_fully_vaccinated").alias("pfv")
    )
    end = F.to_date(F.lit(end_date))
    grid = (
        per_day.groupBy("alpha_3")
        .agg(F.min("date").alias("first"))
        .where(F.col("first") <= end)
        .select("alpha_3", F.explode(F.sequence("first", end)).alias("date"))
    )
    w = Window.partitionBy("alpha_3").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    filled = grid.join(per_day, ["alpha_3", "date"], "left").join(names, "alpha_3")
    return filled.select(
        "country_iso2",
        "date",
        F.round(F.last("pv", ignorenulls=True).over(w)).cast("bigint").alias("people_vaccinated"),
        F.round(F.last("pfv", ignorenulls=True).over(w)).cast("bigint").alias("people_fully_vaccinated"),
    )


# ---------------------------------------------------------------- posts


def tweet_keyword_daily(tweets_raw: DataFrame) -> DataFrame:
    """Distinct posts per day and normalised keyword (case, blanks and '#' ignored)."""
    words = tweets_raw.where(F.col("date").isNotNull()).select(
        "date", "tweet_id", F.explode("keywords").alias("kw")
    )
    return (
        words.select("date", "tweet_id", fn.normalize_keyword("kw").alias("keyword"))
        .where(F.col("keyword").isNotNull() & (F.col("keyword") != ""))
        .groupBy("date", "keyword")
        .agg(F.count_distinct("tweet_id").alias("n_posts"))
    )


def tweets_vs_cases(social_daily: DataFrame, country_covid: DataFrame) -> DataFrame:
    """Posts and new cases per country and day; a side without rows is null."""
    posts = (
        social_daily.where(F.col("country_iso2").isNotNull())
        .groupBy("fk_date", "country_iso2")
        .agg(F.sum("n_posts").cast("bigint").alias("n_posts"))
    )
    cases = daily_cases(country_covid)
    return posts.join(cases, ["fk_date", "country_iso2"], "full").select(
        "fk_date", "country_iso2", "n_posts", "new_cases"
    )


# ---------------------------------------------------------------- route network


def route_edges(airline_flights: DataFrame, month: int) -> DataFrame:
    """Directed airport edges of one month weighted by summed nr_planes; no self-loops or zero weights."""
    return (
        airline_flights.where(
            (fn.month_key("fk_date") == month)
            & F.col("departure_code").isNotNull()
            & F.col("arrival_code").isNotNull()
            & (F.col("departure_code") != F.col("arrival_code"))
        )
        .groupBy(F.col("departure_code").alias("src"), F.col("arrival_code").alias("dst"))
        .agg(F.sum("nr_planes").alias("weight"))
        .where(F.col("weight") > 0)
    )


def route_network_rank(airline_flights: DataFrame, month: int, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of airports in one month's route network."""
    ranks = weighted_pagerank(route_edges(airline_flights, month), damping=damping)
    return ranks.select(F.col("node").alias("airport_code"), "rank")
