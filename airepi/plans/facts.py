"""Fact builders: daily airport arrivals, airline routes, country health and posts.

Facts are built from staging tables and carry natural codes, not surrogate ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airepi import functions as fn
from airepi.operators.relational import count_distinct_by


def with_arrival_day(flights_staging: DataFrame) -> DataFrame:
    """Add ``fk_date`` from the arrival time and drop rows without one."""
    return flights_staging.withColumn("fk_date", fn.date_key_from_timestamp("arrival_at")).where(
        F.col("fk_date").isNotNull()
    )


def known_airports(airports_staging: DataFrame) -> DataFrame:
    """Distinct (code, iso_country) of airports with both a code and a country.

    Repeated feed rows collapse here, so they cannot multiply flights.
    """
    return (
        airports_staging.where(F.col("code").isNotNull() & F.col("iso_country").isNotNull())
        .select("code", "iso_country")
        .distinct()
    )


def arrivals_at_known_airports(flights_staging: DataFrame, airports_staging: DataFrame) -> DataFrame:
    """Arrival day, country, airport and aircraft of every flight to a known airport."""
    flights = with_arrival_day(
        flights_staging.where(F.col("arrival_airport_id").isNotNull()).select(
            "arrival_airport_id", "arrival_at", "transponder_id"
        )
    )
    airports = known_airports(airports_staging).select(
        F.col("code").alias("arrival_airport_id"), F.col("iso_country").alias("country_iso2")
    )
    return flights.join(airports, "arrival_airport_id").select(
        "fk_date", "country_iso2", F.col("arrival_airport_id").alias("airport_code"), "transponder_id"
    )


def fact_airport_arrivals(flights_staging: DataFrame, airports_staging: DataFrame) -> DataFrame:
    """Distinct aircraft per arrival day, country and known airport.

    Two landings of one aircraft at an airport on a day count once; a group
    whose transponders are all null counts 0. Flights to unknown airports and
    airports without a country drop out of the inner join.
    """
    return count_distinct_by(
        arrivals_at_known_airports(flights_staging, airports_staging),
        ["fk_date", "country_iso2", "airport_code"],
        "transponder_id",
        "nr_arrivals",
    ).select("fk_date", "country_iso2", "airport_code", F.col("nr_arrivals").cast("int"))


def fact_airline_flights(flights_staging: DataFrame) -> DataFrame:
    """Distinct aircraft per arrival day, airline and route.

    Airlines come from callsigns ('' when there is no three-letter run); null
    departures form their own group and unknown airports are kept.
    """
    flights = with_arrival_day(
        flights_staging.where(F.col("callsign").isNotNull()).select(
            fn.airline_code("callsign").alias("airline_code"),
            F.col("arrival_airport_id").alias("arrival_code"),
            F.col("depart_airport_id").alias("departure_code"),
            "arrival_at",
            "transponder_id",
        )
    )
    return count_distinct_by(
        flights,
        ["fk_date", "airline_code", "arrival_code", "departure_code"],
        "transponder_id",
        "nr_planes",
    ).select("fk_date", "airline_code", "arrival_code", "departure_code", F.col("nr_planes").cast("int"))


def vaccinations_by_iso2(vaccination_staging: DataFrame, countries_staging: DataFrame) -> DataFrame:
    """Staged vaccination rows with their three-letter code mapped to alpha_2.

    Rows whose code the country list cannot resolve keep a null ``alpha_2``.
    """
    codes = countries_staging.where(F.col("alpha_3").isNotNull()).select("alpha_2", "alpha_3").distinct()
    return vaccination_staging.join(codes, vaccination_staging["iso_code"] == codes["alpha_3"], "left").drop("alpha_3")


def country_covid_figures(
    covid_staging: DataFrame, vaccination_staging: DataFrame, countries_staging: DataFrame
) -> DataFrame:
    """Daily case rows of known countries with same-day vaccination figures, head counts as bigint.

    Cases need a positive running total and a code in the country list.
    Vaccination rows of the same country and date text are attached; with
    none, those columns are null. No aggregation: repeated inputs multiply.
    """
    alpha2 = countries_staging.where(F.col("alpha_2").isNotNull()).select("alpha_2").distinct()
    cases = covid_staging.where(F.col("cumulative_cases") > 0).join(alpha2, covid_staging["country_code"] == alpha2["alpha_2"], "left_semi")
    vacc = (
        vaccinations_by_iso2(vaccination_staging, countries_staging)
        .where(F.col("alpha_2").isNotNull())
        .select(
            F.col("alpha_2").alias("v_iso2"),
            F.col("date").alias("v_date"),
            "people_vaccinated",
            "people_vaccinated_per_hundred",
            "people_fully_vaccinated",
            "people_fully_vaccinated_per_hundred",
        )
    )
    joined = cases.join(
        vacc,
        (cases["country_code"] == vacc["v_iso2"]) & (cases["date_reported"] == vacc["v_date"]),
        "left",
    )
    return joined.select(
        fn.date_key_from_date("date_reported").alias("fk_date"),
        F.col("country_code").alias("country_iso2"),
        F.col("new_cases").cast("int").alias("new_cases"),
        F.col("cumulative_cases").cast("int").alias("cumulative_cases"),
        F.col("new_deaths").cast("int").alias("new_deaths"),
        F.col("cumulative_deaths").cast("int").alias("cumulative_deaths"),
        fn.whole_number("people_vaccinated").alias("people_vaccinated"),
        F.col("people_vaccinated_per_hundred").cast("double"),
        fn.whole_number("people_fully_vaccinated").alias("people_fully_vaccinated"),
        F.col("people_fully_vaccinated_per_hundred").cast("double"),
    )


def fact_country_covid(
    covid_staging: DataFrame, vaccination_staging: DataFrame, countries_staging: DataFrame
) -> DataFrame:
    """The country figures in the types of ``f_countrycovid``, whose head counts are of type int.

    A count beyond that type's range is null there; its share per hundred stays.
    """
    figures = country_covid_figures(covid_staging, vaccination_staging, countries_staging)
    return figures.withColumns({c: fn.narrow_to_int(c) for c in ("people_vaccinated", "people_fully_vaccinated")})


def fact_social_daily(tweets_raw: DataFrame) -> DataFrame:
    """Distinct posts per day, normalised country and supplied sentiment.

    Same rows as the staged posts (a location is required), read in one pass
    from the raw posts so the supplied sentiment needs no join back on
    ``tweet_id``; rows equal in ``tweet_id`` are copies and count once. Posts
    without a date are dropped; country is trimmed and upper-cased.
    """
    posts = tweets_raw.where(F.col("location").isNotNull() & F.col("date").isNotNull()).select(
        fn.date_key_from_date("date").alias("fk_date"),
        fn.normalize_country(F.col("location.country")).alias("country_iso2"),
        "sentiment",
        "tweet_id",
    )
    return (
        posts.where(F.col("fk_date").isNotNull())
        .groupBy("fk_date", "country_iso2", "sentiment")
        .agg(F.count_distinct("tweet_id").alias("n_posts"))
    )
