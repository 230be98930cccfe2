"""Reports that combine several feeds: dashboards, load accounting, waves, fleets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airepi import functions as fn
from airepi.plans.analyses import arrivals_vs_2019, daily_cases
from airepi.plans.dimensions import calendar_columns
from airepi.operators.graph import shortest_distances
from airepi.operators.relational import count_distinct_by
from airepi.plans.facts import vaccinations_by_iso2, with_arrival_day

REASONS = ["no_destination", "no_arrival_time", "bad_arrival_time", "unknown_airport", "no_country", "loaded"]


def covid_dashboard(country_covid: DataFrame, dim_country: DataFrame) -> DataFrame:
    """The country fact with country names and the attributes of its days, for tools that want one flat table."""
    days = country_covid.select(fn.date_of_key("fk_date").alias("full_date")).distinct()
    calendar = calendar_columns(days).withColumn("month_day_number", F.day("full_date"))
    names = dim_country.select(
        F.col("iso2").alias("country_iso2"), F.col("name").alias("country_name"), F.col("iso3").alias("country_iso3")
    )
    measures = [c for c in country_covid.columns if c not in ("fk_date", "country_iso2")]
    return (
        country_covid.join(names, "country_iso2", "left")
        .join(calendar, F.col("fk_date") == F.col("date_id"))
        .select(
            "fk_date", "country_iso2", "country_name", "country_iso3", "full_date", "year_number", "year_week_number",
            "year_day_number", "qtr_number", "month_number", "month_day_number", "month_name", "week_day_number",
            "day_name", "day_is_weekday", "day_is_last_of_month", *measures,
        )
    )


def is_calendar_day(text: Column) -> Column:
    """Whether a text is a real day written yyyy-MM-dd."""
    return text.rlike(r"^\d{4}-\d{2}-\d{2}$") & text.try_cast("date").isNotNull()


def flights_with_reason(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Landed flights with the first reason that keeps each out of the arrivals fact, or ``loaded``."""
    known = airports.where("ident IS NOT NULL").groupBy(F.col("ident").alias("destination")).agg(
        F.max(F.col("iso_country").isNotNull()).alias("has_country")
    )
    reason = (
        F.when(F.col("destination").isNull(), "no_destination")
        .when(F.col("lastseen").isNull(), "no_arrival_time")
        .when(~is_calendar_day(F.substring("lastseen", 1, 10)), "bad_arrival_time")
        .when(F.col("has_country").isNull(), "unknown_airport")
        .when(~F.col("has_country"), "no_country")
        .otherwise("loaded")
    )
    return flights.join(known, "destination", "left").select(*flights.columns, reason.alias("reason"))


def load_reconciliation(with_reason: DataFrame) -> DataFrame:
    """Per landed file, its rows and how many of them have each reason."""
    return with_reason.groupBy("source_file").agg(
        F.count("*").alias("landed"), *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    )


def keyword_use_and_cases(posts: DataFrame, country_covid: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Posts that use each chosen keyword beside new cases, per country and day with either.

    A post counts once for every chosen keyword it uses.
    """
    used = (
        posts.where(F.col("date").isNotNull() & F.col("location.country").isNotNull())
        .select(
            fn.date_key_from_date("date").alias("fk_date"),
            F.upper(F.trim("location.country")).alias("country_iso2"),
            "tweet_id",
            F.explode("keywords").alias("keyword"),
        )
        .withColumn("keyword", fn.normalize_keyword("keyword"))
        .where(F.col("keyword").isin(list(keywords)))
        .groupBy("fk_date", "country_iso2", "keyword")
        .agg(F.count_distinct("tweet_id").alias("n_posts"))
    )
    place = ["fk_date", "country_iso2"]
    cases = daily_cases(country_covid)
    places = used.select(*place).union(cases.select(*place)).distinct()
    return (
        places.withColumn("keyword", F.explode(F.array(*[F.lit(k) for k in keywords])))
        .join(used, [*place, "keyword"], "left")
        .join(cases, place, "left")
        .select(*place, "keyword", F.coalesce("n_posts", F.lit(0)).alias("n_posts"), "new_cases")
    )


def epidemic_waves(country_covid: DataFrame, quiet_days: int = 14, busy_share: float = 0.25) -> DataFrame:
    """Waves of new cases per country.

    A day is busy if the cases of the seven days up to it reach ``busy_share``
    of the country's highest such sum; busy days with at most ``quiet_days``
    others between them are one wave.
    """
    daily = daily_cases(country_covid).select("country_iso2", fn.date_of_key("fk_date").alias("day"), "new_cases")
    every_day = daily.groupBy("country_iso2").agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    by_day = Window.partitionBy("country_iso2").orderBy("day")
    series = (
        every_day.join(daily, ["country_iso2", "day"], "left")
        .withColumn("new_cases", F.coalesce("new_cases", F.lit(0)))
        .withColumn("cases_7d", F.sum("new_cases").over(by_day.rowsBetween(-6, 0)))
        .withColumn("so_far", F.sum("new_cases").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("highest", F.max("cases_7d").over(Window.partitionBy("country_iso2")))
    )
    busy = series.where((F.col("highest") > 0) & (F.col("cases_7d") >= busy_share * F.col("highest")))
    gap = F.date_diff("day", F.lag("day").over(by_day))
    starts = busy.withColumn("starts", F.when(gap.isNull() | (gap > quiet_days + 1), 1).otherwise(0))
    numbered = starts.withColumn("wave", F.sum("starts").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    before_start = F.min_by(F.col("so_far") - F.col("new_cases"), "day")
    return numbered.groupBy("country_iso2", F.col("wave").cast("int").alias("wave")).agg(
        F.min("day").alias("start_date"),
        F.min(F.struct((-F.col("cases_7d")).alias("rank"), "day"))["day"].alias("peak_date"),
        F.max("day").alias("end_date"),
        F.max("cases_7d").alias("peak_cases_7d"),
        (F.max_by("so_far", "day") - before_start).alias("new_cases"),
    )


def fleet_retention(flights_staging: DataFrame) -> DataFrame:
    """What became of each airline's 2019 aircraft in every month of 2020 and 2021."""
    seen = (
        flights_staging.where(F.col("transponder_id").isNotNull() & F.col("arrival_at").isNotNull())
        .select(
            fn.airline_code("callsign").alias("airline_code"),
            "transponder_id",
            fn.month_key(fn.date_key_from_timestamp("arrival_at")).alias("month"),
        )
        .distinct()
    )
    fleet = seen.where("month BETWEEN 201901 AND 201912 AND airline_code IS NOT NULL").select("airline_code", "transponder_id").distinct()
    later = seen.where("month BETWEEN 202001 AND 202112")
    flying = fleet.join(later, ["airline_code", "transponder_id"]).groupBy("airline_code", "month").agg(F.count("*").alias("flying"))
    active = (
        fleet.join(later.select("transponder_id", "month").distinct(), "transponder_id")
        .groupBy("airline_code", "month")
        .agg(F.count("*").alias("active"))
    )
    months = F.array(*[F.lit(year * 100 + month) for year in (2020, 2021) for month in range(1, 13)])
    flying_now, active_now = F.coalesce("flying", F.lit(0)), F.coalesce("active", F.lit(0))
    return (
        fleet.groupBy("airline_code")
        .agg(F.count("*").alias("fleet_2019"))
        .withColumn("month", F.explode(months))
        .join(flying, ["airline_code", "month"], "left")
        .join(active, ["airline_code", "month"], "left")
        .select(
            "airline_code",
            F.expr("month div 100").cast("int").alias("year"),
            (F.col("month") % 100).cast("int").alias("month"),
            "fleet_2019",
            flying_now.alias("flying"),
            (active_now - flying_now).alias("elsewhere"),
            (F.col("fleet_2019") - active_now).alias("grounded"),
        )
    )


def seven_day_cases(country_covid: DataFrame) -> DataFrame:
    """New cases of the seven calendar days up to each day, from a country's first report to six days after its last."""
    daily = daily_cases(country_covid).select("country_iso2", fn.date_of_key("fk_date").alias("day"), "new_cases")
    return (
        daily.withColumn("day", F.explode(F.sequence("day", F.date_add("day", 6))))
        .groupBy("country_iso2", "day")
        .agg(F.sum("new_cases").alias("cases_7d"))
    )


def imported_case_exposure(route_traffic: DataFrame, country_covid: DataFrame) -> DataFrame:
    """Per day and country, the planes from abroad times the recent cases where they came from."""
    cases = seven_day_cases(country_covid).select(
        F.col("country_iso2").alias("origin_iso2"), fn.date_key("day").alias("fk_date"), "cases_7d"
    )
    risk = F.col("nr_planes") * F.coalesce("cases_7d", F.lit(0))
    routes = route_traffic.where("origin_iso2 <> dest_iso2").join(cases, ["fk_date", "origin_iso2"], "left")
    top = F.min(F.when(F.col("risk") > 0, F.struct((-F.col("risk")).alias("rank"), "origin_iso2")))
    return routes.withColumn("risk", risk).groupBy("fk_date", "dest_iso2").agg(
        F.sum("nr_planes").alias("planes"), F.sum("risk").alias("exposure"), top["origin_iso2"].alias("top_origin")
    )


def arrivals_by_vaccination_level(arrivals: DataFrame, vaccination_staging: DataFrame, countries_staging: DataFrame) -> DataFrame:
    """Arrivals of 2021 against 2019 by how many people were fully vaccinated, in bands of ten per hundred."""
    months = arrivals_vs_2019(arrivals).where("year = 2021 AND arrivals_2019 IS NOT NULL")
    shares = (
        vaccinations_by_iso2(vaccination_staging, countries_staging)
        .where("alpha_2 IS NOT NULL AND people_fully_vaccinated_per_hundred IS NOT NULL AND date IS NOT NULL")
        .select(
            F.col("alpha_2").alias("country_iso2"),
            F.to_date("date").alias("day"),
            F.col("people_fully_vaccinated_per_hundred").alias("share"),
        )
    )
    reported = shares.groupBy("country_iso2").agg(F.collect_set(F.struct("day", "share")).alias("reports"))  # days of one country
    end = F.last_day(F.make_date("year", "month", F.lit(1)))
    so_far = F.filter("reports", lambda r: r["day"] <= end)
    level = F.coalesce(F.array_max(so_far)["share"], F.lit(0.0))
    banded = months.join(reported, "country_iso2").withColumn("vaccinated_from", (F.floor(level / 10) * 10).cast("int"))
    total, before = F.sum("arrivals"), F.sum("arrivals_2019")
    return banded.groupBy("vaccinated_from").agg(
        F.count("*").alias("country_months"),
        total.alias("arrivals"),
        before.alias("arrivals_2019"),
        F.try_divide(total.cast("double"), before.cast("double")).alias("ratio"),
    )


def cases_forecast(country_covid: DataFrame, month: str, damping: float = 0.3) -> DataFrame:
    """Daily new cases of each country in ``month`` (yyyy-MM), from the days before it.

    Every day gets the cases of the same weekday in the last week before,
    scaled by the country's weekly growth over the last four weeks; each week
    ahead adds ``damping`` times the growth of the week before it. Days without
    a report count 0, and a forecast is never below 0.
    """
    start = F.to_date(F.lit(f"{month}-01"))
    daily = daily_cases(country_covid).select("country_iso2", fn.date_of_key("fk_date").alias("day"), "new_cases")
    age = F.date_diff(start, "day")
    within = lambda condition: F.sum(F.when(condition, F.col("new_cases")).otherwise(0))
    week = daily.where(F.col("day") < start).groupBy("country_iso2").agg(
        F.array(*[within((age <= 7) & (F.weekday("day") == d)) for d in range(7)]).alias("last_week"),
        ((within(age <= 14) + 10) / F.greatest(within(age.between(15, 28)) + 10, F.lit(1))).alias("growth"),
    )
    days = week.withColumn("date", F.explode(F.sequence(start, F.last_day(start))))
    ahead = F.floor(F.date_diff("date", start) / 7) + 1
    weekly = F.sqrt(F.greatest(F.lit(0.5), F.least(F.lit(2.0), "growth")))
    trend = F.pow(weekly, damping * (1 - F.pow(F.lit(damping), ahead)) / (1 - damping))
    value = F.get("last_week", F.weekday("date")) * trend
    return days.select("country_iso2", "date", F.greatest(value, F.lit(0.0)).alias("predicted"))


def airport_versions(snapshots: DataFrame) -> DataFrame:
    """Per airport code, its country and type in each snapshot of the airport list, oldest first.

    Of different rows for a code in one snapshot, the first by id, type and country counts, nulls last.
    """
    order = [value for c in ("id", "type", "iso_country") for value in (F.col(c).isNull(), F.col(c))]
    listed = (
        snapshots.where("ident IS NOT NULL")
        .groupBy(F.col("ident").alias("airport_code"), fn.date_key("snapshot_date").alias("since"))
        .agg(F.min_by(F.struct(F.col("iso_country").alias("country_iso2"), "type"), F.struct(*order)).alias("airport"))
    )
    return listed.groupBy("airport_code").agg(
        F.array_sort(F.collect_list(F.struct("since", "airport"))).alias("versions")  # one per snapshot
    )


def arrivals_with_airport_history(flights_staging: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Distinct aircraft per day and airport, with the airport's country and type as they were on that day.

    The latest snapshot up to the day counts, and the first one for earlier days.
    Flights are counted first; each count then meets the one row that holds its
    airport's whole history, so nothing is multiplied.
    """
    flights = with_arrival_day(flights_staging).withColumnRenamed("arrival_airport_id", "airport_code")
    counts = count_distinct_by(flights, ["fk_date", "airport_code"], "transponder_id", "nr_arrivals")
    by_then = F.filter("versions", lambda version: version["since"] <= F.col("fk_date"))
    valid = F.coalesce(F.try_element_at(by_then, F.lit(-1)), F.get("versions", F.lit(0)))["airport"]
    return counts.join(airport_versions(snapshots), "airport_code").select(
        "fk_date", "airport_code", valid["country_iso2"].alias("country_iso2"), valid["type"].alias("type"), "nr_arrivals"
    )


def epidemic_flight_distance(route_traffic: DataFrame, country_covid: DataFrame, year: int = 2019) -> DataFrame:
    """How far each country was by air traffic from where the epidemic began, beside its first reported cases.

    A route is the shorter the larger its share of all traffic that leaves its
    country, and an epidemic tends to arrive in the order of these distances.
    Countries that no route leads to have none.
    """
    routes = (
        route_traffic.where((F.col("origin_iso2") != F.col("dest_iso2")) & F.col("fk_date").between(year * 10000, year * 10000 + 9999))
        .groupBy(F.col("origin_iso2").alias("src"), F.col("dest_iso2").alias("dst"))
        .agg(F.sum("nr_planes").alias("planes"))
        .where("planes > 0")
    )
    share = F.col("planes") / F.sum("planes").over(Window.partitionBy("src"))
    edges = routes.select("src", "dst", (1 - F.log(share)).alias("length")).checkpoint(eager=True)
    nodes = edges.select(F.col("src").alias("country_iso2")).union(edges.select("dst")).distinct()
    first = country_covid.groupBy("country_iso2").agg(fn.date_of_key(F.min("fk_date")).alias("first_cases"))
    countries = nodes.join(first, "country_iso2", "left").checkpoint(eager=True)
    began = countries.where("first_cases IS NOT NULL").orderBy("first_cases", "country_iso2").limit(1)
    distances = shortest_distances(edges, began.select(F.col("country_iso2").alias("node")))
    return countries.join(distances.withColumnRenamed("node", "country_iso2"), "country_iso2", "left").select(
        "country_iso2", "distance", "first_cases"
    )
