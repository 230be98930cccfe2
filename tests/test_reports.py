"""Reports over small made-up feeds, with the expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from airepi.plans import reports, staging
from airepi.schemas import (
    AIRPORTS_RAW,
    COUNTRIES_STAGING,
    DIM_COUNTRY,
    F_AIRPORT_ARRIVALS,
    F_COUNTRY_COVID,
    FLIGHTS_LANDED,
    TWEETS_RAW,
    VACCINATION_STAGING,
)
from test_golden import AIRPORTS, airport, flight


def covid(spark, cases):
    """Country fact rows from (country, day, new cases)."""
    width = len(F_COUNTRY_COVID.fields) - 3
    return spark.createDataFrame([(int(f"{d:%Y%m%d}"), c, n, *[None] * width) for c, d, n in cases], F_COUNTRY_COVID)


def test_waves_are_split_by_quiet_days(spark):
    day = lambda n: dt.date(2020, 3, 1) + dt.timedelta(days=n)
    # Busy while the seven-day sum is at least 10: days 0-6 and 20-26 are 13 days apart, days 42-48 are 15.
    cases = [("PT", day(0), 40), ("PT", day(20), 10), ("PT", day(42), 12), ("PT", day(43), -1), ("PT", day(60), 1), ("DE", day(0), 0)]
    found = sorted(map(tuple, reports.epidemic_waves(covid(spark, cases)).collect()))
    assert found == [
        ("PT", 1, day(0), day(0), day(26), 40, 50),
        ("PT", 2, day(42), day(42), day(48), 12, 11),
    ]


def test_every_aircraft_of_a_fleet_is_accounted_for(spark):
    flights = [
        flight("TAP1", "a1", None, "LPPT", "2019-05-01 10:00:00"),
        flight("TAP2", "a2", None, "LPPT", "2019-06-01 10:00:00"),
        flight("TAP2", "a3", None, "LPPT", "2019-06-01 10:00:00"),
        flight("TAP9", "a1", None, "LPPT", "2020-01-05 10:00:00"),
        flight("TAP9", "a1", None, "LPPT", "2020-01-05 10:00:00"),
        flight("DLH9", "a1", None, "LPPT", "2020-01-06 10:00:00"),
        flight(None, "a2", None, "LPPT", "2020-01-07 10:00:00"),
        flight("TAP7", "new", None, "LPPT", "2020-02-01 10:00:00"),
    ]
    rows = reports.fleet_retention(staging.stage_flights(spark.createDataFrame(flights, FLIGHTS_LANDED))).collect()
    assert len(rows) == 24
    assert {tuple(r) for r in rows if (r.year, r.month) in ((2020, 1), (2020, 2))} == {
        ("TAP", 2020, 1, 3, 1, 1, 1), ("TAP", 2020, 2, 3, 0, 0, 3)
    }


def test_every_landed_flight_has_one_reason(spark):
    flights = [
        flight("A", "a", None, None, None),
        flight("A", "a", None, "LPPT", None),
        flight("A", "a", None, "LPPT", "2021-02-30 10:00:00"),
        flight("A", "a", None, "ZZZZ", "31/01/2021 10:00"),
        flight("A", "a", None, "ZZZZ", "2021-01-31 10:00:00"),
        flight("A", "a", None, "XXXX", "2021-01-31 10:00:00"),
        *[flight("A", "a", None, "EDDF", "2021-01-31 10:00:00")] * 2,
    ]
    airports = spark.createDataFrame([*AIRPORTS, airport(9, "XXXX", None)], AIRPORTS_RAW)
    rows = reports.load_reconciliation(reports.flights_with_reason(spark.createDataFrame(flights, FLIGHTS_LANDED), airports))
    assert [tuple(r) for r in rows.collect()] == [("flights_202101_000a.csv.gz", 8, 1, 1, 2, 1, 1, 2)]


def test_keywords_count_posts_once_and_keep_days_without_posts(spark):
    post = lambda i, words, country="pt ": (i, "2021-01-31", words, {"country": country, "state": None}, "en", None)
    posts = spark.createDataFrame(
        [post(1, ["#Mask", "mask", "vaccine"]), post(1, ["#Mask"]), post(2, [" MASK "]), post(3, ["masks", None]), post(4, None)], TWEETS_RAW
    )
    cases = covid(spark, [("PT", dt.date(2021, 1, 31), 5), ("PT", dt.date(2021, 1, 31), 1), ("DE", dt.date(2021, 1, 30), 2)])
    found = {tuple(r) for r in reports.keyword_use_and_cases(posts, cases, ["mask", "vaccine"]).collect()}
    assert found == {
        (20210131, "PT", "mask", 2, 6), (20210131, "PT", "vaccine", 1, 6), (20210130, "DE", "mask", 0, 2), (20210130, "DE", "vaccine", 0, 2)
    }


def test_forecast_uses_only_earlier_days_and_beats_repeating_the_last_week(spark):
    start = dt.date(2021, 10, 1)
    # Made-up growth of a tenth a week with a weekly rhythm.
    level = lambda i: int(1000 * 1.1 ** (i / 7)) * (1 + (i % 7 == 2))
    cases = [("PT", start + dt.timedelta(days=i), level(i)) for i in range(92)]
    known = [c for c in cases if c[1] < dt.date(2021, 12, 1)]
    found = {r.date: r.predicted for r in reports.cases_forecast(covid(spark, cases), "2021-12").collect()}
    assert found == {r.date: r.predicted for r in reports.cases_forecast(covid(spark, known), "2021-12").collect()}
    assert len(found) == 31
    actual = {day: n for _, day, n in cases}
    repeated = {day: actual[day - dt.timedelta(days=7 * ((day - dt.date(2021, 12, 1)).days // 7 + 1))] for day in found}
    error = lambda guess: sum(abs(guess[day] - actual[day]) for day in found)
    assert error(found) < error(repeated)


def test_exposure_weighs_planes_by_recent_cases(spark):
    covid_rows = covid(spark, [("DE", dt.date(2021, 1, 1), 5), ("DE", dt.date(2021, 1, 3), 2), ("FR", dt.date(2021, 1, 3), 7)])
    traffic = spark.createDataFrame(
        [(20210103, "DE", "PT", 2), (20210103, "FR", "PT", 2), (20210109, "DE", "PT", 3), (20210110, "DE", "PT", 1), (20210103, "PT", "PT", 9)],
        "fk_date INT, origin_iso2 STRING, dest_iso2 STRING, nr_planes BIGINT",
    )
    found = {tuple(r) for r in reports.imported_case_exposure(traffic, covid_rows).collect()}
    assert found == {(20210103, "PT", 4, 28, "DE"), (20210109, "PT", 3, 6, "DE"), (20210110, "PT", 1, 0, None)}


def test_dashboard_describes_every_row_of_the_fact(spark):
    fact = covid(spark, [("PT", dt.date(2021, 1, 31), 7), ("PT", dt.date(2021, 1, 31), 7), ("ZZ", dt.date(2021, 1, 4), None)])
    found = sorted(tuple(r)[:17] for r in reports.covid_dashboard(fact, spark.createDataFrame([(1, "Portugal", "PT", "PRT")], DIM_COUNTRY)).collect())
    sunday = (20210131, "PT", "Portugal", "PRT", dt.date(2021, 1, 31), 2021, 4, 31, 1, 1, 31, "January", 1, "Sunday", 0, 1, 7)
    monday = (20210104, "ZZ", None, None, dt.date(2021, 1, 4), 2021, 1, 4, 1, 1, 4, "January", 2, "Monday", 1, 0, None)
    assert found == [monday, sunday, sunday]


def test_recovery_is_grouped_by_the_latest_vaccination_level(spark):
    arrivals = [(20190110, "PT", "LPPT", 10), (20210110, "PT", "LPPT", 5), (20190210, "PT", "LPPT", 20), (20210210, "PT", "LPPT", 8),
                (20190110, "DE", "EDDF", 9), (20210110, "DE", "EDDF", 9)]
    share = "people_fully_vaccinated_per_hundred"
    given = [("PRT", "2021-02-10", 12.0), ("PRT", "2021-02-10", 25.0), ("PRT", "2021-02-20", None), ("PRT", "2021-03-05", 99.0), ("DEU", "2021-01-01", None)]
    rows = [{"iso_code": code, "date": day, share: value} for code, day, value in given]
    vaccinations = [tuple(row.get(f) for f in VACCINATION_STAGING.fieldNames()) for row in rows]
    found = reports.arrivals_by_vaccination_level(
        spark.createDataFrame(arrivals, F_AIRPORT_ARRIVALS),
        spark.createDataFrame(vaccinations, VACCINATION_STAGING),
        spark.createDataFrame([("Portugal", "PT", "PRT"), ("Germany", "DE", "DEU")], COUNTRIES_STAGING),
    )
    assert sorted(map(tuple, found.collect())) == [(0, 1, 5, 10, 0.5), (20, 1, 8, 20, 0.4)]
