"""A hand-made example of the whole load, with the facts and dimensions worked out by hand.

The flights, airports, countries, cases and vaccinations below are small
made-up rows; each row exercises one rule (see the comment beside it).
"""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from airepi.operators.quality import DataQualityError
from airepi.plans import pipeline, staging
from airepi.plans.warehouse import Warehouse
from airepi.schemas import AIRPORTS_RAW, CASES_RAW, COUNTRIES_RAW, FLIGHTS_LANDED, TWEETS_RAW, VACCINATIONS_RAW
from airepi.session import run_folder
from table_rows import rows_of


def flight(callsign, icao24, origin, destination, lastseen):
    values = dict.fromkeys(FLIGHTS_LANDED.fieldNames())
    values.update(
        callsign=callsign,
        icao24=icao24,
        origin=origin,
        destination=destination,
        lastseen=lastseen,
        day=(lastseen or "2021-01-31")[:10] + " 00:00:00+00:00",
        source_file="flights_202101_000a.csv.gz",
    )
    return tuple(values[f] for f in FLIGHTS_LANDED.fieldNames())


FLIGHTS = [
    flight("TAP101", "a1", "EDDF", "LPPT", "2021-01-31 08:00:00+00:00"),  # base case
    flight("TAP103", "a1", "EDDF", "LPPT", "2021-01-31 23:50:00+00:00"),  # same aircraft again counts once
    flight("TAP105", "a2", "EDDF", "LPPT", "2021-01-31 12:00:00+00:00"),  # second aircraft
    flight("TAP107", "a1", None, "LPPT", "2021-02-01 00:10:00+00:00"),  # null origin is kept
    flight("N12AB", "a3", "LPPT", "EDDF", "2021-01-31 09:00:00+00:00"),  # no three-letter run
    flight("9hvca1", "a4", "LPPT", "ZZZZ", "2021-01-31 09:00:00+00:00"),  # lower-case match, unknown airport
    flight(None, "a5", "EDDF", "FYWH", "2021-01-31 09:00:00+00:00"),  # null callsign: arrivals only
    flight("DLH1", None, "LPPT", "EDDF", "2021-02-01 09:00:00+00:00"),  # null transponder counts 0
    flight("AFR1", "a6", "LPPT", None, "2021-01-31 09:00:00+00:00"),  # no destination: dropped in staging
    flight("KLM1", "a7", "LPPT", "EDDF", None),  # no arrival time: dimension only
]


def airport(id_, ident, iso):
    values = dict.fromkeys(AIRPORTS_RAW.fieldNames())
    values.update(id=id_, ident=ident, iso_country=iso, type="small_airport", name=f"Airport {id_}")
    return tuple(values[f] for f in AIRPORTS_RAW.fieldNames())


AIRPORTS = [
    airport(1, "LPPT", "PT"),
    airport(2, "EDDF", "DE"),
    airport(2, "EDDF", "DE"),  # repeated feed row
    airport(3, "FYWH", "NA"),  # NA is Namibia
    airport(4, None, "PT"),  # no code
]

COUNTRIES = [("Portugal", "PT", "PRT"), ("Germany", "DE", "DEU"), ("Namibia", "NA", "NAM"), ("Nowhere", None, "XXX")]

CASES = [
    ("2021-01-30", "PT", "Portugal", "EURO", 0, 0, 0, 0),  # zero total is dropped
    ("2021-01-31", "PT", "Portugal", "EURO", 10, 10, 0, 0),  # has a vaccination match
    ("2021-02-01", "PT", "Portugal", "EURO", -2, 8, 0, 0),  # correction kept, nothing carried forward
    ("2021-01-31", "NA", "Namibia", "AFRO", 3, 3, 0, 0),  # NA is a country
    ("2021-01-31", "ZZ", "Nowhere", "AFRO", 5, 5, 0, 0),  # unknown country is dropped
]


def report(date, people, share):
    return Row(
        date=date,
        total_vaccinations=None,
        people_vaccinated=people,
        total_vaccinations_per_hundred=None,
        people_vaccinated_per_hundred=share,
        daily_vaccinations=None,
        daily_vaccinations_per_million=None,
        daily_vaccinations_raw=None,
        people_fully_vaccinated=None,
        people_fully_vaccinated_per_hundred=None,
    )


VACCINATIONS = [
    ("Portugal", "PRT", [report("2021-01-31", 100.0, 1.5), report("2021-02-02", 150.0, 2.25)]),
    ("World", "WORLD", [report("2021-01-31", 999.0, 0.1)]),  # not a country code
]


def feeds(spark, flights=FLIGHTS, airports=AIRPORTS, cases=CASES) -> pipeline.Feeds:
    return pipeline.Feeds(
        flights=spark.createDataFrame(flights, FLIGHTS_LANDED),
        airports=spark.createDataFrame(airports, AIRPORTS_RAW),
        cases=spark.createDataFrame(cases, CASES_RAW),
        vaccinations=spark.createDataFrame(VACCINATIONS, VACCINATIONS_RAW),
        countries=spark.createDataFrame(COUNTRIES, COUNTRIES_RAW),
    )


@pytest.fixture(scope="module")
def loaded(spark):
    wh = Warehouse(spark, run_folder(spark, "golden"))
    report_rows = pipeline.build_warehouse(spark, feeds(spark), wh).collect()
    return wh, {r.table_name: r.row_count for r in report_rows}


def test_airport_arrivals_fact(loaded):
    wh, _ = loaded
    assert rows_of(wh.read("f_airportarrivals")) == rows_of_list(
        [
            (20210131, "PT", "LPPT", 2),
            (20210131, "DE", "EDDF", 1),
            (20210131, "NA", "FYWH", 1),
            (20210201, "PT", "LPPT", 1),
            (20210201, "DE", "EDDF", 0),
        ]
    )


def test_airline_flights_fact(loaded):
    wh, _ = loaded
    assert rows_of(wh.read("f_airlineflights")) == rows_of_list(
        [
            (20210131, "TAP", "LPPT", "EDDF", 2),
            (20210131, "", "EDDF", "LPPT", 1),
            (20210131, "hvc", "ZZZZ", "LPPT", 1),
            (20210201, "TAP", "LPPT", None, 1),
            (20210201, "DLH", "EDDF", "LPPT", 0),
        ]
    )


def test_country_covid_fact(loaded):
    wh, _ = loaded
    got = rows_of(
        wh.read("f_countrycovid").select(
            "fk_date",
            "country_iso2",
            "new_cases",
            "cumulative_cases",
            "people_vaccinated",
            "people_vaccinated_per_hundred",
        )
    )
    assert got == rows_of_list(
        [
            (20210131, "PT", 10, 10, 100, 1.5),
            (20210131, "NA", 3, 3, None, None),
            (20210201, "PT", -2, 8, None, None),
        ]
    )


def test_dimensions_in_id_order(loaded):
    wh, counts = loaded
    assert counts["flights_staging"] == 9
    assert [r.iso2 for r in wh.read("dim_country").orderBy("id").collect()] == ["DE", "NA", "PT"]
    assert [r.code for r in wh.read("dim_airport").orderBy("id").collect()] == ["EDDF", "FYWH", "LPPT"]
    airlines = wh.read("dim_airline").orderBy("id").collect()
    assert [r.code for r in airlines] == ["", "DLH", "KLM", "TAP", "hvc"]
    assert [r.id for r in airlines] == [1, 2, 3, 4, 5]
    assert {r.name for r in airlines} == {"TODO: Enrich"}


def test_second_load_adds_nothing_and_keeps_ids(spark, loaded):
    wh, counts = loaded
    before = {t: rows_of(wh.read(t)) for t in ("dim_country", "dim_airport", "dim_airline")}
    again = {r.table_name: r.row_count for r in pipeline.build_warehouse(spark, feeds(spark), wh).collect()}
    assert again == counts
    for t, rows in before.items():
        assert rows_of(wh.read(t)) == rows


def test_calendar(loaded):
    wh, counts = loaded
    cal = wh.read("v_dim_date")
    assert counts["v_dim_date"] == 5476
    assert cal.where("day_is_weekday = 1").count() == 3912
    assert cal.where("day_is_last_of_month = 1").count() == 179
    spots = {
        20180101: (1, 1, 2, "Monday"),
        20181231: (1, 365, 2, "Monday"),
        20200229: (9, 60, 7, "Saturday"),
        20210103: (53, 3, 1, "Sunday"),
        20321228: (53, 363, 3, "Tuesday"),
    }
    got = {
        r.date_id: (r.year_week_number, r.year_day_number, r.week_day_number, r.day_name)
        for r in cal.where(cal.date_id.isin(list(spots))).collect()
    }
    assert got == spots
    assert cal.agg({"date_id": "max"}).first()[0] == 20321228


def test_conflicting_airport_fails_unique_key_gate(spark):
    airports = AIRPORTS + [airport(5, "LPPT", "ES")]  # same code, other attributes
    wh = Warehouse(spark, run_folder(spark, "golden-conflict"))
    with pytest.raises(DataQualityError, match="dim_airport"):
        pipeline.build_warehouse(spark, feeds(spark, airports=airports), wh)
    assert not wh.exists("f_airportarrivals")


def test_empty_flights_fail_staging_gate(spark):
    wh = Warehouse(spark, run_folder(spark, "golden-empty"))
    with pytest.raises(DataQualityError, match="flights_staging"):
        pipeline.build_warehouse(spark, feeds(spark, flights=[]), wh)
    assert not wh.exists("dim_country")


def test_three_letter_country_fails_constraint_check(spark):
    airports = AIRPORTS + [airport(6, "GOOD", "PRT")]  # a three-letter code in a two-letter column
    wh = Warehouse(spark, run_folder(spark, "golden-width"))
    with pytest.raises(DataQualityError, match="dim_airport"):
        pipeline.build_warehouse(spark, feeds(spark, airports=airports), wh)
    assert not wh.exists("dim_airport")


def test_staged_posts(spark):
    posts = spark.createDataFrame(
        [
            (1, "2021-01-01", ["a", None, "b"], {"country": "PT", "state": None}, "en", None),
            (2, "2021-01-01", None, {"country": None, "state": None}, "en", None),
            (3, "2021-01-01", ["x"], None, "en", None),  # no location: dropped
            (4, "2021-01-01", ["a", None, " b"], {"country": "pt ", "state": None}, "en", None),
        ],
        TWEETS_RAW,
    )
    got = {r.tweet_id: (r.keywords, r.country) for r in staging.stage_tweets(posts).collect()}
    assert got == {1: ("a,b", "PT"), 2: ("", None), 4: ("a, b", "pt ")}


def rows_of_list(rows):
    from collections import Counter

    return Counter(tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in rows)
