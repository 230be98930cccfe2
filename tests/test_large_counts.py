"""Head counts beyond the int range: the jobs that report them neither fail nor lose them.

The tables are made up for the tests; no real country has so many people.
"""

from __future__ import annotations

from dataclasses import replace

import pytest

from airepi.jobs import analyses, common, model, reports, steps
from airepi.plans import delta, pipeline
from airepi.schemas import AIRPORTS_RAW, FLIGHTS_LANDED, VACCINATION_ELEMENT

MANY = 2_434_244_659


def elements(*counts):
    """One country's report elements of consecutive days with the given head counts."""
    values = dict.fromkeys(VACCINATION_ELEMENT.fieldNames())
    return [
        values | {"date": f"2021-03-0{day}", "people_vaccinated": float(n), "people_fully_vaccinated": float(n - 1)}
        for day, n in enumerate(counts, start=1)
    ]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("large-counts"))
    flight = dict.fromkeys(FLIGHTS_LANDED.fieldNames()) | {
        "callsign": "TAP1", "icao24": "a1", "destination": "AAAA", "lastseen": "2021-03-01 10:00:00", "day": "2021-03-01",
    }
    airport = dict.fromkeys(AIRPORTS_RAW.fieldNames()) | {"id": 1, "ident": "AAAA", "name": "A", "iso_country": "AA"}
    flights = [flight | {"source_file": f"flights_2021{month}_000a.csv.gz"} for month in ("03", "11")]
    cases = [(f"2021-03-0{day}", "AA", "A", "X", 5, 10, 0, 0) for day in (1, 2, 3)]
    feeds = {
        "flights": (flights, FLIGHTS_LANDED),
        "airports": ([airport], AIRPORTS_RAW),
        "countries": ([("A", "AA", "AAA")], "name string, alpha_2 string, alpha_3 string"),
        "vaccinations": (
            [("A", "AAA", elements(7, MANY)), ("World", "AGG_WLD", elements(9, MANY + 2))],
            f"country string, iso_code string, data array<{VACCINATION_ELEMENT.simpleString()}>",
        ),
        "case_reports": (
            cases,
            "date_reported string, country_code string, country string, who_region string, "
            "new_cases long, cumulative_cases long, new_deaths long, cumulative_deaths long",
        ),
    }
    for name, (rows, schema) in feeds.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_head_counts_are_rounded_whole(spark, tables):
    found = {(r.iso_code, r.date): r.people_vaccinated for r in steps.narrow_to_int(spark, tables).collect()}
    assert found[("AGG_WLD", "2021-03-02")] == MANY + 2
    assert found[("AAA", "2021-03-01")] == 7


def test_country_days_keep_large_counts(spark, tables):
    found = {r.fk_date: (r.new_cases, r.people_vaccinated) for r in steps.coalesce_keys(spark, tables).collect()}
    assert found == {20210301: (5, 7), 20210302: (5, MANY), 20210303: (5, None)}


def test_the_fact_has_every_row_and_the_counts_that_its_type_holds(spark, tables):
    found = model.fact_country_covid(spark, tables)
    assert dict(found.dtypes)["people_vaccinated"] == dict(found.dtypes)["people_fully_vaccinated"] == "int"
    assert {r.fk_date: (r.cumulative_cases, r.people_vaccinated) for r in found.collect()} == {
        20210301: (10, 7), 20210302: (10, None), 20210303: (10, None),
    }


def test_worldwide_sum_has_large_counts(spark, tables):
    found = {r.fk_date: r.people_vaccinated for r in analyses.world_cases_vs_vaccination(spark, tables).collect()}
    assert found == {20210301: 7, 20210302: MANY, 20210303: MANY}


@pytest.mark.parametrize("job", [steps.join_cases_vaccinations, steps.sort_descending])
def test_joined_figures_keep_large_counts(spark, tables, job):
    assert sorted((r.fk_date, r.people_vaccinated or 0) for r in job(spark, tables).collect()) == [
        (20210301, 7), (20210302, MANY), (20210303, 0),
    ]


@pytest.mark.parametrize(
    "job, rows",
    [
        (model.check_not_empty, 3),
        (model.build_warehouse, 3),
        (model.resume_warehouse_build, 3),
        (model.run_audit_log, 3),
    ],
)
def test_loads_take_large_counts(spark, tables, job, rows):
    counts = [r.asDict() for r in job(spark, tables).collect()]
    assert rows in [r.get("row_count", r.get("rows_received")) for r in counts if r.get("table_name") == "f_countrycovid"]


def test_dashboard_has_every_day(spark, tables):
    found = reports.covid_dashboard_table(spark, tables).collect()
    assert sorted((r.fk_date, r.country_name, r.people_vaccinated) for r in found if r.fk_date == 20210301) == [(20210301, "A", 7)]
    assert len(found) == 3


def test_monthly_load_takes_large_counts(spark, tables):
    wh, feeds = common.new_warehouse(spark, "t-large-counts"), common.feeds(spark, tables)
    pipeline.build_warehouse(spark, replace(feeds, flights=feeds.flights.where("source_file < 'flights_202111'")), wh)
    after = {r.table_name: r.rows_after for r in delta.load_delta(spark, feeds, wh).collect()}
    assert (after["f_countrycovid"], after["flights_staging"]) == (3, 2)
