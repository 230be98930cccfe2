"""Each job with a DuckDB statement of its result is compared with it, row for row.

The jobs run on the small table set with nulls, repeated rows and repeated
keys, and the core facts also on the smallest generated set.
"""

from __future__ import annotations

import pytest

from airepi.jobs import analyses, inspection, model, reports, steps
from table_rows import assert_same_rows


def _pairs():
    for module in (model, analyses, inspection, reports, steps):
        for name in dir(module):
            if not name.endswith("_SQL") or name.startswith("_"):
                continue
            job = getattr(module, name[: -len("_SQL")].lower(), None)
            sql = getattr(module, name)
            if callable(job) and job.__module__ == module.__name__ and isinstance(sql, str):
                yield pytest.param(job, sql, id=f"{module.__name__.rsplit('.', 1)[1]}.{job.__name__}")


@pytest.mark.parametrize("job, sql", list(_pairs()))
def test_job_matches_sql_on_odd_tables(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), odd, sql)


@pytest.mark.parametrize(
    "job, sql",
    [
        (model.fact_airport_arrivals, model.FACT_AIRPORT_ARRIVALS_SQL),
        (model.fact_airline_flights, model.FACT_AIRLINE_FLIGHTS_SQL),
        (model.fact_country_covid, model.FACT_COUNTRY_COVID_SQL),
        (analyses.world_cases_vs_vaccination, analyses.WORLD_CASES_VS_VACCINATION_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_core_jobs_on_smallest_tables(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


def test_every_job_with_sql_is_covered():
    names = {p.values[0].__name__ for p in _pairs()}
    assert {"fact_airport_arrivals", "dim_airline", "build_warehouse", "tweets_vs_cases"} <= names
