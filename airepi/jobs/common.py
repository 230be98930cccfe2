"""Shared wiring of the named jobs: reading landed tables and opening a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airepi.plans import facts, staging
from airepi.plans.pipeline import Feeds
from airepi.plans.warehouse import Warehouse
from airepi.session import run_folder
from airepi.sources.readers import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def feeds(spark: SparkSession, data_dir: str) -> Feeds:
    """The five feeds of a load, from the landed Parquet tables."""
    return Feeds(
        flights=table(spark, data_dir, "flights"),
        airports=table(spark, data_dir, "airports"),
        cases=table(spark, data_dir, "case_reports"),
        vaccinations=table(spark, data_dir, "vaccinations"),
        countries=table(spark, data_dir, "countries"),
    )


def new_warehouse(spark: SparkSession, job: str) -> Warehouse:
    """An empty warehouse in a fresh folder for one run of ``job``."""
    return Warehouse(spark, run_folder(spark, job))


def staged_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_flights(table(spark, data_dir, "flights"))


def staged_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.stage_airports(table(spark, data_dir, "airports"))


def airport_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airport arrivals fact computed from the landed tables (not stored)."""
    return facts.fact_airport_arrivals(staged_flights(spark, data_dir), staged_airports(spark, data_dir))


def airline_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airline flights fact computed from the landed tables (not stored)."""
    return facts.fact_airline_flights(staged_flights(spark, data_dir))


def _country_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return (
        staging.stage_cases(table(spark, data_dir, "case_reports")),
        staging.stage_vaccinations(table(spark, data_dir, "vaccinations")),
        staging.stage_countries(table(spark, data_dir, "countries")),
    )


def country_covid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country health fact computed from the landed tables (not stored)."""
    return facts.fact_country_covid(*_country_feeds(spark, data_dir))


def country_covid_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of the country health fact with head counts of any size."""
    return facts.country_covid_figures(*_country_feeds(spark, data_dir))
