"""Airport history across loads, airline name enrichment, fact merges and the run log, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from airepi.plans import dimensions
from airepi.plans.warehouse import Warehouse
from airepi.schemas import AIRPORTS_STAGING, DIM_AIRLINE
from airepi.session import run_folder


def snapshot(spark, rows):
    return dimensions.airport_snapshot(spark.createDataFrame(rows, AIRPORTS_STAGING))


def test_airport_history_versions_and_current_values(spark):
    first = snapshot(spark, [(1, "LPPT", "large_airport", "Lisbon", "PT", "Lisboa"),
                             (2, "EDDF", "large_airport", "Frankfurt", "DE", "Frankfurt")])
    second = snapshot(spark, [(1, "LPPT", "large_airport", "Lisbon Humberto Delgado", "PT", "Lisboa"),
                              (2, "EDDF", "large_airport", "Frankfurt", "DE", "Frankfurt"),
                              (3, "FYWH", "medium_airport", "Windhoek", "NA", None)])
    history = dimensions.airport_scd6(dimensions.empty_airport_history(spark), first, "2021-11-01")
    history = dimensions.airport_scd6(spark.createDataFrame(history.collect(), history.schema), second, "2021-12-01")
    rows = {(r.code, r.version): r for r in history.collect()}
    assert set(rows) == {("LPPT", 1), ("LPPT", 2), ("EDDF", 1), ("FYWH", 1)}
    old, new = rows[("LPPT", 1)], rows[("LPPT", 2)]
    assert (old.name, old.is_current, old.valid_to) == ("Lisbon", 0, dt.date(2021, 11, 30))
    assert (new.name, new.is_current, new.valid_from, new.valid_to) == (
        "Lisbon Humberto Delgado", 1, dt.date(2021, 12, 1), None)
    assert old.current_name == new.current_name == "Lisbon Humberto Delgado"
    assert rows[("EDDF", 1)].valid_from == dt.date(2021, 11, 1) and rows[("EDDF", 1)].is_current == 1
    assert len({r.id for r in rows.values()}) == 4
    assert rows[("FYWH", 1)].country_iso2 == "NA"


def test_enrichment_replaces_only_placeholders(spark):
    dim = spark.createDataFrame(
        [(1, "", "TODO: Enrich"), (2, "TAP", "TODO: Enrich"), (3, "DLH", "Lufthansa"), (4, "hvc", "TODO: Enrich")],
        DIM_AIRLINE,
    )
    reference = spark.createDataFrame([("TAP", "TAP Air Portugal"), ("DLH", "Other name"), ("TAP", "A duplicate")],
                                      "code STRING, name STRING")
    got = {r.code: (r.id, r.name) for r in dimensions.enrich_airline_names(dim, reference).collect()}
    assert got == {"": (1, "TODO: Enrich"), "TAP": (2, "A duplicate"), "DLH": (3, "Lufthansa"),
                   "hvc": (4, "TODO: Enrich")}


def covid_row(day, iso2, new_cases):
    return (day, iso2, new_cases, 1, 0, 0, None, None, None, None)


def test_run_log_records_each_write(spark):
    wh = Warehouse(spark, run_folder(spark, "t-runlog"))
    wh.create_tables(["dim_airline"])
    rows = spark.createDataFrame([(1, "TAP", "TODO: Enrich")], DIM_AIRLINE)
    wh.append("dim_airline", rows)
    wh.append("dim_airline", rows.where(F.lit(False)))
    log = wh.write_run_log("run-1").orderBy("loaded_at").collect()
    assert [(r.run_id, r.table_name, r.action, r.rows_received) for r in log] == [
        ("run-1", "dim_airline", "append", 1),
        ("run-1", "dim_airline", "append", 0),
    ]
    wh.create_tables(["dim_airline"])
    assert wh.row_count("dim_airline") == 1
