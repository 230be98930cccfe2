"""Data-quality gates: non-empty tables, unique dimension keys, declared constraints.

Each gate has a report function that returns a DataFrame and a checking
function that raises :class:`DataQualityError` when the report shows a failure.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airepi import functions as fn
from airepi.schemas import REPORT_GATE


class DataQualityError(ValueError):
    """A quality gate failed; later steps of the load must not run.

    ``counts`` holds what was counted, for gates that look at declared rules.
    """

    def __init__(self, message: str, counts: dict[str, int] | None = None):
        super().__init__(message)
        self.counts = counts or {}


def check_not_empty(spark: SparkSession, tables: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Count each table in order and raise on the first empty one.

    Returns one row per table (table_name, row_count, passed). Tables after an
    empty one are not counted.
    """
    rows = []
    for name, df in tables:
        n = df.count()
        rows.append((name, n, n > 0))
        if n == 0:
            raise DataQualityError(f"Data quality check failed. {name} returned no results")
    return spark.createDataFrame(rows, REPORT_GATE)


def unique_key_report(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Key values that occur in more than one row, per (table, key column).

    Columns: table_name, key_value, occurrences. Comparison is exact text.
    """
    parts = [
        df.groupBy(F.col(key).cast("string").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(name).alias("table_name"), "key_value", "occurrences")
        for name, df, key in tables
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def check_unique_keys(tables: Sequence[tuple[str, DataFrame, str]]) -> DataFrame:
    """Report repeated dimension keys after examining all tables; raise if any repeats."""
    report = unique_key_report(tables)
    summary = report.groupBy("table_name").agg(F.count(F.lit(1)).alias("keys")).collect()
    if summary:
        detail = ", ".join(f"{r['table_name']} has {r['keys']} repeated keys" for r in summary)
        raise DataQualityError(f"Data quality check failed. {detail}")
    return report


def constraint_counts(spec: dict[str, tuple[int | None, bool]]) -> list[Column]:
    """Aggregates that count each column's violations, as ``<column>__nulls`` and ``<column>__wide``."""
    aggs = []
    for column, (width, not_null) in spec.items():
        c = F.col(column)
        if not_null:
            aggs.append(F.count_if(c.isNull()).alias(f"{column}__nulls"))
        if width is not None:
            aggs.append(F.count_if(fn.byte_length(c.cast("string")) > width).alias(f"{column}__wide"))
    return aggs


def fail_on_violations(table_name: str, counts: dict[str, int]) -> None:
    """Raise when any count of :func:`constraint_counts` is above 0."""
    bad = {name: n for name, n in counts.items() if n and name.endswith(("__nulls", "__wide"))}
    if bad:
        detail = ", ".join(f"{name.replace('__nulls', ': nulls').replace('__wide', ': too wide')} {n}" for name, n in bad.items())
        raise DataQualityError(f"Constraint check failed for {table_name}: {detail}", counts)


def constraint_report(table_name: str, df: DataFrame, spec: dict[str, tuple[int | None, bool]]) -> DataFrame:
    """NOT NULL and width violations of one table, computed in a single pass.

    ``spec`` maps a column to (width in UTF-8 bytes or None, not null). One
    output row per listed column: table_name, column_name, null_violations,
    width_violations.
    """
    counts = df.agg(*constraint_counts(spec))
    counted = [F.col(c) if c in counts.columns else F.lit(0).cast("bigint").alias(c)
               for column in spec for c in (f"{column}__nulls", f"{column}__wide")]
    counts = counts.select(*counted)
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.coalesce(F.col(f"{column}__nulls"), F.lit(0).cast("bigint")).alias("null_violations"),
                F.coalesce(F.col(f"{column}__wide"), F.lit(0).cast("bigint")).alias("width_violations"),
            )
            for column in spec
        ]
    )
    return counts.select(F.inline(rows))
