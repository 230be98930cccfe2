"""Generic relational steps used by the domain builders.

Every function takes and returns DataFrames and is lazy unless its docstring
says otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airepi.session import shared_dir

def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Rows where every named column is non-null."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def anti_join_new_keys(candidates: DataFrame, existing: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Candidates whose key is not present in ``existing`` (exact comparison).

    Equivalent to ``NOT IN`` because neither side ever holds a null key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return candidates.join(existing.select(*keys).distinct(), keys, "left_anti")


def count_distinct_by(df: DataFrame, keys: Sequence[str], column: str, alias: str) -> DataFrame:
    """Distinct non-null ``column`` values per group; a group of nulls counts 0.

    A null key forms its own group. Spark plans this as a two-level aggregate
    whose first shuffle is on (keys, column), so a hot key is spread out.
    """
    return df.groupBy(*keys).agg(F.count_distinct(F.col(column)).alias(alias))


def duplicate_keys(df: DataFrame, key: str, count_alias: str = "n") -> DataFrame:
    """Keys that occur in more than one row, with their row counts (null is one key)."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias(count_alias))
        .where(F.col(count_alias) > 1)
    )


def count_rows(df: DataFrame) -> int:
    """Row count of a table (an action)."""
    return df.count()


def assign_ids(rows: DataFrame, order: Sequence[str | Column], id_col: str = "id", start: int | Column = 0) -> DataFrame:
    """Number rows ``start + 1, start + 2, ...`` in the given total order.

    Rows are range partitioned and sorted on ``order``, numbered inside each
    partition, and shifted by the row counts of the partitions before them (a
    table with one row per partition), so no task sees all rows. The input is
    checkpointed to the shared folder first, since finding the ranges reads it
    once more, and the numbered rows after, so that both their uses see the
    same partitions. ``order`` must be a total order of the rows.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    base = start if isinstance(start, Column) else F.lit(start)
    low_bits = (1 << 33) - 1
    shared_dir(rows.sparkSession)
    ordered = (
        rows.checkpoint(eager=True)
        .repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright(F.col("_mid"), 33))
        .withColumn("_rn", F.col("_mid").bitwiseAND(F.lit(low_bits)) + 1)
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_pid").agg(F.max("_rn").alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    offsets = sizes.select("_pid", (F.sum("_n").over(before) - F.col("_n")).alias("_off"))
    return (
        ordered.join(offsets, "_pid")
        .withColumn(id_col, (base + F.col("_off") + F.col("_rn")).cast("bigint"))
        .drop("_mid", "_pid", "_rn", "_off")
    )


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in a total order (Spark plans a per-partition top-k, then merges)."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """First ``k`` rows of each group in the given order, numbered 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def preview(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows."""
    return df.limit(n)
