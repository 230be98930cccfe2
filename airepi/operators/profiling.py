"""Table profiles for validating a landing: null counts, repeated records and fingerprints of contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Null count per column and the table's row count, from one aggregation pass.

    One output row per column: column_name, nulls, rows. Empty strings are
    values, not nulls.
    """
    columns = list(columns or df.columns)
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"__n{i}") for i, c in enumerate(columns)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"), F.col("__rows").alias("rows"))
            for i, c in enumerate(columns)
        ]
    )
    return counts.select(F.inline(rows))


def record_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 digest of the texts and numbers in ``columns``: equal for equal rows, null equal to null.

    Every value is digested with its length, so a text that moves to the next column
    gives another digest. As in a grouping, 0.0 equals -0.0.
    """
    fractions = {name for name, kind in df.dtypes if kind in ("float", "double")}
    values = [(F.col(c) + F.lit(0.0) if c in fractions else F.col(c)).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def repeated_records(
    df: DataFrame, record_columns: Sequence[str], extra_aggs: Sequence = (), compared_only: Sequence[str] = ()
) -> DataFrame:
    """Groups of rows equal in ``record_columns`` (null equal to null) that occur more than once.

    Returns the record columns, ``copies`` (rows in the group) and any extra
    aggregates. Partial aggregation runs before the shuffle, so a record
    repeated millions of times costs one row per task. Texts and numbers that are
    ``compared_only`` belong to the record too, but are not returned: a digest
    stands for them, so wide records are not shuffled whole.
    """
    digest = [record_digest(df, compared_only).alias("_digest")] if compared_only else []
    return (
        df.groupBy(*record_columns, *digest)
        .agg(F.count(F.lit(1)).alias("copies"), *extra_aggs)
        .where(F.col("copies") > 1)
        .drop("_digest")
    )


def content_fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate that is equal for groups holding the same rows equally often, in whatever order.

    It adds up two independent 64-bit hashes of each row. Nulls are hashed as such,
    so a null and an empty text differ.
    """
    values = [value for c in columns for value in (F.col(c).isNull(), F.col(c))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).cast("string") for seed in (1, 2)]
    return F.concat_ws(":", F.count(F.lit(1)), *sums)
