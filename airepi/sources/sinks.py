"""Writers: replaced Parquet datasets and headed CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airepi.operators.relational import assign_ids


def write_parquet(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Replace the Parquet dataset at ``path``.

    ``df`` must not read ``path`` itself: Spark refuses to overwrite a path it
    is reading from.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)


def with_row_index(df: DataFrame, order: list[str], index_col: str = "row_index") -> DataFrame:
    """Prefix a 0-based row index, unique and gap-free, numbered in ``order``."""
    numbered = assign_ids(df, order, index_col, start=-1)
    return numbered.select(F.col(index_col).cast("bigint").alias(index_col), *df.columns)


def write_csv_with_index(
    df: DataFrame, path: str, order: list[str] | None = None, sep: str = ",", index_col: str = "row_index"
) -> None:
    """Write headed CSV with a leading row index, replacing everything in ``path``.

    Quotes inside values are escaped by doubling; nulls are written as empty
    fields and empty strings as ``""``; leading and trailing blanks are kept
    (Spark's CSV writer trims them unless told not to).
    """
    indexed = with_row_index(df, order or df.columns, index_col)
    (
        indexed.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
