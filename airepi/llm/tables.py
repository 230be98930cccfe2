"""Helpers shared by the operators: stored intermediate tables and bounded batches of text."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airepi.session import run_folder

#: Bytes of text that one step of a Python task handles at a time.
SLICE_BYTES = 4 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a folder of landed tables."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage, so that what follows reads small files instead of the
    texts again and a lost executor costs nothing that was finished before.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` as a struct ``doc``, with a ``row_key`` of its own.

    Ids may be missing or repeated. A row read straight from a Parquet file is
    known by the file and its place there; other rows are stored with their
    keys. So the keys are the same whenever the result is read.
    """
    plan = docs._jdf.queryExecution().analyzed()
    if plan.children().isEmpty() and "_metadata" not in docs.columns:
        place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
        try:
            placed = docs.select(place.alias("row_key"), F.struct("*").alias("doc"))
            if plan.relation().location().rootPaths().size() == 1:  # several may name a file twice
                return placed
        except AnalysisException:  # no rows of Parquet files
            pass
    return stored(docs.select(F.monotonically_increasing_id().alias("row_key"), F.struct("*").alias("doc")), "keyed")


def without_rows(keyed: DataFrame, dropped: DataFrame) -> DataFrame:
    """The rows of ``keyed_rows`` as they were, without those whose ``row_key`` is in ``dropped``."""
    return keyed.join(dropped, "row_key", "left_anti").select("doc.*")


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows with their texts as UTF-8 bytes (null: empty), about ``limit`` bytes of text at a time."""
    for batch in batches:
        texts = batch.column(batch.schema.get_field_index(column)).cast(pa.binary())
        start = size = 0
        for i in range(len(texts)):
            value = texts[i].as_buffer()
            size += len(value) if value is not None else 0
            if size >= limit or i + 1 == len(texts):
                count = i + 1 - start
                yield (
                    batch.slice(start, count),
                    [t if t is not None else b"" for t in texts.slice(start, count).to_pylist()],
                )
                start, size = i + 1, 0
