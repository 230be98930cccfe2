"""Readers for the landed feeds.

Every reader declares its schema (no inference scan) and sets ``escape='"'``
for CSV so that doubled quotes inside quoted fields round-trip.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from airepi.schemas import FLIGHTS_RAW

_CORRUPT = "_corrupt_line"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def landed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed flight table: raw flight columns plus ``source_file``."""
    return read_table(spark, data_dir, "flights")


def read_flight_csv(spark: SparkSession, paths: str | Sequence[str], with_file_name: bool = True) -> DataFrame:
    """Headed (optionally gzip) flight CSV files, by glob or list, with the declared schema.

    A file whose header does not list the declared columns in order fails.

    ``source_file`` is the base name of the file each row came from, taken
    from the scan's file metadata. Gzip files are not splittable: each file is
    one task, so land large months as several files.
    """
    reader = (
        spark.read.schema(FLIGHTS_RAW)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("mode", "FAILFAST")
    )
    df = reader.csv(list(paths) if not isinstance(paths, str) else paths)
    if with_file_name:
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
    return df


def read_csv_feed(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """One headed CSV feed with the columns of ``schema``; another header fails.

    Empty fields become null; text such as 'NA' stays text.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", False)
        .option("sep", sep)
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .csv(path)
    )


def _picked_by_name(options: dict, spark: SparkSession, path: str, schema: StructType | None) -> DataFrame:
    """Headed CSV files with one header, columns picked by name and cast.

    Spark takes the names from one file; reading with them as a declared
    schema makes it compare the header of every file and fail on a difference.
    """
    reader = spark.read.options(header=True, escape='"', **options)
    names = reader.csv(path).schema
    raw = reader.schema(names).option("enforceSchema", False).csv(path)
    if schema is None:
        return raw
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_csv_by_name(spark: SparkSession, path: str, schema: StructType, sep: str = ",") -> DataFrame:
    """A headed CSV feed whose columns are picked by header name, then cast to ``schema``.

    Header columns not in ``schema`` are ignored, so the feed may add columns.
    Files of one feed must have the same header; a different one fails.
    """
    return _picked_by_name({"sep": sep}, spark, path, schema)


def read_csv_recursive(
    spark: SparkSession, root: str, name_pattern: str, schema: StructType | None = None
) -> DataFrame:
    """Every file under ``root`` whose name matches ``name_pattern`` (a glob), read as headed CSV.

    With ``schema``, columns are picked by header name and cast; other header
    columns are ignored. A file with another header than the rest fails.
    """
    return _picked_by_name({"recursiveFileLookup": True, "pathGlobFilter": name_pattern}, spark, root, schema)


def _field_count(line: F.Column, sep: str) -> F.Column:
    """Number of fields in a CSV line, not counting separators inside double quotes."""
    outside_quotes = f"{sep}(?=(?:[^\"]*\"[^\"]*\")*[^\"]*$)"
    return F.size(F.split(line, outside_quotes, -1))


def read_csv_skip_bad(
    spark: SparkSession, path: str, schema: StructType, sep: str = ",", quote: str = '"'
) -> tuple[DataFrame, Observation]:
    """A headed, quoted CSV feed without the lines that have more fields than the header.

    Returns the kept rows and an :class:`Observation` whose ``skipped_lines``
    metric is filled in by the first action on them. Lines with fewer fields
    are kept and padded with nulls. Spark flags every line whose field count
    differs from the schema; only those flagged lines are re-counted,
    quote-aware, to tell long lines from short ones.
    """
    with_line = StructType(schema.fields + [StructField(_CORRUPT, StringType())])
    parsed = (
        spark.read.schema(with_line)
        .option("header", True)
        .option("sep", sep)
        .option("quote", quote)
        .option("escape", quote)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", _CORRUPT)
        .csv(path)
    )
    too_long = F.col(_CORRUPT).isNotNull() & (_field_count(F.col(_CORRUPT), sep) > len(schema.fields))
    report = Observation("skipped_lines")
    kept = parsed.observe(report, F.count_if(too_long).alias("skipped_lines")).where(~too_long).drop(_CORRUPT)
    return kept, report


def read_json_lines(spark: SparkSession, root: str, schema: StructType, name_pattern: str | None = None) -> DataFrame:
    """JSON-lines files (gzip or plain) anywhere under ``root``, with a declared nested schema."""
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    if name_pattern:
        reader = reader.option("pathGlobFilter", name_pattern)
    return reader.json(root)


def read_json_document(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """One JSON document holding an array of objects (one row per object).

    A multi-line document is read whole by one task; it suits small feeds
    such as the per-country vaccination file.
    """
    return spark.read.schema(schema).option("multiLine", True).json(path)


def _without_first_lines(lines: DataFrame, count: int) -> DataFrame:
    """Text lines without the first ``count`` of each file.

    Lines of a block follow each other in one task, so a line's place in the
    file's first block is its distance from that block's first line.
    """
    placed = lines.select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
    )
    first = placed.where("block = 0").groupBy("file").agg(F.min("at").alias("first"))
    return placed.join(first, "file").where((F.col("block") > 0) | (F.col("at") >= F.col("first") + count)).select("value")


def read_delimited_by_position(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = "|",
    header_lines: int = 0,
    quoting: bool = False,
) -> DataFrame:
    """Delimited text loaded by position into ``schema``.

    Without quoting, quote characters are ordinary text. The first
    ``header_lines`` lines of every file are left out; with more than one, a
    quoted field may not contain a line end.
    """
    if header_lines > 1:
        options = {"sep": sep, "mode": "FAILFAST", **({"escape": '"'} if quoting else {"quote": ""})}
        lines = _without_first_lines(spark.read.text(path), header_lines)
        return lines.select(F.from_csv("value", schema.simpleString()[7:-1].replace(":", " "), options).alias("r")).select("r.*")
    reader = (
        spark.read.schema(schema)
        .option("sep", sep)
        .option("header", header_lines == 1)
        .option("mode", "FAILFAST")
    )
    reader = reader.option("escape", '"') if quoting else reader.option("quote", "")
    return reader.csv(path)


def read_parquet_by_position(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parquet loaded by position: the i-th column becomes the i-th column of ``schema``, cast."""
    df = spark.read.parquet(path)
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"{path} has {len(df.columns)} columns, the table {len(schema.fields)}")
    return df.select(
        *[F.col(f"`{src}`").cast(f.dataType).alias(f.name) for src, f in zip(df.columns, schema.fields)]
    )


def fill_template(template: str, **values: object) -> str:
    """Fill run variables such as ``{month}`` into a source path template."""
    return template.format(**values)


def read_templated(spark: SparkSession, template: str, base_path: str | None = None, **values: object) -> DataFrame:
    """Parquet at a path filled from ``template``, so a run reads only its own slice.

    ``base_path`` keeps partition columns of the filled path in the result.
    """
    reader = spark.read
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(fill_template(template, **values))
