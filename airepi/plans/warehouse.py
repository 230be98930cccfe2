"""A Parquet warehouse: one folder per table under a root folder.

Staging tables are replaced on every load, dimensions only ever receive new
rows, and facts are partitioned by month so a month can be replaced alone.
A table with declared constraints is first written aside, which also checks
it, and replaced only if it breaks none; until then the old rows stay readable.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from airepi import functions as fn
from airepi.operators.quality import constraint_counts, fail_on_violations
from airepi.schemas import LOAD_LEDGER, TABLE_SCHEMAS, WAREHOUSE_SPEC
from airepi.session import path_exists

# Tables stored in one folder per yyyyMM month, with the column the month comes from.
MONTH_SOURCE = {
    "f_airportarrivals": "fk_date",
    "f_airlineflights": "fk_date",
    "f_countrycovid": "fk_date",
    "f_socialdaily": "fk_date",
    "aircraft_summaries": "fk_date",
    "flights_staging": "arrival_at",
}
MONTH_PARTITIONED = set(MONTH_SOURCE)
# Tables that are made by their own jobs only.
NOT_CREATED = {"v_dim_date", "flights_rejected", "aircraft_summaries"}
# Aggregated tables are range partitioned on their keys before writing: each task
# writes a run of consecutive days (few files per month), and a month or a day
# holding a large share of the rows is still split over many tasks by the
# following key columns. Staged flights are written by the tasks that read them.
RANGE_KEYS = {
    "f_airportarrivals": ["fk_date", "country_iso2", "airport_code"],
    "f_airlineflights": ["fk_date", "airline_code", "arrival_code", "departure_code"],
    "f_countrycovid": ["fk_date", "country_iso2"],
    "f_socialdaily": ["fk_date", "country_iso2", "sentiment"],
    "aircraft_summaries": ["fk_date", "country_iso2", "airport_code"],
}
GATHER_BY_MONTH = set(RANGE_KEYS)
PARTITION_COLUMN = "month"


def month_of(table: str):
    """The yyyyMM month column a partitioned table is stored under; null if the row has no valid day."""
    source = MONTH_SOURCE[table]
    key = F.col(source) if source == "fk_date" else fn.date_key_from_timestamp(source, strict=False)
    return fn.month_key(key)


def _partitioned_schema(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField(PARTITION_COLUMN, IntegerType())])


class Warehouse:
    """Tables stored as Parquet folders under ``root`` (any Hadoop-compatible URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # (table, action, rows written, finished at) of every write, in order.
        self.journal: list[tuple[str, str, int, dt.datetime]] = []

    def _observed(self, table: str, df: DataFrame) -> tuple[DataFrame, Observation]:
        """Count the rows a write receives while it runs.

        To be called last before the write: range partitioning reads what is
        above it twice, which would count its rows twice.
        """
        obs = Observation(f"rows_written_{table}_{uuid.uuid4().hex[:8]}")
        return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs

    def _record(self, table: str, action: str, obs: Observation) -> None:
        self.journal.append((table, action, int(obs.get.get("rows", 0)), dt.datetime.now(dt.timezone.utc)))

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def schema(self, table: str) -> StructType:
        base = TABLE_SCHEMAS[table]
        return _partitioned_schema(base) if table in MONTH_PARTITIONED else base

    def exists(self, table: str) -> bool:
        return path_exists(self.spark, self.path(table))

    def read(self, table: str, months: list[int] | None = None, with_month: bool = False) -> DataFrame:
        """The table's rows in declared column order; an absent table reads as empty.

        ``months`` keeps only those month partitions (the filter prunes
        folders, so other months are never listed or read); ``with_month``
        keeps the partition column.
        """
        base = TABLE_SCHEMAS[table]
        cols = [f.name for f in base.fields] + ([PARTITION_COLUMN] if with_month else [])
        if not self.exists(table):
            return self.spark.createDataFrame([], self.schema(table)).select(*cols)
        df = self.spark.read.schema(self.schema(table)).parquet(self.path(table))
        if months is not None:
            df = df.where(F.col(PARTITION_COLUMN).isin(list(months)))
        return df.select(*cols)

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        """Select the declared columns by name and cast them to the declared types."""
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLE_SCHEMAS[table].fields])

    @contextmanager
    def _checked(self, table: str, df: DataFrame, aside_anyway: bool = False) -> Iterator[DataFrame]:
        """The rows of ``df`` to be written, once they are known to break no declared rule.

        They are written aside in one pass that also counts violations, so
        nothing is cached or computed twice, and readers see none of them if
        any rule is broken. Tables without rules need that only if ``df`` reads
        the table itself (``aside_anyway``).
        """
        spec = WAREHOUSE_SPEC.get(table, {})
        if not spec and not aside_anyway:
            yield df
            return
        aside = f"{self.root}/_unpublished/{table}-{uuid.uuid4().hex[:12]}"
        obs = Observation(f"violations_{table}_{uuid.uuid4().hex[:8]}")
        df.observe(obs, F.count(F.lit(1)).alias("rows"), *constraint_counts(spec)).write.parquet(aside)
        try:
            fail_on_violations(table, obs.get)
            yield self.spark.read.schema(df.schema).parquet(aside)
        finally:
            self._delete(aside)

    def _delete(self, path: str) -> None:
        """Delete a folder that this object has written."""
        found = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        found.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(found, True)

    def _with_month(self, table: str, df: DataFrame) -> DataFrame:
        if table not in MONTH_PARTITIONED:
            return df
        return df.withColumn(PARTITION_COLUMN, month_of(table))

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace the whole table with ``df`` (checked first).

        ``df`` must not read the table it replaces.
        """
        with self._checked(table, self._conform(table, df)) as rows:
            out = self._with_month(table, rows)
            if table in GATHER_BY_MONTH:
                out = out.repartitionByRange(*RANGE_KEYS[table]).sortWithinPartitions(*RANGE_KEYS[table])
            out, obs = self._observed(table, out)
            writer = out.write.mode("overwrite")
            if table in MONTH_PARTITIONED:
                writer = writer.partitionBy(PARTITION_COLUMN)
            writer.parquet(self.path(table))
        self._record(table, "replace", obs)

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to the table by column name, cast to the declared types (checked first)."""
        with self._checked(table, self._conform(table, df)) as rows:
            out, obs = self._observed(table, self._with_month(table, rows))
            writer = out.write.mode("append")
            if table in MONTH_PARTITIONED:
                writer = writer.partitionBy(PARTITION_COLUMN)
            writer.parquet(self.path(table))
        self._record(table, "append", obs)

    def replace_month(self, table: str, month: int, df: DataFrame) -> None:
        """Replace one month partition of a fact with ``df``; other months are untouched.

        Writes straight into that partition's folder, so an empty result
        empties the month instead of leaving its old rows in place.
        """
        if table not in MONTH_PARTITIONED:
            raise ValueError(f"{table} is not partitioned by month")
        with self._checked(table, self._conform(table, df)) as rows:
            out, obs = self._observed(table, rows)
            out.write.mode("overwrite").parquet(f"{self.path(table)}/{PARTITION_COLUMN}={month}")
        self._record(table, f"replace month {month}", obs)

    def replace_months(
        self, table: str, df: DataFrame, months: list[int] | None = None, merged: bool = False
    ) -> None:
        """Replace exactly the month partitions present in ``df`` (dynamic overwrite).

        Of the given ``months``, those that ``df`` has no rows for are emptied too.
        ``merged`` rows may come from the table itself, and lie in ranges of its keys already.
        """
        if table not in MONTH_PARTITIONED:
            raise ValueError(f"{table} is not partitioned by month")
        with self._checked(table, self._conform(table, df), merged) as rows:
            if months:
                present = {r[0] for r in rows.select(month_of(table)).distinct().collect()}
                for month in set(months) - present:
                    self.replace_month(table, month, rows.limit(0))
            out = self._with_month(table, rows)
            if table in GATHER_BY_MONTH and not merged:
                out = out.repartitionByRange(*RANGE_KEYS[table])
            out, obs = self._observed(table, out)
            (
                out.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy(PARTITION_COLUMN)
                .parquet(self.path(table))
            )
        self._record(table, "replace months", obs)

    def create_tables(self, tables: list[str] | None = None) -> None:
        """Create each warehouse table as an empty table when it does not exist yet.

        Existing tables, and their rows, are left alone.
        """
        for table in tables or [t for t in TABLE_SCHEMAS if t not in NOT_CREATED]:
            if not self.exists(table):
                empty = self.spark.createDataFrame([], self.schema(table))
                writer = empty.write.mode("overwrite")
                if table in MONTH_PARTITIONED:
                    writer = writer.partitionBy(PARTITION_COLUMN)
                writer.parquet(self.path(table))

    def finished_stages(self, load: str) -> set[str]:
        """Stages that a named load has finished."""
        if not self.exists("load_progress"):
            return set()
        done = self.spark.read.parquet(self.path("load_progress")).where(F.col("load") == load)
        return {r.stage for r in done.collect()}

    def finish_stage(self, load: str, stage: str) -> None:
        """Record that a named load has finished a stage."""
        row = self.spark.createDataFrame([(load, stage)], "load STRING, stage STRING")
        row.coalesce(1).write.mode("append").parquet(self.path("load_progress"))

    def record_files(self, names: DataFrame, status: str, mode: str = "append") -> None:
        """Record landed flight files, given by ``source_file``, as ``started`` or ``done``."""
        rows = names.select(
            F.col("source_file").alias("file_name"), F.current_timestamp().alias("loaded_at"), F.lit(status).alias("status")
        )
        rows.write.mode(mode).parquet(self.path("loaded_files"))

    def recorded_files(self, status: str) -> DataFrame:
        """``source_file`` of the flight files recorded with a status."""
        if self.exists("loaded_files"):
            ledger = self.spark.read.schema(LOAD_LEDGER).parquet(self.path("loaded_files"))
        else:
            ledger = self.spark.createDataFrame([], LOAD_LEDGER)
        return ledger.where(F.col("status") == status).select(F.col("file_name").alias("source_file")).distinct()

    def drop(self, table: str) -> None:
        """Remove a table that this object has written."""
        if not any(entry[0] == table for entry in self.journal):
            raise ValueError(f"{table} was not written here")
        self._delete(self.path(table))

    def row_count(self, table: str) -> int:
        return self.read(table).count()

    def write_run_log(self, run_id: str) -> DataFrame:
        """Append this session's write journal to the ``run_log`` table and return the whole log.

        One row per write: run_id, table_name, action, loaded_at (UTC, when
        the write finished) and rows_received (rows the write carried).
        """
        log = self.spark.createDataFrame(
            [(run_id, t, a, at, n) for t, a, n, at in self.journal],
            "run_id STRING, table_name STRING, action STRING, loaded_at TIMESTAMP, rows_received BIGINT",
        )
        log.write.mode("append").parquet(self.path("run_log"))
        self.journal.clear()
        return self.spark.read.parquet(self.path("run_log"))
