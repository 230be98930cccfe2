"""Streaming versions of flight staging, the airport arrivals fact and the social fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airepi import functions as fn
from airepi.plans import facts, staging
from airepi.plans.loads import merge_months
from airepi.plans.warehouse import Warehouse
from airepi.schemas import FLIGHTS_RAW, TWEETS_RAW


# Landed bytes that a batch takes by default. Every batch has a fixed cost for its commits and for the
# months that it changes, so batches of a few small files would take longer to commit than to read.
BATCH_BYTES = 128 << 20


def _batch_size(files_per_batch: int | None) -> dict[str, int]:
    """Reader option that ends a batch at a number of files, or at ``BATCH_BYTES`` if none is given."""
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {"maxBytesPerTrigger": BATCH_BYTES}


def _flight_file_stream(spark: SparkSession, landing_dir: str, files_per_batch: int | None) -> DataFrame:
    """Headed gzip CSV flight files as they appear in ``landing_dir``, with their file name."""
    return (
        spark.readStream.schema(FLIGHTS_RAW)
        .option("header", True)
        .option("enforceSchema", False)
        .option("escape", '"')
        .option("pathGlobFilter", "*.csv.gz")
        .options(**_batch_size(files_per_batch))
        .csv(landing_dir)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _run(writer, available_now: bool, spark: SparkSession) -> None:
    """Process what has landed and stop, or keep running every minute in the background.

    State grows with the data, so it is kept in RocksDB, off the heap.

    A running stream is listed in ``spark.streams.active`` and can be stopped
    there; its checkpoint lets a later start resume where it stopped.
    """
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
        query = writer.trigger(**trigger).start()
    finally:
        spark.conf.set(STATE_STORE, before)
    if available_now:
        query.awaitTermination()


def stage_flights_continuously(
    spark: SparkSession,
    landing_dir: str,
    staging_path: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Append staged flights of every newly landed file to ``staging_path``.

    The Parquet file sink commits each batch in its own log together with
    the source offsets in ``checkpoint``: a restart resumes after the last
    committed file and never writes a file's rows twice. With
    ``available_now`` the job processes what has landed and stops; otherwise
    it keeps running. Returns the staged table as committed so far.
    """
    staged = staging.stage_flights(_flight_file_stream(spark, landing_dir, files_per_batch))
    writer = staged.writeStream.format("parquet").option("checkpointLocation", checkpoint).option("path", staging_path)
    _run(writer, available_now, spark)
    return spark.read.parquet(staging_path)


def maintain_airport_arrivals(
    spark: SparkSession,
    landing_dir: str,
    airports_staging: DataFrame,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Keep ``f_airportarrivals`` current as flight files land, late rows included.

    The streaming state remembers each (day, airport, aircraft) once, so a
    flight that is filed again does not count twice and no stored flight is
    read again. Every batch brings the new totals of the days and airports it
    changes; they replace the stored rows of the same keys, so repeating a
    batch after a stop changes nothing. A batch without known destinations
    leaves the fact as it is.
    """
    arrivals = facts.arrivals_at_known_airports(
        staging.stage_flights(_flight_file_stream(spark, landing_dir, files_per_batch)), airports_staging
    )
    keys = ["fk_date", "country_iso2", "airport_code"]
    counts = (
        arrivals.dropDuplicates([*keys, "transponder_id"])
        .groupBy(*keys)
        .agg(F.count("transponder_id").cast("int").alias("nr_arrivals"))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        merge_months(wh, "f_airportarrivals", changed, keys)
        changed.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    _run(writer, available_now, spark)
    return wh.read("f_airportarrivals")


def maintain_social_daily(
    spark: SparkSession,
    posts_dir: str,
    wh: Warehouse,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Keep the daily post counts per country and sentiment current as posts land.

    Posts are Parquet files in ``posts_dir``. The streaming state remembers each
    post's day, country, sentiment and id once, so a copy that arrives in a later
    batch is not counted again, while a post that returns with another sentiment
    counts there too, as in the fact. The state lives in ``checkpoint`` and
    survives restarts. Every batch brings the new counts of the groups it changes,
    and only their months are written.
    """
    posts = spark.readStream.schema(TWEETS_RAW).options(**_batch_size(files_per_batch)).parquet(posts_dir)
    keys = ["fk_date", "country_iso2", "sentiment"]
    counts = (
        posts.where(F.col("location").isNotNull() & F.col("date").isNotNull())
        .select(
            fn.date_key_from_date("date").alias("fk_date"),
            fn.normalize_country(F.col("location.country")).alias("country_iso2"),
            "sentiment",
            "tweet_id",
        )
        .where(F.col("fk_date").isNotNull())
        .dropDuplicates([*keys, "tweet_id"])
        .groupBy(*keys)
        .agg(F.count("tweet_id").alias("n_posts"))
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        merge_months(wh, "f_socialdaily", changed, keys)
        changed.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    _run(writer, available_now, spark)
    return wh.read("f_socialdaily")
