"""Session helpers: the shared folder for job outputs and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Folder every executor can reach, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must be present. A local session without it
    (tests, a laptop) gets a fresh temporary folder, registered as the
    checkpoint folder so that ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="airepi-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/airepi-runs/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves its URI.

    Probing with a read would raise and report a failed query instead.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def large_input_settings(input_bytes: int, split_bytes: int = 256 << 20) -> dict[str, str]:
    """Spark settings for a load over ``input_bytes`` of landed data.

    Scans split files into ``split_bytes`` pieces. Shuffles carry projected,
    partly aggregated rows, far fewer bytes than the input, so the initial
    shuffle width is one partition per GiB of input (between 200 and 100,000),
    and adaptive execution merges small partitions and splits skewed ones at
    run time. Streaming state (seen post ids) is kept in RocksDB, off the JVM
    heap. Apply with ``SparkSession.builder.config(map=...)`` or
    ``spark.conf.set`` for the SQL settings.
    """
    shuffle = min(100_000, max(200, input_bytes // (1 << 30)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 << 20),
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }
