"""Reading input tables and choosing where a job writes its outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

SPLIT_BYTES = ("spark.sql.files.maxPartitionBytes", str(32 << 20))
SHUFFLE_PARTS = ("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1000")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan `<data_dir>/<name>.parquet`; filters and projections reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_small_splits(spark: SparkSession) -> None:
    """Have scans cut stored tables into parts of SPLIT_BYTES, unless the session has a setting of its own.

    A task that sorts or aggregates what it scans then needs the same memory however large the table is.
    """
    if not spark.conf.get(SPLIT_BYTES[0], None):
        spark.conf.set(*SPLIT_BYTES)


def shuffle_small_parts(spark: SparkSession) -> None:
    """Have shuffles deal rows into SHUFFLE_PARTS parts, unless the session has a setting or more partitions of its own.

    Adaptive execution puts small parts together up to its advisory size, so a task that sorts or
    aggregates what was shuffled needs the same memory however large the table is.
    """
    if not spark.conf.get(SHUFFLE_PARTS[0], None) and int(spark.conf.get("spark.sql.shuffle.partitions")) < int(SHUFFLE_PARTS[1]):
        spark.conf.set(*SHUFFLE_PARTS)


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`.

    On a cluster this setting names storage every executor can reach, and it is
    used as is; a cluster session without it is an error, because a folder on
    one machine is not visible to the executors. Only a local-mode session
    without the setting gets a fresh local folder as its checkpoint directory.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
    elif spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerline-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to shared storage before running jobs that write tables")
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the shared root; never reused."""
    return f"{shared_root(spark)}/ledgerline/{job}-{uuid.uuid4().hex[:12]}"
