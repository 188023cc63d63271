"""Steps of a job kept as written tables, so that a lost executor costs no more than one step."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import run_folder

LEAST_PARTITIONS = "spark.sql.files.minPartitionNum"
# Whole texts travel to Python in batches of this size at most, instead of several times as much.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def written(df: DataFrame, step: str) -> DataFrame:
    """The rows, written under the shared folder of `spark.checkpoint.dir` and read back."""
    spark = df.sparkSession
    path = f"{run_folder(spark, step)}.parquet"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def send_small_batches(spark: SparkSession) -> None:
    """Have Python get whole texts in batches of BATCH_BYTES, unless the session has a setting of its own."""
    if not spark.conf.get(BATCH_BYTES[0], None):
        spark.conf.set(*BATCH_BYTES)


def keep_layout(spark: SparkSession) -> None:
    """Have stored tables cut into the same partitions from now on, also when executors come or go.

    Numbers that rows get from their place in a scan then mean the same rows in every job.
    Settings that the session already has stay as they are.
    """
    send_small_batches(spark)
    if not spark.conf.get(LEAST_PARTITIONS, None):
        spark.conf.set(LEAST_PARTITIONS, str(spark.sparkContext.defaultParallelism))


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The rows of a stored table with a number for each, and the name of its column, which is a free one."""
    keep_layout(docs.sparkSession)
    taken = {c.lower() for c in docs.columns}
    name = next(n for i in count() if (n := f"row_{i}") not in taken)
    return docs.withColumn(name, F.monotonically_increasing_id()), name
