"""Bronze ingestion as a Structured Streaming job over the landing zone.

Landed files are picked up as they arrive, stamped with the audit columns and
written to bronze. Exactly-once output comes from two pieces:

* the file source's checkpoint (kept inside the sink folder) records which
  files each micro-batch read, so after a stop the next run resumes with the
  files not yet committed and a replayed micro-batch reads the same files;
* the sink writes each micro-batch into partitions keyed by (landing batch,
  micro-batch id) with dynamic partition overwrite, so a replay replaces
  exactly what its earlier attempt wrote and nothing else.

A batch that is landed again replaces its earlier delivery, and a full landing batch replaces everything loaded before it. The sink keeps
every micro-batch's rows and `read_bronze_stream` applies that rule when
reading, so the result does not depend on the order in which files arrive or
on micro-batch sizes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerline.operators import bronze

EPOCH_COL = "_stream_epoch"
DELIVERY_COLS = ["_delivery", "_delivered_at"]


def _write_micro_batch(source_table: str, sink: str, after_write: Callable[[int], None] | None):
    def write(batch: DataFrame, epoch_id: int) -> None:
        rows = bronze.stamp_landed(batch, source_table).withColumn(EPOCH_COL, F.lit(epoch_id))
        (
            rows.hint("rebalance", "_batch_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("_batch_id", EPOCH_COL)
            .parquet(sink)
        )
        if after_write is not None:
            after_write(epoch_id)

    return write


def run_bronze_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    sink: str,
    source_table: str,
    max_files_per_trigger: int | None = None,
    after_write: Callable[[int], None] | None = None,
) -> None:
    """Consume every landed file not yet processed into the bronze sink, then stop.

    `schema` is fixed: files are never inferred one by one. Runs with the
    available-now trigger, so it can be scheduled like a batch job and picks
    up where the previous run stopped. `after_write` is called with the
    micro-batch id once its rows are written and before Spark commits the
    micro-batch (for metrics or alerts); if it raises, the micro-batch is
    replayed by the next run.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # All files of one write carry its id in their names; that id tells two deliveries of a batch apart.
    landed = reader.parquet(landing_dir).select(
        "*",
        F.regexp_extract("_metadata.file_name", r"part-\d+-([0-9a-f-]{36})", 1).alias("_delivery"),
        F.col("_metadata.file_modification_time").alias("_delivered_at"),
    )
    query = (
        landed.writeStream.foreachBatch(_write_micro_batch(source_table, sink, after_write))
        .option("checkpointLocation", f"{sink}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_bronze_stream(spark: SparkSession, sink: str) -> DataFrame:
    """The bronze table held by a stream sink: the last delivery of every batch from the latest full one on."""
    stored = spark.read.parquet(sink).drop(EPOCH_COL)
    last = stored.groupBy("_batch_id").agg(F.max_by("_delivery", F.struct("_delivered_at", "_delivery")).alias("_delivery"))
    stored = stored.join(last, ["_batch_id", "_delivery"], "left_semi").drop(*DELIVERY_COLS)
    latest_full = stored.where(F.col("_load_type") == "full").agg(F.max("_batch_id")).scalar()
    live = stored.where(F.coalesce(F.col("_batch_id") >= latest_full, F.lit(True)))
    business = [c for c in stored.columns if c not in bronze.AUDIT_COLUMNS]
    return live.select(*business, *bronze.AUDIT_COLUMNS)
