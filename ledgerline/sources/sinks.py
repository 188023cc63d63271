"""Writing tables: replace, idempotent per-batch append, and named registration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def overwrite_table(df: DataFrame, name: str, path: str, fmt: str = "parquet") -> DataFrame:
    """Replace the table's data and schema at `path`, register it as `name`, return it.

    The previous contents and schema are dropped; the first write creates the
    table. The result is read back through the registered name.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").format(fmt).option("path", path).saveAsTable(name)
    return spark.table(name)


def append_batches(
    df: DataFrame, path: str, batch_col: str, fmt: str = "parquet", skip_empty: bool = True
) -> bool:
    """Append rows partitioned by `batch_col`; a re-sent batch replaces its own rows.

    Dynamic partition overwrite touches only the partitions present in `df`,
    so appending a batch twice leaves one copy, and any number of batches can
    go in one job. An empty input writes nothing (pass `skip_empty=False`
    when the caller already knows the input has rows). Returns whether it wrote.
    """
    if skip_empty and df.isEmpty():
        return False
    (
        df.hint("rebalance", batch_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(batch_col)
        .format(fmt)
        .save(path)
    )
    return True


def read_batches(spark: SparkSession, path: str, columns: list[str], fmt: str = "parquet") -> DataFrame:
    """Read a per-batch table back with its columns in the original order."""
    return spark.read.format(fmt).load(path).select(*columns)
