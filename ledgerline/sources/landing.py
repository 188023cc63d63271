"""The landing zone: copied source batches stored as Parquet under `<root>/<table>/batch=<id>`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

BATCH_DIR = "batch"


def batch_path(root: str, table: str, batch_id: str) -> str:
    """The folder of one landed batch of a table."""
    return f"{root.rstrip('/')}/{table}/{BATCH_DIR}={batch_id}"


def write_landing(df: DataFrame, root: str, table: str, batch_id: str, files: int | None = None) -> str:
    """Write one copied batch into its batch folder, replacing what the folder held.

    `files` fixes the number of data files (the copy's merged-file option);
    rows are spread evenly over them. Returns the batch folder.
    """
    return write_landing_counted(df, root, table, batch_id, files)[0]


def write_landing_counted(
    df: DataFrame, root: str, table: str, batch_id: str, files: int | None = None
) -> tuple[str, int]:
    """`write_landing` that also returns the rows written, observed during the write itself."""
    path = batch_path(root, table, batch_id)
    copied = Observation(f"copy_{table}_{batch_id}")
    out = df.observe(copied, F.count(F.lit(1)).alias("rows"))
    out = out.repartition(files) if files else out
    out.write.mode("overwrite").parquet(path)
    return path, int(copied.get["rows"])


def write_landing_batches(df: DataFrame, root: str, table: str, batch_col: str = "batch_id") -> str:
    """Lay out many batches at once, one folder per value of `batch_col`.

    Rows keep every column, `batch_col` included. Dynamic partition overwrite
    makes a re-delivered batch replace only its own folder. The rebalance hint
    lets adaptive execution pack small batches into few files and split a
    batch that holds a large share of the rows over several tasks.
    """
    path = f"{root.rstrip('/')}/{table}"
    (
        df.withColumn(BATCH_DIR, F.col(batch_col))
        .hint("rebalance", BATCH_DIR)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_DIR)
        .parquet(path)
    )
    return path


def read_landing(spark: SparkSession, root: str, table: str, batch_id: str) -> DataFrame:
    """Read one batch folder with the schema it was landed with.

    A batch that was never landed gives an empty frame with the table's
    schema rather than an error.
    """
    try:
        return spark.read.option("recursiveFileLookup", "true").parquet(batch_path(root, table, batch_id))
    except AnalysisException as exc:
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        everything = spark.read.parquet(f"{root.rstrip('/')}/{table}")
        return everything.where(F.col(BATCH_DIR) == batch_id).drop(BATCH_DIR)


def read_landing_all(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Every landed batch of a table; the folder name column is dropped."""
    return spark.read.parquet(f"{root.rstrip('/')}/{table}").drop(BATCH_DIR)
