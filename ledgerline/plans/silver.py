"""Silver stage jobs over the landed sales table.

Each function takes a session and the folder holding the input tables and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import cleanse, dedup, gold
from ledgerline.plans.settings import AS_OF
from ledgerline.sources.layout import write_clustered
from ledgerline.sources.sinks import append_batches
from ledgerline.sources.tables import read_small_splits, read_table, run_folder, shuffle_small_parts


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed sales table as copied from the source."""
    read_small_splits(spark)
    shuffle_small_parts(spark)
    return read_table(spark, data_dir, "sale_landing")


def typed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed row cast, cleaned and priced."""
    return cleanse.type_sales(landing(spark, data_dir))


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed ids, date, quantity and price; bad text becomes NULL, no defaults."""
    return cleanse.cast_columns(landing(spark, data_dir)).select(
        "sale_id", "customer_id", "product_id", "sale_date", "quantity", "unit_price"
    )


def normalize_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed region text next to its trimmed, upper-cased form."""
    return landing(spark, data_dir).select(
        "sale_id", F.col("region").alias("region_raw"), cleanse.trim_upper("region").alias("region")
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed quantity, price and region with NULLs replaced by the silver defaults."""
    typed = cleanse.cast_columns(landing(spark, data_dir)).transform(cleanse.normalize_text)
    return cleanse.fill_defaults(typed).select("sale_id", "quantity", "unit_price", "region")


def derive_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-line revenue rounded to cents."""
    return typed_sales(spark, data_dir).select("sale_id", "quantity", "unit_price", "revenue")


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows passing every validation rule as of the run date."""
    return cleanse.filter_valid(typed_sales(spark, data_dir), AS_OF)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows failing validation, with the reason and the broken rules."""
    return cleanse.quarantine_rows(typed_sales(spark, data_dir), AS_OF)


def quarantine_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows appended to a quarantine table, one partition per batch, and read back.

    Appending with dynamic partition overwrite writes each batch's rejects
    once, also when the job runs again.
    """
    rejects = rejected_rows(spark, data_dir)
    out = f"{run_folder(spark, 'quarantine')}/quarantine"
    if not append_batches(rejects, out, "batch_id"):
        return rejects.where(F.lit(False))
    return spark.read.parquet(out).select(*rejects.columns)


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest valid version of each sale."""
    return dedup.dedup_sales(filter_valid(spark, data_dir))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold sales fact: one row per sale with date key and month."""
    return gold.build_fact(dedup_latest(spark, data_dir))


def monthly_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly regional aggregate of the fact."""
    return gold.monthly_sales(fact(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly table overwritten, clustered by month and region, and read back."""
    out = write_clustered(
        monthly_aggregate(spark, data_dir), ["year_month", "region"],
        f"{run_folder(spark, 'monthly_sales')}/agg_sales_monthly",
    )
    return spark.read.parquet(out).select(*gold.MONTHLY_COLUMNS)


def rollup_from_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly regional figures rolled up from the monthly aggregate."""
    return gold.rollup_from_monthly(monthly_aggregate(spark, data_dir))
