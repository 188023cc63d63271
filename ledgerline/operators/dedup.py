"""Keep the newest version of each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Total order that picks the newest landed version of a sale: change time,
# then landing batch and file, then the business values as final tie-breakers.
LATEST_SALE_ORDER_COLUMNS = [
    "modified_date", "batch_id", "landing_file", "customer_id", "product_id", "sale_date",
    "quantity", "unit_price", "region",
]


def latest_sale_order() -> list[Column]:
    """Every ordering column descending with NULL last."""
    return [F.col(c).desc_nulls_last() for c in LATEST_SALE_ORDER_COLUMNS]


def dedup_latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under `order_by`.

    `row_number() == 1` is planned as a window group limit, so each task keeps
    only its local winner per key before the shuffle on `keys`. `order_by`
    should be a total order; rows still tied must be interchangeable.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_by_max(df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """One row per key: the row first under `order_cols`, each descending with NULL last.

    That order is exactly the maximum of a struct of the ordering columns
    (struct comparison puts NULL fields lowest), so the winner is one `max`
    aggregate: partial maxima are taken before the shuffle and only one key
    is sorted on, instead of every ordering column. The other columns ride
    along in the struct; rows tied on every ordering column are decided by
    them, so tied rows must be interchangeable.
    """
    ordering = [c for c in order_cols if c not in keys]  # key columns are constant within a group
    payload = [c for c in df.columns if c not in keys and c not in order_cols]
    fields = ordering + payload
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*fields)).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in fields])
        .select(*df.columns)
    )


def dedup_sales(valid: DataFrame) -> DataFrame:
    """Newest valid version of each sale, business columns only.

    Rows are dealt by sale before they are compared: the aggregate sorts its input, and a
    task that scans a stored table may get a whole row group of any size.
    """
    from ledgerline.operators.cleanse import BUSINESS_COLUMNS

    return latest_by_max(valid.repartition("sale_id"), ["sale_id"], LATEST_SALE_ORDER_COLUMNS).select(*BUSINESS_COLUMNS)
