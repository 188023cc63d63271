"""Bronze: landed rows unchanged, stamped with audit columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import batch_day_start

AUDIT_COLUMNS = ["_ingested_at", "_batch_id", "_source_table", "_source_file", "_load_type"]
LANDING_META = ["batch_id", "load_type", "landing_file"]


def add_audit_columns(
    df: DataFrame,
    ingested_at: Column,
    batch_id: Column,
    source_table: str,
    source_file: Column,
    load_type: Column,
    drop: tuple[str, ...] = tuple(LANDING_META),
) -> DataFrame:
    """Append the five audit columns, replacing same-named input columns.

    The landing bookkeeping columns in `drop` are consumed by the stamps and
    not carried forward; business values are untouched.
    """
    stamped = df.withColumns({
        "_ingested_at": ingested_at,
        "_batch_id": batch_id,
        "_source_table": F.lit(source_table),
        "_source_file": source_file,
        "_load_type": load_type,
    })
    keep = [c for c in df.columns if c not in drop and c not in AUDIT_COLUMNS]
    return stamped.select(*keep, *AUDIT_COLUMNS)


def stamp_landed(df: DataFrame, source_table: str) -> DataFrame:
    """Audit columns taken from the landing bookkeeping: the batch's day, id, file and load type."""
    return add_audit_columns(
        df,
        ingested_at=batch_day_start("batch_id"),
        batch_id=F.col("batch_id"),
        source_table=source_table,
        source_file=F.col("landing_file"),
        load_type=F.col("load_type"),
    )


def live_batches(landed: DataFrame, batch_col: str = "batch_id", load_type_col: str = "load_type") -> DataFrame:
    """Rows of the batches a bronze table holds after loading `landed` in batch order.

    A full batch replaces everything loaded before it and incremental batches
    add rows, so the result is every batch from the latest full one on. The
    latest full batch id is a scalar subquery, evaluated once.
    """
    latest_full = landed.where(F.col(load_type_col) == "full").agg(F.max(batch_col)).scalar()
    return landed.where(F.coalesce(F.col(batch_col) >= latest_full, F.lit(True)))


def bronze_rows(landed: DataFrame, source_table: str) -> DataFrame:
    """The bronze table's contents after loading every landed batch."""
    return stamp_landed(live_batches(landed), source_table)
