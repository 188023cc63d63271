"""Monitoring reports over landed and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import batch_day_start, safe_ratio


def quarantine_summary(typed: DataFrame, rejects: DataFrame, batch_col: str = "batch_id") -> DataFrame:
    """Per batch and broken rule: rejected rows and their share of the batch's rows.

    A rejected row counts once under every rule it broke. Both sides are
    aggregated to one row per batch (and rule) before they are joined.
    """
    per_rule = (
        rejects.select(batch_col, F.explode("_failed_rules").alias("rule"))
        .groupBy(batch_col, "rule").agg(F.count("*").alias("rejected_rows"))
    )
    per_batch = typed.groupBy(batch_col).agg(F.count("*").alias("batch_rows"))
    return (
        per_rule.join(per_batch, batch_col)
        .select(batch_col, "rule", "rejected_rows", "batch_rows",
                safe_ratio("rejected_rows", "batch_rows").alias("rejected_share"))
    )


def late_landed_rows(landed: DataFrame, time_col: str = "modified_date", batch_col: str = "batch_id") -> DataFrame:
    """Per landing batch: rows whose change time is before the previous batch's day.

    Such a row should have arrived with an earlier batch; an incremental copy
    whose watermark has already passed its change time never picks it up.
    The batch list (one row per batch) gets each batch's predecessor with a
    window; rows are then compared with their batch's predecessor day and
    counted per batch. A row without a change time is not counted as late.
    """
    batches = landed.select(batch_col).distinct().withColumn(
        "_prev_start", batch_day_start(F.lag(batch_col).over(Window.orderBy(batch_col)))
    )
    late = F.coalesce(F.col(time_col) < F.col("_prev_start"), F.lit(False))
    return (
        landed.select(batch_col, time_col)
        .join(batches, batch_col)
        .groupBy(batch_col)
        .agg(
            F.count("*").alias("landed_rows"),
            F.count_if(late).alias("late_rows"),
            F.min(F.when(late, F.col(time_col))).alias("oldest_late_change"),
        )
        .withColumn("late_share", safe_ratio("late_rows", "landed_rows"))
    )
