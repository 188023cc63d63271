"""What the sales history looked like earlier, and which landed files it rests on."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions import utc_date
from ledgerline.operators.cleanse import failed_rules, is_valid
from ledgerline.operators.dedup import LATEST_SALE_ORDER_COLUMNS


def _month_start_from(ts: str) -> Column:
    """The first day of a month whose 00:00 UTC is at or after a time."""
    before = F.timestamp_micros(F.unix_micros(ts) - 1)
    return F.add_months(F.trunc(utc_date(before), "MM"), 1)


def revenue_restatement(history: DataFrame) -> DataFrame:
    """Each sale month's revenue as it was known at 00:00 UTC on the first day of every later month.

    A version adds its revenue at the first such time it is in force and takes it away at
    the first one after it closed. Summed per sale month and time, these few changes are
    carried forward over all report times; versions are never paired with them. Returns
    reported_at, year_month, revenue, sale_count and restated_by: the change since the
    report before, NULL where that one had no such month.
    """
    opened, closed = _month_start_from("_effective_from"), _month_start_from("_effective_to")
    month = F.date_format("sale_date", "yyyy-MM").alias("year_month")
    last = history.agg(F.max(opened)).scalar()
    events = history.select(month, F.inline(F.array(
        F.struct(opened.alias("day"), F.col("revenue").alias("amount"), F.lit(1).alias("sales")),
        F.struct(closed.alias("day"), (-F.col("revenue")).alias("amount"), F.lit(-1).alias("sales")),
    ))).where(F.col("day").isNotNull())
    changes = events.groupBy("year_month", "day").agg(F.sum("amount").alias("amount"), F.sum("sales").alias("sales"))
    times = changes.groupBy("year_month").agg(F.min("day").alias("first")).select(
        "year_month", F.explode(F.sequence("first", last, F.expr("INTERVAL 1 MONTH"))).alias("day"))
    in_order = Window.partitionBy("year_month").orderBy("day")
    known = times.join(changes, ["year_month", "day"], "left").select(
        "year_month", "day", F.sum("amount").over(in_order).cast(DecimalType(38, 2)).alias("revenue"), F.sum("sales").over(in_order).alias("sale_count"))
    shown = known.where(F.col("sale_count") > 0)
    follows = F.lag("day").over(in_order) == F.add_months("day", -1)
    return shown.select(
        F.timestamp_micros(F.unix_date("day").cast("long") * 86_400_000_000).alias("reported_at"), "year_month", "revenue", "sale_count",
        F.when(follows, F.col("revenue") - F.lag("revenue").over(in_order)).cast(DecimalType(38, 2)).alias("restated_by"))


def landed_file_lineage(typed: DataFrame, history: DataFrame, as_of: dt.date) -> DataFrame:
    """Per landed file: its rows, its rejects, and the versions that its rows opened.

    `history` names the batch and file of each version in `_batch_id` and `_source_file`.
    Both sides are reduced to one row per file before they meet.
    """
    files = typed.groupBy("batch_id", "landing_file").agg(
        F.count("*").alias("landed_rows"), F.count_if(~is_valid(as_of)).alias("quarantined_rows"))
    versions = history.groupBy(F.col("_batch_id").alias("batch_id"), F.col("_source_file").alias("landing_file")).agg(
        F.count_if("_is_current").alias("current_sales"), F.count_if(~F.col("_is_current")).alias("closed_versions"),
        F.sum(F.when(F.col("_is_current"), F.col("revenue"))).alias("current_revenue"))
    zero = {c: F.coalesce(c, F.lit(0)) for c in ("current_sales", "closed_versions", "current_revenue")}
    return files.join(versions, ["batch_id", "landing_file"], "left").select(
        "batch_id", "landing_file", "landed_rows", "quarantined_rows", zero["current_sales"].cast("long").alias("current_sales"),
        zero["closed_versions"].cast("long").alias("closed_versions"), zero["current_revenue"].cast(DecimalType(38, 2)).alias("current_revenue"))


def quarantine_follow_up(typed: DataFrame, as_of: dt.date) -> DataFrame:
    """Sales whose newest landed row was rejected: missing from the fact, or shown with an older row's values.

    One aggregate keeps each sale's newest row and its newest valid row side by side, with
    partial results taken before the shuffle.
    """
    ordering = F.struct(*LATEST_SALE_ORDER_COLUMNS, "revenue")
    newest = typed.where(F.col("sale_id").isNotNull()).groupBy("sale_id").agg(
        F.max(ordering).alias("row"), F.max(F.when(is_valid(as_of), ordering)).alias("shown"))
    rows = newest.select("sale_id", "row.*", F.col("shown").isNotNull().alias("in_fact"), F.col("shown.revenue").alias("gold_revenue"))
    return rows.where(~is_valid(as_of)).select(
        "sale_id", F.when(F.col("in_fact"), "outdated").otherwise("missing").alias("gold_state"), failed_rules(as_of).alias("_failed_rules"),
        "batch_id", "landing_file", "gold_revenue")
