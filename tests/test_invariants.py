"""Laws that tie queries together over the real tables."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import control
from ledgerline.plans import reports
from ledgerline.plans.silver import landing

UTC = dt.timezone.utc


def test_period_to_date_on_the_last_day_equals_the_period_total(spark, sf001):
    mtd = reports.revenue_mtd(spark, sf001).where(F.last_day("date") == F.col("date")).select(
        F.date_format("date", "yyyy-MM").alias("year_month"), "region", "revenue_mtd")
    monthly = reports.revenue_prior_year(spark, sf001).select("year_month", "region", "revenue")
    joined = mtd.join(monthly, ["year_month", "region"])
    assert joined.count() == monthly.count()
    assert joined.where(~F.col("revenue_mtd").eqNullSafe(F.col("revenue"))).count() == 0
    ytd = reports.revenue_ytd(spark, sf001).where(F.date_format("date", "MM-dd") == "12-31")
    yearly = reports.total_revenue(spark, sf001)
    both = ytd.select(F.year("date").alias("year"), "region", "revenue_ytd").join(yearly, ["year", "region"])
    assert both.where(F.col("revenue_ytd") != F.col("total_revenue")).count() == 0


def test_rolling_twelve_months_in_december_is_the_year(spark, sf001):
    roll = reports.revenue_rolling_12m(spark, sf001).where(F.col("year_month").endswith("-12"))
    yearly = reports.total_revenue(spark, sf001)
    joined = roll.select(F.substring("year_month", 1, 4).cast("int").alias("year"), "region", "revenue_rolling_12m") \
        .join(yearly, ["year", "region"])
    assert joined.where(F.col("revenue_rolling_12m") != F.col("total_revenue")).count() == 0


def test_consecutive_watermark_ranges_partition_the_source(spark, sf001):
    src = landing(spark, sf001)
    low = dt.datetime(2023, 1, 1, tzinfo=UTC)
    mid = dt.datetime(2023, 6, 30, 12, tzinfo=UTC)
    high = control.high_watermark(src, "modified_date").collect()[0][0]
    ts = dt.datetime(2025, 7, 1, tzinfo=UTC)
    first = control.extract_incremental(src, "modified_date", low, mid, "R1", ts).drop("_ingested_at", "_batch_id")
    second = control.extract_incremental(src, "modified_date", mid, high, "R2", ts).drop("_ingested_at", "_batch_id")
    whole = control.extract_incremental(src, "modified_date", low, high, "R", ts).drop("_ingested_at", "_batch_id")
    both = first.unionByName(second)
    assert both.exceptAll(whole).isEmpty() and whole.exceptAll(both).isEmpty()
    assert first.intersectAll(second).isEmpty()
