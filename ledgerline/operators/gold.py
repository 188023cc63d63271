"""Gold tables: the sales fact, the monthly aggregate and the calendar dimension."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions import batch_day_start, rounded_quotient
from ledgerline.operators.cleanse import BUSINESS_COLUMNS

FACT_COLUMNS = BUSINESS_COLUMNS + ["date_key", "year_month"]
MONTHLY_COLUMNS = [
    "year_month", "region", "total_revenue", "total_units", "order_count", "unique_customers",
    "avg_order_value", "max_order_value", "period_start", "period_end",
]


def build_fact(rows: DataFrame) -> DataFrame:
    """The eight business columns plus `date_key` (yyyyMMdd int) and `year_month`."""
    return rows.select(
        *BUSINESS_COLUMNS,
        F.date_format("sale_date", "yyyyMMdd").cast("int").alias("date_key"),
        F.date_format("sale_date", "yyyy-MM").alias("year_month"),
    )


def stamp(df: DataFrame, loaded_at: dt.datetime, batch_id: str, time_col: str = "_gold_loaded_at") -> DataFrame:
    """Add the load time and batch stamps a gold table carries."""
    return df.withColumns({time_col: F.lit(loaded_at), "_batch_id": F.lit(batch_id)})


def monthly_sales(fact: DataFrame, unique_orders: bool = True) -> DataFrame:
    """Per `(year_month, region)`: revenue, units, orders, customers, average, max and sale period.

    Region is grouped as exact text. Revenue sums the per-row rounded revenue;
    the customer count ignores NULL. The fact's key is `sale_id`, so with
    `unique_orders` the distinct order count is the count of non-NULL ids and
    only the customer count needs a distinct aggregate (no row expansion);
    pass False for input that may repeat a sale. Partial aggregation runs
    map-side; the group count is months x regions, so the final stage is small.
    """
    orders = F.count("sale_id") if unique_orders else F.count_distinct("sale_id")
    return fact.groupBy("year_month", "region").agg(
        F.round(F.sum("revenue"), 2).cast(DecimalType(38, 2)).alias("total_revenue"),
        F.sum("quantity").cast("long").alias("total_units"),
        orders.alias("order_count"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.sum("revenue").alias("_revenue_sum"),
        F.count("revenue").alias("_revenue_n"),
        F.max("revenue").alias("max_order_value"),
        F.min("sale_date").alias("period_start"),
        F.max("sale_date").alias("period_end"),
    ).withColumn(
        "avg_order_value", rounded_quotient("_revenue_sum", "_revenue_n", 2, precision=29)
    ).select(*MONTHLY_COLUMNS)


def rollup_from_monthly(monthly: DataFrame) -> DataFrame:
    """Yearly regional figures answered from the monthly table instead of the fact.

    Sums, minima and maxima roll up; the average is recomputed from the rolled
    up revenue and order count. Distinct customers do not add and are left out.
    """
    return (
        monthly.withColumn("year", F.substring("year_month", 1, 4).cast("int"))
        .groupBy("year", "region")
        .agg(
            F.sum("total_revenue").alias("total_revenue"),
            F.sum("total_units").cast("long").alias("total_units"),
            F.sum("order_count").cast("long").alias("order_count"),
            F.max("max_order_value").alias("max_order_value"),
            F.min("period_start").alias("period_start"),
            F.max("period_end").alias("period_end"),
        )
        .withColumn(
            "avg_order_value", rounded_quotient("total_revenue", "order_count", 2, precision=38)
        )
        .withColumn("total_revenue", F.col("total_revenue").cast(DecimalType(38, 2)))
        .select(
            "year", "region", "total_revenue", "total_units", "order_count", "avg_order_value",
            "max_order_value", "period_start", "period_end",
        )
    )


def month_changes(history: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch and sale month, the versions it opened and closed, and the sales and revenue the month then held.

    `batches` holds the batch_id of each batch to report. A version adds its revenue to its
    month when it opens and takes it away when it closes; summed per month and time, these
    changes are few, and the running sums are taken over them.
    """
    def event(time: str, opened: int) -> Column:
        return F.struct(
            F.col(time).alias("_t"), F.lit(opened).alias("opened"), F.lit(1 - opened).alias("closed"),
            (F.col("revenue") if opened else -F.col("revenue")).alias("amount"))

    events = history.select(
        F.date_format("sale_date", "yyyy-MM").alias("year_month"), F.inline(F.array(event("_effective_from", 1), event("_effective_to", 0))))
    changes = events.where(F.col("_t").isNotNull()).groupBy("year_month", "_t").agg(
        *[F.sum(c).alias(c) for c in ("opened", "closed", "amount")])
    so_far = Window.partitionBy("year_month").orderBy("_t")
    held = changes.select(
        "_t", "year_month", F.col("opened").alias("opened_versions"), F.col("closed").alias("closed_versions"),
        F.sum(F.col("opened") - F.col("closed")).over(so_far).alias("sale_count"),
        F.sum("amount").over(so_far).cast(DecimalType(38, 2)).alias("total_revenue"))
    return batches.select("batch_id", batch_day_start("batch_id").alias("_t")).join(held, "_t").drop("_t")


def covering_dimension(fact: DataFrame, master: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """A dimension with one row for every key in the master data or on a sale, so that joins lose no sales.

    Keys found only on sales have `in_master` false and NULL in the other columns. The fact
    is reduced to its distinct keys before the join.
    """
    known = master.where(F.col(key).isNotNull()).select(key, *columns, F.lit(True).alias("in_master"))
    sold = fact.where(F.col(key).isNotNull()).select(key).distinct()
    return known.join(sold, key, "full_outer").select(key, *columns, F.coalesce("in_master", F.lit(False)).alias("in_master"))


def date_spine(spark: SparkSession, start: dt.date, end: dt.date, col: str = "date") -> DataFrame:
    """One row per day from `start` to `end`, both included, generated in parallel."""
    days = (end - start).days + 1
    return spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias(col))


def build_dim_date(
    spark: SparkSession,
    start: dt.date = dt.date(2018, 1, 1),
    end: dt.date = dt.date(2030, 12, 31),
    fiscal_start_month: int = 7,
) -> DataFrame:
    """Calendar dimension; the fiscal year is named for the year it ends in."""
    d = F.col("date")
    return date_spine(spark, start, end).select(
        d,
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_key"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_num"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        (F.last_day(d) == d).alias("is_month_end"),
        (F.year(d) + F.when((F.month(d) >= fiscal_start_month) & F.lit(fiscal_start_month > 1), 1)
         .otherwise(0)).alias("fiscal_year"),
    )
