"""Sales KPIs for every combination of a dashboard's slicers, so that it never scans the fact."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.operators.measures import average_order_value, revenue, units

SLICERS = ("year", "year_month", "region", "segment", "category")
CHOICES = [sum(c, ()) for c in product(((), ("year",), ("year", "year_month")), ((), ("region",)), ((), ("segment",)), ((), ("category",)))]
# Every choice of slicers begins one of these orders, so sorting each customer's cells seven times serves all of them.
ORDERS = [
    ("year", "year_month", "region", "segment", "category"),
    ("region", "year", "segment", "category", "year_month"),
    ("segment", "year", "year_month", "category", "region"),
    ("category", "year", "year_month", "region", "segment"),
    ("region", "segment", "category", "year", "year_month"),
    ("region", "category", "year", "year_month", "segment"),
    ("segment", "category", "year", "year_month", "region"),
]


def _first_in(cells: DataFrame) -> DataFrame:
    """Add `firsts`, with a bit for each choice of slicers: whether a row is its customer's first with these values.

    A choice's distinct customers are then a sum over any rows. Rows are unique per customer and all slicers.
    """
    left = {frozenset(c): i for i, c in enumerate(CHOICES)}
    cells = cells.withColumn("firsts", F.lit(1 << left.pop(frozenset(SLICERS))).cast("long"))
    for order in ORDERS:
        bits = F.col("firsts")
        for size in range(len(order)):
            number = left.pop(frozenset(order[:size]), None)
            if number is not None:
                own = Window.partitionBy("customer_id", *order[:size]).orderBy(*order[size:])
                bits = bits.bitwiseOR(F.when(F.row_number().over(own) == 1, F.lit(1 << number)).otherwise(0))
        cells = cells.withColumn("firsts", bits)
    return cells


def dashboard_cube(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """KPIs per period, region, customer segment and product category, each of them single or all together.

    `period` is a month, a year, or NULL for all time, and a NULL `region` stands for all
    regions. An unknown segment or category is a NULL of its own, so `all_segments` and
    `all_categories` tell it from all together. The fact holds each sale once.

    Distinct customers cannot be added up, but marks of each customer's first row in a
    combination can. The marks are set where a customer's rows lie together, so the fact is
    shuffled by customer once and reduced to one row per month, region, segment and category
    before it is laid out for the 24 kinds of combinations.
    """
    sums = [F.sum(c).alias(c) for c in ("revenue", "orders", "units")]
    sold = fact.groupBy("year_month", "region", "customer_id", "product_id").agg(
        revenue().alias("revenue"), F.count("sale_id").alias("orders"), units().alias("units"))
    bought = sold.join(products.select("product_id", "category"), "product_id", "left").groupBy(
        "year_month", "region", "category", "customer_id").agg(*sums)
    # A fixed number of parts keeps the sorts of one task small.
    parts = int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = bought.repartition(parts, "customer_id").join(customers.select("customer_id", "segment"), "customer_id", "left").groupBy(
        F.substring("year_month", 1, 4).alias("year"), "year_month", "region", "segment", "category", "customer_id").agg(*sums)
    firsts = [f"first_{number}" for number in range(len(CHOICES))]
    small = _first_in(cells).groupBy(*SLICERS).agg(*sums, *[F.sum(F.getbit("firsts", F.lit(i))).alias(c) for i, c in enumerate(firsts)])
    # Spark numbers a choice by the slicers left out, the last one in the lowest bit.
    left_out = [sum(1 << i for i, c in enumerate(reversed(SLICERS)) if c not in choice) for choice in CHOICES]
    combined = small.groupingSets(CHOICES, *SLICERS).agg(
        F.grouping("segment").alias("no_segment"), F.grouping("category").alias("no_category"), F.grouping_id().alias("left_out"),
        F.sum("revenue").cast(DecimalType(38, 4)).alias("total_revenue"), F.sum("orders").alias("total_orders"),
        F.sum("units").alias("total_units"), *[F.sum(c).alias(c) for c in firsts])
    return combined.select(
        F.coalesce("year_month", "year").alias("period"), "region", "segment", (F.col("no_segment") == 1).alias("all_segments"),
        "category", (F.col("no_category") == 1).alias("all_categories"), "total_revenue", "total_orders", "total_units",
        F.coalesce(*[F.when(F.col("left_out") == code, F.col(c)) for code, c in zip(left_out, firsts, strict=True)]).alias("unique_customers"),
        average_order_value("total_revenue", "total_orders").alias("average_order_value"))
