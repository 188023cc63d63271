"""What customers do over time and what they buy together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# So many products of an order are paired with the rest of it by one task.
PAIRED_AT_ONCE = 32


def churn_by_month(fact: DataFrame, months: int = 3) -> DataFrame:
    """Customers per month and region, and how many of them bought nothing in the next `months` months.

    A customer's months are put in order once, and the gap to the next one tells whether
    the customer left, in whatever region the next sale is. Months whose following ones are
    not over yet (by the latest sale of the whole fact) are left out, as are sales without a
    customer. A customer who bought in two regions in a month counts in both.
    """
    month = F.year("sale_date") * 12 + F.month("sale_date") - 1
    latest = fact.agg(F.max(month)).scalar()
    active = fact.where(F.col("customer_id").isNotNull()).groupBy("customer_id", month.alias("month")).agg(
        F.collect_set(F.struct("region")).alias("regions"))
    following = F.lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    left = F.coalesce(following > F.col("month") + months, F.lit(True))
    return (
        active.withColumn("left", left)
        .where(F.col("month") + months <= latest)
        .select("month", "left", F.inline("regions"))
        .groupBy("month", "region")
        .agg(F.count("*").alias("active_customers"), F.count_if("left").alias("churned_customers"))
        .select(
            F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("year_month"), "region",
            "active_customers", "churned_customers", (F.col("churned_customers") / F.col("active_customers")).alias("churn_rate"))
    )


def order_number(sale_id: str = "sale_id") -> Column:
    """The order a sale line belongs to: the text before the last hyphen, or all of it without one."""
    line = F.substring_index(sale_id, "-", -1)
    before = F.substr(F.col(sale_id), F.lit(1), F.length(sale_id) - F.length(line) - 1)
    return F.when(F.contains(F.col(sale_id), F.lit("-")), before).otherwise(F.col(sale_id))


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share orders, how many, and how much more often than chance (`lift`).

    Orders with the same products are counted as one basket with a weight. A basket holds a
    product once, so the catalog bounds its size; the pairs of a large one are formed by
    several tasks. Lines without a product, and orders of no other lines, are left out.
    """
    lines = fact.where(F.col("product_id").isNotNull()).select(order_number().alias("order"), "product_id")
    baskets = lines.groupBy("order").agg(F.array_sort(F.collect_set("product_id")).alias("basket"))
    baskets = baskets.groupBy("basket").agg(F.count("*").alias("orders"))
    held = baskets.select(F.explode("basket").alias("product"), "orders").groupBy("product").agg(F.sum("orders").alias("held"))
    size = F.size("basket")
    parts = (
        baskets.where(size > 1)
        .withColumn("at", F.explode(F.sequence(F.lit(0), size - 2, F.lit(PAIRED_AT_ONCE))))
        .repartition("basket", "at")
    )
    firsts = parts.select("basket", "orders", F.explode(F.sequence(
        F.col("at") + 1, F.least(F.col("at") + PAIRED_AT_ONCE, size - 1))).alias("i"))
    pairs = firsts.select(
        F.get("basket", F.col("i") - 1).alias("product_a"), F.explode(F.slice("basket", F.col("i") + 1, size)).alias("product_b"), "orders")
    together = pairs.groupBy("product_a", "product_b").agg(F.sum("orders").alias("orders_together"))
    total = baskets.agg(F.sum("orders")).scalar()
    for side in ("a", "b"):
        together = together.join(held.select(F.col("product").alias(f"product_{side}"), F.col("held").alias(f"held_{side}")), f"product_{side}")
    lift = F.col("orders_together").cast("double") * total / (F.col("held_a").cast("double") * F.col("held_b"))
    return together.select("product_a", "product_b", "orders_together", lift.alias("lift"))
