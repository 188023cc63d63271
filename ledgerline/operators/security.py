"""Row-level security, report filter scopes and dimension resolution.

Security filters are semi-joins or plain predicates applied to the fact before
any aggregate, so every total and denominator computed afterwards already
respects them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.operators.measures import revenue


def apply_filters(df: DataFrame, *scopes: Column | None) -> DataFrame:
    """Rows satisfying every filter scope (report, page, visual); order does not matter."""
    cond = F.lit(True)
    for s in scopes:
        if s is not None:
            cond = cond & s
    return df.where(cond)


def secure_rows_direct(df: DataFrame, col: str, principal: str) -> DataFrame:
    """Rows whose `col` equals the caller's login, ignoring letter case only."""
    return df.where(F.upper(F.col(col)) == F.upper(F.lit(principal)))


def _mapped_values(user_map: DataFrame, users: Iterable[str], user_col: str, value_col: str) -> DataFrame:
    wanted = [u.upper() for u in users]
    return (
        user_map.where(F.upper(F.col(user_col)).isin(wanted))
        .select(F.upper(F.col(value_col)).alias("_allowed"))
        .distinct()
    )


def bridge_filter(
    fact: DataFrame, bridge: DataFrame, users: Iterable[str], fact_col: str = "region",
    user_col: str = "email", bridge_col: str = "region",
) -> DataFrame:
    """Fact rows reachable through a many-to-many bridge from any of `users`.

    A left semi-join never duplicates a fact row, however many bridge rows
    match it; the bridge side is reduced to its distinct allowed values first.
    """
    allowed = _mapped_values(bridge, users, user_col, bridge_col)
    return fact.join(allowed, F.upper(fact[fact_col]) == allowed["_allowed"], "left_semi")


def secure_rows_mapped(
    fact: DataFrame, user_map: DataFrame, principal: str, fact_col: str = "region",
    user_col: str = "email", map_col: str = "region",
) -> DataFrame:
    """Fact rows in the regions mapped to `principal`; an unmapped caller sees nothing."""
    return bridge_filter(fact, user_map, [principal], fact_col, user_col, map_col)


def access_review(fact: DataFrame, user_map: DataFrame) -> DataFrame:
    """What every mapped login sees of each of its regions, and, under a NULL email, the regions no login sees.

    Letter case never matters: logins come back in lower and regions in upper case. The fact
    is reduced to its regions before it meets the map.
    """
    seen = fact.groupBy(F.upper("region").alias("region")).agg(F.count(F.lit(1)).alias("_sales"), revenue().alias("_revenue"))
    mapped = user_map.select(F.lower("email").alias("email"), F.upper("region").alias("region")).distinct()
    return mapped.join(seen, "region", "full_outer").select(
        "email", "region", F.coalesce("_sales", F.lit(0)).cast("long").alias("visible_sales"),
        F.coalesce("_revenue", F.lit(0)).cast(DecimalType(38, 4)).alias("revenue"))


def star_join(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    product_filter: Column | None = None,
    customer_filter: Column | None = None,
    calendar_filter: Column | None = None,
) -> DataFrame:
    """Fact rows resolved against customer, product and calendar attributes.

    A filter on a dimension restricts the fact through an inner join with the filtered
    dimension (never the reverse). Without a filter customers join left, so a sale with an
    unknown customer keeps NULL attributes. Calendar attributes are computed from `sale_date`
    directly, which equals a join with the calendar dimension without its range limits, and
    `calendar_filter` may use any of year, quarter and month_name. Both dimensions are unique
    on their keys, so no fact row repeats.
    """
    prod = products if product_filter is None else products.where(product_filter)
    prod = prod.select("product_id", "product_name", "category")
    cust = customers if customer_filter is None else customers.where(customer_filter)
    cust = cust.select("customer_id", "customer_name", "segment")
    dated = fact.withColumns({
        "year": F.year("sale_date"),
        "quarter": F.quarter("sale_date"),
        "month_name": F.date_format("sale_date", "MMMM"),
    })
    return (
        apply_filters(dated, calendar_filter)
        .join(prod, "product_id", "inner")
        .join(cust, "customer_id", "left" if customer_filter is None else "inner")
    )
