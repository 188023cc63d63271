"""Sales KPIs over the fact, evaluated per group with explicit filter scopes.

A measure is an aggregate `Column` plus the grouping it is evaluated under.
Numerators and denominators can see different filters, so slicers are passed
as separate predicates instead of being applied to the input up front.

Time measures aggregate the fact to (period, group) first and then lay those
small totals over a calendar spine; the spine is generated per group with
`sequence` + `explode`, so no join of the fact against the calendar is needed
and months or days without sales still get a row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions import line_amount, safe_ratio, whole_dollars
from ledgerline.operators.ranking import dense_rank_desc, dense_rank_within
from ledgerline.sources.tables import shared_root

RAG_GREEN = "Green - On Track"
RAG_AMBER = "Amber - At Risk"
RAG_RED = "Red - Behind"


def revenue() -> Column:
    """R: exact sum of `quantity x unit_price`, not rounded per row."""
    return F.sum(line_amount("quantity", "unit_price")).cast(DecimalType(38, 4))


def orders() -> Column:
    """Orders: distinct sale ids."""
    return F.count_distinct("sale_id")


def units() -> Column:
    """Units: sum of quantity."""
    return F.sum("quantity").cast("long")


def customers_blank_as_value() -> Column:
    """Distinct customers, a missing customer counting as one more value."""
    return F.count_distinct("customer_id") + F.max(F.col("customer_id").isNull().cast("int"))


def with_year(fact: DataFrame) -> DataFrame:
    """The fact with the calendar year of each sale."""
    return fact.withColumn("year", F.year("sale_date"))


def measure_by(fact: DataFrame, by: Sequence[str], where: Column | None = None, **measures: Column) -> DataFrame:
    """Evaluate named aggregate measures per group of `by` over the selected rows."""
    rows = fact if where is None else fact.where(where)
    return rows.groupBy(*by).agg(*[m.alias(name) for name, m in measures.items()])


def average_order_value(r: str | Column, n: str | Column) -> Column:
    """`R / orders` as a double, 0 when there are no orders."""
    return F.coalesce(safe_ratio(r, n), F.lit(0.0))


# ---------------------------------------------------------------- time measures

_GRAIN_START = {"month": "MM", "quarter": "quarter", "year": "year"}
_GRAIN_MONTHS = {"month": 1, "quarter": 3, "year": 12}


def _groups(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Distinct groups taken from an already aggregated table, not from the fact."""
    return totals.select(*by).distinct()


def period_to_date(
    fact: DataFrame,
    grain: str,
    start: dt.date,
    end: dt.date,
    by: Sequence[str] = ("region",),
    out_col: str | None = None,
) -> DataFrame:
    """Running revenue from the start of the day's month, quarter or year, per day and group.

    Every calendar day in `[start, end]` gets a row for every group in the
    fact; days without sales carry the running total. The spine starts at the
    beginning of `start`'s period so that a mid-period start still sums the
    whole period so far. NULL when the period has no sales up to that day.
    """
    out_col = out_col or {"month": "revenue_mtd", "quarter": "revenue_qtd", "year": "revenue_ytd"}[grain]
    spine_start = F.trunc(F.lit(start), _GRAIN_START[grain])
    daily = fact.groupBy(*by, F.col("sale_date").alias("date")).agg(revenue().alias("_day"))
    spine = _groups(daily, by).withColumn(
        "date", F.explode(F.sequence(spine_start, F.lit(end), F.expr("INTERVAL 1 DAY")))
    )
    w = (
        Window.partitionBy(*by, F.trunc("date", _GRAIN_START[grain]))
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        spine.join(daily, [*by, "date"], "left")
        .withColumn(out_col, F.sum("_day").over(w).cast(DecimalType(38, 4)))
        .where(F.col("date") >= F.lit(start))
        .select("date", *by, out_col)
    )


def revenue_spine(
    fact: DataFrame, start: dt.date, end: dt.date, lookback: int, by: Sequence[str] = ("region",), grain: str = "month"
) -> DataFrame:
    """Revenue per calendar period and group, every period present, from `lookback` periods before `start`.

    `_period` is the first day of a month, quarter or year. Dense periods make
    offsets and rolling frames positional: at month grain `lag(12)` is the same
    month a year earlier, never a neighbouring month with sales.
    """
    months, unit = _GRAIN_MONTHS[grain], _GRAIN_START[grain]
    first = F.add_months(F.trunc(F.lit(start), unit), -lookback * months)
    totals = fact.groupBy(*by, F.trunc("sale_date", unit).alias("_period")).agg(revenue().alias("revenue"))
    spine = _groups(totals, by).withColumn(
        "_period", F.explode(F.sequence(first, F.trunc(F.lit(end), unit), F.expr(f"INTERVAL {months} MONTH")))
    )
    return spine.join(totals, [*by, "_period"], "left")


def _in_range(start: dt.date, end: dt.date, grain: str) -> Column:
    return (F.col("_period") >= F.trunc(F.lit(start), _GRAIN_START[grain])) & (F.col("_period") <= F.lit(end))


def _period_name(grain: str) -> Column:
    """The period's column in results: `year_month` as text, or `quarter_start` or `year_start` as a date."""
    if grain == "month":
        return F.date_format("_period", "yyyy-MM").alias("year_month")
    return F.col("_period").alias(f"{grain}_start")


def growth(current: str | Column, previous: str | Column) -> Column:
    """`(current - previous) / previous`, BLANK current as 0; NULL when previous is NULL or 0."""
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return safe_ratio(F.coalesce(cur, F.lit(0)) - prev, prev)


def revenue_offset(
    fact: DataFrame, periods: int, start: dt.date, end: dt.date, by: Sequence[str] = ("region",),
    offset_col: str = "revenue_prior_year", growth_col: str | None = None, grain: str = "month",
) -> DataFrame:
    """Revenue per month, quarter or year beside that of `periods` such periods earlier, and optional growth."""
    w = Window.partitionBy(*by).orderBy("_period")
    out = revenue_spine(fact, start, end, periods, by, grain).withColumn(
        offset_col, F.lag("revenue", periods).over(w)
    )
    cols = [_period_name(grain), *by, "revenue", offset_col]
    if growth_col:
        cols.append(growth("revenue", offset_col).alias(growth_col))
    return out.where(_in_range(start, end, grain)).select(*cols)


def revenue_rolling(
    fact: DataFrame, periods: int, start: dt.date, end: dt.date, by: Sequence[str] = ("region",),
    out_col: str | None = None, grain: str = "month",
) -> DataFrame:
    """Revenue over the `periods` months, quarters or years ending with each; NULL without sales."""
    out_col = out_col or f"revenue_rolling_{periods}{grain[0]}"
    w = Window.partitionBy(*by).orderBy("_period").rowsBetween(-(periods - 1), Window.currentRow)
    return (
        revenue_spine(fact, start, end, periods - 1, by, grain)
        .withColumn(out_col, F.sum("revenue").over(w).cast(DecimalType(38, 4)))
        .where(_in_range(start, end, grain))
        .select(_period_name(grain), *by, out_col)
    )


# ---------------------------------------------------------------- ranks


def member_revenue_rank(
    fact: DataFrame, dim: DataFrame, key: str, name_col: str, slices: int | None = None, where: Column | None = None,
) -> DataFrame:
    """Dense revenue rank of a dimension's member names across all sales, or those selected by `where`.

    Members are the distinct names (equal names merge), plus a NULL member
    for sales whose key has no dimension row. The fact is first reduced to one
    row per key, so a key holding a large share of the rows costs one row in
    the join. Members without sales rank with revenue 0.
    """
    per_key = measure_by(fact, [key], where, _r=revenue())
    names = dim.select(key, name_col)
    by_name = (
        per_key.join(names, key, "left").groupBy(name_col).agg(F.sum("_r").alias("_r"))
        .select(F.col(name_col).alias("_sold_name"), "_r")
    )
    members = dim.select(F.col(name_col).alias("_member_name")).distinct()
    joined = members.join(
        by_name, F.col("_member_name").eqNullSafe(F.col("_sold_name")), "full_outer"
    ).select(
        F.coalesce(F.col("_member_name"), F.col("_sold_name")).alias(name_col),
        F.coalesce(F.col("_r"), F.lit(0)).cast(DecimalType(38, 4)).alias("revenue"),
    )
    # One row per member: cut lineage here so the rank's quantile pass and the
    # final plan read this small table instead of recomputing the fact.
    shared_root(fact.sparkSession)
    members_revenue = joined.checkpoint()
    return (
        dense_rank_desc(members_revenue, "revenue", "revenue_rank", slices)
        .select(name_col, "revenue", "revenue_rank")
    )


def account_ranking(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers ranked by revenue within each year and segment, beside their rank a year earlier.

    Customers of one name and segment count as one. Sales of unknown customers have no name
    and no segment, which is a group like any other. The fact is reduced to one row per year
    and customer before it meets the customers.
    """
    per_customer = measure_by(with_year(fact), ["year", "customer_id"], _r=revenue())
    named = per_customer.join(customers.select("customer_id", "customer_name", "segment"), "customer_id", "left")
    accounts = named.groupBy("year", "segment", "customer_name").agg(F.sum("_r").cast(DecimalType(38, 4)).alias("revenue"))
    # One row per account and year, read several times by the ranking.
    shared_root(fact.sparkSession)
    ranked = dense_rank_within(accounts.checkpoint(), "revenue", ["year", "segment"], "revenue_rank").checkpoint()
    before = ranked.select(
        (F.col("year") + 1).alias("_year"), F.col("segment").alias("_segment"), F.col("customer_name").alias("_name"),
        F.col("revenue_rank").alias("prior_year_rank"))
    same = (
        (F.col("year") == F.col("_year")) & F.col("segment").eqNullSafe(F.col("_segment"))
        & F.col("customer_name").eqNullSafe(F.col("_name"))
    )
    return ranked.join(before, same, "left").select(
        "year", "segment", "customer_name", "revenue", "revenue_rank", "prior_year_rank")


# ---------------------------------------------------------------- shares


def revenue_share(
    fact: DataFrame,
    by: Sequence[str],
    out_col: str,
    where: Column | None = None,
    denominator_where: Column | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Revenue per group of `by` over the rows selected by `where`, divided by a total.

    The denominator sums revenue over the rows selected by
    `denominator_where` (all rows when NULL), grouped by the retained columns
    `keep`. With no retained columns it is one scalar subquery; otherwise it
    is an aggregate joined on `keep`, both sides already reduced to groups.
    """
    num = measure_by(fact, by, where, revenue=revenue())
    den_rows = fact if denominator_where is None else fact.where(denominator_where)
    if not keep:
        total = den_rows.agg(revenue()).scalar()
        return num.withColumn(out_col, safe_ratio("revenue", total))
    if where is None and denominator_where is None and set(keep) <= set(by):
        # Same rows on both sides: the denominator is a roll-up of the numerator's groups.
        den = num.groupBy(*keep).agg(F.sum("revenue").alias("_total"))
    else:
        den = den_rows.groupBy(*keep).agg(revenue().alias("_total"))
    return (
        num.join(den, list(keep), "left")
        .withColumn(out_col, safe_ratio("revenue", "_total"))
        .select(*by, "revenue", out_col)
    )


# ---------------------------------------------------------------- targets


def targets_by_cell(targets: DataFrame) -> DataFrame:
    """Planned revenue per (year_month, upper-cased region); split and repeated rows add."""
    return targets.groupBy("year_month", F.upper("region").alias("region")).agg(
        F.sum("target_revenue").cast(DecimalType(38, 2)).alias("target_revenue")
    )


def exact_variance_at_least(r: Column, t: Column, bound: str) -> Column:
    """`(coalesce(r,0) - t) / t >= bound`, decided exactly by cross-multiplying."""
    diff = F.coalesce(r, F.lit(0)) - t
    scaled = t * F.lit(bound).cast(DecimalType(10, 4))
    return F.when(t > 0, diff >= scaled).when(t < 0, diff <= scaled)


def rag_status(r: Column, t: Column) -> Column:
    """Green at +5% or better, Amber down to -5%, else Red; no or zero target is Amber."""
    missing = t.isNull() | (t == 0)
    return (
        F.when(missing, F.lit(RAG_AMBER))
        .when(exact_variance_at_least(r, t, "0.05"), F.lit(RAG_GREEN))
        .when(exact_variance_at_least(r, t, "-0.05"), F.lit(RAG_AMBER))
        .otherwise(F.lit(RAG_RED))
    )


def revenue_vs_target(
    fact: DataFrame, targets: DataFrame, with_status: bool = False, by: Sequence[str] = ("year_month", "region")
) -> DataFrame:
    """Revenue against plan for each group of `by`; a group on either side gets a row.

    Both tables hold the grouping columns. Regions of the plan are upper-cased, and split
    and repeated rows of the plan add.
    """
    sales = fact.groupBy(*by).agg(revenue().alias("revenue"))
    plan = targets.withColumn("region", F.upper("region")).groupBy(*by).agg(
        F.sum("target_revenue").cast(DecimalType(38, 2)).alias("target_revenue"))
    out = sales.join(plan, list(by), "full_outer").withColumn(
        "revenue_vs_target", growth(F.col("revenue"), F.col("target_revenue"))
    )
    cols = [*by, "revenue", "target_revenue", "revenue_vs_target"]
    if with_status:
        out = out.withColumn("rag_status", rag_status(F.col("revenue"), F.col("target_revenue")))
        cols.append("rag_status")
    return out.select(*cols)


def target_attainment_by_quarter(fact: DataFrame, targets: DataFrame) -> DataFrame:
    """Quarterly regional revenue against the summed monthly plan, with the months that have no plan.

    A month has a plan if any of its targets is not NULL, also one of 0. At most three months
    are gathered for each quarter and region.
    """
    by = ["year", "quarter", "region"]

    def in_quarters(df: DataFrame, day: Column) -> DataFrame:
        return df.withColumns({"year": F.year(day), "quarter": F.quarter(day)})

    plan = in_quarters(targets, F.try_to_date("year_month", "yyyy-MM"))
    planned = plan.where(F.col("target_revenue").isNotNull()).groupBy("year", "quarter", F.upper("region").alias("region")).agg(
        F.collect_set("year_month").alias("planned"))
    months = F.transform(F.sequence(F.lit(1), F.lit(3)), lambda i: F.date_format(
        F.make_date("year", (F.col("quarter") - 1) * 3 + i, F.lit(1)), "yyyy-MM"))
    return revenue_vs_target(in_quarters(fact, F.col("sale_date")), plan, by=by).join(planned, by, "left").select(
        *by, "revenue", "target_revenue", "revenue_vs_target",
        F.array_except(months, F.coalesce("planned", F.array().cast("array<string>"))).alias("months_without_plan"))


# ---------------------------------------------------------------- title


def dashboard_title(fact: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """`Sales Dashboard - <Month yyyy>  |  Revenue: $n` for the selected calendar dates.

    The month is that of the last selected calendar date, with or without sales.
    """
    selected = fact.where(F.col("sale_date").between(F.lit(start), F.lit(end)))
    total = selected.agg(F.coalesce(revenue(), F.lit(0)).alias("r"))
    return total.select(
        F.concat(
            F.lit("Sales Dashboard - "),
            F.date_format(F.lit(end), "MMMM yyyy"),
            F.lit("  |  Revenue: "),
            whole_dollars("r"),
        ).alias("title")
    )


def revenue_by_segment(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly revenue, orders and customers per customer segment.

    The fact is first reduced to one row per (month, customer), so a customer
    holding a large share of the sales is one row in the join with the
    customer dimension. Sales of unknown customers, or customers without a
    segment, fall in the NULL segment. Orders count the fact's sale ids (its
    key); customers count distinct known customer ids.
    """
    per_customer = fact.groupBy("year_month", "customer_id").agg(
        revenue().alias("_r"), F.count("sale_id").alias("_orders")
    )
    segments = customers.select("customer_id", "segment")
    return (
        per_customer.join(segments, "customer_id", "left")
        .groupBy("year_month", "segment")
        .agg(
            F.sum("_r").cast(DecimalType(38, 4)).alias("revenue"),
            F.sum("_orders").cast("long").alias("orders"),
            F.count("customer_id").alias("customers"),
        )
    )
