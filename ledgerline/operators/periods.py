"""Revenue at every calendar grain, with comparisons and rolling sums that follow calendar rules.

Every figure is a sum over a range of days. Daily totals are turned into a running total
per group once; a range is then the difference of two of its days, so that a year's rolling
sum costs no more than a day's. The fact itself is read and shuffled once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.operators.measures import growth, revenue

GRAINS = {"day": None, "month": "MM", "quarter": "quarter", "year": "year"}
MONTHS = {"month": 1, "quarter": 3, "year": 12}


def moved_back(day: Column, months: int) -> Column:
    """The same day some months earlier, or the last day of a month that is too short for it."""
    return F.add_months(day, -months)


def month_end_moved_back(day: Column, months: int) -> Column:
    """As `moved_back`, but the last day of a month always becomes the last day of a month."""
    return F.when(F.last_day(day) == day, F.last_day(moved_back(day, months))).otherwise(moved_back(day, months))


def _period_end(grain: str, start: Column) -> Column:
    return start if grain == "day" else F.date_sub(F.add_months(start, MONTHS[grain]), 1)


def _ranges(grain: str) -> dict[str, tuple[Column, Column]]:
    """Each figure's range of days: the day before its first one, and its last one.

    Whole months stay whole when they are moved: April to June becomes March to May.
    """
    start = F.col("period_start")
    end = _period_end(grain, start)
    back = moved_back if grain == "day" else month_end_moved_back
    moved = {name: (F.date_sub(moved_back(start, n), 1), back(end, n)) for name, n in (("prior_year", 12), ("prior_month", 1))}
    rolling = {f"rolling_{n}m": (month_end_moved_back(end, n), end) for n in (3, 12)}
    return {"revenue": (F.date_sub(start, 1), end), **moved, **rolling}


def _same(left: str, right: str, columns: Sequence[str]) -> Column:
    return reduce(Column.__and__, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])


def revenue_by_grain(
    fact: DataFrame, start: dt.date, end: dt.date, by: Sequence[str] = ("region",), grains: Sequence[str] = tuple(GRAINS),
) -> DataFrame:
    """Revenue of every period that starts from `start` to `end`, for every group in the fact.

    Returns grain, period_start, the groups, revenue, revenue_prior_year, revenue_yoy,
    revenue_mom, revenue_rolling_3m and revenue_rolling_12m. Ranges without sales are NULL.
    Earlier sales count where a moved or rolling range reaches back to them. Groups may be NULL.
    """
    by = list(by)
    daily = fact.groupBy(*by, F.col("sale_date").alias("day")).agg(revenue().alias("_day"))
    # No range begins more than a year and a day before the first period.
    first = F.date_sub(F.add_months(F.trunc(F.lit(start), "year"), -12), 1)
    last = F.date_sub(F.add_months(F.trunc(F.lit(end), "year"), 12), 1)
    spine = daily.select(*by).distinct().withColumn("day", F.explode(F.sequence(first, last)))
    so_far = Window.partitionBy(*by).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = spine.alias("s").join(daily.alias("d"), _same("s", "d", [*by, "day"]), "left").select(*[f"s.{c}" for c in [*by, "day"]], "_day")
    running = running.select(
        *by, "day", F.coalesce(F.sum("_day").over(so_far), F.lit(0)).cast(DecimalType(38, 4)).alias("total"),
        F.count("_day").over(so_far).alias("days"))

    edges = []
    for grain in grains:
        starts = F.col("day") if grain == "day" else F.trunc("day", GRAINS[grain])
        periods = spine.where((F.col("day") == starts) & F.col("day").between(F.lit(start), F.lit(end))).withColumnRenamed("day", "period_start")
        sides = [F.struct(F.lit(name).alias("figure"), F.lit(sign).alias("sign"), day.alias("day"))
                 for name, (before, until) in _ranges(grain).items() for sign, day in ((-1, before), (1, until))]
        edges.append(periods.select(F.lit(grain).alias("grain"), "period_start", *by, F.inline(F.array(*sides))))
    edge = reduce(DataFrame.unionByName, edges)
    found = edge.alias("e").join(running.alias("r"), _same("e", "r", [*by, "day"])).select("e.*", "total", "days")

    def figure(name: str) -> Column:
        of = F.col("figure") == name
        any_sales = F.sum(F.when(of, F.col("sign") * F.col("days"))) > 0
        signed = F.when(F.col("sign") > 0, F.col("total")).otherwise(-F.col("total"))
        return F.when(any_sales, F.sum(F.when(of, signed))).cast(DecimalType(38, 4))

    names = ["revenue", "prior_year", "prior_month", "rolling_3m", "rolling_12m"]
    wide = found.groupBy("grain", "period_start", *by).agg(*[figure(n).alias(n) for n in names])
    return wide.select(
        "grain", "period_start", *by, "revenue", F.col("prior_year").alias("revenue_prior_year"),
        growth("revenue", "prior_year").alias("revenue_yoy"), growth("revenue", "prior_month").alias("revenue_mom"),
        F.col("rolling_3m").alias("revenue_rolling_3m"), F.col("rolling_12m").alias("revenue_rolling_12m"))
