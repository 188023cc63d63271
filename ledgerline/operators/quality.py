"""Data-quality checks run before promotion to gold.

Each check returns one row `(table_name, check_name, failed_rows, result)` with
`PASS` when nothing failed. The four single-table checks share one scan; the
foreign-key check reduces the rows to one per key before its anti-join, so a
key that holds a large share of the rows does not skew the join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "check_name", "failed_rows", "result"]
NOT_NULL = "sale_id NULL count"
NON_NEGATIVE = "unit_price negative"
UNIQUE = "Duplicate sale_id"
NOT_FUTURE = "Future sale_date"
FOREIGN_KEY = "Orphan customer_id"


def _result(failed: Column) -> Column:
    return F.when(failed == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))


def _rows(table_name: str, counts: DataFrame, names: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into one report row per check."""
    stacked = counts.select(
        F.explode(F.array(*[
            F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("failed_rows")) for n in names
        ])).alias("c")
    ).select("c.*")
    return stacked.select(
        F.lit(table_name).alias("table_name"), "check_name", "failed_rows", _result(F.col("failed_rows")).alias("result")
    )


def _single(table_name: str, name: str, count: Column, df: DataFrame) -> DataFrame:
    return _rows(table_name, df.agg(F.coalesce(count, F.lit(0)).alias(name)), [name])


def check_not_null(df: DataFrame, col: str = "sale_id", table_name: str = "silver.sales") -> DataFrame:
    """Rows whose key is NULL."""
    return _single(table_name, NOT_NULL, F.count_if(F.col(col).isNull()), df)


def check_non_negative(df: DataFrame, col: str = "unit_price", table_name: str = "silver.sales") -> DataFrame:
    """Rows with a negative value."""
    return _single(table_name, NON_NEGATIVE, F.count_if(F.col(col) < 0), df)


def check_unique(df: DataFrame, col: str = "sale_id", table_name: str = "silver.sales") -> DataFrame:
    """Rows minus distinct non-NULL keys: every NULL key counts as a failure."""
    return _single(table_name, UNIQUE, F.count("*") - F.count_distinct(col), df)


def check_not_future(df: DataFrame, as_of: dt.date, col: str = "sale_date", table_name: str = "silver.sales") -> DataFrame:
    """Rows dated after `as_of`; NULL dates are not counted."""
    return _single(table_name, NOT_FUTURE, F.count_if(F.col(col) > F.lit(as_of)), df)


def check_foreign_key(
    df: DataFrame, dim: DataFrame, col: str = "customer_id", dim_col: str | None = None,
    table_name: str = "silver.sales",
) -> DataFrame:
    """Rows whose key is NULL or absent from the dimension."""
    dim_col = dim_col or col
    per_key = df.groupBy(col).agg(F.count("*").alias("_n"))
    keys = dim.select(F.col(dim_col).alias(col)).distinct()
    orphans = per_key.join(keys, col, "left_anti")
    return _single(table_name, FOREIGN_KEY, F.sum("_n"), orphans)


def quality_report(
    df: DataFrame, customers: DataFrame, as_of: dt.date, table_name: str = "silver.sales"
) -> DataFrame:
    """All five checks, PASS rows first, then by check name."""
    counts = df.agg(
        F.count_if(F.col("sale_id").isNull()).alias(NOT_NULL),
        F.count_if(F.col("unit_price") < 0).alias(NON_NEGATIVE),
        (F.count("*") - F.count_distinct("sale_id")).alias(UNIQUE),
        F.count_if(F.col("sale_date") > F.lit(as_of)).alias(NOT_FUTURE),
    )
    single = _rows(table_name, counts, [NOT_NULL, NON_NEGATIVE, UNIQUE, NOT_FUTURE])
    report = single.unionByName(check_foreign_key(df, customers, table_name=table_name))
    return report.orderBy(F.col("result").desc(), F.col("check_name").asc())
