"""Silver typing and validation of landed sales rows.

All operators are narrow `DataFrame -> DataFrame` projections or filters: no
shuffle, no Python in the row path, and every row of the input is accounted for
(valid rows plus quarantined rows equal the input, repeats included).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions import line_amount, strict_date, strict_decimal, strict_int, trim_upper

TYPED_COLUMNS = [
    "sale_id", "customer_id", "product_id", "sale_date", "quantity", "unit_price",
    "region", "revenue", "modified_date", "batch_id", "landing_file",
]
BUSINESS_COLUMNS = [
    "sale_id", "customer_id", "product_id", "sale_date", "quantity", "unit_price",
    "region", "revenue",
]
# Defaults the silver stage fills in before validation.
SILVER_DEFAULTS = {"quantity": 0, "unit_price": 0, "region": "UNKNOWN"}
QUARANTINE_REASON = "failed_dq_checks"


def cast_columns(df: DataFrame, price_precision: int = 18, price_scale: int = 4) -> DataFrame:
    """Typed ids, date, quantity and price from raw landed text; bad text is NULL."""
    return df.withColumns({
        "sale_id": F.col("sale_id").cast("string"),
        "customer_id": F.col("customer_id").cast("string"),
        "product_id": F.col("product_id").cast("string"),
        "sale_date": strict_date("sale_date"),
        "quantity": strict_int("quantity"),
        "unit_price": strict_decimal("unit_price", price_precision, price_scale),
    })


def normalize_text(df: DataFrame, cols: list[str] | tuple[str, ...] = ("region",)) -> DataFrame:
    """Trim ASCII spaces and upper-case each listed column in place."""
    return df.withColumns({c: trim_upper(c) for c in cols})


def fill_defaults(df: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Replace NULLs with the silver defaults; an empty string stays empty."""
    defaults = SILVER_DEFAULTS if defaults is None else defaults
    return df.withColumns({
        c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in defaults.items()
    })


def derive_revenue(df: DataFrame) -> DataFrame:
    """`revenue = round(quantity x unit_price, 2)`, half away from zero, as decimal(28,2)."""
    return df.withColumn(
        "revenue", F.round(line_amount("quantity", "unit_price"), 2).cast(DecimalType(28, 2))
    )


def type_sales(landing: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The silver typing stage: cast, normalise region, fill defaults and price each row.

    Columns in `keep` are passed on beside the typed ones.
    """
    return (
        landing.transform(cast_columns)
        .transform(normalize_text)
        .transform(fill_defaults)
        .transform(derive_revenue)
        .select(*TYPED_COLUMNS, *keep)
    )


def validation_rules(as_of: dt.date) -> list[tuple[str, Column]]:
    """Named failure conditions, in reporting order. Each is never NULL."""
    as_of_lit = F.lit(as_of)
    return [
        ("sale_id_null", F.col("sale_id").isNull()),
        ("quantity_not_positive", F.coalesce(F.col("quantity") <= 0, F.lit(True))),
        ("unit_price_not_positive", F.coalesce(F.col("unit_price") <= 0, F.lit(True))),
        ("sale_date_null", F.col("sale_date").isNull()),
        ("sale_date_future", F.coalesce(F.col("sale_date") > as_of_lit, F.lit(False))),
    ]


def is_valid(as_of: dt.date) -> Column:
    """True exactly when no validation rule fails."""
    failed = F.lit(False)
    for _, cond in validation_rules(as_of):
        failed = failed | cond
    return ~failed


def filter_valid(typed: DataFrame, as_of: dt.date) -> DataFrame:
    """Rows that pass every silver rule; a date equal to `as_of` is valid."""
    return typed.where(is_valid(as_of))


def failed_rules(as_of: dt.date) -> Column:
    """Array of broken rule names in rule order (empty for a valid row)."""
    return F.array_compact(F.array(*[F.when(c, F.lit(name)) for name, c in validation_rules(as_of)]))


def quarantine_rows(typed: DataFrame, as_of: dt.date) -> DataFrame:
    """Every row that fails validation, one output row per input row, with its reasons.

    A plain filter on the negated rule set: identical bad rows stay separate and
    no shuffle is needed, unlike a set difference.
    """
    return (
        typed.where(~is_valid(as_of))
        .withColumn("_quarantine_reason", F.lit(QUARANTINE_REASON))
        .withColumn("_failed_rules", failed_rules(as_of))
    )
