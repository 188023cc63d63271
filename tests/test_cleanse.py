"""Typing, validation, quarantine and dedup on hand-built rows, including malformed text."""

import datetime as dt
from decimal import Decimal

from ledgerline.operators import cleanse, dedup

AS_OF = dt.date(2025, 7, 1)
LANDING_SCHEMA = (
    "sale_id string, customer_id string, product_id string, sale_date string, quantity string, "
    "unit_price string, region string, order_note string, modified_date timestamp, batch_id string, "
    "load_type string, landing_file string"
)


def landed(spark, rows):
    full = [r + (None,) * (12 - len(r)) for r in rows]
    return spark.createDataFrame(full, LANDING_SCHEMA)


def test_strict_casts_give_null_without_failing(spark):
    df = landed(spark, [
        ("a", "c", "p", "2023-02-30", " 7 ", "1.00505", " west "),
        ("b", "c", "p", "2023-4-7", "3.5", "N/A", None),
        ("c", "c", "p", "", "x", "-1.00505", "  "),
        ("d", "c", "p", None, "99999999999", "12.5", "WEST\t"),
        ("e", "c", "p", "2024-02-29", "+5", "0.0000", "north "),
    ])
    rows = {r.sale_id: r for r in cleanse.cast_columns(df).transform(cleanse.normalize_text).collect()}
    assert rows["a"].sale_date is None and rows["a"].quantity == 7 and rows["a"].unit_price == Decimal("1.0051")
    assert rows["b"].sale_date is None and rows["b"].quantity is None and rows["b"].unit_price is None
    assert rows["c"].quantity is None and rows["c"].unit_price == Decimal("-1.0051") and rows["c"].region == ""
    assert rows["d"].quantity is None and rows["d"].region == "WEST\t"
    assert rows["e"].sale_date == dt.date(2024, 2, 29) and rows["e"].quantity == 5
    assert rows["e"].region == "NORTH "


def test_defaults_and_revenue_rounding(spark):
    df = landed(spark, [
        ("a", "c", "p", "2024-01-01", "1", "1.0050", None),
        ("b", "c", "p", "2024-01-01", "2", "-1.0050", "  "),
        ("c", "c", "p", "2024-01-01", None, None, "east"),
    ])
    rows = {r.sale_id: r for r in cleanse.type_sales(df).collect()}
    assert rows["a"].revenue == Decimal("1.01") and rows["a"].region == "UNKNOWN"
    assert rows["b"].revenue == Decimal("-2.01") and rows["b"].region == ""
    assert rows["c"].quantity == 0 and rows["c"].unit_price == Decimal("0") and rows["c"].revenue == Decimal("0")


def test_valid_plus_quarantined_equals_input_with_repeats(spark):
    df = landed(spark, [
        ("a", "c", "p", "2025-07-01", "1", "1.0"),
        ("b", "c", "p", "2025-07-02", "1", "1.0"),
        ("x", "c", "p", "2024-01-01", "0", "1.0"),
        ("x", "c", "p", "2024-01-01", "0", "1.0"),
        (None, "c", "p", None, "-1", "-2"),
    ])
    typed = cleanse.type_sales(df)
    valid = cleanse.filter_valid(typed, AS_OF).collect()
    bad = cleanse.quarantine_rows(typed, AS_OF).collect()
    assert [r.sale_id for r in valid] == ["a"]
    assert len(valid) + len(bad) == 5
    rules = sorted((r.sale_id or "", tuple(r._failed_rules)) for r in bad)
    assert rules == [
        ("", ("sale_id_null", "quantity_not_positive", "unit_price_not_positive", "sale_date_null")),
        ("b", ("sale_date_future",)),
        ("x", ("quantity_not_positive",)),
        ("x", ("quantity_not_positive",)),
    ]
    assert {r._quarantine_reason for r in bad} == {"failed_dq_checks"}


def test_older_valid_row_beats_newer_invalid_row(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    df = landed(spark, [
        ("k", "c", "p", "2024-01-01", "3", "2.0", "north", None, t1, "B1"),
        ("k", "c", "p", "2024-01-01", "x", "2.0", "north", None, t2, "B2"),
    ])
    kept = dedup.dedup_sales(cleanse.filter_valid(cleanse.type_sales(df), AS_OF)).collect()
    assert len(kept) == 1 and kept[0].quantity == 3


def test_dedup_tie_breaks_on_batch_then_values(spark):
    t = dt.datetime(2024, 1, 1)
    df = landed(spark, [
        ("k", "c", "p", "2024-01-01", "1", "2.0", "north", None, t, "B1", "full", "f1"),
        ("k", "c", "p", "2024-01-01", "2", "2.0", "north", None, t, "B2", "incremental", "f1"),
        ("k", "c", "p", "2024-01-01", "9", "2.0", "north", None, None, "B9", "incremental", "f9"),
    ])
    kept = dedup.dedup_sales(cleanse.filter_valid(cleanse.type_sales(df), AS_OF)).collect()
    assert kept[0].quantity == 2
