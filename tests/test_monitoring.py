"""Monitoring reports on hand-built landed rows."""

import datetime as dt
from decimal import Decimal

from ledgerline.operators import cleanse, measures, monitoring

AS_OF = dt.date(2025, 7, 1)
LANDED = "sale_id string, modified_date timestamp, batch_id string"


def test_late_rows_compare_with_the_previous_batch_day(spark):
    rows = [
        ("a", dt.datetime(2024, 1, 1, 5), "B20240108"),
        ("b", dt.datetime(2024, 1, 3), "B20240115"),
        ("c", dt.datetime(2024, 1, 9), "B20240115"),
        ("d", None, "B20240115"),
        ("e", dt.datetime(2024, 1, 7, 23), "B20240122"),
    ]
    out = {r.batch_id: r for r in monitoring.late_landed_rows(spark.createDataFrame(rows, LANDED)).collect()}
    assert (out["B20240108"].landed_rows, out["B20240108"].late_rows) == (1, 0)
    assert (out["B20240115"].landed_rows, out["B20240115"].late_rows) == (3, 1)
    assert out["B20240115"].oldest_late_change == dt.datetime(2024, 1, 3)
    assert out["B20240122"].late_rows == 1


def test_quarantine_summary_counts_each_broken_rule(spark):
    schema = ("sale_id string, customer_id string, product_id string, sale_date string, quantity string, "
              "unit_price string, region string, order_note string, modified_date timestamp, batch_id string, "
              "load_type string, landing_file string")
    rows = [
        (None, "c", "p", "2024-01-01", "0", "1.0", "N", None, None, "B1", "full", "f"),
        ("x", "c", "p", "2024-01-01", "0", "1.0", "N", None, None, "B1", "full", "f"),
        ("y", "c", "p", "2024-01-01", "1", "1.0", "N", None, None, "B1", "full", "f"),
        ("z", "c", "p", "2099-01-01", "1", "1.0", "N", None, None, "B2", "incremental", "f"),
    ]
    typed = cleanse.type_sales(spark.createDataFrame(rows, schema))
    out = {(r.batch_id, r.rule): (r.rejected_rows, r.batch_rows) for r in
           monitoring.quarantine_summary(typed, cleanse.quarantine_rows(typed, AS_OF)).collect()}
    assert out == {
        ("B1", "sale_id_null"): (1, 3),
        ("B1", "quantity_not_positive"): (2, 3),
        ("B2", "sale_date_future"): (1, 1),
    }


def test_revenue_by_segment_puts_unknown_customers_in_null_segment(spark):
    fact = spark.createDataFrame(
        [("1", "c1", dt.date(2024, 1, 2), 2, Decimal("1.5"), "2024-01"),
         ("2", "c1", dt.date(2024, 1, 3), 1, Decimal("1.0"), "2024-01"),
         ("3", "zz", dt.date(2024, 1, 4), 1, Decimal("4.0"), "2024-01"),
         ("4", None, dt.date(2024, 1, 5), 1, Decimal("1.0"), "2024-01")],
        "sale_id string, customer_id string, sale_date date, quantity int, unit_price decimal(18,4), year_month string",
    )
    customers = spark.createDataFrame([("c1", "Retail")], "customer_id string, segment string")
    out = {r.segment: (r.revenue, r.orders, r.customers) for r in measures.revenue_by_segment(fact, customers).collect()}
    assert out == {"Retail": (Decimal("4.0"), 2, 1), None: (Decimal("5.0"), 2, 1)}
