"""Telemetry reports and type conformance on hand-built rows."""

import datetime as dt
from decimal import Decimal

from ledgerline.operators import telemetry
from ledgerline.plans.layout import conform_types


def test_statement_text_offsets_and_zero_executions(spark):
    stats = spark.createDataFrame(
        [("h1", 0, -1, 4, 8000, 4000, 40), ("h1", 6, 9, 0, 10, 10, 10), ("h2", 0, -1, 1, 5, 5, 5)],
        "sql_handle string, statement_start_offset int, statement_end_offset int, execution_count long, "
        "total_elapsed_time long, total_worker_time long, total_logical_reads long",
    )
    texts = spark.createDataFrame([("h1", "abcdefgh")], "sql_handle string, text string")
    rows = {(r.statement_start_offset, r.statement_end_offset): r for r in
            telemetry.top_expensive_queries(stats, texts, 20).collect()}
    assert set(rows) == {(0, -1), (6, 9)}
    assert rows[(0, -1)].statement_text == "abcdefgh" and rows[(0, -1)].avg_ms == 2
    assert rows[(0, -1)].avg_cpu_ms == 1 and rows[(0, -1)].avg_logical_reads == 10
    assert rows[(6, 9)].statement_text == "de" and rows[(6, 9)].avg_ms is None


def test_table_sizes_count_each_partition_once(spark):
    indexes = spark.createDataFrame(
        [(1, "dbo", "t", 0, None, 0, "HEAP", None), (1, "dbo", "t", 2, "ix", 2, "NONCLUSTERED", "a")],
        "object_id long, schema_name string, table_name string, index_id int, index_name string, type int, "
        "type_desc string, key_columns string",
    )
    units = spark.createDataFrame(
        [(1, 10, 1, 0, 1, "IN_ROW_DATA", 100, 65536), (2, 10, 1, 0, 1, "LOB_DATA", 100, 65536),
         (3, 11, 1, 0, 2, "IN_ROW_DATA", 50, 1), (4, 12, 1, 2, 1, "IN_ROW_DATA", 100, 2),
         (5, 13, 1, 7, 1, "IN_ROW_DATA", 999, 999)],
        "allocation_unit_id long, partition_id long, object_id long, index_id int, partition_number int, "
        "type_desc string, rows long, total_pages long",
    )
    row = telemetry.table_sizes(indexes, units).collect()[0]
    assert row.row_count == 150
    # 131075 pages of 8 KB are 1.00002 GB, which rounds to 1.00.
    assert row.total_gb == Decimal("1.00")


def test_redundant_pairs_skip_heaps_and_copies(spark):
    indexes = spark.createDataFrame(
        [(1, "t", 0, None, 0, "HEAP", None), (1, "t", 2, "a", 2, "NONCLUSTERED", None),
         (1, "t", 3, "b", 2, "NONCLUSTERED", None), (1, "t", 3, "b", 2, "NONCLUSTERED", None),
         (1, "t", 4, "c", 2, "NONCLUSTERED", "x"), (1, "t", 1, "k", 1, "CLUSTERED", "x")],
        "object_id long, table_name string, index_id int, index_name string, type int, type_desc string, "
        "key_columns string",
    )
    got = sorted((r.index_id1, r.index_id2, r.same_key_columns, r.recommendation)
                 for r in telemetry.redundant_index_pairs(indexes).collect())
    assert got == [(2, 3, True, "Consider dropping b"), (2, 4, False, "Consider dropping c"),
                   (3, 4, False, "Consider dropping c")]


def test_conform_types_truncates_rounds_and_nulls_overflow(spark):
    products = spark.createDataFrame(
        [("p1", "é" * 60, "c", Decimal("12.3450"), True, dt.datetime(2024, 1, 1, 23, 30, tzinfo=dt.timezone.utc)),
         ("p2", None, None, Decimal("123456789.0000"), None, None)],
        "product_id string, product_name string, category string, list_price decimal(18,4), is_active boolean, "
        "modified_date timestamp",
    )
    rows = {r.product_id: r for r in conform_types(products).collect()}
    assert rows["p1"].product_name == "é" * 50 and rows["p1"].list_price == Decimal("12.35")
    assert rows["p1"].modified_date == dt.date(2024, 1, 1)
    assert rows["p2"].list_price is None and rows["p2"].product_name is None
