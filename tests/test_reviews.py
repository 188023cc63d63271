"""Conversion losses, load runs, access, plan attainment and the dashboard's cube on small hand-built tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, VarcharType

from ledgerline.operators import conform, control, cube, measures, security

FACT = (
    "sale_id string, customer_id string, product_id string, sale_date date, quantity int, unit_price decimal(18,4), region string, year_month string")


def fact(spark, *rows):
    """Sales from (id, customer, product, date, quantity, region), each unit at 2."""
    return spark.createDataFrame([(s, c, p, dt.date.fromisoformat(d), q, Decimal(2), r, d[:7]) for s, c, p, d, q, r in rows], FACT)


def test_conversion_losses_of_any_table(spark):
    stock = spark.createDataFrame(
        [("1.50", "12", 2**40, "Łódź", dt.datetime(2024, 1, 1, 7)), ("1.239", "x", 7, "abcde", dt.datetime(2024, 1, 1)), (None, "+3", None, None, None)],
        "price string, pieces string, number long, place string, seen timestamp")
    sink = {"price": DecimalType(5, 2), "pieces": IntegerType(), "number": IntegerType(), "place": VarcharType(4)}
    assert [tuple(r) for r in conform.conform_types(stock, sink).drop("seen").collect()] == [
        (Decimal("1.50"), 12, None, "Łódź"), (Decimal("1.24"), None, 7, "abcd"), (None, 3, None, None)]
    found = {r.column_name: tuple(r)[2:] for r in conform.conversion_losses(stock, sink, "stock").collect()}
    assert found == {"price": (3, 0, 1), "pieces": (3, 1, 0), "number": (3, 1, 0), "place": (3, 0, 1), "seen": (3, 0, 0)}
    empty = conform.conversion_losses(stock.where("false"), {"seen": DateType()}, "stock").collect()
    assert {tuple(r)[2:] for r in empty} == {(0, 0, 0)} and len(empty) == 5
    with pytest.raises(ValueError, match="absent"):
        conform.conform_types(stock, {"absent": DateType()})


def test_run_history_pairs_starts_with_ends(spark):
    events = [
        (1, "t", "RUNNING", 0), (2, "t", "SUCCEEDED", 90), (3, "t", "RUNNING", 100), (4, "t", "RUNNING", 200), (5, "t", "FAILED", 260),
        (6, "t", "FAILED", 300), (7, "u", "SUCCESS", 5), (8, None, "RUNNING", 5), (9, "u", "PENDING", 6), (10, "u", "RUNNING", 7)]
    log = spark.createDataFrame(
        [(i, t, s, i * 10, dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=at), None) for i, t, s, at in events],
        "log_id long, table_name string, status string, rows_copied long, run_at timestamp, error_message string")
    found = {r.log_id: (r.outcome, r.duration_seconds, r.rows_copied) for r in control.run_history(log).collect()}
    assert found == {
        1: ("SUCCESS", 90, 20), 3: ("UNFINISHED", None, None), 4: ("FAILED", 60, 50), 6: ("FAILED", None, 60),
        7: ("SUCCESS", None, 70), 10: ("UNFINISHED", None, None)}


def test_access_review_covers_every_sale(spark):
    sales = fact(spark, ("1", "a", "p", "2024-01-01", 1, "NORTH"), ("2", "a", "p", "2024-01-01", 2, "NORTH"), ("3", "a", "p", "2024-01-01", 3, "EAST"))
    grants = spark.createDataFrame([("Ann@x.example", "north"), ("ann@x.example", "North"), ("bo@x.example", "WEST")], "email string, region string")
    assert {tuple(r) for r in security.access_review(sales, grants).collect()} == {
        ("ann@x.example", "NORTH", 2, Decimal(6)), ("bo@x.example", "WEST", 0, Decimal(0)), (None, "EAST", 1, Decimal(6))}


def test_attainment_by_quarter_and_by_any_grouping(spark):
    sales = fact(spark, ("1", "a", "p", "2024-02-01", 5, "NORTH"), ("2", "a", "p", "2024-04-01", 1, "EAST"))
    plan = spark.createDataFrame(
        [("2024-01", "north", Decimal(4)), ("2024-01", "NORTH", Decimal(1)), ("2024-03", "North", Decimal(0)), ("2024-02", "NORTH", None)],
        "year_month string, region string, target_revenue decimal(18,2)")
    found = {(r.year, r.quarter, r.region): tuple(r)[3:] for r in measures.target_attainment_by_quarter(sales, plan).collect()}
    assert found == {
        (2024, 1, "NORTH"): (Decimal(10), Decimal(5), 1.0, ["2024-02"]),
        (2024, 2, "EAST"): (Decimal(2), None, None, ["2024-04", "2024-05", "2024-06"])}
    by_region = {r.region: (r.revenue_vs_target, r.rag_status) for r in measures.revenue_vs_target(sales, plan, True, ["region"]).collect()}
    assert by_region == {"NORTH": (1.0, measures.RAG_GREEN), "EAST": (None, measures.RAG_AMBER)}


def dimensions(spark):
    customers = spark.createDataFrame([("a", "Ann", "S1"), ("b", "Bo", None)], "customer_id string, customer_name string, segment string")
    return customers, spark.createDataFrame([("p", "Pen", "Office"), ("q", "Cup", "Home")], "product_id string, product_name string, category string")


SALES = [
    ("1", "a", "p", "2024-01-01", 1, "NORTH"), ("2", "a", "q", "2024-02-01", 2, "NORTH"), ("3", "b", "p", "2024-02-01", 3, "EAST"),
    ("4", None, "p", "2023-02-01", 4, "EAST"), ("5", "unknown", None, "2023-02-01", 5, "EAST")]


def test_cube_answers_every_combination(spark):
    cells = {tuple(r)[:6]: tuple(r)[6:] for r in cube.dashboard_cube(fact(spark, *SALES), *dimensions(spark)).collect()}
    assert cells[None, None, None, True, None, True] == (Decimal(30), 5, 15, 4, 6.0)
    assert cells["2024", None, "S1", False, None, True] == (Decimal(6), 2, 3, 1, 3.0)
    assert cells[None, None, None, False, None, True] == (Decimal(24), 3, 12, 3, 8.0)  # no known segment
    assert cells["2023-02", "EAST", None, True, None, False] == (Decimal(10), 1, 5, 1, 10.0)  # no known category
    for year in ("2023", "2024"):
        months = [v for k, v in cells.items() if k[0] and k[0].startswith(f"{year}-") and k[1:] == (None, None, True, None, True)]
        assert sum(m[0] for m in months) == cells[year, None, None, True, None, True][0]


def test_cube_lays_out_no_customers(spark):
    """What is repeated for each combination must not grow with the customers."""
    cells = cube.dashboard_cube(fact(spark, *SALES), *dimensions(spark))
    plan = cells._jdf.queryExecution().optimizedPlan().toString()
    expanded = [line for line in plan.splitlines() if "Expand [" in line]
    assert expanded and not any("customer_id" in line for line in expanded)


def test_star_join_takes_filters_on_any_dimension(spark):
    sales, (customers, products) = fact(spark, *SALES), dimensions(spark)

    def ids(**filters):
        return sorted(r.sale_id for r in security.star_join(sales, customers, products, **filters).collect())

    assert ids() == ["1", "2", "3", "4"]
    assert ids(customer_filter=F.col("segment") == "S1") == ["1", "2"]
    assert ids(calendar_filter=F.col("year") == 2023) == ["4"]
    assert ids(customer_filter=F.col("customer_name") == "Ann", product_filter=F.col("category") == "Home", calendar_filter=F.col("quarter") == 1) == ["2"]
