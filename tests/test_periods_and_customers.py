"""Calendar ranges, ranks within groups, churn and shared orders on hand-built sales."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import baskets, measures as M, periods
from ledgerline.operators.ranking import dense_rank_within

FACT = "sale_id string, customer_id string, product_id string, sale_date date, quantity int, unit_price decimal(18,4), region string"


def sales(spark, rows):
    """Rows of (sale_id, customer, product, date, price, region), one unit each."""
    return spark.createDataFrame([(s, c, p, dt.date.fromisoformat(d), 1, Decimal(a), r) for s, c, p, d, a, r in rows], FACT)


def by_grain(spark, rows, start="2023-01-01", end="2024-12-31"):
    found = periods.revenue_by_grain(sales(spark, rows), dt.date.fromisoformat(start), dt.date.fromisoformat(end))
    return {(r.grain, r.period_start.isoformat(), r.region): r for r in found.collect()}


def test_days_and_months_are_moved_by_calendar_rules(spark):
    found = by_grain(spark, [
        ("1", "c", "p", "2023-02-28", 10, "N"), ("2", "c", "p", "2024-02-29", 40, "N"), ("3", "c", "p", "2024-03-31", 100, "N"),
        ("4", "c", "p", "2022-12-31", 5, "N"), ("5", "c", "p", "2024-03-30", 1, None),
    ])
    day = found["day", "2024-02-29", "N"]
    assert (day.revenue, day.revenue_prior_year, day.revenue_yoy) == (40, 10, 3.0)
    # 30 and 31 March both fall back to 29 February.
    assert found["day", "2024-03-31", "N"].revenue_mom == 1.5 and found["day", "2024-03-30", "N"].revenue_mom == -1.0
    march = found["month", "2024-03-01", "N"]
    assert (march.revenue, march.revenue_prior_year, march.revenue_mom) == (100, None, 1.5)
    assert found["month", "2024-02-01", "N"].revenue_prior_year == 10
    assert found["year", "2023-01-01", "N"].revenue_prior_year == 5
    # April to June moved back a month is March to May.
    assert found["quarter", "2024-04-01", "N"].revenue_mom == -1.0
    assert found["quarter", "2024-01-01", None].revenue == 1 and found["year", "2023-01-01", None].revenue is None
    assert len(found) == 2 * (731 + 24 + 8 + 2)


def test_rolling_sums_agree_at_month_ends(spark):
    rng = random.Random(2)
    rows = [(str(i), "c", "p", str(dt.date(2022, 1, 1) + dt.timedelta(rng.randrange(1095))), rng.randint(1, 99), "N") for i in range(300)]
    found = by_grain(spark, rows)
    for (grain, start, region), month in found.items():
        if grain == "month":
            after = (dt.date.fromisoformat(start) + dt.timedelta(32)).replace(day=1)
            last = found["day", str(after - dt.timedelta(1)), region]
            assert (last.revenue_rolling_3m, last.revenue_rolling_12m) == (month.revenue_rolling_3m, month.revenue_rolling_12m)
    on = dt.date(2024, 2, 10)
    assert found["day", str(on), "N"].revenue_rolling_3m == sum(a for _, _, _, d, a, _ in rows if dt.date(2023, 11, 10) < dt.date.fromisoformat(d) <= on)


def test_rank_within_groups_equals_brute_force_with_one_large_group(spark):
    rng = random.Random(4)
    rows = [(rng.choice(["big"] * 20 + ["small", None]), rng.choice([None, *range(60)])) for _ in range(900)]
    df = spark.createDataFrame(rows, "g string, v int")
    expected = {}
    for g, v in set(rows):
        expected[g, v] = None if v is None else len({w for h, w in rows if h == g and w is not None and w >= v})
    for slices in (1, 7):
        found = dense_rank_within(df, "v", ["g"], slices=slices).collect()
        assert len(found) == len(rows) and {(r.g, r.v): r["rank"] for r in found} == expected


def test_accounts_merge_by_name_and_keep_last_years_rank(spark):
    fact = sales(spark, [
        ("1", "a1", "p", "2022-05-01", 10, "N"), ("2", "b", "p", "2022-05-01", 30, "N"), ("3", "a1", "p", "2023-05-01", 20, "N"),
        ("4", "a2", "p", "2023-05-01", 20, "N"), ("5", "b", "p", "2023-05-01", 40, "N"), ("6", "gone", "p", "2023-05-01", 1, "N"),
        ("7", None, "p", "2022-05-01", 2, "N"), ("8", "c", "p", "2023-01-01", 5, "N"),
    ])
    customers = spark.createDataFrame(
        [("a1", "Ann", "Retail"), ("a2", "Ann", "Retail"), ("b", "Bo", "Retail"), ("c", "Cy", "Retail")],
        "customer_id string, customer_name string, segment string")
    found = {(r.year, r.segment, r.customer_name): (r.revenue, r.revenue_rank, r.prior_year_rank) for r in M.account_ranking(fact, customers).collect()}
    assert found == {
        (2022, "Retail", "Ann"): (10, 2, None), (2022, "Retail", "Bo"): (30, 1, None), (2022, None, None): (2, 1, None),
        (2023, "Retail", "Ann"): (40, 1, 2), (2023, "Retail", "Bo"): (40, 1, 1), (2023, "Retail", "Cy"): (5, 2, None), (2023, None, None): (1, 1, 1)}


def test_churn_counts_gaps_longer_than_three_months(spark):
    fact = sales(spark, [
        ("1", "stays", "p", "2023-01-05", 1, "N"), ("2", "stays", "p", "2023-04-30", 1, "S"),
        ("3", "back", "p", "2023-01-05", 1, "N"), ("4", "back", "p", "2023-01-09", 1, "S"), ("5", "back", "p", "2023-05-01", 1, "N"),
        ("6", None, "p", "2023-08-01", 1, "N"),
    ])
    found = {(r.year_month, r.region): (r.active_customers, r.churned_customers, r.churn_rate) for r in baskets.churn_by_month(fact).collect()}
    assert found == {("2023-01", "N"): (2, 1, 0.5), ("2023-01", "S"): (1, 1, 1.0), ("2023-04", "S"): (1, 1, 1.0), ("2023-05", "N"): (1, 1, 1.0)}


def test_products_of_one_order_are_paired_once(spark):
    orders = {"o-1": "aab", "o-2": "ab", "o-3": "abc", "o4": "a", "o5": "b", "o6": "b", "7": "c", "8": "c", "9": "c", "10": "c"}
    rows = [(f"{order}-{i}", "c", product, "2023-01-01", 1, "N") for order, products in orders.items() for i, product in enumerate(products)]
    rows += [("plain", "c", "d", "2023-01-01", 1, "N"), ("none-1", "c", None, "2023-01-01", 1, "N")]
    found = {(r.product_a, r.product_b): (r.orders_together, r.lift) for r in baskets.products_bought_together(sales(spark, rows)).collect()}
    # Eleven orders hold a product: a is in 4 of them, b in 5, c in 5.
    assert found == {("a", "b"): (3, 3 * 11 / 20), ("a", "c"): (1, 11 / 20), ("b", "c"): (1, 11 / 25)}


def test_pairs_of_a_large_order(spark):
    rows = [(f"big-{i}", "c", f"p{i:03}", "2023-01-01", 1, "N") for i in range(150)]
    found = baskets.products_bought_together(sales(spark, rows))
    assert found.count() == found.distinct().count() == 150 * 149 // 2
    assert found.where((F.col("orders_together") != 1) | (F.col("lift") != 1) | (F.col("product_a") >= F.col("product_b"))).count() == 0
