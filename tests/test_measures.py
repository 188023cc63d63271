"""KPI semantics on small hand-built facts: sparse months, ranks, shares, targets, titles."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import control, gold, measures as M, quality, security
from ledgerline.operators.ranking import dense_rank_desc
from ledgerline.sources.layout import range_id

FACT = "sale_id string, customer_id string, product_id string, sale_date date, quantity int, unit_price decimal(18,4), region string"


def fact(spark, rows):
    return spark.createDataFrame(rows, FACT).withColumn("year_month", F.date_format("sale_date", "yyyy-MM"))


def test_mom_and_rolling_count_calendar_months(spark):
    f = fact(spark, [
        ("1", "c", "p", dt.date(2021, 1, 5), 1, Decimal(100), "N"),
        ("2", "c", "p", dt.date(2021, 3, 5), 1, Decimal(50), "N"),
        ("3", "c", "p", dt.date(2021, 4, 5), 1, Decimal(20), "N"),
    ])
    mom = {r.year_month: r for r in M.revenue_offset(
        f, 1, dt.date(2021, 1, 1), dt.date(2021, 4, 30), offset_col="prev", growth_col="g").collect()}
    assert mom["2021-02"].g == -1.0 and mom["2021-03"].g is None and mom["2021-01"].prev is None
    roll = {r.year_month: r.revenue_rolling_3m for r in M.revenue_rolling(f, 3, dt.date(2021, 1, 1), dt.date(2021, 4, 30)).collect()}
    assert roll["2021-03"] == Decimal(150) and roll["2021-04"] == Decimal(70)


def test_offsets_and_rolling_sums_by_quarter_and_year(spark):
    f = fact(spark, [
        ("1", "c", "p", dt.date(2020, 2, 5), 1, Decimal(100), "N"),
        ("2", "c", "p", dt.date(2021, 3, 31), 1, Decimal(150), "N"),
        ("3", "c", "p", dt.date(2021, 4, 1), 1, Decimal(20), "N"),
    ])
    span = dt.date(2021, 1, 1), dt.date(2021, 12, 31)
    quarters = M.revenue_offset(f, 4, *span, growth_col="g", grain="quarter").orderBy("quarter_start").collect()
    assert [(r.quarter_start.month, r.revenue, r.revenue_prior_year, r.g) for r in quarters] == [
        (1, Decimal(150), Decimal(100), 0.5), (4, Decimal(20), None, None), (7, None, None, None), (10, None, None, None)]
    years = M.revenue_offset(f, 1, *span, grain="year").collect()
    assert [(r.year_start, r.revenue, r.revenue_prior_year) for r in years] == [(dt.date(2021, 1, 1), Decimal(170), Decimal(100))]
    roll = M.revenue_rolling(f, 2, *span, grain="quarter").orderBy("quarter_start").collect()
    assert [r.revenue_rolling_2q for r in roll] == [Decimal(150), Decimal(170), Decimal(20), None]


def test_rank_within_a_selection(spark):
    f = fact(spark, [
        ("1", "a", "p", dt.date(2021, 1, 5), 1, Decimal(100), "N"),
        ("2", "b", "p", dt.date(2021, 1, 5), 1, Decimal(50), "N"),
        ("3", "b", "p", dt.date(2021, 1, 5), 1, Decimal(500), "S"),
    ])
    dim = spark.createDataFrame([("a", "Ann"), ("b", "Bo"), ("c", "Cy")], "customer_id string, customer_name string")
    ranks = M.member_revenue_rank(f, dim, "customer_id", "customer_name", where=F.col("region") == "N").collect()
    assert {r.customer_name: (r.revenue, r.revenue_rank) for r in ranks} == {
        "Ann": (Decimal(100), 1), "Bo": (Decimal(50), 2), "Cy": (Decimal(0), 3)}


def test_period_to_date_carries_over_days_without_sales(spark):
    f = fact(spark, [("1", "c", "p", dt.date(2024, 2, 3), 2, Decimal(10), "N")])
    mtd = {r.date: r.revenue_mtd for r in M.period_to_date(f, "month", dt.date(2024, 2, 1), dt.date(2024, 3, 1)).collect()}
    assert mtd[dt.date(2024, 2, 2)] is None and mtd[dt.date(2024, 2, 29)] == Decimal(20)
    assert mtd[dt.date(2024, 3, 1)] is None


def test_prior_year_survives_a_date_slicer(spark):
    f = fact(spark, [("1", "c", "p", dt.date(1997, 5, 1), 1, Decimal(10), "N"),
                     ("2", "c", "p", dt.date(1998, 5, 1), 1, Decimal(30), "N")])
    out = {r.year_month: r for r in M.revenue_offset(f, 12, dt.date(1998, 1, 1), dt.date(1998, 12, 31), growth_col="yoy").collect()}
    assert out["1998-05"].revenue_prior_year == Decimal(10) and out["1998-05"].yoy == 2.0


def test_dense_rank_matches_brute_force_across_slices(spark):
    rnd = random.Random(3)
    vals = [(i, Decimal(rnd.choice(range(40)))) for i in range(300)] + [(999, None)]
    df = spark.createDataFrame(vals, "id int, v decimal(10,0)")
    ranked = {r.id: r.rk for r in dense_rank_desc(df, "v", "rk", slices=7).collect()}
    distinct = sorted({v for _, v in vals if v is not None}, reverse=True)
    assert all(ranked[i] == distinct.index(v) + 1 for i, v in vals if v is not None)
    assert ranked[999] is None
    names = spark.createDataFrame([(n,) for n in ["b", "a", "c", "a", "zz"]], "s string")
    assert {r.s: r.rk for r in dense_rank_desc(names, "s", "rk", slices=3).collect()} == {"zz": 1, "c": 2, "b": 3, "a": 4}


def test_member_rank_ties_and_missing_members(spark):
    f = fact(spark, [("1", "c1", "p", dt.date(2024, 1, 1), 1, Decimal(100), "N"),
                     ("2", "c2", "p", dt.date(2024, 1, 1), 1, Decimal(100), "N"),
                     ("3", "c3", "p", dt.date(2024, 1, 1), 1, Decimal(50), "N"),
                     ("4", "zz", "p", dt.date(2024, 1, 1), 1, Decimal(5), "N")])
    dim = spark.createDataFrame([("c1", "Ann"), ("c2", "Bo"), ("c3", "Cy"), ("c4", "Di")], "customer_id string, customer_name string")
    out = {r.customer_name: (r.revenue, r.revenue_rank) for r in M.member_revenue_rank(f, dim, "customer_id", "customer_name").collect()}
    assert out == {"Ann": (Decimal(100), 1), "Bo": (Decimal(100), 1), "Cy": (Decimal(50), 2),
                   None: (Decimal(5), 3), "Di": (Decimal(0), 4)}


def test_shares_use_the_right_denominator(spark):
    f = M.with_year(fact(spark, [("1", "c", "p", dt.date(2024, 1, 1), 1, Decimal(30), "EAST"),
                                 ("2", "c", "p", dt.date(2024, 1, 1), 1, Decimal(70), "WEST")]))
    east = F.col("region") == "EAST"
    total = M.revenue_share(f, ["region"], "pct", where=east).collect()[0].pct
    sel = M.revenue_share(f, ["region"], "pct", where=east, denominator_where=east).collect()[0].pct
    assert abs(total - 0.3) < 1e-12 and sel == 1.0


def test_rag_bounds_are_exact(spark):
    df = spark.createDataFrame(
        [(Decimal("105.00"), Decimal("100.00")), (Decimal("95.00"), Decimal("100.00")),
         (Decimal("94.90"), Decimal("100.00")), (Decimal("1.00"), None), (None, Decimal("100.00"))],
        "r decimal(38,4), t decimal(38,2)",
    )
    got = [r.s for r in df.select(M.rag_status(F.col("r"), F.col("t")).alias("s")).collect()]
    assert got == ["Green - On Track", "Amber - At Risk", "Red - Behind", "Amber - At Risk", "Red - Behind"]


def test_dashboard_title_format(spark):
    f = fact(spark, [("1", "c", "p", dt.date(2024, 3, 1), 1, Decimal("1234567.5"), "N"),
                     ("2", "c", "p", dt.date(2025, 3, 1), 1, Decimal("9"), "N")])
    title = M.dashboard_title(f, dt.date(2024, 1, 1), dt.date(2024, 12, 31)).collect()[0].title
    assert title == "Sales Dashboard - December 2024  |  Revenue: $1,234,568"
    neg = fact(spark, [("1", "c", "p", dt.date(2024, 3, 1), 1, Decimal("-2.5"), "N")])
    assert M.dashboard_title(neg, dt.date(2024, 1, 1), dt.date(2024, 12, 31)).collect()[0].title.endswith("-$3")


def test_security_is_case_insensitive_and_never_duplicates(spark):
    f = fact(spark, [("1", "c", "p", dt.date(2024, 1, 1), 1, Decimal(1), "WEST"),
                     ("2", "c", "p", dt.date(2024, 1, 1), 1, Decimal(1), "WEST\t"),
                     ("3", "c", "p", dt.date(2024, 1, 1), 1, Decimal(1), "EAST")])
    # Made-up user logins for the test.
    access = spark.createDataFrame([("Ann@x.com", "west"), ("ann@x.com", "West"), ("bo@x.com", "EAST")], "email string, region string")
    assert [r.sale_id for r in security.secure_rows_direct(f, "region", "West").collect()] == ["1"]
    assert [r.sale_id for r in security.secure_rows_mapped(f, access, "ANN@X.COM").collect()] == ["1"]
    assert security.secure_rows_mapped(f, access, "nobody@x.com").count() == 0


def test_quality_counts(spark):
    df = spark.createDataFrame([("a", "c1"), ("a", None), (None, "zz")], "sale_id string, customer_id string")
    assert quality.check_unique(df).collect()[0].failed_rows == 2
    dim = spark.createDataFrame([("c1",)], "customer_id string")
    fk = quality.check_foreign_key(df, dim).collect()[0]
    assert (fk.failed_rows, fk.result) == (2, "FAIL")
    empty = df.where("false")
    assert quality.check_not_null(empty).collect()[0].result == "PASS"


def test_calendar_and_ranges(spark):
    cal = gold.build_dim_date(spark)
    assert cal.count() == 4748
    rows = {r.date: r for r in cal.where(F.col("date").isin(dt.date(2021, 1, 1), dt.date(2024, 6, 30), dt.date(2024, 7, 1))).collect()}
    assert rows[dt.date(2021, 1, 1)].week_of_year == 53
    r = rows[dt.date(2024, 6, 30)]
    assert (r.fiscal_year, r.is_weekend, r.is_month_end) == (2024, True, True)
    assert rows[dt.date(2024, 7, 1)].fiscal_year == 2025
    years = spark.createDataFrame([(2019,), (2020,), (2025,), (2030,)], "y int")
    got = [r.rid for r in years.select(range_id(F.col("y"), [2020, 2021, 2022, 2023, 2024, 2025]).alias("rid")).collect()]
    assert got == [0, 1, 6, 6]


def test_watermark_and_health_edges(spark):
    utc = dt.timezone.utc
    ctl = spark.createDataFrame(
        [(1, "P", "t1", "m", dt.datetime(2024, 1, 1, 10, 59, tzinfo=utc), 0, "PENDING", dt.datetime(2024, 1, 1, tzinfo=utc)),
         (2, "P", "t2", "m", dt.datetime(2024, 1, 1, 10, 59, tzinfo=utc), 0, "PENDING", dt.datetime(2024, 1, 1, tzinfo=utc))],
        "id int, pipeline_name string, source_table string, watermark_col string, last_load_time timestamp, "
        "last_rows_copied long, last_run_status string, updated_at timestamp",
    )
    ts = dt.datetime(2024, 1, 1, 11, 1, tzinfo=utc)
    moved = {r.id: r for r in control.advance_watermark(ctl, "P", "t1", dt.datetime(2024, 2, 1, tzinfo=utc), 5, ts).collect()}
    assert moved[1].last_rows_copied == 5 and moved[2].last_run_status == "PENDING"
    same = {r.id: r for r in control.advance_watermark(ctl, "P", "t1", None, 5, ts).collect()}
    assert same[1].last_run_status == "PENDING"
    log = spark.createDataFrame([], "log_id long, table_name string, status string, rows_copied long, run_at timestamp, error_message string")
    health = control.pipeline_health(ctl, log, ts).collect()
    assert {(r.hours_since_last_load, r.total_runs, r.completed_runs) for r in health} == {(1, 0, 0)}
