"""Report jobs: KPIs, time intelligence, shares, targets, security and quality checks.

Each job reads the landed sales, builds the fact with the silver and gold
operators and evaluates its measures. Report selections (years, users, filter
scopes) are the values of the standard sales dashboard.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import measures as M
from ledgerline.operators import baskets, cube, periods, quality, security
from ledgerline.plans.settings import AS_OF, REPORT_END, REPORT_START
from ledgerline.plans.silver import fact, typed_sales
from ledgerline.sources.sinks import overwrite_table
from ledgerline.sources.tables import read_table, run_folder

BY_YEAR_REGION = ["year", "region"]
SLICER_YEAR = 2024
DASHBOARD_USER = "ana.kestrel@example.com"
BRIDGE_USERS = ["ana.kestrel@example.com", "dana.m@example.com"]
DIRECT_PRINCIPAL = "West"
PRODUCT_CATEGORY = "Lighting"


def _yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.with_year(fact(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per year and region, unrounded per row."""
    return M.measure_by(_yearly(spark, data_dir), BY_YEAR_REGION, total_revenue=M.revenue())


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct orders per year and region."""
    return M.measure_by(_yearly(spark, data_dir), BY_YEAR_REGION, total_orders=M.orders())


def total_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per year and region."""
    return M.measure_by(_yearly(spark, data_dir), BY_YEAR_REGION, total_units=M.units())


def unique_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customers per year and region, a missing customer counting once."""
    return M.measure_by(_yearly(spark, data_dir), BY_YEAR_REGION, unique_customers=M.customers_blank_as_value())


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per order per year and region, 0 without orders."""
    agg = M.measure_by(_yearly(spark, data_dir), BY_YEAR_REGION, _r=M.revenue(), _n=M.orders())
    return agg.select(*BY_YEAR_REGION, M.average_order_value("_r", "_n").alias("average_order_value"))


def revenue_mtd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-to-date revenue per calendar day and region."""
    return M.period_to_date(fact(spark, data_dir), "month", REPORT_START, REPORT_END)


def revenue_qtd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarter-to-date revenue per calendar day and region."""
    return M.period_to_date(fact(spark, data_dir), "quarter", REPORT_START, REPORT_END)


def revenue_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date revenue per calendar day and region."""
    return M.period_to_date(fact(spark, data_dir), "year", REPORT_START, REPORT_END)


def revenue_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly regional revenue beside the same month a year earlier."""
    return M.revenue_offset(fact(spark, data_dir), 12, REPORT_START, REPORT_END)


def revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly regional revenue growth against the same month a year earlier."""
    return M.revenue_offset(
        fact(spark, data_dir), 12, REPORT_START, REPORT_END, growth_col="revenue_yoy"
    )


def revenue_mom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly regional revenue growth against the previous month."""
    return M.revenue_offset(
        fact(spark, data_dir), 1, REPORT_START, REPORT_END,
        offset_col="revenue_prior_month", growth_col="revenue_mom",
    )


def revenue_rolling_3m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional revenue over the three calendar months ending with each month."""
    return M.revenue_rolling(fact(spark, data_dir), 3, REPORT_START, REPORT_END)


def revenue_rolling_12m(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional revenue over the twelve calendar months ending with each month."""
    return M.revenue_rolling(fact(spark, data_dir), 12, REPORT_START, REPORT_END)


def customer_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense revenue rank of customer names, including customers without sales."""
    customers = read_table(spark, data_dir, "customer_master")
    return M.member_revenue_rank(fact(spark, data_dir), customers, "customer_id", "customer_name")


def product_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense revenue rank of product names, including products without sales."""
    products = read_table(spark, data_dir, "product_catalog")
    return M.member_revenue_rank(fact(spark, data_dir), products, "product_id", "product_name")


def _slicer() -> F.Column:
    return F.col("year") == SLICER_YEAR


def revenue_pct_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional share of 2024 revenue against the all-time, all-region total."""
    return M.revenue_share(_yearly(spark, data_dir), BY_YEAR_REGION, "revenue_pct_of_total", where=_slicer())


def revenue_pct_of_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional share of 2024 revenue within the 2024 selection."""
    return M.revenue_share(
        _yearly(spark, data_dir), BY_YEAR_REGION, "revenue_pct_of_selection",
        where=_slicer(), denominator_where=_slicer(),
    )


def revenue_pct_of_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's share of its region's all-time revenue."""
    return M.revenue_share(_yearly(spark, data_dir), BY_YEAR_REGION, "revenue_pct_of_region", keep=["region"])


def revenue_pct_of_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each region's share within its year."""
    return M.revenue_share(_yearly(spark, data_dir), BY_YEAR_REGION, "revenue_pct_of_group", keep=["year"])


def revenue_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly regional revenue variance against plan."""
    return M.revenue_vs_target(fact(spark, data_dir), read_table(spark, data_dir, "revenue_targets"))


def revenue_rag_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly regional revenue against plan with its red, amber or green status."""
    return M.revenue_vs_target(
        fact(spark, data_dir), read_table(spark, data_dir, "revenue_targets"), with_status=True
    )


def dashboard_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard title for the 2024 selection."""
    return M.dashboard_title(fact(spark, data_dir), dt.date(SLICER_YEAR, 1, 1), dt.date(SLICER_YEAR, 12, 31))


def kpi_scorecard(spark: SparkSession, data_dir: str, year: int = SLICER_YEAR) -> DataFrame:
    """One row per month and region with sales in `year`, combining the sales KPIs.

    Only `year` and the year before are aggregated; the prior-year figures come
    from a join of the monthly totals shifted by twelve months.
    """
    f = fact(spark, data_dir).where(F.year("sale_date").between(year - 1, year))
    monthly = M.measure_by(
        f, ["year_month", "region"],
        total_revenue=M.revenue(), total_orders=M.orders(), total_units=M.units(),
        unique_customers=M.customers_blank_as_value(),
    )
    current = monthly.where(F.col("year_month").startswith(f"{year}-"))
    prior = monthly.where(F.col("year_month").startswith(f"{year - 1}-")).select(
        F.date_format(F.add_months(F.to_date("year_month", "yyyy-MM"), 12), "yyyy-MM").alias("year_month"),
        "region", F.col("total_revenue").alias("_py"),
    )
    targets = M.targets_by_cell(read_table(spark, data_dir, "revenue_targets"))
    r, t = F.col("total_revenue"), F.col("target_revenue")
    return (
        current.join(prior, ["year_month", "region"], "left")
        .join(targets, ["year_month", "region"], "left")
        .select(
            "year_month", "region", "total_revenue", "total_orders", "total_units", "unique_customers",
            M.average_order_value("total_revenue", "total_orders").alias("average_order_value"),
            M.growth(r, F.col("_py")).alias("revenue_yoy"),
            M.growth(r, t).alias("revenue_vs_target"),
            M.rag_status(r, t).alias("rag_status"),
        )
    )


def revenue_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue, orders and customers per customer segment."""
    return M.revenue_by_segment(fact(spark, data_dir), read_table(spark, data_dir, "customer_master"))


def _access(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "region_access")


def secure_rows_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales visible to a caller whose login names a region."""
    return security.secure_rows_direct(fact(spark, data_dir), "region", DIRECT_PRINCIPAL)


def secure_rows_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales in the regions the access map grants the dashboard user."""
    return security.secure_rows_mapped(fact(spark, data_dir), _access(spark, data_dir), DASHBOARD_USER)


def bridge_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales reachable from the listed users through the region bridge, each once."""
    return security.bridge_filter(fact(spark, data_dir), _access(spark, data_dir), BRIDGE_USERS)


def secured_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regional share for one caller, security applied before the total."""
    visible = security.secure_rows_mapped(fact(spark, data_dir), _access(spark, data_dir), DASHBOARD_USER)
    return M.revenue_share(visible, ["region"], "revenue_pct_of_total")


def apply_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report (2023-2024), page (NORTH, WEST) and visual (quantity >= 5) scopes together."""
    return security.apply_filters(
        fact(spark, data_dir),
        F.year("sale_date").isin(2023, 2024),
        F.col("region").isin("NORTH", "WEST"),
        F.col("quantity") >= 5,
    )


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lighting sales with customer, product and calendar attributes."""
    out = security.star_join(
        fact(spark, data_dir),
        read_table(spark, data_dir, "customer_master"),
        read_table(spark, data_dir, "product_catalog"),
        product_filter=F.col("category") == PRODUCT_CATEGORY,
    )
    return out.select(
        "sale_id", "customer_id", "product_id", "sale_date", "quantity", "unit_price", "region", "revenue",
        "date_key", "year_month", "customer_name", "segment", "product_name", "category",
        "year", "quarter", "month_name",
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check: typed sales without a sale id."""
    return quality.check_not_null(typed_sales(spark, data_dir))


def check_non_negative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check: typed sales with a negative unit price."""
    return quality.check_non_negative(typed_sales(spark, data_dir))


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check: typed sales beyond one per sale id."""
    return quality.check_unique(typed_sales(spark, data_dir))


def check_not_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check: typed sales dated after the run date."""
    return quality.check_not_future(typed_sales(spark, data_dir), AS_OF)


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality check: typed sales whose customer is not in the customer master."""
    return quality.check_foreign_key(typed_sales(spark, data_dir), read_table(spark, data_dir, "customer_master"))


def revenue_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day, month, quarter and year and region, with comparisons and rolling sums."""
    return periods.revenue_by_grain(fact(spark, data_dir), REPORT_START, REPORT_END)


def account_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers ranked within each year and segment, beside last year's rank."""
    return M.account_ranking(fact(spark, data_dir), read_table(spark, data_dir, "customer_master"))


def customer_churn_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per month and region who bought nothing in the three months after."""
    return baskets.churn_by_month(fact(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of products found in the same orders, with their lift."""
    return baskets.products_bought_together(fact(spark, data_dir))


def target_attainment_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly regional revenue against the summed monthly plan, with the months that have no plan."""
    return M.target_attainment_by_quarter(fact(spark, data_dir), read_table(spark, data_dir, "revenue_targets"))


def access_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every login sees under row-level security, and which sales no login sees."""
    return security.access_review(fact(spark, data_dir), _access(spark, data_dir))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales KPIs of every slicer combination, written as a table registered by name."""
    cells = cube.dashboard_cube(
        fact(spark, data_dir), read_table(spark, data_dir, "customer_master"), read_table(spark, data_dir, "product_catalog"))
    return overwrite_table(cells, "dashboard_cube", f"{run_folder(spark, 'dashboard_cube')}/dashboard_cube")
