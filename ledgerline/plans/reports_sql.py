"""Reference SQL (DuckDB dialect) stating what the report queries return.

Every statement starts from the sales fact as defined in `silver_sql` and
evaluates the measure directly, as a brute-force check of the Spark jobs.
"""

from __future__ import annotations

from ledgerline.plans.silver_sql import FACT_SQL, TYPED_SALES_SQL

AMOUNT = "CAST(quantity AS DECIMAL(10,0)) * unit_price"
WITH_FACT = f"WITH f AS ({FACT_SQL})"
REGIONS = "regions AS (SELECT DISTINCT region FROM f)"
DAYS = "days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d))"
MONTHS = "months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 MONTH) t(m))"
MONTHLY = f"mrev AS (SELECT region, CAST(date_trunc('month', sale_date) AS DATE) AS month, SUM({AMOUNT}) AS revenue FROM f GROUP BY 1, 2)"


def _by_year_region(measure: str, name: str) -> str:
    return f"""{WITH_FACT}
SELECT CAST(year(sale_date) AS INTEGER) AS year, region, {measure} AS {name}
FROM f GROUP BY 1, 2"""


TOTAL_REVENUE_SQL = _by_year_region(f"CAST(SUM({AMOUNT}) AS DECIMAL(38,4))", "total_revenue")
TOTAL_ORDERS_SQL = _by_year_region("COUNT(DISTINCT sale_id)", "total_orders")
TOTAL_UNITS_SQL = _by_year_region("CAST(SUM(quantity) AS BIGINT)", "total_units")
UNIQUE_CUSTOMERS_SQL = _by_year_region(
    "COUNT(DISTINCT customer_id) + MAX(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)", "unique_customers"
)
AVERAGE_ORDER_VALUE_SQL = _by_year_region(
    f"COALESCE(CAST(SUM({AMOUNT}) AS DOUBLE) / CAST(NULLIF(COUNT(DISTINCT sale_id), 0) AS DOUBLE), 0)",
    "average_order_value",
)


def _period_to_date(unit: str, name: str) -> str:
    return f"""{WITH_FACT}, {REGIONS}, {DAYS}
SELECT d.date, r.region, CAST(SUM({AMOUNT.replace('quantity', 'f.quantity').replace('unit_price', 'f.unit_price')}) AS DECIMAL(38,4)) AS {name}
FROM days d CROSS JOIN regions r
LEFT JOIN f ON f.region = r.region
 AND f.sale_date >= CAST(date_trunc('{unit}', d.date) AS DATE) AND f.sale_date <= d.date
GROUP BY 1, 2"""


REVENUE_MTD_SQL = _period_to_date("month", "revenue_mtd")
REVENUE_QTD_SQL = _period_to_date("quarter", "revenue_qtd")
REVENUE_YTD_SQL = _period_to_date("year", "revenue_ytd")


def _offset(months: int, prior: str, growth: str | None) -> str:
    growth_sql = (
        f", CAST(COALESCE(cur.revenue, 0) - p.revenue AS DOUBLE) / CAST(NULLIF(p.revenue, 0) AS DOUBLE) AS {growth}"
        if growth else ""
    )
    return f"""{WITH_FACT}, {REGIONS}, {MONTHS}, {MONTHLY}
SELECT strftime(m.month, '%Y-%m') AS year_month, r.region,
       CAST(cur.revenue AS DECIMAL(38,4)) AS revenue, CAST(p.revenue AS DECIMAL(38,4)) AS {prior}{growth_sql}
FROM months m CROSS JOIN regions r
LEFT JOIN mrev cur ON cur.region = r.region AND cur.month = m.month
LEFT JOIN mrev p ON p.region = r.region AND p.month = CAST(m.month - INTERVAL {months} MONTH AS DATE)"""


REVENUE_PRIOR_YEAR_SQL = _offset(12, "revenue_prior_year", None)
REVENUE_YOY_SQL = _offset(12, "revenue_prior_year", "revenue_yoy")
REVENUE_MOM_SQL = _offset(1, "revenue_prior_month", "revenue_mom")


def _rolling(months: int) -> str:
    return f"""{WITH_FACT}, {REGIONS}, {MONTHS}, {MONTHLY}
SELECT strftime(m.month, '%Y-%m') AS year_month, r.region,
       CAST(SUM(x.revenue) AS DECIMAL(38,4)) AS revenue_rolling_{months}m
FROM months m CROSS JOIN regions r
LEFT JOIN mrev x ON x.region = r.region
 AND x.month > CAST(m.month - INTERVAL {months} MONTH AS DATE) AND x.month <= m.month
GROUP BY 1, 2"""


REVENUE_ROLLING_3M_SQL = _rolling(3)
REVENUE_ROLLING_12M_SQL = _rolling(12)


def _rank(dim: str, key: str, name: str) -> str:
    return f"""{WITH_FACT},
per AS (SELECT d.{name}, SUM({AMOUNT.replace('quantity', 'f.quantity').replace('unit_price', 'f.unit_price')}) AS r
        FROM f LEFT JOIN {dim} d ON d.{key} = f.{key} GROUP BY 1),
members AS (SELECT DISTINCT {name} FROM {dim}),
j AS (SELECT COALESCE(m.{name}, per.{name}) AS {name}, CAST(COALESCE(per.r, 0) AS DECIMAL(38,4)) AS revenue
      FROM members m FULL OUTER JOIN per ON m.{name} IS NOT DISTINCT FROM per.{name})
SELECT {name}, revenue, CAST(dense_rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM j"""


CUSTOMER_REVENUE_RANK_SQL = _rank("customer_master", "customer_id", "customer_name")
PRODUCT_REVENUE_RANK_SQL = _rank("product_catalog", "product_id", "product_name")

YEARLY = f"g AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, region, SUM({AMOUNT}) AS revenue FROM f GROUP BY 1, 2)"

REVENUE_PCT_OF_TOTAL_SQL = f"""{WITH_FACT}, {YEARLY}
SELECT year, region, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(revenue AS DOUBLE) / CAST((SELECT SUM(revenue) FROM g) AS DOUBLE) AS revenue_pct_of_total
FROM g WHERE year = 2024"""

REVENUE_PCT_OF_SELECTION_SQL = f"""{WITH_FACT}, {YEARLY}
SELECT year, region, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(revenue AS DOUBLE) / CAST((SELECT SUM(revenue) FROM g WHERE year = 2024) AS DOUBLE) AS revenue_pct_of_selection
FROM g WHERE year = 2024"""

REVENUE_PCT_OF_REGION_SQL = f"""{WITH_FACT}, {YEARLY}
SELECT year, region, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY region) AS DOUBLE) AS revenue_pct_of_region
FROM g"""

REVENUE_PCT_OF_GROUP_SQL = f"""{WITH_FACT}, {YEARLY}
SELECT year, region, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY year) AS DOUBLE) AS revenue_pct_of_group
FROM g"""

TARGET_CELLS = """t AS (SELECT year_month, upper(region) AS region, SUM(target_revenue) AS target_revenue
      FROM revenue_targets GROUP BY 1, 2)"""


def _rag(r: str, t: str) -> str:
    diff = f"(COALESCE({r}, 0) - {t})"
    return f"""CASE WHEN {t} IS NULL OR {t} = 0 THEN 'Amber - At Risk'
     WHEN ({t} > 0 AND {diff} >= 0.05 * {t}) OR ({t} < 0 AND {diff} <= 0.05 * {t}) THEN 'Green - On Track'
     WHEN ({t} > 0 AND {diff} >= -0.05 * {t}) OR ({t} < 0 AND {diff} <= -0.05 * {t}) THEN 'Amber - At Risk'
     ELSE 'Red - Behind' END"""


def _vs_target(with_status: bool) -> str:
    status = f", {_rag('s.revenue', 't.target_revenue')} AS rag_status" if with_status else ""
    return f"""{WITH_FACT},
s AS (SELECT year_month, region, SUM({AMOUNT}) AS revenue FROM f GROUP BY 1, 2), {TARGET_CELLS}
SELECT COALESCE(s.year_month, t.year_month) AS year_month, COALESCE(s.region, t.region) AS region,
       CAST(s.revenue AS DECIMAL(38,4)) AS revenue, CAST(t.target_revenue AS DECIMAL(38,2)) AS target_revenue,
       CAST(COALESCE(s.revenue, 0) - t.target_revenue AS DOUBLE) / CAST(NULLIF(t.target_revenue, 0) AS DOUBLE)
         AS revenue_vs_target{status}
FROM s FULL OUTER JOIN t ON s.year_month = t.year_month AND s.region = t.region"""


REVENUE_VS_TARGET_SQL = _vs_target(False)
REVENUE_RAG_STATUS_SQL = _vs_target(True)

DASHBOARD_TITLE_SQL = f"""{WITH_FACT},
s AS (SELECT COALESCE(SUM({AMOUNT}), 0) AS r FROM f WHERE sale_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')
SELECT 'Sales Dashboard - ' || strftime(DATE '2024-12-31', '%B %Y') || '  |  Revenue: '
       || CASE WHEN ROUND(r, 0) < 0 THEN '-' ELSE '' END || '$'
       || format('{{:,}}', CAST(abs(ROUND(r, 0)) AS HUGEINT)) AS title
FROM s"""

KPI_SCORECARD_SQL = f"""{WITH_FACT},
m AS (SELECT year_month, region, SUM({AMOUNT}) AS r, COUNT(DISTINCT sale_id) AS o, SUM(quantity) AS u,
             COUNT(DISTINCT customer_id) + MAX(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS c
      FROM f GROUP BY 1, 2), {TARGET_CELLS}
SELECT m.year_month, m.region, CAST(m.r AS DECIMAL(38,4)) AS total_revenue, m.o AS total_orders,
       CAST(m.u AS BIGINT) AS total_units, CAST(m.c AS BIGINT) AS unique_customers,
       COALESCE(CAST(m.r AS DOUBLE) / CAST(NULLIF(m.o, 0) AS DOUBLE), 0) AS average_order_value,
       CAST(m.r - py.r AS DOUBLE) / CAST(NULLIF(py.r, 0) AS DOUBLE) AS revenue_yoy,
       CAST(m.r - t.target_revenue AS DOUBLE) / CAST(NULLIF(t.target_revenue, 0) AS DOUBLE) AS revenue_vs_target,
       {_rag('m.r', 't.target_revenue')} AS rag_status
FROM m
LEFT JOIN m py ON py.region = m.region
 AND py.year_month = strftime(CAST(strptime(m.year_month || '-01', '%Y-%m-%d') - INTERVAL 12 MONTH AS DATE), '%Y-%m')
LEFT JOIN t ON t.year_month = m.year_month AND t.region = m.region
WHERE m.year_month LIKE '2024-%'"""


def _allowed(users: list[str]) -> str:
    listed = ", ".join(f"upper('{u}')" for u in users)
    return f"allowed AS (SELECT DISTINCT upper(region) AS r FROM region_access WHERE upper(email) IN ({listed}))"


SECURE_ROWS_MAPPED_SQL = f"""{WITH_FACT}, {_allowed(['ana.kestrel@example.com'])}
SELECT * FROM f WHERE upper(region) IN (SELECT r FROM allowed)"""

BRIDGE_FILTER_SQL = f"""{WITH_FACT}, {_allowed(['ana.kestrel@example.com', 'dana.m@example.com'])}
SELECT * FROM f WHERE upper(region) IN (SELECT r FROM allowed)"""

SECURE_ROWS_DIRECT_SQL = f"""{WITH_FACT}
SELECT * FROM f WHERE upper(region) = upper('West')"""

SECURED_REVENUE_SHARE_SQL = f"""{WITH_FACT}, {_allowed(['ana.kestrel@example.com'])},
g AS (SELECT region, SUM({AMOUNT}) AS revenue FROM f WHERE upper(region) IN (SELECT r FROM allowed) GROUP BY 1)
SELECT region, CAST(revenue AS DECIMAL(38,4)) AS revenue,
       CAST(revenue AS DOUBLE) / CAST((SELECT SUM(revenue) FROM g) AS DOUBLE) AS revenue_pct_of_total
FROM g"""

APPLY_FILTERS_SQL = f"""{WITH_FACT}
SELECT * FROM f WHERE year(sale_date) IN (2023, 2024) AND region IN ('NORTH', 'WEST') AND quantity >= 5"""

STAR_JOIN_SQL = f"""{WITH_FACT}
SELECT f.*, c.customer_name, c.segment, p.product_name, p.category,
       CAST(year(f.sale_date) AS INTEGER) AS year, CAST(quarter(f.sale_date) AS INTEGER) AS quarter,
       strftime(f.sale_date, '%B') AS month_name
FROM f JOIN product_catalog p ON p.product_id = f.product_id AND p.category = 'Lighting'
LEFT JOIN customer_master c ON c.customer_id = f.customer_id"""


def _check(name: str, failed: str, source: str = f"({TYPED_SALES_SQL})") -> str:
    return f"""SELECT 'silver.sales' AS table_name, '{name}' AS check_name, CAST({failed} AS BIGINT) AS failed_rows,
       CASE WHEN {failed} = 0 THEN 'PASS' ELSE 'FAIL' END AS result
FROM {source} typed"""


CHECK_NOT_NULL_SQL = _check("sale_id NULL count", "COUNT(*) FILTER (WHERE sale_id IS NULL)")
CHECK_NON_NEGATIVE_SQL = _check("unit_price negative", "COUNT(*) FILTER (WHERE unit_price < 0)")
CHECK_UNIQUE_SQL = _check("Duplicate sale_id", "(COUNT(*) - COUNT(DISTINCT sale_id))")
CHECK_NOT_FUTURE_SQL = _check("Future sale_date", "COUNT(*) FILTER (WHERE sale_date > DATE '2025-07-01')")
CHECK_FOREIGN_KEY_SQL = _check(
    "Orphan customer_id",
    "COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_master))",
)

REVENUE_BY_SEGMENT_SQL = f"""{WITH_FACT}
SELECT f.year_month, c.segment, CAST(SUM({AMOUNT.replace('quantity', 'f.quantity').replace('unit_price', 'f.unit_price')}) AS DECIMAL(38,4)) AS revenue,
       COUNT(f.sale_id) AS orders, COUNT(DISTINCT f.customer_id) AS customers
FROM f LEFT JOIN customer_master c ON c.customer_id = f.customer_id
GROUP BY 1, 2"""


def _range_sum(first: str, last: str) -> str:
    return f"(SELECT CAST(SUM(amount) AS DECIMAL(38,4)) FROM daily d WHERE d.region = p.region AND d.day >= {first} AND d.day <= {last})"


def _month_end_back(day: str, months: int) -> str:
    back = f"CAST({day} - INTERVAL {months} MONTH AS DATE)"
    return f"CASE WHEN last_day({day}) = {day} THEN last_day({back}) ELSE {back} END"


def _moved_end(months: int) -> str:
    back = f"CAST(period_end - INTERVAL {months} MONTH AS DATE)"
    return f"CASE WHEN grain = 'day' THEN {back} ELSE last_day({back}) END"


REVENUE_BY_GRAIN_SQL = f"""{WITH_FACT}, {REGIONS},
daily AS (SELECT region, sale_date AS day, SUM({AMOUNT}) AS amount FROM f GROUP BY 1, 2),
periods AS (
  SELECT grain, CAST(s AS DATE) AS period_start, CAST(s + step - INTERVAL 1 DAY AS DATE) AS period_end, region
  FROM (VALUES ('day', INTERVAL 1 DAY), ('month', INTERVAL 1 MONTH), ('quarter', INTERVAL 3 MONTH), ('year', INTERVAL 12 MONTH)) g(grain, step),
       LATERAL (SELECT unnest(generate_series(TIMESTAMP '2021-01-01', TIMESTAMP '2024-12-31', step)) AS s), regions
), sums AS (
  SELECT grain, period_start, region, {_range_sum("period_start", "period_end")} AS revenue,
         {_range_sum("CAST(period_start - INTERVAL 12 MONTH AS DATE)", _moved_end(12))} AS prior_year,
         {_range_sum("CAST(period_start - INTERVAL 1 MONTH AS DATE)", _moved_end(1))} AS prior_month,
         {_range_sum("(" + _month_end_back("period_end", 3) + ") + 1", "period_end")} AS revenue_rolling_3m,
         {_range_sum("(" + _month_end_back("period_end", 12) + ") + 1", "period_end")} AS revenue_rolling_12m
  FROM periods p
)
SELECT grain, period_start, region, revenue, prior_year AS revenue_prior_year,
       CAST(COALESCE(revenue, 0) - prior_year AS DOUBLE) / NULLIF(CAST(prior_year AS DOUBLE), 0) AS revenue_yoy,
       CAST(COALESCE(revenue, 0) - prior_month AS DOUBLE) / NULLIF(CAST(prior_month AS DOUBLE), 0) AS revenue_mom,
       revenue_rolling_3m, revenue_rolling_12m
FROM sums"""

ACCOUNT_RANKING_SQL = f"""{WITH_FACT}, accounts AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, segment, customer_name, CAST(SUM({AMOUNT}) AS DECIMAL(38,4)) AS revenue
  FROM f LEFT JOIN customer_master c USING (customer_id) GROUP BY 1, 2, 3
), ranked AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY year, segment ORDER BY revenue DESC) AS INTEGER) AS revenue_rank FROM accounts)
SELECT r.*, p.revenue_rank AS prior_year_rank
FROM ranked r LEFT JOIN ranked p
  ON p.year = r.year - 1 AND p.segment IS NOT DISTINCT FROM r.segment AND p.customer_name IS NOT DISTINCT FROM r.customer_name"""

CUSTOMER_CHURN_BY_MONTH_SQL = f"""{WITH_FACT}, active AS (
  SELECT DISTINCT customer_id, region, CAST(date_trunc('month', sale_date) AS DATE) AS month FROM f WHERE customer_id IS NOT NULL
), marked AS (
  SELECT a.*, NOT EXISTS (
    SELECT 1 FROM active b WHERE b.customer_id = a.customer_id AND b.month > a.month AND b.month <= a.month + INTERVAL 3 MONTH) AS churned
  FROM active a WHERE a.month + INTERVAL 3 MONTH <= (SELECT date_trunc('month', MAX(sale_date)) FROM f)
)
SELECT strftime(month, '%Y-%m') AS year_month, region, COUNT(*) AS active_customers,
       COUNT(*) FILTER (churned) AS churned_customers, COUNT(*) FILTER (churned) / COUNT(*) AS churn_rate
FROM marked GROUP BY month, region"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""{WITH_FACT}, lines AS (
  SELECT DISTINCT regexp_replace(sale_id, '-[^-]*$', '', 's') AS order_no, product_id FROM f WHERE product_id IS NOT NULL
), held AS (SELECT product_id, COUNT(*) AS n FROM lines GROUP BY 1), pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together
  FROM lines a JOIN lines b ON a.order_no = b.order_no AND a.product_id < b.product_id GROUP BY 1, 2
)
SELECT p.*, CAST(orders_together AS DOUBLE) * (SELECT COUNT(DISTINCT order_no) FROM lines) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs p JOIN held a ON a.product_id = product_a JOIN held b ON b.product_id = product_b"""

TARGET_ATTAINMENT_BY_QUARTER_SQL = f"""{WITH_FACT}, sales AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(quarter(sale_date) AS INTEGER) AS quarter, region,
         CAST(SUM({AMOUNT}) AS DECIMAL(38,4)) AS revenue FROM f GROUP BY 1, 2, 3
), months AS (
  SELECT CAST(left(year_month, 4) AS INTEGER) AS year, CAST((CAST(right(year_month, 2) AS INTEGER) + 2) // 3 AS INTEGER) AS quarter,
         upper(region) AS region, year_month, target_revenue FROM revenue_targets
), plan AS (
  SELECT year, quarter, region, CAST(SUM(target_revenue) AS DECIMAL(38,2)) AS target_revenue FROM months GROUP BY 1, 2, 3
), cells AS (SELECT year, quarter, region FROM sales UNION SELECT year, quarter, region FROM plan)
SELECT c.year, c.quarter, c.region, revenue, target_revenue,
       CAST(COALESCE(revenue, 0) - target_revenue AS DOUBLE) / NULLIF(CAST(target_revenue AS DOUBLE), 0) AS revenue_vs_target,
       (SELECT COALESCE(list(m ORDER BY m), []) FROM (
          SELECT c.year || '-' || lpad(CAST(c.quarter * 3 - i AS VARCHAR), 2, '0') AS m FROM (VALUES (0), (1), (2)) n(i)) t
        WHERE NOT EXISTS (SELECT 1 FROM months x WHERE x.region = c.region AND x.year_month = m AND x.target_revenue IS NOT NULL)) AS months_without_plan
FROM cells c LEFT JOIN sales s USING (year, quarter, region) LEFT JOIN plan p USING (year, quarter, region)"""

ACCESS_REVIEW_SQL = f"""{WITH_FACT}, granted AS (SELECT DISTINCT lower(email) AS email, upper(region) AS region FROM region_access)
SELECT email, g.region, COUNT(f.region) AS visible_sales, CAST(COALESCE(SUM({AMOUNT}), 0) AS DECIMAL(38,4)) AS revenue
FROM granted g LEFT JOIN f ON upper(f.region) = g.region GROUP BY 1, 2
UNION ALL
SELECT NULL, upper(region), COUNT(*), CAST(SUM({AMOUNT}) AS DECIMAL(38,4))
FROM f WHERE upper(region) NOT IN (SELECT region FROM granted) GROUP BY 2"""

DASHBOARD_CUBE_SQL = f"""{WITH_FACT}, sales AS (
  SELECT f.*, segment, category FROM f LEFT JOIN customer_master c USING (customer_id) LEFT JOIN product_catalog p USING (product_id)
), laid_out AS (
  SELECT unnest([year_month, left(year_month, 4), NULL]) AS period, * EXCLUDE (region), r.region AS shown_region
  FROM sales, LATERAL (SELECT unnest([sales.region, NULL]) AS region) r
), every AS (
  SELECT l.*, s.all_segments, g.all_categories FROM laid_out l, (VALUES (FALSE), (TRUE)) s(all_segments), (VALUES (FALSE), (TRUE)) g(all_categories)
)
SELECT period, shown_region AS region, CASE WHEN NOT all_segments THEN segment END AS segment, all_segments,
       CASE WHEN NOT all_categories THEN category END AS category, all_categories,
       CAST(SUM({AMOUNT}) AS DECIMAL(38,4)) AS total_revenue, COUNT(DISTINCT sale_id) AS total_orders, CAST(SUM(quantity) AS BIGINT) AS total_units,
       COUNT(DISTINCT customer_id) + MAX(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END) AS unique_customers,
       COALESCE(CAST(SUM({AMOUNT}) AS DOUBLE) / NULLIF(COUNT(DISTINCT sale_id), 0), 0) AS average_order_value
FROM every GROUP BY 1, 2, 3, 4, 5, 6"""
