"""Reference SQL (DuckDB dialect) stating what the silver and gold queries return.

Each constant is a complete statement over tables registered as views under
their own names. Tests run these beside the Spark jobs and compare the results.
"""

from __future__ import annotations

AS_OF_LITERAL = "DATE '2025-07-01'"

TYPED_SALES_SQL = r"""
SELECT sale_id, customer_id, product_id, sale_date, quantity, unit_price, region,
       ROUND(CAST(quantity AS DECIMAL(10,0)) * unit_price, 2)::DECIMAL(28,2) AS revenue,
       modified_date, batch_id, landing_file
FROM (
  SELECT sale_id, customer_id, product_id,
         CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(TRY_STRPTIME(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
         COALESCE(CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+')
                       THEN TRY_CAST(trim(quantity, ' ') AS INTEGER) END, 0) AS quantity,
         COALESCE(CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]+)?')
                       THEN TRY_CAST(unit_price AS DECIMAL(18,4)) END, CAST(0 AS DECIMAL(18,4))) AS unit_price,
         COALESCE(upper(trim(region, ' ')), 'UNKNOWN') AS region,
         modified_date, batch_id, landing_file
  FROM sale_landing
) t
"""

CAST_COLUMNS_SQL = r"""
SELECT sale_id, customer_id, product_id,
       CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN CAST(TRY_STRPTIME(sale_date, '%Y-%m-%d') AS DATE) END AS sale_date,
       CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+')
            THEN TRY_CAST(trim(quantity, ' ') AS INTEGER) END AS quantity,
       CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(unit_price AS DECIMAL(18,4)) END AS unit_price
FROM sale_landing
"""

NORMALIZE_REGION_SQL = """
SELECT sale_id, region AS region_raw, upper(trim(region, ' ')) AS region FROM sale_landing
"""

FILL_DEFAULTS_SQL = f"""
SELECT sale_id, quantity, unit_price, region FROM ({TYPED_SALES_SQL}) typed
"""

DERIVE_REVENUE_SQL = f"""
SELECT sale_id, quantity, unit_price, revenue FROM ({TYPED_SALES_SQL}) typed
"""

VALID_PREDICATE = f"""
sale_id IS NOT NULL AND quantity > 0 AND unit_price > 0 AND sale_date IS NOT NULL
AND sale_date <= {AS_OF_LITERAL}
"""

FILTER_VALID_SQL = f"""
SELECT * FROM ({TYPED_SALES_SQL}) typed WHERE {VALID_PREDICATE}
"""

QUARANTINE_ROWS_SQL = f"""
SELECT *, 'failed_dq_checks' AS _quarantine_reason,
       list_filter([
         CASE WHEN sale_id IS NULL THEN 'sale_id_null' END,
         CASE WHEN quantity <= 0 THEN 'quantity_not_positive' END,
         CASE WHEN unit_price <= 0 THEN 'unit_price_not_positive' END,
         CASE WHEN sale_date IS NULL THEN 'sale_date_null' END,
         CASE WHEN sale_date > {AS_OF_LITERAL} THEN 'sale_date_future' END
       ], lambda x: x IS NOT NULL) AS _failed_rules
FROM ({TYPED_SALES_SQL}) typed
WHERE NOT ({VALID_PREDICATE})
"""

DEDUP_LATEST_SQL = f"""
SELECT sale_id, customer_id, product_id, sale_date, quantity, unit_price, region, revenue
FROM ({FILTER_VALID_SQL}) v
QUALIFY row_number() OVER (
  PARTITION BY sale_id
  ORDER BY modified_date DESC NULLS LAST, batch_id DESC NULLS LAST, landing_file DESC NULLS LAST,
           customer_id DESC NULLS LAST, product_id DESC NULLS LAST, sale_date DESC NULLS LAST,
           quantity DESC NULLS LAST, unit_price DESC NULLS LAST, region DESC NULLS LAST) = 1
"""

FACT_SQL = f"""
SELECT *, CAST(strftime(sale_date, '%Y%m%d') AS INTEGER) AS date_key,
       strftime(sale_date, '%Y-%m') AS year_month
FROM ({DEDUP_LATEST_SQL}) d
"""

MONTHLY_SALES_SQL = f"""
SELECT year_month, region,
       CAST(ROUND(SUM(revenue), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(quantity) AS BIGINT) AS total_units,
       COUNT(DISTINCT sale_id) AS order_count,
       COUNT(DISTINCT customer_id) AS unique_customers,
       CAST(CAST((2 * CAST(SUM(revenue) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) / 100 AS DECIMAL(29,2)) AS avg_order_value,
       MAX(revenue) AS max_order_value,
       MIN(sale_date) AS period_start, MAX(sale_date) AS period_end
FROM ({FACT_SQL}) f
GROUP BY year_month, region
"""

ROLLUP_FROM_MONTHLY_SQL = f"""
SELECT CAST(substr(year_month, 1, 4) AS INTEGER) AS year, region,
       CAST(SUM(total_revenue) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(total_units) AS BIGINT) AS total_units,
       CAST(SUM(order_count) AS BIGINT) AS order_count,
       CAST(CAST((2 * CAST(SUM(total_revenue) * 100 AS HUGEINT) + SUM(order_count)) // (2 * SUM(order_count)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS avg_order_value,
       MAX(max_order_value) AS max_order_value,
       MIN(period_start) AS period_start, MAX(period_end) AS period_end
FROM ({MONTHLY_SALES_SQL}) m
GROUP BY 1, 2
"""
