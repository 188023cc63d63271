"""Reference SQL (DuckDB dialect) for the bronze, silver-history and gold jobs."""

from __future__ import annotations

from ledgerline.plans.silver_sql import (
    DEDUP_LATEST_SQL, FILTER_VALID_SQL, QUARANTINE_ROWS_SQL, TYPED_SALES_SQL, VALID_PREDICATE,
)

LANDED_COLUMNS = "sale_id, customer_id, product_id, sale_date, quantity, unit_price, region, order_note, modified_date"
BUSINESS = "sale_id, customer_id, product_id, sale_date, quantity, unit_price, region, revenue"
BATCH_TIME = "CAST(strptime(substr(batch_id, 2, 8), '%Y%m%d') AS TIMESTAMPTZ)"
RUN_TS = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
CUTOFF = "'B20241230'"

ADD_AUDIT_COLUMNS_SQL = f"""
SELECT {LANDED_COLUMNS}, {RUN_TS} AS _ingested_at, 'B20240108' AS _batch_id, 'dbo.sales' AS _source_table,
       landing_file AS _source_file, load_type AS _load_type
FROM sale_landing WHERE batch_id = 'B20240108'"""

READ_LANDING_SQL = "SELECT * FROM sale_landing WHERE batch_id = 'B20240108'"

BRONZE_INGEST_SQL = f"""
SELECT {LANDED_COLUMNS}, {BATCH_TIME} AS _ingested_at, batch_id AS _batch_id, 'dbo.sales' AS _source_table,
       landing_file AS _source_file, load_type AS _load_type
FROM sale_landing
WHERE batch_id >= COALESCE((SELECT MAX(batch_id) FROM sale_landing WHERE load_type = 'full'), '')"""

BRONZE_STREAM_INGEST_SQL = BRONZE_INGEST_SQL

ORDER_IN_BATCH = """modified_date DESC NULLS LAST, batch_id DESC NULLS LAST, landing_file DESC NULLS LAST,
           customer_id DESC NULLS LAST, product_id DESC NULLS LAST, sale_date DESC NULLS LAST,
           quantity DESC NULLS LAST, unit_price DESC NULLS LAST, region DESC NULLS LAST"""


def _history(batch_filter: str = "TRUE") -> str:
    """Versions after walking each sale's batches in order: open on change of quantity or revenue."""
    return f"""
WITH per_batch AS (
  SELECT {BUSINESS}, {BATCH_TIME} AS t
  FROM ({FILTER_VALID_SQL}) v WHERE {batch_filter}
  QUALIFY row_number() OVER (PARTITION BY sale_id, batch_id ORDER BY {ORDER_IN_BATCH}) = 1
), walked AS (
  SELECT *, lag(t) OVER w IS NULL
            OR lag(quantity) OVER w IS DISTINCT FROM quantity
            OR lag(revenue) OVER w IS DISTINCT FROM revenue AS opens
  FROM per_batch WINDOW w AS (PARTITION BY sale_id ORDER BY t)
), opened AS (SELECT * FROM walked WHERE opens)
SELECT {BUSINESS}, t AS _effective_from,
       lead(t) OVER (PARTITION BY sale_id ORDER BY t) AS _effective_to,
       lead(t) OVER (PARTITION BY sale_id ORDER BY t) IS NULL AS _is_current
FROM opened"""


SILVER_TRANSFORM_SQL = _history()

CURRENT_ROWS_SQL = f"SELECT {BUSINESS}, _effective_from FROM ({SILVER_TRANSFORM_SQL}) h WHERE _is_current"

SOURCE_AFTER_CUTOFF = f"""
SELECT {BUSINESS} FROM ({FILTER_VALID_SQL}) v WHERE batch_id > {CUTOFF}
QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY {ORDER_IN_BATCH}) = 1"""

HISTORY_TO_CUTOFF = _history(f"batch_id <= {CUTOFF}")

CHANGED_ROWS_SQL = f"""
WITH h AS ({HISTORY_TO_CUTOFF}), s AS ({SOURCE_AFTER_CUTOFF})
SELECT s.* FROM s JOIN h ON h.sale_id = s.sale_id AND h._is_current
WHERE s.quantity IS DISTINCT FROM h.quantity OR s.revenue IS DISTINCT FROM h.revenue"""

SCD2_MERGE_SQL = f"""
WITH h AS ({HISTORY_TO_CUTOFF}), s AS ({SOURCE_AFTER_CUTOFF}),
changed AS (SELECT s.* FROM s JOIN h ON h.sale_id = s.sale_id AND h._is_current
            WHERE s.quantity IS DISTINCT FROM h.quantity OR s.revenue IS DISTINCT FROM h.revenue),
fresh AS (SELECT s.* FROM s WHERE s.sale_id NOT IN (SELECT sale_id FROM h WHERE _is_current))
SELECT {BUSINESS}, _effective_from,
       CASE WHEN _is_current AND sale_id IN (SELECT sale_id FROM changed) THEN {RUN_TS} ELSE _effective_to END
         AS _effective_to,
       _is_current AND sale_id NOT IN (SELECT sale_id FROM changed) AS _is_current
FROM h
UNION ALL
SELECT {BUSINESS}, {RUN_TS}, CAST(NULL AS TIMESTAMPTZ), TRUE FROM changed
UNION ALL
SELECT {BUSINESS}, {RUN_TS}, CAST(NULL AS TIMESTAMPTZ), TRUE FROM fresh"""

UPSERT_BY_KEY_SQL = f"""
WITH target AS (
  SELECT {BUSINESS} FROM ({FILTER_VALID_SQL}) v WHERE batch_id <= {CUTOFF}
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY {ORDER_IN_BATCH}) = 1
), source AS ({SOURCE_AFTER_CUTOFF})
SELECT * FROM target WHERE sale_id NOT IN (SELECT sale_id FROM source)
UNION ALL SELECT * FROM source"""

GOLD_BUILD_SQL = f"""
SELECT {BUSINESS}, CAST(strftime(sale_date, '%Y%m%d') AS INTEGER) AS date_key,
       strftime(sale_date, '%Y-%m') AS year_month, {RUN_TS} AS _gold_loaded_at, 'R20250701' AS _batch_id
FROM ({CURRENT_ROWS_SQL}) c"""

MEDALLION_REFRESH_SQL = f"""
SELECT strftime(sale_date, '%Y-%m') AS year_month, region,
       CAST(ROUND(SUM(revenue), 2) AS DECIMAL(38,2)) AS total_revenue,
       CAST(SUM(quantity) AS BIGINT) AS total_units,
       COUNT(DISTINCT sale_id) AS order_count,
       COUNT(DISTINCT customer_id) AS unique_customers,
       CAST(CAST((2 * CAST(SUM(revenue) * 100 AS HUGEINT) + COUNT(*)) // (2 * COUNT(*)) AS DECIMAL(38,0)) / 100
            AS DECIMAL(29,2)) AS avg_order_value,
       MAX(revenue) AS max_order_value, MIN(sale_date) AS period_start, MAX(sale_date) AS period_end
FROM ({CURRENT_ROWS_SQL}) c GROUP BY 1, 2"""

LAYER_ROW_COUNTS_SQL = f"""
SELECT 'landed' AS stage, COUNT(*) AS row_count FROM sale_landing
UNION ALL SELECT 'bronze', COUNT(*) FROM ({BRONZE_INGEST_SQL}) b
UNION ALL SELECT 'typed', COUNT(*) FROM ({TYPED_SALES_SQL}) t
UNION ALL SELECT 'valid', COUNT(*) FROM ({TYPED_SALES_SQL}) t WHERE {VALID_PREDICATE}
UNION ALL SELECT 'quarantined', COUNT(*) FROM ({TYPED_SALES_SQL}) t WHERE NOT ({VALID_PREDICATE})
UNION ALL SELECT 'deduplicated', COUNT(DISTINCT sale_id) FROM ({TYPED_SALES_SQL}) t WHERE {VALID_PREDICATE}
UNION ALL SELECT 'gold', COUNT(DISTINCT sale_id) FROM ({TYPED_SALES_SQL}) t WHERE {VALID_PREDICATE}"""


def _report_row(name: str, failed: str) -> str:
    return f"""SELECT 'silver.sales' AS table_name, '{name}' AS check_name, CAST({failed} AS BIGINT) AS failed_rows,
       CASE WHEN {failed} = 0 THEN 'PASS' ELSE 'FAIL' END AS result FROM cur"""


QUALITY_REPORT_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL})
SELECT * FROM (
{_report_row('sale_id NULL count', 'COUNT(*) FILTER (WHERE sale_id IS NULL)')}
UNION ALL {_report_row('unit_price negative', 'COUNT(*) FILTER (WHERE unit_price < 0)')}
UNION ALL {_report_row('Duplicate sale_id', '(COUNT(*) - COUNT(DISTINCT sale_id))')}
UNION ALL {_report_row('Future sale_date', "COUNT(*) FILTER (WHERE sale_date > DATE '2025-07-01')")}
UNION ALL {_report_row('Orphan customer_id', 'COUNT(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_master))')}
) r ORDER BY result DESC, check_name"""

OVERWRITE_TABLE_SQL = TYPED_SALES_SQL
APPEND_TABLE_SQL = QUARANTINE_ROWS_SQL

REVENUE_RESTATEMENT_SQL = f"""
WITH h AS ({SILVER_TRANSFORM_SQL}), times AS (
  SELECT unnest(generate_series(
    (SELECT date_trunc('month', MIN(_effective_from) - INTERVAL 1 MICROSECOND) + INTERVAL 1 MONTH FROM h),
    (SELECT date_trunc('month', MAX(_effective_from) - INTERVAL 1 MICROSECOND) + INTERVAL 1 MONTH FROM h), INTERVAL 1 MONTH)) AS reported_at
), known AS (
  SELECT reported_at, strftime(sale_date, '%Y-%m') AS year_month, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue, COUNT(*) AS sale_count
  FROM times JOIN h ON _effective_from <= reported_at AND (_effective_to IS NULL OR _effective_to > reported_at) GROUP BY 1, 2
)
SELECT k.*, CAST(k.revenue - b.revenue AS DECIMAL(38,2)) AS restated_by
FROM known k LEFT JOIN known b ON b.year_month = k.year_month AND b.reported_at + INTERVAL 1 MONTH = k.reported_at"""

LANDED_FILE_LINEAGE_SQL = f"""
WITH v AS ({FILTER_VALID_SQL}), per_batch AS (
  SELECT *, {BATCH_TIME} AS t FROM v QUALIFY row_number() OVER (PARTITION BY sale_id, batch_id ORDER BY {ORDER_IN_BATCH}) = 1
), opened AS (
  SELECT * FROM per_batch WINDOW w AS (PARTITION BY sale_id ORDER BY t)
  QUALIFY lag(t) OVER w IS NULL OR lag(quantity) OVER w IS DISTINCT FROM quantity OR lag(revenue) OVER w IS DISTINCT FROM revenue
), versions AS (SELECT *, lead(t) OVER (PARTITION BY sale_id ORDER BY t) IS NULL AS is_open FROM opened)
SELECT s.batch_id, s.landing_file, COUNT(*) AS landed_rows,
       COUNT(*) - COALESCE((SELECT COUNT(*) FROM v WHERE v.batch_id = s.batch_id AND v.landing_file = s.landing_file), 0) AS quarantined_rows,
       COALESCE((SELECT COUNT(*) FROM versions x WHERE is_open AND x.batch_id = s.batch_id AND x.landing_file = s.landing_file), 0) AS current_sales,
       COALESCE((SELECT COUNT(*) FROM versions x WHERE NOT is_open AND x.batch_id = s.batch_id AND x.landing_file = s.landing_file), 0) AS closed_versions,
       CAST(COALESCE((SELECT SUM(revenue) FROM versions x WHERE is_open AND x.batch_id = s.batch_id AND x.landing_file = s.landing_file), 0)
            AS DECIMAL(38,2)) AS current_revenue
FROM sale_landing s GROUP BY 1, 2"""

QUARANTINE_FOLLOW_UP_SQL = f"""
WITH newest AS (
  SELECT * FROM ({TYPED_SALES_SQL}) t WHERE sale_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY {ORDER_IN_BATCH}) = 1
), rejected AS (
  SELECT DISTINCT n.*, q._failed_rules FROM newest n JOIN ({QUARANTINE_ROWS_SQL}) q
    ON q.sale_id = n.sale_id AND q.batch_id = n.batch_id AND q.landing_file = n.landing_file
    AND q.modified_date IS NOT DISTINCT FROM n.modified_date AND q.quantity = n.quantity AND q.unit_price = n.unit_price
    AND q.sale_date IS NOT DISTINCT FROM n.sale_date
)
SELECT r.sale_id, CASE WHEN f.sale_id IS NULL THEN 'missing' ELSE 'outdated' END AS gold_state, r._failed_rules,
       r.batch_id, r.landing_file, f.revenue AS gold_revenue
FROM rejected r LEFT JOIN ({DEDUP_LATEST_SQL}) f ON f.sale_id = r.sale_id"""

STAR_SCHEMA_PUBLISH_SQL = f"""
SELECT COALESCE(m.customer_id, f.customer_id) AS customer_id, customer_name, segment, region,
       CAST(created_at AS DATE) AS created_at, m.customer_id IS NOT NULL AS in_master
FROM customer_master m FULL JOIN (
  SELECT DISTINCT customer_id FROM ({SILVER_TRANSFORM_SQL}) h WHERE _is_current AND customer_id IS NOT NULL
) f ON f.customer_id = m.customer_id"""
