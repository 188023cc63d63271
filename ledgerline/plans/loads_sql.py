"""Reference SQL (DuckDB dialect) for the load-state and extract jobs."""

from __future__ import annotations

RUN_TS = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"
RUN_END_TS = "TIMESTAMPTZ '2025-07-01 00:10:00+00'"
LOW = "(SELECT last_load_time FROM load_control WHERE pipeline_name = 'IncrementalLoad' AND source_table = 'dbo.sales')"
HIGH = "(SELECT MAX(modified_date) FROM sale_landing)"
CONTROL_COLUMNS = "id, pipeline_name, source_table, watermark_col, last_load_time, last_rows_copied, last_run_status, updated_at"

HIGH_WATERMARK_SQL = "SELECT MAX(modified_date) AS high_watermark FROM sale_landing"

EXTRACT_FULL_SQL = f"""
SELECT *, {RUN_TS} AS _ingested_at, 'R20250701' AS _batch_id, 'full' AS _load_type FROM customer_master"""

EXTRACT_INCREMENTAL_SQL = f"""
SELECT *, {RUN_TS} AS _ingested_at, 'R20250701' AS _batch_id FROM sale_landing
WHERE modified_date > {LOW} AND modified_date <= {HIGH}"""

INCREMENTAL_LOAD_CYCLE_SQL = EXTRACT_INCREMENTAL_SQL

COPIED_ROWS = f"(SELECT COUNT(*) FROM sale_landing WHERE modified_date > {LOW} AND modified_date <= {HIGH})"

REGISTER_SOURCES_SQL = f"""
WITH listed(o, pipeline_name, source_table, watermark_col) AS (VALUES
  (0, 'IncrementalLoad', 'dbo.returns', 'modified_date'),
  (1, 'IncrementalLoad', 'dbo.sales', 'modified_date'),
  (2, 'FullLoad', 'dbo.stock', 'updated_at')),
new AS (SELECT * FROM listed l WHERE NOT EXISTS (
  SELECT 1 FROM load_control c WHERE c.pipeline_name = l.pipeline_name AND c.source_table = l.source_table))
SELECT {CONTROL_COLUMNS} FROM load_control
UNION ALL
SELECT CAST((SELECT MAX(id) FROM load_control) + row_number() OVER (ORDER BY o) AS INTEGER),
       pipeline_name, source_table, watermark_col, TIMESTAMPTZ '1900-01-01 00:00:00+00', CAST(0 AS BIGINT),
       'PENDING', {RUN_TS}
FROM new"""

ADVANCE_WATERMARK_SQL = f"""
WITH c AS (
  SELECT *, pipeline_name = 'IncrementalLoad' AND source_table = 'dbo.sales'
            AND {HIGH} IS NOT NULL AND {HIGH} > last_load_time AS hit
  FROM load_control)
SELECT id, pipeline_name, source_table, watermark_col,
       CASE WHEN hit THEN {HIGH} ELSE last_load_time END AS last_load_time,
       CASE WHEN hit THEN {COPIED_ROWS} ELSE last_rows_copied END AS last_rows_copied,
       CASE WHEN hit THEN 'SUCCESS' ELSE last_run_status END AS last_run_status,
       CASE WHEN hit THEN {RUN_TS} ELSE updated_at END AS updated_at
FROM c"""

APPEND_RUN_LOG_SQL = f"""
SELECT log_id, table_name, status, rows_copied, run_at, error_message FROM load_run_log
UNION ALL
SELECT (SELECT MAX(log_id) FROM load_run_log) + 1, 'dbo.sales', 'RUNNING', CAST(0 AS BIGINT), {RUN_TS}, NULL
UNION ALL
SELECT (SELECT MAX(log_id) FROM load_run_log) + 2, 'dbo.sales', 'SUCCESS', {COPIED_ROWS}, {RUN_END_TS}, NULL"""

LOAD_HEALTH_SQL = f"""
SELECT c.pipeline_name, c.source_table, c.last_load_time, c.last_rows_copied, c.last_run_status,
       date_diff('hour', c.last_load_time, {RUN_TS}) AS hours_since_last_load,
       COUNT(l.log_id) AS total_runs,
       COUNT(l.log_id) FILTER (WHERE l.status IN ('SUCCESS', 'SUCCEEDED')) AS successful_runs,
       COUNT(l.log_id) FILTER (WHERE l.status = 'FAILED') AS failed_runs,
       COUNT(l.log_id) FILTER (WHERE l.status IN ('SUCCESS', 'SUCCEEDED', 'FAILED')) AS completed_runs
FROM load_control c LEFT JOIN load_run_log l ON l.table_name = c.source_table
GROUP BY c.id, c.pipeline_name, c.source_table, c.last_load_time, c.last_rows_copied, c.last_run_status"""

FULL_RELOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, 'SUCCESS' AS status, COUNT(*) AS rows_copied FROM {t}"
    for t in ["customer_master", "product_catalog", "revenue_targets", "region_access"]
)

LOAD_ALL_SOURCES_SQL = """
WITH marks AS (
  SELECT c.*, CASE WHEN watermark_col = 'modified_date' THEN CASE source_table
           WHEN 'dbo.sales' THEN (SELECT MAX(modified_date) FROM sale_landing)
           WHEN 'dbo.customers' THEN (SELECT MAX(modified_date) FROM customer_master)
           WHEN 'dbo.products' THEN (SELECT MAX(modified_date) FROM product_catalog) END END AS high,
         watermark_col = 'modified_date' AND source_table IN ('dbo.sales', 'dbo.customers', 'dbo.products') AS readable
  FROM load_control c WHERE pipeline_name = 'IncrementalLoad'
)
SELECT id, source_table, CASE WHEN readable THEN 'SUCCESS' ELSE 'FAILED' END AS status,
       CASE WHEN NOT readable THEN 0 WHEN source_table = 'dbo.sales' THEN
         (SELECT COUNT(*) FROM sale_landing s WHERE s.modified_date > last_load_time AND s.modified_date <= high)
       WHEN source_table = 'dbo.customers' THEN
         (SELECT COUNT(*) FROM customer_master s WHERE s.modified_date > last_load_time AND s.modified_date <= high)
       ELSE (SELECT COUNT(*) FROM product_catalog s WHERE s.modified_date > last_load_time AND s.modified_date <= high) END AS rows_copied,
       CASE WHEN readable AND high > last_load_time THEN high ELSE last_load_time END AS watermark
FROM marks"""

LOAD_RUN_HISTORY_SQL = """
WITH events AS (
  SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY run_at, log_id) AS n FROM load_run_log
  WHERE table_name IS NOT NULL AND run_at IS NOT NULL AND status IN ('RUNNING', 'SUCCESS', 'SUCCEEDED', 'FAILED')
), starts AS (SELECT * FROM events WHERE status = 'RUNNING'), ends AS (SELECT * FROM events WHERE status <> 'RUNNING')
SELECT COALESCE(s.log_id, e.log_id) AS log_id, COALESCE(s.table_name, e.table_name) AS table_name, s.run_at AS started_at, e.run_at AS ended_at,
       CASE WHEN e.status IS NULL THEN 'UNFINISHED' WHEN e.status = 'FAILED' THEN 'FAILED' ELSE 'SUCCESS' END AS outcome,
       CAST((epoch_us(e.run_at) - epoch_us(s.run_at)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(20,6)) AS duration_seconds,
       e.rows_copied, e.error_message
FROM starts s FULL JOIN ends e ON e.table_name = s.table_name AND e.n = s.n + 1"""
