"""Reference SQL (DuckDB dialect) for the jobs that keep published tables current."""

from __future__ import annotations

from ledgerline.plans.medallion_sql import BATCH_TIME, HISTORY_TO_CUTOFF, SILVER_TRANSFORM_SQL
from ledgerline.plans.silver_sql import DEDUP_LATEST_SQL

GOLD_INCREMENTAL_REFRESH_SQL = f"""
WITH h AS (SELECT *, strftime(sale_date, '%Y-%m') AS year_month FROM ({SILVER_TRANSFORM_SQL}) x),
batches AS (SELECT DISTINCT batch_id, {BATCH_TIME} AS t FROM sale_landing),
changed AS (
  SELECT batch_id, t, year_month, COUNT(*) FILTER (_effective_from = t) AS opened_versions, COUNT(*) FILTER (_effective_to = t) AS closed_versions
  FROM batches JOIN h ON _effective_from = t OR _effective_to = t GROUP BY 1, 2, 3
)
SELECT c.batch_id, c.year_month, opened_versions, closed_versions, COUNT(h.sale_id) AS sale_count,
       CAST(COALESCE(SUM(h.revenue), 0) AS DECIMAL(38,2)) AS total_revenue
FROM changed c LEFT JOIN h ON h.year_month = c.year_month AND h._effective_from <= c.t AND (h._effective_to IS NULL OR h._effective_to > c.t)
GROUP BY 1, 2, 3, 4"""

SOURCE_RECONCILIATION_SQL = f"""
WITH h AS (SELECT * FROM ({HISTORY_TO_CUTOFF}) x WHERE _is_current), s AS (
  SELECT * FROM ({DEDUP_LATEST_SQL}) d WHERE customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customer_master)
)
SELECT COALESCE(h.sale_id, s.sale_id) AS sale_id,
       CASE WHEN s.sale_id IS NULL THEN 'delete' WHEN h.sale_id IS NULL THEN 'insert' ELSE 'update' END AS action,
       h.revenue AS revenue_before, s.revenue AS revenue_after
FROM h FULL JOIN s ON h.sale_id = s.sale_id
WHERE h.sale_id IS NULL OR s.sale_id IS NULL OR h.quantity IS DISTINCT FROM s.quantity OR h.revenue IS DISTINCT FROM s.revenue"""
