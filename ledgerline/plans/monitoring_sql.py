"""Reference SQL (DuckDB dialect) for the monitoring jobs."""

from __future__ import annotations

from ledgerline.plans.silver_sql import QUARANTINE_ROWS_SQL

QUARANTINE_SUMMARY_SQL = f"""
WITH q AS ({QUARANTINE_ROWS_SQL}),
r AS (SELECT batch_id, unnest(_failed_rules) AS rule FROM q),
per_rule AS (SELECT batch_id, rule, COUNT(*) AS rejected_rows FROM r GROUP BY 1, 2),
per_batch AS (SELECT batch_id, COUNT(*) AS batch_rows FROM sale_landing GROUP BY 1)
SELECT p.batch_id, p.rule, p.rejected_rows, b.batch_rows,
       CAST(p.rejected_rows AS DOUBLE) / CAST(b.batch_rows AS DOUBLE) AS rejected_share
FROM per_rule p JOIN per_batch b USING (batch_id)"""

LATE_LANDED_ROWS_SQL = """
WITH b AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS prev FROM (SELECT DISTINCT batch_id FROM sale_landing)),
s AS (SELECT b.batch_id, CAST(strptime(substr(prev, 2, 8), '%Y%m%d') AS TIMESTAMPTZ) AS prev_start FROM b),
x AS (SELECT l.batch_id, l.modified_date, COALESCE(l.modified_date < s.prev_start, FALSE) AS late
      FROM sale_landing l JOIN s USING (batch_id))
SELECT batch_id, COUNT(*) AS landed_rows, COUNT(*) FILTER (WHERE late) AS late_rows,
       MIN(CASE WHEN late THEN modified_date END) AS oldest_late_change,
       CAST(COUNT(*) FILTER (WHERE late) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS late_share
FROM x GROUP BY batch_id"""
