"""Reference SQL (DuckDB dialect) for the workload telemetry reports."""

from __future__ import annotations

TOP_INDEX_CANDIDATES_SQL = """
SELECT index_handle,
       CAST(ROUND(avg_total_user_cost * avg_user_impact * (user_seeks + user_scans), 0) AS DOUBLE) AS improvement_measure,
       statement AS table_name, equality_columns, inequality_columns, included_columns, user_seeks, user_scans,
       last_user_seek
FROM missing_index WHERE database_id = 5
ORDER BY improvement_measure DESC NULLS LAST, index_handle LIMIT 20"""

REDUNDANT_INDEX_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT object_id, table_name, index_id, index_name, type_desc, key_columns
           FROM index_inventory WHERE type > 0)
SELECT x.object_id, x.table_name, x.index_id AS index_id1, x.index_name AS index1,
       y.index_id AS index_id2, y.index_name AS index2, 'Consider dropping ' || y.index_name AS recommendation,
       x.key_columns IS NOT DISTINCT FROM y.key_columns AS same_key_columns
FROM b x JOIN b y ON x.object_id = y.object_id AND x.type_desc = y.type_desc AND x.index_id < y.index_id"""

TOP_EXPENSIVE_QUERIES_SQL = """
WITH s AS (
  SELECT q.sql_handle, q.statement_start_offset, q.statement_end_offset,
         CASE WHEN execution_count <> 0 THEN (total_elapsed_time // execution_count) // 1000 END AS avg_ms,
         execution_count,
         CASE WHEN execution_count <> 0 THEN total_logical_reads // execution_count END AS avg_logical_reads,
         CASE WHEN execution_count <> 0 THEN (total_worker_time // execution_count) // 1000 END AS avg_cpu_ms,
         t.text
  FROM query_stats q JOIN query_texts t ON t.sql_handle = q.sql_handle)
SELECT sql_handle, statement_start_offset, statement_end_offset, avg_ms, execution_count, avg_logical_reads,
       avg_cpu_ms,
       substring(text, statement_start_offset // 2 + 1,
                 ((CASE WHEN statement_end_offset = -1 THEN 2 * length(text) ELSE statement_end_offset END)
                  - statement_start_offset) // 2 + 1) AS statement_text
FROM s
ORDER BY avg_ms DESC NULLS LAST, sql_handle, statement_start_offset, statement_end_offset, execution_count,
         avg_logical_reads, avg_cpu_ms
LIMIT 20"""

TABLE_SIZES_SQL = """
WITH c AS (SELECT a.* FROM allocation_stats a
           WHERE EXISTS (SELECT 1 FROM index_inventory i WHERE i.object_id = a.object_id AND i.index_id = a.index_id)),
pages AS (SELECT object_id, SUM(total_pages) AS p FROM c GROUP BY 1),
part AS (SELECT object_id, partition_id, MAX(rows) AS r FROM c WHERE index_id IN (0, 1) GROUP BY 1, 2),
rws AS (SELECT object_id, SUM(r) AS row_count FROM part GROUP BY 1),
names AS (SELECT object_id, MIN(schema_name) AS schema_name, MIN(table_name) AS table_name FROM index_inventory GROUP BY 1)
SELECT pages.object_id, names.schema_name, names.table_name, CAST(COALESCE(rws.row_count, 0) AS BIGINT) AS row_count,
       CAST(CAST((2 * CAST(pages.p AS HUGEINT) * 100 + 131072) // 262144 AS DECIMAL(38,0)) / 100 AS DECIMAL(18,2))
         AS total_gb
FROM pages JOIN names USING (object_id) LEFT JOIN rws USING (object_id)
ORDER BY total_gb DESC, object_id"""
