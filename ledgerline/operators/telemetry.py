"""Workload telemetry reports over exported index, query and storage statistics.

They only report; no index or plan is changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import int_div, rounded_quotient


def top_index_candidates(missing: DataFrame, database_id: int, k: int = 20) -> DataFrame:
    """Top `k` missing-index suggestions of one database by estimated improvement.

    Filter, project and `orderBy().limit()`: Spark plans a distributed top-k
    that keeps only `k` rows per task before the final merge.
    """
    measure = F.round(
        F.col("avg_total_user_cost") * F.col("avg_user_impact") * (F.col("user_seeks") + F.col("user_scans")), 0
    ).cast("double")
    return (
        missing.where(F.col("database_id") == database_id)
        .select(
            "index_handle", measure.alias("improvement_measure"), F.col("statement").alias("table_name"),
            "equality_columns", "inequality_columns", "included_columns", "user_seeks", "user_scans",
            "last_user_seek",
        )
        .orderBy(F.col("improvement_measure").desc_nulls_last(), F.col("index_handle").asc())
        .limit(k)
    )


def redundant_index_pairs(indexes: DataFrame) -> DataFrame:
    """Pairs of same-type indexes on one table, each unordered pair once.

    An equi-join on (object_id, type_desc) with `index_id1 < index_id2` as the
    residual. Pairs exist only within one table's indexes of one type, which
    the database caps at about a thousand per table, so the output is bounded
    per table. Repeated inventory rows are dropped first.
    """
    base = indexes.where(F.col("type") > 0).dropDuplicates(["object_id", "index_id"]).select(
        "object_id", "table_name", "index_id", "index_name", "type_desc", "key_columns"
    )
    a, b = base.alias("a"), base.alias("b")
    pairs = a.join(
        b,
        (F.col("a.object_id") == F.col("b.object_id"))
        & (F.col("a.type_desc") == F.col("b.type_desc"))
        & (F.col("a.index_id") < F.col("b.index_id")),
    )
    return pairs.select(
        F.col("a.object_id").alias("object_id"),
        F.col("a.table_name").alias("table_name"),
        F.col("a.index_id").alias("index_id1"),
        F.col("a.index_name").alias("index1"),
        F.col("b.index_id").alias("index_id2"),
        F.col("b.index_name").alias("index2"),
        F.concat(F.lit("Consider dropping "), F.col("b.index_name")).alias("recommendation"),
        F.col("a.key_columns").eqNullSafe(F.col("b.key_columns")).alias("same_key_columns"),
    )


def statement_text(text: str = "text", start: str = "statement_start_offset", end: str = "statement_end_offset"):
    """The statement cut from its batch text; offsets count two bytes per character, -1 = to the end."""
    stop = f"CASE WHEN {end} = -1 THEN 2 * char_length({text}) ELSE {end} END"
    return F.expr(f"substring({text}, ({start} div 2) + 1, (({stop}) - {start}) div 2 + 1)")


def per_execution(total: str, unit: int = 1) -> F.Column:
    """`total / execution_count / unit` with truncating integer division; NULL for 0 executions."""
    return int_div(f"CASE WHEN execution_count <> 0 THEN {total} div execution_count END", str(unit))


def top_expensive_queries(stats: DataFrame, texts: DataFrame, k: int = 20) -> DataFrame:
    """The `k` statements with the highest average elapsed time, with their text.

    Only statements whose batch has a text row count. The semi-join on the
    handle needs just the handle column of the text table; the distributed
    top-k then leaves `k` rows, and only those are joined to the (possibly
    long) texts, with a broadcast bounded by `k`.
    """
    handles = texts.select("sql_handle")
    per_exec = stats.join(handles, "sql_handle", "left_semi").select(
        "sql_handle", "statement_start_offset", "statement_end_offset",
        per_execution("total_elapsed_time", 1000).alias("avg_ms"),
        "execution_count",
        per_execution("total_logical_reads").alias("avg_logical_reads"),
        per_execution("total_worker_time", 1000).alias("avg_cpu_ms"),
    )
    top = per_exec.orderBy(
        F.col("avg_ms").desc_nulls_last(), "sql_handle", "statement_start_offset", "statement_end_offset",
        "execution_count", "avg_logical_reads", "avg_cpu_ms",
    ).limit(k)
    return (
        texts.select("sql_handle", "text").join(F.broadcast(top), "sql_handle")
        .select(
            "sql_handle", "statement_start_offset", "statement_end_offset", "avg_ms", "execution_count",
            "avg_logical_reads", "avg_cpu_ms", statement_text().alias("statement_text"),
        )
        .orderBy(
            F.col("avg_ms").desc_nulls_last(), "sql_handle", "statement_start_offset", "statement_end_offset",
            "execution_count", "avg_logical_reads", "avg_cpu_ms",
        )
    )


def table_sizes(indexes: DataFrame, units: DataFrame) -> DataFrame:
    """Row count and allocated gigabytes per table, largest first.

    Allocation rows count only when their (object_id, index_id) is in the
    inventory. Rows are taken once per partition of the heap or clustered
    index, although each allocation unit repeats them.
    """
    known = indexes.select("object_id", "index_id").distinct()
    counted = units.join(known, ["object_id", "index_id"], "left_semi")
    pages = counted.groupBy("object_id").agg(F.sum("total_pages").alias("_pages"))
    rows = (
        counted.where(F.col("index_id").isin(0, 1))
        .groupBy("object_id", "partition_id").agg(F.max("rows").alias("_rows"))
        .groupBy("object_id").agg(F.sum("_rows").alias("row_count"))
    )
    names = indexes.groupBy("object_id").agg(
        F.min("schema_name").alias("schema_name"), F.min("table_name").alias("table_name")
    )
    # 8 KB pages to GB: pages * 8 / 1024 / 1024 = pages / 131072, rounded exactly.
    return (
        pages.join(names, "object_id").join(rows, "object_id", "left")
        .select(
            "object_id", "schema_name", "table_name",
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
            rounded_quotient("CAST(_pages AS DECIMAL(38,0))", "131072", 2, precision=18).alias("total_gb"),
        )
        .orderBy(F.col("total_gb").desc(), "object_id")
    )
