"""Workload telemetry reports over the exported statistics tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import telemetry
from ledgerline.sources.tables import read_table

ADVICE_DATABASE_ID = 5
TOP_K = 20


def top_index_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best missing-index suggestions of the advised database."""
    return telemetry.top_index_candidates(read_table(spark, data_dir, "missing_index"), ADVICE_DATABASE_ID, TOP_K)


def redundant_index_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-type index pairs per table as candidates for dropping."""
    return telemetry.redundant_index_pairs(read_table(spark, data_dir, "index_inventory"))


def top_expensive_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 statements with the highest average elapsed time, with their text."""
    return telemetry.top_expensive_queries(
        read_table(spark, data_dir, "query_stats"), read_table(spark, data_dir, "query_texts"), TOP_K
    )


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and allocated gigabytes per table, largest first."""
    return telemetry.table_sizes(
        read_table(spark, data_dir, "index_inventory"), read_table(spark, data_dir, "allocation_stats")
    )
