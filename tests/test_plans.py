"""Physical plans: filters reach the scan, no Python runs per row, top-k stays distributed."""

import pytest

from ledgerline.plans import loads, medallion, reports, silver, telemetry
from ledgerline.plans.settings import AS_OF


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_incremental_extract_pushes_the_range_to_parquet(spark, sf001):
    text = plan_text(loads.extract_incremental(spark, sf001))
    assert "PushedFilters" in text and "modified_date" in text.split("PushedFilters")[1]


def test_no_python_udfs_in_core_queries(spark, sf001):
    for df in (silver.monthly_aggregate(spark, sf001), reports.revenue_yoy(spark, sf001),
               reports.customer_revenue_rank(spark, sf001), telemetry.top_expensive_queries(spark, sf001)):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan_text(reports.total_units(spark, sf001))
    schema = text.split("ReadSchema:")[1].split("\n")[0]
    assert "quantity" in schema
    assert "order_note" not in schema and "load_type" not in schema


def test_topk_is_take_ordered(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(telemetry.top_index_candidates(spark, sf001))


@pytest.mark.parametrize("versions", [silver.dedup_latest, lambda spark, folder: medallion.silver_history(silver.landing(spark, folder), AS_OF)])
def test_landed_sales_are_shuffled_once_and_sorted_only_afterwards(spark, sf001, versions):
    text = plan_text(versions(spark, sf001))
    assert text.count("Exchange hashpartitioning") == text.count("Exchange") == 1
    assert "Sort" not in text.split("Exchange")[1]
