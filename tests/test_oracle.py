"""Every query with reference SQL must return the same rows as DuckDB over the same tables."""

import importlib
import os

import pytest

from compare import assert_same_rows

PLAN_MODULES = ["silver", "reports", "medallion", "loads", "telemetry", "layout", "monitoring", "maintenance"]
# Queries with the heaviest write paths run on the smallest tables only.
CORE_ON_ODD = {
    "typed_sales", "cast_columns", "normalize_region", "filter_valid", "quarantine_rows", "dedup_latest",
    "fact", "monthly_sales", "total_revenue", "unique_customers", "revenue_yoy", "revenue_rolling_3m",
    "customer_revenue_rank", "product_revenue_rank", "revenue_rag_status", "silver_transform",
    "scd2_merge", "check_unique", "check_foreign_key", "load_health", "table_sizes",
    "redundant_index_pairs", "top_expensive_queries", "bronze_ingest", "conversion_loss_report", "dashboard_cube",
    "target_attainment_by_quarter", "access_review", "load_run_history", "source_reconciliation", "gold_incremental_refresh",
}


def _pairs():
    out = []
    for name in PLAN_MODULES:
        plan = importlib.import_module(f"ledgerline.plans.{name}")
        sql = importlib.import_module(f"ledgerline.plans.{name}_sql")
        for const in sorted(dir(sql)):
            if const.endswith("_SQL") and hasattr(plan, const[:-4].lower()):
                out.append((name, const[:-4].lower(), const))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("module,query,const", PAIRS, ids=[p[1] for p in PAIRS])
def test_matches_reference_sql(spark, sf001, module, query, const):
    plan = importlib.import_module(f"ledgerline.plans.{module}")
    sql = getattr(importlib.import_module(f"ledgerline.plans.{module}_sql"), const)
    assert_same_rows(getattr(plan, query)(spark, sf001), sf001, sql)


ODD = [p for p in PAIRS if p[1] in CORE_ON_ODD]


@pytest.mark.parametrize("module,query,const", ODD, ids=[p[1] for p in ODD])
def test_matches_reference_sql_on_odd_rows(spark, data_root, module, query, const):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    plan = importlib.import_module(f"ledgerline.plans.{module}")
    sql = getattr(importlib.import_module(f"ledgerline.plans.{module}_sql"), const)
    assert_same_rows(getattr(plan, query)(spark, odd), odd, sql)
