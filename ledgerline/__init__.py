"""ledgerline: a sales data platform on Spark.

Raw landed sales rows go through bronze, silver and gold layers to business
KPIs; load state, data quality, table layout and workload telemetry jobs support
them. Every operator is a `DataFrame -> DataFrame` function built from Spark's
DataFrame API, so Catalyst plans, prunes and parallelises the work.
"""

from ledgerline.session import build_session

__all__ = ["build_session"]
