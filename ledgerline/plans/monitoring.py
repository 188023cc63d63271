"""Monitoring jobs over the landed sales: rejects per rule and late-landed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import cleanse, monitoring
from ledgerline.plans.settings import AS_OF
from ledgerline.plans.silver import landing


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per landing batch and broken rule, with their share of the batch."""
    typed = cleanse.type_sales(landing(spark, data_dir))
    return monitoring.quarantine_summary(typed, cleanse.quarantine_rows(typed, AS_OF))


def late_landed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing batch, rows changed before the previous batch was loaded."""
    return monitoring.late_landed_rows(landing(spark, data_dir))
