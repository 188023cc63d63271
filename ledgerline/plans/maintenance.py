"""Jobs that keep published tables current or put them right, without rebuilding them from the landed files."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerline.functions import batch_day_start
from ledgerline.operators import cleanse, gold, merge
from ledgerline.plans.medallion import silver_job
from ledgerline.plans.settings import AS_OF, HISTORY_CUTOFF_BATCH, RUN_TS
from ledgerline.plans.silver import dedup_latest, landing
from ledgerline.sources import history_store
from ledgerline.sources.sinks import append_batches
from ledgerline.sources.tables import read_table, run_folder, shared_root

REFRESH_SCHEMA = (
    "batch_id string, year_month string, opened_versions long, closed_versions long, sale_count long, total_revenue decimal(38,2)")
LATEST_BATCHES = 3


# ---------------------------------------------------------------- gold, month by month


def _month_number(year_month: str) -> F.Column:
    return F.replace(F.col(year_month), F.lit("-"), F.lit("")).cast("int")


def _replace_months(rows: DataFrame, months: Sequence[str], path: str) -> None:
    """Replace whole months of the table at `path`; a row without a region marks each, so that an emptied month is replaced too."""
    marks = rows.sparkSession.createDataFrame([(m,) for m in months], "year_month string")
    marked = rows.unionByName(marks, allowMissingColumns=True)
    append_batches(marked.withColumn("_month", _month_number("year_month")), path, "_month", skip_empty=False)


def read_months(spark: SparkSession, path: str) -> DataFrame:
    """A gold table kept by month, without the marks of replaced months."""
    return spark.read.parquet(path).where(F.col("region").isNotNull()).drop("_month")


def _refreshes(spark: SparkSession, out: str) -> DataFrame:
    try:
        return spark.read.schema(REFRESH_SCHEMA).parquet(f"{out}/refreshes")
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], REFRESH_SCHEMA)


def read_refreshes(spark: SparkSession, out: str) -> DataFrame:
    """Which months each batch replaced, and what they held afterwards."""
    return _refreshes(spark, out).where(F.col("year_month").isNotNull())


def refresh_gold_job(history: DataFrame, batches: Sequence[str], out: str, loaded_at: dt.datetime) -> list[str]:
    """Bring fact_sales and agg_sales_monthly under `out` up to the last of `batches`; return the months replaced.

    Only the sale months of versions that these batches opened or closed are written; files of
    other months stay as they are. Batches come in ascending order, one or many at a time. What
    they changed is recorded last: a stopped run is simply run again, and recorded batches
    change nothing. The months, a few for each year, are the only values brought to the driver.
    """
    spark = history.sparkSession
    done = _refreshes(spark, out).agg(F.max("batch_id")).first()[0]
    new = sorted(b for b in set(batches) if done is None or b > done)
    if not new:
        return []
    batch_rows = spark.createDataFrame([(b,) for b in new], "batch_id string")
    shared_root(spark)
    changes = gold.month_changes(history, batch_rows).checkpoint()
    months = sorted(r.year_month for r in changes.select("year_month").distinct().collect())
    if months:
        at = batch_day_start(F.lit(new[-1]))
        in_force = (F.col("_effective_from") <= at) & (F.col("_effective_to").isNull() | (F.col("_effective_to") > at))
        fact = gold.build_fact(history.where(in_force).select(*cleanse.BUSINESS_COLUMNS)).where(F.col("year_month").isin(months))
        _replace_months(gold.stamp(fact, loaded_at, new[-1]), months, f"{out}/fact_sales")
        written = spark.read.parquet(f"{out}/fact_sales").where(F.col("_month").isin([int(m.replace("-", "")) for m in months]))
        monthly = gold.monthly_sales(written.where(F.col("region").isNotNull()))
        _replace_months(gold.stamp(monthly, loaded_at, new[-1]), months, f"{out}/agg_sales_monthly")
    changes.unionByName(batch_rows, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(f"{out}/refreshes")
    return months


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold tables brought up to all earlier batches at once and to the latest ones singly; the months each batch replaced."""
    folder = run_folder(spark, "gold_incremental_refresh")
    silver = silver_job(landing(spark, data_dir), f"{folder}/silver", AS_OF)
    history = history_store.read_history(spark, silver.history_path)
    batches = sorted(history_store.read_commits(spark, silver.history_path).batches)
    for group in (batches[:-LATEST_BATCHES], *([b] for b in batches[-LATEST_BATCHES:])):
        refresh_gold_job(history, group, f"{folder}/gold", RUN_TS)
    return read_refreshes(spark, f"{folder}/gold")


# ---------------------------------------------------------------- silver, against a full copy of the source


def reconcile_job(history: DataFrame, source: DataFrame, out: str, at: dt.datetime) -> DataFrame:
    """Write the history repaired from a full copy of the source to `<out>/history`; return what was corrected.

    The comparison is written first, so both results rest on the same one.
    """
    spark = history.sparkSession
    merge.compare_with_source(history, source, ["sale_id"]).write.parquet(f"{out}/compared")
    compared = spark.read.parquet(f"{out}/compared")
    merge.repaired_history(history, compared, at).write.parquet(f"{out}/history")
    return compared.where(F.col("action").isNotNull()).select(
        "sale_id", "action", F.col("old.revenue").alias("revenue_before"), F.col("new.revenue").alias("revenue_after"))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history up to a past batch, repaired from a full copy of today's source; the sales that were corrected.

    Sales of customers missing from the customer master count as deleted at the source.
    """
    folder = run_folder(spark, "source_reconciliation")
    early = landing(spark, data_dir).where(F.col("batch_id") <= HISTORY_CUTOFF_BATCH)
    silver = silver_job(early, f"{folder}/silver", AS_OF)
    known = read_table(spark, data_dir, "customer_master").select(F.col("customer_id").alias("_known"))
    sales = dedup_latest(spark, data_dir)
    source = sales.join(known, F.col("customer_id") == F.col("_known"), "left").where(
        F.col("customer_id").isNull() | F.col("_known").isNotNull()).select(*sales.columns)
    return reconcile_job(history_store.read_history(spark, silver.history_path), source, f"{folder}/repaired", RUN_TS)
