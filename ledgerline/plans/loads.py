"""Load jobs: extracts, watermark bookkeeping, run logging and snapshot reloads.

Small control values (a stored watermark, a new high-water mark, a row count)
are brought to the driver as single values and passed back as literals, so the
copy's range filter reaches the source scan. Row data never passes through the
driver.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerline.operators import control
from ledgerline.plans.settings import (
    INCREMENTAL_PIPELINE, RUN_BATCH, RUN_END_TS, RUN_TS, SOURCE_TABLE,
)
from ledgerline.plans.silver import landing
from ledgerline.sources import landing as landing_zone
from ledgerline.sources.tables import read_table, run_folder

WATERMARK_COL = "modified_date"
# Sources registered by the 2025-07-01 onboarding, in registration order.
NEW_SOURCES = [
    ("IncrementalLoad", "dbo.returns", "modified_date"),
    ("IncrementalLoad", "dbo.sales", "modified_date"),
    ("FullLoad", "dbo.stock", "updated_at"),
]
# The source tables that can be read here, and where their rows are.
SOURCE_FILES = {"dbo.sales": "sale_landing", "dbo.customers": "customer_master", "dbo.products": "product_catalog"}
RELOAD_TABLES = ["customer_master", "product_catalog", "revenue_targets", "region_access"]


def _first_time(df: DataFrame) -> dt.datetime | None:
    """The time in the first row, with its zone, so that an hour a driver's clock repeats stays itself."""
    row = df.select(F.unix_micros(df[0])).first()
    if row is None or row[0] is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=row[0])


def watermark_range(control_df: DataFrame, source: DataFrame, pipeline: str, table: str, col: str):
    """(low, high): the stored watermark and the source's high-water mark, fixed now."""
    low = _first_time(control.stored_watermark(control_df, pipeline, table))
    high = _first_time(control.high_watermark(source, col))
    return low, high


def high_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales source's high-water mark, taken before a copy."""
    return control.high_watermark(landing(spark, data_dir), WATERMARK_COL)


def extract_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """A full snapshot of the customer master with extract audit columns."""
    return control.extract_full(read_table(spark, data_dir, "customer_master"), RUN_BATCH, RUN_TS)


def _incremental_copy(spark: SparkSession, data_dir: str) -> tuple[DataFrame, object, object]:
    source = landing(spark, data_dir)
    low, high = watermark_range(
        read_table(spark, data_dir, "load_control"), source, INCREMENTAL_PIPELINE, SOURCE_TABLE, WATERMARK_COL
    )
    return control.extract_incremental(source, WATERMARK_COL, low, high, RUN_BATCH, RUN_TS), low, high


def extract_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows changed after the stored watermark, up to the new high-water mark."""
    return _incremental_copy(spark, data_dir)[0]


def register_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The control table with the sources onboarded on the run date seeded."""
    return control.register_sources(read_table(spark, data_dir, "load_control"), NEW_SOURCES, RUN_TS)


def _copied_rows(spark: SparkSession, data_dir: str) -> tuple[int, object]:
    copied, _, high = _incremental_copy(spark, data_dir)
    return copied.count(), high


def advance_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The control table after a successful sales copy moved exactly its watermark."""
    rows, high = _copied_rows(spark, data_dir)
    return control.advance_watermark(
        read_table(spark, data_dir, "load_control"), INCREMENTAL_PIPELINE, SOURCE_TABLE, high, rows, RUN_TS
    )


def append_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log with the start and end events of one sales copy appended."""
    rows, _ = _copied_rows(spark, data_dir)
    return control.append_run_log(
        read_table(spark, data_dir, "load_run_log"), control.load_events(SOURCE_TABLE, rows, RUN_TS, RUN_END_TS)
    )


def load_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per control row, hours since its last load and counts of its logged runs."""
    return control.pipeline_health(
        read_table(spark, data_dir, "load_control"), read_table(spark, data_dir, "load_run_log"), RUN_TS
    )


def incremental_load_job(
    source: DataFrame, control_df: DataFrame, log_df: DataFrame, state_dir: str, landing_root: str,
    pipeline: str, table: str, col: str, batch_id: str, started: dt.datetime, ended: dt.datetime,
) -> dict[str, str]:
    """One incremental load: look up, fix the range, copy, advance, log.

    The copy is written to its batch folder before the watermark moves, and a
    re-run after a stop recomputes the same range into the same folder, which
    replaces rather than adds. Control and log states are written as new
    tables under `state_dir`; the returned paths name the latest versions.
    """
    spark = source.sparkSession
    low, high = watermark_range(control_df, source, pipeline, table, col)
    paths = {"control": f"{state_dir}/load_control", "log_start": f"{state_dir}/load_run_log_started",
             "log": f"{state_dir}/load_run_log"}
    started_log = control.append_run_log(log_df, control.load_events(table, 0, started, ended)[:1])
    started_log.write.mode("overwrite").parquet(paths["log_start"])
    copied = control.extract_incremental(source, col, low, high, batch_id, started)
    try:
        batch_dir, rows = landing_zone.write_landing_counted(copied, landing_root, table.replace(".", "_"), batch_id)
    except Exception as exc:
        control.append_run_log(spark.read.parquet(paths["log_start"]), [(table, "FAILED", 0, ended, str(exc))]) \
            .write.mode("overwrite").parquet(paths["log"])
        raise
    control.advance_watermark(control_df, pipeline, table, high, rows, started) \
        .write.mode("overwrite").parquet(paths["control"])
    control.append_run_log(spark.read.parquet(paths["log_start"]), [(table, "SUCCESS", rows, ended, None)]) \
        .write.mode("overwrite").parquet(paths["log"])
    paths["batch"] = batch_dir
    return paths


def incremental_load_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full incremental load of the sales table; returns the copied rows as landed."""
    folder = run_folder(spark, "incremental_load_cycle")
    paths = incremental_load_job(
        landing(spark, data_dir), read_table(spark, data_dir, "load_control"),
        read_table(spark, data_dir, "load_run_log"), f"{folder}/state", f"{folder}/landing",
        INCREMENTAL_PIPELINE, SOURCE_TABLE, WATERMARK_COL, RUN_BATCH, RUN_TS, RUN_END_TS,
    )
    return spark.read.parquet(paths["batch"])


RUN_LOG_SCHEMA = "log_id long, table_name string, status string, rows_copied long, run_at timestamp, error_message string"


def _last_log_id(spark: SparkSession, path: str) -> int:
    """The highest id in a run log, or 0 before its first run."""
    try:
        return spark.read.schema(RUN_LOG_SCHEMA).parquet(path).agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return 0


def full_reload_job(
    spark: SparkSession, data_dir: str, tables: list[str], landing_root: str, log_path: str,
    batch_id: str, ts: dt.datetime,
) -> DataFrame:
    """Snapshot each listed table into landing; report status and rows copied per table.

    A table that cannot be read or written is reported FAILED with 0 rows and
    the others carry on. The run log at `log_path` only grows: each table's start
    is added before its copy and its end after it, with rising ids, so a run that
    is cut short leaves a trace and earlier runs stay.
    """
    results = []
    log_id = _last_log_id(spark, log_path)

    def log(event: tuple) -> None:
        nonlocal log_id
        log_id += 1
        spark.createDataFrame([(log_id, *event)], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)

    for table in tables:
        log(control.load_events(table, 0, ts, ts)[0])
        try:
            snapshot = control.extract_full(read_table(spark, data_dir, table), batch_id, ts)
            _, rows = landing_zone.write_landing_counted(snapshot, landing_root, table, batch_id)
            results.append((table, "SUCCESS", rows, None))
        except Exception as exc:
            # A table that fails to copy is reported; the remaining tables still load.
            results.append((table, "FAILED", 0, str(exc)))
        _, status, rows, error = results[-1]
        log(control.load_events(table, rows, ts, ts, ok=status == "SUCCESS", error=error)[1])
    return spark.createDataFrame(
        [(t, s, r) for t, s, r, _ in results], "table_name string, status string, rows_copied long"
    )


def full_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference tables snapshotted into landing, with status and rows copied per table."""
    folder = run_folder(spark, "full_reload")
    return full_reload_job(
        spark, data_dir, RELOAD_TABLES, f"{folder}/landing", f"{folder}/run_log", RUN_BATCH, RUN_TS
    )


def load_all_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source registered for the incremental pipeline loaded in one run, with its outcome."""
    from ledgerline.plans import source_loads

    folder = run_folder(spark, "load_all_sources")
    state = read_table(spark, data_dir, "load_control")
    read_table(spark, data_dir, "load_run_log").select(*control.LOG_COLUMNS).write.parquet(f"{folder}/run_log")
    results = source_loads.load_sources(
        state, {table: partial(read_table, spark, data_dir, name) for table, name in SOURCE_FILES.items()}, INCREMENTAL_PIPELINE,
        f"{folder}/state", f"{folder}/landing", f"{folder}/run_log", RUN_BATCH, RUN_TS,
    )
    source_loads.advance_watermarks(state, results, RUN_TS).write.parquet(f"{folder}/load_control")
    return results


def load_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log's start and end events paired into runs."""
    return control.run_history(read_table(spark, data_dir, "load_run_log"))
