"""One incremental load over all registered sources, which a stopped run can resume.

A run keeps a journal: one row when a source's range is fixed, and one when its copy is
written or has failed. Running again under the same id reads it first. Sources that ended
are left alone; one that was under way is copied again over the same range into the same
batch folder, which replaces what the stopped copy left. Rows are thus neither lost nor
doubled, whatever the sources did in between.

Sources load side by side, each as its own Spark jobs, and one that fails stops no other.
"""

from __future__ import annotations

import datetime as dt
import threading
import traceback
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerline.operators import control
from ledgerline.plans.loads import RUN_LOG_SCHEMA, _first_time
from ledgerline.sources import landing as landing_zone

LOADS_AT_ONCE = 4
JOURNAL_SCHEMA = "id int, state string, low long, high long, rows long, error string"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _micros(time: dt.datetime | None) -> int | None:
    return None if time is None else (time - EPOCH) // dt.timedelta(microseconds=1)


def _time(micros: int | None) -> dt.datetime | None:
    return None if micros is None else EPOCH + dt.timedelta(microseconds=micros)


class AppendOnlyTable:
    """A small table that threads of one process add single rows to."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark, self.path, self.schema, self.lock = spark, path, schema, threading.Lock()

    def read(self) -> DataFrame:
        """All rows; none if the table was never written."""
        try:
            return self.spark.read.schema(self.schema).parquet(self.path)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], self.schema)

    def add(self, row: tuple) -> None:
        self.spark.createDataFrame([row], self.schema).coalesce(1).write.mode("append").parquet(self.path)


class RunLog(AppendOnlyTable):
    """The run log, whose rows get rising ids; earlier rows stay as they are."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, RUN_LOG_SCHEMA)
        self.last = self.read().agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]

    def event(self, table: str, status: str, rows: int, at: dt.datetime, error: str | None = None) -> None:
        with self.lock:
            self.last += 1
            self.add((self.last, table, status, rows, at, error))


def load_sources(
    control_df: DataFrame, open_source: Mapping[str, Callable[[], DataFrame]], pipeline: str, state: str, landing_root: str,
    log_path: str, run_id: str, started: dt.datetime, at_once: int = LOADS_AT_ONCE,
) -> DataFrame:
    """Copy what changed in every source registered for a pipeline; one result row per control row.

    `open_source` gives, for each source table that can be read, a function that opens it.
    Rows with the stored watermark < change time <= the highest one now go to the batch
    folder `run_id` of the control row's own landing table. Returns id, source_table, status,
    rows_copied and watermark: the stored watermark after the run, which only a written copy
    moves, and never back. `advance_watermarks` applies the result to the control table.
    """
    spark = control_df.sparkSession
    log = RunLog(spark, log_path)
    journal = AppendOnlyTable(spark, f"{state}/journal/{run_id}", JOURNAL_SCHEMA)
    past = {(r.id, r.state): r for r in journal.read().collect()}
    rows = control_df.where(F.col("pipeline_name") == pipeline).select(
        "id", "source_table", "watermark_col", F.unix_micros("last_load_time").alias("low")).collect()

    def note(row, state: str, low: int | None, high: int | None = None, copied: int = 0, error: str | None = None) -> tuple:
        with journal.lock:
            journal.add((row.id, state, low, high, copied, error))
        return row.id, row.source_table, state, copied, _time(high if state == "SUCCESS" and high is not None and high > low else low)

    def load(row) -> tuple:
        ended = next((past[row.id, s] for s in ("SUCCESS", "FAILED") if (row.id, s) in past), None)
        if ended:
            moved = ended.state == "SUCCESS" and ended.high is not None and ended.high > ended.low
            return row.id, row.source_table, ended.state, ended.rows, _time(ended.high if moved else ended.low)
        log.event(row.source_table, "RUNNING", 0, started)
        low = row.low
        try:
            if row.source_table not in open_source:
                raise LookupError(f"no connection for source table {row.source_table}")
            source = open_source[row.source_table]()
            planned = past.get((row.id, "PLANNED"))
            if planned:
                low, high = planned.low, planned.high
            else:
                high = _micros(_first_time(control.high_watermark(source, row.watermark_col)))
                note(row, "PLANNED", low, high)
            copy = control.extract_incremental(source, row.watermark_col, _time(low), _time(high), run_id, started)
            table = f"{row.source_table.replace('.', '_')}_{row.id}"
            _, copied = landing_zone.write_landing_counted(copy, landing_root, table, run_id)
        except Exception as exc:
            # A source that fails is logged in full, and the others carry on.
            error = "".join(traceback.format_exception_only(exc))
            log.event(row.source_table, "FAILED", 0, started, error)
            return note(row, "FAILED", low, error=error)
        log.event(row.source_table, "SUCCESS", copied, started)
        return note(row, "SUCCESS", low, high, copied)

    with ThreadPoolExecutor(at_once) as pool:
        results = list(pool.map(load, rows))
    return spark.createDataFrame(results, "id int, source_table string, status string, rows_copied long, watermark timestamp")


def advance_watermarks(control_df: DataFrame, results: DataFrame, at: dt.datetime) -> DataFrame:
    """The control table after a run: its rows get their new watermark, status and row count, others stay."""
    done = results.select("id", F.col("watermark").alias("_mark"), F.col("status").alias("_status"), F.col("rows_copied").alias("_rows"))
    ran = F.col("_status").isNotNull()
    return control_df.join(done, "id", "left").select(
        "id", "pipeline_name", "source_table", "watermark_col", F.coalesce("_mark", "last_load_time").alias("last_load_time"),
        F.coalesce("_rows", "last_rows_copied").alias("last_rows_copied"), F.coalesce("_status", "last_run_status").alias("last_run_status"),
        F.when(ran, F.lit(at)).otherwise(F.col("updated_at")).alias("updated_at"))
