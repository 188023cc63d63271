"""Load state: watermarks, the control table, the run log and the health view.

These are table transforms; nothing here schedules work. The control table is
keyed by (pipeline_name, source_table), so loading one table never moves the
watermark of another table or of another pipeline reading the same table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerline.functions import hour_boundaries

CONTROL_COLUMNS = [
    "id", "pipeline_name", "source_table", "watermark_col", "last_load_time", "last_rows_copied",
    "last_run_status", "updated_at",
]
LOG_COLUMNS = ["log_id", "table_name", "status", "rows_copied", "run_at", "error_message"]
NEVER_LOADED = dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
SUCCESS_STATUSES = ("SUCCESS", "SUCCEEDED")


def high_watermark(df: DataFrame, col: str) -> DataFrame:
    """One row: the largest non-NULL value of the change column (NULL only if none)."""
    return df.agg(F.max(col).alias("high_watermark"))


def stored_watermark(control: DataFrame, pipeline: str, table: str) -> DataFrame:
    """The stored watermark of one (pipeline, table) control row."""
    return control.where(
        (F.col("pipeline_name") == pipeline) & (F.col("source_table") == table)
    ).select("last_load_time")


def extract_incremental(
    df: DataFrame, col: str, low, high, batch_id: str, ts: dt.datetime
) -> DataFrame:
    """Rows with `low < col <= high`, stamped with the extract audit columns.

    `low` and `high` are literals fixed before the copy, so the range filter
    reaches the Parquet scan. A NULL change value never passes; a NULL `high`
    (empty source) copies nothing.
    """
    c = F.col(col)
    cond = c <= F.lit(high) if high is not None else F.lit(False)
    if low is not None:
        cond = cond & (c > F.lit(low))
    return df.where(cond).withColumns({"_ingested_at": F.lit(ts), "_batch_id": F.lit(batch_id)})


def extract_full(df: DataFrame, batch_id: str, ts: dt.datetime) -> DataFrame:
    """A whole-table snapshot with the extract audit columns."""
    return df.withColumns({
        "_ingested_at": F.lit(ts), "_batch_id": F.lit(batch_id), "_load_type": F.lit("full"),
    })


def register_sources(
    control: DataFrame, sources: Sequence[tuple[str, str, str]], ts: dt.datetime
) -> DataFrame:
    """Add control rows for (pipeline, table, watermark column) pairs not yet registered.

    New rows get ids after the current largest, in list order, the
    never-loaded watermark, 0 rows and `PENDING`. Existing pairs are left
    exactly as they are.
    """
    spark = control.sparkSession
    listed = spark.createDataFrame(
        [(i, p, t, w) for i, (p, t, w) in enumerate(sources)],
        "_order int, pipeline_name string, source_table string, watermark_col string",
    )
    new = listed.join(control.select("pipeline_name", "source_table"), ["pipeline_name", "source_table"], "left_anti")
    max_id = control.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()
    added = new.select(
        (max_id + F.row_number().over(Window.orderBy("_order"))).cast("int").alias("id"),
        "pipeline_name", "source_table", "watermark_col",
        F.lit(NEVER_LOADED).alias("last_load_time"),
        F.lit(0).cast("long").alias("last_rows_copied"),
        F.lit("PENDING").alias("last_run_status"),
        F.lit(ts).alias("updated_at"),
    )
    return control.select(*CONTROL_COLUMNS).unionByName(added)


def advance_watermark(
    control: DataFrame, pipeline: str, table: str, high, rows: int, ts: dt.datetime
) -> DataFrame:
    """Record a successful copy on exactly one control row.

    The watermark never becomes NULL or moves back: a NULL `high`, or one not
    after the stored value, leaves the row unchanged.
    """
    target = (F.col("pipeline_name") == pipeline) & (F.col("source_table") == table)
    if high is not None:
        target = target & (F.lit(high) > F.col("last_load_time"))
    else:
        target = F.lit(False)
    return control.select(
        "id", "pipeline_name", "source_table", "watermark_col",
        F.when(target, F.lit(high)).otherwise(F.col("last_load_time")).alias("last_load_time"),
        F.when(target, F.lit(rows).cast("long")).otherwise(F.col("last_rows_copied")).alias("last_rows_copied"),
        F.when(target, F.lit("SUCCESS")).otherwise(F.col("last_run_status")).alias("last_run_status"),
        F.when(target, F.lit(ts)).otherwise(F.col("updated_at")).alias("updated_at"),
    )


def append_run_log(log: DataFrame, events: Sequence[tuple[str, str, int, dt.datetime, str | None]]) -> DataFrame:
    """Append load events `(table, status, rows, run_at, error)` with the next log ids."""
    spark = log.sparkSession
    listed = spark.createDataFrame(
        [(i, *e) for i, e in enumerate(events)],
        "_order int, table_name string, status string, rows_copied long, run_at timestamp, error_message string",
    )
    max_id = log.agg(F.coalesce(F.max("log_id"), F.lit(0))).scalar()
    added = listed.select(
        (max_id + F.col("_order") + 1).cast("long").alias("log_id"),
        "table_name", "status", "rows_copied", "run_at", "error_message",
    )
    return log.select(*LOG_COLUMNS).unionByName(added)


def load_events(table: str, rows: int, started: dt.datetime, ended: dt.datetime, ok: bool = True,
                error: str | None = None) -> list[tuple]:
    """Start and end log events of one table load; rows count only on success."""
    end_status = "SUCCESS" if ok else "FAILED"
    return [(table, "RUNNING", 0, started, None), (table, end_status, rows if ok else 0, ended, error)]


def pipeline_health(control: DataFrame, log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per control row: last load, hours since it, and run counts from the log.

    The log is reduced to one row per table before the join, so a table with
    many log rows costs one row. Two pipelines on one table see the same runs.
    """
    status = F.col("status")
    runs = log.groupBy(F.col("table_name").alias("source_table")).agg(
        F.count("*").alias("total_runs"),
        F.count_if(status.isin(*SUCCESS_STATUSES)).alias("successful_runs"),
        F.count_if(status == "FAILED").alias("failed_runs"),
    )
    counts = ["total_runs", "successful_runs", "failed_runs"]
    return (
        control.join(runs, "source_table", "left")
        .select(
            "pipeline_name", "source_table", "last_load_time", "last_rows_copied", "last_run_status",
            hour_boundaries(F.col("last_load_time"), F.lit(as_of)).alias("hours_since_last_load"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts],
        )
        .withColumn("completed_runs", F.col("successful_runs") + F.col("failed_runs"))
    )


def run_history(log: DataFrame) -> DataFrame:
    """The log's start and end events paired into one row per run, to find loads that hang, fail or slow down.

    A table's events are taken in order of time and log id. A start is ended by the table's next
    event, unless that starts a run too; then the run is unfinished. An end without a start
    before it is a run of its own with unknown start. Rows without table, status or time, and
    those of other statuses, are left out.
    """
    status = F.col("status")
    events = log.where(
        status.isin("RUNNING", "FAILED", *SUCCESS_STATUSES) & F.col("table_name").isNotNull() & F.col("run_at").isNotNull())
    in_order = Window.partitionBy("table_name").orderBy("run_at", "log_id")
    event = F.struct("status", "rows_copied", "run_at", "error_message")
    starts = status == "RUNNING"
    paired = events.select(
        "log_id", "table_name", starts.alias("starts"), "run_at", event.alias("own"), F.lead(event).over(in_order).alias("next"),
        F.coalesce(F.lag(starts).over(in_order), F.lit(False)).alias("follows_start"))
    runs = paired.where(F.col("starts") | ~F.col("follows_start")).select(
        "log_id", "table_name", F.when(F.col("starts"), F.col("run_at")).alias("started_at"),
        F.when(~F.col("starts"), F.col("own")).when(F.col("next.status") != "RUNNING", F.col("next")).alias("end"))
    micros = (F.unix_micros("end.run_at") - F.unix_micros("started_at")).cast(DecimalType(20, 0))
    return runs.select(
        "log_id", "table_name", "started_at", F.col("end.run_at").alias("ended_at"),
        F.when(F.col("end").isNull(), "UNFINISHED").when(F.col("end.status") == "FAILED", "FAILED").otherwise("SUCCESS").alias("outcome"),
        (micros / 1_000_000).cast(DecimalType(20, 6)).alias("duration_seconds"), F.col("end.rows_copied").alias("rows_copied"),
        F.col("end.error_message").alias("error_message"))
