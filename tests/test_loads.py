"""The incremental load: ordering of its steps and a re-run after a stop."""

from pyspark.sql import functions as F

from ledgerline.plans import loads
from ledgerline.plans.settings import RUN_END_TS, RUN_TS
from ledgerline.plans.silver import landing
from ledgerline.sources.tables import read_table, run_folder


def run(spark, sf001, folder):
    return loads.incremental_load_job(
        landing(spark, sf001), read_table(spark, sf001, "load_control"), read_table(spark, sf001, "load_run_log"),
        f"{folder}/state", f"{folder}/landing", "IncrementalLoad", "dbo.sales", "modified_date", "R20250701",
        RUN_TS, RUN_END_TS,
    )


def test_rerun_after_a_stop_replaces_the_batch(spark, sf001):
    folder = run_folder(spark, "test-incremental")
    first = run(spark, sf001, folder)
    first_copy = spark.read.parquet(first["batch"])
    copied = spark.createDataFrame(first_copy.collect(), first_copy.schema)
    n = copied.count()
    # The stored watermark was never advanced in the source tables, as after a stop before that step.
    second = run(spark, sf001, folder)
    again = spark.read.parquet(second["batch"])
    assert again.count() == n and again.exceptAll(copied).isEmpty()
    control = spark.read.parquet(second["control"])
    moved = control.where((F.col("pipeline_name") == "IncrementalLoad") & (F.col("source_table") == "dbo.sales"))
    assert moved.collect()[0].last_rows_copied == n
    before = read_table(spark, sf001, "load_control")
    assert control.exceptAll(before).count() == 1
    log = spark.read.parquet(second["log"])
    assert log.count() == read_table(spark, sf001, "load_run_log").count() + 2
    assert {r.status for r in log.orderBy(F.col("log_id").desc()).limit(2).collect()} == {"RUNNING", "SUCCESS"}


def test_full_reload_reports_an_unreadable_table_and_loads_the_rest(spark, sf001):
    folder = run_folder(spark, "test-reload")
    out = loads.full_reload_job(
        spark, sf001, ["customer_master", "no_such_table", "region_access"], f"{folder}/landing",
        f"{folder}/log", "R20250701", RUN_TS,
    )
    got = {r.table_name: (r.status, r.rows_copied) for r in out.collect()}
    assert got["no_such_table"] == ("FAILED", 0)
    assert got["customer_master"] == ("SUCCESS", read_table(spark, sf001, "customer_master").count())
    assert got["region_access"] == ("SUCCESS", read_table(spark, sf001, "region_access").count())
    log = spark.read.parquet(f"{folder}/log")
    assert log.count() == 6
    failed = log.where(F.col("status") == "FAILED").collect()
    assert len(failed) == 1 and failed[0].table_name == "no_such_table" and failed[0].error_message
