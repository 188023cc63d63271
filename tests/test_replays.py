"""Jobs that run again: replayed, corrected and repeated deliveries, and logs that outlive a run."""

import datetime as dt
import time
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.functions import rounded_quotient, strict_decimal, strict_int
from ledgerline.operators import cleanse
from ledgerline.plans import loads, medallion
from ledgerline.plans.settings import AS_OF, RUN_TS, SOURCE_TABLE
from ledgerline.plans.silver import landing
from ledgerline.sources import landing as landing_zone
from ledgerline.sources.tables import run_folder
from ledgerline.streaming.bronze_stream import read_bronze_stream, run_bronze_stream


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_replaying_the_full_batch_keeps_later_batches(spark, sf001):
    landed, out = landing(spark, sf001), run_folder(spark, "test-bronze-replay")
    total = medallion.bronze_ingest_job(landed, out, SOURCE_TABLE)
    assert medallion.bronze_ingest_job(landed.where("load_type = 'full'"), out, SOURCE_TABLE) == total


def test_silver_job_takes_batches_without_rejects(spark, sf001):
    landed = landing(spark, sf001)
    good = landed.where((F.col("batch_id") == "B20211129"))
    result = medallion.silver_job(good, run_folder(spark, "test-silver"), AS_OF)
    assert result.stage_counts["quarantined"] == 0
    assert result.stage_counts["typed"] == result.stage_counts["valid"] == good.count()


def test_corrected_batch_clears_its_rejects(spark, sf001):
    typed = cleanse.type_sales(landing(spark, sf001))
    rejects = cleanse.quarantine_rows(typed, AS_OF)
    batch, other = (r.batch_id for r in rejects.groupBy("batch_id").count().orderBy(F.desc("count"), "batch_id").limit(2).collect())
    out = f"{run_folder(spark, 'test-quarantine')}/quarantine"
    medallion.write_quarantine(typed.where(F.col("batch_id").isin(batch, other)), out, AS_OF)
    corrected = cleanse.filter_valid(typed.where(F.col("batch_id") == batch), AS_OF)
    medallion.write_quarantine(corrected, out, AS_OF)
    left = medallion.read_quarantine(spark, out)
    assert {r.batch_id for r in left.collect()} == {other}
    assert left.count() == rejects.where(F.col("batch_id") == other).count()


def test_stream_keeps_the_last_delivery_of_a_batch(spark, sf001):
    folder = run_folder(spark, "test-stream-again")
    rows = landing(spark, sf001).where(F.col("batch_id").isin("B20211129", "B20211206"))
    landing_zone.write_landing_batches(rows, f"{folder}/landing", "sales")
    run_bronze_stream(spark, f"{folder}/landing/sales", rows.schema, f"{folder}/sink", SOURCE_TABLE)
    first = read_bronze_stream(spark, f"{folder}/sink").count()
    time.sleep(1.1)
    landing_zone.write_landing_batches(rows.where("batch_id = 'B20211206'"), f"{folder}/landing", "sales")
    run_bronze_stream(spark, f"{folder}/landing/sales", rows.schema, f"{folder}/sink", SOURCE_TABLE)
    assert first == rows.count() == read_bronze_stream(spark, f"{folder}/sink").count()


def test_run_log_keeps_earlier_runs(spark, sf001):
    folder = run_folder(spark, "test-log")
    for batch in ("R1", "R2"):
        loads.full_reload_job(spark, sf001, ["region_access"], f"{folder}/landing", f"{folder}/log", batch, RUN_TS)
    log = spark.read.parquet(f"{folder}/log").orderBy("log_id").collect()
    assert [(r.log_id, r.status) for r in log] == [(1, "RUNNING"), (2, "SUCCESS"), (3, "RUNNING"), (4, "SUCCESS")]


def test_quotients_beyond_64_bits_are_exact(spark):
    row = spark.sql("SELECT CAST('300000000000000000000.01' AS DECIMAL(38,2)) AS x, 3L AS n")
    assert row.select(rounded_quotient("x", "n", 2)).first()[0] == Decimal("100000000000000000000.00")


@pytest.mark.parametrize("text", ["12\n", "12\r\n"])
def test_numbers_with_a_line_end_are_not_numbers(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(strict_int("t"), strict_decimal("t")).first()
    assert tuple(row) == (None, None)


def test_watermark_survives_a_repeated_hour(spark, monkeypatch):
    """In New York, 05:30 and 06:30 UTC on 2024-11-03 show the same time on the clock."""
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        for hour in (5, 6):
            stored = spark.sql(f"SELECT timestamp'2024-11-03 0{hour}:30:00' AS t")
            found = loads._first_time(stored)
            assert found == dt.datetime(2024, 11, 3, hour, 30, tzinfo=dt.timezone.utc)
            assert stored.where(F.col("t") == F.lit(found)).count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()
