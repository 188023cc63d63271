"""Loads over several sources: failures stay with their source, and a stopped run resumes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import control
from ledgerline.plans import source_loads
from ledgerline.sources.tables import run_folder

NOW = dt.datetime(2024, 2, 1, tzinfo=dt.timezone.utc)


def day(n):
    return dt.datetime(2024, 1, n, tzinfo=dt.timezone.utc)


@pytest.fixture
def state(spark):
    return spark.createDataFrame([
        (1, "Inc", "dbo.a", "at", day(2), 0, "PENDING", day(1)), (2, "Inc", "dbo.gone", "at", day(2), 5, "SUCCESS", day(1)),
        (3, "Inc", "dbo.b", "missing", day(2), 0, "PENDING", day(1)), (4, "Inc", "dbo.b", "at", day(9), 0, "PENDING", day(1)),
        (5, "Full", "dbo.a", "at", day(3), 7, "SUCCESS", day(1)),
    ], "id int, pipeline_name string, source_table string, watermark_col string, last_load_time timestamp, last_rows_copied long, "
       "last_run_status string, updated_at timestamp")


def source(spark, days):
    return spark.createDataFrame([(d, None if d is None else day(d)) for d in days], "n int, at timestamp")


def run(spark, state, folder, a, run_id="r1"):
    return source_loads.load_sources(
        state, {"dbo.a": a, "dbo.b": lambda: source(spark, [1, 9])}, "Inc", f"{folder}/state", f"{folder}/landing", f"{folder}/log", run_id, NOW)


def outcome(results):
    seconds = F.unix_micros("watermark") / 1_000_000
    return {r.id: (r.status, r.rows_copied, day(1) + dt.timedelta(seconds=r.s - day(1).timestamp())) for r in results.withColumn("s", seconds).collect()}


def test_each_source_has_its_own_outcome(spark, state):
    folder = run_folder(spark, "test-loads")
    results = run(spark, state, folder, lambda: source(spark, [1, 2, 3, 4, 4, None]))
    assert outcome(results) == {1: ("SUCCESS", 3, day(4)), 2: ("FAILED", 0, day(2)), 3: ("FAILED", 0, day(2)), 4: ("SUCCESS", 0, day(9))}
    log = spark.read.parquet(f"{folder}/log")
    assert log.count() == 8 == log.select("log_id").distinct().count()
    failed = {r.table_name: r.error_message for r in log.where("status = 'FAILED'").collect()}
    assert "no connection for source table dbo.gone" in failed["dbo.gone"] and "missing" in failed["dbo.b"]
    after = source_loads.advance_watermarks(state, results, NOW)
    assert after.columns == control.CONTROL_COLUMNS
    assert after.where("id = 5").exceptAll(state.where("id = 5").select(after.columns)).count() == 0
    assert outcome(run(spark, after, folder, lambda: source(spark, [1, 2, 3, 4, 4]), "r2"))[1] == ("SUCCESS", 0, day(4))


def test_a_stopped_run_neither_loses_nor_doubles_rows(spark, state, monkeypatch):
    folder = run_folder(spark, "test-loads")
    written = source_loads.landing_zone.write_landing_counted

    def stops(*args):
        written(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(source_loads.landing_zone, "write_landing_counted", stops)
    only = state.where("id = 1")
    with pytest.raises(KeyboardInterrupt):
        run(spark, only, folder, lambda: source(spark, [2, 3, 4]))
    monkeypatch.undo()
    # A row that arrives in between belongs to the next run.
    results = run(spark, only, folder, lambda: source(spark, [2, 3, 4, 6]))
    assert outcome(results) == {1: ("SUCCESS", 2, day(4))} == outcome(run(spark, only, folder, lambda: source(spark, [2, 3, 4, 6])))
    after = source_loads.advance_watermarks(state, results, NOW)
    assert outcome(run(spark, after.where("id = 1"), folder, lambda: source(spark, [2, 3, 4, 6]), "r2")) == {1: ("SUCCESS", 1, day(6))}
    landed = spark.read.option("recursiveFileLookup", "true").parquet(f"{folder}/landing/dbo_a_1")
    assert sorted(r.n for r in landed.collect()) == [3, 4, 6]
