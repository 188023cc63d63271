"""Writers and layout jobs keep rows exactly; files and ranges are what the layout promises."""

import glob
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerline.operators import bronze
from ledgerline.plans import medallion
from ledgerline.plans.settings import AS_OF
from ledgerline.plans.silver import dedup_latest, fact, landing
from ledgerline.sources import landing as landing_zone
from ledgerline.sources import layout, sinks
from ledgerline.sources.tables import run_folder
from ledgerline.streaming.bronze_stream import read_bronze_stream, run_bronze_stream


def data_files(path):
    return sorted(glob.glob(os.path.join(path.replace("file:", ""), "**", "*.parquet"), recursive=True))


def same_multiset(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_compact_and_landing_file_counts(spark, sf001):
    src = landing(spark, sf001)
    folder = run_folder(spark, "test-layout")
    out = layout.compact(src, f"{folder}/compact", 4)
    assert len(data_files(out)) <= 4 and same_multiset(spark.read.parquet(out), src)
    path = landing_zone.write_landing(src, f"{folder}/landing", "t", "B1", files=4)
    landing_zone.write_landing(src.limit(10), f"{folder}/landing", "t", "B1", files=4)
    assert len(data_files(path)) == 4 and spark.read.parquet(path).count() == 10
    assert landing_zone.read_landing(spark, f"{folder}/landing", "t", "B2").count() == 0


def test_compaction_shuffles_no_rows(spark):
    folder = run_folder(spark, "test-compact")
    spark.range(0, 1000, 1, 10).write.parquet(f"{folder}/many")
    source = spark.read.parquet(f"{folder}/many")
    out = layout.compact(source, f"{folder}/few", 3)
    held = [set(pq.read_table(f)["id"].to_pylist()) for f in data_files(out)]
    assert len(held) <= 3 and sum(map(len, held)) == 1000
    for f in data_files(f"{folder}/many"):
        rows = set(pq.read_table(f)["id"].to_pylist())
        assert sum(bool(rows & other) for other in held) == 1


def test_large_tables_are_scanned_in_small_parts(spark, sf001):
    landing(spark, sf001)
    assert int(spark.conf.get("spark.sql.files.maxPartitionBytes").rstrip("b")) <= 32 << 20


def test_newest_versions_are_looked_for_in_small_parts(spark, sf001, capsys):
    dedup_latest(spark, sf001).explain()
    parts = re.search(r"Exchange hashpartitioning\(sale_id#\d+, (\d+)\)", capsys.readouterr().out)
    assert int(parts[1]) >= 1000


def test_bronze_rows_are_written_where_they_are_read(spark, sf001):
    """Files of the landing zone hold one batch each, so bronze gets no more files than the landing zone has."""
    folder = run_folder(spark, "test-bronze")
    landing_zone.write_landing_batches(landing(spark, sf001), f"{folder}/landing", "t")
    landed = landing_zone.read_landing_all(spark, f"{folder}/landing", "t")
    medallion.bronze_ingest_job(landed, f"{folder}/bronze")
    assert len(data_files(f"{folder}/bronze")) <= len(data_files(f"{folder}/landing"))


def test_zorder_narrows_file_ranges(spark, sf001):
    f = fact(spark, sf001)
    out = layout.zorder_write(f, ["sale_date", "region"], f"{run_folder(spark, 'test-z')}/z", 8)
    files = data_files(out)
    assert same_multiset(spark.read.parquet(out), f) and 1 < len(files) <= 8
    spans = []
    for path in files:
        col = pq.read_table(path, columns=["sale_date"]).column("sale_date").to_pylist()
        spans.append((max(col) - min(col)).days)
    overall = f.agg((F.datediff(F.max("sale_date"), F.min("sale_date"))).alias("d")).collect()[0].d
    assert max(spans) < overall


def test_append_batches_replay_and_empty_batch(spark, sf001):
    from ledgerline.operators import cleanse

    rejects = cleanse.quarantine_rows(cleanse.type_sales(landing(spark, sf001)), AS_OF)
    out = f"{run_folder(spark, 'test-append')}/q"
    batches = [r.batch_id for r in rejects.select("batch_id").distinct().collect()]
    for b in batches:
        sinks.append_batches(rejects.where(F.col("batch_id") == b), out, "batch_id")
    sinks.append_batches(rejects.where(F.col("batch_id") == batches[0]), out, "batch_id")
    assert not sinks.append_batches(rejects.where(F.lit(False)), out, "batch_id")
    back = spark.read.parquet(out).select(*rejects.columns)
    assert same_multiset(back, rejects)


def test_stream_survives_restart_and_matches_batch_load(spark, sf001):
    src = landing(spark, sf001)
    folder = run_folder(spark, "test-stream")
    root = f"{folder}/landing"
    cut = sorted(r.batch_id for r in src.select("batch_id").distinct().collect())[len(
        src.select("batch_id").distinct().collect()) // 2]
    landing_zone.write_landing_batches(src.where(F.col("batch_id") < cut), root, "s")
    sink = f"{folder}/bronze"
    run_bronze_stream(spark, f"{root}/s", src.schema, sink, "dbo.sales", max_files_per_trigger=5)
    landing_zone.write_landing_batches(src.where(F.col("batch_id") >= cut), root, "s")
    run_bronze_stream(spark, f"{root}/s", src.schema, sink, "dbo.sales", max_files_per_trigger=3)
    run_bronze_stream(spark, f"{root}/s", src.schema, sink, "dbo.sales")
    assert same_multiset(read_bronze_stream(spark, sink), bronze.bronze_rows(src, "dbo.sales"))


def test_stream_crash_after_write_replays_without_duplicates(spark, sf001):
    src = landing(spark, sf001)
    folder = run_folder(spark, "test-stream-crash")
    root = f"{folder}/landing"
    landing_zone.write_landing_batches(src, root, "s")
    sink = f"{folder}/bronze"
    seen = []

    def crash_once(epoch_id):
        seen.append(epoch_id)
        if epoch_id == 1 and seen.count(1) == 1:
            raise RuntimeError("simulated loss of the job after the write, before the commit")

    with pytest.raises(StreamingQueryException):
        run_bronze_stream(spark, f"{root}/s", src.schema, sink, "dbo.sales", 4, after_write=crash_once)
    run_bronze_stream(spark, f"{root}/s", src.schema, sink, "dbo.sales", 4, after_write=crash_once)
    assert seen.count(1) == 2
    assert same_multiset(read_bronze_stream(spark, sink), bronze.bronze_rows(src, "dbo.sales"))


def test_gold_job_writes_fact_monthly_and_calendar(spark, sf001):
    import datetime as dt

    from ledgerline.operators import merge
    from ledgerline.plans.medallion import gold_job, silver_history

    current = merge.current_rows(silver_history(landing(spark, sf001), AS_OF))
    paths = gold_job(current, f"{run_folder(spark, 'test-gold')}/gold", dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc), "R1")
    fact_rows = spark.read.parquet(paths["fact_sales"])
    assert fact_rows.count() == current.count() and 1 < len(data_files(paths["fact_sales"])) <= 8
    assert spark.read.parquet(paths["dim_date"]).count() == 4748
    monthly_files = data_files(paths["agg_sales_monthly"])
    assert len(monthly_files) == 1
    keys = [(r["year_month"], r["region"]) for r in pq.read_table(monthly_files[0]).to_pylist()]
    assert keys == sorted(keys)


def test_zorder_numbers_text_without_a_join(spark):
    rows = spark.createDataFrame([("b", 1), ("a", 1), (None, 1), ("c", 1)], "name string, n int")
    z = layout.z_value(rows, ["name", "n"])
    assert "Join" not in z._jdf.queryExecution().optimizedPlan().toString()
    assert [r.name for r in z.orderBy("_z").collect()] == [None, "a", "b", "c"]


def test_partitioned_copy_writes_one_file_per_bucket_and_range(spark, sf001):
    f = fact(spark, sf001)
    out = f"{run_folder(spark, 'test-buckets')}/copy"
    copied = layout.partitioned_copy(f, F.year("sale_date"), [2020, 2021, 2022, 2023, 2024, 2025], "customer_id", 4,
                                     "test_fact_by_year", out)
    assert copied.drop("year", "range_id").exceptAll(f).isEmpty() and copied.count() == f.count()
    per_range = {}
    for path in data_files(out):
        per_range.setdefault(os.path.basename(os.path.dirname(path)), []).append(path)
    assert per_range and all(len(files) <= 4 for files in per_range.values())
