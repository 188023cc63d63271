"""The stored sales history: small batches, stopped merges, and reports that rest on it."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import cleanse, gold, lineage, merge
from ledgerline.plans import medallion
from ledgerline.plans.settings import AS_OF
from ledgerline.sources import history_store
from ledgerline.sources.tables import read_table, run_folder

CHANGES = "sale_id string, quantity int, revenue decimal(28,2), _t timestamp"


def changes(spark, day, rows):
    return spark.createDataFrame([(s, q, Decimal(q), dt.datetime(2024, 1, day)) for s, q in rows], CHANGES)


def files(path, part):
    return {os.path.join(d, f) for d, _, names in os.walk(path.removeprefix("file:")) for f in names if f.endswith(".parquet") and part in d}


def stop(*_):
    raise KeyboardInterrupt


def stored(spark, path):
    return sorted((r.sale_id, r.quantity, r._effective_from.day, r._effective_to and r._effective_to.day)
                  for r in history_store.read_history(spark, path).collect())


def test_a_small_batch_leaves_other_files_alone(spark):
    path = run_folder(spark, "test-store")
    every = [(f"s{i}", 1) for i in range(200)]
    assert history_store.merge_history(changes(spark, 1, every), path, "b1", ["b1"], ["sale_id"])
    assert history_store.merge_history(changes(spark, 2, [("s1", 2), ("s2", 2)]), path, "b2", ["b2"], ["sale_id"])
    before = {f: os.stat(f).st_mtime_ns for f in files(path, "versions")}
    assert before
    assert history_store.merge_history(changes(spark, 3, [("s1", 3), ("new", 1)]), path, "b3", ["b3"], ["sale_id"])
    assert {f: os.stat(f).st_mtime_ns for f in before} == before
    added = files(path, "versions") - set(before)
    assert len({os.path.dirname(f) for f in added if "_open=true" in f}) <= 2
    found = stored(spark, path)
    assert [x for x in found if x[0] in ("s1", "s2", "new")] == [
        ("new", 1, 3, None), ("s1", 1, 1, 2), ("s1", 2, 2, 3), ("s1", 3, 3, None), ("s2", 1, 1, 2), ("s2", 2, 2, None)]
    assert len(found) == 204
    assert not history_store.merge_history(changes(spark, 3, [("s1", 9)]), path, "b3", ["b3"], ["sale_id"])
    assert stored(spark, path) == found


def test_the_first_load_is_written_where_its_rows_lie_and_later_merges_leave_one_file_a_bucket(spark):
    path, coalesce = run_folder(spark, "test-store"), "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        for day in (1, 2):
            history_store.merge_history(changes(spark, day, [(f"s{i}", day) for i in range(200)]), path, f"b{day}", [f"b{day}"], ["sale_id"], buckets=1)
    finally:
        spark.conf.set(coalesce, before)
    first, second = ({f for f in files(path, f"_merge=b{day}") if "_open=true" in f} for day in (1, 2))
    assert len(first) > 1 and len(second) == 1
    assert len(stored(spark, path)) == 400


def test_a_stopped_merge_counts_only_after_it_ran_again(spark, monkeypatch):
    path = run_folder(spark, "test-store")
    history_store.merge_history(changes(spark, 1, [("a", 1), ("b", 1)]), path, "b1", ["b1"], ["sale_id"])
    before, second = stored(spark, path), changes(spark, 2, [("a", 2)])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(history_store, "commit", stop)
        history_store.merge_history(second, path, "b2", ["b2"], ["sale_id"])
    assert files(path, "_merge=b2") and stored(spark, path) == before
    assert history_store.merge_history(second, path, "b2", ["b2"], ["sale_id"])
    assert stored(spark, path) == [("a", 1, 1, 2), ("a", 2, 2, None), ("b", 1, 1, None)]


def test_silver_batches_one_by_one_equal_one_load(spark, sf001):
    landed = read_table(spark, sf001, "sale_landing")
    batches = sorted(r[0] for r in landed.select("batch_id").distinct().collect())
    whole = medallion.silver_job(landed, run_folder(spark, "test-silver"), AS_OF)
    folder = run_folder(spark, "test-silver")
    for upto in (batches[len(batches) // 2], batches[-2], batches[-1], batches[-1]):
        parts = medallion.silver_job(landed.where(F.col("batch_id") <= upto), folder, AS_OF)
    both = [history_store.read_history(spark, r.history_path).drop("_silver_processed_at", "_silver_batch_id") for r in (whole, parts)]
    assert both[0].exceptAll(both[1].select(both[0].columns)).count() == 0 and both[0].count() == both[1].count()
    assert parts.stage_counts == whole.stage_counts


def test_restatement_follows_late_corrections(spark):
    utc = dt.timezone.utc
    rows = [
        ("a", dt.date(2024, 1, 5), Decimal(100), dt.datetime(2024, 1, 29, tzinfo=utc), dt.datetime(2024, 2, 12, tzinfo=utc), False),
        ("a", dt.date(2024, 1, 5), Decimal(80), dt.datetime(2024, 2, 12, tzinfo=utc), None, True),
        ("b", dt.date(2024, 2, 5), Decimal(7), dt.datetime(2024, 4, 1, tzinfo=utc), None, True),
        ("c", dt.date(2024, 1, 9), Decimal(5), dt.datetime(2024, 2, 2, tzinfo=utc), dt.datetime(2024, 2, 3, tzinfo=utc), False),
    ]
    history = spark.createDataFrame(
        rows, "sale_id string, sale_date date, revenue decimal(28,2), _effective_from timestamp, _effective_to timestamp, _is_current boolean")
    found = sorted((r.day, *r[1:]) for r in lineage.revenue_restatement(history).withColumn("reported_at", F.date_format("reported_at", "MM-dd HH")).withColumnRenamed("reported_at", "day").collect())
    assert found == [
        ("02-01 00", "2024-01", 100, 1, None), ("03-01 00", "2024-01", 80, 1, -20),
        ("04-01 00", "2024-01", 80, 1, 0), ("04-01 00", "2024-02", 7, 1, None)]


LANDED = ("sale_id string, customer_id string, product_id string, sale_date string, quantity string, unit_price string, region string, "
          "modified_date timestamp, batch_id string, load_type string, landing_file string")


def landed(spark, rows):
    """Rows of (sale, quantity, day of change, batch, file)."""
    return spark.createDataFrame([
        (s, "c", "p", "2024-01-02", q, "2.50", "N", dt.datetime(2024, 1, day), batch, "incremental", file) for s, q, day, batch, file in rows], LANDED)


def test_newest_rejected_rows_and_what_gold_shows(spark):
    rows = landed(spark, [
        ("a", "1", 1, "B20240108", "f1"), ("a", "x", 2, "B20240115", "f2"), ("b", "0", 1, "B20240108", "f1"), ("b", "0", 1, "B20240108", "f1"),
        ("c", "0", 1, "B20240108", "f1"), ("c", "4", 2, "B20240115", "f2"), (None, "0", 1, "B20240108", "f1")])
    found = sorted(map(tuple, lineage.quarantine_follow_up(cleanse.type_sales(rows), AS_OF).collect()))
    assert found == [
        ("a", "outdated", ["quantity_not_positive"], "B20240115", "f2", Decimal("2.50")),
        ("b", "missing", ["quantity_not_positive"], "B20240108", "f1", None)]


def test_versions_belong_to_the_file_that_opened_them(spark):
    rows = landed(spark, [
        ("a", "1", 1, "B20240108", "f1"), ("a", "1", 2, "B20240115", "f2"), ("a", "3", 3, "B20240122", "f3"), ("b", "2", 3, "B20240122", "f3"),
        ("b", "5", 4, "B20240122", "f4"), ("c", "0", 4, "B20240122", "f4")])
    result = medallion.silver_job(rows, run_folder(spark, "test-lineage"), AS_OF, run_id="R1")
    history = history_store.read_history(spark, result.history_path)
    assert {r._silver_batch_id for r in history.collect()} == {"R1"} and history.where("_silver_processed_at is null").count() == 0
    found = {r.landing_file: tuple(r[2:]) for r in lineage.landed_file_lineage(cleanse.type_sales(rows), history, AS_OF).collect()}
    assert found == {
        "f1": (1, 0, 0, 1, 0), "f2": (1, 0, 0, 0, 0), "f3": (2, 0, 1, 0, Decimal("7.50")), "f4": (2, 1, 1, 0, Decimal("12.50"))}


def test_dimensions_cover_every_key_on_sales(spark):
    fact = spark.createDataFrame([("known",), ("known",), ("lost",), (None,)], "customer_id string")
    master = spark.createDataFrame([("known", "Ann"), ("idle", None)], "customer_id string, customer_name string")
    found = gold.covering_dimension(fact, master, "customer_id", ["customer_name"])
    assert sorted(map(tuple, found.collect())) == [("idle", None, True), ("known", "Ann", True), ("lost", None, False)]


def test_the_published_star_joins_without_loss(spark, sf001):
    landed_sales = read_table(spark, sf001, "sale_landing")
    current = merge.current_rows(medallion.silver_history(landed_sales, AS_OF))
    star = medallion.publish_star(
        current, read_table(spark, sf001, "customer_master"), read_table(spark, sf001, "product_catalog"),
        run_folder(spark, "test-star"), dt.datetime(2025, 7, 1), "R1")
    fact = spark.table("fact_sales")
    assert fact.count() == current.count() and spark.table("dim_date").count() == 4748
    for name, key in (("dim_customer", "customer_id"), ("dim_product", "product_id"), ("dim_region", "region")):
        assert star[name].count() == star[name].select(key).distinct().count()
        assert fact.where(F.col(key).isNotNull()).join(spark.table(name), key).count() == fact.where(F.col(key).isNotNull()).count()
