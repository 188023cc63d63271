"""Type 2 history and upserts: hand-built cases, replay, and a per-batch brute force."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import merge

SCHEMA = "sale_id string, quantity int, revenue decimal(28,2), region string, _t timestamp"
T = [dt.datetime(2024, 1, d) for d in range(1, 9)]


def changes(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def history_of(spark, rows):
    ch = changes(spark, rows)
    return merge.scd2_apply(merge.empty_history(ch.drop("_t")), ch, ["sale_id"])


def none_last(t):
    return tuple((x is None, x) for x in t)


def as_tuples(df):
    return sorted(
        ((r.sale_id, r.quantity, r.region, r._effective_from, r._effective_to, r._is_current) for r in df.collect()),
        key=none_last,
    )


def test_change_opens_and_closes_versions(spark):
    h = history_of(spark, [
        ("A", 1, Decimal("1.00"), "N", T[0]),
        ("A", 2, Decimal("2.00"), "N", T[1]),
        ("A", 2, Decimal("2.00"), "S", T[2]),
    ])
    assert as_tuples(h) == [
        ("A", 1, "N", T[0], T[1], False),
        ("A", 2, "N", T[1], None, True),
    ]


def test_untracked_change_and_absent_key_keep_version(spark):
    h = history_of(spark, [("A", 1, Decimal("1.00"), "N", T[0]), ("B", 1, Decimal("1.00"), "N", T[0])])
    src = spark.createDataFrame([("A", 1, Decimal("1.00"), "WEST")], "sale_id string, quantity int, revenue decimal(28,2), region string")
    merged = merge.scd2_merge(h, src, ["sale_id"], T[3])
    assert as_tuples(merged) == [("A", 1, "N", T[0], None, True), ("B", 1, "N", T[0], None, True)]


def test_merge_replay_changes_nothing(spark):
    h = history_of(spark, [("A", 1, Decimal("1.00"), "N", T[0])])
    src = spark.createDataFrame(
        [("A", 5, Decimal("5.00"), "N"), ("C", 1, Decimal("1.00"), "E")],
        "sale_id string, quantity int, revenue decimal(28,2), region string",
    )
    once = merge.scd2_merge(h, src, ["sale_id"], T[4])
    once_rows = as_tuples(once)
    twice = merge.scd2_merge(spark.createDataFrame(once.collect(), once.schema), src, ["sale_id"], T[4])
    assert as_tuples(twice) == once_rows
    assert sum(1 for r in once_rows if r[5]) == 2


def test_changed_rows_null_equals_null(spark):
    h = history_of(spark, [("A", None, Decimal("1.00"), "N", T[0]), ("B", 1, Decimal("1.00"), "N", T[0])])
    src = spark.createDataFrame(
        [("A", None, Decimal("1.00"), "X"), ("B", None, Decimal("1.00"), "N"), ("Z", 1, Decimal("1.00"), "N")],
        "sale_id string, quantity int, revenue decimal(28,2), region string",
    )
    assert [r.sale_id for r in merge.changed_rows(h, src, ["sale_id"]).collect()] == ["B"]


def brute_force(rows):
    """Merge batch after batch the way a nightly job would, one key at a time."""
    versions = {}
    for t in sorted({r[4] for r in rows}):
        for sale, q, rev, region, tt in rows:
            if tt != t:
                continue
            vs = versions.setdefault(sale, [])
            open_v = vs[-1] if vs else None
            if open_v is None or (open_v[1], open_v[2]) != (q, rev):
                if open_v is not None:
                    open_v[5] = t
                vs.append([sale, q, rev, region, t, None])
    return sorted(((v[0], v[1], v[3], v[4], v[5], v[5] is None) for vs in versions.values() for v in vs), key=none_last)


def test_set_based_history_equals_batch_by_batch_merge(spark):
    rnd = random.Random(7)
    rows = []
    for key in range(60):
        for t in rnd.sample(T, rnd.randint(1, len(T))):
            q = rnd.choice([1, 2, None])
            rows.append((f"K{key}", q, Decimal(str(rnd.choice([1, 2]))) if q else None, rnd.choice("NS"), t))
    assert as_tuples(history_of(spark, rows)) == brute_force(rows)


def test_upsert_replaces_inserts_and_is_idempotent(spark):
    schema = "sale_id string, quantity int"
    target = spark.createDataFrame([("a", 1), ("b", 1), (None, 7)], schema)
    source = spark.createDataFrame([("b", 2), ("c", 3)], schema)
    once = merge.upsert(target, source, ["sale_id"])
    twice = merge.upsert(spark.createDataFrame(once.collect(), schema), source, ["sale_id"])
    expected = [(None, 7), ("a", 1), ("b", 2), ("c", 3)]
    def key(r):
        return (r[0] or "", r[1])

    assert sorted(map(tuple, once.collect()), key=key) == sorted(expected, key=key)
    assert sorted(map(tuple, twice.collect()), key=key) == sorted(expected, key=key)


def test_history_has_one_open_version_and_no_gaps(spark, sf001):
    from ledgerline.plans.medallion import silver_history
    from ledgerline.plans.settings import AS_OF
    from ledgerline.plans.silver import landing

    h = silver_history(landing(spark, sf001), AS_OF)
    assert h.groupBy("sale_id").agg(F.count_if("_is_current").alias("n")).where("n <> 1").count() == 0
    nxt = h.alias("a").join(
        h.alias("b"), (F.col("a.sale_id") == F.col("b.sale_id")) & (F.col("a._effective_to") == F.col("b._effective_from"))
    )
    assert nxt.count() == h.where(~F.col("_is_current")).count()


def test_batches_merged_in_groups_equal_one_backfill(spark, sf001):
    from ledgerline.plans.medallion import silver_history
    from ledgerline.plans.settings import AS_OF
    from ledgerline.plans.silver import landing

    landed = landing(spark, sf001)
    batches = sorted(r.batch_id for r in landed.select("batch_id").distinct().collect())
    cuts = [batches[len(batches) // 3], batches[2 * len(batches) // 3]]
    groups = [
        landed.where(F.col("batch_id") < cuts[0]),
        landed.where((F.col("batch_id") >= cuts[0]) & (F.col("batch_id") < cuts[1])),
        landed.where(F.col("batch_id") >= cuts[1]),
    ]

    def materialize(df):
        return spark.createDataFrame(df.collect(), df.schema)

    history = None
    for g in groups:
        history = materialize(silver_history(g, AS_OF, history))
    backfill = silver_history(landed, AS_OF)
    cols = backfill.columns
    assert history.select(*cols).exceptAll(backfill).isEmpty()
    assert backfill.exceptAll(history.select(*cols)).isEmpty()
    replayed = silver_history(groups[1], AS_OF, history)
    assert replayed.select(*cols).exceptAll(history.select(*cols)).isEmpty()
    assert history.select(*cols).exceptAll(replayed.select(*cols)).isEmpty()


def test_merges_reject_a_source_with_repeated_keys(spark):
    import pytest

    h = history_of(spark, [("A", 1, Decimal("1.00"), "N", T[0])])
    src = spark.createDataFrame(
        [("A", 2, Decimal("2.00"), "N"), ("A", 3, Decimal("3.00"), "N"), (None, 1, Decimal("1.00"), "N"),
         (None, 1, Decimal("1.00"), "N")],
        "sale_id string, quantity int, revenue decimal(28,2), region string",
    )
    with pytest.raises(ValueError, match="repeats keys"):
        merge.scd2_merge(h, src, ["sale_id"], T[4])
    with pytest.raises(ValueError, match="repeats keys"):
        merge.upsert(src, src, ["sale_id"])
    ok = src.where("sale_id IS NULL OR quantity = 2")
    # NULL keys are not checked and never match: two kept target rows plus three source rows.
    assert merge.upsert(ok, ok, ["sale_id"]).count() == 5
