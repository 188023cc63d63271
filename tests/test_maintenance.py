"""Gold tables refreshed month by month, and a history repaired from a full copy of the source."""

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.operators import cleanse, gold, merge
from ledgerline.plans import maintenance
from ledgerline.sources.tables import run_folder

ROW = "sale_id string, customer_id string, product_id string, sale_date date, quantity int, unit_price decimal(18,4), region string, revenue decimal(28,2)"
BATCHES = {"B20240401": 1, "B20240402": 2, "B20240403": 3, "B20240404": 4}
LOADED = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)


def sale(sale_id, month, quantity, customer="c1"):
    return sale_id, customer, "p1", dt.date(2024, month, 5), quantity, Decimal(2), "NORTH", Decimal(2 * quantity)


def history(spark, rows, last=4):
    """A history from (day of April, sale) pairs."""
    landed = [(*row, dt.datetime(2024, 4, day, tzinfo=dt.timezone.utc)) for day, row in rows if day <= last]
    changes = spark.createDataFrame(landed, ROW + ", _t timestamp")
    return merge.scd2_apply(merge.empty_history(changes.drop("_t")), changes, ["sale_id"])


def files(path):
    return {(f, os.path.getmtime(os.path.join(d, f))) for d, _, names in os.walk(path.removeprefix("file:")) for f in names if f.endswith(".parquet")}


LANDED = [
    (1, sale("a", 1, 1)), (1, sale("b", 2, 1)), (1, sale("c", 3, 1)),
    (2, sale("b", 3, 5)),  # moves from February to March
    (3, sale("a", 1, 1)),  # repeats what is known
    (4, sale("d", 1, 2)),
]


def same_tables(spark, out, versions):
    fact = gold.build_fact(merge.current_rows(versions).select(*cleanse.BUSINESS_COLUMNS))
    stored = maintenance.read_months(spark, f"{out}/fact_sales").select(*gold.FACT_COLUMNS)
    monthly = maintenance.read_months(spark, f"{out}/agg_sales_monthly").select(*gold.MONTHLY_COLUMNS)
    return sorted(stored.collect()) == sorted(fact.collect()) and sorted(monthly.collect()) == sorted(gold.monthly_sales(fact).collect())


def test_each_batch_replaces_only_its_months(spark):
    out = run_folder(spark, "test-refresh")
    replaced = {}
    for batch, day in BATCHES.items():
        versions = history(spark, LANDED, day)
        january = files(f"{out}/fact_sales/_month=202401")
        replaced[batch] = maintenance.refresh_gold_job(versions, [batch], out, LOADED)
        assert same_tables(spark, out, versions)
        if batch == "B20240402":
            assert january == files(f"{out}/fact_sales/_month=202401") != set()
    assert replaced == {"B20240401": ["2024-01", "2024-02", "2024-03"], "B20240402": ["2024-02", "2024-03"], "B20240403": [], "B20240404": ["2024-01"]}
    found = {(r.batch_id, r.year_month): tuple(r)[2:] for r in maintenance.read_refreshes(spark, out).collect()}
    assert len(found) == 6
    assert found["B20240402", "2024-02"] == (0, 1, 0, Decimal("0.00"))
    assert found["B20240402", "2024-03"] == (1, 0, 2, Decimal("12.00"))
    assert found["B20240404", "2024-01"] == (1, 0, 2, Decimal("6.00"))


def test_batches_can_come_together_and_again(spark):
    out, versions = run_folder(spark, "test-refresh"), history(spark, LANDED)
    maintenance.refresh_gold_job(versions, list(BATCHES), out, LOADED)
    before = files(out)
    assert same_tables(spark, out, versions) and maintenance.read_refreshes(spark, out).count() == 6
    assert maintenance.refresh_gold_job(versions, list(BATCHES), out, LOADED) == [] and files(out) == before


def test_a_stopped_refresh_is_run_again(spark, monkeypatch):
    out, versions = run_folder(spark, "test-refresh"), history(spark, LANDED)
    write, calls = maintenance._replace_months, []

    def stops(*args):
        calls.append(args)
        if len(calls) == 2:
            raise KeyboardInterrupt
        write(*args)

    monkeypatch.setattr(maintenance, "_replace_months", stops)
    try:
        maintenance.refresh_gold_job(versions, list(BATCHES), out, LOADED)
    except KeyboardInterrupt:
        pass
    assert maintenance.refresh_gold_job(versions, list(BATCHES), out, LOADED) and same_tables(spark, out, versions)


def test_a_full_copy_repairs_the_history_once(spark):
    old = history(spark, [(1, sale("gone", 1, 1)), (1, sale("same", 1, 1)), (1, sale("changed", 1, 1)), (2, sale("changed", 1, 2))])
    source = spark.createDataFrame([sale("same", 2, 1, "c9"), sale("changed", 1, 3), sale("missed", 1, 4)], ROW)
    out, at = run_folder(spark, "test-repair"), dt.datetime(2024, 4, 9, tzinfo=dt.timezone.utc)
    found = {r.sale_id: tuple(r)[1:] for r in maintenance.reconcile_job(old, source, out, at).collect()}
    assert found == {
        "gone": ("delete", Decimal(2), None), "changed": ("update", Decimal(4), Decimal(6)), "missed": ("insert", None, Decimal(8))}
    repaired = spark.read.parquet(f"{out}/history")
    versions = {(r.sale_id, r.quantity, r._effective_to is None, r._is_current) for r in repaired.collect()}
    assert versions == {
        ("gone", 1, False, False), ("same", 1, True, True), ("changed", 1, False, False), ("changed", 2, False, False),
        ("changed", 3, True, True), ("missed", 4, True, True)}
    assert repaired.where(F.col("_effective_from") == F.lit(at)).count() == 2
    assert maintenance.reconcile_job(repaired, source, f"{out}/again", at).count() == 0
