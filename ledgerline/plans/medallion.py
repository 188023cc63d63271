"""Bronze, silver and gold jobs that write tables, and their building blocks.

The `*_job` functions take explicit input frames and output folders: they are
what a scheduler calls for a new batch or a backfill. The `(spark, data_dir)`
functions run them over the landed sales table, writing under a fresh folder in
the session's shared checkpoint directory, and return the written result read
back.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import batch_day_start, utc_date
from ledgerline.operators import bronze, cleanse, dedup, gold, lineage, merge, quality
from ledgerline.plans.settings import (
    AS_OF, HISTORY_CUTOFF_BATCH, RUN_BATCH, RUN_TS, SAMPLE_BATCH, SOURCE_TABLE,
)
from ledgerline.plans.silver import landing
from ledgerline.sources import landing as landing_zone
from ledgerline.sources.layout import write_clustered, zorder_write
from ledgerline.sources import history_store, sinks
from ledgerline.sources.sinks import append_batches
from ledgerline.sources.tables import read_table, run_folder

LANDING_TABLE = "dbo_sales"
HISTORY_COLUMNS = cleanse.BUSINESS_COLUMNS + merge.SCD_COLUMNS
QUARANTINE_COLUMNS = cleanse.TYPED_COLUMNS + ["_quarantine_reason", "_failed_rules"]


# ---------------------------------------------------------------- bronze


def bronze_ingest_job(landed: DataFrame, out: str, source_table: str = SOURCE_TABLE) -> int:
    """Load landed batches into the bronze table at `out`; return its row count.

    Each delivered batch replaces only its own partition, so replaying one
    neither doubles it nor touches later batches. That a full batch takes the
    place of everything before it is applied when the table is read.

    `landed` is read from the landing zone, whose files hold one batch each. Its rows are
    written where they are read, without a shuffle.
    """
    rows = bronze.bronze_rows(landed, source_table)
    rows.write.partitionBy("_batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(out)
    return read_bronze(landed.sparkSession, out).count()


def read_bronze(spark: SparkSession, path: str) -> DataFrame:
    """Bronze rows from the latest full batch on, with the audit columns last."""
    df = bronze.live_batches(spark.read.parquet(path), "_batch_id", "_load_type")
    business = [c for c in df.columns if c not in bronze.AUDIT_COLUMNS]
    return df.select(*business, *bronze.AUDIT_COLUMNS)


def bronze_as_landed(bronze_df: DataFrame) -> DataFrame:
    """Bronze rows under the landing bookkeeping names the silver stage reads."""
    return bronze_df.withColumnsRenamed({
        "_batch_id": "batch_id", "_source_file": "landing_file", "_load_type": "load_type",
    })


# ---------------------------------------------------------------- silver


def batch_versions(valid: DataFrame, audit: dict[str, Column] | None = None) -> DataFrame:
    """One row per (sale, batch): the batch's newest valid version, stamped with the batch time.

    `audit` adds columns that tell where the row came from.

    Late rows count in the batch where they landed. However often one sale is
    re-sent, the Type 2 walk that follows sees at most one row per sale and
    batch. Rows are dealt by sale alone, so that the walk finds each sale's
    rows together and a first load moves them once.
    """
    per_batch = dedup.latest_by_max(valid.repartition("sale_id"), ["sale_id", "batch_id"], dedup.LATEST_SALE_ORDER_COLUMNS)
    added = [c.alias(name) for name, c in (audit or {}).items()]
    return per_batch.select(*cleanse.BUSINESS_COLUMNS, *added, batch_day_start("batch_id").alias("_t"))


def silver_history(landed: DataFrame, as_of: dt.date, history: DataFrame | None = None) -> DataFrame:
    """Type 2 sales history after merging every landed batch, oldest first, into `history`."""
    valid = cleanse.filter_valid(cleanse.type_sales(landed), as_of)
    changes = batch_versions(valid)
    base = history if history is not None else merge.empty_history(changes.drop("_t"))
    return merge.scd2_apply(base, changes, ["sale_id"])


def write_quarantine(typed: DataFrame, out: str, as_of: dt.date) -> None:
    """Replace the rejects of every batch in `typed` in the table at `out`.

    Writing replaces only partitions that get a row. Each batch therefore also
    leaves one row without a reason, which marks it as processed, so a
    corrected batch that has no rejects any more clears its earlier ones.
    """
    processed = typed.select("batch_id").distinct()
    rejects = cleanse.quarantine_rows(typed, as_of).unionByName(processed, allowMissingColumns=True)
    append_batches(rejects, out, "batch_id", skip_empty=False)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Rejected rows of all batches, without the marks of processed ones."""
    return spark.read.parquet(path).where(F.col("_quarantine_reason").isNotNull()).select(*QUARANTINE_COLUMNS)


@dataclass
class SilverResult:
    history_path: str
    quarantine_path: str
    stage_counts: dict


def silver_job(
    landed: DataFrame, out: str, as_of: dt.date, processed_at: dt.datetime | None = None, run_id: str | None = None
) -> SilverResult:
    """Type, validate, quarantine, deduplicate and merge landed batches.

    Rejects go to `<out>/quarantine`, one partition per batch, so a re-run batch replaces its
    own rejects (`read_quarantine` reads them). New batches are merged into the history at
    `<out>/history` (`read_history` reads it): closed versions are never written again, and
    open ones only in the buckets the batches touch. Batches merged before change nothing.

    Each version keeps the audit columns of the landed row that opened it, and is stamped
    with the time and id of the run that did. The stage counts come from one aggregate over
    the typed rows; versions are counted on the written history.
    """
    spark = landed.sparkSession
    valid = cleanse.is_valid(as_of)
    typed = cleanse.type_sales(landed, keep=("load_type",))
    write_quarantine(typed.drop("load_type"), f"{out}/quarantine", as_of)
    stages = typed.agg(
        F.count("*").alias("typed"), F.count_if(valid).alias("valid"), F.count_if(~valid).alias("quarantined"),
        F.collect_set("batch_id").alias("batches"),
    ).first()
    new = sorted(set(stages["batches"]) - history_store.read_commits(spark, f"{out}/history").batches)
    if new:
        audit = {
            "_ingested_at": batch_day_start("batch_id"), "_batch_id": F.col("batch_id"), "_source_table": F.lit(SOURCE_TABLE),
            "_source_file": F.col("landing_file"), "_load_type": F.col("load_type"),
            "_silver_processed_at": F.lit(processed_at) if processed_at else F.current_timestamp(),
            "_silver_batch_id": F.lit(run_id or new[-1]),
        }
        changes = batch_versions(cleanse.filter_valid(typed, as_of).where(F.col("batch_id").isin(new)), audit)
        history_store.merge_history(changes, f"{out}/history", new[-1], new, ["sale_id"])
    versions = history_store.read_history(spark, f"{out}/history").agg(
        F.count(F.lit(1)).alias("history_versions"), F.count_if("_is_current").alias("current_versions")
    ).first()
    counts = {
        "landed": stages["typed"],
        "bronze": bronze.live_batches(landed.select("batch_id", "load_type")).count(),
        "typed": stages["typed"],
        "valid": stages["valid"],
        "quarantined": stages["quarantined"],
        "history_versions": versions["history_versions"],
        "current_versions": versions["current_versions"],
    }
    return SilverResult(f"{out}/history", f"{out}/quarantine", counts)


# ---------------------------------------------------------------- gold


def gold_job(current: DataFrame, out: str, loaded_at: dt.datetime, batch_id: str, files: int | None = None) -> dict[str, str]:
    """Write fact_sales, agg_sales_monthly and dim_date under `out`, replacing earlier contents.

    The fact is Z-ordered on (sale_date, region), the aggregate clustered on
    (year_month, region) and the calendar on date_key, so readers filtering on
    those columns skip files. The fact gets `files` files, by default one for
    each shuffle partition of the session, so that the write grows with it.
    """
    spark = current.sparkSession
    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    fact = gold.stamp(gold.build_fact(current.select(*cleanse.BUSINESS_COLUMNS)), loaded_at, batch_id)
    paths = {name: f"{out}/{name}" for name in ("fact_sales", "agg_sales_monthly", "dim_date")}
    zorder_write(fact, ["sale_date", "region"], paths["fact_sales"], files=files)
    monthly = gold.stamp(gold.monthly_sales(spark.read.parquet(paths["fact_sales"])), loaded_at, batch_id)
    write_clustered(monthly, ["year_month", "region"], paths["agg_sales_monthly"])
    write_clustered(gold.build_dim_date(spark), ["date_key"], paths["dim_date"])
    return paths


# ---------------------------------------------------------------- counts


def layer_counts(landed: DataFrame, as_of: dt.date, source_table: str = SOURCE_TABLE) -> DataFrame:
    """Rows held by each medallion stage, from one pass over the typed rows.

    Typing keeps one row per landed row, validation splits them, dedup keeps
    one row per distinct valid sale id and the fact is a projection of the
    dedup result; bronze keeps the batches from the latest full one on. Each
    stage is therefore one conditional count in a single aggregate.
    """
    latest_full = landed.where(F.col("load_type") == "full").agg(F.max("batch_id")).scalar()
    valid = cleanse.is_valid(as_of)
    live = F.coalesce(F.col("batch_id") >= latest_full, F.lit(True))
    counts = cleanse.type_sales(landed).agg(
        F.count("*").alias("landed"),
        F.count_if(live).alias("bronze"),
        F.count("*").alias("typed"),
        F.count_if(valid).alias("valid"),
        F.count_if(~valid).alias("quarantined"),
        F.count_distinct(F.when(valid, F.col("sale_id"))).alias("deduplicated"),
    ).withColumn("gold", F.col("deduplicated"))
    stages = ["landed", "bronze", "typed", "valid", "quarantined", "deduplicated", "gold"]
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).cast("long").alias("row_count")) for s in stages
    ])).alias("c")).select("c.*")


# ---------------------------------------------------------------- query runners


def _landing_zone(spark: SparkSession, data_dir: str, folder: str) -> str:
    root = f"{folder}/landing"
    landing_zone.write_landing_batches(landing(spark, data_dir), root, LANDING_TABLE)
    return root


def add_audit_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One landed batch stamped with the bronze audit columns at the run time."""
    batch = landing(spark, data_dir).where(F.col("batch_id") == SAMPLE_BATCH)
    return bronze.add_audit_columns(
        batch, F.lit(RUN_TS), F.lit(SAMPLE_BATCH), SOURCE_TABLE, F.col("landing_file"), F.col("load_type")
    )


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """One batch read back from its landing folder with its landed schema."""
    root = _landing_zone(spark, data_dir, run_folder(spark, "read_landing"))
    return landing_zone.read_landing(spark, root, LANDING_TABLE, SAMPLE_BATCH)


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed batches loaded into bronze; the bronze table read back."""
    folder = run_folder(spark, "bronze_ingest")
    root = _landing_zone(spark, data_dir, folder)
    bronze_ingest_job(landing_zone.read_landing_all(spark, root, LANDING_TABLE), f"{folder}/bronze")
    return read_bronze(spark, f"{folder}/bronze")


def silver_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver history after every landed batch, read back from its table."""
    folder = run_folder(spark, "silver_transform")
    result = silver_job(landing(spark, data_dir), folder, AS_OF)
    return history_store.read_history(spark, result.history_path).select(*HISTORY_COLUMNS)


def _history_and_source(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    landed = landing(spark, data_dir)
    early = landed.where(F.col("batch_id") <= HISTORY_CUTOFF_BATCH)
    late = landed.where(F.col("batch_id") > HISTORY_CUTOFF_BATCH)
    history = silver_history(early, AS_OF)
    source = dedup.dedup_sales(cleanse.filter_valid(cleanse.type_sales(late), AS_OF))
    return history, source


def scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later batches merged as one source into the history of earlier ones."""
    history, source = _history_and_source(spark, data_dir)
    # The source comes out of the dedup, one row per sale_id by construction.
    return merge.scd2_merge(history, source, ["sale_id"], RUN_TS, check_unique=False).select(*HISTORY_COLUMNS)


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming rows that must open a new version."""
    history, source = _history_and_source(spark, data_dir)
    return merge.changed_rows(history, source, ["sale_id"])


def current_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every sale in the full silver history."""
    history = silver_history(landing(spark, data_dir), AS_OF)
    return merge.current_rows(history).select(*cleanse.BUSINESS_COLUMNS, "_effective_from")


def upsert_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Later batches upserted by sale_id into a table built from earlier ones, applied twice."""
    landed = landing(spark, data_dir)
    valid = cleanse.filter_valid(cleanse.type_sales(landed), AS_OF)
    target = dedup.dedup_sales(valid.where(F.col("batch_id") <= HISTORY_CUTOFF_BATCH))
    source = dedup.dedup_sales(valid.where(F.col("batch_id") > HISTORY_CUTOFF_BATCH))
    folder = run_folder(spark, "upsert_by_key")
    target.write.mode("overwrite").parquet(f"{folder}/v0")
    # The source comes out of the dedup, one row per sale_id by construction.
    once = merge.upsert(spark.read.parquet(f"{folder}/v0"), source, ["sale_id"], check_unique=False)
    once.write.mode("overwrite").parquet(f"{folder}/v1")
    twice = merge.upsert(spark.read.parquet(f"{folder}/v1"), source, ["sale_id"], check_unique=False)
    twice.write.mode("overwrite").parquet(f"{folder}/v2")
    return spark.read.parquet(f"{folder}/v2").select(*cleanse.BUSINESS_COLUMNS)


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold fact built from the current silver versions, read back from its table."""
    folder = run_folder(spark, "gold_build")
    silver = silver_job(landing(spark, data_dir), f"{folder}/silver", AS_OF)
    current = merge.current_rows(history_store.read_history(spark, silver.history_path))
    paths = gold_job(current, f"{folder}/gold", RUN_TS, RUN_BATCH)
    return spark.read.parquet(paths["fact_sales"]).select(
        *gold.FACT_COLUMNS, "_gold_loaded_at", "_batch_id"
    )


def medallion_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing to bronze to silver to gold; returns the monthly gold aggregate."""
    folder = run_folder(spark, "medallion_refresh")
    root = _landing_zone(spark, data_dir, folder)
    bronze_ingest_job(landing_zone.read_landing_all(spark, root, LANDING_TABLE), f"{folder}/bronze")
    bronze_df = bronze_as_landed(read_bronze(spark, f"{folder}/bronze"))
    silver = silver_job(bronze_df, f"{folder}/silver", AS_OF)
    current = merge.current_rows(history_store.read_history(spark, silver.history_path))
    paths = gold_job(current, f"{folder}/gold", RUN_TS, RUN_BATCH)
    return spark.read.parquet(paths["agg_sales_monthly"]).select(*gold.MONTHLY_COLUMNS)


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows held by each medallion stage for all landed sales."""
    return layer_counts(landing(spark, data_dir), AS_OF)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five checks over current silver versions, written as the report table."""
    folder = run_folder(spark, "quality_report")
    current = merge.current_rows(silver_history(landing(spark, data_dir), AS_OF))
    report = quality.quality_report(current, read_table(spark, data_dir, "customer_master"), AS_OF)
    report.coalesce(1).write.mode("overwrite").parquet(f"{folder}/quality_report")
    return spark.read.parquet(f"{folder}/quality_report").orderBy(F.col("result").desc(), "check_name")


def overwrite_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales written over a table named silver_sales_typed and read back by name."""
    folder = run_folder(spark, "overwrite_table")
    typed = cleanse.type_sales(landing(spark, data_dir))
    return sinks.overwrite_table(typed, "silver_sales_typed", f"{folder}/silver_sales_typed")


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined rows appended batch by batch, the last batch appended twice."""
    folder = run_folder(spark, "append_table")
    out = f"{folder}/quarantine"
    rejects = cleanse.quarantine_rows(cleanse.type_sales(landing(spark, data_dir)), AS_OF)
    # Stage the rejects once, partitioned by batch, so each append reads only its own batch.
    staged = f"{folder}/staged"
    rejects.hint("rebalance", "batch_id").write.mode("overwrite").partitionBy("batch_id").parquet(staged)
    staged_rows = spark.read.parquet(staged)
    # One row per batch that has rejects: the loop runs over batch ids, not rows.
    with_rejects = [r.batch_id for r in staged_rows.select("batch_id").distinct().orderBy("batch_id").collect()]
    for b in with_rejects + with_rejects[-1:]:
        batch = staged_rows.where(F.col("batch_id") == b)
        append_batches(batch, out, "batch_id", skip_empty=False)
    return spark.read.parquet(out).select(*QUARANTINE_COLUMNS)


def bronze_stream_ingest(spark: SparkSession, data_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Landed sales files streamed into bronze, the stream restarted once, the sink read back."""
    from ledgerline.streaming.bronze_stream import read_bronze_stream, run_bronze_stream

    folder = run_folder(spark, "bronze_stream_ingest")
    root = _landing_zone(spark, data_dir, folder)
    landed_dir = f"{root}/{LANDING_TABLE}"
    schema = landing(spark, data_dir).schema
    sink = f"{folder}/bronze"
    for _ in range(2):
        run_bronze_stream(spark, landed_dir, schema, sink, SOURCE_TABLE, max_files_per_trigger)
    return read_bronze_stream(spark, sink)


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale month's revenue as known at every later month start."""
    result = silver_job(landing(spark, data_dir), run_folder(spark, "revenue_restatement"), AS_OF)
    return lineage.revenue_restatement(history_store.read_history(spark, result.history_path))


def landed_file_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, rejects and open and closed versions of every landed file; bronze and silver registered by name."""
    folder = run_folder(spark, "landed_file_lineage")
    landed = landing(spark, data_dir)
    sinks.overwrite_table(bronze.bronze_rows(landed, SOURCE_TABLE), "bronze_sales", f"{folder}/bronze_sales")
    result = silver_job(landed, f"{folder}/silver", AS_OF, RUN_TS, RUN_BATCH)
    history = history_store.read_history(spark, result.history_path)
    silver = sinks.overwrite_table(history, "silver_sales", f"{folder}/silver_sales")
    return lineage.landed_file_lineage(cleanse.type_sales(landed), silver, AS_OF)


def quarantine_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose newest landed row was rejected, and what the fact shows for them."""
    return lineage.quarantine_follow_up(cleanse.type_sales(landing(spark, data_dir)), AS_OF)


def publish_star(
    current: DataFrame, customers: DataFrame, products: DataFrame, out: str, loaded_at: dt.datetime, batch_id: str
) -> dict[str, DataFrame]:
    """Write and register the sales fact and dimensions that cover every key on it, each replacing its earlier contents."""
    spark = current.sparkSession
    fact = gold.stamp(gold.build_fact(current.select(*cleanse.BUSINESS_COLUMNS)), loaded_at, batch_id)
    tables = {"fact_sales": sinks.overwrite_table(fact, "fact_sales", f"{out}/fact_sales")}
    fact = tables["fact_sales"]
    dated = customers.withColumn("created_at", utc_date("created_at"))
    dimensions = {
        "dim_customer": gold.covering_dimension(fact, dated, "customer_id", ["customer_name", "segment", "region", "created_at"]),
        "dim_product": gold.covering_dimension(fact, products, "product_id", ["product_name", "category", "list_price", "is_active"]),
        "dim_region": fact.select("region").distinct(),
        "dim_date": gold.build_dim_date(spark),
    }
    return tables | {name: sinks.overwrite_table(df, name, f"{out}/{name}") for name, df in dimensions.items()}


def star_schema_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reporting star written and registered by name; returns the customer dimension."""
    folder = run_folder(spark, "star_schema_publish")
    silver = silver_job(landing(spark, data_dir), f"{folder}/silver", AS_OF)
    current = merge.current_rows(history_store.read_history(spark, silver.history_path))
    return publish_star(
        current, read_table(spark, data_dir, "customer_master"), read_table(spark, data_dir, "product_catalog"),
        f"{folder}/gold", RUN_TS, RUN_BATCH,
    )["dim_customer"]
