"""A Type 2 history on plain Parquet files that a small batch doesn't rewrite.

Closed versions never change again, so they are only ever added. Open versions lie in
buckets by key, and a batch writes anew only the buckets that hold one of its keys. Nothing
is overwritten or removed: each merge adds files under its own name, and one commit row,
written last, makes them count. A reader takes every bucket's open versions from its latest
commit. A merge that was stopped has no commit, so its files are ignored until it runs again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ledgerline.operators import merge

BUCKETS = 16
COMMIT_SCHEMA = "number int, name string, batches array<string>, touched array<int>, buckets int"
PARTITIONS = ["_open", "_bucket", "_merge"]


@dataclass
class Commits:
    """What the commit rows of a store say, in one place: a few values for each merge."""

    count: int = 0
    buckets: int | None = None
    names: list[str] = field(default_factory=list)
    batches: set[str] = field(default_factory=set)
    latest: dict[int, str] = field(default_factory=dict)


def read_commits(spark: SparkSession, path: str) -> Commits:
    """The state of the store at `path`; a store that doesn't exist yet has no commits."""
    found = Commits()
    try:
        rows = spark.read.schema(COMMIT_SCHEMA).parquet(f"{path}/commits").orderBy("number").collect()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return found
    for row in rows:
        found.count, found.buckets = row.number, row.buckets
        found.names.append(row.name)
        found.batches.update(row.batches)
        found.latest.update(dict.fromkeys(row.touched, row.name))
    return found


def _open_versions(versions: DataFrame, commits: Commits, buckets: Sequence[int]) -> DataFrame:
    places = [f"{b}/{commits.latest[b]}" for b in buckets if b in commits.latest]
    return versions.where(F.col("_open") & F.concat_ws("/", "_bucket", "_merge").isin(places))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Every version in the store, open and closed; only files that count are read."""
    commits = read_commits(spark, path)
    versions = spark.read.parquet(f"{path}/versions")
    closed = versions.where(~F.col("_open") & F.col("_merge").isin(commits.names))
    return _open_versions(versions, commits, list(commits.latest)).unionByName(closed).drop(*PARTITIONS)


def commit(spark: SparkSession, path: str, row: tuple) -> None:
    """Make a merge's files count."""
    spark.createDataFrame([row], COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def merge_history(
    changes: DataFrame, path: str, name: str, batches: Sequence[str], keys: Sequence[str],
    tracked: Sequence[str] = merge.DEFAULT_TRACKED, time_col: str = "_t", buckets: int = BUCKETS,
) -> bool:
    """Merge time-stamped rows of new batches into the store at `path`; return whether it did.

    `changes` is as for `merge.scd2_apply`. `name` is this merge's own, and `batches` are the
    batches it covers; if all of them are committed already, nothing happens. `buckets` holds
    for a new store and should let one bucket's open versions fit a few tasks.
    """
    spark = changes.sparkSession
    commits = read_commits(spark, path)
    if set(batches) <= commits.batches:
        return False
    buckets = commits.buckets or buckets
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    touched = sorted(r[0] for r in changes.select(bucket).distinct().collect())
    if commits.count:
        versions = spark.read.parquet(f"{path}/versions")
        history = _open_versions(versions, commits, touched).drop(*PARTITIONS)
    else:
        history = merge.empty_history(changes.drop(time_col))
    merged = merge.scd2_apply(history, changes, keys, tracked, time_col)
    is_open = F.col("_is_current")
    rows = merged.withColumns({"_open": is_open, "_bucket": F.when(is_open, bucket).otherwise(-1), "_merge": F.lit(name)})
    # The first load is large and is written where its rows lie; later ones are small and would leave many tiny files.
    if commits.count:
        rows = rows.hint("rebalance", "_open", "_bucket")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*PARTITIONS).parquet(f"{path}/versions")
    commit(spark, path, (commits.count + 1, name, sorted(batches), touched, buckets))
    return True
