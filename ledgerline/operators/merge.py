"""Upserts and Type 2 history as DataFrame-to-DataFrame merges.

Parquet tables cannot be updated in place, so every merge returns the whole
new state for the caller to write to a new location. The Type 2 merge is
set-based: any number of incoming versions per key (one per batch) are merged
in one pass with one shuffle on the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCD_COLUMNS = ["_effective_from", "_effective_to", "_is_current"]
DEFAULT_TRACKED = ("quantity", "revenue")


def require_unique(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Raise if any non-NULL key occurs more than once (one aggregate job over the keys)."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    repeated = df.where(~any_null).groupBy(*keys).count().where(F.col("count") > 1)
    sample = repeated.select(*keys).limit(5).collect()
    if sample:
        raise ValueError(f"{what} repeats keys {list(keys)}, for example {[tuple(r) for r in sample]}")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], check_unique: bool = True) -> DataFrame:
    """Replace target rows whose key is in `source`, insert the rest, delete nothing.

    `source` must be unique on `keys`; with `check_unique` a repeated key
    raises instead of inserting duplicates. NULL keys never match, so a
    NULL-keyed target row is kept. Applying the same source twice gives the
    same table.
    """
    if check_unique:
        require_unique(source, keys)
    return target.join(source.select(*keys).distinct(), list(keys), "left_anti").unionByName(source)


def current_rows(history: DataFrame) -> DataFrame:
    """Open versions of a Type 2 history; the complement is the expired history."""
    return history.where(F.col("_is_current"))


def expired_rows(history: DataFrame) -> DataFrame:
    """Closed versions of a Type 2 history."""
    return history.where(~F.col("_is_current"))


def _differs(tracked: Sequence[str], other: dict[str, Column]) -> Column:
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(c).eqNullSafe(other[c])
    return cond


def changed_rows(
    history: DataFrame, source: DataFrame, keys: Sequence[str], tracked: Sequence[str] = DEFAULT_TRACKED
) -> DataFrame:
    """Source rows whose key has an open version with a different tracked value.

    NULL equals NULL and differs from any value. New keys and changes of
    untracked columns are not returned.
    """
    cur = current_rows(history).select(*keys, *[F.col(c).alias(f"_cur_{c}") for c in tracked])
    cond = [source[k] == cur[k] for k in keys]
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~source[c].eqNullSafe(cur[f"_cur_{c}"])
    return source.join(cur, [*cond, differs], "left_semi")


def scd2_apply(
    history: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    tracked: Sequence[str] = DEFAULT_TRACKED,
    time_col: str = "_t",
) -> DataFrame:
    """Merge time-stamped incoming rows into a Type 2 history.

    `changes` holds the business columns plus `time_col`, at most one row per
    key and time. Walking each key's rows in time order, a row opens a new
    version when its tracked values differ from the row before it (the open
    version always carries the values of the latest row seen), so the whole
    walk is one `lag` over a window partitioned by the key. A version closes
    at the time the next one opens. Rows not later than the key's open version
    are ignored, which makes a replayed batch change nothing.

    Only open versions and incoming rows are shuffled; expired versions pass
    through untouched.
    """
    business = [c for c in history.columns if c not in SCD_COLUMNS]
    expired = expired_rows(history)
    opened = current_rows(history).select(
        *business, F.col("_effective_from").alias(time_col), F.lit(True).alias("_existing")
    )
    incoming = changes.select(*business, time_col, F.lit(False).alias("_existing"))
    by_key = Window.partitionBy(*keys)
    in_order = by_key.orderBy(time_col)
    seq = (
        opened.unionByName(incoming)
        .withColumn("_open_from", F.max(F.when(F.col("_existing"), F.col(time_col))).over(by_key))
        .where(F.col("_existing") | F.col("_open_from").isNull() | (F.col(time_col) > F.col("_open_from")))
    )
    prev = {c: F.lag(c).over(in_order) for c in tracked}
    first = F.lag(time_col).over(in_order).isNull()
    versions = (
        seq.withColumn("_opens", F.col("_existing") | first | _differs(tracked, prev))
        .where(F.col("_opens"))
        .withColumn("_effective_to", F.lead(time_col).over(in_order))
        .select(
            *business,
            F.col(time_col).alias("_effective_from"),
            "_effective_to",
            F.col("_effective_to").isNull().alias("_is_current"),
        )
    )
    return expired.select(*business, *SCD_COLUMNS).unionByName(versions)


def empty_history(template: DataFrame) -> DataFrame:
    """An empty Type 2 history with `template`'s business columns."""
    return template.where(F.lit(False)).select(
        *template.columns,
        F.lit(None).cast("timestamp").alias("_effective_from"),
        F.lit(None).cast("timestamp").alias("_effective_to"),
        F.lit(None).cast("boolean").alias("_is_current"),
    )


def scd2_merge(
    history: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    ts,
    tracked: Sequence[str] = DEFAULT_TRACKED,
    check_unique: bool = True,
) -> DataFrame:
    """Merge one batch (unique on `keys`) into a history at time `ts`.

    Two source rows for one key would open two versions at the same instant,
    so with `check_unique` a repeated key raises.
    """
    if check_unique:
        require_unique(source, keys)
    return scd2_apply(history, source.withColumn("_t", F.lit(ts)), keys, tracked)


def compare_with_source(
    history: DataFrame, source: DataFrame, keys: Sequence[str], tracked: Sequence[str] = DEFAULT_TRACKED
) -> DataFrame:
    """Each key's open version beside its row in a full copy of the source, and the action that brings them together.

    `old` is the version and `new` the source's row, unique on `keys`. `action` is delete for a
    version the source no longer has, insert for a row without an open version, update where a
    tracked value differs, and NULL where they agree. Columns that only the history has are NULL
    in `new`.
    """
    business = [f for f in history.schema if f.name not in SCD_COLUMNS]
    row = [(F.col(f.name) if f.name in source.columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in business]
    old = current_rows(history).select(*keys, F.struct(*history.columns).alias("old"))
    new = source.select(*keys, F.struct(*row).alias("new"))
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}"))
    action = F.when(F.col("new").isNull(), "delete").when(F.col("old").isNull(), "insert").when(differs, "update")
    return old.join(new, list(keys), "full_outer").select(*keys, "old", "new", action.alias("action"))


def repaired_history(history: DataFrame, compared: DataFrame, ts) -> DataFrame:
    """The history after the actions of `compare_with_source`, all at time `ts`.

    Deleted and updated versions close, inserted and updated rows open new ones. Versions closed
    earlier pass through untouched.
    """
    business = [c for c in history.columns if c not in SCD_COLUMNS]
    closes = F.coalesce(F.col("action").isin("delete", "update"), F.lit(False))

    def version(row: str, start: Column, end: Column, is_open: Column) -> Column:
        values = [F.col(f"{row}.{c}").alias(c) for c in business]
        return F.struct(*values, start.alias("_effective_from"), end.alias("_effective_to"), is_open.alias("_is_current"))

    at, never = F.lit(ts).cast("timestamp"), F.lit(None).cast("timestamp")
    kept = F.when(F.col("old").isNotNull(), version("old", F.col("old._effective_from"), F.when(closes, at), ~closes))
    opened = F.when(F.col("action").isin("insert", "update"), version("new", at, never, F.lit(True)))
    versions = compared.select(F.inline(F.array_compact(F.array(kept, opened))))
    return expired_rows(history).select(*business, *SCD_COLUMNS).unionByName(versions)
