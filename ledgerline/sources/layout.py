"""Physical layout jobs: compaction, Z-order clustering and range/hash partitioned copies.

Each writes to a new location the caller supplies and never touches the
source files. They change how rows are stored, never which rows exist.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampType

from ledgerline.operators.ranking import slice_bounds

Z_BITS = 16
TEXT_SLICES = 64


def compact(df: DataFrame, out: str, files: int, fmt: str = "parquet") -> str:
    """The rows of a stored table in at most `files` files.

    Each file takes over whole parts of the scan, so no row is shuffled and a task reads its share as it is stored.
    """
    df.coalesce(files).write.mode("overwrite").format(fmt).save(out)
    return out


def write_clustered(df: DataFrame, cols: Sequence[str], out: str, files: int = 1, fmt: str = "parquet") -> str:
    """Replace `out` with the rows range-partitioned and sorted on `cols` into `files` files.

    Suited to small tables such as aggregates and calendars, whose readers
    filter on `cols` and can then skip files and row groups by their ranges.
    """
    df.repartitionByRange(files, *cols).sortWithinPartitions(*cols).write.mode("overwrite").format(fmt).save(out)
    return out


def _ordinal(df: DataFrame, col: str) -> Column:
    """An order-preserving number for `col`.

    Dates, timestamps and numbers map through their natural order; strings map
    to the number of cut points not above them. The cut points are found once
    among the distinct values, so numbering the rows needs no join.
    """
    dtype = df.schema[col].dataType
    if isinstance(dtype, DateType):
        return F.unix_date(F.col(col)).cast("double")
    if isinstance(dtype, TimestampType):
        return F.unix_micros(F.col(col)).cast("double")
    if isinstance(dtype, NumericType):
        return F.col(col).cast("double")
    if isinstance(dtype, StringType):
        values = df.select(col).where(F.col(col).isNotNull()).distinct()
        return range_id(F.col(col), slice_bounds(values, col, TEXT_SLICES)).cast("double")
    raise TypeError(f"cannot cluster on {col} of type {dtype}")


def z_value(df: DataFrame, cols: Sequence[str], bits: int = Z_BITS) -> DataFrame:
    """Add `_z`: the bits of each column's scaled ordinal interleaved, first column highest.

    Each ordinal is scaled to `bits` bits between its minimum and maximum
    (one global aggregate, two numbers per column brought to the driver), so
    the dimensions weigh equally.
    """
    ordinals = []
    for c in cols:
        df = df.withColumn(f"_zo_{c}", _ordinal(df, c))
        ordinals.append(f"_zo_{c}")
    # One pass for every column's range; the bounds come back as numbers.
    bounds = df.agg(
        *[F.min(o).alias(f"{o}_lo") for o in ordinals], *[F.max(o).alias(f"{o}_hi") for o in ordinals]
    ).first()
    top = (1 << bits) - 1
    scaled = {}
    for o in ordinals:
        lo = bounds[f"{o}_lo"] if bounds[f"{o}_lo"] is not None else 0.0
        hi = bounds[f"{o}_hi"] if bounds[f"{o}_hi"] is not None else 0.0
        span = max(hi - lo, 1.0)
        scaled[o] = F.coalesce(F.floor((F.col(o) - F.lit(lo)) / F.lit(span) * top), F.lit(0)).cast("long")
    df = df.withColumns({f"{o}_s": scaled[o] for o in ordinals})
    z = F.lit(0).cast("long")
    k = len(ordinals)
    for bit in range(bits):
        for i, o in enumerate(ordinals):
            shift_to = bit * k + (k - 1 - i)
            z = z.bitwiseOR(F.shiftleft(F.shiftright(F.col(f"{o}_s"), bit).bitwiseAND(1), shift_to))
    helper = [c for c in df.columns if c.startswith("_zo_")]
    return df.withColumn("_z", z).drop(*helper)


def zorder_write(df: DataFrame, cols: Sequence[str], out: str, files: int, fmt: str = "parquet") -> str:
    """Cluster rows on `cols` by Z-order into `files` files with narrow value ranges.

    Rows are range-partitioned on the interleaved key and sorted within each
    file, so nearby combinations of the columns share files and min/max
    statistics let readers skip files.
    """
    columns = df.columns
    z = z_value(df, cols)
    (
        z.repartitionByRange(files, "_z")
        .sortWithinPartitions("_z")
        .select(*columns)
        .write.mode("overwrite")
        .format(fmt)
        .save(out)
    )
    return out


def range_id(value: Column, bounds: Sequence) -> Column:
    """Number of bounds `<=` value: each bound opens the range to its right."""
    rid = F.lit(0)
    for b in bounds:
        rid = rid + F.when(value >= F.lit(b), 1).otherwise(0)
    return rid.cast("int")


def partitioned_copy(
    df: DataFrame,
    range_col: Column,
    bounds: Sequence[int],
    hash_col: str,
    buckets: int,
    name: str,
    out: str,
    range_name: str = "year",
) -> DataFrame:
    """Copy rows into range partitions and hash buckets, registered as table `name`.

    `range_name` holds the ranged value and `range_id` its range; files are
    partitioned by `range_id` and bucketed on `hash_col`, so joins and
    aggregates on `hash_col` against other tables bucketed the same way need
    no shuffle. Returns the copy read back through its name.
    """
    spark = df.sparkSession
    rows = df.withColumn(range_name, range_col).withColumn("range_id", range_id(F.col(range_name), bounds))
    # Spark's bucket of a row is pmod(hash(col), buckets); shuffling on (range, bucket) first
    # gives each bucket of each range one file instead of one per input task. Rebalancing
    # splits a pair that holds a large share of the rows over several tasks and files.
    bucket = F.pmod(F.hash(F.col(hash_col)), F.lit(buckets))
    (
        rows.withColumn("_bucket", bucket).hint("rebalance", "range_id", "_bucket").drop("_bucket")
        .write.mode("overwrite")
        .partitionBy("range_id")
        .bucketBy(buckets, hash_col)
        .sortBy(hash_col)
        .option("path", out)
        .saveAsTable(name)
    )
    return spark.table(name).select(*rows.columns)
