"""Dense ranks, over all rows or within groups, without funnelling a large group through one task."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

SAMPLES_PER_SLICE = 64


def slice_bounds(values: DataFrame, col: str, slices: int) -> list:
    """`slices - 1` ascending cut points splitting the distinct values into similar-sized slices.

    Numbers use approximate quantiles; other ordered types take the cut points
    from a sample of about `SAMPLES_PER_SLICE` values per slice. Either way
    the driver receives a list bounded by `slices`, never the data.
    """
    if slices <= 1:
        return []
    if isinstance(values.schema[col].dataType, NumericType):
        return sorted(set(values.approxQuantile(col, [i / slices for i in range(1, slices)], 0.001)))
    total = values.count()
    if total == 0:
        return []
    fraction = min(1.0, SAMPLES_PER_SLICE * slices / total)
    sample = sorted(r[0] for r in values.sample(False, fraction, seed=17).collect())
    if not sample:
        return []
    return sorted({sample[min(len(sample) - 1, (i * len(sample)) // slices)] for i in range(1, slices)})


def dense_rank_desc(df: DataFrame, value_col: str, rank_col: str = "rank", slices: int | None = None) -> DataFrame:
    """Add the dense rank of `value_col`, highest first (100, 100, 50 rank 1, 1, 2).

    An unpartitioned window would sort every row in one task. Instead the
    distinct values are cut into `slices` ordered slices at cut points from
    `slice_bounds` (a list of `slices - 1` values brought to the driver), ranked
    inside each slice, and shifted by the count of distinct values in the
    slices above. Slice assignment is a pure function of the value, so every
    branch of the plan agrees on it. The offsets table has one row per slice,
    so its broadcast is bounded by `slices`, not by the data. NULL values get a
    NULL rank.
    """
    spark = df.sparkSession
    n = max(1, slices or int(spark.conf.get("spark.sql.shuffle.partitions")))
    values = df.select(value_col).where(F.col(value_col).isNotNull()).distinct()
    numeric = isinstance(values.schema[value_col].dataType, NumericType)
    key = F.col(value_col).cast("double") if numeric else F.col(value_col)
    above = F.lit(0)
    for b in slice_bounds(values, value_col, n):
        above = above + F.when(key < F.lit(b), 1).otherwise(0)
    # Slice 0 holds the highest values.
    sliced = values.withColumn("_slice", above)
    local = sliced.withColumn(
        "_pos", F.row_number().over(Window.partitionBy("_slice").orderBy(F.col(value_col).desc()))
    )
    offsets = (
        sliced.groupBy("_slice").agg(F.count("*").alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_slice", "_offset")
    )
    ranks = local.join(F.broadcast(offsets), "_slice").select(
        value_col, (F.col("_offset") + F.col("_pos")).cast("int").alias(rank_col)
    )
    return df.join(ranks, value_col, "left")


def dense_rank_within(
    df: DataFrame, value_col: str, by: Sequence[str], rank_col: str = "rank", slices: int | None = None
) -> DataFrame:
    """Add the dense rank of `value_col` within each group of `by`, highest first; NULL groups are groups.

    A group that holds most rows would be sorted by one task. As in `dense_rank_desc`,
    values are cut into ordered slices; each slice of a group is ranked by itself and
    shifted by the distinct values in the group's higher slices, of which there are at most
    `slices`. NULL values get a NULL rank. `df` is read several times, so it should be a
    stored table.
    """
    by = list(by)
    n = max(1, slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    values = df.select(*by, value_col).where(F.col(value_col).isNotNull()).distinct()
    numeric = isinstance(values.schema[value_col].dataType, NumericType)
    key = F.col(value_col).cast("double") if numeric else F.col(value_col)
    above = F.lit(0)
    for bound in slice_bounds(values, value_col, n):
        above = above + F.when(key < F.lit(bound), 1).otherwise(0)
    sliced = values.withColumn("_slice", above)
    local = sliced.withColumn("_pos", F.row_number().over(Window.partitionBy(*by, "_slice").orderBy(F.col(value_col).desc())))
    higher = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy(*by, "_slice").agg(F.count("*").alias("_n")).withColumn("_offset", F.coalesce(F.sum("_n").over(higher), F.lit(0)))

    def same(left: str, right: str, columns: list[str]) -> Column:
        return reduce(Column.__and__, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in columns])

    ranks = local.alias("l").join(offsets.alias("o"), same("l", "o", [*by, "_slice"])).select(
        "l.*", (F.col("_offset") + F.col("_pos")).cast("int").alias(rank_col))
    return df.alias("d").join(ranks.alias("r"), same("d", "r", [*by, value_col]), "left").select("d.*", rank_col)
