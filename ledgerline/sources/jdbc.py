"""Reading operational source tables over JDBC, split into parallel range reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_source_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A whole source table; with a numeric `partition_column`, read as parallel ranges.

    Spark issues one query per range of `partition_column` between the bounds,
    so a large table is not pulled through a single connection. Filters and
    column selections applied to the result are pushed into those queries.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower_bound, upperBound=upper_bound,
        numPartitions=num_partitions, properties=properties,
    )


def _utc_literal(ts: dt.datetime) -> str:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return ts.isoformat(sep=" ")


def watermark_predicates(
    watermark_column: str, low: dt.datetime | None, high: dt.datetime, slices: int = 1,
    earliest: dt.datetime | None = None,
) -> list[str]:
    """`slices` SQL predicates that together select `low < watermark <= high`, without overlap.

    Times are written as zone-less UTC literals. A missing `low` (never
    loaded) starts the range at 1900-01-01. `earliest`, the time from which on
    there are rows, only moves the cuts between slices: the first slice still
    starts at `low`.
    """
    start = low or dt.datetime(1900, 1, 1, tzinfo=dt.timezone.utc)
    n = max(1, slices)
    cut_from = earliest if earliest is not None and start < earliest < high else start
    step = (high - cut_from) / n
    edges = [start] + [cut_from + step * i for i in range(1, n)] + [high]
    return [
        f"{watermark_column} > '{_utc_literal(edges[i])}' AND {watermark_column} <= '{_utc_literal(edges[i + 1])}'"
        for i in range(n)
    ]


def read_changed_rows(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    watermark_column: str,
    low: dt.datetime | None,
    high: dt.datetime,
    slices: int = 1,
) -> DataFrame:
    """Source rows with `low < watermark <= high`, the range evaluated by the source database.

    With `slices > 1` the range is cut into that many equal time slices, each
    read by its own query; rows with a NULL watermark are never read. A first
    load asks the source for its smallest change time, so that its slices
    cover only the time that has rows.
    """
    earliest = None
    if low is None and slices > 1:
        smallest = f"(SELECT MIN({watermark_column}) AS earliest FROM {table}) first_change"
        micros = spark.read.jdbc(url, smallest, properties=properties).select(F.unix_micros(F.col("earliest").cast("timestamp"))).first()[0]
        if micros is not None:
            earliest = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)
    predicates = watermark_predicates(watermark_column, low, high, slices, earliest)
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)
