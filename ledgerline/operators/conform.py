"""Convert any table to the column types its sink declares, and report what that loses.

Sink types are Spark types; a text of limited length is `VarcharType(n)`. Texts are read
strictly (see `functions.parsing`), numbers are rounded half away from zero, and a value
that does not fit becomes NULL. Columns without a declared type keep their type and values.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, IntegerType, StringType, TimestampType, VarcharType

from ledgerline.functions import strict_date, strict_decimal, strict_int, utc_date

SinkTypes = Mapping[str, DataType]
_DAY_MICROS = 86_400_000_000


def _converted(df: DataFrame, name: str, sink: DataType) -> Column:
    value, source = F.col(name), df.schema[name].dataType
    if isinstance(sink, VarcharType):
        return F.substring(value.cast("string"), 1, sink.length)
    if isinstance(source, StringType) and isinstance(sink, DateType):
        return strict_date(value)
    if isinstance(source, StringType) and isinstance(sink, IntegerType):
        return strict_int(value)
    if isinstance(source, StringType) and isinstance(sink, DecimalType):
        return strict_decimal(value, sink.precision, sink.scale)
    if isinstance(source, TimestampType) and isinstance(sink, DateType):
        return utc_date(value)
    return value.try_cast(sink)


def _altered(df: DataFrame, name: str, sink: DataType) -> Column:
    """Whether a value that fits is stored as another one; reading a text as the same number or date alters nothing."""
    value, source = F.col(name), df.schema[name].dataType
    if isinstance(sink, VarcharType):
        return F.length(value.cast("string")) > sink.length
    if isinstance(source, StringType) and isinstance(sink, DecimalType):
        return value.rlike(rf"\.[0-9]{{{sink.scale}}}[0-9]*[1-9]")
    if isinstance(source, StringType):
        return F.lit(False)
    if isinstance(source, TimestampType) and isinstance(sink, DateType):
        return F.unix_micros(value) % _DAY_MICROS != 0
    return value != _converted(df, name, sink)


def _require_columns(df: DataFrame, sink: SinkTypes) -> None:
    missing = sorted(set(sink) - set(df.columns))
    if missing:
        raise ValueError(f"the sink declares columns the table lacks: {missing}")


def conform_types(df: DataFrame, sink: SinkTypes) -> DataFrame:
    """The table with each declared column in its sink's type, in the order of its columns."""
    _require_columns(df, sink)
    return df.select(*[_converted(df, c, sink[c]).alias(c) if c in sink else F.col(c) for c in df.columns])


def conversion_losses(df: DataFrame, sink: SinkTypes, table_name: str) -> DataFrame:
    """Per column, the table's rows, the values that became NULL and those stored as another value.

    One aggregate over the table counts for all columns at once; an empty table gives zeros.
    """
    _require_columns(df, sink)
    none = F.lit(0).cast("long")
    counts = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        if c in sink:
            kept = _converted(df, c, sink[c]).isNotNull()
            counts += [
                F.count_if(F.col(c).isNotNull() & ~kept).alias(f"lost_{i}"), F.count_if(kept & _altered(df, c, sink[c])).alias(f"altered_{i}")]
    columns = [
        F.struct(
            F.lit(c).alias("column_name"), F.col("rows").alias("row_count"),
            (F.col(f"lost_{i}") if c in sink else none).alias("lost_values"),
            (F.col(f"altered_{i}") if c in sink else none).alias("altered_values"))
        for i, c in enumerate(df.columns)]
    return df.agg(*counts).select(F.lit(table_name).alias("table_name"), F.inline(F.array(*columns)))
