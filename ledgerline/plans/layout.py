"""Layout and copy jobs: compaction, Z-order, partitioned copies, landing writes, type conformance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, VarcharType

from ledgerline.operators import conform
from ledgerline.plans.silver import fact, landing
from ledgerline.sources import landing as landing_zone
from ledgerline.sources import layout
from ledgerline.sources.tables import read_table, run_folder

# Year bounds of the sales fact's range partitions: each opens the range to its right.
YEAR_BOUNDS = [2020, 2021, 2022, 2023, 2024, 2025]
CUSTOMER_BUCKETS = 8
PRODUCT_NAME_CHARS = 50
PRODUCT_SINK = {"product_name": VarcharType(PRODUCT_NAME_CHARS), "list_price": DecimalType(10, 2), "modified_date": DateType()}
SINK_TYPES = {
    "sale_landing": {"sale_date": DateType(), "quantity": IntegerType(), "unit_price": DecimalType(18, 4)},
    "product_catalog": PRODUCT_SINK,
    "load_run_log": {"log_id": IntegerType(), "table_name": VarcharType(200), "status": VarcharType(20)},
}


def compact_files(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """The landed sales table rewritten as at most four files, read back."""
    out = layout.compact(landing(spark, data_dir), f"{run_folder(spark, 'compact_files')}/sale_landing", files)
    return spark.read.parquet(out)


def zorder_layout(spark: SparkSession, data_dir: str, files: int = 8) -> DataFrame:
    """The fact clustered on (sale_date, region) into eight files, read back."""
    out = layout.zorder_write(
        fact(spark, data_dir), ["sale_date", "region"], f"{run_folder(spark, 'zorder_layout')}/fact_sales", files
    )
    return spark.read.parquet(out)


def partitioned_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact copied into year ranges and customer buckets, registered and read back."""
    return layout.partitioned_copy(
        fact(spark, data_dir), F.year("sale_date"), YEAR_BOUNDS, "customer_id", CUSTOMER_BUCKETS,
        "fact_sales_by_year", f"{run_folder(spark, 'partitioned_copy')}/fact_sales_by_year",
    )


def write_landing(spark: SparkSession, data_dir: str, files: int = 4) -> DataFrame:
    """The customer master landed as batch B20250707 in four files, read back."""
    root = f"{run_folder(spark, 'write_landing')}/landing"
    path = landing_zone.write_landing(read_table(spark, data_dir, "customer_master"), root, "customer_master",
                                      "B20250707", files)
    return spark.read.parquet(path)


def conform_types(df: DataFrame, name_chars: int = PRODUCT_NAME_CHARS) -> DataFrame:
    """Product catalog rows in the sink's declared types; values that do not fit become NULL."""
    return conform.conform_types(df, PRODUCT_SINK | {"product_name": VarcharType(name_chars)})


def conform_product_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product catalog copied into the sink's declared column types."""
    return conform_types(read_table(spark, data_dir, "product_catalog"))


def conversion_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every table with declared sink types written in them, and the values this lost or altered per column."""
    folder = run_folder(spark, "conversion_loss_report")
    reports = []
    for name, sink in SINK_TYPES.items():
        table = read_table(spark, data_dir, name)
        conform.conform_types(table, sink).write.parquet(f"{folder}/{name}")
        reports.append(conform.conversion_losses(table, sink, name))
    return reduce(DataFrame.unionByName, reports)
