"""Reference SQL (DuckDB dialect) for the layout and copy jobs: what their rows must equal."""

from __future__ import annotations

from ledgerline.plans.silver_sql import FACT_SQL

COMPACT_FILES_SQL = "SELECT * FROM sale_landing"

ZORDER_LAYOUT_SQL = FACT_SQL

PARTITIONED_COPY_SQL = f"""
SELECT *, CAST(year(sale_date) AS INTEGER) AS year,
       CAST((year(sale_date) >= 2020)::INT + (year(sale_date) >= 2021)::INT + (year(sale_date) >= 2022)::INT
            + (year(sale_date) >= 2023)::INT + (year(sale_date) >= 2024)::INT + (year(sale_date) >= 2025)::INT
            AS INTEGER) AS range_id
FROM ({FACT_SQL}) f"""

WRITE_LANDING_SQL = "SELECT * FROM customer_master"

CONFORM_PRODUCT_TYPES_SQL = """
SELECT product_id, substr(product_name, 1, 50) AS product_name, category,
       TRY_CAST(list_price AS DECIMAL(10,2)) AS list_price, is_active, CAST(modified_date AS DATE) AS modified_date
FROM product_catalog"""


def _losses(table: str, columns: dict[str, tuple[str, str]]) -> str:
    """One row per column; those listed come with the conditions for a lost and an altered value."""
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{name}' AS column_name, COUNT(*) AS row_count, COUNT(*) FILTER ({lost}) AS lost_values, "
        f"COUNT(*) FILTER ({altered}) AS altered_values FROM {table}" for name, (lost, altered) in columns.items())


_SAME = ("FALSE", "FALSE")
_DATE = "CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_STRPTIME(sale_date, '%Y-%m-%d') END"
_WHOLE = "CASE WHEN regexp_full_match(trim(quantity, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(quantity, ' ') AS INTEGER) END"
_PRICE = r"CASE WHEN regexp_full_match(unit_price, '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(unit_price AS DECIMAL(18,4)) END"

CONVERSION_LOSS_REPORT_SQL = " UNION ALL ".join([
    _losses("sale_landing", dict.fromkeys(("sale_id", "customer_id", "product_id"), _SAME) | {
        "sale_date": (f"sale_date IS NOT NULL AND {_DATE} IS NULL", "FALSE"),
        "quantity": (f"quantity IS NOT NULL AND {_WHOLE} IS NULL", "FALSE"),
        "unit_price": (f"unit_price IS NOT NULL AND {_PRICE} IS NULL", f"{_PRICE} <> TRY_CAST(unit_price AS DECIMAL(38,18))"),
    } | dict.fromkeys(("region", "order_note", "modified_date", "batch_id", "load_type", "landing_file"), _SAME)),
    _losses("product_catalog", {
        "product_id": _SAME, "product_name": ("FALSE", "length(product_name) > 50"), "category": _SAME,
        "list_price": ("list_price IS NOT NULL AND TRY_CAST(list_price AS DECIMAL(10,2)) IS NULL", "TRY_CAST(list_price AS DECIMAL(10,2)) <> list_price"),
        "is_active": _SAME, "modified_date": ("FALSE", "date_trunc('day', modified_date) <> modified_date"),
    }),
    _losses("load_run_log", {
        "log_id": ("log_id > 2147483647 OR log_id < -2147483648", "FALSE"), "table_name": ("FALSE", "length(table_name) > 200"),
        "status": ("FALSE", "length(status) > 20"),
    } | dict.fromkeys(("rows_copied", "run_at", "error_message"), _SAME)),
])
