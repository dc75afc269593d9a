"""Clean the raw tabs: keys, numbers, dates, and the active-SKU scope.

A SKU is *active* when some product row with that (trimmed) key has a status that
upper-cases to exactly ``ACTIVE`` -- the status itself is not trimmed, so
``"Active "`` is not active.  Every fact table is restricted to active SKUs with a
left semi join, which never multiplies fact rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.text import (
    clean_key,
    number_from_text,
    parse_number,
    timestamp_from_text,
    trimmed_text,
)

# Product columns in report order; the numeric ones are parsed from text.
PRODUCT_TEXT_COLUMNS = ("status", "product_name", "brand", "category", "sku_tier")
PRODUCT_NUMERIC_COLUMNS = (
    "unit_price",
    "sales_price_het",
    "min_stock_level_month",
    "max_stock_level_month",
    "lead_time_days",
)
PRODUCT_COLUMNS = ("sku_id",) + PRODUCT_TEXT_COLUMNS + PRODUCT_NUMERIC_COLUMNS + ("abc_classification",)

PO_DATE_COLUMNS = ("order_date", "expected_delivery_date", "actual_delivery_date")
PO_NUMERIC_COLUMNS = ("order_qty", "received_qty", "unit_price", "total_value")

# Candidate stock-quantity headers, first present wins.
STOCK_QTY_ALIASES = ("stock_qty", "quantity_available")


def first_present(df: DataFrame, candidates: Sequence[str]) -> str | None:
    """The first candidate that exists as a column (not the first non-null value)."""
    present = set(df.columns)
    return next((c for c in candidates if c in present), None)


def require_columns(df: DataFrame, columns: Sequence[str], table: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required column(s) {missing}; has {df.columns}")


def is_active_status(status: str = "status") -> F.Column:
    return F.upper(F.col(status)) == F.lit("ACTIVE")


def active_sku_rows(product_raw: DataFrame) -> DataFrame:
    """Trimmed keys of active product rows (one per row; use for semi joins)."""
    require_columns(product_raw, ["sku_id", "status"], "product_master")
    return product_raw.where(is_active_status()).select(clean_key("sku_id").alias("sku_id"))


def active_products(product_raw: DataFrame) -> DataFrame:
    """The distinct active SKU codes."""
    return active_sku_rows(product_raw).distinct()


def restrict_to_skus(fact: DataFrame, skus: DataFrame, key: str = "sku_id") -> DataFrame:
    """Keep fact rows whose key is in ``skus``; never multiplies rows."""
    return fact.join(skus.select(F.col(key)), on=key, how="left_semi")


def clean_product_master(product_raw: DataFrame) -> DataFrame:
    """Active product rows with a clean key and numeric price, band and lead-time columns.

    Text columns are kept as typed.  Optional columns that the tab lacks are left out.
    Nothing is deduplicated.
    """
    require_columns(product_raw, ["sku_id", "status"], "product_master")
    cols = []
    for name in PRODUCT_COLUMNS:
        if name not in product_raw.columns:
            continue
        if name == "sku_id":
            cols.append(clean_key(name).alias(name))
        elif name in PRODUCT_NUMERIC_COLUMNS:
            cols.append(parse_number(name).alias(name))
        else:
            cols.append(F.col(name).cast("string").alias(name))
    return product_raw.where(is_active_status()).select(*cols)


def parse_purchase_orders(po_raw: DataFrame) -> DataFrame:
    """PO lines with clean key, parsed dates and numbers; not yet restricted to active SKUs."""
    require_columns(po_raw, ["sku_id"], "po_lines")
    typed = set(PO_DATE_COLUMNS) | set(PO_NUMERIC_COLUMNS)
    kept = [n for n in po_raw.columns if n in typed or n in ("sku_id", "po_number", "po_status", "entered_at")]
    # Trim each typed cell once in its own projection; the parsers below refer to
    # the trimmed text several times, and the optimizer keeps the trim separate
    # rather than repeating it.
    trimmed = po_raw.select(
        *[
            (clean_key(n) if n == "sku_id" else trimmed_text(n) if n in typed else F.col(n)).alias(n)
            for n in kept
        ]
    )
    cols = []
    for name in kept:
        if name in PO_DATE_COLUMNS:
            cols.append(timestamp_from_text(F.col(name)).alias(name))
        elif name in PO_NUMERIC_COLUMNS:
            cols.append(number_from_text(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return trimmed.select(*cols)


PO_OUTPUT_COLUMNS = (
    "po_number",
    "sku_id",
    *PO_DATE_COLUMNS,
    *PO_NUMERIC_COLUMNS,
    "po_status",
    "entered_at",
)


def clean_purchase_orders(po_raw: DataFrame, active: DataFrame) -> DataFrame:
    """PO lines of active SKUs with parsed dates and numbers; repeated lines are kept."""
    parsed = parse_purchase_orders(po_raw)
    cols = [c for c in PO_OUTPUT_COLUMNS if c in parsed.columns]
    return restrict_to_skus(parsed, active).select(*cols)


def parse_stock(stock_raw: DataFrame) -> DataFrame:
    """Stock rows with a clean key and ``stock_qty`` (0 when not a number or absent)."""
    require_columns(stock_raw, ["sku_id"], "stock_onhand")
    qty_col = first_present(stock_raw, STOCK_QTY_ALIASES)
    qty = F.coalesce(parse_number(qty_col), F.lit(0.0)) if qty_col else F.lit(0.0)
    warehouse = F.col("warehouse").cast("string") if "warehouse" in stock_raw.columns else F.lit(None).cast("string")
    return stock_raw.select(
        clean_key("sku_id").alias("sku_id"),
        warehouse.alias("warehouse"),
        qty.alias("stock_qty"),
    )


def clean_stock(stock_raw: DataFrame, active: DataFrame) -> DataFrame:
    """Stock rows of active SKUs; every site and every repeat is kept."""
    return restrict_to_skus(parse_stock(stock_raw), active)
