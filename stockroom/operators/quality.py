"""Data-quality reports over the raw tabs: headers, month columns, bad cells, repeats, unknown keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.functions.headers import clean_header_map, header_month, is_month_header
from stockroom.functions.text import clean_key, is_blank, is_number, parse_timestamp
from stockroom.operators.cleaning import (
    PO_DATE_COLUMNS,
    PO_NUMERIC_COLUMNS,
    PRODUCT_NUMERIC_COLUMNS,
    first_present,
)
from stockroom.operators.monthly import FORECAST_ID_ALIASES, SALES_ID_ALIASES, detect_month_columns
from stockroom.sources.tabs import RawTabs


def normalize_headers(spark: SparkSession, headers: dict[str, list[str]]) -> DataFrame:
    """One row per raw header of each tab with its clean name; fails on a collision."""
    rows = []
    for table, columns in headers.items():
        mapping = clean_header_map(columns)
        rows += [(table, i, raw, mapping[raw]) for i, raw in enumerate(columns, start=1)]
    return spark.createDataFrame(rows, "table_name string, position int, raw_header string, clean_header string")


def month_columns(spark: SparkSession, headers: dict[str, list[str]], default_year: int | None = None) -> DataFrame:
    """One row per header of the wide tabs: whether it names a month, and which."""
    rows = []
    for table, columns in headers.items():
        for name in columns:
            month = header_month(name, default_year) if is_month_header(name) else None
            rows.append((table, name, month is not None, month))
    return spark.createDataFrame(rows, "table_name string, column_name string, is_month boolean, month date")


def _typed_columns(raw: RawTabs) -> list[tuple[str, DataFrame, list[str], list[str]]]:
    """(table, frame, numeric columns, date columns) for every tab with typed cells."""
    sales_id = first_present(raw.sales, SALES_ID_ALIASES)
    forecast_id = first_present(raw.forecast, FORECAST_ID_ALIASES)
    sales_months = [mc.column for mc in detect_month_columns([c for c in raw.sales.columns if c != sales_id])]
    forecast_months = [
        mc.column for mc in detect_month_columns([c for c in raw.forecast.columns if c != forecast_id])
    ]
    def present(df: DataFrame, cols) -> list[str]:
        return [c for c in cols if c in df.columns]

    return [
        ("product_master", raw.product, present(raw.product, PRODUCT_NUMERIC_COLUMNS), []),
        ("sales_wide", raw.sales, sales_months, []),
        ("rofo_wide", raw.forecast, forecast_months, []),
        ("po_lines", raw.po, present(raw.po, PO_NUMERIC_COLUMNS), present(raw.po, PO_DATE_COLUMNS)),
        ("stock_onhand", raw.stock, present(raw.stock, ("quantity_available",)), []),
    ]


def raw_cell_validation(raw: RawTabs) -> DataFrame:
    """Per (tab, typed column): rows, empty cells and cells that do not parse.

    One global aggregate per tab (three counters per column), reshaped to rows.
    """
    parts = []
    for table, df, numeric, dates in _typed_columns(raw):
        columns = [(c, False) for c in numeric] + [(c, True) for c in dates]
        if not columns:
            continue
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, (c, is_date) in enumerate(columns):
            cell = F.col(f"`{c}`")
            ok = parse_timestamp(cell).isNotNull() if is_date else is_number(cell)
            aggs += [
                F.count_if(is_blank(cell)).alias(f"e{i}"),
                F.count_if(~is_blank(cell) & ~F.coalesce(ok, F.lit(False))).alias(f"b{i}"),
            ]
        one = df.agg(*aggs)
        cells = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"e{i}").alias("empty_cells"),
                    F.col(f"b{i}").alias("bad_cells"),
                )
                for i, (c, _) in enumerate(columns)
            ]
        )
        parts.append(
            one.select(F.lit(table).alias("table_name"), "rows", F.explode(cells).alias("c")).select(
                "table_name", "c.column_name", "rows", "c.empty_cells", "c.bad_cells"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_key_report(raw: RawTabs) -> DataFrame:
    """SKUs (or SKU and site for stock) entered on two or more rows of a tab.

    Rows are first grouped on all raw cells (exact copies collapse map-side),
    then regrouped by trimmed key: ``row_count`` sums the copies and
    ``distinct_rows`` counts the distinct raw rows.
    """
    specs = [
        ("product_master", raw.product, "sku_id", False),
        ("sales_wide", raw.sales, first_present(raw.sales, SALES_ID_ALIASES), False),
        ("rofo_wide", raw.forecast, first_present(raw.forecast, FORECAST_ID_ALIASES), False),
        ("stock_onhand", raw.stock, "sku_id", True),
    ]
    parts = []
    for table, df, key, by_site in specs:
        if key is None or key not in df.columns:
            continue
        cells = [F.col(f"`{c}`") for c in df.columns]
        copies = df.groupBy(*cells).agg(F.count(F.lit(1)).alias("copies"))
        site = F.col("warehouse").cast("string") if by_site and "warehouse" in df.columns else F.lit(None).cast("string")
        keyed = copies.select(clean_key(key).alias("sku_id"), site.alias("warehouse"), "copies")
        grouped = keyed.groupBy("sku_id", "warehouse").agg(
            F.sum("copies").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows")
        )
        parts.append(
            grouped.where(F.col("row_count") >= 2).select(
                F.lit(table).alias("table_name"), "sku_id", "warehouse", "row_count", "distinct_rows",
                (F.col("distinct_rows") == 1).alias("exact_copies"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_sku_rows(raw: RawTabs) -> DataFrame:
    """Fact rows dropped because their SKU is inactive or absent from the product master.

    Each fact tab is first counted per trimmed key (a hot key collapses map-side),
    then the per-key counts are matched against the active and the known keys.
    """
    product_keys = raw.product.select(
        clean_key("sku_id").alias("sku_id"), (F.upper(F.col("status")) == F.lit("ACTIVE")).alias("is_active")
    )
    keys = product_keys.groupBy("sku_id").agg(F.max(F.coalesce(F.col("is_active"), F.lit(False))).alias("active"))
    specs = [
        ("sales_wide", raw.sales, first_present(raw.sales, SALES_ID_ALIASES)),
        ("rofo_wide", raw.forecast, first_present(raw.forecast, FORECAST_ID_ALIASES)),
        ("po_lines", raw.po, "sku_id"),
        ("stock_onhand", raw.stock, "sku_id"),
    ]
    parts = []
    for table, df, key in specs:
        if key is None or key not in df.columns:
            continue
        per_key = df.groupBy(clean_key(key).alias("sku_id")).agg(F.count(F.lit(1)).alias("rows"))
        matched = per_key.join(keys, "sku_id", "left").where(~F.coalesce(F.col("active"), F.lit(False)))
        reason = F.when(F.col("active").isNotNull(), F.lit("inactive")).otherwise(F.lit("unknown"))
        parts.append(
            matched.groupBy(F.lit(table).alias("table_name"), reason.alias("reason")).agg(
                F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("skus")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
