"""Read the six workbook tabs as DataFrames.

Each tab is a table with a header row: one Parquet, CSV or JSON file (or folder)
per tab, or a catalog table.  CSV cells are read as text; nothing is inferred.
Headers are cleaned on the way in (see :func:`stockroom.functions.normalize_header`).
A tab that does not exist is an empty table with the tab's full raw schema, so
every downstream job still runs and returns its empty-input answer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockroom.functions.headers import clean_header_map

# Tab name -> file or table name as exported.
TAB_NAMES = {
    "product": "product_master",
    "sales": "sales_wide",
    "forecast": "rofo_wide",
    "po": "po_lines",
    "stock": "stock_onhand",
    "suppliers": "supplier_master",
}


def _text_schema(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


# Raw schemas used when a tab is absent.  Month columns are open-ended, so an
# absent sales or forecast tab has only its key columns (and therefore no months).
EMPTY_SCHEMAS = {
    "product_master": _text_schema(
        "sku_id", "status", "product_name", "brand", "category", "sku_tier", "unit_price",
        "sales_price_het", "min_stock_level_month", "max_stock_level_month", "lead_time_days",
        "abc_classification",
    ),
    "sales_wide": _text_schema("sku_id"),
    "rofo_wide": _text_schema("sku_id", "old_material"),
    "po_lines": T.StructType(
        _text_schema(
            "po_number", "sku_id", "order_date", "expected_delivery_date", "actual_delivery_date",
            "order_qty", "received_qty", "unit_price", "total_value", "po_status",
        ).fields
        + [T.StructField("entered_at", T.TimestampType())]
    ),
    "stock_onhand": _text_schema("sku_id", "warehouse", "quantity_available"),
    "supplier_master": T.StructType(
        [T.StructField("supplier_id", T.LongType())]
        + _text_schema("supplier_name", "country", "payment_terms").fields
    ),
}

_EXTENSIONS = {"parquet": "parquet", "csv": "csv", "json": "json", "orc": "orc"}


def with_clean_headers(df: DataFrame) -> DataFrame:
    """Rename every column to its clean header, keeping the one typed as metadata; fails if two headers collide."""
    mapping = clean_header_map(df.columns)
    if all(raw == clean for raw, clean in mapping.items()):
        return df
    return df.select(*[df[f"`{raw}`"].alias(clean, metadata={"header": raw}) for raw, clean in mapping.items()])


def read_table(spark: SparkSession, source: str, fmt: str = "parquet", clean_headers: bool = True) -> DataFrame:
    """Read one tab from a path (``parquet``, ``csv``, ``json``, ``orc``) or a catalog table (``table``)."""
    if fmt == "table":
        df = spark.table(source)
    elif fmt == "csv":
        df = spark.read.option("header", True).option("inferSchema", False).csv(source)
    elif fmt in _EXTENSIONS:
        df = spark.read.format(fmt).load(source)
    else:
        raise ValueError(f"unsupported format {fmt!r}")
    return with_clean_headers(df) if clean_headers else df


def tab_location(root: str, tab: str, fmt: str = "parquet") -> str:
    if fmt == "table":
        return f"{root}.{tab}" if root else tab
    return f"{root.rstrip('/')}/{tab}.{_EXTENSIONS[fmt]}"


def read_tab(
    spark: SparkSession, root: str, tab: str, fmt: str = "parquet", clean_headers: bool = True
) -> DataFrame:
    """Read a tab by its exported name; an absent tab is empty with its raw schema."""
    try:
        return read_table(spark, tab_location(root, tab, fmt), fmt, clean_headers)
    except AnalysisException as err:
        missing = getattr(err, "getCondition", lambda: None)() in {
            "PATH_NOT_FOUND",
            "TABLE_OR_VIEW_NOT_FOUND",
        } or "PATH_NOT_FOUND" in str(err) or "TABLE_OR_VIEW_NOT_FOUND" in str(err)
        if not missing:
            raise
        return spark.createDataFrame([], EMPTY_SCHEMAS[tab])


@dataclass(frozen=True)
class RawTabs:
    """The six raw tabs with clean headers, cells as typed."""

    product: DataFrame
    sales: DataFrame
    forecast: DataFrame
    po: DataFrame
    stock: DataFrame
    suppliers: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {TAB_NAMES[k]: getattr(self, k) for k in TAB_NAMES}


class TabReader:
    """The six tabs under ``root``, each opened on first use.

    A job that needs two tabs resolves only those two; opening a tab reads its
    schema (file footers), which is a small job per tab.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet") -> None:
        self._spark, self._root, self._fmt = spark, root, fmt
        self._frames: dict[str, DataFrame] = {}

    def _tab(self, key: str) -> DataFrame:
        if key not in self._frames:
            self._frames[key] = read_tab(self._spark, self._root, TAB_NAMES[key], self._fmt)
        return self._frames[key]

    product = property(lambda self: self._tab("product"))
    sales = property(lambda self: self._tab("sales"))
    forecast = property(lambda self: self._tab("forecast"))
    po = property(lambda self: self._tab("po"))
    stock = property(lambda self: self._tab("stock"))
    suppliers = property(lambda self: self._tab("suppliers"))

    def by_name(self) -> dict[str, DataFrame]:
        return {TAB_NAMES[k]: self._tab(k) for k in TAB_NAMES}


def read_tabs(spark: SparkSession, root: str, fmt: str = "parquet") -> TabReader:
    """The six tabs under ``root`` (a folder, or a database name for ``table``), opened lazily."""
    return TabReader(spark, root, fmt)
