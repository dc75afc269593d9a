"""A small hand-checkable workbook, built in memory with raw spreadsheet headers.

All values are made up for the tests.  Cells are text, as typed, including
padding, blanks and junk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockroom.sources.tabs import RawTabs, with_clean_headers

PRODUCT = (
    ["SKU ID", "Status", "Product Name", "Brand", "Category", "ABC Classification", "Unit Price",
     "Min Stock Level (Month)", "Max Stock Level (Month)"],
    [
        (" K1 ", "Active", "Soap", "North", "Bath", "A", "10", "1", "2"),
        ("K2", "ACTIVE", "Lotion", "North", "Skin", "B", "20", "1", "2"),
        ("K3", "active", "Serum", "South", "Skin", "A", "30", "1", "2"),
        ("K4", "Active", "Toner", "South", "Skin", "C", "", "1", "2"),
        ("K5", "Active", "Scrub", "South", "Bath", "B", "20", "", "2"),
        ("K6", "Inactive", "Balm", "North", "Skin", "C", "99", "1", "2"),
        ("K7", "Active ", "Mist", "North", "Skin", "C", "99", "1", "2"),
    ],
)

SALES = (
    ["SKU ID", "Jan 25", "Feb 25", "Mar 25", "Apr 25", "Total 2025"],
    [
        ("K1", "500", "90", "100", "110", "800"),
        ("K2", "0", "40", "40", "40", "120"),
        ("K3", "10", "", "n/a", "30", "40"),
        ("K5", "10", "10", "10", "10", "40"),
        ("K6", "7", "7", "7", "7", "28"),
    ],
)

FORECAST = (
    ["SKU ID", "Mar 25", "Apr 25"],
    [("K1", "100", "100"), ("K2", "0", "50"), ("K3", "20", "50")],
)

PO = (
    ["SKU ID", "Order Date", "Order Qty", "PO Status"],
    [
        ("K1", "2025-03-05", "70", "Closed"),
        ("K1", "2025-03-20", "50", "Closed"),
        ("K1", "2025-04-02", "90", "Open"),
        ("K2", "2025-03-09", "30", "closed"),
        ("K2", "2025-04-30", "", "Open"),
        ("K3", "unknown", "25", "Closed"),
        ("K6", "2025-04-01", "999", "Closed"),
    ],
)

STOCK = (
    ["SKU ID", "Quantity Available"],
    [("K1", "50"), ("K2", "80"), ("K3", "100"), ("K4", "n/a"), ("K5", "15"), ("K7", "5")],
)

SUPPLIERS = (["Supplier ID", "Supplier Name"], [("1", "First Supply"), ("2", "Second Supply")])


def text_frame(spark: SparkSession, header: list[str], rows: list[tuple]) -> DataFrame:
    schema = T.StructType([T.StructField(h, T.StringType()) for h in header])
    return spark.createDataFrame(rows, schema)


def raw_tabs(spark: SparkSession, **overrides) -> RawTabs:
    """The workbook as raw tabs (clean headers applied, as the readers do); override any tab."""
    tabs = {
        "product": PRODUCT,
        "sales": SALES,
        "forecast": FORECAST,
        "po": PO,
        "stock": STOCK,
        "suppliers": SUPPLIERS,
    }
    tabs.update(overrides)
    return RawTabs(**{k: with_clean_headers(text_frame(spark, *v)) for k, v in tabs.items()})
