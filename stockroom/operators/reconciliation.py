"""Stock counts compared with what the books say should be there."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.operators.monthly import MonthlyTab


def stock_reconciliation(skus: DataFrame, opening: DataFrame, counted: DataFrame, changes: DataFrame, sales: MonthlyTab) -> DataFrame:
    """Per SKU, the later stock count against the earlier one plus receipts less sales since.

    ``opening`` and ``counted`` are parsed stock rows, ``changes`` is the parsed edit log of order
    lines (``change`` is ``add`` or ``remove``), and ``sales`` holds the months between the counts.
    All sites are added up, so moving stock between them changes nothing.  A negative
    ``difference_qty`` is missing stock.
    """
    def part(rows: DataFrame, name: str, qty: Column) -> DataFrame:
        return rows.groupBy("sku_id").agg(F.sum(qty).alias(name))

    received = F.coalesce("received_qty", F.lit(0.0))
    signed = F.when(F.col("change") == "add", received).when(F.col("change") == "remove", -received)
    parts = [
        part(opening, "opening_qty", F.col("stock_qty")),
        part(changes, "receipts_qty", signed),
        part(sales.long(), "sold_qty", F.col("sales_qty")),
        part(counted, "counted_qty", F.col("stock_qty")),
    ]
    joined = reduce(lambda df, p: df.join(p, "sku_id", "left"), parts, skus.select("sku_id").distinct()).na.fill(0.0)
    expected = F.col("opening_qty") + F.col("receipts_qty") - F.col("sold_qty")
    return joined.select("sku_id", "opening_qty", "receipts_qty", "sold_qty", expected.alias("expected_qty"), "counted_qty",
                         (F.col("counted_qty") - expected).alias("difference_qty"))
