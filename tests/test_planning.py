"""Reorder points, stock projection and revised sales figures on small made-up workbooks, checked by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import raw_tabs, text_frame

from stockroom.model import build_model
from stockroom.operators.monthly import sales_tab
from stockroom.operators.sales import sales_revisions

PRODUCT = (["SKU ID", "Status", "Lead Time (Days)"],
           [("K1", "Active", "60"), ("K1", "Active", "30"), ("K2", "Active", "-5"), ("K3", "Inactive", "30")])
SALES = (["SKU ID", "Feb 25", "Mar 25", "Apr 25"], [("K1", "10", "20", "30")])
FORECAST = (["SKU ID", "Apr 25", "May 25", "Jun 25", "Jul 25"], [("K1", "99", "50", "10", "5")])
STOCK = (["SKU ID", "Quantity Available"], [("K1", "25"), ("K1", "5"), ("K3", "70")])
PO = (["SKU ID", "Expected Delivery Date", "Order Qty", "Received Qty", "PO Status"],
      [("K1", "2025-06-10", "30", "5", "Partial"), ("K1", "2025-01-10", "4", "9", "Open"),
       ("K1", "unknown", "6", "", "Open"), ("K1", "2025-06-10", "80", "", "Closed"), ("K2", "2025-09-01", "7", "", "Open")])


@pytest.fixture(scope="module")
def model(spark):
    return build_model(raw_tabs(spark, product=PRODUCT, sales=SALES, forecast=FORECAST, stock=STOCK, po=PO))


def test_sales_revisions(spark):
    old = text_frame(spark, ["sku_id", "jan_25", "feb_25"], [("K1", "5", "n/a"), (" K1", "1", "2"), ("K2", "3", "4"), ("K4", "0", "")])
    new = text_frame(spark, ["sku_id", "market", "feb_25", "jan_25"], [("K1", "shops", "2", "7"), ("K3", "web", "", "1"), ("K4", "", "-", "0")])
    found = sales_revisions(sales_tab(old, None), sales_tab(new, None, month_cols=["jan_25", "feb_25"]))
    jan, feb = dt.date(2025, 1, 1), dt.date(2025, 2, 1)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("K1", jan, 6, 7, "changed"),
        ("K2", jan, 3, None, "removed"), ("K2", feb, 4, None, "removed"),
        ("K3", jan, None, 1, "added"), ("K3", feb, None, 0, "added"),
    ]


def test_named_month_columns_must_be_months(spark):
    tab = text_frame(spark, ["sku_id", "jan_25", "total"], [])
    with pytest.raises(ValueError):
        sales_tab(tab, None, month_cols=["jan_25", "total"])
    with pytest.raises(ValueError):
        sales_tab(tab, None, month_cols=["feb_25"])


def test_month_label_is_the_header_as_typed(model):
    assert {(r.month_label, r.month) for r in model.sales.long().collect()} == {
        (f"{name} 25", dt.date(2025, m, 1)) for m, name in ((2, "Feb"), (3, "Mar"), (4, "Apr"))}
