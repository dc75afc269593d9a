"""Rows of reports worked out by hand on the small workbook of ``fixtures.py``."""

from __future__ import annotations

import pytest
from fixtures import raw_tabs

from stockroom.model import build_model
from stockroom.operators import forecast, inventory, quality, sales, scorecard

STOCK = (["SKU ID", "Warehouse", "Quantity Available"],
         [("K1", "N", "50"), ("K2", "N", "80"), ("K3", "S", "100"), ("K4", "S", "n/a"), ("K5", "", "15"), ("K7", "N", "5")])


@pytest.fixture(scope="module")
def model(spark):
    return build_model(raw_tabs(spark, stock=STOCK))


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_sites_and_filter_values(model):
    inv = inventory.inventory_metrics(model)
    assert rows(inventory.inventory_by_warehouse(inv)) == [
        ("", 1, 15, 300, 0, 0, 0, 1, 0, 0), ("N", 2, 130, 2100, 1, 1, 0, 0, 50, 0), ("S", 2, 100, 3000, 0, 0, 2, 0, 0, 80)]
    assert rows(inventory.filter_options(model, inv)) == [
        *(("abc_classification", v) for v in "ABC"), ("brand", "North"), ("brand", "South"), ("category", "Bath"), ("category", "Skin"),
        *(("inventory_status", v) for v in ("High Stock", "Ideal", "Need Replenishment", "Unknown"))]


def test_accuracy_of_each_category(model):
    found = forecast.forecast_accuracy_by_category(forecast.error_detail(model), model.product)
    assert rows(found) == [("Bath", 2, 15, 5, 85), ("Skin", 2, 50, -10, 50)]


def test_plan_and_actual_units_of_each_month(model):
    found = {r.month.month: tuple(r)[1:] for r in sales.monthly_plan_vs_actual(model).collect()}
    assert found.keys() == {1, 2, 3, 4}
    assert found[1] == (520, 0, 0, 0, 0, 0) and found[2] == (140, 0, 0, 0, 0, 0) and found[3] == (150, 120, 150, 125, 100, 125)
    assert found[4] == pytest.approx((190, 200, 90, 95, 19000 / 90, 45))


def test_suppliers_by_country_and_terms(spark):
    suppliers = [("1", "Chile", "30 days"), ("2", "Chile", "30 days"), ("3", "", "30 days"), ("4", "Chile", "cash")]
    found = scorecard.supplier_summary(build_model(raw_tabs(spark, suppliers=(["Supplier ID", "Country", "Payment Terms"], suppliers))))
    assert rows(found) == [("", "30 days", 1, 25), ("Chile", "30 days", 2, 50), ("Chile", "cash", 1, 25)]


def test_rows_of_unknown_and_inactive_skus(spark):
    raw = raw_tabs(spark, forecast=(["SKU ID", "Apr 25"], [("X9", "1"), (" X9", "2"), ("K1", "3")]))
    assert rows(quality.unknown_sku_rows(raw)) == [
        ("po_lines", "inactive", 1, 1), ("rofo_wide", "unknown", 2, 1), ("sales_wide", "inactive", 1, 1), ("stock_onhand", "inactive", 1, 1)]


def test_repeated_keys(spark):
    raw = raw_tabs(spark, sales=(["SKU ID", "Apr 25"], [("K1", "5"), ("K1", "5"), ("K2", "1"), ("K2", "2"), ("K3", "1")]),
                   stock=(STOCK[0], [("K1", "N", "4"), ("K1", "N", "4"), ("K1", "S", "4")]))
    assert rows(quality.duplicate_key_report(raw)) == [
        ("sales_wide", "K1", None, 2, 1, True), ("sales_wide", "K2", None, 2, 2, False), ("stock_onhand", "K1", "N", 2, 1, True)]


def test_empty_and_unparsable_cells(spark):
    found = {tuple(r)[:2]: tuple(r)[2:5] for r in quality.raw_cell_validation(raw_tabs(spark)).collect()}
    expected = {
        ("product_master", "unit_price"): (7, 1, 0), ("sales_wide", "feb_25"): (5, 1, 0), ("sales_wide", "mar_25"): (5, 0, 1),
        ("rofo_wide", "apr_25"): (3, 0, 0), ("po_lines", "order_date"): (7, 0, 1), ("po_lines", "order_qty"): (7, 1, 0),
        ("stock_onhand", "quantity_available"): (6, 0, 1),
    }
    assert {k: found[k] for k in expected} == expected
