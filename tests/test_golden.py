"""Hand-checked results on the small workbook of ``fixtures.py``."""

from __future__ import annotations

import datetime as dt

import pytest
from fixtures import FORECAST, PO, PRODUCT, SALES, STOCK, raw_tabs

from stockroom.model import build_model
from stockroom.operators import forecast as fc
from stockroom.operators import inventory as inv
from stockroom.operators import sales, scorecard

MAR, APR = dt.date(2025, 3, 1), dt.date(2025, 4, 1)


@pytest.fixture(scope="module")
def model(spark):
    return build_model(raw_tabs(spark))


def by_sku(df, *cols):
    return {r["sku_id"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_inventory_metrics(model):
    rows = by_sku(
        inv.inventory_metrics(model),
        "stock_qty", "avg_sales_3m", "sales_std", "doi", "cover_months", "inventory_status", "stock_value",
        "qty_to_order", "qty_to_reduce",
    )
    assert set(rows) == {"K1", "K2", "K3", "K4", "K5"}
    assert rows["K1"] == (50, 100, 10, 15, 0.5, "Need Replenishment", 500, 50, 0)
    assert rows["K2"] == (80, 40, 0, 60, 2, "Ideal", 1600, 0, 0)
    k3 = rows["K3"]
    assert k3[:2] == (100, 10) and k3[2] == pytest.approx(17.320508, abs=1e-6)
    assert k3[3:] == (300, 10, "High Stock", 3000, 0, 80)
    assert rows["K4"] == (0, 0, 0, 999, 999, "High Stock", 0, 0, 0)
    assert rows["K5"] == (15, 10, 0, 45, 1.5, "Unknown", 300, 0, 0)


def test_forecast_errors_and_accuracy(model):
    detail = fc.error_detail(model)
    got = {(r["sku_id"], r["month"]): (r["forecast_error"], r["ape"]) for r in detail.collect()}
    assert got == {("K1", MAR): (20, 20), ("K1", APR): (-10, 10), ("K2", MAR): (30, 0), ("K2", APR): (-50, 100)}
    mape = fc.forecast_mape(detail).first()
    assert mape["mape"] == pytest.approx(32.5) and mape["accuracy"] == pytest.approx(67.5)
    assert fc.forecast_accuracy(detail).first()["forecast_bias"] == pytest.approx(-2.5)
    assert fc.tracking_signal(detail).first()["tracking_signal"] == pytest.approx(-10 / 110)
    monthly = {r["month"]: (r["forecast_qty"], r["order_qty"], r["accuracy_pct"]) for r in fc.monthly_accuracy(detail).collect()}
    assert monthly == {MAR: (100, 150, 90), APR: (150, 90, 45)}


def test_sales_performance(model):
    row = sales.sales_performance(model).first()
    assert row["month"] == APR
    assert (row["total_sales"], row["total_forecast"], row["total_po"]) == (190, 200, 90)
    assert row["sales_vs_forecast"] == pytest.approx(95)
    assert row["sales_vs_po"] == pytest.approx(211.111111)
    assert row["po_vs_forecast"] == pytest.approx(45)


def test_scorecard_and_status(model):
    row = scorecard.scor_metrics(model).first()
    assert row["perfect_order_fulfillment"] == pytest.approx(50)
    assert row["total_inventory_value"] == pytest.approx(5400)
    assert row["inventory_turnover"] == pytest.approx(1000 * 20 * 0.7 / 5400)
    status = scorecard.data_status(model).first().asDict()
    assert status == {
        "active_products": 5, "active_skus": 5, "sales_records": 16, "po_records": 6, "suppliers": 2,
        "stock_items": 5,
    }


def test_inventory_reports(model):
    metrics = inv.inventory_metrics(model)
    overview = inv.inventory_overview(metrics).first().asDict()
    assert (overview["inventory_rows"], overview["inventory_units"]) == (5, 245)
    assert (overview["replenish_rows"], overview["replenish_units"]) == (1, 50)
    assert (overview["ideal_rows"], overview["ideal_units"]) == (1, 80)
    assert (overview["high_stock_rows"], overview["high_stock_units"]) == (2, 100)
    avg = inv.coverage_averages(metrics).first()
    assert (avg["avg_doi"], avg["avg_cover"], avg["avg_min_level"], avg["avg_max_level"]) == pytest.approx(
        (283.8, 202.6, 1, 2)
    )
    totals = inv.action_totals(metrics).first()
    assert (totals["units_to_order"], totals["units_to_reduce"], totals["units_to_adjust"]) == (50, 80, 130)
    assert [r["sku_id"] for r in inv.top_doi(metrics).collect()] == ["K4", "K3", "K2", "K5", "K1"]
    assert [r["sku_id"] for r in inv.inventory_detail(metrics).collect()] == ["K3", "K1"]


def test_monthly_sales_and_top_sellers(model):
    monthly = [(r["month"].month, r["sales_qty"]) for r in sales.monthly_sales(model).collect()]
    assert monthly == [(1, 520), (2, 140), (3, 150), (4, 190)]
    top = [(r["rank"], r["sku_id"], r["sales_qty"]) for r in sales.top_sellers(model).collect()]
    assert top == [(1, "K1", 300), (2, "K2", 120), (3, "K3", 30), (4, "K5", 30)]


def test_no_active_sku_empties_every_fact(spark):
    product = (PRODUCT[0], [(r[0], "Inactive", *r[2:]) for r in PRODUCT[1]])
    model = build_model(raw_tabs(spark, product=product))
    assert model.sales.long().count() == 0
    assert model.forecast.long().count() == 0
    assert model.po.count() == 0
    assert model.stock.count() == 0
    assert sales.sales_performance(model).count() == 0
    assert fc.forecast_accuracy(fc.error_detail(model)).count() == 0


def test_sales_key_alias(spark, model):
    aliased = (["Current SKU"] + SALES[0][1:], SALES[1])
    other = build_model(raw_tabs(spark, sales=aliased))
    cols = ("avg_sales_3m", "inventory_status", "qty_to_order", "qty_to_reduce")
    assert by_sku(inv.inventory_metrics(other), *cols) == by_sku(inv.inventory_metrics(model), *cols)


def test_duplicate_stock_rows_are_judged_separately(spark):
    stock = (STOCK[0], STOCK[1] + [("K1", "150")])
    model = build_model(raw_tabs(spark, stock=stock))
    k1 = sorted(r["inventory_status"] for r in inv.inventory_metrics(model).where("sku_id = 'K1'").collect())
    assert k1 == ["Ideal", "Need Replenishment"]


def test_blank_future_month_counts_as_latest(spark):
    sales_tab = (SALES[0][:5] + ["May 25"] + SALES[0][5:], [r[:5] + ("",) + r[5:] for r in SALES[1]])
    model = build_model(raw_tabs(spark, sales=sales_tab))
    k1 = by_sku(inv.inventory_metrics(model), "avg_sales_3m")["K1"]
    assert k1 == (70,)
    row = sales.sales_performance(model).first()
    assert (row["total_sales"], row["total_forecast"], row["total_po"]) == (0, 0, 0)


def test_short_history(spark):
    short = (["SKU ID", "Mar 25", "Apr 25"], [(r[0], r[3], r[4]) for r in SALES[1]])
    model = build_model(raw_tabs(spark, sales=short))
    assert by_sku(inv.inventory_metrics(model), "avg_sales_3m")["K1"] == (105,)
    assert sales.top_sellers(model).count() == 0


def test_default_band_without_threshold_columns(spark):
    header = [h for h in PRODUCT[0] if "Stock Level" not in h]
    keep = [i for i, h in enumerate(PRODUCT[0]) if "Stock Level" not in h]
    product = (header, [tuple(r[i] for i in keep) for r in PRODUCT[1]])
    model = build_model(raw_tabs(spark, product=product))
    metrics = inv.inventory_metrics(model)
    assert "qty_to_order" not in metrics.columns and "qty_to_reduce" not in metrics.columns
    status = by_sku(metrics, "inventory_status")
    assert status["K2"] == ("High Stock",) and status["K5"] == ("Ideal",)


def test_perfect_forecast(spark):
    po = (
        PO[0],
        [("K1", "2025-03-05", "100", "Closed"), ("K1", "2025-04-05", "100", "Closed"),
         ("K3", "2025-03-05", "20", "Closed"), ("K3", "2025-04-05", "50", "Closed")],
    )
    forecast = (FORECAST[0], [r for r in FORECAST[1] if r[0] in ("K1", "K3")])
    model = build_model(raw_tabs(spark, po=po, forecast=forecast))
    detail = fc.error_detail(model)
    row = fc.forecast_mape(detail).first()
    assert (row["mape"], row["accuracy"]) == (0, 0)
    assert {r["accuracy_pct"] for r in fc.monthly_accuracy(detail).collect()} == {100}
