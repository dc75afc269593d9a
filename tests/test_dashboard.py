"""The dashboard's selections equal summaries computed one by one on cut-down models."""

from __future__ import annotations

import pytest
from compare import compare
from fixtures import PO, PRODUCT, SALES, raw_tabs

from stockroom.model import build_model
from stockroom.operators.sales import PERIODS, latest_month_by_sku, period_scope_totals
from stockroom.operators.scope import filter_period
from stockroom.operators.scorecard import dashboard_by_selection, executive_summary


@pytest.fixture(scope="module")
def model(spark):
    # K3 is in two categories, K5 has none.  The sales history starts in January, so year to date
    # and all time agree on months; May's forecast and the undated order are in all_time alone.
    product = (PRODUCT[0], [(*r[:4], None, *r[5:]) if r[0] == "K5" else r for r in PRODUCT[1]]
               + [("K3", "Active", "Serum", "South", "Bath", "A", "35", "1", "2")])
    forecast = (["SKU ID", "Mar 25", "Apr 25", "May 25"], [("K1", "100", "100", "70"), ("K2", "0", "50", "60"), ("K3", "20", "50", "5")])
    po = (PO[0], PO[1] + [("K3", "2025-05-03", "9", "Closed"), ("K5", "2025-01-03", "9", "Closed"), ("K3", "2025-04-03", "44", "Open")])
    return build_model(raw_tabs(spark, product=product, forecast=forecast, po=po))


@pytest.mark.parametrize("period", ["last_3_months", "all_time"])
def test_selections_equal_their_own_summaries(model, period):
    got = [tuple(r)[1:] for r in dashboard_by_selection(model).where(f"period = '{period}'").collect()]
    want = [(True, None, *executive_summary(filter_period(model, period)).first())]
    for category in ("Bath", "Skin", None):
        cut = filter_period(model.for_category(category), period)
        want.append((False, category, *executive_summary(cut).first()))
    assert compare(got, want) is None


def test_every_period_has_every_selection(model):
    rows = dashboard_by_selection(model).groupBy("period").count().collect()
    assert {r["period"]: r["count"] for r in rows} == dict.fromkeys(PERIODS, 4)


def test_demand_of_a_short_year_to_date(spark):
    sales = (["SKU ID", "Nov 24", "Dec 24", "Jan 25"], [r[:4] for r in SALES[1]])
    model = build_model(raw_tabs(spark, sales=sales))
    got = [tuple(r)[3:] for r in dashboard_by_selection(model).where("all_categories and period = 'year_to_date'").collect()]
    assert compare(got, [tuple(executive_summary(filter_period(model, "ytd")).first())]) is None


def test_no_sales_rows(spark):
    model = build_model(raw_tabs(spark, sales=(SALES[0], [])))
    totals = {r.period: r for r in period_scope_totals(model).collect()}
    assert totals["all_time"].forecast_rows == 6 and totals["all_time"].po_lines == 6
    assert all(r.forecast_rows == r.po_lines == 0 for p, r in totals.items() if p != "all_time")
    assert totals["last_3_months"].start_month is None
    assert latest_month_by_sku(model).count() == 0


def test_no_products(spark):
    rows = dashboard_by_selection(build_model(raw_tabs(spark, product=(PRODUCT[0], [])))).collect()
    assert len(rows) == 5 and all(r.all_categories and r.inventory_rows is None and r.overall_mape == 0 for r in rows)
