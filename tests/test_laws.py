"""Laws that hold on any input: conservation, partitions of rows, bounds, and layout independence."""

from __future__ import annotations

import pytest
from compare import compare
from pyspark.sql import functions as F

from stockroom.model import load_model
from stockroom.operators import forecast as fc
from stockroom.operators import inventory as inv
from stockroom.operators import sales


@pytest.fixture(scope="module", params=["small", "odd"])
def model(spark, request, small_dir):
    folder = small_dir if request.param == "small" else request.getfixturevalue("odd_dir")
    return load_model(spark, folder)


def test_melt_conserves_totals(model):
    long = model.sales.long()
    per_row = model.sales.wide.agg(F.sum(model.sales.row_total()).alias("t")).first()["t"]
    assert long.agg(F.sum("sales_qty")).first()[0] == pytest.approx(per_row)
    months = len(model.sales.columns)
    rows = long.groupBy("sku_id").count().join(
        model.sales.wide.groupBy("sku_id").count().withColumnRenamed("count", "wide"), "sku_id"
    )
    assert rows.where(F.col("count") != F.col("wide") * months).count() == 0


def test_status_partition_and_actions(model):
    metrics = inv.inventory_metrics(model)
    total = metrics.count()
    assert sum(r["rows"] for r in inv.status_distribution(metrics).collect()) == total
    assert metrics.where((F.col("qty_to_order") > 0) & (F.col("qty_to_reduce") > 0)).count() == 0
    shares = [r["share_pct"] for r in inv.status_distribution(metrics).collect()]
    assert sum(shares) == pytest.approx(100.0)
    for column in ("cover_months", "doi"):
        hist = inv.histogram(metrics, column)
        assert sum(r["rows"] for r in hist.collect()) == metrics.where(F.col(column).isNotNull()).count()


def test_lists_follow_their_status(model):
    metrics = inv.inventory_metrics(model)
    assert {r["inventory_status"] for r in metrics.where("qty_to_order > 0").collect()} <= {"Need Replenishment"}
    assert {r["inventory_status"] for r in metrics.where("qty_to_reduce > 0").collect()} <= {"High Stock"}


def test_tracking_signal_is_bounded(model):
    detail = fc.error_detail(model)
    row = fc.tracking_signal(detail).first()
    assert row is None or -1.0 <= row["tracking_signal"] <= 1.0
    per_sku = fc.forecast_accuracy_by_sku(detail)
    assert per_sku.where((F.col("tracking_signal") < -1) | (F.col("tracking_signal") > 1)).count() == 0


def test_monthly_sales_sum_to_history(model):
    total = model.sales.long().agg(F.sum("sales_qty")).first()[0] or 0.0
    assert sum(r["sales_qty"] for r in sales.monthly_sales(model).collect()) == pytest.approx(total)


def test_latest_month_by_sku_adds_up_to_sales_performance(model):
    perf = sales.sales_performance(model).first()
    if perf is None:
        pytest.skip("no sales performance row")
    sums = sales.latest_month_by_sku(model).agg(F.sum("sales_qty"), F.sum("forecast_qty"), F.sum("po_qty")).first()
    assert tuple(sums) == pytest.approx((perf["total_sales"], perf["total_forecast"], perf["total_po"]))


def test_repartitioning_changes_nothing(spark, model):
    shuffled = model.replace(
        po_lines=model.po_lines.repartition(7),
        stock_rows=model.stock_rows.repartition(5, "warehouse"),
    )
    for job in (inv.inventory_metrics, fc.error_detail):
        a = [tuple(r) for r in job(model).collect()]
        b = [tuple(r) for r in job(shuffled).collect()]
        assert compare(a, b) is None


def test_coverage_quantiles_rank_within_tolerance(model):
    metrics = inv.inventory_metrics(model)
    values = {m: sorted(r[m] for r in metrics.select(m).collect()) for m in ("doi", "cover_months")}
    for row in inv.coverage_quantiles(metrics).collect():
        data = values[row["measure"]]
        n = len(data)
        ranks = [i + 1 for i, v in enumerate(data) if v == row["value"]]
        assert ranks, row
        assert min(abs(r - row["quantile"] * n) for r in ranks) <= max(0.01 * n, 1)
