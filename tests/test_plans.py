"""Physical-plan checks: no Python in the hot path, pruned scans, bounded cross joins."""

from __future__ import annotations

import pytest

from stockroom.plans import reports

JOBS = [
    "inventory_metrics", "forecast_error_detail", "sales_performance", "scor_metrics", "executive_summary",
    "monthly_plan_vs_actual", "period_scope_totals", "scor_by_category", "category_scope_counts",
    "raw_cell_validation", "duplicate_key_report", "unknown_sku_rows", "top_sellers", "po_monthly",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_no_python_workers(spark, small_dir, name):
    plan = plan_text(getattr(reports, name)(spark, small_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_demand_reads_only_recent_month_columns(spark, small_dir):
    plan = reports.sku_demand_stats(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    sales_scans = [line for line in plan.splitlines() if "sales_wide" in line and "ReadSchema" in line]
    assert sales_scans
    for line in sales_scans:
        schema = line.split("ReadSchema:")[1]
        assert "sep_25" in schema and "oct_25" in schema and "nov_25" in schema
        assert "jan_24" not in schema and "total_2025" not in schema


def test_cartesian_products_have_one_row_sides(spark, small_dir):
    # Every join without a key has a side that is known to hold one row at most.
    for name in ("sales_performance", "scor_metrics", "executive_summary", "data_status"):
        todo = [getattr(reports, name)(spark, small_dir)._jdf.queryExecution().optimizedPlan()]
        crossed = 0
        while todo:
            node = todo.pop()
            sides = [node.children().apply(i) for i in range(node.children().size())]
            if node.nodeName() == "Join" and node.condition().isEmpty():
                crossed += 1
                rows = [side.maxRows() for side in sides]
                assert any(r.isDefined() and r.get() <= 1 for r in rows), name
            todo += sides
        assert crossed


@pytest.mark.parametrize("name", ["executive_summary", "unmatched_forecast_orders", "dashboard_by_selection"])
def test_order_lines_are_read_once(spark, small_dir, name):
    plan = plan_text(getattr(reports, name)(spark, small_dir))
    assert len([line for line in plan.splitlines() if "FileScan" in line and "order_date#" in line]) == 1


def test_po_lines_are_aggregated_before_their_shuffle(spark, small_dir):
    # The per-SKU-month aggregate of PO lines runs a partial aggregation map-side, so
    # a SKU holding a large share of lines never reaches a single reducer as raw rows.
    plan = plan_text(reports.po_monthly(spark, small_dir))
    assert "partial_sum" in plan
    exchange_at = plan.index("Exchange hashpartitioning")
    assert plan.index("partial_sum", exchange_at) > exchange_at
