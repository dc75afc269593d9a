"""Publishing: whole tables per run, the manifest last, and reruns after a stop."""

from __future__ import annotations

from compare import compare
from fixtures import raw_tabs

from stockroom.model import build_model
from stockroom.operators import inventory as inv
from stockroom.plans.publish import (
    REPORTS,
    latest_manifest,
    publish_model,
    publish_reports,
    read_published,
    table_path,
)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_publish_reports_round_trip(spark, tmp_path):
    model = build_model(raw_tabs(spark))
    root = str(tmp_path / "reports")
    manifest = publish_reports(model, root, run_id="20270101T000000000000-a")
    assert [r["report_name"] for r in manifest.collect()] == list(REPORTS)
    counts = {r["report_name"]: r["row_count"] for r in manifest.collect()}
    assert counts["inventory_metrics"] == 5 and counts["top_doi"] == 5
    published = read_published(spark, root, "inventory_metrics")
    assert compare(rows(published), rows(inv.inventory_metrics(model))) is None


def test_stopped_run_is_invisible_and_rerun_replaces_whole(spark, tmp_path):
    model = build_model(raw_tabs(spark))
    root = str(tmp_path / "reports")
    publish_reports(model, root, run_id="20270101T000000000000-a")
    # A later run that stopped after writing one table: no manifest was committed.
    stopped = "20270102T000000000000-b"
    inv.inventory_metrics(model).limit(2).write.parquet(table_path(root, "inventory_metrics", stopped))
    assert read_published(spark, root, "inventory_metrics").count() == 5
    # Running it again with the same run id rewrites every table whole, then commits.
    publish_reports(model, root, run_id=stopped)
    assert read_published(spark, root, "inventory_metrics").count() == 5
    assert {r["run_id"] for r in latest_manifest(spark, root).collect()} == {stopped}


def test_publish_model_counts(spark, tmp_path):
    model = build_model(raw_tabs(spark))
    out = {r["table_name"]: (r["rows"], r["qty_total"]) for r in publish_model(model, str(tmp_path / "m")).collect()}
    assert out["product"] == (5, None)
    assert out["sales"] == (16, 1000.0)
    assert out["po"][0] == 6
    assert out["stock"] == (5, 245.0)
    assert out["suppliers"] == (2, None)
