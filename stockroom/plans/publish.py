"""Publish report and clean tables so readers never see a partial or doubled table.

Layout under an output root::

    <root>/<table>/run=<run_id>/part-*.parquet     one folder per table per run
    <root>/manifest/run=<run_id>/part-*.parquet    (table_name, row_count, path, run_id)

A run writes every table into its own ``run=<run_id>`` folder, then writes the
manifest last.  Readers resolve a table through the newest manifest, so a run that
stops midway is invisible (its manifest was never committed), and running it
again -- with the same or a new run id -- republishes every table whole.  The
manifest write itself is a Spark job commit: files appear only when the job
succeeds.  Older runs stay on disk until an operator removes them.

Within a run, ``inventory_metrics`` is written first and the reports built on it
read it back, which cuts the lineage (an executor lost later recomputes from the
written table, not from the raw tabs) and avoids recomputing it per report.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.model import POLICY, Model, load_model
from stockroom.operators import forecast, inventory, sales, scorecard
from stockroom.session import shared_dir

MANIFEST = "manifest"


def new_run_id() -> str:
    """Sortable run id: UTC time, then a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def table_path(root: str, table: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/run={run_id}"


def write_table(df: DataFrame, path: str) -> int:
    """Write one table (replacing that run's folder) and return the rows now stored there."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def write_manifest(spark: SparkSession, root: str, run_id: str, rows: list[tuple[str, int, str]]) -> DataFrame:
    manifest = spark.createDataFrame(
        [(name, count, path, run_id) for name, count, path in rows],
        "table_name string, row_count bigint, path string, run_id string",
    )
    path = f"{root.rstrip('/')}/{MANIFEST}/run={run_id}"
    manifest.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def latest_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the newest committed manifest under ``root``."""
    all_runs = spark.read.parquet(f"{root.rstrip('/')}/{MANIFEST}")
    newest = all_runs.agg(F.max("run").alias("run"))
    return all_runs.join(newest, "run", "left_semi").drop("run")


def read_published(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current published version of ``table`` (as named by the newest manifest)."""
    row = latest_manifest(spark, root).where(F.col("table_name") == table).select("path").first()
    if row is None:
        raise ValueError(f"no published table {table!r} under {root}")
    return spark.read.parquet(row["path"])


def publish(
    spark: SparkSession,
    root: str,
    phases: list[dict[str, Callable[[], DataFrame]]],
    run_id: str | None = None,
    parallel_jobs: int = 4,
) -> DataFrame:
    """Write every table of every phase under ``root`` for one run, then the manifest.

    Tables within a phase are independent and are written as concurrent Spark
    jobs (small reports then share the cluster instead of running one after the
    other); a phase starts after the previous one is written, so later tables may
    read earlier ones back.
    """
    run_id = run_id or new_run_id()
    written: list[tuple[str, int, str]] = []

    def run(item: tuple[str, Callable[[], DataFrame]]) -> tuple[str, int, str]:
        name, build = item
        path = table_path(root, name, run_id)
        return name, write_table(build(), path), path

    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        for phase in phases:
            written += list(pool.map(run, phase.items()))
    return write_manifest(spark, root, run_id, written)


REPORTS = (
    "inventory_metrics",
    "forecast_error_detail",
    "monthly_accuracy",
    "forecast_accuracy",
    "sales_performance",
    "scor_metrics",
    "executive_summary",
    "status_distribution",
    "monthly_sales",
    "top_sellers",
    "top_doi",
    "data_status",
)


def publish_reports(model: Model, root: str, run_id: str | None = None) -> DataFrame:
    """Recompute every report, write each to its own table, and return the manifest."""
    spark = model.product.sparkSession
    run_id = run_id or new_run_id()
    inv_path = table_path(root, "inventory_metrics", run_id)
    detail_path = table_path(root, "forecast_error_detail", run_id)

    def inv() -> DataFrame:
        return spark.read.parquet(inv_path)

    def detail() -> DataFrame:
        return spark.read.parquet(detail_path)

    first: dict[str, Callable[[], DataFrame]] = {
        "inventory_metrics": lambda: inventory.inventory_metrics(model),
        "forecast_error_detail": lambda: forecast.error_detail(model),
    }
    rest: dict[str, Callable[[], DataFrame]] = {
        "monthly_accuracy": lambda: forecast.monthly_accuracy(detail()),
        "forecast_accuracy": lambda: forecast.forecast_accuracy(detail()),
        "sales_performance": lambda: sales.sales_performance(model),
        "scor_metrics": lambda: scorecard.scor_metrics(model, inv()),
        "executive_summary": lambda: scorecard.executive_summary(model, inv()),
        "status_distribution": lambda: inventory.status_distribution(inv()),
        "monthly_sales": lambda: sales.monthly_sales(model),
        "top_sellers": lambda: sales.top_sellers(model, POLICY.top_k, POLICY.recent_months),
        "top_doi": lambda: inventory.top_doi(inv(), POLICY.top_k),
        "data_status": lambda: scorecard.data_status(model),
    }
    manifest = publish(spark, root, [first, rest], run_id)
    order = {name: i for i, name in enumerate(REPORTS)}
    rows = [(r["table_name"], r["row_count"]) for r in manifest.collect()]
    rows.sort(key=lambda r: order.get(r[0], len(order)))
    return spark.createDataFrame(rows, "report_name string, row_count bigint")


def clean_tables(model: Model) -> dict[str, Callable[[], DataFrame]]:
    return {
        "product": lambda: model.product,
        "sales": lambda: model.sales.long(),
        "forecast": lambda: model.forecast.long(),
        "po": lambda: model.po,
        "stock": lambda: model.stock,
        "suppliers": lambda: model.suppliers,
    }


QTY_COLUMNS = {"sales": "sales_qty", "forecast": "forecast_qty", "po": "order_qty", "stock": "stock_qty"}


def publish_model(model: Model, root: str, run_id: str | None = None) -> DataFrame:
    """Write the six clean tables, then return per table its row count and quantity total.

    The totals are computed from the written tables, so they describe exactly
    what was published.
    """
    spark = model.product.sparkSession
    manifest = publish(spark, root, [clean_tables(model)], run_id)
    parts = []
    for row in manifest.select("table_name", "path").collect():
        df = spark.read.parquet(row["path"])
        qty = QTY_COLUMNS.get(row["table_name"])
        total = F.sum(qty).cast("double") if qty else F.lit(None).cast("double")
        parts.append(df.agg(F.lit(row["table_name"]).alias("table_name"), F.count(F.lit(1)).alias("rows"),
                            total.alias("qty_total")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def load_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load, clean and restrict the six tabs, publish the clean tables, return their counts."""
    return publish_model(load_model(spark, source_dir), shared_dir(spark, "stockroom", "clean_model"))


def publish_reports_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute and publish every report under the shared folder; return the manifest."""
    return publish_reports(load_model(spark, source_dir), shared_dir(spark, "stockroom", "reports"))
