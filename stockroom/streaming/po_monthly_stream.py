"""Keep monthly ordered units per SKU current while purchase-order lines stream in.

Lines arrive as files in a landing folder (in order of entry).  Each micro-batch
is cleaned exactly like the batch table (trimmed key, strict date and number
parsing) and folded into a running sum per ``(sku_id, order_month)``.  Every SKU is
summed, active or not, and readers restrict the result: a SKU that is activated later
has its earlier lines.  The aggregation keeps state for every month with no watermark: a
line keyed in months after its order date still lands in its order month.  State is
bounded by SKUs x months, not by lines.

Exactly-once output: in update mode each micro-batch carries the new running
totals of the groups it touched; ``foreachBatch`` writes them to
``<table>/batch_id=<id>/whole=0`` with overwrite, so a batch replayed after a restart
rewrites the same folder instead of appending twice.  Every ``COMPACT_EVERY``-th batch
also writes the totals of all groups (``whole=1``), so readers need that folder and the
few after it (:func:`read_current`).  The checkpoint folder records offsets and state, so
a restart neither loses nor doubles a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom.functions.text import month_start
from stockroom.operators.cleaning import parse_purchase_orders
from stockroom.plans.publish import publish
from stockroom.sources.tabs import EMPTY_SCHEMAS


COMPACT_EVERY = 20


def monthly_order_updates(lines: DataFrame) -> DataFrame:
    """Streaming aggregate of ordered units per (sku_id, order_month) over dated lines of all SKUs."""
    dated = parse_purchase_orders(lines).where(F.col("order_date").isNotNull())
    return dated.groupBy("sku_id", month_start("order_date").alias("order_month")).agg(
        F.coalesce(F.sum("order_qty"), F.lit(0.0)).alias("order_qty")
    )


def _latest_totals(spark: SparkSession, table_dir: str, compacting: int | None = None) -> DataFrame:
    """Per key, the value of the latest batch, read from the last whole batch on.

    The batch that is ``compacting`` does not yet count as whole: a stopped attempt may have left a part.
    """
    updates = spark.read.parquet(table_dir)
    if compacting is not None:
        updates = updates.where((F.col("batch_id") < compacting) | ((F.col("batch_id") == compacting) & (F.col("whole") == 0)))
    whole = updates.where("whole = 1").agg(F.max("batch_id")).first()[0]
    if whole is not None:
        updates = updates.where(F.col("batch_id") >= whole)
    return updates.groupBy("sku_id", "order_month").agg(F.max_by("order_qty", "batch_id").alias("order_qty"))


def start_po_monthly_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
    rocksdb_state: bool = True,
    compact_every: int = COMPACT_EVERY,
) -> StreamingQuery:
    """Start the stream from ``landing_dir`` into ``table_dir``; returns the running query.

    With ``available_now`` the query processes every file present and stops.  The
    aggregation state (one entry per SKU and month) is kept in RocksDB, off the
    JVM heap, since it grows with the catalogue; the provider is recorded in the
    checkpoint, so a restarted query must use the same setting.
    """
    if rocksdb_state:
        spark.conf.set(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    lines = (
        spark.readStream.schema(EMPTY_SCHEMAS["po_lines"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )
    updates = monthly_order_updates(lines)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{table_dir.rstrip('/')}/batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(f"{folder}/whole=0")
        if batch_id > 0 and batch_id % compact_every == 0:
            totals = _latest_totals(batch.sparkSession, table_dir, batch_id)
            totals.write.mode("overwrite").parquet(f"{folder}/whole=1")

    writer = (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(write_batch)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_current(spark: SparkSession, table_dir: str, active: DataFrame) -> DataFrame:
    """Current monthly totals of the SKUs in ``active`` (a frame of ``sku_id`` keys)."""
    return _latest_totals(spark, table_dir).join(active.select("sku_id"), "sku_id", "left_semi")


def publish_current(spark: SparkSession, table_dir: str, active: DataFrame, root: str, run_id: str | None = None) -> DataFrame:
    """Publish the current monthly totals as one table of its own (manifest committed last).

    Readers that want a single snapshot read it with ``read_published(spark, root, "po_monthly")``.
    """
    return publish(spark, root, [{"po_monthly": lambda: read_current(spark, table_dir, active)}], run_id)
