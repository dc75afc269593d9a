"""The streaming PO-monthly job: equals the batch result, counts late lines, survives restarts."""

from __future__ import annotations

from compare import compare
from fixtures import PO, text_frame

from stockroom.functions.text import clean_key
from stockroom.operators.forecast import po_monthly
from stockroom.operators.cleaning import parse_purchase_orders
from stockroom.sources.tabs import EMPTY_SCHEMAS, with_clean_headers
from stockroom.plans.publish import read_published
from stockroom.streaming.po_monthly_stream import publish_current, read_current, start_po_monthly_stream

# Made-up PO lines in the full raw layout; K9 is not an active SKU.
FIRST = [
    ("PO-1", "K1", "2025-03-05", "", "", "70", "", "", "", "Closed"),
    ("PO-1", "K2", "2025-03-09", "", "", "30", "", "", "", "closed"),
    ("PO-2", "K9", "2025-03-10", "", "", "5", "", "", "", "Open"),
]
SECOND = [
    ("PO-3", " K1", "2025-04-02", "", "", "90", "", "", "", "Open"),
    ("PO-4", "K2", "bad date", "", "", "10", "", "", "", "Open"),
]
# Keyed in late: a line for March (already reported), and an exact repeat.
LATE = [
    ("PO-5", "K1", "2025-03-28", "", "", "15", "", "", "", "Closed"),
    ("PO-3", " K1", "2025-04-02", "", "", "90", "", "", "", "Open"),
]


def lines_frame(spark, rows):
    header = [f.name for f in EMPTY_SCHEMAS["po_lines"].fields if f.name != "entered_at"]
    from pyspark.sql import functions as F

    return text_frame(spark, header, rows).withColumn("entered_at", F.current_timestamp())


def test_stream_equals_batch_and_restarts_exactly_once(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    active = text_frame(spark, ["sku_id"], [("K1",), ("K2",)]).select(clean_key("sku_id").alias("sku_id"))
    lines_frame(spark, FIRST).write.parquet(f"{landing}/a=1")
    lines_frame(spark, SECOND).write.parquet(f"{landing}/a=2")
    start_po_monthly_stream(spark, f"{landing}/*", table, checkpoint).awaitTermination()

    def expected(rows):
        batch = po_monthly(parse_purchase_orders(lines_frame(spark, rows)))
        return [tuple(r) for r in batch.join(active, "sku_id", "left_semi").collect()]

    got = [tuple(r) for r in read_current(spark, table, active).collect()]
    assert compare(got, expected(FIRST + SECOND)) is None

    lines_frame(spark, LATE).write.parquet(f"{landing}/a=3")
    start_po_monthly_stream(spark, f"{landing}/*", table, checkpoint).awaitTermination()
    got = {(r["sku_id"], r["order_month"].month): r["order_qty"] for r in read_current(spark, table, active).collect()}
    assert got == {("K1", 3): 85.0, ("K1", 4): 180.0, ("K2", 3): 30.0}
    got_rows = [tuple(r) for r in read_current(spark, table, active).collect()]
    assert compare(got_rows, expected(FIRST + SECOND + LATE)) is None
    publish_current(spark, table, active, str(tmp_path / "published"))
    snapshot = [tuple(r) for r in read_published(spark, str(tmp_path / "published"), "po_monthly").collect()]
    assert compare(snapshot, got_rows) is None
    assert with_clean_headers(lines_frame(spark, FIRST)).count() == 3
    assert PO[0][0] == "SKU ID"


def test_sku_activated_later_and_whole_batches(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "table", "checkpoint"))
    for i, rows in enumerate((FIRST, SECOND, LATE, FIRST, LATE)):
        lines_frame(spark, rows).coalesce(1).write.parquet(f"{landing}/a={i}")
    start_po_monthly_stream(spark, f"{landing}/*", table, checkpoint, compact_every=2).awaitTermination()
    whole = sorted(p.parent.name for p in (tmp_path / "table").glob("*/whole=1"))
    assert whole == ["batch_id=2", "batch_id=4"]
    batch = po_monthly(parse_purchase_orders(lines_frame(spark, FIRST + SECOND + LATE + FIRST + LATE)))
    for skus in (["K1", "K2"], ["K1", "K9"]):  # K9 was not active when its lines arrived
        active = text_frame(spark, ["sku_id"], [(k,) for k in skus])
        want = [tuple(r) for r in batch.join(active, "sku_id", "left_semi").collect()]
        assert compare([tuple(r) for r in read_current(spark, table, active).collect()], want) is None
    # What whole batches hold is not read again from earlier ones.
    newest = spark.read.parquet(f"{table}/batch_id=4/whole=1")
    assert newest.count() == batch.count()
