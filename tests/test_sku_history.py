"""Level breaks, delivery times, classes, shared orders and stock counts on small made-up workbooks."""

from __future__ import annotations

import random
from datetime import date
from itertools import combinations
from statistics import fmean

import pytest
from fixtures import raw_tabs, text_frame

from stockroom.model import build_model
from stockroom.operators import baskets, deliveries
from stockroom.operators.baskets import skus_ordered_together
from stockroom.operators.classification import abc_classes
from stockroom.operators.cleaning import active_sku_rows, parse_purchase_orders, parse_stock
from stockroom.operators.levels import sales_level_breaks
from stockroom.operators.monthly import sales_tab
from stockroom.operators.reconciliation import stock_reconciliation
from stockroom.plans.deliveries import TABLE, publish_delivery_counts, update_delivery_counts
from stockroom.plans.publish import read_published

MONTHS = [f"{m} {y}" for y in (24, 25) for m in "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()]


def products(keys, *more):
    return ["SKU ID", "Status", *[head for head, _ in more]], [(k, "Active", *[cells.get(k, "") for _, cells in more]) for k in keys]


@pytest.mark.parametrize("factor", [1, 1000])
def test_planted_breaks_are_found_and_steady_skus_have_none(spark, factor):
    season = [100 + 60 * (i % 12 > 8) for i in range(24)]
    levels = {"up": [2] * 15 + [5] * 9, "down": [6] * 3 + [1] * 21, "late": [1] * 22 + [9] * 2, "steady": [4] * 24, "none": [0] * 24}
    # The rest of the assortment makes up for the planted moves, so the season stays the common course.
    levels["rest"] = [1000 - sum(v[i] for v in levels.values()) for i in range(24)]
    rows = [(k, *[str(n * s * factor) for n, s in zip(v, season, strict=True)]) for k, v in levels.items()]
    model = build_model(raw_tabs(spark, product=products(levels), sales=(["SKU ID", *MONTHS], rows)))
    found = {r.sku_id: r for r in sales_level_breaks(model).collect()}
    assert found.keys() - {"rest", "late"} == {"up", "down"}
    assert str(found["up"].break_month) == "2025-04-01" and str(found["down"].break_month) == "2024-04-01"
    scale = fmean(season) * factor
    assert (found["up"].level_before, found["up"].level_after) == pytest.approx((2 * scale, 5 * scale))


def test_too_few_months_have_no_break(spark):
    model = build_model(raw_tabs(spark, product=products("AB"), sales=(["SKU ID", *MONTHS[:5]], [("A", *"11199"), ("B", *"99911")])))
    assert sales_level_breaks(model).count() == 0


def made_up_lines(rng, n):
    days = [f"2025-{m:02}-{d:02}" for m in (1, 2, 3) for d in (1, 9, 20, 28)] + ["", "TBD"]
    return [(rng.choice(["K1", "K1", " K2", "K3", "gone"]), rng.choice(days), rng.choice(days)) for _ in range(n)]


def test_updated_delivery_counts_equal_those_of_the_final_lines(spark, tmp_path):
    rng = random.Random(2)
    head = ["SKU ID", "Order Date", "Actual Delivery Date"]
    old, new = made_up_lines(rng, 400), made_up_lines(rng, 90)
    deleted = rng.sample(old, 120)
    final = list(old)
    for line in deleted:
        final.remove(line)
    tabs = raw_tabs(spark, product=products(["K1", "K2", "K3"], ("Lead Time (Days)", {"K1": "30"})), po=(head, old))
    log = raw_tabs(spark, po=(["Change", *head], [("remove", *r) for r in deleted] + [("add", *r) for r in new])).po
    root = str(tmp_path / "kept")
    publish_delivery_counts(parse_purchase_orders(tabs.po), root)
    update_delivery_counts(log, root)
    kept = read_published(spark, root, TABLE)
    whole = deliveries.delivery_counts(parse_purchase_orders(raw_tabs(spark, po=(head, final + new)).po))
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, whole.collect()))

    taken: dict[str, list[int]] = {}
    for sku, ordered, came in final + new:
        if ordered[:2] == came[:2] == "20" and came >= ordered:
            taken.setdefault(sku.strip(), []).append((date.fromisoformat(came) - date.fromisoformat(ordered)).days)
    found = {r.sku_id: r for r in deliveries.delivery_times(kept, build_model(tabs).product).collect()}
    assert found.keys() == {"K1", "K2", "K3"} and found["K1"].lead_time_days == 30 and found["K2"].lead_time_days is None
    for sku, row in found.items():
        times = sorted(taken[sku])
        assert row.delivered_lines == len(times)
        for p in (50, 90, 95):
            assert row[f"p{p}_days"] == times[-(-p * len(times) // 100) - 1]


def test_classes_follow_the_value_that_larger_skus_hold(spark):
    prices = {"A": "8", "B": "1", "C": "1", "D": "5", "E": ""}
    sales = [("A", "99", "10"), ("B", "0", "10"), ("C", "0", "4"), ("C", "0", "6"), ("E", "0", "7")]
    model = build_model(raw_tabs(
        spark, product=products("ABCDE", ("Unit Price", prices), ("ABC Classification", {"A": " b ", "B": "C"})),
        sales=(["SKU ID", "Jan 24", "Jan 25"], sales)))
    found = {r.sku_id: tuple(r)[1:] for r in abc_classes(model).collect()}
    assert found == {"A": (80, 0, "A", "B"), "B": (10, 80, "B", "C"), "C": (10, 80, "B", None), "D": (0, 100, "C", None), "E": (0, 100, "C", None)}
    unsold = build_model(raw_tabs(spark, product=products("AB", ("Unit Price", {"A": "3"})), sales=(["SKU ID", "Jan 25"], [])))
    assert [tuple(r)[1:] for r in abc_classes(unsold).collect()] == [(0, None, "C", None)] * 2


def test_sets_of_skus_equal_a_count_of_all_subsets(spark):
    rng = random.Random(5)
    orders = {f"P{i}": set(rng.choices("ABCDEFG", [9, 6, 5, 3, 2, 1, 1], k=rng.randrange(1, 8))) for i in range(80)}
    lines = [(p, k) for p, items in orders.items() for k in items]
    rng.shuffle(lines)
    model = build_model(raw_tabs(spark, product=products("ABCDEFG"), po=(["PO Number", "SKU ID"], lines + lines[:60] + [("P0", "gone")])))
    found = {tuple(r.skus): r for r in skus_ordered_together(model, min_orders=8).collect()}
    support = {s: n for k in range(1, 8) for s in combinations("ABCDEFG", k) if (n := sum(set(s) <= o for o in orders.values())) >= 8}
    assert {s: r.orders for s, r in found.items()} == {s: n for s, n in support.items() if len(s) > 1}
    assert max(map(len, found)) > 2
    for s, r in found.items():
        chance = 1.0
        for sku in s:
            chance *= support[sku,] / 80
        assert (r.order_share_pct, r.lift) == pytest.approx((support[s] / 0.8, support[s] / 80 / chance))
    assert skus_ordered_together(model, min_orders=81).count() == 0


def test_long_orders_are_paired_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(baskets, "BLOCK", 2)
    lines = [(f"P{i}", k) for i in range(3) for k in "ABCDE"] + [("P3", k) for k in "AB"]
    model = build_model(raw_tabs(spark, product=products("ABCDE"), po=(["PO Number", "SKU ID"], lines)))
    found = {"".join(r.skus): r.orders for r in skus_ordered_together(model, min_orders=3).collect()}
    assert found == {"".join(s): 4 if s == ("A", "B") else 3 for k in range(2, 6) for s in combinations("ABCDE", k)}


def test_reconciliation_adds_up_all_sites(spark):
    def stock(*rows):
        return parse_stock(raw_tabs(spark, stock=(["SKU ID", "Warehouse", "Quantity Available"], list(rows))).stock)

    changes = text_frame(spark, ["change", "sku_id", "received_qty"], [("add", "K1", "30"), ("remove", "K1", "10"), ("add", "K2", None)])
    raw = raw_tabs(spark, product=products(["K1", "K2", "K3"]), sales=(["SKU ID", "Nov 25", "Dec 25"], [("K1", "500", "15"), ("K1", "", "5")]))
    sold = sales_tab(raw.sales, None, month_cols=["dec_25"])
    for sites in ("NS", "SN", "NN"):
        out = stock_reconciliation(
            active_sku_rows(raw.product), stock(("K1", "N", "40"), ("K1", "S", "2"), ("K9", "S", "2")),
            stock(("K1", sites[0], "30"), (" K1", sites[1], "9"), ("K3", "N", "1")), changes.withColumn("received_qty", changes.received_qty.cast("double")), sold)
        assert {r.sku_id: tuple(r)[1:] for r in out.collect()} == {
            "K1": (42, 20, 20, 42, 39, -3), "K2": (0,) * 6, "K3": (0, 0, 0, 0, 1, 1)}
