"""Transfers, order plans, costs and code corrections on small made-up workbooks, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from fixtures import raw_tabs

from stockroom.model import build_model
from stockroom.operators.corrections import sku_code_corrections
from stockroom.operators.costing import cost_of_goods_sold
from stockroom.operators.replenishment import budgeted_order_plan, site_balances, warehouse_transfers

PRODUCT_HEAD = ["SKU ID", "Status", "Unit Price", "Sales Price (HET)", "Min Stock Level (Month)", "Max Stock Level (Month)", "Lead Time (Days)"]


def served_in_turn(sites: list[tuple]) -> dict:
    """The first giver serves the first receiver; whichever is used up makes way for the next."""
    out = {}
    givers = sorted(([-s, w] for w, _, s in sites if s > 0))
    receivers = sorted(([-n, w] for w, n, _ in sites if n > 0))
    while givers and receivers:
        qty = min(-givers[0][0], -receivers[0][0])
        out[givers[0][1], receivers[0][1]] = qty
        for side in (givers, receivers):
            side[0][0] += qty
            if side[0][0] == 0:
                side.pop(0)
    return out


def test_transfers_serve_sites_in_turn(spark):
    rng = random.Random(4)
    skus = [f"K{i}" for i in range(60)]
    stock = [(rng.choice(skus), rng.choice(["N", "S", "E", "W", "", None]), str(rng.choice([0, 5, 20, 40, 300, 700]))) for _ in range(400)]
    model = build_model(raw_tabs(
        spark,
        product=(PRODUCT_HEAD, [(k, "Active", "1", "2", rng.choice(["1", "2", ""]), rng.choice(["3", "2", ""]), "30") for k in skus + skus[:9]]),
        sales=(["SKU ID", "Jan 25"], [(k, str(rng.randrange(150))) for k in skus]),
        stock=(["SKU ID", "Warehouse", "Quantity Available"], stock),
    ))
    sites = defaultdict(list)
    for r in site_balances(model).collect():
        sites[r.sku_id].append((r.warehouse, r.qty_to_order, r.qty_to_reduce))
    found = defaultdict(dict)
    for r in warehouse_transfers(model).collect():
        found[r.sku_id][r.from_warehouse, r.to_warehouse] = r.transfer_qty
    assert found == {k: t for k, v in sites.items() if (t := served_in_turn(v))}
    assert len(found) > 20
    for k, moved in found.items():
        assert sum(moved.values()) == min(sum(n for _, n, _ in sites[k]), sum(s for _, _, s in sites[k]))


@pytest.fixture(scope="module")
def short_model(spark):
    # Each SKU sells 30 a month with a month to wait and has no stock, so 30 are missing.
    product = [("A", "Active", "2", "8", "1", "2", "30"), ("B", "Active", "5", "10", "1", "2", "30"), ("C", "Active", "1", "2", "1", "2", "30"),
               ("D", "Active", "", "9", "1", "2", "30"), ("E", "Active", "3", "0", "1", "2", "30")]
    return build_model(raw_tabs(spark, product=(PRODUCT_HEAD, product), sales=(["SKU ID", "Jan 25"], [(k, "30") for k in "ABCDE"]),
                                stock=(["SKU ID", "Quantity Available"], []), po=(["SKU ID", "Order Qty", "Received Qty", "PO Status"], [])))


@pytest.mark.parametrize(("budget", "ordered"), [
    (None, {"A": 30, "B": 12, "C": 0}),  # half of 60 + 150 + 30
    (45, {"A": 22.5, "B": 0, "C": 0}),
    (0, {"A": 0, "B": 0, "C": 0}),
    (1000, {"A": 30, "B": 30, "C": 30}),
])
def test_order_plan_spends_the_budget_on_the_best(short_model, budget, ordered):
    rows = {r.sku_id: r for r in budgeted_order_plan(short_model, budget).collect()}
    assert {k: rows[k].order_qty for k in "ABC"} == ordered
    assert sum(rows[k].order_cost for k in "ABC") == min(120 if budget is None else budget, 240)
    assert all(rows[k].shortfall_qty == 30 and rows[k].order_qty is None and rows[k].order_cost is None for k in "DE")


def test_cost_of_goods_uses_the_latest_price_before_each_month(spark):
    product = [("K1", "Active", "10"), ("K1", "Active", "20"), ("K2", "Active", ""), ("K3", "Active", "7"), ("K4", "Inactive", "1"), ("K5", "Active", "")]
    orders = [
        ("K1", "2025-02-03", "8", "Closed"), ("K1", "2025-02-20", "4", ""), ("K1", "2025-02-20", "6", "Open"), ("K1", "2025-02-25", "99", "Cancelled"),
        ("K1", "2025-02-27", "", "Closed"), ("K1", "2025-03-31", "5", "Closed"), ("K2", "2025-04-01", "3", "Closed"), ("K5", "TBD", "3", "Closed"),
    ]
    tabs = {
        "product": (["SKU ID", "Status", "Unit Price"], product),
        "sales": (["SKU ID", "Jan 25", "Feb 25", "Mar 25", "Apr 25", "May 25"],
                  [("K1", "1", "2", "10", "100", ""), ("K1", "1", "", "", "", ""), ("K2", "0", "", "", "5", "7"), ("K5", "0", "0", "-", "", "")]),
        "stock": (["SKU ID", "Quantity Available"], [("K1", "4"), ("K1", "6"), ("K3", "2")]),
    }
    head = ["SKU ID", "Order Date", "Unit Price", "PO Status"]
    expected = {
        # 4 units before any order at 0.7 * 15, 10 at the higher price of 20 February, 100 at that of March.
        "K1": (114, 4, 42 + 60 + 500, 300, 602 / 300),
        "K2": (12, 5, None, 0, None),
        "K3": (0, 0, 0, 14, 0),
        "K5": (0, 0, 0, 0, 0),
    }
    for lines in (orders, orders * 2):  # repeated lines change nothing
        rows = {r.sku_id: tuple(r)[1:] for r in cost_of_goods_sold(build_model(raw_tabs(spark, po=(head, lines), **tabs))).collect()}
        assert rows.keys() == expected.keys()
        for sku, values in expected.items():
            assert rows[sku] == pytest.approx(values), sku


def edit_distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        last, row[0] = row[0], i + 1
        for j, y in enumerate(b):
            last, row[j + 1] = row[j + 1], min(row[j] + 1, row[j + 1] + 1, last + (x != y))
    return row[-1]


def test_corrections_equal_a_comparison_with_every_product(spark):
    rng = random.Random(6)

    def code() -> str:
        return "".join(rng.choice("Aab1é") for _ in range(rng.randrange(5)))

    products = [code() for _ in range(40)]
    facts = {tab: [code() for _ in range(80)] for tab in ("sales", "forecast", "po", "stock")}
    tabs = {tab: (["SKU ID", "Jan 25"], [(f" {k}\t", "1") for k in keys]) for tab, keys in facts.items()}
    raw = raw_tabs(spark, product=(["SKU ID", "Status"], [(k, rng.choice(["Active", "Gone"])) for k in products * 2]), **tabs)
    expected = set()
    typed = [k for keys in facts.values() for k in keys]
    for k in set(typed) - set(products):
        near = [(edit_distance(k.upper(), p.upper()), p) for p in set(products)]
        best = min(d for d, _ in near)
        expected |= {(k, p, d, typed.count(k)) for d, p in near if d == best and d <= 1}
    found = [tuple(r) for r in sku_code_corrections(raw).collect()]
    assert sorted(found) == sorted(expected) and {r[2] for r in found} == {0, 1}


def test_corrections_never_send_the_product_codes_through_the_driver(spark):
    tabs = {tab: (["SKU ID", "Jan 25"], [("K1", "1")]) for tab in ("sales", "forecast", "po", "stock")}
    found = sku_code_corrections(raw_tabs(spark, product=(["SKU ID", "Status"], [("k1", "Active")]), **tabs))
    assert found.count() == 1
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
