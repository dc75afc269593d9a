"""Reading tabs from CSV folders, absent tabs, and header problems."""

from __future__ import annotations

import csv

import pytest
from compare import compare
from fixtures import PRODUCT, raw_tabs

from stockroom.model import build_model
from stockroom.operators import inventory as inv
from stockroom.sources.tabs import TAB_NAMES, read_tab, read_tabs
from tests_support import write_csv_tabs


def test_csv_folder_gives_same_inventory_as_memory(spark, tmp_path):
    folder = write_csv_tabs(tmp_path)
    from_csv = inv.inventory_metrics(build_model(read_tabs(spark, str(folder), "csv")))
    in_memory = inv.inventory_metrics(build_model(raw_tabs(spark)))
    assert from_csv.columns == in_memory.columns
    assert compare([tuple(r) for r in from_csv.collect()], [tuple(r) for r in in_memory.collect()]) is None


def test_absent_tab_is_empty_with_schema(spark, tmp_path):
    folder = write_csv_tabs(tmp_path, skip=("stock_onhand",))
    stock = read_tab(spark, str(folder), "stock_onhand", "csv")
    assert stock.count() == 0 and "quantity_available" in stock.columns
    model = build_model(read_tabs(spark, str(folder), "csv"))
    assert inv.inventory_metrics(model).count() == 0


def test_product_tab_without_key_fails(spark, tmp_path):
    folder = write_csv_tabs(tmp_path)
    with open(folder / "product_master.csv", "w", newline="") as fh:
        writer = csv.writer(fh)
        writer.writerow(["Code", "Status"])
        writer.writerow(["K1", "Active"])
    with pytest.raises(ValueError):
        build_model(read_tabs(spark, str(folder), "csv")).product


def test_colliding_headers_fail(spark, tmp_path):
    folder = write_csv_tabs(tmp_path)
    with open(folder / "stock_onhand.csv", "w", newline="") as fh:
        writer = csv.writer(fh)
        writer.writerow(["SKU ID", "sku_id", "Quantity Available"])
        writer.writerow(["K1", "K1", "5"])
    with pytest.raises(ValueError):
        read_tab(spark, str(folder), "stock_onhand", "csv")


def test_tab_names_cover_the_workbook():
    assert set(TAB_NAMES.values()) == {
        "product_master", "sales_wide", "rofo_wide", "po_lines", "stock_onhand", "supplier_master"
    }
    assert PRODUCT[0][0] == "SKU ID"


def test_json_folders_and_catalog_tables_read_alike(spark, tmp_path):
    memory = raw_tabs(spark)
    frames = {
        "product_master": memory.product, "sales_wide": memory.sales, "rofo_wide": memory.forecast,
        "po_lines": memory.po, "stock_onhand": memory.stock, "supplier_master": memory.suppliers,
    }
    for name, df in frames.items():
        df.write.json(str(tmp_path / f"{name}.json"))
        df.createOrReplaceTempView(name)
    want = [tuple(r) for r in inv.inventory_metrics(build_model(memory)).collect()]
    from_json = inv.inventory_metrics(build_model(read_tabs(spark, str(tmp_path), "json")))
    from_tables = inv.inventory_metrics(build_model(read_tabs(spark, "", "table")))
    assert compare([tuple(r) for r in from_json.collect()], want) is None
    assert compare([tuple(r) for r in from_tables.collect()], want) is None
    for name in frames:
        spark.catalog.dropTempView(name)
