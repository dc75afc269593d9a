"""Helpers that write the small test workbook to disk."""

from __future__ import annotations

import csv
from pathlib import Path

from fixtures import FORECAST, PO, PRODUCT, SALES, STOCK, SUPPLIERS

TABS = {
    "product_master": PRODUCT,
    "sales_wide": SALES,
    "rofo_wide": FORECAST,
    "po_lines": PO,
    "stock_onhand": STOCK,
    "supplier_master": SUPPLIERS,
}


def write_csv_tabs(folder: Path, skip: tuple[str, ...] = ()) -> Path:
    """One CSV file per tab, with the raw spreadsheet headers; returns the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, (header, rows) in TABS.items():
        if name in skip:
            continue
        with open(folder / f"{name}.csv", "w", newline="") as fh:
            writer = csv.writer(fh)
            writer.writerow(header)
            writer.writerows(rows)
    return folder
