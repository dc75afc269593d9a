"""Readers for the workbook tabs (files or catalog tables)."""

from stockroom.sources.tabs import (
    EMPTY_SCHEMAS,
    TAB_NAMES,
    RawTabs,
    read_table,
    read_tab,
    read_tabs,
    tab_location,
    with_clean_headers,
)

__all__ = [
    "EMPTY_SCHEMAS",
    "TAB_NAMES",
    "RawTabs",
    "read_tab",
    "read_table",
    "read_tabs",
    "tab_location",
    "with_clean_headers",
]
