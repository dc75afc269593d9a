"""Column names of spreadsheet tabs, and the months that headers and labels name.

The month rule is stated once, as the patterns below.  ``header_month`` applies it to
headers while a plan is built, ``month_from_label`` to month labels held in data.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A label names the earliest calendar month whose short name occurs anywhere in it.
MONTH_NAMES = ("jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec")
NAMED_MONTHS = f"(?=({'|'.join(MONTH_NAMES)}))"
# The first run of two to four digits is its year; two digits mean 20xx.
YEAR = "([0-9]{2,4})"
# Without a name, a whole date such as 2025-03-01 stands for its month.
WHOLE_DATE = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\b"
# The year of labels that have no digits, unless the caller knows better.
DEFAULT_YEAR = 2025

CLEANED = str.maketrans({" ": "_", "%": "percent", "(": None, ")": None})


def normalize_header(name: str) -> str:
    """The column name for a header: ``Growth % (YoY)`` becomes ``growth_percent_yoy``."""
    return name.strip().lower().translate(CLEANED)


def clean_header_map(columns: list[str]) -> dict[str, str]:
    """Map raw headers to clean names; raise if two headers collide after cleaning."""
    mapping: dict[str, str] = {}
    seen: dict[str, str] = {}
    for raw in columns:
        clean = normalize_header(raw)
        if clean in seen:
            raise ValueError(f"headers {seen[clean]!r} and {raw!r} both clean to {clean!r}")
        seen[clean] = raw
        mapping[raw] = clean
    return mapping


def typed_headers(df: DataFrame) -> dict[str, str]:
    """Each column's header as it was typed in the tab."""
    return {field.name: field.metadata.get("header", field.name) for field in df.schema}


def is_month_header(label: str) -> bool:
    return re.search(NAMED_MONTHS, label.lower()) is not None


def header_month(label: str, default_year: int | None = None) -> dt.date | None:
    """First day of the month that a header names, such as ``jan_25`` or ``March 2025``; None if it names none."""
    named = re.findall(NAMED_MONTHS, label.lower())
    digits = re.search(YEAR, label)
    try:
        if not named:
            whole = re.search(WHOLE_DATE, label)
            return dt.date.fromisoformat(whole[1]).replace(day=1) if whole else None
        year = int(("20" if len(digits[1]) == 2 else "") + digits[1]) if digits else default_year or DEFAULT_YEAR
        return dt.date(year, 1 + min(map(MONTH_NAMES.index, named)), 1)
    except ValueError:  # no such date
        return None


def month_from_label(label: Column | str, default_year: int | None = None) -> Column:
    """First day of the month that each label names, as ``header_month`` has it."""
    text = F.col(label) if isinstance(label, str) else label
    names = F.array(*map(F.lit, MONTH_NAMES))
    named = F.regexp_extract_all(F.lower(text), F.lit(NAMED_MONTHS), F.lit(1))
    month = F.array_min(F.transform(named, lambda name: F.array_position(names, name))).cast("int")
    digits = F.regexp_extract(text, YEAR, 1)
    year = F.when(digits == "", F.lit(default_year or DEFAULT_YEAR)).otherwise(
        F.nullif(F.when(F.length(digits) == 2, F.concat(F.lit("20"), digits)).otherwise(digits).cast("int"), F.lit(0)))
    zero = F.lit(0)
    first = F.try_make_timestamp_ntz(year, month, F.lit(1), zero, zero, zero).cast("date")
    whole = F.try_to_date(F.nullif(F.regexp_extract(text, WHOLE_DATE, 1), F.lit("")), "yyyy-MM-dd")
    return F.when(F.size(named) > 0, first).otherwise(F.trunc(whole, "month"))
