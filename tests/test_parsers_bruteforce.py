"""Spark's cell parsers against a plain-Python reading of the same rules, on random dirty cells."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from stockroom.functions import parse_number, parse_timestamp, strip_ws

# Unicode White_Space characters.
WHITE_SPACE = "".join(chr(c) for c in (
    0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
    0x205F, 0x3000,
))
NUMBER = re.compile(r"[+-]?([0-9]+|[0-9]{1,3}(,[0-9]{3})+)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
PADDING = [" ", "\t", "\u00a0", "\u3000", ""]


def python_number(cell: str | None) -> float | None:
    if cell is None:
        return None
    text = cell.strip(WHITE_SPACE)
    if not NUMBER.fullmatch(text):
        return None
    value = float(text.replace(",", ""))
    return value if abs(value) < float("inf") else None


def python_timestamp(cell: str | None) -> dt.datetime | None:
    if cell is None:
        return None
    text = cell.strip(WHITE_SPACE)
    for pattern, fmt in ((r"\d{4}-\d{2}-\d{2}", "%Y-%m-%d"), (r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", "%Y-%m-%d %H:%M:%S")):
        if re.fullmatch(pattern, text, flags=re.ASCII):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


def random_number_cell(rng: random.Random) -> str | None:
    if rng.random() < 0.05:
        return None
    alphabet = "0123456789,.-+eE d"
    body = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9)))
    if rng.random() < 0.5:  # a well-formed number, sometimes comma-grouped
        whole = rng.randint(0, 10**7)
        body = f"{whole:,}" if rng.random() < 0.5 else str(whole)
        if rng.random() < 0.3:
            body += f".{rng.randint(0, 999)}"
        if rng.random() < 0.1:
            body += f"e{rng.randint(-5, 5)}"
        if rng.random() < 0.2:
            body = rng.choice("+-") + body
    return rng.choice(PADDING) + body + rng.choice(PADDING)


def random_date_cell(rng: random.Random) -> str | None:
    if rng.random() < 0.05:
        return None
    y, m, d = rng.randint(1999, 2031), rng.randint(0, 13), rng.randint(0, 32)
    text = f"{y:04d}-{m:02d}-{d:02d}"
    roll = rng.random()
    if roll < 0.3:
        text += f" {rng.randint(0, 25):02d}:{rng.randint(0, 61):02d}:{rng.randint(0, 61):02d}"
    elif roll < 0.4:
        text = f"{d:02d}/{m:02d}/{y:04d}"
    elif roll < 0.45:
        text = rng.choice(["TBD", "", "n/a", "2025-1-5", "20250105"])
    return rng.choice(PADDING) + text + rng.choice(PADDING)


def test_parse_number_matches_python(spark):
    rng = random.Random(20270110)
    cells = [random_number_cell(rng) for _ in range(3000)]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_number("c").alias("v")).collect()}
    for i, cell in enumerate(cells):
        want = python_number(cell)
        assert (got[i] is None) == (want is None), cell
        if want is not None:
            assert abs(got[i] - want) <= 1e-9 * max(1.0, abs(want)), cell


def test_parse_timestamp_matches_python(spark):
    rng = random.Random(20270111)
    cells = [random_date_cell(rng) for _ in range(3000)]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = {r["i"]: r["v"] for r in df.select("i", parse_timestamp("c").alias("v")).collect()}
    for i, cell in enumerate(cells):
        assert got[i] == python_timestamp(cell), cell


def test_strip_ws_matches_python_strip(spark):
    rng = random.Random(7)
    pads = ["", " ", "\t", "\n", "\u00a0", "\u2003", "\u3000", "\u202f"]
    cells = [rng.choice(pads) + rng.choice(["FG1", "a b", "", "x y"]) + rng.choice(pads) for _ in range(500)]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = {r["i"]: r["v"] for r in df.select("i", strip_ws(F.col("c")).alias("v")).collect()}
    for i, cell in enumerate(cells):
        assert got[i] == cell.strip(WHITE_SPACE), repr(cell)
