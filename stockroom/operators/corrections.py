"""Find the product that a mistyped SKU code was probably meant to be."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.functions.text import clean_key
from stockroom.operators.cleaning import first_present
from stockroom.operators.monthly import FORECAST_ID_ALIASES, SALES_ID_ALIASES
from stockroom.sources.tabs import RawTabs, TabReader


def _one_shorter(text: Column) -> Column:
    """Hashes of the text itself and of the text without each of its characters."""
    without = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    forms = F.concat(F.array(text), F.when(F.length(text) > 0, without).otherwise(F.array().cast("array<string>")))
    return F.array_distinct(F.transform(forms, lambda form: F.xxhash64(form)))


def sku_code_corrections(raw: RawTabs | TabReader) -> DataFrame:
    """Products whose code differs from an unknown one in letter case only, or else by one character.

    ``fact_rows`` counts the rows of the sales, forecast, order and stock tabs that carry
    the unknown code.  Two codes that are one edit apart have a common form, which is one of
    them or either without one character, so candidates meet in an equi-join.

    The product codes are shuffled in every join.  Spark takes their forms for no larger than the
    codes, and would send them all through the driver.
    """
    ids = {"sales": SALES_ID_ALIASES, "forecast": FORECAST_ID_ALIASES, "po": ("sku_id",), "stock": ("sku_id",)}
    tabs = [(getattr(raw, tab), names) for tab, names in ids.items()]
    # Counted per tab before the union, so a code with very many order lines travels as one row.
    counts = [t.groupBy(clean_key(first_present(t, names) or "sku_id").alias("sku_id")).count() for t, names in tabs]
    products = raw.product.select(clean_key("sku_id").alias("candidate_sku_id")).where("candidate_sku_id is not null").distinct().hint("merge")
    unknown = reduce(DataFrame.unionByName, counts).groupBy("sku_id").agg(F.sum("count").alias("fact_rows")).join(
        products, F.col("sku_id") == F.col("candidate_sku_id"), "left_anti").where("sku_id is not null")

    typed, known = unknown.withColumn("code", F.upper("sku_id")), products.withColumn("name", F.upper("candidate_sku_id"))
    same = typed.join(known, F.col("code") == F.col("name")).withColumn("edits", F.lit(0))
    others = typed.join(known, F.col("code") == F.col("name"), "left_anti")
    close = others.withColumn("form", F.explode(_one_shorter(F.col("code")))).join(
        known.withColumn("form", F.explode(_one_shorter(F.col("name")))), "form")
    # Codes without two different characters can meet as well, and forms with the same hash.
    one_off = close.where(F.levenshtein("code", "name", 1) == 1).drop("form").distinct().withColumn("edits", F.lit(1))
    return same.unionByName(one_off).select("sku_id", "candidate_sku_id", "edits", "fact_rows")
