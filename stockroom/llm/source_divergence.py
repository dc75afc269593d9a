"""How the words of each source differ from those of other sources and of its language.

Terms are runs of letters.  They are counted per group of language and source, and only
64-bit digests of them are shuffled, never their texts.  For the terms in enough documents,
the smallest and the largest text under each digest are looked up: where the two differ,
several terms share the digest, and these are counted again by their texts.  Texts are
joined back to the few terms that are reported.

The share of a term in a group is smoothed and scaled to whole numbers, so all results are
exact.  Sources are compared in blocks of terms, each of which yields one partial sum for
every two sources.

Odd rows: a missing text, language or source counts as an empty one.  A group without
terms is reported like the others.  Repeated rows count each time.  Other columns are
ignored.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.arrow import map_stream, map_texts, utf8
from stockroom.llm.groups import by_tile, group_slices, whole_groups
from stockroom.llm.wordhash import byte_class, first_words, locate_words, mix
from stockroom.session import checkpointed

LETTERS = byte_class((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
MIN_DOCS = 30  # documents of its language that a term must be in
TOP = 50  # terms reported for each group
SCALE, PRIOR = 1_000_000_000, 5
BLOCK = 1000  # terms whose shares are compared at once
SMALL = 1_000_000  # digests that may be sent to every task
BITS = 64  # of a digest


def _digests(batch, bits: int):
    """The words of a batch, their digests (which tell languages apart), and the row that each is in."""
    texts = utf8(batch["text"])
    words = locate_words(texts, LETTERS)
    row = np.repeat(np.arange(len(texts)), np.diff(first_words(texts, words.begins)))
    return words, mix(words.hashes + batch["lang_id"].to_numpy().view(np.uint64)[row]) >> np.uint64(64 - bits), row


def _texts(words, at: np.ndarray) -> list[str]:
    data = words.data.lower()  # A-Z only
    return [data[a:b].decode() for a, b in zip(words.begins[at].tolist(), words.ends[at].tolist(), strict=True)]


def _count(batch, bits: int) -> dict:
    _, digests, row = _digests(batch, bits)
    terms, number = np.unique(digests, return_inverse=True)
    groups, group = np.unique(batch["group"].to_numpy(), return_inverse=True)
    in_row, n = np.unique(number * batch.num_rows + row, return_counts=True)
    pair, place = np.unique(in_row // batch.num_rows * len(groups) + group[in_row % batch.num_rows], return_inverse=True)
    return {
        "group": groups[pair % len(groups)], "digest": terms[pair // len(groups)].view(np.int64),
        "n": np.bincount(place, weights=n, minlength=len(pair)).astype(np.int64), "docs": np.bincount(place, minlength=len(pair)),
    }


def _spell(batch, bits: int) -> dict:
    words, digests, row = _digests(batch, bits)
    # One occurrence of each word in each language, not of each digest, so that words with the same digest are all seen.
    _, at = np.unique(mix(words.hashes + batch["lang_id"].to_numpy().view(np.uint64)[row]), return_index=True)
    return {"digest": digests[at].view(np.int64), "lang_id": batch["lang_id"].to_numpy()[row[at]], "term": _texts(words, at)}


def _count_texts(batch, bits: int, shared: np.ndarray) -> dict:
    words, digests, row = _digests(batch, bits)
    at = np.flatnonzero(np.isin(digests, shared))
    in_row = {c: batch[c].to_numpy()[row[at]] for c in ("group", "lang_id", "row")}
    return in_row | {"digest": digests[at].view(np.int64), "term": _texts(words, at)}


def _kept(counts: DataFrame, min_docs: int) -> DataFrame:
    """The counts of terms in enough documents, with ``total``, the term's count in its language."""
    of_term = Window.partitionBy("digest", "twin")
    summed = counts.withColumns({"found": F.sum("docs").over(of_term), "total": F.sum("n").over(of_term)})
    return summed.filter(F.col("found") >= min_docs).select("group", "digest", "twin", "n", "total")


def term_counts(docs: DataFrame, min_docs: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """``group, digest, twin, n, total`` of the kept terms, and ``digest, twin, term`` with their texts.

    ``twin`` is empty, or the language and text of a term that shares its digest with others.
    """
    counts = map_texts(docs, lambda b: _count(b, bits), "group long, digest long, n long, docs long").groupBy("group", "digest").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs")).withColumn("twin", F.lit(""))
    kept = checkpointed(_kept(counts, min_docs))
    digests = kept.select("digest").distinct()
    few = digests.limit(SMALL + 1).count() <= SMALL
    spelled = map_texts(docs, lambda b: _spell(b, bits), "digest long, lang_id long, term string").join(
        F.broadcast(digests) if few else digests, "digest", "left_semi")
    text = F.struct("term", "lang_id")
    names = checkpointed(spelled.groupBy("digest").agg(F.min(text).alias("first"), F.max(text).alias("last")))
    # With 64 bits, not even a billion terms are likely to hold one such pair.
    shared = [r["digest"] for r in names.filter("first <> last").select("digest").collect()]
    names = names.select("digest", F.lit("").alias("twin"), F.col("first.term").alias("term"))
    if not shared:
        return kept, names
    values = np.array(shared, np.int64).view(np.uint64)
    again = map_texts(docs.withColumn("row", F.monotonically_increasing_id()), lambda b: _count_texts(b, bits, values),
                        "group long, lang_id long, row long, digest long, term string")
    in_docs = again.groupBy("group", "row", "digest", "lang_id", "term").agg(F.count("*").alias("n"))
    split = in_docs.groupBy("group", "digest", "term", F.concat_ws(" ", "lang_id", "term").alias("twin")).agg(
        F.sum("n").alias("n"), F.count("*").alias("docs"))
    alone = ~F.col("digest").isin(shared)
    return (kept.filter(alone).unionByName(checkpointed(_kept(split, min_docs))),
            names.filter(alone).unionByName(split.select("digest", "twin", "term").distinct()))


def _share(count: str | Column, size: str, terms: str = "terms") -> Column:
    """The smoothed share of a term, as a whole number."""
    count = F.col(count) if isinstance(count, str) else count
    top = ((count + PRIOR).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")).cast("decimal(38,0)")
    return F.call_function("div", top, (F.col(size) + PRIOR * F.col(terms)).cast("decimal(38,0)")) + 1


def _compare(batches) -> Iterator[dict]:
    """For every two groups, the sum of the differences of their shares over the terms of each block."""
    for table in whole_groups(batches):
        for first, last in group_slices(table):
            rows = table.slice(first, last - first)
            place, share, term = (rows[c].to_numpy() for c in ("place", "share", "term"))
            groups, group = np.unique(place, return_inverse=True)
            none = term < 0  # one such row for each group, with the share of a term that it lacks
            usual = np.zeros(len(groups), np.int64)
            usual[group[none]] = share[none]
            terms, number = np.unique(term[~none], return_inverse=True)
            shares = np.tile(usual, (len(terms), 1))
            shares[number, group[~none]] = share[~none]
            for i, one in enumerate(groups):
                yield {"one": np.full(len(groups), one), "other": groups, "value": np.abs(shares - shares[:, i : i + 1]).sum(0)}


def source_pairs(groups: DataFrame, counts: DataFrame, block: int = BLOCK) -> DataFrame:
    """``group, item, value``: how far each other source of the language is from the group."""
    blocks = F.greatest(F.ceil(F.col("terms") / block), F.lit(1)).cast("int")
    tile = F.xxhash64("lang", "block")
    # Terms are told apart within a block by a number, so no digest is compared across languages.
    lacking = groups.filter("terms > 0").withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        tile.alias("tile"), F.col("group").alias("place"), _share(F.lit(0), "size").alias("share"), F.lit(-1).cast("long").alias("term"))
    number = F.xxhash64("digest", "twin").bitwiseAND((1 << 63) - 1)
    present = counts.withColumn("block", F.pmod(F.xxhash64("twin", "digest"), blocks).cast("int")).select(
        tile.alias("tile"), F.col("group").alias("place"), F.col("share"), number.alias("term"))
    sums = map_stream(by_tile(lacking.unionByName(present)), _compare, "one long, other long, value long").groupBy("one", "other").agg(F.sum("value").alias("value"))
    others = groups.select("lang", F.col("group").alias("other"), F.col("source").alias("item"))
    pairs = groups.select("lang", F.col("group").alias("one")).join(others, "lang").filter("one <> other")
    return pairs.join(sums, ["one", "other"], "left").select(F.col("one").alias("group"), "item", F.coalesce("value", F.lit(0)).alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP, bits: int = BITS, block: int = BLOCK) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart.

    Part ``pair`` ranks the other sources of the language by how far their words are from
    the source's.  Part ``term`` ranks the ``top`` terms that the source uses more than its
    language does.  Terms must be in ``min_docs`` documents of the language.
    """
    def known(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)

    docs = docs.select("text", known("lang"), known("source")).select(
        "text", "lang", "source", F.xxhash64("lang").alias("lang_id"), F.xxhash64("lang", "source").alias("group"))
    counts, names = term_counts(docs.select("text", "lang_id", "group"), min_docs, bits)
    found = docs.select("group", "lang", "source").distinct()
    sizes = counts.groupBy("group").agg(F.sum("n").alias("size"))
    # A term of a language has one total, whatever the number of sources that use it.
    first = F.col("group") == F.min("group").over(Window.partitionBy("digest", "twin"))
    of_lang = counts.withColumn("first", first).filter("first").join(found, "group").groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("total").alias("lang_size"))
    groups = checkpointed(found.join(sizes, "group", "left").join(of_lang, "lang", "left").na.fill(0))
    shares = counts.join(groups, "group").withColumns({"share": _share("n", "size"), "usual": _share("total", "lang_size")})

    best = Window.partitionBy("group").orderBy(F.desc("value"))
    above = shares.filter("share > usual").select("group", "digest", "twin", (F.col("share") - F.col("usual")).alias("value"))
    # All terms that tie for the last rank get their texts, which settle it.
    above = above.withColumn("rank", F.rank().over(best)).filter(F.col("rank") <= top).join(names, ["digest", "twin"])
    terms = above.select("group", F.col("term").alias("item"), "value").withColumn(
        "rank", F.row_number().over(best.orderBy(F.desc("value"), "item"))).filter(F.col("rank") <= top)
    pairs = source_pairs(groups, shares, block).withColumn("rank", F.row_number().over(best.orderBy(F.desc("value"), "item")))
    both = pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term")))
    return both.join(groups.select("group", "lang", "source"), "group").select(
        "lang", "source", "part", "item", F.col("value").cast("long").alias("value"), F.col("rank").cast("int").alias("rank"))
