"""Find the phrases whose words keep company more than their frequencies explain.

Phrases have two to four words and do not cross punctuation.  They are found in two steps:

1. Candidates, by length.  A phrase can only be frequent if the two that it contains and
   that are one word shorter are frequent too, so only such phrases are looked at.  They
   are counted under short codes.  Phrases may share a code, which can make one look more
   frequent but never less, so no frequent phrase is missed.  Which phrases passed is told
   to all tasks as a bitmap of fixed size.
2. Exact counts.  The candidates are put in tries, stored as double arrays, of a bounded
   number of phrases each.  A trie is sent to all tasks, which walk it from every word of
   their texts at once, one level after the other, and count the phrases that they reach.

Texts are joined back only to phrases that may be reported.

Odd rows: a missing text has no phrases; a missing language is called ``und``.  Repeated rows
count each time.  Other columns are ignored.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.llm.arrow import BLOCK, map_batches, map_stream, map_texts, text_blocks, utf8
from stockroom.llm.wordhash import byte_class, first_words, locate_words, mix
from stockroom.session import checkpointed

SEPARATORS = byte_class((0x0A, 0x0D), *((ord(c), ord(c)) for c in ".,;:!?"))
IN_WORDS = ~(SEPARATORS | byte_class((0x09, 0x09), (0x20, 0x20)))
LONGEST = 4  # words
MIN_COUNT = 30
TOP = 2000  # phrases reported for each language
COVERED = 80  # per cent of a phrase's occurrences that lie in a longer one, which replaces it
SCALE = 2_000_000
FILTER_BITS = 26  # the bitmap has 2**26 bits
TRIE = 250_000  # phrases in one trie, about
TRIES = 8  # walked in one pass over the texts
SLICE = 2048  # phrases whose counts are summed together
SLICES = 64  # parts of a language that are ranked apart first
SMALL = 1_000_000  # words that may be sent to every task
WORDS = [f"w{i + 1}" for i in range(LONGEST)]  # a phrase as the hashes of its words; 0 where it has none


class Text(NamedTuple):
    """The words of a block of texts: their hashes, which tell languages apart, and whether each begins a piece."""

    hashes: np.ndarray
    begins_piece: np.ndarray
    row: np.ndarray
    located: tuple


def read_text(batch) -> Text:
    texts = utf8(batch["text"])
    words = locate_words(texts, IN_WORDS, b"\n")
    row = np.repeat(np.arange(len(texts)), np.diff(first_words(texts, words.begins)))
    pieces = np.cumsum(SEPARATORS[np.frombuffer(words.data, np.uint8)])[words.begins]
    hashes = mix(words.hashes + batch["lang_id"].to_numpy().view(np.uint64)[row]) | np.uint64(1)
    return Text(hashes, np.diff(pieces, prepend=-1) != 0, row, words)


def _slot(codes: np.ndarray) -> np.ndarray:
    return mix(codes) >> np.uint64(64 - FILTER_BITS)


def _passes(codes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    slots = _slot(codes)
    return bitmap[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1) == 1


def _longer(codes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The codes of phrases with one more word: half stands for the phrase so far, half for the word."""
    return (mix(codes) >> np.uint64(32) << np.uint64(32)) | (hashes >> np.uint64(32))


def phrase_codes(text: Text, length: int, bitmap: np.ndarray) -> np.ndarray:
    """The codes of all phrases of ``length`` words of which both parts that are one word shorter have passed."""
    codes, whole = text.hashes, np.ones(len(text.hashes), bool)
    for n in range(1, length):
        if n == length - 1:
            whole &= _passes(codes, bitmap)
        codes = _longer(codes[:-1], text.hashes[n:])
        whole = whole[:-1] & whole[1:] & ~text.begins_piece[n:]
    return codes[whole]


def _bitmap(codes: DataFrame) -> np.ndarray:
    """Marks the slots of all codes; at most 2**20 numbers reach the driver."""
    slots = map_batches(codes.select("code"), lambda b: {"slot": _slot(b["code"].to_numpy().view(np.uint64)).view(np.int64)}, "slot long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (F.col("slot") % 64).cast("int"))
    marked = slots.groupBy(F.floor(F.col("slot") / 64).alias("at")).agg(F.bit_or(bit).alias("bits")).toPandas()
    out = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    out[marked["at"].to_numpy(np.int64)] = marked["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def _halves(batch) -> dict:
    """What stands for each phrase in the codes of longer ones."""
    return {"code": batch["code"], "own": (mix(batch["code"].to_numpy().view(np.uint64)) >> np.uint64(32)).view(np.int64)}


def candidates(docs: DataFrame, words: DataFrame, min_count: int) -> DataFrame:
    """All phrases that may occur ``min_count`` times, and the frequent ``words`` (``code, lang_id``) themselves."""
    last = words.select(F.col("code").alias("next"), F.shiftrightunsigned("code", 32).alias("low"))
    shorter = words.select("lang_id", "code", F.col("code").alias("w1"), *[F.lit(0).cast("long").alias(w) for w in WORDS[1:]])
    out = [shorter]
    for length in range(2, LONGEST + 1):
        sent = docs.sparkSession.sparkContext.broadcast(_bitmap(shorter))

        def work(batch, length=length, sent=sent):
            codes, n = np.unique(phrase_codes(read_text(batch), length, sent.value), return_counts=True)
            return {"code": codes.view(np.int64), "n": n}

        found = map_texts(docs, work, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
        halves = map_batches(shorter.select("code").distinct(), _halves, "code long, own long")
        known = shorter.join(halves, "code").drop("code")
        split = found.select("code", F.shiftrightunsigned("code", 32).alias("own"), F.col("code").bitwiseAND(0xFFFFFFFF).alias("low"))
        joined = split.join(known, "own").join(last, "low").withColumn(WORDS[length - 1], F.col("next"))
        shorter = checkpointed(joined.select("lang_id", "code", *WORDS))
        sent.destroy()
        out.append(shorter)
    return reduce(DataFrame.unionByName, out).drop("code")


class Trie(NamedTuple):
    """A double array: the child of state ``s`` by digit ``d`` is ``base[s] + d`` if ``parent`` of that is ``s``.

    A word is three digits, its place among the ``words``.  State 0 leads nowhere, 1 is the root.
    """

    words: np.ndarray
    base: np.ndarray
    parent: np.ndarray
    phrase: np.ndarray  # the phrase that ends in each state, counted from 1


DIGITS = (16, 8, 0)  # how far each digit of a place is shifted
ROOT, FIRST_FREE = 1, 512


def _place(taken: np.ndarray, parents: np.ndarray, digits: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Bases for the states of ``parents`` (sorted, one entry for each child) so that all children get free places.

    States with several children try free places at random, all at once, until none overlap.
    Those with one take what is free.
    """
    first = np.flatnonzero(np.diff(parents, prepend=-1))
    fan = np.diff(np.append(first, len(parents)))
    base = np.zeros(len(first), np.int64)
    open_, tries = np.flatnonzero(fan > 1), 0
    while len(open_):
        tries += 1
        free = np.flatnonzero(~taken[FIRST_FREE:-256]) + FIRST_FREE
        if tries % 16 == 0 or len(free) < len(open_):
            taken = np.concatenate((taken, np.zeros(len(taken) // 4 + 4 * len(open_), bool)))
            continue
        base[open_] = rng.choice(free, len(open_)) - digits[first[open_]]
        of = np.repeat(open_, fan[open_])
        starts = np.cumsum(fan[open_]) - fan[open_]
        child = np.arange(len(of)) - np.repeat(starts, fan[open_]) + np.repeat(first[open_], fan[open_])
        places = base[of] + digits[child]
        claim = np.full(len(taken), -1, np.int64)
        claim[places] = of
        good = np.logical_and.reduceat(~taken[places] & (claim[places] == of), starts)
        taken[places[np.repeat(good, fan[open_])]] = True
        open_ = open_[~good]
    single = np.flatnonzero(fan == 1)
    free = np.flatnonzero(~taken[FIRST_FREE:])[: len(single)] + FIRST_FREE
    if len(free) < len(single):
        grown = np.arange(len(taken), len(taken) + len(single) - len(free))
        taken, free = np.concatenate((taken, np.zeros(len(grown) + 512, bool))), np.concatenate((free, grown))
    base[single] = free - digits[first[single]]
    taken[free] = True
    return np.repeat(base, fan), taken


def build_trie(phrases: np.ndarray) -> Trie:
    """The trie of distinct phrases, given as rows of word hashes."""
    words = np.unique(phrases[phrases != 0])
    codes = np.searchsorted(words, phrases)
    state = np.full(len(phrases), ROOT, np.int64)
    taken, rng = np.zeros(2 * FIRST_FREE + 3 * len(phrases), bool), np.random.default_rng(0)
    links = []
    for n in range(LONGEST):
        at = np.flatnonzero(phrases[:, n])
        for shift in DIGITS:
            edges, number = np.unique(state[at] * 256 + (codes[at, n] >> shift & 255), return_inverse=True)
            if len(edges):
                base, taken = _place(taken, edges // 256, edges % 256, rng)
                links.append((edges // 256, base, base + edges % 256))
                state[at] = links[-1][2][number]
    size = max([FIRST_FREE, *(int(child.max()) for _, _, child in links)]) + 512
    base, parent, phrase = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.zeros(size, np.int32)
    for source, start, child in links:
        base[source], parent[child] = start, source
    phrase[state] = np.arange(1, len(phrases) + 1)
    return Trie(words, base, parent, phrase)


def step(trie: Trie, states: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """The states after one more word."""
    for shift in DIGITS:
        new = trie.base[states] + (codes >> shift & 255)
        states = np.where(trie.parent[new] == states, new, 0)
    return states


def count_phrases(trie: Trie, text: Text, counts: np.ndarray) -> None:
    """Add the occurrences of the trie's phrases to ``counts``; entry 0 is of no meaning."""
    if not len(trie.words):
        return
    codes = np.minimum(np.searchsorted(trie.words, text.hashes), len(trie.words) - 1)
    known = trie.words[codes] == text.hashes
    at = np.flatnonzero(known)
    states = step(trie, np.full(len(at), ROOT), codes[at])
    for n in range(1, LONGEST + 1):
        alive = states > 0
        at, states = at[alive], states[alive]
        counts += np.bincount(trie.phrase[states], minlength=len(counts))
        more = at + n < len(codes)
        at, states = at[more], states[more]
        more = known[at + n] & ~text.begins_piece[at + n]
        at, states = at[more], states[more]
        states = step(trie, states, codes[at + n])


def _sum_slices(batches) -> Iterator[dict]:
    """Add up what all tasks have counted for the phrases of one slice; only the sums are held."""
    ids, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        found, counts = (np.frombuffer(b"".join(batch[c].to_pylist()), np.int64) for c in ("ids", "counts"))
        ids, place = np.unique(np.concatenate((ids, found)), return_inverse=True)
        added = np.concatenate((sums, counts))
        sums = np.zeros(len(ids), np.int64)
        np.add.at(sums, place, added)
    yield {"id": ids, "f": sums}


def exact_counts(docs: DataFrame, phrases: DataFrame, trie: int) -> DataFrame:
    """``phrases`` with ``f``, how often each occurs.  Every ``TRIES`` tries take one pass over the texts."""
    numbered = checkpointed(phrases.distinct().withColumn("id", F.monotonically_increasing_id()))
    parts = numbered.count() // trie + 1
    # Where a text leads into a phrase of two words, it stays in one trie.
    part = F.pmod(F.xxhash64("w1", "w2"), F.lit(parts))

    def build(number: int):
        rows = numbered.filter(part == number).select("id", *WORDS).toPandas()
        built = build_trie(rows[WORDS].to_numpy(np.int64).view(np.uint64))
        return docs.sparkSession.sparkContext.broadcast((built, rows["id"].to_numpy(np.int64))), len(rows)

    counted = []
    for start in range(0, parts, TRIES):
        built = [build(number) for number in range(start, min(start + TRIES, parts))]
        sent = [b for b, _ in built]
        first = np.cumsum([0, *(-(-size // SLICE) for _, size in built)]).tolist()

        def work(batches, sent=sent, first=first) -> Iterator[dict]:
            tries = [(*b.value, np.zeros(len(b.value[1]) + 1, np.int64)) for b in sent]
            for batch in batches:
                for block in text_blocks(batch, BLOCK):
                    text = read_text(block)
                    for trie, _, counts in tries:
                        count_phrases(trie, text, counts)
            for number, (_, ids, counts) in zip(first, tries):
                for at in range(0, len(ids), SLICE):
                    part = counts[1 + at : 1 + at + SLICE]
                    yield {"slice": [number + at // SLICE], "ids": [ids[at : at + SLICE][part > 0].tobytes()], "counts": [part[part > 0].tobytes()]}

        partial = map_stream(docs, work, "slice int, ids binary, counts binary")
        counted.append(checkpointed(map_stream(partial.repartitionById(max(1, first[-1]), "slice"), _sum_slices, "id long, f long")))
        for b in sent:
            b.destroy()
    return numbered.join(reduce(DataFrame.unionByName, counted), "id").drop("id")


def _part(start: int, stop: int) -> list[Column]:
    """The columns of a phrase's words from ``start`` to ``stop``, as a phrase of its own."""
    return [F.col(WORDS[start + i]).alias(w) if start + i < stop else F.lit(0).cast("long").alias(w) for i, w in enumerate(WORDS)]


def _of_length(df: DataFrame, n: int) -> DataFrame:
    return df.filter((F.col(WORDS[n - 1]) != 0) & (F.col(WORDS[n]) == 0 if n < LONGEST else F.lit(True)))


def scored(counts: DataFrame) -> DataFrame:
    """The phrases that no longer one replaces, with the score of their weakest cut."""
    lengths = range(2, LONGEST + 1)
    inside = [_of_length(counts, n).select(*_part(i, i + m), F.col("f").alias("longer"))
              for n in lengths for m in range(2, n) for i in range(n - m + 1)]
    longer = reduce(DataFrame.unionByName, inside).groupBy(WORDS).agg(F.max("longer").alias("longer"))
    phrases = counts.filter("w2 <> 0").join(longer, WORDS, "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED * F.col("f"))).drop("longer")
    # Both parts of every cut are frequent, so they have been counted.
    phrases = checkpointed(phrases.withColumn("phrase", F.monotonically_increasing_id()))
    parts = [_of_length(phrases, n).select("phrase", F.lit(k).alias("k"), F.lit(side).alias("side"), *_part(*ends))
             for n in lengths for k in range(1, n) for side, ends in (("l", (0, k)), ("r", (k, n)))]
    found = reduce(DataFrame.unionByName, parts).join(counts.select(*WORDS, F.col("f").alias("part")), WORDS)
    cuts = found.groupBy("phrase", "k").agg(*[F.max(F.when(F.col("side") == s, F.col("part"))).alias(s) for s in ("l", "r")])
    score = F.call_function("div", (F.col("f").cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(8,0)")).cast("decimal(38,0)"),
                            (F.col("l") + F.col("r")).cast("decimal(38,0)"))
    best = cuts.join(phrases.select("phrase", "f"), "phrase").groupBy("phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    return phrases.join(best, "phrase").select("lang_id", *WORDS, F.col("f").alias("a"), "cut.l", "cut.r", "cut.score")


def _spell(batch, wanted: np.ndarray | None) -> dict:
    text = read_text(batch)
    hashes, at = np.unique(text.hashes, return_index=True)
    if wanted is not None:
        known = np.isin(hashes, wanted, assume_unique=True)
        hashes, at = hashes[known], at[known]
    data = text.located.data.lower()  # A-Z only
    begins, ends = text.located.begins[at].tolist(), text.located.ends[at].tolist()
    return {"word": hashes.view(np.int64), "term": [data[a:b].decode() for a, b in zip(begins, ends, strict=True)]}


def with_texts(docs: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add ``phrase``, the words with one space between them."""
    phrases = checkpointed(phrases.withColumn("id", F.monotonically_increasing_id()))
    words = phrases.select("id", F.posexplode(F.array(WORDS)).alias("at", "word")).filter("word <> 0")
    wanted = words.select("word").distinct()
    few = wanted.limit(SMALL + 1).toPandas()["word"].to_numpy(np.int64).view(np.uint64)
    if len(few) <= SMALL:
        terms = map_texts(docs, lambda b: _spell(b, few), "word long, term string")
    else:
        terms = map_texts(docs, lambda b: _spell(b, None), "word long, term string").join(wanted, "word", "left_semi")
    terms = terms.groupBy("word").agg(F.min("term").alias("term"))
    spelled = words.join(terms, "word").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("at", "term")))["term"].alias("terms"))
    return phrases.join(spelled.select("id", F.array_join("terms", " ").alias("phrase")), "id")


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, trie: int = TRIE) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the best phrases of each language.

    ``a`` is how often the phrase occurs, ``l`` and ``r`` how often its two parts do, where it
    is cut so that the score, which compares them, is lowest.  ``n`` counts the language's words.
    """
    named = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    docs = named.select("text", F.xxhash64("lang").alias("lang_id"))

    def count_words(batch):
        text = read_text(batch)
        words, at, n = np.unique(text.hashes, return_index=True, return_counts=True)
        return {"lang_id": batch["lang_id"].to_numpy()[text.row[at]], "code": words.view(np.int64), "n": n}

    words = checkpointed(map_texts(docs, count_words, "lang_id long, code long, n long").groupBy("lang_id", "code").agg(F.sum("n").alias("n")))
    frequent = words.filter(F.col("n") >= min_count).select("lang_id", "code")
    counts = checkpointed(exact_counts(docs, candidates(docs, frequent, min_count), trie).filter(F.col("f") >= min_count))
    order = [F.desc("score"), F.desc("a")]
    parts = Window.partitionBy("lang_id", F.pmod(F.xxhash64(*WORDS), F.lit(SLICES))).orderBy(*order)
    whole = Window.partitionBy("lang_id").orderBy(*order)
    best = scored(counts)
    for window in (parts, whole):  # ties for the last rank stay until their texts settle it
        best = best.withColumn("rank", F.rank().over(window)).filter(F.col("rank") <= top)
    ranked = with_texts(docs, best).withColumn("rank", F.row_number().over(whole.orderBy(*order, "phrase"))).filter(F.col("rank") <= top)
    langs = named.groupBy("lang").count().select("lang", F.xxhash64("lang").alias("lang_id"))
    sizes = words.groupBy("lang_id").agg(F.sum("n").alias("n")).join(langs, "lang_id")
    return ranked.join(sizes, "lang_id").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", F.col("score").cast("long").alias("score"))
