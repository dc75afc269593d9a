"""Format conversations for training, with a loss mask over the assistant's tokens.

A conversation is rendered as ``<|turn|>role<|text|>text<|end|>`` for each turn and encoded
once.  Tokens come with their offsets; the texts of the assistant are spans of the rendered
conversation, so both are sorted and a binary search finds each span's tokens.  The three
marks are tokens of their own, so no token reaches over the edge of a text.

Texts and roles may hold the marks themselves.  A backslash is put into every ``<|`` (and
one more where some are there), and ``unescape`` takes it out again.

Odd rows: null texts and roles are empty.  Turns with equal numbers are ordered by role and
text, missing numbers come first, and repeated rows are repeated turns.  Every row without
a ``conv_id`` is a conversation of its own.  Other columns are ignored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from stockroom.llm.arrow import map_batches

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED = "assistant"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and the spans of the texts to learn from."""
    parts, spans, size = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{TEXT}", escape(text)
        parts += [head, body, END]
        size += len(head)
        if role == LEARNED:
            spans.append((size, size + len(body)))
        size += len(body) + len(END)
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation, as ``(role, text)``."""
    turns = (turn.split(TEXT) for turn in formatted.removesuffix(END).split(END)) if formatted else ()
    return [(unescape(role.removeprefix(TURN)), unescape(text)) for role, text in turns]


def loss_mask(offsets: list[tuple[int, int]], spans: list[tuple[int, int]]) -> np.ndarray:
    """Mark the tokens that lie in a span; offsets and spans are in order."""
    starts = np.array([a for a, _ in offsets], np.int64)
    mask = np.zeros(len(starts), bool)
    edges = np.searchsorted(starts, np.array(spans, np.int64).reshape(-1, 2))
    for first, last in edges:
        mask[first:last] = True
    return mask


@lru_cache(maxsize=1)
def chat_tokenizer(description: str) -> Tokenizer:
    """A tokenizer that knows the marks, kept by the worker process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
    tokenizer = Tokenizer.from_str(description)
    tokenizer.add_special_tokens([AddedToken(x, normalized=False) for x in (TURN, TEXT, END)])
    return tokenizer


def masked_texts(tokenizer: Tokenizer, ids: list[int], mask: list[bool]) -> Iterator[str]:
    """The text of each run of tokens under the loss mask."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], np.array(mask, np.int8), [0]))))
    for first, last in edges.reshape(-1, 2):
        yield unescape(tokenizer.decode(ids[first:last], skip_special_tokens=False))


def format_chats(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """``conv_id, formatted, ids, loss`` for each conversation; ``loss`` marks the tokens to learn.

    ``tokenizer_path`` is a byte-level ``tokenizers`` file; the marks get the ids after its last.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = conversations.sparkSession.sparkContext.broadcast(file.read())
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    grouped = (
        conversations.select(F.col("conv_id").cast("long").alias("conv_id"), row.alias("row"), alone.alias("alone"))
        .groupBy("conv_id", "alone")
        .agg(F.sort_array(F.collect_list("row")).alias("turns"))
    )

    def work(batch):
        tokenizer = chat_tokenizer(shared.value)
        out = {"conv_id": batch["conv_id"], "formatted": [], "ids": [], "loss": []}
        for turns in batch["turns"].to_pylist():
            formatted, spans = render([(t["role"], t["text"]) for t in turns])
            encoded = tokenizer.encode(formatted, add_special_tokens=False)
            out["formatted"].append(formatted)
            out["ids"].append(encoded.ids)
            out["loss"].append(loss_mask(encoded.offsets, spans))
        return out

    return map_batches(grouped.select("conv_id", "turns"), work, "conv_id long, formatted string, ids array<int>, loss array<boolean>")


def read_back(formatted: DataFrame, tokenizer_path: str) -> DataFrame:
    """``conv_id, roles, texts, learned, formatted_chars`` as a training job would see them.

    Turns come from the formatted text, and ``learned`` holds what the tokens under the loss mask decode to.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = formatted.sparkSession.sparkContext.broadcast(file.read())

    def work(batch):
        tokenizer = chat_tokenizer(shared.value)
        rendered = batch["formatted"].to_pylist()
        turns = [parse(text) for text in rendered]
        return {
            "conv_id": batch["conv_id"],
            "roles": [[role for role, _ in x] for x in turns],
            "texts": [[text for _, text in x] for x in turns],
            "learned": ["".join(masked_texts(tokenizer, ids, mask))
                        for ids, mask in zip(batch["ids"].to_pylist(), batch["loss"].to_pylist(), strict=True)],
            "formatted_chars": [len(text) for text in rendered],
        }

    return map_batches(formatted.select("conv_id", "formatted", "ids", "loss"), work,
                       "conv_id long, roles array<string>, texts array<string>, learned string, formatted_chars long")


def chat_digests(conversations: DataFrame, tokenizer_path: str) -> DataFrame:
    """Sizes and digests of every formatted conversation, read back from the formatted text and the loss mask."""
    back = read_back(format_chats(conversations, tokenizer_path), tokenizer_path)
    turns = F.zip_with("roles", "texts", lambda role, text: F.concat(role, F.lit("\n"), text, F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("roles").cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
