"""Benchmark passages inside documents, by a prefix-filtered join of word windows.

A benchmark item's windows are ``width`` consecutive words each (a shorter item is one
window).  A document can only contain a window if it has the window's rarest
word, so that word alone is looked up.  Where it occurs, the window's place
follows from the word's position; if it fits into the document there, all its
words are compared in order.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corolla.llm.arrow import map_batches
from corolla.llm.storage import saved

#: A-Z to a-z; ASCII other than letters and digits to space; other bytes as they are.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


def windows_of(words: list[bytes], width: int) -> list[tuple[bytes, ...]]:
    return [tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))] if words else []


def _count_known(known, batch: pa.RecordBatch) -> dict:
    """Occurrences of the benchmark's words in a batch of documents."""
    counts: Counter = Counter()
    for text in batch.column("text"):
        counts.update(filter(known.value.__contains__, words_of(text.as_py())))
    return {"word": list(counts), "n": list(counts.values())}


def prefix_index(items: list[tuple[str | None, str]], frequency: dict[bytes, int], width: int) -> dict[bytes, list]:
    """By each window's rarest word: its place in the window, the window and the items that hold it."""
    holders: dict[tuple[bytes, ...], set[str]] = {}
    for item_id, text in items:
        for window in windows_of(words_of(text), width):
            holders.setdefault(window, set()).update([] if item_id is None else [item_id])
    index: dict[bytes, list] = {}
    for window, ids in holders.items():
        at = min(range(len(window)), key=lambda i: (frequency.get(window[i], 0), window[i], i))
        index.setdefault(window[at], []).append((at, list(window), ids))
    return index


def find_windows(words: list[bytes], index: dict[bytes, list]) -> tuple[list[tuple[int, int]], set[str]]:
    """Maximal [start, end) stretches of words inside occurring windows, and the items found."""
    spans, items = [], set()
    for position, word in enumerate(words):
        for at, window, ids in index.get(word, ()):
            start, end = position - at, position - at + len(window)
            if start >= 0 and end <= len(words) and words[start:end] == window:
                spans.append((start, end))
                items |= ids
    return merge(spans), items


def merge(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _search(index, text_column: str, batch: pa.RecordBatch) -> dict:
    counts, hits, found = [], [], []
    rows = zip(batch.column(text_column), batch.column("hits").to_pylist(), batch.column("items").to_pylist(), strict=True)
    for text, before, known in rows:
        words = words_of(text.as_py())
        spans, items = find_windows(words, index.value)
        counts.append(len(words))
        hits.append([{"start": a, "end": b} for a, b in merge([*((s["start"], s["end"]) for s in before), *spans])])
        found.append(sorted({*known, *items}))
    kept = {c: batch.column(c) for c in batch.schema.names}
    return kept | {"n_words": np.array(counts, np.int64), "hits": hits, "items": found}


def contaminated_words(
    docs: DataFrame, benchmark: DataFrame, text_column: str = "text",
    item_column: str = "item_id", item_text_column: str = "text", width: int = 10, items_at_once: int = 50_000,
) -> DataFrame:
    """``docs`` with n_words, hits (word spans inside benchmark windows) and items (ids they are from, as sorted strings).

    Words are runs of characters other than ASCII punctuation, white space and
    controls, with A-Z lower-cased.  A null text has no words.  Items without
    a word are passed over; those without an id give hits but no entry in items, and
    items that share an id count as one.  Columns
    named like the new ones are replaced.  The benchmark is searched in blocks of
    about ``items_at_once`` items, so that what is broadcast does not grow with it.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), F.col(item_text_column).alias("text"))
    items = items.where("text is not null")
    blocks = max(1, -(-items.count() // items_at_once))
    texts = docs.select(F.col(text_column).cast("string").alias("text"))
    found = docs.withColumns({
        "n_words": F.lit(0).cast("long"), "hits": F.expr("cast(array() as array<struct<start: int, end: int>>)"),
        "items": F.expr("cast(array() as array<string>)")})
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema)
    share = docs.sparkSession.sparkContext.broadcast
    for block in range(blocks):
        part = [(r.item, r.text) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()]
        known = share({w for _, text in part for w in words_of(text)})
        counts = map_batches(texts, partial(_count_known, known), "word binary, n long")
        frequency = {bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
        if block:
            found = saved(found, "searched")  # so that workers hold one block at a time
        index = share(prefix_index(part, frequency, width))
        found = map_batches(found, partial(_search, index, text_column), schema)
    return found
