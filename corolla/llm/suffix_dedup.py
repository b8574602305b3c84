"""Removal of long byte strings that occur more than once in a corpus.

Every byte covered by a ``width``-byte string that also starts anywhere else (in
the same text or another) is removed; strings are judged on the input.

1. Each window of ``width`` bytes picks an anchor inside it, the substring of
   ``ANCHOR`` bytes with the smallest hash, so equal windows pick equal anchors
   at equal offsets.  Neighbouring windows share anchors, so a text of n bytes
   has about ``2n / (width - ANCHOR)`` runs of windows.
2. Only runs whose anchor occurs again can hold repeats.  Runs that are equal as
   a whole are repeats without further work, and one of them stands for all.
3. What is left, runs that share an anchor and differ elsewhere, goes to a
   suffix sort around the anchors, forwards and backwards; windows that agree on
   both sides are repeats.

An anchor held by more than ``group_limit`` different runs never meets in one
task: its windows are counted one by one under 128-bit hashes with map-side sums.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corolla.llm.arrow import map_batches, text_bytes
from corolla.llm.rolling import Prefixes, mix
from corolla.llm.suffix_sort import sorted_with_common
from corolla.llm.storage import saved

ANCHOR = 40
#: Windows hashed at a time, so that a very long text needs no more memory than a short one.
BLOCK = 1 << 18
#: Bytes of text that a step takes together.  It works with many 8-byte numbers per byte, and a worker keeps hash
#: powers for the longest text it has seen.
PART_BYTES = 1_000_000
_INDEX_BITS = np.uint64(20)
RUN = "row_key long, start long, windows int, lead int, anchor long, content long"


def window_runs(data: np.ndarray, starts: np.ndarray, width: int) -> dict[str, np.ndarray]:
    """Runs of windows that share an anchor: text number, first window's start, count, anchor offset and hashes."""
    span = width - ANCHOR + 1
    found = []
    for begin in range(0, max(0, len(data) - width + 1), BLOCK):
        n = min(BLOCK, len(data) - width + 1 - begin)
        hashes = Prefixes(data[begin : begin + n + width - 1])
        grams = mix(hashes.every(ANCHOR))
        least = (grams >> _INDEX_BITS << _INDEX_BITS) | np.arange(len(grams), dtype=np.uint64)
        size = 1
        while 2 * size <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < span:
            least = np.minimum(least[: n], least[span - size :])
        at = (least[:n] & np.uint64((1 << 20) - 1)).astype(np.int64)
        # a run also ends where a text begins and where a text's last whole window has passed
        near = starts[(starts >= begin) & (starts <= begin + n + width)] - begin
        cuts = np.concatenate([[0], np.flatnonzero(at[1:] != at[:-1]) + 1, near, near - width + 1])
        cuts = np.unique(cuts[(cuts >= 0) & (cuts < n)])
        count = np.diff(np.append(cuts, n))
        text = np.searchsorted(starts, cuts + begin, "right") - 1
        whole = cuts + begin + width <= starts[text + 1]
        cuts, count, text = cuts[whole], count[whole], text[whole]
        lead = at[cuts] - cuts
        content = mix(hashes.of(cuts, cuts + count - 1 + width) + (lead * 1000 + count).astype(np.uint64))
        found.append((text, cuts + begin - starts[text], count, lead, grams[at[cuts]], content))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 6
    return dict(zip(("text", "start", "windows", "lead", "anchor", "content"), columns, strict=True))


def _find_runs(width: int):
    def run(batch: pa.RecordBatch) -> dict:
        runs = window_runs(*text_bytes(batch.column("body")), width)
        keys = batch.column("row_key").to_numpy()[runs["text"]]
        return runs | {
            "row_key": keys,
            "anchor": runs["anchor"].astype(np.uint64).view(np.int64),
            "content": runs["content"].astype(np.uint64).view(np.int64),
        }

    return run


def _cut_spans(width: int):
    """The text of each disputed run, from its first window's start to its last window's end."""

    def run(batch: pa.RecordBatch) -> dict | None:
        data, starts = text_bytes(batch.column("body"))
        lists = batch.column("runs")
        owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        runs = lists.flatten()
        start = runs.field("start").to_numpy() + starts[owner]
        length = runs.field("windows").to_numpy().astype(np.int64) - 1 + width
        ends = np.cumsum(length)
        if len(ends) == 0:
            return None
        flat = np.empty(ends[-1], np.uint8)
        for i in range(0, len(ends), 1000):  # an index per byte is eight times the text
            part = slice(i, i + 1000)
            begin, end = ends[i] - length[i], ends[part][-1]
            flat[begin:end] = data[np.arange(begin, end) + np.repeat((start - ends + length)[part], length[part])]
        offsets = np.concatenate([[0], ends]).astype(np.int64)
        span = pa.Array.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(flat)])
        keys = batch.column("row_key").to_numpy()[owner]
        return {name: runs.field(name) for name in ("start", "windows", "lead", "anchor", "copies")} | {
            "row_key": keys, "span": span}

    return run


SPAN = "row_key long, start long, windows int, lead int, anchor long, copies long, span binary"
MARK = "row_key long, start long, windows int"


def repeated_windows(
    data: np.ndarray, starts: np.ndarray, lead: np.ndarray, windows: np.ndarray, group: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Windows of different runs around equal anchors that occur more than once: run number and window within it."""
    at = starts[:-1] + lead
    right, right_common = sorted_with_common(data, at, starts[1:] - at, 1, group)
    left, left_common = sorted_with_common(data, at, lead, -1, group)
    runs, offsets = [], []
    for before in range(int(lead.max()) + 1 if len(lead) else 0):
        has = np.flatnonzero((before <= lead) & (before > lead - windows))
        if len(has) < 2:
            continue
        ahead, behind = np.empty(len(at), np.int64), np.empty(len(at), np.int64)
        ahead[right] = np.cumsum(right_common < width - before)
        behind[left] = np.cumsum(left_common < before)
        both = ahead[has] * (len(at) + 1) + behind[has]
        order = np.argsort(both, kind="stable")
        same = both[order][1:] == both[order][:-1]
        twice = has[order[np.append(same, False) | np.append(False, same)]]
        runs.append(twice)
        offsets.append(lead[twice] - before)
    return (np.concatenate(runs), np.concatenate(offsets)) if runs else (np.zeros(0, int), np.zeros(0, int))


def _intervals(run: np.ndarray, window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal stretches of consecutive windows of each run: run number, first window, count."""
    order = np.lexsort((window, run))
    run, window = run[order], window[order]
    new = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (window[1:] != window[:-1] + 1))) if len(run) else run
    return run[new], window[new], np.diff(np.append(new, len(run)))


def _sort_disputed(width: int):
    """Suffix-sort whole anchor groups, about PART_BYTES of text at a time."""

    def solve(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        column = {c: rows.column(c).to_numpy() for c in ("row_key", "start", "windows", "lead", "anchor", "copies")}
        spans = rows.column("span")
        data, starts = text_bytes(spans.chunk(0) if spans.num_chunks else pa.array([], pa.binary()))
        group = np.cumsum(np.append(False, column["anchor"][1:] != column["anchor"][:-1]))
        windows, lead = column["windows"].astype(np.int64), column["lead"].astype(np.int64)
        run, window, count = _intervals(*repeated_windows(data, starts, lead, windows, group, width))
        alone = column["copies"][run] == 1  # whole copies are marked already
        run, window, count = run[alone], window[alone], count[alone]
        return pa.RecordBatch.from_arrays(
            [pa.array(column["row_key"][run]), pa.array(column["start"][run] + window), pa.array(count, pa.int32())],
            names=["row_key", "start", "windows"])

    def run(batches):
        held, size = [], 0
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            held.append(table)
            size += table.nbytes
            if size >= PART_BYTES:
                together = pa.concat_tables(held)
                anchors = together.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))  # the last group may go on
                if whole:
                    yield solve(together.slice(0, whole))
                held = [together.slice(whole)]
                size = held[0].nbytes
        if held:
            yield solve(pa.concat_tables(held))

    return run


def _hash_windows(width: int):
    """Every window of a run under two 64-bit hashes."""

    def run(batch: pa.RecordBatch) -> dict:
        data, starts = text_bytes(batch.column("span"))
        windows = batch.column("windows").to_numpy().astype(np.int64)
        owner = np.repeat(np.arange(batch.num_rows), windows)
        window = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = starts[owner] + window
        first, second = (mix(Prefixes(data, seed).of(at, at + width)).view(np.int64) for seed in (1, 2))
        return {"row_key": batch.column("row_key").to_numpy()[owner], "first": first, "second": second,
                "start": batch.column("start").to_numpy()[owner] + window,
                "copies": batch.column("copies").to_numpy()[owner]}

    return run


def _apply_marks(width: int, whole_characters: bool):
    """Removed spans of each text and the bytes that are left."""

    def run(batch: pa.RecordBatch) -> dict:
        data, starts = text_bytes(batch.column("body"))
        lists = batch.column("marks").fill_null([])
        owner = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
        marks = lists.flatten()
        begin = marks.field("start").to_numpy() + starts[owner]
        end = begin + marks.field("windows").to_numpy() - 1 + width
        order = np.argsort(begin, kind="stable")
        owner, begin, end = owner[order], begin[order], np.maximum.accumulate(end[order]) if len(end) else end
        new = np.flatnonzero(np.append(True, (begin[1:] > end[:-1]) | (owner[1:] != owner[:-1]))) if len(end) else order
        begin, end, owner = begin[new], end[np.append(new[1:] - 1, len(end) - 1)] if len(new) else end, owner[new]
        keep = np.ones(len(data) + 1, np.int8)
        for a, b in zip(begin, end, strict=True):
            keep[a:b] = 0
        keep = keep[:-1].astype(bool)
        if whole_characters:
            character = np.cumsum((data & 0xC0) != 0x80)
            keep &= np.bincount(character[~keep], minlength=len(data) + 1)[character] == 0
        left = np.concatenate([[0], np.cumsum(keep)])[starts]
        kept = data[keep]
        n_spans = np.bincount(owner, minlength=batch.num_rows)
        at = np.concatenate([[0], np.cumsum(n_spans)]).astype(np.int32)
        spans = pa.StructArray.from_arrays(
            [pa.array(begin - starts[owner]), pa.array(end - starts[owner])], names=["start", "end"])
        return {name: batch.column(name) for name in batch.schema.names if name not in ("body", "marks")} | {
            "n_bytes": np.diff(starts),
            "removed": pa.ListArray.from_arrays(pa.array(at), spans),
            "kept": pa.Array.from_buffers(
                pa.large_binary(), batch.num_rows, [None, pa.py_buffer(left.astype(np.int64)), pa.py_buffer(kept)]),
        }

    return run


def remove_repeats(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 200, group_limit: int = 20_000,
    whole_characters: bool = False,
) -> DataFrame:
    """Cut every byte covered by a ``width``-byte string that starts more than once in the corpus.

    Returns ``docs`` with n_bytes, removed (array of [start, end) byte spans) and kept
    (binary) in place of the text; other columns with these names are replaced.  A
    null text counts as empty; texts shorter than ``width`` stay whole; repeated rows
    are repeats of each other, null or repeated ids included.  With
    ``whole_characters``, what a cut leaves of a UTF-8 character goes too, so that
    ``kept`` is text again.
    """
    if width <= ANCHOR:
        raise ValueError(f"width must be over {ANCHOR}")
    others = [c for c in docs.columns if c not in (text_column, "n_bytes", "removed", "kept")]
    texts = docs.select(
        F.xxhash64(id_column, text_column).alias("row_key"), F.struct(*others).alias("row"),
        F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("body"))
    runs = map_batches(texts.where(F.length("body") >= width).select("row_key", "body"), _find_runs(width), RUN, PART_BYTES)
    # counts are written before they are joined, so that Spark can split the runs of a frequent anchor
    again = saved(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    runs = saved(runs.join(again, "anchor"), "runs")

    contents = saved(runs.groupBy("anchor", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("row_key", "start", "windows", "lead")).alias("run")), "contents")
    copied = runs.join(contents.where("copies > 1").select("anchor", "content"), ["anchor", "content"])
    marks = [copied.select("row_key", "start", "windows")]

    held = saved(contents.groupBy("anchor").agg(F.count("*").alias("runs")).where("runs > 1"), "disputed")
    disputed = contents.join(held, "anchor").select("anchor", "runs", "copies", "run.*")
    marks.append(
        _spans(texts, disputed.where(F.col("runs") <= group_limit), width)
        .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_sort_disputed(width), MARK))
    if (held.agg(F.max("runs")).first()[0] or 0) > group_limit:
        windows = map_batches(
            _spans(texts, disputed.where(F.col("runs") > group_limit), width), _hash_windows(width),
            "row_key long, start long, first long, second long, copies long", PART_BYTES)
        twice = windows.groupBy("first", "second").agg(F.sum("copies").alias("n")).where("n > 1")
        marks.append(windows.join(twice, ["first", "second"]).select("row_key", "start", F.lit(1).alias("windows")))

    per_text = reduce(DataFrame.unionByName, marks).groupBy("row_key").agg(
        F.collect_list(F.struct("start", "windows")).alias("marks"))
    return map_batches(
        texts.join(per_text, "row_key", "left").drop("row_key"), _apply_marks(width, whole_characters),
        f"row {texts.schema['row'].dataType.simpleString()}, n_bytes long, "
        "removed array<struct<start: long, end: long>>, kept binary", PART_BYTES,
    ).select("row.*", "n_bytes", "removed", "kept")


def _spans(texts: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    per_text = runs.groupBy("row_key").agg(
        F.collect_list(F.struct("start", "windows", "lead", "anchor", "copies")).alias("runs"))
    return map_batches(texts.join(per_text, "row_key"), _cut_spans(width), SPAN, PART_BYTES)
