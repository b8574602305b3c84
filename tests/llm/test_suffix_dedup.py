"""Repeated byte strings against a dictionary of every window, and the suffix sort against sorted()."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from corolla.llm import suffix_dedup
from corolla.llm.suffix_sort import sorted_with_common


def brute_force(texts: list[bytes], width: int) -> list[tuple[int, int, bytes]]:
    seen: dict[bytes, int] = {}
    for t in texts:
        for i in range(len(t) - width + 1):
            seen[t[i : i + width]] = seen.get(t[i : i + width], 0) + 1
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - width + 1):
            if seen[t[i : i + width]] > 1:
                gone[i : i + width] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((int(gone.sum()), spans, bytes(np.frombuffer(t, np.uint8)[~gone])))
    return out


def corpus(seed: int) -> list[str]:
    """Invented words with shared passages, near copies, exact copies and runs of one letter."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 7))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = prose(70), prose(300)
    texts = [None, "", "short", "z" * 700, "ab" * 300]
    for _ in range(25):
        cut = rng.randint(0, 250)
        texts.append(prose(rng.randint(0, 90)) + passage[cut:] + prose(rng.randint(0, 90)))
        near = base.split(" ")
        near[rng.randrange(300)] = prose(1)
        texts.append(" ".join(near))
    return texts + [base, base, prose(400), prose(400) * 2]


@pytest.mark.parametrize("group_limit", [20_000, 3])
def test_removes_what_a_dictionary_of_windows_finds(spark, group_limit):
    texts = corpus(1)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, id string, marks int")
    got = {r.doc_id: r for r in suffix_dedup.remove_repeats(docs.repartition(5), group_limit=group_limit).collect()}
    want = brute_force([(t or "").encode() for t in texts], 200)
    for i, (removed, spans, kept) in enumerate(want):
        assert (sum(s.end - s.start for s in got[i].removed), len(got[i].removed), bytes(got[i].kept)) == (removed, spans, kept), i
    assert len(got) == len(texts)


def test_repeated_rows_and_null_ids_are_repeats_of_each_other(spark):
    text = " ".join(map(str, range(200)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (1, "other " * 3), (None, None)], "doc_id long, text string")
    got = suffix_dedup.remove_repeats(docs).collect()
    assert sorted(len(r.kept) for r in got) == [0, 0, 0, 0, 18]


def test_an_empty_table_gives_no_rows(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_blocks_do_not_change_the_result(monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BLOCK", 1 << 18)
    data = np.frombuffer(" ".join(map(str, range(3000))).encode(), np.uint8)
    whole = suffix_dedup.window_runs(data, np.array([0, 5000, len(data)]), 200)
    monkeypatch.setattr(suffix_dedup, "BLOCK", 777)
    parts = suffix_dedup.window_runs(data, np.array([0, 5000, len(data)]), 200)
    for runs in (whole, parts):
        assert runs["windows"].sum() == len(data) - 2 * 199
    first = lambda r: np.repeat(r["anchor"], r["windows"])
    assert (first(whole) == first(parts)).all()


def test_suffix_order_equals_plain_sorting():
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 4000).astype(np.uint8)
    at = rng.integers(50, 3900, 300)
    length, group = rng.integers(0, 50, 300), np.sort(rng.integers(0, 9, 300))
    for step in (1, -1):
        order, common = sorted_with_common(data, at, length, step, group)
        text = [bytes(data[a : a + n]) if step > 0 else bytes(data[a - n : a])[::-1] for a, n in zip(at, length, strict=True)]
        assert list(order) == sorted(range(300), key=lambda i: (group[i], text[i]))
        for k in range(1, 300):
            x, y = text[order[k - 1]], text[order[k]]
            n = next((i for i, (a, b) in enumerate(zip(x, y, strict=False)) if a != b), min(len(x), len(y)))
            assert common[k] == (n if group[order[k - 1]] == group[order[k]] else -1)


def test_disputed_runs_are_sorted_in_small_parts():
    rng = np.random.default_rng(5)
    n, length = 12_000, 260  # pairs of runs that agree in their first 230 bytes
    text = rng.integers(97, 123, (n // 2, length), np.uint8).repeat(2, axis=0)
    text[1::2, 230:] = 65
    runs = pa.RecordBatch.from_pydict({
        "row_key": pa.array(range(n)), "start": pa.array([0] * n), "windows": pa.array([length - 199] * n, pa.int32()),
        "lead": pa.array([100] * n, pa.int32()), "anchor": pa.array(np.arange(n) // 2), "copies": pa.array([1] * n),
        "span": pa.array([row.tobytes() for row in text], pa.binary())})
    tracemalloc.start()
    found = pa.Table.from_batches(suffix_dedup._sort_disputed(200)(runs.slice(i, 500) for i in range(0, n, 500)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found["windows"].to_pylist() == [31] * n
    assert peak < 80e6
