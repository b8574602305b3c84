"""Quality rules on how much of a text repeats itself.

Rolling hashes of runs of words find every duplicated n-gram of several lengths;
what counts is the share of the text's characters inside their later occurrences,
and inside those of duplicated lines.  Texts are hashed together in groups of about GROUP_BYTES.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from corolla.llm.arrow import map_batches, text_bytes
from corolla.llm.rolling import Prefixes, mix

GROUP_BYTES = 1_000_000
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
#: Highest share of characters inside later occurrences of n-grams, by n, and of lines.  In ordinary prose these are mostly under 0.06.
NGRAM_LIMITS = {5: 0.15, 7: 0.13, 10: 0.1}
LINE_LIMIT = 0.2


def _duplicated(keys: np.ndarray) -> np.ndarray:
    """Whether each key occurs more than once."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = np.zeros(len(keys), bool)
    twice[order] = np.append(same, False) | np.append(False, same) if len(keys) else False
    return twice


def _covered(first: np.ndarray, length: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in the runs of ``length`` words that begin at ``first``."""
    change = np.bincount(first, minlength=n + length) - np.bincount(first + length, minlength=n + length)
    return np.cumsum(change)[:n] > 0


def _sums(values: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    return np.bincount(owner, values, n).astype(np.int64)


def measure(data: np.ndarray, starts: np.ndarray, lengths: tuple[int, ...]) -> dict[str, np.ndarray]:
    """Word, symbol, line and repetition counts of texts that lie end to end."""
    n, hashes = len(starts) - 1, Prefixes(data)
    inside = np.concatenate([[False], ~SPACE[data], [False]])
    parted = np.zeros(len(data) + 1, bool)
    parted[starts] = True
    begin = np.flatnonzero(inside[1:] & (~inside[:-1] | parted))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | parted))
    text = np.searchsorted(starts, begin, "right") - 1
    characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    size = characters[end] - characters[begin]
    symbols = np.concatenate([[0], np.cumsum(SYMBOL[data])])
    result = {"n_words": np.bincount(text, minlength=n), "word_chars": _sums(size, text, n),
              "n_symbols": symbols[starts[1:]] - symbols[starts[:-1]]}

    own = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
    words = Prefixes(mix(hashes.of(begin, end)))
    for length in (3, *lengths):
        first = np.arange(max(0, len(begin) - length + 1))
        first = first[text[first] == text[first + length - 1]]
        keys = mix(words.of(first, first + length)) ^ own[text[first]]
        twice = _duplicated(keys)
        first, keys = first[twice], keys[twice]
        covered = _covered(first, length, len(begin))
        if length == 3:
            result["n_repeat_words"] = _sums(covered, text, n)
        else:
            later = np.delete(first, np.unique(keys, return_index=True)[1])
            result[f"chars_in_repeated_{length}"] = _sums(size * covered, text, n)
            result[f"chars_in_later_{length}"] = _sums(size * _covered(later, length, len(begin)), text, n)

    # lines that hold a word
    breaks = np.union1d(np.flatnonzero(data == 10) + 1, starts)
    line_of = np.searchsorted(breaks, begin, "right") - 1
    filled = np.unique(line_of)
    chars_in_line = np.bincount(line_of, size, len(breaks))[filled]
    line, next_line = breaks[filled], breaks[np.minimum(filled + 1, len(breaks) - 1)]
    next_line = next_line - (data[next_line - 1] == 10) if len(line) else next_line
    owner = np.searchsorted(starts, line, "right") - 1
    keys = mix(hashes.of(line, next_line)) ^ own[owner]
    earliest = np.zeros(len(keys), bool)
    earliest[np.unique(keys, return_index=True)[1]] = True
    result["n_dup_lines"] = np.bincount(owner[~earliest], minlength=n)
    result["chars_in_repeated_lines"] = _sums(chars_in_line * ~earliest, owner, n)
    return result


def _judge(text_column: str, limits: dict[int, float], line_limit: float, batch: pa.RecordBatch) -> dict:
    data, starts = text_bytes(batch.column(text_column))
    parts, begin = [], 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(starts, starts[begin] + GROUP_BYTES, "right")) - 1)
        parts.append(measure(data[starts[begin] : starts[end]], starts[begin : end + 1] - starts[begin], tuple(limits)))
        begin = end
    found = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
    characters = np.maximum(found["word_chars"], 1)
    repeats = found["chars_in_repeated_lines"] > line_limit * characters
    for length, limit in limits.items():
        repeats |= found[f"chars_in_later_{length}"] > limit * characters
    failed = (found["n_words"] < 50) | (100 * found["n_repeat_words"] > 50 * found["n_words"])
    return {c: batch.column(c) for c in batch.schema.names} | found | {"base_failed": failed, "kept": ~(failed | repeats)}


def judge_repetition(
    docs: DataFrame, text_column: str = "text", limits: dict[int, float] | None = None, line_limit: float = LINE_LIMIT
) -> DataFrame:
    """``docs`` with word, symbol and repetition counts, base_failed and kept.

    base_failed: under 50 words, or over half of the words lie in three-word runs that
    the text has more than once.  kept: neither that, nor too many characters inside
    n-grams (``limits``, by n) or lines that the text has had before.  For each n,
    chars_in_repeated_n counts all occurrences and chars_in_later_n those after the first.  A null text has no words
    and fails.  Columns named like the new ones are replaced.
    """
    limits = limits or NGRAM_LIMITS
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              *(f"chars_in_{which}_{n}" for n in limits for which in ("repeated", "later")), "chars_in_repeated_lines"]
    docs = docs.drop(*counts, "base_failed", "kept")
    schema = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [f"{c} long" for c in counts]
    return map_batches(
        docs, partial(_judge, text_column, limits, line_limit), ", ".join([*schema, "base_failed boolean", "kept boolean"]))
