"""Token counts of whole texts without encoding every word anew.

Most of a corpus consists of few distinct pre-tokens.  A table of frequent ones and
their token counts, taken from a sample of the texts, is broadcast; each worker encodes other
pre-tokens once and keeps what it learned in a cache of limited size.  Nothing is
shuffled.  Counts equal those of the tokenizer library, whatever the sample holds.
"""

from __future__ import annotations

import json
from collections import Counter
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from corolla.llm.arrow import map_batches

SAMPLE_TEXTS, SAMPLE_CHARS = 2_000, 4_000

#: Composed letters that lower-case one by one: normalising them needs no library call.
SIMPLE = regex.compile(r"[\x00-˿]*+")


class PreTokenizer:
    """Splits a text as the tokenizer does, for vocabularies that lower-case, drop white space and split by a pattern."""

    def __init__(self, definition: str):
        layout = json.loads(definition)
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        kinds = [n["type"] for n in (layout["normalizer"] or {}).get("normalizers", [])]
        split = (layout["pre_tokenizer"] or {}).get("pretokenizers", [{}])[0]
        if kinds != ["NFC", "Replace", "Lowercase"] or split.get("behavior") != "Removed" or not split.get("invert"):
            raise ValueError("this vocabulary normalises or splits texts in another way")
        self.bare = Tokenizer.from_str(json.dumps(layout | {"normalizer": None, "truncation": None, "padding": None}))
        self.split = regex.compile(split["pattern"]["Regex"]).findall
        self.library_split = Split(Regex(split["pattern"]["Regex"]), "removed", invert=True).pre_tokenize_str
        #: whether both ways to split take a character for the same kind; they may know different versions of Unicode
        self.alike = cache(lambda c: self.split(f"a{c}!") == [part for part, _ in self.library_split(f"a{c}!")])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in layout["added_tokens"]) or r"(?!)").search

    def encoded_length(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def pre_token_length(self, pre_token: str) -> int:
        return len(self.bare.encode(pre_token, add_special_tokens=False).ids)

    def pre_tokens(self, text: str) -> list[str] | None:
        """The text's normalised pre-tokens, or None if it has special tokens, which the library has to see in place."""
        if self.special(text):
            return None
        if SIMPLE.match(text).end() == len(text):
            return self.split(text.lower())
        text = self.tokenizer.normalizer.normalize_str(text)
        if all(map(self.alike, set(text))):
            return self.split(text)
        return [part for part, _ in self.library_split(text)]


class TokenLengths(dict):
    """Token counts by pre-token: the broadcast table first, then what this worker has encoded."""

    def __init__(self, frequent: dict[str, int], encoded_length, limit: int):
        super().__init__(frequent)
        self.encoded_length, self.limit = encoded_length, limit + len(frequent)

    def __missing__(self, pre_token: str) -> int:
        length = self.encoded_length(pre_token)
        if len(self) < self.limit:
            self[pre_token] = length
        return length


def frequent_lengths(docs: DataFrame, definition: str, text_column: str, entries: int) -> dict[str, int]:
    """Token counts of frequent pre-tokens; the choice affects speed only.

    They come from about ``SAMPLE_TEXTS`` texts drawn from all over the table, and of each from
    up to ``SAMPLE_CHARS`` characters at a random place, which bounds what reaches the driver.
    """
    text = F.col(text_column).cast("string")
    start = F.floor(F.rand(1) * F.greatest(F.char_length(text) - SAMPLE_CHARS, F.lit(0))).cast("int") + 1
    drawn = docs.where(text.isNotNull() & (F.rand(2) * docs.count() < SAMPLE_TEXTS))
    drawn = drawn.select(F.substring(text, start, F.lit(SAMPLE_CHARS)).alias("part")).collect()
    splitter = PreTokenizer(definition)
    counts = Counter(chain.from_iterable(splitter.pre_tokens(r.part) or () for r in drawn))
    return {word: splitter.pre_token_length(word) for word, _ in counts.most_common(entries)}


def count_tokens(
    docs: DataFrame, tokenizer_file: str, text_column: str = "text",
    entries: int = 50_000, cached: int = 500_000,
) -> DataFrame:
    """``docs`` with n_bytes and n_tokens of each whole text; a null text counts as empty.

    ``tokenizer_file`` is read here and shipped to the workers.  ``entries`` and ``cached`` bound the broadcast table and
    each worker's cache.  Columns named like the new ones are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    docs = docs.drop("n_bytes", "n_tokens")
    tables = docs.sparkSession.sparkContext.broadcast(
        (definition, frequent_lengths(docs, definition, text_column, entries)))
    held: list = []

    def run(batch: pa.RecordBatch) -> dict:
        if not held:
            splitter = PreTokenizer(tables.value[0])
            held.extend((splitter, TokenLengths(tables.value[1], splitter.pre_token_length, cached)))
        splitter, lengths = held
        tokens = np.zeros(batch.num_rows, np.int64)
        for i, value in enumerate(batch.column(text_column)):
            text = value.as_py() or ""
            parts = splitter.pre_tokens(text)
            tokens[i] = splitter.encoded_length(text) if parts is None else sum(map(lengths.__getitem__, parts))
        sizes = pa.compute.binary_length(batch.column(text_column)).fill_null(0)
        return {c: batch.column(c) for c in batch.schema.names} | {"n_bytes": sizes, "n_tokens": tokens}

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return map_batches(docs, run, f"{schema}, n_bytes long, n_tokens long")
