"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from corolla.llm.spelling import spelling_variants, words_of
from corolla.llm.word_index import WordIndex


def are_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(words, min_length, min_count, ratio):
    n = {w: c for w, c in Counter(w for w in words if w).items() if len(w) >= min_length and c >= min_count}
    near = {w: [v for v in n if are_near(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: f if f and n[f] >= ratio * n[w] else None for w, f in form.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_index_finds_every_word_one_error_away():
    rng = random.Random(4)
    for letters in ("ab", "abc", "abcdé\U0001F600") * 15:
        word = lambda more="": "".join(rng.choice(letters + more) for _ in range(rng.randint(1, 7)))
        indexed = list({word() for _ in range(rng.randint(1, 60))})
        asked = indexed + [word("z") for _ in range(10)]
        exact = [rng.randint(0, len(w)) for w in asked]
        query, near = WordIndex(indexed).one_error(asked, np.array(exact))
        want = [(i, j) for i, a in enumerate(asked) for j, b in enumerate(indexed)
                if are_near(a, b) and b.endswith(a[len(a) - exact[i] :])]
        assert sorted(zip(query.tolist(), near.tolist(), strict=True)) == want


@pytest.mark.parametrize("part_words", [50_000, 25, 6])
def test_forms_and_roots_of_random_words(spark, part_words):
    rng = random.Random(part_words)
    base = ["".join(rng.choice("abé") for _ in range(rng.randint(3, 8))) for _ in range(60)]
    words = [w for w in base for _ in range(int(rng.paretovariate(0.5)) % 300 + 1)] + [None, ""]
    # a chain: each word is one letter from the next, ten times as frequent
    words += ["grandis"] * 400 + ["grandi"] * 40 + ["grand"] * 4
    found = spelling_variants(
        spark.createDataFrame([(w, 0, "x") for w in words], "word string, n long, root string"),
        min_length=3, min_count=2, ratio=3, part_words=part_words)
    assert rows(found) == plain_variants(words, 3, 2, 3)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Été ÉTÉ don't\n42x", 5), (2, None, 5), (3, "", 5)], "doc_id long, text string, word long")
    assert sorted(r.word for r in words_of(docs.drop("word")).collect()) == ["don", "t", "x", "ÉtÉ", "Été"]
    assert spelling_variants(words_of(docs.limit(0))).count() == 0
    long = spark.createDataFrame([("ab" * 2_000 + " " + "ab" * 1_999 + "a",)] * 2, "text string")
    assert [r.n_near for r in spelling_variants(words_of(long)).collect()] == [1, 1]
