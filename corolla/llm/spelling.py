"""Groups spelling variants: rare words one character away from a much more frequent word.

An edit leaves either the first or the second half of a word untouched.  So words
meet in parts of the vocabulary that share a half, once per reading direction, and each
part is indexed and searched on its own: the shared half matches exactly, the other with
one error.  Parts larger than ``part_words`` are split in both their words and their
searches, so that no task holds more of either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corolla.llm.storage import saved
from corolla.llm.word_index import WordIndex
from corolla.session import ship_package

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FOUND = "word string, n long, n_near long, best struct<less: long, near: string>"


def words_of(docs: DataFrame, text_column: str = "text", letters: str = r"A-Za-zÀ-ÿ") -> DataFrame:
    """``docs`` with a column ``word``: one row per run of letters, A-Z lower-cased.  Null texts have none."""
    runs = F.regexp_extract_all(F.translate(F.col(text_column).cast("string"), UPPER, LOWER), F.lit(f"[{letters}]+"), F.lit(0))
    return docs.withColumn("word", F.explode(runs)).drop(*({text_column} - {"word"}))


def _search(part: pa.Table) -> pa.Table:
    """For every searched word of a part: how many indexed words are near it, and the most frequent of them."""
    texts, counts = part["text"].to_pylist(), part["n"].to_numpy()
    indexed, searched = (np.flatnonzero(part[c].to_numpy()) for c in ("indexed", "searched"))
    n_near, best = np.zeros(len(texts), np.int64), [None] * len(texts)
    backwards = part["backwards"][0].as_py()  # the same in the whole part
    words = [text[::-1] for text in texts] if backwards else texts
    if len(indexed) and len(searched):
        halves = np.array([(len(texts[i]) + (not backwards)) // 2 for i in searched])
        query, near = WordIndex([texts[i] for i in indexed]).one_error([texts[i] for i in searched], halves)
        for a, b in zip(searched[query].tolist(), indexed[near].tolist(), strict=True):
            if backwards or not words[b].startswith(words[a][: len(words[a]) // 2]):  # else found backwards too
                n_near[a] += 1
                found = (-int(counts[b]), words[b])
                best[a] = found if best[a] is None else min(best[a], found)
    return pa.table({
        "word": pa.array([words[i] for i in searched], pa.string()), "n": counts[searched], "n_near": n_near[searched],
        "best": pa.array([best[i] and {"less": best[i][0], "near": best[i][1]} for i in searched],
                         pa.struct([("less", pa.int64()), ("near", pa.string())]))})


def _parts(vocabulary: DataFrame, part_words: int) -> DataFrame:
    """Rows (part, cell, backwards, text, n, indexed, searched) in which every two near words meet."""
    size, at = F.length("word"), F.when(F.col("backwards"), 0).otherwise(1)
    n_parts = vocabulary.count() * 4 // part_words + 1
    half = lambda n: F.pmod(F.xxhash64("backwards", F.right("text", n)), F.lit(n_parts)) * 2 + F.col("backwards").cast("long")
    # near words differ by one character at most in length, so their halves do too
    shorter = F.floor((size - 1 + at) / 2).cast("int")
    sided = vocabulary.withColumn("backwards", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "text", F.when(F.col("backwards"), F.reverse("word")).otherwise(F.col("word")))
    rows = sided.select(
        "backwards", "text", "n", half(F.floor((size + at) / 2).cast("int")).alias("own"),
        F.explode(F.array_distinct(F.array(half(shorter), half(shorter + 1)))).alias("part"))
    splits = rows.groupBy("part").agg(F.ceil(F.count("*") / part_words).alias("splits"))
    split = F.pmod(F.xxhash64("text"), F.col("splits"))
    every = F.sequence(F.lit(0).cast("long"), F.col("splits") - 1)
    searched = F.col("own") == F.col("part")
    cells = F.array_union(
        F.transform(every, lambda i: F.col("split") * F.col("splits") + i),
        F.when(searched, F.transform(every, lambda i: i * F.col("splits") + F.col("split"))).otherwise(F.array()))
    return rows.join(splits, "part").withColumn("split", split).withColumn("cell", F.explode(cells)).select(
        "part", "cell", "backwards", "text", "n",
        (F.floor(F.col("cell") / F.col("splits")) == F.col("split")).alias("indexed"),
        (searched & (F.col("cell") % F.col("splits") == F.col("split"))).alias("searched"))


def near_words(vocabulary: DataFrame, part_words: int = 50_000) -> DataFrame:
    """Every word with its near words' number and the most frequent of them.

    ``vocabulary`` has distinct words of two characters or more and their counts
    (word, n).  Words are near if exactly one inserted, deleted or replaced code point
    parts them.  Returns (word, n, n_near, near, near_n); of equally frequent near words
    the smallest in code-point order counts, and near is null where there is none.
    """
    ship_package(vocabulary.sparkSession)
    found = _parts(vocabulary, part_words).groupBy("part", "cell").applyInArrow(_search, FOUND)
    merged = found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return merged.select("word", "n", "n_near", F.col("best.near").alias("near"), (-F.col("best.less")).alias("near_n"))


def spelling_variants(
    words: DataFrame, word_column: str = "word", min_length: int = 7, min_count: int = 2, ratio: int = 10,
    part_words: int = 50_000,
) -> DataFrame:
    """The vocabulary of ``words`` (a row per occurrence), each word with the form it is probably a variant of.

    Takes words of ``min_length`` code points that occur ``min_count`` times or more;
    nulls don't count, and other columns are ignored.  A word's form is its most frequent near word, if
    that occurs at least ``ratio`` times as often; its root follows forms to the last.
    Returns (word, form, root, n, n_near, form_n): form and form_n are null for a word
    without a form, which is its own root.  No words give no rows.
    """
    counts = words.groupBy(F.col(word_column).alias("word")).agg(F.count("*").alias("n"))
    vocabulary = saved(counts.where((F.length("word") >= max(min_length, 2)) & (F.col("n") >= min_count)), "vocabulary")
    is_form = F.col("near_n") >= ratio * F.col("n")
    judged = saved(near_words(vocabulary, part_words).select(
        "word", "n", "n_near", F.when(is_form, F.col("near")).alias("form"),
        F.when(is_form, F.col("near_n")).alias("form_n")), "forms")
    return judged.join(_roots(judged), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(judged: DataFrame) -> DataFrame:
    """(word, root) of all words with a form.  Each step doubles the forms followed, and counts grow along them."""
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        followed = saved(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            return roots
