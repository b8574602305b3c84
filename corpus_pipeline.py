"""From raw documents to training pieces: language, duplicates, repeated passages, benchmark leaks, encoding.

Each stage takes (spark, docs, input folder) and works on all that the stage
before it kept.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corolla.llm import decontamination, language, pieces, simhash, suffix_dedup
from corolla.llm.queries import read, tokenizer_path
from corolla.llm.storage import saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without texts that fit none of the languages of the labelled documents."""
    return language.identify(docs, language.learn(docs)).where("not rejected").select(docs.columns)


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.one_per_group(docs, shingle=3, max_distance=2)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the strings of 200 bytes that occur more than once; texts that become empty go."""
    cut = suffix_dedup.remove_repeats(docs, width=200, whole_characters=True)
    text = F.col("kept").cast("string")
    cut = cut.where("size(removed) = 0 or length(kept) > 0").withColumns({"text": text, "n_chars": F.char_length(text)})
    return cut.select(*(F.col(f.name).cast(f.dataType) for f in docs.schema))


def without_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten consecutive words of a benchmark item."""
    found = decontamination.contaminated_words(docs, read(spark, sf_dir, "benchmark"), width=10)
    return found.where("size(hits) = 0").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's sampled pieces, and whether decoding them gives its text back."""
    coded = pieces.encode(docs, tokenizer_path("piece_bpe_32k.model"), ["doc_id"], check=True)
    return coded.select("doc_id", "lang", "source", "pieces", "lossless")


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each),
    ("repeated strings", without_repeats),
    ("benchmark leaks", without_leaks),
    ("pieces", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the documents of a folder, each one's result written before the next reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
