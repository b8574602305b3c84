"""The text operators on the tables of an input folder; each query takes (spark, folder) and reads whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corolla.llm import (
    decontamination, language, nearest, pieces, quality, sharding, simhash, suffix_dedup, token_counts, url_filters, warc)
from corolla.llm.storage import shared_folder
from corolla.sources.tables import table_path

#: The longest fitting rule decides.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]
SHARDS = [f"shard-{i:03d}" for i in range(256)]
TOKEN_LIMIT = 2048


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is strings of 200 bytes found elsewhere too, and a digest of the rest."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = suffix_dedup.remove_repeats(docs, width=200)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by its own rule or its aliases'."""
    judged = url_filters.judge_urls(read(spark, folder, "pages"), url_filters.rule_table(spark, URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest id of its near-duplicate group."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"), shingle=3, max_distance=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language by models learned from three quarters of the labelled documents."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2)
    models = language.learn(docs.where("not held_out"))
    return language.identify(docs.select("doc_id", "held_out", "text"), models).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to archives in the shared folder, and list what reading them back gives."""
    archives = shared_folder(spark, "archives")
    warc.write_archives(read(spark, folder, "pages"), archives)
    records = warc.read_archives(spark, archives)
    return records.select(
        F.col("page_id").try_cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").try_cast("long").alias("refers_to"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard that each document belongs to."""
    return sharding.assign_shards(read(spark, folder, "documents").select("doc_id", "source", "lang"), ["doc_id"], SHARDS)


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """One sampled segmentation of each document, and whether decoding gives the text back."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    coded = pieces.encode(docs, tokenizer_path("piece_bpe_32k.model"), ["doc_id"], check=True)
    return coded.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "lossless")


def repetition_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word and repetition counts of each document, and whether it is kept."""
    judged = quality.judge_repetition(read(spark, folder, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and whether it exceeds the context length."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(docs, tokenizer_path("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and from which items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.contaminated_words(docs, read(spark, folder, "benchmark"), width=10)
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors found nearest to each embedding whose id is divisible by 100."""
    rows = read(spark, folder, "embeddings").select("vec_id", "embedding")
    graphs = nearest.build_graphs(rows, "vec_id", "embedding")
    return nearest.nearest(rows.where("vec_id % 100 = 0"), graphs, "vec_id", "embedding", k=10)
