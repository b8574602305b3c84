"""Near-duplicate groups of texts by SimHash fingerprints a few bits apart.

Fingerprints within ``max_distance`` bits are found without comparing all of them:
cut into ``max_distance // 2 + 1`` segments, two such fingerprints have a segment in
which they differ by one bit at most.  Each segment is indexed once per bit with
that bit left out; fingerprints that share an entry are joined and verified.

An entry shared by more than ``entry_limit`` fingerprints is not paired up.  Its
fingerprints meet at the 64-bit values that lie half the distance from each
instead: two are close exactly if they share such a value, so a dense group costs
a fixed number of rows per fingerprint.

All joins are sort-merge joins.  The index repeats each fingerprint many times and compresses
well, so Spark would take it for small and gather it in the driver's memory.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corolla.llm.arrow import map_batches, with_row_key
from corolla.llm.components import connected_components
from corolla.llm.storage import saved

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority of the bits of all shingles' XXH64 (seed 42); A-Z lower-cased, words parted by ASCII white space."""
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) > shingle else [words]
    hashes = np.array(list(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(42))), np.uint64)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes), bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle: int, batch: pa.RecordBatch) -> dict:
    found = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
    return {"id": batch.column("id"), "row_key": batch.column("row_key"),
            "fingerprint": np.array(found, np.uint64).view(np.int64)}


def _flips(distance: int) -> list[int]:
    """Every 64-bit pattern of up to ``distance`` bits, as signed longs."""
    patterns = [sum(1 << b for b in bits) for n in range(distance + 1) for bits in combinations(range(64), n)]
    return [p - (1 << 64) if p >> 63 else p for p in patterns]


def close_pairs(fingerprints: DataFrame, max_distance: int = 2, entry_limit: int = 8) -> DataFrame:
    """Edges (a, b) that connect all distinct ``fingerprint`` values up to ``max_distance`` bits apart."""
    segments = max_distance // 2 + 1
    bounds = [64 * i // segments for i in range(segments + 1)]
    masks = []
    for low, high in zip(bounds, bounds[1:], strict=False):
        segment = (1 << high) - (1 << low)
        masks += [segment & ~(1 << bit) for bit in range(low, high)]
    masks = [m - (1 << 64) if m >> 63 else m for m in masks]
    # a fixed number of partitions, as few rows become many
    partitions = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    index = fingerprints.repartition(partitions, F.xxhash64("fingerprint")).select("fingerprint", F.posexplode(F.array(*map(F.lit, masks))).alias("entry", "mask"))
    index = index.select("fingerprint", "entry", F.col("mask").bitwiseAND(F.col("fingerprint")).alias("part"))
    sizes = index.groupBy("entry", "part").agg(F.count("*").alias("n")).where("n > 1")
    shared = saved(index.join(sizes.hint("merge"), ["entry", "part"]), "signatures")

    few = shared.where(F.col("n") <= entry_limit)
    close = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= max_distance
    pairs = few.alias("x").join(
        few.alias("y").hint("merge"),
        (F.col("x.part") == F.col("y.part")) & (F.col("x.entry") == F.col("y.entry"))
        & (F.col("x.fingerprint") < F.col("y.fingerprint")) & close,
    ).select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b"))

    crowded = shared.where(F.col("n") > entry_limit).select("fingerprint").distinct()
    near, far = len(_flips(max_distance // 2)), _flips((max_distance + 1) // 2)
    points = crowded.select("fingerprint", F.posexplode(F.array(*map(F.lit, far))).alias("flip", "pattern"))
    meeting = points.groupBy(F.col("fingerprint").bitwiseXOR(F.col("pattern")).alias("point")).agg(
        F.min(F.when(F.col("flip") < near, F.col("fingerprint"))).alias("a"),
        F.collect_list("fingerprint").alias("all"))  # at most one per pattern
    linked = meeting.where("a is not null and size(all) > 1").select("a", F.explode("all").alias("b")).where("a != b")
    return pairs.union(linked)


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    shingle: int = 3, max_distance: int = 2, entry_limit: int = 8,
) -> DataFrame:
    """Groups of texts whose fingerprints link at ``max_distance`` bits or fewer, directly or through others.

    Returns (id, row_key, fingerprint: long, component_id, component) per input
    row: component_id is the smallest id in the group (null if none has one),
    component a key that every row of the group shares, row_key a key of the
    row's id and text.  A text of fewer words than a shingle is one shingle; null
    and wordless texts have fingerprint zero and link like any other.
    """
    texts = with_row_key(docs, id_column, text_column, "row_key").select(
        F.col(id_column).alias("id"), "row_key", F.col(text_column).cast("string").alias("text"))
    id_type = docs.schema[id_column].dataType.simpleString()
    rows = saved(map_batches(
        texts, partial(_fingerprints, shingle), f"id {id_type}, row_key long, fingerprint long"), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(close_pairs(distinct.select("fingerprint"), max_distance, entry_limit))
    members = distinct.join(roots.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("component"))
    named = members.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = members.join(named.hint("merge"), "component").select("fingerprint", "component", "component_id")
    return rows.join(groups.hint("merge"), "fingerprint").select(
        F.col("id").alias(id_column), "row_key", "fingerprint", "component_id", "component")


def one_per_group(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` without near duplicates: of each group the row with the smallest id stays, once."""
    groups = near_duplicates(docs, id_column, text_column, **options)
    first = groups.groupBy("component").agg(
        F.min(F.struct(F.col(id_column).isNull().alias("unnamed"), id_column, "row_key")).alias("kept"))
    keyed = with_row_key(docs, id_column, text_column, "_row_key")
    kept = keyed.join(first.select(F.col("kept.row_key").alias("_row_key")).hint("merge"), "_row_key", "left_semi")
    return kept.dropDuplicates(["_row_key"]).drop("_row_key")
