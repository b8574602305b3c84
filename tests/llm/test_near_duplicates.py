"""SimHash links and connected components against comparing everything with everything."""

from __future__ import annotations

import random
import struct

import pytest
import xxhash

from corolla.llm import components, simhash
from corolla.llm.components import connected_components


def roots_of(edges, nodes=()):
    parent = {n: n for n in nodes}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        if a is not None and b is not None:
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {n: find(n) for n in parent}


def test_components_of_chains_hubs_and_random_edges(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(100, 160)] + [(999, 200 + i) for i in range(80)]
    edges += [(rng.randint(1000, 1300), rng.randint(1000, 1300)) for _ in range(140)] + [(5, 5), (None, 7), (8, 9), (8, 9)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = roots_of([(a, b) for a, b in edges if a != b])
    assert {r.node: r.root for r in got} == want and len(got) == len(want)


def test_components_of_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).count() == 0


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "The  QUICK brown\tfox É jumps\nover the lazy dog the quick brown fox"
    words = "the quick brown fox É jumps over the lazy dog the quick brown fox".split(" ")
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize(("distance", "limit"), [(2, 8), (2, 1), (3, 8), (3, 2), (1, 8), (0, 8)])
def test_every_close_pair_is_connected_and_no_other(spark, distance, limit):
    rng = random.Random(distance)
    flip = lambda x, n: x ^ sum(1 << b for b in rng.sample(range(64), n))
    values = {rng.getrandbits(64) for _ in range(60)}
    for centre in list(values)[:8]:
        values |= {flip(centre, rng.randint(1, 4)) for _ in range(12)}
    signed = [struct.unpack("q", struct.pack("Q", v))[0] for v in values]
    found = simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long"), distance, limit)
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= distance]
    edges = [(r.a, r.b) for r in found.collect()]
    assert roots_of(edges, signed) == roots_of(close, signed)


def test_groups_of_odd_rows(spark):
    rows = [(3, "a b c d"), (1, "A b C d"), (2, None), (None, ""), (9, "word"), (9, "word"), (4, "other words altogether here")]
    docs = spark.createDataFrame([(*r, 0, "x") for r in rows], "doc_id long, text string, component long, fingerprint string")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 2), (1, 1), (2, 2), (3, 1), (4, 4), (9, 9), (9, 9)]
    kept = simhash.one_per_group(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 4, 9] and kept.columns == docs.columns
    assert simhash.one_per_group(docs.limit(0)).count() == 0


def test_no_join_gathers_a_table_in_the_driver(spark, monkeypatch):
    plans = []
    explained = lambda df: plans.append(df._jdf.queryExecution().executedPlan().toString())
    for module in (simhash, components):
        keep = module.saved
        monkeypatch.setattr(module, "saved", lambda df, name, keep=keep: (explained(df), keep(df, name))[1])
    docs = spark.createDataFrame([(i, f"some words that all rows share {i % 7}") for i in range(50)], "doc_id long, text string")
    explained(simhash.one_per_group(docs))
    assert "SortMergeJoin" in "".join(plans) and "Broadcast" not in "".join(plans)
