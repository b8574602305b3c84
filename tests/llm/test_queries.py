"""The text queries' columns against plain versions, and what the corpus pipeline keeps."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from corolla.llm import queries
from corolla.llm.queries import read, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def tables(spark, small) -> str:
    """The small tables, with odd documents and a page without an id added."""
    folder = tempfile.mkdtemp(prefix="corolla-test-")
    docs = read(spark, small, "documents")
    passage = docs.where("length(text) > 900").orderBy("doc_id").first().text
    odd = [None, "", " ", "\n\n", "one", "two words", "é" * 300, "ab" * 400, passage, passage[300:700] + " Ünïcode end", "x\x00y 日本語"]
    added = spark.createDataFrame([(10**9 + i, t, None, None, None) for i, t in enumerate(odd)], docs.schema)
    docs.union(added).write.parquet(f"{folder}/documents.parquet")
    pages = read(spark, small, "pages")
    pages.union(spark.createDataFrame([(None, "HTTP://Sub.Example.COM/en/x?y", "made up " * 20)], pages.schema)).write.parquet(
        f"{folder}/pages.parquet")
    os.symlink(f"{small}/benchmark.parquet", f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def texts(spark, tables) -> dict[int, str]:
    return {r.doc_id: r.text or "" for r in read(spark, tables, "documents").select("doc_id", "text").collect()}


def test_repeated_strings(spark, tables, texts):
    data = {i: t.encode() for i, t in texts.items()}
    seen = Counter(t[i : i + 200] for t in data.values() for i in range(len(t) - 199))
    for r in queries.repeated_strings(spark, tables).collect():
        text = data[r.doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        kept = bytes(b for b, g in zip(text, gone, strict=True) if not g)
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(text), sum(gone), len(re.findall(rb"\x01+", gone)))
        assert r.kept_sha256 == hashlib.sha256(kept).hexdigest()


def test_near_duplicate_groups(spark, tables, texts):
    def fingerprint(text: str) -> int:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts.items()}
    group = {i: i for i in texts}
    while True:
        closer = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 2) for i in texts}
        if closer == group:
            break
        group = closer
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_groups(spark, tables).collect()}
    assert found == {i: (f"{prints[i]:016x}", group[i]) for i in texts}


def test_document_tokens(spark, tables, texts):
    library = Tokenizer.from_file(tokenizer_path("word_bpe_49k.json"))
    library.no_truncation()
    library.no_padding()
    for r in queries.document_tokens(spark, tables).collect():
        n = len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)
        assert (r.n_bytes, r.n_tokens, r.over_limit) == (len(texts[r.doc_id].encode()), n, n > 2048)


def test_pages(spark, tables):
    pages = {r.page_id: r for r in read(spark, tables, "pages").collect()}
    judged = queries.url_verdicts(spark, tables).collect()
    assert sorted(str(r.page_id) for r in judged) == sorted(map(str, pages))
    assert [(r.host, r.path, r.rule, r.verdict) for r in judged if r.page_id is None] == [
        ("sub.example.com", "/en/x", "example.com/en/", "block")]
    archived = queries.archived_pages(spark, tables).collect()
    assert sorted(str(r.page_id) for r in archived) == sorted(map(str, pages))
    for r in archived:
        payload = (pages[r.page_id].html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())


def test_pipeline_keeps_clean_texts_once(spark, tables, texts):
    docs = read(spark, tables, "documents")
    known = corpus_pipeline.known_language(spark, docs, tables)
    assert known.columns == docs.columns and known.count() < docs.count()
    single = corpus_pipeline.one_of_each(spark, docs, tables)
    groups = {r.doc_id: r.component_id for r in queries.near_duplicate_groups(spark, tables).collect()}
    assert single.columns == docs.columns
    assert sorted(groups[r.doc_id] for r in single.select("doc_id").collect()) == sorted(set(groups.values()))
    clean = {r.doc_id for r in queries.benchmark_overlap(spark, tables).where("not contaminated").collect()}
    assert {r.doc_id for r in corpus_pipeline.without_leaks(spark, docs, tables).collect()} == clean
    cut = {r.doc_id: r.text for r in corpus_pipeline.without_repeats(spark, docs, tables).collect()}
    untouched = {r.doc_id for r in queries.repeated_strings(spark, tables).where("n_removed = 0").collect()}
    assert untouched <= cut.keys() and all((cut[i] or "") == texts[i] for i in untouched)
    kept = corpus_pipeline.run(spark, tables).collect()
    assert len({r.doc_id for r in kept}) == len(kept) > 50 and all(r.lossless for r in kept)
