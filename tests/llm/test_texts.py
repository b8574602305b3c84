"""Operators on single texts against plain versions, round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from corolla.llm import decontamination, language, pieces, quality, token_counts, warc
from corolla.llm.storage import shared_folder

#: Invented texts with odd characters, and the empty cases.
ODD = [None, "", " ", "\n", "a", "  two  spaces\n\nlines \n", "▁ is a letter here", "日本語 text, naïve café İstanbul ΣΑΣ", "x" * 5000,
       "tab\tand\x0bvertical\x1cfile\x85next\xa0nbsp", "<|endoftext|> it's 2024 they'll pay $5!! e\u0301", "emoji 👩‍👩‍👧 done", "na na na " * 40]


def prose(seed: int, n: int, letters: str = "abcdefghij") -> str:
    rng = random.Random(seed)
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 8))) for _ in range(200)]
    return "".join(rng.choice(words) + rng.choice(["\n", " ", " ", " ", "  "]) for _ in range(n))


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, t, "own", 7) for i, t in enumerate([*ODD, *(prose(i, 60 * i) for i in range(12))])]
    return spark.createDataFrame(rows, "doc_id long, text string, lang_pred string, hits int").repartition(3).cache()


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pieces_decode_to_the_text_and_repeat(spark, texts):
    model = vocabulary("piece_bpe_32k.model")
    first = {r.doc_id: r for r in pieces.decode(pieces.encode(texts, model, ["doc_id"]), model).collect()}
    assert all(r.decoded == r.text for r in first.values())
    again = pieces.encode(texts.coalesce(1), model, ["doc_id"], check=True).collect()
    assert all(first[r.doc_id].pieces == r.pieces and r.lossless for r in again)
    other = pieces.encode(texts, model, ["doc_id"], seed=1).collect()
    assert any(first[r.doc_id].pieces != r.pieces for r in other)
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert library.decode(first[20].pieces) == first[20].text


def test_last_stage_shows_that_pieces_give_the_text_back(spark, texts):
    docs = texts.withColumnsRenamed({"lang_pred": "lang"}).withColumn("source", F.lit("own"))
    coded = corpus_pipeline.encoded(spark, docs, "").collect()
    assert len(coded) == texts.count() and all(r.lossless for r in coded)


def test_sampled_segmentations_follow_their_weights():
    vocab = pieces.Vocabulary(vocabulary("piece_bpe_32k.model"), 1.0)
    word, n = b" then", 20_000

    def ways(rest: bytes):
        if not rest:
            yield (), 1.0
        for k in range(1, len(rest) + 1):
            if found := vocab.known.get(rest[:k]):
                for ids, weight in ways(rest[k:]):
                    yield (found[0], *ids), weight * math.exp(found[1])

    weights = dict(ways(word))
    ids, at = pieces.sample(pieces.Lattices(vocab), [word[1:]] * n, np.arange(n, dtype=np.uint64))
    drawn = Counter(tuple(ids[a:b]) for a, b in zip(at, at[1:], strict=False))
    assert set(drawn) <= set(weights)
    for way, weight in weights.items():
        share = weight / sum(weights.values())
        assert abs(drawn[way] / n - share) < 5 * (share / n) ** 0.5 + 1e-4


def test_long_units_are_cut_where_no_piece_is(spark):
    vocab = pieces.Vocabulary(vocabulary("piece_bpe_32k.model"), 1.0)
    rng = random.Random(1)
    for characters in ("的一是不了人我在有他", "ἀβγδεζηθ", "thenation", "字\U0001f600é的a"):
        text = "".join(rng.choices(characters, k=400)).encode()
        units = vocab.units(text)
        assert b"".join(units) == b" " + text
        for a, b in zip(units, units[1:], strict=False):
            both = a[-40:] + b[:40]
            at = len(a[-40:])
            assert not any(vocab.known.get(both[i:j]) for i in range(at) for j in range(at + 1, len(both) + 1))


def test_a_long_text_without_spaces(spark):
    rng = random.Random(2)
    text = "".join(chr(rng.randrange(0x4E00, 0x9FA5)) for _ in range(1_000_000))
    row = pieces.encode(spark.createDataFrame([(1, text)], "doc_id long, text string"), vocabulary("piece_bpe_32k.model"), ["doc_id"], check=True)
    assert row.select("lossless").first()[0]


def test_token_counts_equal_the_library(spark, texts):
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    for r in token_counts.count_tokens(texts, path, entries=20, cached=5).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids), r.text
        assert r.n_bytes == len((r.text or "").encode())


def test_texts_in_any_script_are_counted_by_pre_token():
    """Invented texts with quotes, other scripts, letters that compose once lower-cased, and characters new to Unicode."""
    path = vocabulary("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        splitter = token_counts.PreTokenizer(file.read())
    for text in ["“It’s” — 5 €", "ΣΑΣ ΟΔΟΣ", "Привет, мир", "日本語、テキスト", "J\u030c Å e\u0301", "a\u088fb \ua7cec\u0c5c!", "x\u2028y\u3000z"]:
        parts = splitter.pre_tokens(text)
        assert parts, text
        assert sum(map(splitter.pre_token_length, parts)) == len(library.encode(text, add_special_tokens=False).ids), text


def test_frequent_pre_tokens_come_from_all_texts(spark):
    with open(vocabulary("word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs = spark.range(0, 6000, 1, 1).selectExpr("if(id < 2500, 'early', 'late late') as text")
    assert list(token_counts.frequent_lengths(docs, definition, "text", 1)) == ["late"]


def test_repetition_counts_equal_plain_counting(spark, texts):
    for r in quality.judge_repetition(texts).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        for n, got in ((3, r.n_repeat_words), (5, r.chars_in_repeated_5)):
            windows = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
            often = Counter(windows)
            inside = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(n)}
            assert got == (len(inside) if n == 3 else sum(len(words[i]) for i in inside))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 50 or 2 * r.n_repeat_words > len(words))


def test_texts_with_repeated_passages_are_dropped(spark):
    """Invented texts of 200 different words, and a passage or a line of them again."""
    words = [f"w{i}" for i in range(200)]
    texts = {
        "plain": (words, True), "short quote": (words + words[20:30], True),
        "passage": (words + words[20:60], False), "phrases": (words + [w for i in range(0, 60, 6) for w in [*words[i : i + 5], f"x{i}"]], False),
    }
    rows = [(name, " ".join(text)) for name, (text, _) in texts.items()]
    rows.append(("lines", "\n".join([*words, *(["one two three four"] * 16)])))
    judged = quality.judge_repetition(spark.createDataFrame(rows, "name string, text string")).collect()
    assert not any(r.base_failed for r in judged)
    assert {r.name: r.kept for r in judged} == {name: kept for name, (_, kept) in texts.items()} | {"lines": False}
    later = {r.name: r.chars_in_later_5 for r in judged}
    assert later["passage"] == len("".join(words[20:60])) and later["plain"] == 0


def test_windows_found_equal_plain_search(spark):
    item, short, unnamed = prose(91, 25).upper(), "rare Word", "passage without any id"
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", item.lower())
    benchmark = [(1, item), (2, short), (3, None), (None, item), (4, "!?"), (5, item), (5, item), (11, " ".join(words[:10])),
                 (None, unnamed)]
    texts = [prose(1, 30) + "; ".join(words[3:20]) + ". " + prose(2, 9), "a RARE-word, rare", " ".join(words[:9]),
             None, "", " ".join(words[:10]) * 1, item + " " + item, prose(3, 500),
             f"A {unnamed}, here"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, hits int")
    items = spark.createDataFrame(benchmark, "item_id long, text string")
    for at_once in (50_000, 2):
        for r in decontamination.contaminated_words(docs, items, items_at_once=at_once).collect():
            have = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), r.text or ""))
            hit, ids = set(), set()
            for item_id, t in benchmark:
                w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
                for window in [w[i : i + 10] for i in range(max(1, len(w) - 9))] if w else []:
                    for i in range(len(have) - len(window) + 1):
                        if have[i : i + len(window)] == window:
                            hit |= set(range(i, i + len(window)))
                            ids |= {str(item_id)} if item_id else set()
            assert (r.n_words, sum(h.end - h.start for h in r.hits), r["items"]) == (len(have), len(hit), sorted(ids))
    assert decontamination.contaminated_words(docs.limit(0), items.limit(0)).count() == 0


def test_languages_of_held_out_texts(spark):
    letters = {"xa": "abcdefgh", "xb": "efghijkl", "xc": "éabcmnop"}
    rows = [(i, lang, prose(i % 7, 20 + i, letters[lang])) for i in range(150) for lang in letters]
    train = spark.createDataFrame([r for r in rows if r[0] % 4], "doc_id int, lang string, text string")
    models = language.learn(train)
    odd = [(900, None, None), (901, None, " 12 ?!"), (902, None, "Ω≈ç√ zzz qqq www " * 30)]
    tested = spark.createDataFrame([r for r in rows if r[0] % 4 == 0] + odd, train.schema)
    found = language.identify(tested, models).collect()
    plain = [r for r in found if r.doc_id < 900]
    assert sum(r.lang_pred == r.lang for r in plain) >= 0.98 * len(plain) and not any(r.rejected for r in plain)
    assert {(r.doc_id, r.lang_pred == "und", r.rejected) for r in found if r.doc_id >= 900} == {
        (900, True, True), (901, True, True), (902, False, True)}
    assert all(0 <= r.score <= 1 for r in found)
    assert language.learn(train.limit(0)) is None
    assert language.identify(train, None).where("lang_pred = 'und' and rejected").count() == train.count()


def test_copies_of_a_text_do_not_change_the_language_models(spark):
    rows = [(lang, prose(i, 30 + i, letters)) for i in range(40) for lang, letters in (("xa", "abcdefgh"), ("xb", "efghijkl"))]
    once = language.learn(spark.createDataFrame(rows, "lang string, text string"))
    often = language.learn(spark.createDataFrame(rows + rows[:10] * 50, "lang string, text string"))
    for name in ("typical", "spread", "limit", "sharpness"):
        np.testing.assert_allclose(getattr(often, name), getattr(once, name), err_msg=name)


def test_archives_give_every_page_back(spark, monkeypatch):
    long = prose(5, 400)
    html = [None, "", "short", "short", long, long, long + "é", *(prose(i, 50) for i in range(40))]
    pages = [(i, f"http://a/{i}\n", h) for i, h in enumerate(html)] + [(None, None, long)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    monkeypatch.setattr(warc, "ARCHIVE_BYTES", 4000)
    folder = shared_folder(spark, "archives")
    warc.write_archives(table, folder)
    got = warc.read_archives(spark, folder).collect()
    assert len(got) == len(pages)
    for r in got:
        payload = (html[int(r.page_id)] or "" if r.page_id else long).encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", "4") if r.page_id == "5" else ("response", None))
        assert r.payload == (None if r.page_id == "5" else payload)
    archives = [bytes(r.content) for r in spark.read.format("binaryFile").load(folder).select("content").collect()]
    assert all(a[:4] == b"\x5d\x2a\x4d\x18" for a in archives)
    heads = [r.partition(b"\r\n\r\n")[0].decode() for a in archives for r in warc.read_archive(a)]
    assert all(re.search(r"^WARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r?$", h, re.M) for h in heads)
    ids = {re.search(r"X-Page-ID: (.*)", h)[1].strip(): re.search(r"WARC-Record-ID: (\S+)", h)[1] for h in heads}
    assert [re.search(r"WARC-Refers-To: (\S+)", h)[1] for h in heads if "WARC-Type: revisit" in h] == [ids["4"]]
    empty = shared_folder(spark, "archives")
    warc.write_archives(table.limit(0), empty)
    assert warc.read_archives(spark, empty).count() == 0


def test_dictionaries_are_built_from_the_whole_archive():
    records = [bytes([i // 1000]) * (20_000 if i % 2 else 1000) for i in range(4000)]
    sample = warc.dictionary_sample(records)
    sizes = Counter()
    for head in sample:
        sizes[head[0]] += len(head)
    assert sum(sizes.values()) <= warc.SAMPLE_BYTES
    assert all(abs(sizes[part] - warc.SAMPLE_BYTES / 4) < 20_000 for part in range(4))
    assert warc.dictionary_sample(records[:3]) == [r[:16_000] for r in records[:3]]
