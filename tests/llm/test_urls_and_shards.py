"""Address rules with aliases, and shard placement."""

from __future__ import annotations

from collections import Counter

from corolla.llm import sharding, url_filters

RULES = [("allow", "com/"), ("block", "bad.com/en/"), ("allow", "www.bad.com/en/"), ("block", "net/es/")]


def test_longest_rule_wins_and_aliases_inherit(spark):
    link = '<html><LINK href="{}" rel="canonical"></html>'.format
    refresh = '<meta http-equiv="refresh" content="0; url={}">'.format
    pages = [
        (1, "http://a.com/en/1", None, "com/", "allow"),
        (2, "https://x.BAD.com/en/1?a://b", None, "bad.com/en/", "block"),
        (3, "http://www.bad.com/en/1#x", None, "www.bad.com/en/", "allow"),
        (4, "http://bad.com/fr", None, "com/", "allow"),
        (5, "http://notbad.net/es/", None, "net/es/", "block"),
        (6, "http://bad.com", None, None, "allow"),
        (7, None, "<p>", None, "allow"),
        (8, "no address", None, None, "allow"),
        (9, "http://mirror.org/1", link("http://b.net/es/7"), None, "block"),
        (10, "http://mirror.org/2", refresh("/1"), None, "block"),
        (11, "http://mirror.org/1?utm=2", None, None, "block"),
        (12, "http://other.org/1", link("http://b.net/es/8"), None, "allow"),
        (13, "http://other.org/2", refresh("//other.org/1"), None, "allow"),
        (14, "http://other.org/2#part", link("http://fine.com/"), None, "allow"),
        (15, "http://plain.org/", "", None, "allow"),
        (15, "http://plain.org/", "", None, "allow"),
    ]
    table = spark.createDataFrame([(*p[:3], "own") for p in pages], "page_id long, url string, html string, rule string")
    judged = url_filters.judge_urls(table, url_filters.rule_table(spark, RULES)).collect()
    assert sorted((r.page_id, r.rule or "", r.verdict) for r in judged) == sorted((p[0], p[3] or "", p[4]) for p in pages)
    parts = {r.page_id: (r.host, r.path) for r in judged}
    assert parts[2] == ("x.bad.com", "/en/1") and parts[6] == ("bad.com", "") and parts[8] == parts[7] == ("", "")


def test_links_are_resolved_as_browsers_do(spark):
    cases = [
        ("http://a.org/x/y?q=1", "https://b.net/es/7", "https://b.net/es/7"),
        ("http://a.org/x/y", "/out?to=http://b.net/es/7", "http://a.org/out?to=http://b.net/es/7"),
        ("http://a.org/x/y", "out?to=http://b.net/", "http://a.org/x/out?to=http://b.net/"),
        ("http://C.org", "home.html", "http://c.org/home.html"),
        ("http://c.org?q=/z/", "home.html#top", "http://c.org/home.html#top"),
        ("http://a.org/x/y?q=1", "?p=2", "http://a.org/x/y?p=2"),
        ("http://a.org/x/y", "#part", "http://a.org/x/y#part"),
        ("http://a.org/x/y", "//b.org/1", "http://b.org/1"),
        ("http://a.org/x/y/z", "../w", "http://a.org/x/w"),
        ("http://a.org/x", "../../w/./v", "http://a.org/w/v"),
        ("http://a.org/x/y/z", "..", "http://a.org/x/"),
        ("http://a.org/x/", "mailto:me@b.org", None),
    ]
    table = spark.createDataFrame([c[:2] for c in cases], "source string, target string")
    found = table.select(url_filters.absolute(table.source, table.target)).collect()
    assert [r[0] for r in found] == [c[2] for c in cases]


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filters.judge_urls(empty, url_filters.rule_table(spark, RULES)).count() == 0


def test_slots_are_even_and_mostly_stay_when_a_shard_goes():
    shards = [f"s{i}" for i in range(10)]
    table = sharding.lookup_table(shards, 5003)
    counts = Counter(table)
    assert len(counts) == 10 and max(counts.values()) - min(counts.values()) <= 1
    fewer = sharding.lookup_table(shards[:-1], 5003)
    assert sum(a != b for a, b in zip(table, fewer, strict=True) if a != 9) < 0.2 * 5003


def test_equal_keys_share_a_shard(spark):
    rows = [(i % 50 if i % 7 else None, "own") for i in range(500)]
    placed = sharding.assign_shards(spark.createDataFrame(rows, "k long, shard string"), ["k"], ["a", "b", "c"], 101).collect()
    assert len(placed) == 500 and {r.shard for r in placed} == {"a", "b", "c"}
    assert len({(r.k, r.shard) for r in placed}) == len({r.k for r in placed})
