"""Allow and block rules for web addresses, carried over to their aliases.

A page's own rule decides first.  A page without one takes the decision of the
addresses it is equivalent to: those linked to it by redirects, canonical links or
a common canonical form, through any number of steps.  Among these an allowed
address outweighs a blocked one; without any the page is allowed.  Everything
runs as DataFrame operations.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corolla.llm.components import connected_components

#: Scheme, host and path of an address; what is before the first :// is not looked at.
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
CANONICAL = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def host_of(url: Column) -> Column:
    host = F.regexp_extract(url, ADDRESS, 1)
    return F.coalesce(F.translate(host, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """Rules such as ("block", "example.com/en/") as (rule, rule_host, rule_path, verdict)."""
    rows = [(rule, rule.partition("/")[0], "/" + rule.partition("/")[2], verdict) for verdict, rule in rules]
    return spark.createDataFrame(rows, "rule string, rule_host string, rule_path string, verdict string")


def match_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """The longest fitting rule of each distinct (host, path), where there is one: (host, path, rule, verdict).

    A rule fits its host and all subdomains if the path starts with the rule's.
    Each host is looked up under all its endings, so the number of rules does
    not multiply the number of addresses.
    """
    labels = F.split("host", r"\.")
    endings = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    looked_up = addresses.select("host", "path").distinct().select("host", "path", F.explode(endings).alias("rule_host"))
    fits = looked_up.join(rules, "rule_host").where(F.col("path").startswith(F.col("rule_path")))
    best = fits.groupBy("host", "path").agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
    return best.select("host", "path", "best.rule", "best.verdict")


def declared_links(pages: DataFrame, url_column: str, html_column: str) -> DataFrame:
    """(source, target) addresses of canonical links and refresh redirects in the pages' markup."""
    tags = F.array(F.regexp_extract(html_column, CANONICAL, 0), F.regexp_extract(html_column, REFRESH, 0))
    found = pages.select(F.col(url_column).alias("source"), F.explode(tags).alias("tag")).where("tag != ''")
    target = F.coalesce(
        F.nullif(F.regexp_extract("tag", r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)", 1), F.lit("")),
        F.regexp_extract("tag", r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)", 1))
    found = found.select("source", target.alias("target")).where("target != ''")
    return found.select("source", absolute(F.col("source"), F.col("target")).alias("target")).where("target is not null")


def absolute(source: Column, target: Column) -> Column:
    """The address that ``target`` means on the page at ``source``; null for links such as ``mailto:``, which name no page.

    A fragment means the page itself, a target without a scheme is resolved against the page's host and path.
    """
    root, path = F.concat(F.lit("http://"), host_of(source)), path_of(source)
    written = F.regexp_extract(target, r"(?s)^[^?#]*", 0)  # without query and fragment
    rest = F.substr(target, F.length(written) + 1)
    folder = F.regexp_extract(path, r"(?s)^.*/", 0)
    full = F.when(written.startswith("/"), written).when(written == "", path).otherwise(
        F.concat(F.when(folder == "", "/").otherwise(folder), written))
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .otherwise(F.concat(root, _without_dots(full), rest)))


def _without_dots(path: Column) -> Column:
    """A path whose ``.`` and ``..`` steps have been taken."""
    def step(taken: Column, name: Column) -> Column:
        back = F.slice(taken, F.lit(1), F.greatest(F.size(taken) - 1, F.lit(1)))
        return F.when(name == ".", taken).when(name == "..", back).otherwise(F.concat(taken, F.array(name)))

    # a last step to a folder ends in a slash
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    return F.array_join(F.aggregate(steps, F.array().cast("array<string>"), step), "/")


def _node(url: Column) -> Column:
    """An address without scheme and fragment."""
    return F.concat(host_of(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def judge_urls(
    pages: DataFrame, rules: DataFrame, url_column: str = "url", html_column: str | None = "html",
    links: DataFrame | None = None,
) -> DataFrame:
    """``pages`` with host, path, rule and verdict (allow or block).

    ``links`` (source, target) adds known redirects to those declared in the
    markup.  A null address, or one without ``://``, has an empty host and path
    and is allowed.  Columns of ``pages`` named like the new ones are replaced.
    """
    url = F.col(url_column)
    pages = pages.drop("rule", "verdict").withColumns({"host": host_of(url), "path": path_of(url)})
    named = pages.where("host != ''").select(url.alias("source"))
    plain = F.concat(F.lit("http://"), host_of(F.col("source")), F.regexp_replace(path_of(F.col("source")), r"(\.html?|/+)$", ""))
    edges = named.select("source", plain.alias("target"))
    if html_column:
        edges = edges.union(declared_links(pages.where("host != ''"), url_column, html_column))
    if links is not None:
        edges = edges.union(links.select("source", "target"))
    groups = connected_components(edges.select(_node(F.col("source")).alias("a"), _node(F.col("target")).alias("b")))

    # decisions of all members, pages or not, and through them of each group
    address = F.concat(F.lit("http://"), F.col("node"))
    members = groups.withColumns({"host": host_of(address), "path": path_of(address)})
    judged = members.join(match_rules(members, rules), ["host", "path"])
    decided = judged.groupBy("root").agg(F.min("verdict").alias("alias_verdict"))  # allow sorts before block
    inherited = groups.join(decided, "root").select(F.col("node").alias("_node"), "alias_verdict")

    own = match_rules(pages, rules)
    result = pages.withColumn("_node", _node(url)).join(own, ["host", "path"], "left").join(inherited, "_node", "left")
    verdict = F.coalesce("verdict", "alias_verdict", F.lit("allow"))
    return result.withColumn("verdict", verdict).drop("_node", "alias_verdict")
