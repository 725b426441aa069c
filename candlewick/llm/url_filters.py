"""Judge URLs by pattern rules without trying every rule on every URL.

Each rule is filed under the rarest of the literal words that a matching URL must
contain. A URL's words fetch the rules filed under them, and only those run their
regular expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A regular expression on host and path, with words that every match contains.

    Rules with a name go before those without, and a longer name before a shorter one.
    """

    verdict: str
    pattern: str
    words: list[str]
    name: str | None = None


def host_rule(verdict: str, host: str, path: str = "/") -> Rule:
    """Fits a host and its subdomains where the url's path starts with ``path``."""
    whole = path if path.endswith("/") else re.sub("[A-Za-z0-9]+$", "", path)  # its last word may go on in a url
    return Rule(verdict, rf"^(?:[^/]*\.)?{re.escape(host)}{re.escape(path)}", re.findall("[A-Za-z0-9]+", host + whole), host + path)


RULES = [
    host_rule("allow", "com"),
    host_rule("block", "example.com", "/en/"),
    host_rule("allow", "www.example.com", "/en/"),
    host_rule("block", "net", "/es/"),
    host_rule("block", "net", "/fr/"),
    Rule("block", r"/ads/", ["ads"]),
    Rule("block", r"/banners/", ["banners"]),
    Rule("block", r"^(?:[^/]*\.)?casino\.", ["casino"]),
    Rule("block", r"^(?:[^/]*\.)?xxx(?:/|$)", ["xxx"]),
]


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """From after the host to the next ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _words(site: Column) -> Column:
    return F.explode(F.array_distinct(F.split(site, "[^A-Za-z0-9]+"))).alias("word")


def rule_index(sites: DataFrame, rules: list[Rule]) -> DataFrame:
    """``(word, name, verdict, pattern)``: each rule under whichever of its words is rarest in ``sites``."""
    if any(not r.words for r in rules):
        raise ValueError("a rule needs a word that every match contains")
    rows = [F.struct(F.lit(k).alias("number"), F.lit(r.name).cast("string").alias("name"), F.lit(r.verdict).alias("verdict"), F.lit(r.pattern).alias("pattern"), F.array(*map(F.lit, r.words)).alias("words")) for k, r in enumerate(rules)]
    table = sites.sparkSession.range(1).select(F.inline(F.array(*rows)))
    words = table.select("number", F.explode("words").alias("word"))
    counts = sites.select(_words(F.col("site"))).join(words.select("word").distinct(), "word").groupBy("word").count()
    rarest = words.join(counts, "word", "left").groupBy("number").agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "word"))["word"].alias("word"))
    return table.join(rarest, "number").select("word", "name", "verdict", "pattern")


def judge_urls(pages: DataFrame, rules: list[Rule] = RULES, default: str = "allow", url_column: str = "url") -> DataFrame:
    """The url, host, path, rule and verdict of each page.

    Returns ``(row, host, path, rule, verdict)``: ``row`` holds all columns of ``pages``.
    ``rule`` is the name of the rule that decided, null where none with a name fits.
    Urls that are null or have no ``://`` have an empty host and path and get
    ``default``. Each different url is judged once, however many pages have it.
    """
    pages = pages.select(F.struct(*pages.columns).alias("row"), F.col(url_column).cast("string").alias("url"))
    sites = pages.select(url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).distinct().withColumn("site", F.concat("host", "path"))
    found = sites.select("host", "path", "site", _words(F.col("site"))).join(rule_index(sites, rules), "word").where(F.expr("site rlike pattern"))
    best = F.max(F.struct(F.length("name").alias("length"), "name", "verdict"))
    decided = found.groupBy("host", "path").agg(best.alias("best"))
    pages = pages.select("row", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    return pages.join(decided, ["host", "path"], "left").select("row", "host", "path", F.col("best.name").alias("rule"), F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
