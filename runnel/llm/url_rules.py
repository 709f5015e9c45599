"""Verdicts on URLs from pattern rules that are looked up by their rarest word."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.sources.tables import read_table


class Rule(NamedTuple):
    """``pattern`` is searched in a URL without its scheme; every match holds all ``words`` whole."""

    name: str
    verdict: str
    pattern: str
    words: tuple[str, ...]
    rank: int  # the highest matching rank decides


def site_rule(place: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains and the paths that start as given: ``example.net/en/``."""
    host, _, path = place.partition("/")
    whole = re.findall("[a-z0-9]+", host) + re.findall("[a-z0-9]+(?=[^a-z0-9])", path.lower())
    pattern = rf"^(?:[^/?#]*\.)?{re.escape(host)}/{re.escape(path)}"
    return Rule(place, verdict, pattern, tuple(whole), 1000 + len(place))


SITE_RULES = (
    site_rule("net/", "block"),
    site_rule("example.net/en/", "allow"),
    site_rule("example.com/de/", "block"),
    site_rule("org/fr/", "allow"),
)

# Pages without text worth reading: accounts, baskets, sessions and downloads.
PAGE_RULES = tuple(
    Rule(word, "block", pattern.format(word), (word,), 0)
    for words, pattern in (
        (("login", "signin", "signup", "register", "logout"), r"(?i)/{}(?:[/.?#]|$)"),
        (("cart", "checkout", "basket"), r"(?i)/{}(?:[/.?#]|$)"),
        (("sessionid", "phpsessid", "jsessionid"), r"(?i)[?&;]{}="),
        (("exe", "zip", "iso", "apk", "dmg", "rar"), r"(?i)/[^?#]*\.{}(?:[?#]|$)"),
    )
    for word in words
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path; both empty for null and where ``://`` is missing."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = SITE_RULES + PAGE_RULES, default: str = "allow") -> DataFrame:
    """``pages`` with ``host``, ``path``, and the ``rule`` and ``verdict`` for each ``url``.

    Each rule is filed under the one of its words that is rarest over all URLs.
    A URL's words fetch the rules filed under them, and only those rules'
    patterns are run.  Equal URLs are judged once, however many pages share
    them.  A URL that no rule fits, and a null one, gets ``default`` and a null
    rule.  The rule list is an argument, so it is small enough to broadcast.
    """
    spark = pages.sparkSession
    listed = spark.createDataFrame(list(rules), "name string, verdict string, pattern string, words array<string>, rank int")
    host, path = host_and_path(F.col("url"))
    rest = F.coalesce(F.regexp_extract("url", r"(?s)^.*?://[^/?#]*(.*)", 1), F.lit(""))
    urls = pages.select("url").where("url is not null").distinct().select("url", F.concat(host, rest).alias("target"))
    words = F.array_distinct(F.split(F.lower("target"), "[^a-z0-9]+"))
    found = urls.select("url", "target", F.explode(words).alias("word"))

    filed = listed.select("*", F.explode("words").alias("word"))
    used = found.join(F.broadcast(filed.select("word").distinct()), "word").groupBy("word").count()
    rarest = F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word")
    index = filed.join(used, "word", "left").groupBy("name", "verdict", "pattern", "rank").agg(rarest)

    matches = found.join(F.broadcast(index), "word").where(F.rlike("target", F.col("pattern")))
    best = matches.groupBy("url").agg(F.max(F.struct("rank", "name", "verdict")).alias("_best"))
    return pages.join(best, "url", "left").select(
        *(pages[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")),
        host.alias("host"),
        path.alias("path"),
        F.col("_best.name").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for every page.

    ``rule`` names the site rule that decided, else it is null; ``page_rule``
    names the rule on the kind of page, if one did.
    """
    judged = judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"))
    site = F.col("rule").isin([rule.name for rule in SITE_RULES])
    return judged.select(
        "page_id", "host", "path", F.when(site, F.col("rule")).alias("rule"), "verdict", F.when(~site, F.col("rule")).alias("page_rule")
    )
