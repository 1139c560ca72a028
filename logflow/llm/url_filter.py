"""URL verdicts from rules, and from words in the host and path where no rule fits.

Host names run words together. A unigram Viterbi search splits each label into
the most probable sequence of words, with word frequencies counted over a
corpus. A multinomial naive Bayes model, learned from the URLs that the rules
decide, then weighs the words of host and path.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import LOWER, UPPER, read_table, stored, words

#: No part of a host name between dots can be longer; longer ones in broken URLs aren't split.
LONGEST_LABEL = 63


class UrlRule(NamedTuple):
    """Decides the URLs of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    UrlRule("net", "/", "block"),
    UrlRule("example.net", "/en/", "allow"),
    UrlRule("example.com", "/de/", "block"),
    UrlRule("org", "/fr/", "allow"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The lower-cased host and the path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def word_costs(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``cost``, the negative log probability, of every word of a-z in a corpus."""
    counts = stored(texts.select(F.explode(words(F.col(text_col))).alias("word")).groupBy("word").count())
    total = counts.agg(F.sum("count")).first()[0] or 0
    return counts.where(F.col("word").rlike("^[a-z]+$")).select("word", (F.log(F.lit(total)) - F.log("count")).alias("cost"))


def split_name(name: str, costs: dict[str, float], unknown: float = 12.0) -> list[str]:
    """The cheapest split of a name into words; letters outside all words cost ``unknown`` each and stay together."""
    longest = max(map(len, costs), default=0)
    best: list[tuple[float, int, bool]] = [(0.0, 0, True)]
    for end in range(1, len(name) + 1):
        choices = [(best[end - 1][0] + unknown, end - 1, False)]
        for start in range(max(0, end - longest), end):
            cost = costs.get(name[start:end])
            if cost is not None:
                choices.append((best[start][0] + cost, start, True))
        best.append(min(choices))
    found, end = [], len(name)
    while end:
        _, start, known = best[end]
        while not known and start and not best[start][2]:
            start = best[start][1]
        found.append(name[start:end])
        end = start
    return found[::-1]


def host_words(hosts: DataFrame, costs: DataFrame) -> DataFrame:
    """The words of each distinct ``host``, label after label, as ``host_words``.

    Every label is split once. The words it may consist of come from a join of
    its own substrings with ``costs``, so that the corpus may have any number
    of words, of any length and however rare.
    """
    labels = stored(hosts.select("host").distinct().select("host", F.posexplode(F.split("host", "[.]")).alias("place", "label")))
    names = labels.select("label").distinct()
    ends = F.sequence(F.col("start"), F.length("label"))
    parts = (
        names.where(F.length("label").between(1, LONGEST_LABEL))
        .select("label", F.explode(F.sequence(F.lit(1), F.length("label"))).alias("start"))
        .select("label", F.explode(F.transform(ends, lambda end: F.substring("label", F.col("start"), end - F.col("start") + 1))).alias("word"))
        .distinct()
    )
    known = parts.join(costs, "word").groupBy("label").agg(F.map_from_entries(F.collect_list(F.struct("word", "cost"))).alias("costs"))

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, costs: pd.Series) -> pd.Series:
        return pd.Series([split_name(name, dict(own or {})) for name, own in zip(names, costs)])

    found = names.join(known, "label", "left").select("label", split("label", "costs").alias("words"))
    in_order = F.array_sort(F.collect_list(F.struct("place", "words")))
    return labels.join(found, "label").groupBy("host").agg(F.flatten(in_order["words"]).alias("host_words"))


def url_verdicts(pages: DataFrame, costs: DataFrame, rules: tuple[UrlRule, ...] = RULES) -> DataFrame:
    """A verdict for each row of ``pages`` (``page_id``, ``url``), with the words and costs of ``word_costs``.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest rule that
    fits, as host and path together, or null), ``verdict`` (``allow`` or
    ``block``) and ``block_score``, the model's log odds for blocking. The
    model blocks where they are positive. A null URL or one without ``://``
    has an empty host and path. Where the rules decide nothing, all is allowed.
    """
    host, path = host_and_path(F.col("url"))
    rule = verdict = F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        rule = F.when(fits, r.host + r.path).otherwise(rule)
        verdict = F.when(fits, r.verdict).otherwise(verdict)

    path_words = F.split(F.regexp_replace(F.translate("path", UPPER, LOWER), "[0-9]+", "0"), r"[^\p{L}\p{N}]+")
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.select("*", rule.alias("rule"), verdict.alias("ruled")).join(host_words(urls, costs), "host")
    urls = stored(urls.withColumn("row", F.monotonically_increasing_id()))

    seen = urls.select(
        "row", "ruled", F.explode(F.array_remove(F.concat("host_words", path_words), "")).alias("token")
    )
    blocked = F.when(F.col("ruled") == "block", 1).otherwise(0)
    counts = stored(
        seen.where("ruled is not null").groupBy("token").agg(F.sum(blocked).alias("block"), F.sum(1 - blocked).alias("allow"))
    )
    n, block, allow = counts.agg(F.count("*"), F.sum("block"), F.sum("allow")).first()
    odds = counts.select(
        "token",
        (F.log((F.col("block") + 1) / ((block or 0) + n + 1)) - F.log((F.col("allow") + 1) / ((allow or 0) + n + 1))).alias("odds"),
    )
    pages_blocked, pages_ruled = urls.where("ruled is not null").agg(F.sum(blocked), F.count("*")).first()
    prior = math.log(((pages_blocked or 0) + 1) / (pages_ruled - (pages_blocked or 0) + 1)) if pages_ruled else 0.0
    scores = seen.join(odds, "token").groupBy("row").agg(F.sum("odds").alias("odds"))
    score = F.coalesce("odds", F.lit(0.0)) + prior
    return urls.join(scores, "row", "left").select(
        "page_id",
        "host",
        "path",
        "rule",
        F.coalesce("ruled", F.when(score > 0, "block").otherwise("allow")).alias("verdict"),
        score.alias("block_score"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Verdicts for the URLs of all pages, with word frequencies from all documents."""
    return url_verdicts(read_table(spark, tables_dir, "pages"), word_costs(read_table(spark, tables_dir, "documents")))
