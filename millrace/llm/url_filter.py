"""URL filtering by fixed rules and by the reputation of hosts.

A page that a rule fits takes the rule's verdict. These verdicts are also the
labelled outcomes that hosts are judged by: a beta-binomial model starts from
the rate of blocked pages under a suffix, passes it on to registered domains
and from there to hosts, each time weighed against the pages seen there. A host
with few outcomes stays near its domain's rate; one with many stands for itself.
Pages without a rule are blocked when their host's rate of blocked pages is
above one half with 95 % certainty.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.storage import read_table, stored

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Common suffixes of two labels under which anyone can register; all others count as one label.
LONG_SUFFIXES = (
    "co.uk org.uk ac.uk gov.uk me.uk ltd.uk com.au net.au org.au edu.au gov.au co.nz org.nz co.za org.za co.jp ne.jp or.jp "
    "ac.jp co.kr or.kr com.cn net.cn org.cn com.tw com.hk com.sg com.my co.id co.th co.in com.br org.br com.mx com.ar com.co "
    "com.tr co.il com.ua com.pl"
).split()
# One-sided 95 % bound of a normal distribution.
CERTAINTY = 1.645


class Rule(NamedTuple):
    """Judges the pages of a host and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` and ``path`` of ``url``; both are empty without a ``://``."""
    parts = "(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.translate(F.regexp_extract("url", parts, 1), CAPITALS, SMALL)
    path = F.regexp_extract("url", parts, 2)
    return pages.select("page_id", F.coalesce(host, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))


def _longest_fit(rules: tuple[Rule, ...], value) -> Column:
    """``value(rule)`` of the longest rule that fits, else NULL."""
    result = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda rule: len(rule.host + rule.path)):
        on_host = (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
        result = F.when(on_host & F.col("path").startswith(rule.path), value(rule)).otherwise(result)
    return result


def _prior_weight(level: DataFrame) -> float:
    """How many outcomes a group's prior counts for, from the spread of the members' rates.

    The method of moments for a beta distribution, over members with two
    outcomes or more: members that agree make a strong prior.
    """
    rate = F.col("bad") / F.col("n")
    mean, spread = level.where("n >= 2").agg(F.avg(rate), F.var_pop(rate)).first()
    if not mean or mean >= 1 or not spread:
        return 10.0
    return min(max(mean * (1 - mean) / spread - 1, 1.0), 1000.0)


def host_reputation(outcomes: DataFrame) -> DataFrame:
    """The lower bound of every host's rate of blocked pages.

    ``outcomes`` has ``host`` and ``bad``: 1 for a blocked page, 0 for an
    allowed one, NULL for one not judged. Returns ``host`` and ``bound``.
    """
    counts = (F.count("bad").alias("n"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
    hosts = stored(outcomes.groupBy("host").agg(*counts), "host-outcomes")
    totals = (F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    one, two, three = (F.substring_index("host", ".", -labels) for labels in (1, 2, 3))
    long = two.isin(LONG_SUFFIXES)
    hosts = hosts.withColumns({"domain": F.when(long, three).otherwise(two), "suffix": F.when(long, two).otherwise(one)})
    domains = hosts.groupBy("domain", "suffix").agg(*totals)
    suffixes = domains.groupBy("suffix").agg(*totals)
    every, bad = suffixes.agg(F.sum("n"), F.sum("bad")).first()
    overall = ((bad or 0) + 1) / ((every or 0) + 2)
    weights = [_prior_weight(level) for level in (suffixes, domains, hosts)]

    def rate(prior: Column | float, weight: float) -> Column:
        return (F.col("bad") + weight * prior) / (F.col("n") + weight)

    suffixes = suffixes.select("suffix", rate(F.lit(overall), weights[0]).alias("suffix_rate"))
    domains = domains.join(suffixes, "suffix").select(
        "domain", rate(F.col("suffix_rate"), weights[1]).alias("domain_rate")
    )
    mean = rate(F.col("domain_rate"), weights[2])
    deviation = F.sqrt(mean * (1 - mean) / (F.col("n") + weights[2] + 1))
    return hosts.join(domains, "domain").select("host", (mean - CERTAINTY * deviation).alias("bound"))


def filter_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge every page by its URL.

    Takes ``page_id`` and ``url``; returns them with ``host``, ``path``,
    ``rule`` (the longest one that fits, else NULL), ``verdict`` and the bound
    behind it, ``host_bound``. A NULL URL has an empty host, judged like any other.
    """
    judged = with_host_and_path(pages).withColumns(
        {
            "rule": _longest_fit(rules, lambda rule: F.lit(rule.host + rule.path)),
            "ruled": _longest_fit(rules, lambda rule: F.lit(rule.verdict)),
        }
    )
    outcomes = judged.select("host", (F.col("ruled") == "block").cast("int").alias("bad"))
    reputation = stored(host_reputation(outcomes), "host-reputation")
    by_host = F.when(F.col("host_bound") > 0.5, "block").otherwise("allow")
    return judged.join(reputation.withColumnRenamed("bound", "host_bound"), "host", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("ruled", by_host).alias("verdict"), "host_bound"
    )


def url_filters(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return filter_urls(read_table(spark, folder, "pages"))
