"""Reputation of web pages from people's reviews of other pages on the same host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import control_trim, field, parse_date, split_fields, strip_cr
from millrace.operators.latest import latest_per_key
from millrace.session import cut_lineage


def host_of(url: Column) -> Column:
    """The lower-cased text after ``://`` up to a slash, question mark, hash or colon; NULL if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, "(?s)^.*?://([^/?#:]*)", 1)), F.lit(""))


def latest_reviews(lines: DataFrame) -> DataFrame:
    """``url, good``: the newest well-formed review of each URL; ``good`` is 1 or 0."""
    parts = F.col("_f")
    split = lines.select("path", "byte_offset", split_fields(strip_cr(F.col("line")), "\t").alias("_f")).where(F.size(parts) == 3)
    typed = split.select(
        "path", "byte_offset", field(parts, 1).alias("url"), parse_date(field(parts, 2), "yyyy-MM-dd").alias("date"),
        F.lower(control_trim(field(parts, 3))).alias("outcome"),
    )
    counting = typed.where(F.col("date").isNotNull() & F.col("outcome").isin("good", "bad"))
    return latest_per_key(counting, ["url"], ["date", "path", "byte_offset"]).select(
        "url", (F.col("outcome") == "good").cast("bigint").alias("good")
    )


def url_reputation(pages: DataFrame, reviews: DataFrame) -> DataFrame:
    """``url, host, good, bad, reputation`` of every URL among pages and reviews.

    A URL is judged by the reviews of the other URLs on its host, drawn toward
    the share of good ones among all other URLs by the weight of one review.
    Its own review is taken out of both, so it never counts.
    """
    reviews = cut_lineage(reviews)
    urls = pages.select("url").where(F.col("url").isNotNull()).distinct().join(reviews, "url", "full")
    urls = urls.select("url", host_of(F.col("url")).alias("host"), F.coalesce("good", F.lit(0)).alias("own_good"), F.col("good").isNotNull().cast("bigint").alias("own"))
    # One row per reviewed host, stored so that Spark can split the pages of a very large one.
    hosts = cut_lineage(
        reviews.groupBy(host_of(F.col("url")).alias("host")).agg(F.sum("good").alias("host_good"), F.count(F.lit(1)).alias("host_all"))
    )
    everywhere = reviews.select(F.coalesce(F.sum("good"), F.lit(0)).alias("all_good"), F.count(F.lit(1)).alias("all")).first()
    known = F.col("host_all").isNotNull()
    good = F.when(known, F.col("host_good") - F.col("own_good")).otherwise(0)
    every = F.when(known, F.col("host_all") - F.col("own")).otherwise(0)
    others = F.lit(everywhere["all"]) - F.col("own")
    share = F.when(others > 0, (F.lit(everywhere["all_good"]) - F.col("own_good")) / others)
    return (
        urls.join(hosts, "host", "left")
        .select("url", "host", good.cast("bigint").alias("good"), (every - good).cast("bigint").alias("bad"), share.alias("share"))
        .select("url", "host", "good", "bad", ((F.col("good") + F.col("share")) / (F.col("good") + F.col("bad") + 1)).alias("reputation"))
    )
