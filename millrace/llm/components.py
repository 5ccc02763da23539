"""Connected components of a link table, by rounds of Spark joins.

Least neighbours are stored before they are joined: Spark can split a node
with very many links only where both sides of a join come from shuffles of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.storage import stored


def _toward_least(links: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the least node it knows."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    least = stored(least, "least-neighbours")
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _among_smaller(links: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the least of them."""
    least = stored(links.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    moved = links.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """The least node reachable from each linked node.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and loops
    don't matter. Returns ``node`` and ``component`` for every node that isn't
    the least of its component. Rounds alternate between tying larger and
    smaller neighbours to the least known node until nothing changes; their
    number grows with the logarithm of the longest chain.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, before = stored(links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        links = stored(_among_smaller(_toward_least(links)).distinct(), "links")
