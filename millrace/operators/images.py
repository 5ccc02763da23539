"""Exact duplicate detection over binary files by MD5 digest.

The digest is computed in the scan stage, so file contents never enter a
shuffle: only ``(digest, path)`` pairs move. Per-digest results use partial
aggregation, so a digest shared by a large share of the files still costs
one row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import control_trim, md5_hex, strip_cr
from millrace.operators.skew import join_splitting_heavy_keys
from millrace.session import cut_lineage


def digest_index(files: DataFrame) -> DataFrame:
    """``path, length, digest`` for every file; length is the byte count of the content."""
    return files.select(
        "path", F.octet_length("content").cast("bigint").alias("length"), md5_hex(F.col("content")).alias("digest")
    )


def unique_contents(files: DataFrame) -> DataFrame:
    """``path, digest``: one surviving file per distinct content, the smallest path in byte order."""
    digests = files.select("path", md5_hex(F.col("content")).alias("digest"))
    return digests.groupBy("digest").agg(F.min("path").alias("path")).select("path", "digest")


def duplicate_groups(files: DataFrame, heavy_share: float = 0.001) -> DataFrame:
    """``path, digest, survivor, copies`` for every file whose content occurs more than once.

    File contents are read once: the ``(path, digest)`` pairs are written to
    the shared checkpoint folder, and the per-digest group facts (one row per
    duplicated digest) are computed from them with partial aggregation and
    materialized too. Joining the facts back to the files splits off the
    digests shared by at least ``heavy_share`` of all files: there are at most
    ``1 / heavy_share`` of them, so they are broadcast and their files never
    move; the other digests take a shuffle join in which no digest is heavy.
    """
    digests = cut_lineage(files.select("path", md5_hex(F.col("content")).alias("digest")))
    groups = cut_lineage(
        digests.groupBy("digest")
        .agg(F.min("path").alias("survivor"), F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )
    joined = join_splitting_heavy_keys(digests, groups, "digest", "copies", heavy_share)
    return joined.select("path", "digest", "survivor", "copies")


def listed_paths(lists: DataFrame) -> DataFrame:
    """``path, times``: each file that the ``line`` s of text lists name, and how often; blank lines name none."""
    named = lists.select(strip_cr(F.col("line")).alias("path")).where(control_trim(F.col("path")) != "")
    return named.groupBy("path").agg(F.count(F.lit(1)).alias("times"))


def with_survivors(files: DataFrame) -> DataFrame:
    """``path, length, digest, survivor`` for every file; a content's survivor is its smallest path in byte order."""
    index = cut_lineage(digest_index(files))
    groups = index.groupBy("digest").agg(F.min("path").alias("survivor"), F.count(F.lit(1)).alias("copies"))
    return join_splitting_heavy_keys(index, cut_lineage(groups), "digest", "copies").select("path", "length", "digest", "survivor")
