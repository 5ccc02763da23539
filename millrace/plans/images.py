"""Binary file jobs over ``image_files``: digests, duplicates and packing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import images as ops
from millrace.session import cut_lineage, scratch_dir
from millrace.sources.container import read_container, write_container
from millrace.sources.files import read_binary_manifest
from millrace.sources.sinks import write_text
from millrace.sources.tables import read_table

IMAGES = "image_files"

# Reference SQL: every file with its length and digest.
IMAGE_DIGEST_INDEX_SQL = "SELECT path, CAST(octet_length(content) AS BIGINT) AS length, md5(content) AS digest FROM image_files"

# Reference SQL: one surviving path per distinct content.
IMAGE_DUPLICATES_SQL = "SELECT min(path) AS path, md5(content) AS digest FROM image_files GROUP BY md5(content)"

# Reference SQL: files with byte-identical copies, their survivor and group size.
IMAGE_DUPLICATE_GROUPS_SQL = """
WITH d AS (SELECT path, md5(content) AS digest FROM image_files)
SELECT path, digest, min(path) OVER (PARTITION BY digest) AS survivor, count(*) OVER (PARTITION BY digest) AS copies
FROM d QUALIFY count(*) OVER (PARTITION BY digest) >= 2
"""


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, IMAGES).select("path", "content")


def image_digest_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every file with its byte length and MD5 digest."""
    return ops.digest_index(_files(spark, folder))


def image_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """One surviving path per distinct content."""
    return ops.unique_contents(_files(spark, folder))


def image_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every file that has a byte-identical copy, with its group's survivor and size."""
    return ops.duplicate_groups(_files(spark, folder))


def pack_files(spark: SparkSession, files: DataFrame, out: str, fmt: str = "parquet") -> DataFrame:
    """Pack ``path, content`` rows into a container at ``out`` and return the container read back."""
    write_container(files, out, fmt=fmt)
    return read_container(spark, out, fmt=fmt)


def pack_image_files(spark: SparkSession, folder: str) -> DataFrame:
    """Pack every image file into a fresh container under the checkpoint folder and read it back."""
    return pack_files(spark, _files(spark, folder), scratch_dir(spark, "packed-images"))


def write_image_duplicates(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> None:
    """Write ``path<TAB>digest`` lines of the surviving files."""
    write_text(image_duplicates(spark, folder), out, ["path", "digest"], mode=mode)


def pack_listed_files(spark: SparkSession, lists: DataFrame, root: str, out: str, fmt: str = "parquet") -> DataFrame:
    """Open the files that text lists name, pack them into a container at ``out`` and index that container.

    ``lists`` has one row per ``line`` of the lists, each the path of a file
    below ``root``. Returns ``path, times, length, digest, survivor``: how often
    a file is listed, and the smallest listed path with its bytes. A listed
    file that is missing stops the job.
    """
    listed = cut_lineage(ops.listed_paths(lists))
    packed = pack_files(spark, read_binary_manifest(listed, root=root), out, fmt)
    found = ops.with_survivors(packed).join(listed, "path")
    return found.select("path", "times", "length", "digest", "survivor")


def write_survivors(index: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Write ``path<TAB>digest`` lines of the survivors among indexed files."""
    write_text(index.where("path = survivor"), out, ["path", "digest"], mode=mode)
