"""Keyed upserts into versioned Parquet tables.

A table folder holds numbered snapshots ``v=00000001``, ``v=00000002``, ...;
the current version is the highest one whose write completed (it has a
``_SUCCESS`` marker). A merge reads the current version, combines it with the
incoming rows, keeps the newest row per key and writes the next version.
Because the newest-row rule is the same one that picks current rows from
deliveries, merging the same input twice yields an identical table. An
interrupted write never becomes current, and old versions stay readable.

Where a table must be a plain Parquet folder that any tool can read whole,
:func:`merge_in_place` keeps one copy of it in hash buckets and replaces only
the buckets that new rows fall into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.latest import latest_delivery_per_key
from millrace.session import scratch_dir
from millrace.sources.storage import completed_numbered_folders, is_directory, numbered_folders

_PREFIX = "v="
# The partition column of a table merged in place; its name tells into how many buckets keys are hashed.
_BUCKET = "bucket_of_"


def completed_versions(spark: SparkSession, table: str) -> list[int]:
    """Numbers of the snapshots of ``table`` whose write completed, ascending."""
    return completed_numbered_folders(spark, table, _PREFIX)


def version_path(table: str, version: int) -> str:
    return f"{table.rstrip('/')}/{_PREFIX}{version:08d}"


def next_version_path(spark: SparkSession, table: str) -> str:
    """Folder for the next snapshot of ``table``.

    It is one past every existing version folder, including one left by an
    interrupted write, so a retry never collides with leftovers.
    """
    existing = numbered_folders(spark, table, _PREFIX, completed_only=False)
    return version_path(table, (existing[-1] if existing else 0) + 1)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The current snapshot of ``table``, or None when it has none yet."""
    versions = completed_versions(spark, table)
    return spark.read.parquet(version_path(table, versions[-1])) if versions else None


def merge_latest(spark: SparkSession, incoming: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``table`` keeping the newest delivery per key; returns the new snapshot.

    Rows need ``path`` and ``byte_offset`` (and a ``delivery=`` folder in the
    path) to be ordered; see :func:`millrace.operators.latest.latest_delivery_per_key`.
    """
    versions = completed_versions(spark, table)
    current = spark.read.parquet(version_path(table, versions[-1])) if versions else None
    combined = incoming if current is None else current.unionByName(incoming)
    merged = latest_delivery_per_key(combined, list(keys)).select(*incoming.columns)
    target = next_version_path(spark, table)
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def merge_in_place(
    spark: SparkSession, incoming: DataFrame, table: str, keys: Sequence[str], buckets: int = 64
) -> DataFrame:
    """Upsert ``incoming`` into the plain Parquet folder ``table``; returns the table.

    Rows are ordered as in :func:`merge_latest`. A table keeps the number of
    buckets it was created with. Only buckets with rows that the table lacks
    are read whole and replaced, so merging the same input again writes
    nothing. The new buckets are first written to the checkpoint folder and
    then put in place one after another: readers can meet a mix of old and new
    ones meanwhile, and if that step is cut off, the bucket it was at may have
    to be restored from there. Use :func:`merge_latest` where that matters.
    """
    columns = incoming.columns
    exists = is_directory(spark, table)
    if exists:
        current = spark.read.parquet(table)
        named = [c for c in current.columns if c.startswith(_BUCKET)]
        if not named:
            raise ValueError(f"{table} holds a table that was not merged in place")
        buckets = int(named[0].removeprefix(_BUCKET))
    bucket = f"{_BUCKET}{buckets}"
    fresh = incoming.withColumn(bucket, F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    if exists:
        fresh = fresh.join(current, [*keys, "path", "byte_offset"], "left_anti").select(*columns, bucket)
        touched = [row[0] for row in fresh.select(bucket).distinct().collect()]  # at most ``buckets`` numbers
        if not touched:
            return current.select(*columns)
        fresh = fresh.unionByName(current.where(F.col(bucket).isin(touched)))
    staged = scratch_dir(spark, "merged-buckets")
    latest_delivery_per_key(fresh, [*keys, bucket]).select(*columns, bucket).write.parquet(staged)
    # Large buckets are split over tasks, small ones share one.
    merged = spark.read.parquet(staged).hint("rebalance", bucket)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(bucket).parquet(table)
    return spark.read.parquet(table).select(*columns)
