"""Exactly-once maintained results on top of Structured Streaming.

A job is a streaming aggregation in *update* mode: each micro-batch emits the
keys whose aggregate changed, with their new running values held in the
state store. ``foreachBatch`` appends those rows, tagged with the batch id,
to the folder ``<sink>/batch_id=<n>``. The current table is the newest row
per key across batches. When a batch is replayed after a failure, Spark
re-reads the same input offsets against the same state version, so the
replay appends rows identical to any the failed attempt left behind; the
newest-row-per-key read makes such copies harmless, and nothing is ever
deleted. The checkpoint folder records offsets and state, so a restart
resumes after the last committed batch and neither loses nor repeats input.

A long-running stream keeps adding batch folders, so :func:`compact` writes
the current rows as a snapshot beside the log, tagged with the last batch it
covers; reads then combine the newest snapshot with the later batches only,
which the ``batch_id`` partition filter prunes to the folders that matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from millrace.operators.latest import latest_per_key
from millrace.sources.storage import completed_numbered_folders, numbered_files, numbered_folders

BATCH_COLUMN = "batch_id"


def start_update_log(
    updates: DataFrame,
    sink: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Start writing the update-mode output of a streaming aggregation as per-batch folders.

    With ``available_now`` the query processes everything present and stops;
    otherwise it runs every ``processing_time``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint")).write.mode("append").partitionBy(
            BATCH_COLUMN
        ).parquet(sink)

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write_batch)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def start_append(
    rows: DataFrame, sink: str, checkpoint: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Append stateless streaming output to a Parquet folder.

    The file sink's own commit log makes the output exactly-once; readers of
    ``sink`` only see files of committed batches.
    """
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", sink).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time or "1 minute")
    return writer.start()


def read_update_log(spark: SparkSession, sink: str, schema: str) -> DataFrame:
    """All rows written by :func:`start_update_log`, with their ``batch_id``.

    An empty log (no batch produced output) reads as an empty frame.
    """
    try:
        return spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(sink)
    except Exception as error:
        if "PATH_NOT_FOUND" not in str(error) and "does not exist" not in str(error):
            raise
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} bigint")


_SNAPSHOT_PREFIX = "upto="


def snapshot_root(sink: str) -> str:
    """Folder holding the compacted snapshots of the update log at ``sink``."""
    return f"{sink.rstrip('/')}-snapshots"


def _tagged_current(
    spark: SparkSession, sink: str, schema: str, keys: Sequence[str], last: int | None = None
) -> DataFrame:
    log = read_update_log(spark, sink, schema)
    if last is not None:
        log = log.where(F.col(BATCH_COLUMN) <= last)
    covered = completed_numbered_folders(spark, snapshot_root(sink), _SNAPSHOT_PREFIX)
    if covered:
        upto = covered[-1]
        snapshot = spark.read.schema(f"{schema}, {BATCH_COLUMN} bigint").parquet(
            f"{snapshot_root(sink)}/{_SNAPSHOT_PREFIX}{upto}"
        )
        log = snapshot.unionByName(log.where(F.col(BATCH_COLUMN) > F.lit(upto)))
    return latest_per_key(log, list(keys), [F.col(BATCH_COLUMN)])


def current_rows(spark: SparkSession, sink: str, schema: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key: the newest snapshot, updated by the batches after it."""
    return _tagged_current(spark, sink, schema, keys).drop(BATCH_COLUMN)


def compact(spark: SparkSession, sink: str, checkpoint: str, schema: str, keys: Sequence[str]) -> int | None:
    """Snapshot the current rows, tagged with the last batch they cover; returns that batch id.

    Safe while the stream runs: only batches that the stream's ``checkpoint``
    lists as committed are covered, and later ones stay in the log and win over
    the snapshot when read. Returns None when no batch is committed yet.
    Earlier snapshots and batch folders are kept.
    """
    committed = numbered_files(spark, f"{checkpoint.rstrip('/')}/commits")
    if not committed:
        return None
    last = committed[-1]
    current = _tagged_current(spark, sink, schema, keys, last)
    target = f"{snapshot_root(sink)}/{_SNAPSHOT_PREFIX}{last}"
    if last in numbered_folders(spark, snapshot_root(sink), _SNAPSHOT_PREFIX, completed_only=False):
        # Already written, or left by an interrupted attempt: the next
        # compaction after further batches gets a new folder.
        return int(last) if last in completed_numbered_folders(spark, snapshot_root(sink), _SNAPSHOT_PREFIX) else None
    current.write.mode("errorifexists").parquet(target)
    return int(last)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its failure if it had one."""
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise RuntimeError(f"streaming query failed: {failure}")
