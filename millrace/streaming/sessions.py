"""User sessions kept current while events stream in, in any order and with repeats.

A session goes on as long as each event follows the one before within the gap.
Events of one user in one span as long as the gap always belong to one session, so the
stream only keeps per user and span the first and last time and the counts: a
small row whatever the number of events, right in any order of arrival. Spans
are joined up to sessions when the current table is read, so a late event can
still join two sessions. Events that were sent again are recognised by their key
fields, whose fingerprints the stream remembers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.session import scratch_dir
from millrace.sources.tables import table_path
from millrace.streaming.incremental import current_rows, run_until_caught_up, start_append, start_update_log
from millrace.streaming.jobs import parquet_stream

GAP_SECONDS = 30 * 60
EVENT_SCHEMA = "event_id bigint, ts timestamp, user_id bigint, event_type string"
SPAN_SCHEMA = "user_id bigint, span bigint, first_ts timestamp, last_ts timestamp, events bigint, purchases bigint"


def distinct_events(events: DataFrame) -> DataFrame:
    """Events with a user and a time, each once although sent several times."""
    known = events.where("user_id is not null and ts is not null")
    return known.select("event_id", "ts", "user_id", "event_type").dropDuplicates()


def session_spans(events: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``user_id, span, first_ts, last_ts, events, purchases`` of distinct events, per span as long as the gap."""
    span = F.floor(F.unix_micros("ts") / F.lit(gap_seconds * 1_000_000))
    return events.groupBy("user_id", span.alias("span")).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases"),
    )


def sessions(spans: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """``user_id, session_start, session_end, events, purchases``: spans with no longer gap between them, joined up.

    A user has at most one row per span of time here, so the windows are bounded by the calendar.
    """
    in_time = Window.partitionBy("user_id").orderBy("span")
    waited = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(in_time))
    fresh = F.when(waited <= gap_seconds * 1_000_000, 0).otherwise(1)
    numbered = spans.withColumn("fresh", fresh).withColumn("session", F.sum("fresh").over(in_time))
    joined = numbered.groupBy("user_id", "session").agg(
        F.min("first_ts").alias("session_start"),
        F.max("last_ts").alias("session_end"),
        F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"),
    )
    return joined.drop("session")


def follow_events(events: DataFrame, base: str) -> None:
    """Take in all new rows of an event stream; progress and results are kept under ``base``.

    The first stream appends each event once to a log, the second keeps the
    spans of that log. Both resume where they stopped.
    """
    run_until_caught_up(start_append(distinct_events(events), f"{base}/events", f"{base}/events-progress"))
    log = events.sparkSession.readStream.schema(EVENT_SCHEMA).parquet(f"{base}/events")
    run_until_caught_up(start_update_log(session_spans(log), f"{base}/spans", f"{base}/spans-progress"))


def current_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The sessions of all events that :func:`follow_events` has taken in under ``base``."""
    return sessions(current_rows(spark, f"{base}/spans", SPAN_SCHEMA, ["user_id", "span"]))


def streaming_user_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each user with their purchases, from the events read as a stream."""
    base = scratch_dir(spark, "streaming-user-sessions")
    follow_events(parquet_stream(spark, table_path(folder, "events"), EVENT_SCHEMA), base)
    return current_sessions(spark, base)
