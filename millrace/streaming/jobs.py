"""Streaming versions of the batch jobs, kept current as line files arrive.

Each ``*_updates`` function turns a streaming DataFrame of lines (``path,
byte_offset, line``) into a streaming aggregation whose running values equal
the batch result over everything seen so far. The ``streaming_*(spark,
folder)`` functions run one over a table of a data folder read as a file
stream, into a fresh folder under the checkpoint root, and return the
maintained table once the stream has caught up.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import records as record_ops
from millrace.operators import sensors as sensor_ops
from millrace.operators import transactions as txn_ops
from millrace.operators import weather as weather_ops
from millrace.operators.images import unique_contents
from millrace.operators.words import word_count
from millrace.session import scratch_dir
from millrace.sources.storage import is_directory
from millrace.sources.tables import read_line_table, table_path
from millrace.streaming.incremental import current_rows, run_until_caught_up, start_append, start_update_log

LINE_SCHEMA = "path string, byte_offset bigint, line string"
FILE_SCHEMA = "path string, modified timestamp, length bigint, content binary"


def parquet_stream(spark: SparkSession, source: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``source`` as they appear.

    ``source`` is a folder, or a single file, in which case its folder is
    watched for files of that name only.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if not is_directory(spark, source):
        parent, name = os.path.split(source.rstrip("/"))
        reader = reader.option("pathGlobFilter", name)
        source = parent
    return reader.parquet(source)


def line_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream line files (``path, byte_offset, line`` Parquet) at ``source`` as they appear."""
    return parquet_stream(spark, source, LINE_SCHEMA, files_per_batch)


# Update builders -------------------------------------------------------------


def word_count_updates(lines: DataFrame) -> DataFrame:
    """Running ``word, n``: the batch word count, run as a streaming aggregation."""
    return word_count(lines)


WORD_COUNT_SCHEMA = "word string, n bigint"


def weighted_counter_updates(lines: DataFrame) -> DataFrame:
    """Running monthly counters as one row keyed by a constant ``k``."""
    events = record_ops.parse_timed_events(lines)
    month = F.col("month")
    sums = [
        F.sum(F.when(month == m, F.lit(w).cast("bigint"))).alias(name) for name, m, w in record_ops.MONTH_COUNTER_WEIGHTS
    ]
    return events.groupBy(F.lit(0).alias("k")).agg(*sums)


COUNTER_SCHEMA = "k int, " + ", ".join(f"{name} bigint" for name, _, _ in record_ops.MONTH_COUNTER_WEIGHTS)


def customer_total_updates(txn_lines: DataFrame) -> DataFrame:
    """Running ``cust_id, txn_count, total`` of counting transaction lines."""
    return txn_ops.totals_per_customer(txn_ops.counted_transactions(txn_lines))


CUSTOMER_TOTAL_SCHEMA = "cust_id string, txn_count bigint, total decimal(38,20)"


def monthly_extreme_updates(lines: DataFrame) -> DataFrame:
    """Running ``month, max_value, min_value`` over well-formed weather lines."""
    return weather_ops.monthly_extremes(weather_ops.readings(lines))


MONTHLY_EXTREME_SCHEMA = "month string, max_value double, min_value double"


def daily_reading_updates(lines: DataFrame) -> DataFrame:
    """Running current reading per station and date; a late older delivery never wins.

    The newest-delivery choice is an associative ``max``, so arrival order
    does not matter: it is the batch daily upsert run as a streaming
    aggregation.
    """
    return weather_ops.current_readings(lines)


DAILY_READING_SCHEMA = "station string, date date, t_max double, t_min double, path string, byte_offset bigint"


def image_dedup_updates(files: DataFrame) -> DataFrame:
    """Running ``digest, path``: the smallest path seen so far for each content digest."""
    return unique_contents(files).select("digest", "path")


IMAGE_DEDUP_SCHEMA = "digest string, path string"


# Runs over a data folder ----------------------------------------------------


def _run(spark: SparkSession, purpose: str, updates: DataFrame, schema: str, keys: list[str]) -> DataFrame:
    base = scratch_dir(spark, purpose)
    query = start_update_log(updates, f"{base}/updates", f"{base}/checkpoint")
    run_until_caught_up(query)
    return current_rows(spark, f"{base}/updates", schema, keys)


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word count maintained over the text lines read as a stream."""
    lines = line_stream(spark, table_path(folder, "text_lines"))
    return _run(spark, "streaming-word-count", word_count_updates(lines), WORD_COUNT_SCHEMA, ["word"])


def streaming_weighted_counters(spark: SparkSession, folder: str) -> DataFrame:
    """DEC, JAN and FEB counters maintained over timed lines read as a stream."""
    lines = line_stream(spark, table_path(folder, "timed_lines"))
    current = _run(spark, "streaming-counters", weighted_counter_updates(lines), COUNTER_SCHEMA, ["k"])
    return counters_table(spark, current)


def counters_table(spark: SparkSession, current: DataFrame) -> DataFrame:
    """``counter, value`` rows from the maintained one-row counters; 0 for counters never reached."""
    names = [name for name, _, _ in record_ops.MONTH_COUNTER_WEIGHTS]
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    stacked = current.selectExpr(f"stack({len(names)}, {pairs}) as (counter, value)")
    wanted = spark.createDataFrame([(n,) for n in names], "counter string")
    return wanted.join(stacked, "counter", "left").select(
        "counter", F.coalesce("value", F.lit(0).cast("bigint")).alias("value")
    )


def streaming_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Customer totals maintained over a transaction stream, joined to the static customer list."""
    txns = line_stream(spark, table_path(folder, "txn_lines"))
    running = _run(spark, "streaming-customer-totals", customer_total_updates(txns), CUSTOMER_TOTAL_SCHEMA, ["cust_id"])
    names = txn_ops.customer_names(read_line_table(spark, folder, "customer_lines").select("line"))
    return txn_ops.named_totals(names, running)


def streaming_monthly_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly temperature extremes maintained over weather lines read as a stream."""
    lines = line_stream(spark, table_path(folder, "weather_lines"))
    return _run(spark, "streaming-monthly-extremes", monthly_extreme_updates(lines), MONTHLY_EXTREME_SCHEMA, ["month"])


def streaming_weather_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table of current readings maintained as deliveries stream in."""
    lines = line_stream(spark, table_path(folder, "weather_lines"))
    return _run(spark, "streaming-weather-upsert", daily_reading_updates(lines), DAILY_READING_SCHEMA, ["station", "date"])


def streaming_image_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Surviving path per digest maintained as binary files arrive."""
    files = parquet_stream(spark, table_path(folder, "image_files"), FILE_SCHEMA)
    current = _run(spark, "streaming-image-dedup", image_dedup_updates(files), IMAGE_DEDUP_SCHEMA, ["digest"])
    return current.select("path", "digest")


def streaming_sensor_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Values of type-'a' sensor records appended as sensor lines stream in."""
    lines = line_stream(spark, table_path(folder, "sensor_lines"))
    kept = sensor_filter_rows(lines)
    base = scratch_dir(spark, "streaming-sensor-filter")
    run_until_caught_up(start_append(kept, f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema("value1 string, value2 string").parquet(f"{base}/out")


def sensor_filter_rows(lines: DataFrame) -> DataFrame:
    """``value1, value2`` of type-'a' records: a stateless streaming projection."""
    return sensor_ops.filter_sensor_type(sensor_ops.sensor_records(lines), "a")
