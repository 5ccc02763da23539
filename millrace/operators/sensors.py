"""Tab-separated sensor records with a composite key and value.

A record is a line with at least five tab fields: ``sensor_type``,
``timestamp``, ``status`` (the key) and ``value1``, ``value2`` (the value), all
text. Extra fields are ignored and shorter lines are rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import field, parse_int64, split_fields, strip_cr, utc_date_of_millis, utc_timestamp_of_millis
from millrace.operators.latest import latest_per_key
from millrace.operators.staging import parsed_once

# The five tab-separated fields of a sensor record: three key fields, two values.
KEY_FIELDS = ("sensor_type", "timestamp", "status")
VALUE_FIELDS = ("value1", "value2")
RECORD_FIELDS = KEY_FIELDS + VALUE_FIELDS


def parse_sensor_lines(lines: DataFrame) -> DataFrame:
    """``path, byte_offset``, the five fields, ``line`` and ``reason`` (NULL for a record)."""
    split = lines.select("path", "byte_offset", "line", split_fields(strip_cr(F.col("line")), "\t").alias("_f"))
    parts = F.col("_f")
    return parsed_once(
        split.select(
            "path",
            "byte_offset",
            *[field(parts, i + 1).alias(name) for i, name in enumerate(RECORD_FIELDS)],
            "line",
            F.when(F.col("line").isNull(), F.lit("missing line"))
            .when(F.size(parts) < 5, F.lit("fewer than 5 fields"))
            .alias("reason"),
        )
    )


def sensor_records(lines: DataFrame) -> DataFrame:
    """Flat records: ``path, byte_offset`` and the five text fields."""
    parsed = parse_sensor_lines(lines)
    return parsed.where(F.col("reason").isNull()).select("path", "byte_offset", *RECORD_FIELDS)


def keyed_records(records: DataFrame) -> DataFrame:
    """``path, byte_offset, key struct<...>, value struct<...>``."""
    return records.select(
        "path",
        "byte_offset",
        F.struct(*KEY_FIELDS).alias("key"),
        F.struct(*VALUE_FIELDS).alias("value"),
    )


def filter_sensor_type(records: DataFrame, sensor_type: str = "a") -> DataFrame:
    """``value1, value2`` of records whose type, lower-cased and untrimmed, equals ``sensor_type``."""
    return records.where(F.lower(F.col("sensor_type")) == F.lit(sensor_type.lower())).select(*VALUE_FIELDS)


def status_summary(records: DataFrame) -> DataFrame:
    """``sensor_type, status, records, min_value1, max_value1`` (integer value1 only)."""
    value1 = parse_int64(F.col("value1"))
    return records.groupBy("sensor_type", "status").agg(
        F.count(F.lit(1)).alias("records"), F.min(value1).alias("min_value1"), F.max(value1).alias("max_value1")
    )


def daily_summary(records: DataFrame) -> DataFrame:
    """``sensor_type, day, records, min_value1, max_value1, min_value2, max_value2`` per UTC day.

    Only records whose timestamp is an integer (epoch milliseconds) have a
    day; values that are not integers are left out of the ranges.
    """
    millis = parse_int64(F.col("timestamp"))
    dated = records.select(
        "sensor_type",
        utc_date_of_millis(millis).alias("day"),
        parse_int64(F.col("value1")).alias("v1"),
        parse_int64(F.col("value2")).alias("v2"),
    ).where(F.col("day").isNotNull())
    return dated.groupBy("sensor_type", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("v1").alias("min_value1"),
        F.max("v1").alias("max_value1"),
        F.min("v2").alias("min_value2"),
        F.max("v2").alias("max_value2"),
    )


def latest_status(records: DataFrame) -> DataFrame:
    """``sensor_type, ts, status, path, byte_offset`` of each type's newest integer-timestamped record.

    Ties on the time go to the greater path, then byte offset.
    """
    timed = records.select(
        "sensor_type", parse_int64(F.col("timestamp")).alias("millis"), "status", "path", "byte_offset"
    ).where(F.col("millis").isNotNull())
    newest = latest_per_key(timed, ["sensor_type"], ["millis", "path", "byte_offset"])
    return newest.select(
        "sensor_type", utc_timestamp_of_millis(F.col("millis")).alias("ts"), "status", "path", "byte_offset"
    )


def status_periods(records: DataFrame) -> DataFrame:
    """``sensor_type, status, start, stop``: the unbroken periods of each type in one status, in epoch milliseconds.

    A status lasts until the type's next record; of records with one time the
    one with the greatest path, then byte offset, holds. Runs of one status are
    found per day, so a busy type is spread over its days; only the first and
    last run of a day can go on in another one and are joined up per type.
    """
    timed = records.select(
        "sensor_type", parse_int64(F.col("timestamp")).alias("ms"), "status", "path", "byte_offset"
    ).where(F.col("ms").isNotNull())
    timed = latest_per_key(timed, ["sensor_type", "ms"], ["path", "byte_offset"])
    timed = timed.withColumn("day", F.expr("ms div 86400000"))
    day = Window.partitionBy("sensor_type", "day")
    in_day = day.orderBy("ms")
    runs = (
        timed.withColumn("before", F.lag("status").over(in_day))
        .withColumn("day_end", F.max("ms").over(day))
        .where(F.col("before").isNull() | (F.col("before") != F.col("status")))
        .withColumn("until", F.lead("ms").over(in_day))
    )
    inner = runs.where(F.col("before").isNotNull() & F.col("until").isNotNull()).select(
        "sensor_type", "status", F.col("ms").alias("start"), F.col("until").alias("stop")
    )

    in_type = Window.partitionBy("sensor_type").orderBy("ms")
    edge = runs.where(F.col("before").isNull() | F.col("until").isNull())
    goes_on = F.lag(F.col("until").isNull()).over(in_type) & (F.lag("status").over(in_type) == F.col("status"))
    edge = edge.select(
        "sensor_type",
        "status",
        "ms",
        F.coalesce("until", F.lead("ms").over(in_type), "day_end").alias("until"),
        F.when(goes_on, 0).otherwise(1).alias("fresh"),
    ).withColumn("run", F.sum("fresh").over(in_type))
    joined = edge.groupBy("sensor_type", "run", "status").agg(
        F.min("ms").alias("start"), F.max("until").alias("stop")
    )
    return inner.unionByName(joined.drop("run"))


def status_durations(records: DataFrame) -> DataFrame:
    """``sensor_type, status, periods, millis, longest``: how long each type stayed in each status."""
    wide = "decimal(20,0)"
    lasted = F.col("stop").cast(wide) - F.col("start").cast(wide)
    return (
        status_periods(records)
        .groupBy("sensor_type", "status")
        .agg(
            F.count(F.lit(1)).alias("periods"),
            F.sum(lasted).cast(wide).alias("millis"),
            F.max(lasted).cast(wide).alias("longest"),
        )
    )
