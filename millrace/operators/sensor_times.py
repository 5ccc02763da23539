"""Sensor records related in time: the temperature at each record, and faults that overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import parse_int64
from millrace.operators.latest import latest_per_key
from millrace.operators.sensors import status_periods
from millrace.session import cut_lineage

HOUR = 3_600_000
WIDE = "decimal(20,0)"


def timed_records(records: DataFrame) -> DataFrame:
    """Records whose timestamp is a 64-bit integer, with it as ``ms``."""
    return records.withColumn("ms", parse_int64(F.col("timestamp"))).where(F.col("ms").isNotNull())


def latest_before(moments: DataFrame, values: DataFrame) -> DataFrame:
    """For every distinct ``ms`` of ``moments`` the latest row of ``values`` at or before it, as ``value`` and ``value_ms``.

    ``values`` has one ``value`` per ``ms``. Both timelines are cut into hours,
    each a task's window of at most 3.6 million different moments; an hour's
    first moments take over the last value of the hours before, from a
    table with one row per hour.
    """
    hour = F.expr(f"ms div {HOUR} - if(ms % {HOUR} < 0, 1, 0)")
    known = values.select("ms", F.struct(F.col("ms").alias("at"), "value").alias("held"))
    line = moments.select("ms").distinct().select("ms", F.lit(None).cast(known.schema["held"].dataType).alias("held"))
    line = known.withColumn("asked", F.lit(False)).unionByName(line.withColumn("asked", F.lit(True))).withColumn("hour", hour)
    hours = line.groupBy("hour").agg(F.max("held").alias("newest"))
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = cut_lineage(hours.select("hour", F.last("newest", ignorenulls=True).over(earlier).alias("carried")))
    so_far = Window.partitionBy("hour").orderBy("ms", "asked").rowsBetween(Window.unboundedPreceding, 0)
    found = line.withColumn("held", F.last("held", ignorenulls=True).over(so_far)).where("asked").join(carried, "hour")
    held = F.coalesce("held", "carried")
    return found.select("ms", held["value"].alias("value"), held["at"].alias("value_ms"))


def with_temperature(records: DataFrame) -> DataFrame:
    """``path, byte_offset, sensor_type, ts, temperature, temperature_ts`` of all records but temperatures.

    A temperature is an integer ``value1`` of a record of type ``temp`` in any
    case; it holds until the next one. Of several at one time the greatest
    path, then byte offset, wins.
    """
    timed = timed_records(records).withColumn("is_temp", F.lower("sensor_type") == "temp")
    temperatures = timed.where("is_temp").select(
        "ms", parse_int64(F.trim(F.regexp_replace("value1", "^[\\x00-\\x20]+|[\\x00-\\x20]+\\z", ""))).alias("value"), "path", "byte_offset"
    )
    temperatures = latest_per_key(temperatures.where("value is not null"), ["ms"], ["path", "byte_offset"])
    others = timed.where("not is_temp").select("path", "byte_offset", "sensor_type", "ms")
    # Stored, so that Spark can split the records of one very common moment.
    found = cut_lineage(latest_before(others, temperatures.select("ms", "value")))
    return others.join(found, "ms").select(
        "path",
        "byte_offset",
        "sensor_type",
        F.col("ms").alias("ts"),
        F.col("value").alias("temperature"),
        F.col("value_ms").alias("temperature_ts"),
    )


# Bucket widths of overlapping periods: 2**16 ms (about a minute), each next one 16 times as wide.
FIRST_WIDTH, WIDER, LEVELS = 16, 4, 13


def overlaps(periods: DataFrame) -> DataFrame:
    """Pairs of periods of different ``owner`` s that overlap: ``a, b, start, stop``, with ``a`` before ``b``.

    Takes ``owner, start, stop`` in milliseconds. A period is kept in the
    buckets of the narrowest level that is wider than it, at most two, and
    looks for longer ones in its buckets of all wider levels. So a period
    that lasts for years costs no more than one of a minute.
    """
    length = F.col("stop").cast(WIDE) - F.col("start").cast(WIDE)
    level = sum(((length > F.lit(2 ** (FIRST_WIDTH + WIDER * i)).cast("decimal(38,0)")).cast("int") for i in range(LEVELS - 1)), F.lit(0))
    periods = periods.where("stop > start").withColumn("level", level)

    def placed(levels, *names: str) -> DataFrame:
        rows = periods.select("*", F.explode(levels).alias("at")).withColumn("shift", F.col("at") * WIDER + FIRST_WIDTH)
        first, last = (F.expr(f"if(shift > 63, if({c} < 0, -1, 0), shiftright({c}, least(shift, 63)))") for c in ("start", "stop"))
        rows = rows.select("*", F.explode(F.sequence(first, last)).alias("bucket"))
        return rows.select("at", "bucket", *[F.col(old).alias(new) for old, new in zip(("owner", "start", "stop", "level"), names)])

    kept = placed(F.array("level"), "a", "a_start", "a_stop", "a_level")
    asking = placed(F.sequence("level", F.lit(LEVELS - 1)), "b", "b_start", "b_stop", "b_level")
    start, stop = F.greatest("a_start", "b_start"), F.least("a_stop", "b_stop")
    met = kept.join(asking, ["at", "bucket"]).where(
        (F.col("a") != F.col("b")) & (start < stop) & ((F.col("a_level") > F.col("b_level")) | (F.col("a") < F.col("b")))
    )
    # Two periods may meet in two buckets; the one where their overlap begins counts.
    shift = F.col("at") * WIDER + FIRST_WIDTH
    begins = F.when(shift > 63, F.when(start < 0, -1).otherwise(0)).otherwise(F.call_function("shiftright", start, F.least(shift, F.lit(63))))
    return met.where(F.col("bucket") == begins).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), start.alias("start"), stop.alias("stop")
    )


def faults_together(records: DataFrame) -> DataFrame:
    """``type_a, type_b, overlaps, millis, longest``: how often and how long two sensor types were at fault together."""
    faults = status_periods(records).where("status = 'fault'").select(F.col("sensor_type").alias("owner"), "start", "stop")
    both = overlaps(cut_lineage(faults)).withColumn("lasted", F.col("stop").cast(WIDE) - F.col("start").cast(WIDE))
    return both.groupBy(F.col("a").alias("type_a"), F.col("b").alias("type_b")).agg(
        F.count(F.lit(1)).alias("overlaps"), F.sum("lasted").cast(WIDE).alias("millis"), F.max("lasted").alias("longest")
    )
