"""Small record layouts: key/value lines, year/temperature lines and timed events.

Key/value lines are cut at their first space. Year/temperature lines carry a
four-character year, one separator and an integer. Timed lines are
``label,epoch_ms``. Sums are 64-bit, so keys whose 32-bit values add up past
2^31 keep their true totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import (
    after_first,
    before_first,
    control_trim,
    field,
    parse_int32,
    parse_int64,
    split_fields,
    strip_cr,
    utc_month_of_millis,
    utc_timestamp_of_millis,
    utc_year_of_millis,
)

# Weighted month counters: (counter name, calendar month, weight added per event).
MONTH_COUNTER_WEIGHTS = (("DEC", 12, 10), ("JAN", 1, 20), ("FEB", 2, 30))


def parse_key_values(lines: DataFrame, sep: str = " ") -> DataFrame:
    """``path, byte_offset, key, value``: value NULL when the rest is not a 32-bit integer."""
    value = parse_int32(control_trim(after_first(F.col("line"), sep)))
    return lines.select("path", "byte_offset", before_first(F.col("line"), sep).alias("key"), value.alias("value"))


def key_value_sums(pairs: DataFrame) -> DataFrame:
    """``key, total``: 64-bit sum of the valid values of each key."""
    valid = pairs.where(F.col("value").isNotNull())
    return valid.groupBy("key").agg(F.sum(F.col("value").cast("bigint")).cast("bigint").alias("total"))


def key_value_stats(pairs: DataFrame) -> DataFrame:
    """``key, n, total, min_value, max_value, bad`` for every key with any line."""
    value = F.col("value")
    return pairs.groupBy("key").agg(
        F.count(value).alias("n"),
        F.sum(value.cast("bigint")).cast("bigint").alias("total"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.count(F.when(value.isNull(), F.lit(1))).alias("bad"),
    )


def case_variants(pairs: DataFrame) -> DataFrame:
    """``folded_key, variants, lines``: keys that differ only in case.

    ``folded_key`` is the lower-cased key, ``variants`` the number of exact
    keys folding to it and ``lines`` their lines; only folded keys with two
    or more variants are listed. Counting (folded, exact) pairs first keeps
    a frequent key to one row per task before the second grouping.
    """
    per_key = pairs.groupBy(F.lower("key").alias("folded_key"), "key").agg(F.count(F.lit(1)).alias("lines"))
    folded = per_key.groupBy("folded_key").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("lines").cast("bigint").alias("lines")
    )
    return folded.where(F.col("variants") >= 2)


def top_keys(pairs: DataFrame, k: int = 100) -> DataFrame:
    """``place, key, total``: the ``k`` keys with the largest 64-bit totals, ties by key in byte order."""
    from millrace.operators.words import rank_top

    return rank_top(key_value_sums(pairs), [F.col("total").desc(), F.col("key").asc()], k)


def parse_year_temps(lines: DataFrame) -> DataFrame:
    """``year, temp`` of kept lines: six or more characters and an integer after the fifth."""
    line = F.col("line")
    temp = parse_int32(control_trim(line.substr(F.lit(6), F.length(line))))
    kept = lines.select(line.substr(1, 4).alias("year"), temp.alias("temp"), F.length(line).alias("_len"))
    return kept.where((F.col("_len") >= 6) & F.col("temp").isNotNull()).drop("_len")


def yearly_max(temps: DataFrame) -> DataFrame:
    """``year, max_temp``."""
    return temps.groupBy("year").agg(F.max("temp").alias("max_temp"))


def yearly_range(temps: DataFrame) -> DataFrame:
    """``year, readings, min_temp, max_temp``."""
    return temps.groupBy("year").agg(
        F.count(F.lit(1)).alias("readings"), F.min("temp").alias("min_temp"), F.max("temp").alias("max_temp")
    )


def parse_timed_events(lines: DataFrame) -> DataFrame:
    """``label, millis, year, month`` of valid lines (field 2 a 64-bit integer), in UTC.

    Feeds mix milliseconds and nanoseconds, so far-off years are valid too.
    """
    parts = split_fields(strip_cr(F.col("line")), ",")
    millis = parse_int64(control_trim(field(parts, 2)))
    events = lines.select(field(parts, 1).alias("label"), millis.alias("millis")).where(F.col("millis").isNotNull())
    return events.withColumns(
        {"year": utc_year_of_millis(F.col("millis")), "month": utc_month_of_millis(F.col("millis"))}
    )


def weighted_month_counters(
    events: DataFrame, weights: Sequence[tuple[str, int, int]] = MONTH_COUNTER_WEIGHTS
) -> DataFrame:
    """``counter, value``: one row per counter, the weight times the events in its month, 0 if none.

    The counters are one global aggregate (a single pass with partial sums);
    ``stack`` then turns its one row into one row per counter.
    """
    month = F.col("month")
    sums = [
        F.coalesce(F.sum(F.when(month == m, F.lit(w).cast("bigint"))), F.lit(0).cast("bigint")).alias(name)
        for name, m, w in weights
    ]
    totals = events.agg(*sums)
    pairs = ", ".join(f"'{name}', `{name}`" for name, _, _ in weights)
    return totals.selectExpr(f"stack({len(weights)}, {pairs}) as (counter, value)")


def monthly_event_counts(events: DataFrame) -> DataFrame:
    """``year, month, events, labels`` by UTC calendar month."""
    return events.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("label").alias("labels")
    )


def event_label_counts(events: DataFrame) -> DataFrame:
    """``label, events, first_ts, last_ts`` with millisecond UTC timestamps, NULL beyond the year 9999."""
    return events.groupBy("label").agg(
        F.count(F.lit(1)).alias("events"),
        utc_timestamp_of_millis(F.min("millis")).alias("first_ts"),
        utc_timestamp_of_millis(F.max("millis")).alias("last_ts"),
    )


def drop_unparsable(df: DataFrame, column: str, type_name: str) -> DataFrame:
    """Rows of ``df`` whose ``column`` parses as ``type_name``, with that column cast.

    Integers must be written as plain signed digits; other types use Spark's
    ``try_cast``. Rows that do not parse are discarded.
    """
    text = F.col(column)
    if type_name in ("int", "integer"):
        value = parse_int32(text)
    elif type_name in ("bigint", "long"):
        value = parse_int64(text)
    else:
        value = text.try_cast(type_name)
    return df.withColumn(column, value).where(F.col(column).isNotNull())


def sort_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` in ascending order of ``keys``; text keys compare in UTF-8 byte order.

    A global ``orderBy`` range-partitions the rows, so the sort runs in many
    tasks and the output files are in order one after another.
    """
    return df.orderBy(*[F.col(k).asc() for k in keys])


def rekey(pairs: DataFrame, key: str, value: str) -> DataFrame:
    """``key, value int``: swap a ``(number, label)`` record into ``(label, number)``."""
    return pairs.select(F.col(key).alias("key"), parse_int32(F.col(value)).alias("value"))
