"""Typed readers for raw line files: key/value, delimited, fixed-width and sensor records.

Each reader has two halves: a ``parse_*`` function that turns a DataFrame of
lines (a ``line`` column, plus any others, which are kept) into typed columns,
and a ``read_*`` function that applies it to text files. Schemas are fixed by
the caller and applied on read; nothing is inferred. ``on_bad`` decides what
happens to a line that does not fit: ``"fail"`` stops the job at the first
such line, ``"drop"`` skips it, ``"keep"`` keeps it with NULLs and a
``_bad`` reason column.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from millrace.functions import after_first, before_first, control_trim, field, split_fields, strip_cr
from millrace.operators.staging import parsed_once
from millrace.sources.files import read_lines

ON_BAD = ("fail", "drop", "keep")
_BAD = "_bad"


def _typed(text: Column, type_name: str) -> Column:
    """``text`` cast to ``type_name``; NULL when the text does not parse."""
    if type_name == "string":
        return text
    return text.try_cast(type_name)


def _apply_on_bad(df: DataFrame, on_bad: str) -> DataFrame:
    if on_bad not in ON_BAD:
        raise ValueError(f"on_bad must be one of {ON_BAD}")
    if on_bad == "keep":
        return df
    if on_bad == "drop":
        return df.where(F.col(_BAD).isNull()).drop(_BAD)
    # The guard sits in a filter, so column pruning cannot drop it.
    guard = F.when(F.col(_BAD).isNull(), F.lit(True)).otherwise(
        F.raise_error(F.concat(F.lit("unparsable line: "), F.col(_BAD))).cast("boolean")
    )
    return df.where(guard).drop(_BAD)


def parse_key_value(lines: DataFrame, sep: str = " ", line_col: str = "line") -> DataFrame:
    """Adds ``key`` (text before the first ``sep``, the whole line if none) and ``value`` (the rest, or '')."""
    line = F.col(line_col)
    return lines.withColumn("key", before_first(line, sep)).withColumn(
        "value", F.coalesce(after_first(line, sep), F.lit(""))
    )


def read_key_value(spark: SparkSession, paths: str | Sequence[str], sep: str = " ") -> DataFrame:
    """``path, key, value`` of every line of the text files at ``paths``."""
    return parse_key_value(read_lines(spark, paths), sep).select("path", "key", "value")


def parse_delimited(
    lines: DataFrame,
    schema: StructType | str,
    sep: str = ",",
    on_bad: str = "fail",
    line_col: str = "line",
    strip_trailing_cr: bool = True,
) -> DataFrame:
    """Positional fields of each line cast to ``schema``; no quoting, extra fields ignored.

    A line is bad when it has fewer fields than the schema or a non-empty
    field does not parse as its type. Empty fields of non-text columns are
    NULL. Other columns of ``lines`` are kept in front.
    """
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    text = F.col(line_col)
    if strip_trailing_cr:
        text = strip_cr(text)
    keep = [c for c in lines.columns if c != line_col]
    split = lines.select(*keep, split_fields(text, sep).alias("_f"))
    parts = F.col("_f")
    typed_cols = []
    failures = [
        (parts.isNull(), F.lit("missing line")),
        (F.size(parts) < len(struct.fields), F.lit(f"fewer than {len(struct.fields)} fields")),
    ]
    for i, f in enumerate(struct.fields):
        raw = field(parts, i + 1)
        value = _typed(raw, f.dataType.simpleString())
        if f.dataType.simpleString() != "string":
            value = F.when(raw != F.lit(""), value)
            failures.append(((raw != F.lit("")) & value.isNull(), F.lit(f"field {f.name} is not {f.dataType.simpleString()}")))
        typed_cols.append(value.alias(f.name))
    reason = None
    for failed, message in failures:
        reason = F.when(failed, message) if reason is None else reason.when(failed, message)
    parsed = parsed_once(split.select(*keep, *typed_cols, "_f")).select(*keep, *[f.name for f in struct.fields], reason.alias(_BAD))
    return _apply_on_bad(parsed, on_bad)


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: StructType | str,
    sep: str = ",",
    on_bad: str = "fail",
) -> DataFrame:
    """Delimited text files as typed rows (see :func:`parse_delimited`), with their ``path``."""
    return parse_delimited(read_lines(spark, paths), schema, sep, on_bad)


@dataclass(frozen=True)
class FixedField:
    """One field of a fixed-width layout: 1-based first character, length and Spark type."""

    name: str
    start: int
    length: int
    type_name: str = "string"


def parse_fixed_width(
    lines: DataFrame,
    layout: Sequence[FixedField],
    null_values: Sequence[str] = (),
    on_bad: str = "fail",
    line_col: str = "line",
    date_format: str = "yyyyMMdd",
) -> DataFrame:
    """Slices, trims (U+0000-U+0020) and parses each field; values in ``null_values`` become NULL,
    and so do NaN readings.

    A line is bad when it is shorter than the end of the last field or a
    non-empty, non-null-marker field does not parse. Date fields use
    ``date_format``.
    """
    line = F.col(line_col)
    keep = [c for c in lines.columns if c != line_col]
    width = max(f.start + f.length - 1 for f in layout)
    typed_cols = []
    failures = [(line.isNull(), F.lit("missing line")), (F.length(line) < width, F.lit(f"shorter than {width} characters"))]
    for f in layout:
        raw = control_trim(line.substr(f.start, f.length))
        missing = (raw == F.lit("")) | (raw.isin(*null_values) if null_values else F.lit(False))
        if f.type_name == "date":
            value = F.try_to_date(raw, date_format)
        else:
            value = _typed(raw, f.type_name)
        if f.type_name in ("double", "float"):
            missing = missing | F.coalesce(F.isnan(value), F.lit(False))
        value = F.when(~missing, value)
        if f.type_name != "string":
            failures.append((~missing & value.isNull(), F.lit(f"field {f.name} is not {f.type_name}")))
        typed_cols.append(value.alias(f.name))
    reason = None
    for failed, message in failures:
        reason = F.when(failed, message) if reason is None else reason.when(failed, message)
    parsed = parsed_once(lines.select(*keep, *typed_cols, reason.alias(_BAD)))
    return _apply_on_bad(parsed, on_bad)


def read_fixed_width(
    spark: SparkSession,
    paths: str | Sequence[str],
    layout: Sequence[FixedField],
    null_values: Sequence[str] = (),
    on_bad: str = "fail",
) -> DataFrame:
    """Fixed-width text files as typed rows (see :func:`parse_fixed_width`), with their ``path``."""
    return parse_fixed_width(read_lines(spark, paths), layout, null_values, on_bad)


# Layout of the daily weather files: station, date and the daily maximum and minimum.
DAILY_WEATHER_LAYOUT = (
    FixedField("station", 1, 5),
    FixedField("date", 7, 8, "date"),
    FixedField("t_max", 39, 7, "double"),
    FixedField("t_min", 47, 7, "double"),
)


def read_sensor_records(spark: SparkSession, paths: str | Sequence[str], on_bad: str = "drop") -> DataFrame:
    """Tab-separated sensor files as ``path, key{sensor_type, timestamp, status}, value{value1, value2}``."""
    schema = "sensor_type string, timestamp string, status string, value1 string, value2 string"
    rows = parse_delimited(read_lines(spark, paths), schema, sep="\t", on_bad=on_bad)
    return rows.select(
        "path",
        F.struct("sensor_type", "timestamp", "status").alias("key"),
        F.struct("value1", "value2").alias("value"),
    )
