"""Code-to-name lookup joins over tab-separated lines.

The lookup is a small table of ``code<TAB>name`` lines; for a repeated code
the line with the greatest ``(path, byte_offset)`` is the current one. Facts
are ``code<TAB>count`` lines. Spark broadcasts the lookup when it measures it
to be small; otherwise the join shuffles and AQE splits a fact code that holds
a large share of the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions import before_first, control_trim, field, parse_non_negative_int64, split_fields
from millrace.operators.latest import latest_per_key


class EmptyLookupError(ValueError):
    """The lookup table holds no valid row, so every fact would miss."""


def lookup_entries(code_lines: DataFrame) -> DataFrame:
    """``code, name, path, byte_offset`` of lines with two or more tab fields."""
    split = code_lines.select("path", "byte_offset", split_fields(F.col("line"), "\t").alias("_f"))
    parts = F.col("_f")
    return split.where(F.size(parts) >= 2).select(
        field(parts, 1).alias("code"), field(parts, 2).alias("name"), "path", "byte_offset"
    )


def current_lookup(code_lines: DataFrame) -> DataFrame:
    """``code, name``: the newest line of each code."""
    return latest_per_key(lookup_entries(code_lines), ["code"], ["path", "byte_offset"]).select("code", "name")


def parse_facts(fact_lines: DataFrame) -> DataFrame:
    """Fact lines with ``code`` (text before the first tab) and ``count`` (NULL if invalid)."""
    line = F.col("line")
    count = parse_non_negative_int64(control_trim(field(split_fields(line, "\t"), 2)))
    return fact_lines.select("path", "byte_offset", "line", before_first(line, "\t").alias("code"), count.alias("count"))


def _checked_lookup(code_lines: DataFrame) -> DataFrame:
    lookup = current_lookup(code_lines)
    if lookup.isEmpty():
        raise EmptyLookupError("the lookup table holds no valid row")
    return lookup


def lookup_join(
    fact_lines: DataFrame,
    code_lines: DataFrame,
    on_missing: str = "keep",
) -> DataFrame:
    """``name, path, byte_offset, line`` for every fact line.

    A code missing from the lookup gives a NULL name with ``on_missing="keep"``
    and stops the job with ``on_missing="error"``. Raises
    :class:`EmptyLookupError` when the lookup has no valid row.
    """
    if on_missing not in ("keep", "error"):
        raise ValueError("on_missing must be 'keep' or 'error'")
    lookup = _checked_lookup(code_lines).withColumn("_known", F.lit(True))
    joined = parse_facts(fact_lines).join(lookup, "code", "left")
    if on_missing == "error":
        # The guard is a filter, so it cannot be pruned away with an unused column.
        guard = F.when(F.col("_known").isNotNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("code missing from the lookup: "), F.col("code"))).cast("boolean")
        )
        joined = joined.where(guard)
    return joined.select("name", "path", "byte_offset", "line")


def totals_by_name(fact_lines: DataFrame, code_lines: DataFrame) -> DataFrame:
    """``name, lines, invalid, total`` per looked-up name; NULL name for unknown codes.

    Facts are reduced to one row per code before the join, so the join input
    is as small as the set of distinct codes.
    """
    facts = parse_facts(fact_lines)
    per_code = facts.groupBy("code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("count").isNull(), F.lit(1))).alias("invalid"),
        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total"),
    )
    named = per_code.join(current_lookup(code_lines), "code", "left")
    return named.groupBy("name").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("invalid").cast("bigint").alias("invalid"),
        F.sum("total").cast("bigint").alias("total"),
    )


def unmatched_codes(fact_lines: DataFrame, code_lines: DataFrame) -> DataFrame:
    """``code, lines`` for fact codes missing from the lookup (exact, case-sensitive)."""
    per_code = parse_facts(fact_lines).groupBy("code").agg(F.count(F.lit(1)).alias("lines"))
    return per_code.join(current_lookup(code_lines).select("code"), "code", "left_anti")


def lookup_conflicts(code_lines: DataFrame) -> DataFrame:
    """``code, lines, names, winner`` for codes on two or more lookup lines."""
    entries = lookup_entries(code_lines)
    grouped = entries.groupBy("code").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("name").alias("names"),
        F.max_by("name", F.struct("path", "byte_offset")).alias("winner"),
    )
    return grouped.where(F.col("lines") >= 2)
