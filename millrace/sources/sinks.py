"""Text sinks: tab-separated lines and per-bucket routed files.

Output folders are never replaced unless the caller asks (``mode``), matching
the convention that a job refuses to overwrite earlier results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def as_text(column: Column | str) -> Column:
    """A column as text for output, with NULL written as the empty string.

    ``concat_ws`` would silently skip NULLs and shift later fields, so every
    field is coalesced first.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.coalesce(col.cast("string"), F.lit(""))


def text_lines(df: DataFrame, columns: Sequence[Column | str], sep: str = "\t") -> DataFrame:
    """One ``value`` column joining ``columns`` with ``sep``."""
    return df.select(F.concat_ws(sep, *[as_text(c) for c in columns]).alias("value"))


def write_text(
    df: DataFrame,
    path: str,
    columns: Sequence[Column | str],
    sep: str = "\t",
    mode: str = "errorifexists",
) -> None:
    """Write ``columns`` of ``df`` as ``sep``-joined text lines into folder ``path``."""
    text_lines(df, columns, sep).write.mode(mode).text(path)


def write_routed(
    df: DataFrame,
    path: str,
    bucket: str,
    buckets: int,
    columns: Sequence[Column | str],
    sort_by: Sequence[str],
    sep: str = "\t",
    mode: str = "errorifexists",
    one_file_per_bucket: bool = True,
) -> None:
    """Write each bucket's rows sorted by ``sort_by``.

    With ``one_file_per_bucket`` the rows of bucket ``i`` go to partition ``i``
    (``repartitionById``, no hashing), so ``part-0000i`` holds exactly that
    bucket. A bucket too large for one task can instead be written as a
    ``bucket=i`` folder of range-partitioned, globally sorted files.
    """
    if one_file_per_bucket:
        routed = df.repartitionById(buckets, F.col(bucket).cast("int")).sortWithinPartitions(*sort_by)
        text_lines(routed, columns, sep).write.mode(mode).text(path)
        return
    ranged = df.repartitionByRange(*([F.col(bucket)] + [F.col(c) for c in sort_by])).sortWithinPartitions(
        bucket, *sort_by
    )
    ranged.select(F.col(bucket), F.concat_ws(sep, *[as_text(c) for c in columns]).alias("value")).write.mode(
        mode
    ).partitionBy(bucket).text(path)
