"""Pick one row per key by a total order: the newest version, or the first one.

Both are a single ``groupBy`` whose aggregate is the ``max``/``min`` of a
struct that starts with the ordering fields and carries the rest of the row.
Spark folds rows per key on the map side before the shuffle, so a key that
holds a third of all rows still sends one row per map task, and no group is
ever collected into a list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "_chosen"


def _pick(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], newest: bool) -> DataFrame:
    payload = [c for c in df.columns if c not in keys]
    # One struct holds the ordering fields first, then the rest of the row:
    # struct comparison is field by field, so its max (or min) is the row with
    # the greatest (or smallest) ordering, and every field is shuffled once.
    order_fields, ordered_names = [], set()
    for i, item in enumerate(order_by):
        if isinstance(item, str):
            order_fields.append(F.col(item).alias(item))
            ordered_names.add(item)
        else:
            order_fields.append(item.alias(f"_order{i}"))
    row = F.struct(*order_fields, *[F.col(c) for c in payload if c not in ordered_names])
    chosen = F.max(row) if newest else F.min(row)
    return df.groupBy(*keys).agg(chosen.alias(_ROW)).select(*keys, *[F.col(f"{_ROW}.{c}").alias(c) for c in payload])


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """The row with the greatest ``order_by`` tuple for each key; all columns kept.

    ``order_by`` must identify a row within its key (end it with a unique
    column such as a line's path and byte offset) for the choice to be
    deterministic.
    """
    return _pick(df, keys, order_by, newest=True)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]) -> DataFrame:
    """The row with the smallest ``order_by`` tuple for each key; all columns kept."""
    return _pick(df, keys, order_by, newest=False)


def delivery_date(path: Column) -> Column:
    """Date of the ``delivery=yyyy-MM-dd`` folder in a file path; NULL when there is none."""
    text = F.regexp_extract(path, "delivery=([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")


def latest_delivery_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Current version of each key among repeated deliveries of line files.

    The newest delivery folder wins; ties go to the greater path, then the
    greater byte offset. ``df`` needs ``path`` and ``byte_offset`` columns.
    """
    return latest_per_key(df, keys, [delivery_date(F.col("path")), "path", "byte_offset"])
