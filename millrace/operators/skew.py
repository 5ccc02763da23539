"""Joining per-key facts back to rows when a few keys hold a large share of the rows.

A shuffle join sends every row of a key to one task, so a key that holds a
third of all rows makes one task do a third of the work. When the per-key
side carries each key's row count, the heavy keys are known up front: keys
holding at least ``share`` of all rows number at most ``1 / share``, so that
slice of the per-key side has a proven size bound and is broadcast; their
rows join map-side without moving. Very long keys must hold more rows in
proportion to their length, which bounds the bytes, too. The remaining keys
take an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A longer key needs more rows in proportion to be broadcast.
KEY_BYTES = 100


def join_splitting_heavy_keys(
    rows: DataFrame, per_key: DataFrame, key: str, weight: str, share: float = 0.001
) -> DataFrame:
    """Inner join of ``rows`` with ``per_key`` on ``key``, broadcasting only the heavy keys.

    ``per_key`` has one row per key and a ``weight`` column giving how many of
    ``rows`` carry that key. Keys whose weight is at least ``share`` of the
    total weight are broadcast, at most ``1 / share`` rows. Those longer than
    ``KEY_BYTES`` need as many times that weight as they are longer, so all
    heavy keys together have at most ``KEY_BYTES / share`` bytes.
    """
    if not 0 < share <= 1:
        raise ValueError("share must be in (0, 1]")
    total = per_key.select(F.sum(weight)).scalar()
    length = F.greatest(F.lit(1.0), F.octet_length(F.col(key).cast("string")) / F.lit(KEY_BYTES))
    heavy_flag = F.col(weight) >= F.lit(share) * total * length
    heavy = per_key.where(heavy_flag)
    light = per_key.where(~heavy_flag)
    # Rows of heavy keys leave before the second join, so none of them is shuffled.
    others = rows.join(F.broadcast(heavy.select(key)), key, "left_anti")
    return rows.join(F.broadcast(heavy), key).unionByName(others.join(light, key))
