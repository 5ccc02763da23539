"""Total ordering with positions, without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
task. Here rows are range-partitioned and sorted within each partition
instead; each row's place is its partition's offset (a running sum over the
per-partition row counts, one row per partition) plus its index inside the
partition. Adding unique tie-break columns to the sort key lets the range
partitioner split a key that repeats across a large share of the rows.

The sorted, tagged rows are written once to the shared checkpoint folder, so
the per-partition counts and the final positions read the same rows instead
of sorting and shuffling the input twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import cut_lineage


def with_global_position(
    df: DataFrame,
    order_by: Sequence[str],
    tie_break: Sequence[str] = (),
    place: str = "place",
    partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``place``: the 1-based position of each row in ascending ``order_by`` order.

    ``tie_break`` columns only make the order total, so the result does not
    depend on how equal rows were spread over tasks. The per-partition counts
    table has one row per range partition, so broadcasting it is bounded by
    the partition count, not by the data.
    """
    keys = [*order_by, *tie_break]
    # Without a number Spark sizes the partitions by the data it has measured.
    ranged = df.repartitionByRange(*([partitions] if partitions else []), *keys).sortWithinPartitions(*keys)
    tagged = cut_lineage(
        ranged.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row_id"))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"), F.min("_row_id").alias("_first_id"))
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first_id", F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"))
    positioned = tagged.join(F.broadcast(offsets), "_part")
    return positioned.select(
        (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + F.lit(1)).alias(place), *df.columns
    )
