"""Writing a parsed table and its quarantine, with counts taken during the write."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_validated(
    parsed: DataFrame,
    typed_columns: Sequence[str],
    table_path: str,
    quarantine_path: str,
    quarantine_columns: Sequence[str] = ("path", "byte_offset", "line", "reason"),
    mode: str = "errorifexists",
) -> dict[str, int]:
    """Write accepted rows to ``table_path`` and rejected ones to ``quarantine_path``.

    ``parsed`` carries a ``reason`` column that is NULL for accepted rows. Each
    output is a pass over the input, so parsed rows, which may be personal
    data, are never left on executor disks. The accepted and rejected counts are collected as metrics of
    the first write (an :class:`Observation`), so counting costs no extra
    pass.
    """
    seen = Observation("validation")
    observed = parsed.observe(
        seen,
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("accepted"),
        F.count(F.when(F.col("reason").isNotNull(), F.lit(1))).alias("rejected"),
    )
    observed.where(F.col("reason").isNull()).select(*typed_columns).write.mode(mode).parquet(table_path)
    parsed.where(F.col("reason").isNotNull()).select(*quarantine_columns).write.mode(mode).parquet(quarantine_path)
    metrics = seen.get
    return {"accepted": int(metrics["accepted"]), "rejected": int(metrics["rejected"])}
