"""Jobs over the ``embeddings`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import embeddings as ops
from millrace.sources.tables import read_table


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar items of every item."""
    return ops.nearest_embeddings(read_table(spark, folder, "embeddings"))
