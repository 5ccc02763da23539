"""Readers for the Parquet tables a job is pointed at.

A *line table* is a listing of text files as a line reader yields them:
``path``, ``byte_offset`` of the line in its file, and ``line`` without its LF.
``(path, byte_offset)`` identifies a line, which is what the jobs use for
deterministic tie-breaks between repeated deliveries.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

LINE_COLUMNS = ("path", "byte_offset", "line")


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def read_line_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A line table, projected to ``path, byte_offset, line``; jobs read only the columns they use."""
    return read_table(spark, folder, name).select(*LINE_COLUMNS)
