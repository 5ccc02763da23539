"""Containers that pack many small binary files into a few large ones.

The default container is Parquet with ``path string, content binary`` rows:
it is written and read entirely on the JVM and splits into row groups. The
``sequencefile`` format writes Hadoop SequenceFiles of (Text, BytesWritable)
records for tools that expect that layout; it goes through Python workers, so
it is the slower path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CONTAINER_FORMATS = ("parquet", "sequencefile")


def write_container(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    path_col: str = "path",
    content_col: str = "content",
) -> None:
    """Write one record per row, keyed by the path as given, holding the exact bytes."""
    records = df.select(F.col(path_col).alias("path"), F.col(content_col).alias("content"))
    if fmt == "parquet":
        records.write.mode(mode).parquet(path)
    elif fmt == "sequencefile":
        if mode not in ("errorifexists", "error"):
            raise ValueError("sequence files are only written to a new folder")
        records.rdd.map(lambda row: (row[0], bytearray(row[1]))).saveAsSequenceFile(path)
    else:
        raise ValueError(f"unknown container format {fmt!r}; use one of {CONTAINER_FORMATS}")


def read_container(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a container back as ``path string, content binary``."""
    if fmt == "parquet":
        return spark.read.parquet(path).select("path", "content")
    if fmt == "sequencefile":
        pairs = spark.sparkContext.sequenceFile(
            path, "org.apache.hadoop.io.Text", "org.apache.hadoop.io.BytesWritable"
        )
        return pairs.map(lambda kv: (kv[0], bytes(kv[1]))).toDF("path string, content binary")
    raise ValueError(f"unknown container format {fmt!r}; use one of {CONTAINER_FORMATS}")
