"""Reading corpus tables and keeping intermediate results in the shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.session import checkpoint_root


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once under the session's checkpoint folder and read it back.

    The table is in reach of every executor and outlives any of them, so a
    lost executor costs only the tasks it was running. Columnar files are a
    fraction of the size of a row checkpoint.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/millrace/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it (case ignored)."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_version() -> Column:
    """A small number that tells apart rows with one ``doc_id`` and different texts.

    It is short because it travels with every row of the large shuffles.
    """
    return F.pmod(F.xxhash64("text"), F.lit(32768)).cast("short")
