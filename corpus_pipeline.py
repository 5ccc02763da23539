"""A pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame; all but the
last return the columns they were given. Each result is written under the
session's checkpoint folder and read back, so a stage is never computed twice
and a lost executor costs only running tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.decontamination import decontaminate
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.packing import pack_documents
from millrace.llm.quality_rules import keep_good
from millrace.llm.storage import read_table, stored
from millrace.llm.substring_dedup import remove_repeated_passages


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, learned from the folder's labels."""
    return keep_good(docs, read_table(spark, folder, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its 5-word shingles."""
    return drop_near_duplicates(docs)


def passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has; ``n_chars`` follows the text."""
    shorter = remove_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return shorter
    return shorter.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold test items of the folder's benchmark."""
    return decontaminate(docs, read_table(spark, folder, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", passages),
    ("benchmark items", benchmarks),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
