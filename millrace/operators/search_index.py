"""An inverted index of text lines: which files and lines hold a word."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions import case_fold
from millrace.operators.staging import parsed_once

# Letters, the marks that belong to them, and numbers.
WORD = "[\\p{L}\\p{M}\\p{N}]+"


def build_index(lines: DataFrame) -> DataFrame:
    """``word, path, n, lines``: case-folded words with their uses in a file and the offsets of its lines with them.

    A line's words are sorted first, so that a word's further uses there follow
    the first one and add no offset. Each task then sends a word and its file
    once, with all offsets that it found.
    """
    words = F.regexp_extract_all(case_fold(F.col("line")), F.lit(WORD), 0)
    split = parsed_once(lines.select("path", "byte_offset", F.sort_array(words).alias("words")))
    placed = split.select("path", "byte_offset", "words", F.posexplode("words").alias("place", "word"))
    repeated = F.get("words", F.col("place") - 1) == F.col("word")
    # Leaves the words behind, or the aggregate sorts a copy of them with each use.
    uses = placed.select("word", "path", F.when(repeated, None).otherwise(F.col("byte_offset")).alias("first_use"))
    # A line that comes twice in the input is listed once.
    offsets = F.sort_array(F.array_distinct(F.collect_list("first_use")))
    return uses.groupBy("word", "path").agg(F.count(F.lit(1)).alias("n"), offsets.alias("lines"))


def write_index(index: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """Write the index in order of its words, so that a reader skips all files and row groups without the one it wants."""
    index.repartitionByRange("word", "path").sortWithinPartitions("word", "path").write.mode(mode).option(
        "parquet.block.size", 16 << 20
    ).parquet(out)


def look_up(spark: SparkSession, out: str, word: str) -> DataFrame:
    """The files and lines with ``word``, whatever its case."""
    return spark.read.parquet(out).where(F.col("word") == word.casefold())
