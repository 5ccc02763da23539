"""Rare words one edit away from a frequent one, joined through the words' deleted letters.

Two words differ by one replaced letter if they are the same without the letter
at one place, and by one inserted letter if one of them is the other
without a letter. So every word is looked up by what is left of it
without each of its letters, and words are never compared all with all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions import case_fold
from millrace.session import cut_lineage

# Letters and the marks that belong to them.
LETTERS = "[\\p{L}\\p{M}]+"


def letter_word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, n``: case-folded runs of letters and marks; each spelling is folded once."""
    words = lines.select(F.explode(F.regexp_extract_all(F.col(line_col), F.lit(LETTERS), 0)).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(case_fold(F.col("word")).alias("word")).agg(F.sum("n").alias("n"))


def _without(word: Column, place: Column) -> Column:
    return F.concat(F.substring(word, F.lit(1), place - 1), F.substring(word, place + 1, F.length(word)))


def _keys(word: Column) -> Column:
    """Fingerprints that two words have in common if one edit lies between them."""
    places = F.sequence(F.lit(1), F.length(word))
    replaced = F.transform(places, lambda i: F.xxhash64(i, _without(word, i)))
    deleted = F.transform(places, lambda i: F.xxhash64(F.lit(0), _without(word, i)))
    return F.array_distinct(F.concat(F.array(F.xxhash64(F.lit(0), word)), replaced, deleted))


def likely_misspellings(counts: DataFrame, ratio: int = 100) -> DataFrame:
    """``word, n, suggestion, suggestion_n``: words one edit from a word at least ``ratio`` times as frequent.

    The suggestion is the most frequent such word, ties to the first in byte
    order. Only words rare enough to be a misspelling of the most frequent word,
    and words frequent enough to correct one that occurs once, are looked up.
    """
    counts = cut_lineage(counts)
    most = counts.select(F.max("n")).scalar()
    rare = counts.where(F.col("n") * ratio <= most).select("word", "n", F.explode(_keys(F.col("word"))).alias("key"))
    frequent = counts.where(F.col("n") >= ratio).select(
        F.col("word").alias("suggestion"), F.col("n").alias("suggestion_n"), F.explode(_keys(F.col("word"))).alias("key")
    )
    pairs = rare.join(cut_lineage(frequent), "key").where(
        (F.col("suggestion_n") >= ratio * F.col("n")) & (F.levenshtein("word", "suggestion", 1) == 1)
    )
    best = F.min(F.struct((-F.col("suggestion_n")).alias("less"), "suggestion")).alias("best")
    return pairs.groupBy("word", "n").agg(best).select(
        "word", "n", F.col("best.suggestion").alias("suggestion"), (-F.col("best.less")).alias("suggestion_n")
    )
