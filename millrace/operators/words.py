"""Word counts over text lines and the reports built on them.

Tokens are maximal runs of non-separator characters (see
:data:`millrace.functions.TOKEN_PATTERN`); case, punctuation and code points
are kept as they are. Every count is a ``groupBy`` with map-side partial
aggregation, so the very frequent words of natural text cost one row per map
task in the shuffle, not one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.functions import case_fold, token_count, tokens
from millrace.operators.skew import join_splitting_heavy_keys
from millrace.session import cut_lineage

_ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"

# Keywords routed to their own buckets by default, in bucket order.
DEFAULT_KEYWORDS = ("hadoop", "data")

# A common word has at least this share of all pairs of a file and a word in it, so there are at most 100,000 (10 MB).
COMMON_SHARE = 1e-5


def explode_words(lines: DataFrame, line_col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token occurrence: the ``keep`` columns and ``word``."""
    return lines.select(*keep, F.explode(tokens(F.col(line_col))).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, n``: occurrences of each distinct token."""
    return explode_words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def initial_bucket(word: Column) -> Column:
    """0 for a leading ASCII letter, 1 for a leading ASCII digit, 2 for anything else."""
    return (
        F.when(word.rlike("^[A-Za-z]"), F.lit(0)).when(word.rlike("^[0-9]"), F.lit(1)).otherwise(F.lit(2)).cast("int")
    )


def ascii_lower(text: Column) -> Column:
    """Lower-case ASCII letters only; every other character is left alone."""
    return F.translate(text, _ASCII_UPPER, _ASCII_LOWER)


def keyword_bucket(word: Column, keywords: Sequence[str] = DEFAULT_KEYWORDS) -> Column:
    """Bucket ``i`` when the whole word equals ``keywords[i]`` ignoring ASCII case, else ``len(keywords)``."""
    folded = ascii_lower(word)
    routed = None
    for i, keyword in enumerate(keywords):
        cond = folded == F.lit(keyword.lower())
        routed = F.when(cond, F.lit(i)) if routed is None else routed.when(cond, F.lit(i))
    other = F.lit(len(keywords))
    return (other if routed is None else routed.otherwise(other)).cast("int")


def word_count_by_initial(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``bucket, word, n``: the word count with each word's first-character bucket.

    The bucket is computed after aggregation, so counting is never limited to
    as many tasks as there are buckets.
    """
    return word_count(lines, line_col).select(initial_bucket(F.col("word")).alias("bucket"), "word", "n")


def word_count_by_keyword(
    lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, line_col: str = "line"
) -> DataFrame:
    """``bucket, word, n``: the word count with each word's keyword bucket."""
    return word_count(lines, line_col).select(keyword_bucket(F.col("word"), keywords).alias("bucket"), "word", "n")


def chained_word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, n``: a word count over the ``word<TAB>n`` lines of a first word count.

    Each first-stage line holds exactly two tokens, the word and its count in
    decimal, so the second stage counts those two values directly. The whole
    chain is one plan: no intermediate files exist to block a rerun.
    """
    first = word_count(lines, line_col)
    second = first.select(F.explode(F.array(F.col("word"), F.col("n").cast("string"))).alias("word"))
    return second.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def rank_top(df: DataFrame, order: Sequence[Column], k: int, place: str = "place") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``place``.

    ``orderBy(...).limit(k)`` plans as a per-partition top-k followed by one
    merge of at most ``k`` rows per partition, never a full sort; the ranking
    window then runs over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(place), *df.columns)


def top_words(lines: DataFrame, k: int = 100, line_col: str = "line") -> DataFrame:
    """``place, word, n``: the ``k`` most frequent tokens, ties by word in byte order."""
    return rank_top(word_count(lines, line_col), [F.col("n").desc(), F.col("word").asc()], k)


def word_count_by_file(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``path, word, n``: token occurrences per file."""
    return (
        explode_words(lines, line_col, keep=["path"])
        .groupBy("path", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def word_document_frequency(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, files, n``: files containing each token and its total count.

    Counting per (file, word) first shrinks the data before the second
    shuffle on the word alone.
    """
    per_file = word_count_by_file(lines, line_col)
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files"), F.sum("n").cast("bigint").alias("n"))


def file_keywords(lines: DataFrame, k: int = 10, line_col: str = "line") -> DataFrame:
    """``path, place, word, n, files, score``: the ``k`` words that best tell a file from the others.

    The score is ``n * ln(F / files)``, rounded to nine decimals, for ``n``
    uses in the file and ``files`` of ``F`` files with the word. Common words
    make up most rows of natural text, and one that most files use has as many
    rows as there are files. They are joined without moving these rows.
    """
    per_file = cut_lineage(word_count_by_file(lines, line_col))
    spread = cut_lineage(per_file.groupBy("word").agg(F.count(F.lit(1)).alias("files")))
    everything = per_file.select(F.count_distinct("path").cast("double")).scalar()
    scored = join_splitting_heavy_keys(per_file, spread, "word", "files", COMMON_SHARE).withColumn(
        "score", F.round(F.col("n") * F.ln(everything / F.col("files")), 9)
    )
    place = F.row_number().over(Window.partitionBy("path").orderBy(F.col("score").desc(), "word"))
    return scored.withColumn("place", place).where(F.col("place") <= k).select("path", "place", "word", "n", "files", "score")


def case_folded_word_count(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``word, n``: word count after Unicode's default full case folding (no normalization).

    Words are counted as written first, so that each spelling is folded once.
    """
    counts = word_count(lines, line_col)
    return counts.groupBy(case_fold(F.col("word")).alias("word")).agg(F.sum("n").alias("n"))


def file_line_stats(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``path, lines, blank_lines, tokens, bytes`` per file; bytes count one LF per line."""
    n_tokens = token_count(F.col(line_col))
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(n_tokens == 0, F.lit(1))).alias("blank_lines"),
        F.sum(n_tokens).cast("bigint").alias("tokens"),
        F.sum(F.octet_length(F.col(line_col)) + F.lit(1)).cast("bigint").alias("bytes"),
    )


def approx_distinct_words(lines: DataFrame, lg_k: int = 16, line_col: str = "line") -> DataFrame:
    """``distinct_words``: HyperLogLog estimate of the number of distinct tokens.

    Each task keeps one sketch of ``2**lg_k`` registers and only sketches are
    shuffled. At the default the relative standard error is about 0.4%, so a
    2% error is roughly five standard errors.
    """
    sketch = F.hll_sketch_agg("word", lg_k)
    return explode_words(lines, line_col).agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_words"))


def approx_top_words(lines: DataFrame, k: int = 100, counters: int = 10_000, line_col: str = "line") -> DataFrame:
    """``word, est_n``: the most frequent tokens by Spark's frequent-items sketch.

    Every task keeps one sketch of at most ``counters`` words, whatever the
    vocabulary, and only sketches are shuffled.
    """
    if k < 1 or counters < k:
        raise ValueError("need k >= 1 and at least k counters")
    top = F.call_function("approx_top_k", F.col("word"), F.lit(k), F.lit(counters))
    found = explode_words(lines, line_col).agg(top.alias("top")).select(F.inline("top"))
    return found.select(F.col("item").alias("word"), F.col("count").alias("est_n")).where("word is not null")
