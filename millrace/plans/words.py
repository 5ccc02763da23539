"""Word-count jobs over the ``text_lines`` table of a data folder.

Each ``name(spark, folder)`` function returns the job's result as a lazy
DataFrame; the ``write_*`` functions run a job and write its text output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators import misspellings, search_index
from millrace.operators import words as ops
from millrace.sources.sinks import write_routed, write_text
from millrace.sources.tables import read_line_table

TEXT = "text_lines"

# Reference SQL (DuckDB) for the word count, over the table registered as a view.
WORD_COUNT_SQL = r"""
SELECT word, count(*) AS n
FROM (SELECT unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines)
GROUP BY word
"""

_TOKENS_SQL = r"""
WITH tokens AS (
  SELECT path, unnest(regexp_extract_all(line, '[^ \t\n\r\f]+')) AS word FROM text_lines
)
"""

# Reference SQL: the word count with first-character buckets.
WORD_COUNT_BY_INITIAL_SQL = _TOKENS_SQL + r"""
SELECT CASE WHEN regexp_matches(word, '^[A-Za-z]') THEN 0
            WHEN regexp_matches(word, '^[0-9]') THEN 1 ELSE 2 END::INTEGER AS bucket,
       word, count(*) AS n
FROM tokens GROUP BY word
"""

# Reference SQL: the word count with keyword buckets ('hadoop' 0, 'data' 1).
WORD_COUNT_BY_KEYWORD_SQL = _TOKENS_SQL + r"""
SELECT CASE WHEN translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'hadoop' THEN 0
            WHEN translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = 'data' THEN 1
            ELSE 2 END::INTEGER AS bucket,
       word, count(*) AS n
FROM tokens GROUP BY word
"""

# Reference SQL: the second word count over 'word<TAB>n' lines of the first.
CHAINED_WORD_COUNT_SQL = _TOKENS_SQL + r"""
, first AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT word, count(*) AS n
FROM (SELECT word FROM first UNION ALL SELECT CAST(n AS VARCHAR) FROM first)
GROUP BY word
"""

# Reference SQL: the 100 most frequent tokens.
TOP_WORDS_SQL = _TOKENS_SQL + r"""
, counted AS (SELECT word, count(*) AS n FROM tokens GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS place, word, n
FROM counted ORDER BY n DESC, word LIMIT 100
"""

# Reference SQL: token counts per file.
WORD_COUNT_BY_FILE_SQL = _TOKENS_SQL + r"""
SELECT path, word, count(*) AS n FROM tokens GROUP BY path, word
"""

# Reference SQL: files containing each token and its total count.
WORD_DOCUMENT_FREQUENCY_SQL = _TOKENS_SQL + r"""
SELECT word, count(DISTINCT path) AS files, count(*) AS n FROM tokens GROUP BY word
"""

# Reference SQL: the ten words that best tell a file from the others.
FILE_KEYWORDS_SQL = _TOKENS_SQL + r"""
, per_file AS (SELECT path, word, count(*) AS n FROM tokens GROUP BY path, word),
spread AS (SELECT word, count(*) AS files FROM per_file GROUP BY word),
scored AS (
  SELECT path, word, n, files, round(n * ln((SELECT count(DISTINCT path) FROM tokens) / files), 9) AS score
  FROM per_file JOIN spread USING (word)
)
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY score DESC, word) AS INTEGER) AS place, word, n, files, score
FROM scored QUALIFY place <= 10
"""

# Reference SQL: lines, blank lines, tokens and bytes per file.
FILE_LINE_STATS_SQL = r"""
SELECT path, count(*) AS lines,
       count(*) FILTER (WHERE len(regexp_extract_all(line, '[^ \t\n\r\f]+')) = 0) AS blank_lines,
       CAST(sum(len(regexp_extract_all(line, '[^ \t\n\r\f]+'))) AS BIGINT) AS tokens,
       CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS bytes
FROM text_lines GROUP BY path
"""


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_line_table(spark, folder, TEXT)


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every token over all text lines."""
    return ops.word_count(_lines(spark, folder).select("line"))


def word_count_by_initial(spark: SparkSession, folder: str) -> DataFrame:
    """Word count with the first-character bucket (letter 0, digit 1, other 2)."""
    return ops.word_count_by_initial(_lines(spark, folder).select("line"))


def word_count_by_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Word count with keyword buckets: 'hadoop' 0, 'data' 1, the rest 2."""
    return ops.word_count_by_keyword(_lines(spark, folder).select("line"))


def chained_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """A word count of the text output of a word count."""
    return ops.chained_word_count(_lines(spark, folder).select("line"))


def top_words(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent tokens, ranked."""
    return ops.top_words(_lines(spark, folder).select("line"), k=100)


def word_count_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts per file."""
    return ops.word_count_by_file(_lines(spark, folder).select("path", "line"))


def file_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that best tell each file from the rest of the corpus."""
    return ops.file_keywords(read_line_table(spark, folder, TEXT))


def word_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """For each token, the files containing it and its total count."""
    return ops.word_document_frequency(_lines(spark, folder).select("path", "line"))


def case_folded_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Word count ignoring case."""
    return ops.case_folded_word_count(_lines(spark, folder).select("line"))


def file_line_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, blank lines, tokens and bytes per file."""
    return ops.file_line_stats(_lines(spark, folder).select("path", "line"))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct tokens."""
    return ops.approx_distinct_words(_lines(spark, folder).select("line"))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 100 most frequent tokens from bounded-size summaries."""
    return ops.approx_top_words(_lines(spark, folder).select("line"), k=100)


def write_word_count(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> None:
    """Write ``word<TAB>n`` lines; an existing output folder is an error unless ``mode`` says otherwise."""
    write_text(word_count(spark, folder), out, ["word", "n"], mode=mode)


def write_chained_word_count(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> None:
    """Write the chained count as ``word<TAB>n``; nothing intermediate is written."""
    write_text(chained_word_count(spark, folder), out, ["word", "n"], mode=mode)


def write_word_count_by_initial(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> None:
    """Write one file per bucket, ``part-00000`` to ``part-00002``, each sorted by word."""
    write_routed(word_count_by_initial(spark, folder), out, "bucket", 3, ["word", "n"], ["word"], mode=mode)


def write_word_count_by_keyword(spark: SparkSession, folder: str, out: str, mode: str = "errorifexists") -> None:
    """Write one file per keyword bucket, each sorted by word."""
    n_buckets = len(ops.DEFAULT_KEYWORDS) + 1
    write_routed(word_count_by_keyword(spark, folder), out, "bucket", n_buckets, ["word", "n"], ["word"], mode=mode)


def likely_misspellings(spark: SparkSession, folder: str) -> DataFrame:
    """Rare words with the frequent word that they probably stand for."""
    return misspellings.likely_misspellings(misspellings.letter_word_counts(_lines(spark, folder).select("line")))


def text_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every word with the files and lines that hold it, whatever its case and punctuation."""
    return search_index.build_index(_lines(spark, folder))
