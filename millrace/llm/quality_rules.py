"""Quality rules: fixed limits plus boosted trees over document statistics.

The trees learn from labelled documents which mixtures of symbols, repeats,
capitals and short lines mark a bad text. They are trained on a bounded sample
and then score every document in vectorised batches. Statistics that can only
speak against a text, such as its share of symbols, are constrained to do so.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.boosting import Trees, fit
from millrace.llm.fingerprints import NOT_SPACE, RangeHasher, Texts, byte_class, covered, owners, repeats, salts, text_chunks
from millrace.llm.storage import free_name, read_table

# Labelled documents the trees are trained on at most, taken by the hash of their id.
TRAINING_ROWS = 20_000
# Fewest labelled documents of either kind worth training on.
LEAST_LABELS = 30
# A document goes only when its probability of being good is below this: clean texts matter more.
LEAST_PROBABILITY = 0.2

SYMBOLS = byte_class(b"#*$%&|<>")
NOT_NEWLINE = ~byte_class(b"\n")
CAPITALS = byte_class(bytes(range(0x41, 0x5B)))
DIGITS = byte_class(bytes(range(0x30, 0x3A)))
MARKS = byte_class(b".,;:!?'\"()-")
EXCLAIMED = byte_class(b"!?")

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each feature with the direction it may move the probability in as it grows.
FEATURES = {
    "words": 0,
    "mean word length": 0,
    "symbols per word": -1,
    "repeated lines": -1,
    "repeated words": -1,
    "distinct words": 0,
    "capitals": -1,
    "digits": 0,
    "punctuation per word": 0,
    "exclamations per word": -1,
    "words per line": 0,
}


def statistics(column: pa.Array) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Exact counts per text, and the feature matrix for the trees."""
    texts = Texts(column)
    ranges = texts.hasher()

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[bounds])

    starts, ends, bounds = texts.spans(NOT_SPACE)
    n_words = np.diff(bounds)
    words, document = ranges(starts, ends), owners(bounds)
    salt = salts(len(texts))
    line_starts, line_ends, lines = texts.spans(NOT_NEWLINE)
    before = np.concatenate(([0], np.cumsum(NOT_SPACE[texts.data])))
    filled = before[line_ends] > before[line_starts]
    line_keys = ranges(line_starts, line_ends)[filled] ^ salt[owners(lines)[filled]]
    repeated_lines = np.zeros(len(filled), bool)
    repeated_lines[filled] = repeats(line_keys)[1]

    windows = RangeHasher(words).windows(3)
    places = np.flatnonzero(np.arange(len(windows)) + 3 <= bounds[document[: len(windows)] + 1])
    often = places[repeats(windows[places] ^ salt[document[places]])[0]]
    counts = {
        "n_words": n_words,
        "word_chars": per_text(NOT_SPACE[texts.data] & ((texts.data & 0xC0) != 0x80), texts.bounds),
        "n_symbols": per_text(SYMBOLS[texts.data], texts.bounds),
        "n_dup_lines": per_text(repeated_lines, lines),
        "n_repeat_words": per_text(covered(often, often + 3, len(words)), bounds),
    }
    some, letters = np.maximum(n_words, 1), np.maximum(counts["word_chars"], 1)
    n_lines = np.maximum(per_text(filled, lines), 1)
    features = (
        n_words,
        counts["word_chars"] / some,
        counts["n_symbols"] / some,
        counts["n_dup_lines"] / n_lines,
        counts["n_repeat_words"] / some,
        per_text(~repeats(words ^ salt[document])[1], bounds) / some,
        per_text(CAPITALS[texts.data], texts.bounds) / letters,
        per_text(DIGITS[texts.data], texts.bounds) / letters,
        per_text(MARKS[texts.data], texts.bounds) / some,
        per_text(EXCLAIMED[texts.data], texts.bounds) / some,
        n_words / n_lines,
    )
    return counts, np.stack(features, 1).astype(float)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        features = pa.array(list(statistics(batch.column("text"))[1]), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column("good"), features], ["good", "features"])


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees | None:
    """Fit the trees on at most ``rows`` documents that ``labels`` calls good (1) or bad (0).

    ``labels`` has ``doc_id`` and ``quality``. Returns None when there are too
    few labelled documents of either kind to learn from.
    """
    usable = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", F.col("quality").alias("good"))
    sample = usable.orderBy(F.xxhash64("doc_id"), "doc_id", "good").limit(rows)
    labelled = documents.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
    # Repeated ids may match a label more than once; the bound holds for what is gathered, too.
    found = labelled.mapInArrow(_features, "good int, features array<double>").limit(2 * rows).toArrow()
    good = found.column("good").to_numpy().astype(float)
    if min(good.sum(), len(good) - good.sum()) < LEAST_LABELS:
        return None
    features = np.array(found.column("features").to_pylist())
    order = np.lexsort((*features.T, good))
    return fit(features[order], good[order], np.array(list(FEATURES.values())))


def _verdicts(trees: Trees | None, names: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            counts, features = statistics(batch.column("text"))
            n_words = counts["n_words"]
            failed = (n_words < 50) | (100 * counts["n_repeat_words"] > 50 * n_words)
            score = trees.probability(features) if trees else np.ones(len(features))
            kept = ~failed & (score >= LEAST_PROBABILITY)
            new = [*(counts[name].astype(np.int64) for name in COUNTS), failed, kept, score]
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, new)], [*batch.schema.names, *names])

    return rows


def judge(documents: DataFrame, trees: Trees | None) -> tuple[DataFrame, list[str]]:
    """The documents with their counts, the fixed rules' verdict, the final one and the score.

    Also returns the new columns' names, which differ from the given ones. A
    NULL text has no words and fails.
    """
    names = [free_name(documents, name) for name in (*COUNTS, "base_failed", "kept", "score")]
    kinds = ["long"] * len(COUNTS) + ["boolean", "boolean", "double"]
    old = [f"`{field.name}` {field.dataType.simpleString()}" for field in documents.schema.fields]
    new = [f"`{name}` {kind}" for name, kind in zip(names, kinds)]
    return documents.mapInArrow(_verdicts(trees, names), ", ".join(old + new)), names


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, same columns, that pass the fixed rules and the trees."""
    judged, names = judge(documents, train(documents, labels))
    return judged.where(F.col(names[-2])).select(*documents.columns)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document; the trees learn from the folder's labels."""
    documents = read_table(spark, folder, "documents")
    trees = train(documents, read_table(spark, folder, "labels"))
    return judge(documents.select("doc_id", "text"), trees)[0].drop("text")
