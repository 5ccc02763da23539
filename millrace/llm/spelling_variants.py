"""Spelling variants: words one edit apart, by dense comparison of prefixes and suffixes.

One inserted, deleted or replaced code point leaves either the first or the
last half of a word as it was. Words therefore meet in buckets of a common half,
once as the longer word of a pair and once as the shorter one. Within a bucket
all words are compared at once as matrices of code points, padded to one
width: if the common prefix and the common suffix of two words together reach the
longer length minus one, a single edit lies between them. Buckets with many
words are cut into blocks, and every pair of blocks is a tile of its own, so
that a frequent beginning or ending is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.fingerprints import Texts, byte_class, text_chunks
from millrace.llm.storage import stored

# Code points in a block of words, and in all tiles that one call compares.
BLOCK_POINTS = 1 << 15
TILES_POINTS = 1 << 20

_ASCII_LETTERS = byte_class(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B)]))
_LATIN_LEAD = 0xC3  # first byte of U+00C0 to U+00FF, whose second byte may be any


def letter_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of A-Z, a-z and U+00C0 to U+00FF, as :meth:`Texts.runs` gives them."""
    lead = texts.data == _LATIN_LEAD
    inside = _ASCII_LETTERS[texts.data] | lead
    inside[1:] |= lead[:-1]
    return texts.runs(inside)


def code_points_before(texts: Texts) -> np.ndarray:
    """The number of code points that start before each byte."""
    return np.concatenate(([0], np.cumsum((texts.data & 0xC0) != 0x80)))


def _words(least_length: int):
    """Different words per chunk of text and their occurrences."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            texts = Texts(batch.column("text"), lower=True)
            starts, ends, _ = letter_runs(texts)
            points = code_points_before(texts)
            long = points[ends] - points[starts] >= least_length
            starts, ends = starts[long], ends[long]
            _, first, counts = np.unique(texts.hasher()(starts, ends), return_index=True, return_counts=True)
            sizes = ends[first] - starts[first]
            offsets = np.concatenate(([0], np.cumsum(sizes)))
            places = np.arange(offsets[-1]) + np.repeat(starts[first] - offsets[:-1], sizes)
            words = pa.LargeStringArray.from_buffers(
                len(first), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(texts.data[places]))
            )
            yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(counts.astype(np.int64))], ["word", "n"])

    return rows


def word_counts(documents: DataFrame, least_length: int = 1) -> DataFrame:
    """Occurrences ``n`` of every ``word`` of at least so many letters, A-Z counting as a-z."""
    found = documents.select("text").mapInArrow(_words(least_length), "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n"))


def _matrices(words: list[str], longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points by place from the front and from the back, a word per column."""
    front = np.array(words, f"U{longer}").view(np.uint32).reshape(-1, longer)
    if front.max(initial=0) < 256:
        front = front.astype(np.uint8)
    back = front.copy()
    short = np.array([len(word) < longer for word in words])
    back[short, 1:], back[short, 0] = front[short, :-1], 0
    return np.ascontiguousarray(front.T), np.ascontiguousarray(back.T[::-1])


def _common(matrix: np.ndarray, shift: int, size: int, counts: type) -> np.ndarray:
    """For each of the first words, the places that it shares with the word ``shift`` further on before they differ."""
    run, total = np.ones(size, bool), np.zeros(size, counts)
    for line in matrix:
        run &= line[:size] == line[shift : shift + size]
        total += run
    return total


def _near_pairs(tiles: pa.Table) -> pa.Table:
    """All pairs of words one edit apart within each tile, in both directions.

    A pair with a common first half is reported from there, any other from its last half.
    """
    words, others = [], []
    longer_lengths = tiles.column("longer").to_numpy()
    for longer in np.unique(longer_lengths).tolist():
        part = tiles.take(pa.array(np.flatnonzero(longer_lengths == longer)))
        tile = part.column("tile").to_numpy()
        # Tiles with many words come first, so words with a partner at some distance are the first ones.
        _, inverse, sizes = np.unique(tile, return_inverse=True, return_counts=True)
        order = np.lexsort((inverse, -sizes[inverse]))
        part, tile, sizes = part.take(pa.array(order)), tile[order], sizes[inverse][order]
        names = part.column("word").to_pylist()
        suffix, block, within = (part.column(c).to_numpy() for c in ("suffix", "block", "within"))
        full = np.array([len(name) == longer for name in names])
        front, back = _matrices(names, longer)
        counts = np.uint8 if longer < 256 else np.int32
        names = np.array(names, object)
        for shift in range(1, int(sizes[0])):
            size = int(np.searchsorted(-sizes, -shift)) - shift
            if size <= 0:
                break
            here, there = slice(0, size), slice(shift, shift + size)
            prefix, ending = (_common(matrix, shift, size, counts) for matrix in (front, back))
            near = (prefix.astype(np.int32) + ending >= longer - 1) & (tile[here] == tile[there])
            near &= (full[here] | full[there]) & ((prefix < longer // 2) == suffix[here])
            near &= within[here] | (block[here] != block[there])
            places = np.flatnonzero(near)
            words += [names[places], names[places + shift]]
            others += [names[places + shift], names[places]]
    empty = [np.zeros(0, object)]
    return pa.table({name: pa.array(np.concatenate(found + empty), pa.string()) for name, found in (("word", words), ("other", others))})


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``other`` of different words exactly one edit apart, each in both directions.

    Takes distinct values of ``word``. The halves of a word that can meet a
    longer or an equally long one are those of its own length and of the next.
    """
    half = F.floor(F.col("longer") / 2).cast("int")
    halves = (
        words.select("word", F.char_length("word").alias("length"))
        .select("word", F.explode(F.array("length", F.col("length") + 1)).alias("longer"))
        .select("word", "longer", F.explode(F.array(F.lit(False), F.lit(True))).alias("suffix"))
        .withColumn("bucket", F.xxhash64("longer", "suffix", F.when(F.col("suffix"), F.right("word", half)).otherwise(F.left("word", half))))
    )
    sizes = halves.groupBy("bucket").agg(F.count("*").alias("members"), F.max("longer").alias("width")).where("members > 1")
    blocks = F.ceil(F.col("members") * F.col("width") / BLOCK_POINTS)
    sizes = stored(sizes.select("bucket", "members", "width", blocks.alias("blocks")), "word-buckets")
    points = sizes.agg(F.sum(F.col("members") * F.col("width") * F.col("blocks"))).first()[0] or 0
    own = F.pmod(F.xxhash64("word"), F.col("blocks"))
    tiles = (
        halves.join(sizes, "bucket")
        .select("word", "longer", "suffix", "bucket", own.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("partner"))
        .select(
            "word",
            "longer",
            "suffix",
            "block",
            (F.col("block") == F.col("partner")).alias("within"),
            F.xxhash64("bucket", F.least("block", "partner"), F.greatest("block", "partner")).alias("tile"),
        )
        .withColumn("share", F.pmod("tile", F.lit(points // TILES_POINTS + 1)))
    )
    return tiles.groupBy("share").applyInArrow(_near_pairs, "word string, other string")


def _roots(forms: DataFrame) -> DataFrame:
    """Where a chain of forms ends, per ``word`` with a ``form``; each round doubles the steps taken.

    A form occurs several times as often as its word, so chains are short and have no loops.
    """
    forms = stored(forms.select("word", F.col("form").alias("root")), "word-forms")
    while True:
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "word-roots")
        forms = moved.select("word", "root")
        if moved.where("next is not null").isEmpty():
            return forms


def spelling_variants(documents: DataFrame, least_length: int = 6, least_count: int = 5, dominance: int = 5) -> DataFrame:
    """Groups the spellings of words in ``text`` around the frequent ones.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF, A-Z counting as a-z, with
    at least ``least_length`` letters and ``least_count`` occurrences. Returns
    per ``word`` its ``form`` (the most frequent word one edit away, ties to the
    first in code-point order, if it occurs ``dominance`` times as often, else
    NULL), the ``root`` at the end of the chain of forms (or the word itself),
    its occurrences ``n``, the number ``n_near`` of words one edit away, and the
    form's occurrences ``form_n``. NULL text has no words, and repeated rows count
    each. ``dominance`` must be greater than 1.
    """
    words = stored(word_counts(documents, least_length).where(F.col("n") >= least_count), "frequent-words")
    pairs = near_words(words).join(words.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    strong = -F.col("best.less") >= dominance * F.col("n")
    facts = stored(
        words.join(near, "word", "left").select(
            "word",
            F.when(strong, F.col("best.other")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(strong, -F.col("best.less")).alias("form_n"),
        ),
        "near-words",
    )
    roots = _roots(facts.where("form is not null"))
    return facts.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
