"""Benchmark decontamination: longest verbatim matches between a corpus and test items.

Every task turns the documents at hand into a suffix array over words and
binary-searches each suffix of the test items in it. Matches are extended as
far as both sides agree. Test items are a stated query set: they reach the
tasks in blocks of at most :data:`BLOCK_WORDS` words, and the corpus streams
past each block without a shuffle.

Words are runs of letters, digits and non-ASCII characters, with A-Z lowered.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.fingerprints import ALPHANUMERIC, Texts, covered, owners, text_chunks
from millrace.llm.storage import free_name, read_table, stored

WINDOW = 13
BLOCK_WORDS = 1_000_000

MATCH_TYPE = pa.struct(
    [("item_id", pa.string()), ("item_place", pa.int32()), ("place", pa.int32()), ("words", pa.int32())]
)
MATCHES = "array<struct<item_id: string, item_place: int, place: int, words: int>>"


class TestBlock(NamedTuple):
    """Some test items as one sequence of word ranks."""

    items: pa.Array
    bounds: np.ndarray  # first word of each item
    vocabulary: np.ndarray  # sorted word fingerprints; a word's rank is its place here, from 1
    ranks: np.ndarray
    window: int


def _blocks(benchmark: DataFrame, window: int) -> Iterator[TestBlock]:
    def block(ids: list[str], texts: list[str]) -> TestBlock:
        buffer = Texts(pa.array(texts, pa.string()), lower=True)
        starts, ends, bounds = buffer.spans(ALPHANUMERIC)
        vocabulary, ranks = np.unique(buffer.hasher()(starts, ends), return_inverse=True)
        return TestBlock(pa.array(ids, pa.string()), bounds, vocabulary, ranks + 1, window)

    items = benchmark.select(F.col("item_id").cast("string"), "text").where("item_id is not null and text is not null")
    ids, texts, size = [], [], 0
    for item, text in items.toLocalIterator():
        if ids and size + len(text) // 2 >= BLOCK_WORDS:
            yield block(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(item)
        texts.append(text)
        size += len(text) // 2 + 1
    if ids:
        yield block(ids, texts)


def _prefixes(ranks: np.ndarray, starts: np.ndarray, ends: np.ndarray, window: int, beyond: int) -> np.ndarray:
    """The first ``window`` ranks of each sequence as sortable bytes; ``beyond`` stands for what lies past its end."""
    padded = np.concatenate((ranks, np.zeros(window, ranks.dtype)))
    table = np.lib.stride_tricks.sliding_window_view(padded, window)[starts].astype(">u4")
    table[starts[:, None] + np.arange(window) >= ends[:, None]] = beyond
    return np.ascontiguousarray(table).view(f"S{4 * window}").ravel()


def verbatim_matches(words: np.ndarray, bounds: np.ndarray, block: TestBlock) -> tuple[np.ndarray, ...]:
    """Matches of test suffixes in documents, as long as they go.

    Returns word places in the documents and in the block, and lengths. A match
    counts from ``window`` words on; a shorter item counts when it is matched whole.
    """
    window, nothing = block.window, np.zeros(0, np.int64)
    sizes = np.diff(block.bounds)
    needed = np.minimum(sizes, window)
    tests = np.arange(len(block.ranks))
    owner = owners(block.bounds)
    tests = tests[tests + needed[owner] <= block.bounds[owner + 1]]
    if not len(tests) or not len(words):
        return nothing, nothing, nothing
    at = np.minimum(np.searchsorted(block.vocabulary, words), len(block.vocabulary) - 1)
    ranks = np.where(block.vocabulary[at] == words, at + 1, 0)
    # Suffixes that hold an unknown word before the shortest test window can't match.
    document = owners(bounds)
    unknown = np.append(np.flatnonzero(ranks == 0), len(ranks))
    until = np.minimum(unknown[np.searchsorted(unknown, np.arange(len(ranks)))], bounds[document + 1])
    suffixes = np.flatnonzero(until - np.arange(len(ranks)) >= needed[sizes > 0].min())
    if not len(suffixes):
        return nothing, nothing, nothing
    keys = _prefixes(ranks, suffixes, until[suffixes], window, 0)
    order = np.argsort(keys, kind="stable")
    keys, suffixes = keys[order], suffixes[order]
    ends = block.bounds[owner[tests] + 1]
    low = np.searchsorted(keys, _prefixes(block.ranks, tests, ends, window, 0), "left")
    high = np.searchsorted(keys, _prefixes(block.ranks, tests, ends, window, 0xFFFFFFFF), "right")
    found = high - low
    test = np.repeat(tests, found)
    place = suffixes[np.arange(found.sum()) + np.repeat(low - (np.cumsum(found) - found), found)]
    # Keep matches that can't begin a word earlier, and extend them word by word.
    inner = (test > block.bounds[owner[test]]) & (place > bounds[document[place]])
    first = ~(inner & (block.ranks[test - 1] == ranks[place - 1]))
    test, place = test[first], place[first]
    length = needed[owner[test]].copy()
    going = np.arange(len(test))
    while len(going):
        t, p = test[going] + length[going], place[going] + length[going]
        inside = (t < block.bounds[owner[test[going]] + 1]) & (p < until[place[going]])
        going, t, p = going[inside], t[inside], p[inside]
        going = going[block.ranks[t] == ranks[p]]
        length[going] += 1
    return place, test, length


def _search(shared, column: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = shared.value
        owner = owners(block.bounds)
        for batch in text_chunks(batches, "text"):
            texts = Texts(batch.column("text"), lower=True)
            starts, ends, bounds = texts.spans(ALPHANUMERIC)
            place, test, length = verbatim_matches(texts.hasher()(starts, ends), bounds, block)
            row = owners(bounds)[place]
            item = owner[test]
            new = pa.StructArray.from_arrays(
                [
                    block.items.take(pa.array(item)),
                    pa.array((test - block.bounds[item]).astype(np.int32)),
                    pa.array((place - bounds[row]).astype(np.int32)),
                    pa.array(length.astype(np.int32)),
                ],
                fields=list(MATCH_TYPE),
            )
            old = batch.column(column)
            rows_ = np.concatenate((np.repeat(np.arange(len(old)), old.value_lengths().to_numpy()), row))
            every = pa.concat_arrays([old.flatten().cast(MATCH_TYPE), new])
            offsets = np.concatenate(([0], np.cumsum(np.bincount(rows_, minlength=len(old))))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), every.take(pa.array(np.argsort(rows_, kind="stable"))))
            yield batch.set_column(batch.schema.get_field_index(column), column, lists)

    return rows


def with_matches(documents: DataFrame, benchmark: DataFrame, column: str, window: int = WINDOW) -> DataFrame:
    """The documents with a list of their verbatim matches with the test items.

    ``benchmark`` has ``item_id`` and ``text``; items without either are left
    out. A match gives the item, the word places in item and document, and the
    number of words. A document without matches, or without text, has an empty list.
    """
    found, shared = documents.withColumn(column, F.array().cast(MATCHES)), None
    for block in _blocks(benchmark, window):
        if shared:
            # Only one block of test items is in memory at a time.
            found = stored(found, "benchmark-matches")
            shared.destroy()
        shared = documents.sparkSession.sparkContext.broadcast(block)
        found = found.mapInArrow(_search(shared, column), found.schema)
    return found


def _counts(column: str, names: list[str]):
    """Append the numbers of words and of matched words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            bounds = Texts(batch.column("text")).spans(ALPHANUMERIC)[2]
            lists = batch.column(column)
            matches = lists.flatten()
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            start = matches.field("place").to_numpy() + bounds[row]
            hit = covered(start, start + matches.field("words").to_numpy(), int(bounds[-1]))
            hits = np.diff(np.concatenate(([0], np.cumsum(hit)))[bounds])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.diff(bounds)), pa.array(hits)], [*batch.schema.names, *names]
            )

    return rows


def _judged(documents: DataFrame, benchmark: DataFrame, matches: str, words: str, hit: str) -> DataFrame:
    found = with_matches(documents, benchmark, matches)
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.schema.fields)
    return found.mapInArrow(_counts(matches, [words, hit]), f"{kept}, `{words}` long, `{hit}` long")


def _contaminated(words: str, hit: str):
    return (F.col(hit) > 0) & (20 * F.col(hit) >= F.col(words))


def decontaminate(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, same columns, without those whose words are a twentieth or more test items.

    Documents without text, and all of them when there are no test items, stay.
    """
    matches, words, hit = (free_name(documents, name) for name in ("matches", "n_words", "n_hit"))
    judged = _judged(documents, benchmark, matches, words, hit)
    return judged.where(~_contaminated(words, hit)).select(*documents.columns)


def benchmark_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those in matches with test items, the items, and the verdict.

    ``items_sha256`` is the digest of the matched item ids, sorted as text and
    joined by commas.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    judged = _judged(documents, read_table(spark, folder, "benchmark"), "matches", "n_words", "n_hit")
    items = F.array_sort(F.array_distinct("matches.item_id"))
    longest = F.aggregate("matches.words", F.lit(0), lambda most, words: F.greatest(most, words))
    return judged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        _contaminated("n_words", "n_hit").alias("contaminated"),
        longest.alias("longest_match"),
    )
