"""Removal of long passages that repeat across documents, found by recompression.

Recompression shortens a word sequence in rounds. Every round names runs of one
symbol, then names adjacent pairs whose left symbol falls in one half of the
alphabet and whose right symbol falls in the other. Names are fingerprints of
what they stand for, so they are global without any exchange between tasks, and
equal passages get equal symbols except near their ends.

1. After a few rounds each window of ``width`` words is anchored on a symbol
   whose choice depends on words inside the window only. Spark counts anchors;
   one that occurs once can't lie in a repeated window, which settles most text.
2. Groups of windows with equal anchors and equal words are repeats as a whole.
3. Where an anchor is shared but the words around it differ, the passage ends
   nearby; those windows alone are compared one by one.

Counts combine before they are shuffled, so a passage that a third of all
documents share is no larger than any other one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.anchors import group_windows
from millrace.llm.fingerprints import NOT_SPACE, RangeHasher, Texts, covered, mix, owners, runs, text_chunks
from millrace.llm.storage import free_name, read_table, stored, text_version

ROUNDS = 3


def recompress(words: np.ndarray, bounds: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, ...]:
    """Symbols of a word sequence after some rounds, and the words each depends on.

    Returns the symbols with ``lo`` and ``hi``: any sequence that holds words
    ``[lo, hi)`` yields that symbol there. A symbol that depends on where its
    document begins or ends reaches one place beyond it.
    """
    owner = owners(bounds)
    before, after = bounds[:-1] - 1, bounds[1:] + 1
    symbols, lo, hi = words, np.arange(len(words)), np.arange(len(words)) + 1
    for step in range(rounds):
        if not len(symbols):
            break
        # Runs. A run is known to end only where the next symbol is known.
        new = np.ones(len(symbols), bool)
        new[1:] = (symbols[1:] != symbols[:-1]) | (owner[1:] != owner[:-1])
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(symbols)) - 1
        length = (tails - heads + 1).astype(np.uint64)
        symbols = np.where(length > 1, mix(symbols[heads] * np.uint64(3) + length), symbols[heads])
        owner = owner[heads]
        same = owner[1:] == owner[:-1]
        left, right = before[owner], after[owner]
        left[1:] = np.where(same, lo[tails[:-1]], left[1:])
        right[:-1] = np.where(same, hi[heads[1:]], right[:-1])
        lo, hi = left, right
        # Pairs. A symbol of the opening half looks at its right neighbour, one of the closing half at its left.
        opening = (mix(symbols + np.uint64(7919 * step + 1)) & np.uint64(1)).astype(bool)
        pair = np.zeros(len(symbols), bool)
        pair[:-1] = opening[:-1] & ~opening[1:] & same
        second = np.zeros(len(symbols), bool)
        second[1:] = pair[:-1]
        left, right = before[owner], after[owner]
        left[1:] = np.where(same, lo[:-1], left[1:])
        right[:-1] = np.where(same, hi[1:], right[:-1])
        lo = np.where(opening | second, lo, left)
        hi = np.where(opening, right, hi)
        kept = np.flatnonzero(~second)
        joined = symbols[kept] * np.uint64(5) + mix(symbols[np.minimum(kept + 1, len(symbols) - 1)])
        symbols = np.where(pair[kept], mix(joined), symbols[kept])
        lo, hi, owner = lo[kept], hi[kept], owner[kept]
    return symbols, lo, hi


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _anchor_rows(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            texts = Texts(batch.column("text"))
            starts, ends, bounds = texts.spans(NOT_SPACE)
            words = texts.hasher()(starts, ends)
            symbols, lo, hi = recompress(words, bounds)
            groups = group_windows(bounds, width, lo, hi, mix(symbols))
            ranges = RangeHasher(words)
            shape = mix(((groups.lo - groups.first) * 65536 + groups.last - groups.first).astype(np.uint64))
            row = np.searchsorted(bounds, groups.first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    _signed(ranges(groups.lo, groups.hi)),
                    _signed(ranges(groups.first, groups.last + width) ^ shape),
                    batch.column("doc_id").take(pa.array(row)),
                    batch.column("version").take(pa.array(row)),
                    pa.array((groups.first - bounds[row]).astype(np.int32)),
                    pa.array((groups.last - groups.first + 1).astype(np.int32)),
                ],
                ["anchor", "content", "doc_id", "version", "place", "windows"],
            )

    return rows


def _window_rows(width: int):
    """One row per window of the listed groups."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            texts = Texts(batch.column("text"))
            starts, ends, bounds = texts.spans(NOT_SPACE)
            windows = RangeHasher(texts.hasher()(starts, ends)).windows(width)
            listed = batch.column("groups")
            groups = listed.flatten()
            row = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy(zero_copy_only=False))
            count = groups.field("windows").to_numpy().astype(np.int64)
            first = groups.field("place").to_numpy() + bounds[row]
            place = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
            row = np.repeat(row, count)
            yield pa.RecordBatch.from_arrays(
                [
                    groups.field("anchor").take(pa.array(np.repeat(np.arange(len(count)), count))),
                    _signed(windows[place]),
                    batch.column("doc_id").take(pa.array(row)),
                    batch.column("version").take(pa.array(row)),
                    pa.array((place - bounds[row]).astype(np.int32)),
                ],
                ["anchor", "content", "doc_id", "version", "place"],
            )

    return rows


def _later(rows: DataFrame) -> DataFrame:
    """The rows whose anchor and content also occur in a document with a smaller id.

    The first ids are stored before the join: Spark can split the rows of one
    very common passage only where both sides of the join come from a shuffle
    of their own.
    """
    firsts = rows.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    firsts = stored(firsts.where("first < last").drop("last"), "first-places")
    return rows.join(firsts, ["anchor", "content"]).where("doc_id > first")


def repeated_passages(documents: DataFrame, width: int = 50) -> DataFrame:
    """Windows of ``width`` words that also start in a document with a smaller ``doc_id``.

    Takes ``doc_id``, ``version`` (anything that tells rows with one id apart)
    and ``text``; returns ``doc_id``, ``version`` and ``passages``, a list of
    ``(place, windows)``: that many consecutive windows, from the word at
    ``place`` on, are repeats. Documents without repeats have no row.
    """
    documents = documents.select("doc_id", "version", "text").where("doc_id is not null and text is not null")
    kind = documents.schema["doc_id"].dataType.simpleString()
    groups = stored(
        documents.mapInArrow(
            _anchor_rows(width),
            f"anchor long, content long, doc_id {kind}, version short, place int, windows int",
        ),
        "window-groups",
    )
    frequent = stored(groups.groupBy("anchor").count().where("count > 1").select("anchor"), "frequent-anchors")
    shared = stored(groups.join(frequent, "anchor"), "shared-groups")
    whole = _later(shared).select("doc_id", "version", "place", "windows")

    # Ends of passages: anchors with more than one content, in the first document of each content.
    mixed = (
        shared.groupBy("anchor")
        .agg(F.min("content").alias("least"), F.max("content").alias("most"))
        .where("least < most")
        .select("anchor")
    )
    mixed = stored(mixed, "mixed-anchors")
    firsts = shared.groupBy("anchor", "content").agg(F.min("doc_id").alias("doc_id")).join(mixed, "anchor")
    ends = (
        shared.join(firsts, ["anchor", "content", "doc_id"])
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("anchor", "place", "windows")).alias("groups"))
    )
    windows = stored(
        documents.join(ends, ["doc_id", "version"]).mapInArrow(
            _window_rows(width), f"anchor long, content long, doc_id {kind}, version short, place int"
        ),
        "passage-ends",
    )
    single = _later(windows).select("doc_id", "version", "place", F.lit(1).alias("windows"))
    return (
        whole.union(single)
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("place", "windows")).alias("passages"))
    )


def _removed_words(passages: pa.ListArray, bounds: np.ndarray, width: int) -> np.ndarray:
    lengths = np.nan_to_num(passages.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
    flat = passages.flatten()
    row = np.repeat(np.arange(len(lengths)), lengths)
    first = flat.field("place").to_numpy(zero_copy_only=False).astype(np.int64) + bounds[row]
    return covered(first, first + flat.field("windows").to_numpy(zero_copy_only=False) + width - 1, int(bounds[-1]))


def _digests(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            texts = Texts(batch.column("text"))
            starts, ends, bounds = texts.spans(NOT_SPACE)
            removed = _removed_words(batch.column("passages"), bounds, width)
            kept = np.flatnonzero(~removed)
            # Keep the bytes of kept words and, but for a document's last one, the space behind each.
            keep = covered(starts[kept], ends[kept], len(texts.data))
            row = owners(bounds)[kept]
            inner = kept[:-1][row[1:] == row[:-1]]
            keep[ends[inner]] = True
            data = np.where(NOT_SPACE[texts.data], texts.data, np.uint8(32))[keep].tobytes()
            cuts = np.concatenate(([0], np.cumsum(keep)))[texts.bounds]
            totals = np.concatenate(([0], np.cumsum(removed)))[bounds]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(bounds)),
                    pa.array(np.diff(totals)),
                    pa.array([hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(cuts[:-1], cuts[1:])]),
                ],
                ["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    return rows


def _shortened(width: int, passages: str, version: str):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            texts = Texts(batch.column("text"))
            starts, _, bounds = texts.spans(NOT_SPACE)
            first, last = runs(_removed_words(batch.column(passages), bounds, width))
            # From the first removed word up to the next kept word of the same document, or to its end.
            owner = owners(bounds)
            pieces = np.flatnonzero(np.diff(owner)) + 1
            cut = np.unique(np.concatenate((first, pieces[covered(first, last, len(starts))[pieces]])))
            until = np.minimum(last[np.searchsorted(first, cut, "right") - 1], bounds[owner[cut] + 1]) if len(cut) else cut
            stops = texts.bounds[owner[cut] + 1].copy()
            inner = until < bounds[owner[cut] + 1]
            stops[inner] = starts[until[inner]]
            keep = ~covered(starts[cut], stops, len(texts.data))
            data = texts.data[keep].tobytes()
            cuts = np.concatenate(([0], np.cumsum(keep)))[texts.bounds]
            known = batch.column("text").is_valid().to_pylist()
            text = pa.array([data[a:b].decode() if ok else None for a, b, ok in zip(cuts[:-1], cuts[1:], known)], pa.string())
            names = [name for name in batch.schema.names if name not in (passages, version)]
            yield pa.RecordBatch.from_arrays([text if name == "text" else batch.column(name) for name in names], names)

    return rows


def remove_repeated_passages(documents: DataFrame, width: int = 50) -> DataFrame:
    """The documents, same columns, without passages that an earlier document has.

    Every word in a window of ``width`` words that also starts in a document
    with a smaller ``doc_id`` goes; the layout of the rest stays. NULL and
    empty texts, and rows without an id, come back as they are. Rows with one
    id don't count as earlier than each other.
    """
    version, passages = free_name(documents, "version"), free_name(documents, "passages")
    keyed = documents.withColumn(version, text_version())
    found = repeated_passages(keyed.select("doc_id", F.col(version).alias("version"), "text"), width)
    found = found.select("doc_id", F.col("version").alias(version), F.col("passages").alias(passages))
    joined = keyed.join(found, ["doc_id", version], "left").select(*documents.columns, version, passages)
    return joined.mapInArrow(_shortened(width, passages, version), documents.schema)


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, those in passages of 50 words that an earlier one has, and a digest of the rest.

    A NULL text has no words. ``kept_sha256`` is the digest of the kept words
    joined by single spaces.
    """
    documents = read_table(spark, folder, "documents").select("doc_id", "text", text_version().alias("version"))
    found = repeated_passages(documents, 50)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.join(found, ["doc_id", "version"], "left").mapInArrow(
        _digests(50), f"doc_id {kind}, n_words long, n_removed long, kept_sha256 string"
    )
