"""Byte strings that repeat anywhere in a corpus, found with enhanced suffix arrays.

A suffix array with its common-prefix lengths holds a tree of intervals: all
suffixes in one interval start with the same string. A stack scan visits that
tree bottom-up. An interval whose suffixes have different bytes before them is
a maximal repeat, and its suffixes are all places of it.

One array over a whole corpus fits no machine, so text that can't repeat is
left out first, and the rest is dealt out so that equal strings meet:

1. Every ``width``-byte window is anchored on a short stretch of its own bytes.
   An anchor that occurs once settles all of its windows.
2. Neighbouring windows with one anchor form a text. Equal texts enter a suffix
   array once, as a leaf that stands for all of their places.
3. Texts that share an anchor get a suffix array together. Its repeats are
   expanded to all places of their texts. An anchor with very many different
   texts is dealt to several arrays; windows that those leave open are compared
   across them by fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.anchors import group_windows
from millrace.llm.fingerprints import Texts, covered, mix, text_chunks
from millrace.llm.storage import read_table, stored, text_version

ANCHOR_BYTES = 20
# Texts that share a suffix array, and those of one anchor before it is dealt to
# several: about 5 MB of text, so that a task needs a few hundred MB at most.
ARRAY_GROUPS = 4000
ANCHOR_GROUPS = 32_000


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _anchor_rows(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            texts = Texts(batch.column("text"))
            ranges = texts.hasher()
            ranks = ranges.windows(min(ANCHOR_BYTES, width))
            lo = np.arange(len(ranks))
            groups = group_windows(texts.bounds, width, lo, lo + min(ANCHOR_BYTES, width), ranks)
            shape = mix(((groups.lo - groups.first) * 65536 + groups.last - groups.first).astype(np.uint64))
            row = np.searchsorted(texts.bounds, groups.first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    _signed(ranges(groups.lo, groups.hi)),
                    _signed(ranges(groups.first, groups.last + width) ^ shape),
                    batch.column("doc_id").take(pa.array(row)),
                    batch.column("version").take(pa.array(row)),
                    pa.array(groups.first - texts.bounds[row]),
                    pa.array((groups.last - groups.first + width).astype(np.int32)),
                ],
                ["anchor", "content", "doc_id", "version", "place", "length"],
            )

    return rows


def _snippets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed stretches."""
    for batch in text_chunks(batches, "text"):
        texts = Texts(batch.column("text"))
        data = texts.data.tobytes()
        listed = batch.column("stretches")
        flat = listed.flatten()
        row = np.repeat(np.arange(len(listed)), listed.value_lengths().to_numpy(zero_copy_only=False))
        start = flat.field("place").to_numpy() + texts.bounds[row]
        end = start + flat.field("length").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [
                flat.field("anchor"),
                flat.field("part"),
                flat.field("content"),
                batch.column("doc_id").take(pa.array(row)),
                batch.column("version").take(pa.array(row)),
                flat.field("place"),
                pa.array([data[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary()),
            ],
            ["anchor", "part", "content", "doc_id", "version", "place", "bytes"],
        )


def suffix_array(data: bytes, suffixes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order suffixes of ``data``, each up to its own end, and give neighbours' common-prefix lengths.

    Returns the order of the given suffixes and, for each but the first, how
    many bytes it shares with the one before it.
    """
    lengths = ends - suffixes
    longest = int(lengths.max(initial=0))
    padded = np.frombuffer(data + bytes(longest), np.uint8)
    table = np.lib.stride_tricks.sliding_window_view(padded, longest)[suffixes].copy()
    table[np.arange(longest) >= lengths[:, None]] = 0
    order = np.lexsort((lengths, table.view(f"S{longest}").ravel()))
    table, lengths = table[order], lengths[order]
    differ = table[1:] != table[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), longest)
    return order, np.minimum(shared, np.minimum(lengths[1:], lengths[:-1]))


def common_prefix_intervals(shared: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Intervals ``[start, stop)`` of a suffix array with at least ``least`` common bytes, inner ones first."""
    stack: list[tuple[int, int]] = []
    for place, length in enumerate([*shared.tolist(), -1]):
        start = place
        while stack and stack[-1][1] > length:
            start, common = stack.pop()
            yield start, place + 1, common
        if length >= least and (not stack or stack[-1][1] < length):
            stack.append((start, length))


def maximal_repeats(
    snippets: list[bytes], width: int, copied: np.ndarray | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """All maximal repeats of at least ``width`` bytes within the given byte strings.

    Yields the length, and for every occurrence the string's index and the
    place in it. A repeat can only begin where the bytes before its places
    differ, so only those places enter the suffix array. A string that is
    ``copied`` stands for several equal ones, so that it is a repeat by itself.
    """
    sizes = np.fromiter(map(len, snippets), np.int64, len(snippets))
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    data = b"".join(snippets)
    counts = np.maximum(sizes - width + 1, 0)
    owner = np.repeat(np.arange(len(snippets)), counts)
    starts = np.arange(len(owner)) + (bounds[:-1] - (np.cumsum(counts) - counts))[owner]
    if not len(starts):
        return
    texts = Texts(pa.array([data], pa.large_binary()).view(pa.large_string()))
    prints = texts.hasher().windows(width)[starts]
    before = np.where(starts > bounds[owner], texts.data[starts - 1].astype(np.int64), -1 - owner)
    order = np.argsort(prints, kind="stable")
    heads = np.flatnonzero(np.concatenate(([True], prints[order][1:] != prints[order][:-1])))
    left = before[order]
    diverse = np.minimum.reduceat(left, heads) != np.maximum.reduceat(left, heads)
    several = np.zeros(len(starts), bool)
    if copied is not None:
        several = copied[owner] & (starts == bounds[owner])
    enters = several.copy()
    enters[order[np.repeat(diverse, np.diff(np.append(heads, len(order))))]] = True
    chosen = np.flatnonzero(enters)
    if not len(chosen):
        return
    order, shared = suffix_array(data, starts[chosen], bounds[owner[chosen] + 1])
    chosen = chosen[order]
    # A copied string has two leaves, which share all of it and begin after different bytes.
    leaf = np.repeat(np.arange(len(chosen)), 1 + several[chosen])
    twin = np.concatenate(([False], leaf[1:] == leaf[:-1]))
    shared = np.where(twin, sizes[owner[chosen[leaf]]], np.concatenate(([0], shared))[leaf])[1:]
    left = before[chosen[leaf]] - twin * len(snippets)
    change = np.concatenate(([0], np.cumsum(left[1:] != left[:-1])))
    for start, stop, length in common_prefix_intervals(shared, width):
        if change[stop - 1] > change[start]:
            places = chosen[leaf[start] : leaf[stop - 1] + 1]
            yield length, owner[places], starts[places] - bounds[owner[places]]


def _runs(marked: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begins and ends of the runs of marked places, none across a bound."""
    edge = np.zeros(len(marked) + 1, bool)
    edge[bounds] = True
    begins = marked.copy()
    begins[1:] &= ~marked[:-1] | edge[1:-1]
    ends = marked.copy()
    ends[:-1] &= ~marked[1:] | edge[1:-1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def _repeats_in_bucket(width: int):
    """Places to remove, as far as one suffix array can tell.

    Three kinds of rows: repeated bytes at the first place of a text (no
    ``content``), texts all of whose later places repeat (``copied``), and
    windows to compare with an anchor's other arrays.
    """

    def rows(table: pa.Table) -> pa.Table:
        # Earlier documents first, so that of equal bytes the first place is the smallest one.
        table = table.sort_by([("doc_id", "ascending"), ("version", "ascending"), ("place", "ascending")]).combine_chunks()
        snippets = table.column("bytes").to_pylist()
        document = np.cumsum(
            np.concatenate(([0], np.diff(table.column("doc_id").combine_chunks().dictionary_encode().indices.to_numpy()) != 0))
        )
        place = table.column("place").to_numpy()
        sizes = np.fromiter(map(len, snippets), np.int64, len(snippets))
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        begins, ends, copied = [], [], []
        several = table.column("content").is_valid().to_numpy()
        for length, owner, offset in maximal_repeats(snippets, width, several):
            if len(owner) == 1:
                copied.append(owner)
                continue
            copied.append(owner[several[owner] & (sizes[owner] == length)])
            at = place[owner] + offset
            later = document[owner] > document[owner].min()
            if not later.all():
                same = document[owner] == document[owner].min()
                later |= at > at[same].min()
            spots = (bounds[owner] + offset)[later]
            begins.append(spots)
            ends.append(spots + length)
        none = np.zeros(0, np.int64)
        begins, ends = (np.concatenate(x) if x else none for x in (begins, ends))
        # Windows that an anchor's other arrays may still know from earlier places: all but those inside one repeat.
        split = np.flatnonzero(table.column("part").to_numpy() >= 0)
        counts = np.maximum(sizes[split] - width + 1, 0)
        owner = np.repeat(split, counts)
        starts = np.arange(len(owner)) + np.repeat(bounds[split] - (np.cumsum(counts) - counts), counts)
        reach = np.zeros(int(bounds[-1]) + 1, np.int64)
        np.maximum.at(reach, begins, ends)
        open_ = np.maximum.accumulate(reach)[starts] < starts + width
        owner, starts = owner[open_], starts[open_]
        # Repeats nest and overlap, so a group of near copies has far more of them than runs of repeated bytes.
        begins, ends = _runs(covered(begins, ends, int(bounds[-1])), bounds)
        data = pa.array([b"".join(snippets)], pa.large_binary()).view(pa.large_string())
        prints = Texts(data).hasher().windows(width)[starts]
        spans = np.searchsorted(bounds, begins, "right") - 1
        copied = np.concatenate([none, *copied])
        both = pa.array(np.concatenate((spans, owner, copied)))
        begins, ends = (np.concatenate(x) for x in ((begins, starts, bounds[copied]), (ends, starts + width, bounds[copied + 1])))
        return pa.table(
            {
                "anchor": table.column("anchor").take(both),
                "content": pa.concat_arrays(
                    [
                        pa.nulls(len(spans), pa.int64()),
                        _signed(prints),
                        table.column("content").take(pa.array(copied)).combine_chunks(),
                    ]
                ),
                "copied": np.arange(len(both)) >= len(spans) + len(owner),
                "doc_id": table.column("doc_id").take(both),
                "version": table.column("version").take(both),
                "place": begins - bounds[both.to_numpy()] + place[both.to_numpy()],
                "length": (ends - begins).astype(np.int32),
            }
        )

    return rows


def _groups_in_bucket(width: int):
    """Every repeat of a suffix array with its places in the first copies of the texts."""

    def rows(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        snippets = table.column("bytes").to_pylist()
        bounds = np.concatenate(([0], np.cumsum(np.fromiter(map(len, snippets), np.int64, len(snippets)))))
        several = table.column("content").is_valid().to_numpy()
        found = list(maximal_repeats(snippets, width, several))
        none = np.zeros(0, np.int64)
        owner, offset = (np.concatenate([none, *(repeat[i] for repeat in found)]) for i in (1, 2))
        length = np.repeat([repeat[0] for repeat in found], [len(repeat[1]) for repeat in found]).astype(np.int64)
        ranges = Texts(pa.array([b"".join(snippets)], pa.large_binary()).view(pa.large_string())).hasher()
        start = bounds[owner] + offset
        at = pa.array(owner)
        return pa.table(
            {
                "repeat": _signed(ranges(start, start + length)),
                "length": length.astype(np.int32),
                "shift": offset,
                **{name: table.column(name).take(at) for name in ("anchor", "content", "doc_id", "place")},
            }
        )

    return rows


def _texts_by_anchor(documents: DataFrame, width: int) -> tuple[DataFrame, DataFrame]:
    """All places of texts whose anchor occurs more than once, and these texts' bytes by ``bucket``.

    The bytes come once for each different text, from its first place, with
    its ``content`` if there are more places and NULL otherwise.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    groups = stored(
        documents.mapInArrow(
            _anchor_rows(width), f"anchor long, content long, doc_id {kind}, version short, place long, length int"
        ),
        "byte-groups",
    )
    frequent = stored(groups.groupBy("anchor").count().where("count > 1").select("anchor"), "frequent-anchors")
    places = stored(groups.join(frequent, "anchor"), "shared-groups")

    firsts = places.groupBy("anchor", "content").agg(
        F.min(F.struct("doc_id", "place", "version", "length")).alias("at"), F.count("*").alias("copies")
    )
    firsts = stored(firsts.select("anchor", "content", "at.*", (F.col("copies") > 1).alias("copied")), "first-groups")
    crowded = stored(firsts.groupBy("anchor").count().where(F.col("count") > ANCHOR_GROUPS), "crowded-anchors")
    parts = F.ceil(F.col("count") / ANCHOR_GROUPS)
    listed = firsts.join(crowded, "anchor", "left").select(
        "doc_id",
        "version",
        F.struct(
            "anchor",
            F.when(F.col("count").isNotNull(), F.pmod("content", parts)).otherwise(-1).cast("int").alias("part"),
            F.when(F.col("copied"), F.col("content")).alias("content"),
            "place",
            "length",
        ).alias("stretch"),
    )
    listed = listed.groupBy("doc_id", "version").agg(F.collect_list("stretch").alias("stretches"))
    snippets = documents.join(listed, ["doc_id", "version"]).mapInArrow(
        _snippets, f"anchor long, part int, content long, doc_id {kind}, version short, place long, bytes binary"
    )
    bucket = F.pmod(F.xxhash64("anchor", "part"), F.lit(firsts.count() // ARRAY_GROUPS + 1))
    return places, snippets.withColumn("bucket", bucket)


def _later(rows: DataFrame, firsts: DataFrame) -> DataFrame:
    """The places of ``rows`` that have an anchor and content of ``firsts`` and lie behind its place."""
    firsts = firsts.select("anchor", "content", F.struct("doc_id", "place").alias("first"))
    later = rows.join(firsts, ["anchor", "content"]).where(F.struct("doc_id", "place") > F.col("first"))
    return later.select("doc_id", "version", "place", "length")


def repeat_groups(documents: DataFrame, width: int = 100) -> DataFrame:
    """Repeated byte strings with all of their places: ``repeat, length, doc_id, place``.

    Takes ``doc_id`` and ``text``; equal rows count once. Rows with one ``repeat`` have equal bytes.
    Any string of ``width`` bytes that occurs more than once lies in a repeat
    that has every place of it. A longer repeat comes as overlapping strings,
    cut where the anchor changes. Of an anchor with more than
    ``ANCHOR_GROUPS`` different texts, each of its suffix arrays gives its own
    repeats. Near copies nest many repeats, so the result can be far larger
    than the input; :func:`repeated_bytes` doesn't list them.
    """
    documents = documents.select("doc_id", text_version().alias("version"), "text").dropna().distinct()
    places, snippets = _texts_by_anchor(documents, width)
    kind = documents.schema["doc_id"].dataType.simpleString()
    found = stored(
        snippets.groupBy("bucket").applyInArrow(
            _groups_in_bucket(width),
            f"repeat long, length int, shift long, anchor long, content long, doc_id {kind}, place long",
        ),
        "repeat-groups",
    )
    single = found.where("content is null")
    copied = found.where("content is not null").drop("doc_id", "place")
    everywhere = single.unionByName(copied.join(places.drop("length", "version"), ["anchor", "content"]))
    return everywhere.select("repeat", "length", "doc_id", (F.col("place") + F.col("shift")).alias("place"))


def repeated_bytes(documents: DataFrame, width: int = 100) -> DataFrame:
    """Stretches of UTF-8 text covered by strings of ``width`` bytes that also start earlier.

    Takes ``doc_id``, ``version`` (tells rows with one id apart) and ``text``.
    Earlier means in a document with a smaller id, or further ahead in the same
    one. Returns ``doc_id``, ``version`` and ``stretches``, a list of
    ``(place, length)`` in bytes, which may overlap. Documents without repeats
    have no row.
    """
    documents = documents.select("doc_id", "version", "text").where("doc_id is not null and text is not null")
    kind = documents.schema["doc_id"].dataType.simpleString()
    places, snippets = _texts_by_anchor(documents, width)
    found = stored(
        snippets.groupBy("bucket").applyInArrow(
            _repeats_in_bucket(width),
            f"anchor long, content long, copied boolean, doc_id {kind}, version short, place long, length int",
        ),
        "array-repeats",
    )
    firsts = found.where("content is null").select("doc_id", "version", "place", "length")
    copies = _later(places, found.where("copied"))
    windows = found.where("content is not null and not copied")
    earliest = windows.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "place")).alias("at"), F.count("*").alias("n"))
    earliest = stored(earliest.where("n > 1").select("anchor", "content", "at.*"), "first-windows")
    return (
        firsts.union(copies)
        .union(_later(windows, earliest))
        .groupBy("doc_id", "version")
        .agg(F.collect_list(F.struct("place", "length")).alias("stretches"))
    )


def _kept_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        texts = Texts(batch.column("text"))
        listed = batch.column("stretches")
        flat = listed.flatten()
        count = np.nan_to_num(listed.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64)
        start = flat.field("place").to_numpy() + np.repeat(texts.bounds[:-1], count)
        removed = covered(start, start + flat.field("length").to_numpy(), len(texts.data))
        fresh = removed.copy()
        fresh[1:] &= ~removed[:-1]
        inner = texts.bounds[:-1][texts.bounds[:-1] < len(removed)]
        fresh[inner] = removed[inner]
        data = texts.data[~removed].tobytes()
        gone = np.concatenate(([0], np.cumsum(removed)))[texts.bounds]
        cuts = texts.bounds - gone
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("doc_id"),
                pa.array(np.diff(texts.bounds)),
                pa.array(np.diff(gone)),
                pa.array(np.diff(np.concatenate(([0], np.cumsum(fresh)))[texts.bounds])),
                pa.array([data[a:b] for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())], pa.binary()),
            ],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
        )


def remove_repeated_bytes(documents: DataFrame, width: int = 100) -> DataFrame:
    """Per document the bytes that are left without repeats of ``width`` bytes or more.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept`` (binary: a cut may fall inside a character). A NULL text is
    empty; rows without an id are kept whole and make nothing else a repeat.
    """
    documents = documents.select("doc_id", "text", text_version().alias("version"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.join(repeated_bytes(documents, width), ["doc_id", "version"], "left").mapInArrow(
        _kept_bytes, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def byte_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that lie in a 100-byte string met earlier, and a digest of the rest."""
    kept = remove_repeated_bytes(read_table(spark, folder, "documents"), 100)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
