"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles. Every hash function gives two
signature values, the set's least and its greatest hash, so a signature costs
half the evaluations of plain MinHash and varies less. Documents that agree on
all values of one band are candidates; links are confirmed on whole sets.

Large groups of copies never become pairs of everybody with everybody:

1. Documents with equal sets count once, by their smallest id.
2. A document with many shingles that no candidate shares can't be similar to
   any of them and leaves.
3. In every band each document is compared with one leader, the one with the
   fewest shingles of its own, which is the likeliest original.
4. Candidates still in different components are compared directly if they
   differ from their leader in the same shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.components import components
from millrace.llm.fingerprints import NOT_SPACE, RangeHasher, Texts, mix, owners, repeats, salts, text_chunks
from millrace.llm.storage import read_table, stored

# 64 hash functions give 128 values: 25 bands of 5. A pair at a similarity of
# 0.85 shares no band once in 2 million times, one at 0.8 once in 20,000.
HASHES = 64
BAND = 5
_FACTORS = np.random.default_rng(8).integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of ``size`` words per text, and where each text's begin.

    A-Z count as a-z. A text with fewer words is one shingle, one without any has none.
    """
    texts = Texts(column, lower=True)
    starts, ends, bounds = texts.spans(NOT_SPACE)
    words = RangeHasher(texts.hasher()(starts, ends))
    counts = np.diff(bounds)
    n = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    row = np.repeat(np.arange(len(n)), n)
    first = np.arange(len(row)) + np.repeat(bounds[:-1] - (np.cumsum(n) - n), n)
    shingles = words(first, np.minimum(first + size, bounds[row + 1]))
    fresh = ~repeats(shingles ^ salts(len(n))[row])[1]
    return shingles[fresh], np.concatenate(([0], np.cumsum(np.bincount(row[fresh], minlength=len(n)))))


def _signatures(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            shingles, bounds = shingle_sets(batch.column("text"), size)
            counts = np.diff(bounds)
            some = np.flatnonzero(counts)
            heads = bounds[some]
            values = np.empty((len(some), 2 * HASHES), np.uint64)
            prints = np.zeros((2, len(counts)), np.uint64)
            if len(some):
                for i, factor in enumerate(_FACTORS):
                    hashed = shingles * factor
                    values[:, 2 * i] = np.minimum.reduceat(hashed, heads)
                    values[:, 2 * i + 1] = np.maximum.reduceat(hashed, heads)
                prints[0, some] = np.add.reduceat(mix(shingles), heads)
                prints[1, some] = np.add.reduceat(mix(shingles + np.uint64(1)), heads)
            bands = np.stack([_band(values[:, i : i + BAND], i) for i in range(0, 2 * HASHES - BAND + 1, BAND)], 1)
            offsets = np.zeros(len(counts) + 1, np.int32)
            offsets[1:] = np.cumsum((counts > 0) * bands.shape[1])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(counts),
                    pa.array(prints[0].view(np.int64)),
                    pa.array(prints[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.ravel().view(np.int64))),
                ],
                ["doc_id", "n_shingles", "print_a", "print_b", "bands"],
            )

    return rows


def _band(values: np.ndarray, seed: int) -> np.ndarray:
    key = np.full(len(values), seed + 1, np.uint64)
    for column in values.T:
        key = mix(key * np.uint64(3) + column)
    return key


def _sets(size: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches, "text"):
            shingles, bounds = shingle_sets(batch.column("text"), size)
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], ["doc_id", "shingles"])

    return rows


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` with their set sizes and the number of common shingles."""
    joined = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b")), "b"
    )
    return joined.select(
        "a", "b", F.size("of_a").alias("n_a"), F.size("of_b").alias("n_b"), F.size(F.array_intersect("of_a", "of_b")).alias("common")
    )


def _similar(percent: int):
    return 100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))


def _left_over(groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs ``a``, ``b`` of one leader's documents that may be similar although in different components.

    ``groups`` has ``doc_id``, ``leader`` and ``component``. At least one of two
    such documents is not similar to the leader, so to be similar to each other
    they must differ from the leader in the same shingles. With these shingles
    in one order, rarest first, the first that both have must come early enough
    to leave room for the others they need in common. A document's own changes
    come first and meet nobody, which leaves few pairs in a large group of copies.
    """
    grow, shrink = 100 + percent, 100 - percent
    both = groups.join(sets.select("doc_id", F.col("shingles").alias("ours")), "doc_id").join(
        sets.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("theirs")), "leader"
    )
    changes = both.select(
        "leader",
        "doc_id",
        "component",
        F.xxhash64("ours", "theirs").alias("texts"),
        F.size("ours").cast("long").alias("n"),
        F.size("theirs").cast("long").alias("n_leader"),
        F.concat(F.array_except("ours", "theirs"), F.array_except("theirs", "ours")).alias("changes"),
    ).withColumn("d", F.size("changes").cast("long"))
    changes = stored(changes.withColumn("shingle", F.explode("changes")).drop("changes"), "changes-from-leaders")
    shared = changes.groupBy("leader", "shingle").agg(F.count("*").alias("uses")).where("uses > 1")
    one = Window.partitionBy("leader", "doc_id", "texts")
    ranked = changes.join(shared, ["leader", "shingle"]).withColumn(
        "room",
        F.count("*").over(one) - F.row_number().over(one.orderBy("uses", "shingle")) + 1,
    )
    ranked = ranked.withColumn("apart", grow * F.col("d") > shrink * (F.col("n") + F.col("n_leader")))
    # ``room``: how many shared changes there are from this one on.
    ranked = stored(ranked.where(2 * grow * F.col("room") > grow * F.col("d") - shrink * (F.col("n") + F.col("n_leader"))), "ranked-changes")
    early = ranked.where(2 * grow * F.col("room") >= grow * F.col("d") + shrink * (F.col("n_leader") - F.col("n")))
    apart = ranked.where("apart")
    facts = ("doc_id", "component", "apart", "n", "d", "room")
    left, right = (
        rows.select("leader", "shingle", *(F.col(name).alias(f"{name}_{side}") for name in facts))
        for rows, side in ((early, "a"), (apart, "b"))
    )
    needed = grow * (F.col("d_a") + F.col("d_b")) - shrink * (F.col("n_a") + F.col("n_b"))
    return (
        left.join(right, ["leader", "shingle"])
        .where((F.col("component_a") != F.col("component_b")) & (~F.col("apart_a") | (F.col("doc_id_a") < F.col("doc_id_b"))))
        .where(2 * grow * F.least("room_a", "room_b") >= needed)
        .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b"))
        .distinct()
    )


def near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Components of documents linked by a shingle similarity of ``percent`` or more.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id reachable, for every row. Documents
    without words are linked with nothing. Rows with one id form one document
    for its links, and a row without an id is its own component, NULL.
    """
    documents = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    signatures = stored(
        documents.mapInArrow(
            _signatures(size), f"doc_id {kind}, n_shingles long, print_a long, print_b long, bands array<long>"
        ),
        "signatures",
    )
    same = ["n_shingles", "print_a", "print_b"]
    filled = signatures.where("n_shingles > 0 and doc_id is not null")
    firsts = stored(filled.groupBy(*same).agg(F.min("doc_id").alias("first"), F.count("*").alias("n")), "equal-sets")
    equal = (
        filled.select("doc_id", *same)
        .join(firsts.where("n > 1"), same)
        .select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    )

    leading = filled.join(firsts.select(*same, F.col("first").alias("doc_id")), [*same, "doc_id"])
    bands = stored(leading.select("doc_id", F.explode("bands").alias("band")).distinct(), "bands")
    busy = stored(bands.groupBy("band").count().where("count > 1").select("band"), "busy-bands")
    members = stored(bands.join(busy, "band"), "band-members")
    candidates = members.select("doc_id").distinct()
    sets = stored(
        documents.join(candidates, "doc_id").mapInArrow(_sets(size), f"doc_id {kind}, shingles array<long>"),
        "shingle-sets",
    )
    single = (
        sets.select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"))
        .where("n = 1")
    )
    facts = (
        sets.select("doc_id", F.size("shingles").alias("n"))
        .join(single.groupBy("doc_id").agg(F.count("*").alias("own")), "doc_id", "left")
        .select("doc_id", "n", F.coalesce("own", F.lit(0)).alias("own"))
        .where(100 * (F.col("n") - F.col("own")) >= percent * F.col("n"))
    )
    members = stored(members.join(facts, "doc_id"), "possible-members")

    leaders = members.groupBy("band").agg(F.min(F.struct("own", "doc_id")).getField("doc_id").alias("leader"))
    members = stored(members.join(stored(leaders, "leaders"), "band"), "led-members")
    pairs = members.where("doc_id <> leader").select(F.col("doc_id").alias("a"), F.col("leader").alias("b")).distinct()
    compared = stored(_compared(pairs, sets), "compared-with-leaders")
    links = compared.where(_similar(percent)).select("a", "b")

    # What is left: candidates with one leader in different components.
    groups = members.select("doc_id", "leader").distinct()
    groups = groups.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left")
    groups = stored(groups.withColumn("component", F.coalesce("component", "doc_id")), "led-groups")
    split = groups.groupBy("leader").agg(F.min("component").alias("least"), F.max("component").alias("most"))
    groups = groups.join(split.where("least < most").select("leader"), "leader").where("doc_id <> leader")
    rest = _left_over(groups, sets, percent)
    more = _compared(rest, sets).where(_similar(percent)).select("a", "b")
    final = components(links.union(more).union(equal))
    return (
        signatures.select("doc_id", "n_shingles")
        .join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    )


def drop_near_duplicates(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The documents, same columns, with one document per component: the one with the smallest id."""
    found = near_duplicates(documents, size, percent).where("component_id < doc_id").select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(*documents.columns)


def minhash_near_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document, on 3-word shingles at a similarity of 0.85 or more."""
    found = near_duplicates(read_table(spark, folder, "documents"), 3, 85)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
