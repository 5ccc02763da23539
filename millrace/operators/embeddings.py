"""Most similar embeddings by an inverted-file index.

Centres found on a bounded sample divide the space into cells. Every vector lies
in the cell of its nearest centre and looks for neighbours in several cells
around it, where all vectors are compared exactly. How many cells that takes is
measured: a few vectors are compared with all others, and their true
neighbours tell how far one has to look. Cells are cut into blocks, and each pair of a block that asks and one that answers is a
task's work, so a crowded cell is spread over many tasks. Equal vectors are
searched for once, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.session import cut_lineage

# Vectors that the centres are found on, the mean size of a cell, and the most centres.
SAMPLE = 50_000
CELL = 1000
MOST_CENTRES = 8192
BLOCK = 4096
# Vectors that are compared with all others, and the share of their true neighbours that must be within reach.
TRIALS = 256
RECALL = 0.95

PRINT = ["print_a", "print_b"]


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of vectors with elements, all finite and not all zero, and two fingerprints of them."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    kept = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & some)
    return kept.select("vec_id", "embedding", F.xxhash64("embedding").alias("print_a"), F.hash("embedding").alias("print_b"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as rows of length 1."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def find_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``count`` groups of unit vectors, by k-means on their directions."""
    rng = np.random.default_rng(1)
    centres = sample[rng.choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds if count > 1 else 0):
        nearest = np.concatenate([(part @ centres.T).argmax(axis=1) for part in np.array_split(sample, len(sample) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1e-300), centres)
    return centres


def _true_neighbours(questions: np.ndarray, ids: np.ndarray, centres: np.ndarray, k: int):
    """The ``k`` vectors of each batch that are most similar to each question, and how many cells are nearer to it than theirs."""
    order = np.argsort(np.argsort(-(questions @ centres.T), axis=1), axis=1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 4096):
                part = batch.slice(start, 4096)
                vectors = _matrix(part.column("embedding"))
                near = questions @ vectors.T
                near[ids[:, None] == part.column("id").to_numpy()] = -2
                top = np.argsort(-near, axis=1)[:, :k]
                cells = (vectors @ centres.T).argmax(axis=1)[top]
                question = np.repeat(np.arange(len(ids)), top.shape[1])
                columns = [question, np.take_along_axis(order, cells, 1).ravel(), np.take_along_axis(near, top, 1).ravel()]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["question", "nearer", "similarity"])

    return rows


def cells_to_search(distinct: DataFrame, centres: np.ndarray, k: int, recall: float) -> int:
    """How many cells hold the share ``recall`` of true neighbours, by comparing :data:`TRIALS` vectors with all."""
    if len(centres) == 1:
        return 1
    trials = distinct.orderBy(F.xxhash64("id", F.lit(1))).limit(TRIALS).toArrow()
    search = _true_neighbours(_matrix(trials.column("embedding")), trials.column("id").to_numpy(), centres, k)
    found = distinct.mapInArrow(search, "question long, nearer long, similarity double")
    place = F.row_number().over(Window.partitionBy("question").orderBy(F.col("similarity").desc()))
    nearer = found.withColumn("place", place).where((F.col("place") <= k) & (F.col("similarity") > -2)).select("nearer").toArrow()
    return int(np.quantile(nearer.column(0).to_numpy(), recall, method="higher")) + 1


def _cells(centres: np.ndarray, probes: int):
    """The nearest cells of each vector, nearest first."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1024):
                part = batch.slice(start, 1024)
                near = _matrix(part.column("embedding")) @ centres.T
                found = np.argpartition(-near, probes - 1, axis=1)[:, :probes] if probes < len(centres) else np.tile(np.arange(len(centres)), (len(part), 1))
                order = np.argsort(-np.take_along_axis(near, found, 1), axis=1, kind="stable")
                cells = np.take_along_axis(found, order, 1).astype(np.int32)
                offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * cells.shape[1])
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(offsets, pa.array(cells.ravel()))], [*part.schema.names, "cells"])

    return rows


def _best(k: int):
    """The ``k`` most similar answers to each question of a tile."""

    def compare(tile: pa.Table) -> pa.Table:
        asks = tile.column("asks").to_numpy()
        ids, rows = tile.column("id").to_numpy(), _matrix(tile.column("embedding"))
        # Answers in the order of their ids, so that the first of equally similar ones is the smallest.
        answers = np.flatnonzero(~asks)
        answers = answers[np.argsort(ids[answers])]
        found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        for part in np.array_split(np.flatnonzero(asks), asks.sum() // 512 + 1):
            if len(part) and len(answers):
                near = np.clip(rows[part] @ rows[answers].T, -1, 1)
                near[ids[part][:, None] == ids[answers]] = -2
                top = np.argsort(-near, axis=1, kind="stable")[:, :k]
                similar = np.take_along_axis(near, top, 1)
                for out, values in zip(found, (np.repeat(ids[part], top.shape[1]), ids[answers[top]].ravel(), similar.ravel())):
                    out.append(values[similar.ravel() >= -1])
        return pa.table({name: np.concatenate(values) for name, values in zip(("id", "other", "similarity"), found)})

    return compare


def _search(distinct: DataFrame, count: int, k: int, recall: float) -> DataFrame:
    """``id, other, similarity``: about the ``k`` most similar of ``count`` different vectors of one length for each of them."""
    sample = distinct.select("embedding").orderBy(F.xxhash64("id")).limit(SAMPLE).toArrow()
    centres = find_centres(_matrix(sample.column(0)), min(-(-count // CELL), MOST_CENTRES))
    kind = distinct.schema["embedding"].dataType.simpleString()
    probes = cells_to_search(distinct, centres, k, recall)
    placed = cut_lineage(distinct.mapInArrow(_cells(centres, probes), f"id long, embedding {kind}, cells array<int>"))
    asked = placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count(F.lit(1)).alias("questions"))
    sizes = placed.groupBy(F.col("cells")[0].alias("cell")).agg(F.count(F.lit(1)).alias("members")).join(asked, "cell")
    blocks = cut_lineage(sizes.select("cell", F.ceil(F.col("members") / BLOCK).alias("answering"), F.ceil(F.col("questions") / BLOCK).alias("asking")))

    def tiles(rows: DataFrame, asks: bool, own: str, facing: str) -> DataFrame:
        mine, other = F.pmod(F.xxhash64("id"), F.col(own)), F.explode(F.sequence(F.lit(0), F.col(facing) - 1))
        rows = rows.join(blocks, "cell").select("id", "embedding", "cell", mine.alias(own), other.alias(facing), F.lit(asks).alias("asks"))
        return rows.select("cell", "answering", "asking", "id", "embedding", "asks")

    answers = tiles(placed.select("id", "embedding", F.col("cells")[0].alias("cell")), False, "answering", "asking")
    questions = tiles(placed.select("id", "embedding", F.explode("cells").alias("cell")), True, "asking", "answering")
    found = answers.union(questions).groupBy("cell", "answering", "asking").applyInArrow(_best(k), "id long, other long, similarity double")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.col("similarity").desc(), "other"))
    return found.withColumn("place", place).where(F.col("place") <= k).drop("place")


def nearest_embeddings(vectors: DataFrame, k: int = 10, recall: float = RECALL) -> DataFrame:
    """``vec_id, place, neighbour_id, similarity``: the ``k`` most similar vectors of every usable one.

    Takes ``vec_id`` and ``embedding``. Similarity is the cosine; only vectors
    of equal length are compared, and ties go to the smaller id. About the
    share ``recall`` of the neighbours are true ones; in tables of up to
    :data:`CELL` vectors all are.
    """
    vectors = usable(vectors)
    # Of equal vectors only the smallest ids can be anybody's neighbours; Spark limits them before the shuffle.
    nth = F.row_number().over(Window.partitionBy(*PRINT).orderBy("vec_id"))
    firsts = vectors.withColumn("nth", nth).where(F.col("nth") <= k + 1)
    groups = cut_lineage(
        firsts.groupBy(*PRINT).agg(
            F.min("vec_id").alias("id"), F.min_by("embedding", "vec_id").alias("embedding"), F.sort_array(F.collect_list("vec_id")).alias("ids")
        )
    )
    own = groups.select("id", F.explode("ids").alias("neighbour_id"), F.lit(1.0).alias("similarity"))
    found = own
    for length, count in groups.groupBy(F.size("embedding")).count().collect():
        alike = groups.where(F.size("embedding") == length).select("id", "embedding")
        pairs = _search(alike, count, k, recall).join(groups.select(F.col("id").alias("other"), "ids"), "other")
        found = found.union(pairs.select("id", F.explode("ids").alias("neighbour_id"), "similarity"))
    order = F.struct((-F.col("similarity")).alias("less"), "neighbour_id")
    place = F.row_number().over(Window.partitionBy("id").orderBy(order))
    best = found.withColumn("nth", place).where(F.col("nth") <= k + 1).groupBy("id").agg(F.sort_array(F.collect_list(order)).alias("near"))
    # Stored, so that Spark can split the rows of one very common vector.
    near = cut_lineage(groups.select("id", *PRINT).join(best, "id").select(*PRINT, "near"))
    others = F.slice(F.filter("near", lambda n: n["neighbour_id"] != F.col("vec_id")), 1, k)
    return (
        vectors.select("vec_id", *PRINT)
        .join(near, PRINT)
        .select("vec_id", F.posexplode(others).alias("place", "other"))
        .select("vec_id", (F.col("place") + 1).alias("place"), F.col("other.neighbour_id").alias("neighbour_id"), (-F.col("other.less")).alias("similarity"))
    )
