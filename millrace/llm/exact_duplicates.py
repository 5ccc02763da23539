"""Exact duplicates by merging sorted runs of text digests in a tree.

Every task sorts the digests of its documents into runs in which each text
occurs once, with its best identifier and its number of copies. The runs are
then exchanged in binomial rounds: in every round each run is cut into
:data:`FAN` slices by the next digit of the digest, each node merges the slices
that its partners send it, and copies that meet become one entry. Halfway down
the tree a node has seen the square root of all runs; after the last round every
text is in one place. A text that fills a third of the corpus arrives as a few
entries a round, and no node ever holds more than its share of different texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.fingerprints import Texts, text_chunks
from millrace.llm.storage import free_name, read_table, stored

# Partners per exchange, and entries in a run.
FAN = 8
RUN_ENTRIES = 1 << 17
TEXT = ["digest", "n_bytes"]


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_chunks(batches, "text"):
        texts = Texts(batch.column("text"), lower=True)
        bounds = texts.bounds.tolist()
        digests = [hashlib.sha256(texts.data[a:b]).digest() for a, b in zip(bounds, bounds[1:])]
        columns = [batch.column("doc_id"), pa.array(digests, pa.binary()), pa.array(np.diff(texts.bounds))]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", *TEXT])


def _merged(entries: pa.Table, order: str) -> pa.Table:
    """One entry per text, sorted: its first identifier in ``order`` and all of its copies."""
    entries = entries.sort_by([("digest", "ascending"), ("n_bytes", "ascending"), ("doc_id", order)]).combine_chunks()
    fresh = np.ones(len(entries), bool)
    for name in TEXT:
        column = entries.column(name)
        same = pc.equal(column[1:], column[:-1]).to_numpy()
        fresh[1:] = ~same if name == TEXT[0] else fresh[1:] | ~same
    firsts = np.flatnonzero(fresh)
    copies = np.add.reduceat(entries.column("copies").to_numpy(), firsts) if len(firsts) else np.zeros(0, np.int64)
    entries = entries.take(pa.array(firsts))
    return entries.set_column(entries.schema.get_field_index("copies"), "copies", pa.array(copies))


def _sent(entries: pa.Table, node: int, level: int) -> pa.Table:
    """Entries with the node that gets them: digit ``level`` of its number comes from the digest."""
    heads = np.array([int.from_bytes(d[:8], "big") for d in entries.column("digest").to_pylist()], np.uint64)
    step = FAN**level
    digit = (heads // np.uint64(step) % np.uint64(FAN)).astype(np.int64)
    return entries.append_column("node", pa.array(node + (digit - node // step % FAN) * step))


def _first_runs(order: str, nodes: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Runs start at scattered nodes, so many short ones spread evenly.
        node, waiting, size = TaskContext.get().partitionId() * 7919 % nodes, [], 0
        for batch in batches:
            waiting.append(batch)
            size += len(batch)
            if size >= RUN_ENTRIES:
                yield from run(waiting, node)
                node, waiting, size = (node + 1) % nodes, [], 0
        if size:
            yield from run(waiting, node)

    def run(batches: list[pa.RecordBatch], node: int) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        table = table.append_column("copies", pa.array(np.ones(len(table), np.int64)))
        yield from _sent(_merged(table, order), node, 0).to_batches()

    return rows


def _exchanged(order: str, level: int, last: bool):
    def merge(key: tuple, entries: pa.Table) -> pa.Table:
        merged = _merged(entries.drop_columns("node"), order)
        node = key[0].as_py()
        return merged.append_column("node", pa.array(np.full(len(merged), node))) if last else _sent(merged, node, level + 1)

    return merge


def exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """The document that stays for each text, A-Z counting as a-z.

    Takes ``doc_id`` and ``text`` and returns one row per row: ``doc_id``,
    ``keep_id`` (the ``smallest`` or ``largest`` id with the text),
    ``group_size`` (rows with the text), ``kept`` and ``text_sha256`` of the
    lower-cased text. Texts are equal if this digest and their lengths agree.
    NULL text is empty. Repeated rows of the kept id are all kept. A row
    without an id stays only if no other has its text.
    """
    order = {"smallest": "ascending", "largest": "descending"}[keep]
    documents = documents.select("doc_id", "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    digests = stored(documents.mapInArrow(_digests, f"doc_id {kind}, digest binary, n_bytes long"), "text-digests")
    rounds, held = 1, digests.count() // RUN_ENTRIES
    while FAN**rounds < held:
        rounds += 1
    schema = f"doc_id {kind}, digest binary, n_bytes long, copies long, node long"
    runs = digests.mapInArrow(_first_runs(order, FAN**rounds), schema)
    for level in range(rounds):
        runs = runs.groupBy("node").applyInArrow(_exchanged(order, level, level == rounds - 1), schema)
    groups = stored(runs.where("copies > 1").select(*TEXT, F.col("doc_id").alias("keep_id"), "copies"), "equal-texts")
    return digests.join(groups, TEXT, "left").select(
        "doc_id",
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).alias("group_size"),
        (F.col("copies").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(documents: DataFrame, keep: str = "smallest") -> DataFrame:
    """The documents, same columns, without those whose text a kept one has. Rows without an id stay."""
    name = free_name(documents, "copy_id")
    found = exact_duplicates(documents, keep).where("not kept").select(F.col("doc_id").alias(name)).distinct()
    return documents.join(found, documents["doc_id"] == found[name], "left_anti")


def exact_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each text stays, the one with the largest id."""
    return exact_duplicates(read_table(spark, folder, "documents"), "largest")
