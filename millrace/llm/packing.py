"""Packing of tokenized documents into sequences of a fixed length.

Documents longer than a sequence are cut; every whole piece fills a sequence.
The rest is shuffled and dealt out to islands of some thousand pieces, so that
each has lengths from the whole corpus, however it is stored. Each island runs a
grouping genetic algorithm, and between its epochs the best-filled sequences
travel: as lists of lengths, which other islands rebuild from their own pieces.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.fingerprints import NOT_SPACE, Texts, byte_class, text_chunks
from millrace.llm.grouping_genetic import evolve
from millrace.llm.storage import read_table, stored

SEQUENCE = 2048
ISLAND = 4096
MIGRATIONS = 2
# A task packs one island where that takes no more than so many tasks, and several, up to so many, beyond.
SINGLE_ISLAND_TASKS = 4096
ISLANDS_PER_TASK = 64
# Islands that exchange sequences at a time, on average, and how many each sends.
NEIGHBOURS = 8
ELITE = 32
# Word parts whose tokens a task remembers.
REMEMBERED = 500_000

DIGITS = byte_class(b"0123456789")
LETTERS = byte_class(bytes([*range(0x41, 0x5B), *range(0x61, 0x7B)]))
# ASCII punctuation but the apostrophe, which may belong to the letters behind it.
MARKS = byte_class(bytes(c for c in range(0x21, 0x7F) if not chr(c).isalnum() and c != 0x27))


def _part_starts(data: np.ndarray) -> np.ndarray:
    """Bytes where the tokenizer surely begins anew: between letters, digits and punctuation.

    Besides ASCII letters it knows the accented ones of Latin-1, two bytes each
    in UTF-8 (0xC3 and another; 0x97 and 0xB7 there are arithmetic signs).
    """
    accented = np.zeros(len(data), bool)
    accented[:-1] = (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    begins, ends = LETTERS[data] | accented, LETTERS[data]
    ends[1:] |= accented[:-1]
    digits, marks = DIGITS[data], MARKS[data]
    starts = np.zeros(len(data), bool)
    starts[1:] = (
        (ends[:-1] & (marks | digits)[1:]) | (marks[:-1] & (begins | digits)[1:]) | (digits[:-1] & (begins | digits | marks)[1:])
    )
    return starts


class WordTokens:
    """Token ids of texts, with every distinct part of a word tokenized once.

    The tokenizer lower-cases text and never joins it across white space, nor
    across letters, digits and punctuation. So a text's ids are those of its
    parts in a row. Text that spells out a special token is tokenized whole.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [token.content.lower().encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.known, self.slots = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        # The first slot ends a document: token 0.
        self.ids, self.ends = np.zeros(1, np.uint32), np.array([0, 1])

    def _add(self, prints: np.ndarray, parts: list[str]) -> None:
        # One call for all parts: an encoding object for each of them would cost more than its tokens.
        found = self.tokenizer.encode(parts, is_pretokenized=True, add_special_tokens=False)
        sizes = np.bincount(np.array(found.word_ids, np.int64), minlength=len(parts))
        slots = np.arange(len(parts)) + len(self.ends) - 1
        self.ends = np.concatenate((self.ends, self.ends[-1] + np.cumsum(sizes)))
        self.ids = np.concatenate((self.ids, np.array(found.ids, np.uint32)))
        known = np.concatenate((self.known, prints))
        order = np.argsort(known, kind="stable")
        self.known, self.slots = known[order], np.concatenate((self.slots, slots))[order]

    def __call__(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, each text's followed by a 0, and where each text begins."""
        texts = Texts(column, lower=True)
        data = texts.data.tobytes()
        if any(token in data for token in self.special):
            whole = self.tokenizer.encode_batch([text or "" for text in column.to_pylist()], add_special_tokens=False)
            ids = [np.array([*encoding.ids, 0], np.uint32) for encoding in whole]
            return np.concatenate(ids), np.concatenate(([0], np.cumsum([len(part) for part in ids])))
        starts, ends, bounds = texts.spans(NOT_SPACE, _part_starts(texts.data))
        prints, first, part = np.unique(texts.hasher()(starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED:
            self._forget()
        new = ~np.isin(prints, self.known, assume_unique=True)
        if new.any():
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._add(prints[new], [data[a:b].decode() for a, b in spans])
        slots = np.insert(self.slots[np.searchsorted(self.known, prints)][part], bounds[1:], 0)
        sizes = np.diff(self.ends)[slots]
        stops = np.cumsum(sizes)
        ids = self.ids[np.arange(stops[-1]) + np.repeat(self.ends[slots] - (stops - sizes), sizes)]
        return ids, np.concatenate(([0], stops[bounds[1:] + np.arange(len(texts))]))


def _pieces(tokenizer: str, length: int, with_ids: bool):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = WordTokens(tokenizer)
        for batch in text_chunks(batches, "text"):
            ids, bounds = tokens(batch.column("text"))
            sizes = np.diff(bounds)
            count = -(-sizes // length)
            row = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * length
            size = np.minimum(sizes[row] - start, length)
            at = bounds[row] + start
            data = ids.astype("<u4").tobytes()
            sums = [zlib.crc32(data[4 * a : 4 * (a + n)]) for a, n in zip(at.tolist(), size.tolist())]
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(row)),
                "piece": pa.array(piece.astype(np.int32)),
                "start": pa.array(start),
                "length": pa.array(size),
                "ids_crc32": pa.array(sums, pa.int64()),
            }
            if with_ids:
                columns["ids"] = pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)).astype(np.int32)), pa.array(ids.view(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)

    return rows


def token_pieces(documents: DataFrame, tokenizer: str, length: int = SEQUENCE, with_ids: bool = False) -> DataFrame:
    """Tokenize ``text`` and cut what is longer than ``length``.

    ``tokenizer`` is a vocabulary file that every executor can read. Each
    document ends with token 0; a NULL or empty text is that token alone.
    Returns ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if
    asked for, the ``ids``.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select("doc_id", "text").mapInArrow(_pieces(tokenizer, length, with_ids), schema)


def _numbers(bins: list[list[int]], n: int) -> list[int]:
    numbers = [0] * n
    for number, group in enumerate(bins):
        for item in group:
            numbers[item] = number
    return numbers


def _island(number: int, items: pa.Array, bins: list[list[int]], capacity: int, types: pa.Schema) -> pa.RecordBatch:
    sizes = items.field("length").to_pylist()
    fullest = sorted(bins, key=lambda group: -sum(sizes[i] for i in group))[:ELITE]
    elite = [sorted((sizes[i] for i in group), reverse=True) for group in fullest]
    lists = pa.ListArray.from_arrays(pa.array([0, len(items)], pa.int32()), items)
    values = [pa.array([number]), lists, pa.array([_numbers(bins, len(items))]), pa.array([elite])]
    return pa.RecordBatch.from_arrays([value.cast(field.type) for value, field in zip(values, types)], schema=types)


def _island_types(items: pa.DataType) -> pa.Schema:
    whole = pa.int64()
    return pa.schema(
        [("island", whole), ("items", pa.list_(items)), ("bins", pa.list_(whole)), ("elite", pa.list_(pa.list_(whole)))]
    )


def _settle(capacity: int):
    """Deal the pieces of a partition out to islands and pack each for the first time."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, waiting = TaskContext.get().partitionId() << 24, None

        def island(items: pa.Array) -> pa.RecordBatch:
            bins = evolve(items.field("length").to_pylist(), capacity, None, [], number)
            return _island(number, items, bins, capacity, _island_types(items.type))

        for batch in batches:
            items = batch.to_struct_array()
            waiting = items if waiting is None else pa.concat_arrays([waiting, items])
            while len(waiting) >= 2 * ISLAND:  # so the last island is no small rest
                yield island(waiting[:ISLAND].take(pa.array(range(ISLAND))))
                waiting, number = waiting[ISLAND:], number + 1
        if waiting is not None and len(waiting):
            yield island(waiting.take(pa.array(range(len(waiting)))))

    return rows


def _epoch(capacity: int, epoch: int):
    """Go on from the best packing of each island, with its neighbours' fullest sequences."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                number = batch.column("island")[row].as_py()
                items = batch.column("items")[row].values
                items = items.take(pa.array(range(len(items))))
                bins: list[list[int]] = []
                for item, place in enumerate(batch.column("bins")[row].as_py()):
                    bins.extend([] for _ in range(place + 1 - len(bins)))
                    bins[place].append(item)
                patterns = [pattern for sent in batch.column("sent")[row].as_py() for pattern in sent]
                bins = evolve(items.field("length").to_pylist(), capacity, bins, patterns, number + epoch)
                yield _island(number, items, bins, capacity, _island_types(items.type))

    return rows


def pack(pieces: DataFrame, capacity: int = SEQUENCE) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``capacity`` tokens.

    Pieces of one sequence follow each other without gaps from offset 0.
    """
    whole = pieces.where(F.col("length") >= capacity).select(
        *pieces.columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rest = pieces.where(F.col("length") < capacity)
    items = rest.schema.simpleString()
    schema = f"island long, items array<{items}>, bins array<long>, elite array<array<long>>"
    needed = rest.count() // ISLAND + 1
    tasks = max(min(needed, SINGLE_ISLAND_TASKS), needed // ISLANDS_PER_TASK)
    mixed = rest.repartition(tasks, *pieces.columns)
    islands = stored(mixed.mapInArrow(_settle(capacity), schema), "islands")
    groups = islands.count() // NEIGHBOURS + 1
    for epoch in range(1, MIGRATIONS + 1):
        near = F.pmod(F.xxhash64("island", F.lit(epoch)), F.lit(groups)).alias("near")
        sent = islands.select(near, "elite").groupBy("near").agg(F.collect_list("elite").alias("sent"))
        moved = islands.select("*", near).join(sent, "near").select("island", "items", "bins", "sent")
        islands = stored(moved.mapInArrow(_epoch(capacity, epoch), schema), "islands")
    packed = islands.select("island", F.explode(F.arrays_zip("items", "bins")).alias("at"))
    packed = packed.select("at.items.*", (F.col("island") * 8192 + F.col("at.bins")).alias("sequence_id"))
    # A sequence has at most ``capacity`` pieces, so this window stays small.
    placed = packed.groupBy("sequence_id").agg(F.collect_list(F.struct(*pieces.columns)).alias("members"))
    before = F.aggregate(
        F.slice("members", 1, F.col("place")), F.lit(0).cast("long"), lambda total, member: total + member["length"]
    )
    placed = placed.select("sequence_id", "members", F.posexplode("members").alias("place", "member"))
    return whole.union(placed.select("member.*", "sequence_id", before.alias("offset")))


def packed_sequences(documents: DataFrame, tokenizer: str, length: int = SEQUENCE) -> DataFrame:
    """The packed training sequences themselves: ``sequence_id`` and its token ``ids``."""
    pieces = stored(token_pieces(documents, tokenizer, length, with_ids=True).distinct(), "token-ids")
    places = pack(pieces.drop("ids"), length)
    members = places.join(pieces.select("doc_id", "piece", "ids_crc32", "ids"), ["doc_id", "piece", "ids_crc32"])
    ordered = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return members.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda member: member["ids"])).alias("ids"))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(documents: DataFrame, tokenizer: str | None = None, length: int = SEQUENCE) -> DataFrame:
    """Tokenize and pack documents; one row per piece with its place in a sequence."""
    return pack(stored(token_pieces(documents, tokenizer or default_tokenizer(), length), "token-pieces"), length)


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
