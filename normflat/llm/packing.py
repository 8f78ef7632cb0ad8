"""Best-fit packing of documents into training sequences of a fixed length.

Packing runs as a tree. Pieces are dealt evenly to as few tasks as can hold them, so
each task sees all kinds of lengths. It packs them best-fit (largest first, each into
the fullest sequence that still has room) and closes the sequences that are nearly
full. The others become items themselves: they move to fewer tasks, where best-fit
joins them again, until one task has seen all that are left. Each round is written
before the next reads it, so a lost executor repeats one task and never renames a
sequence.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normflat.llm.batches import read_documents, text_chunks
from normflat.llm.bpe import read_vocabulary
from normflat.llm.words import cached_table, library_table
from normflat.session import materialize, ship_package

#: Items that one task packs at once. An item is a row number and a length, some 20 bytes.
TASK_ITEMS = 500_000
#: Sequences that a task hands on at a time, as their members may carry ids.
SLICE = 500


def cut_lengths(length: int, capacity: int) -> list[int]:
    """Piece lengths of a document: full pieces, with what is left over in front."""
    full, rest = divmod(length, capacity)
    return [rest] * (rest > 0) + [capacity] * full


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those over ``capacity``.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (ids of the document before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian 32-bit integers)
    and ``ids``. A null or empty text is one piece of one id.
    Repeated rows are packed each; further columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = cached_table(library_table, shared.value)
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                ids, ends = table.encode_texts(data, offsets)
                ids = np.insert(ids, ends[1:], end_id).astype("<u4")
                ends = ends + np.arange(len(ends))
                rows, piece, start, length = [], [], [], []
                for row, size in enumerate(np.diff(ends).tolist()):
                    at = 0
                    for k, n in enumerate(cut_lengths(size, capacity)):
                        rows.append(row)
                        piece.append(k)
                        start.append(at)
                        length.append(n)
                        at += n
                begin = ends[rows] + np.array(start, np.int64)
                view = memoryview(ids).cast("B")
                crc = [zlib.crc32(view[4 * a:4 * (a + n)]) for a, n in zip(begin.tolist(), length)]
                columns = [batch.column(0).slice(first, last - first).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                           pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64()),
                           # The pieces of a text follow each other, so their ids are cut in place.
                           pa.ListArray.from_arrays(pa.array(np.append(begin, len(ids)), pa.int32()), pa.array(ids.astype(np.int32)))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids array<int>")


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest first, into the fullest bin with room.

    Bins are kept by their free space, and one bit for each space that some
    bin has finds the smallest that suffices.
    """
    bins = np.empty(len(sizes), np.int64)
    by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = count = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fits = spaces >> size
        if fits:
            space = size + (fits & -fits).bit_length() - 1
            found = by_space[space].pop()
            if not by_space[space]:
                spaces ^= 1 << space
        else:
            space, found = capacity, count
            count += 1
        bins[item] = found
        space -= size
        if space:
            by_space[space].append(found)
            spaces |= 1 << space
    return bins


def _pack_round(items: DataFrame, capacity: int, slack: int, level: int) -> DataFrame:
    """Pack ``(filled, members)`` rows within each partition."""

    def pack(table: pa.Table, label: int) -> Iterator[pa.RecordBatch]:
        sizes = table.column("filled").to_numpy()
        bins = best_fit(sizes, capacity)
        order = np.argsort(bins, kind="stable")
        members = table.column("members").combine_chunks()
        members = members.chunk(0) if isinstance(members, pa.ChunkedArray) else members
        filled = np.bincount(bins, weights=sizes).astype(np.int64)
        last = np.searchsorted(bins[order], np.arange(len(filled)), side="right")
        for a in range(0, len(filled), SLICE):
            z = min(a + SLICE, len(filled))
            low = int(last[a - 1]) if a else 0
            part = members.take(pa.array(order[low:last[z - 1]]))
            ends = np.concatenate([[0], np.cumsum(part.value_lengths().to_numpy(zero_copy_only=False))])
            cuts = ends[np.concatenate([[0], last[a:z] - low])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(label + np.arange(a, z), pa.int64()), pa.array(filled[a:z]), pa.array(filled[a:z] >= capacity - slack),
                 pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), part.flatten())], names=["sequence_id", "filled", "closed", "members"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if held:
            yield from pack(pa.Table.from_batches(held), (level << 56) | (TaskContext.get().partitionId() << 32))

    members = items.schema["members"].dataType.simpleString()
    return items.select("filled", "members").mapInArrow(run, f"sequence_id long, filled long, closed boolean, members {members}")


def pack(pieces: DataFrame, capacity: int = 2048, slack: int = 4, fan_in: int = 8, task_items: int = TASK_ITEMS) -> DataFrame:
    """Put pieces into as few sequences of at most ``capacity`` as best-fit finds.

    ``pieces`` needs a ``length`` from 1 to ``capacity``; its other columns are carried
    along and should be small, as ``task_items`` rows meet in one task. Returns one row
    per sequence: ``sequence_id``, ``filled`` and ``members``, the pieces in order.
    Sequences with at most ``slack`` free places, or without room for any other, are
    closed at once; ``fan_in`` tasks' open ones meet in one task of the next round. No
    pieces give no sequences.
    """
    items = materialize(pieces.select(F.col("length").alias("filled"), F.array(F.struct(*pieces.columns)).alias("members")), "items")
    closed, level, left = [], 0, items.count()
    tasks = max(1, -(-left // task_items))
    while True:
        done, before = materialize(_pack_round(items.repartition(tasks), capacity, slack, level), "packing"), left
        open_ = done.where(~F.col("closed"))
        least = open_.agg(F.min("filled")).first()[0]
        room = ~F.col("closed") & (F.col("filled") <= capacity - (least or capacity))
        left = done.where(room).count()
        if tasks == 1 or not left or left == before:
            closed.append(done)
            break
        closed.append(done.where(~room))
        items, level = done.where(room), level + 1
        tasks = max(1, min(-(-tasks // fan_in), tasks - 1), -(-left // task_items))
    out = closed[0]
    for more in closed[1:]:
        out = out.unionByName(more)
    return out.drop("closed")


def placements(sequences: DataFrame) -> DataFrame:
    """One row per piece: its own columns, ``sequence_id`` and its ``offset`` there."""
    before = F.aggregate(F.slice("_lengths", 1, F.col("_at")), F.lit(0).cast("long"), lambda total, n: total + n)
    rows = sequences.select("sequence_id", F.col("members.length").alias("_lengths"), F.posexplode("members").alias("_at", "_piece"))
    return rows.select("_piece.*", "sequence_id", before.alias("offset"))


def packed_tokens(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Every piece of the texts with its ``ids`` and its place in a sequence.

    The pieces are written first. Only their lengths go through the packing
    rounds, and the ids join the places at the end, so no task holds the tokens
    of many sequences. Null, empty and repeated texts are as in
    :func:`token_pieces`.
    """
    pieces = materialize(token_pieces(docs, vocabulary, capacity).withColumn("_row", F.monotonically_increasing_id()), "pieces")
    places = placements(pack(pieces.select("_row", "length"), capacity)).drop("length")
    return pieces.join(places, "_row").drop("_row")


def with_digests(packed: DataFrame) -> DataFrame:
    """Replace the ``ids`` of packed pieces by ``length`` and ``ids_crc32``, both taken from these ids."""
    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *own, sequence, offset, ids = batch.columns
            sizes = ids.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(sizes)]).tolist()
            view = memoryview(np.ascontiguousarray(ids.flatten().to_numpy().astype("<u4"))).cast("B")
            crc = [zlib.crc32(view[4 * a:4 * z]) for a, z in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*own, pa.array(sizes), pa.array(crc, pa.int64()), sequence, offset], names=names)

    kind = packed.schema["doc_id"].dataType.simpleString()
    return packed.select("doc_id", "piece", "start", "sequence_id", "offset", "ids").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each text of ``documents`` lies in sequences of 2048 tokens."""
    return with_digests(packed_tokens(read_documents(spark, folder), read_vocabulary()))
