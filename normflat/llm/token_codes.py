"""Token ids stored as directly addressable codes.

An id is split into chunks of eight bits. The lowest chunks of all ids form the
first level, the next chunks of those ids that have one form the second, and so
on. A bitmap beside each level marks the ids that go on, and a rank directory
counts its marks block by block. Any single id is therefore found with one short
count on each level, without decoding its neighbours, and frequent (low) ids
take a byte and a bit.

A token file is a Parquet folder. Each row holds the documents of one run of
ascending ``doc_id``: their ids, where each starts, and the codes of their
tokens as one self-contained byte string.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normflat.llm.batches import read_documents, text_chunks, with_id_range
from normflat.llm.bpe import read_vocabulary
from normflat.llm.words import cached_table, library_table
from normflat.session import scratch_path, ship_package

MAGIC = b"DAC1"
#: Bits of a bitmap counted by one entry of its rank directory.
BLOCK = 512


def encode_codes(ids: np.ndarray) -> bytes:
    """Encode unsigned 32-bit ids. Layout, little-endian: the magic, the number of
    levels, then for each level its number of chunks, the rank directory (32-bit
    marks before each block), the bitmap and the chunks."""
    rest, levels = np.asarray(ids, np.uint32), []
    while len(rest):
        more = rest > 0xFF
        bits = np.packbits(more, bitorder="little")
        bits = np.append(bits, np.zeros(-len(bits) % (BLOCK // 8), np.uint8))
        marks = np.bitwise_count(bits).reshape(-1, BLOCK // 8).sum(axis=1, dtype=np.int64)
        rank = np.concatenate([[0], np.cumsum(marks)[:-1]]).astype("<u4")
        levels.append(struct.pack("<Q", len(rest)) + rank.tobytes() + bits.tobytes() + (rest & 0xFF).astype(np.uint8).tobytes())
        rest = rest[more] >> 8
    return MAGIC + struct.pack("<I", len(levels)) + b"".join(levels)


class Codes:
    """Reads a byte string of :func:`encode_codes`."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a string of directly addressable codes")
        self.levels = []
        (count,), at = struct.unpack_from("<I", data, 4), 8
        for _ in range(count):
            (n,) = struct.unpack_from("<Q", data, at)
            blocks = -(-n // BLOCK)
            rank = np.frombuffer(data, "<u4", blocks, at + 8)
            bits = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + 8 + 4 * blocks)
            at += 8 + 4 * blocks + len(bits)
            self.levels.append((rank, bits, np.frombuffer(data, np.uint8, n, at)))
            at += n

    def __len__(self) -> int:
        return len(self.levels[0][2]) if self.levels else 0

    def __getitem__(self, place: int) -> int:
        """One id, found without decoding any other."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = 0
        for level, (rank, bits, chunks) in enumerate(self.levels):
            value |= int(chunks[place]) << (8 * level)
            if not bits[place >> 3] >> (place & 7) & 1:
                break
            block = place // BLOCK
            before = np.unpackbits(bits[block * BLOCK // 8:(place >> 3) + 1], bitorder="little")[:place % BLOCK]
            place = int(rank[block]) + int(before.sum())
        return value

    def all(self) -> np.ndarray:
        """All ids in order."""
        values = np.zeros(0, np.uint32)
        for _, bits, chunks in reversed(self.levels):
            own = chunks.astype(np.uint32)
            own[np.flatnonzero(np.unpackbits(bits, count=len(chunks), bitorder="little"))] |= values << np.uint32(8)
            values = own
        return values


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end_id: int = 0, row_tokens: int = 1 << 20) -> None:
    """Tokenize whole texts and write a token file in ascending ``doc_id`` order.

    A null text counts as empty, and every document ends with ``end_id``. Rows
    of equal ``doc_id`` stay, next to each other. A row of the file ends with the
    document that fills ``row_tokens``. Further columns are ignored.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, start = cached_table(library_table, shared.value), TaskContext.get().partitionId(), 0
        keys, ids, sizes = [], [], []

        def row() -> pa.RecordBatch:
            own = np.concatenate(sizes)
            names = pa.chunked_array(keys).combine_chunks()
            names = names.chunk(0) if isinstance(names, pa.ChunkedArray) else names
            whole = pa.array([0, len(own)], pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([start], pa.int64()), pa.ListArray.from_arrays(whole, names),
                 pa.ListArray.from_arrays(whole, pa.array(own, pa.int64())), pa.array([encode_codes(np.concatenate(ids))], pa.binary())],
                names=["part", "start", "doc_ids", "lengths", "codes"])

        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(1)):
                found, ends = table.encode_texts(data, offsets)
                keys.append(batch.column(0).slice(first, last - first))
                ids.append(np.insert(found, ends[1:], end_id))
                sizes.append(np.diff(ends) + 1)
                if sum(map(len, ids)) >= row_tokens:
                    yield row()
                    start += sum(map(len, ids))
                    keys, ids, sizes = [], [], []
        if keys:
            yield row()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = with_id_range(docs.select("doc_id", "text"), parts).repartitionById(parts, F.col("_part"))
    ordered.select("doc_id", "text").sortWithinPartitions("doc_id").mapInArrow(run, f"part int, start long, doc_ids array<{kind}>, lengths array<long>, codes binary").write.parquet(path)


def read_token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token file: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` per document.

    ``start`` counts the ids of all documents before. Each written part counts
    its own, so only one total per part passes through the driver.
    """
    ship_package(spark)
    file = spark.read.schema(_schema(spark, path)).parquet(path)
    totals = file.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n)).alias("n")).collect()
    base, at = {}, 0
    for r in sorted(totals, key=lambda r: r["part"]):
        base[r["part"]] = at
        at += r["n"]
    kind = file.schema["doc_ids"].dataType.elementType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                part, start, _, _, codes = (c[k] for c in batch.columns)
                sizes = batch.column(3).slice(k, 1).flatten().to_numpy()
                ends = np.concatenate([[0], np.cumsum(sizes)])
                view = memoryview(Codes(codes.as_py()).all().astype("<u4")).cast("B")
                crc = [zlib.crc32(view[4 * a:4 * z]) for a, z in zip(ends.tolist(), ends[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(2).slice(k, 1).flatten(), pa.array(base[part.as_py()] + start.as_py() + ends[:-1]), pa.array(sizes), pa.array(crc, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return file.select("part", "start", "doc_ids", "lengths", "codes").mapInArrow(
        run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def _schema(spark: SparkSession, path: str):
    return spark.read.parquet(path).schema


def document_token_file(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tokens of ``documents`` as a token file, and read every document back."""
    path = scratch_path(spark, "tokens")
    write_tokens(read_documents(spark, folder), read_vocabulary(), path)
    return read_token_digests(spark, path)
