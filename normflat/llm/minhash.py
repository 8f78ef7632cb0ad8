"""Document fingerprints by one-permutation MinHash with optimal densification.

Each shingle of five words is hashed once. The high bits of the hash choose one
of 256 bins, and a bin keeps its smallest hash. Empty bins borrow from filled ones
that a fixed sequence of hashes points to, so short texts compare without bias. A
fingerprint keeps four low-order bits per bin; as unequal bins agree by chance
once in sixteen times, the likeness corrects for that.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from normflat.llm.batches import CHUNK_BYTES, read_documents, with_id_range
from normflat.session import ship_package

BINS, BITS, WIDTH = 256, 4, 5
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_BASE = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class MinHasher:
    """Fingerprints of groups of texts; keeps its tables between groups."""

    def __init__(self):
        self._ups, self._downs = np.zeros(0, np.uint64), np.zeros(0, np.uint64)

    def _words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each word of texts laid end to end, and the first word of each text."""
        if len(data) >= len(self._ups):
            self._ups = _powers(_BASE, len(data))
            self._downs = _powers(pow(_BASE, -1, 1 << 64), len(data))
        data = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8)
        solid = (data != 32) & ((data < 9) | (data > 13))
        start, end = solid.copy(), solid.copy()
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        start[1:] &= ~solid[:-1] | first[1:-1]
        end[:-1] &= ~solid[1:] | first[1:-1]
        starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._ups[:len(data)])])
        return _mix((sums[ends] - sums[starts]) * self._downs[starts]), np.searchsorted(starts, offsets)

    def fingerprints(self, texts: list[bytes]) -> list[str]:
        """Hexadecimal fingerprints; a text without words has an empty one."""
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        words, first = self._words(np.frombuffer(b"".join(texts), np.uint8), offsets)
        count = np.diff(first)
        padded = np.append(words, np.zeros(WIDTH, np.uint64))
        # A text of fewer words than a shingle is one shorter shingle.
        shingles = np.where(count >= WIDTH, count - WIDTH + 1, np.minimum(count, 1))
        doc = np.repeat(np.arange(len(texts)), shingles)
        at = np.repeat(first[:-1] - (np.cumsum(shingles) - shingles), shingles) + np.arange(len(doc))
        size = np.minimum(count, WIDTH)[doc]
        hashes = np.zeros(len(at), np.uint64)
        for k in range(WIDTH):
            hashes = _mix(hashes + np.uint64(k + 1)) + np.where(size > k, padded[at + k], np.uint64(0))
        hashes = _mix(hashes)
        bins = np.full(len(texts) * BINS, _EMPTY)
        np.minimum.at(bins, doc * BINS + (hashes >> np.uint64(56)).astype(np.int64), hashes & np.uint64((1 << 56) - 1))
        bins = bins.reshape(-1, BINS)
        rows = np.flatnonzero(count)
        bins[rows] = _densify(bins[rows])
        low = (_mix(bins) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
        packed = low[:, ::2] << 4 | low[:, 1::2]
        return [p.tobytes().hex() if n else "" for p, n in zip(packed, count.tolist())]


def _densify(bins: np.ndarray) -> np.ndarray:
    out, filled = bins.copy(), bins != _EMPTY
    row, slot = np.nonzero(~filled)
    turn = 0
    while len(row):
        turn += 1
        donor = (_mix(slot.astype(np.uint64) + np.uint64(turn << 16)) >> np.uint64(56)).astype(np.int64)
        has = filled[row, donor]
        out[row[has], slot[has]] = bins[row[has], donor[has]]
        row, slot = row[~has], slot[~has]
    return out


def likeness(left: str, right: str) -> float:
    """Estimated share of common shingles, from 0 to 1; texts without words are alike."""
    if not left or not right:
        return float(left == right)
    a, b = np.frombuffer(bytes.fromhex(left), np.uint8), np.frombuffer(bytes.fromhex(right), np.uint8)
    differ = a ^ b
    same = (np.count_nonzero(differ < 16) + np.count_nonzero(differ & 15 == 0)) / BINS
    chance = 1 / (1 << BITS)
    return max(0.0, (same - chance) / (1 - chance))


def with_next(docs: DataFrame, parts: int | None = None) -> DataFrame:
    """Deal documents into ranges of ``doc_id``, each followed by the one after it.

    Returns ``doc_id``, ``text``, ``_part`` and ``_own``, by descending ``doc_id``
    within each part. The last row of a part is not its own (``_own`` false): it
    is the first of the next part, or the very first after the very last. Thus
    each task sees every neighbour, and a text is moved once.
    """
    parts = parts or int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    docs = with_id_range(docs.select("doc_id", "text"), parts).withColumn("_order", F.coalesce("doc_id", F.lit(-(1 << 63))))
    ids = docs.select("_order", "_part")
    heads = ids.groupBy("_part").agg(F.max("_order").alias("_head"))  # one row per part
    around, every = Window.orderBy("_part"), Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("_part", "_head", F.coalesce(F.lead("_part").over(around), F.first("_part").over(every)).alias("_before"))
    rows = docs.join(F.broadcast(heads), "_part").withColumn("_is_head", F.col("_order") == F.col("_head"))
    own = F.struct(F.col("_part").alias("_part"), F.lit(True).alias("_own"))
    copy = F.struct(F.col("_before").alias("_part"), F.lit(False).alias("_own"))
    rows = rows.select("doc_id", "text", "_order", F.explode(F.when(F.col("_is_head"), F.array(own, copy)).otherwise(F.array(own))).alias("_to"))
    rows = rows.select("doc_id", "text", "_order", "_to.*").repartitionById(parts, F.col("_part"))
    return rows.sortWithinPartitions("_part", F.desc("_own"), F.desc("_order"), F.desc_nulls_last("doc_id")).select("doc_id", "text", "_part", "_own")


def edit_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every whole text, and the text after an edit by its neighbour.

    The edit replaces the last third of the code points by the first as many of
    the next document in descending ``doc_id`` order (the first after the last).
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. A null text counts
    as empty. A single document is its own neighbour. Further columns are ignored.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = MinHasher(), [], 0

        def flush() -> Iterator[pa.RecordBatch]:
            """Finish all held rows but the last, whose neighbour is still to come."""
            edited = []
            for (_, _, text, _), (_, _, after, _) in zip(held, held[1:]):
                cut = len(text) // 3
                edited.append((text[:len(text) - cut] + after[:cut]).encode())
            own = hasher.fingerprints([row[2].encode() for row in held])
            changed = hasher.fingerprints(edited)
            rows = [(a[0], len(a[2]), hashlib.sha256(e).hexdigest(), p, q, likeness(p, q), likeness(p, r))
                    for a, b, e, p, q, r in zip(held, held[1:], edited, own, changed, own[1:]) if a[3] and a[1] == b[1]]
            if rows:
                types = [pa.int64() if kind.typeName() == "long" else None, pa.int64(), None, None, None, pa.float64(), pa.float64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        for batch in batches:
            for doc, text, part, own in zip(*(c for c in batch.columns)):
                text = text.as_py() or ""
                held.append((doc.as_py(), part.as_py(), text, own.as_py()))
                size += len(text)
                if size >= CHUNK_BYTES or len(held) > 2000:
                    yield from flush()
                    held, size = held[-1:], len(text)
        yield from flush()

    return with_next(docs).mapInArrow(
        run, f"doc_id {kind.simpleString()}, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
             "near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each text of ``documents`` and of its edited form."""
    return edit_fingerprints(read_documents(spark, folder))
