"""Exact search for the largest inner products through a pivot-distance index.

With one more coordinate that gives all vectors the same length, the largest inner
product is the smallest distance. Each vector is keyed by its nearest pivot and its
distance from it, and sorted by both into rings. A query first searches the rings of
its own pivot. Its worst score so far then rules out every ring whose distances the
triangle inequality puts out of reach, and only the others are searched. Rings are dealt
over slices, and each slice gets all queries, which are few beside the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from normflat.session import materialize, ship_package

#: Pivots grow with the square root of the table, between these bounds.
FEWEST_PIVOTS, MOST_PIVOTS = 32, 1024
#: Vectors per ring and queries searched together, at most.
RING_ROWS, QUERY_ROWS = 8192, 2048
#: Queries that one task holds, about.
TASK_QUERIES = 1 << 17
#: Stands for no bound: below every score.
_NONE = -(1 << 63)
_HIT = "query_id long, vec_id long, score long"


def scaled_vectors(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and the whole-number vector ``v`` = floor(scale * x) of usable rows.

    Vectors that are null, or hold a null or non-finite component, are left out. Of rows
    that share a ``vec_id``, the one with the least vector stays.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(~bad)
    rows = rows.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("v"))
    return rows.groupBy("vec_id").agg(F.min("v").alias("v"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """List column as a matrix; shorter vectors end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


class _Index:
    """What every task needs to know about the index."""

    def __init__(self, width: int, longest: float, pivots: np.ndarray):
        self.width, self.longest = width, longest  # longest: largest squared length
        # No partial sum of an inner product exceeds the product of both lengths, so it is exact in these types.
        self.kind = np.float32 if longest < 2**24 else np.float64 if longest < 2**52 else np.int64
        self.stored = np.int16 if longest < 2**30 else np.int64
        self.pivots = self._lifted(pivots)

    def _lifted(self, v: np.ndarray) -> np.ndarray:
        v = v.astype(np.float64)
        return np.column_stack([v, np.sqrt(np.maximum(0, self.longest - (v * v).sum(axis=1)))])

    def distances(self, v: np.ndarray, query: bool = False) -> np.ndarray:
        """Distances from all pivots. A query's extra coordinate is zero."""
        v = np.column_stack([v.astype(np.float64), np.zeros(len(v))]) if query else self._lifted(v)
        square = (v * v).sum(axis=1)[:, None] + (self.pivots**2).sum(axis=1) - 2 * v @ self.pivots.T
        return np.sqrt(np.maximum(0, square))

    def scores(self, queries: np.ndarray, v: np.ndarray) -> np.ndarray:
        return queries.astype(self.kind) @ v.astype(self.kind).T

    def reach(self, queries: np.ndarray, worst: np.ndarray, cell: int, low: float, high: float) -> np.ndarray:
        """Whether a ring around pivot ``cell`` can hold a score of at least ``worst``, for each query."""
        q, pivot = queries.astype(np.float64), self.pivots[cell]
        square = (q * q).sum(axis=1)
        far = np.sqrt(np.maximum(0, square + (pivot * pivot).sum() - 2 * q @ pivot[:-1]))
        gap = np.maximum(0, np.maximum(low - far, far - high) - 1e-3)
        return (square + self.longest - gap * gap) / 2 + 1 >= worst


class _Best:
    """The best ``k`` partners found so far for each of a group of queries."""

    def __init__(self, ids: np.ndarray, queries: np.ndarray, worst: np.ndarray, k: int):
        self.ids, self.queries, self.worst, self.k = ids, queries, worst.copy(), k
        self.row, self.found, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in the scores of vectors ``ids`` for the queries at ``rows``; ties go to the smaller id."""
        some = np.flatnonzero(scores.max(axis=1) >= self.worst[rows].astype(scores.dtype))
        if not len(some):
            return
        at, column = np.nonzero(scores[some] >= self.worst[rows[some]].astype(scores.dtype)[:, None])
        row, found, score = rows[some][at], ids[column], scores[some[at], column].astype(np.int64)
        other = found != self.ids[row]
        row, found, score = (np.concatenate([old, new[other]]) for old, new in ((self.row, row), (self.found, found), (self.score, score)))
        order = np.lexsort((found, -score, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = order[place < self.k]
        full = order[place == self.k - 1]
        self.worst[row[place == self.k - 1]] = score[full]
        self.row, self.found, self.score = row[place < self.k], found[kept], score[kept]

    def hits(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[self.row], self.found, self.score)], names=["query_id", "vec_id", "score"])


def _bytes(*arrays: np.ndarray) -> list[bytes]:
    return [np.ascontiguousarray(a).tobytes() for a in arrays]


def _rings(keyed: DataFrame, index: _Index, rows: int) -> DataFrame:
    """Cut vectors sorted by pivot and distance into rings of at most ``rows``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        label, made, held = TaskContext.get().partitionId() << 32, 0, None
        for batch in [*batches, None]:
            if batch is not None:
                part = (batch.column(0).to_numpy(), _matrix(batch.column(1), index.width), batch.column(2).to_numpy(), batch.column(3).to_numpy())
                held = part if held is None else tuple(np.concatenate(x) for x in zip(held, part))
            while held is not None and len(held[0]):
                size = int(np.searchsorted(held[2], held[2][0], side="right"))
                if size < rows and size == len(held[0]) and batch is not None:
                    break
                ids, v, cell, far = (x[:min(size, rows)] for x in held)
                held = tuple(x[len(ids):] for x in held)
                order = np.argsort(ids, kind="stable")
                yield pa.RecordBatch.from_arrays(
                    [pa.array([label + made]), pa.array([cell[0]], pa.int32()), pa.array([far.min()]), pa.array([far.max()]), *[pa.array([x]) for x in _bytes(ids[order], v[order].astype(index.stored))]],
                    names=["ring", "cell", "low", "high", "ids", "vectors"])
                made += 1

    ordered = keyed.repartitionByRange("cell", "far", "vec_id").sortWithinPartitions("cell", "far", "vec_id")
    return ordered.mapInArrow(run, "ring long, cell int, low double, high double, ids binary, vectors binary")


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest inner products of each query with all vectors but its own.

    Both tables have ``vec_id`` and a whole-number vector ``v``. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller ``vec_id``, and a query with fewer partners gets all. Vectors of
    other lengths are compared over their common components.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    square = F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x.cast("double"))
    vectors, queries = materialize(vectors, "vectors"), materialize(queries, "queries")
    total, width, longest = vectors.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(square)).first()
    asked = queries.agg(F.max(F.size("v")), F.max(square)).first()
    if not total or asked[0] is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(1, width, asked[0])
    pivots = min(MOST_PIVOTS, max(FEWEST_PIVOTS, math.isqrt(total) // 8))
    chosen = [r["v"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").select("v").limit(pivots).collect()]
    index = _Index(width, max(longest, asked[1]) + 1, np.array([v + [0] * (width - len(v)) for v in chosen], np.int64))

    def keyed(rows: DataFrame, query: bool) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                far = index.distances(_matrix(batch.column(1), width), query)
                cell = far.argmin(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell, pa.int32()), pa.array(far[np.arange(len(far)), cell])], names=["vec_id", "v", "cell", "far"])

        return rows.select("vec_id", "v").mapInArrow(run, "vec_id long, v array<long>, cell int, far double")

    rings = materialize(_rings(keyed(vectors, False), index, RING_ROWS), "rings")
    asked = materialize(_rings(keyed(queries, True), index, QUERY_ROWS), "asked")

    def unpack(ids: pa.Scalar, v: pa.Scalar) -> tuple[np.ndarray, np.ndarray]:
        return np.frombuffer(ids.as_py(), np.int64), np.frombuffer(v.as_py(), index.stored).reshape(-1, width)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q, ids, v in zip(*batch.columns):
                (q_ids, q), (ids, v) = unpack(q_ids, q), unpack(ids, v)
                best = _Best(q_ids, q, np.full(len(q), _NONE), k)
                best.add(np.arange(len(q)), ids, index.scores(q, v))
                yield best.hits()

    own = asked.select("cell", F.col("ids").alias("q_ids"), F.col("vectors").alias("q"))
    near = materialize(_best(own.join(rings, "cell").select("q_ids", "q", "ids", "vectors").mapInArrow(search, _HIT), k), "near")
    # A query whose pivot has fewer than k vectors has no bound yet.
    worst = near.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("worst"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_ROWS):
                ids, v, home, bound = batch.slice(at, QUERY_ROWS).columns
                packed = _bytes(ids.to_numpy(), _matrix(v, width).astype(index.stored), home.to_numpy().astype(np.int64), bound.to_numpy())
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in packed], names=["ids", "vectors", "home", "worst"])

    home = keyed(queries, True).select("vec_id", "v", "cell")
    bounded = home.join(worst, home["vec_id"] == worst["query_id"], "left").select("vec_id", "v", "cell", F.coalesce("worst", F.lit(_NONE)).alias("worst"))
    groups = materialize(bounded.mapInArrow(pack, "ids binary, vectors binary, home binary, worst binary"), "groups")

    def others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Search the rings of a task for its queries, which come first, but for those of a query's own pivot."""
        held = []
        for batch in batches:
            for row in zip(*batch.columns):
                cell, low, high, home, bound = (x.as_py() for x in row[:5])
                ids, v = unpack(*row[5:])
                if home is not None:
                    held.append((_Best(ids, v, np.frombuffer(bound, np.int64), k), np.frombuffer(home, np.int64)))
                    continue
                for best, own in held:
                    rows = np.flatnonzero((own != cell) & index.reach(best.queries, best.worst, cell, low, high))
                    if len(rows):
                        best.add(rows, ids, index.scores(best.queries[rows], v))
        for best, _ in held:
            yield best.hits()

    # Part p of the queries meets slice s of the rings in task p * slices + s.
    slices, parts = 2 * spark.sparkContext.defaultParallelism, math.ceil(groups.count() * QUERY_ROWS / TASK_QUERIES)
    columns = ["cell", "low", "high", "home", "worst", "ids", "vectors"]
    none = F.lit(None)
    part, piece = F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int"), F.pmod(F.xxhash64("ring"), F.lit(slices)).cast("int")
    left = groups.select(F.explode(F.sequence(part * slices, part * slices + (slices - 1))).alias("task"), F.lit(0).alias("kind"),
                         none.cast("int").alias("cell"), none.cast("double").alias("low"), none.cast("double").alias("high"), *columns[3:])
    right = rings.select(F.explode(F.sequence(piece, piece + slices * (parts - 1), F.lit(slices))).alias("task"), F.lit(1).alias("kind"),
                         *columns[:3], none.cast("binary").alias("home"), none.cast("binary").alias("worst"), *columns[5:])
    dealt = left.union(right).repartitionById(parts * slices, "task").sortWithinPartitions("kind")
    far = dealt.select(columns).mapInArrow(others, _HIT)
    return _best(near.select("query_id", "vec_id", "score").union(far), k).select("query_id", "rank", "vec_id", "score")


def _best(hits: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best partners of every hundredth ``vec_id`` of ``embeddings``, among all rows."""
    vectors = scaled_vectors(spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
    return top_k(vectors, vectors.where("vec_id % 100 = 0"))
