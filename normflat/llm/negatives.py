"""Hard negatives for contrastive training, mined with Fagin's threshold algorithm.

An anchor's positives are the best-scoring rows of its own label. A hard negative has
another label and scores close to a positive: high, but within a window below it.

Rows lie in blocks, and a block lists its rows by each dimension. For an anchor the
lists are read from their top or their bottom, as the sign of its component says. Rows
that turn up are scored in full. What stands at the reading positions bounds the score
of every row not seen yet, so reading stops once that threshold is below the worst
score kept for each window, or below the window itself. Scores kept from earlier blocks
count too. Where the threshold cannot stop the reading, a block is scored as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from normflat.operators.keys import exclusive_running_sums
from normflat.session import materialize, ship_package

#: Rows of a block, and anchors that are searched for together, at most.
BLOCK_ROWS, ANCHOR_ROWS = 4096, 1024
#: Anchors that one task holds, and blocks that it reads, about.
TASK_ANCHORS, TASK_BLOCKS = 1 << 16, 256
#: How far the lists are read at first; each further step reads four times as far.
FIRST_DEPTH = 8
_LOWEST, _HIGHEST = 1 - (1 << 63), (1 << 63) - 1


def labelled_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and the whole-number vector ``v`` = floor(scale * x) of usable rows.

    Rows without an id, label or vector, or with a null or non-finite component,
    are left out. Of rows that share a ``vec_id``, the least by label and vector stays.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = table.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(~bad)
    v = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(F.col("label").cast("long").alias("label"), v.alias("v")).alias("row"))
    return rows.groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """List column as a matrix; shorter vectors end in zeros."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


class Block:
    """Candidates in ascending order of their ids, with one ascending list of their rows for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, v: np.ndarray, lists: np.ndarray):
        self.ids, self.labels, self.v, self.lists = ids, labels, v, lists
        self.sorted = np.take_along_axis(v.T, lists.astype(np.int64), axis=1)
        self.length = _length(v)
        self.typed: dict[type, np.ndarray] = {}

    def scores(self, anchors: np.ndarray, rows: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Exact inner products of anchors with rows, in the fastest type that holds them."""
        # No partial sum of an inner product exceeds the product of both lengths.
        most = _length(anchors) * self.length
        kind = np.float32 if most < 2**23 else np.float64 if most < 2**52 else np.int64
        if kind not in self.typed:
            self.typed[kind] = self.v.astype(kind)
        return anchors.astype(kind) @ self.typed[kind][rows].T

    def threshold(self, anchors: np.ndarray, depth: int) -> np.ndarray:
        """The highest score that a row can have which is not among the first ``depth`` of any list."""
        if depth >= len(self.ids):
            return np.full(len(anchors), -np.inf)
        best = np.where(anchors > 0, self.sorted[:, -1 - depth], self.sorted[:, depth])
        terms = anchors.astype(np.float64) * best
        return terms.sum(axis=1) + np.abs(terms).sum(axis=1) * 1e-12 + 1  # never below the exact sum

    def first(self, anchor: np.ndarray, depth: int) -> np.ndarray:
        """Rows among the first ``depth`` of the lists, read from the end that the anchor's signs favour."""
        up, down = self.lists[anchor < 0, :depth], self.lists[anchor > 0, -depth:]
        return np.unique(np.concatenate([up.ravel(), down.ravel()]))


def _length(v: np.ndarray) -> float:
    """The length of the longest row."""
    return float(np.sqrt((v.astype(np.float64) ** 2).sum(axis=1).max(initial=0)))


def _best_places(scores: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of scores from ``low`` to ``high``: the best ``k`` of each row, and perhaps some more.

    Of equal scores the first columns stay.
    """
    fit = (scores >= low[:, None]) & (scores <= high[:, None])
    row, column = np.nonzero(fit)
    if len(row) <= 8 * k * len(scores) or scores.shape[1] <= k:
        return row, column
    worst = np.partition(np.where(fit, scores, _nothing(scores)), -k, axis=1)[:, -k]
    row, column = np.nonzero(fit & (scores >= worst[:, None]))
    tied = np.flatnonzero(scores[row, column] == worst[row])
    late = np.arange(len(tied)) - np.searchsorted(row[tied], row[tied]) >= k
    return np.delete(row, tied[late]), np.delete(column, tied[late])


def _nothing(scores: np.ndarray) -> float | int:
    """A value below every score."""
    return -np.inf if scores.dtype.kind == "f" else _LOWEST - 1


def search(block: Block, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray, low: np.ndarray, high: np.ndarray, k: int,
           same: bool, worst: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """The best ``k`` rows of a block, and perhaps some more, in each window (``low`` to ``high``) of each anchor.

    Only rows of the anchor's own label count if ``same``, else only those of others; an
    anchor is no partner of its own. Yields places of anchors, windows, ids and scores. A
    window whose low end is above its high end is empty. Rows that score less than
    ``worst`` in a window are not needed, as other blocks gave ``k`` better ones.
    """
    open_ = low <= high
    wanted = np.where(open_, low if worst is None else np.maximum(low, worst), _HIGHEST)
    least = wanted.min(axis=1).astype(np.float64)
    held = np.unique(block.labels)
    may = np.isin(labels, held) if same else (labels != held[0]) | (len(held) > 1)
    live = np.flatnonzero(may & (block.threshold(anchors, 0) >= least))
    # Reading can only stop below this score: with bounds from other blocks they must suffice, else any score may turn up.
    stop = least
    if worst is None:
        length = np.sqrt((anchors.astype(np.float64) ** 2).sum(axis=1)) * block.length + 1
        stop = np.minimum(length, np.where(open_, high, _HIGHEST).min(axis=1))
    depth = FIRST_DEPTH

    def hits(at: np.ndarray, rows: np.ndarray | slice) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        found, names, scores = block.ids[rows], block.labels[rows], block.scores(anchors[at], rows)
        scores[(names == labels[at][:, None]) != same] = _nothing(scores)
        own = np.minimum(np.searchsorted(found, ids[at]), len(found) - 1)
        itself = np.flatnonzero(found[own] == ids[at])
        scores[itself, own[itself]] = _nothing(scores)
        top = scores.max(axis=1)
        for w in range(low.shape[1]):
            least, most = wanted[at, w].astype(scores.dtype), high[at, w].astype(scores.dtype)
            some = np.flatnonzero((top >= least) & open_[at, w])
            if len(some):
                row, column = _best_places(scores[some], least[some], most[some], k)
                row = some[row]
                yield at[row], np.full(len(row), w), found[column], scores[row, column].astype(np.int64)

    # Once the lists have led to about every row, the rest of the block is scored at once.
    while len(live) and depth * block.v.shape[1] < len(block.ids):
        limits, stay = block.threshold(anchors[live], depth), np.ones(len(live), bool)
        for n in np.flatnonzero(limits < stop[live]).tolist():
            i = live[n:n + 1]
            found = list(hits(i, block.first(anchors[i[0]], depth)))
            enough = {int(h[1][0]): np.sort(h[3])[-k] for h in found if len(h[3]) >= k}
            if all(limits[n] < max(wanted[i[0], w], enough.get(w, _LOWEST)) for w in range(low.shape[1])):
                stay[n] = False
                yield from found
        live, depth = live[stay], depth * 4
    if len(live):
        yield from hits(live, slice(None))


class _Best:
    """A group of anchors with the best ``k`` partners found so far in each of their windows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, v: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, same: bool):
        self.asked, self.k, self.same = (ids, labels, v, low, high), k, same
        self.worst = np.full(low.shape, _LOWEST)
        self.place, self.found, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, block: Block) -> None:
        """Take in the rows of a block; ties go to the smaller id."""
        width = self.worst.shape[1]
        hits = list(search(block, *self.asked, self.k, self.same, self.worst if len(self.place) else None))
        if not hits:
            return
        place = np.concatenate([self.place, *[h[0] * width + h[1] for h in hits]])
        found, score = (np.concatenate([old, *[h[c] for h in hits]]) for old, c in ((self.found, 2), (self.score, 3)))
        order = np.lexsort((found, -score, place))
        place = place[order]
        rank = np.arange(len(place)) - np.searchsorted(place, place)
        last = rank == self.k - 1
        self.worst.ravel()[place[last]] = score[order[last]]
        kept = order[rank < self.k]
        self.place, self.found, self.score = place[rank < self.k], found[kept], score[kept]

    def hits(self) -> pa.RecordBatch:
        anchor, window = np.divmod(self.place, self.worst.shape[1])
        return pa.RecordBatch.from_arrays([pa.array(self.asked[0][anchor]), pa.array(window, pa.int32()), pa.array(self.found), pa.array(self.score)],
                                          names=["anchor_id", "window", "vec_id", "score"])


def _grouped(rows: DataFrame, width: int, kind: str, most: int, lists: bool) -> DataFrame:
    """Pack rows of ``vec_id``, ``label`` and ``v`` into groups of at most ``most``, vectors in the type ``kind``.

    With ``lists`` they are blocks of candidates, else anchors with their windows
    ``low`` and ``high``.
    """
    windows = [] if lists else ["low", "high"]
    names = ["group", "ids", "labels", "vectors", *["lists"] * lists, *windows]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, held, count = TaskContext.get().partitionId() << 32, [], 0

        def pack(table: pa.Table) -> pa.RecordBatch:
            column = {name: table.column(name).combine_chunks() for name in table.column_names}
            order = np.argsort(column["vec_id"].to_numpy(), kind="stable")
            v = _matrix(column["v"], width)[order]
            out = [column["vec_id"].to_numpy()[order], column["label"].to_numpy()[order], v.astype(kind)]
            out += [np.argsort(v, axis=0, kind="stable").T.astype("<u2")] if lists else []
            out += [_matrix(column[name], len(column[name][0]))[order] for name in windows]
            return pa.RecordBatch.from_arrays([pa.array([made], pa.int64()), *[pa.array([np.ascontiguousarray(x).tobytes()]) for x in out]], names=names)

        for batch in batches:
            for at in range(0, batch.num_rows, most):
                part = batch.slice(at, most)
                held.append(part)
                count += part.num_rows
                while count >= most:
                    table = pa.Table.from_batches(held)
                    yield pack(table.slice(0, most))
                    made, held, count = made + 1, table.slice(most).to_batches(), count - most
        if count:
            yield pack(pa.Table.from_batches(held))

    ordered = rows.repartitionByRange("label", "vec_id").sortWithinPartitions("label", "vec_id")
    return ordered.mapInArrow(run, "group long, " + ", ".join(f"{n} binary" for n in names[1:]))


def _met(anchors: DataFrame, blocks: DataFrame, width: int, kind: str, k: int, same: bool) -> DataFrame:
    """Search all blocks for all anchors: ``anchor_id``, ``window``, ``vec_id``, ``score`` and ``rank``.

    A task holds a bounded part of the anchors and reads its share of the blocks one by
    one. The scores that it has found bound what the next blocks must offer.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []  # anchors come first
        for batch in batches:
            for row in zip(*batch.columns):
                ids, labels, v, lists, low, high = (x.as_py() for x in row)
                ids, labels, v = np.frombuffer(ids, "<i8"), np.frombuffer(labels, "<i8"), np.frombuffer(v, kind).reshape(-1, width)
                if lists is None:
                    low, high = (np.frombuffer(x, "<i8").reshape(len(ids), -1) for x in (low, high))
                    held.append(_Best(ids, labels, v, low, high, k, same))
                    continue
                block = Block(ids, labels, v, np.frombuffer(lists, "<u2").reshape(width, -1))
                for best in held:
                    best.add(block)
        for best in held:
            yield best.hits()

    # Part p of the anchors meets slice s of the blocks in task p * slices + s.
    groups, many = anchors.count(), blocks.count()
    parts = math.ceil(groups * ANCHOR_ROWS / TASK_ANCHORS)
    slices = min(many, max(math.ceil(2 * anchors.sparkSession.sparkContext.defaultParallelism / parts), math.ceil(many / TASK_BLOCKS)))
    part, piece = F.pmod(F.xxhash64("group"), F.lit(parts)).cast("int"), F.pmod("block", F.lit(slices)).cast("int")
    none, columns = F.lit(None).cast("binary"), ["ids", "labels", "vectors"]
    left = anchors.select(F.explode(F.sequence(part * slices, part * slices + (slices - 1))).alias("task"), F.lit(0).alias("kind"),
                          *columns, none.alias("lists"), "low", "high")
    right = blocks.select(F.explode(F.sequence(piece, piece + slices * (parts - 1), F.lit(slices))).alias("task"), F.lit(1).alias("kind"),
                          *columns, "lists", none.alias("low"), none.alias("high"))
    dealt = left.union(right).repartitionById(parts * slices, "task").sortWithinPartitions("kind")
    hits = dealt.select(*columns, "lists", "low", "high").mapInArrow(run, "anchor_id long, window int, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score ``low`` to ``high`` per cent of it.

    Both tables come from :func:`labelled_vectors`, and ``anchors`` are rows of
    ``vectors``. Scores are inner products, and ties go to the smaller ``vec_id``. An
    anchor with fewer positives or negatives gets what there is, one without gets no
    row. A positive with a score below zero has no window. Vectors of other lengths
    are compared over their common components. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    vectors, anchors = materialize(vectors, "vectors"), materialize(anchors, "anchors")
    width, most = vectors.agg(F.max(F.size("v")), F.max(F.greatest(F.array_max("v"), -F.array_min("v")))).first()
    if not width or anchors.isEmpty():
        return spark.createDataFrame([], result)
    kind = "<i2" if most < 2**15 else "<i8"
    blocks = materialize(_grouped(vectors, width, kind, BLOCK_ROWS, True), "blocks")
    # Blocks lie in the order of their labels and are numbered without gaps, so that each task gets its share of every label.
    numbers = exclusive_running_sums(blocks.select("group", F.lit(1).alias("one")), ["group"], {"block": "one"}, "")
    blocks = materialize(blocks.join(numbers, "group"), "blocks")

    def met(rows: DataFrame, k: int, same: bool) -> DataFrame:
        return _met(materialize(_grouped(rows, width, kind, ANCHOR_ROWS, False), "asked"), blocks, width, kind, k, same)

    whole = {"low": F.array(F.lit(_LOWEST)), "high": F.array(F.lit(_HIGHEST))}
    best = materialize(met(anchors.withColumns(whole), positives, True), "positives")
    listed = best.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("rank", "score"))).alias("found"))  # at most ``positives``
    scores = F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda k: F.get("found", k)["score"])
    # In whole numbers; a score below zero, or none, gives an empty window.
    windows = listed.select(
        F.col("anchor_id").alias("vec_id"),
        F.transform(scores, lambda p: F.when(p >= 0, F.call_function("div", p * low + 99, F.lit(100))).otherwise(1)).alias("low"),
        F.transform(scores, lambda p: F.when(p >= 0, F.call_function("div", p * high, F.lit(100))).otherwise(0)).alias("high"))
    found = met(anchors.join(windows, "vec_id"), negatives, False)
    kept = best.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(kept, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
