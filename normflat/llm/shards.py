"""Uniform shuffling of a table into shards of exact size.

Rows lie in blocks. How many rows each block sends to each shard is drawn first,
from the hypergeometric distribution that a uniform permutation of all rows
implies. Then each block permutes its own rows and cuts them by these counts, and
each shard permutes what it receives. Every step is bounded per task, shard sizes
differ by one row at most, and a written table gives the same result for the same seed.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from normflat.llm.batches import read_documents
from normflat.session import materialize

#: Rows that one task permutes at once, in expectation.
BLOCK_ROWS = 100_000
#: Larger tables get larger blocks, so that the matrix of counts stays small; only numbers are sorted in a block.
MOST_BLOCKS = 10_000


def draw_hypergeometric(good: int, bad: int, sample: int, rng: random.Random) -> int:
    """Good ones in a sample without replacement, by inversion outward from the mode."""
    low, high = max(0, sample - bad), min(good, sample)
    mode = min(high, max(low, (good + 1) * (sample + 1) // (good + bad + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    p = math.exp(log_choose(good, mode) + log_choose(bad, sample - mode) - log_choose(good + bad, sample))
    u, up, down, p_up, p_down = rng.random() - p, mode, mode, p, p
    while u > 0 and (up < high or down > low):
        if up < high:
            p_up *= (good - up) * (sample - up) / ((up + 1) * (bad - sample + up + 1))
            up += 1
            u -= p_up
            if u <= 0:
                return up
        if down > low:
            p_down *= down * (bad - sample + down) / ((good - down + 1) * (sample - down + 1))
            down -= 1
            u -= p_down
            if u <= 0:
                return down
    return mode


def communication_matrix(blocks: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard, for a uniform permutation of all rows."""
    rng, total = random.Random(seed), sum(blocks)
    room = [total // shards + (k < total % shards) for k in range(shards)]
    matrix = []
    for size in blocks:
        left, others, row = size, sum(room), []
        for k in range(shards):
            others -= room[k]
            sent = draw_hypergeometric(room[k], others, left, rng) if left else 0
            row.append(sent)
            left -= sent
        room = [r - s for r, s in zip(room, row)]
        matrix.append(row)
    return matrix


def _small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    All columns stay, and columns of these two names are replaced. Rows are numbered
    as they are first written, and only the numbers are permuted, so copies of a row
    spread like any other rows. The rows themselves move once, to their places. An
    empty table stays empty.
    """
    rows = rows.drop("shard", "slot")
    whole = materialize(rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.monotonically_increasing_id().alias("number")), "rows")
    rows = whole.select("number", *[F.xxhash64(F.lit(seed * 3 + k), "number").alias(f"h{k}") for k in range(3)])
    total = rows.count()
    block_rows = max(block_rows, -(-total // MOST_BLOCKS))
    blocks = max(1, -(-total // block_rows))
    rows = rows.withColumn("block", F.pmod("h0", F.lit(blocks)))
    sizes = {r["block"]: r["count"] for r in rows.groupBy("block").count().collect()}  # at most MOST_BLOCKS numbers
    order = sorted(sizes)
    matrix = communication_matrix([sizes[b] for b in order], shards, seed)
    ends = [{"block": b, "ends": [sum(sent[:k + 1]) for k in range(shards)]} for b, sent in zip(order, matrix)]
    cuts = _small_table(rows.sparkSession, ends, "block long, ends array<long>")
    place = F.row_number().over(Window.partitionBy("block").orderBy("h1", "h2"))
    sent = rows.withColumn("place", place).join(F.broadcast(cuts), "block")
    shard = F.size(F.filter("ends", lambda end: end < F.col("place")))
    pieces = max(1, -(-total // shards // block_rows))
    sent = materialize(sent.select("number", "h1", "h2", shard.alias("shard"), F.pmod(F.xxhash64("h2"), F.lit(pieces)).alias("piece")), "sent")
    # The second permutation orders a shard by piece, and each piece by hash.
    counts = sent.groupBy("shard", "piece").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("piece")) - F.col("count")
    counts = counts.select("shard", "piece", before.alias("before"))
    slot = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("h2", "h1")) - 1
    placed = sent.withColumn("slot", slot).join(F.broadcast(counts), ["shard", "piece"])
    placed = placed.select("number", "shard", (F.col("slot") + F.col("before")).cast("long").alias("slot"))
    return whole.join(placed, "number").select("row.*", "shard", "slot")


def write_shards(rows: DataFrame, path: str, shards: int, seed: int = 0) -> None:
    """Write the shuffled rows as one folder per shard, each in slot order."""
    placed = shuffle_into_shards(rows, shards, seed)
    placed.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """The shard and slot of each row of ``documents``, in shards of equal row counts."""
    placed = shuffle_into_shards(read_documents(spark, folder), shards)
    text = F.coalesce("text", F.lit(""))
    return placed.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
