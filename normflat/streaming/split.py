"""Load workbooks whose rows arrive in pieces, each judged and loaded only as a whole.

A load accepts or rejects a workbook by all of its rows, so a piece alone says nothing.
Rows are therefore held in the store until as many are there as were announced for their
workbook. Every step of a micro-batch is a commit tagged with its number, and a step
that is already recorded is skipped, so a micro-batch that is run again after a stop
neither loses nor repeats a row.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from normflat.operators.lookups import bounded_broadcast
from normflat.plans import load as L
from normflat.plans.normalize import rows_by_workbook
from normflat.plans.sheet import is_blank
from normflat.session import materialize
from normflat.sources.store import Store

#: Rows that wait for the rest of their workbook, and how many of each workbook a micro-batch brought.
HELD_TABLE, PIECES_TABLE = "_HeldRows", "_HeldPieces"
#: Workbooks that were complete and therefore judged.
JUDGED_TABLE = "_JudgedWorkbooks"


def _load_complete(store: Store, batch: DataFrame, announced: DataFrame, seeds: tuple[DataFrame, DataFrame], tag: str) -> None:
    """Hold the rows of a micro-batch, then load the workbooks that it completed."""
    if not store.batch_done(HELD_TABLE, tag):
        store.append(HELD_TABLE, batch, tag)
    if not store.batch_done(PIECES_TABLE, tag):
        pieces = store.read_batch(HELD_TABLE, tag).groupBy("src_file").agg(F.count(F.lit(1)).alias("rows"), F.count_if(~is_blank()).alias("filled"))
        store.append(PIECES_TABLE, pieces.withColumn("batch", F.lit(tag)), tag)
    if store.batch_done(JUDGED_TABLE, tag):
        return
    pieces = store.read(PIECES_TABLE)
    if store.commits(JUDGED_TABLE):
        pieces = pieces.join(store.read(JUDGED_TABLE).select("src_file"), "src_file", "left_anti")
    sums = pieces.groupBy("src_file").agg(F.sum("rows").alias("rows"), F.sum("filled").alias("filled"))
    expected = announced.select("src_file", F.col("rows").alias("_expected"))
    complete = materialize(sums.join(expected, "src_file").where("rows >= _expected").select("src_file", "filled"), "complete")
    # Only the micro-batches that hold a row of these workbooks are read.
    wanted = {r["batch"] for r in pieces.join(complete, "src_file", "left_semi").select("batch").distinct().collect()}
    if wanted:
        rows = store.read_batches(HELD_TABLE, wanted).join(bounded_broadcast(complete.select("src_file")), "src_file", "left_semi")
        L.normalize_batch(store, rows.select(batch.columns), *seeds, batch_id=tag)
    store.append(JUDGED_TABLE, complete, tag)


def start_split_intake(sheet_stream: DataFrame, announced: DataFrame, store: Store, country_seed: DataFrame, engine_seed: DataFrame,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load workbooks from a stream of single sheet rows in any order.

    ``announced`` tells the number of ``rows`` of each ``src_file``, blank and repeated ones
    included, as the workbook scan counts them. Restarted with the same ``checkpoint``, the
    stream goes on where it stopped.
    """
    stream = "split-" + hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def load(batch: DataFrame, epoch: int) -> None:
        _load_complete(store, batch, announced, (country_seed, engine_seed), f"{stream}-{epoch}")

    writer = sheet_stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")).start()


def judged_workbooks(store: Store) -> DataFrame:
    """Each complete workbook: whether it was ``loaded``, and the rows it gave each table.

    A workbook of blank rows alone counts as loaded, with no rows.
    """
    judged = store.read(JUDGED_TABLE)
    tags = {c.batch_id for c in store.commits(JUDGED_TABLE)}
    counts = rows_by_workbook(store.read_batches(L.KEYED_TABLE, tags)) if any(c.batch_id in tags for c in store.commits(L.KEYED_TABLE)) else None
    if counts is None:
        counts = judged.limit(0).select("src_file", *[F.lit(0).cast("bigint").alias(c) for c in ("companies", "models", "founders", "headquarters", "engine_links", "incomes")])
    rows = judged.join(counts, "src_file", "left")
    return rows.select("src_file", (F.col("companies").isNotNull() | (F.col("filled") == 0)).alias("loaded"),
                       *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts.columns if c != "src_file"])
