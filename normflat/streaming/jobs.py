"""Structured Streaming jobs: continuous intake, a live flat report, event-day counts.

All three keep their progress in a checkpoint location, so a stopped query
restarted on the same location resumes where it stopped:

* ``start_sheet_intake`` loads each micro-batch of sheet rows with the batch
  load of ``plans.load``; the micro-batch's epoch id is the batch id, so a
  micro-batch replayed after a failure finds its finished tables in the
  store's commit log and writes only what is missing.
* ``start_flat_refresh`` watches the six store tables as append-only
  streams; each micro-batch rebuilds the flat-table parts of the companies
  it touched from the current tables, so a company's rows are replaced,
  never duplicated, and children that arrive before their company are
  picked up when the company arrives.
* ``rows_per_event_day`` is a streaming aggregate of sheet rows per day of
  save time, with rows that arrived more than the allowed lateness after
  that day counted apart from the on-time rows. Its complete result is
  written as Parquet at every micro-batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from normflat.plans import load as L
from normflat.plans.intake import drop_day
from normflat.plans.sheet import is_blank
from normflat.sources.store import Store
from normflat.sources.tables import MAKER_SHEET, NORMALIZED

STREAM_BATCH_PREFIX = "stream-"


def read_sheet_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Sheet rows from Parquet files landing under ``source`` (one workbook per file or more)."""
    reader = spark.readStream.schema(MAKER_SHEET).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(source)


def start_sheet_intake(sheet_stream: DataFrame, store: Store, country_seed: DataFrame, engine_seed: DataFrame,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Load every micro-batch of sheet rows into ``store``, each workbook all or nothing.

    A workbook must arrive whole within one micro-batch (one workbook per
    landed file, or files holding whole workbooks). A stream is known by its
    checkpoint folder: restarted from there it loads nothing twice, and streams
    with other folders load into the same store beside it.
    """
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def load(batch: DataFrame, epoch: int) -> None:
        L.normalize_batch(store, batch, country_seed, engine_seed, batch_id=f"{STREAM_BATCH_PREFIX}{stream}-{epoch}")

    w = sheet_stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def stream_rows_written(store: Store) -> dict[str, int]:
    """Rows the stream loads appended to each table, from the commit log."""
    out = {t: 0 for t in L.LOAD_ORDER}
    for c in store.commits():
        if c.batch_id.startswith(STREAM_BATCH_PREFIX) and c.table_name in out:
            out[c.table_name] += c.rows
    return out


def read_store_streams(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Company ids touched by rows landing in ``<landing>/<Table>`` for the six store tables."""
    streams = None
    for name in L.LOAD_ORDER:
        reader = spark.readStream.schema(NORMALIZED[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
        s = reader.parquet(f"{landing}/{name}")
        key = "id" if name == "Company" else "company_id"
        s = s.select(F.col(key).cast("bigint").alias("company_id"))
        streams = s if streams is None else streams.unionByName(s)
    return streams


def start_flat_refresh(touched: DataFrame, tables: Callable[[], dict[str, DataFrame]], target: Store,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep ``target``'s company-keyed flat table current as store rows stream in.

    ``tables`` returns the current store tables (read at each micro-batch).
    """

    def refresh(batch: DataFrame, epoch: int) -> None:
        L.rebuild_flat_companies(target, tables(), batch, tag=f"refresh-{epoch}", one_copy=False)

    w = touched.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def rows_per_event_day(sheet_stream: DataFrame, lateness_days: int = 7) -> DataFrame:
    """Streaming counts of non-blank rows per event day (calendar day of save time).

    A row is late when its workbook was dropped more than ``lateness_days``
    after its event day; late rows are kept out of ``rows_on_time`` and
    counted in ``late_rows``. The state is one row per event day.
    """
    rows = sheet_stream.where(~is_blank()).select(
        F.to_date("src_modified").alias("event_day"), drop_day().alias("arrival_day"))
    late = F.datediff("arrival_day", "event_day") > lateness_days
    return rows.groupBy("event_day").agg(
        F.count(F.when(~late | F.col("arrival_day").isNull(), F.lit(1))).alias("rows_on_time"),
        F.count(F.when(late, F.lit(1))).alias("late_rows"),
    )


def start_event_day_counts(counts: DataFrame, target: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Run ``rows_per_event_day`` and keep its full result as Parquet under ``target``.

    Each micro-batch carries the complete counts (one row per event day), and
    writes them as a new numbered folder; ``read_event_day_counts`` reads
    the newest one, so a reader never sees a half-written result.
    """

    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/epoch={epoch:012d}")

    w = counts.writeStream.outputMode("complete").foreachBatch(write).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def read_event_day_counts(spark: SparkSession, target: str) -> DataFrame:
    """The newest complete result written by ``start_event_day_counts``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    done = sorted(s.getPath().getName() for s in fs.listStatus(path)
                  if s.getPath().getName().startswith("epoch=")
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS")))
    if not done:
        raise FileNotFoundError(f"no finished result under {target}")
    return spark.read.parquet(f"{target}/{done[-1]}")
