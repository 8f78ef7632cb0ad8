"""Load what is faultless in rejected workbooks, and set the rest aside for correction.

A load takes a workbook as a whole or not at all, so one wrong cell keeps thousands of
good rows out of the store. This job loads the good ones as a batch of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normflat.operators.lookups import bounded_broadcast
from normflat.plans import load as L
from normflat.plans.sheet import annotate, non_blank
from normflat.session import materialize
from normflat.sources.store import Store

#: Faulty rows with their cells as they came and the rules they break.
SET_ASIDE_TABLE = "SheetSetAside"


def salvage_rejected(store: Store, sheet: DataFrame, country_seed: DataFrame, engine_seed: DataFrame) -> DataFrame:
    """Load ``sheet``, then the faultless rows of the workbooks that this load rejected.

    Faulty rows go to the store's table of rows set aside, with their ``violations``.
    Returns per rejected workbook ``src_file``, ``loaded_rows``, ``set_aside_rows`` and
    the lowest and highest company id of its rows, ``first_id`` and ``last_id``. Repeated
    rows count each time, and blank rows are neither loaded nor set aside. A second run on
    the same sheet loads nothing and sets nothing aside.
    """
    L.seed_dimensions(store, country_seed, engine_seed)
    first = L.store_batch_id(store, sheet)
    L.normalize_batch(store, sheet, country_seed, engine_seed, batch_id=first)
    loaded = store.read_batch(L.KEYED_TABLE, first).select("src_file").distinct()
    # Only the rejected workbooks are parsed again, with their cells beside the result.
    rejected = non_blank(sheet).join(bounded_broadcast(loaded), "src_file", "left_anti")
    rejected = rejected.withColumn("_cells", F.struct(*[F.col(c) for c in sheet.columns]))
    judged = annotate(rejected, store.read("Country"), store.read("Engine"), keep=["_cells"])
    judged = materialize(judged.select("src_file", "_cells", "violations"), "rejected")
    faulty = F.size("violations") > 0

    second = f"{first}-salvaged"
    L.normalize_batch(store, judged.where(~faulty).select("_cells.*"), country_seed, engine_seed, batch_id=second)
    if not store.batch_done(SET_ASIDE_TABLE, second):
        store.append(SET_ASIDE_TABLE, judged.where(faulty).select("_cells.*", "violations"), second)

    keyed = store.read_batch(L.KEYED_TABLE, second).groupBy("src_file").agg(
        F.count(F.lit(1)).alias("loaded_rows"), F.min("company_id").alias("first_id"), F.max("company_id").alias("last_id"))
    aside = store.read_batch(SET_ASIDE_TABLE, second).groupBy("src_file").agg(F.count(F.lit(1)).alias("set_aside_rows"))
    return aside.join(keyed, "src_file", "left").select(
        "src_file", F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows"), "set_aside_rows", "first_id", "last_id")
