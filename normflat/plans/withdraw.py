"""Take workbooks that should not have been loaded out of the store and the flat table again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normflat.plans import load as L
from normflat.plans.revise import without_companies
from normflat.session import materialize
from normflat.sources.store import Store

#: The count that reports the removed rows of each table.
COUNTS = {"Company": "companies", "Model": "models", "Founder": "founders", "Headquarter": "headquarters",
          "EngineType": "engine_links", "OperatingIncome": "incomes", L.FLAT_BY_COMPANY: "flat_rows"}


def _rows_per_company(store: Store, batch_id: str) -> DataFrame:
    """Rows that a load left in each table, and rows of the flat table, per company."""
    held = None
    for table in COUNTS:
        rows = store.read_parts(table) if table == L.FLAT_BY_COMPANY else store.read_batch(table, batch_id)
        key = "id" if table == "Company" else "company_id"
        part = rows.select(F.col(key).alias("company_id"), F.lit(table).alias("_table"))
        held = part if held is None else held.unionByName(part)
    return held.groupBy("company_id").agg(*[F.count_if(F.col("_table") == t).alias(name) for t, name in COUNTS.items()])


def remove_from_flat(store: Store, companies: DataFrame) -> None:
    """Drop all rows of ``companies`` (``company_id``) from the company-keyed flat table.

    Only id ranges that hold one of them are written again. What the next merge has to
    do stays the same.
    """
    flat = store.read_parts(L.FLAT_BY_COMPANY)
    parts = L.parts_of(flat.join(companies, "company_id", "left_semi"))
    if parts:
        kept = flat.withColumn("_part", L._part_of("company_id")).where(F.col("_part").isin(parts)).join(companies, "company_id", "left_anti")
        store.append_parts(L.FLAT_BY_COMPANY, kept, "_part", parts, store.commits(L.FLAT_BY_COMPANY)[-1].batch_id)


def withdraw_workbooks(store: Store, path: str, files: DataFrame, batch_id: str) -> tuple[Store, DataFrame]:
    """A store at ``path`` without what the load ``batch_id`` wrote for ``files`` (``src_file``).

    Returns it with one row per withdrawn workbook: ``src_file`` and the rows removed from
    each table (see :data:`COUNTS`). Rows of other loads stay, even if they hold the id of a
    withdrawn company, and so do all ids. The new store refers to files of ``store``, which
    must stay where it is. Withdrawing a workbook again removes nothing.
    """
    store.schemas[L.FLAT_BY_COMPANY] = L.FLAT_BY_COMPANY_SCHEMA
    loaded = store.read_batch(L.KEYED_TABLE, batch_id).select("src_file", "company_id")
    gone = materialize(loaded.join(files.select("src_file").distinct(), "src_file", "left_semi"), "withdrawn")
    held = gone.join(_rows_per_company(store, batch_id), "company_id")
    removed = held.groupBy("src_file").agg(*[F.sum(name).cast("bigint").alias(name) for name in COUNTS.values()])
    removed = materialize(removed.where("companies > 0"), "removed")
    revised = without_companies(store, path, gone, batch_id)
    revised.schemas[L.FLAT_BY_COMPANY] = L.FLAT_BY_COMPANY_SCHEMA
    remove_from_flat(revised, gone.select("company_id"))
    return revised, removed
