"""Take companies out of a store again, and find those that were loaded twice.

The daily load appends a workbook once more whenever it finds it unchanged in the drop
folder, so a store gathers copies of whole companies. Ids differ between the copies, and
a company spreads over six tables. Copies are therefore found by a digest that depends
neither on ids nor on the order of the rows.

Commits of a store are never changed. A revised store is a new one that refers to the
files of all commits which lose no row, and holds new files for the others only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normflat.functions.columns import row_hashes
from normflat.operators.lookups import bounded_broadcast
from normflat.plans.constraints import CHILD_TABLES
from normflat.session import materialize
from normflat.sources.store import Store
from normflat.sources.tables import LOAD_ORDER, NORMALIZED

#: A group of copies is compared in so many parts, so that one of any size is no task of its own.
PARTS = 32


def company_digests(tables: dict[str, DataFrame]) -> DataFrame:
    """``company_id`` and two 64-bit hashes, ``a`` and ``b``, of all that the store holds about each company.

    Companies have equal hashes if their own columns and the rows of all child tables
    are equal, each as often, whatever their ids and order. Sums of row hashes combine
    before the shuffle, so a company with very many rows costs no more than others.
    Repeated rows of one company id are one company.
    """
    sums = None
    for name in CHILD_TABLES:
        a, b = row_hashes([c for c in NORMALIZED[name].names if c not in ("id", "company_id")])
        # Each table's hashes are mixed with its name, so that rows of different tables never cancel out.
        part = tables[name].select("company_id", F.xxhash64(F.lit(name), a).alias("a"), F.xxhash64(F.lit(name), b).alias("b"))
        sums = part if sums is None else sums.unionByName(part)
    wide = "decimal(38,0)"
    sums = sums.groupBy("company_id").agg(F.sum(F.col("a").cast(wide)).alias("sum_a"), F.sum(F.col("b").cast(wide)).alias("sum_b"), F.count(F.lit(1)).alias("n"))
    own = [c for c in NORMALIZED["Company"].names if c != "id"]
    rows = tables["Company"].distinct().join(sums, F.col("id") == F.col("company_id"), "left").drop("company_id")
    a, b = row_hashes([*own, "sum_a", "sum_b", "n"])
    return rows.select(F.col("id").alias("company_id"), a.alias("a"), b.alias("b"))


def reloaded_companies(tables: dict[str, DataFrame]) -> DataFrame:
    """Companies that equal one with a lower id: ``company_id`` and ``kept_id``, the lowest id of the group.

    A company id whose repeated rows differ is no copy of another, as it stands for
    more than one company.
    """
    once = company_digests(tables).groupBy("company_id").agg(F.min("a").alias("a"), F.min("b").alias("b"), F.count(F.lit(1)).alias("n"))
    clear = materialize(once.where("n = 1").drop("n"), "digests").withColumn("part", F.pmod("company_id", F.lit(PARTS)))
    groups = clear.groupBy("a", "b").agg(F.min("company_id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = groups.select("a", "b", "kept_id", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))).alias("part"))
    return clear.join(groups, ["a", "b", "part"]).where("company_id > kept_id").select("company_id", "kept_id")


def without_companies(store: Store, path: str, companies: DataFrame, batch_id: str | None = None) -> Store:
    """A store at ``path`` with all rows of ``store`` but those of ``companies`` (``company_id``).

    With ``batch_id``, only rows that this batch loaded are left out. Commits that lose
    no row are referred to, not copied, so ``store`` must stay where it is. The new
    store knows which batches were loaded and loads none of them again.
    """
    revised = Store(store.spark, path)
    gone = bounded_broadcast(materialize(companies.select("company_id").distinct(), "gone"))
    for commit in store.commits():  # in their order, so that each keeps its number
        name, rows = commit.table_name, store.read_commit(commit)
        kept = rows
        if name in LOAD_ORDER and commit.rows and batch_id in (None, commit.batch_id):
            key = F.col("id" if name == "Company" else "company_id")
            named = rows.withColumn("_company", key).join(gone.withColumnRenamed("company_id", "_company"), "_company", "left_semi")
            kept = rows if named.isEmpty() else rows.withColumn("_company", key).join(
                gone.withColumnRenamed("company_id", "_company"), "_company", "left_anti").drop("_company")
        if kept is rows:
            revised.refer(store, commit)
        else:
            revised.append(name, kept, commit.batch_id)
    return revised


def collapse_reloaded(store: Store, path: str) -> tuple[Store, DataFrame]:
    """A store at ``path`` that keeps the first of all equal companies, and the removed ones with their ``kept_id``.

    Running this on the new store removes nothing.
    """
    removed = materialize(reloaded_companies(store.tables()), "reloaded")
    return without_companies(store, path, removed), removed
