"""Combine two stores that were filled apart into one.

Both stores numbered their rows from the same start, so equal ids mean different
companies. The second store's ids are moved above all that the first one uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normflat.plans.constraints import CHILD_TABLES
from normflat.sources.store import Store
from normflat.sources.tables import LOAD_ORDER


def _id_range(tables: dict[str, DataFrame], columns: list[tuple[str, str]]) -> tuple[int | None, int | None]:
    """Lowest and highest id in the given columns of the given tables."""
    ids = None
    for name, column in columns:
        own = tables[name].agg(F.min(column).alias("low"), F.max(column).alias("high"))
        ids = own if ids is None else ids.unionByName(own)
    return tuple(ids.agg(F.min("low"), F.max("high")).first())


def moved_ids(tables: dict[str, DataFrame], beside: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six store tables with new company, model, founder and headquarters ids, all above those of ``beside``.

    Ids keep their order and distance, so equal ids stay equal. Company ids count
    wherever they stand, so child rows without a company never meet one of the other
    store. All other values stay as they are.
    """
    company = [("Company", "id"), *[(name, "company_id") for name in CHILD_TABLES]]
    spaces = {"company_id": company} | {name: [(name, "id")] for name in ("Model", "Founder", "Headquarter")}
    shift = {}
    for space, columns in spaces.items():
        (low, _), (_, high) = _id_range(tables, columns), _id_range(beside, columns)
        shift[space] = 0 if low is None or high is None else high + 1 - low

    def move(name: str, column: str) -> Column:
        space = "company_id" if column == "company_id" or name == "Company" else name
        return (F.col(column) + F.lit(shift[space])).cast("bigint").alias(column)

    return {name: tables[name].select(*[move(name, c) if c in ("id", "company_id") else F.col(c) for c in tables[name].columns]) for name in LOAD_ORDER}


def merge_into(store: Store, tables: dict[str, DataFrame], batch_id: str) -> None:
    """Add the companies of another store's ``tables`` to ``store`` under new ids, as one batch.

    No row is dropped, repeated and orphaned ones included. A merge that was stopped is
    finished by running it again: the new ids depend only on the rows that ``store`` held before.
    """
    before = {name: store.read_before(name, batch_id) for name in LOAD_ORDER}
    moved = moved_ids(tables, before)
    for name in LOAD_ORDER:
        if not store.batch_done(name, batch_id):
            store.append(name, moved[name], batch_id)
