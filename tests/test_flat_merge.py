"""Merging a changed store into the company-keyed flat table, and what differs before that."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

from normflat.plans import estimates, load
from normflat.session import scratch_path
from normflat.sources.store import Store
from normflat.sources.tables import NORMALIZED

DAY = dt.date(1950, 1, 2)


def tables(spark, companies: list[tuple], models: list[tuple]) -> dict:
    """Made-up store tables: ``(id, brand)`` companies and ``(id, company_id, name)`` models."""
    rows = {name: [] for name in NORMALIZED}
    rows["Company"] = [(i, brand, "A B", 1, DAY, True) for i, brand in companies]
    rows["Model"] = models
    rows["Country"] = [(1, "GE", "GERMANY", "Germany", None, None, 49)]
    return {name: spark.createDataFrame(rows[name], schema) for name, schema in NORMALIZED.items()}


def test_merge_inserts_updates_and_removes(spark):
    far = 5 * load.FLAT_PART_SPAN  # the only company of its id range
    store = Store(spark, scratch_path(spark, "store"))
    before = tables(spark, [(1, "One"), (2, "Two"), (3, "Three"), (far, "Far")], [(1, 1, "a"), (2, 2, "b")])
    first = load.merge_changes(store, before)
    assert {r["company_id"] for r in first.collect()} == {1, 2, 3, far}

    now = tables(spark, [(1, "One"), (1, "One"), (2, "Two"), (4, "Four")], [(1, 1, "a"), (2, 2, "b"), (3, 2, "c")])
    drift = load.flat_drift(first, load.flat_rows(now))
    every = list(load.FLAT.names)
    assert {r["company_id"]: (r["flat_rows"], r["store_rows"], r["changed_columns"]) for r in drift.collect()} == {
        2: (1, 1, ["models"]), 3: (1, 0, every), 4: (0, 1, every), far: (1, 0, every)}

    merged = load.merge_changes(store, now)
    assert Counter((r["company_id"], r["brand"], r["models"]) for r in merged.collect()) == Counter(
        [(1, "One", "a"), (2, "Two", "b, c"), (4, "Four", None)])
    assert load.flat_drift(merged, load.flat_rows(now)).count() == 0

    assert load.merge_changes(store, tables(spark, [], [])).count() == 0


def test_only_changed_companies_are_built_anew(spark):
    store = Store(spark, scratch_path(spark, "store"))
    load.merge_changes(store, tables(spark, [(1, "One"), (2, "Two"), (3, "Three")], [(1, 1, "a"), (2, 2, "b")]))
    far = 3 * load.FLAT_PART_SPAN
    now = tables(spark, [(1, "Uno"), (2, "Due"), (far, "Far"), (far + 1, "Further")], [(1, 1, "a"), (3, 2, "c")])
    touched = spark.createDataFrame([(2,), (2,), (far,), (None,)], "company_id long")
    load.rebuild_flat_companies(store, now, touched, "refresh-0")
    rows = Counter((r["company_id"], r["brand"], r["models"]) for r in store.read_parts(load.FLAT_BY_COMPANY).collect())
    # Companies 1 and 3 were not named, so their rows stay; the far range is new and therefore built whole.
    assert rows == Counter([(1, "One", "a"), (2, "Due", "c"), (3, "Three", None), (far, "Far", None), (far + 1, "Further", None)])


def test_a_merge_builds_the_report_once_and_compares_no_cells(spark, monkeypatch):
    built, denormalize = [], load.D.denormalize
    monkeypatch.setattr(load.D, "denormalize", lambda *a, **b: built.append(a) or denormalize(*a, **b))
    store = Store(spark, scratch_path(spark, "store"))
    flat = load.merge_changes(store, tables(spark, [(1, "One"), (2, "Two")], [(1, 1, "a")]))
    assert len(built) == 1
    drift = load.flat_drift(flat, load.flat_rows(tables(spark, [(1, "One")], [(1, 1, "b")])))
    ids = drift.select("company_id").distinct()
    assert {r["company_id"] for r in ids.collect()} == {1, 2}
    assert "Generate" not in ids._jdf.queryExecution().optimizedPlan().toString()


def test_drift_counts_repeated_rows_and_tells_nulls_apart(spark):
    def flat(*rows):
        cells = len(load.FLAT.names) - 2
        return spark.createDataFrame([(i, a, b, *[None] * cells) for i, a, b in rows], load.FLAT_BY_COMPANY_SCHEMA)

    old = flat((1, "a", None), (2, "a", None), (2, "a", None), (3, "a", "b"), (3, None, None), (None, "a", "b"), (5, "", None))
    new = flat((1, None, "a"), (2, "a", None), (3, None, None), (3, "a", "b"), (None, "a", "c"), (5, None, None))
    drift = {r["company_id"]: (r["flat_rows"], r["store_rows"], r["changed_columns"]) for r in load.flat_drift(old, new).collect()}
    assert drift == {1: (1, 1, ["brand", "models"]), 2: (2, 1, []), None: (1, 1, ["models"]), 5: (1, 1, ["brand"])}


def test_income_outliers_lie_outside_the_band(spark):
    rnd = random.Random(4)
    rows = [(i, 2000 + i % 2, rnd.randrange(-500, 500)) for i in range(3000)] + [(1, 2000, None), (9, 2009, 5), (9, 2009, 5)]
    found = estimates.income_outliers_by_year(spark.createDataFrame(rows, NORMALIZED["OperatingIncome"])).collect()
    got = Counter((r["company_id"], r["year"], r["income"]) for r in found)
    want = Counter()
    for year in (2000, 2001, 2009):
        known = sorted(v for _, y, v in rows if y == year and v is not None)
        band = {(r["low"], r["high"]) for r in found if r["year"] == year}
        if year == 2009:
            assert not band
            continue
        ((low, high),) = band
        for limit, rank in ((low, math.ceil(len(known) / 100)), (high, math.ceil(99 * len(known) / 100))):
            ranks = [n for n, v in enumerate(known, 1) if v == limit]
            assert min(abs(n - rank) for n in ranks) <= len(known) / 1000
        want += Counter(r for r in rows if r[1] == year and r[2] is not None and not low <= r[2] <= high)
    assert got == want
