"""Copies of companies, salvaged workbooks, checked flat rows and merged stores; all rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from normflat.plans import combine, load, quarantine, revise, salvage, withdraw
from normflat.plans.constraints import CHILD_TABLES
from normflat.session import scratch_path
from normflat.sources.store import FLAT_TABLE, Store
from normflat.sources.tables import LOAD_ORDER, NORMALIZED, read_export, read_table
from tests.conftest import data_dir
from tests.test_load_identity import rows

DAY = dt.date(2001, 2, 3)


@pytest.fixture
def dims(spark):
    country, engine = (read_table(spark, data_dir("sf0.001"), t) for t in ("country_ref", "engine_ref"))
    return [country.where("id <= 3").withColumn("nicename", F.when(F.col("id") == 1, "Germany").otherwise(F.col("nicename"))), engine]


def new_store(spark, tables: dict[str, list[tuple]] | None = None) -> Store:
    store = Store(spark, scratch_path(spark, "revise-test"))
    store.ensure_tables()
    for name, data in (tables or {}).items():
        store.append(name, spark.createDataFrame(data, NORMALIZED[name]), "made-up")
    return store


def contents(store: Store) -> dict[str, Counter]:
    return {name: Counter(tuple(r) for r in store.read(name).collect()) for name in LOAD_ORDER}


def plain_copies(tables: dict[str, Counter]) -> dict[int, int]:
    """Removed companies and the ones that stay, by comparing everything that is stored about them."""
    held = defaultdict(lambda: defaultdict(Counter))
    for name in CHILD_TABLES:
        names = NORMALIZED[name].names
        at = names.index("company_id")
        for row, n in tables[name].items():
            held[row[at]][name][tuple(v for c, v in zip(names, row) if c not in ("id", "company_id"))] += n
    groups = defaultdict(set)
    for company_id, *own in tables["Company"]:
        groups[tuple(own), repr({name: sorted(held[company_id][name].items(), key=repr) for name in CHILD_TABLES})].add(company_id)
    return {i: min(g) for g in groups.values() for i in g if i != min(g)}


def test_only_equal_companies_are_copies(spark):
    own = ("Made Up", None, 3, DAY, True)
    company = [(k, *own) for k in range(1, 13)] + [(13, None, "Made Up", 3, DAY, True), (14, "Made Up", "", 3, DAY, True), (2, *own)]
    model = [(1, 1, "A"), (2, 1, "B"), (3, 2, "B"), (4, 2, "A"), (5, 3, "A"), (6, 4, "A"), (7, 4, "A"), (8, 5, None), (9, 6, "")]
    model += [(20 + k, k, "A") for k in (7, 8)] + [(30, 99, "A")]
    founder = [(1, 7, "X"), (2, 8, "X"), (3, 9, "A")]
    links, incomes = [(10, 1), (10, 1), (11, 1)], [(11, 2020, 5), (12, 2020, None)]
    store = new_store(spark, {"Company": company, "Model": model, "Founder": founder, "EngineType": links, "OperatingIncome": incomes})
    before = contents(store)
    kept, removed = revise.collapse_reloaded(store, scratch_path(spark, "kept"))
    assert {r["company_id"]: r["kept_id"] for r in removed.collect()} == plain_copies(before) == {2: 1, 8: 7}
    after = contents(kept)
    assert after["Company"] == Counter({r: n for r, n in before["Company"].items() if r[0] not in (2, 8)})
    assert after["Model"] == Counter({r: n for r, n in before["Model"].items() if r[1] not in (2, 8)})
    assert after["OperatingIncome"] == before["OperatingIncome"] and contents(store) == before
    assert revise.collapse_reloaded(kept, scratch_path(spark, "kept"))[1].count() == 0


def test_a_workbook_loaded_twice_is_collapsed_once(spark, dims):
    store = new_store(spark)
    sheet = rows(spark, *({"country": "Germany", "src_row": 5 + k, "brand": f"B{k % 3}"} for k in range(5)))
    for batch in ("monday", "tuesday"):
        load.normalize_batch(store, sheet, *dims, batch_id=batch)
    kept, removed = revise.collapse_reloaded(store, scratch_path(spark, "kept"))
    assert removed.count() == 7 and kept.read("Company").count() == 3
    assert {r["company_id"] for r in kept.read("Model").collect()} == {0, 1, 2}
    assert sum(load.normalize_batch(kept, sheet, *dims, batch_id="tuesday").values()) == 0  # the batch stays known


def test_faultless_rows_of_rejected_workbooks_are_salvaged(spark, dims):
    good = {"country": "Germany"}
    sheet = rows(spark, good | {"src_file": "a", "src_row": 5}, good | {"src_file": "b", "src_row": 5}, good | {"src_file": "b", "src_row": 6, "ev": "Y"},
                 good | {"src_file": "b", "src_row": 6, "ev": "Y"}, {"src_file": "b", "src_row": 7}, {"src_file": "b", "src_row": 7}, {"src_file": "c"})
    store = new_store(spark)
    want = [("b", 3, 2, 1, 3), ("c", 0, 1, None, None)]
    assert sorted(tuple(r) for r in salvage.salvage_rejected(store, sheet, *dims).collect()) == want
    before = contents(store)
    assert sum(before["Company"].values()) == 4 and {r[1] for r in before["Model"]} == {0, 1, 2, 3}
    aside = store.read(salvage.SET_ASIDE_TABLE)
    cells = aside.drop("violations")
    assert cells.exceptAll(sheet).count() == 0 and cells.columns == sheet.columns
    assert {tuple(v) for r in aside.collect() for v in r["violations"]} == {("country", "unknown_country")}
    assert sorted(tuple(r) for r in salvage.salvage_rejected(store, sheet, *dims).collect()) == want
    assert contents(store) == before and store.read(salvage.SET_ASIDE_TABLE).count() == 3


def test_flat_rows_that_break_a_constraint_are_refused(spark, dims):
    full = {"Model": [(1, 1, "A")], "Founder": [(1, 1, "")], "Headquarter": [(1, 1, 1, "C"), (2, 1, 1, "D")], "EngineType": [(1, 1)], "OperatingIncome": [(1, 2020, 1)]}
    store = new_store(spark, full | {"Company": [(1, "B", "C", 1, DAY, True), (2, "B" * 81, "\U0001F600" * 120, 1, DAY, True), (2, "B" * 81, "\U0001F600" * 120, 1, DAY, True)]})
    store.seed_if_empty("Country", dims[0])
    store.seed_if_empty("Engine", dims[1])
    for _ in range(2):
        got = {(r["company_id"], r["column_name"], r["rule"]): r["refused_rows"] for r in quarantine.append_checked_flat(store, "once").collect()}
        empty = ("models", "headquarters", "engine_types", "founders", "operating_income")
        assert got == {(2, "brand", "too_long"): 2} | {(2, c, "not_null"): 2 for c in empty}
        assert store.read(FLAT_TABLE).count() == 2 and store.read(quarantine.REFUSED_TABLE).count() == 2


def test_a_merged_store_keeps_both_apart(spark):
    one = {"Company": [(5, "B", "C", 1, DAY, True)], "Model": [(7, 5, "A"), (8, 40, "orphan")]}
    store = new_store(spark, one)
    other = read_export(spark, data_dir("odd"))
    before = contents(store)
    for _ in range(2):
        combine.merge_into(store, other, "other")
    for name in LOAD_ORDER:
        added = store.read_batch(name, "other")
        assert contents(store)[name] - before[name] == Counter(tuple(r) for r in added.collect())
        assert added.count() == other[name].count()
        for c in {"id", "company_id"} & set(added.columns):
            old, new = ([r[0] for r in t.select(c).distinct().orderBy(c).collect()] for t in (other[name], added))
            assert len({b - a for a, b in zip(old, new)}) == 1 and len(old) == len(new) and (c == "id" or min(new) > 40)
    assert store.read("Company").groupBy("id").count().where(F.col("id") <= 40).count() == 1


def test_each_daily_run_returns_its_own_rows(spark, dims):
    store, sheet = new_store(spark), rows(spark, {"country": "Germany"})
    for run in range(1, 4):
        assert load.daily_refresh(store, sheet, "2024-05-13", *dims).count() == 1
        assert store.read(FLAT_TABLE).count() == run


def test_a_partly_filled_dimension_stays_as_it_is(spark, dims):
    store = new_store(spark)
    store.append("Country", dims[0].limit(2), "by-hand")
    load.seed_dimensions(store, *dims)
    assert store.read("Country").count() == 2 and store.read("Engine").count() == dims[1].count()


def test_withdrawn_workbooks_leave_nothing_but_earlier_rows(spark, dims):
    store = new_store(spark, {"Company": [(0, "Old", "A B", 1, DAY, True)], "Model": [(0, 1, "orphan")], "Headquarter": [(0, 1, 1, "Orphan"), (1, 0, 1, "P")]})
    good = {"country": "Germany"}
    sheet = rows(spark, *[good | {"src_file": f} for f in ("a", "b", "b", "c")], {"src_file": "faulty"})
    load.normalize_batch(store, sheet, *dims, batch_id="load")
    load.flat_upsert(store)
    before, late = contents(store), spark.createDataFrame([("a",), ("b",), ("b",), ("faulty",), ("unknown",)], "src_file string")
    assert before["Company"].total() == 5

    revised, removed = withdraw.withdraw_workbooks(store, scratch_path(spark, "kept"), late, "load")
    # The company of workbook "a" took the id of the orphans, so it had two headquarters in the flat table.
    assert sorted(tuple(r) for r in removed.collect()) == [("a", 1, 2, 1, 1, 2, 1, 2), ("b", 2, 4, 2, 2, 4, 2, 2)]
    after = contents(revised)
    assert {r[0] for r in after["Company"]} == {0, 4} and contents(store) == before
    assert {r[1] for r in after["Headquarter"]} == {0, 1, 4} and (0, 1, "orphan") in after["Model"]
    assert all(not after[name] - before[name] for name in LOAD_ORDER)
    flat = revised.read_parts(load.FLAT_BY_COMPANY)
    assert {r["company_id"] for r in flat.collect()} == {0, 4}
    assert load.flat_drift(flat, load.flat_rows(revised.tables())).count() == 0 and load.merge_flat(revised) == 0

    again, nothing = withdraw.withdraw_workbooks(revised, scratch_path(spark, "kept"), late, "load")
    assert nothing.count() == 0 and contents(again) == after
