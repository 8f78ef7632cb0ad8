"""Splitting a small store into rows that keep every constraint and rows that do not."""

from __future__ import annotations

import datetime as dt

from normflat.plans.quarantine import TABLES, enforce_constraints
from normflat.session import scratch_path
from normflat.sources.tables import NORMALIZED

DAY = dt.date(1950, 1, 2)

# Made up: company 1 is fine, 2 has a key held twice, 3 no known country, 4 no CEO.
ROWS = {
    "Country": [(7, "GE", "GEORGIA", "Georgia", None, None, 995)],
    "Engine": [(0, "gasoline")],
    "Company": [(1, "A", "B", 7, DAY, True), (1, "A", "B", 7, DAY, True), (2, "C", "D", 7, DAY, True), (2, "C", "E", 7, DAY, True),
                (3, "F", "G", 8, DAY, False), (4, "H", None, 7, DAY, False)],
    "Model": [(1, 1, "x" * 80), (2, 1, "x" * 81), (3, 2, "y"), (4, 9, "z"), (5, 1, None), (6, 1, "")],
    "Founder": [(1, 3, "n")],
    "Headquarter": [],
    "EngineType": [(1, 0), (1, 0), (1, 5)],
    "OperatingIncome": [(1, 2000, 5), (1, 2000, 6), (1, 2001, 5)],
}


def test_rows_are_split_by_constraint(spark):
    tables = {t: spark.createDataFrame(ROWS[t], NORMALIZED[t]) for t in NORMALIZED}
    path = scratch_path(spark, "constrained-test")
    counts = {r[0]: tuple(r[1:]) for r in enforce_constraints(tables, path).collect()}
    assert counts == {"Company": (6, 1, 4, 1), "Model": (6, 0, 4, 2), "Founder": (1, 0, 1, 0), "Headquarter": (0, 0, 0, 0),
                      "EngineType": (3, 1, 1, 1), "OperatingIncome": (3, 0, 2, 1)}
    broken = {(r["id"], r["ceo"]): r["broken"] for r in spark.read.parquet(f"{path}/quarantine/Company").collect()}
    assert broken == {(2, "D"): ["primary_key:id"], (2, "E"): ["primary_key:id"], (3, "G"): ["foreign_key:country_id"], (4, None): ["not_null:ceo"]}

    kept = tables | {t: spark.read.schema(NORMALIZED[t]).parquet(f"{path}/kept/{t}") for t in TABLES}
    again = enforce_constraints(kept, scratch_path(spark, "constrained-test"))
    assert again.where("copies_dropped + quarantined_rows > 0").count() == 0
