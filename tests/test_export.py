"""Companies written back as workbooks, against a row-by-row model, and loaded again; made-up rows but for the exported tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from normflat.plans import export, load
from normflat.session import scratch_path, ship_package
from normflat.sources.store import Store
from normflat.sources.tables import NORMALIZED, SHEET_CELLS, read_export
from normflat.sources.xlsx import decode_workbook
from normflat.sources.xlsx_writer import encode_workbook
from tests.conftest import data_dir
from tests.sheet_model import label_ids, parse, violations

DAY = dt.date(1950, 1, 2)


def plain_export(tables: dict) -> tuple[Counter, set[int]]:
    """Exported sheet rows and the ids set aside, one company at a time."""
    data = {name: [r.asDict() for r in df.collect()] for name, df in tables.items()}
    countries, engines = label_ids(data["Country"], "nicename"), label_ids(data["Engine"], "type")
    country, engine = {r["id"]: r["nicename"] for r in data["Country"]}, {r["id"]: r["type"] for r in data["Engine"]}
    held = {name: defaultdict(list) for name in ("Model", "Founder", "Headquarter", "EngineType", "OperatingIncome")}
    for name, of in held.items():
        for r in data[name]:
            of[r["company_id"]].append(r)
    companies = defaultdict(set)
    for r in data["Company"]:
        if r["id"] is not None:
            companies[r["id"]].add(tuple(r.values()))
    rows, aside = Counter(), set()
    for i, copies in companies.items():
        own = dict(zip(NORMALIZED["Company"].names, next(iter(copies))))
        models = [r["name"] for r in sorted(held["Model"][i], key=lambda r: (r["id"], r["name"] or ""))]
        founders = [r["full_name"] for r in sorted(held["Founder"][i], key=lambda r: (r["id"], r["full_name"] or ""))]
        links = sorted(r["engine_id"] for r in held["EngineType"][i])
        incomes = sorted(((r["year"], r["income"]) for r in held["OperatingIncome"][i]), key=str)
        places = [(r["city"], r["country_id"]) for r in held["Headquarter"][i]]

        def listed(items: list, sep: str) -> str | None:
            return sep.join(x for x in items if x is not None) if any(x is not None for x in items) else None

        place = None if len(places) != 1 or places[0][0] is None or country.get(places[0][1]) is None else f"{places[0][0]}, {country[places[0][1]]}"
        raw = {"src_file": "", "src_row": 0, "brand": own["brand"], "models": listed(models, ", "), "ceo": own["ceo"],
               "country": country.get(own["country_id"]), "headquarters": place, "engine_types": listed([engine.get(x) for x in links], ", "),
               "founders": listed(founders, ",\n"), "foundation": own["foundation"] and own["foundation"].strftime("%d/%m/%Y"), "foundation_date": None,
               "ev": "Y" if own["ev"] else "N", "operating_income": listed([None if v is None else f"{y}: {v}" for y, v in incomes], "\n")}
        p = parse(raw)
        same = len(copies) == 1 and not violations(raw, p, countries, engines) and (
            p["ceo"], countries[p["country"]][0], p["foundation"], p["ev"]) == tuple(own[c] for c in ("ceo", "country_id", "foundation", "ev"))
        same = same and p["models"] == models and p["founders"] == founders and sorted(min(engines[x]) for x in p["engine_types"]) == links
        if same and sorted(p["operating_income"], key=str) == incomes and [(p["hq_city"], min(countries[p["hq_country"]]))] == places:
            rows[tuple(raw[c] for c in SHEET_CELLS)] += 1
        else:
            aside.add(i)
    return rows, aside


def made_up(spark) -> dict:
    """Companies of which most have one thing that a sheet row cannot hold."""
    company = [(i, f"B{i}", "A B", 1, DAY, True) for i in range(1, 30)] + [(2, "B2", "A B", 1, DAY, True), (4, "other", "A B", 1, DAY, True)]
    company += [(30, "", "", 1, DAY, False), (31, "_x0041_ \r<&\x01", "é\U0001F697", 1, DAY, False), (32, "x", " padded", 1, DAY, True),
                (33, "x", "y", 2, DAY, True), (34, "x", None, 1, DAY, True), (35, "x", "y", 1, DAY, None), (36, "x", "y", 1, None, True),
                (37, "x", "y", 4, DAY, True)]
    ids = sorted({r[0] for r in company})
    model = {i: ["One", "", "Two,"] for i in ids} | {5: ["One, Two"], 6: [None, "One"], 7: []}
    founder = {i: ["A B", ""] for i in ids} | {8: ["A,B"], 9: [" A"], 10: ["A\tB"], 11: []}
    place = {i: [(1, "Port, Old")] for i in ids} | {12: [(1, "P"), (1, "P")], 13: [(3, "P")], 14: [(4, "P")], 15: [], 16: [(1, None)]}
    link = {i: [1, 0] for i in ids} | {17: [0, 0], 18: [9], 19: [2], 20: [3], 21: [], 22: [0, 9]}
    income = {i: [(2021, -5), (2020, 7)] for i in ids} | {23: [(2020, None)], 24: [(2020, 1), (2020, 2)], 25: [], 26: [(2020, 1), (2021, None)]}
    numbered = {name: [(k, i, x) for k, (i, x) in enumerate((i, x) for i in held for x in held[i])] for name, held in
                {"Model": model, "Founder": founder, "Headquarter": place, "EngineType": link, "OperatingIncome": income}.items()}
    rows = {
        "Country": [(1, "A", "A", "Aland", None, None, 1), (2, "B", "B", "Twice", None, None, 1), (3, "C", "C", "Twice", None, None, 1), (4, "D", "D", "X, Y", None, None, 1)],
        "Engine": [(0, "gas"), (1, "diesel"), (2, "a, b"), (3, "gas")], "Company": company,
        "Model": [*numbered["Model"], (900, 99, None)], "Founder": numbered["Founder"], "Headquarter": [(k, i, *x) for k, i, x in numbered["Headquarter"]],
        "EngineType": [(i, x) for _, i, x in numbered["EngineType"]], "OperatingIncome": [(i, *x) for _, i, x in numbered["OperatingIncome"]]}
    return {name: spark.createDataFrame(rows[name], schema) for name, schema in NORMALIZED.items()}


@pytest.mark.parametrize("scale", ["made-up", "odd"])
def test_exported_companies_match_the_model_and_load_again(spark, scale):
    ship_package(spark)
    tables = made_up(spark) if scale == "made-up" else read_export(spark, data_dir(scale))
    want, aside = plain_export(tables)
    back, left = export.export_companies(tables, scratch_path(spark, "export"))
    assert {r["company_id"] for r in left.collect()} == aside
    assert Counter(tuple(r) for r in back.select(SHEET_CELLS).collect()) == want
    assert want and aside
    if scale == "made-up":
        assert set(range(1, 38)) - aside == {1, 2, 3, 27, 28, 29, 30, 31, 37}
        reasons = {r["company_id"]: r["cells"] for r in left.collect()}
        assert [reasons[i] for i in (4, 5, 9, 12, 17, 24, 33)] == [["brand"], ["models"], ["founders"], ["headquarters"], ["engine_types"], ["operating_income"], ["country"]]

    store = Store(spark, scratch_path(spark, "store"))
    written = load.normalize_batch(store, back.selectExpr("*", "timestamp_ntz'2024-01-01' AS src_modified"), tables["Country"], tables["Engine"])
    assert written["Company"] == sum(want.values())


def test_an_empty_store_gives_no_workbook(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in NORMALIZED.items()}
    back, left = export.export_companies(tables, scratch_path(spark, "export"))
    assert back.count() == left.count() == 0


def test_a_workbook_holds_texts_exactly():
    rows = [["a\nb\r\tc", "", None, "_x000D_", "<&>\"'", "\x00\x1f\uFFFF", " ", "\U0001F697"], [None, "x"]]
    found = [(r, cells[:8]) for r, cells, _ in decode_workbook(encode_workbook(["head"], rows))]
    assert found == [(5, rows[0]), (6, [None, "x", *[None] * 6])]
