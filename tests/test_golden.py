"""A three-row sheet loaded into an empty store and flattened, plus one-change variants.

The rows are invented for the test. Every generated table and the flat
report are spelled out; each variant changes one cell and checks which
rule rejects the workbook (or that it still loads).
"""

from __future__ import annotations

import datetime as dt

import pytest

from normflat.plans import load as L
from normflat.plans import sheet as S
from normflat.sources.store import Store
from normflat.sources.tables import COUNTRY, ENGINE, MAKER_SHEET

SAVED = dt.datetime(2024, 5, 12, 9, 30)

GOLDEN = [
    ["Aster", "Vela GT, Comet, Comet", " Ada Lind\t", "Sweden", "Lund, Sweden", "electric, gasoline",
     "Ola Berg,\n\tMia Holm", "1/2/1927", None, "Y", "2022: 900\n2021: -50"],
    ["Borealis", "Ridge", "Sam Ortiz", "United States", "Troy, Michigan, United States", "diesel",
     "Lee Park", None, dt.date(1903, 6, 16), "N", "2021: 5000000000"],
    ["Cirrus", "C1,C2, Brisé", "Kai Mori", "Japan", "Bonn, Germany", "gas, diesel",
     "Rin Abe , Noa Ito,", "28/08/1886", None, "y", "2020: 0"],
]

COUNTRIES = [
    (8, "AQ", "ANTARCTICA", "Antarctica", None, None, 0),
    (53, "CI", "COTE D'IVOIRE", "Cote D'Ivoire", "CIV", 384, 225),
    (80, "DE", "GERMANY", "Germany", "DEU", 276, 49),
    (107, "JP", "JAPAN", "Japan", "JPN", 392, 81),
    (113, "KR", "KOREA, REPUBLIC OF", "Korea, Republic of", "KOR", 410, 82),
    (147, "NA", "NAMIBIA", "Namibia", "NAM", 516, 264),
    (205, "SE", "SWEDEN", "Sweden", "SWE", 752, 46),
    (226, "US", "UNITED STATES", "United States", "USA", 840, 1),
]

ENGINES = [(0, "gasoline"), (1, "diesel"), (2, "electric"), (3, "gas")]

CELL_INDEX = {"brand": 0, "models": 1, "ceo": 2, "country": 3, "headquarters": 4, "engine_types": 5,
              "founders": 6, "foundation": 7, "foundation_date": 8, "ev": 9, "operating_income": 10}


def sheet_frame(spark, rows, src_file="intake/2024-05-13/golden.xlsx"):
    data = [(src_file, 5 + i, SAVED, *r) for i, r in enumerate(rows)]
    order = ["src_file", "src_row", "src_modified", "brand", "models", "ceo", "country", "headquarters",
             "engine_types", "founders", "foundation", "foundation_date", "ev", "operating_income"]
    df = spark.createDataFrame(data, ", ".join(
        f"{n} {MAKER_SHEET[n].dataType.simpleString()}" for n in order))
    return df.select(*MAKER_SHEET.names)


def dims(spark):
    return spark.createDataFrame(COUNTRIES, COUNTRY), spark.createDataFrame(ENGINES, ENGINE)


def table(store, name, order):
    return sorted(tuple(r) for r in store.read(name).select(*order).collect())


def test_golden_load_and_flatten(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    country, engine = dims(spark)
    written = L.normalize_batch(store, sheet_frame(spark, GOLDEN), country, engine)
    assert written == {"Company": 3, "OperatingIncome": 4, "Model": 6, "Founder": 6, "Headquarter": 3,
                       "EngineType": 5}
    assert table(store, "Company", ["id", "brand", "ceo", "country_id", "foundation", "ev"]) == [
        (0, "Aster", "Ada Lind", 205, dt.date(1927, 2, 1), True),
        (1, "Borealis", "Sam Ortiz", 226, dt.date(1903, 6, 16), False),
        (2, "Cirrus", "Kai Mori", 107, dt.date(1886, 8, 28), False),
    ]
    assert table(store, "Model", ["id", "company_id", "name"]) == [
        (0, 0, "Vela GT"), (1, 0, "Comet"), (2, 0, "Comet"), (3, 1, "Ridge"), (4, 2, "C1,C2"), (5, 2, "Brisé")]
    assert table(store, "Founder", ["id", "company_id", "full_name"]) == [
        (0, 0, "Ola Berg"), (1, 0, "Mia Holm"), (2, 1, "Lee Park"), (3, 2, "Rin Abe"), (4, 2, "Noa Ito"),
        (5, 2, "")]
    assert table(store, "Headquarter", ["id", "company_id", "country_id", "city"]) == [
        (0, 0, 205, "Lund"), (1, 1, 226, "Troy, Michigan"), (2, 2, 80, "Bonn")]
    assert table(store, "EngineType", ["company_id", "engine_id"]) == [(0, 0), (0, 2), (1, 1), (2, 1), (2, 3)]
    assert table(store, "OperatingIncome", ["company_id", "year", "income"]) == [
        (0, 2021, -50), (0, 2022, 900), (1, 2021, 5000000000), (2, 2020, 0)]

    flat = sorted(tuple(r) for r in L.denormalize_to_flat(store, "flat-1").collect())
    assert flat == [
        ("Aster", "Vela GT, Comet, Comet", "Ada Lind", "Sweden", "Lund, Sweden", "gasoline, electric",
         "Ola Berg,\nMia Holm", "01.02.1927", "Y", "2021: -50\n2022: 900"),
        ("Borealis", "Ridge", "Sam Ortiz", "United States", "Troy, Michigan, United States", "diesel",
         "Lee Park", "16.06.1903", "N", "2021: 5000000000"),
        ("Cirrus", "C1,C2, Brisé", "Kai Mori", "Japan", "Bonn, Germany", "diesel, gas",
         "Rin Abe,\nNoa Ito,\n", "28.08.1886", "N", "2020: 0"),
    ]

    # A second load continues every key; a second flatten appends the whole store again.
    again = L.normalize_batch(store, sheet_frame(spark, GOLDEN, "intake/2024-05-14/golden.xlsx"), country, engine)
    assert again["Company"] == 3
    assert [r[0] for r in table(store, "Company", ["id"])] == [0, 1, 2, 3, 4, 5]
    assert [r[0] for r in table(store, "Model", ["id"])] == list(range(12))
    L.denormalize_to_flat(store, "flat-2")
    assert store.row_counts()["Flat"] == 3 + 6


def test_single_stored_company_then_load(spark, tmp_path):
    """After a store holding exactly one company, the next company id is 1."""
    store = Store(spark, str(tmp_path / "store"))
    country, engine = dims(spark)
    L.normalize_batch(store, sheet_frame(spark, GOLDEN[:1]), country, engine)
    L.normalize_batch(store, sheet_frame(spark, GOLDEN[1:2], "intake/2024-05-14/b.xlsx"), country, engine)
    assert table(store, "Company", ["id", "brand"]) == [(0, "Aster"), (1, "Borealis")]
    assert table(store, "Headquarter", ["id", "company_id"]) == [(0, 0), (1, 1)]


def variant(column, value, row=0):
    rows = [list(r) for r in GOLDEN]
    rows[row][CELL_INDEX[column]] = value
    if column == "foundation":
        rows[row][CELL_INDEX["foundation_date"]] = None
    return rows


REJECTED = [
    ("foundation", "31/02/2020", "bad_date"),
    ("foundation", "1/2/03", "bad_date"),
    ("foundation", "01/01/0000", "bad_date"),
    ("foundation", "16.06.1903", "bad_date"),
    ("models", None, "not_null"),
    ("ceo", None, "not_null"),
    ("headquarters", None, "not_null"),
    ("engine_types", None, "not_null"),
    ("founders", None, "not_null"),
    ("foundation", None, "not_null"),
    ("operating_income", None, "not_null"),
    ("brand", None, "not_null"),
    ("country", "sweden", "unknown_country"),
    ("engine_types", "hybrid", "unknown_engine"),
    ("engine_types", "gas,diesel", "unknown_engine"),
    ("engine_types", "gas, gas", "repeated_engine"),
    ("headquarters", "Seoul, Korea, Republic of", "unknown_hq_country"),
    ("headquarters", "Japan", "no_city"),
    ("operating_income", "2020: 1.5", "bad_income"),
    ("operating_income", "2020:1", "bad_income"),
    ("operating_income", "2020: 1\n", "bad_income"),
    ("operating_income", "2020: 1_000", "bad_income"),
    ("operating_income", "2020: 1\n2020: 2", "repeated_year"),
    ("models", "M" * 81, "too_long"),
]


@pytest.mark.parametrize("column,value,rule", REJECTED)
def test_rejected_variant(spark, column, value, rule):
    country, engine = dims(spark)
    sheet = sheet_frame(spark, variant(column, value))
    found = {(r["column_name"], r["rule"]) for r in S.violations(sheet, country, engine).collect()}
    assert (column, rule) in found


def test_faulty_workbook_loads_nothing(spark, tmp_path):
    """One bad cell keeps its whole workbook out; a clean workbook of the same batch loads."""
    country, engine = dims(spark)
    clean = sheet_frame(spark, GOLDEN, "intake/2024-05-13/clean.xlsx")
    faulty = sheet_frame(spark, variant("engine_types", "gas, gas", row=2), "intake/2024-05-13/faulty.xlsx")
    store = Store(spark, str(tmp_path / "store"))
    written = L.normalize_batch(store, clean.unionByName(faulty), country, engine)
    assert written["Company"] == 3
    assert written["EngineType"] == 5
    status = {r["src_file"]: r["loaded"] for r in S.workbook_status(clean.unionByName(faulty), country, engine).collect()}
    assert status == {"intake/2024-05-13/clean.xlsx": True, "intake/2024-05-13/faulty.xlsx": False}


ACCEPTED = [
    ("ev", None, "Company", ["ev"], (False,)),
    ("founders", "Ola\nBerg", "Founder", ["full_name"], ("OlaBerg",)),
    ("operating_income", "2020: 1: 2", "OperatingIncome", ["year", "income"], (2020, 1)),
    ("operating_income", "2020: 7\r\n2021: 8", "OperatingIncome", ["year", "income"], (2021, 8)),
    ("foundation", " 1/2/1927", "Company", ["foundation"], (dt.date(1927, 2, 1),)),
]


@pytest.mark.parametrize("column,value,name,cols,expected", ACCEPTED)
def test_accepted_variant(spark, tmp_path, column, value, name, cols, expected):
    country, engine = dims(spark)
    store = Store(spark, str(tmp_path / "store"))
    written = L.normalize_batch(store, sheet_frame(spark, variant(column, value)), country, engine)
    assert written["Company"] == 3
    first = store.read(name).where("company_id = 0" if name != "Company" else "id = 0").select(*cols)
    assert expected in [tuple(r) for r in first.collect()]


def test_blank_row_is_skipped(spark, tmp_path):
    country, engine = dims(spark)
    rows = GOLDEN + [[None] * 11]
    store = Store(spark, str(tmp_path / "store"))
    assert L.normalize_batch(store, sheet_frame(spark, rows), country, engine)["Company"] == 3


def test_two_headquarters_give_two_flat_rows(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    country, engine = dims(spark)
    L.normalize_batch(store, sheet_frame(spark, GOLDEN), country, engine)
    extra = spark.createDataFrame([(99, 0, 80, "Kiel")], "id bigint, company_id bigint, country_id int, city string")
    store.append("Headquarter", extra, "extra")
    flat = L.denormalize_to_flat(store, "flat")
    hq = sorted(r["headquarters"] for r in flat.where("brand = 'Aster'").collect())
    assert hq == ["Kiel, Germany", "Lund, Sweden"]


def test_keyed_flat_merge_rewrites_only_touched_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(L, "FLAT_PART_SPAN", 2)
    store = Store(spark, str(tmp_path / "store"))
    country, engine = dims(spark)
    L.normalize_batch(store, sheet_frame(spark, GOLDEN), country, engine)
    first = sorted(tuple(r) for r in L.flat_upsert(store).collect())
    assert [r[0] for r in first] == [0, 1, 2]
    L.normalize_batch(store, sheet_frame(spark, GOLDEN, "intake/2024-05-14/golden.xlsx"), country, engine)
    second = sorted(tuple(r) for r in L.flat_upsert(store).collect())
    assert [r[0] for r in second] == [0, 1, 2, 3, 4, 5]
    assert [r[1:] for r in second[3:]] == [r[1:] for r in first]
    last = store.commits(L.FLAT_BY_COMPANY)[-1]
    assert last.covers == [1, 2]
    assert sorted(tuple(r) for r in L.flat_upsert(store).collect()) == second
