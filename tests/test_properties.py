"""Generated sheets: the round trip gives the canonical form of every loaded row.

Rows are made up by the strategies below: names with stray white space,
founders with line breaks and tabs, signed incomes, text or native dates,
rows repeated under a new row number, and now and then a fault that
rejects its workbook.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from normflat.plans import denormalize as D
from normflat.plans import normalize as N
from tests.sheet_model import Intake
from tests.test_golden import COUNTRIES, ENGINES, SAVED, dims, sheet_frame

WORD = st.text(alphabet="abcdefghijklmnopqrstuvwxyzÅéü ", min_size=1, max_size=8).map(str.strip).filter(bool)
NICE = [c[3] for c in COUNTRIES if ", " not in c[3]]
ENGINE_NAMES = [e[1] for e in ENGINES]


@st.composite
def sheet_row(draw):
    models = ", ".join(draw(st.lists(WORD, min_size=1, max_size=4)))
    founders = ",".join(draw(st.sampled_from(["", " ", "\n", "\t"])) + w + draw(st.sampled_from(["", " ", "\t"]))
                        for w in draw(st.lists(WORD, min_size=1, max_size=3)))
    engines = ", ".join(draw(st.lists(st.sampled_from(ENGINE_NAMES), min_size=1, max_size=4, unique=True)))
    years = draw(st.lists(st.integers(1990, 2030), min_size=1, max_size=4, unique=True))
    income = "\n".join(f"{y}: {draw(st.integers(-10**12, 10**12))}" for y in years)
    day = draw(st.dates(dt.date(1850, 1, 1), dt.date(2020, 12, 31)))
    native = draw(st.booleans())
    country = draw(st.sampled_from(NICE))
    hq = f"{draw(WORD)}, {draw(st.sampled_from(NICE))}"
    ceo = draw(st.sampled_from(["", " ", "\t"])) + draw(WORD) + draw(st.sampled_from(["", " ", "\t "]))
    ev = draw(st.sampled_from(["Y", "N", "y", None]))
    row = [draw(WORD), models, ceo, country, hq, engines, founders,
           None if native else f"{day.day}/{day.month}/{day.year}", day if native else None, ev, income]
    if draw(st.integers(0, 9)) == 0:
        row[draw(st.sampled_from([3, 5]))] = "nowhere"
    return row


@st.composite
def workbooks(draw):
    out = []
    for i in range(draw(st.integers(1, 3))):
        rows = draw(st.lists(sheet_row(), min_size=1, max_size=5))
        rows += rows[:draw(st.integers(0, 1))]
        out.append((f"intake/2024-06-0{i + 1}/w{i}.xlsx", rows))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(books=workbooks())
def test_round_trip_is_canonical(spark, books):
    country, engine = dims(spark)
    sheet = None
    model_rows = []
    for name, rows in books:
        df = sheet_frame(spark, rows, name)
        sheet = df if sheet is None else sheet.unionByName(df)
        for i, r in enumerate(rows):
            model_rows.append({"src_file": name, "src_row": 5 + i, "src_modified": SAVED,
                               **dict(zip(["brand", "models", "ceo", "country", "headquarters", "engine_types",
                                           "founders", "foundation", "foundation_date", "ev", "operating_income"], r))})
    keyed = N.keyed_rows(sheet, country, engine, N.NextKeys())
    tables = N.normalized_tables(keyed)
    tables["Country"], tables["Engine"] = country, engine
    got = Counter(tuple(r) for r in D.denormalize(tables).collect())
    m = Intake(sheet=model_rows, country=[dict(zip(["id", "iso", "name", "nicename", "iso3", "numcode",
                                                    "phonecode"], c)) for c in COUNTRIES],
               engine=[{"id": i, "type": t} for i, t in ENGINES])
    assert got == m.round_trip()
