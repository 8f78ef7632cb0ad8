"""Intake parsing, validation, keys, child rows and the round trip against the row-by-row model."""

from __future__ import annotations

from collections import Counter

import pytest

from normflat import jobs
from tests.compare import diff, rows_of_spark
from tests.conftest import data_dir
from tests.sheet_model import Intake

SCALES = ["odd", "sf0.01"]
_MODELS: dict[str, Intake] = {}


def model(scale: str) -> Intake:
    if scale not in _MODELS:
        _MODELS[scale] = Intake(data_dir(scale))
    return _MODELS[scale]


def _freeze(v):
    if isinstance(v, list):
        return tuple(_freeze(x) for x in v)
    if isinstance(v, tuple):
        return tuple(_freeze(x) for x in v)
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(_freeze(x) for x in r) for r in df.collect())


@pytest.mark.parametrize("scale", SCALES)
def test_parse_wide_rows(spark, scale):
    m = model(scale)
    cols = ["src_file", "src_row", "brand", "models", "ceo", "country", "hq_city", "hq_country",
            "engine_types", "founders", "foundation", "ev", "operating_income"]
    want = Counter(tuple(_freeze(p[c]) for c in cols) for p in m.parsed)
    got = spark_rows(jobs.parse_wide_rows(spark, data_dir(scale)).select(*cols))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_validate_batch(spark, scale):
    m = model(scale)
    want = Counter({(r["src_file"], r["src_row"], c, rule): 1
                    for r, b in zip(m.rows, m.bad) for c, rule in b})
    got = rows_of_spark(jobs.validate_batch(spark, data_dir(scale)))
    assert got == want, diff(got, want)
    assert sum(want.values()) > 0


@pytest.mark.parametrize("scale", SCALES)
def test_workbook_load_status(spark, scale):
    m = model(scale)
    per = {}
    for r in m.sheet:
        per.setdefault(r["src_file"], [0, set(), 0])
    for r, b in zip(m.rows, m.bad):
        e = per[r["src_file"]]
        e[0] += 1
        if b:
            e[1].add(r["src_row"])
    distinct = {(r["src_file"], r["src_row"], c, rule) for r, b in zip(m.rows, m.bad) for c, rule in b}
    for f, _, _, _ in distinct:
        per[f][2] += 1
    want = Counter({(f, n, len(bad), v, v == 0): 1 for f, (n, bad, v) in per.items()})
    got = rows_of_spark(jobs.workbook_load_status(spark, data_dir(scale)))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_assign_company_keys(spark, scale):
    m = model(scale)
    want = Counter((cid, r["src_file"], r["src_row"]) for cid, r, _ in m.keyed(only_clean=False))
    got = rows_of_spark(jobs.assign_company_keys(spark, data_dir(scale)))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_assign_child_keys(spark, scale):
    ch = model(scale).children(only_clean=False)
    want = Counter()
    for kind in ("Model", "Founder"):
        want.update((kind, cid, pos, i) for i, cid, pos, _ in ch[kind])
    want.update(("Headquarter", cid, 0, i) for i, cid, _, _ in ch["Headquarter"])
    got = rows_of_spark(jobs.assign_child_keys(spark, data_dir(scale)))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_child_rows(spark, scale):
    ch = model(scale).children(only_clean=False)
    folder = data_dir(scale)
    cases = [
        (jobs.explode_models, Counter((cid, pos, n) for _, cid, pos, n in ch["Model"])),
        (jobs.explode_founders, Counter((cid, pos, n) for _, cid, pos, n in ch["Founder"])),
        (jobs.explode_engine_links, Counter(ch["EngineType"])),
        (jobs.explode_income, Counter(ch["OperatingIncome"])),
        (jobs.extract_headquarters, Counter((cid, city, c) for _, cid, c, city in ch["Headquarter"])),
    ]
    for job, want in cases:
        got = rows_of_spark(job(spark, folder))
        assert got == want, f"{job.__name__}: {diff(got, want)}"


@pytest.mark.parametrize("scale", SCALES)
def test_encode_company_country(spark, scale):
    m = model(scale)
    want = Counter()
    for cid, r, p in m.keyed(only_clean=False):
        for cc in m.countries.get(p["country"], [None]) if p["country"] is not None else [None]:
            want[(cid, p["brand"], p["ceo"], cc, p["foundation"], p["ev"])] += 1
    got = rows_of_spark(jobs.encode_company_country(spark, data_dir(scale)))
    assert got == want, diff(got, want)


@pytest.mark.parametrize("scale", SCALES)
def test_round_trip(spark, scale):
    want = model(scale).round_trip()
    got = rows_of_spark(jobs.round_trip(spark, data_dir(scale)))
    assert got == want, diff(got, want)
    assert sum(want.values()) > 0


@pytest.mark.parametrize("scale", SCALES)
def test_country_miss_suggestions(spark, scale):
    m = model(scale)
    cells = Counter(r["country"] for r in m.rows if r["country"] is not None)
    folded = {}
    for c in sorted(m.country, key=lambda c: c["id"]):
        if c["nicename"] is not None:
            folded.setdefault(c["nicename"].strip().casefold(), c)
    want = Counter()
    for cell, n in cells.items():
        if cell in m.countries:
            continue
        hit = folded.get(cell.strip().casefold())
        want[(cell, n, hit["id"] if hit else None, hit["nicename"] if hit else None)] += 1
    got = rows_of_spark(jobs.country_miss_suggestions(spark, data_dir(scale)))
    assert got == want, diff(got, want)
    assert any(k[2] is not None for k in want)
