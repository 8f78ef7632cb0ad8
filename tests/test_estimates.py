"""Estimates, groups and the flag model against exact answers computed in the test."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest

from normflat import jobs
from tests.conftest import data_dir
from tests.sheet_model import load

SCALES = ["odd", "sf0.01"]


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_models_by_country(spark, scale):
    folder = data_dir(scale)
    country_of = defaultdict(set)
    for c in load(folder, "company_store"):
        country_of[c["id"]].add(c["country_id"])
    exact = defaultdict(set)
    for m in load(folder, "model_store"):
        if m["name"] is not None and m["company_id"] in country_of:
            for cc in country_of[m["company_id"]]:
                exact[cc].add(m["name"])
    got = {r["country_id"]: r["distinct_models"] for r in jobs.approx_distinct_models_by_country(spark, folder).collect()}
    assert set(got) == set(exact)
    for k, names in exact.items():
        assert abs(got[k] - len(names)) <= 0.05 * len(names), (k, got[k], len(names))


@pytest.mark.parametrize("scale", SCALES)
def test_approx_income_quantiles(spark, scale):
    folder = data_dir(scale)
    per_year = defaultdict(list)
    for r in load(folder, "income_store"):
        if r["income"] is not None:
            per_year[r["year"]].append(r["income"])
    got = {r["year"]: r for r in jobs.approx_income_quantiles(spark, folder).collect()}
    assert set(got) == set(per_year)
    for year, values in per_year.items():
        values.sort()
        n = len(values)
        assert got[year]["n"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = got[year][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (year, col, v)
            target = math.ceil(q * n)
            assert min(abs(r - target) for r in ranks) <= 0.01 * n, (year, col, v, target)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_top_model_names(spark, scale):
    folder = data_dir(scale)
    counts = Counter(m["name"] for m in load(folder, "model_store") if m["name"] is not None)
    n = sum(counts.values())
    got = {r["name"]: r["est_rows"] for r in jobs.approx_top_model_names(spark, folder).collect()}
    for name, c in counts.items():
        if c >= 0.01 * n:
            assert name in got
    for name, est in got.items():
        assert counts[name] >= 0.005 * n
        assert abs(est - counts[name]) <= 0.001 * n


def _components(folder):
    ids = {c["id"] for c in load(folder, "company_store")}
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_name = defaultdict(set)
    for f in load(folder, "founder_store"):
        if f["full_name"] and f["company_id"] in ids:
            by_name[f["full_name"]].add(f["company_id"])
    for members in by_name.values():
        first, *rest = sorted(members)
        for other in rest:
            a, b = find(first), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for i in ids:
        groups[find(i)].append(i)
    return {i: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for i in g}


@pytest.mark.parametrize("scale", SCALES)
def test_founder_linked_groups(spark, scale):
    folder = data_dir(scale)
    want = _components(folder)
    got = {r["company_id"]: (r["group_id"], r["group_size"]) for r in jobs.founder_linked_groups(spark, folder).collect()}
    assert got == want


def test_founder_groups_follow_long_chains(spark):
    """A chain of companies linked pairwise by shared names forms one group (made-up names)."""
    from normflat.plans.estimates import founder_linked_groups

    n = 300
    company = spark.createDataFrame([(i, f"B{i}", "C", 1, None, False) for i in range(n)],
                                    "id bigint, brand string, ceo string, country_id int, foundation date, ev boolean")
    rows = [(2 * i, i, f"link{i}") for i in range(n - 1)] + [(2 * i + 1, i + 1, f"link{i}") for i in range(n - 1)]
    founder = spark.createDataFrame(rows, "id bigint, company_id bigint, full_name string")
    got = {r["company_id"]: (r["group_id"], r["group_size"]) for r in founder_linked_groups(founder, company).collect()}
    assert got == {i: (0, n) for i in range(n)}


def test_founder_groups_keep_size_estimates_short(spark):
    """Size estimates must not multiply from round to round, or they fill the driver (made-up names)."""
    from normflat.plans.estimates import founder_linked_groups

    founder = spark.range(60).selectExpr("id", "id DIV 2 AS company_id", "concat('link', (id + 1) DIV 2) AS full_name")
    groups = founder_linked_groups(founder, spark.range(30))
    assert groups._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length() < 500


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    ranked = sorted([(s, 1) for s in pos] + [(s, 0) for s in neg])
    rank_sum, i = 0.0, 0
    while i < len(ranked):
        j = i
        while j < len(ranked) and ranked[j][0] == ranked[i][0]:
            j += 1
        avg = (i + 1 + j) / 2
        rank_sum += avg * sum(1 for k in range(i, j) if ranked[k][1])
        i = j
    return (rank_sum - len(pos) * (len(pos) + 1) / 2) / (len(pos) * len(neg))


@pytest.mark.parametrize("scale", SCALES)
def test_ev_flag_classifier(spark, scale):
    folder = data_dir(scale)
    labels = {}
    for c in load(folder, "company_store"):
        labels[c["id"]] = c["ev"]
    got = {r["company_id"]: r["p_ev"] for r in jobs.ev_flag_classifier(spark, folder).collect()}
    assert set(got) == set(labels)
    assert all(0.0 <= p <= 1.0 for p in got.values())
    ids = sorted(labels)
    assert _auc([got[i] for i in ids], [labels[i] for i in ids]) >= 0.85


@pytest.mark.parametrize("scale", SCALES)
def test_ev_flag_model_holds_out(spark, scale):
    """Fit on half of the companies, chosen by a hash of the id, and score the other half."""
    from pyspark.sql import functions as F

    from normflat.plans.estimates import ev_features, fit_ev_model, score_ev
    from normflat.sources.tables import read_table

    folder = data_dir(scale)
    t = {n: read_table(spark, folder, n) for n in ["company_store", "engine_link", "model_store", "engine_ref"]}
    f = ev_features(t["company_store"], t["engine_link"], t["model_store"], t["engine_ref"])
    half = F.pmod(F.xxhash64("company_id"), F.lit(2)) == 0
    scored = score_ev(f.where(~half), fit_ev_model(f.where(half)))
    labels = {r["company_id"]: r["ev"] for r in f.where(~half).select("company_id", "ev").collect()}
    got = {r["company_id"]: r["p_ev"] for r in scored.collect()}
    ids = sorted(labels)
    assert _auc([got[i] for i in ids], [bool(labels[i]) for i in ids]) >= 0.85
