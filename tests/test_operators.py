"""The skew-handling operators on made-up hot keys, against brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from normflat.functions import columns as C
from normflat.operators.keys import running_offsets
from normflat.operators.lookups import attach_to_repeated
from normflat.operators.ordered_agg import ordered_string_agg
from normflat.operators.rank import rank_desc
from tests.conftest import data_dir


def test_copies_of_a_hot_row_are_numbered_in_many_groups(spark):
    rows = [("a.xlsx", 5, k % 16, 3) for k in range(10_000)] + [("a.xlsx", 6, 0, 2), ("b.xlsx", 5, 7, 1), ("b.xlsx", 5, 7, 1)]
    df = spark.createDataFrame(rows, "src_file string, src_row bigint, part int, n bigint").repartition(5)
    out = running_offsets(df, ["src_file", "src_row"], "part", {"id": F.lit(1), "child": F.col("n")}, bucket_size=1)
    got = sorted((r["id"], r["child"], r["src_file"], r["src_row"]) for r in out.collect())
    want, child = [], 0
    for k, (file, row, _, n) in enumerate(sorted(rows)):
        want.append((k, child, file, row))
        child += n
    assert got == want


def test_rank_desc_matches_brute_force_on_a_hot_group(spark):
    rnd = random.Random(3)
    rows = [("hot", i, rnd.randrange(-50, 50)) for i in range(3000)]
    rows += [(f"g{g}", 10_000 + 100 * g + i, rnd.randrange(0, 5)) for g in range(5) for i in range(20)]
    rows += [("hot", 99_999, None)]
    df = spark.createDataFrame(rows, "g string, k bigint, v bigint")
    got = {r["k"]: r["rank"] for r in rank_desc(df, ["g"], "v", piece_values=6).collect()}
    for g, k, v in rows:
        want = None if v is None else 1 + sum(1 for g2, _, v2 in rows if g2 == g and v2 is not None and v2 > v)
        assert got[k] == want, (g, k, v)


def test_ordered_string_agg_two_phase_keeps_order_across_chunks(spark):
    rnd = random.Random(5)
    rows = [(1, i, f"m{i}") for i in rnd.sample(range(50_000), 5000)]
    rows += [(2, 7, None), (2, 3, "x"), (3, 1, None)]
    df = spark.createDataFrame(rows, "company_id bigint, id bigint, name string")
    out = ordered_string_agg(df, "company_id", ["id"], "name", ", ", "models", chunk=F.floor(F.col("id") / 64))
    got = {r["company_id"]: r["models"] for r in out.collect()}
    assert got[1] == ", ".join(n for _, _, n in sorted(r for r in rows if r[0] == 1))
    assert got[2] == "x"
    assert got[3] is None


def test_values_reach_repeated_keys_whether_they_are_few_or_many(spark):
    rows = [(k, "hot" if k % 10 else f"k{k % 70}") for k in range(2000)] + [(2000, None)]
    df = spark.createDataFrame(rows, "id long, cell string")
    values = spark.createDataFrame([("hot", 1), ("k0", 2), ("k10", 3)], "name string, v int")
    want = {k: {"hot": 1, "k0": 2, "k10": 3}.get(cell) for k, cell in rows}
    for most in (3, 2):
        out = attach_to_repeated(df, "cell", values, "name", ["id"], max_rows=most)
        assert out.columns == ["id", "cell", "name", "v"]
        got = out.collect()
        assert len(got) == len(rows) and {r["id"]: r["v"] for r in got} == want


def test_sheet_rows_are_not_gathered_by_engine_cell(spark):
    from normflat.plans.sheet import annotate
    from normflat.sources.tables import read_table

    sheet, country, engine = (read_table(spark, data_dir("sf0.001"), name) for name in ("maker_sheet", "country_ref", "engine_ref"))
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to be sent by their size
    try:
        plan = annotate(sheet, country, engine)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)
    assert "hashpartitioning(_raw_engines" not in plan


def test_income_lines_are_read_once_per_field(spark):
    texts = ["2020: 5\n 2021 :  -7 : x", "2020\n: 3\n2020: \nx: 1\n99999999999: 1\n2020: 1.5", "", None]
    parsed = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k int, t string").select("k", C.parse_pairs("t").alias("p"))
    none = (None, None)
    assert [r["p"] and [tuple(x) for x in r["p"]] for r in parsed.orderBy("k").collect()] == [[(2020, 5), (2021, -7)], [none] * 6, [none], None]
    assert parsed._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract(") == 2
