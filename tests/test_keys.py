"""Dense keys: exact running sums, and results that do not change with partitioning."""

from __future__ import annotations

import random

import pytest

from normflat import jobs
from normflat.operators.keys import exclusive_running_sums, running_offsets
from pyspark.sql import functions as F
from tests.compare import rows_of_spark
from tests.conftest import data_dir


def test_exclusive_running_sums_match_a_plain_cumulative_sum(spark):
    rnd = random.Random(7)
    rows = [(f"f{rnd.randrange(50):02d}", i, rnd.randrange(0, 5)) for i in range(2000)]
    df = spark.createDataFrame(rows, "f string, r bigint, w bigint")
    got = {(r["f"], r["r"]): r["_s_w"] for r in exclusive_running_sums(df, ["f", "r"], {"w": "w"}, "_s_", 7).collect()}
    want, acc = {}, 0
    for f, r, w in sorted(rows):
        want[(f, r)] = acc
        acc += w
    assert got == want


def test_running_offsets_cross_buckets(spark):
    rows = [("a", r, 1) for r in range(5, 40)] + [("b", r, 2) for r in range(5, 12)]
    df = spark.createDataFrame(rows, "src_file string, src_row bigint, n int")
    out = running_offsets(df, ["src_file"], "src_row", {"k": F.col("n")}, bucket_size=4)
    got = sorted((r["src_file"], r["src_row"], r["k"]) for r in out.collect())
    want, acc = [], 0
    for f, r, n in sorted(rows):
        want.append((f, r, acc))
        acc += n
    assert got == want


@pytest.mark.parametrize("partitions", ["1", "5", "23"])
def test_keys_do_not_depend_on_partitioning(spark, partitions):
    folder = data_dir("odd")
    base = rows_of_spark(jobs.assign_child_keys(spark, folder))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = rows_of_spark(jobs.assign_child_keys(spark, folder).repartition(3))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert got == base
