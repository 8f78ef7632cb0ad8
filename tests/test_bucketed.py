"""The flat report over bucketed tables: what a small merge reads, shuffles and returns."""

from __future__ import annotations

import re
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from normflat.plans import bucketed, load
from normflat.session import scratch_path
from normflat.sources.store import Store
from normflat.sources.tables import LOAD_ORDER, read_export
from tests.conftest import data_dir

BUCKETS = 16


@pytest.fixture
def database(spark):
    name = f"makers_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_path(spark, name)}'")
    return name


def test_a_small_merge_touches_few_buckets_and_shuffles_no_child(spark, database):
    tables = read_export(spark, data_dir("odd"))
    store = Store(spark, scratch_path(spark, "store"))
    bucketed.append_bucketed(tables, database, BUCKETS)
    every = tables["Company"].select(F.col("id").alias("company_id"))
    bucketed.merge_buckets(store, database, BUCKETS, every)
    assert Counter(bucketed.flat_report(store).collect()) == Counter(load.flat_rows(tables).collect())

    # Made-up additions: a model for a stored company and a company of its own.
    known = every.first()[0]
    model = spark.createDataFrame([(10**9, known, "Made up"), (10**9 + 1, 10**9, "Other")], tables["Model"].schema)
    company = tables["Company"].where(F.col("id") == known).distinct().withColumn("id", F.lit(10**9).cast("long"))
    bucketed.append_bucketed({"Model": model, "Company": company}, database, BUCKETS)
    written = bucketed.merge_buckets(store, database, BUCKETS, model.select("company_id"))
    grown = tables | {"Model": tables["Model"].unionByName(model), "Company": tables["Company"].unionByName(company)}
    assert Counter(bucketed.flat_report(store).collect()) == Counter(load.flat_rows(grown).collect())
    assert 0 < written < every.count() / 2

    small = bucketed.flat_of_buckets(spark, database, [3])
    read = {m[1] for f in small.inputFiles() if (m := re.search("bucket=([0-9]+)/", f))}
    assert read == {"3"}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        plan = bucketed.flat_of_buckets(spark, database, [3])._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert plan.count("Bucketed: true") == len(LOAD_ORDER)
    # Company keys are long integers; those of the dimensions, which are grouped by id, are not.
    assert not re.findall(r"Exchange hashpartitioning\([^)]*#[0-9]+L", plan), plan

    assert bucketed.merge_buckets(store, database, BUCKETS, model.where("false").select("company_id")) == 0
