"""Loads after a correction, odd cell endings, large dimensions and keys without exchange reuse."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from normflat.functions import columns as C
from normflat.operators.keys import exclusive_running_sums
from normflat.plans import constraints, load, sheet
from normflat.session import scratch_path
from normflat.sources.store import FLAT_TABLE, Store
from normflat.sources.tables import MAKER_SHEET, read_table
from tests.conftest import data_dir

CELLS = {"src_file": "intake/2024-05-13/a.xlsx", "src_row": 5, "src_modified": dt.datetime(2024, 5, 12), "brand": "Made Up", "models": "One, Two",
         "ceo": "A B", "country": "Atlantis", "headquarters": "Port, Germany", "engine_types": "gas, diesel", "founders": "C D",
         "foundation": "1/2/1903", "foundation_date": None, "ev": None, "operating_income": "2020: 5"}


def rows(spark, *changes: dict):
    return spark.createDataFrame([tuple((CELLS | c)[f.name] for f in MAKER_SHEET) for c in changes], MAKER_SHEET)


@pytest.fixture
def dims(spark):
    country, engine = (read_table(spark, data_dir("sf0.001"), t) for t in ("country_ref", "engine_ref"))
    return [country.limit(1).withColumn("nicename", F.lit("Germany")), engine]


def test_a_corrected_cell_and_a_later_country_load(spark, dims):
    store = Store(spark, scratch_path(spark, "store"))
    assert load.normalize_batch(store, rows(spark, {}), *dims)["Company"] == 0
    assert load.normalize_batch(store, rows(spark, {"country": "Germany"}), *dims)["Company"] == 1
    assert load.normalize_batch(store, rows(spark, {"country": "Germany"}), *dims)["Company"] == 0  # a plain rerun
    country = dims[0].limit(1).withColumns({"id": F.lit(999), "nicename": F.lit("Atlantis")}).select(dims[0].columns)
    store.append("Country", country, "later")
    assert load.normalize_batch(store, rows(spark, {}), *dims)["Company"] == 1


def test_a_workbook_added_on_the_same_day_is_loaded(spark, dims):
    store = Store(spark, scratch_path(spark, "store"))
    first = rows(spark, {"country": "Germany", "brand": "First"})
    assert {r["brand"] for r in load.daily_refresh(store, first, "2024-05-13", *dims).collect()} == {"First"}
    both = first.union(rows(spark, {"country": "Germany", "brand": "Second", "src_file": "intake/2024-05-13/b.xlsx"}))
    again = load.daily_refresh(store, both, "2024-05-13", *dims)
    assert {r["brand"] for r in again.collect()} == {"First", "Second"}
    assert store.read(FLAT_TABLE).count() == 1 + again.count()


@pytest.mark.parametrize("end", ["\n", "\r\n", " ", "\x85"])
def test_line_ends_after_dates_and_integers_are_refused(spark, end):
    frame = spark.createDataFrame([("1/2/1903" + end, "2020: 5 ")], "d string, i string").withColumn("none", F.lit(None).cast("date"))
    got = frame.select(C.parse_date("d", "none").alias("d"), C.parse_pairs("i").alias("i")).first()
    assert got["d"] is None and got["i"][0]["income"] is None


def test_a_missing_flag_prints_as_no(spark):
    frame = spark.createDataFrame([(True,), (False,), (None,)], "ev boolean")
    assert [r[0] for r in frame.select(C.format_flag("ev")).collect()] == ["Y", "N", "N"]


def test_running_sums_without_exchange_reuse(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        frame = spark.range(60_000).select(F.concat(F.lit("f"), F.lpad(F.col("id").cast("string"), 6, "0")).alias("k"), F.lit(5).alias("n"))
        out = exclusive_running_sums(frame.repartition(7), ["k"], {"n": "n"}, "_o_")
        assert out.where(F.col("_o_n") != F.substring("k", 2, 6).cast("long") * 5).count() == 0 and out.count() == 60_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_a_repeated_engine_label_is_reported(spark):
    engine = spark.createDataFrame([(0, "gas"), (1, "gas"), (2, "diesel"), (3, None)], "id int, type string")
    assert [tuple(r) for r in constraints.check_unique(engine, "type").collect()] == [("gas", 2)]
