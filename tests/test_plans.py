"""Physical plans: no Cartesian products, no Python evaluation, pruned scans, bounded single-task steps."""

from __future__ import annotations

import re

import pytest

from normflat import jobs
from normflat.plans import normalize, revise, sheet
from normflat.sources.tables import read_export, read_table
from tests.conftest import data_dir

READ_ONLY = [
    "parse_wide_rows", "validate_batch", "workbook_load_status", "next_company_key", "collect_models",
    "collect_engine_types", "collect_founders", "collect_income", "render_company", "render_headquarters",
    "decode_company_country", "decode_engine_links", "flat_report", "check_not_null", "check_primary_key",
    "check_unique_engine_type", "check_foreign_keys", "check_domain", "companies_missing_children", "hq_abroad",
    "income_by_country_year", "income_yoy_change", "top_companies_by_income", "income_rank_in_country",
    "engine_mix_by_country", "ev_share_by_decade", "models_per_company_histogram", "shared_model_names",
    "founders_in_many_companies", "sheet_exact_duplicates", "brands_repeated", "late_workbooks",
    "rows_per_workbook", "batch_brands_in_store", "unknown_engine_labels", "lookup_engine_ids",
    "country_miss_suggestions", "approx_distinct_models_by_country", "approx_income_quantiles",
    "approx_top_model_names", "assign_company_keys", "assign_child_keys", "explode_models", "round_trip",
]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scans_of(df, name: str) -> int:
    """How often the plan of ``df`` reads files below a folder or file whose name starts with ``name``."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    relations = [leaf for leaf in map(leaves.apply, range(leaves.size())) if leaf.nodeName() == "LogicalRelation"]
    return sum(f"/{name}" in leaf.relation().location().rootPaths().mkString(" ") for leaf in relations)


@pytest.mark.parametrize("name", READ_ONLY)
def test_plan_shape(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert not any(node in plan for node in PYTHON_NODES)
    # A window with no partition key runs in one task; the only one allowed
    # orders the per-range totals of the running sums (one row per range).
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            above = " ".join(lines[max(0, i - 2):i])
            if "Window" in above:
                assert "_range" in above, above


def test_scans_read_only_used_columns(spark):
    plan = plan_of(jobs.collect_models(spark, data_dir("sf0.001")))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas and all("company_id" in s and "name" in s and "id" in s for s in schemas)
    plan = plan_of(jobs.shared_model_names(spark, data_dir("sf0.001")))
    assert all(set(re.findall(r"(\w+):", s)) <= {"company_id", "name"}
               for s in re.findall(r"ReadSchema: struct<([^>]*)>", plan))


def test_null_filters_reach_the_scan(spark):
    plan = plan_of(jobs.approx_income_quantiles(spark, data_dir("sf0.001")))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert pushed and all("IsNotNull(income)" in p for p in pushed)


def test_a_load_reads_the_sheet_and_its_parsed_rows_once_per_step(spark):
    rows, country, engine = (read_table(spark, data_dir("sf0.001"), t) for t in ("maker_sheet", "country_ref", "engine_ref"))
    assert scans_of(sheet.annotate(rows, country, engine), "maker_sheet") == 1
    assert scans_of(normalize.keyed_rows(rows, country, engine, normalize.NextKeys()), "parsed") == 1


def test_copies_are_found_in_two_scans_of_the_digests(spark):
    assert scans_of(revise.reloaded_companies(read_export(spark, data_dir("sf0.001"))), "digests") == 2
