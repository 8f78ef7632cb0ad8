"""Ready-to-run jobs over a folder of exported tables.

Each job takes a ``SparkSession`` and the folder that holds the intake sheet
(``maker_sheet.parquet``), the two dimensions and the six store tables, and
returns a lazy ``DataFrame``; nothing is collected. The jobs that write a
store live in ``normflat.plans.load`` and take a ``Store``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normflat.operators.keys import next_key_value
from normflat.operators.lookups import encode_lookup, strict_lookup
from normflat.plans import constraints as K
from normflat.plans import denormalize as D
from normflat.plans import estimates as E
from normflat.plans import export
from normflat.plans import footprint as FP
from normflat.plans import intake as I
from normflat.plans import normalize as N
from normflat.plans import quarantine as Q
from normflat.plans import reports as R
from normflat.plans import sheet as S
from normflat.session import materialize, scratch_path, ship_package
from normflat.sources.tables import SHEET_CELLS, read_export, read_sheet, read_table


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _dims(spark, folder):
    return _t(spark, folder, "country_ref"), _t(spark, folder, "engine_ref")


def store_next_keys(spark: SparkSession, folder: str) -> N.NextKeys:
    """First free id of Company, Model, Founder and Headquarter in an exported store."""
    return N.NextKeys(
        company=next_key_value(_t(spark, folder, "company_store")),
        model=next_key_value(_t(spark, folder, "model_store")),
        founder=next_key_value(_t(spark, folder, "founder_store")),
        headquarter=next_key_value(_t(spark, folder, "headquarter_store")),
    )


def _numbered(spark, folder, *cells: str, keys: N.NextKeys | None = None) -> DataFrame:
    """Every non-blank sheet row keyed as a new company, with the named parsed columns."""
    keys = keys or N.NextKeys(company=next_key_value(_t(spark, folder, "company_store")))
    return N.numbered_rows(_t(spark, folder, "maker_sheet"), keys, list(cells))


# Intake parsing, validation and keys

def parse_wide_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Typed records of the non-blank intake rows."""
    return S.parse_wide_rows(read_sheet(spark, folder))


def validate_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Every rule violation of the intake batch per sheet row and column."""
    return S.violations(read_sheet(spark, folder), *_dims(spark, folder))


def workbook_load_status(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a load would accept each workbook, with its violation counts."""
    return S.workbook_status(read_sheet(spark, folder), *_dims(spark, folder))


def next_company_key(spark: SparkSession, folder: str) -> DataFrame:
    """First free key of Company, Model, Founder and Headquarter."""
    parts = []
    for table, name in [("Company", "company_store"), ("Model", "model_store"),
                        ("Founder", "founder_store"), ("Headquarter", "headquarter_store")]:
        df = _t(spark, folder, name)
        parts.append(df.agg(F.lit(table).alias("table_name"),
                            F.coalesce(F.max("id") + 1, F.lit(0)).cast("bigint").alias("next_id")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assign_company_keys(spark: SparkSession, folder: str) -> DataFrame:
    """New company keys for every non-blank intake row, in (src_file, src_row) order."""
    return _numbered(spark, folder).select("company_id", "src_file", "src_row")


def assign_child_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Dense Model, Founder and Headquarter keys continuing each stored maximum."""
    e = _numbered(spark, folder, "models", "founders", "hq_country", keys=store_next_keys(spark, folder))
    # One branch lists the items of all three kinds, so the numbered rows are computed once.
    def kind(child: str, first: str, n: F.Column) -> F.Column:
        return F.struct(F.lit(child).alias("child"), F.col(first).alias("first"), n.alias("n"))

    kinds = F.array(kind("Model", "model_base", F.size("models")), kind("Founder", "founder_base", F.size("founders")),
                    kind("Headquarter", "hq_base", F.when(F.col("hq_country").isNotNull(), 1).otherwise(0)))
    k = e.select("company_id", F.explode(kinds).alias("k")).where(F.col("k.n") > 0)
    items = k.select("company_id", "k.child", "k.first", F.explode(F.sequence(F.lit(0), F.col("k.n") - 1)).alias("pos"))
    return items.select("child", "company_id", "pos", (F.col("first") + F.col("pos")).alias("id"))


def encode_company_country(spark: SparkSession, folder: str) -> DataFrame:
    """Intake Company rows with every exactly matching country id (null when none)."""
    rows = _numbered(spark, folder, "brand", "ceo", "country", "foundation", "ev")
    enc = encode_lookup(rows, "country", _t(spark, folder, "country_ref"), "id", "nicename", "country_id")
    return enc.select(F.col("company_id").alias("id"), "brand", "ceo", F.col("country_id").cast("int"), "foundation", "ev")


def explode_models(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed model of each intake row, in list order."""
    return _numbered(spark, folder, "models").select("company_id", F.posexplode("models").alias("pos", "name"))


def explode_founders(spark: SparkSession, folder: str) -> DataFrame:
    """One row per cleaned founder name of each intake row."""
    return _numbered(spark, folder, "founders").select("company_id", F.posexplode("founders").alias("pos", "full_name"))


def explode_engine_links(spark: SparkSession, folder: str) -> DataFrame:
    """One bridge row per listed engine, resolved exactly (null when unknown)."""
    items = _numbered(spark, folder, "engine_types").select("company_id", F.posexplode("engine_types").alias("pos", "label"))
    found = strict_lookup(items, "label", _t(spark, folder, "engine_ref"), "id", "type", "engine_id")
    return found.select("company_id", "pos", F.col("engine_id").cast("int"))


def explode_income(spark: SparkSession, folder: str) -> DataFrame:
    """One typed income row per line of each intake row."""
    return N.income_rows(_numbered(spark, folder, "operating_income"), with_pos=True).select("company_id", "line", "year", "income")


def extract_headquarters(spark: SparkSession, folder: str) -> DataFrame:
    """One headquarters row per intake row: city and country id after the last separator."""
    rows = _numbered(spark, folder, "hq_city", "hq_country").where(F.col("hq_country").isNotNull())
    found = strict_lookup(rows, "hq_country", _t(spark, folder, "country_ref"), "id", "nicename", "country_id")
    return found.select("company_id", F.col("hq_city").alias("city"), F.col("country_id").cast("int"))


def round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the intake into an empty store and flatten it again."""
    country, engine = _dims(spark, folder)
    keyed = materialize(N.keyed_rows(read_sheet(spark, folder), country, engine, N.NextKeys()).drop("violations"), "keyed")
    tables = N.normalized_tables(keyed)
    tables["Country"], tables["Engine"] = country, engine
    return D.denormalize(tables)


# Denormalization pieces over the stored tables

def collect_models(spark: SparkSession, folder: str) -> DataFrame:
    return D.collect_models(_t(spark, folder, "model_store"))


def collect_engine_types(spark: SparkSession, folder: str) -> DataFrame:
    return D.collect_engine_types(_t(spark, folder, "engine_link"), _t(spark, folder, "engine_ref"))


def collect_founders(spark: SparkSession, folder: str) -> DataFrame:
    return D.collect_founders(_t(spark, folder, "founder_store"))


def collect_income(spark: SparkSession, folder: str) -> DataFrame:
    return D.collect_income(_t(spark, folder, "income_store"))


def render_company(spark: SparkSession, folder: str) -> DataFrame:
    return D.render_company(_t(spark, folder, "company_store"), _t(spark, folder, "country_ref"))


def render_headquarters(spark: SparkSession, folder: str) -> DataFrame:
    return D.render_headquarters(_t(spark, folder, "headquarter_store"), _t(spark, folder, "country_ref"))


def decode_company_country(spark: SparkSession, folder: str) -> DataFrame:
    return D.decode_company_country(_t(spark, folder, "company_store"), _t(spark, folder, "country_ref"))


def decode_engine_links(spark: SparkSession, folder: str) -> DataFrame:
    return D.decode_engine_links(_t(spark, folder, "engine_link"), _t(spark, folder, "engine_ref"))


def flat_report(spark: SparkSession, folder: str) -> DataFrame:
    """The flat report of the stored tables, without writing it anywhere."""
    return D.denormalize(read_export(spark, folder))


# Integrity checks

def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_not_null(read_export(spark, folder))


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_primary_key(read_export(spark, folder))


def check_unique_engine_type(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_unique(_t(spark, folder, "engine_ref"), "type")


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_foreign_keys(read_export(spark, folder))


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    return K.check_domain(read_export(spark, folder))


def enforce_store_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored rows that keep every constraint apart from those that break one; counts per table."""
    return Q.enforce_constraints(read_export(spark, folder), scratch_path(spark, "constrained"))


# Reports over the store

def companies_missing_children(spark: SparkSession, folder: str) -> DataFrame:
    t = read_export(spark, folder)
    return R.companies_missing_children(t["Company"], t["Model"], t["Founder"], t["Headquarter"],
                                        t["EngineType"], t["OperatingIncome"])


def hq_abroad(spark: SparkSession, folder: str) -> DataFrame:
    return R.hq_abroad(_t(spark, folder, "company_store"), _t(spark, folder, "headquarter_store"),
                       _t(spark, folder, "country_ref"))


def income_by_country_year(spark: SparkSession, folder: str) -> DataFrame:
    return R.income_by_country_year(_t(spark, folder, "income_store"), _t(spark, folder, "company_store"),
                                    _t(spark, folder, "country_ref"))


def income_yoy_change(spark: SparkSession, folder: str) -> DataFrame:
    return R.income_yoy_change(_t(spark, folder, "income_store"))


def top_companies_by_income(spark: SparkSession, folder: str) -> DataFrame:
    return R.top_companies_by_income(_t(spark, folder, "income_store"))


def income_rank_in_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.income_rank_in_country(_t(spark, folder, "income_store"), _t(spark, folder, "company_store"))


def engine_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return R.engine_mix_by_country(_t(spark, folder, "engine_link"), _t(spark, folder, "company_store"),
                                   _t(spark, folder, "engine_ref"))


def ev_share_by_decade(spark: SparkSession, folder: str) -> DataFrame:
    return R.ev_share_by_decade(_t(spark, folder, "company_store"))


def models_per_company_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return R.models_per_company_histogram(_t(spark, folder, "company_store"), _t(spark, folder, "model_store"))


def shared_model_names(spark: SparkSession, folder: str) -> DataFrame:
    return R.shared_model_names(_t(spark, folder, "model_store"))


def founders_in_many_companies(spark: SparkSession, folder: str) -> DataFrame:
    return R.founders_in_many_companies(_t(spark, folder, "founder_store"))


# Intake profiles

def sheet_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return I.sheet_exact_duplicates(read_sheet(spark, folder))


def brands_repeated(spark: SparkSession, folder: str) -> DataFrame:
    return I.brands_repeated(read_sheet(spark, folder))


def late_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    return I.late_workbooks(read_sheet(spark, folder))


def rows_per_workbook(spark: SparkSession, folder: str) -> DataFrame:
    return I.rows_per_workbook(read_sheet(spark, folder))


def batch_brands_in_store(spark: SparkSession, folder: str) -> DataFrame:
    return I.batch_brands_in_store(read_sheet(spark, folder), _t(spark, folder, "company_store"))


def unknown_engine_labels(spark: SparkSession, folder: str) -> DataFrame:
    return I.unknown_engine_labels(read_sheet(spark, folder), _t(spark, folder, "engine_ref"))


def lookup_engine_ids(spark: SparkSession, folder: str) -> DataFrame:
    return I.lookup_engine_ids(read_sheet(spark, folder), _t(spark, folder, "engine_ref"))


def country_miss_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    return I.country_miss_suggestions(read_sheet(spark, folder), _t(spark, folder, "country_ref"))


# Estimates and models

def approx_distinct_models_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_distinct_models_by_country(_t(spark, folder, "model_store"), _t(spark, folder, "company_store"))


def approx_income_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_income_quantiles(_t(spark, folder, "income_store"))


def income_outliers_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Incomes outside their year's band from the 1st to the 99th percentile."""
    return E.income_outliers_by_year(_t(spark, folder, "income_store"))


def approx_top_model_names(spark: SparkSession, folder: str) -> DataFrame:
    return E.approx_top_model_names(_t(spark, folder, "model_store"))


def founder_linked_groups(spark: SparkSession, folder: str) -> DataFrame:
    return E.founder_linked_groups(_t(spark, folder, "founder_store"), _t(spark, folder, "company_store"))


def ev_flag_classifier(spark: SparkSession, folder: str) -> DataFrame:
    return E.ev_flag_classifier(_t(spark, folder, "company_store"), _t(spark, folder, "engine_link"),
                                _t(spark, folder, "model_store"), _t(spark, folder, "engine_ref"))


# Storage

def storage_footprint(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of the normalized tables against those of the flat report built from them."""
    tables = read_export(spark, folder)
    return FP.storage_footprint(tables, D.denormalize(tables), scratch_path(spark, "footprint"))


def orphans_claimed_by_next_load(spark: SparkSession, folder: str) -> DataFrame:
    """Stored child rows that a coming load would attach to a new company."""
    return K.orphans_claimed_by_next_load(read_export(spark, folder))


def export_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored companies to workbooks that load again unchanged, and read the workbooks back."""
    ship_package(spark)
    return export.export_companies(read_export(spark, folder), scratch_path(spark, "export"))[0].select(*SHEET_CELLS)
