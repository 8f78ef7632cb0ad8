"""Schemas and readers for the intake sheet, the normalized store and the flat report.

Tables are read with explicit schemas so that a scan never infers types and
only the columns a plan uses reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SHEET_CELLS = [
    "brand", "models", "ceo", "country", "headquarters", "engine_types",
    "founders", "foundation", "ev", "operating_income",
]

MAKER_SHEET = T.StructType([
    T.StructField("src_file", T.StringType()),
    T.StructField("src_row", T.LongType()),
    T.StructField("src_modified", T.TimestampNTZType()),
    T.StructField("brand", T.StringType()),
    T.StructField("models", T.StringType()),
    T.StructField("ceo", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("headquarters", T.StringType()),
    T.StructField("engine_types", T.StringType()),
    T.StructField("founders", T.StringType()),
    T.StructField("foundation", T.StringType()),
    T.StructField("foundation_date", T.DateType()),
    T.StructField("ev", T.StringType()),
    T.StructField("operating_income", T.StringType()),
])

COUNTRY = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("iso", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("nicename", T.StringType()),
    T.StructField("iso3", T.StringType()),
    T.StructField("numcode", T.ShortType()),
    T.StructField("phonecode", T.IntegerType()),
])

ENGINE = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("type", T.StringType()),
])

COMPANY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("brand", T.StringType()),
    T.StructField("ceo", T.StringType()),
    T.StructField("country_id", T.IntegerType()),
    T.StructField("foundation", T.DateType()),
    T.StructField("ev", T.BooleanType()),
])

MODEL = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

FOUNDER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("full_name", T.StringType()),
])

HEADQUARTER = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("country_id", T.IntegerType()),
    T.StructField("city", T.StringType()),
])

ENGINE_TYPE = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("engine_id", T.IntegerType()),
])

OPERATING_INCOME = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("income", T.LongType()),
])

FLAT = T.StructType([T.StructField(c, T.StringType()) for c in SHEET_CELLS])

# Normalized table name -> schema, in the order a load appends them after the
# two dimensions (parents first).
NORMALIZED = {
    "Country": COUNTRY,
    "Engine": ENGINE,
    "Company": COMPANY,
    "OperatingIncome": OPERATING_INCOME,
    "Model": MODEL,
    "Founder": FOUNDER,
    "Headquarter": HEADQUARTER,
    "EngineType": ENGINE_TYPE,
}

LOAD_ORDER = ["Company", "OperatingIncome", "Model", "Founder", "Headquarter", "EngineType"]

# File names of the exported store and intake tables, by normalized name.
EXPORT_NAMES = {
    "Country": "country_ref",
    "Engine": "engine_ref",
    "Company": "company_store",
    "Model": "model_store",
    "Founder": "founder_store",
    "Headquarter": "headquarter_store",
    "EngineType": "engine_link",
    "OperatingIncome": "income_store",
}

# The same tables as they were when the company-keyed flat table was last merged.
EARLIER_NAMES = {
    "Country": "country_ref",
    "Engine": "engine_ref",
    "Company": "company_before",
    "Model": "model_before",
    "Founder": "founder_before",
    "Headquarter": "headquarter_before",
    "EngineType": "engine_link_before",
    "OperatingIncome": "income_before",
}

SCHEMAS = {
    "maker_sheet": MAKER_SHEET,
    **{names[k]: v for k, v in NORMALIZED.items() for names in (EXPORT_NAMES, EARLIER_NAMES)},
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one exported table ``<folder>/<name>.parquet`` with its fixed schema."""
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_export(spark: SparkSession, folder: str, names: dict[str, str] = EXPORT_NAMES) -> dict[str, DataFrame]:
    """All eight normalized tables of an exported store, by normalized name."""
    return {k: read_table(spark, folder, v) for k, v in names.items()}


def spread(df: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` when its scan yields fewer tasks than the
    session runs at once.

    A large intake arrives as many files and scans in parallel as it is. A
    small one packed in a single file and row group would parse in one task,
    so it is spread first. Hashing on the row's own key keeps the placement
    deterministic, so a recomputed task sees the same rows.
    """
    spark = df.sparkSession
    slots = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *keys)


def read_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """The intake sheet of an export folder, spread over the session's task slots."""
    return spread(read_table(spark, folder, "maker_sheet"), ["src_file", "src_row"])
