"""Rebuild the flat ten-column maker report from the normalized tables.

Each child table is aggregated to one row per company *before* it is joined
to the companies, so children of different tables never multiply each
other. Every aggregate is hash-partitioned on the company key by its own
group-by, so the chain of left joins on that key shuffles each input once
and the company side only once. Dimensions are broadcast behind a row bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from normflat.functions import columns as C
from normflat.operators.lookups import decode_lookup
from normflat.operators.ordered_agg import ordered_string_agg
from normflat.sources.tables import SHEET_CELLS

# Rows per chunk of the two-phase aggregation of long per-company lists.
LIST_CHUNK = 4096


def decode_company_country(company: DataFrame, country: DataFrame) -> DataFrame:
    """Each company row with its country name instead of the country id."""
    d = decode_lookup(company, "country_id", country, "id", "nicename", "country")
    return d.select("id", "brand", "ceo", "country", "foundation", "ev")


def render_company(company: DataFrame, country: DataFrame) -> DataFrame:
    """Company rows formatted for the report: country name, dd.MM.yyyy date, Y/N flag."""
    d = decode_company_country(company, country)
    return d.select(
        "id", "brand", "ceo", "country",
        C.format_date("foundation").alias("foundation"),
        C.format_flag("ev").alias("ev"),
    )


def render_headquarters(headquarter: DataFrame, country: DataFrame) -> DataFrame:
    """``(company_id, 'city, country')`` per stored headquarters row, without grouping."""
    d = decode_lookup(headquarter, "country_id", country, "id", "nicename", "_hq_country")
    return d.select("company_id", C.concat_label("city", "_hq_country").alias("headquarters"))


def decode_engine_links(link: DataFrame, engine: DataFrame) -> DataFrame:
    """Bridge rows with the engine label of their engine id (null if none)."""
    d = decode_lookup(link, "engine_id", engine, "id", "type", "type")
    return d.select("company_id", "engine_id", "type")


def collect_models(model: DataFrame) -> DataFrame:
    """``(company_id, models)``: non-null names in id order joined by ', '."""
    return ordered_string_agg(model, "company_id", ["id"], "name", ", ", "models",
                              chunk=F.floor(F.col("id") / LIST_CHUNK))


def collect_founders(founder: DataFrame) -> DataFrame:
    """``(company_id, founders)``: names in id order joined by ',' and a line feed."""
    return ordered_string_agg(founder, "company_id", ["id"], "full_name", ",\n", "founders",
                              chunk=F.floor(F.col("id") / LIST_CHUNK))


def collect_engine_types(link: DataFrame, engine: DataFrame) -> DataFrame:
    """``(company_id, engine_types)``: labels in engine id order joined by ', '.

    Links are first counted per (company, engine), so a repeated link costs
    one row; its label is then repeated that many times. A company's group
    therefore holds at most one entry per engine id, however many links it
    has. Links to no engine are left out, and a company with none left gets
    null.
    """
    counted = link.groupBy("company_id", "engine_id").agg(F.count(F.lit(1)).alias("_n"))
    d = decode_lookup(counted, "engine_id", engine, "id", "type", "_type")
    text = F.when(F.col("_type").isNotNull(),
                  F.array_join(F.array_repeat(F.col("_type"), F.col("_n").cast("int")), ", "))
    return ordered_string_agg(d, "company_id", ["engine_id"], text, ", ", "engine_types")


def collect_income(income: DataFrame) -> DataFrame:
    """``(company_id, operating_income)``: 'year: income' lines ordered by year, then income.

    Identical (company, year, income) rows are counted first and their line
    repeated, so a repeated row costs one aggregate entry. Lines are joined
    per (company, year) in parallel, then per company in year order, so a
    company with very many lines is never one group. A company whose incomes
    are all null keeps its row, with null text.
    """
    counted = income.groupBy("company_id", "year", "income").agg(F.count(F.lit(1)).alias("_n"))
    line = C.format_pair("year", "income")
    text = F.when(F.col("income").isNotNull(), F.array_join(F.array_repeat(line, F.col("_n").cast("int")), "\n"))
    return ordered_string_agg(counted, "company_id", ["year", "income"], text, "\n", "operating_income",
                              chunk=F.col("year").cast("bigint"))


def assemble_flat(company_rendered: DataFrame, parts: list[DataFrame], keep_id: bool = False) -> DataFrame:
    """Left-join the per-company parts to the rendered company rows and order the columns."""
    out = company_rendered
    for part in parts:
        out = out.join(part, out["id"] == part["company_id"], "left").drop("company_id")
    cols = [F.col("id").alias("company_id")] if keep_id else []
    return out.select(*cols, *SHEET_CELLS)


def denormalize(tables: dict[str, DataFrame], keep_id: bool = False) -> DataFrame:
    """The flat report over the eight normalized tables.

    One row per company row per matching headquarters row (one with null
    headquarters when there is none); repeated company rows repeat; orphan
    child rows find no company and drop out of the left joins.
    """
    country, engine = tables["Country"], tables["Engine"]
    parts = [
        render_headquarters(tables["Headquarter"], country),
        collect_models(tables["Model"]),
        collect_engine_types(tables["EngineType"], engine),
        collect_founders(tables["Founder"]),
        collect_income(tables["OperatingIncome"]),
    ]
    return assemble_flat(render_company(tables["Company"], country), parts, keep_id=keep_id)


COLLECT_MODELS_SQL = """
SELECT company_id, string_agg(name, ', ' ORDER BY id, name) AS models FROM model_store GROUP BY company_id
"""

COLLECT_ENGINE_TYPES_SQL = """
SELECT l.company_id, string_agg(e.type, ', ' ORDER BY l.engine_id) AS engine_types
FROM engine_link l LEFT JOIN engine_ref e ON e.id = l.engine_id GROUP BY l.company_id
"""

COLLECT_FOUNDERS_SQL = """
SELECT company_id, string_agg(full_name, ',' || chr(10) ORDER BY id, full_name) AS founders
FROM founder_store GROUP BY company_id
"""

COLLECT_INCOME_SQL = """
SELECT company_id,
       string_agg(CAST(year AS VARCHAR) || ': ' || CAST(income AS VARCHAR), chr(10) ORDER BY year, income) AS operating_income
FROM income_store GROUP BY company_id
"""

RENDER_COMPANY_SQL = """
SELECT c.id, c.brand, c.ceo, n.nicename AS country, strftime(c.foundation, '%d.%m.%Y') AS foundation,
       CASE WHEN c.ev THEN 'Y' WHEN NOT c.ev THEN 'N' END AS ev
FROM company_store c LEFT JOIN country_ref n ON n.id = c.country_id
"""

RENDER_HEADQUARTERS_SQL = """
SELECT h.company_id, h.city || ', ' || n.nicename AS headquarters
FROM headquarter_store h LEFT JOIN country_ref n ON n.id = h.country_id
"""

DECODE_COMPANY_COUNTRY_SQL = """
SELECT c.id, c.brand, c.ceo, n.nicename AS country, c.foundation, c.ev
FROM company_store c LEFT JOIN country_ref n ON n.id = c.country_id
"""

DECODE_ENGINE_LINKS_SQL = """
SELECT l.company_id, l.engine_id, e.type FROM engine_link l LEFT JOIN engine_ref e ON e.id = l.engine_id
"""

FLAT_REPORT_SQL = f"""
WITH m AS ({COLLECT_MODELS_SQL}), e AS ({COLLECT_ENGINE_TYPES_SQL}), f AS ({COLLECT_FOUNDERS_SQL}),
i AS ({COLLECT_INCOME_SQL}), h AS ({RENDER_HEADQUARTERS_SQL}), c AS ({RENDER_COMPANY_SQL})
SELECT c.brand, m.models, c.ceo, c.country, h.headquarters, e.engine_types, f.founders, c.foundation, c.ev,
       i.operating_income
FROM c LEFT JOIN h ON h.company_id = c.id LEFT JOIN m ON m.company_id = c.id LEFT JOIN e ON e.company_id = c.id
LEFT JOIN f ON f.company_id = c.id LEFT JOIN i ON i.company_id = c.id
"""
