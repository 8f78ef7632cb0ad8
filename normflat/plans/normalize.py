"""Normalize intake sheet rows into a parent table and five child tables.

The plan of a load:

1. parse and validate every non-blank row (``plans.sheet.annotate``) once,
   writing the result, then drop every workbook that has a violation, so a
   workbook loads all or nothing;
2. number the accepted rows and their child items with dense keys that
   continue from the store's maxima (``operators.keys``). This is the only
   time that whole rows are shuffled. Copies of a row are rows like others;
3. generate the Company, Model, Founder, Headquarter, EngineType and
   OperatingIncome rows, each from one scan of the keyed rows.

The views of single generators (``explode_models`` and friends) key every
non-blank row and need no validation: ``numbered_rows`` parses and shuffles only
the columns they use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normflat.operators.keys import running_offsets
from normflat.operators.lookups import bounded_broadcast
from normflat.plans.sheet import _BLANK_SQL, VALIDATE_BATCH_SQL, annotate, parse_wide_rows
from normflat.plans.sql_parts import DATE_TEXT_SQL, INT_FIELD_RE, STRIP_CHARS_SQL
from normflat.session import materialize

CHILD_KEYED = ["Company", "Model", "Founder", "Headquarter"]


@dataclass(frozen=True)
class NextKeys:
    """First free id of each generated-key table."""

    company: int = 0
    model: int = 0
    founder: int = 0
    headquarter: int = 0


def _size0(c: str) -> Column:
    return F.when(F.col(c).isNull(), F.lit(0)).otherwise(F.size(c))


def keyed_rows(sheet: DataFrame, country: DataFrame, engine: DataFrame, keys: NextKeys) -> DataFrame:
    """Parsed rows of faultless workbooks with the first key of each table they feed.

    Columns: the parsed record, ``country_id``, ``hq_country_id``, ``engine_ids``,
    ``violations``, ``company_id`` and ``model_base``, ``founder_base``, ``hq_base``: the
    ids of the row's first child item of each kind.
    """
    # Parsing and validation are the CPU-heavy part; they run once and are
    # written, so the rejection list, the key offsets and the rows all scan
    # the written result instead of parsing the sheet again.
    a = materialize(annotate(sheet, country, engine).withColumn("_part", F.spark_partition_id()), "parsed")
    bad = materialize(a.where(F.size("violations") > 0).select("src_file").distinct(), "rejected")
    a = a.join(bounded_broadcast(bad), "src_file", "left_anti")
    first = _first_ids(keys, ["models", "founders", "hq_country"])
    # Copies of a row are told apart by the part they were read in, so very many of them are no task of their own.
    k = running_offsets(a, ["src_file", "src_row"], "_part", {name: size for name, (size, _) in first.items()}, bucket_size=1)
    return k.withColumns({name: F.col(name) + F.lit(start) for name, (_, start) in first.items()}).drop("_part")


def _first_ids(keys: NextKeys, cells: list[str]) -> dict[str, tuple[Column, int]]:
    """For each id that a row takes: how many it takes, and the first free one."""
    first = {"company_id": (F.lit(1), keys.company)}
    if "models" in cells:
        first["model_base"] = (_size0("models"), keys.model)
    if "founders" in cells:
        first["founder_base"] = (_size0("founders"), keys.founder)
    if "hq_country" in cells:
        first["hq_base"] = (F.when(F.col("hq_country").isNotNull(), 1).otherwise(0), keys.headquarter)
    return first


def numbered_rows(sheet: DataFrame, keys: NextKeys, cells: list[str]) -> DataFrame:
    """Every non-blank row as a new company, with the parsed columns ``cells`` alone.

    No workbook is rejected. Copies of a row take consecutive keys. Lists whose
    items have ids of their own come with the id of their first item, as in
    :func:`keyed_rows`.
    """
    rows = parse_wide_rows(sheet).select("src_file", "src_row", *cells)
    first = _first_ids(keys, cells)
    k = running_offsets(rows, ["src_file"], "src_row", {name: size for name, (size, _) in first.items()})
    return k.withColumns({name: F.col(name) + F.lit(start) for name, (_, start) in first.items()})


def company_rows(e: DataFrame) -> DataFrame:
    return e.select(
        F.col("company_id").alias("id"), "brand", "ceo",
        F.col("country_id").cast("int").alias("country_id"), "foundation", "ev",
    )


def model_rows(e: DataFrame, with_pos: bool = False) -> DataFrame:
    x = e.select("company_id", "model_base", "models",
                 F.posexplode("models").alias("pos", "name"))
    cols = [(F.col("model_base") + F.col("pos")).alias("id"), "company_id", "name"]
    return x.select(*cols, "pos") if with_pos else x.select(*cols)


def founder_rows(e: DataFrame, with_pos: bool = False) -> DataFrame:
    x = e.select("company_id", "founder_base", "founders",
                 F.posexplode("founders").alias("pos", "full_name"))
    cols = [(F.col("founder_base") + F.col("pos")).alias("id"), "company_id", "full_name"]
    return x.select(*cols, "pos") if with_pos else x.select(*cols)


def headquarter_rows(e: DataFrame) -> DataFrame:
    return e.where(F.col("hq_country").isNotNull()).select(
        F.col("hq_base").alias("id"), "company_id",
        F.col("hq_country_id").cast("int").alias("country_id"), F.col("hq_city").alias("city"),
    )


def engine_type_rows(e: DataFrame, with_pos: bool = False) -> DataFrame:
    x = e.select("company_id", F.posexplode("engine_ids").alias("pos", "engine_id"))
    cols = ["company_id", F.col("engine_id").cast("int").alias("engine_id")]
    return x.select(*cols, "pos") if with_pos else x.select(*cols)


def income_rows(e: DataFrame, with_pos: bool = False) -> DataFrame:
    x = e.select("company_id", F.posexplode("operating_income").alias("line", "p"))
    cols = ["company_id", F.col("p.year").alias("year"), F.col("p.income").alias("income")]
    return x.select(*cols, "line") if with_pos else x.select(*cols)


def rows_by_workbook(keyed: DataFrame) -> DataFrame:
    """How many rows of each table the workbooks of a keyed batch give."""
    def total(size: Column, name: str) -> Column:
        return F.sum(size).cast("bigint").alias(name)

    return keyed.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("companies"), total(_size0("models"), "models"), total(_size0("founders"), "founders"),
        F.count("hq_country").alias("headquarters"), total(_size0("engine_ids"), "engine_links"), total(_size0("operating_income"), "incomes"))


def normalized_tables(keyed: DataFrame) -> dict[str, DataFrame]:
    """The six generated tables of a keyed batch, in load order (parents first)."""
    return {
        "Company": company_rows(keyed),
        "OperatingIncome": income_rows(keyed),
        "Model": model_rows(keyed),
        "Founder": founder_rows(keyed),
        "Headquarter": headquarter_rows(keyed),
        "EngineType": engine_type_rows(keyed),
    }


ASSIGN_COMPANY_KEYS_SQL = """
SELECT CAST((SELECT COALESCE(MAX(id) + 1, 0) FROM company_store)
            + row_number() OVER (ORDER BY src_file, src_row) - 1 AS BIGINT) AS company_id, src_file, src_row
FROM maker_sheet
WHERE NOT (brand IS NULL AND models IS NULL AND ceo IS NULL AND country IS NULL AND headquarters IS NULL
       AND engine_types IS NULL AND founders IS NULL AND foundation IS NULL AND foundation_date IS NULL
       AND ev IS NULL AND operating_income IS NULL)
"""

NEXT_COMPANY_KEY_SQL = """
SELECT 'Company' AS table_name, CAST(COALESCE(MAX(id) + 1, 0) AS BIGINT) AS next_id FROM company_store
UNION ALL SELECT 'Model', CAST(COALESCE(MAX(id) + 1, 0) AS BIGINT) FROM model_store
UNION ALL SELECT 'Founder', CAST(COALESCE(MAX(id) + 1, 0) AS BIGINT) FROM founder_store
UNION ALL SELECT 'Headquarter', CAST(COALESCE(MAX(id) + 1, 0) AS BIGINT) FROM headquarter_store
"""


# Reference SQL for the intake's child rows. Rows are numbered by
# (src_file, src_row) after the stored maximum; exact copies are identical,
# so which copy takes which number does not change the rows produced.
_KEYED_INTAKE_SQL = """
WITH r AS (
  SELECT *, CAST((SELECT COALESCE(MAX(id) + 1, 0) FROM company_store)
                 + row_number() OVER (ORDER BY src_file, src_row) - 1 AS BIGINT) AS company_id
  FROM maker_sheet
  WHERE NOT (brand IS NULL AND models IS NULL AND ceo IS NULL AND country IS NULL AND headquarters IS NULL
         AND engine_types IS NULL AND founders IS NULL AND foundation IS NULL AND foundation_date IS NULL
         AND ev IS NULL AND operating_income IS NULL))
"""

EXPLODE_MODELS_SQL = _KEYED_INTAKE_SQL + """
SELECT r.company_id, CAST(t.i - 1 AS INTEGER) AS pos, string_split(r.models, ', ')[t.i] AS name
FROM r, LATERAL (SELECT unnest(range(1, len(string_split(r.models, ', ')) + 1)) AS i) t
WHERE r.models IS NOT NULL
"""

EXPLODE_ENGINE_LINKS_SQL = _KEYED_INTAKE_SQL + """
SELECT r.company_id, CAST(t.i - 1 AS INTEGER) AS pos,
       (SELECT MIN(e.id) FROM engine_ref e WHERE e.type = string_split(r.engine_types, ', ')[t.i]) AS engine_id
FROM r, LATERAL (SELECT unnest(range(1, len(string_split(r.engine_types, ', ')) + 1)) AS i) t
WHERE r.engine_types IS NOT NULL
"""

EXTRACT_HEADQUARTERS_SQL = _KEYED_INTAKE_SQL + """
SELECT company_id,
       CASE WHEN contains(headquarters, ', ')
            THEN substr(headquarters, 1, length(headquarters) - length(string_split(headquarters, ', ')[-1]) - 2)
       END AS city,
       (SELECT MIN(c.id) FROM country_ref c WHERE c.nicename = string_split(headquarters, ', ')[-1]) AS country_id
FROM r WHERE headquarters IS NOT NULL
"""

ASSIGN_CHILD_KEYS_SQL = _KEYED_INTAKE_SQL + """,
n AS (
  SELECT company_id, models, founders, headquarters,
         CASE WHEN models IS NULL THEN 0 ELSE len(string_split(models, ', ')) END AS n_m,
         CASE WHEN founders IS NULL THEN 0
              ELSE len(string_split(replace(replace(founders, chr(10), ''), chr(9), ''), ',')) END AS n_f,
         CASE WHEN headquarters IS NULL THEN 0 ELSE 1 END AS n_h
  FROM r),
o AS (
  SELECT *,
    (SELECT COALESCE(MAX(id) + 1, 0) FROM model_store)
      + COALESCE(SUM(n_m) OVER (ORDER BY company_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b_m,
    (SELECT COALESCE(MAX(id) + 1, 0) FROM founder_store)
      + COALESCE(SUM(n_f) OVER (ORDER BY company_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b_f,
    (SELECT COALESCE(MAX(id) + 1, 0) FROM headquarter_store)
      + COALESCE(SUM(n_h) OVER (ORDER BY company_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS b_h
  FROM n)
SELECT 'Model' AS child, company_id, CAST(t.i - 1 AS INTEGER) AS pos, CAST(b_m + t.i - 1 AS BIGINT) AS id
FROM o, LATERAL (SELECT unnest(range(1, n_m + 1)) AS i) t
UNION ALL
SELECT 'Founder', company_id, CAST(t.i - 1 AS INTEGER), CAST(b_f + t.i - 1 AS BIGINT)
FROM o, LATERAL (SELECT unnest(range(1, n_f + 1)) AS i) t
UNION ALL
SELECT 'Headquarter', company_id, 0, CAST(b_h AS BIGINT) FROM o WHERE n_h = 1
"""

EXPLODE_INCOME_SQL = _KEYED_INTAKE_SQL + f""",
l AS (
  SELECT r.company_id, t.i - 1 AS line, string_split(string_split(r.operating_income, chr(10))[t.i], ': ') AS f
  FROM r, LATERAL (SELECT unnest(range(1, len(string_split(r.operating_income, chr(10))) + 1)) AS i) t
  WHERE r.operating_income IS NOT NULL),
p AS (
  SELECT company_id, line,
         TRY_CAST(NULLIF(regexp_extract(f[1], '{INT_FIELD_RE}', 1), '') AS INTEGER) AS y,
         TRY_CAST(NULLIF(regexp_extract(f[2], '{INT_FIELD_RE}', 1), '') AS BIGINT) AS v
  FROM l)
SELECT company_id, CAST(line AS INTEGER) AS line,
       CASE WHEN v IS NOT NULL THEN y END AS year, CASE WHEN y IS NOT NULL THEN v END AS income
FROM p
"""

EXPLODE_FOUNDERS_SQL = _KEYED_INTAKE_SQL + f"""
SELECT r.company_id, CAST(t.i - 1 AS INTEGER) AS pos,
       trim(string_split(replace(replace(r.founders, chr(10), ''), chr(9), ''), ',')[t.i], {STRIP_CHARS_SQL}) AS full_name
FROM r, LATERAL (SELECT unnest(range(1, len(string_split(replace(replace(r.founders, chr(10), ''), chr(9), ''), ','))
                                   + 1)) AS i) t
WHERE r.founders IS NOT NULL
"""

ENCODE_COMPANY_COUNTRY_SQL = _KEYED_INTAKE_SQL + f"""
SELECT r.company_id AS id, r.brand, trim(r.ceo, {STRIP_CHARS_SQL}) AS ceo, c.id AS country_id,
       COALESCE(r.foundation_date, {DATE_TEXT_SQL}) AS foundation, COALESCE(r.ev = 'Y', FALSE) AS ev
FROM r LEFT JOIN country_ref c ON c.nicename = r.country
"""

# Reference SQL for the round trip: every non-blank row of a workbook without violations, in canonical form.
ROUND_TRIP_SQL = f"""
WITH bad AS (SELECT DISTINCT src_file FROM ({VALIDATE_BATCH_SQL})),
r AS (
  SELECT row_number() OVER () AS rid, * FROM maker_sheet
  WHERE NOT ({_BLANK_SQL}) AND src_file NOT IN (SELECT src_file FROM bad)),
e AS (
  SELECT r.rid, string_agg(g.type, ', ' ORDER BY g.id) AS engine_types
  FROM r, LATERAL (SELECT unnest(string_split(r.engine_types, ', ')) AS item) t
  JOIN (SELECT type, MIN(id) AS id FROM engine_ref GROUP BY type) g ON g.type = t.item
  GROUP BY r.rid),
i AS (
  SELECT rid, string_agg(CAST(y AS VARCHAR) || ': ' || CAST(v AS VARCHAR), chr(10) ORDER BY y, v) AS income
  FROM (
    SELECT r.rid,
           TRY_CAST(NULLIF(regexp_extract(string_split(t.line, ': ')[1], '{INT_FIELD_RE}', 1), '') AS INTEGER) AS y,
           TRY_CAST(NULLIF(regexp_extract(string_split(t.line, ': ')[2], '{INT_FIELD_RE}', 1), '') AS BIGINT) AS v
    FROM r, LATERAL (SELECT unnest(string_split(r.operating_income, chr(10))) AS line) t)
  GROUP BY rid)
SELECT r.brand, r.models, trim(r.ceo, {STRIP_CHARS_SQL}) AS ceo, r.country, r.headquarters, e.engine_types,
       array_to_string(list_transform(string_split(replace(replace(r.founders, chr(10), ''), chr(9), ''), ','),
                                      lambda x: trim(x, {STRIP_CHARS_SQL})), ',' || chr(10)) AS founders,
       strftime(COALESCE(r.foundation_date, {DATE_TEXT_SQL}), '%d.%m.%Y') AS foundation,
       CASE WHEN r.ev = 'Y' THEN 'Y' ELSE 'N' END AS ev, i.income AS operating_income
FROM r LEFT JOIN e ON e.rid = r.rid LEFT JOIN i ON i.rid = r.rid
"""
