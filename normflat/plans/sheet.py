"""Parsing and validation of raw intake sheet rows.

A raw row holds ten text cells bound by position plus its workbook path and
sheet row number. ``parse_wide_rows`` turns cells into typed values and
lists; ``annotate`` adds, to each parsed row, the array of rules it breaks,
so that a load can reject whole workbooks before writing anything. All of
it is one projection per row plus joins with the two dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normflat.functions import columns as C
from normflat.operators.lookups import attach_to_repeated, bounded_broadcast, strict_lookup
from normflat.plans.sql_parts import DATE_TEXT_SQL, INT_FIELD_RE, STRIP_CHARS_SQL
from normflat.session import materialize
from normflat.sources.tables import SHEET_CELLS

# Length limits in code points for parsed values, by sheet column.
LIMITS = {"brand": 80, "ceo": 100, "models": 80, "headquarters": 100, "founders": 120}

PARSED_COLUMNS = [
    "src_file", "src_row", "brand", "models", "ceo", "country", "hq_city", "hq_country",
    "engine_types", "founders", "foundation", "ev", "operating_income",
]

RULES = [
    "not_null", "bad_date", "unknown_country", "ambiguous_country", "no_city",
    "unknown_hq_country", "unknown_engine", "repeated_engine", "bad_income",
    "repeated_year", "too_long",
]


def is_blank() -> Column:
    """True when every cell of a sheet row, the native date included, is empty."""
    cond = F.lit(True)
    for c in SHEET_CELLS + ["foundation_date"]:
        cond = cond & F.col(c).isNull()
    return cond


def non_blank(sheet: DataFrame) -> DataFrame:
    """Drop wholly blank rows."""
    return sheet.where(~is_blank())


def parsed_columns() -> list[Column]:
    """The typed record of a sheet row, as column expressions over the raw cells."""
    hq = F.col("headquarters")
    return [
        F.col("src_file"),
        F.col("src_row"),
        F.col("brand"),
        C.split_list("models").alias("models"),
        C.strip_text("ceo").alias("ceo"),
        F.col("country"),
        C.split_last_head(hq).alias("hq_city"),
        C.split_last_tail(hq).alias("hq_country"),
        C.split_list("engine_types").alias("engine_types"),
        C.split_clean_list("founders").alias("founders"),
        C.parse_date("foundation", "foundation_date").alias("foundation"),
        C.parse_flag("ev").alias("ev"),
        C.parse_pairs("operating_income").alias("operating_income"),
    ]


def parse_wide_rows(sheet: DataFrame) -> DataFrame:
    """One typed record per non-blank sheet row, repeats kept."""
    return non_blank(sheet).select(*parsed_columns())


def engine_lists(sheet: DataFrame, engine: DataFrame) -> DataFrame:
    """Each distinct engine cell with the ids of its items, resolved by a join.

    Returns ``engine_cell``, ``engine_ids`` (lowest id per item in list order,
    null for unknown ones) and ``has_unknown_engine``. Only distinct cells are
    taken apart, so the rows themselves are never exploded and regrouped.
    """
    cells = sheet.where(F.col("engine_types").isNotNull()).select(F.col("engine_types").alias("engine_cell")).distinct()
    items = cells.select("engine_cell", F.posexplode(C.split_list("engine_cell")).alias("pos", "label"))
    found = strict_lookup(items, "label", engine, "id", "type", "engine_id")
    listed = F.array_sort(F.collect_list(F.struct("pos", F.col("engine_id").cast("int").alias("engine_id"))))
    return found.groupBy("engine_cell").agg(
        F.transform(listed, lambda x: x["engine_id"]).alias("engine_ids"),
        F.bool_or(F.col("engine_id").isNull()).alias("has_unknown_engine"))


def country_label_stats(country: DataFrame) -> DataFrame:
    """``(label, id, holders)``: lowest id and number of ids per nicename, guarded broadcast."""
    agg = (
        country.where(F.col("nicename").isNotNull())
        .groupBy(F.col("nicename").alias("label"))
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("holders"))
    )
    return bounded_broadcast(agg, source=country)


def _rule(column: str, rule: str, cond: Column) -> Column:
    return F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def _exists(arr: Column, pred) -> Column:
    return F.coalesce(F.exists(arr, pred), F.lit(False))


def annotate(sheet: DataFrame, country: DataFrame, engine: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parsed non-blank rows plus lookups and ``violations``.

    Adds ``country_id`` (null unless exactly one country holds the label),
    ``hq_country_id`` (lowest id holding the headquarters country),
    ``engine_ids`` (lowest id per listed engine, null for unknown items) and
    ``violations``: ``array<struct<column_name, rule>>``, empty for a clean row.
    Columns named in ``keep`` are passed through.
    """
    keep = list(keep or [])
    stats = country_label_stats(country)
    cs = stats.select(F.col("label").alias("_c_label"), F.col("id").alias("_c_id"), F.col("holders").alias("_c_holders"))
    hs = stats.select(F.col("label").alias("_h_label"), F.col("id").alias("hq_country_id"))

    raw = non_blank(sheet).select(
        *parsed_columns(),
        F.col("models").alias("_raw_models"),
        F.col("ceo").alias("_raw_ceo"),
        F.col("headquarters").alias("_raw_hq"),
        F.col("engine_types").alias("_raw_engines"),
        F.col("founders").alias("_raw_founders"),
        F.col("foundation").alias("_raw_date_text"),
        F.col("foundation_date").alias("_raw_date"),
        F.col("operating_income").alias("_raw_income"),
        *keep,
    )
    j = raw.join(cs, raw["country"] == cs["_c_label"], "left").join(hs, raw["hq_country"] == hs["_h_label"], "left")
    # Most rows hold one of a few engine cells, so whole rows are never gathered by cell. The cells
    # are written, so that counting them and taking them apart reads the sheet once.
    cells = materialize(sheet.select("engine_types").distinct(), "engine-cells")
    j = attach_to_repeated(j, "_raw_engines", engine_lists(cells, engine), "engine_cell", ["src_file", "src_row"], source=cells)

    engines = F.col("engine_types")
    years = F.filter(F.transform(F.col("operating_income"), lambda x: x["year"]), lambda y: y.isNotNull())
    rules = [
        _rule("brand", "not_null", F.col("brand").isNull()),
        _rule("models", "not_null", F.col("_raw_models").isNull()),
        _rule("ceo", "not_null", F.col("_raw_ceo").isNull()),
        _rule("country", "not_null", F.col("country").isNull()),
        _rule("headquarters", "not_null", F.col("_raw_hq").isNull()),
        _rule("engine_types", "not_null", F.col("_raw_engines").isNull()),
        _rule("founders", "not_null", F.col("_raw_founders").isNull()),
        _rule("foundation", "not_null", F.col("_raw_date_text").isNull() & F.col("_raw_date").isNull()),
        _rule("operating_income", "not_null", F.col("_raw_income").isNull()),
        _rule("foundation", "bad_date",
              F.col("_raw_date").isNull() & F.col("_raw_date_text").isNotNull() & F.col("foundation").isNull()),
        _rule("country", "unknown_country", F.col("country").isNotNull() & F.col("_c_holders").isNull()),
        _rule("country", "ambiguous_country", F.col("_c_holders") >= 2),
        _rule("headquarters", "no_city", F.col("_raw_hq").isNotNull() & F.col("hq_city").isNull()),
        _rule("headquarters", "unknown_hq_country", F.col("_raw_hq").isNotNull() & F.col("hq_country_id").isNull()),
        _rule("engine_types", "unknown_engine", F.coalesce("has_unknown_engine", F.lit(False))),
        _rule("engine_types", "repeated_engine", F.size(engines) > F.size(F.array_distinct(engines))),
        _rule("operating_income", "bad_income", _exists(F.col("operating_income"), lambda x: x["year"].isNull())),
        _rule("operating_income", "repeated_year", F.size(years) > F.size(F.array_distinct(years))),
        _rule("brand", "too_long", C.code_points("brand") > LIMITS["brand"]),
        _rule("ceo", "too_long", C.code_points("ceo") > LIMITS["ceo"]),
        _rule("models", "too_long", _exists(F.col("models"), lambda x: C.code_points(x) > LIMITS["models"])),
        _rule("headquarters", "too_long", C.code_points("hq_city") > LIMITS["headquarters"]),
        _rule("founders", "too_long", _exists(F.col("founders"), lambda x: C.code_points(x) > LIMITS["founders"])),
    ]
    return j.select(
        *PARSED_COLUMNS,
        F.when(F.col("_c_holders") == 1, F.col("_c_id")).alias("country_id"),
        "hq_country_id",
        "engine_ids",
        F.filter(F.array(*rules), lambda r: r.isNotNull()).alias("violations"),
        *keep,
    )


def violations(sheet: DataFrame, country: DataFrame, engine: DataFrame) -> DataFrame:
    """Every rule violation of the non-blank rows: one row per
    ``(src_file, src_row, column_name, rule)`` that occurs.

    Exact copies of a row break the same rules; the distinct aggregate
    collapses them map-side before the shuffle.
    """
    a = annotate(sheet, country, engine)
    return (
        a.where(F.size("violations") > 0)
        .select("src_file", "src_row", F.explode("violations").alias("v"))
        .select("src_file", "src_row", F.col("v.column_name").alias("column_name"), F.col("v.rule").alias("rule"))
        .distinct()
    )


def workbook_status(sheet: DataFrame, country: DataFrame, engine: DataFrame) -> DataFrame:
    """Per workbook: non-blank rows, rows with violations, distinct violations and
    whether a load would accept it. Workbooks of only blank rows are accepted."""
    files = sheet.groupBy("src_file").agg(F.count(F.when(~is_blank(), F.lit(1))).alias("rows"))
    v = violations(sheet, country, engine)
    per_file = v.groupBy("src_file").agg(
        F.count_distinct("src_row").alias("bad_rows"),
        F.count(F.lit(1)).alias("violations"),
    )
    return (
        files.join(per_file, "src_file", "left")
        .select(
            "src_file",
            F.col("rows").cast("bigint").alias("rows"),
            F.coalesce("bad_rows", F.lit(0)).cast("bigint").alias("bad_rows"),
            F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
            (F.coalesce("violations", F.lit(0)) == 0).alias("loaded"),
        )
    )


def _violations_sql() -> str:
    def rule(column: str, name: str, where: str, source: str = "r") -> str:
        return f"SELECT src_file, src_row, '{column}' AS column_name, '{name}' AS rule FROM {source} WHERE {where}"

    not_null = [rule(c, "not_null", f"{c} IS NULL") for c in
                ["brand", "models", "ceo", "country", "headquarters", "engine_types", "founders", "operating_income"]]
    tail = "string_split(r.headquarters, ', ')[-1]"
    city = (f"CASE WHEN contains(r.headquarters, ', ') THEN substr(r.headquarters, 1, "
            f"length(r.headquarters) - length({tail}) - 2) END")
    cleaned = "string_split(replace(replace(founders, chr(10), ''), chr(9), ''), ',')"
    parts = not_null + [
        rule("foundation", "not_null", "foundation IS NULL AND foundation_date IS NULL"),
        rule("foundation", "bad_date", f"foundation_date IS NULL AND foundation IS NOT NULL AND {DATE_TEXT_SQL} IS NULL"),
        rule("country", "unknown_country",
             "country IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country_ref c WHERE c.nicename = r.country)"),
        rule("country", "ambiguous_country", "(SELECT COUNT(*) FROM country_ref c WHERE c.nicename = r.country) >= 2"),
        rule("headquarters", "no_city", "headquarters IS NOT NULL AND NOT contains(headquarters, ', ')"),
        rule("headquarters", "unknown_hq_country",
             f"headquarters IS NOT NULL AND NOT EXISTS (SELECT 1 FROM country_ref c WHERE c.nicename = {tail})"),
        rule("engine_types", "unknown_engine", "item NOT IN (SELECT type FROM engine_ref WHERE type IS NOT NULL)",
             "(SELECT src_file, src_row, unnest(string_split(engine_types, ', ')) AS item FROM r "
             "WHERE engine_types IS NOT NULL) e"),
        rule("engine_types", "repeated_engine", "engine_types IS NOT NULL AND "
             "len(string_split(engine_types, ', ')) > len(list_distinct(string_split(engine_types, ', ')))"),
        rule("operating_income", "bad_income", "y IS NULL OR v IS NULL", "p"),
        "SELECT src_file, src_row, 'operating_income', 'repeated_year' FROM p GROUP BY rid, src_file, src_row "
        "HAVING COUNT(CASE WHEN v IS NOT NULL THEN y END) > COUNT(DISTINCT CASE WHEN v IS NOT NULL THEN y END)",
        rule("brand", "too_long", "length(brand) > 80"),
        rule("ceo", "too_long", f"length(trim(ceo, {STRIP_CHARS_SQL})) > 100"),
        rule("models", "too_long", "length(item) > 80",
             "(SELECT src_file, src_row, unnest(string_split(models, ', ')) AS item FROM r WHERE models IS NOT NULL) m"),
        rule("headquarters", "too_long", f"length({city}) > 100"),
        rule("founders", "too_long", f"length(trim(item, {STRIP_CHARS_SQL})) > 120",
             f"(SELECT src_file, src_row, unnest({cleaned}) AS item FROM r WHERE founders IS NOT NULL) f"),
    ]
    blank = " AND ".join(f"{c} IS NULL" for c in SHEET_CELLS + ["foundation_date"])
    return f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM maker_sheet WHERE NOT ({blank})),
l AS (
  SELECT r.rid, r.src_file, r.src_row, string_split(string_split(r.operating_income, chr(10))[t.i], ': ') AS f
  FROM r, LATERAL (SELECT unnest(range(1, len(string_split(r.operating_income, chr(10))) + 1)) AS i) t
  WHERE r.operating_income IS NOT NULL),
p AS (
  SELECT rid, src_file, src_row,
         TRY_CAST(NULLIF(regexp_extract(f[1], '{INT_FIELD_RE}', 1), '') AS INTEGER) AS y,
         TRY_CAST(NULLIF(regexp_extract(f[2], '{INT_FIELD_RE}', 1), '') AS BIGINT) AS v
  FROM l),
v AS ({" UNION ALL ".join(parts)})
SELECT DISTINCT src_file, src_row, column_name, rule FROM v
"""


# Reference SQL for the batch rules: one SELECT per rule, as DuckDB states them.
VALIDATE_BATCH_SQL = _violations_sql()

_BLANK_SQL = " AND ".join(f"{c} IS NULL" for c in SHEET_CELLS + ["foundation_date"])

# DuckDB statement of the per-workbook decision, over the batch rules above.
WORKBOOK_LOAD_STATUS_SQL = f"""
WITH v AS ({VALIDATE_BATCH_SQL}),
f AS (SELECT src_file, COUNT(*) FILTER (WHERE NOT ({_BLANK_SQL})) AS rows FROM maker_sheet GROUP BY src_file)
SELECT f.src_file, f.rows, COUNT(DISTINCT v.src_row) AS bad_rows, COUNT(v.src_row) AS violations,
       COUNT(v.src_row) = 0 AS loaded
FROM f LEFT JOIN v ON v.src_file = f.src_file
GROUP BY f.src_file, f.rows
"""
