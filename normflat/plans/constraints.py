"""Integrity checks of the normalized store, as queries that return violations.

Parquet tables accept nulls in required columns and have no key or
reference constraints, so each declared constraint becomes a query. All
checks of one kind run over all tables in one plan (a union of per-table
projections, then one aggregate), and each reports counts rather than
copies of the offending rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normflat.functions.columns import code_points

REQUIRED = {
    "Company": ["id", "brand", "ceo", "country_id", "foundation", "ev"],
    "Model": ["id", "company_id", "name"],
    "Founder": ["id", "company_id", "full_name"],
    "Headquarter": ["id", "company_id", "country_id", "city"],
    "EngineType": ["company_id", "engine_id"],
    "OperatingIncome": ["company_id", "year", "income"],
    "Country": ["id", "iso", "name", "nicename", "phonecode"],
    "Engine": ["id", "type"],
}

PRIMARY_KEYS = {
    "Company": ["id"],
    "Model": ["id"],
    "Founder": ["id"],
    "Headquarter": ["id"],
    "Country": ["id"],
    "Engine": ["id"],
    "EngineType": ["company_id", "engine_id"],
    "OperatingIncome": ["company_id", "year"],
}

# (child table, column, parent table, parent key)
REFERENCES = [
    ("Company", "country_id", "Country", "id"),
    ("Model", "company_id", "Company", "id"),
    ("Founder", "company_id", "Company", "id"),
    ("Headquarter", "company_id", "Company", "id"),
    ("Headquarter", "country_id", "Country", "id"),
    ("EngineType", "company_id", "Company", "id"),
    ("EngineType", "engine_id", "Engine", "id"),
    ("OperatingIncome", "company_id", "Company", "id"),
]

# Text length limits in code points: (table, column) -> limit.
TEXT_LIMITS = {
    ("Company", "brand"): 80,
    ("Company", "ceo"): 100,
    ("Model", "name"): 80,
    ("Headquarter", "city"): 100,
    ("Founder", "full_name"): 120,
    ("Engine", "type"): 80,
    ("Country", "iso"): 2,
    ("Country", "name"): 80,
    ("Country", "nicename"): 80,
    ("Country", "iso3"): 3,
}

# The flat report's text limits in code points; all of its columns are required.
FLAT_LIMITS = {"brand": 80, "ceo": 120, "country": 80, "foundation": 10, "ev": 1}


def row_key(cols: list[str]) -> Column:
    """Key text: decimal values joined by '|', null parts as empty text."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, row_key, n)`` per key holding a null in a required column."""
    parts = []
    for name, cols in REQUIRED.items():
        key = PRIMARY_KEYS[name]
        nulls = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]), lambda x: x.isNotNull())
        parts.append(
            tables[name].select(F.lit(name).alias("table_name"), row_key(key).alias("row_key"), nulls.alias("_nulls"))
            .where(F.size("_nulls") > 0)
        )
    x = _union(parts).select("table_name", F.explode("_nulls").alias("column_name"), "row_key")
    return x.groupBy("table_name", "column_name", "row_key").agg(F.count(F.lit(1)).alias("n"))


def check_primary_key(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, row_key, n)`` per key value held by two or more rows or containing a null."""
    parts = []
    for name, key in PRIMARY_KEYS.items():
        g = tables[name].groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
        any_null = F.lit(False)
        for c in key:
            any_null = any_null | F.col(c).isNull()
        parts.append(g.where((F.col("n") >= 2) | any_null).select(
            F.lit(name).alias("table_name"), row_key(key).alias("row_key"), "n"))
    return _union(parts)


def check_unique(dim: DataFrame, label: str) -> DataFrame:
    """``(label, n)`` per label held by two or more rows (exact comparison)."""
    return dim.groupBy(label).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, value, n)`` per non-null reference with no parent row.

    Children are counted per value first, so the anti join sees each value once.
    """
    parts = []
    for child, col, parent, pkey in REFERENCES:
        counts = (
            tables[child].where(F.col(col).isNotNull())
            .groupBy(F.col(col).cast("bigint").alias("value")).agg(F.count(F.lit(1)).alias("n"))
        )
        keys = tables[parent].select(F.col(pkey).cast("bigint").alias("_pk")).distinct()
        missing = counts.join(keys, counts["value"] == keys["_pk"], "left_anti")
        parts.append(missing.select(F.lit(child).alias("table_name"), F.lit(col).alias("column_name"), "value", "n"))
    return _union(parts)


def check_domain(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, column_name, row_key, length)`` per key whose text exceeds its limit."""
    parts = []
    for (name, col), limit in TEXT_LIMITS.items():
        key = PRIMARY_KEYS[name]
        n = code_points(col)
        parts.append(
            tables[name].where(F.col(col).isNotNull() & (n > limit))
            .select(F.lit(name).alias("table_name"), F.lit(col).alias("column_name"),
                    row_key(key).alias("row_key"), n.cast("int").alias("length"))
        )
    return _union(parts).groupBy("table_name", "column_name", "row_key").agg(F.max("length").alias("length"))


def _sql_key(cols: list[str]) -> str:
    return " || '|' || ".join(f"COALESCE(CAST({c} AS VARCHAR), '')" for c in cols)


_VIEWS = {
    "Company": "company_store", "Model": "model_store", "Founder": "founder_store",
    "Headquarter": "headquarter_store", "EngineType": "engine_link", "OperatingIncome": "income_store",
    "Country": "country_ref", "Engine": "engine_ref",
}

CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_sql_key(PRIMARY_KEYS[t])} AS row_key, COUNT(*) AS n "
    f"FROM {_VIEWS[t]} WHERE {c} IS NULL GROUP BY 3"
    for t, cols in REQUIRED.items() for c in cols
)

CHECK_PRIMARY_KEY_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {_sql_key(k)} AS row_key, COUNT(*) AS n FROM {_VIEWS[t]} "
    f"GROUP BY {', '.join(k)} HAVING COUNT(*) >= 2 OR " + " OR ".join(f"{c} IS NULL" for c in k)
    for t, k in PRIMARY_KEYS.items()
)

CHECK_UNIQUE_ENGINE_TYPE_SQL = "SELECT type, COUNT(*) AS n FROM engine_ref GROUP BY type HAVING COUNT(*) >= 2"

CHECK_FOREIGN_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{ch}' AS table_name, '{c}' AS column_name, CAST({c} AS BIGINT) AS value, COUNT(*) AS n "
    f"FROM {_VIEWS[ch]} x WHERE {c} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {_VIEWS[p]} y WHERE y.{pk} = x.{c}) GROUP BY 3"
    for ch, c, p, pk in REFERENCES
)

CHECK_DOMAIN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_sql_key(PRIMARY_KEYS[t])} AS row_key, "
    f"CAST(MAX(length({c})) AS INTEGER) AS length FROM {_VIEWS[t]} WHERE length({c}) > {lim} GROUP BY 3"
    for (t, c), lim in TEXT_LIMITS.items()
)


CHILD_TABLES = ["Model", "Founder", "Headquarter", "EngineType", "OperatingIncome"]


def orphans_claimed_by_next_load(tables: dict[str, DataFrame]) -> DataFrame:
    """Child rows whose company id is the next free one or higher.

    New companies are numbered upward from there, so a coming load would
    attach these rows to a company they do not belong to. Returns
    ``(table_name, company_id, child_rows)``; repeated rows count each time.
    """
    next_id = tables["Company"].agg(F.coalesce(F.max("id") + 1, F.lit(0)).alias("n")).first()["n"]
    return _union([
        tables[t].where(F.col("company_id") >= next_id).groupBy("company_id").agg(F.count(F.lit(1)).alias("child_rows"))
        .select(F.lit(t).alias("table_name"), "company_id", "child_rows") for t in CHILD_TABLES])


_CHILD_EXPORTS = {"Model": "model_store", "Founder": "founder_store", "Headquarter": "headquarter_store",
                  "EngineType": "engine_link", "OperatingIncome": "income_store"}
ORPHANS_CLAIMED_BY_NEXT_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, company_id, COUNT(*) AS child_rows FROM {source} "
    "WHERE company_id >= (SELECT COALESCE(MAX(id) + 1, 0) FROM company_store) GROUP BY company_id"
    for t, source in _CHILD_EXPORTS.items())
