"""Split a store into rows that a constrained database accepts and rows set aside.

Parquet tables enforce nothing, so a store gathers nulls, repeated keys and
references that lead nowhere. Copying it into a database with constraints would
stop at the first of them. This job writes, per table, the rows that keep every
constraint and, apart from them, the others with the constraints they break.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normflat.functions.columns import code_points
from normflat.plans.constraints import _VIEWS, CHILD_TABLES, FLAT_LIMITS, PRIMARY_KEYS, REFERENCES, REQUIRED, TEXT_LIMITS
from normflat.plans.denormalize import FLAT_REPORT_SQL, denormalize
from normflat.session import materialize
from normflat.sources.store import FLAT_TABLE, Store
from normflat.sources.tables import FLAT

#: Parents come first, as a quarantined company takes its child rows along.
TABLES = ["Company", *CHILD_TABLES]


def judge_rows(name: str, rows: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """One copy of each distinct row of a table with ``broken``, the constraints it breaks.

    ``parents`` holds the accepted rows of the tables that ``name`` refers to.
    Entries of ``broken`` read ``rule:column``. Of rows that share a key, all break it.
    """
    key, columns = PRIMARY_KEYS[name], rows.columns
    rows = rows.distinct()
    found: list[Column] = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in REQUIRED[name]]
    found += [F.when(code_points(c) > limit, F.lit(f"too_long:{c}")) for (table, c), limit in TEXT_LIMITS.items() if table == name]

    # Counts combine before the shuffle, so a key with very many rows is no task of its own.
    repeated = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeated = repeated.select(*[F.col(c).alias(f"_key_{c}") for c in key], F.lit(True).alias("_repeated"))
    same = [F.col(c) == F.col(f"_key_{c}") for c in key]
    rows = rows.join(repeated, same, "left")
    found.append(F.when(F.col("_repeated"), F.lit("primary_key:" + ",".join(key))))

    for table, column, parent, parent_key in REFERENCES:
        if table == name:
            known = parents[parent].select(F.col(parent_key).alias(f"_ref_{column}")).distinct()
            rows = rows.join(known, F.col(column) == F.col(f"_ref_{column}"), "left")
            found.append(F.when(F.col(column).isNotNull() & F.col(f"_ref_{column}").isNull(), F.lit(f"foreign_key:{column}")))
    return rows.select(*columns, F.array_compact(F.array(*found)).alias("broken"))


def enforce_constraints(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write ``path/kept/TABLE`` and ``path/quarantine/TABLE`` for the six store tables.

    The dimensions are taken as they are. Kept rows are unchanged; quarantined
    ones carry ``broken``. Returns per table ``stored_rows``, ``copies_dropped``,
    ``quarantined_rows`` and ``kept_rows``; the first is the sum of the others.
    Running the job on the kept tables drops and quarantines nothing.
    """
    spark = tables["Company"].sparkSession
    accepted, counts = dict(tables), []
    for name in TABLES:
        judged = materialize(judge_rows(name, tables[name], accepted), "judged")
        good = F.size("broken") == 0
        judged.where(good).drop("broken").write.parquet(f"{path}/kept/{name}")
        judged.where(~good).write.parquet(f"{path}/quarantine/{name}")
        accepted[name] = spark.read.schema(tables[name].schema).parquet(f"{path}/kept/{name}")
        stored, n = tables[name].count(), judged.agg(F.count(F.lit(1)).alias("rows"), F.count_if(good).alias("kept")).first()
        counts.append((name, stored, stored - n["rows"], n["rows"] - n["kept"], n["kept"]))
    return spark.createDataFrame(
        counts, "table_name string, stored_rows bigint, copies_dropped bigint, quarantined_rows bigint, kept_rows bigint")


REFUSED_TABLE = "FlatRefused"


def broken_flat_rules() -> Column:
    """The constraints that a flat row breaks, as ``(column_name, rule)`` pairs."""
    def rule(column: str, name: str, broken: Column) -> Column:
        return F.when(broken, F.struct(F.lit(column).alias("column_name"), F.lit(name).alias("rule")))

    found = [rule(c, "not_null", F.col(c).isNull()) for c in FLAT.names]
    found += [rule(c, "too_long", code_points(c) > limit) for c, limit in FLAT_LIMITS.items()]
    return F.array_compact(F.array(*found))


def append_checked_flat(store: Store, batch_id: str) -> DataFrame:
    """Append the rows of the flat report that keep its constraints; set the others aside.

    Refused rows go, unchanged, with their ``company_id`` and ``broken`` constraints to
    the store's table of refused rows. Returns ``company_id``, ``column_name``, ``rule``
    and ``refused_rows``. A batch that was stopped and is run again appends each row once.
    """
    store.ensure_tables()
    judged = materialize(denormalize(store.tables(), keep_id=True).withColumn("broken", broken_flat_rules()), "judged-flat")
    good = F.size("broken") == 0
    if not store.batch_done(FLAT_TABLE, batch_id):
        store.append(FLAT_TABLE, judged.where(good).drop("company_id", "broken"), batch_id)
    if not store.batch_done(REFUSED_TABLE, batch_id):
        store.append(REFUSED_TABLE, judged.where(~good), batch_id)
    refused = store.read_batch(REFUSED_TABLE, batch_id).select("company_id", F.explode("broken").alias("b"))
    return refused.groupBy("company_id", F.col("b.column_name").alias("column_name"), F.col("b.rule").alias("rule")).agg(
        F.count(F.lit(1)).alias("refused_rows"))


def _checked_flat_sql() -> str:
    flat = FLAT_REPORT_SQL.replace("SELECT c.brand, m.models", "SELECT c.id AS company_id, c.brand, m.models")
    rules = [(c, "not_null", f"{c} IS NULL") for c in FLAT.names] + [(c, "too_long", f"length({c}) > {n}") for c, n in FLAT_LIMITS.items()]
    return " UNION ALL ".join(f"SELECT company_id, '{c}' AS column_name, '{r}' AS rule, COUNT(*) AS refused_rows FROM ({flat}) "
                              f"WHERE {broken} GROUP BY company_id" for c, r, broken in rules)


# Reference SQL: refused rows by company and broken constraint.
CHECKED_FLAT_APPEND_SQL = _checked_flat_sql()


def _kept_sql(name: str) -> str:
    key = ", ".join(PRIMARY_KEYS[name])
    rules = ["same_key = 1", *[f"{c} IS NOT NULL" for c in REQUIRED[name]]]
    rules += [f"length({c}) <= {limit}" for (table, c), limit in TEXT_LIMITS.items() if table == name]
    rules += [f"{c} IN (SELECT {k} FROM {'kept_Company' if parent == 'Company' else _VIEWS[parent]})"
              for table, c, parent, k in REFERENCES if table == name]
    return (f"all_{name} AS (SELECT DISTINCT * FROM {_VIEWS[name]}), kept_{name} AS (SELECT * FROM "
            f"(SELECT *, COUNT(*) OVER (PARTITION BY {key}) AS same_key FROM all_{name}) WHERE {' AND '.join(rules)})")


# Reference SQL: the row counts of the split, table by table.
ENFORCE_STORE_CONSTRAINTS_SQL = f"WITH {', '.join(map(_kept_sql, TABLES))} " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, s AS stored_rows, s - d AS copies_dropped, d - k AS quarantined_rows, k AS kept_rows "
    f"FROM (SELECT (SELECT COUNT(*) FROM {_VIEWS[t]}) AS s, (SELECT COUNT(*) FROM all_{t}) AS d, (SELECT COUNT(*) FROM kept_{t}) AS k)"
    for t in TABLES)
