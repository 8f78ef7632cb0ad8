"""Jobs that write a store: prepare, seed, load a batch, flatten, merge, refresh.

A load runs in this order:

1. create the store tables that are missing and seed the two dimensions if
   they are empty;
2. plan the batch: read the next keys of the store once, key the accepted
   rows and write the keyed batch as a table of the store (this cuts the
   lineage and pins the keys, so a rerun of a stopped load reuses them);
3. build the six tables from the keyed batch and check them; any violation
   stops the load before the first write;
4. append Company, OperatingIncome, Model, Founder, Headquarter and
   EngineType, each as one commit tagged with the batch id, skipping tables
   the batch already finished.

Rerunning a batch therefore writes only what is missing, with the same keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from normflat.functions import columns as C
from normflat.operators.lookups import bounded_broadcast
from normflat.plans import constraints as K
from normflat.plans import denormalize as D
from normflat.plans import normalize as N
from normflat.session import materialize
from normflat.sources.store import FLAT_TABLE, Store
from normflat.sources.tables import FLAT, LOAD_ORDER

KEYED_TABLE = "_KeyedBatch"
FLAT_BY_COMPANY = "FlatByCompany"
FLAT_BY_COMPANY_SCHEMA = T.StructType([T.StructField("company_id", T.LongType()), *FLAT.fields])
# Companies per part of the company-keyed flat table. Parts are id ranges,
# so the new companies of a load (consecutive ids above the stored maximum)
# fall into a few new parts and a merge rewrites only those.
FLAT_PART_SPAN = 1_000_000


class LoadRejected(ValueError):
    """Raised when the tables of a batch break a constraint; nothing was written."""


def batch_fingerprint(sheet: DataFrame, *dimensions: DataFrame) -> str:
    """A content id of a batch: an order-free hash over all cells of its rows.

    The dimensions decide which workbooks are accepted, so they count too: a
    corrected cell or a new country makes a new batch, a plain rerun does not.
    """
    parts = []
    for df in (sheet, *dimensions):
        h = F.xxhash64(*df.columns).cast("decimal(38,0)")
        r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("s")).first()
        parts.append(f"{r['n']}x{int(r['s'] or 0) % (1 << 64):016x}")
    return "b" + "-".join(parts)


def store_batch_id(store: Store, sheet: DataFrame) -> str:
    """The id under which ``sheet`` loads into ``store`` with its present dimensions."""
    return batch_fingerprint(sheet, store.read("Country"), store.read("Engine"))


def prepare_store(store: Store, country_seed: DataFrame, engine_seed: DataFrame) -> DataFrame:
    """Create missing tables, seed empty dimensions; ``(table_name, rows)`` after the job."""
    store.ensure_tables()
    store.seed_if_empty("Country", country_seed)
    store.seed_if_empty("Engine", engine_seed)
    counts = store.row_counts()
    rows = [(name, int(counts.get(name, 0))) for name in store.schemas if not name.startswith("_")
            and name != FLAT_BY_COMPANY]
    return store.spark.createDataFrame(rows, "table_name string, rows bigint")


def seed_dimensions(store: Store, country_seed: DataFrame, engine_seed: DataFrame) -> DataFrame:
    """Seed Country and Engine when empty; ``(dimension, id, label)`` of both after seeding."""
    store.ensure_tables()
    store.seed_if_empty("Country", country_seed)
    store.seed_if_empty("Engine", engine_seed)
    c = store.read("Country").select(F.lit("country").alias("dimension"), "id", F.col("nicename").alias("label"))
    e = store.read("Engine").select(F.lit("engine").alias("dimension"), "id", F.col("type").alias("label"))
    return c.unionByName(e)


def store_next_keys(store: Store) -> N.NextKeys:
    """First free id of each generated-key table, from the commit log."""
    return N.NextKeys(
        company=store.next_id("Company"),
        model=store.next_id("Model"),
        founder=store.next_id("Founder"),
        headquarter=store.next_id("Headquarter"),
    )


def plan_batch(store: Store, sheet: DataFrame, batch_id: str) -> DataFrame:
    """The keyed rows of a batch, written once to the store and read back from it."""
    if not store.batch_done(KEYED_TABLE, batch_id):
        keys = store_next_keys(store)
        keyed = N.keyed_rows(sheet, store.read("Country"), store.read("Engine"), keys)
        store.append(KEYED_TABLE, keyed.drop("violations"), batch_id)
    return store.read_batch(KEYED_TABLE, batch_id)


def _any(arr: str, pred) -> F.Column:
    return F.coalesce(F.exists(F.col(arr), pred), F.lit(False))


def batch_checks() -> dict[tuple[str, str, str], F.Column]:
    """Per generated (table, column, rule): a predicate on a keyed row that is true
    when the row would write a null or over-long value there."""
    lim = K.TEXT_LIMITS
    has_hq = F.col("hq_country").isNotNull()
    return {
        ("Company", "brand", "not_null"): F.col("brand").isNull(),
        ("Company", "ceo", "not_null"): F.col("ceo").isNull(),
        ("Company", "country_id", "not_null"): F.col("country_id").isNull(),
        ("Company", "foundation", "not_null"): F.col("foundation").isNull(),
        ("Company", "brand", "too_long"): F.char_length("brand") > lim[("Company", "brand")],
        ("Company", "ceo", "too_long"): F.char_length("ceo") > lim[("Company", "ceo")],
        ("Model", "name", "not_null"): _any("models", lambda x: x.isNull()),
        ("Model", "name", "too_long"): _any("models", lambda x: F.char_length(x) > lim[("Model", "name")]),
        ("Founder", "full_name", "not_null"): _any("founders", lambda x: x.isNull()),
        ("Founder", "full_name", "too_long"):
            _any("founders", lambda x: F.char_length(x) > lim[("Founder", "full_name")]),
        ("Headquarter", "country_id", "not_null"): has_hq & F.col("hq_country_id").isNull(),
        ("Headquarter", "city", "not_null"): has_hq & F.col("hq_city").isNull(),
        ("Headquarter", "city", "too_long"): F.char_length("hq_city") > lim[("Headquarter", "city")],
        ("EngineType", "engine_id", "not_null"): _any("engine_ids", lambda x: x.isNull()),
        ("OperatingIncome", "year", "not_null"): _any("operating_income", lambda x: x["year"].isNull()),
        ("OperatingIncome", "income", "not_null"): _any("operating_income", lambda x: x["income"].isNull()),
    }


def check_batch(keyed: DataFrame) -> None:
    """Raise ``LoadRejected`` if the keyed rows would write a null required value or
    over-long text into any of the six tables; nothing is written before this.

    All checks run as one aggregate over one scan of the keyed batch.
    """
    checks = batch_checks()
    counts = keyed.agg(*[F.count_if(c).alias(f"c{i}") for i, c in enumerate(checks.values())]).first()
    found = [(*k, counts[f"c{i}"]) for i, k in enumerate(checks) if counts[f"c{i}"]]
    if found:
        raise LoadRejected(f"batch breaks constraints (table, column, rule, rows): {found}")


def normalize_batch(store: Store, sheet: DataFrame, country_seed: DataFrame, engine_seed: DataFrame,
                    batch_id: str | None = None) -> dict[str, int]:
    """Load one batch of sheet rows; returns rows appended per table by this run."""
    store.ensure_tables()
    store.seed_if_empty("Country", country_seed)
    store.seed_if_empty("Engine", engine_seed)
    batch_id = batch_id or store_batch_id(store, sheet)
    keyed = plan_batch(store, sheet, batch_id)
    tables = N.normalized_tables(keyed)
    written = {}
    pending = [t for t in LOAD_ORDER if not store.batch_done(t, batch_id)]
    if pending:
        check_batch(keyed)
    for t in LOAD_ORDER:
        written[t] = store.append(t, tables[t], batch_id) if t in pending else 0
    return written


def batch_rows(store: Store, batch_id: str) -> dict[str, int]:
    """Rows each table holds from one batch, from the commit log."""
    out = {t: 0 for t in LOAD_ORDER}
    for c in store.commits():
        if c.batch_id == batch_id and c.table_name in out:
            out[c.table_name] += c.rows
    return out


def counts_frame(spark: SparkSession, counts: dict[str, int], value: str) -> DataFrame:
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], f"table_name string, {value} bigint")


def denormalize_to_flat(store: Store, batch_id: str) -> DataFrame:
    """Append the flat report of the whole store to the flat table; returns the rows this call appended."""
    store.ensure_tables()
    flat = D.denormalize(store.tables())
    store.append(FLAT_TABLE, flat, batch_id)
    return store.read_last(FLAT_TABLE)


def daily_refresh(store: Store, sheet: DataFrame, day: str, country_seed: DataFrame,
                  engine_seed: DataFrame) -> DataFrame:
    """Load the workbooks dropped on ``day``, then append the flat report of the whole store.

    Returns the flat rows that this run appended. A repeated run with the same
    workbooks loads nothing twice, but appends the whole flat report once more.
    """
    batch = sheet.where(F.col("src_file").contains(f"intake/{day}/"))
    normalize_batch(store, batch, country_seed, engine_seed)
    return denormalize_to_flat(store, batch_id=f"flat-day-{day}-{store.last_seq(exclude=FLAT_TABLE)}")


def _part_of(col: str) -> F.Column:
    return F.floor(F.col(col) / F.lit(FLAT_PART_SPAN)).cast("int")


def _in_parts(col: str, parts: list[int]) -> F.Column:
    """``col`` lies in one of ``parts``, as id ranges, so Parquet statistics can skip row groups."""
    runs: list[list[int]] = []
    for p in sorted(set(parts)):
        if runs and p == runs[-1][1] + 1:
            runs[-1][1] = p
        else:
            runs.append([p, p])
    cond = F.lit(False)
    for lo, hi in runs:
        cond = cond | F.col(col).between(lo * FLAT_PART_SPAN, (hi + 1) * FLAT_PART_SPAN - 1)
    return cond


def rebuild_flat_companies(target: Store, tables: dict[str, DataFrame], companies: DataFrame, tag: str,
                           one_copy: bool = True, built: DataFrame | None = None) -> int:
    """Build ``companies`` (their ``company_id``) of the company-keyed flat table anew from ``tables``.

    Companies no longer in ``tables`` disappear. The flat rows of all others are
    copied as they are, in the id ranges that hold a changed one; a range that the
    flat table never held is built whole. With ``one_copy`` a company stored twice
    gets the rows of one copy; without it, its rows repeat as the flat report's do.
    ``built`` holds the flat rows of every company of ``tables``, if a caller has them
    and only ``companies`` differ from the flat table: the ranges are then copied from it.
    Returns the rows written.
    """
    target.schemas[FLAT_BY_COMPANY] = FLAT_BY_COMPANY_SCHEMA
    companies = materialize(companies.select("company_id").distinct(), "changed-companies")
    parts = parts_of(companies)
    if not parts:
        return 0
    if built is None:
        built = _changed_ranges(target, tables, companies, parts, one_copy)
    flat = built.where(_in_parts("company_id", parts)).withColumn("_part", _part_of("company_id"))
    return target.append_parts(FLAT_BY_COMPANY, flat, "_part", parts, batch_id=tag)


def _changed_ranges(target: Store, tables: dict[str, DataFrame], companies: DataFrame, parts: list[int],
                    one_copy: bool) -> DataFrame:
    """The flat rows of the id ranges ``parts``, of which only ``companies`` and ranges never held are built."""
    held = {p for c in target.commits(FLAT_BY_COMPANY) for p in c.covers or []}
    fresh = _in_parts("company_id", [p for p in parts if p not in held])
    known = held.intersection(parts)

    def changed(rows: DataFrame) -> DataFrame:
        rows = rows.where(_in_parts("company_id", parts))
        if not known:
            return rows
        return rows.where(fresh).unionByName(rows.where(~fresh).join(companies, "company_id", "left_semi"))

    picked = {name: changed(df) if "company_id" in df.columns else df for name, df in tables.items()}
    picked["Company"] = changed(tables["Company"].withColumnRenamed("id", "company_id")).withColumnRenamed("company_id", "id")
    if one_copy:
        picked["Company"] = picked["Company"].distinct()
    flat = D.denormalize(picked, keep_id=True)
    if known:
        others = target.read_parts(FLAT_BY_COMPANY).where(_in_parts("company_id", parts))
        flat = flat.unionByName(others.join(companies, "company_id", "left_anti"))
    return flat


def parts_of(company_ids: DataFrame) -> list[int]:
    """The flat-table parts (id ranges) holding the given company ids."""
    return sorted({int(r["p"]) for r in company_ids.where(F.col("company_id").isNotNull())
                   .select(_part_of("company_id").alias("p")).distinct().collect()})


def merge_flat(store: Store) -> int:
    """Bring the company-keyed flat table up to date with the store.

    Builds the companies touched by store commits newer than the last merge, or
    every company on the first merge. Returns the rows written.
    """
    target_commits = store.commits(FLAT_BY_COMPANY)
    upto = max([int(c.batch_id.split("-")[-1]) for c in target_commits], default=-1)
    newest = store.last_seq(exclude=FLAT_BY_COMPANY)
    if not target_commits:
        ids = store.read("Company").select(F.col("id").alias("company_id"))
    else:
        fresh = [c for c in store.commits() if c.seq > upto and c.table_name in LOAD_ORDER]
        if not fresh:
            return 0
        ids = None
        for c in fresh:
            df = store._read_commits(c.table_name, [c])
            col = "id" if c.table_name == "Company" else "company_id"
            k = df.select(F.col(col).alias("company_id"))
            ids = k if ids is None else ids.unionByName(k)
    return rebuild_flat_companies(store, store.tables(), ids, tag=f"merge-upto-{newest}")


def flat_drift(flat: DataFrame, current: DataFrame) -> DataFrame:
    """Companies whose rows differ between a company-keyed flat table and its current rows.

    Rows are compared as multisets, null equal to null. Returns ``company_id``,
    ``flat_rows``, ``store_rows`` and ``changed_columns``: the columns whose sets
    of distinct values differ. Every step is a combining aggregate, so a company
    with very many rows is never held in one task.

    Companies that differ are found by two 64-bit hashes of each row, so the long texts
    of all others are never shuffled. Cells are compared for the other columns of the
    result only: a plan that takes distinct ``company_id`` alone leaves that out.
    """
    cells = list(FLAT.names)
    sides = flat.select("company_id", *cells, F.lit(1).alias("_f"), F.lit(0).alias("_s")).unionByName(
        current.select("company_id", *cells, F.lit(0).alias("_f"), F.lit(1).alias("_s")))
    a, b = C.row_hashes(cells)
    rows = sides.groupBy("company_id", a.alias("_a"), b.alias("_b")).agg(F.sum("_f").alias("_f"), F.sum("_s").alias("_s"))
    differ = materialize(rows.where(F.col("_f") != F.col("_s")).select("company_id").distinct(), "differing-companies")
    ids = bounded_broadcast(differ.withColumnRenamed("company_id", "_id"), source=differ)
    rows = sides.join(ids, F.col("company_id").eqNullSafe(F.col("_id")), "left_semi")
    values = rows.select("company_id", "_f", "_s", F.posexplode(F.array(*cells)).alias("_at", "_value"))
    values = values.groupBy("company_id", "_at", "_value").agg(F.sum("_f").alias("_f"), F.sum("_s").alias("_s"))
    one_sided = (F.col("_f") == 0) | (F.col("_s") == 0)
    first = F.col("_at") == 0
    found = values.groupBy(F.col("company_id").alias("_id")).agg(
        F.sum(F.when(first, F.col("_f")).otherwise(0)).alias("flat_rows"),
        F.sum(F.when(first, F.col("_s")).otherwise(0)).alias("store_rows"),
        F.array_sort(F.collect_set(F.when(one_sided, F.col("_at")))).alias("_changed"))
    names = F.array(*[F.lit(c) for c in cells])
    out = differ.join(found, F.col("company_id").eqNullSafe(F.col("_id")), "left")
    return out.select("company_id", "flat_rows", "store_rows",
                      F.transform("_changed", lambda at: F.element_at(names, at + 1)).alias("changed_columns"))


def flat_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """The company-keyed flat rows of ``tables``, with one copy of each company.

    They are written once, as callers compare them and then use them again.
    """
    return materialize(D.denormalize({**tables, "Company": tables["Company"].distinct()}, keep_id=True), "flat-rows")


def merge_changes(target: Store, tables: dict[str, DataFrame]) -> DataFrame:
    """Bring the company-keyed flat table of ``target`` in line with ``tables``; returns its rows.

    Use this when ``tables`` may have lost or changed rows, which a commit log of
    appends does not show. All companies are built once and compared; only the id
    ranges that hold a changed or missing one are written.
    """
    target.schemas[FLAT_BY_COMPANY] = FLAT_BY_COMPANY_SCHEMA
    current = flat_rows(tables)
    changed = flat_drift(target.read_parts(FLAT_BY_COMPANY), current)
    rebuild_flat_companies(target, tables, changed, tag=f"merge-upto-{target.last_seq(exclude=FLAT_BY_COMPANY)}", built=current)
    return target.read_parts(FLAT_BY_COMPANY)


def flat_upsert(store: Store) -> DataFrame:
    """Merge the store into the company-keyed flat table and return its rows."""
    store.schemas[FLAT_BY_COMPANY] = FLAT_BY_COMPANY_SCHEMA
    merge_flat(store)
    return store.read_parts(FLAT_BY_COMPANY)
