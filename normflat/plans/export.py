"""Write stored companies back as intake workbooks that load again unchanged.

A sheet cell cannot hold everything that the store can. A model name with a comma and a
blank, for example, would come back as two models. So each company is checked first: what
the intake would read from its sheet row must equal what the store holds. Companies that
would change are set aside, with the cells that are to blame.

List cells are checked item by item: a list comes back whole exactly if each of its items
comes back from a list of its own. So no company's items are gathered for the check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from normflat.functions import columns as C
from normflat.operators.lookups import decode_lookup, strict_lookup
from normflat.plans.denormalize import denormalize
from normflat.plans.sheet import annotate
from normflat.session import materialize
from normflat.sources.tables import SHEET_CELLS
from normflat.sources.xlsx import read_workbooks
from normflat.sources.xlsx_writer import write_workbooks


def sheet_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """``company_id`` and the ten intake cells of each stored company, one row per headquarters."""
    companies = tables["Company"].where(F.col("id").isNotNull()).distinct()
    flat = denormalize({**tables, "Company": companies}, keep_id=True)
    return flat.withColumn("foundation", F.translate("foundation", ".", "/"))


def _child_faults(tables: dict[str, DataFrame]) -> list[DataFrame]:
    """Child rows that a sheet cell would lose or change, as ``company_id`` and ``cell``."""
    country, engine = tables["Country"], tables["Engine"]

    def faults(rows: DataFrame, returns: Column, cell: str) -> DataFrame:
        return rows.where(~F.coalesce(returns, F.lit(False))).select("company_id", F.lit(cell).alias("cell"))

    places = decode_lookup(tables["Headquarter"], "country_id", country, "id", "nicename", "_name")
    places = places.withColumn("_label", C.concat_label("city", "_name")).withColumn("_tail", C.split_last_tail("_label"))
    places = strict_lookup(places, "_tail", country, "id", "nicename", "_back")
    links = decode_lookup(tables["EngineType"], "engine_id", engine, "id", "type", "_type")
    links = strict_lookup(links, "_type", engine, "id", "type", "_back")
    several = tables["Headquarter"].groupBy("company_id").agg(F.count(F.lit(1)).alias("n"))
    return [
        faults(tables["Model"], C.split_list("name") == F.array("name"), "models"),
        faults(tables["Founder"], C.split_clean_list("full_name") == F.array("full_name"), "founders"),
        faults(tables["OperatingIncome"], F.col("year").isNotNull() & F.col("income").isNotNull(), "operating_income"),
        faults(places, (C.split_last_head("_label") == F.col("city")) & (F.col("_back") == F.col("country_id")), "headquarters"),
        faults(several, F.col("n") == 1, "headquarters"),
        faults(links, (C.split_list("_type") == F.array("_type")) & (F.col("_back") == F.col("engine_id")), "engine_types"),
    ]


def changed_by_export(sheet: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Companies that would not come back from their ``sheet_rows`` as they are stored.

    Returns ``company_id`` and ``cells``, the sorted names of the cells that the intake
    would refuse or read differently. Differing rows that share an id count as a fault of
    ``brand``, as they stand for more than one company. Child rows without a company are
    ignored.
    """
    companies = tables["Company"].where(F.col("id").isNotNull()).distinct()
    own = companies.select("id", *[F.col(c).alias(f"_{c}") for c in ("ceo", "country_id", "foundation", "ev")])
    intake = sheet.withColumns({"src_file": F.lit(""), "src_row": F.lit(0), "foundation_date": F.lit(None).cast("date")})
    read = annotate(intake, tables["Country"], tables["Engine"], keep=["company_id"])
    read = read.join(own, F.col("company_id") == F.col("id"))
    stored = {"ceo": "ceo", "country": "country_id", "foundation": "foundation", "ev": "ev"}
    differ = [F.when(~F.col(c).eqNullSafe(F.col(f"_{c}")), F.lit(cell)) for cell, c in stored.items()]
    refused = F.transform("violations", lambda v: v["column_name"])
    faults = read.select("company_id", F.explode(F.array_compact(F.concat(refused, F.array(*differ)))).alias("cell"))
    repeated = companies.groupBy(F.col("id").alias("company_id")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    faults = faults.unionByName(repeated.select("company_id", F.lit("brand").alias("cell")))
    ids = companies.select(F.col("id").alias("company_id"))
    for part in _child_faults(tables):
        faults = faults.unionByName(part.join(ids, "company_id", "left_semi"))
    return faults.groupBy("company_id").agg(F.array_sort(F.collect_set("cell")).alias("cells"))


def export_companies(tables: dict[str, DataFrame], folder: str) -> tuple[DataFrame, DataFrame]:
    """Write every company that comes back unchanged to workbooks under ``folder``.

    Returns the sheet rows as read back from the workbooks, and the companies set aside
    (see :func:`changed_by_export`), which are also written to ``folder/set_aside``.
    Long lists are written whole, though spreadsheet programs show only the first 32,767
    characters of a cell and cut the rest off when they save.
    """
    spark, folder = tables["Company"].sparkSession, folder.rstrip("/")
    sheet = materialize(sheet_rows(tables), "sheet_rows")
    changed_by_export(sheet, tables).write.parquet(f"{folder}/set_aside")
    aside = spark.read.schema("company_id long, cells array<string>").parquet(f"{folder}/set_aside")
    write_workbooks(sheet.join(aside, "company_id", "left_anti"), "company_id", SHEET_CELLS, f"{folder}/workbooks")
    return read_workbooks(spark, folder), aside
