"""A flat report over bucketed tables, of which a merge reads and writes touched buckets alone.

The company-keyed tables are saved as Spark tables, bucketed by company. A bucket of the flat
report needs only the same bucket of each of them. Grouping and joining by company therefore
shuffle no row of theirs, and after a small change the files of all other buckets are skipped.

One task builds the report of a bucket. A company with a large share of all rows makes its
bucket as slow as itself; for such stores, ``load.merge_flat`` builds long lists in parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from normflat.plans.denormalize import denormalize
from normflat.plans.load import FLAT_BY_COMPANY_SCHEMA
from normflat.sources.store import Store
from normflat.sources.tables import LOAD_ORDER

FLAT_BUCKETS = "FlatBuckets"


def bucket_of(company_id: Column | str, buckets: int) -> Column:
    """The bucket, from 0, that Spark's own bucketing gives a company."""
    return F.pmod(F.hash(F.col(company_id) if isinstance(company_id, str) else company_id), F.lit(buckets))


def append_bucketed(tables: dict[str, DataFrame], database: str, buckets: int) -> None:
    """Append store tables to ``database``, the company-keyed ones in ``buckets`` buckets.

    Missing tables are created; use the same ``buckets`` from then on, enough that one fits
    a task. Each bucket is a folder, named by the column ``bucket``, so a read can skip it.
    """
    for name, rows in tables.items():
        if name not in LOAD_ORDER:
            rows.write.mode("append").saveAsTable(f"{database}.{name}")
            continue
        key = "id" if name == "Company" else "company_id"
        # Rebalancing gives small buckets a shared task and splits one that a large company fills.
        rows = rows.withColumn("bucket", bucket_of(key, buckets)).hint("rebalance", F.col("bucket"))
        rows.write.mode("append").partitionBy("bucket").bucketBy(buckets, key).saveAsTable(f"{database}.{name}")


def flat_of_buckets(spark: SparkSession, database: str, picked: list[int]) -> DataFrame:
    """Company-keyed flat rows of the given buckets; equal copies of a company count once."""
    tables = {name: spark.table(f"{database}.{name}") for name in ("Country", "Engine")}
    tables |= {name: spark.table(f"{database}.{name}").where(F.col("bucket").isin(picked)).drop("bucket") for name in LOAD_ORDER}
    return denormalize(tables | {"Company": tables["Company"].distinct()}, keep_id=True)


def merge_buckets(target: Store, database: str, buckets: int, companies: DataFrame) -> int:
    """Bring the flat rows of changed ``companies`` (``company_id``) up to date; returns the rows written.

    Their buckets are built again from the tables in ``database`` and replace the earlier
    ones of ``target``. Running a merge again gives the same report.
    """
    target.schemas[FLAT_BUCKETS] = FLAT_BY_COMPANY_SCHEMA
    ids = companies.where(F.col("company_id").isNotNull())
    touched = sorted(r["bucket"] for r in ids.select(bucket_of("company_id", buckets).alias("bucket")).distinct().collect())
    if not touched:
        return 0
    flat = flat_of_buckets(target.spark, database, touched).withColumn("_part", bucket_of("company_id", buckets))
    return target.append_parts(FLAT_BUCKETS, flat, "_part", touched, "merge")


def flat_report(target: Store) -> DataFrame:
    """The company-keyed flat rows of all merges so far."""
    target.schemas[FLAT_BUCKETS] = FLAT_BY_COMPANY_SCHEMA
    return target.read_parts(FLAT_BUCKETS)
