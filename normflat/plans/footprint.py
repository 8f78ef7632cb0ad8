"""Stored size of the normalized tables next to that of the flat report.

Both forms are written as Parquet under one folder, each table by parallel
writers, and measured afterwards from the file system's own byte counts,
so the figures are what the store would occupy, compression included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def _bytes(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return int(fs.getContentSummary(p).getLength())


def write_and_measure(df: DataFrame, path: str) -> tuple[int, int]:
    """Write ``df`` as Parquet at ``path``; return its rows and bytes on disk."""
    seen = Observation(f"rows-{path.rsplit('/', 1)[-1]}")
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return int(seen.get["rows"]), _bytes(df.sparkSession, path)


def storage_footprint(normalized: dict[str, DataFrame], flat: DataFrame, root: str) -> DataFrame:
    """``(form, table_name, rows, bytes, share)`` per written table, plus one total row
    per form (table_name ``all``); ``share`` is the table's part of the flat report's bytes."""
    spark = flat.sparkSession
    measured = []
    for name, df in normalized.items():
        measured.append(("normalized", name, *write_and_measure(df, f"{root}/normalized/{name}")))
    measured.append(("flat", "Flat", *write_and_measure(flat, f"{root}/flat/Flat")))
    for form in ("normalized", "flat"):
        rows = [m for m in measured if m[0] == form]
        measured.append((form, "all", sum(m[2] for m in rows), sum(m[3] for m in rows)))
    flat_bytes = next(m[3] for m in measured if m[0] == "flat" and m[1] == "all") or 1
    out = [(f, t, int(r), int(b), float(b) / float(flat_bytes)) for f, t, r, b in measured]
    return spark.createDataFrame(out, "form string, table_name string, rows bigint, bytes bigint, share double")
