"""Dense surrogate keys without a global sort in one task.

Parquet tables have no identity columns, ``row_number`` over the whole table
runs in a single task, and ``monotonically_increasing_id`` leaves gaps that
depend on partitioning. Keys are therefore built from running sums in two
levels:

1. rows are cut into buckets of at most ``bucket_size`` consecutive order
   values, and each bucket is totalled (one row per bucket);
2. a running sum over the bucket totals gives each bucket its offset. The
   bucket table grows with the data too, so it is range-partitioned in
   order: each range is totalled (one row per range, a few thousand at
   most), the range totals get a running sum, and each range adds its own
   running sum on top;
3. a running sum inside each bucket (a window partitioned by bucket, so each
   task sorts at most one bucket) gives the row its place.

Any number of weights can be summed at once: weight 1 numbers parent rows,
weight ``size(list)`` numbers the child items the rows will expand into.
Results depend only on the data, never on partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from normflat.session import materialize

DEFAULT_BUCKET_SIZE = 50_000


def next_key(df: DataFrame, id_col: str = "id") -> Column:
    """Aggregate expression: the first free key, ``max(id) + 1`` or 0 for an empty table."""
    return F.coalesce(F.max(F.col(id_col)) + F.lit(1), F.lit(0)).cast("bigint")


def next_key_value(df: DataFrame, id_col: str = "id") -> int:
    """The first free key as a number, read once before a load writes anything."""
    return int(df.agg(next_key(df, id_col).alias("k")).first()["k"])


def running_offsets(rows: DataFrame, group_cols: list[str], order_col: str,
                    weights: dict[str, Column], bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Add, for every weight ``w``, the column ``w`` = sum of the weight over all
    rows strictly before this one in ``(*group_cols, order_col)`` order.

    Rows tied on the full order are numbered in an arbitrary but complete way,
    so callers should make the order unique (or the weight per tie group equal).
    """
    names = list(weights)
    b = rows.withColumns({f"_w_{n}": w.cast("bigint") for n, w in weights.items()})
    b = b.withColumn("_bucket", F.floor(F.col(order_col) / F.lit(bucket_size)))
    bucket_keys = [*group_cols, "_bucket"]

    totals = b.groupBy(*bucket_keys).agg(*[F.sum(f"_w_{n}").alias(f"_t_{n}") for n in names])
    offsets = exclusive_running_sums(totals, bucket_keys, {n: f"_t_{n}" for n in names}, "_o_")

    in_bucket = (
        Window.partitionBy(*bucket_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = b.withColumns({f"_l_{n}": F.sum(f"_w_{n}").over(in_bucket) - F.col(f"_w_{n}") for n in names})
    out = local.join(offsets, bucket_keys, "inner")
    return out.withColumns(
        {n: (F.col(f"_o_{n}") + F.col(f"_l_{n}")).cast("bigint") for n in names}
    ).drop(*[f"_{p}_{n}" for p in ("w", "l", "o") for n in names], "_bucket")


def exclusive_running_sums(df: DataFrame, order_cols: list[str], sums: dict[str, str], prefix: str,
                           ranges: int | None = None) -> DataFrame:
    """``order_cols`` plus, for every ``name -> col``, ``prefix + name`` = the sum of
    ``col`` over all rows strictly before this one in ``order_cols`` order.

    ``order_cols`` must be unique. The table is range-partitioned on the
    order into ``ranges`` parts (the session's shuffle partitions by default);
    a running sum over the per-range totals, then one inside each range,
    keeps every task to one range however large the table grows.
    """
    spark = df.sparkSession
    setting = spark.conf.get("spark.sql.shuffle.partitions")
    n = ranges or (int(setting) if setting.isdigit() else spark.sparkContext.defaultParallelism)
    # Range bounds are sampled anew by each run of a plan, so both uses below read one written result.
    r = df.select(*dict.fromkeys([*order_cols, *sums.values()])).repartitionByRange(n, *order_cols)
    r = materialize(r.withColumn("_range", F.spark_partition_id()), "ranges")
    range_totals = r.groupBy("_range").agg(*[F.sum(c).alias(f"_rt_{k}") for k, c in sums.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    range_offsets = range_totals.select(
        "_range", *[(F.sum(f"_rt_{k}").over(before) - F.col(f"_rt_{k}")).alias(f"_ro_{k}") for k in sums])
    inside = Window.partitionBy("_range").orderBy(*order_cols).rowsBetween(Window.unboundedPreceding,
                                                                            Window.currentRow)
    local = r.select("_range", *order_cols,
                     *[(F.sum(c).over(inside) - F.col(c)).alias(f"_lo_{k}") for k, c in sums.items()])
    # One row per range: at most ``n`` rows, whatever the size of the data.
    joined = local.join(F.broadcast(range_offsets), "_range")
    return joined.select(*order_cols, *[(F.col(f"_ro_{k}") + F.col(f"_lo_{k}")).alias(f"{prefix}{k}")
                                        for k in sums])
