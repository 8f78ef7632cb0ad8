"""Rank rows within groups without sorting a whole group in one task.

``rank() OVER (PARTITION BY g ORDER BY v DESC)`` sorts each group in a single
task, so one group holding a third of the rows becomes one huge task. Here
the rank is ``1 + number of rows of the group with a strictly larger value``,
computed in pieces:

1. rows with equal ``(group, value)`` are counted together, so ties cost one
   entry however many there are;
2. each group's values are cut into value ranges at approximate quantiles (so
   ranges hold similar numbers of entries), enough of them that a range of the
   largest group still fits one task;
3. a range's offset is the sum of the counts of the ranges above it (a small
   table), and a value's place inside its range comes from a window over
   that range only.

The ranks are exact: approximation only decides where ranges are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from normflat.session import materialize

#: Distinct values that one task sorts, about.
PIECE_VALUES = 500_000


def rank_desc(df: DataFrame, group_cols: list[str], value_col: str, out: str = "rank",
              piece_values: int = PIECE_VALUES) -> DataFrame:
    """Add ``out`` (int): 1 + number of rows in the same group with a strictly larger value.

    Rows with a null value get a null rank. ``df`` is written once, as its values are read
    several times.
    """
    df = materialize(df, "ranked")
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    )
    largest = counts.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n")).first()[0] or 0
    pieces = max(2, -(-largest // piece_values))
    qs = [i / pieces for i in range(1, pieces)]
    splits = counts.groupBy(*group_cols).agg(
        F.percentile_approx(value_col, qs, max(1000, 20 * pieces)).alias("_splits"))
    with_splits = counts.join(splits, group_cols, "inner") if group_cols else counts.crossJoin(splits)
    # Piece 0 holds the largest values: count the cut points above the value.
    pieced = with_splits.withColumn(
        "_piece", F.size(F.filter(F.array_distinct("_splits"), lambda s: s > F.col(value_col))))
    piece_totals = pieced.groupBy(*group_cols, "_piece").agg(F.sum("_n").alias("_t"))
    above = Window.partitionBy(*group_cols).orderBy("_piece").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = piece_totals.select(*group_cols, "_piece", (F.sum("_t").over(above) - F.col("_t")).alias("_off"))
    inside = (
        Window.partitionBy(*group_cols, "_piece").orderBy(F.col(value_col).desc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local = pieced.select(*group_cols, value_col, "_piece", (F.sum("_n").over(inside) - F.col("_n")).alias("_local"))
    ranks = local.join(offsets, [*group_cols, "_piece"], "inner").select(
        *group_cols, value_col, (F.col("_off") + F.col("_local") + 1).cast("int").alias(out))
    return df.join(ranks, [*group_cols, value_col], "left")
