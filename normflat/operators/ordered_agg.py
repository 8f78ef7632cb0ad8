"""Ordered string aggregation: join a group's values in a fixed order.

The values of one key are collected as ``(order..., value)`` structs, sorted
and joined, all with built-in functions. For keys that may be very large
(one company holding a third of all rows) the aggregation runs in two
phases: first per ``(key, chunk)`` where the chunk is a range of the order
column, in parallel, then the few chunk strings of a key are joined in chunk
order. Null values are left out; a key whose values are all null yields
null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _join_sorted(items: Column, sep: str) -> Column:
    """``items`` is an array of structs whose last field ``_v`` is the text."""
    return F.when(F.size(items) > 0, F.array_join(F.transform(F.array_sort(items), lambda x: x["_v"]), sep))


def ordered_string_agg(df: DataFrame, key: str, order: list[str], value: Column | str, sep: str,
                       out: str, chunk: Column | None = None) -> DataFrame:
    """``(key, out)``: the non-null ``value``s of each key sorted by ``order`` and joined by ``sep``.

    ``chunk`` is an expression, monotonic in the order, that splits a key's
    rows into ranges for the two-phase form; ``None`` aggregates in one phase.
    """
    v = F.col(value) if isinstance(value, str) else value
    item = F.when(v.isNotNull(), F.struct(*[F.col(o) for o in order], v.alias("_v")))
    if chunk is None:
        return df.groupBy(key).agg(_join_sorted(F.collect_list(item), sep).alias(out))
    parts = (
        df.withColumn("_chunk", chunk)
        .groupBy(key, "_chunk")
        .agg(_join_sorted(F.collect_list(item), sep).alias("_part"))
    )
    part_item = F.when(F.col("_part").isNotNull(), F.struct(F.col("_chunk"), F.col("_part").alias("_v")))
    return parts.groupBy(key).agg(_join_sorted(F.collect_list(part_item), sep).alias(out))
