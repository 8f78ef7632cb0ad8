"""Dimension lookups: encode a label to its id, decode an id to its label.

Dimensions (countries, engine types) are small and fixed, so they are
broadcast to the data instead of shuffling the data to them. The broadcast
is guarded: a dimension is counted first and only hinted when it is below a
row bound, otherwise Spark plans an ordinary shuffle join.
"""

from __future__ import annotations

import weakref

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every task.
BROADCAST_ROW_LIMIT = 100_000

# Parts over which the rows of one key are dealt in a shuffled join.
KEY_PARTS = 64

# (rows, cap) of dimension frames already counted, rows being counted up to
# cap, so one plan that looks a dimension up several times counts it once.
_COUNTED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def _capped_rows(df: DataFrame, max_rows: int) -> int:
    """Rows of ``df``, counted up to ``max_rows + 1``; a count is reused while it answers the question."""
    known = _COUNTED.get(df)
    if known is not None:
        rows, cap = known
        if rows < cap or cap >= max_rows + 1:
            return min(rows, max_rows + 1)
    rows = df.limit(max_rows + 1).count()
    _COUNTED[df] = (rows, max_rows + 1)
    return rows


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, source: DataFrame | None = None) -> DataFrame:
    """Hint a broadcast only when the dimension is proven to have at most ``max_rows`` rows.

    ``source`` is a frame ``dim`` was derived from without adding rows (a
    projection or an aggregate of it); its count bounds ``dim``'s and is
    remembered for the next lookup on the same source.
    """
    n = _capped_rows(source if source is not None else dim, max_rows)
    return F.broadcast(dim) if n <= max_rows else dim


def attach_to_repeated(df: DataFrame, key: str, values: DataFrame, value_key: str, row_cols: list[str],
                       max_rows: int = BROADCAST_ROW_LIMIT, source: DataFrame | None = None) -> DataFrame:
    """Left-join ``values`` (one row per ``value_key``) to rows that may share a few keys.

    Few values are sent to the rows, which then stay where they are. Many are joined in
    a shuffle that deals the rows of one key over parts by ``row_cols``, so that a key
    held by a large share of the rows is no task of its own. ``source`` is as in
    :func:`bounded_broadcast`.
    """
    if _capped_rows(source if source is not None else values, max_rows) <= max_rows:
        return df.join(F.broadcast(values), df[key] == values[value_key], "left")
    parts = F.sequence(F.lit(0), F.lit(KEY_PARTS - 1))
    values = values.withColumn("_value_part", F.explode(parts))
    df = df.withColumn("_row_part", F.pmod(F.xxhash64(*row_cols), F.lit(KEY_PARTS)))
    joined = df.join(values, (df[key] == values[value_key]) & (df["_row_part"] == values["_value_part"]), "left")
    return joined.drop("_row_part", "_value_part")


def label_to_id(dim: DataFrame, id_col: str, label_col: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """One row per label with the lowest id holding it: ``(label, id, holders)``.

    ``holders`` counts the ids sharing the label, so callers can flag
    ambiguous labels.
    """
    agg = (
        dim.where(F.col(label_col).isNotNull())
        .groupBy(F.col(label_col).alias("label"))
        .agg(F.min(id_col).alias("id"), F.count(F.lit(1)).alias("holders"))
    )
    return bounded_broadcast(agg, max_rows, source=dim)


def strict_lookup(df: DataFrame, label: str, dim: DataFrame, id_col: str, label_col: str,
                  out: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add ``out`` = lowest dimension id whose label equals ``df[label]`` exactly, else null."""
    lk = label_to_id(dim, id_col, label_col, max_rows).select(
        F.col("label").alias("_lk_label"), F.col("id").alias(out))
    return df.join(lk, df[label] == lk["_lk_label"], "left").drop("_lk_label")


def encode_lookup(df: DataFrame, label: str, dim: DataFrame, id_col: str, label_col: str,
                  out: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Replace ``label`` by every dimension id whose label matches exactly.

    A miss keeps the row with a null id; a label held by two ids gives two rows,
    as a plain left join does.
    """
    d = bounded_broadcast(dim.select(F.col(id_col).alias(out), F.col(label_col).alias("_enc_label")), max_rows,
                          source=dim)
    return df.join(d, df[label] == d["_enc_label"], "left").drop("_enc_label", label)


def decode_lookup(df: DataFrame, key: str, dim: DataFrame, id_col: str, label_col: str,
                  out: str, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Add ``out`` = label of the dimension row whose id equals ``df[key]``, null if none.

    The dimension is reduced to one label per id first, so a repeated dimension
    id cannot multiply data rows.
    """
    d = dim.groupBy(F.col(id_col).alias("_dec_id")).agg(F.min(label_col).alias(out))
    d = bounded_broadcast(d, max_rows, source=dim)
    return df.join(d, df[key] == d["_dec_id"], "left").drop("_dec_id")
