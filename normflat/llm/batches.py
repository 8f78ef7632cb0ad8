"""Helpers shared by the operators that work on Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Texts are processed in groups of about this many bytes, whatever the size of an Arrow batch.
CHUNK_BYTES = 1 << 20

def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``documents`` table of an export folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def with_id_range(docs: DataFrame, parts: int, name: str = "_part") -> DataFrame:
    """Add the number, from 0, of the range of ``doc_id`` that a row falls in; there are at most ``parts``.

    Ranges ascend with the ids and hold about as many rows each, wherever the ids lie,
    as their bounds are quantiles. Unlike range partitioning, this reads no text to find
    them. Rows without an id fall in the first.
    """
    shares = [k / parts for k in range(1, parts)]
    found = docs.agg(F.percentile_approx("doc_id", shares, 50 * parts)).first()[0] if shares else None
    bounds = sorted({float(x) for x in found or [0]})
    place = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))
    cut = Bucketizer(splits=[float("-inf"), *bounds, float("inf")], inputCol="_place", outputCol="_range")
    return cut.transform(docs.withColumn("_place", place)).withColumn(name, F.col("_range").cast("int")).drop("_place", "_range")


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and its row offsets; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32, len(column) + column.offset + 1)[column.offset:]
    if data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8), offsets.astype(np.int64)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into row ranges of about ``limit`` bytes.

    Yields ``(first_row, last_row, bytes, offsets)`` with offsets from 0. A
    text longer than ``limit`` is a range of its own; no text is ever cut.
    """
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1
        end = min(rows, max(end, row + 1))
        part = offsets[row:end + 1]
        yield row, end, data[part[0]:part[-1]], part - part[0]
        row = end


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start .. start + length - 1`` of every range, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total, dtype=np.int64)
