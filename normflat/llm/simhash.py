"""Near-duplicate texts by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints that differ in at most three bits have a half in which
they differ in at most one. The index therefore holds, for each half, its value
and its 32 variants with one bit deleted. Fingerprints that share such a variant
meet in an equality join and are then compared in full. No pair is missed, and
each half reports a pair once: by its value if the halves are equal, else by the
one deleted bit in which they differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normflat.llm.batches import read_documents, text_chunks
from normflat.llm.components import components
from normflat.session import materialize, ship_package

#: Most differing bits that the two-part index finds without a miss.
MOST_BITS = 3


def simhash(words: list[bytes], width: int = 3, seed: int = 42) -> int:
    """The fingerprint of a word sequence: a bit is set if most shingle hashes have it."""
    if not words:
        return 0
    if len(words) > width:
        shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    else:
        shingles = iter([b" ".join(words)])
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, seed) for s in shingles], "<u8")
    set_ = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(set_ * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, width: int = 3, seed: int = 42) -> DataFrame:
    """``(doc_id, fingerprint)`` of whole texts, as a signed 64-bit number.

    ASCII letters are lower-cased, words are cut at ASCII white space, and
    shingles of ``width`` words count as often as they occur. A text of fewer
    words is one shingle; a null text or one without words has fingerprint 0.
    """
    ship_package(docs.sparkSession)
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for _, _, data, offsets in text_chunks(batch.column(1)):
                text, at = data.tobytes().lower(), offsets.tolist()
                found += [simhash(text[a:z].split(), width, seed) for a, z in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(found, np.uint64).view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint long")


def close_pairs(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs of distinct ``(fingerprint, node)`` rows that differ in at most ``most_bits`` bits.

    Returns the two nodes as ``a`` and ``b``; a pair may appear twice.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"two halves find at most {MOST_BITS} differing bits")
    low = F.lit(0xFFFFFFFF).cast("long")
    halves = F.array(*[F.struct(F.lit(k).cast("long").alias("side"), F.shiftrightunsigned("fingerprint", 32 * k).bitwiseAND(low).alias("value"))
                       for k in (0, 1)])
    parts = prints.select("fingerprint", "node", F.explode(halves).alias("half")).select("fingerprint", "node", "half.*")
    bit = F.expr("shiftleft(1L, deleted)")
    has = F.col("value").bitwiseAND(bit) != 0
    # The key holds the half, the deleted bit (63: none) and the other bits.
    key = F.shiftleft("side", 40) + F.shiftleft(F.col("deleted").cast("long"), 33)
    variants = parts.select("*", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("deleted"))
    variants = variants.select(
        (key + F.when(has, F.col("value") - bit).otherwise(F.col("value"))).alias("key"), has.alias("has"), "fingerprint", "node")
    whole = parts.withColumn("deleted", F.lit(63)).select((key + F.col("value")).alias("key"), "fingerprint", "node")
    near = F.bit_count(F.col("l.fingerprint").bitwiseXOR(F.col("r.fingerprint"))) <= most_bits

    def join(left: DataFrame, right: DataFrame, once) -> DataFrame:
        # A row makes 33 keys for each half, which size estimates do not see, so a broadcast must be ruled out.
        met = left.alias("l").join(right.alias("r").hint("merge"), (F.col("l.key") == F.col("r.key")) & once & near)
        return met.select(F.col("l.node").alias("a"), F.col("r.node").alias("b"))

    return join(whole, whole, F.col("l.fingerprint") < F.col("r.fingerprint")).union(
        join(variants.where("has").drop("has"), variants.where("NOT has").drop("has"), F.lit(True)))


def near_duplicate_groups(docs: DataFrame, width: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` for every row of ``docs``.

    Texts whose fingerprints differ in at most ``most_bits`` bits are linked,
    and ``component_id`` is the smallest ``doc_id`` that links lead to, the row's
    own included. Equal fingerprints are one node, so thousands of copies cost
    one row. Rows without a ``doc_id`` are grouped too; a group of nothing else
    has a null ``component_id``. Further columns are ignored.
    """
    prints = materialize(fingerprints(docs, width), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "nodes")
    roots = components(close_pairs(nodes.where("node IS NOT NULL"), most_bits))
    nodes = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(nodes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, width: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest ``doc_id``.

    Texts alone decide what a group is, so different texts that share a ``doc_id``, or
    have none, are documents of their own. A row without a ``doc_id`` stays only if no
    other of its group has one.
    """
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    named = docs.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key.alias("text_key")).alias("doc_id"), "text")
    prints = materialize(fingerprints(named, width).select("fingerprint", F.col("doc_id").alias("row")), "fingerprints")
    nodes = materialize(prints.groupBy("fingerprint").agg(F.min("row").alias("row")), "nodes")
    roots = components(close_pairs(nodes.select("fingerprint", F.col("fingerprint").alias("node")), most_bits))
    groups = nodes.join(roots, nodes["fingerprint"] == roots["node"], "left").groupBy(F.coalesce("component", "fingerprint")).agg(F.min("row").alias("row"))
    kept = groups.select(F.col("row.doc_id").alias("_id"), F.col("row.text_key").alias("_key"))
    found = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), F.col("doc_id").alias("_doc"), key.alias("_text"))
    found = found.join(kept, F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_key")), "left_semi")
    return found.dropDuplicates(["_doc", "_text"]).select("_row.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint (16 hexadecimal digits) and near-duplicate group of each row of ``documents``."""
    groups = near_duplicate_groups(read_documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
