"""Exact top-k search against brute force, and the archive against its own records."""

from __future__ import annotations

import hashlib
import math

import numpy as np
from pyspark.sql import functions as F

from normflat.llm import archive, topk
from normflat.session import scratch_path


def test_top_k_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "RING_ROWS", 16)
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 8))
    rows = [(k, (centres[k % 6] * 2 + rng.normal(size=8) * 0.1).astype("f4").tolist()) for k in range(900)]
    rows += [(k, rows[5][1]) for k in range(900, 1100)]  # one vector many times, so scores tie
    rows += [(1200, None), (1300, [math.nan] * 8), (1400, [None] * 8), (1500, [math.inf] * 8), (1600, [1.0, 2.0])]
    rows += [rows[100], rows[100], rows[7]]  # repeated rows are one vector
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    vectors = topk.scaled_vectors(table)
    got = sorted(tuple(r) for r in topk.top_k(vectors, vectors.where("vec_id % 100 = 0")).collect())
    good = {i: [math.floor(1024 * x) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    want = []
    for q in (i for i in good if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(good[q], v)), i) for i, v in good.items() if i != q)
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:10], 1)]
    assert got == sorted(want)


def test_search_of_many_rings_keeps_the_best_of_all():
    """A task hands on ten partners of a query in all, not ten of each ring."""
    rng = np.random.default_rng(4)
    queries, vectors = rng.integers(-9, 9, (3, 5)), rng.integers(-9, 9, (400, 5))
    best = topk._Best(np.array([7, 50, 399]), queries, np.full(3, topk._NONE), 10)
    for at in range(0, 400, 50):
        best.add(np.arange(3), np.arange(at, at + 50), (queries @ vectors[at:at + 50].T).astype(np.float32))
    want = [(q, i, int(s)) for q, own in zip([7, 50, 399], queries @ vectors.T)
            for s, i in sorted(((s, i) for i, s in enumerate(own) if i != q), key=lambda x: (-x[0], x[1]))[:10]]
    assert [tuple(r.values()) for r in best.hits().to_pylist()] == want


def test_top_k_with_few_or_no_vectors(spark):
    few = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, v array<long>")
    assert [tuple(r) for r in topk.top_k(few, few.where("vec_id = 0")).collect()] == [(0, 1, 1, 11)]
    assert topk.top_k(few.where("vec_id > 5"), few).count() == 0
    assert topk.top_k(few, few.where("vec_id > 5")).count() == 0


def test_archive_gives_back_every_record(spark):
    long, short = "é" * 80, "tiny"
    payloads = [long, short, None, long, "other" * 30, short, "", long]
    rows = [(k, f"http://example.com/{k}\r\nX: 1" if k != 2 else None, None if p is None else p.encode()) for k, p in enumerate(payloads)]
    path = scratch_path(spark, "archive-test")
    archive.write_archive(spark.createDataFrame(rows, "record_id long, uri string, payload binary").repartition(3), path)
    assert spark.read.parquet(f"{path}/payloads").count() == 4
    for r in archive.read_digests(spark, path).collect():
        body = (payloads[r["record_id"]] or "").encode()
        revisit = r["record_id"] in (3, 7)
        assert (r["payload_bytes"], r["payload_digest"]) == (len(body), hashlib.sha256(body).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 0) if revisit else ("response", None))
    for r in archive.read_records(spark, path).collect():
        head, _, block = bytes(r["record"]).partition(b"\r\n\r\n")
        body = b"" if r["record_id"] in (3, 7) else (payloads[r["record_id"]] or "").encode()
        assert bytes(r["payload"]) == (payloads[r["record_id"]] or "").encode()
        assert (b"WARC-Profile: " in head) == (r["record_id"] in (3, 7)) and b"\r\nWARC-Date: 2" in head
        assert block == body + b"\r\n\r\n" and f"Content-Length: {len(body)}".encode() in head and b"\r\nX: 1" not in head


def test_empty_archive(spark):
    path = scratch_path(spark, "archive-test")
    archive.write_archive(spark.createDataFrame([], "record_id long, uri string, payload binary"), path)
    assert archive.read_digests(spark, path).count() == 0 == archive.read_records(spark, path).where(F.lit(True)).count()


def test_a_payload_of_many_records_is_read_back_for_each(spark):
    rows = spark.range(3000).select(F.col("id").alias("record_id"), F.lit("http://example.com").alias("uri"), F.when(F.col("id") % 10 > 0, F.lit("p" * 200)).otherwise(F.repeat(F.lit("q"), (F.col("id") % 900).cast("int"))).cast("binary").alias("payload"))
    path = scratch_path(spark, "archive-test")
    archive.write_archive(rows, path)
    got = archive.read_digests(spark, path)
    assert got.count() == 3000 == got.join(rows, "record_id").where("payload_digest = sha2(payload, 256) AND payload_bytes = octet_length(payload)").count()
