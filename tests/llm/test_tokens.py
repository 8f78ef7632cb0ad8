"""Encoding, packing and token files against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from normflat.llm import bpe, packing, token_codes
from normflat.llm.batches import text_chunks, with_id_range
from normflat.llm.words import library_table
from normflat.session import scratch_path
from tests.llm.conftest import ODD_TEXTS

PARTS = ["'s", "'re", "'ll", "'", " ", "  ", "\n", "\t", "é", "ß", "日本", "a", "ab", "1", "²", "!", "...", "<|endoftext|>", "<|endoftext|",
         "'sabc", "x'll'd", "🙂", "\x00", "\x1c", "\x85", "́", "Ⅷ", "a" * 50, "　", " "]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


@pytest.mark.parametrize("make", [library_table, bpe.pair_table])
def test_tables_equal_the_library(make, vocabulary, tokenizer):
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))) for _ in range(5000)] + [t or "" for t in ODD_TEXTS]
    table, got = make(vocabulary), []
    for first, last, data, offsets in text_chunks(pa.array(texts), 10_000):
        ids, ends = table.encode_texts(data, offsets)
        got += [ids[a:z].tolist() for a, z in zip(ends, ends[1:])]
    assert got == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_backtracking_on_repetitive_text(vocabulary, tokenizer):
    rng = random.Random(6)
    words = ["".join(rng.choice("aabn") for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    encoder = bpe.PairEncoder(vocabulary)
    assert [encoder.encode(w.encode()) for w in words] == [e.ids for e in tokenizer.encode_batch(words, add_special_tokens=False)]


def test_round_trip_digests(odd_docs, no_docs, vocabulary, tokenizer):
    got = {r["doc_id"]: tuple(r)[1:] for r in bpe.round_trip_digests(odd_docs, vocabulary).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for k, text in enumerate(ODD_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert got[k] == (len(ids), sha(",".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False)))
    assert len(got) == len(ODD_TEXTS) + 1
    assert bpe.round_trip_digests(no_docs, vocabulary).count() == 0


def test_encoded_column_keeps_the_others(odd_docs, vocabulary, tokenizer):
    rows = bpe.encode_documents(odd_docs.withColumnRenamed("source", "ids"), vocabulary).collect()
    assert all(r["ids"] == tokenizer.encode(r["text"] or "", add_special_tokens=False).ids for r in rows)
    assert rows[0].asDict().keys() == {"doc_id", "text", "lang", "n_chars", "ids"}


def test_packing_places_every_token_once(odd_docs, no_docs, vocabulary, tokenizer):
    capacity = 64
    pieces = packing.token_pieces(odd_docs, vocabulary, capacity)
    rows = packing.placements(packing.pack(pieces, capacity)).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        docs[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
        assert r["ids_crc32"] == crc(r["ids"]) and r["length"] == len(r["ids"]) <= capacity
    for k, text in enumerate(ODD_TEXTS):
        own = sorted(docs[k], key=lambda r: r["piece"])
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert sum((r["ids"] for r in own), []) == want
        assert [r["piece"] for r in own] == list(range(-(-len(want) // capacity)))
        assert all(r["length"] == capacity for r in own[1:])
    for own in sequences.values():
        at = 0
        for r in sorted(own, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= capacity
    assert len(sequences) <= -(-sum(r["length"] for r in rows) // capacity) + 1
    assert packing.placements(packing.pack(packing.token_pieces(no_docs, vocabulary))).count() == 0


def test_open_sequences_meet_in_later_rounds(spark):
    lengths = [random.Random(k).randint(1, 100) for k in range(400)]
    pieces = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, length long").repartition(40)
    sequences = packing.pack(pieces, 100, fan_in=4, task_items=30).collect()
    assert sorted(m["doc_id"] for s in sequences for m in s["members"]) == list(range(400))
    assert all(s["filled"] == sum(m["length"] for m in s["members"]) <= 100 for s in sequences)
    assert len(sequences) <= 1.1 * sum(lengths) / 100


def test_many_sequences_of_one_task_hold_each_piece_once(spark):
    pieces = spark.range(3000).select(F.col("id").alias("doc_id"), (60 + F.col("id") % 41).alias("length")).coalesce(1)
    sequences = packing.pack(pieces, 100).collect()
    assert len({s["sequence_id"] for s in sequences}) == len(sequences) > 1500
    assert sorted(m["doc_id"] for s in sequences for m in s["members"]) == list(range(3000))


def test_codes_give_each_id_alone():
    rng = np.random.default_rng(1)
    for n in (0, 1, 511, 512, 513, 5000):
        ids = (rng.integers(0, 2**32, n) >> rng.integers(0, 32, n)).astype(np.uint32)
        codes = token_codes.Codes(token_codes.encode_codes(ids))
        assert codes.all().tolist() == ids.tolist() and len(codes) == n
        assert [codes[k] for k in range(0, n, 7)] == ids[::7].tolist()
        with pytest.raises(IndexError):
            codes[n]


def test_token_file_in_document_order(spark, odd_docs, no_docs, vocabulary, tokenizer):
    path = scratch_path(spark, "tokens-test")
    token_codes.write_tokens(odd_docs, vocabulary, path, row_tokens=50)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_codes.read_token_digests(spark, path).collect()}
    at = got[None][1]  # a row without an id comes first
    assert got[None][0] == 0
    for k, text in enumerate(ODD_TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert got[k] == (at, len(ids), crc(ids))
        at += len(ids)
    path = scratch_path(spark, "tokens-test")
    token_codes.write_tokens(no_docs, vocabulary, path)
    assert token_codes.read_token_digests(spark, path).count() == 0


def test_packed_tokens_carry_their_own_ids(odd_docs, no_docs, vocabulary, tokenizer):
    twice = odd_docs.union(odd_docs)
    rows = packing.packed_tokens(twice, vocabulary, 100).collect()
    assert all(zlib.crc32(np.array(r["ids"], "<u4").tobytes()) == r["ids_crc32"] and len(r["ids"]) == r["length"] for r in rows)
    total = sum(len(tokenizer.encode(d["text"] or "", add_special_tokens=False).ids) + 1 for d in twice.collect())
    assert sum(r["length"] for r in rows) == total
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == ends.get(r["sequence_id"], 0)
        ends[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(ends.values()) <= 100
    assert packing.packed_tokens(no_docs, vocabulary).count() == 0


@pytest.mark.parametrize("by_length", [False, True])
def test_packing_in_parts_is_close_to_one_best_fit(spark, by_length):
    rng = random.Random(7)
    lengths = [min(2048, int(rng.paretovariate(1.1) * 60)) for _ in range(6000)]
    pieces = spark.createDataFrame([(n,) for n in (sorted(lengths) if by_length else lengths)], "length long").repartitionByRange(40, "length")
    best = packing.best_fit(np.array(lengths), 2048).max() + 1
    assert packing.pack(pieces).count() == best
    assert packing.pack(pieces, task_items=700).count() <= 1.01 * best
    assert packing.pack(spark.range(500).select(F.lit(60).cast("long").alias("length")), 100, task_items=20).count() == 500


def test_token_file_of_far_apart_ids(spark, vocabulary):
    ids = [-(1 << 63), (1 << 63) - 1, *range(5000)]
    docs = spark.createDataFrame([(k, "a b") for k in ids], "doc_id long, text string")
    sizes = [r["count"] for r in with_id_range(docs, 8).groupBy("_part").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * len(ids) / 8
    path = scratch_path(spark, "tokens-test")
    token_codes.write_tokens(docs, vocabulary, path)
    got = sorted((r["start"], r["doc_id"]) for r in token_codes.read_token_digests(spark, path).collect())
    assert [k for _, k in got] == sorted(ids)
