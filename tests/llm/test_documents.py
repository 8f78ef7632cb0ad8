"""Language, near duplicates, fingerprints, personal data and shards of small documents."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from normflat.llm import components, language, minhash, pii, shards, simhash
from normflat.session import scratch_path
from tests.conftest import data_dir
from tests.llm.conftest import ODD_TEXTS, SCHEMA, prose


def test_language_on_held_out_documents(spark):
    truth = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, data_dir("sf0.01")).join(truth, "doc_id").where("held_out").collect()
    assert len(found) > 100 and all(0 <= r["score"] <= 1 for r in found)
    assert sum(r["lang"] == r["lang_pred"] for r in found) >= 0.98 * len(found)


def test_language_of_odd_texts(spark, odd_docs, no_docs):
    model = language.train(odd_docs)
    rows = language.identify(odd_docs.withColumnRenamed("source", "score"), model).collect()
    assert all((r["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", r["text"] or "")) for r in rows)
    odd = spark.createDataFrame([(1, "\u0130"), (2, "\u0131"), (3, "7")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in language.identify(odd, model).orderBy("doc_id").collect()] == [False, False, True]
    assert language.identify(no_docs, language.train(no_docs)).count() == 0
    assert {r["lang_pred"] for r in language.identify(odd_docs, language.train(no_docs)).collect()} == {"und"}
    assert language.keep_identified(odd_docs).columns == odd_docs.columns


def plain_simhash(text: str) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), text.encode()))
    parts = [b" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(p, seed=42).intdigest() for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def groups_of(items: dict[int, int], linked) -> dict[int, int]:
    """Smallest member that links lead to, by repeated merging of all pairs."""
    root = {k: k for k in items}
    changed = True
    while changed:
        changed = False
        for a in items:
            for b in items:
                if root[b] > root[a] and linked(items[a], items[b]):
                    root[b], changed = root[a], True
    return root


def test_near_duplicate_groups(odd_docs, no_docs):
    got = {r["doc_id"]: r for r in simhash.near_duplicate_groups(odd_docs).collect()}
    prints = {k: plain_simhash(t or "") for k, t in enumerate(ODD_TEXTS)}
    assert {k: got[k]["fingerprint"] % 2**64 for k in prints} == prints
    root = groups_of(prints, lambda a, b: (a ^ b).bit_count() <= 3)
    assert {k: got[k]["component_id"] for k in prints} == root
    kept = simhash.keep_one_of_each(odd_docs.union(odd_docs.where("doc_id = 12")))
    assert sorted(r["doc_id"] for r in kept.where("doc_id IS NOT NULL").collect()) == sorted(set(root.values()))
    assert kept.where("doc_id IS NULL").count() == 1
    assert simhash.keep_one_of_each(no_docs).count() == 0
    assert simhash.near_duplicate_groups(no_docs).count() == 0


def test_texts_that_share_an_id_both_stay(spark):
    rows = [(1, prose(1, 50), "a"), (1, prose(4, 60), "b"), (1, prose(1, 50), "a"), (None, prose(9, 70), "c"), (None, prose(1, 50), "a"), (7, prose(4, 60), "b")]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string, _key string"))
    assert sorted((r["doc_id"] or 0, r["_key"]) for r in kept.collect()) == [(0, "c"), (1, "a"), (1, "b")]


def test_close_fingerprints_are_all_found(spark):
    rng = random.Random(3)
    prints = set()
    for _ in range(30):
        base = rng.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))) for _ in range(6)}
    prints = [p - (p >> 63 << 64) for p in prints]
    pairs = simhash.close_pairs(spark.createDataFrame([(p, k) for k, p in enumerate(prints)], "fingerprint long, node long")).collect()
    want = {(a, b) for a in range(len(prints)) for b in range(a) if ((prints[a] ^ prints[b]) % 2**64).bit_count() <= 3}
    assert {(max(p), min(p)) for p in pairs} == want
    with pytest.raises(ValueError):
        simhash.close_pairs(spark.createDataFrame([(1, 1)], "fingerprint long, node long"), 4)


def test_fingerprint_keys_are_never_broadcast(spark):
    """Each fingerprint makes dozens of keys, so even a small table would fill the driver."""
    prints = spark.range(1000).selectExpr("xxhash64(id) AS fingerprint", "id AS node")
    pairs = simhash.close_pairs(prints)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_components_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(60)] + [(100, 100 + k) for k in range(50)] + [(200, 201), (201, 200), (300, 300), (None, 1)]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: 0 for k in range(1, 61)} | {100 + k: 100 for k in range(1, 50)} | {201: 200}


def test_fingerprints_of_edited_texts(odd_docs, no_docs):
    got = {r["doc_id"]: r for r in minhash.edit_fingerprints(odd_docs).collect()}
    texts = {**{k: t or "" for k, t in enumerate(ODD_TEXTS)}, None: "no id at all"}
    order = [*sorted(range(len(ODD_TEXTS)), reverse=True), None]
    for doc, after in zip(order, order[1:] + order[:1]):
        text, cut = texts[doc], len(texts[doc]) // 3
        edited = text[:len(text) - cut] + texts[after][:cut]
        assert (got[doc]["n_chars"], got[doc]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert got[doc]["near_next"] == minhash.likeness(got[doc]["fingerprint"], got[after]["fingerprint"])
    assert got[10]["fingerprint"] == got[11]["fingerprint"] and got[11]["near_next"] == 1
    assert minhash.edit_fingerprints(no_docs).count() == 0


def test_fingerprints_of_far_apart_ids(spark):
    rows = [(k, prose(n, 20 + n)) for n, k in enumerate([(1 << 63) - 1, 5, 4, -(1 << 63), None])]
    got = {r["doc_id"]: r for r in minhash.edit_fingerprints(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for (doc, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        cut = len(text) // 3
        assert got[doc]["edited_sha256"] == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()


def test_likeness_follows_common_shingles():
    rng = random.Random(4)
    hasher = minhash.MinHasher()
    for n, changed in ((400, 0), (400, 60), (400, 200), (12, 4), (3000, 300)):
        a = [str(rng.random()) for _ in range(n)]
        b = a[:n - changed] + [str(rng.random()) for _ in range(changed)]
        sets = [{tuple(w[k:k + 5]) for k in range(n - 4)} for w in (a, b)]
        true = len(sets[0] & sets[1]) / len(sets[0] | sets[1])
        assert abs(minhash.likeness(*hasher.fingerprints([" ".join(a).encode(), " ".join(b).encode()])) - true) < 0.13


def plain_spans(text: str) -> list[tuple[int, int, str]]:
    """Personal data by the unhurried form of the patterns."""
    digits = lambda s: [int(c) for c in s if c.isdigit()]

    def luhn(s: str) -> bool:
        d = digits(s)[::-1]
        return 12 <= len(d) <= 19 and sum(sum(divmod(2 * x, 10)) if k % 2 else x for k, x in enumerate(d)) % 10 == 0

    rules = [(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
             (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(x) <= 255 for x in s.split("."))),
             (r"[0-9]([\x20-]?[0-9])+", luhn),
             (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(digits(s)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (p, good) in enumerate(rules) for m in re.finditer(p, text) if good(m[0]))


PERSONAL = ["a@b.c_d@e.f", "x@y@z.com, 1.2.3.4.5.6.7.8 and 1.2.3.256", "4539 1488 0343 6467 4539-1488-0343-6468", "+1 (555) 555-1234 . +12", "é🙂 me@ex.org",
            "9.9.9.9 " * 700, "0123456789" * 40, "a.b" * 3000, "+" * 50 + "1 2 3 4 5 6 7 8 9"]


def test_personal_data_equals_plain_patterns(spark, no_docs):
    rng = random.Random(8)
    texts = PERSONAL + ["".join(rng.choice(["a", "1", "22", ".", "@", "-", " ", "+", "(", "é", "300", "_"]) for _ in range(60)) for _ in range(300)] + ODD_TEXTS
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [(s["start"], s["rank"], s["end"]) for s in r["base"]] for r in pii.find_personal_data(docs).collect()}
    for k, text in enumerate(texts):
        assert got[k] == plain_spans(text or ""), text
    assert pii.find_personal_data(no_docs).count() == 0


def test_labels_reveal_identifiers_of_other_shapes(spark):
    keys = [hashlib.sha256(bytes([k])).hexdigest()[:32] for k in range(6)]  # made up
    texts = [f'the é token = "{k}" end' for k in keys] + ['see token = "short-77x" there', "volume: 1234567 pages", None]
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate(texts)], "doc_id long, text string, n_chars long")
    spans = {r["doc_id"]: r["spans"] for r in pii.find_personal_data(docs).collect()}
    assert [(s["start"], s["end"], s["rank"]) for s in spans[6]] == [(13, 22, 4)] and spans[7] == [] == spans[8]
    clean = {r["doc_id"]: r for r in pii.redact(docs).collect()}
    assert clean[0]["text"] == 'the é token = "<id>" end' and clean[0]["n_chars"] == 24
    assert clean[6]["text"] == 'see token = "<id>" there' and clean[7]["text"] == texts[7] and clean[8]["text"] is None


def test_every_kind_of_seed_reveals_its_context(spark):
    # All numbers and addresses are made up for the test.
    texts = [f"tel: +1 (555) 555-{k}000 x" for k in range(1, 5)] + [f"so call me at +1 555 555 {k}000 or the desk" for k in range(1, 5)]
    texts += [f"mail: {name}@example.org" for name in ("jane", "joe", "ann")] + [f"card: {c}" for c in ("4539 1488 0343 6467", "4111 1111 1111 1111")]
    asked = {"tel: 555-123-4567": "tel: <id>", "do call me at 555 123 9999.": "do call me at <id>.", "mail: jim77.example": "mail: <id>",
             "card: 4539 1488 0343": "card: <id>", "the desk 123-4567-89 and the room": "the desk 123-4567-89 and the room"}
    docs = spark.createDataFrame(list(enumerate(texts + list(asked))), "doc_id long, text string")
    clean = {r["doc_id"]: r["text"] for r in pii.redact(docs).collect()}
    assert [clean[len(texts) + k] for k in range(len(asked))] == list(asked.values())


def test_personal_data_is_counted_by_kind(spark):
    folder = scratch_path(spark, "personal-test")
    text = "a@b.org, c@d.org, 1.2.3.4 and e@f.org"  # made up
    spark.createDataFrame([(1, text, "en", "s", len(text))], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    row = pii.document_personal_data(spark, folder).first()
    assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == (3, 1, 0, 0)


def test_contexts_are_learned_until_none_is_new(spark):
    # Made-up numbers: each label shares two values with the next one, and only the first stands before known addresses.
    texts = [f"l0: {name}@example.org" for name in ("a", "b", "c", "d")]
    texts += [f"l{k}x: id-{k + d}-{n}" for k in range(6) for d in (0, 1) for n in (100, 200)] + ["l0: id-0-100", "l0: id-0-200"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert all(r["spans"] for r in pii.find_personal_data(docs).collect())


def test_words_before_ordinary_text_are_no_pattern(spark):
    # Made-up addresses behind words that mostly stand before other words.
    texts = [f"we saw the a{k}@example.org" for k in range(3)] + ["we saw the house and the garden of the town"] * 5 + ["we saw the 2024-budget"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: r["spans"] for r in pii.find_personal_data(docs).collect()}[8] == []


def test_shards_are_exact_and_complete(spark, odd_docs, no_docs):
    rows = spark.range(5003).withColumn("shard", F.lit("own"))
    got = shards.shuffle_into_shards(rows, 7, seed=1, block_rows=300).collect()
    assert sorted(r["id"] for r in got) == list(range(5003))
    by = defaultdict(list)
    for r in got:
        by[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in by.values())
    assert sorted(map(len, by.values())) == [714] * 2 + [715] * 5
    assert shards.shuffle_into_shards(odd_docs.union(odd_docs), 4).count() == 2 * (len(ODD_TEXTS) + 1)
    assert shards.shuffle_into_shards(no_docs, 4).count() == 0


def test_copies_of_a_row_spread_like_other_rows(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") < 2000, 0).otherwise(F.col("id")).alias("id"))
    got = shards.shuffle_into_shards(rows, 4, block_rows=3000).where("id = 0").collect()
    by = defaultdict(list)
    for r in got:
        by[r["shard"]].append(r["slot"])
    assert len(got) == 2000 and all(400 < len(s) < 600 for s in by.values())
    assert all(sum(b - a == 1 for a, b in zip(sorted(s), sorted(s)[1:])) < 0.25 * len(s) for s in by.values())


def test_hypergeometric_draws():
    rng = random.Random(9)
    draws = Counter(shards.draw_hypergeometric(30, 50, 20, rng) for _ in range(20_000))
    want = np.random.default_rng(1).hypergeometric(30, 50, 20, 20_000)
    mean = sum(k * n for k, n in draws.items()) / 20_000
    assert abs(mean - 7.5) < 0.06 and abs(sum(n * (k - mean) ** 2 for k, n in draws.items()) / 20_000 - want.var()) < 0.2
    matrix = np.array(shards.communication_matrix([10, 0, 25, 8], 5, 2))
    assert matrix.sum(axis=1).tolist() == [10, 0, 25, 8] and sorted(matrix.sum(axis=0)) == [8, 8, 9, 9, 9]
