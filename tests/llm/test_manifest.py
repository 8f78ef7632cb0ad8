"""The manifest of a table against a tree built by hand."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from normflat.llm import manifest
from tests.llm.conftest import ODD_TEXTS, SCHEMA


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_leaf(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root over some leaves, and for each the siblings on its way up as one text."""
    proofs, level = [""] * len(leaves), [(leaf, [k]) for k, leaf in enumerate(leaves)]
    while len(level) > 1:
        above = []
        for a in range(0, len(level), 8):
            run = level[a:a + 8]
            for k, (_, members) in enumerate(run):
                for m in members:
                    proofs[m] += "".join(d for j, (d, _) in enumerate(run) if j != k)
            above.append((sha("".join(d for d, _ in run)), [m for _, members in run for m in members]))
        level = above
    return level[0][0], proofs


def plain_manifest(rows: list[tuple]) -> dict:
    """(leaf, subroot, root, hash of the proof) by row, from rows of (doc_id, text, lang, source, n_chars)."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, plain_leaf(row[0], row[3], row[2], row[4], row[1])))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order}
    root, tops = plain_tree([trees[g][0] for g in order])
    return {(g, place): (leaf, trees[g][0], root, sha(trees[g][1][place] + tops[k]))
            for k, g in enumerate(order) for place, (*_, leaf) in enumerate(sorted(groups[g]))}


def proven(spark, rows: list[tuple]):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    leaf = manifest.row_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text")))
    return manifest.prove(docs.withColumn("leaf", leaf), "lang", ["doc_id"])


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8}, {"en": 9, None: 1}, {"en": 700, "de": 65, "": 1, None: 3, "é": 64},
                                   {f"l{k}": 1 + k % 3 for k in range(70)}])
def test_every_proof_equals_the_plain_tree(spark, sizes):
    rows, at = [], 0
    for lang, n in sizes.items():
        for _ in range(n):
            rows.append((at * 7919 % 100_003, [f"Text {at}", "lower", None, "ÄB"][at % 4], lang, None if at % 5 else "web", at))
            at += 1
    proof = F.sha2(manifest.proof_text(F.col("path")), 256)
    got = [tuple(r) for r in proven(spark, rows).select("leaf", "subroot", "root", proof).collect()]
    assert sorted(got) == sorted(plain_manifest(rows).values())


def test_only_unchanged_rows_fold_to_the_root(spark):
    rows = proven(spark, [(k, t, "en" if k % 2 else None, "s", 5) for k, t in enumerate(ODD_TEXTS)])
    other = F.when(F.col("doc_id") % 3 == 0, manifest.digest(F.lit("other"))).otherwise(F.col("leaf"))
    for r in rows.select("doc_id", (manifest.fold(other, F.col("path")) == F.col("root")).alias("holds")).collect():
        assert r["holds"] == (r["doc_id"] % 3 != 0)


def test_rows_that_repeat_lack_values_or_bring_columns_along(spark, no_docs):
    rows = spark.createDataFrame([(1, "g", "x"), (1, "g", "x"), (None, "g", "y"), (None, None, "z"), (2, None, "z")], "id int, root string, path string")
    leaves = rows.withColumnRenamed("root", "kind").withColumn("leaf", manifest.row_digest(F.col("id"), F.col("path")))
    got = manifest.prove(leaves.withColumn("at", F.create_map(F.lit("k"), "id")), "kind", ["id"])
    assert got.where(manifest.fold(F.col("leaf"), F.col("path")) == F.col("root")).count() == 5
    assert got.columns == ["id", "kind", "leaf", "at", "path", "subroot", "root"]
    assert manifest.prove(no_docs.withColumn("leaf", F.col("text")), "lang", ["doc_id"]).count() == 0
