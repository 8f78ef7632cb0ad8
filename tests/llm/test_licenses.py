"""License scans of small texts; all of them are made up for the tests."""

from __future__ import annotations

import random
import re

from normflat.llm import licenses
from tests.llm.conftest import ODD_TEXTS


def plain_base(text: str) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    found = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(words)) if words[k:k + len(phrase.split())] == phrase.split()]
    at = [k for k, _ in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), sorted({label for _, label in found})


def test_phrases_equal_a_search_word_by_word(spark, no_docs):
    rng = random.Random(2)
    parts = ["mit", "MIT", "License", "license", "GNU", "general", "public", "cc", "BY", "by-", "apache", "Apache\n# License", "é", "x9", "_", "cc by", "mit license", "\x00", "İ"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", ", ", "\n", ""]) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    texts += [*ODD_TEXTS, "MIT License " * 3000, "gnu general public license"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, n_words int").repartition(3)
    got = {r["doc_id"]: r for r in licenses.find_licenses(docs.union(docs.where("doc_id = 3"))).collect()}
    for k, text in enumerate(texts):
        r = got[k]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == plain_base(text or ""), text
        assert set(r["base_labels"]) <= set(r["labels"]) and (r["score"] > 0) == bool(r["labels"])
    assert licenses.find_licenses(no_docs).count() == 0


CASES = {
    "Licensed under the Apache License, Version 2.0.": ["apache", "apache-2.0"],
    "This work is licensed under the GNU General Public License, version 3.": ["gpl", "gpl-3.0"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "Licensed under CC BY-NC 4.0.": ["cc-by", "cc-by-nc-4.0"],
    "Creative Commons Attribution-ShareAlike 3.0 Unported": ["cc-by-sa-3.0"],
    "see https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd-4.0"],
    "http://www.apache.org/licenses/LICENSE-2.0": ["apache-2.0"],
    " * Permission is hereby granted, free of charge,\n * to any person obtaining a copy": ["mit"],
    "released into the public domain; the rest: (c) me, all rights reserved": ["all-rights-reserved", "public-domain"],
    "GPLv3 here, Mozilla Public License 2.0 there, BSD 3-Clause License": ["bsd-3-clause", "gpl-3.0", "mpl-2.0"],
    "a licence to drive, the general public and Apache helicopters": [],
}


def test_rules_name_the_license(spark):
    docs = spark.createDataFrame(list(enumerate(CASES)), "doc_id long, text string")
    got = {r["doc_id"]: r["labels"] for r in licenses.find_licenses(docs).collect()}
    assert [got[k] for k in range(len(CASES))] == list(CASES.values())


def test_a_match_inside_a_better_one_is_dropped(spark):
    rows = [(1, "long", 1, 0, 9), (1, "bare", 3, 2, 5), (1, "tag", 0, 2, 4), (1, "over", 3, 5, 12), (1, "in over", 2, 6, 8), (1, "later", 1, 20, 22), (1, "same", 1, 20, 22), (2, "bare", 3, 2, 5)]
    kept = licenses.drop_contained(spark.createDataFrame(rows, "row long, label string, order int, start long, end long"))
    assert sorted((r["row"], r["label"]) for r in kept.collect()) == [(1, "later"), (1, "long"), (1, "over"), (1, "tag"), (2, "bare")]


def test_every_rule_can_match():
    rules = licenses.signature_rules()
    assert len(rules) > 300 and all(re.compile(p) and k for _, _, k, p in rules)
