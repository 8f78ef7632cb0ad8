"""Small documents for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do eiusmod tempor".split()


def prose(seed: int, n: int) -> str:
    return " ".join(WORDS[(seed * 7 + k * k + k * seed) % len(WORDS)] + str(seed * k % 13) * (k % 5 == 0) for k in range(n))


ODD_TEXTS = [None, "", " \n\t", "1234 !!", "a", "<|endoftext|>", "é日本 🙂 x", "it's  we'll\n\n'tis", "x" * 5000, prose(3, 3000),
             prose(1, 40), prose(1, 40), prose(2, 9), "ab\x00c\x85d"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, long and repeated texts, and a row without any value."""
    rows = [(k, t, "en", "s", len(t or "")) for k, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, (None, "no id at all", None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    from normflat.llm.bpe import read_vocabulary

    return read_vocabulary()


@pytest.fixture(scope="session")
def tokenizer(vocabulary):
    from tokenizers import Tokenizer

    return Tokenizer.from_str(vocabulary)
