"""Exact byte-pair encoding by longest matches with backtracking, and decoding by offsets.

Merging the pair of lowest rank again and again has one result for any piece of
text. The same result is the only split into tokens in which every two
neighbours are compatible: merging their joint bytes would keep the border
between them. :class:`PairEncoder` therefore walks a piece from the left, takes
the longest token that starts there (found for all places at once by an
Aho-Corasick automaton), and goes back to a shorter one where the table of pairs
rules a border out. Each place is given up at most once, so the time is linear
in the piece's length.

Decoding needs no search: the bytes of all tokens lie in one array, and an
offset table says where those of each id start.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from normflat.llm.batches import ranges, read_documents, text_chunks
from normflat.llm.words import Splitter, WordTable, cached_table, cut, special_tokens
from normflat.session import ship_package


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(moved)}


class PairEncoder:
    """Encodes single pieces of text by a byte-level BPE vocabulary.

    ``vocabulary`` is the text of a tokenizer file. Its merges must build
    every token of more than one byte, as trained vocabularies do.
    """

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)["model"]
        letters = byte_alphabet()
        ids = {tuple(letters[c] for c in t): i for t, i in model["vocab"].items() if all(c in letters for c in t)}
        by_text = model["vocab"]
        self.bytes = {i: bytes(t) for t, i in ids.items()}
        self.special = special_tokens(vocabulary)
        self.merged: dict[tuple[int, int], tuple[int, int]] = {}  # pair: its rank and the token it gives
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: the rank and pair that make it
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = by_text[left], by_text[right], by_text[left + right]
            self.merged.setdefault((a, b), (rank, whole))
            self.parts.setdefault(whole, (rank, a, b))
        self.finder = ahocorasick.Automaton()
        for i, text in self.bytes.items():
            if len(text) == 1 or i in self.parts:
                self.finder.add_word(text.decode("latin-1"), (len(text), i))
        self.finder.make_automaton()
        by_bytes = {self.bytes[i]: i for n, i in (v for v in self.finder.values())}
        self.shorter = {i: next((by_bytes[t[:k]] for k in range(len(t) - 1, 0, -1) if t[:k] in by_bytes), -1)
                        for t, i in by_bytes.items()}
        self._pairs: dict[tuple[int, int], bool] = {}

    def compatible(self, left: int, right: int) -> bool:
        """Whether merging the joint bytes of two tokens keeps the border between them.

        Undoes merges of both, latest first. The tokens that touch the border
        at any moment must not have a merge of their own that would have come
        before the next one on either side.
        """
        key = (left, right)
        known = self._pairs.get(key)
        if known is not None:
            return known
        last = len(self.merged)  # rank of the merge undone last
        from_right = False  # and whether it was made on the right of the border
        good = True
        a, b = left, right
        while True:
            across = self.merged.get((a, b))
            # Of equal ranks, the pair further to the left merges first.
            if across and (across[0] < last or across[0] == last and from_right):
                good = False
                break
            rank_a = self.parts[a][0] if a in self.parts else -1
            rank_b = self.parts[b][0] if b in self.parts else -1
            if rank_a < 0 and rank_b < 0:
                break
            if rank_a > rank_b:
                last, from_right, a = rank_a, False, self.parts[a][2]
            else:
                last, from_right, b = rank_b, True, self.parts[b][1]
        if len(self._pairs) > 2_000_000:
            self._pairs.clear()
        self._pairs[key] = good
        return good

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one piece, as repeated merging gives them."""
        n = len(piece)
        longest = [-1] * n
        for end, (size, token) in self.finder.iter(piece.decode("latin-1")):
            longest[end - size + 1] = token  # ends ascend, so the longest stays
        if n and len(self.bytes[longest[0]]) == n:
            return [longest[0]]  # a token is its own encoding
        open_ = bytearray(b"\x01") * (n + 1)  # places not given up yet
        out: list[int] = []
        at, token = 0, longest[0] if n else -1
        while at < n:
            while token >= 0:
                end = at + len(self.bytes[token])
                if open_[end] and (not out or self.compatible(out[-1], token)):
                    break
                token = self.shorter[token]
            if token >= 0:
                out.append(token)
                at = end
                token = longest[at] if at < n else -1
            else:
                open_[at] = 0
                token = out.pop()
                at -= len(self.bytes[token])
        return out

    def encode_words(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of several pieces, special tokens included, and how many each has."""
        special = {t.encode(): [i] for t, i in self.special.items()}
        found = [special.get(w) or self.encode(w) for w in cut(data, sizes)]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter((x for ids in found for x in ids), np.int32, int(counts.sum())), counts


class Decoder:
    """Bytes of id sequences through one offset table."""

    def __init__(self, encoder: PairEncoder):
        texts = encoder.bytes | {i: t.encode() for t, i in encoder.special.items()}
        size = max(texts) + 1
        self.ends = np.concatenate([[0], np.cumsum([len(texts.get(i, b"")) for i in range(size)])])
        self.data = np.frombuffer(b"".join(texts.get(i, b"") for i in range(size)), np.uint8)

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of the sequences that ``offsets`` cuts from ``ids``, and where each starts."""
        first = self.ends[ids]
        sizes = self.ends[ids + 1] - first
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.data[ranges(first, sizes)], ends[offsets]


def pair_table(vocabulary: str) -> WordTable:
    """A word table over :class:`PairEncoder`, with its decoder."""
    encoder = PairEncoder(vocabulary)
    table = WordTable(Splitter(list(encoder.special)), encoder.encode_words)
    table.decoder = Decoder(encoder)
    return table


def _decimal_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    texts = [b"%d," % i for i in range(size)]
    return np.frombuffer(b"".join(texts), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in texts])])


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add a column of token ids (array of int) for each whole text; a null text has none."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    docs = docs.drop(ids)
    names = docs.columns
    schema = StructType([*docs.schema, StructField(ids, ArrayType(IntegerType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = cached_table(pair_table, shared.value)
        for batch in batches:
            for first, last, data, offsets in text_chunks(batch.column(names.index(text))):
                found, ends = table.encode_texts(data, offsets)
                column = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([*part.columns, column], names=[*names, ids])

    return docs.mapInArrow(run, schema)


def round_trip_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode every whole text and return digests of both results.

    Columns: ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids joined
    by commas) and ``decoded_sha256`` (of the decoded text in UTF-8). A null
    text counts as empty; further columns are ignored, and repeated rows stay.
    The ids never leave the task that makes them.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = cached_table(pair_table, shared.value)
        digits, digit_ends = _decimal_table(len(table.decoder.ends))
        for batch in batches:
            counts, id_digests, text_digests = [], [], []
            for _, _, data, offsets in text_chunks(batch.column(1)):
                ids, ends = table.encode_texts(data, offsets)
                counts.append(np.diff(ends))
                first = digit_ends[ids]
                sizes = digit_ends[ids + 1] - first
                at = np.concatenate([[0], np.cumsum(sizes)])[ends]
                id_digests += _digests(digits[ranges(first, sizes)], at, 1)
                text_digests += _digests(*table.decoder.decode(ids, ends), 0)
            if counts:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(counts), pa.int64()), pa.array(id_digests, pa.string()),
                     pa.array(text_digests, pa.string())], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def _digests(data: np.ndarray, offsets: np.ndarray, less: int) -> list[str]:
    """SHA-256 of each range of ``data``, without its last ``less`` bytes."""
    view, at = memoryview(data), offsets.tolist()
    return [hashlib.sha256(view[a:max(a, z - less)]).hexdigest() for a, z in zip(at, at[1:])]


def read_vocabulary(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of encoding and decoding each text of ``documents``."""
    return round_trip_digests(read_documents(spark, folder), read_vocabulary())
