"""Language identification by multinomial naive Bayes over hashed character n-grams.

Training counts n-grams of one to three characters per language in hashed
buckets. The counts combine in Spark, and the resulting matrix of log
probabilities has a fixed number of rows, so it is broadcast. Each task then
scores its texts from the buckets that occur in them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from normflat.llm.batches import read_documents, text_chunks
from normflat.session import ship_package

BUCKETS = 1 << 14
ORDERS = (1, 2, 3)
UNDETERMINED = "und"
#: Labelled documents that a model is fitted on, at most (in expectation).
TRAINING_DOCUMENTS = 20_000
#: N-grams of one text overlap, so they weigh as much as this many at most.
EVIDENCE = 60
_BLANK = 32


def _before(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many marks come before each of the given places."""
    return np.concatenate([np.zeros(1, np.int32), np.cumsum(marks, dtype=np.int32)])[at]


class Grams:
    """Hashed n-grams of texts laid end to end; anything but letters is a blank."""

    def __init__(self):
        lower = [chr(c).lower() for c in range(0x10000)]
        self._letters = np.array([ord(x[0]) if x[0].isalpha() else _BLANK for x in lower], np.uint32)

    def _fold(self, points: np.ndarray) -> np.ndarray:
        folded = self._letters[np.minimum(points, 0xFFFF)]
        for p in np.unique(points[points > 0xFFFF]).tolist():
            folded[points == p] = p if chr(p).isalpha() else _BLANK
        return folded

    def buckets(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray | None]:
        """The bucket of every n-gram of each text; None for a text without a letter."""
        at = _before((data & 0xC0) != 0x80, offsets)
        points = self._fold(np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32))
        keep = np.ones(len(points), bool)  # one blank between words
        keep[1:] = (points[1:] != _BLANK) | (points[:-1] != _BLANK)
        at = _before(keep, at)
        points = points[keep]
        mixed = points * np.uint32(0x9E3779B1)
        hashed, grams = mixed, []
        for n in ORDERS:
            if n > 1:
                hashed = (hashed[:-1] ^ (hashed[:-1] >> np.uint32(15))) * np.uint32(0x85EBCA77) + mixed[n - 1:]
            grams.append(((hashed ^ (hashed >> np.uint32(13))) * np.uint32(0xC2B2AE3D) >> np.uint32(18)).astype(np.uint16))
        letters = np.diff(_before(points != _BLANK, at)).tolist()
        at = at.tolist()
        for a, z, some in zip(at, at[1:], letters):
            yield np.concatenate([g[a:max(a, z - n + 1)] for n, g in zip(ORDERS, grams)]) if some else None


def train(labelled: DataFrame, most: int = TRAINING_DOCUMENTS, smoothing: float = 0.5) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Fit a model on rows with a text and a ``lang``.

    At most about ``most`` documents are used, drawn by a hash of their
    ``doc_id``. Returns the languages, their log priors and the log
    probabilities (bucket by language). No labelled text gives no languages.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text", "doc_id")
    total = labelled.where("lang IS NOT NULL").count()
    share = int(min(1.0, most / max(1, total)) * 1_000_000)
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share).select("lang", "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, counts, texts = Grams(), {}, {}
        for batch in batches:
            langs = batch.column(0).to_pylist()
            for first, _, data, offsets in text_chunks(batch.column(1)):
                for row, found in enumerate(grams.buckets(data, offsets), first):
                    if found is not None:
                        lang = langs[row]
                        counts[lang] = counts.get(lang, 0) + np.bincount(found, minlength=BUCKETS)
                        texts[lang] = texts.get(lang, 0) + 1
        for lang, n in counts.items():
            bucket = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * (len(bucket) + 1)), pa.array(np.append(bucket, -1), pa.int32()), pa.array(np.append(n[bucket], texts[lang]), pa.int64())],
                names=["lang", "bucket", "n"])

    found = sample.mapInArrow(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(found["lang"].unique())
    counts, prior = np.full((BUCKETS, len(langs)), smoothing), np.zeros(len(langs))
    for k, lang in enumerate(langs):
        own = found[found["lang"] == lang]
        grams = own[own["bucket"] >= 0]
        counts[grams["bucket"], k] += grams["n"]
        prior[k] = np.log(own.loc[own["bucket"] < 0, "n"].sum())
    prior -= np.logaddexp.reduce(prior) if langs else 0
    return langs, prior, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from its whole text alone.

    ``score`` is the probability of the predicted language. A text that is null
    or has no letter is ``und`` with score 0. Columns of these names are replaced.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("lang_pred", "score")
    langs, prior, _ = model
    shared = docs.sparkSession.sparkContext.broadcast(model[2])
    names = docs.columns
    schema = StructType([*docs.schema, StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, table = Grams(), shared.value
        for batch in batches:
            names_out, scores = [], []
            for _, _, data, offsets in text_chunks(batch.column(names.index("text"))):
                for found in grams.buckets(data, offsets):
                    if found is None or not langs:
                        names_out.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    n = np.bincount(found, minlength=BUCKETS)
                    own = np.flatnonzero(n)
                    likely = (n[own] @ table[own]) * min(1.0, EVIDENCE / len(found)) + prior
                    odds = np.exp(likely - likely.max())
                    best = int(odds.argmax())
                    names_out.append(langs[best])
                    scores.append(float(odds[best] / odds.sum()))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(names_out, pa.string()), pa.array(scores, pa.float64())], names=[*names, "lang_pred", "score"])

    return docs.mapInArrow(run, schema)


def held_out():
    """True for the fifth of documents that no model of this module learns from."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def keep_identified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Drop texts without a language: no letter, or no language with probability ``least``."""
    found = identify(docs, train(docs.where(~held_out())))
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select(docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each text of ``documents``, learned from the rows that are not held out."""
    docs = read_documents(spark, folder)
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
