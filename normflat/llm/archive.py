"""A web archive that stores each payload once, under its SHA-256 digest.

An archive is a folder of two Parquet tables. ``payloads`` holds each distinct
payload under its digest, ``headers`` the exact WARC header of every record.
Joining both on the digest gives back the original records byte by byte.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from normflat.session import materialize, scratch_path

#: Shorter payloads are always stored as responses of their own.
LEAST_SHARED_BYTES = 100
_ID = "urn:record:"
_END = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: A payload with more than this share of all records is joined in several parts. There are fewer of them than its inverse.
HOT_SHARE = 1 / 5000


def write_archive(records: DataFrame, path: str, least_shared: int = LEAST_SHARED_BYTES, written: dt.datetime | None = None) -> None:
    """Archive rows of ``record_id``, ``uri`` and ``payload`` (binary).

    Of records with equal payloads of at least ``least_shared`` bytes, that with
    the smallest ``record_id`` is a response and the others revisit it. A null
    payload counts as empty; a null ``uri`` leaves its header out, and line
    breaks in one are escaped. Records are dated ``written``, in UTC, or now. Further
    columns are ignored.
    """
    payload = F.coalesce("payload", F.lit(b""))
    records = records.select("record_id", "uri", payload.alias("payload"))
    digest = F.sha2("payload", 256).alias("digest")
    # Payloads combine before the shuffle, so frequent ones are sent once per task.
    stored = records.select(digest, "payload", F.xxhash64("payload").alias("check")).groupBy("digest").agg(
        F.first("payload").alias("payload"), F.min("check").alias("low"), F.max("check").alias("high"))
    same = F.assert_true(F.col("low") == F.col("high"), F.lit("different payloads share a digest"))
    stored.select("digest", "payload", same.alias("verified")).write.parquet(f"{path}/payloads")

    rows = materialize(records.select("record_id", "uri", digest, F.octet_length("payload").cast("long").alias("n")), "records")
    first = rows.groupBy("digest").agg(F.min("record_id").alias("first"))
    rows = rows.join(first, "digest")
    revisit = (F.col("n") >= least_shared) & (F.col("record_id") != F.col("first"))
    uri = F.regexp_replace(F.regexp_replace("uri", "\r", "%0D"), "\n", "%0A")
    header = F.concat(
        F.lit("WARC/1.1" + _END),
        F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response"), F.lit(_END),
        F.lit(f"WARC-Date: {written or dt.datetime.now(dt.UTC):%Y-%m-%dT%H:%M:%SZ}{_END}"),
        F.lit(f"WARC-Record-ID: <{_ID}"), F.coalesce(F.col("record_id").cast("string"), F.lit("")), F.lit(">" + _END),
        F.coalesce(F.concat(F.lit("WARC-Target-URI: "), uri, F.lit(_END)), F.lit("")),
        F.lit("WARC-Payload-Digest: sha256:"), F.col("digest"), F.lit(_END),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {_PROFILE}{_END}WARC-Refers-To: <{_ID}"), F.col("first").cast("string"), F.lit(">" + _END))).otherwise(""),
        F.lit("Content-Length: "), F.when(revisit, 0).otherwise(F.col("n")).cast("string"), F.lit(_END + _END))
    rows.select("record_id", "digest", F.coalesce(header, F.lit("")).alias("header")).write.parquet(f"{path}/headers")


def _tables(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{path}/headers"), spark.read.parquet(f"{path}/payloads")


def _field(name: str, value: str):
    found = F.regexp_extract("header", f"\r\n{name}: {value}\r\n", 1)
    return F.when(found != "", found)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The original records: ``record_id``, ``record`` (header and block as bytes) and ``payload``.

    ``payload`` is whole for revisits too, whose own block is empty. A payload of very
    many records is sent to as many tasks as it has parts.
    """
    headers, payloads = _tables(spark, path)
    share = headers.count() * HOT_SHARE
    hot = headers.groupBy("digest").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > max(share, 1000))
    hot = F.broadcast(materialize(hot.select("digest", F.ceil(F.col("n") / max(share, 1000)).alias("parts")), "hot"))
    parts = F.coalesce("parts", F.lit(1))
    headers = headers.join(hot, "digest", "left").withColumn("part", F.pmod(F.xxhash64("header"), parts)).drop("parts")
    payloads = payloads.join(hot, "digest", "left").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))).drop("parts")
    block = F.when(_field("WARC-Type", "(\\w+)") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.col("header").cast("binary"), block, F.lit(b"\r\n\r\n"))
    return headers.join(payloads, ["digest", "part"]).select("record_id", record.alias("record"), "payload")


def read_digests(spark: SparkSession, path: str) -> DataFrame:
    """What each rebuilt record says, with size and digest taken anew from its bytes.

    A revisit's are those of the payload that it refers to.
    """
    rows = read_records(spark, path)
    kind = rows.schema["record_id"].dataType
    ends = F.expr("position(X'0D0A0D0A', record)")
    header = F.expr("decode(substring(record, 1, ends + 1), 'UTF-8')")
    rows = rows.withColumn("ends", ends).select("record_id", "payload", "record", "ends", header.alias("header"))
    rows = rows.withColumn("type", _field("WARC-Type", "(\\w+)"))
    block = F.expr("substring(record, ends + 4, octet_length(record) - ends - 7)")
    rows = rows.withColumn("body", F.when(F.col("type") == "response", block).otherwise(F.col("payload")))
    return rows.select(
        "record_id", F.octet_length("body").cast("long").alias("payload_bytes"), F.sha2("body", 256).alias("payload_digest"), F.col("type").alias("record_type"),
        _field("WARC-Refers-To", f"<{_ID}([^>]*)>").cast(kind).alias("refers_to"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table and read every record back."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet")
    path = scratch_path(spark, "archive")
    write_archive(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload")), path)
    return read_digests(spark, path).withColumnRenamed("record_id", "page_id")
