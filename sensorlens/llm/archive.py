"""A content-addressed archive of WARC records.

A record is split in two: its exact header goes to the ``headers`` table, its payload to the
``payloads`` table under the payload's SHA-256 digest, where equal payloads are stored once.
Joining the two gives the original records back, byte for byte.

Of records with equal payloads of at least ``SHORTEST_REVISITED`` bytes, the one with the smallest
id is the response and the others are revisits of it; smaller payloads are all responses. A null
html is an empty payload. Records without an id can't be referred to, so they are revisits only
where another record has the payload. Rows repeated with the same id are records of equal type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHORTEST_REVISITED = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(captured_at: str) -> Column:
    """The record header, up to and including the empty line before the payload."""
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    revisit = F.col("refers_to").isNotNull()
    return F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", urn("page_id")), field("WARC-Date", F.lit(captured_at)),
        field("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "")),
        F.when(revisit, F.concat(field("WARC-Refers-To", urn("refers_to")), field("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")), field("Content-Type", F.lit("text/html")),
        field("Content-Length", F.when(revisit, F.lit(0)).otherwise(F.col("size")).cast("string")), F.lit("\r\n"))


def write_archive(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Write a WARC record for every row of ``pages`` (page_id, url, html) to a new archive."""
    payload = F.coalesce(F.encode("html", "UTF-8"), F.lit(b""))
    pages = pages.select("page_id", "url", payload.alias("payload"))
    records = pages.select("page_id", "url", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    firsts = records.where(F.col("size") >= SHORTEST_REVISITED).groupBy("digest").agg(F.min("page_id").alias("first_id"))
    typed = records.join(firsts, "digest", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id")))
    typed.select("page_id", "digest", _header(captured_at).alias("header")) \
        .write.option("compression", "zstd").parquet(f"{folder}/headers")
    pages.select(F.sha2("payload", 256).alias("digest"), "payload").dropDuplicates(["digest"]) \
        .write.option("compression", "zstd").parquet(f"{folder}/payloads")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """What the archive holds for each record, with payload facts measured on the stored bytes:
    page_id, payload_bytes, payload_digest, record_type, refers_to and intact (the stored payload
    still has the digest it is filed under)."""
    kept = spark.read.parquet(f"{folder}/payloads").select("digest", F.sha2("payload", 256).alias("payload_digest"),
                                                           F.octet_length("payload").cast("long").alias("payload_bytes"))
    headers = spark.read.parquet(f"{folder}/headers")
    field = lambda pattern: F.regexp_extract("header", pattern, 1)
    return headers.join(kept, "digest", "left").select(
        "page_id", "payload_bytes", "payload_digest", field(r"\r\nWARC-Type: (\w+)").alias("record_type"),
        F.nullif(field(r"\r\nWARC-Refers-To: <urn:page:([^>]*)>"), F.lit("")).cast(headers.schema["page_id"].dataType).alias("refers_to"),
        F.coalesce(F.col("digest") == F.col("payload_digest"), F.lit(False)).alias("intact"))


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """The original records: page_id, record (header, content and the closing empty lines, as in
    a WARC file) and payload, which a revisit shares with the response it refers to."""
    headers, payloads = (spark.read.parquet(f"{folder}/{part}") for part in ("headers", "payloads"))
    content = F.when(F.col("header").contains("\r\nWARC-Type: revisit\r\n"), F.lit(b"")).otherwise(F.col("payload"))
    return headers.join(payloads, "digest").select(
        "page_id", F.concat(F.encode("header", "UTF-8"), content, F.lit(b"\r\n\r\n")).alias("record"), "payload")
