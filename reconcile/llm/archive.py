"""Web archive records in a content-addressed store.

The archive holds two Parquet tables. `payloads` stores each distinct payload once, under its
SHA-256. `headers` keeps every record's exact WARC header block and the digest of its payload.
A join of the two gives the original records back; a payload that no longer matches its digest
stops the read.

Defined results for odd input: a null payload counts as empty; a null address leaves out the
target line; line breaks in an address are written as %0D and %0A. Records with equal payloads
name the largest record id as the response; rows that repeat that id are responses too, and a
null id is smaller than any other. An empty table gives an empty archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(payload: Column) -> Column:
    """Bare upper-case base32 SHA-1: five hex digits at a time give four base32 digits."""
    hexed = F.sha1(payload)
    digits = []
    for group in range(8):
        value = F.conv(F.substring(hexed, 5 * group + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            digits.append(F.substr(F.lit(BASE32), F.shiftright(value, shift).bitwiseAND(31) + 1, F.lit(1)))
    return F.concat(*digits)


def write_archive(pages: DataFrame, folder: str, written_at: str, smallest_revisit: int = 0) -> None:
    """Archive the rows of `pages` (record_id, target, payload as binary) into `folder`.

    Of the records with equal payloads of at least `smallest_revisit` bytes, the one with the
    largest record id becomes the response and the others revisit it. `written_at` is the
    date line of every record, such as 2026-06-30T00:00:00Z.
    """
    payload = F.coalesce("payload", F.lit(b""))
    rows = pages.select("record_id", "target", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    rows.groupBy("digest").agg(F.max("record_id").alias("response_id"), F.first("payload").alias("payload")).write.parquet(
        f"{folder}/payloads"
    )
    stored = pages.sparkSession.read.parquet(f"{folder}/payloads").select("digest", "response_id")
    size = F.octet_length("payload")
    records = rows.select(
        "record_id", "target", "digest", size.alias("size"), sha1_base32(F.col("payload")).alias("sha1")
    ).join(stored, "digest")
    revisit = (F.col("size") >= smallest_revisit) & ~F.col("record_id").eqNullSafe(F.col("response_id"))
    target = F.replace(F.replace("target", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))

    def line(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))

    def urn(record_id: Column) -> Column:
        return F.concat(F.lit("<urn:record:"), F.coalesce(record_id.cast("string"), F.lit("")), F.lit(">"))

    lines = [
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", urn(F.col("record_id"))),
        line("WARC-Date", written_at),
        F.when(F.col("target").isNotNull(), line("WARC-Target-URI", target)),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(line("WARC-Profile", REVISIT_PROFILE), line("WARC-Refers-To", urn(F.col("response_id"))))),
        line("Content-Type", "text/html; charset=utf-8"),
        line("Content-Length", F.when(revisit, 0).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
    ]
    headers = records.select("record_id", "digest", F.concat_ws("", *lines).alias("header"))
    headers.write.parquet(f"{folder}/headers")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The records of an archive: record_id, header (its exact lines), payload (full, also of revisits)."""
    payloads = spark.read.parquet(f"{folder}/payloads").select("digest", "payload")
    changed = F.raise_error(F.concat(F.lit("payload does not match its digest "), "digest"))
    checked = F.when(F.sha2("payload", 256) == F.col("digest"), F.col("payload")).otherwise(changed.cast("binary"))
    headers = spark.read.parquet(f"{folder}/headers")
    return headers.join(payloads, "digest").select("record_id", "header", checked.alias("payload"))


def record_bytes(header: Column, payload: Column) -> Column:
    """A record as it stands in a WARC file; a revisit has no payload of its own."""
    body = F.when(header_field(header, "WARC-Type") == "revisit", F.lit(b"")).otherwise(payload)
    return F.concat(header.cast("binary"), body, F.lit(b"\r\n\r\n"))


def header_field(header: Column, name: str) -> Column:
    """The value of a header line, null where the record has no such line."""
    found = F.regexp_extract(header, f"\\r\\n{name}: ([^\\r\\n]*)\\r\\n", 1)
    return F.when(found != "", found)


def page_records(spark: SparkSession, pages: DataFrame, folder: str, written_at: str) -> DataFrame:
    """Archive web pages (page_id, url, html) in `folder` and list the records that read back."""
    rows = pages.select(
        F.col("page_id").alias("record_id"), F.col("url").alias("target"), F.col("html").cast("binary").alias("payload")
    )
    write_archive(rows, folder, written_at)
    header = F.col("header")
    refers = F.regexp_extract(header_field(header, "WARC-Refers-To"), "<urn:record:(.*)>", 1)
    return read_archive(spark, folder).select(
        F.col("record_id").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.substring_index(header_field(header, "WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header_field(header, "WARC-Type").alias("record_type"),
        F.when(refers != "", refers).cast("long").alias("refers_to"),
    )
