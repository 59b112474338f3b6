"""Web archives (WARC 1.1) in which repeated payloads are stored once.

Only headers are shuffled by payload digest to find repeats.  The first step
leaves a table of revisits; the second attaches it to the pages and writes
them with fresh headers, a revisit record in place of every repeated payload.

An archive is a folder of text files whose lines are records, so Spark commits
the files, reads them as a stream of records and needs no memory beyond one
record.  Each record's id starts with the name of its archive, a random one, so
the text that opens a record cannot occur inside a page.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from climaflow.llm.tables import stored
from climaflow.session import run_folder

END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# conv() writes base 32 with these digits; RFC 4648 asks for the others.
CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def sha1_base32(payload: Column) -> Column:
    """SHA-1 of ``payload`` in upper-case base 32, as archives write digests."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, i, 10), 16, 32), 8, "0") for i in range(1, 40, 10)]
    return F.translate(F.concat(*parts), CONV_DIGITS, BASE32_DIGITS)


def find_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Pages whose payload a page with a larger id also has.

    ``pages`` has ``page_id``, ``url`` and ``html``.  Returns ``page_id``,
    ``digest`` (SHA-1 of the payload), ``refers_to`` and ``refers_to_url``: the
    page with the largest id among those with the same payload.  Rows that
    repeat an id and its payload give one row.  Payloads of under ``min_bytes``
    never refer.
    """
    payload = F.coalesce("html", F.lit(""))
    heads = stored(pages.select("page_id", "url", F.sha1(payload).alias("digest"),
                                F.octet_length(payload).alias("bytes")), "page-heads")
    same = ["digest", "bytes"]
    originals = heads.where(F.col("bytes") >= min_bytes).groupBy(*same).agg(
        F.count(F.lit(1)).alias("_n"), F.max(F.struct("page_id", "url")).alias("_of")).where("_n > 1")
    originals = stored(originals.select(*same, F.col("_of.page_id").alias("refers_to"),
                                        F.col("_of.url").alias("refers_to_url")), "repeated-payloads")
    return stored(heads.join(originals, same).where(F.col("page_id") != F.col("refers_to"))
                  .select("page_id", "digest", "refers_to", "refers_to_url").distinct(), "revisits")


def _opening(archive: str) -> str:
    return f"WARC/1.1\r\nWARC-Record-ID: <urn:crawl:{archive}:"


def _line(name: str, value: Column) -> Column:
    """A header line; none for a NULL value.  White space and control characters become %20."""
    clean = F.regexp_replace(value.cast("string"), r"[\x00-\x20\x7F]", "%20")
    return F.coalesce(F.concat(F.lit(f"\r\n{name}: "), clean), F.lit(""))


def write_archive(pages: DataFrame, path: str, date: str, min_bytes: int = 0, compression: str = "gzip") -> str:
    """Writes one record for every row of ``pages`` to the new folder ``path``; returns the archive's name.

    The page with the largest ``page_id`` among equal payloads is a response
    with the payload, the others are revisits that refer to it.  A NULL page
    is an empty payload and a NULL url gives no target.  Rows that repeat an
    id and its payload have the same record type; a row without id is always a
    response.  ``date`` is the capture time of all records, as
    ``2025-01-31T12:00:00Z``.  With ``gzip`` each file is one compressed stream.
    """
    archive = uuid.uuid4().hex
    revisits = find_revisits(pages, min_bytes)
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")).join(
        revisits, ["page_id", "digest"], "left")
    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit(END))
    block = F.concat(http, F.when(again, F.lit("")).otherwise(F.col("payload")))
    record = F.concat(
        F.lit(_opening(archive)), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"),
        F.when(again, F.lit("\r\nWARC-Type: revisit")).otherwise(F.lit("\r\nWARC-Type: response")),
        F.lit(f"\r\nWARC-Date: {date}"), _line("WARC-Target-URI", F.col("url")),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), sha1_base32(F.col("payload")),
        F.when(again, F.concat(
            F.lit(f"\r\nWARC-Refers-To: <urn:crawl:{archive}:"), F.col("refers_to").cast("string"), F.lit(">"),
            _line("WARC-Refers-To-Target-URI", F.col("refers_to_url")),
            F.lit(f"\r\nWARC-Refers-To-Date: {date}\r\nWARC-Profile: {REVISIT_PROFILE}"))).otherwise(F.lit("")),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"), F.lit(END), block)
    rows.select(record.alias("value")).write.option("compression", compression).option("lineSep", END).text(path)
    return archive


def read_archive(spark: SparkSession, path: str, archive: str) -> DataFrame:
    """The records of an archive that :func:`write_archive` wrote.

    Returns ``page_id`` and ``refers_to`` as text, ``record_type``, ``url``,
    ``payload`` (NULL for revisits), ``payload_bytes`` and ``payload_digest``.
    A response whose payload doesn't have the digest in its header fails the job.
    """
    lines = spark.read.option("lineSep", _opening(archive)).text(path).where("value != ''")
    head = F.substring_index("value", END, 1)
    rows = lines.select(head.alias("head"), F.col("value").cast("binary").alias("raw"))

    def field(name: str) -> Column:
        found = F.regexp_extract("head", rf"\n{name}: ([^\r\n]*)", 1)
        return F.when(found != "", found)

    def after(raw: str, text: str, size: Column) -> Column:
        return F.substring(F.col(raw), F.octet_length(text) + len(END) + 1, size)

    rows = rows.select("head", after("raw", "head", field("Content-Length").cast("int")).alias("block"))
    rows = rows.select("head", "block", F.substring_index(F.col("block").cast("string"), END, 1).alias("http"))
    length = F.regexp_extract("http", r"Content-Length: ([0-9]+)", 1).cast("int")
    response = field("WARC-Type") == "response"
    rows = rows.select(
        F.when(F.substring_index("head", ">", 1) != "", F.substring_index("head", ">", 1)).alias("page_id"),
        field("WARC-Type").alias("record_type"), field("WARC-Target-URI").alias("url"),
        F.regexp_extract("head", r"\nWARC-Refers-To: <[^>]*:([^:>]*)>", 1).alias("refers_to"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        length.cast("long").alias("payload_bytes"),
        F.when(response, after("block", "http", length)).alias("payload"))
    intact = F.col("payload").isNull() | (sha1_base32(F.col("payload")) == F.col("payload_digest"))
    broken = F.raise_error(F.concat(F.lit("damaged record of page "), F.coalesce("page_id", F.lit("NULL"))))
    return rows.select(
        "page_id", F.when(intact, F.col("record_type")).otherwise(broken).alias("record_type"), "url",
        F.when(F.col("refers_to") != "", F.col("refers_to")).alias("refers_to"),
        F.col("payload").cast("string").alias("payload"), "payload_bytes", "payload_digest")


def archive_folder(spark: SparkSession) -> str:
    return run_folder(spark, "archive")
