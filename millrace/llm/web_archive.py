"""A content-addressed archive of WARC records.

The archive is two tables. ``payloads`` holds every distinct payload once under
its SHA-256 address, which is checked whenever it is read. ``records`` holds
each record's exact header bytes and the address of its payload. Joining them
gives the original records back, byte for byte.

Of records with one payload, the one with the largest id is the response; the
others are revisits that refer to it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.storage import read_table
from millrace.session import checkpoint_root

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORD_URN = "urn:page:"


def sha1_base32(payload: Column) -> Column:
    """The SHA-1 digest as WARC headers give it: base 32, upper case, no prefix."""
    digits = F.sha1(payload)
    letters = []
    for place in range(0, 40, 5):  # five hexadecimal digits are four base-32 ones
        value = F.conv(F.substring(digits, place + 1, 5), 16, 10).cast("int")
        letters += [F.substr(F.lit(BASE32), F.shiftright(value, shift) % 32 + 1, F.lit(1)) for shift in (15, 10, 5, 0)]
    return F.concat(*letters)


def _header(date: str) -> Column:
    """All bytes of a record that come before its payload."""
    end = F.lit("\r\n")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "length", end, end
    )
    address = F.regexp_replace(F.regexp_replace(F.coalesce("url", F.lit("")), "\r", "%0D"), "\n", "%0A")
    number = F.coalesce(F.col("page_id").cast("string"), F.lit(""))
    revisit = F.col("keeper") != F.col("page_id")
    kept_bytes = F.length(http) + F.when(revisit, 0).otherwise(F.col("length"))
    refers = F.concat(
        F.lit(f"WARC-Refers-To: <{RECORD_URN}"), "keeper", F.lit(">\r\nWARC-Profile: "),
        F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n"),
    )
    return F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(revisit, "revisit").otherwise("response"), end,
        F.lit(f"WARC-Record-ID: <{RECORD_URN}"), number, F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        address, end, F.when(revisit, refers).otherwise(""),
        F.lit("WARC-Payload-Digest: sha1:"), "digest", end,
        F.lit("Content-Type: application/http; msgtype=response\r\nContent-Length: "), kept_bytes, end, end, http,
    )


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per page: ``page_id``, ``url`` and ``html``, its payload in UTF-8.

    A NULL payload is empty. A page without an id is a response of its own that
    nothing refers to. ``path`` must not exist yet.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", payload.alias("payload")).withColumn("address", F.sha2("payload", 256))
    # Copies combine before the shuffle, so a payload that half of all pages share moves once per task.
    pages.groupBy("address").agg(F.first("payload").alias("payload"), F.max("page_id").alias("keeper")).write.parquet(
        f"{path}/payloads"
    )
    keepers = pages.sparkSession.read.parquet(f"{path}/payloads").select("address", "keeper")
    facts = pages.select(
        "page_id", "url", "address", F.octet_length("payload").alias("length"), sha1_base32(F.col("payload")).alias("digest")
    )
    facts.join(keepers, "address").select("page_id", "address", F.encode(_header(date), "UTF-8").alias("header")).write.parquet(
        f"{path}/records"
    )


def _payloads(spark: SparkSession, path: str) -> DataFrame:
    """The stored payloads with their digests; one that doesn't fit its address stops the job."""
    intact = F.sha2("payload", 256) == F.col("address")
    checked = F.when(intact, F.col("payload")).otherwise(F.raise_error(F.lit("an archived payload is damaged")))
    return spark.read.parquet(f"{path}/payloads").select("address", checked.alias("payload"))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The archived records: ``page_id``, the exact ``record`` bytes and the full ``payload``.

    A revisit's record ends after its headers.
    """
    records = spark.read.parquet(f"{path}/records").join(_payloads(spark, path), "address")
    revisit = F.decode("header", "UTF-8").startswith("WARC/1.1\r\nWARC-Type: revisit")
    end = F.lit(b"\r\n\r\n")
    record = F.concat("header", F.when(revisit, F.lit(b"")).otherwise(F.col("payload")), end)
    return records.select("page_id", record.alias("record"), "payload")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """What the headers say of each record, with size and digest of its full payload as stored.

    Payloads are measured where they lie; only the results move to the join.
    """
    measured = _payloads(spark, path).select(
        "address",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"),
    )
    header = F.decode("header", "UTF-8")
    refers = F.regexp_extract(header, f"\r\nWARC-Refers-To: <{RECORD_URN}([^>]*)>", 1)
    return (
        spark.read.parquet(f"{path}/records")
        .select(
            "page_id",
            "address",
            F.regexp_extract(header, "^WARC/1.1\r\nWARC-Type: (\\w+)", 1).alias("record_type"),
            F.when(refers != "", refers).cast("long").alias("refers_to"),
        )
        .join(measured, "address")
        .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    )


def warc_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page under the checkpoint folder and read the archive's index back."""
    path = f"{checkpoint_root(spark)}/millrace/archive-{uuid.uuid4().hex}"
    write_archive(read_table(spark, folder, "pages"), path)
    return read_index(spark, path)
