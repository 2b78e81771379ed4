"""A web archive that stores each payload once, addressed by its content.

Record headers are kept exactly and apart from payloads, which are found by their SHA-256 digest.
Joining both gives back every WARC record byte for byte. Reading recomputes each record's
payload digest, so a damaged payload is an error and never a silent change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablediff.llm.rows import column
from tablediff.sources.fs import join

#: Smaller payloads are not worth a reference: each record of them is a response.
LEAST_REVISIT = 100
CRLF = "\r\n"
HTTP = f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}{CRLF}"


def write_archive(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", payload: str = "html", date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one record per row into two Parquet tables of a new ``folder``.

    ``payloads`` holds each distinct payload once, ``records`` the header of each row. The
    payload is the column in UTF-8 (NULL: empty). Of records with equal payloads of at least
    100 bytes the one with the smallest id is the response and the others revisit it; rows
    that repeat that id are responses too. Line breaks in an address are percent-encoded.
    """
    body = F.encode(F.coalesce(column(payload), F.lit("")), "UTF-8")
    rows = pages.select(column(page_id).cast("long").alias("page_id"), F.coalesce(column(url), F.lit("")).alias("url"), body.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    (rows.groupBy("digest").agg(F.min("page_id").alias("first_id"), F.any_value("payload").alias("payload"))
     .write.parquet(join(folder, "payloads")))
    firsts = pages.sparkSession.read.parquet(join(folder, "payloads")).select("digest", "first_id")
    records = rows.select("page_id", "url", "digest", F.octet_length("payload").alias("size")).join(firsts, "digest")
    revisit = (F.col("size") >= LEAST_REVISIT) & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    records.select("page_id", "digest", header(revisit, date).alias("header")).write.parquet(join(folder, "records"))


def header(revisit: Column, date: str) -> Column:
    """The record's WARC header block, with the HTTP header that begins its content."""
    field = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit(CRLF))
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", page("page_id")),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", address),
        field("WARC-Payload-Digest", F.lit("sha256:"), F.col("digest")),
        F.when(revisit, F.concat(field("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
                                 field("WARC-Refers-To", page("first_id")))).otherwise(""),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", (len(HTTP) + F.when(revisit, 0).otherwise(F.col("size"))).cast("string")),
        F.lit(CRLF + HTTP))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record, put back together from its header and its stored payload.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to (the page that a
    revisit refers to), record (its bytes as in a WARC file) and payload. A response's payload is
    read out of the record: what its Content-Length covers, behind the HTTP header. A revisit's
    record ends with that header, and its payload is the one it refers to.
    """
    part = lambda name, value: F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
    page = lambda name: F.nullif(part(name, r"<urn:page:(-?\d*)>"), F.lit("")).cast("long")
    records = spark.read.parquet(join(folder, "records")).select(
        page("WARC-Record-ID").alias("page_id"), part("WARC-Payload-Digest", "sha256:([0-9a-f]+)").alias("digest"),
        part("WARC-Type", "([a-z]+)").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        part("Content-Length", r"(\d+)").cast("int").alias("content"), "header",
        # both header blocks end with an empty line
        F.octet_length(F.substring_index("header", CRLF + CRLF, 1)).alias("fields"), F.octet_length("header").alias("ahead"))
    stored = spark.read.parquet(join(folder, "payloads")).select("digest", F.col("payload").alias("stored"))
    revisit = F.col("record_type") == "revisit"
    rebuilt = records.join(stored, "digest").withColumn("record", F.concat(F.encode("header", "UTF-8"), F.when(revisit, F.lit(b"")).otherwise(F.col("stored"))))
    covered = F.substring("record", F.col("ahead") + 1, F.col("content") - (F.col("ahead") - F.col("fields") - 2 * len(CRLF)))
    rebuilt = rebuilt.withColumn("payload", F.when(revisit, F.col("stored")).otherwise(covered))
    found = F.sha2("payload", 256)
    checked = F.when(F.col("digest") == found, found).otherwise(F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest"))).cast("string"))
    return rebuilt.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), checked.alias("payload_digest"),
                          "record_type", "refers_to", "record", "payload")


def export_warc(spark: SparkSession, folder: str, out: str) -> None:
    """Write the archive's records as plain WARC files into a new folder ``out``, one file per task.

    They are not compressed: readers find a record by its offset, and a compressed file would
    need one gzip member for each record.
    """
    (read_archive(spark, folder).select(F.decode("record", "UTF-8").alias("value"))
     .write.option("lineSep", CRLF + CRLF).text(out))
