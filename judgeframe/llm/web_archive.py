"""A content-addressed web archive.

An archive is a folder with two Parquet tables:

* ``records`` holds one row per captured page: the exact bytes of the record's
  WARC and HTTP headers, and the SHA-256 address of its payload;
* ``payloads`` holds each distinct payload once, under its address.

Reading joins the two and gives back the original records; each payload is
checked against its address and against the digest in the record's header.
:func:`export_warc` writes them as standard ``.warc`` text files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from judgeframe.store import table_path, write_snapshot

_LINE = "\r\n"
_RECORD = "urn:page:"


def base32_sha1(data: Column) -> Column:
    """The SHA-1 digest in upper-case base32, the form WARC headers use."""
    digits = F.sha1(data)
    # Ten hexadecimal digits are 40 bits, eight digits in base 32.
    groups = [F.lpad(F.conv(F.substring(digits, 1 + 10 * i, 10), 16, 32), 8, "0") for i in range(4)]
    return F.translate(F.lower(F.concat(*groups)), "0123456789abcdefghijklmnopqrstuv", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archive(pages: DataFrame, path: str, captured_at: str, id_column: str = "page_id", url_column: str = "url",
                  payload_column: str = "html", min_revisit_bytes: int = 0) -> None:
    """Write one record per row of ``pages`` to a new archive at ``path``.

    Of records with equal payloads of at least ``min_revisit_bytes`` bytes, the
    one with the largest id is a ``response`` and the others are ``revisit``
    records that refer to it; smaller payloads are always responses. A null
    payload counts as empty. A null URL is written as ``about:blank``, and white
    space in URLs is percent-encoded. Rows repeated with the same id and payload
    are records of their own, of one type; null ids come before all others.
    An empty table gives an empty archive. Other columns are not read.
    """
    captures = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"),
                            F.coalesce(F.col(payload_column), F.lit("")).cast("binary").alias("payload"))
    payloads = captures.select(F.sha2("payload", 256).alias("address"), "payload").dropDuplicates(["address"])
    write_snapshot(payloads, table_path(path, "payloads"))

    found = captures.select("id", "url", F.sha2("payload", 256).alias("address"), base32_sha1(F.col("payload")).alias("digest"),
                            F.octet_length("payload").alias("size"))
    latest = found.groupBy("address").agg(F.max("id").alias("response"))
    named = found.join(latest, "address").withColumn(
        "revisit", (F.col("size") >= min_revisit_bytes) & ~F.col("id").eqNullSafe(F.col("response")))

    def name(column: str) -> Column:
        return F.concat(F.lit(f"<{_RECORD}"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))

    url = F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"\s", "%20")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "),
                    F.col("size").cast("string"), F.lit(_LINE * 2))
    carried = F.when(F.col("revisit"), 0).otherwise(F.col("size"))
    header = F.concat_ws(
        _LINE, F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(F.col("revisit"), "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("id")),
        F.lit(f"WARC-Date: {captured_at}"),
        F.concat(F.lit("WARC-Target-URI: "), url),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(F.col("revisit"), F.concat(F.lit("WARC-Refers-To: "), name("response"))),
        F.when(F.col("revisit"), F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), (F.length(http) + carried).cast("string")),
        F.concat(F.lit(_LINE), http),
    )
    write_snapshot(named.select("id", "address", header.alias("header")), table_path(path, "records"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: ``id``, the fields of the header, ``header`` and ``payload``.

    ``payload`` is the full payload, for revisits too. The read fails if a
    payload is missing or differs from its address or from the header's digest.
    """
    records = spark.read.parquet(table_path(path, "records"))
    payloads = spark.read.parquet(table_path(path, "payloads")).select(
        "address", "payload", F.sha2("payload", 256).alias("found"), base32_sha1(F.col("payload")).alias("digest"))

    def field(name: str) -> Column:
        return F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)\r\n", 1)

    refers_to = F.regexp_extract("header", rf"\r\nWARC-Refers-To: <{_RECORD}([^>\r]*)>\r\n", 1)
    read = records.join(payloads, "address", "left").select(
        "id", field("WARC-Type").alias("record_type"), field("WARC-Target-URI").alias("url"),
        F.regexp_extract("header", r"\r\nWARC-Payload-Digest: sha1:([A-Z2-7]*)\r\n", 1).alias("payload_digest"),
        F.nullif(refers_to, F.lit("")).cast(records.schema["id"].dataType).alias("refers_to"),
        "header", "payload", "address", "found", "digest")
    whole = (F.col("found") == F.col("address")) & (F.col("digest") == F.col("payload_digest"))
    checked = F.when(whole, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("missing or damaged payload "), F.col("address"))).cast("binary"))
    return read.withColumn("payload", checked).drop("address", "found", "digest")


def export_warc(archive: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records read from an archive as WARC files in a new folder."""
    body = F.when(F.col("record_type") == "response", F.col("payload").cast("string")).otherwise("")
    records = archive.select(F.concat("header", body).alias("value"))
    # Every record ends with two line breaks.
    records.write.mode("errorifexists").option("lineSep", _LINE * 2).option("compression", compression).text(path)
