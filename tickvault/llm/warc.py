"""Web archives without repeated payloads.

Headers (page, payload digest, length) are shuffled by digest; the page with the
smallest id keeps its payload as a ``response``, the others become ``revisit``
records that refer to it. Archives are written through Spark's text writer, one
record per row, so they go to any file system Spark can write to.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..workers import ship_with_job
from .tables import stage

ship_with_job(__name__)

CRLF = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_PER_FILE = 2_000


def _base32(sha1: Column) -> Column:
    """Base32 of a hex SHA-1, piece by piece, as a long holds twelve letters."""
    pieces = [F.lpad(F.conv(F.substring(sha1, at, n), 16, 32), n * 4 // 5, "0") for at, n in ((1, 15), (16, 15), (31, 10))]
    return F.translate(F.concat(*pieces), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)


def _record_id(page: Column, digest: Column) -> Column:
    """An id for a page with this payload, as one page id can come with several payloads."""
    h = F.md5(F.concat(digest, F.lit(" "), F.coalesce(page.cast("string"), F.lit(""))))
    parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for null; control characters cannot break out of it."""
    line = F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]", "%20"), F.lit(CRLF))
    return F.coalesce(line, F.lit(""))


def originals(headers: DataFrame, min_bytes: int = 0) -> DataFrame:
    """(digest, original) for payloads of at least ``min_bytes``: the smallest page that has each."""
    return headers.where(F.col("bytes") >= min_bytes).groupBy("digest").agg(F.min("page").alias("original"))


def write_archives(
    pages: DataFrame, path: str, date: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", min_bytes: int = 0
) -> None:
    """Write one record per page below ``path`` (which must not exist), gzip-compressed.

    Pages with equal payloads of at least ``min_bytes`` share one response, that of
    the smallest page id. ``date`` is the time of the records, e.g. 2025-01-31T12:00:00Z.
    Null html is an empty payload, a null url leaves the target out, and rows that
    repeat a page id are records of their own. Other columns are not read.
    """
    html = F.coalesce(F.col(html_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page"), F.col(url_col).alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    headers = stage(rows.select("page", F.octet_length("html").alias("bytes"), "digest"), "payload-headers")
    revisits = headers.join(originals(headers, min_bytes), "digest").where(F.col("page") != F.col("original"))
    revisits = stage(revisits.select("page", "digest", "original").distinct(), "payload-revisits")
    rows = rows.join(revisits, ["page", "digest"], "left")
    again = F.col("original").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
        F.octet_length("html").cast("string"),
        F.lit(CRLF + CRLF),
    )
    rows = rows.withColumn("block", F.when(again, http).otherwise(F.concat(http, F.col("html"))))
    record = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page"), F.col("digest"))),
        _field("WARC-Date", F.lit(date)),
        _field("WARC-Target-URI", F.col("url")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), _base32(F.col("digest")))),
        _field("WARC-Profile", F.when(again, SAME_PAYLOAD)),
        _field("WARC-Refers-To", F.when(again, _record_id(F.col("original"), F.col("digest")))),
        _field("Refers-To-Page-ID", F.col("original")),
        _field("Page-ID", F.col("page")),
        _field("Content-Type", F.lit("application/http; msgtype=response")),
        _field("Content-Length", F.octet_length("block")),
        F.lit(CRLF),
        F.col("block"),
    )
    writer = rows.select(record.alias("value")).write.option("lineSep", CRLF + CRLF).option("compression", "gzip")
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def parse_records(file: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields in lower case, block) of each record; blocks are taken by their length."""
    while version := file.readline():
        if not version.strip():
            continue
        fields = {}
        while line := file.readline().strip():
            name, _, value = line.decode().partition(":")
            fields[name.lower()] = value.strip()
        yield fields, file.read(int(fields["content-length"]))


_RECORDS = "page string, url string, type string, digest string, bytes long, id string, refers string, original string, payload binary"


def _read_batches(with_payload: bool):
    def run(batches):
        for batch in batches:
            for content in batch.column("content"):
                found = []
                with gzip.open(io.BytesIO(content.as_py())) as file:
                    for fields, block in parse_records(file):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        response = fields["warc-type"] == "response"
                        digest = fields["warc-payload-digest"].removeprefix("sha1:")
                        if response and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"payload of record {fields['warc-record-id']} does not match its digest")
                        found.append(
                            {
                                "page": fields.get("page-id"),
                                "url": fields.get("warc-target-uri"),
                                "type": fields["warc-type"],
                                "digest": digest,
                                "bytes": len(payload) if response else int(http.rpartition(b":")[2]),
                                "id": fields["warc-record-id"],
                                "refers": fields.get("warc-refers-to"),
                                "original": fields.get("refers-to-page-id"),
                                "payload": payload if with_payload and response else None,
                            }
                        )
                        if len(found) == 256:
                            yield pa.RecordBatch.from_pylist(found, schema=_ARROW)
                            found = []
                yield pa.RecordBatch.from_pylist(found, schema=_ARROW)

    return run


_ARROW = pa.schema(
    [(n, {"long": pa.int64(), "binary": pa.binary()}.get(t, pa.string())) for n, t in (c.split() for c in _RECORDS.split(", "))]
)


def read_archives(spark: SparkSession, path: str, with_payload: bool = False) -> DataFrame:
    """Records of the archives below ``path``; payload digests of responses are verified.

    ``bytes`` is the length of the full payload. A revisit keeps the HTTP header of
    its page and names its ``original`` page, so neither needs a join.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(_read_batches(with_payload), _RECORDS)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` read with payloads, where each revisit has the payload of the response it refers to."""
    responses = records.where(F.col("type") == "response").select(F.col("id").alias("refers"), F.col("payload").alias("_payload"))
    # Rows that repeated a page id and its payload share a record id; any of them holds the payload.
    joined = records.join(responses.dropDuplicates(["refers"]), "refers", "left")
    return joined.withColumn("payload", F.coalesce("payload", "_payload")).drop("_payload")
