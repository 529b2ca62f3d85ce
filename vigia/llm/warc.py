"""Write pages as WARC archives in which repeated payloads are revisits, and read them back.

Payload digests are shuffled without the payloads' neighbours: each digest
keeps the record that stays a response, and every other record with it is
written as a revisit that refers to that response and carries no payload.
"""

from __future__ import annotations

import gzip
import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

END = "\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"


def resolve_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Decide for each page whether its record is a response or a revisit.

    Reads page_id, url and html; a null html is an empty payload. Of the
    pages with equal payloads of at least ``least_bytes``, the largest
    page_id is the response and the others refer to it; shorter payloads are
    all responses. Rows repeated in full keep one response and further
    records of the same id, none of which is a revisit of itself. Returns
    page_id, url, payload, payload_bytes, payload_digest and refers_to.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    records = pages.select(
        "page_id", "url", payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        F.sha1(F.encode(payload, "UTF-8")).alias("payload_digest"),
    )
    # a digest with one record needs no answer, and short payloads ask under a key of their own
    originals = (
        records.where(F.col("payload_bytes") >= least_bytes)
        .groupBy(F.col("payload_digest").alias("asked"))
        .agg(F.max("page_id").alias("original"), F.count("*").alias("records"))
        .where("records > 1").drop("records")
    )
    asks = F.when(F.col("payload_bytes") >= least_bytes, F.col("payload_digest")).otherwise(F.concat(F.lit("page "), F.col("page_id")))
    joined = records.withColumn("asks", asks).join(originals, F.col("asks") == F.col("asked"), "left")
    return joined.select(
        "page_id", "url", "payload", "payload_bytes", "payload_digest",
        F.when(F.col("original") != F.col("page_id"), F.col("original")).alias("refers_to"),
    )


def write_archives(records: DataFrame, path: str, records_per_file: int = 20_000, date: str | None = None) -> None:
    """Write resolved records as gzip-compressed WARC 1.1 files below ``path``.

    Spark's text writer puts the files in place, so any file system that
    Spark reaches will do, and a lost task leaves no half-written file.
    ``records_per_file`` bounds what :func:`read_archives` holds at once.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    page = lambda column: F.concat(F.lit("<urn:page:"), column.cast("string"), F.lit(">"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value)
    revisit = F.col("refers_to").isNotNull()
    url = F.regexp_replace("url", r"[\r\n]+", " ")
    head = F.concat_ws(
        END,
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", page(F.col("page_id"))),
        line("WARC-Date", F.lit(date)),
        line("WARC-Target-URI", url),  # a null url leaves the line out
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("payload_digest"))),
        line("X-Payload-Length", F.col("payload_bytes").cast("string")),
        F.when(revisit, F.concat_ws(END, F.lit(f"WARC-Profile: {PROFILE}"), line("WARC-Refers-To", page(F.col("refers_to"))))),
        line("Content-Type", F.lit("text/html")),
        line("Content-Length", F.when(revisit, F.lit("0")).otherwise(F.col("payload_bytes").cast("string"))),
    )
    record = F.concat(head, F.lit(END * 2), F.when(revisit, F.lit("")).otherwise(F.col("payload")))
    (
        records.select(record.alias("value")).write
        .option("lineSep", END * 2).option("compression", "gzip").option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and payload of each record of an uncompressed archive, in order."""
    at = 0
    while at < len(archive):
        body = archive.index(b"\r\n\r\n", at) + 4
        lines = archive[at : body - 4].decode("utf-8").split(END)[1:]
        headers = dict(x.split(": ", 1) for x in lines)
        at = body + int(headers["Content-Length"])
        yield headers, archive[body:at]
        at += 4  # each record ends with two line ends


def _read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    page = lambda uri: int(uri[len("<urn:page:") : -1]) if uri else None
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                        ("record_type", pa.string()), ("refers_to", pa.int64()), ("url", pa.string())])
    for batch in batches:
        for content in batch.column("content"):
            rows = []
            for headers, payload in parse_records(gzip.decompress(content.as_py())):
                original = headers["WARC-Type"] == "response"
                digest = hashlib.sha1(payload).hexdigest() if original else headers["WARC-Payload-Digest"][len("sha1:") :]
                rows.append({
                    "page_id": page(headers.get("WARC-Record-ID")), "record_type": headers["WARC-Type"],
                    "payload_bytes": len(payload) if original else int(headers["X-Payload-Length"]),
                    "payload_digest": digest, "refers_to": page(headers.get("WARC-Refers-To")), "url": headers.get("WARC-Target-URI"),
                })
            yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives below ``path``; digest and length of a response come from its payload."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("content")
    return files.mapInArrow(_read, RECORDS)
