"""WARC archives of web pages, and their deduplication by revisit records."""

from __future__ import annotations

import gzip
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.llm.staging import new_folder, stage
from reelmart.llm.tables import read_table

# Payloads below this size cost no more than the record that would refer to them.
LEAST_REVISITED = 100
# A task reads an archive as a whole, so files hold about this many bytes of payload.
FILE_BYTES = 16 << 20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

HEADERS = ("page_id long, url string, record_id string, record_type string, refers_to_id string, payload_bytes long, "
           "payload_digest string")


def _record_id(page_id: Column, url: Column, digest: Column) -> Column:
    """A name-based identifier, the same when a lost task writes a record again."""
    name = F.md5(F.to_json(F.struct(page_id.alias("page"), url.alias("url"), digest.alias("digest"))))
    parts = [F.substring(name, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Add to pages (``page_id``, ``url``, ``html``) the fields of their records.

    Of pages with equal payloads of at least 100 bytes, that with the smallest
    ``page_id`` is the response and the others revisit it. Rows repeated under
    the smallest id are responses all; a missing id counts as the largest. Only
    digests are shuffled to find the originals, and one partial row per task and
    digest."""
    payload = F.coalesce("html", F.lit(""))
    headers = pages.select("page_id", "url", F.octet_length(payload).cast("long").alias("payload_bytes"),
                           F.sha2(payload, 256).alias("payload_digest"))
    known = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    originals = (headers.where(F.col("payload_bytes") >= LEAST_REVISITED).groupBy("payload_digest")
                 .agg(F.min(known).alias("original"), F.count(F.lit(1)).alias("n"))
                 .where("n > 1 and original is not null").drop("n"))
    pages = (pages.select("page_id", "url", payload.alias("html"))
             .withColumns({"payload_bytes": F.octet_length("html").cast("long"), "payload_digest": F.sha2("html", 256)}))
    revisits = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return (pages.join(originals, "payload_digest", "left")
            .withColumn("record_type", F.when(revisits, "revisit").otherwise("response"))
            .withColumn("record_id", _record_id(F.col("page_id"), F.col("url"), F.col("payload_digest")))
            .withColumn("refers_to_id", F.when(revisits, _record_id(
                F.col("original.page_id"), F.col("original.url"), F.col("payload_digest"))))
            .drop("original"))


def records_per_file(pages: DataFrame) -> int:
    """How many records of average size an archive file holds."""
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    return max(1, int(FILE_BYTES // (mean + 1024)))


def write_archives(records: DataFrame, path: str, date: str, records_per_file: int) -> None:
    """Write the result of ``mark_revisits`` as gzipped WARC files in a new folder. A
    revisit record keeps the response's HTTP header and leaves out its payload.
    Line breaks in urls are percent-encoded."""
    def field(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.col("payload_bytes"), F.lit("\r\n\r\n"))
    revisit = F.col("record_type") == "revisit"
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("html")))
    url = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.col("record_type")), field("WARC-Record-ID", F.col("record_id")),
        field("WARC-Date", F.lit(date)), field("WARC-Target-URI", url), field("Page-ID", F.col("page_id").cast("string")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        field("WARC-Refers-To", F.col("refers_to_id")), field("WARC-Profile", F.when(revisit, REVISIT_PROFILE)),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"), block)
    # Two line breaks close a record; the text writer puts them after each value.
    (records.select(record).write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", records_per_file)
     .option("compression", "gzip").text(path))


def parse_archive(content: bytes) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """The header fields, HTTP header and payload of each record of a file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        version, *lines = content[at:end].decode().split("\r\n")
        if not version.startswith("WARC/"):
            raise ValueError(f"no record at byte {at}")
        fields = dict(line.split(": ", 1) for line in lines)
        body = end + 4
        at = body + int(fields["Content-Length"])
        http, _, payload = content[body:at].partition(b"\r\n\r\n")
        yield fields, http, payload
        at += 4


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the archives in ``path``. Size and digest are
    those of the full payload: measured for responses, stated by revisits."""
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for fields, http, payload in parse_archive(gzip.decompress(content.as_py())):
                    stated = fields["WARC-Payload-Digest"].removeprefix("sha256:")
                    if fields["WARC-Type"] == "revisit":
                        size, digest = int(re.search(rb"Content-Length: (\d+)", http)[1]), stated
                    else:
                        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                        if digest != stated:
                            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
                    page = fields.get("Page-ID")
                    rows.append((page and int(page), fields.get("WARC-Target-URI"), fields["WARC-Record-ID"],
                                 fields["WARC-Type"], fields.get("WARC-Refers-To"), size, digest))
                if not rows:
                    continue  # tasks without pages leave files without records
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        pa.int64(), pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.string()))],
                    ["page_id", "url", "record_id", "record_type", "refers_to_id", "payload_bytes", "payload_digest"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(parse, HEADERS)


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Add ``refers_to``, the ``page_id`` of the response that a revisit record
    stands for; null for responses."""
    headers = stage(headers, "warc-headers")
    responses = (headers.where("record_type = 'response'").groupBy(F.col("record_id").alias("refers_to_id"))
                 .agg(F.min("page_id").alias("refers_to")))
    return headers.join(responses, "refers_to_id", "left")


def archive_pages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``pages`` table as deduplicated archives and read them back."""
    path = new_folder(spark, "warc")
    pages = read_table(spark, data_dir, "pages")
    write_archives(mark_revisits(pages), path, "2026-01-01T00:00:00Z", records_per_file(pages))
    return resolve_revisits(read_headers(spark, path)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
