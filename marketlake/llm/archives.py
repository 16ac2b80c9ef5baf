"""Web archives without repeated payloads.

A page becomes a WARC response record unless an earlier page has the same
payload; then it becomes a revisit record that names the original. Only
headers are shuffled by payload digest. Archives are written with Spark's text
writer, which ends every record with the two line breaks that the format asks
for, so they can lie in any store that Spark writes to.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.common import stored
from marketlake.session import read_table, run_dir

# Payload bytes that one archive file holds, about; a file is read by one task.
FILE_BYTES = 32_000_000
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
RECORDS = (
    "page_id long, record_type string, record_id string, refers_to_id string, url string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 digest in upper-case base32, the usual form of payload digests."""
    letters = []
    for i in range(0, 40, 5):
        twenty = F.conv(F.substring(F.sha1(payload), i + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(twenty, s) % 32 + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def record_id(row: Column, page_id: Column, digest: Column) -> Column:
    """An id that the same row gets on every attempt, as a revisit names its original by it."""
    return F.concat(
        F.lit("<urn:uuid:"),
        F.regexp_replace(F.md5(F.concat_ws(" ", F.lit("page"), page_id.cast("string"), digest, row.cast("string"))), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
        F.lit(">"),
    )


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0) -> None:
    """Write one WARC record per row of ``pages`` into gzipped archives under ``path``.

    ``pages`` has page_id, url and html; other columns are not read. Of pages
    with equal payloads of at least ``min_bytes`` bytes, the one with the
    smallest page_id is the response and the others are revisits; smaller
    payloads are all responses. A null html is an empty payload, and a null url
    becomes a URN of the page. A page_id may be null, which comes last, or occur
    more than once.
    """
    # Stored with a number for each row, which stays the same however often the table is read.
    pages = stored(pages.select("page_id", "url", "html", F.monotonically_increasing_id().alias("row")), "pages")
    html = F.coalesce("html", F.lit(""))
    breaks = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    headers = stored(
        pages.select(
            "row",
            "page_id",
            F.coalesce(breaks, F.concat(F.lit("urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("unknown")))).alias("url"),
            base32_sha1(html).alias("digest"),
            F.octet_length(html).cast("long").alias("n"),
        ),
        "headers",
    )
    first = F.min(F.struct(F.col("page_id").isNull().alias("unknown"), "page_id", "row", "url"))
    originals = headers.where(F.col("n") >= min_bytes).groupBy("digest").agg(first.alias("o"))
    roles = headers.join(originals, "digest", "left").withColumn(
        "original", F.when((F.col("n") >= min_bytes) & (F.col("row") != F.col("o.row")), F.col("o"))
    )
    is_revisit = F.col("original").isNotNull()
    now = F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("n").cast("string"),
        F.lit("\r\n\r\n"),
    )
    fields = [
        ("WARC-Type", F.when(is_revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", record_id(F.col("row"), F.col("page_id"), F.col("digest"))),
        ("WARC-Date", now),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        ("WARC-Profile", F.when(is_revisit, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("WARC-Refers-To", F.when(is_revisit, record_id(F.col("original.row"), F.col("original.page_id"), F.col("digest")))),
        ("WARC-Refers-To-Target-URI", F.col("original.url")),
        ("Page-ID", F.col("page_id").cast("string")),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", (F.octet_length(http) + F.when(is_revisit, 0).otherwise(F.col("n"))).cast("string")),
    ]
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in fields]
    header = F.concat(F.lit("WARC/1.1\r\n"), *[F.coalesce(x, F.lit("")) for x in lines], F.lit("\r\n"), http)
    # Both sides are dealt out as the files are, so that payloads move once.
    files = int((headers.agg(F.sum("n")).first()[0] or 0) // FILE_BYTES) + 1
    payloads = pages.select("row", html.alias("html")).repartition(files, "row")
    records = roles.select("row", header.alias("header"), is_revisit.alias("revisit")).repartition(files, "row").join(payloads, "row")
    (
        records.select("row", F.concat("header", F.when(F.col("revisit"), "").otherwise(F.col("html"))).alias("value"))
        .select("value")
        .write.option("lineSep", "\r\n\r\n")
        .option("compression", "gzip")
        .text(path)
    )


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of the archives under ``path``.

    Digest and length of a response are taken from the payload itself; a
    revisit has the digest its header states, and null for length and payload.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in RECORDS.split(", ")]
        kinds = [pa.int64()] + [pa.string()] * 5 + [pa.int64(), pa.binary()]

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*rows)) or [()] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                with gzip.open(io.BytesIO(content.as_buffer())) as archive:
                    while archive.readline():
                        fields = dict(_fields(archive))
                        payload = archive.read(int(fields["Content-Length"])).split(b"\r\n\r\n", 1)[1]
                        archive.read(4)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        size = None
                        if fields["WARC-Type"] == "response":
                            digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
                        rows.append(
                            (
                                int(fields["Page-ID"]) if "Page-ID" in fields else None,
                                fields["WARC-Type"],
                                fields["WARC-Record-ID"],
                                fields.get("WARC-Refers-To"),
                                fields["WARC-Target-URI"],
                                digest,
                                size,
                                payload if with_payload and size is not None else None,
                            )
                        )
                        held += len(payload)
                        if held > 8_000_000:
                            yield batch_of(rows)
                            rows, held = [], 0
                yield batch_of(rows)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(parse, RECORDS)


def _fields(archive: io.BufferedIOBase) -> Iterator[tuple[str, str]]:
    while line := archive.readline().rstrip(b"\r\n"):
        name, value = line.decode().split(": ", 1)
        yield name, value


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Give each revisit record the page, length and payload of the response that it refers to."""
    original = records.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to_id"),
        F.col("page_id").alias("refers_to"),
        F.col("payload_bytes").alias("original_bytes"),
        F.col("payload").alias("original_payload"),
    )
    return (
        records.join(original, "refers_to_id", "left")
        .withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes"))
        .withColumn("payload", F.coalesce("payload", "original_payload"))
        .drop("original_bytes", "original_payload")
    )


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Archive every crawled page and say, from the archives read back, how each one is stored."""
    path = run_dir(spark, "archives")
    write_archives(read_table(spark, root, "pages"), path)
    return resolve_revisits(read_archives(spark, path, with_payload=False)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
