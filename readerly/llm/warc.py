"""WARC archives in which every payload is stored once.

The headers of all records are shuffled by payload digest, without the payloads. Of
equal payloads one record stays the response; the others become revisit records that
name it and carry no payload. Each record is one row of text, so Spark writes and
compresses the archives itself. Reading goes by the lengths in the headers, whatever
the payloads hold, and takes archives of other writers too, with gzip or without.

Records have the columns ``record_id string, rank, uri string, date string,
payload binary, payload_bytes long, payload_digest string``.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

END_OF_LINE = "\r\n"
END_OF_RECORD = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS_AN_ARCHIVE = 5000
ROWS_AT_ONCE, BYTES_AT_ONCE = 500, 8 << 20

ARCHIVED = (
    "record_id string, record_type string, uri string, date string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary"
)


def base32_sha1(data: Column) -> Column:
    """SHA-1 of binary data in base 32, as WARC headers have it: 32 letters and digits 2 to 7."""
    digest = F.sha1(data)
    # 10 hexadecimal digits are 40 bits, or 8 digits in base 32.
    eighths = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*eighths), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def page_records(pages: DataFrame, date: str | None = None) -> DataFrame:
    """Records of ``page_id, url, html``; a NULL html is an empty payload, and ``date`` is now if not given."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    return pages.select(
        F.concat(F.lit("urn:page:"), "page_id").alias("record_id"),
        F.col("page_id").alias("rank"),
        F.col("url").alias("uri"),
        F.lit(date).alias("date"),
        payload.alias("payload"),
        F.octet_length(payload).cast("long").alias("payload_bytes"),
        base32_sha1(payload).alias("payload_digest"),
    )


def _heads(records: DataFrame) -> DataFrame:
    """The records without their payloads; ``response`` is set where a record can stand for others."""
    whole = F.col("payload").isNotNull() & F.col("rank").isNotNull() & F.col("record_id").isNotNull()
    return records.select(
        "record_id", "payload_digest", "payload_bytes", F.when(whole, F.struct("rank", "record_id", "uri", "date")).alias("response")
    )


def find_revisits(heads: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``record_id, payload_digest, original``: the records that repeat a payload, and its response.

    Of the records with equal payloads the one with the largest ``rank``, and of those
    the largest id, is the response. Payloads under ``least_bytes`` are all responses, as
    are records without an id or rank of their own.
    """
    heads = heads.where(F.col("payload_bytes") >= least_bytes)
    groups = heads.groupBy("payload_digest").agg(F.max("response").alias("original"), F.count("*").alias("copies"))
    # Saved, so that the join can split the rows of a payload that very many records share.
    originals = groups.where("copies > 1 AND original IS NOT NULL").drop("copies").checkpoint()
    found = heads.join(originals, "payload_digest").where("record_id != original.record_id")
    return found.select("record_id", "payload_digest", "original").dropDuplicates(["record_id", "payload_digest"])


def _header(name: str, value: Column | str) -> Column:
    """One header line, NULL without a value; a line break in a value is written as in URLs."""
    value = F.lit(value) if isinstance(value, str) else value.cast("string")
    return F.concat(F.lit(f"{name}: "), F.replace(F.replace(value, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")))


def record_text() -> Column:
    """A record with its type and original as it stands in the archive, without the line ends that close it."""
    revisit = F.col("record_type") == "revisit"
    quoted = lambda name: F.concat(F.lit("<"), name, F.lit(">"))
    http = F.concat_ws(
        END_OF_LINE, F.lit("HTTP/1.1 200 OK"), _header("Content-Type", "text/html; charset=utf-8"),
        _header("Content-Length", F.col("payload_bytes")), F.lit(END_OF_LINE),
    )
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    return F.concat_ws(
        END_OF_LINE,
        F.lit("WARC/1.1"),
        _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", quoted(F.coalesce("record_id", F.lit("urn:page:none")))),
        _header("WARC-Date", F.col("date")),
        _header("WARC-Target-URI", F.col("uri")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        F.when(revisit, _header("WARC-Profile", REVISIT_PROFILE)),
        _header("WARC-Refers-To", quoted(F.col("original.record_id"))),
        _header("WARC-Refers-To-Target-URI", F.col("original.uri")),
        _header("WARC-Refers-To-Date", F.col("original.date")),
        _header("Content-Type", "application/http; msgtype=response"),
        _header("Content-Length", F.octet_length(block)),
        F.concat(F.lit(END_OF_LINE), block),
    )


def write_archives(records: DataFrame, folder: str, least_bytes: int = 0, compression: str = "gzip") -> None:
    """Write ``records`` into new archives under ``folder``, every payload once.

    A record that came without a payload (a revisit of an older archive) refers to a
    response of its digest, and to none if there is none. An archive has a bounded
    number of records, so that it can be read as a whole.
    """
    revisits = find_revisits(_heads(records).checkpoint(), least_bytes)
    resolved = records.join(revisits, ["record_id", "payload_digest"], "left")
    is_revisit = F.col("original").isNotNull() | F.col("payload").isNull()
    lines = resolved.withColumn("record_type", F.when(is_revisit, "revisit").otherwise("response")).select(record_text().alias("value"))
    archives = lines.write.option("lineSep", END_OF_RECORD).option("maxRecordsPerFile", RECORDS_AN_ARCHIVE)
    archives.text(folder, compression=compression)


def records_of(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers, by their names in small letters, and block of every record of an archive."""
    while line := archive.readline():
        if line.strip():
            headers = {}
            while line := archive.readline().strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers[name.lower()] = value.strip()
            size = int(headers["content-length"])
            block = archive.read(size)
            if len(block) < size:
                raise ValueError(f"the archive ends within record {headers.get('warc-record-id')}")
            yield headers, block


def _archived(headers: dict[str, str], block: bytes) -> tuple:
    """A row of ``ARCHIVED``."""
    bare = lambda name: headers[name].strip("<>") if name in headers else None
    kind, size = headers["warc-type"], len(block)
    if headers.get("content-type", "").startswith("application/http"):
        http, _, block = block.partition(END_OF_RECORD.encode())
        sizes = [line.partition(b":")[2] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
        size = int(sizes[0]) if sizes and kind == "revisit" else len(block)
    digest = headers.get("warc-payload-digest", "").rpartition(":")[2] or None
    return (
        bare("warc-record-id"), kind, headers.get("warc-target-uri"), headers.get("warc-date"), bare("warc-refers-to"),
        digest, size, None if kind == "revisit" else block,
    )


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string()] * 6 + [pa.int64(), pa.binary()]
    names = [column.split()[0] for column in ARCHIVED.split(", ")]
    as_batch = lambda rows: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
    for batch in batches:
        for content in batch.column("content"):
            data = io.BytesIO(content.as_buffer())
            stream = gzip.open(data) if data.getvalue()[:2] == b"\x1f\x8b" else data
            rows, held = [], 0
            for headers, block in records_of(stream):
                rows.append(_archived(headers, block))
                held += len(block)
                if len(rows) >= ROWS_AT_ONCE or held >= BYTES_AT_ONCE:
                    yield as_batch(rows)
                    rows, held = [], 0
            if rows:
                yield as_batch(rows)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives in ``folder``, as ``ARCHIVED`` has them; a revisit has no payload."""
    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(_read_files, ARCHIVED)


def rewrite_archives(spark: SparkSession, folder: str, target: str, least_bytes: int = 0) -> None:
    """Deduplicate the pages of existing archives into new ones; the latest capture of a payload stays its response."""
    found = read_archives(spark, folder).where("record_type IN ('response', 'revisit')")
    digest = F.when(F.col("payload").isNotNull(), base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest"))
    write_archives(found.withColumn("payload_digest", digest).withColumn("rank", F.col("date")), target, least_bytes)
