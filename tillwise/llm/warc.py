"""Indexed web archives (WARC 1.1), written and read by Spark tasks.

Each record is a separate gzip member, and the index stores its file, offset, length, URL and payload digest. Readers
never scan an archive: they filter the index like any table, and the selected byte ranges are sorted and coalesced into
a few large reads. The index is the source of truth, so orphan files left by failed tasks are ignored.
"""

import base64
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, nullif, sha1, unhex

from tillwise.llm.tasks import (
    Columns,
    map_batches,
    new_file,
    open_file,
    unique_file_name,
)
from tillwise.operators.joins import broadcast_if_small, lookup_join
from tillwise.operators.top import latest_per_key
from tillwise.sources.files import HadoopDirectory

INDEX_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long,"
    " file string, offset long, length long"
)
RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"

# Values defined by the WARC standard, plus two custom header fields that link records to rows.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
HEADER_TERMINATOR = b"\r\n\r\n"
PAGE_ID = "Tillwise-Page-ID"
REFERS_TO_PAGE_ID = "Tillwise-Refers-To-Page-ID"

GZIP_FRAME, GZIP_LEVEL = 31, 3
MAX_FILE_BYTES = 2**30
# Each file chunk is read by one task. Reads span small gaps between records, up to a bounded decompressed size.
CHUNK_BYTES = 4 * 2**20
MAX_GAP_BYTES = 2**16
MAX_READ_BYTES = 8 * 2**20


class CorruptRecordError(ValueError):
    """Raised when a record is corrupt or does not match its index entry."""


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to a new directory; return the index.

    The payload is the UTF-8 encoded HTML, with null treated as empty. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the largest ``page_id`` become response records and the rest
    become revisit records; a null id sorts lowest. Headers store the URL percent-encoded (``about:blank`` if missing),
    while the index stores it unchanged.
    """
    base_dir = HadoopDirectory(pages.sparkSession, path).full_path()
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    )
    payloads = payloads.withColumn("sha1", unhex(sha1("payload")))
    originals = (
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page_id").alias("original"), count("*").alias("copies"))
        .filter("copies > 1")
    )
    records = lookup_join(
        payloads, broadcast_if_small(originals), ["sha1"], "left"
    ).select(*payloads.columns, nullif("original", "page_id").alias("refers_to"))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = _iter_rows(batches)
        for first_row in rows:
            yield from _write_archive_file(base_dir, chain([first_row], rows), date)

    map_batches(records, write_partition, INDEX_SCHEMA).write.parquet(
        f"{base_dir}/index"
    )
    return read_index(pages.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of the archives under ``path``: one row per record, with schema ``INDEX_SCHEMA``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_records(index_rows: DataFrame, path: str) -> DataFrame:
    """Read the record for each of ``index_rows``, with schema ``RECORD_SCHEMA``. Revisit records have a null payload.

    A length or digest mismatch raises ``CorruptRecordError``.
    """
    return _fetch_records(index_rows, path).select("record.*")


def read_pages(index_rows: DataFrame, path: str) -> DataFrame:
    """Read ``page_id``, ``url`` and ``html`` for each of ``index_rows``, resolving revisits to the response payload."""
    responses = (
        read_index(index_rows.sparkSession, path)
        .filter("record_type = 'response'")
        .drop("page_id", "url")
    )
    unique_responses = latest_per_key(responses, ["payload_digest"], ["file", "offset"])
    resolved = lookup_join(
        index_rows.select("page_id", "url", "payload_digest"),
        unique_responses,
        ["payload_digest"],
    )
    return _fetch_records(resolved, path).select(
        "page_id", "record.url", col("record.payload").cast("string").alias("html")
    )


def coalesce_ranges(entries: Iterable[dict]) -> Iterator[list[dict]]:
    """Group index entries so that each group needs a single read. Entries must be sorted by file and offset."""
    group: list[dict] = []
    group_bytes = 0
    for entry in entries:
        gap = entry["offset"] - _end_offset(group[-1]) if group else 0
        if group and (
            entry["file"] != group[0]["file"]
            or gap > MAX_GAP_BYTES
            or group_bytes > MAX_READ_BYTES
        ):
            yield group
            group, group_bytes, gap = [], 0, 0
        group.append(entry)
        group_bytes += max(gap, 0) + entry["length"] + entry["payload_bytes"]
    if group:
        yield group


def _fetch_records(index_rows: DataFrame, path: str) -> DataFrame:
    base_dir = HadoopDirectory(index_rows.sparkSession, path).full_path()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for group in coalesce_ranges(_iter_rows(batches)):
            start = group[0]["offset"]
            with open_file(f"{base_dir}/archives/{group[0]['file']}") as archive:
                buffer = memoryview(
                    archive.read_at(_end_offset(group[-1]) - start, start)
                )
            records = [
                _parse_record(
                    buffer[entry["offset"] - start : _end_offset(entry) - start], entry
                )
                for entry in group
            ]
            yield [entry["page_id"] for entry in group], records

    entries = index_rows.select(
        "page_id", "url", "payload_digest", "payload_bytes", "file", "offset", "length"
    )
    sorted_entries = entries.repartition(
        "file", expr(f"offset div {CHUNK_BYTES}")
    ).sortWithinPartitions("file", "offset")
    return map_batches(
        sorted_entries, read_partition, f"page_id long, record struct<{RECORD_SCHEMA}>"
    )


def _write_archive_file(
    base_dir: str, pages: Iterator[dict], date: str
) -> Iterator[Columns]:
    """Write ``pages`` to one new file until exhausted or ``MAX_FILE_BYTES`` is reached, and yield their index rows."""
    file_name = unique_file_name("pages", ".warc.gz")
    offset = 0
    entries = []
    with new_file(f"{base_dir}/archives/{file_name}") as archive:
        for page in pages:
            if len(entries) == 10_000:
                yield list(zip(*entries))
                entries = []
            record_type, digest = (
                "response" if page["refers_to"] is None else "revisit"
            ), _base32(page["sha1"])
            length = archive.write(
                zlib.compress(
                    _serialize_record(page, record_type, digest, date),
                    GZIP_LEVEL,
                    GZIP_FRAME,
                )
            )
            metadata = (
                page["page_id"],
                page["url"],
                record_type,
                page["refers_to"],
                digest,
                len(page["payload"]),
            )
            entries.append((*metadata, file_name, offset, length))
            offset += length
            if offset >= MAX_FILE_BYTES:
                break
    yield list(zip(*entries))


def _serialize_record(page: dict, record_type: str, digest: str, date: str) -> bytes:
    block = HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode() + (
        page["payload"] if record_type == "response" else b""
    )
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _record_id(page["page_id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        PAGE_ID: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if record_type == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["refers_to"], digest, date)
        fields[REFERS_TO_PAGE_ID] = page["refers_to"]
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return HEADER_TERMINATOR.join(["\r\n".join(lines).encode(), block, b""])


def _parse_record(member: memoryview, entry: dict) -> tuple:
    location = f"{entry['file']} at byte {entry['offset']}"
    try:
        warc_header, http_header, body = zlib.decompress(member, GZIP_FRAME).split(
            HEADER_TERMINATOR, 2
        )
    except (zlib.error, ValueError) as error:
        raise CorruptRecordError(f"no whole record in {location}") from error
    fields = dict(
        line.split(": ", 1) for line in warc_header.decode().split("\r\n")[1:]
    )
    record_type = fields["WARC-Type"]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = (
        body[: int(fields["Content-Length"]) - len(http_header + HEADER_TERMINATOR)]
        if record_type == "response"
        else None
    )
    if (
        digest != entry["payload_digest"]
        or payload is not None
        and digest != _base32(hashlib.sha1(payload).digest())
    ):
        raise CorruptRecordError(f"wrong payload digest in {location}")
    page_id, refers_to = (
        int(fields[name]) if name in fields else None
        for name in (PAGE_ID, REFERS_TO_PAGE_ID)
    )
    return page_id, entry["url"], record_type, refers_to, digest, payload


def _iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 256
) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            yield from batch[start : start + chunk_size].to_pylist()


def _record_id(page_id: int | None, digest: str, date: str) -> str:
    """Build a deterministic record id, so that a revisit can reference its response without a lookup."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{digest}')}>"


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _end_offset(entry: dict) -> int:
    return entry["offset"] + entry["length"]
