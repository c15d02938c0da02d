"""Write pages to WARC 1.1 archives with payload deduplication, and read archives back.

Each record is a separate gzip member, so it can be fetched by offset. Tasks access files through PyArrow file systems.
Each task writes uniquely named files and reports them only once they are complete, so the returned list of archives
never includes a file from a failed task attempt.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from careops.functions import literal
from careops.llm.frames import store, store_and_aggregate
from careops.operators.joins import salted_join
from careops.operators.shaping import project, summarize
from careops.sources.files import Folder

ARCHIVE_BYTES = 128 << 20
UNKNOWN_TIME = datetime(1970, 1, 1)
UNKNOWN_URL = "about:blank"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HEADER_SEPARATOR = b"\r\n\r\n"
_READ_BYTES = 16 << 10
_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = "archive string, offset long, record_type string, url string, headers map<string, string>, payload binary"


class WarcRecord(NamedTuple):
    """A WARC record and its position in an archive. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def payload_digest(sha1: bytes) -> str:
    """Format a SHA-1 digest as a ``WARC-Payload-Digest`` header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _encode_target_uri(url: str | None) -> str:
    return re.sub(r"[^\x21-\x7E]+", lambda match: quote(match[0]), url or UNKNOWN_URL)


def _record_id(capture: dict, sha1: bytes) -> str:
    name = f"{capture['page_id']} {capture['date']} {capture['url']} {sha1.hex()}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _encode_record(
    capture: dict, original: dict | None, sha1: bytes, size: int, payload: bytes | None
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block += payload or b""
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, sha1),
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _encode_target_uri(capture["url"]),
        "WARC-Payload-Digest": payload_digest(sha1),
        "Page-ID": capture["page_id"],
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, sha1),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": original["date"],
            "Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return gzip.compress(
        b"".join(
            [
                b"WARC/1.1",
                header_text.encode(),
                _HEADER_SEPARATOR,
                block,
                _HEADER_SEPARATOR,
            ]
        ),
        3,
        mtime=0,
    )


def arrow_uri(location: str) -> str:
    """Convert a Hadoop URI to a PyArrow URI, mapping the ``s3a`` and ``s3n`` schemes to ``s3``."""
    return re.sub("^s3[an]://", "s3://", location)


def _write(
    batches: Iterator[pa.RecordBatch], folder: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_system, root = FileSystem.from_uri(arrow_uri(folder))
    members = (
        _encode_record(**row.as_py())
        for batch in batches
        for row in batch.to_struct_array()
    )
    for first_member in members:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        record_count = 0
        file_system.create_dir(root)
        with file_system.open_output_stream(
            f"{root}/{file_name}", compression=None, buffer_size=1 << 20
        ) as archive:
            for member in chain([first_member], members):
                archive.write(member)
                record_count += 1
                if archive.tell() >= archive_bytes:
                    break
            size = archive.tell()
        yield pa.record_batch(
            {
                "archive": [f"{folder}/{file_name}"],
                "records": [record_count],
                "bytes": [size],
            }
        )


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | str = UNKNOWN_TIME,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row and return the ``archive``, ``records`` and ``bytes`` of each new file.

    Among rows with the same payload, the one with the smallest ``page_id`` is written as a response and the rest as
    revisits that refer to it. Null IDs sort last, and ties are broken by time and URL. Rows that match on all of these
    are treated as the same capture, written once per row. Null HTML defaults to an empty payload, a null URL to
    ``about:blank`` and a null time to the Unix epoch. Characters that are invalid in a header are percent-encoded.
    Each page is written as a single record and is never split or truncated.

    Args:
        pages: DataFrame with ``page_id``, ``url`` and ``html`` columns.
        folder: Output directory to add the archives to. Must be accessible from all executors.
        captured_at: UTC timestamp for all captures, or the name of a column with per-row timestamps.
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller payloads are always stored in full.
        archive_bytes: File size at which the writer rolls over to a new archive.
    """
    time_expr = (
        literal(captured_at)
        if isinstance(captured_at, datetime)
        else f"`{captured_at}`"
    )
    date_expr = f"""date_format(coalesce({time_expr}, {literal(UNKNOWN_TIME)}), "yyyy-MM-dd'T'HH:mm:ss'Z'")"""
    payload_expr = "CAST(coalesce(html, '') AS BINARY)"
    captures = project(
        pages,
        capture=f"struct(page_id IS NULL AS unnamed, page_id, {date_expr} AS date, url)",
        sha1=f"unhex(sha1({payload_expr}))",
        size=f"length({payload_expr})",
        payload=payload_expr,
    )
    payloads = summarize(
        captures.filter(f"size >= {min_revisit_bytes}"),
        "sha1",
        first="min(capture)",
        _rows="count(*)",
    )
    duplicates = store(payloads.filter("_rows > 1"))
    records = project(
        salted_join(
            captures, duplicates.drop("_rows"), "sha1", "left", sizes=duplicates
        ),
        "capture sha1 size",
        original="if(first != capture, first, NULL)",
        payload="if(first != capture, NULL, payload)",
    )
    write_partition = partial(
        _write,
        folder=Folder(pages.sparkSession, folder).uri(),
        archive_bytes=archive_bytes,
    )
    written_files = records.mapInArrow(
        write_partition, "archive string, records long, bytes long"
    )
    archives, metrics = store_and_aggregate(written_files, files="count(*)")
    return archives.repartition(max(metrics["files"], 1))


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, buffer = 0, b""
    while buffer := buffer or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not (buffer := buffer or stream.read(_READ_BYTES)):
                raise ValueError(f"The record at offset {offset} is cut short")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = decompressor.unused_data
        yield offset, length, b"".join(chunks)
        offset += length


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    header_bytes, _, body = message.partition(_HEADER_SEPARATOR)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def parse_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records in an archive stream. A corrupt record raises ``ValueError`` rather than being skipped."""
    for offset, length, content in _iter_gzip_members(stream):
        headers, body = _parse_headers(content)
        size = int(headers.get("content-length", 0))
        if not content.startswith(b"WARC/") or body[size:] != _HEADER_SEPARATOR:
            raise ValueError(
                f"The gzip member at offset {offset} is not one WARC record"
            )
        is_http = headers.get("content-type", "").startswith("application/http")
        http_headers, payload = (
            _parse_headers(body[:size]) if is_http else ({}, body[:size])
        )
        expected_digest = headers.get("warc-payload-digest", "")
        can_verify = headers.get(
            "warc-type"
        ) == "response" and expected_digest.startswith("sha1:")
        if can_verify and expected_digest != payload_digest(
            hashlib.sha1(payload).digest()
        ):
            raise ValueError(
                f"The payload at offset {offset} does not match its digest"
            )
        yield WarcRecord(offset, length, headers, http_headers, payload)


def scan_archive(archive: str) -> Iterator[WarcRecord]:
    """Yield the records in the archive at the given URI."""
    file_system, path = FileSystem.from_uri(arrow_uri(archive))
    with file_system.open_input_stream(
        path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield from parse_records(stream)


def _fetch_record(archive: str, offset: int, length: int) -> WarcRecord:
    file_system, path = FileSystem.from_uri(arrow_uri(archive))
    with file_system.open_input_file(path) as file:
        return next(parse_records(io.BytesIO(file.read_at(length, offset))))._replace(
            offset=offset
        )


def _to_batches(records: Iterator[tuple[str, WarcRecord]]) -> Iterator[pa.RecordBatch]:
    field_types = [
        pa.string(),
        pa.int64(),
        pa.string(),
        pa.string(),
        pa.map_(pa.string(), pa.string()),
        pa.binary(),
    ]
    row_type = pa.struct(
        zip(
            ["archive", "offset", "record_type", "url", "headers", "payload"],
            field_types,
            strict=True,
        )
    )
    rows, size = [], 0
    for archive, (offset, length, headers, _, payload) in records:
        rows.append(
            (
                archive,
                offset,
                headers.get("warc-type"),
                headers.get("warc-target-uri"),
                headers,
                payload,
            )
        )
        if (size := size + length + len(payload)) >= _BATCH_BYTES:
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
            rows, size = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def read_archives(archives: DataFrame) -> DataFrame:
    """Read every record as ``archive``, ``offset``, ``record_type``, ``url``, ``headers`` and ``payload``."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uris = (uri for batch in batches for uri in batch["archive"].to_pylist())
        return _to_batches(
            (uri, record) for uri in uris for record in scan_archive(uri)
        )

    return archives.select("archive").mapInArrow(read_partition, _RECORD_SCHEMA)


def fetch_records(entries: DataFrame) -> DataFrame:
    """Like :func:`read_archives`, but read only the record at each entry's ``archive``, ``offset`` and ``length``."""

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        locations = (location for batch in batches for location in batch.to_pylist())
        return _to_batches(
            (location["archive"], _fetch_record(**location)) for location in locations
        )

    return entries.select("archive", "offset", "length").mapInArrow(
        fetch_partition, _RECORD_SCHEMA
    )
