"""WARC 1.1 record serialization and task-level file I/O."""

from __future__ import annotations

import base64
import gzip
import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem

from reelatlas.llm.frames import iter_text_slices

MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string(), "sha256": pa.string()}
    | dict.fromkeys(["bytes", "records", "first_page_id", "last_page_id"], pa.int64())
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "file": pa.string(),
        "payload": pa.binary(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_TERMINATOR = b"\r\n\r\n"
_BUFFER_BYTES = 4 << 20


class ArchiveConfig(NamedTuple):
    """The output directory, the record date, and the compressed size at which files roll over."""

    folder: str
    date: str
    max_file_bytes: int


def write_ranges(
    archive: ArchiveConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write sorted pages and yield one manifest row per file. Rows with an ``original`` are revisit markers."""
    rows = (
        row
        for batch in batches
        for part in iter_text_slices(batch["payload"])
        for row in batch[part].to_pylist()
    )
    for range_index, range_rows in groupby(rows, itemgetter("range")):
        shard = _ShardWriter(archive, range_index, 0)
        for page_id, member in _iter_gzip_members(archive.date, range_rows):
            if shard.records and shard.size + len(member) > archive.max_file_bytes:
                yield shard.commit()
                shard = _ShardWriter(archive, range_index, shard.serial + 1)
            shard.add(page_id, member)
        yield shard.commit()


def read_files(
    folder: str, with_payload: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read pages from the files in the given manifest rows, raising on a digest or record count mismatch."""
    fs, path = _resolve_file_system(folder)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        rows, buffered_bytes, n_records = [], 0, 0
        with fs.open_input_stream(
            f"{path}/{entry['file']}", compression=None
        ) as raw, gzip.open(raw) as stream:
            for headers, block in parse_records(stream):
                if headers["WARC-Type"] != "warcinfo":
                    rows.append(
                        _parse_page_record(headers, block, with_payload)
                        | {"file": entry["file"]}
                    )
                    buffered_bytes, n_records = (
                        buffered_bytes + len(block),
                        n_records + 1,
                    )
                if buffered_bytes > _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
        if n_records != entry["records"]:
            raise OSError(
                f"{entry['file']} holds {n_records} of {entry['records']} records"
            )
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers and content block of each record after validating its framing and block digest."""
    while version := stream.readline():
        lines = []
        while line := stream.readline().rstrip(b"\r\n"):
            lines.append(line)
        headers = _parse_header_fields(lines)
        block = stream.read(int(headers["Content-Length"]))
        has_valid_framing = (
            version.startswith(b"WARC/") and stream.read(4) == _HEADER_TERMINATOR
        )
        if not has_valid_framing or headers["WARC-Block-Digest"] != _sha1_digest(block):
            raise OSError(f"record {headers.get('WARC-Record-ID')} is damaged")
        yield headers, block


class _ShardWriter:
    """Writes one WARC file under a temporary name and renames it on commit.

    The final name includes a content digest, so task retries are idempotent and a run with different input never
    changes a file listed in an earlier manifest.
    """

    def __init__(self, archive: ArchiveConfig, range_index: int, serial: int) -> None:
        self.serial = serial
        self.size = 0
        self.records = 0
        self._stem = f"pages-{range_index:05}-{serial:05}"
        self._files, self._folder = _resolve_file_system(archive.folder)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/.{self._stem}.{uuid.uuid4().hex}.open"
        self._stream = self._files.open_output_stream(
            self._draft, compression=None, buffer_size=_BUFFER_BYTES
        )
        self._checksum = hashlib.sha256()
        self._first_id = None
        self._last_id = None
        warcinfo = (
            _fields({"software": "reelatlas", "format": "WARC File Format 1.1"})
            + b"\r\n"
        )
        self._write(
            _serialize_record(
                "warcinfo",
                self._stem,
                archive.date,
                {"Content-Type": "application/warc-fields"},
                warcinfo,
            )
        )

    def add(self, page_id: int | None, member: bytes) -> None:
        self._first_id, self._last_id = (
            self._first_id if self.records else page_id
        ), page_id
        self.records += 1
        self._write(member)

    def commit(self) -> pa.RecordBatch:
        self._stream.close()
        checksum = self._checksum.hexdigest()
        name = f"{self._stem}-{checksum[:16]}.warc.gz"
        self._files.move(self._draft, f"{self._folder}/{name}")
        row = (name, checksum, self.size, self.records, self._first_id, self._last_id)
        return pa.RecordBatch.from_pylist(
            [dict(zip(MANIFEST_SCHEMA.names, row))], MANIFEST_SCHEMA
        )

    def _write(self, member: bytes) -> None:
        self._stream.write(member)
        self._checksum.update(member)
        self.size += len(member)


def _iter_gzip_members(
    date: str, rows: Iterable[dict]
) -> Iterator[tuple[int | None, bytes]]:
    for (page_id, content_hash), group in groupby(
        rows, itemgetter("page_id", "content")
    ):
        original = None
        for occurrence, row in enumerate(group):
            if row["original"]:
                original = row["original"]
                continue
            payload = row["payload"]
            http_headers = {
                "Content-Type": "text/html; charset=utf-8",
                "Content-Length": len(payload),
            }
            block = (
                b"HTTP/1.1 200 OK\r\n"
                + _fields(http_headers)
                + _HEADER_TERMINATOR
                + (b"" if original else payload)
            )
            headers = {
                "WARC-Target-URI": _encode_target_uri(row["url"]),
                "WARC-Payload-Digest": _sha1_digest(payload),
                "Content-Type": "application/http; msgtype=response",
                "Page-ID": page_id,
            }
            if original:
                headers |= {
                    "WARC-Profile": _REVISIT_PROFILE,
                    "WARC-Refers-To": _make_record_id(
                        date, f"{original['page_id']}/{content_hash.hex()}/0"
                    ),
                    "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
                    "WARC-Refers-To-Date": date,
                    "Refers-To-Page-ID": original["page_id"],
                }
            record_key = f"{page_id}/{content_hash.hex()}/{occurrence}"
            yield page_id, _serialize_record(
                "revisit" if original else "response", record_key, date, headers, block
            )


def _serialize_record(
    record_type: str, record_key: str, date: str, headers: dict, block: bytes
) -> bytes:
    """Serialize a record as its own gzip member, so that readers can start at any record."""
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": _make_record_id(date, record_key),
        "WARC-Date": date,
        **headers,
    }
    fields |= {"WARC-Block-Digest": _sha1_digest(block), "Content-Length": len(block)}
    compressor = zlib.compressobj(level=6, wbits=31)
    return (
        compressor.compress(
            b"WARC/1.1\r\n"
            + _fields(fields)
            + _HEADER_TERMINATOR
            + block
            + _HEADER_TERMINATOR
        )
        + compressor.flush()
    )


def _parse_page_record(
    headers: dict[str, str], block: bytes, with_payload: bool
) -> dict:
    http_headers, _, payload = block.partition(_HEADER_TERMINATOR)
    is_response = headers["WARC-Type"] == "response"
    if is_response and headers["WARC-Payload-Digest"] != _sha1_digest(payload):
        raise OSError(f"the payload of record {headers['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "payload_bytes": int(
            _parse_header_fields(http_headers.split(b"\r\n")[1:])["Content-Length"]
        ),
        "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "url": headers["WARC-Target-URI"],
        "payload": payload if with_payload and is_response else None,
    }


def _fields(fields: dict) -> bytes:
    return "\r\n".join(
        f"{name}: {value}" for name, value in fields.items() if value is not None
    ).encode()


def _parse_header_fields(lines: Iterable[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _make_record_id(date: str, record_key: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{record_key}').urn}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
