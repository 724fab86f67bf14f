"""Test WARC archives: lossless round trips, file rollover, deterministic output and atomic commits."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from reelatlas.llm.queries import CAPTURED_AT, warc_round_trip
from reelatlas.llm.warc import read_warc, write_warc
from reelatlas.llm.warc_files import ArchiveConfig, parse_records, write_ranges
from reelatlas.sources.workspace import Workspace
from tests.llm.corpora import sort_rows, generate_text, read_table_rows
from tests.support import collect_sorted_rows

SCHEMA = "page_id bigint, url string, html string"
OUTPUT_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def expected_records(pages, min_bytes=0):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, other_html in pages
            if (other_html or "") == (html or "") and other_id is not None
        ]
        refers_to = (
            min(matching_ids)
            if page_id is not None
            and len(payload) >= min_bytes
            and min(matching_ids) < page_id
            else None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, (
            "response" if refers_to is None else "revisit"
        ), refers_to


@pytest.fixture(scope="module")
def pages():
    """Synthetic pages, a third with identical content. One body mimics a WARC record and one URL attempts header injection."""
    rows = [
        (n, f"http://example.org/{n}", generate_text(n if n % 3 else 0, 300))
        for n in range(-20, 160)
    ]
    return rows + [
        (500, None, None),
        (501, "", ""),
        (
            502,
            "http://é.example/a b\r\nWARC-Type: revisit",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n😀",
        ),
        (503, "http://example.org/long", generate_text("long", 50_000)),
        (None, "http://example.org/anonymous", rows[2][2]),
        rows[2],
        rows[5],
        (rows[7][0], "http://example.org/twin", "another page under one id"),
    ]


def write(spark, rows, out_dir, partitions=3, **options):
    df = (
        spark.createDataFrame(rows, SCHEMA)
        .repartition(partitions)
        .selectExpr("*", "1 AS range", "2 AS payload")
    )
    return write_warc(
        df, str(out_dir), CAPTURED_AT, max_file_bytes=12_000, min_ranges=8, **options
    )


@pytest.fixture(scope="module")
def archive(spark, pages, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("an archive")
    return archive_dir, write(spark, pages, archive_dir).orderBy("file").collect()


def test_round_trip_preserves_all_pages(spark, pages, archive):
    records_df = read_warc(spark, str(archive[0]))
    assert collect_sorted_rows(records_df, *OUTPUT_COLUMNS) == sort_rows(
        expected_records(pages)
    )
    payloads_by_digest = dict(
        collect_sorted_rows(
            records_df.filter("record_type = 'response'"), "payload_digest", "payload"
        )
    )
    restored = [
        (page_id, payloads_by_digest[digest].decode())
        for page_id, digest in collect_sorted_rows(
            records_df, "page_id", "payload_digest"
        )
    ]
    assert sort_rows(restored) == sort_rows(
        (page_id, html or "") for page_id, _, html in pages
    )


def test_files_are_sorted_size_limited_and_valid(archive):
    archive_dir, manifest = archive
    assert sorted(path.name for path in (archive_dir / "warc").iterdir()) == [
        row.file for row in manifest
    ]
    assert len(manifest) > 8 and all(
        row.bytes <= 12_000 or row.records == 1 for row in manifest
    )

    records = []
    for row in manifest:
        assert (
            hashlib.sha256((archive_dir / "warc" / row.file).read_bytes()).hexdigest()
            == row.sha256
        )
        with gzip.open(archive_dir / "warc" / row.file) as stream:
            records += [headers for headers, _ in parse_records(stream)]
    page_ids = [int(headers["Page-ID"]) for headers in records if "Page-ID" in headers]
    records_by_id = {headers["WARC-Record-ID"]: headers for headers in records}
    assert page_ids == sorted(page_ids) and len(records_by_id) == len(records)
    for revisit in (
        headers for headers in records if headers["WARC-Type"] == "revisit"
    ):
        response = records_by_id[revisit["WARC-Refers-To"]]
        assert (response["WARC-Type"], response["WARC-Payload-Digest"]) == (
            "response",
            revisit["WARC-Payload-Digest"],
        )


def test_output_bytes_are_independent_of_row_order_and_partitioning(
    spark, pages, archive, tmp_path
):
    shuffled = random.Random(0).sample(pages, len(pages))
    assert (
        write(spark, shuffled, tmp_path, partitions=7).orderBy("file").collect()
        == archive[1]
    )


def test_failure_before_manifest_commit_preserves_previous_archive(
    spark, tmp_path, monkeypatch
):
    initial_rows = [
        (1, "a", "tiny"),
        (2, "b", "tiny"),
        (3, "c", "large enough"),
        (4, "d", "large enough"),
    ]
    write(spark, initial_rows, tmp_path, min_revisit_bytes=5)

    def fail_publish(*_):
        raise InterruptedError

    monkeypatch.setattr(Workspace, "publish", fail_publish)
    with pytest.raises(InterruptedError):
        write(spark, [(1, "a", "changed")], tmp_path)
    assert collect_sorted_rows(
        read_warc(spark, str(tmp_path)), *OUTPUT_COLUMNS
    ) == list(expected_records(initial_rows, min_bytes=5))


def test_task_retry_commits_each_file_exactly_once(tmp_path):
    rows = [
        {
            "page_id": n,
            "url": "u",
            "content": b"%d" % n,
            "payload": generate_text(n, 300).encode(),
        }
        for n in range(20)
    ]
    batch = pa.RecordBatch.from_pylist(
        [row | {"original": None, "range": 0} for row in rows]
    )
    config = ArchiveConfig(str(tmp_path), "2025-12-31T00:00:00Z", 4000)

    def interrupted_batches():
        yield batch[:11]
        raise InterruptedError

    with pytest.raises(InterruptedError):
        list(write_ranges(config, interrupted_batches()))
    manifest = pa.Table.from_batches(write_ranges(config, [batch]))
    assert (
        sorted(path.name for path in tmp_path.glob("*.warc.gz"))
        == manifest["file"].to_pylist()
    )
    assert len(manifest) > 4 and sum(manifest["records"].to_pylist()) == 20


def test_rejects_corrupt_record(archive, tmp_path):
    decompressed = gzip.decompress(
        (archive[0] / "warc" / archive[1][0].file).read_bytes()
    )
    # Corrupted on purpose for this test.
    (tmp_path / "damaged.warc").write_bytes(decompressed.replace(b"200 OK", b"404 NO"))
    with (tmp_path / "damaged.warc").open("rb") as stream, pytest.raises(
        OSError, match="damaged"
    ):
        list(parse_records(stream))


def test_round_trip_on_sample_pages(spark, small_dir):
    pages = read_table_rows(small_dir, "pages", "page_id", "url", "html")
    assert collect_sorted_rows(
        warc_round_trip(spark, small_dir), *OUTPUT_COLUMNS
    ) == sort_rows(expected_records(pages))
