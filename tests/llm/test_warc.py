"""Test WARC I/O with round trips and synthetic records, both hand-written and deliberately corrupted."""

import base64
import gzip
import hashlib
import tracemalloc
from datetime import UTC, datetime
from itertools import groupby

import pytest
from pyspark.errors import PythonException

from coppice.llm import frames
from coppice.llm.queries import archived_pages
from coppice.llm.warc import (
    read_chunks,
    resolve_records,
    stream_chunks,
    write_archives,
    write_chunks,
)
from coppice.runtime import create_local_df
from tests.llm.helpers import (
    LONG_TEXT,
    collect_by_key,
    read_table_rows,
    with_conflicting_columns,
)

PAGES = [
    (5, "http://a.org/é b\r\nWARC-Type: forged", "same"),
    (3, None, "same"),
    (9, "http://a.org/9", "same"),
    (9, "http://a.org/9", "same"),
    (1, "http://a.org/1", None),
    (2, "", ""),
    (4, "http://a.org/4", "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"),
    (6, "http://a.org/6", LONG_TEXT),
    (None, "http://a.org/none", "no id"),
]


def sha1(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def make_resource_record(payload, extra_headers=""):
    header = f"WARC/1.0\r\nWARC-Type: resource\r\n{extra_headers}Content-Length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


@pytest.mark.parametrize(
    "least, revisits", [(0, {2: 1, 5: 3, 9: 3}), (4, {5: 3, 9: 3}), (5, {})]
)
def test_writes_duplicate_payloads_as_revisit_records(
    spark, tmp_path, monkeypatch, least, revisits
):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 1000 * least)
    write_archives(make_pages_df(spark, PAGES), str(tmp_path), least)
    records = collect_by_key(
        resolve_records(read_chunks(spark, str(tmp_path))).filter(
            "page_id IS NOT NULL"
        ),
        "page_id",
    )
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES if page_id}
    assert {
        key: (row.payload_bytes, row.payload_digest, row.digest_ok)
        for key, row in records.items()
    } == {key: (len(payload), sha1(payload), True) for key, payload in payloads.items()}
    assert {
        key: row.original_page_id
        for key, row in records.items()
        if row.record_type != "response"
    } == revisits


def test_chunks_reassemble_payload_and_include_running_digest(spark, tmp_path):
    output_dir = tmp_path / "a 100% odd name"
    manifest_df = write_archives(
        make_pages_df(spark, PAGES[6:]),
        str(output_dir),
        date=datetime(2025, 6, 1, tzinfo=UTC),
    )
    assert sum(row.records for row in manifest_df.collect()) == 2
    for row in manifest_df.collect():
        assert gzip.decompress((output_dir / row.file).read_bytes()).startswith(
            b"WARC/1.1\r\n"
        )
    chunks = (
        read_chunks(spark, str(output_dir), 10_000)
        .filter("http_status = 200")
        .sort("page_id", "chunk_no")
        .collect()
    )
    for (_, record_chunks), (_, url, html) in zip(
        groupby(chunks, lambda chunk: chunk.record_id), PAGES[6:8], strict=True
    ):
        payload = b""
        for chunk_no, chunk in enumerate(record_chunks):
            payload += chunk.data
            assert (chunk.chunk_no, chunk.bytes_through, chunk.digest_through) == (
                chunk_no,
                len(payload),
                sha1(payload),
            )
            assert len(chunk.data) <= 10_000 and chunk.is_last == (
                payload == html.encode()
            )
        assert (payload, chunk.target_uri, chunk.date) == (
            html.encode(),
            url,
            "2025-06-01T00:00:00Z",
        )


def test_streams_large_record_with_bounded_memory(tmp_path):
    (tmp_path / "huge").write_bytes(
        gzip.compress(make_resource_record(bytes(64 << 20)), 1)
    )
    tracemalloc.start()
    with gzip.open(tmp_path / "huge") as stream:
        n_chunks = sum(1 for _ in stream_chunks(stream))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert n_chunks == 1024 and peak < 2 << 20


def test_validates_digests_of_third_party_records(spark, tmp_path):
    digests = hashlib.sha1(b"x").hexdigest(), sha1(b"y")
    headers = [f"warc-payload-digest:\r\n sha1:{digest}\r\n" for digest in digests]
    (tmp_path / "plain.warc").write_bytes(
        b"".join(make_resource_record(b"x", header) for header in [*headers, ""])
    )
    chunks = read_chunks(spark, str(tmp_path)).sort("record_no").collect()
    assert [chunk.digest_ok for chunk in chunks] == [True, False, None]


def test_filtered_chunks_round_trip_byte_for_byte(spark, tmp_path):
    records = [
        make_resource_record(b"dropped"),
        make_resource_record(LONG_TEXT.encode(), "X-Note: kept\r\n"),
        make_resource_record(b""),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    chunks = read_chunks(spark, str(tmp_path / "plain.warc"), 1000).filter(
        "record_no > 0"
    )
    write_chunks(chunks.repartition(5), str(tmp_path / "kept"))
    written = b"".join(
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "kept").glob("*.warc.gz")
    )
    assert [written.count(record) for record in records] == [0, 1, 1]
    with pytest.raises(PythonException, match="record 1 .* missing or altered"):
        write_chunks(chunks.filter("chunk_no != 7"), str(tmp_path / "holed"))


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(make_resource_record(b"a payload")[:-8])
    with pytest.raises(PythonException, match="cut.warc is not a whole WARC file"):
        read_chunks(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records_and_overwrite_raises(spark, tmp_path):
    assert write_archives(make_pages_df(spark, []), str(tmp_path)).collect() == []
    assert resolve_records(read_chunks(spark, str(tmp_path))).collect() == []
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, PAGES), str(tmp_path))


def test_query_reports_every_page(spark, small_dir):
    first_id_by_payload, expected = {}, []
    for page in sorted(
        read_table_rows(small_dir, "pages"), key=lambda page: page["page_id"]
    ):
        payload = (page["html"] or "").encode()
        page_id = page["page_id"]
        original_id = first_id_by_payload.setdefault(payload, page_id)
        dedup_fields = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        expected.append((page_id, len(payload), sha1(payload), *dedup_fields))
    assert sorted(archived_pages(spark, small_dir).collect()) == expected
