"""Write pages to WARC 1.1 archives (ISO 28500) and read archives as a table of payload chunks.

A record can far exceed task memory or Spark's row size limit, so the reader streams each payload as rows of
(`record_id`, `chunk_no`, `data`), each with the cumulative payload length and SHA-1. The last row therefore describes
and verifies the entire payload, and multiple tasks can process one record's chunks in parallel. The page and chunk
writers also hash and compress incrementally, without materializing the full record.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import string
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coppice.llm.batches import (
    arrow_schema,
    rows_to_batches,
    map_batches,
    map_rows,
    batches_to_rows,
)
from coppice.llm.files import create_output_dir, open_file, publishing
from coppice.llm.frames import (
    column,
    default_parallelism,
    join_side,
    deduplicate_by_id,
    stored,
)
from coppice.sources.folders import Folder

CHUNK_BYTES = 1 << 16
_RECORD_COLUMNS = (
    "file string, record_no long, record_id string, record_type string, target_uri string, date string, "
    "page_id long, refers_to string, http_status int"
)
CHUNK_COLUMNS = (
    f"{_RECORD_COLUMNS}, header binary, chunk_no long, data binary, bytes_through long, digest_through string, "
    "is_last boolean, digest_ok boolean"
)
# WARC extension header that stores the page ID.
PAGE_ID_FIELD = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATE_FORMAT = "%Y-%m-%dT%H:%M:%SZ"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEADER_BYTES = 1 << 20
_BYTES_PER_TASK = 128 << 20


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    date: datetime | None = None,
    compression_level: int = 3,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
) -> DataFrame:
    """Write one gzip member per page to `.warc.gz` files in a new directory. Return the `records` count per `file`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the lowest ID becomes a response
    record and the others become revisit records. Text is encoded as UTF-8, null payloads are written as empty, and
    missing URLs are replaced with a URN. Rows with a null ID are dropped, and duplicate IDs keep the payload that sorts
    last. Empty input produces no archives. A `_SUCCESS` marker is written on completion.
    """
    timestamp = (date or datetime.now(UTC)).astimezone(UTC).strftime(_DATE_FORMAT)
    page_id = column(id_col).cast("long")
    df = pages_df.select(
        page_id.alias("page_id"),
        F.coalesce(
            F.nullif(column(url_col).cast("string"), F.lit("")),
            F.concat(F.lit("urn:page:"), page_id),
        ),
        F.coalesce(column(payload_col).cast("binary"), F.lit(b"")),
    )
    df = deduplicate_by_id(df.toDF("page_id", "url", "payload"), "page_id", "payload")
    with_revisits_df = df.join(
        join_side(_find_revisits(df, min_revisit_bytes)), "page_id", "left"
    )

    def build_records(batches):
        for batch in batches:
            metadata_rows = batches_to_rows(
                [batch.select(["page_id", "url", "original_id", "original_url"])]
            )
            for metadata, payload in zip(metadata_rows, batch["payload"]):
                yield _build_page_record(
                    *metadata, memoryview(payload.as_buffer()), timestamp
                )

    return _write_files(with_revisits_df, build_records, path, compression_level)


def write_chunks(
    chunks_df: DataFrame, path: str, compression_level: int = 3
) -> DataFrame:
    """Write the records of a (possibly filtered) chunk table byte for byte, using the `write_archives` file layout.

    Records are streamed, so they can be any size. The write fails on missing chunks or a digest mismatch.
    """

    def iter_record_parts(rows):
        digest = hashlib.sha1()
        for file, record_no, header, data, expected_digest in rows:
            digest.update(data)
            yield from (header or b"", data)
        if _base32(digest) != expected_digest:
            raise ValueError(
                f"Chunks of record {record_no} of {file} are missing or altered."
            )
        yield b"\r\n\r\n"

    def build_records(batches):
        return (
            iter_record_parts(rows)
            for _, rows in groupby(batches_to_rows(batches), itemgetter(0, 1))
        )

    sorted_df = chunks_df.repartition("file", "record_no").sortWithinPartitions(
        "file", "record_no", "chunk_no"
    )
    parts_df = sorted_df.selectExpr(
        "file",
        "record_no",
        "header",
        "data",
        "if(is_last, digest_through, NULL) AS digest",
    )
    return _write_files(parts_df, build_records, path, compression_level)


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the payloads of all `.warc` and `.warc.gz` files under `path` in chunks of at most `chunk_bytes`.

    Each row contains the record's main header fields, a zero-based `chunk_no`, `data`, and the cumulative payload
    length and base32 SHA-1 (`bytes_through`, `digest_through`). Chunk 0 also contains the raw WARC and HTTP `header`.
    An empty payload produces one empty chunk. On the `is_last` row, `digest_ok` indicates whether the payload matches
    its declared SHA-1; it is null for revisits or if none is declared. Truncated or malformed files raise an error.
    """
    if chunk_bytes < 1:
        raise ValueError("Chunks must hold at least one byte.")
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    files_df = reader.load(path).select("path", "length")
    num_files, total_bytes = files_df.agg(F.count("*"), F.sum("length")).first()
    num_partitions = max(
        min(
            max(
                math.ceil((total_bytes or 0) / _BYTES_PER_TASK),
                2 * default_parallelism(files_df),
            ),
            num_files,
        ),
        1,
    )

    def read_partition(paths):
        for (uri,) in paths:
            with io.BufferedReader(open_file(uri), 1 << 20) as file:
                stream = (
                    gzip.GzipFile(fileobj=file)
                    if file.peek(2).startswith(_GZIP_MAGIC)
                    else file
                )
                try:
                    yield from (
                        (uri, *chunk) for chunk in stream_chunks(stream, chunk_bytes)
                    )
                except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                    raise ValueError(
                        f"{uri} is not a whole WARC file: {error}"
                    ) from error

    return map_rows(
        files_df.select("path").repartitionByRange(num_partitions, "path"),
        read_partition,
        CHUNK_COLUMNS,
    )


def resolve_records(chunks_df: DataFrame) -> DataFrame:
    """Return one row per record, with `payload_bytes`, `payload_digest` and `digest_ok` taken from its last chunk.

    Revisit records inherit these values from the referenced response, whose page ID is `original_page_id`. The values
    are null if that response is not in `chunks_df`.
    """
    payload_stats = F.expr(
        "struct(bytes_through AS payload_bytes, digest_through AS payload_digest, digest_ok)"
    )
    record_cols = arrow_schema(_RECORD_COLUMNS).names
    records_df = stored(
        chunks_df.filter("is_last").select(*record_cols, payload_stats.alias("own"))
    )
    responses_by_id = records_df.filter("record_type = 'response'").groupBy(
        F.col("record_id").alias("refers_to")
    )
    originals_df = stored(
        responses_by_id.agg(F.min(F.struct("page_id", "own")).alias("original"))
    )

    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.filter(is_revisit).join(originals_df, "refers_to", "left")
    revisits_df = revisits_df.select(
        *record_cols,
        "original.own.*",
        F.col("original.page_id").alias("original_page_id"),
    )
    return (
        records_df.filter(~is_revisit)
        .select(*record_cols, "own.*")
        .unionByName(revisits_df, allowMissingColumns=True)
    )


def stream_chunks(stream: BinaryIO, chunk_bytes: int = CHUNK_BYTES) -> Iterator[tuple]:
    """Parse an uncompressed WARC stream and yield chunk rows without the `file` column."""
    for record_no in count():
        while (version := stream.readline(_MAX_HEADER_BYTES)) in (b"\r\n", b"\n"):
            pass
        if not version:
            return
        fields, header = _read_header_fields(stream, _MAX_HEADER_BYTES)
        if (
            not version.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"record {record_no} has no version or length")
        remaining = int(fields["content-length"])
        record_type = fields.get("warc-type")
        status = None
        if fields.get("content-type", "").startswith("application/http"):
            _, http_header = _read_header_fields(
                stream, min(remaining, _MAX_HEADER_BYTES)
            )
            header = header + http_header
            remaining = remaining - len(http_header)
            code = http_header.partition(b" ")[2][:3]
            status = (
                int(code)
                if http_header.startswith(b"HTTP/") and code.isdigit()
                else None
            )

        page_id = fields.get(PAGE_ID_FIELD.lower())
        record = (
            record_no,
            fields.get("warc-record-id"),
            record_type,
            fields.get("warc-target-uri"),
            fields.get("warc-date"),
        )
        record += (
            int(page_id) if page_id else None,
            fields.get("warc-refers-to"),
            status,
        )
        algorithm, _, expected_digest = (
            fields.get("warc-payload-digest", "").upper().partition(":")
        )
        expected_digest = (
            expected_digest
            if algorithm == "SHA1" and record_type != "revisit"
            else None
        )
        for chunk in _payload_chunks(stream, remaining, chunk_bytes, expected_digest):
            yield *record, None if chunk[0] else version + header, *chunk


def _payload_chunks(
    stream: BinaryIO, size: int, chunk_bytes: int, expected_digest: str | None
) -> Iterator[tuple]:
    digest = hashlib.sha1()
    for chunk_no, start in enumerate(range(0, max(size, 1), chunk_bytes)):
        end = min(start + chunk_bytes, size)
        data = stream.read(end - start)
        if len(data) < end - start:
            raise EOFError("it ends inside a record")
        digest.update(data)
        running_digest = _base32(digest)
        digest_ok = (
            expected_digest in (running_digest, digest.hexdigest().upper())
            if expected_digest and end == size
            else None
        )
        yield chunk_no, data, end, running_digest, end == size, digest_ok


def _read_header_fields(
    stream: BinaryIO, max_bytes: int
) -> tuple[dict[str, str], bytes]:
    """Read headers through the first blank line. Return the fields keyed by lowercase name, and the raw bytes."""
    fields, name, raw_header = {}, "", bytearray()
    while line := stream.readline(max_bytes - len(raw_header)):
        raw_header += line
        text = line.decode(errors="replace")
        if text.isspace():
            break
        if text[0] in " \t":
            fields[name] = f"{fields.get(name, '')} {text.strip()}".strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            fields[name] = value.strip()
    return fields, bytes(raw_header)


def _write_files(
    df: DataFrame,
    build_records: Callable[[Iterator[pa.RecordBatch]], Iterator[Iterable[bytes]]],
    path: str,
    level: int,
) -> DataFrame:
    """Write one WARC file per non-empty partition. `build_records` yields each record as an iterable of byte strings."""
    uri = create_output_dir(df.sparkSession, path)
    schema_ddl = "file string, records long"
    schema = arrow_schema(schema_ddl)
    timestamp = datetime.now(UTC).strftime(_DATE_FORMAT)

    def write_partition(batches):
        records = build_records(batches)
        if (first_record := next(records, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        with publishing(f"{uri}/{file_name}") as file:
            for record_no, record in enumerate(
                chain([_build_info_record(file_name, timestamp), first_record], records)
            ):
                _write_gzip_member(file, record, level)
        yield from rows_to_batches([(file_name, record_no)], schema)

    manifest_df = stored(map_batches(df, write_partition, schema_ddl))
    Folder(df.sparkSession, uri).write_note("_SUCCESS", "")
    return manifest_df


def _find_revisits(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return `page_id`, `original_id` and `original_url` for duplicate pages. Shuffles digests instead of payloads."""
    eligible_df = pages_df.filter(F.length("payload") >= min_bytes)
    digests_df = stored(
        eligible_df.select(
            "page_id", "url", F.unhex(F.sha2("payload", 256)).alias("digest")
        )
    )
    groups_df = digests_df.groupBy("digest").agg(
        F.min(F.struct("page_id", "url")).alias("first"), F.count("*").alias("n")
    )
    duplicates_df = digests_df.join(stored(groups_df.filter("n > 1")), "digest").filter(
        "page_id != first.page_id"
    )
    return duplicates_df.selectExpr(
        "page_id", "first.page_id AS original_id", "first.url AS original_url"
    )


def _build_page_record(
    page_id: int,
    url: str,
    original_id: int | None,
    original_url: str | None,
    payload: memoryview,
    timestamp: str,
) -> Iterator[bytes]:
    chunks = [
        payload[start : start + CHUNK_BYTES]
        for start in range(0, len(payload), CHUNK_BYTES)
    ]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(timestamp, page_id, url),
        "WARC-Date": timestamp,
        "WARC-Target-URI": _header_uri(url),
        PAGE_ID_FIELD: page_id,
        "WARC-Payload-Digest": _labelled_digest(chunks),
        "Content-Type": "application/http; msgtype=response",
    }
    if original_id is None:
        return _serialize_record(fields, [http_header.encode(), *chunks])
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(timestamp, original_id, original_url),
        "WARC-Refers-To-Target-URI": _header_uri(original_url),
        "WARC-Refers-To-Date": timestamp,
    }
    return _serialize_record(fields, [http_header.encode()])


def _build_info_record(file_name: str, timestamp: str) -> Iterator[bytes]:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(timestamp, file_name),
        "WARC-Date": timestamp,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, [b"software: coppice\r\nformat: WARC File Format 1.1\r\n"]
    )


def _serialize_record(fields: dict, block: list) -> Iterator[bytes]:
    fields = fields | {
        "WARC-Block-Digest": _labelled_digest(block),
        "Content-Length": sum(map(len, block)),
    }
    yield "".join(
        [
            "WARC/1.1\r\n",
            *(f"{name}: {value}\r\n" for name, value in fields.items()),
            "\r\n",
        ]
    ).encode()
    yield from block
    yield b"\r\n\r\n"


def _write_gzip_member(file: BinaryIO, parts: Iterable[bytes], level: int) -> None:
    compressor = zlib.compressobj(level, wbits=zlib.MAX_WBITS | 16)
    for part in parts:
        if compressed := compressor.compress(part):
            file.write(compressed)
    file.write(compressor.flush())


def _record_id(*key_parts) -> str:
    """Build a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _header_uri(url: str) -> str:
    return quote(url, safe=string.punctuation)


def _labelled_digest(chunks: Iterable[bytes]) -> str:
    digest = hashlib.sha1()
    for chunk in chunks:
        digest.update(chunk)
    return f"sha1:{_base32(digest)}"


def _base32(digest) -> str:
    return base64.b32encode(digest.digest()).decode()
