"""Write web pages to WARC archives, deduplicating payloads with revisit records."""

from __future__ import annotations

import gzip
import posixpath
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.llm.addresses import ADDRESS_COLUMNS, AddressedTable, VerdictStore
from markledger.llm.files import resolve_uri
from markledger.llm.staging import stage
from markledger.llm.warc.records import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    serialize,
    sha1_base32,
)
from markledger.llm.workers import prepare_workers, iter_chunk_slices
from markledger.relational import lookup
from markledger.storage import qualified_uri

INDEX_NAME = "index"

_INDEX_SCHEMA = "path string, records long, bytes long"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Non-alphanumeric characters that do not need percent-encoding in a URI.
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_COMPRESSION_LEVEL = 4


def _make_record_id(page_id: int | None, payload_digest: str) -> str:
    """Build a deterministic id that is stable across retries and derivable by revisit records."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{payload_digest}').urn}>"


def _serialize_page(
    page_id: int | None, url: str | None, payload: bytes, holder: int | None, date: str
) -> bytes:
    digest = sha1_base32(payload)
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
        PAGE_ID: page_id,
    }
    http_header = _HTTP_HEADER % len(payload)
    if holder is None:
        return serialize(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
        "WARC-Refers-To": _make_record_id(holder, digest),
        REFERS_TO_PAGE_ID: holder,
    }
    return serialize(fields | revisit_fields, http_header)


def _write_until_limit(
    file: pa.NativeFile, records: Iterator[bytes], limit: int
) -> dict[str, int]:
    count = size = 0
    with file:
        while size < limit and (record := next(records, None)):
            file.write(record)
            count, size = count + 1, size + len(record)
    return {"records": count, "bytes": size}


def _write_files(
    records: Iterator[bytes], folder: str, suffix: str, limit: int
) -> Iterator[dict]:
    """Write records to rolling files, renaming each to its unique final name once complete."""
    filesystem, directory = resolve_uri(folder)
    filesystem.create_dir(directory)
    for first_record in records:
        name = uuid.uuid4().hex + suffix
        temp_path = posixpath.join(directory, f".{name}.open")
        file = filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        )
        try:
            file_stats = _write_until_limit(file, chain([first_record], records), limit)
        except Exception:
            filesystem.delete_file(temp_path)
            raise
        filesystem.move(temp_path, posixpath.join(directory, name))
        yield {"path": f"{folder}/{name}", **file_stats}


def _payload_column() -> Column:
    return F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")


def _find_revisit_targets(pages: AddressedTable, min_bytes: int) -> VerdictStore:
    """Map each duplicate page to the id of the page it revisits. Only digests are shuffled."""
    # Deduplicate on SHA-256, because the SHA-1 stored in WARC records is open to collision attacks.
    content_hash = F.when(
        F.octet_length(_payload_column()) >= min_bytes,
        F.unhex(F.sha2(_payload_column(), 256)),
    )
    digests = stage(
        pages.select(F.col("page_id").cast("long"), content_hash.alias("content")),
        "pages",
    )
    candidates = digests.dropna(subset="content")
    duplicate_groups = (
        candidates.groupBy("content")
        .agg(F.max("page_id").alias("holder"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    duplicates = lookup(candidates, duplicate_groups, ["content"], "inner")
    return VerdictStore.post(
        duplicates.filter("page_id IS DISTINCT FROM holder"), F.col("holder")
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    revisit_min_bytes: int = 0,
    compress: bool = True,
    file_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the file index.

    Identical payloads of at least ``revisit_min_bytes`` are deduplicated: every row with the
    largest page id is written as a response, and the rest as revisit records. Null html becomes an
    empty payload, a null id is omitted from the record, and a missing URL becomes ``about:blank``.
    Long pages are not truncated, extra columns are ignored, and empty input produces no archives.
    Each page is written by the task that reads it, so payloads are never shuffled.

    The index is a Parquet table in ``folder`` and must not already exist. It lists each file's
    ``path``, ``records`` and ``bytes``. Because Spark commits it, it covers exactly one attempt of
    each task. Read only the files it lists, since a lost executor may leave orphaned files.
    """
    if file_bytes < 1:
        raise ValueError("file_bytes must be at least 1")
    spark = pages.sparkSession
    prepare_workers(spark)
    uri = qualified_uri(spark, folder)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    addressed_pages = AddressedTable.of(pages.select("page_id", "url", "html"))
    revisit_targets = _find_revisit_targets(addressed_pages, revisit_min_bytes)

    def with_revisit_targets(chunk: pa.RecordBatch) -> list[dict]:
        target_ids = revisit_targets.fetch(chunk["block"], chunk["place"])
        return (
            chunk.drop_columns(list(ADDRESS_COLUMNS))
            .append_column("holder", target_ids)
            .to_pylist()
        )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["payload"])
        )
        records = (
            _serialize_page(**page, date=date)
            for chunk in chunks
            for page in with_revisit_targets(chunk)
        )
        if compress:
            records = (
                gzip.compress(record, _COMPRESSION_LEVEL, mtime=0) for record in records
            )
        for index_row in _write_files(
            records, uri, ".warc.gz" if compress else ".warc", file_bytes
        ):
            yield pa.RecordBatch.from_pylist([index_row])

    index_path = f"{folder}/{INDEX_NAME}"
    payloads = addressed_pages.select(
        F.col("page_id").cast("long"), "url", _payload_column()
    )
    payloads.mapInArrow(write_partition, _INDEX_SCHEMA).write.parquet(index_path)
    return spark.read.schema(_INDEX_SCHEMA).parquet(index_path)
