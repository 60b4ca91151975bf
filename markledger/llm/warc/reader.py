"""Read WARC archives, including corrupt ones, into a DataFrame."""

from __future__ import annotations

import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from markledger.llm.files import resolve_uri
from markledger.llm.staging import stage
from markledger.llm.warc.records import PAGE_ID, REFERS_TO_PAGE_ID, Record, sha1_base32
from markledger.llm.warc.salvage import salvage
from markledger.llm.workers import CHUNK_BYTES, prepare_workers
from markledger.relational import lookup

ENTRY_SCHEMA = """
    path string, start long, end long, problem string, doubt string,
    record_type string, record_id string, target_uri string, page_id long, refers_to long,
    payload_bytes long, payload_digest string,
    fields map<string, string>, http_header binary, payload binary"""

_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*([0-9]{1,18})\s*$", re.I | re.M
)
# Estimated size of a row excluding its fields and payload, used to size output batches.
_ROW_OVERHEAD_BYTES = 1024


def _parse_long(text: str | None) -> int | None:
    number = int(text) if text and re.fullmatch(r"-?[0-9]{1,19}", text) else None
    return number if number is not None and -(2**63) <= number < 2**63 else None


def _record_to_row(record: Record) -> dict:
    fields, (http_header, payload) = record.fields, record.http_parts()
    if fields["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
        size = int(length_match[1]) if length_match else None
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
        payload = None
    else:
        size, digest = len(payload), sha1_base32(payload)
    return {
        "doubt": record.doubt,
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "target_uri": fields.get("warc-target-uri"),
        "page_id": _parse_long(fields.get(PAGE_ID.lower())),
        "refers_to": _parse_long(fields.get(REFERS_TO_PAGE_ID.lower())),
        "payload_bytes": size,
        "payload_digest": digest,
        "fields": fields,
        "http_header": http_header,
        "payload": payload,
    }


def _rows(uri: str) -> Iterator[dict]:
    filesystem, path = resolve_uri(uri)
    with filesystem.open_input_file(path) as file:
        for start, end, record, problem in salvage(
            io.BufferedReader(file, 1 << 20), file.size()
        ):
            base_row = {"path": uri, "start": start, "end": end, "problem": problem}
            yield base_row | _record_to_row(record) if record else base_row


def list_archives(spark: SparkSession, location: str) -> DataFrame:
    """Return the ``path`` of each ``.warc`` and ``.warc.gz`` file in a directory or matching a glob."""
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    return reader.load(location).select(F.col("_metadata.file_path").alias("path"))


def read_archives(archives: DataFrame) -> DataFrame:
    """Read the files at the ``path`` URIs into one ``ENTRY_SCHEMA`` row per record or gap.

    ``start`` and ``end`` are byte offsets in the file. Records have a null ``problem``. A gap is a
    byte range that failed validation and was skipped to reach the next valid record; it has only a
    location and a ``problem``. A revisit has no ``payload`` but carries the size and digest of the
    payload it refers to. ``doubt`` explains why a record adjacent to corrupt data may not be
    genuine, and is null otherwise.

    Each file is streamed by a single task, one record at a time. A file that cannot be opened
    raises an error instead of producing a gap, since a retry may succeed.
    """
    spark = archives.sparkSession
    prepare_workers(spark)
    schema = StructType.fromDDL(ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            for row in _rows(uri):
                rows.append(row)
                parts = (row.get("payload") or b"", *row.get("fields", {}).values())
                buffered_bytes += _ROW_OVERHEAD_BYTES + sum(map(len, parts))
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                    rows, buffered_bytes = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    # Set the partition count explicitly: Spark would size tasks by the tiny file list, not the work.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        archives.select("path")
        .dropna()
        .repartition(num_partitions)
        .mapInArrow(read_partition, schema)
    )


def restore_pages(entries: DataFrame, with_doubtful: bool = False) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and ``restored`` for each response and revisit.

    A revisit gets its payload from the response it refers to, joined on record id. If that response
    was lost in a gap or is in a file that was not read, the payload is null and ``restored`` is
    false, which identifies pages lost indirectly to a gap. Other record types are dropped, as are
    records with a ``doubt`` unless ``with_doubtful`` is set.
    """
    if not with_doubtful:
        entries = entries.filter("doubt IS NULL")
    pages_df = entries.filter(F.col("record_type").isin("response", "revisit")).select(
        "page_id",
        F.col("target_uri").alias("url"),
        "payload",
        "record_type",
        F.when(F.col("record_type") == "response", F.col("record_id"))
        .otherwise(F.col("fields")["warc-refers-to"])
        .alias("holder"),
    )
    pages_df = stage(pages_df, "archived-pages")
    responses_df = pages_df.filter("record_type = 'response'")
    revisits_df = pages_df.filter("record_type = 'revisit'").drop("payload")
    referenced_df = responses_df.join(
        revisits_df.select("holder").distinct(), "holder", "left_semi"
    )
    payloads_df = referenced_df.groupBy("holder").agg(F.min("payload").alias("payload"))
    return responses_df.unionByName(
        lookup(revisits_df, payloads_df, ["holder"])
    ).select(
        "page_id", "url", "payload", F.col("payload").isNotNull().alias("restored")
    )


def quarantine_log(entries: DataFrame) -> DataFrame:
    """Return the file, skipped byte range and reason for each gap in ``entries``."""
    return entries.filter("problem IS NOT NULL").select(
        "path", "start", "end", "problem"
    )
