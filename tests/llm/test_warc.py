"""WARC read, write and recovery tests using synthetic pages and deliberately corrupted archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import random
import zlib
from itertools import accumulate, pairwise
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from markledger.llm.queries import archive_round_trip
from markledger.llm.warc import members
from markledger.llm.warc.reader import (
    list_archives,
    quarantine_log,
    read_archives,
    restore_pages,
)
from markledger.llm.warc.records import serialize
from markledger.llm.warc.salvage import POSSIBLY_EMBEDDED, salvage
from markledger.llm.warc.writer import write_archives
from markledger.storage import land
from tests.llm.support import to_multiset, generate_text

SUMMARY_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
BLOCKS = [generate_text(n, 30 + 200 * (n % 3)).encode() for n in range(12)]
FIELDS = {"WARC-Type": "resource", "WARC-Record-ID": "<urn:0>", "WARC-Date": "2024"}
RECORDS = [
    serialize(FIELDS | {"WARC-Record-ID": f"<urn:{n}>"}, b)
    for n, b in enumerate(BLOCKS)
]
GZIP_MEMBERS = [gzip.compress(record, mtime=0) for record in RECORDS]


def make_pages(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return pages.withColumns(
        dict.fromkeys(("payload", "content", "holder", "path"), F.lit("x"))
    )


def summary(page_id, html, refers_to=None):
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return (
        page_id,
        len(payload),
        digest,
        "response" if refers_to is None else "revisit",
        refers_to,
    )


def corrupt_entry(entry):
    with Path(unquote(urlparse(entry.path).path)).open("r+b") as file:
        file.seek(entry.start + 100)
        file.write(bytes(20))


def salvage_entries(data):
    return list(salvage(io.BytesIO(data), len(data)))


def get_record_blocks(entries):
    return [entry.record.block for entry in entries if entry.record]


def test_archive_round_trip_returns_every_page(spark, sample_dir):
    pages = pq.read_table(f"{sample_dir}/pages.parquet").sort_by("page_id").to_pylist()
    canonical_ids = {page["html"]: page["page_id"] for page in pages}
    expected = (
        (
            *summary(
                page_id,
                html,
                canonical_ids[html] if canonical_ids[html] != page_id else None,
            ),
            None,
        )
        for page_id, html in ((page["page_id"], page["html"]) for page in pages)
    )
    assert to_multiset(archive_round_trip(spark, sample_dir)) == to_multiset(expected)


@pytest.mark.parametrize("compress", [True, False])
def test_edge_case_pages_round_trip_and_duplicates_refer_to_largest_id(
    spark, tmp_path, compress
):
    nested = RECORDS[0].decode() + "\r\n\r\né"
    long_text = generate_text("long", 500_000)
    rows = [
        (1, "http://a.example/", "same"),
        (9, "http://b.example/é x", "same"),
        (None, None, "same"),
        (2, "http://c.example/\r\nWARC-Type: revisit", nested),
        (3, None, None),
        (4, "", ""),
        (5, "u", long_text),
        (5, "u", long_text),
        (6, "u" * 2_000_000, "long address"),
    ]
    pages = make_pages(spark, rows)
    index = write_archives(
        pages, str(tmp_path / "a b"), compress=compress, file_bytes=1
    )
    assert to_multiset(index, "records") == {(1,): len(rows)}
    entries = read_archives(list_archives(spark, str(tmp_path / "a b"))).collect()
    assert to_multiset(
        [entry[name] for name in SUMMARY_COLUMNS] for entry in entries
    ) == to_multiset(
        [
            summary(1, "same", 9),
            summary(9, "same"),
            summary(None, "same", 9),
            summary(2, nested),
            summary(3, None, 4),
            summary(4, ""),
            summary(5, long_text),
            summary(5, long_text),
            summary(6, "long address"),
        ]
    )
    by_id = {entry.page_id: entry for entry in entries}
    assert (by_id[2].payload.decode(), by_id[1].payload) == (nested, None)
    assert by_id[1].fields["warc-refers-to"] == by_id[9].record_id
    assert by_id[9].target_uri == "http://b.example/%C3%A9%20x"


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    pages = make_pages(
        spark, [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")]
    )
    entries = read_archives(write_archives(pages, str(tmp_path), revisit_min_bytes=4))
    assert to_multiset(entries, "page_id", "refers_to") == to_multiset(
        [(1, None), (2, None), (3, 4), (4, None)]
    )


def test_task_retry_does_not_duplicate_records(spark, tmp_path, set_conf):
    @F.udf("string")
    def fail_on_first_attempt(page_id):
        if page_id == 450 and TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("the executor is lost")
        return "http://a.example/"

    set_conf({"spark.sql.execution.arrow.maxRecordsPerBatch": "20"})
    pages = spark.range(500, numPartitions=1).selectExpr(
        "id AS page_id", "string(id) AS html"
    )
    pages = land(pages, "pages").withColumn("url", fail_on_first_attempt("page_id"))
    index = write_archives(pages, str(tmp_path), file_bytes=9000)
    assert to_multiset(read_archives(index), "page_id") == to_multiset(
        [n] for n in range(500)
    )


def test_corrupt_record_is_quarantined_and_other_records_are_kept(spark, tmp_path):
    pages = make_pages(
        spark, [(n, "u", generate_text(n, 200)) for n in range(20)]
    ).coalesce(1)
    index = write_archives(pages, str(tmp_path))
    target_entry = read_archives(index).filter("page_id = 7").first()
    corrupt_entry(target_entry)
    entries = read_archives(index)
    assert to_multiset(quarantine_log(entries)) == to_multiset(
        [(*target_entry[:3], "corrupt gzip member")]
    )
    assert to_multiset(entries.dropna(subset="page_id"), "page_id") == to_multiset(
        [n] for n in range(20) if n != 7
    )


def test_restores_revisit_payload_unless_referenced_record_is_corrupt(spark, tmp_path):
    texts = [(1, "é"), (2, "é"), (2, "é"), (None, "é"), (5, None), (6, "")]
    texts += [(3, "lost"), (4, "lost")]
    index = write_archives(
        make_pages(spark, [(n, "u", html) for n, html in texts]), str(tmp_path)
    )
    corrupt_entry(read_archives(index).filter("page_id = 4").first())
    intact_pages = [
        (n, "u", (html or "").encode(), True) for n, html in texts if html != "lost"
    ]
    assert to_multiset(restore_pages(read_archives(index))) == to_multiset(
        [*intact_pages, (3, "u", None, False)]
    )


def test_handles_empty_input(spark, tmp_path):
    entries = read_archives(write_archives(make_pages(spark, []), str(tmp_path)))
    assert entries.collect() == restore_pages(entries).collect() == []


@pytest.mark.parametrize("parts", [RECORDS, GZIP_MEMBERS], ids=["plain", "compressed"])
def test_recovers_all_records_outside_corrupted_range(parts):
    archive, rng = b"".join(parts), random.Random(8)
    byte_ranges = list(pairwise(accumulate(map(len, parts), initial=0)))
    junk = [b"", b"\x1f\x8b\x08", b"WARC/1.1\r\n", bytes(9000), rng.randbytes(300)]
    for _ in range(600):
        start = rng.randrange(len(archive))
        end = start + rng.choice([0, 1, 40, 2000, len(archive)])
        corrupted = archive[:start] + rng.choice(junk) + archive[end:]
        entries = salvage_entries(corrupted)
        intact_blocks = {
            block
            for block, (a, b) in zip(BLOCKS, byte_ranges)
            if b <= start or a >= end
        }
        assert intact_blocks <= set(get_record_blocks(entries)) <= set(BLOCKS)
        offsets = [
            0,
            *(offset for entry in entries for offset in entry[:2]),
            len(corrupted),
        ]
        assert offsets[::2] == offsets[1::2]
        assert not any(a.problem and b.problem for a, b in pairwise(entries))


@pytest.mark.parametrize(
    "middle, problem",
    [
        (b"junk", "no version line"),
        (RECORDS[1][:40], "malformed header"),
        (RECORDS[1].replace(b"Date:", b"Date;"), "malformed header"),
        (
            RECORDS[1].replace(b"WARC-Date", b"WARC-Data"),
            "required field missing or repeated",
        ),
        (RECORDS[1].replace(b"Length: ", b"Length: -"), "malformed length"),
        (RECORDS[1].replace(b"Length: ", b"Length: 99999"), "record cut short"),
        (RECORDS[1][:-9], "wrong length"),
        (RECORDS[1].replace(BLOCKS[1], BLOCKS[1][::-1]), "wrong block digest"),
        (GZIP_MEMBERS[1][:-99] + bytes(99), "corrupt gzip member"),
        (gzip.compress(RECORDS[1][:-9]), "record cut short"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_validation_failure_reports_byte_range_and_reason(middle, problem):
    first, gap, last = salvage_entries(GZIP_MEMBERS[0] + middle + GZIP_MEMBERS[2])
    assert get_record_blocks([first, last]) == [BLOCKS[0], BLOCKS[2]]
    assert gap == (
        len(GZIP_MEMBERS[0]),
        len(GZIP_MEMBERS[0]) + len(middle),
        None,
        problem,
    )


@pytest.mark.parametrize("held_bytes", [100, 3000, 1 << 20])
def test_reads_multi_record_gzip_member_at_any_buffer_size(monkeypatch, held_bytes):
    monkeypatch.setattr(members, "HELD_MEMBER_BYTES", held_bytes)
    member = gzip.compress(b"".join([*RECORDS[:5], b"junk", *RECORDS[5:]]))
    entries = salvage_entries(member + GZIP_MEMBERS[0])
    assert (
        get_record_blocks(entries) == [*BLOCKS, BLOCKS[0]]
        and len(entries) == len(BLOCKS) + 2
    )


def test_large_and_folded_headers_round_trip():
    for size in [*range(1950, 2060), 3_000_000]:
        extra_fields = {f"F{n}": n for n in range(size // 100)}
        fields = FIELDS | {"Long": "a" * size + "\r\n\t b"} | extra_fields
        (entry,) = salvage_entries(serialize(fields, b"block"))
        assert (entry.record.fields["long"], entry.record.block) == (
            "a" * size + " b",
            b"block",
        )
    assert salvage_entries(RECORDS[1][:40]) == [(0, 40, None, "header without end")]
    assert len(salvage_entries(b"WARC/1.1\r\n" + b"Name: WARC/1.1\r\n" * 50_000)) == 1


@pytest.mark.parametrize("level", [0, 6])
@pytest.mark.parametrize("held_bytes", [5000, 1 << 20])
def test_recovers_records_before_corruption_in_gzip_member(
    monkeypatch, level, held_bytes
):
    monkeypatch.setattr(members, "HELD_MEMBER_BYTES", held_bytes)
    blocks = [generate_text(n, 20).encode() for n in range(1000)]
    records = [serialize(FIELDS, block) for block in blocks]
    member = gzip.compress(b"".join(records), level)
    for cutoff in (len(member) - 4, len(member) - 10, len(member) // 2):
        decompressed_size = len(zlib.decompressobj(31).decompress(member[:cutoff]))
        intact_blocks = blocks[
            : sum(end <= decompressed_size for end in accumulate(map(len, records)))
        ]
        *recovered, gap = salvage_entries(member[:cutoff])
        assert (
            get_record_blocks(recovered) == intact_blocks
            and len(intact_blocks) >= 1000 * cutoff // len(member) - 5
        )
        assert (gap.start, gap.end, gap.problem) == (
            recovered[-1].end,
            cutoff,
            "gzip member cut short",
        )
        entries = salvage_entries(member[:cutoff] + b"\xff" * 64 + GZIP_MEMBERS[0])
        assert get_record_blocks(entries) == [*intact_blocks, BLOCKS[0]]
        assert not any(entry.record.doubt for entry in entries[: len(intact_blocks)])


def test_record_without_digest_in_corrupt_member_is_not_recovered():
    member = gzip.compress(
        RECORDS[0] + RECORDS[1].replace(b"WARC-Block-Digest", b"Remark")
    )
    assert get_record_blocks(salvage_entries(member)) == BLOCKS[:2]
    first, gap = salvage_entries(member[:-8] + bytes(8))
    assert (first.record.block, gap.problem) == (BLOCKS[0], "corrupt gzip member")


def test_record_embedded_in_corrupt_payload_is_not_restored_as_page(spark, tmp_path):
    embedded = serialize(
        FIELDS | {"WARC-Type": "response", "Page-ID": 99}, b"invented"
    ).decode()
    pages = make_pages(
        spark, [(1, "u", f"before {embedded} after"), (2, "u", "sound")]
    ).coalesce(1)
    index = write_archives(pages, str(tmp_path), compress=False)
    (file,) = tmp_path.glob("*.warc")
    file.write_bytes(file.read_bytes().replace(b"before", b"BEFORE"))
    entries = read_archives(index)
    assert to_multiset(
        entries.filter("problem IS NULL"), "page_id", "doubt"
    ) == to_multiset([(99, POSSIBLY_EMBEDDED), (2, None)])
    gaps = to_multiset(quarantine_log(entries), "problem")
    assert gaps == to_multiset([["wrong block digest"], ["no version line"]])
    assert to_multiset(restore_pages(entries), "page_id") == {(2,): 1}
