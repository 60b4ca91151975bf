"""Streaming tables match the batch result regardless of input batching, ordering or restarts."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest

from markledger.operators.feed import entries_to_attempts
from markledger.queries import streams
from markledger.sinks.merged import MergedTable
from markledger.sources.tables import stream_table
from markledger.streaming.declarations import live_conflicts
from markledger.streaming.marks import live_backlogs
from markledger.streaming.uploads import CellStore
from tests.support.builders import append, grid, mark, store, make_upload, utc, workbook
from tests.support.compare import assert_rows
from tests.support.database import Database
from tests.support.faults import stopped_at
from tests.support.untidy import DirtyDataGenerator

SOURCE_TABLES = ("mark_entries", "declared_results", "workbook_files")
STREAMS = [
    streams.stream_workbook_ingest,
    streams.stream_subject_outcomes,
    streams.stream_backlog_state,
    streams.stream_daily_publications,
    streams.stream_dedup_entries,
    streams.stream_status_by_gender,
    streams.stream_result_conflicts,
]


@pytest.fixture(autouse=True)
def few_state_partitions(set_conf):
    set_conf({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture(scope="module")
def whole(spark, tmp_path_factory) -> Database:
    return Database(DirtyDataGenerator(3).store(tmp_path_factory.mktemp("whole")))


def get_shuffled_rows(database: Database, table: str) -> list[dict]:
    rows = pq.read_table(f"{database.data_dir}/{table}.parquet").to_pylist()
    return Random(5).sample(rows, len(rows))


def delete_last_commit(output_path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between batch write and commit."""
    commits_dir = output_path / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("query", STREAMS, ids=lambda query: query.__name__)
def test_matches_batch_result_with_out_of_order_input_and_replay(
    spark, tmp_path, whole, query
):
    data_path = tmp_path / "data"
    output_path = tmp_path / "output"
    store(
        data_path,
        **{table: get_shuffled_rows(whole, table) for table in ("biodata", "cohorts")},
    )
    for batch_index in range(3):
        for table in SOURCE_TABLES:
            append(data_path, table, get_shuffled_rows(whole, table)[batch_index::3])
        result_df = query(spark, str(data_path), str(output_path))
        if batch_index == 1:
            delete_last_commit(output_path)
    assert whole.assert_matches(result_df, query.__name__) > 0


def test_running_backlog_query_removes_students_who_pass(spark, tmp_path):
    initial_entries = [
        mark("1", 1, "A", "U"),
        mark("2", 1, "A", "O"),
        mark("3", 2, "A", "U"),
    ]
    data_dir = store(tmp_path / "data", mark_entries=initial_entries)
    attempts_df = entries_to_attempts(stream_table(spark, data_dir, "mark_entries"))
    table = live_backlogs(attempts_df, str(tmp_path / "output"))
    query = table.start("0 seconds")
    try:
        query.processAllAvailable()
        assert_rows(table.read(), [(1, "1", 1, 1), (1, "3", 1, 2)])
        append(
            tmp_path / "data",
            "mark_entries",
            [mark("1", 1, "A", "C"), mark("2", 1, "A", "U")],
        )
        query.processAllAvailable()
        assert_rows(table.read(), [(1, "3", 1, 2)])
    finally:
        query.stop()


def test_status_change_removes_student_from_previous_status_count(spark, tmp_path):
    data_dir = store(tmp_path / "data", biodata=[{"gender": "F"}])
    for raw_result, status in (
        ("PASS", "All Clear"),
        ("ABSENT", "Reappear"),
        ("PASS", "Reappear"),
    ):
        append(tmp_path / "data", "declared_results", [{"raw_result": raw_result}])
        counts_df = streams.stream_status_by_gender(
            spark, data_dir, str(tmp_path / "output")
        )
        assert_rows(counts_df, [(1, status, "Female", 1)])


@pytest.mark.parametrize("max_disorder", [None, "2 days"])
def test_conflict_join_window_is_exactly_one_week_across_dst(
    spark, tmp_path, max_disorder
):
    spring = utc(2024, 3, 8)
    week = timedelta(weeks=1)
    epsilon = timedelta(microseconds=1)
    autumn = utc(2024, 11, 1)
    in_window_times = [spring - week, spring + week, autumn + week]
    arrival_times = [*in_window_times, spring + week + epsilon, autumn - week - epsilon]
    data_dir = store(
        tmp_path / "data",
        mark_entries=[
            mark("100001", 1, "A", "U", received_at=ts) for ts in arrival_times
        ],
        declared_results=[
            {"semester": 1, "raw_result": "pass", "received_at": ts}
            for ts in (spring, autumn) * 2
        ],
    )
    alerts_table = live_conflicts(
        entries_to_attempts(stream_table(spark, data_dir, "mark_entries")),
        stream_table(spark, data_dir, "declared_results"),
        str(tmp_path / "output"),
        max_disorder=max_disorder,
    )
    assert_rows(alerts_table.catch_up().select("entry_id"), [(1,), (2,), (3,)])


def test_far_future_timestamps_in_earlier_batch_do_not_drop_alerts(spark, tmp_path):
    for entry_id, ts in enumerate([utc(2200, 1, 1), utc(2024, 6, 1)], start=1):
        failing_entry = mark("100001", 1, "A", "U", entry_id=entry_id, received_at=ts)
        append(tmp_path, "mark_entries", [failing_entry])
        declared_result = {"semester": 1, "raw_result": "PASS", "received_at": ts}
        append(tmp_path, "declared_results", [declared_result])
        alerts_df = streams.stream_result_conflicts(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert_rows(alerts_df.select("entry_id"), [(1,), (2,)])
    assert (
        "RocksDB" in (tmp_path / "output" / "checkpoint" / "offsets" / "0").read_text()
    )


def test_status_counts_use_initial_biodata_snapshot(spark, tmp_path):
    for bio_id, (gender, raw_result) in enumerate([("F", "PASS"), ("M", "ABSENT")]):
        append(tmp_path, "biodata", [{"bio_id": bio_id, "gender": gender}])
        append(tmp_path, "declared_results", [{"raw_result": raw_result}])
        counts_df = streams.stream_status_by_gender(
            spark, str(tmp_path), str(tmp_path / "output")
        )
    assert_rows(counts_df, [(1, "Reappear", "Female", 1)])


def test_unreadable_upload_clears_cells_and_stale_upload_is_ignored(spark, tmp_path):
    def ingest_upload(file_id: int, content: bytes):
        append(
            tmp_path,
            "workbook_files",
            [{**make_upload("results", content), "file_id": file_id}],
        )
        return streams.stream_workbook_ingest(
            spark, str(tmp_path), str(tmp_path / "output")
        )

    assert ingest_upload(2, workbook({"S": grid("a,b")})).first().cells == 2
    with stopped_at(MergedTable, "replace", after=True):
        ingest_upload(3, b"junk")
    inventory_df = ingest_upload(1, workbook({"S": grid("old")}))
    assert_rows(inventory_df.drop("file_path"), [(3, 1, False, 0, 0)])
    assert (
        CellStore(spark, str(tmp_path / "output")).unreadable_files().first().file_id
        == 3
    )
