"""Tests for sink round trips and overwrite and upsert semantics."""

from __future__ import annotations

import csv
import re
import shutil
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from markledger import pruning
from markledger.sinks.merged import MergedTable
from markledger.sinks.reports import FILE_FORMATS, Report, ReportStore
from markledger.storage import ManifestLog
from tests.support.compare import assert_rows
from tests.support.faults import stopped_at

EDGE_CASE_TEXTS = [
    "007",
    " a ",
    "a,b",
    'say "hi"',
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    "#x",
    "<&>",
    "é\xa0",
]
KEY_VALUE_SCHEMA = "key string, value int"


def notes(spark, rows):
    return spark.createDataFrame(rows, "cohort_id bigint, line int, note string")


@pytest.mark.parametrize("file_format", FILE_FORMATS)
def test_edge_case_strings_round_trip(spark, tmp_path, file_format):
    df = notes(
        spark, [(n - 2, n, text) for n, text in enumerate([*EDGE_CASE_TEXTS, "", None])]
    )
    report_store = ReportStore(spark, str(tmp_path), file_format=file_format)
    report_store.write(Report("notes", df, ["line"]))
    stored_df = ReportStore(spark, str(tmp_path)).read("notes")
    assert stored_df.dtypes == df.dtypes
    assert_rows(stored_df, df)


def test_large_cohort_is_sorted_across_part_files(spark, tmp_path, set_conf):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = notes(spark, [(5, line, "x") for line in [None, *range(500, 0, -1)]])
    ReportStore(spark, str(tmp_path), 1).write(Report("notes", df, ["line"]))
    part_files = sorted((tmp_path / "notes" / "ids_from=5").glob("*.csv"))
    lines = [
        row["line"]
        for path in part_files
        for row in csv.DictReader(path.read_text().splitlines())
    ]
    assert len(part_files) > 4
    assert lines == [*map(str, range(1, 501)), ""]


def test_single_cohort_read_prunes_other_partitions(spark, tmp_path):
    report_store = ReportStore(spark, str(tmp_path), 10, "parquet")
    report_store.write(
        Report("notes", notes(spark, [(3, 1, "a"), (12, 1, "b"), (13, 1, "c")]))
    )
    for part_file in (tmp_path / "notes" / "ids_from=0").glob("part-*"):
        part_file.write_text("corrupted for this test, so that reading it would fail")
    assert_rows(report_store.read("notes", 12), [(12, 1, "b")])


def test_overwrite_drops_stale_cohorts_and_keeps_unrelated_files(
    spark, tmp_path, set_conf
):
    set_conf({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    (tmp_path / "mine.txt").write_text("kept")
    report_store = ReportStore(spark, str(tmp_path), 1)
    report_store.write(Report("notes", notes(spark, [(1, 1, "old"), (2, 1, "old")])))
    report_store.write(Report("notes", notes(spark, [(1, 1, "new")])))
    assert_rows(report_store.read("notes"), [(1, 1, "new")])
    assert (tmp_path / "mine.txt").read_text() == "kept"


def test_empty_report_is_written_with_header(spark, tmp_path):
    report_store = ReportStore(spark, str(tmp_path))
    report_store.write(Report("notes", notes(spark, [])))
    assert [path.read_text() for path in tmp_path.rglob("*.csv")] == [
        "cohort_id,line,note\n"
    ]
    assert (
        report_store.read("notes").collect()
        == report_store.read("notes", 1).collect()
        == []
    )


def test_non_report_directory_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "mine.txt").write_text("kept")
    with pytest.raises(FileExistsError):
        ReportStore(spark, str(tmp_path)).write(
            Report("notes", notes(spark, [(1, 1, "a")]))
        )
    assert (tmp_path / "notes" / "mine.txt").read_text() == "kept"


def test_report_is_unreadable_after_failed_write_until_rewritten(spark, tmp_path):
    report_store = ReportStore(spark, str(tmp_path))
    df = notes(spark, [(1, 1, "a")])
    report_store.write(Report("notes", df))
    with pytest.raises(Exception, match="lost"):
        report_store.write(
            Report("notes", df.withColumn("note", F.raise_error("lost").cast("string")))
        )
    with pytest.raises(FileNotFoundError):
        report_store.read("notes")
    report_store.write(Report("notes", df))
    assert_rows(report_store.read("notes"), df)


def test_upserts_deletes_and_compactions_match_dict_semantics(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_layers=1)
    assert table.read().collect() == []
    expected = {}
    for changes in (
        {"a": 1, None: 2},
        {"a": 0, "b": 3},
        {None: 4},
        {"c": 0},
        {"a": 5, "b": 0},
    ):
        table.upsert(
            spark.createDataFrame(changes.items(), KEY_VALUE_SCHEMA),
            deleted=F.col("value") == 0,
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_rows(table.read(), expected.items())
    assert not any("/0000000000-" in path for path in table.read().inputFiles())


def test_merge_writes_only_new_or_superseding_rows(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.merge(
        spark.createDataFrame([("a", 5), ("b", 5), (None, 5)], KEY_VALUE_SCHEMA),
        ["value"],
    )
    batch_df = spark.createDataFrame(
        [("a", 5), ("b", 6), ("b", 7), ("c", 1), (None, 4)], KEY_VALUE_SCHEMA
    )
    assert_rows(table.superseding(batch_df, ["value"]), [("b", 7), ("c", 1)])
    table.merge(batch_df, ["value"])
    assert_rows(table.read(), [("a", 5), ("b", 7), ("c", 1), (None, 5)])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/*/*/part=retired").select("key"), [("b",)]
    )


def test_small_batches_read_and_compact_only_affected_partition(spark, tmp_path):
    def extract_partitions(paths) -> set[str]:
        return {
            partition
            for path in paths
            for partition in re.findall(r"area=\d+", str(path))
        }

    schema = "cohort_id bigint, line int, note string"
    table = MergedTable(
        spark, str(tmp_path), schema, ["cohort_id", "line"], max_layers=2
    )
    columns = ("id % 20 AS cohort_id", "id AS line", "md5(hex(id)) AS note")
    table.upsert(spark.range(60_000).selectExpr(*columns))
    initial_files = set(table.read().inputFiles())

    table.upsert(notes(spark, [(7, 27, "")]), deleted=F.lit(True))
    for note in ("x", "z", "y"):
        batch_df = notes(spark, [(7, 7, note)])
        assert (
            len(extract_partitions(table.superseding(batch_df, ["note"]).inputFiles()))
            == 1
        )
        table.merge(batch_df, ["note"])

    assert_rows(table.read().where("line IN (7, 27)"), [(7, 7, "z")])
    assert table.read().count() == 59_999
    live_files = set(table.read().inputFiles())
    assert initial_files < live_files and len(extract_partitions(initial_files)) > 5
    assert (
        len(live_files - initial_files) == 2
        and len(extract_partitions(live_files - initial_files)) == 1
    )


def test_batch_lookup_decodes_few_pages_and_shuffles_only_batch_keys(
    spark, tmp_path, set_conf
):
    schema = "cohort_id bigint, line int, note string"
    table = MergedTable(
        spark, str(tmp_path), schema, ["cohort_id", "line", "note"], ["note"]
    )
    columns = ("id % 1000 AS cohort_id", "id AS line", "'' AS note")
    table.upsert(spark.range(400_000).selectExpr(*columns))
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )

    for keys in ([(7, 1007, "")], [(0, 0, ""), (999, 399_999, "")]):
        candidates_df = table._rivals(notes(spark, keys)).drop("_version")
        assert_rows(candidates_df, keys)
        plan = candidates_df._jdf.queryExecution().executedPlan()
        rows_scanned = (
            plan.collectLeaves().head().metrics().apply("numOutputRows").value()
        )
        assert rows_scanned <= 20_000 * len(keys)
        assert "Exchange" not in plan.toString().split("FileScan")[0]


def test_key_filters_are_built_only_for_low_cardinality_batches(spark, tmp_path):
    def make_batch(n_rows, key_expr, value_expr):
        return spark.range(n_rows).selectExpr(
            f"string({key_expr}) AS key", f"int({value_expr}) AS value"
        )

    table = MergedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(make_batch(20_000, "id", 1))
    bulk_df = make_batch(15_000, "2 * id", "id % 3")
    single_key_df = make_batch(15_000, 7, "id")
    assert table._rivals(bulk_df).count() == 20_000
    assert_rows(table._rivals(single_key_df).drop("_version"), [("7", 1)])
    assert table.matching(bulk_df).count() == 10_000

    table.merge(bulk_df, ["value"])
    expected = dict.fromkeys(range(20_000), 1)
    expected |= {2 * n: max(n % 3, expected.get(2 * n, 0)) for n in range(15_000)}
    assert_rows(table.read(), ((str(key), value) for key, value in expected.items()))


def test_key_lookup_is_exact_even_with_coarse_pruning_filters(
    spark, tmp_path, monkeypatch
):
    table = MergedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(
        spark.createDataFrame(
            [(None, 0), *((str(n), n) for n in range(300))], KEY_VALUE_SCHEMA
        )
    )
    table.upsert(
        spark.createDataFrame([("7", -7), ("8", None)], KEY_VALUE_SCHEMA),
        F.col("value").isNull(),
    )
    keys_df = spark.createDataFrame(
        [(key, 0) for key in (None, "7", "7", "8", "9", "x")], KEY_VALUE_SCHEMA
    )
    assert_rows(table.matching(keys_df), [(None, 0), ("7", -7), ("9", 9)])
    monkeypatch.setattr(pruning, "SIEVE_WORDS", 1)
    monkeypatch.setattr(pruning, "LISTED_VALUES", 1)
    assert_rows(table.matching(keys_df), [(None, 0), ("7", -7), ("9", 9)])
    assert table.matching(keys_df.limit(0)).collect() == []


def test_crash_before_manifest_publish_or_compaction_keeps_committed_data(
    spark, tmp_path
):
    table = MergedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_layers=1)
    table.upsert(spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA))
    with stopped_at(ManifestLog, "publish"):
        table.upsert(spark.createDataFrame([("a", 2)], KEY_VALUE_SCHEMA))
    assert_rows(table.read(), [("a", 1)])
    with stopped_at(ManifestLog, "publish", after=True):
        table.upsert(spark.createDataFrame([("a", 3)], KEY_VALUE_SCHEMA))
    assert_rows(table.read(), [("a", 3)])


def test_manifest_log_returns_latest_version_and_rejects_overwrite(spark, tmp_path):
    manifest_log = ManifestLog(spark, str(tmp_path))
    assert manifest_log.latest() == (0, None)
    for version in range(20):
        manifest_log.publish(version, {"n": version})
        assert manifest_log.latest() == (version + 1, {"n": version})
    with pytest.raises(FileExistsError):
        manifest_log.publish(19, {})


def test_failed_upsert_is_not_visible_to_readers(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(spark.createDataFrame([("a", 1)], KEY_VALUE_SCHEMA))
    failing_df = spark.range(4).selectExpr(
        "'a' AS key", "if(id = 3, raise_error('lost'), 9) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.upsert(failing_df)
    table.upsert(spark.createDataFrame([("b", 2)], KEY_VALUE_SCHEMA))
    assert_rows(table.read(), [("a", 1), ("b", 2)])


def test_replace_overwrites_all_rows_for_given_keys(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    initial_df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("b", 3), ("c", 4), ("c", 4)], KEY_VALUE_SCHEMA
    )
    table.replace(initial_df, initial_df)
    table.replace(
        initial_df.where("key != 'c'"),
        spark.createDataFrame([("a", 9)], KEY_VALUE_SCHEMA),
    )
    assert_rows(table.read(), [("a", 9), ("c", 4), ("c", 4)])
