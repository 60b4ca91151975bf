"""Tests for the shuffle and write cost of incremental history updates, using synthetic data."""

from __future__ import annotations

from markledger.operators.history import HISTORY_SCHEMA, merge_histories
from markledger.sinks.merged import MergedTable
from tests.support.compare import assert_rows


def test_merge_histories_uses_one_shuffle(spark):
    histories_df, incoming_df = (
        spark.createDataFrame([], HISTORY_SCHEMA) for _ in range(2)
    )
    updates_df = incoming_df.selectExpr("cohort_id", "register_no", "inline(subjects)")
    plan = (
        merge_histories(histories_df, updates_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1


def test_tombstone_stores_key_without_values(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), "key string, value int", ["key"])
    for value in (1, 2):
        table.upsert(spark.sql(f"SELECT 'a' AS key, {value} AS value"))
    assert_rows(table.read(), [("a", 2)])
    tombstones_df = spark.read.parquet(f"{tmp_path}/*/*/part=retired")
    assert_rows(tombstones_df.select("key", "value"), [("a", None)])
