from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from markledger.llm.documents import ascii_lower, row_key
from markledger.llm.exact_dedup import (
    DigestCollisionError,
    verify_duplicate_groups,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from markledger.llm.queries import exact_duplicate_groups
from markledger.llm.statements import EXACT_DUPLICATE_GROUPS
from tests.llm.support import to_multiset, make_corpus, fold, physical_plan

REPORT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def brute_force_dedup(rows, select_keep_id):
    for doc_id, text in rows:
        group_ids = [
            other_id for other_id, other_text in rows if fold(other_text) == fold(text)
        ]
        yield doc_id, select_keep_id(group_ids), len(
            group_ids
        ), doc_id == select_keep_id(group_ids)


def test_query_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.execute(f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'")
    expected = conn.sql(EXACT_DUPLICATE_GROUPS).fetchall()
    assert to_multiset(exact_duplicate_groups(spark, sample_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("levels_per_round, exchanges", [(1, 4), (3, 1)])
def test_finds_duplicates_across_partitions(spark, levels_per_round, exchanges):
    rows = [(n, "Hot" if n % 3 == 0 else f"text {n % 50}") for n in range(300)]
    rows += [(300, "HOT"), (301, "É"), (302, "é"), (303, "hot ")]
    docs = make_corpus(spark, rows, partitions=19)
    report_df = find_exact_duplicates(
        docs, levels_per_round=levels_per_round, confirm=False
    )
    plan = physical_plan(report_df)
    assert plan.count("REPARTITION_BY_COL") == exchanges and "Python" not in plan
    assert to_multiset(report_df, *REPORT_COLUMNS) == to_multiset(
        brute_force_dedup(rows, min)
    )


def test_digest_collisions_do_not_merge_distinct_texts(spark):
    rows = [(n, f"text {n % 7}") for n in range(40)]
    report_df = find_exact_duplicates(
        make_corpus(spark, rows, 9),
        keep_largest=True,
        digest=lambda text: F.lit(b"always the same"),
    )
    assert to_multiset(report_df, *REPORT_COLUMNS) == to_multiset(
        brute_force_dedup(rows, max)
    )


def test_verification_rejects_group_with_distinct_texts(spark):
    docs = make_corpus(spark, [(1, "one"), (2, "two")])
    fake_groups_df = docs.select(
        row_key(), F.lit(2).alias("group_size"), F.lit(0).alias("group_id")
    )
    with pytest.raises(DigestCollisionError):
        verify_duplicate_groups(docs, fake_groups_df, ascii_lower)


def test_verification_compares_duplicates_across_buckets(spark):
    docs = make_corpus(spark, [(1, "one"), (2, "two")])
    fake_groups_df = docs.select(
        row_key(), F.lit(20_000).alias("group_size"), F.lit(0).alias("group_id")
    )
    with pytest.raises(DigestCollisionError):
        verify_duplicate_groups(docs, fake_groups_df, ascii_lower)
    verify_duplicate_groups(docs, fake_groups_df, F.length)


def test_handles_edge_case_rows(odd_docs):
    report_df = find_exact_duplicates(odd_docs, keep_largest=True)
    assert to_multiset(
        report_df.filter("group_size > 1"), *REPORT_COLUMNS
    ) == to_multiset(
        [
            (1, 2, 3, False),
            (2, 2, 3, True),
            (None, 2, 3, False),
            (4, 4, 2, True),
            (4, 4, 2, False),
        ]
    )
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert to_multiset(deduped_df, "doc_id") == to_multiset(
        [doc_id] for doc_id in (1, 3, 4, 4, None, -(2**63), 2**63 - 1)
    )


def test_handles_empty_input(no_docs):
    assert drop_exact_duplicates(no_docs).collect() == []
