from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from markledger.storage import land
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    replace_words,
    generate_text,
)


def test_each_stage_produces_expected_output(spark):
    # The password below is a dummy test value.
    rows = [
        (1, generate_text("clean", 200)),
        (2, "too short"),
        (3, generate_text("copied", 200)),
        (4, generate_text("copied", 200).replace("a", "A")),
        (5, replace_words(generate_text("near", 200), [100])),
        (6, generate_text("near", 200)),
        (7, generate_text("leak", 200) + " password: hunter22"),
    ]
    docs = make_corpus(spark, rows).withColumn("n_chars", F.length("text").cast("long"))
    input_dtypes, doc_ids_by_stage = docs.dtypes, {}
    for name, step in STAGES[:-1]:
        docs = land(step(spark, docs, ""), name)
        assert docs.dtypes == input_dtypes
        doc_ids_by_stage[name] = sorted(row.doc_id for row in docs.collect())
    assert doc_ids_by_stage == {
        "quality_rules": [1, 3, 4, 5, 6, 7],
        "exact_dedup": [1, 4, 5, 6, 7],
        "jaccard_join": [1, 4, 5, 7],
        "secret_scan": [1, 4, 5, 7],
    }
    expected_texts = {
        doc_id: text.replace("hunter22", "[REDACTED]")
        for doc_id, text in rows
        if doc_id in (1, 4, 5, 7)
    }
    assert to_multiset(docs, "doc_id", "text", "n_chars") == to_multiset(
        (doc_id, text, len(text)) for doc_id, text in expected_texts.items()
    )
    assert to_multiset(STAGES[-1][1](spark, docs, ""), "doc_id") == to_multiset(
        [doc_id] for doc_id in expected_texts
    )


@pytest.mark.parametrize("name, step", STAGES, ids=[name for name, _ in STAGES])
def test_each_stage_handles_edge_case_rows_in_isolation(spark, odd_docs, name, step):
    expected_count = {"quality_rules": 6, "exact_dedup": 7, "jaccard_join": 9}.get(
        name, len(EDGE_CASE_ROWS)
    )
    result_df = step(spark, odd_docs, "")
    if name == "best_fit_packing":
        assert result_df.filter("piece = 0").count() == expected_count
    else:
        assert (result_df.dtypes, len(result_df.collect())) == (
            odd_docs.dtypes,
            expected_count,
        )


def test_run_writes_every_stage_and_returns_token_ids(spark, odd_docs, tmp_path):
    odd_docs.write.parquet(str(tmp_path / "documents.parquet"))
    pieces_df = run(spark, str(tmp_path), str(tmp_path / "prepared"))
    assert {path.name for path in (tmp_path / "prepared").iterdir()} == set(
        dict(STAGES)
    )
    assert pieces_df.filter("octet_length(ids) != 4 * length").isEmpty()
    expected_doc_ids = (4, 4, None, -(2**63), 2**63 - 1)
    assert to_multiset(pieces_df.filter("piece = 0"), "doc_id") == to_multiset(
        [doc_id] for doc_id in expected_doc_ids
    )


def test_handles_empty_input(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert run(spark, str(tmp_path)).collect() == []
