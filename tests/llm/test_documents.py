from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from markledger import pruning
from markledger.llm.documents import select_kept_rows, attach_text, row_key
from markledger.storage import land
from tests.llm.support import to_multiset, make_corpus

UNIQUE_ROWS = [(n, f"text {n}", "a.example") for n in range(300)] + [
    (None, None, "a.example")
]
DUPLICATE_ID_ROWS = [
    (doc_id, text, "b.example") for doc_id, text, _ in UNIQUE_ROWS[-9:]
]


@pytest.mark.parametrize(
    "words", [1 << 20, 2, 1], ids=["sparse", "crowded", "too small"]
)
def test_results_are_independent_of_bitset_size(spark, monkeypatch, set_conf, words):
    monkeypatch.setattr(pruning, "SIEVE_WORDS", words)
    set_conf({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = land(make_corpus(spark, UNIQUE_ROWS + DUPLICATE_ID_ROWS), "docs")
    keep_flags_df = docs.select(
        row_key(), F.expr("coalesce(doc_id % 3 > 0, true) AS kept")
    )
    expected = [row for row in UNIQUE_ROWS if row[0] is None or row[0] % 3]
    filtered_df = select_kept_rows(docs, keep_flags_df)
    assert filtered_df.dtypes == docs.dtypes
    assert to_multiset(filtered_df, "doc_id", "text", "source") == to_multiset(expected)
    with_text_df = attach_text(
        docs, land(keep_flags_df.filter("kept").distinct(), "wanted")
    )
    assert to_multiset(with_text_df, "row_key.doc_id", "text") == to_multiset(
        (doc_id, text or "") for doc_id, text, _ in expected
    )


def test_unique_kept_rows_are_not_shuffled(spark):
    docs = spark.range(300, numPartitions=3).selectExpr(
        "id AS doc_id", "string(id) AS text"
    )
    filtered_df = select_kept_rows(
        docs, docs.select(row_key(), F.expr("doc_id % 3 > 0 AS kept"))
    )
    assert [row.doc_id for row in filtered_df.collect()] == [
        n for n in range(300) if n % 3
    ]
