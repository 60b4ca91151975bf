from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from markledger.llm.packing import pack_pieces
from markledger.llm.sharding import assign_shards
from tests.llm.support import to_multiset

NUM_ROWS = 6000
# SQL expressions for the doc_id and text of the skewed half of the rows.
SKEW_CASES = {
    "null ids": ("NULL", "id"),
    "one id": ("7", "id"),
    "one row": ("7", "7"),
}


def crowded(spark, skew_case, num_partitions):
    doc_id_expr, text_expr = SKEW_CASES[skew_case]
    return spark.range(0, NUM_ROWS, 1, num_partitions).selectExpr(
        f"if(id % 2 = 0, {doc_id_expr}, id) AS doc_id",
        f"string(if(id % 2 = 0, {text_expr}, id)) AS text",
    )


def slots(docs):
    return assign_shards(docs, 1).select("slot", "doc_id", "text_crc32")


def seats(docs):
    pieces_df = docs.selectExpr(
        "*", "0 AS piece", "1L AS length", "map('any', text) AS further"
    )
    return pack_pieces(pieces_df, 8).selectExpr(
        "8 * sequence_id + offset", "doc_id", "text"
    )


@pytest.mark.parametrize("crowd", SKEW_CASES)
@pytest.mark.parametrize("numbered", [slots, seats])
def test_skewed_rows_are_balanced_and_numbering_is_independent_of_partitioning(
    spark, set_conf, numbered, crowd
):
    set_conf({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = (
        numbered(crowded(spark, crowd, 32))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[0] for row in rows) == list(range(NUM_ROWS))
    assert max(Counter(row.task for row in rows).values()) < NUM_ROWS / 3
    set_conf(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
        }
    )
    assert to_multiset(numbered(crowded(spark, crowd, 2))) == to_multiset(
        row[:3] for row in rows
    )
