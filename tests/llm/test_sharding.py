from __future__ import annotations

import math
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from markledger.llm.queries import shard_manifest
from markledger.llm.sharding import assign_shards, rendezvous_shard, write_shards
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, make_corpus, physical_plan


def sizes_and_checksums(rows):
    contents = ((doc_id, (text or "").encode()) for doc_id, text, *_ in rows)
    return to_multiset(
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in contents
    )


def assert_contiguous_slots(manifest):
    sizes = Counter(row.shard for row in manifest)
    expected = [(shard, slot) for shard, size in sizes.items() for slot in range(size)]
    assert sorted((row.shard, row.slot) for row in manifest) == sorted(expected)


def expected_shard(key, weights):
    def score(shard):
        seed = xxhash.xxh64_intdigest(struct.pack("<q", key), seed=42)
        hash_value = xxhash.xxh64_intdigest(struct.pack("<i", shard), seed=seed)
        return -weights[shard] / math.log(((hash_value >> 12) + 0.5) / 2**52)

    return max(weights, key=score)


def test_assigns_each_key_to_highest_scoring_shard(spark):
    keys = [*range(-200, 200), 2**63 - 1]
    weights = {3: 0.5, 7: 1, 8: 4, 20: 2.5}
    manifest = assign_shards(
        make_corpus(spark, [(key, "") for key in keys]), 40, weights
    )
    equal_weights = dict.fromkeys(range(40), 1)
    expected = (
        (key, expected_shard(key, equal_weights), expected_shard(key, weights))
        for key in keys
    )
    assert to_multiset(manifest, "doc_id", "shard", "next_shard") == to_multiset(
        expected
    )


def test_shard_manifest_on_sample_data(spark, sample_dir, sample_texts, set_conf):
    query = shard_manifest(spark, sample_dir)
    assert "Python" not in physical_plan(query)
    manifest = query.collect()
    assert to_multiset(row[:3] for row in manifest) == sizes_and_checksums(
        sample_texts.items()
    )
    assert {row.shard for row in manifest} == set(range(40))
    assert {row.grown_shard for row in manifest if row.grown_shard != row.shard} == {40}
    assert_contiguous_slots(manifest)
    set_conf({"spark.sql.shuffle.partitions": "37"})
    assert to_multiset(shard_manifest(spark, sample_dir)) == to_multiset(manifest)


def test_distribution_follows_weights_and_keys_move_only_to_or_from_changed_shard(
    spark,
):
    layouts = {
        "before": {0: 1, 1: 2, 2: 5},
        "removed": {0: 1, 2: 5},
        "heavier": {0: 3, 1: 2, 2: 5},
    }
    columns = [rendezvous_shard(F.col("id"), shards) for shards in layouts.values()]
    assignments = to_multiset(spark.range(40_000).select(*columns))
    for layout_idx, weights in enumerate(layouts.values()):
        for shard, weight in weights.items():
            share = (
                sum(
                    n
                    for shards, n in assignments.items()
                    if shards[layout_idx] == shard
                )
                / 40_000
            )
            assert share == pytest.approx(weight / sum(weights.values()), abs=0.01)
    for before, after_removal, after_reweight in assignments:
        assert before in (after_removal, 1) and after_reweight in (before, 0)


@pytest.mark.parametrize(
    "shards", [0, {}, {0: 0}, {0: float("nan")}, {0: float("inf")}]
)
def test_rejects_invalid_weights(spark, shards):
    with pytest.raises(ValueError):
        rendezvous_shard(F.lit(1), shards)


def test_handles_edge_case_rows(spark, odd_docs, tmp_path):
    manifest = assign_shards(odd_docs, 3).collect()
    assert to_multiset(row[:3] for row in manifest) == sizes_and_checksums(
        EDGE_CASE_ROWS
    )
    assert {row.next_shard for row in manifest} == {None}
    assert_contiguous_slots(manifest)
    write_shards(odd_docs, 3, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written, "doc_id", "shard") == to_multiset(
        (row.doc_id, row.shard) for row in manifest
    )


def test_handles_empty_input(no_docs):
    assert assign_shards(no_docs, 3, 4).collect() == []
