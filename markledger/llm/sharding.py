"""Weighted rendezvous hashing of documents onto shards. Built-in functions only.

Every shard draws a waiting time for a key, exponentially distributed with the shard's weight as
its rate, and the shortest wait wins. A shard therefore gets keys in proportion to its weight. No
draw depends on another shard, so adding, removing or reweighting a shard moves keys only into or
out of that shard.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.llm.documents import doc_id, sanitize_text
from markledger.llm.numbering import add_shuffled_row_number, stage_in_blocks

# A number of equal shards from 0, or the weight of each shard by its number.
ShardSpec = int | Mapping[int, float]

# Bytes that a record takes besides its text: an id and a length.
RECORD_OVERHEAD = 16


def _get_shard_weights(shards: ShardSpec) -> dict[int, float]:
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError(
            "there must be a shard, and every weight must be positive and finite"
        )
    return weights


def rendezvous_shard(key: Column, shards: ShardSpec) -> Column:
    """The shard of ``key``. It depends on the key's type too, and all null keys share one."""
    table = F.array(
        *(
            F.struct(F.lit(shard).alias("shard"), F.lit(float(weight)).alias("weight"))
            for shard, weight in _get_shard_weights(shards).items()
        )
    )

    def draw(entry: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key, entry["shard"]), 12) + 0.5
        ) / 2.0**52
        wait = -F.log(uniform) / entry["weight"]
        return F.struct(wait.alias("wait"), entry["shard"].alias("shard"))

    return F.array_min(F.transform(table, draw))["shard"]


def assign_shards(
    docs: DataFrame, shards: ShardSpec, next_shards: ShardSpec | None = None
) -> DataFrame:
    """The manifest of a sharded corpus: where each document goes, by its id alone.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot`` and ``next_shard``, which is
    its shard under ``next_shards`` or else null. Slots run from 0 without gaps, in an order that
    mixes the corpus and is the same in every run.

    Rows with equal ids, or with null ids, share a shard and each take a slot of their own, however
    many they are. A null text counts as empty, and a text plays no part in choosing its shard. Of
    shards that draw equally the lower wins. Further columns are ignored, and an empty table gives
    no rows.
    """
    text = sanitize_text()
    later = (
        F.lit(None) if next_shards is None else rendezvous_shard(doc_id(), next_shards)
    )
    placed = docs.select(
        doc_id(),
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        rendezvous_shard(doc_id(), shards).alias("shard"),
        later.cast("int").alias("next_shard"),
    )
    record = ["doc_id", "size", "text_crc32"]
    numbered = add_shuffled_row_number(
        stage_in_blocks(placed, "placed"), "shard", record, "slot"
    )
    return numbered.select(*record, "shard", "slot", "next_shard")


def write_shards(docs: DataFrame, shards: ShardSpec, path: str) -> None:
    """Write the documents as Parquet into a new folder, with a subfolder ``shard=N`` per shard.

    An input column named ``shard`` is replaced. Large shards are written by several tasks.
    """
    placed = docs.withColumn("shard", rendezvous_shard(doc_id(), shards))
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
