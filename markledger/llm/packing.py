"""Best-fit packing of tokenized documents into training sequences.

Best-fit-decreasing (Ding et al., "Fewer Truncations Improve Language Modeling") treats pieces of
equal length as interchangeable, so it can be planned from the length histogram alone. That has at
most one row per possible length, regardless of corpus size. The plan allocates slots to each
length, and pieces are assigned to those slots by their rank within that length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.llm.arrays import RaggedArray, offsets_of
from markledger.llm.documents import doc_id, sanitize_text
from markledger.llm.numbering import add_shuffled_row_number, stage_in_blocks
from markledger.llm.tokens import tokenizer_of_worker
from markledger.llm.workers import Columns, map_chunks, broadcast_file


class SlotRange(NamedTuple):
    """Slots for ``pieces`` equal-length pieces, ``per_sequence`` in each consecutive sequence."""

    length: int
    first_rank: int
    pieces: int
    per_sequence: int
    first_sequence: int
    first_offset: int


class _SequenceRun(NamedTuple):
    """Consecutive sequences with equal remaining capacity (``room``). Runs sort smallest first."""

    room: int
    first: int
    count: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan best-fit-decreasing packing from a length histogram, in time independent of the counts.

    The best-fit sequence for a piece remains the best fit for further pieces of that length until
    no more fit, so a whole run of equivalent sequences can be filled in a single step.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    plan: list[SlotRange] = []
    runs = [_SequenceRun(capacity, 0, sum(histogram.values()))]
    for length, total in sorted(histogram.items(), reverse=True):
        n_placed = 0
        while n_placed < total:
            run = runs.pop(bisect_left(runs, (length,)))
            per_sequence = min(run.room // length, total - n_placed)
            n_sequences = min(run.count, (total - n_placed) // per_sequence)
            plan.append(
                SlotRange(
                    length,
                    n_placed,
                    n_sequences * per_sequence,
                    per_sequence,
                    run.first,
                    capacity - run.room,
                )
            )
            n_placed += n_sequences * per_sequence
            insort(
                runs,
                _SequenceRun(run.room - per_sequence * length, run.first, n_sequences),
            )
            if n_sequences < run.count:
                insort(
                    runs,
                    _SequenceRun(
                        run.room, run.first + n_sequences, run.count - n_sequences
                    ),
                )
    return plan


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each row, append ``eos_id``, and split only documents longer than ``capacity``.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` offset in the document,
    ``length``, and ``ids`` as little-endian uint32 values. A null or empty text gives one piece
    containing only ``eos_id``. Duplicate rows and null ids are processed like any other row, and
    extra columns are ignored.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    broadcast_tokenizer = broadcast_file(docs.sparkSession, tokenizer_path)

    def tokenize_batch(batch: pa.RecordBatch) -> Columns:
        tokens = tokenizer_of_worker(broadcast_tokenizer.value).encode(batch["text"])
        ids = np.insert(tokens.values, tokens.offsets[1:], eos_id).astype(
            "<u4", copy=False
        )
        lengths = tokens.lengths + 1
        n_pieces = -(-lengths // capacity)
        row_idx = np.repeat(np.arange(len(batch)), n_pieces)
        piece_idx = np.arange(len(row_idx)) - offsets_of(n_pieces)[row_idx]
        pieces = RaggedArray(
            ids,
            np.append(offsets_of(lengths)[row_idx] + piece_idx * capacity, len(ids)),
        )
        return {
            "doc_id": batch["doc_id"].take(row_idx),
            "piece": piece_idx,
            "start": piece_idx * capacity,
            "length": pieces.lengths,
            "ids": pieces.to_binary(),
        }

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_chunks(docs.select(doc_id(), sanitize_text()), tokenize_batch, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, both zero-based and without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``; other columns are preserved. Pieces
    of equal length are ranked by a hash of all their columns, which mixes documents
    deterministically. Duplicate rows get separate slots, existing ``sequence_id`` and ``offset``
    columns are overwritten, and empty input gives an empty result.
    """
    columns = list(pieces.drop("sequence_id", "offset"))
    # Cast to string so that columns of any type can be hashed.
    content_hash = F.xxhash64(*(column.cast("string") for column in columns)).alias(
        "content"
    )
    row_struct = F.struct(*columns).alias("row")
    staged = stage_in_blocks(
        pieces.select("doc_id", "piece", "length", content_hash, row_struct), "pieces"
    )
    # Put all invalid lengths in a single bin to bound the size of the histogram.
    length = F.when(F.col("length").between(1, capacity), F.col("length")).otherwise(0)
    histogram = dict(staged.groupBy(length).count().collect())
    # Each length splits at most two sequence runs, and each step either more than halves a run's
    # remaining capacity or finishes a length. This bounds the plan to a few dozen rows per length.
    slots = np.array(plan_slots(histogram, capacity), np.int64).reshape(
        -1, len(SlotRange._fields)
    )
    plan = pieces.sparkSession.createDataFrame(
        pa.table(list(slots.T), SlotRange._fields)
    )

    ranked = add_shuffled_row_number(
        staged, "length", ["doc_id", "piece", "content"], "rank"
    )
    slot_idx = F.col("rank") - F.col("first_rank")
    assigned = ranked.join(F.broadcast(plan), "length").filter(
        (slot_idx >= 0) & (slot_idx < F.col("pieces"))
    )
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", slot_idx, F.col("per_sequence")
    )
    offset = F.col("first_offset") + slot_idx % F.col("per_sequence") * F.col("length")
    return assigned.select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
