"""Shingle (word n-gram) sets, and counts of the shingles that are unique to each set.

Each n-gram is represented by a 64-bit hash. Two texts of 1,000 words have a hash collision about
once in 10^13 comparisons.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markledger.llm.addresses import ADDRESS_COLUMNS, AddressedTable, VerdictStore
from markledger.llm.arrays import (
    RaggedArray,
    WordSequences,
    differs_from_previous,
    offsets_of,
)
from markledger.llm.documents import row_key, sanitize_text
from markledger.llm.workers import Columns, map_chunks

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Sentinel owner for an n-gram that is already known to occur in more than one set.
_MULTIPLE_OWNERS = 0
# Stored text takes at least about three bytes per distinct n-gram.
_FILE_BYTES_PER_RANGE = 3_000_000
_MIN_RANGES = 512


def build_shingle_sets(texts: pa.Array, ngram_size: int) -> RaggedArray:
    """Return each text's distinct n-grams of ``ngram_size`` words as sorted hashes.

    ASCII letters are lowercased. A text with fewer words yields a single n-gram, and a text
    without words yields none.
    """
    words = WordSequences.between_spaces(pc.ascii_lower(texts))
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)

    # Zero-pad every text so that a short one still fills a complete n-gram.
    lengths = words.texts.lengths
    padding = ngram_size - 1
    padded = np.zeros(len(words.texts.values) + (len(lengths) + 1) * padding, np.uint64)
    positions = np.arange(len(words.texts.values)) + words.texts.owners() * padding
    padded[positions] = word_hashes[words.texts.values]
    hashes = np.zeros(len(padded) - padding, np.uint64)
    for i in range(ngram_size):
        hashes += padded[i : i + len(hashes)]
        hashes *= _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(29)

    counts = np.maximum(lengths - padding, np.minimum(lengths, 1))
    offsets = offsets_of(counts)
    shifts = offsets_of(lengths + padding)[:-1] - offsets[:-1]
    starts = np.arange(offsets[-1]) + np.repeat(shifts, counts)
    shingles = RaggedArray(hashes[starts].view(np.int64), offsets)
    for text_shingles in shingles.sequences():
        text_shingles.sort()
    is_first = differs_from_previous(shingles.values)
    is_first[offsets[:-1][counts > 0]] = True
    return shingles.where(is_first)


def _compute_set_digests(sets: RaggedArray) -> tuple[list[bytes], np.ndarray]:
    """Return each set's 128-bit digest, and its first 64 bits as an id that is cheaper to shuffle."""
    digests = [xxhash.xxh3_128_digest(shingles) for shingles in sets.sequences()]
    return digests, np.frombuffer(b"".join(digests), "<i8")[::2].copy()


def build_node_shingle_sets(
    docs: AddressedTable, nodes: VerdictStore, ngram_size: int
) -> DataFrame:
    """Return ``node`` and its ``shingles`` for each row that has a node id in ``nodes``."""

    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        node_ids = nodes.fetch(batch["block"], batch["place"])
        sets = build_shingle_sets(batch["text"].filter(node_ids.is_valid()), ngram_size)
        return {"node": node_ids.drop_null(), "shingles": sets.to_lists()}

    return map_chunks(
        docs.select(sanitize_text()), shingle_batch, "node long, shingles array<long>"
    )


def _sort_and_flag_shared_keys(
    keys: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return keys and owners sorted by key, and a mask of the keys with more than one owner."""
    order = np.argsort(keys)
    keys, owners = keys[order], owners[order]
    group_starts = np.flatnonzero(differs_from_previous(keys))
    is_shared = np.minimum.reduceat(owners, group_starts) != np.maximum.reduceat(
        owners, group_starts
    )
    return keys, owners, np.repeat(is_shared, np.diff(group_starts, append=len(keys)))


def _partition_by_range(
    sets: RaggedArray, owners: np.ndarray, num_ranges: int, sample_fraction: float
) -> tuple[pa.Table, np.ndarray]:
    """Partition a batch's sampled n-grams by hash ``range`` and count those unique to each set.

    N-grams are deduplicated within the batch before the shuffle. Within a range each one is
    represented by 32 bits; a collision can only lower a set's count of unique n-grams.
    """
    hashes = sets.values.view(np.uint64)
    half_bits = np.uint64(32)
    range_width = np.uint64(math.ceil(2**32 * sample_fraction / num_ranges))
    keys = ((hashes >> half_bits) // range_width) << half_bits | hashes.astype(
        np.uint32
    )
    is_sampled = keys >> half_bits < num_ranges
    keys, key_owners, is_shared = _sort_and_flag_shared_keys(
        keys[is_sampled], owners[sets.owners()[is_sampled]]
    )
    is_first = differs_from_previous(keys)
    keys = keys[is_first]
    key_owners = np.where(is_shared, _MULTIPLE_OWNERS, key_owners)[is_first]
    range_starts = np.flatnonzero(differs_from_previous(keys >> half_bits))
    offsets = np.append(range_starts, len(keys))
    packed = {
        "range": (keys[range_starts] >> half_bits).astype(np.int64),
        "tails": RaggedArray(keys.astype(np.uint32), offsets).to_binary(),
        "owners": RaggedArray(key_owners, offsets).to_binary(),
    }
    sole_owners = np.sort(key_owners[key_owners != _MULTIPLE_OWNERS])
    return pa.table(packed), sole_owners.searchsorted(
        owners, "right"
    ) - sole_owners.searchsorted(owners)


def _count_shared_shingles(arrivals: pa.Table) -> pa.Table:
    """Count each owner's n-grams in one range that other batches show to be shared.

    Summary rows are passed through.
    """
    shingle_rows = arrivals.filter(arrivals["summary"].is_null())
    low_bits, owners = (
        RaggedArray.of_bytes(shingle_rows[name].combine_chunks()).values.view(dtype)
        for name, dtype in (("tails", np.uint32), ("owners", np.int64))
    )
    low_bits, owners, is_shared = _sort_and_flag_shared_keys(low_bits, owners)
    is_newly_shared = is_shared & (owners != _MULTIPLE_OWNERS)
    order = np.lexsort((low_bits[is_newly_shared], owners[is_newly_shared]))
    low_bits = low_bits[is_newly_shared][order]
    owners = owners[is_newly_shared][order]
    # Duplicates of a set may report the same n-gram from several batches; count it only once.
    is_first = differs_from_previous(low_bits) | differs_from_previous(owners)
    shared_counts = pa.table(
        list(np.unique(owners[is_first], return_counts=True)), ["owner", "lost"]
    )
    summaries = arrivals.select(["owner", "summary"]).drop_null()
    return pa.concat_tables(
        [shared_counts, summaries], promote_options="default"
    ).combine_chunks()


def compute_set_stats(
    docs: AddressedTable, ngram_size: int, sample_fraction: float
) -> DataFrame:
    """Compute shingle set statistics in one pass, keyed by ``owner``, the set's 64-bit id.

    The result has two kinds of rows. Each input row yields a ``summary``: a ``row`` key that sorts
    by id and ends in the row address, the set's ``digest`` and ``size``, and ``claimed``, the number
    of n-grams unique to the set within its batch. Rows without a summary hold ``lost``, the number
    of those n-grams that other batches show to be shared. ``claimed - lost`` n-grams are therefore
    guaranteed to occur in no other set.

    Only the lowest ``sample_fraction`` of the hash space is counted. It is partitioned into ranges
    of under a million n-grams, and each batch emits one packed row per range.
    """
    num_ranges = max(
        _MIN_RANGES,
        math.ceil(docs.file_bytes() * sample_fraction / _FILE_BYTES_PER_RANGE),
    )

    def compute_batch_stats(batch: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(batch["text"], ngram_size)
        digests, owners = _compute_set_digests(sets)
        shingle_rows, unique_counts = _partition_by_range(
            sets, owners, num_ranges, sample_fraction
        )
        stats = {
            "row": batch["row"],
            "digest": digests,
            "size": sets.lengths,
            "claimed": unique_counts,
        }
        block, position = (
            batch["row"].field(name).to_numpy() for name in ADDRESS_COLUMNS
        )
        summary = pa.record_batch(stats).to_struct_array()
        range_ids = (block ^ position) % num_ranges
        summaries = pa.table({"range": range_ids, "owner": owners, "summary": summary})
        output = pa.concat_tables([shingle_rows, summaries], promote_options="default")
        return {name: output[name].combine_chunks() for name in output.column_names}

    keyed_df = docs.select(row_key(), sanitize_text())
    rows_df = keyed_df.select(
        F.struct("row_key.*", *ADDRESS_COLUMNS).alias("row"), "text"
    )
    key_type = rows_df.schema["row"].dataType.simpleString()
    summary_ddl = (
        f"summary struct<row {key_type}, digest binary, size long, claimed long>"
    )
    return (
        map_chunks(
            rows_df,
            compute_batch_stats,
            f"range long, tails binary, owners binary, owner long, {summary_ddl}",
        )
        .groupBy("range")
        .applyInArrow(_count_shared_shingles, f"owner long, lost long, {summary_ddl}")
        .groupBy("owner", "summary")
        .agg(F.sum("lost").alias("lost"))
    )
