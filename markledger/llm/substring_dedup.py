"""Substring deduplication: remove passages that appear anywhere in an earlier document.

Texts are split into content-defined chunks. A single chunk is too short to identify a duplicate, so
its digest is chained with those of the following chunks until they form a *passage* of enough words.
Each passage is owned by the document with the smallest id that contains the same consecutive chunks,
and is removed from all others. Texts are chunked once, and only digests and offsets are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markledger.llm.addresses import ADDRESS_COLUMNS, AddressedTable, VerdictStore
from markledger.llm.arrays import RaggedArray, differs_from_previous
from markledger.llm.chunking import chain_chunks, chunk_texts
from markledger.llm.documents import doc_id, sanitize_text
from markledger.llm.workers import Columns, map_chunks

RESULT_SCHEMA = """
    doc_id long, text string, spans array<struct<start long, end long>>, removed_chars long"""

_CLAIM_SCHEMA = """
    block long, place int, doc_id long, start int, end int, digest long, check int,
    slab long, leads boolean"""
_PASSAGE_KEY = ("digest", "check")


def _build_passage_claims(
    batch: pa.RecordBatch, chunk_words: int, min_words: int
) -> Columns:
    """Return one ownership claim per passage occurrence in the batch.

    Passages duplicated within the batch carry the batch id in ``slab``, and ``leads`` marks the
    earliest occurrence. Identical passages that overlap, as in a text that keeps repeating a few
    words, are merged into one claim.
    """
    passages = chain_chunks(chunk_texts(batch["text"], chunk_words), min_words)
    doc_ids = batch["doc_id"].take(passages.text)
    is_null_id = doc_ids.is_null().to_numpy(zero_copy_only=False)
    order = np.lexsort(
        (doc_ids.fill_null(0).to_numpy(), is_null_id, passages.check, passages.digest)
    )
    text_index, start, end, digest, check = (column[order] for column in passages)
    is_first = differs_from_previous(digest) | differs_from_previous(check)
    starts_claim = (
        is_first | differs_from_previous(text_index) | (start > np.roll(end, 1))
    )
    is_first, end, order = (
        is_first[starts_claim],
        end[np.roll(starts_claim, -1)],
        order[starts_claim],
    )
    is_unique = is_first & np.roll(is_first, -1)

    # Emit claims in text order, which compresses best.
    text_order = np.argsort(order)
    claims = {
        name: column[order[text_order]] for name, column in passages._asdict().items()
    }
    source_columns = {
        name: batch[name].take(claims["text"]) for name in (*ADDRESS_COLUMNS, "doc_id")
    }
    batch_id = np.full(
        len(order), batch["block"][0].as_py() ^ batch["place"][0].as_py()
    )
    dedup_columns = {
        "end": end[text_order],
        "leads": is_first[text_order],
        "slab": pa.array(batch_id, mask=is_unique[text_order]),
    }
    return claims | source_columns | dedup_columns


def _find_duplicate_passages(
    docs: AddressedTable, chunk_words: int, min_words: int
) -> DataFrame:
    """Return the sorted byte ``ranges`` of duplicate passages for each row that has any.

    A passage's owner is first resolved across batches, using only the first claim from each, and
    then propagated within each batch. This avoids skew: no task sees every copy of a common passage.
    """
    texts_df = docs.select(doc_id(), sanitize_text())
    claims_df = map_chunks(
        texts_df,
        lambda batch: _build_passage_claims(batch, chunk_words, min_words),
        _CLAIM_SCHEMA,
    )
    cross_batch_window = Window.partitionBy(
        *_PASSAGE_KEY, F.when(~F.col("leads"), F.col("slab"))
    )
    batch_window = Window.partitionBy(*_PASSAGE_KEY, "slab")
    is_duplicate = F.coalesce(
        F.col("owner") < F.col("doc_id"), F.col("owner").isNotNull()
    )
    return (
        claims_df.withColumn("owner", F.min("doc_id").over(cross_batch_window))
        .filter(is_duplicate | F.col("slab").isNotNull())
        .withColumn("owner", F.min("owner").over(batch_window))
        .filter(is_duplicate)
        .groupBy(*ADDRESS_COLUMNS)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("ranges"))
    )


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Merge adjacent or overlapping ranges. The input must be sorted."""
    merged_start = merged_end = -1
    for start, end in ranges:
        if start > merged_end:
            if merged_end > merged_start:
                yield merged_start, merged_end
            merged_start = start
        merged_end = max(merged_end, end)
    if merged_end > merged_start:
        yield merged_start, merged_end


def _remove_byte_ranges(
    text: bytes, ranges: Iterable[tuple[int, int]]
) -> tuple[str, list[tuple], int]:
    """Return the text without the byte ranges, the ranges in code points, and their total length."""
    kept_parts = []
    spans = []
    byte_offset = 0
    char_offset = 0
    for start, end in ranges:
        kept_parts.append(text[byte_offset:start].decode())
        span_start = char_offset + len(kept_parts[-1])
        byte_offset = end
        char_offset = span_start + len(text[start:end].decode())
        spans.append((span_start, char_offset))
    return (
        "".join([*kept_parts, text[byte_offset:].decode()]),
        spans,
        sum(end - start for start, end in spans),
    )


def remove_repeated_passages(
    docs: DataFrame, chunk_words: int = 11, min_words: int = 25
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, removed ``spans`` and ``removed_chars``.

    Every removed word is part of a passage of at least ``min_words`` that appears contiguously in
    one earlier document. Chunks have up to ``chunk_words`` words; those that straddle either end of
    a duplicate are kept. With the defaults, a passage of 50 ordinary words is always detected and
    one of fewer than 25 is never removed.

    Matching is byte-exact, using 96-bit digests. The first occurrence of a passage is kept, as are
    repeats within one document. Spans are code point offsets into the original text. Rows with the
    same id count as one document, null ids sort last, and a null text is returned as an empty
    string. Long texts are chunked in full, extra columns are ignored, and an empty input produces
    no rows.
    """
    if not 0 < chunk_words < min_words:
        raise ValueError("chunk_words must be at least 1 and less than min_words")
    addressed_docs = AddressedTable.of(docs)
    duplicate_ranges = VerdictStore.post(
        _find_duplicate_passages(addressed_docs, chunk_words, min_words),
        F.struct(*(F.col("ranges")[bound].alias(bound) for bound in ("start", "end"))),
    )

    def deduplicate_batch(batch: pa.RecordBatch) -> Columns:
        bounds = duplicate_ranges.fetch(batch["block"], batch["place"]).flatten()
        columns = (
            RaggedArray.of_bytes(batch["text"]),
            *map(RaggedArray.of_lists, bounds),
        )
        results = [
            _remove_byte_ranges(
                text.tobytes(),
                _merge_ranges(zip(starts.tolist(), ends.tolist(), strict=True)),
            )
            for text, starts, ends in zip(
                *map(RaggedArray.sequences, columns), strict=True
            )
        ]
        texts, spans, removed_chars = zip(*results, strict=True)
        return {
            "doc_id": batch["doc_id"],
            "text": texts,
            "spans": spans,
            "removed_chars": removed_chars,
        }

    return map_chunks(
        addressed_docs.select(doc_id(), sanitize_text()),
        deduplicate_batch,
        RESULT_SCHEMA,
    )
