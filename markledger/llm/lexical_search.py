"""Exact BM25 top-k retrieval for many queries, using integer scores.

The corpus is tokenised once per block of queries, and only the frequencies of the query terms are
kept. Spark aggregates the corpus statistics from those. Each task then builds and searches impact
lists for its own documents, so only its top-k hits are shuffled, not the texts or postings.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markledger.llm.arrays import RaggedArray, WordSequences, offsets_of
from markledger.llm.best_position import HIT_DTYPE, ImpactLists, TopKHits
from markledger.llm.documents import doc_id, sanitize_text
from markledger.llm.staging import stage
from markledger.llm.workers import Columns, map_partition, map_chunks

RESULT_SCHEMA = "item_id long, rank int, doc_id long, score long"

# Limits on the text size and the number of hits for each block of queries broadcast to executors.
BLOCK_BYTES = 4 << 20
BLOCK_HITS = 1 << 20
# Number of salt buckets used for a partial top-k of each query's hits before the final top-k.
_LANES = 256

# Lowercases A-Z and maps every non-alphanumeric ASCII byte to a space.
_LOWERCASE_TABLE = np.arange(256, dtype=np.uint8)
_LOWERCASE_TABLE[:128] = ord(" ")
_LOWERCASE_TABLE[
    list((string.digits + string.ascii_lowercase + string.ascii_uppercase).encode())
] = list((string.digits + string.ascii_lowercase * 2).encode())


@dataclass(frozen=True)
class Bm25Params:
    """BM25 parameters: k1 in tenths and b in percent.

    Each term contributes ``weight * (10**9 * tf div (1000 * tf + k1_tenths * norm))`` to a score.
    """

    k1_tenths: int = 20
    b_percent: int = 50

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must be from 0 to 100 percent"
            )

    def weight(self, doc_freq: Column, n_docs: int) -> Column:
        """Return the inverse document frequency, scaled by 1000 and rounded down."""
        return F.floor(1000 * F.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def norm(self, length: Column, n_docs: int, total_length: int) -> Column:
        """Return the length normalisation ``1 - b + b * length / mean_length``, in percent."""
        scaled = length.cast("decimal(19)") * (self.b_percent * n_docs)
        return (
            100 - self.b_percent + F.call_function("div", scaled, F.lit(total_length))
        )

    def impacts(
        self, weights: np.ndarray, term_freqs: np.ndarray, norms: np.ndarray
    ) -> np.ndarray:
        term_freqs = term_freqs.astype(np.int64)
        return weights * (
            10**9 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


def _tokenize_terms(texts: pa.Array) -> WordSequences:
    raw = RaggedArray.of_bytes(texts)
    normalized = RaggedArray(_LOWERCASE_TABLE.take(raw.values), raw.offsets).to_binary()
    return WordSequences.between_spaces(normalized.view(pa.large_string()))


def _compute_term_frequencies(
    row_indices: np.ndarray, terms: np.ndarray, n_rows: int
) -> tuple[RaggedArray, RaggedArray]:
    """Return the distinct terms of each row and their frequencies."""
    pairs, counts = np.unique(
        row_indices.astype(np.int64) << 32 | terms, return_counts=True
    )
    offsets = offsets_of(np.bincount(pairs >> 32, minlength=n_rows))
    return RaggedArray(pairs.astype(np.int32), offsets), RaggedArray(
        counts.astype(np.int32), offsets
    )


def _split_into_blocks(items: DataFrame, k: int, depth: int = 0) -> Iterator[pa.Table]:
    """Hash-partition the items into size-limited blocks. An oversized item gets its own block."""
    distinct_id_count = F.count_distinct(F.struct("item_id"))
    n_items, n_bytes = items.agg(
        distinct_id_count, F.sum(F.octet_length("text") + 1)
    ).first()
    n_blocks = math.ceil(max((n_bytes or 0) / BLOCK_BYTES, n_items * k / BLOCK_HITS))
    if min(n_blocks, n_items) > 1:
        bucket = F.pmod(F.xxhash64("item_id", F.lit(depth)), F.lit(2 * n_blocks))
        for bucket_id in range(2 * n_blocks):
            yield from _split_into_blocks(
                items.filter(bucket == bucket_id), k, depth + 1
            )
    elif n_items:
        yield items.toArrow()


def _count_document_terms(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return ``length`` and in-vocabulary ``terms`` and ``counts`` for each document with terms."""
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count_terms(batch: pa.RecordBatch) -> Columns:
        words = _tokenize_terms(batch["text"])
        term_ids = (
            pc.index_in(words.vocabulary, broadcast_vocabulary.value)
            .fill_null(-1)
            .to_numpy()
        )
        all_terms = RaggedArray(term_ids[words.texts.values], words.texts.offsets)
        query_terms = all_terms.where(all_terms.values >= 0)
        terms, counts = _compute_term_frequencies(
            query_terms.owners(), query_terms.values, len(batch)
        )
        list_columns = {"terms": terms.to_lists(), "counts": counts.to_lists()}
        return {"doc_id": batch["doc_id"], "length": all_terms.lengths, **list_columns}

    schema = "doc_id long, length long, terms array<int>, counts array<int>"
    term_counts = map_chunks(
        docs.select(doc_id(), sanitize_text()), count_terms, schema
    )
    staged = stage(term_counts.filter("length > 0"), "term-counts")
    broadcast_vocabulary.unpersist()
    return staged


def _compute_term_weights(
    term_counts: DataFrame, n_terms: int, n_docs: int, scoring: Bm25Params
) -> np.ndarray:
    doc_freqs = (
        term_counts.select(F.explode("terms").alias("term")).groupBy("term").count()
    )
    idf_table = doc_freqs.select(
        "term", scoring.weight(F.col("count"), n_docs)
    ).toArrow()
    weights = np.zeros(n_terms, np.int64)
    weights[idf_table[0].to_numpy()] = idf_table[1].to_numpy()
    return weights


def _build_impact_lists(
    batch: pa.RecordBatch, weights: np.ndarray, scoring: Bm25Params
) -> ImpactLists:
    docs = np.zeros(len(batch), HIT_DTYPE)
    docs["doc_id"] = batch["doc_id"].fill_null(0).to_numpy()
    docs["unnamed"] = batch["doc_id"].is_null().to_numpy(zero_copy_only=False)
    terms = RaggedArray.of_lists(batch["terms"])
    counts = RaggedArray.of_lists(batch["counts"])
    norms = np.repeat(batch["norm"].to_numpy(), terms.lengths)
    impacts = scoring.impacts(weights[terms.values], counts.values, norms)
    return ImpactLists(docs, terms, impacts, len(weights))


def _select_top_k(hits: DataFrame, k: int, *group_cols: str) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def _search_block(
    docs: DataFrame, items: pa.Table, k: int, scoring: Bm25Params
) -> DataFrame:
    encoded_ids = (
        items["item_id"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    words = _tokenize_terms(items["text"].combine_chunks())
    query_indices = encoded_ids.indices.to_numpy()[words.texts.owners()]
    queries, _ = _compute_term_frequencies(
        query_indices, words.texts.values, len(encoded_ids.dictionary)
    )

    term_counts = _count_document_terms(docs, words.vocabulary)
    n_docs, total_length = term_counts.agg(F.count("*"), F.sum("length")).first()
    weights = _compute_term_weights(term_counts, len(words.vocabulary), n_docs, scoring)
    broadcast_queries = docs.sparkSession.sparkContext.broadcast(
        (encoded_ids.dictionary, queries, weights)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        item_ids, queries, weights = broadcast_queries.value
        # Carry the top-k across batches, so its score threshold lets later searches stop earlier.
        top_k_by_query = [TopKHits(k) for _ in range(len(item_ids))]
        for batch in batches:
            impact_lists = _build_impact_lists(batch, weights, scoring)
            for query, top_k in zip(queries.sequences(), top_k_by_query, strict=True):
                impact_lists.search(query, top_k)
        hits = np.concatenate([top_k.hits for top_k in top_k_by_query])
        item_indices = np.repeat(
            np.arange(len(top_k_by_query)),
            [len(top_k.hits) for top_k in top_k_by_query],
        )
        doc_ids = pa.array(hits["doc_id"].copy(), mask=hits["unnamed"].copy())
        yield {
            "item_id": item_ids.take(item_indices),
            "doc_id": doc_ids,
            "score": hits["score"].copy(),
        }

    norm = scoring.norm(F.col("length"), n_docs, total_length or 1).alias("norm")
    postings = term_counts.filter(F.size("terms") > 0).select(
        "doc_id", norm, "terms", "counts"
    )
    hits = map_partition(
        postings, search_partition, "item_id long, doc_id long, score long", "terms"
    )
    partial_top_k = _select_top_k(
        hits.withColumn("lane", F.spark_partition_id() % _LANES), k, "item_id", "lane"
    )
    final_top_k = _select_top_k(partial_top_k, k, "item_id")
    ranked = stage(final_top_k.select("item_id", "rank", "doc_id", "score"), "hits")
    broadcast_queries.unpersist()
    return ranked


def search(
    docs: DataFrame, items: DataFrame, k: int = 50, scoring: Bm25Params = Bm25Params()
) -> DataFrame:
    """Return the top ``k`` documents for each query (``item_id``, ``text``) in ``RESULT_SCHEMA``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Query
    terms are deduplicated. Only positive scores are ranked, and ties are broken by ascending id,
    nulls last. Corpus statistics cover all documents with at least one term.

    Null or empty texts have no terms, and long texts are not truncated. Duplicate documents are
    counted and ranked separately. Rows of ``items`` that share an id, including a null id, form
    one query with all their terms. Extra columns are ignored, and the result is empty if either
    input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = items.select(F.col("item_id").cast("long"), sanitize_text())
    results = [
        _search_block(docs, block, k, scoring)
        for block in _split_into_blocks(queries, k)
    ]
    if not results:
        return docs.sparkSession.createDataFrame([], RESULT_SCHEMA)
    return reduce(DataFrame.union, results)
