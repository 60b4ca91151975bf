"""Queries that apply each operator to a whole table, as functions of ``(spark, data_dir)``.

Each query reports its operator's output, summarizing large values as counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.llm import byte_pairs
from markledger.llm.exact_dedup import find_exact_duplicates
from markledger.llm.jaccard import JaccardJoin
from markledger.llm.lexical_search import search
from markledger.llm.licenses import LICENSE_NAMES, scan_licenses
from markledger.llm.packing import pack_pieces, tokenize_into_pieces
from markledger.llm.quality import assess_quality
from markledger.llm.secret_scan import PATTERN_KINDS, scan_secrets
from markledger.llm.sentence_pieces import encode_documents
from markledger.llm.sharding import assign_shards
from markledger.llm.substring_dedup import remove_repeated_passages
from markledger.llm.warc.reader import read_archives
from markledger.llm.warc.writer import write_archives
from markledger.storage import scratch_path

NUM_SHARDS = 40
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MATCHES_PER_ITEM = 50


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    """Return the file's path in ``tokenizer_dir``, defaulting to the local ``$TOKENIZER_DIR``."""
    return f"{tokenizer_dir or 'file://' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id is kept."""
    groups = find_exact_duplicates(read_documents(spark, data_dir), keep_largest=True)
    text_sha256 = F.lower(F.hex("digest")).alias("text_sha256")
    return groups.select("doc_id", "keep_id", "group_size", "kept", text_sha256)


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, and its shard if one more shard were added."""
    return assign_shards(
        read_documents(spark, data_dir), NUM_SHARDS, NUM_SHARDS + 1
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        F.col("next_shard").alias("grown_shard"),
    )


def _format_labels(matches: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license name positions, labels and best match similarity."""
    matches = F.col("matches")
    license_names = [notice.phrase for notice in LICENSE_NAMES]
    name_matches = F.filter(matches, lambda match: match["phrase"].isin(license_names))
    similarities = F.transform(
        matches, lambda match: 1 - match["edits"] / F.length(match["phrase"])
    )
    spans = F.transform(
        matches,
        lambda match: F.concat_ws(
            ":", *(match[field] for field in ("label", "start", "end"))
        ),
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(name_matches).cast("long").alias("n_base"),
        F.array_min(name_matches["word"]).alias("first_word"),
        F.array_max(name_matches["word"]).alias("last_word"),
        _format_labels(name_matches).alias("base_labels"),
        _format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(similarities), F.lit(0.0)).alias("score"),
        F.array_join(spans, ",").alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failed rules, host verdict and ``kept`` flag."""
    base_rules = F.array(F.lit("too_short"), F.lit("repeated_words"))
    return assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed_rules", base_rules).alias("base_failed"),
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    model_path = _resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return encode_documents(
        read_documents(spark, data_dir), model_path, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _format_spans(findings: Column) -> Column:
    spans = F.transform(
        findings,
        lambda finding: F.concat_ws(
            ":", finding["kind"], finding["start"], finding["end"]
        ),
    )
    return F.array_join(spans, ",")


def _filter_findings_by_kind(*kinds: str) -> Column:
    return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern matches, plus all finding spans."""
    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(_filter_findings_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(_format_spans(_filter_findings_by_kind(*PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("findings")).alias("spans"),
        F.size(F.array_remove("findings.confirmed", False))
        .cast("long")
        .alias("n_confirmed"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard similarity 0.8 on 5-word shingles."""
    return JaccardJoin(read_documents(spark, data_dir)).groups()


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives in scratch space and read the records back.

    Newly written archives have no gaps. Storage corruption would appear as a row with ``problem``
    set.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return read_archives(write_archives(pages, scratch_path(spark, "archives"))).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def sequence_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize ``docs`` and split the token ids into pieces that each fit in one sequence."""
    tokenizer_path = _resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return tokenize_into_pieces(docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the sequence, offset and token id checksum of every packed document piece."""
    pieces = sequence_pieces(read_documents(spark, data_dir), tokenizer_dir)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur in an earlier document and report the removed spans."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        (F.col("removed_chars") > 0).alias("has_repeats"),
        F.size("spans").cast("long").alias("n_spans"),
        "removed_chars",
        "spans",
        "text",
    )


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level BPE token count and digests of its ids and decoded text."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = _resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    return byte_pairs.encode_documents(
        docs, tokenizer_path, packed=True, with_decoded=True
    ).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top BM25 matches for each benchmark item, to help detect contamination."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return search(read_documents(spark, data_dir), items, MATCHES_PER_ITEM)
