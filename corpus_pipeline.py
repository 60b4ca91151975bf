"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage.
All but the last return documents with their input columns. Edge cases follow the behaviour of
each operator: null, empty and short texts fail the quality rules, and either deduplication stage
reduces duplicate rows to one.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.llm.exact_dedup import drop_exact_duplicates
from markledger.llm.jaccard import JaccardJoin
from markledger.llm.packing import pack_pieces
from markledger.llm.quality import drop_low_quality
from markledger.llm.queries import SEQUENCE_TOKENS, read_documents, sequence_pieces
from markledger.llm.secret_scan import REDACTION, redact_secrets
from markledger.session import build_session
from markledger.storage import scratch_path


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a rejected host."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    return drop_exact_duplicates(docs, keep_largest=True)


def jaccard_join(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each connected component of near duplicates."""
    return JaccardJoin(docs).survivors()


def secret_scan(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for texts that contain a redaction marker.

    No documents are dropped. An ``n_chars`` column that is not ``int`` or ``bigint`` is assumed to
    be unrelated and is left unchanged.
    """
    redacted_df = redact_secrets(docs)
    n_chars_type = dict(docs.dtypes).get("n_chars")
    if n_chars_type not in ("int", "bigint"):
        return redacted_df
    redacted_length = F.when(F.col("text").contains(REDACTION), F.length("text"))
    return redacted_df.withColumn("n_chars", F.coalesce(redacted_length, "n_chars"))


def best_fit_packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and return each piece's token ids and position in a sequence."""
    packed_df = pack_pieces(sequence_pieces(docs), SEQUENCE_TOKENS)
    return packed_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("jaccard_join", jaccard_join),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the final stage's output.

    Each stage's output is written as Parquet to ``<output_dir>/<stage>``, which must not exist
    yet, and read back for the next stage. Without ``output_dir``, outputs go to a scratch
    directory that lasts for the lifetime of the application.
    """
    docs = read_documents(spark, data_dir)
    base_dir = output_dir or scratch_path(spark, "pipeline")
    for name, stage_fn in STAGES:
        stage_fn(spark, docs, data_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the result of every stage")
    run(build_session(), **vars(parser.parse_args()))
