"""Rule-based quality filtering at the document and host level.

If a host serves mostly low-quality documents, its remaining documents are rejected too. Small
samples are noisy, so each host's failure rate is first shrunk towards the corpus rate using a beta
prior fitted to all hosts (empirical Bayes).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.llm.addresses import ADDRESS_COLUMNS, AddressedTable
from markledger.llm.arrays import (
    RaggedArray,
    WordSequences,
    is_space,
    is_utf8_start_byte,
)
from markledger.llm.documents import doc_id, sanitize_text
from markledger.llm.staging import stage
from markledger.llm.workers import prepare_workers, iter_chunk_slices
from markledger.relational import lookup

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Computing metrics is mostly hashing, which is faster when the hash tables fit in the CPU cache.
_BATCH_BYTES = 1 << 19
_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
# Captures the host of a URL or bare name, excluding scheme, user info, "www.", port and path.
_HOST_PATTERN = (
    r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:]*)"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds for documents and hosts. A value exactly at a threshold passes."""

    min_words: int = 50
    max_repeated_words_percent: int = 50
    max_repeated_lines_percent: int = 70
    max_symbols_per_100_words: int = 30
    mean_word_length: tuple[int, int] = (2, 20)
    # A host is rejected if its pass rate is below this fraction of the corpus pass rate.
    min_relative_pass_rate: float = 0.5

    def failures(self, metrics: Column) -> Column:
        """Return an array of the names of the rules that a document with these metrics fails."""
        words, chars, symbols, lines, dup_lines, repeats = (
            metrics[name] for name in METRIC_COLUMNS
        )
        min_length, max_length = self.mean_word_length
        conditions = {
            "too_short": words < self.min_words,
            "repeated_words": 100 * repeats > self.max_repeated_words_percent * words,
            "repeated_lines": 100 * dup_lines > self.max_repeated_lines_percent * lines,
            "symbols": 100 * symbols > self.max_symbols_per_100_words * words,
            "word_length": (chars < min_length * words) | (chars > max_length * words),
        }
        return F.array_compact(
            F.array(
                *(F.when(condition, name) for name, condition in conditions.items())
            )
        )


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate, with ``strength`` as its pseudo-count of documents."""

    mean: float
    strength: float


def _factorize(keys: np.ndarray) -> np.ndarray:
    """Encode the keys as dense integer codes, one per distinct key."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def _in_repeated_trigram(words: WordSequences) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    word_ids = words.texts.values
    text_ids = words.texts.owners()
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    bigrams = _factorize(
        (text_ids[starts] * vocab_size + word_ids[starts]) * vocab_size
        + word_ids[starts + 1]
    )
    trigrams = _factorize(bigrams * vocab_size + word_ids[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(word_ids), bool)
    for offset in range(3):
        mask[repeated_starts + offset] = True
    return mask


def _count_lines(text: np.ndarray) -> tuple[int, int]:
    """Return the number of non-blank lines and how many of them duplicate an earlier line."""
    lines = [line for line in text.tobytes().split(b"\n") if line.strip()]
    return len(lines), len(lines) - len(set(lines))


def _compute_batch_metrics(texts: pa.Array) -> pa.Array:
    raw = RaggedArray.of_bytes(texts)
    words = WordSequences.between_spaces(texts)
    n_lines, n_dup_lines = np.array(
        [_count_lines(text) for text in raw.sequences()], np.int64
    ).T
    columns = (
        words.texts.lengths,
        raw.count_each(is_utf8_start_byte(raw.values) & ~is_space(raw.values)),
        raw.count_each(_IS_SYMBOL[raw.values]),
        n_lines,
        n_dup_lines,
        words.texts.count_each(_in_repeated_trigram(words)),
    )
    return pa.StructArray.from_arrays(columns, METRIC_COLUMNS)


def _measure(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _compute_batch_metrics(texts[chunk])
            for chunk in iter_chunk_slices(texts, _BATCH_BYTES)
        ]
    )


def _measures(spark: SparkSession) -> Column:
    """Return a struct of ``METRIC_COLUMNS`` for each text. Words are split on ASCII whitespace."""
    prepare_workers(spark)
    return F.arrow_udf(_measure, ", ".join(f"{name} long" for name in METRIC_COLUMNS))(
        sanitize_text()
    )


def extract_host(source: Column) -> Column:
    """Return the lowercase host of a URL or source name without "www.", or null if it has none."""
    host = F.regexp_extract(F.lower(source.cast("string")), _HOST_PATTERN, 1)
    return F.nullif(F.btrim(host, F.lit(" .\t\r\n")), F.lit(""))


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit the prior to per-host ``documents`` and ``failed`` counts by the method of moments.

    Failure rates with no overdispersion give a strong prior, and rates near 0 and 1 give a weak
    one. The strength is clamped to between 2 and 1,000 documents, so a single page cannot get a
    host rejected and a large host's estimate is always dominated by its own data.
    """
    documents = F.col("documents").cast("double")
    failed = F.col("failed").cast("double")
    n_hosts, n_docs, n_failed, sum_sq_sizes, weighted_sum_sq_rates = host_counts.agg(
        F.count("*"),
        F.sum(documents),
        F.sum(failed),
        F.sum(documents * documents),
        F.sum(failed * failed / documents),
    ).first()
    min_strength, max_strength = 2.0, 1000.0
    mean = n_failed / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_docs == n_hosts or mean in (0.0, 1.0):
        return BetaPrior(mean, max_strength)
    chi_square = (weighted_sum_sq_rates - n_docs * mean * mean) / (mean * (1 - mean))
    correlation = (chi_square - (n_hosts - 1)) / (
        n_docs - sum_sq_sizes / n_docs - (n_hosts - 1)
    )
    strength = 1 / correlation - 1 if correlation > 0 else max_strength
    return BetaPrior(mean, min(max(strength, min_strength), max_strength))


def assess_hosts(checked_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Aggregate each document's ``host`` and ``failed_rules`` into one row per host.

    Each row has ``documents``, ``failed``, the smoothed ``host_failure_rate`` and
    ``host_rejected``.
    """
    counts = checked_docs.groupBy("host").agg(
        F.count("*").alias("documents"),
        F.count_if(F.size("failed_rules") > 0).alias("failed"),
    )
    hosts = stage(counts, "hosts").filter(F.col("host").isNotNull())
    prior = fit_prior(hosts)
    rate = (F.col("failed") + prior.mean * prior.strength) / (
        F.col("documents") + prior.strength
    )
    shortfall = rules.min_relative_pass_rate * (1 - prior.mean) - (1 - rate)
    # Round so that floating-point summation order in the prior cannot decide a tie.
    return hosts.withColumns(
        {
            "host_failure_rate": F.round(rate, 9),
            "host_rejected": F.round(shortfall, 9) > 0,
        }
    )


def _host_and_metric_columns(docs: DataFrame, source: str) -> tuple[Column, Column]:
    return extract_host(F.col(source)).alias("host"), _measures(
        docs.sparkSession
    ).alias("measures")


def _apply_host_verdicts(checked_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Join host verdicts to staged rows of ``host`` and ``failed_rules``, and add ``kept``."""
    verdicts = assess_hosts(checked_docs, rules).drop("documents", "failed")
    joined = lookup(checked_docs, verdicts, ["host"]).fillna({"host_rejected": False})
    return joined.withColumn(
        "kept", (F.size("failed_rules") == 0) & ~F.col("host_rejected")
    )


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source: str = "source"
) -> DataFrame:
    """Apply the quality rules to each document and to its host, read from the ``source`` column.

    Returns ``doc_id``, the ``METRIC_COLUMNS``, ``failed_rules``, ``host``, ``host_failure_rate``,
    ``host_rejected`` and ``kept``, which is true if no rule failed and the host is not rejected.

    Null or empty texts get zero metrics and fail as too short. Long texts are not truncated.
    Documents with a null or blank source skip the host check. Duplicate rows each count towards
    their host, and a host exactly at the threshold is accepted. Null ids are passed through, extra
    columns are ignored, and empty input returns no rows.
    """
    metrics_df = docs.select(doc_id(), *_host_and_metric_columns(docs, source))
    failed_rules = rules.failures(F.col("measures")).alias("failed_rules")
    checked_docs = metrics_df.select("doc_id", "measures.*", failed_rules, "host")
    return _apply_host_verdicts(stage(checked_docs, "measures"), rules)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), source: str = "source"
) -> DataFrame:
    """Return the rows that ``assess_quality`` marks as kept, with all their columns.

    Metrics are computed once per text. Texts are never shuffled: the verdicts are sent to the
    partitions that hold them.
    """
    addressed = AddressedTable.of(docs)
    metrics_df = addressed.select(*_host_and_metric_columns(docs, source))
    failed_rules = rules.failures(F.col("measures")).alias("failed_rules")
    checked_docs = stage(
        metrics_df.select(*ADDRESS_COLUMNS, "host", failed_rules), "failures"
    )
    return addressed.without(
        _apply_host_verdicts(checked_docs, rules).filter("NOT kept")
    )
