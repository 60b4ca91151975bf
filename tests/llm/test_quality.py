from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from markledger.llm.quality import (
    assess_quality,
    drop_low_quality,
    fit_prior,
    extract_host,
)
from markledger.llm.queries import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    generate_text,
    split_words,
)

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def expected_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    symbols = re.findall(r"[#*$%&|<>]", text or "")
    return (
        doc_id,
        len(words),
        len("".join(words)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_quality_verdicts_match_brute_force_metrics_and_labels(
    spark, sample_dir, sample_texts
):
    rows = quality_verdicts(spark, sample_dir).collect()
    assert to_multiset(row[:6] for row in rows) == to_multiset(
        expected_metrics(*doc) for doc in sample_texts.items()
    )
    labels = dict(
        spark.read.parquet(f"{sample_dir}/labels.parquet")[
            "doc_id", "quality"
        ].collect()
    )
    for row in rows:
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        if row.doc_id in labels:
            assert row.kept == (labels[row.doc_id] == 1 and not row.base_failed)


def test_metrics_for_random_and_edge_case_texts(spark):
    rng = random.Random(4)
    parts = ["a", "b", "A", "é#", " ", " ", "\n", "\r\n", "\x0b", "\x1c", "\x85", " "]
    rows = [(n, "".join(rng.choices(parts, k=n % 60))) for n in range(600)]
    rows += [row[:2] for row in EDGE_CASE_ROWS]
    report = assess_quality(make_corpus(spark, rows))
    assert to_multiset(report, *METRIC_COLUMNS) == to_multiset(
        expected_metrics(*row) for row in rows
    )


def test_value_at_threshold_passes(spark):
    repeated_text = f"{generate_text('part', 25)} x {generate_text('part', 25)} "
    cases = {
        generate_text(1, 50): [],
        generate_text(2, 49): ["too_short"],
        repeated_text + generate_text(3, 49): [],
        repeated_text + generate_text(4, 48): ["repeated_words"],
        generate_text(5, 100) + "#" * 30: [],
        generate_text(6, 100) + "#" * 31: ["symbols"],
    }
    actual = (
        assess_quality(make_corpus(spark, enumerate(cases))).orderBy("doc_id").collect()
    )
    assert [row.failed_rules for row in actual] == list(cases.values())


def test_low_quality_host_is_rejected_only_with_enough_documents(spark):
    hosts = {f"fair{n}.example": (40, 2 + n % 9) for n in range(25)}
    hosts |= {
        "https://www.Junk.example/a": (60, 54),
        "small.example": (4, 3),
        None: (60, 54),
    }
    pages = [
        (host, n < n_bad) for host, (size, n_bad) in hosts.items() for n in range(size)
    ]
    rows = [
        (n, "junk" if is_bad else generate_text(n, 50), host)
        for n, (host, is_bad) in enumerate(pages)
    ]
    docs = make_corpus(spark, rows)
    expected = to_multiset(
        [n] for n, text, host in rows if text != "junk" and "Junk" not in str(host)
    )
    report = assess_quality(docs)
    assert to_multiset(
        report.filter("host_rejected").select("host").distinct()
    ) == to_multiset([["junk.example"]])
    assert to_multiset(report.filter("kept"), "doc_id") == expected
    assert to_multiset(drop_low_quality(docs), "doc_id") == expected


def test_host_failure_rates_match_direct_computation(spark):
    rng = random.Random(2)
    hosts = {
        f"h{n}": (size, rng.randint(0, size))
        for n in range(30)
        for size in [1 + n % 17]
    }
    pages = [
        (host, n < n_bad) for host, (size, n_bad) in hosts.items() for n in range(size)
    ]
    rows = [
        (n, "" if is_bad else generate_text(n, 50), host)
        for n, (host, is_bad) in enumerate(pages)
    ]
    docs = make_corpus(spark, rows)
    sizes, failed = np.array(list(hosts.values())).T
    mean = failed.sum() / sizes.sum()
    chi_squared = (sizes * (failed / sizes - mean) ** 2).sum() / (mean * (1 - mean))
    correlation = (chi_squared - 29) / ((sizes * (1 - sizes / sizes.sum())).sum() - 29)
    alpha, beta = np.array([mean, 1 - mean]) * (1 / correlation - 1)
    rates = dict(zip(hosts, (failed + alpha) / (sizes + alpha + beta)))
    rows = assess_quality(docs).collect()
    assert {row.host_rejected for row in rows} == {True, False}
    for row in rows:
        assert row.host_failure_rate == pytest.approx(rates[row.host])
        assert row.host_rejected == (1 - rates[row.host] < (1 - mean) / 2)


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 200, 4000)
    failed = rng.binomial(sizes, rng.beta(4, 16, len(sizes)))
    hosts = spark.createDataFrame(
        zip(sizes.tolist(), failed.tolist()), ["documents", "failed"]
    )
    assert fit_prior(hosts) == pytest.approx((0.2, 20), rel=0.1)


def test_extracts_host_from_urls_and_hostnames(spark):
    hosts = {
        "HTTP://me:pw@WWW.Site.example:80/a@b?c": "site.example",
        " src7 ": "src7",
        "site.example./x": "site.example",
        "http://[::1]:80/": "[::1]",
        "": None,
        None: None,
    }
    actual = (
        spark.range(1)
        .select(*(extract_host(F.lit(source)) for source in hosts))
        .first()
    )
    assert list(actual) == list(hosts.values())


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    filtered = drop_low_quality(odd_docs)
    assert filtered.columns == odd_docs.columns
    assert to_multiset(filtered, "doc_id") == to_multiset(
        [n] for n in (4, 4, 4, None, -(2**63), 2**63 - 1)
    )
    assert (
        assess_quality(no_docs).collect() == drop_low_quality(no_docs).collect() == []
    )
