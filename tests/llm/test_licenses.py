from __future__ import annotations

import random
import re

import pytest

from markledger.llm.licenses import (
    LICENSE_NAMES,
    SHORT_NOTICES,
    LicenseNotice,
    NoticeFinder,
    scan_licenses,
)
from markledger.llm.queries import license_notices
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, fold

FINDER = NoticeFinder(LICENSE_NAMES + SHORT_NOTICES)


def split_license_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))


def find_license_name_positions(text):
    words = split_license_words(text)
    return sorted(
        (start, label)
        for label, phrase, _ in LICENSE_NAMES
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, y in enumerate(b, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (x != y)))
    return row[-1]


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    rows = license_notices(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts) and any(row.n_base for row in rows)
    for row in rows:
        text = sample_texts[row.doc_id]
        matches = find_license_name_positions(text)
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        assert row[1:6] == (
            len(split_license_words(text)),
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )


@pytest.mark.parametrize(
    "text",
    [
        "CC BY cc_by\ncc,,, by",
        "permit license, mit licensed, émit license, MIT License",
        "😀 (Apache\x00License)...MIT-LICENSE",
        "cc cc by by",
    ],
)
def test_license_names_match_only_whole_consecutive_words(text):
    n_words, matches = NoticeFinder(LICENSE_NAMES).scan(text)
    assert n_words == len(split_license_words(text))
    assert [
        (word_index, label) for label, _, _, word_index, _, _ in matches
    ] == find_license_name_positions(text)
    for _, phrase, *_, start, end in matches:
        assert " ".join(split_license_words(text[start:end])) == phrase


def test_fuzzy_match_reports_span_and_edit_distance():
    text = "Voilà: see THE GNU Genral  Public Licence, v3."
    (label, _, distance, word_index, start, end), name_match = FINDER.scan(text)[1]
    assert name_match[:4] == ("gpl", "gnu general public licence", 1, 3)
    assert (label, distance, word_index, text[start:end]) == (
        "gpl",
        2,
        2,
        "THE GNU Genral  Public Licence",
    )


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Released under the ISC License.", set()),
        ("the GNU Lesser General Public License", {"lgpl"}),
        ("Apache Licence 2.0", {"apache"}),
        ("MIT Licence", {"mit"}),
        ("GNU General Public Licence v3", {"gpl"}),
        ("All flights reserved, my licence lost", set()),
        ("Licensed under CC BY-NC 4.0.", {"cc-by", "cc-by-nc"}),
    ],
)
def test_distinguishes_similar_licenses(text, labels):
    assert {match[0] for match in FINDER.scan(text)[1]} == labels


def test_seed_filter_has_no_false_negatives():
    notice = LicenseNotice("x", "licensed under the apache license", 3)
    finder = NoticeFinder([notice])
    rng = random.Random(3)
    for _ in range(400):
        phrase = notice.phrase
        for _ in range(rng.randint(0, 5)):
            position = rng.randrange(len(phrase) + 1)
            inserted = rng.choice(["", "e", "é", " "])
            n_removed = rng.randint(0, 1)
            phrase = phrase[:position] + inserted + phrase[position + n_removed :]
        text = (
            rng.choice(["", "a ", "it is "])
            + phrase
            + rng.choice(["", " v", " version two"])
        )
        words = split_license_words(text)
        spans = (
            " ".join(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        )
        min_distance = min(edit_distance(span, notice.phrase) for span in spans)
        assert [match[2] for match in finder.scan(text)[1]] == [min_distance] * (
            min_distance <= 3
        ), text


@pytest.mark.parametrize(
    "notices", [[], [LicenseNotice("x", "--")], [LicenseNotice("x", "ab", 2)]]
)
def test_rejects_invalid_notices(notices):
    with pytest.raises(ValueError):
        NoticeFinder(notices)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result_df = scan_licenses(odd_docs).selectExpr(
        "doc_id", "n_words", "size(matches) AS n"
    )
    expected = (
        (doc_id, len(split_license_words(text)), len(find_license_name_positions(text)))
        for doc_id, text, _ in EDGE_CASE_ROWS
    )
    assert to_multiset(result_df) == to_multiset(expected)
    assert scan_licenses(no_docs).collect() == []
