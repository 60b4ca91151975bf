from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from markledger.llm import signatures
from markledger.llm.fragments import Fragments
from markledger.llm.jaccard import JaccardJoin
from markledger.llm.queries import near_duplicate_groups
from tests.llm.support import (
    to_multiset,
    make_corpus,
    replace_words,
    fold,
    generate_text,
    split_words,
)


def shingles(text, width=5):
    words = split_words(fold(text))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def find_similar_pairs(shingle_sets, threshold_percent=80):
    overlaps = (
        (a, b, len(shingle_sets[a] & shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    return {
        (a, b): overlap
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(
                components[a] | components[b], components[a] | components[b]
            )
    return components


def expected_groups(shingle_sets, threshold_percent=80):
    components = find_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets, threshold_percent)
    )
    return to_multiset(
        (n, len(shingle_sets[n]), min(components[n]), len(components[n]))
        for n in shingle_sets
    )


def generate_near_duplicates(seed):
    """Generate texts by editing, truncating and extending earlier ones, so many pairs fall near any threshold."""
    rng = random.Random(seed)
    footer = generate_text("footer", 30)
    texts = [generate_text((seed, n), rng.choice([3, 7, 40, 120])) for n in range(12)]
    while len(texts) < 260:
        words = rng.choice(texts).split(" ")
        texts.append(
            rng.choice(
                [
                    replace_words(
                        " ".join(words), [rng.randrange(len(words))], rng.randrange(3)
                    ),
                    " ".join(words[rng.randrange(1 + len(words) // 4) :]),
                    " ".join([*words, generate_text(len(texts), rng.randint(1, 9))]),
                    " ".join([*words[: rng.randint(1, 9)], footer]),
                ]
            )
        )
    return dict(zip(rng.sample(range(1000), len(texts)), texts))


def test_query_matches_brute_force(spark, sample_dir, sample_texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in sample_texts.items()}
    assert to_multiset(near_duplicate_groups(spark, sample_dir)) == expected_groups(
        shingle_sets
    )


@pytest.mark.parametrize("width, percent", [(5, 80), (2, 55)])
def test_groups_links_and_members_match_brute_force(spark, width, percent):
    texts = generate_near_duplicates(width)
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    pairs = find_similar_pairs(shingle_sets, percent)
    canonical_ids = {
        n: min(
            other for other in shingle_sets if shingle_sets[other] == shingle_sets[n]
        )
        for n in shingle_sets
    }

    join = JaccardJoin(make_corpus(spark, texts.items()), width, percent)
    assert to_multiset(join.groups()) == expected_groups(shingle_sets, percent)
    assert to_multiset(
        (*sorted(row[:2]), row.overlap) for row in join.links().collect()
    ) == to_multiset(
        (a, b, overlap)
        for (a, b), overlap in pairs.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    )
    n_links = {n: sum(n in pair for pair in pairs) for n in shingle_sets}
    assert to_multiset(join.members()) == to_multiset(
        (n, canonical_ids[n], n_links[n]) for n in shingle_sets
    )


def test_threshold_is_inclusive_and_short_texts_have_one_shingle(spark):
    at_threshold, below_threshold = (
        generate_text(seed, 104).split(" ") for seed in "ab"
    )
    texts = [
        " ".join(at_threshold),
        " ".join(at_threshold[:84]),
        " ".join(below_threshold),
        " ".join(below_threshold[:83]),
        "One two",
        " one\tTWO\n",
        "two one",
        "one two two",
        "É",
        "é",
    ]
    groups = (
        JaccardJoin(make_corpus(spark, enumerate(texts)))
        .groups()
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_shingles for row in groups] == [100, 80, 100, 79, 1, 1, 1, 1, 1, 1]
    assert [row.component_id for row in groups] == [0, 0, 2, 3, 4, 4, 6, 7, 8, 9]


def test_near_duplicates_and_shared_template_avoid_all_pairs_comparison(
    spark, monkeypatch
):
    original = generate_text("original", 200)
    template = generate_text("template", 85)
    near_duplicates = [(n, replace_words(original, [n % 200], n)) for n in range(1500)]
    templated_rows = [
        (n, f"{template} {generate_text(n, 15)}") for n in range(1500, 3000)
    ]
    candidate_counts = []
    original_distinct_pairs = signatures._distinct_pairs

    def spy(candidates_df):
        candidate_counts.append(candidates_df.dropna().count())
        return original_distinct_pairs(candidates_df)

    monkeypatch.setattr(signatures, "_distinct_pairs", spy)
    groups_df = JaccardJoin(
        make_corpus(spark, near_duplicates + templated_rows)
    ).groups()
    assert to_multiset(groups_df, "component_size") == {(1500,): 1500, (1,): 1500}
    assert sum(candidate_counts) < 50 * 3000


def test_candidate_pairs_scale_near_linearly_for_templated_forms(spark, monkeypatch):
    pair_counts, original_links = [], Fragments.links

    def spy(fragments, pairs):
        pair_counts[-1] += pairs.count()
        return original_links(fragments, pairs)

    monkeypatch.setattr(Fragments, "links", spy)
    words = generate_text("form", 200).split(" ")
    words[10:200:24] = [f"slot{slot}={{}}" for slot in range(8)]
    for n_forms in (700, 1400):
        values = np.random.default_rng(7).integers(10, size=(n_forms, 8))
        pair_counts.append(0)
        forms_df = make_corpus(
            spark,
            enumerate(" ".join(words).format(*slot_values) for slot_values in values),
        )
        # Each slot appears in 5 of 196 n-grams, so two forms match if at most four slots differ.
        edges = np.argwhere((values[:, None] != values).sum(axis=2) <= 4).tolist()
        components = find_connected_components(range(n_forms), edges)
        expected = (
            (n, 196, min(components[n]), len(components[n])) for n in range(n_forms)
        )
        assert to_multiset(JaccardJoin(forms_df).groups()) == to_multiset(expected)
    assert pair_counts[1] <= 2.5 * pair_counts[0] and pair_counts[1] < 30 * 1400


def test_groups_near_duplicates_with_repeated_rows_and_null_ids(spark):
    text = generate_text("text", 104)
    join = JaccardJoin(
        make_corpus(spark, [(7, text)] * 3 + [(None, replace_words(text, [50]))] * 2)
    )
    assert to_multiset(join.groups()) == {(7, 100, 7, 5): 3, (None, 100, 7, 5): 2}
    assert to_multiset(join.links(), "overlap", "jaccard") == to_multiset(
        [(95, 95 / 105)]
    )
    assert to_multiset(join._fragments.ordered_atoms(), "weight") == {(95,): 2}


def test_handles_edge_case_rows(odd_docs):
    join = JaccardJoin(odd_docs)
    min_id, max_id = -(2**63), 2**63 - 1
    assert to_multiset(join.groups()) == to_multiset(
        [
            (1, 0, 1, 1),
            (2, 0, 2, 1),
            (3, 0, 3, 1),
            (4, 76, 4, 2),
            (4, 76, 4, 2),
            (4, 76, 4, 1),
            (None, 76, None, 1),
            (None, 0, None, 1),
            (min_id, 62, min_id, 1),
            (max_id, 399_996, max_id, 1),
        ]
    )
    deduped_df = join.survivors()
    assert deduped_df.columns == odd_docs.columns
    assert to_multiset(deduped_df, "doc_id") == to_multiset(
        [doc_id] for doc_id in (1, 2, 3, 4, 4, None, None, min_id, max_id)
    )


def test_handles_empty_input(no_docs):
    join = JaccardJoin(no_docs)
    assert (
        join.groups().collect()
        == join.links().collect()
        == join.members().collect()
        == []
    )
