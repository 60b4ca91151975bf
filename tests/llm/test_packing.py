from __future__ import annotations

import struct
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from markledger.llm.packing import (
    assemble_sequences,
    pack_pieces,
    plan_slots,
    tokenize_into_pieces,
)
from markledger.llm.plain_words import PlainWordEncoder
from markledger.llm.queries import PACKING_TOKENIZER, packed_pieces
from markledger.llm.tokens import WordwiseTokenizer
from tests.llm.support import EDGE_CASE_ROWS, to_multiset

TEXT_FRAGMENTS = [*" \n\t\x1c\x85 ̸́'.=<1ΣİéA語😀", "s", "re", "the", "<|endoftext|>"]
TEXTS = st.one_of(st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def tokenizers(request, tokenizer_dir):
    tokenizer_json = (tokenizer_dir / request.param).read_text("utf-8")
    return WordwiseTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def expected_pieces(rows, tokenizer_path, capacity):
    reference = Tokenizer.from_file(str(tokenizer_path))
    for doc_id, text, *_ in rows:
        ids = [*reference.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_ids), struct.pack(
                f"<{len(piece_ids)}I", *piece_ids
            )


def best_fit_loads(lengths, capacity):
    """Return the sorted sequence loads from best-fit-decreasing packing, one piece at a time."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def loads_from_placements(placements):
    """Return the sorted sequence loads from ``(sequence, offset, length)`` tuples, asserting no gaps."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


def test_query_matches_reference_tokenizer_and_best_fit_packing(
    spark, sample_dir, sample_texts, tokenizer_dir
):
    rows = packed_pieces(spark, sample_dir).collect()
    pieces = expected_pieces(
        sample_texts.items(), tokenizer_dir / PACKING_TOKENIZER, 2048
    )
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in pieces
    )
    loads = loads_from_placements(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == best_fit_loads([row.length for row in rows], 2048)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_wordwise_tokenizer_matches_reference_for_arbitrary_text(tokenizers, texts):
    wordwise, reference = tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert wordwise.encode(pa.array(texts)).to_lists().to_pylist() == expected


def test_wordwise_tokenizer_matches_reference_across_alphabets(tokenizers):
    wordwise, reference = tokenizers
    texts = [
        f"{c} {c}{c}\n{c}he\tth{c} Σ{c}é {c}Σ {c}'s" for c in map(chr, range(0xA00))
    ]
    texts += ["a" * 999, " " + "Straße" * 300]
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert wordwise.encode(pa.array(texts)).to_lists().to_pylist() == expected
    accepted = PlainWordEncoder(reference).accepts(
        pa.array([" Straße", "слово", "a1", " ", "a\n", "語"])
    )
    assert accepted.to_pylist() == [True, True, False, False, False, False]


@pytest.mark.parametrize(
    "model",
    [
        models.WordLevel({"?": 0, "a": 1, "ab": 2}, "?"),
        models.BPE({"b": 0, "a": 1, "ab": 2}, [], ignore_merges=True),
        models.BPE({"b": 0, "a": 1, "ab": 2}, [("a", "b")]),
    ],
    ids=["whole words", "words before merges", "few letters"],
)
def test_unsupported_models_fall_back_to_tokenizers_library(model):
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    assert WordwiseTokenizer(tokenizer.to_str()).encode(
        pa.array(["ab a"])
    ).values.tolist() == [2, 1]


def test_text_is_not_split_when_merges_cross_word_boundaries():
    cross_word_tokenizer = Tokenizer(
        models.BPE({"f": 0, " ": 1, "f ": 2}, [("f", " ")])
    )
    assert WordwiseTokenizer(cross_word_tokenizer.to_str()).encode(
        pa.array(["f f"])
    ).values.tolist() == [2, 0]


@settings(max_examples=300, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_plan_matches_sequential_best_fit(histogram):
    plan = plan_slots(histogram, 30)
    assignments = [
        (run, n, *divmod(n, run.per_sequence))
        for run in plan
        for n in range(run.pieces)
    ]
    ranks = sorted((run.length, run.first_rank + n) for run, n, _, _ in assignments)
    assert ranks == sorted(
        (length, n) for length, count in histogram.items() for n in range(count)
    )
    placements = (
        (
            run.first_sequence + sequence,
            run.first_offset + slot * run.length,
            run.length,
        )
        for run, _, sequence, slot in assignments
    )
    assert loads_from_placements(placements) == best_fit_loads(
        Counter(histogram).elements(), 30
    )


def test_plan_stays_small_for_a_trillion_pieces():
    assert (
        len(plan_slots({n: 10**12 // (n + 7) for n in range(1, 2049)}, 2048)) < 20_000
    )
    with pytest.raises(ValueError):
        plan_slots({31: 1}, 30)


def test_packs_and_assembles_edge_case_rows_without_loss(odd_docs, tokenizer_dir):
    path = tokenizer_dir / PACKING_TOKENIZER
    pieces_df = tokenize_into_pieces(odd_docs, str(path), 700, 0)
    conflicting_columns = dict.fromkeys(
        ("rank", "row", "pieces", "offset"), F.lit("extra")
    )
    packed_df = pack_pieces(pieces_df.withColumns(conflicting_columns), 700)
    rows = packed_df.collect()
    assert to_multiset(row[:5] for row in rows) == to_multiset(
        expected_pieces(EDGE_CASE_ROWS, path, 700)
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 4 * 700
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in rows
    )


def test_handles_empty_input(no_docs, tokenizer_dir):
    pieces_df = tokenize_into_pieces(
        no_docs, str(tokenizer_dir / PACKING_TOKENIZER), 8, 0
    )
    assert pack_pieces(pieces_df, 8).collect() == []
