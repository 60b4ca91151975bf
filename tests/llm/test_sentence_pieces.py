from __future__ import annotations

import hashlib
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from markledger.llm import merge_rounds
from markledger.llm.arrays import RaggedArray
from markledger.llm.merge_rounds import MergeTable, merge_words
from markledger.llm.piece_model import PieceModel
from markledger.llm.queries import PIECE_MODEL, piece_round_trip
from markledger.llm.sentence_pieces import (
    decode_documents,
    decode_ids,
    encode_documents,
    encode_texts,
)
from tests.llm.support import EDGE_CASE_ROWS, to_multiset

TEXTS = st.one_of(st.text(), st.text(" ▁\n\r.=aeinst1é語😀"))
TOKEN_IDS = st.one_of(
    st.integers(0, 275), st.integers(0, 31_999), st.sampled_from([1, 229, 153, 132])
)


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return tokenizer_dir / PIECE_MODEL


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=str(model_path))


@pytest.fixture(scope="module")
def model(model_path):
    return PieceModel(model_path.read_bytes())


def encode_with_model(texts, model):
    return encode_texts(pa.array(texts, pa.string()), model).to_lists().to_pylist()


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_piece_round_trip_matches_sentencepiece(
    spark, sample_dir, sample_texts, library
):
    expected = (
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(library.decode(ids)))
        for doc_id, ids in zip(sample_texts, map(library.encode, sample_texts.values()))
    )
    assert to_multiset(piece_round_trip(spark, sample_dir)) == to_multiset(expected)


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_encoding_arbitrary_texts_matches_sentencepiece(model, library, texts):
    assert encode_with_model(texts, model) == [library.encode(text) for text in texts]


def test_encoding_repeated_characters_and_long_words_matches_sentencepiece(
    model, library
):
    rng = random.Random(5)
    sizes = [*range(40), *range(253, 259), 30_001]
    alphabets = (" ", "a", "=", "ACGT", "etaoinsh", "-=*語😀")
    texts = [
        "".join(rng.choices(letters, k=size)) for letters in alphabets for size in sizes
    ]
    texts += [" " * size + "the" for size in sizes]
    assert encode_with_model(texts, model) == [library.encode(text) for text in texts]


def test_long_texts_without_spaces_need_few_merge_rounds(
    model, library, sample_texts, monkeypatch
):
    rounds = []
    original_offsets_of = merge_rounds.offsets_of
    monkeypatch.setattr(
        merge_rounds, "offsets_of", lambda n: rounds.append(1) or original_offsets_of(n)
    )
    letters = "".join(filter(str.isalpha, "".join(sample_texts.values())))[:200_000]
    patterns = ("a", "he", "abc", "=-", "-", " ", "thing")
    texts = [letters, *(f"x{pattern * 20_000}y" for pattern in patterns)]
    assert encode_with_model(texts, model) == [library.encode(text) for text in texts]
    assert len(rounds) < 1000


def test_merge_words_matches_sequential_bpe_for_random_tables(monkeypatch):
    monkeypatch.setattr(merge_rounds, "BLOCK_SYMBOLS", 3)
    rng = random.Random(7)
    for _ in range(150):
        candidates = [
            "".join(letters) for n in (2, 3, 4) for letters in product("ab", repeat=n)
        ]
        pieces = ["a", "b", *rng.sample(candidates, rng.randint(4, 24))]
        ranks = [rng.randrange(rng.choice([2, 30])) for _ in pieces]
        merges = {
            (a, b): pieces.index(pieces[a] + pieces[b])
            for a, b in product(range(len(pieces)), repeat=2)
            if pieces[a] + pieces[b] in pieces
        }
        words = [
            rng.choices([0, 1], k=rng.randint(1, 9)) * rng.randint(1, 6)
            for _ in range(8)
        ]
        table = MergeTable(merges, np.array(ranks))
        merged = merge_words(RaggedArray.of_lists(pa.array(words)), table)
        pair_ranks = {pair: ranks[piece] for pair, piece in merges.items()}
        for word in words:
            while mergeable := [
                (pair_ranks[p], n, p)
                for n, p in enumerate(pairwise(word))
                if p in pair_ranks
            ]:
                _, pos, pair = min(mergeable)
                word[pos : pos + 2] = [merges[pair]]
        assert merged.to_lists().to_pylist() == words


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(TOKEN_IDS), min_size=1))
def test_decoding_arbitrary_ids_matches_sentencepiece(model, library, sequences):
    ids = RaggedArray.of_lists(pa.array(sequences, pa.list_(pa.int32())))
    assert decode_ids(ids, model) == [
        library.decode(sequence) or "" for sequence in sequences
    ]


def test_rejects_unknown_ids_and_unsupported_models(model, model_path):
    with pytest.raises(ValueError, match="between"):
        decode_ids(RaggedArray.of_lists(pa.array([[32_000]])), model)
    with pytest.raises(ValueError, match="not a SentencePiece model"):
        PieceModel(b"{}")
    # Append a second, synthetic trainer spec that declares a unigram model.
    with pytest.raises(ValueError, match="BPE"):
        PieceModel(model_path.read_bytes() + b"\x12\x02\x18\x01")


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, model_path):
    path = str(model_path)
    decoded = decode_documents(encode_documents(odd_docs, path), path)
    assert to_multiset(decoded) == to_multiset(
        (n, (text or "").replace("▁", " ")) for n, text, _ in EDGE_CASE_ROWS
    )
    rows = [(1, None), (2, [1, None, 264, 2])]
    ids_with_nulls = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assert to_multiset(decode_documents(ids_with_nulls, path)) == to_multiset(
        [(1, ""), (2, "a")]
    )
    assert encode_documents(no_docs, path).collect() == []
