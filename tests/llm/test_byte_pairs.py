from __future__ import annotations

import base64
import hashlib
import json
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from markledger.llm import byte_pairs
from markledger.llm.arrays import RaggedArray
from markledger.llm.byte_model import ByteBpeModel
from markledger.llm.byte_pairs import decode_documents, encode_documents, encode_batches
from markledger.llm.pair_index import RankedMerges
from markledger.llm.queries import (
    BYTE_TOKENIZER,
    PACKING_TOKENIZER,
    byte_pair_round_trip,
)
from tests.llm.support import EDGE_CASE_ROWS, to_multiset, make_corpus, physical_plan

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0　'’stdmS19².!é語😀́",
    "re",
    "ve",
    "ll",
    "  ",
    "the",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
]
TEXTS = st.one_of(st.text(), st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join))
TOKEN_IDS = st.one_of(st.integers(0, 255), st.integers(0, 50_300), st.just(50_256))
RANK_FILES = ("byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken")
# Standard byte-level pre-tokenization regex; rank files do not include one.
PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


@pytest.fixture(scope="module")
def path(tokenizer_dir):
    return tokenizer_dir / BYTE_TOKENIZER


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(str(path))


@pytest.fixture(scope="module")
def model(path):
    return ByteBpeModel(path.read_bytes())


@pytest.fixture(scope="module", params=RANK_FILES)
def ranked(request, tokenizer_dir):
    """Load a rank file as both a ``ByteBpeModel`` and a reference tiktoken encoding."""
    content = (tokenizer_dir / request.param).read_bytes()
    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "ranks", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpeModel(content), reference


def encode_with_model(model, *text_batches):
    batches = (
        pa.record_batch({"doc_id": range(len(texts)), "text": texts})
        for texts in text_batches
    )
    return [
        token_ids
        for _, batch_ids in encode_batches(batches, model)
        for token_ids in batch_ids.to_lists().to_pylist()
    ]


def encode_with_library(library, texts):
    return [library.encode(text, add_special_tokens=False).ids for text in texts]


def test_query_matches_reference_tokenizer(spark, sample_dir, sample_texts, library):
    expected = (
        (
            doc_id,
            len(ids),
            hashlib.sha256(np.array(ids, "<u4")).hexdigest(),
            hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in zip(
            sample_texts, encode_with_library(library, sample_texts.values())
        )
    )
    result_df = byte_pair_round_trip(spark, sample_dir)
    assert to_multiset(result_df) == to_multiset(
        expected
    ) and "Exchange" not in physical_plan(result_df)


@settings(max_examples=500, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_encode_matches_reference_for_arbitrary_text(model, library, texts):
    assert encode_with_model(model, texts) == encode_with_library(library, texts)


def test_pretokenization_matches_reference_across_unicode(model, library):
    code_points = [
        *range(0x3400),
        *range(0x3400, 0xD800, 61),
        *range(0xE000, 0x110000, 97),
    ]
    text = "".join(f"a{c}1{c}!{c} {c}{c}'s" for c in map(chr, code_points))
    words = model.split(pa.array([text]))
    expected = [
        text[start:end].encode()
        for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert words.vocabulary.take(words.texts.values).to_pylist() == expected


def test_encodes_repeated_characters_and_long_words(model, library):
    rng = random.Random(11)
    alphabets = (" ", "a", "=", "0", "ACGT", "etaoinsh", "-=*", "語😀")
    sizes = [*range(70), 20_001]
    texts = [
        "".join(rng.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in sizes
    ]
    assert encode_with_model(model, texts) == encode_with_library(library, texts)


@pytest.mark.parametrize("indexed_bytes", [1, 20_000, 1 << 30])
def test_token_ids_are_independent_of_chunk_size(
    model, library, sample_texts, monkeypatch, indexed_bytes
):
    monkeypatch.setattr(byte_pairs, "INDEXED_BYTES", indexed_bytes)
    texts = [""] * 5 + list(sample_texts.values())[:40]
    text_batches = (texts[start : start + 5] for start in range(0, len(texts), 5))
    assert encode_with_model(model, *text_batches) == encode_with_library(
        library, texts
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(TOKEN_IDS), min_size=1))
def test_decode_matches_reference_for_arbitrary_ids(model, library, sequences):
    ids = RaggedArray.of_lists(pa.array(sequences, pa.list_(pa.int32())))
    assert model.decode(ids) == [
        library.decode(s, skip_special_tokens=False) for s in sequences
    ]


@settings(max_examples=100, deadline=None)
@given(st.lists(TEXTS, min_size=1))
def test_rank_file_encode_matches_tiktoken_for_arbitrary_text(ranked, texts):
    model, reference = ranked
    assert encode_with_model(model, texts) == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_rank_file_matches_tiktoken_on_concatenated_tokens(ranked):
    model, reference = ranked
    ids = random.Random(11).sample(range(reference.n_vocab), reference.n_vocab)
    texts = [
        reference.decode(ids),
        reference.decode(ids).replace(" ", "")[:20_000],
        "a" * 999,
    ]
    assert encode_with_model(model, texts) == [
        reference.encode_ordinary(text) for text in texts
    ]
    assert (
        model.decode(RaggedArray.of_lists(pa.array([ids], pa.list_(pa.int32()))))
        == texts[:1]
    )


def test_rejects_invalid_rank_files():
    def make_rank_file(*tokens):
        vocab = [*(bytes([byte]) for byte in range(256)), *tokens]
        return b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(vocab)
        )

    assert encode_with_model(
        ByteBpeModel(make_rank_file(b"bc", b"ab", b"abc")), ["abc ab"]
    ) == [[258, 32, 257]]
    for content in (
        b"",
        b"no ranks here",
        b"YQ== 0",
        make_rank_file(b"a"),
        make_rank_file() + b"YWI= 7",
    ):
        with pytest.raises(ValueError, match="not a tokenizer"):
            ByteBpeModel(content)
    with pytest.raises(ValueError, match="no merges lead to token 256"):
        ByteBpeModel(make_rank_file(b"abc", b"ab"))


def test_special_tokens_can_be_encoded_as_plain_text(spark, path):
    reference = Tokenizer.from_file(str(path))
    reference.encode_special_tokens = True
    texts = ["a<|endoftext|>b", "<|endoftext|>", " <|endoftext|> 's"]
    encoded_df = encode_documents(
        make_corpus(spark, enumerate(texts), 1), str(path), match_special=False
    )
    ids = [row.ids for row in sorted(encoded_df.collect())]
    assert ids == encode_with_library(reference, texts) and not any(
        50_256 in token_ids for token_ids in ids
    )


def test_rejects_unsupported_tokenizers(tokenizer_dir):
    with pytest.raises(ValueError, match="not a tokenizer"):
        ByteBpeModel(json.dumps({"model": 1}).encode())
    with pytest.raises(ValueError, match="plain BPE"):
        ByteBpeModel((tokenizer_dir / PACKING_TOKENIZER).read_bytes())
    with pytest.raises(ValueError, match="later one"):
        RankedMerges([(2, 0, 3), (0, 1, 2)])
    with pytest.raises(ValueError, match="twice"):
        RankedMerges([(0, 1, 2), (0, 1, 3)])


def test_handles_edge_case_rows_and_empty_input(spark, odd_docs, no_docs, path):
    decoded_df = decode_documents(encode_documents(odd_docs, str(path)), str(path))
    assert to_multiset(decoded_df) == to_multiset(
        (doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS
    )
    rows = [(1, None), (2, [-1, None, 64, 99_999, 50_256, 127])]
    edge_case_ids_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    assert to_multiset(decode_documents(edge_case_ids_df, str(path))) == to_multiset(
        [(1, ""), (2, "a<|endoftext|>�")]
    )
    assert encode_documents(no_docs, str(path)).collect() == []
