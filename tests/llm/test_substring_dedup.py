from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import xxhash

from markledger.llm.chunking import chunk_texts, gear_hashes
from markledger.llm.queries import repeated_passages
from markledger.llm.substring_dedup import (
    _build_passage_claims,
    remove_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    make_corpus,
    generate_text,
    split_words,
)


def split_into_chunks(texts, max_words=11):
    result = chunk_texts(pa.array(texts), max_words)
    assert result.words.max() <= max_words
    chunks = [[] for _ in texts]
    for n, start, end in zip(result.text, result.start, result.end):
        chunks[n].append(texts[n].encode()[start:end].decode())
    return chunks


def without(text, spans):
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def word_ngrams(text, ngram_size):
    """Return the hash and word index range of each word n-gram."""
    spans = [match.span() for match in re.finditer(r"[^\x20\x09-\x0D]+", text)]
    windows = enumerate(zip(spans, spans[ngram_size - 1 :]))
    return [
        (hash(text[first[0] : last[1]]), range(n, n + ngram_size))
        for n, (first, last) in windows
    ]


def assert_only_repeats_are_removed(rows, texts):
    assert [row.doc_id for row in rows] == sorted(texts)
    seen = set()
    for row in rows:
        text = texts[row.doc_id]
        assert row.text == without(text, row.spans)
        assert row.removed_chars == len(text) - len(row.text)
        short_ngrams, long_ngrams = word_ngrams(text, 25), word_ngrams(text, 50)
        assert row.spans or seen.isdisjoint(dict(long_ngrams))
        repeated = {
            i
            for ngram_hash, indices in short_ngrams
            if ngram_hash in seen
            for i in indices
        }
        for start, end in row.spans:
            start_word, end_word = (
                len(split_words(text[:offset])) for offset in (start, end)
            )
            assert repeated.issuperset(range(start_word, end_word))
        seen.update(dict(short_ngrams + long_ngrams))


def test_gear_hashes_match_rolling_hash_definition():
    data = random.Random(9).randbytes(200)
    expected = [0]
    for byte in data:
        expected.append(
            ((expected[-1] << 2) + xxhash.xxh32_intdigest(bytes([byte]))) % 2**32
        )
    assert gear_hashes(np.frombuffer(data, np.uint8)).tolist() == expected[1:]


def test_chunks_cover_text_and_are_independent_of_batch_order():
    texts = [
        generate_text(1, 300),
        "",
        "  a",
        "日本語の文章" * 20,
        " \n",
        "x " * 40,
        generate_text(2, 10),
    ]
    batch_chunks = split_into_chunks(texts)
    assert ["".join(chunks) for chunks in batch_chunks] == [
        text.lstrip() for text in texts
    ]
    assert split_into_chunks(texts[::-1]) == batch_chunks[::-1]


def test_insertion_changes_only_adjacent_chunks():
    text = generate_text(3, 2000)
    before, after = split_into_chunks(
        [text, text[:5000] + " some new words " + text[5000:]]
    )
    assert len(before) > 250 and len(set(before) - set(after)) <= 4


def test_query_removes_only_repeated_passages(spark, sample_dir, sample_texts):
    rows = repeated_passages(spark, sample_dir).orderBy("doc_id").collect()
    assert_only_repeats_are_removed(rows, sample_texts)


def test_text_composed_of_short_repeats_is_unchanged(spark):
    words = generate_text("patchwork", 300).split()
    texts = {n: " ".join(words[n : n + 24]) for n in range(290)} | {
        300: " ".join(words)
    }
    texts |= {400: "la " * 20, 401: "la " * 600}
    result = remove_repeated_passages(make_corpus(spark, texts.items()))
    assert to_multiset(result, "doc_id", "text") == to_multiset(texts.items())


def test_periodic_duplicate_text_yields_few_claims_and_is_fully_removed(spark):
    texts = ["is it " * 40, "is it " * 5000]
    batch = pa.record_batch(
        {"block": [0, 0], "place": [0, 1], "doc_id": [0, 1], "text": texts}
    )
    assert len(_build_passage_claims(batch, 11, 25)["digest"]) < 30
    result = remove_repeated_passages(make_corpus(spark, enumerate(texts)))
    assert to_multiset(result, "doc_id", "text") == to_multiset(
        [(0, texts[0]), (1, "")]
    )


def test_removes_only_repeated_passages_from_spliced_texts(spark):
    rng = random.Random(10)
    texts = [generate_text(n, 90) for n in range(4)]
    while len(texts) < 300:
        sources = (rng.choice(texts).split() for _ in range(3))
        parts = (
            words[rng.randrange(len(words)) :][: rng.randint(5, 70)]
            for words in sources
        )
        texts.append(" ".join(map(" ".join, parts)))
    by_id = dict(zip(rng.sample(range(1000), 300), texts))
    rows = (
        remove_repeated_passages(make_corpus(spark, by_id.items(), 7))
        .orderBy("doc_id")
        .collect()
    )
    assert sum(bool(row.spans) for row in rows) > 100
    assert_only_repeats_are_removed(rows, by_id)


def test_null_id_sorts_last_and_duplicate_ids_get_same_result(spark):
    a = generate_text("a", 40)
    b = generate_text("b", 40)
    rows = [(2**63 - 1, a), (None, a), (1, b), *[(2, b)] * 5]
    result = remove_repeated_passages(make_corpus(spark, rows))
    assert to_multiset(result, "doc_id", "text") == to_multiset(
        [rows[0], (None, ""), (1, b), *[(2, "")] * 5]
    )


def test_removes_injected_passages_from_all_but_first_document(spark):
    def add_context(passage, n):
        return f"{generate_text(('before', n), n % 40)} {passage} {generate_text(('after', n), n % 7)}".strip()

    long_repeats = {
        n: add_context(generate_text(("long", n % 100), 50), n) for n in range(300)
    }
    short_repeats = {
        n: add_context(generate_text(("short", n % 100), 24), n)
        for n in range(300, 600)
    }
    intra_doc_repeat = {600: " ".join([generate_text("refrain", 80)] * 3)}
    texts = (
        long_repeats
        | short_repeats
        | intra_doc_repeat
        | {601: long_repeats[0], None: long_repeats[1]}
    )
    rows = {
        r.doc_id: r
        for r in remove_repeated_passages(make_corpus(spark, texts.items())).collect()
    }
    assert {n for n, row in rows.items() if row.spans} == {*range(100, 300), 601, None}
    assert rows[601].text == rows[None].text == ""
    for n in range(100, 300):
        ((start, end),) = rows[n].spans
        assert texts[n][start:end].strip() in generate_text(("long", n % 100), 50)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    result = remove_repeated_passages(odd_docs)
    assert to_multiset(result, "doc_id", "text") == to_multiset(
        (n, text or "") for n, text, _ in EDGE_CASE_ROWS
    )
    assert remove_repeated_passages(no_docs).collect() == []
