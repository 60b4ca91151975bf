"""Byte-level BPE encoding and decoding of a corpus, matching ``tokenizers`` or ``tiktoken``.

Each task splits its partition into words and builds one pair index over the distinct words, so each
merge rule is applied once for all of them. To bound memory use, a partition with too many distinct
words is processed in groups of batches.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.llm.arrays import RaggedArray, WordSequences, offsets_of
from markledger.llm.byte_model import ByteBpeModel
from markledger.llm.documents import doc_id, sanitize_text
from markledger.llm.workers import Columns, map_partition, map_chunks, broadcast_file

# Flush a batch group at this many vocabulary bytes to index, or this many words and rows to expand.
INDEXED_BYTES = 1 << 22
SPELLED_WORDS = 1 << 23

_SplitBatch = tuple[pa.Array, WordSequences]


@lru_cache(maxsize=2)
def _parse_model(content: bytes, match_special: bool = True) -> ByteBpeModel:
    return ByteBpeModel(content, match_special)


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast the tokenizer file, failing fast on the driver if it is unsupported."""
    tokenizer_broadcast = broadcast_file(spark, path)
    _parse_model(tokenizer_broadcast.value)
    return tokenizer_broadcast


def _group_batches(
    batches: Iterable[pa.RecordBatch], model: ByteBpeModel
) -> Iterator[list[_SplitBatch]]:
    group, vocab_bytes, n_words_and_rows = [], 0, 0
    for batch in batches:
        words = model.split(batch["text"])
        # Copy the ids: a slice would keep the whole batch, including its texts, in memory.
        group.append((pa.concat_arrays([batch["doc_id"]]), words))
        vocab_bytes += RaggedArray.of_bytes(words.vocabulary).offsets[-1]
        n_words_and_rows += len(words.texts.values) + len(batch)
        if vocab_bytes >= INDEXED_BYTES or n_words_and_rows >= SPELLED_WORDS:
            yield group
            group, vocab_bytes, n_words_and_rows = [], 0, 0
    if group:
        yield group


def encode_batches(
    batches: Iterable[pa.RecordBatch], model: ByteBpeModel
) -> Iterator[tuple[pa.Array, RaggedArray]]:
    """Yield the ``doc_id`` column of each batch with the token ids of its texts."""
    for group in _group_batches(batches, model):
        vocabularies = [words.vocabulary for _, words in group]
        group_vocab = pa.concat_arrays(vocabularies).dictionary_encode()
        word_tokens = model.merge(group_vocab.dictionary)
        split_points = offsets_of(
            np.array([len(vocabulary) for vocabulary in vocabularies])
        )[1:-1]
        for (doc_ids, words), word_ids in zip(
            group, np.split(group_vocab.indices.to_numpy(), split_points)
        ):
            yield doc_ids, RaggedArray(
                word_ids[words.texts.values], words.texts.offsets
            ).spell(word_tokens)


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    packed: bool = False,
    with_decoded: bool = False,
    match_special: bool = True,
) -> DataFrame:
    """Tokenize each row without a shuffle, returning ``doc_id`` and the token ``ids``.

    The tokenizer is a ``tokenizers`` file or a rank file. No special tokens are added, and there is
    no truncation or padding. A special token that appears in a text is encoded as its id; disable
    ``match_special`` for untrusted text, so a page quoting the end-of-text token does not end there.
    ``packed`` returns the ids as little-endian 32-bit integers in a single binary value.
    ``with_decoded`` adds a ``decoded`` column with the text decoded from the ids.

    Null or empty texts produce no ids, and long texts are encoded in full. When identical pairs
    overlap, the leftmost merges first. Duplicate rows and rows with null ids are encoded like any
    other, extra columns are ignored, and empty input produces no rows.
    """
    tokenizer_broadcast = _broadcast_model(docs.sparkSession, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        model = _parse_model(tokenizer_broadcast.value, match_special)
        for doc_ids, token_ids in encode_batches(batches, model):
            decoded = {"decoded": model.decode(token_ids)} if with_decoded else {}
            ids_array = token_ids.to_binary() if packed else token_ids.to_lists()
            yield {"doc_id": doc_ids, "ids": ids_array, **decoded}

    schema = f"doc_id long, ids {'binary' if packed else 'array<int>'}"
    input_df = docs.select(doc_id(), sanitize_text())
    return map_partition(
        input_df,
        encode_partition,
        f"{schema}, decoded string" if with_decoded else schema,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and an ``ids`` array into ``doc_id`` and ``text``.

    Special tokens are kept in the output. A null array decodes to an empty string, null and
    out-of-vocabulary ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    tokenizer_broadcast = _broadcast_model(encoded_df.sparkSession, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        texts = _parse_model(tokenizer_broadcast.value).decode(
            RaggedArray.of_lists(batch["ids"])
        )
        return {"doc_id": batch["doc_id"], "text": texts}

    input_df = encoded_df.select(doc_id(), F.array_compact("ids").alias("ids"))
    return map_chunks(
        input_df, decode_batch, "doc_id long, text string", sized_by="ids"
    )
