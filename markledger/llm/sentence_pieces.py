"""SentencePiece BPE encoding and decoding that matches the library without depending on it.

Texts are split into words between any two bytes that no piece can span, such as before a space or a
digit. Each task applies merges only to a batch's distinct words, then maps the ids back to the texts.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markledger.llm.arrays import RaggedArray, WordSequences, is_utf8_start_byte
from markledger.llm.documents import doc_id, sanitize_text
from markledger.llm.merge_rounds import merge_words
from markledger.llm.piece_model import SPACE_MARK, PieceModel
from markledger.llm.workers import Columns, map_chunks, broadcast_file

_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _build_initial_symbols(words: RaggedArray, model: PieceModel) -> RaggedArray:
    """Map each character to its piece id, with byte fallback for out-of-vocabulary characters."""
    is_char_start = is_utf8_start_byte(words.values)
    code_points = np.frombuffer(
        words.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    piece_ids = model.character_ids[code_points][
        np.cumsum(is_char_start, dtype=np.int32) - 1
    ]
    is_unknown = piece_ids < 0
    piece_ids[is_unknown] = model.byte_ids[words.values[is_unknown]]
    return RaggedArray(piece_ids, words.offsets).where(is_char_start | is_unknown)


def encode_texts(texts: pa.Array, model: PieceModel) -> RaggedArray:
    """Encode each text as a sequence of piece ids."""
    texts = pc.replace_substring(texts, SPACE_MARK, " ")
    if model.dummy_prefix:
        texts = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
        )
    raw = RaggedArray.of_bytes(texts)
    byte_bigrams = np.roll(raw.values, 1).astype(np.uint16) << 8 | raw.values
    words = WordSequences.cut_at(raw, ~model.joins.take(byte_bigrams))
    symbols = _build_initial_symbols(RaggedArray.of_bytes(words.vocabulary), model)
    return words.texts.spell(merge_words(symbols, model.merges))


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return str(data, "utf-8", "surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def decode_ids(ids: RaggedArray, model: PieceModel) -> list[str]:
    """Decode each sequence of piece ids to text."""
    if len(ids.values) and not 0 <= ids.values.min() <= ids.values.max() < model.size:
        raise ValueError(f"piece ids must lie between 0 and {model.size - 1}")
    # Control pieces decode to nothing, but a UTF-8 character cannot span one, so split there.
    is_control = model.is_control[ids.values]
    boundaries = np.union1d(ids.offsets, np.flatnonzero(is_control))
    parts = list(
        map(
            _decode_utf8,
            RaggedArray(ids.values, boundaries).spell(model.surfaces).sequences(),
        )
    )
    texts = [
        "".join(parts[a:b])
        for a, b in pairwise(np.searchsorted(boundaries, ids.offsets).tolist())
    ]
    if model.dummy_prefix:
        text_pieces = ids.where(~is_control)
        non_empty = np.flatnonzero(text_pieces.lengths)
        for i in non_empty[
            model.starts_with_space[text_pieces.values[text_pieces.offsets[non_empty]]]
        ]:
            texts[i] = texts[i][1:]
    return texts


@lru_cache(maxsize=2)
def _parse_model(content: bytes) -> PieceModel:
    return PieceModel(content)


def _broadcast_model(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast the model file, parsing it on the driver to fail fast if it is unsupported."""
    model_broadcast = broadcast_file(spark, path)
    _parse_model(model_broadcast.value)
    return model_broadcast


def encode_documents(
    docs: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and piece ``ids`` for each row, without BOS/EOS ids and without a shuffle.

    ``with_decoded`` adds a ``decoded`` column with the round-tripped text, which differs from the
    original only where the original contains the model's space marker.

    Null or empty texts produce no ids, and long texts are not truncated. Among pairs with equal
    scores, the leftmost merges first. Duplicate rows and null ids are encoded like any other row,
    extra columns are ignored, and empty input returns no rows.
    """
    model_broadcast = _broadcast_model(docs.sparkSession, model_path)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        model = _parse_model(model_broadcast.value)
        ids = encode_texts(batch["text"], model)
        decoded = {"decoded": decode_ids(ids, model)} if with_decoded else {}
        return {"doc_id": batch["doc_id"], "ids": ids.to_lists(), **decoded}

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_chunks(docs.select(doc_id(), sanitize_text()), encode_batch, schema)


def decode_documents(encoded_docs: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``.

    A null array decodes to an empty string, null and control ids are skipped, and each byte piece
    that is not part of a valid character becomes U+FFFD. Out-of-vocabulary ids raise an error.
    """
    model_broadcast = _broadcast_model(encoded_docs.sparkSession, model_path)

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        texts = decode_ids(
            RaggedArray.of_lists(batch["ids"]), _parse_model(model_broadcast.value)
        )
        return {"doc_id": batch["doc_id"], "text": texts}

    ids_df = encoded_docs.select(doc_id(), F.array_compact("ids").alias("ids"))
    return map_chunks(ids_df, decode_batch, "doc_id long, text string", sized_by="ids")
