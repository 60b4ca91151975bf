"""Python-side codec for :mod:`markledger.parcels`: serialize rows to compressed bytes and back.

A parcel stores its value lengths (-1 for null), then the string data, in column-major order.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Parcel header: value count, uncompressed size, and byte width of each length.
_HEADER_FORMAT = "<IIB"
# Approximate number of uncompressed bytes to pack or unpack at a time.
_CHUNK_BYTES = 4 << 20

_CELL_SCHEMA = pa.schema(
    {"row_idx": pa.int32(), "col_idx": pa.int32(), "cell_text": pa.string()}
)


def _iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    pending, pending_bytes = [], 0
    for batch in filter(len, batches):
        pending.append(batch)
        pending_bytes += batch.nbytes
        if pending_bytes >= _CHUNK_BYTES:
            yield pa.Table.from_batches(pending)
            pending, pending_bytes = [], 0
    if pending:
        yield pa.Table.from_batches(pending)


def _change_mask(column: pa.Array) -> np.ndarray:
    """Return whether each value after the first differs from the previous one (null-safe)."""
    differs = pc.not_equal(column[1:], column[:-1]).fill_null(False)
    return np.asarray(differs) | np.diff(np.asarray(column.is_null()))


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(np.maximum(lengths, 0), dtype=np.int64)])


def _places(row_counts: np.ndarray, num_cols: int) -> np.ndarray:
    """Map each (column, row) to its flat index in concatenated parcels with these row counts."""
    first_row = np.repeat(_offsets(row_counts)[:-1], row_counts)
    first_col_indices = first_row * (num_cols - 1) + np.arange(len(first_row))
    return first_col_indices + np.arange(num_cols)[:, None] * np.repeat(
        row_counts, row_counts
    )


def _encode_parcel(codec: pa.Codec, lengths: np.ndarray, data: memoryview) -> bytes:
    byte_width = 1 if lengths.max() < 128 else 4
    payload = lengths.astype(f"<i{byte_width}").tobytes() + data
    header = struct.pack(_HEADER_FORMAT, len(lengths), len(payload), byte_width)
    return header + codec.compress(payload, asbytes=True)


def pack_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str], along: Sequence[str] = ()
) -> Iterator[pa.RecordBatch]:
    """Group each chunk's rows by ``keys`` into one row of the keys, ``size`` and ``parcel``."""
    codec = pa.Codec("zstd")
    for table in _iter_chunks(batches):
        sort_indices = pc.sort_indices(
            table, [(key, "ascending") for key in (*keys, *along)]
        )
        order = sort_indices.to_numpy().astype(np.int64)
        key_cols = [table[key].combine_chunks().take(order) for key in keys]
        bounds = np.flatnonzero(
            np.r_[True, np.any(list(map(_change_mask, key_cols)), axis=0), True]
        )
        columns = table.drop_columns(list(keys)).columns
        values = pa.concat_arrays(
            [col.combine_chunks().cast(pa.large_string()) for col in columns]
        )
        column_starts = np.arange(0, len(values), len(table))
        take_indices = np.empty(len(values), np.int64)
        take_indices[_places(np.diff(bounds), len(columns))] = (
            order + column_starts[:, None]
        )
        values = values.take(take_indices)
        lengths = pc.binary_length(values).fill_null(-1).to_numpy()
        data, offsets = memoryview(values.buffers()[2] or b""), _offsets(lengths)
        parcels = [
            _encode_parcel(
                codec, lengths[start:end], data[offsets[start] : offsets[end]]
            )
            for start, end in pairwise((bounds * len(columns)).tolist())
        ]
        yield pa.record_batch(
            [
                *(col.take(bounds[:-1]) for col in key_cols),
                np.diff(bounds),
                pa.array(parcels),
            ],
            [*keys, "size", "parcel"],
        )


def _decode_parcels(
    parcels: Sequence[bytes], schema: pa.Schema
) -> tuple[list[pa.Array], np.ndarray]:
    """Return the decoded columns of all parcels and the index of each row's source parcel."""
    codec = pa.Codec("zstd")
    length_arrays = []
    data_chunks = []
    for parcel in parcels:
        count, size, byte_width = struct.unpack_from(_HEADER_FORMAT, parcel)
        payload = codec.decompress(
            parcel[struct.calcsize(_HEADER_FORMAT) :], size, asbytes=True
        )
        length_arrays.append(np.frombuffer(payload, f"<i{byte_width}", count))
        data_chunks.append(payload[count * byte_width :])
    lengths = np.concatenate(length_arrays)
    num_cols = len(schema)
    buffers = (
        np.packbits(lengths >= 0, bitorder="little"),
        _offsets(lengths),
        b"".join(data_chunks),
    )
    values = pa.Array.from_buffers(
        pa.large_string(), len(lengths), list(map(pa.py_buffer, buffers))
    )
    row_counts = np.array(
        [len(parcel_lengths) // num_cols for parcel_lengths in length_arrays]
    )
    indices = _places(row_counts, num_cols)
    columns = [
        values.take(indices[i]).cast(field.type) for i, field in enumerate(schema)
    ]
    return columns, np.repeat(np.arange(len(parcels)), row_counts)


def _uncompressed_size(parcel: bytes) -> int:
    return struct.unpack_from(_HEADER_FORMAT, parcel)[1]


def _chunk_ranges(uncompressed_sizes: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Return (start, end) index ranges that each decompress to about ``_CHUNK_BYTES``."""
    chunk_ids = np.cumsum(uncompressed_sizes, dtype=np.int64) // _CHUNK_BYTES
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(chunk_ids)]
    )


def unpack_batches(
    batches: Iterable[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Expand the parcels in the last column into rows of ``schema``, skipping nulls."""
    for batch in batches:
        *key_cols, parcel_col = batch.filter(batch.columns[-1].is_valid()).columns
        parcels = parcel_col.to_pylist()
        names = [*batch.schema.names[:-1], *schema.names]
        for start, end in _chunk_ranges(list(map(_uncompressed_size, parcels))):
            columns, parcel_idx = _decode_parcels(parcels[start:end], schema)
            yield pa.record_batch(
                [*(col.take(parcel_idx + start) for col in key_cols), *columns], names
            )


def _group_cells_by_row(blocks: Sequence[Sequence[bytes]]) -> pa.Array:
    parcels = [parcel for block in blocks for parcel in block]
    (row_idx, *cell_cols), parcel_idx = _decode_parcels(parcels, _CELL_SCHEMA)
    block_idx = np.repeat(np.arange(len(blocks)), list(map(len, blocks)))[parcel_idx]
    order = np.lexsort([row_idx.to_numpy(), block_idx])
    row_idx = row_idx.take(order)
    bounds = np.flatnonzero(
        np.r_[True, _change_mask(row_idx) | (np.diff(block_idx) != 0), True]
    )
    cells = pa.StructArray.from_arrays(cell_cols, _CELL_SCHEMA.names[1:]).take(order)
    rows = pa.StructArray.from_arrays(
        [
            row_idx.take(bounds[:-1]),
            pa.ListArray.from_arrays(bounds.astype(np.int32), cells),
        ],
        ["row_idx", "cells"],
    )
    block_offsets = np.searchsorted(block_idx[bounds[:-1]], np.arange(len(blocks) + 1))
    return pa.ListArray.from_arrays(block_offsets.astype(np.int32), rows)


def assemble_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode the last column, which lists all cell parcels of a block, into a ``rows`` array."""
    for batch in batches:
        blocks, names = batch.columns[-1].to_pylist(), [
            *batch.schema.names[:-1],
            "rows",
        ]
        for start, end in _chunk_ranges(
            [sum(map(_uncompressed_size, block)) for block in blocks]
        ):
            header_cols = (
                column.take(np.arange(start, end)) for column in batch.columns[:-1]
            )
            yield pa.record_batch(
                [*header_cols, _group_cells_by_row(blocks[start:end])], names
            )
