"""Read back exported CSV files and workbooks to compute statistics for reconciliation."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import islice

import pyarrow as pa
from pyarrow import fs

from markledger.sinks.task_files import measure_csv, open_storage, path_in, tuples
from markledger.sources.xlsx import Workbook

WORKBOOK_SUFFIXES = (".xlsx", ".xlsm", ".xls")
FILE_STATS_SCHEMA = """
    owner bigint, file_name string, sheet_name string, header string, data_rows bigint,
    total bigint"""

_FIELD_TYPES = (
    pa.int64(),
    pa.string(),
    pa.string(),
    pa.string(),
    pa.int64(),
    pa.int64(),
)
_FIELD_NAMES = [column.split()[0] for column in FILE_STATS_SCHEMA.split(",")]


def _places(headers: Sequence[str], prefix: str) -> list[int]:
    return [i for i, header in enumerate(headers) if header.startswith(prefix)]


def _read_csv_stats(storage: fs.FileSystem, path: str, summed: str) -> Iterator[tuple]:
    with storage.open_input_file(path) as file:
        (header, row_count), total = measure_csv(file), None
        if sum_indices := _places(header.split(","), summed):
            file.seek(0)
            csv.field_size_limit(max(csv.field_size_limit(), file.size()))
            records = csv.reader(io.TextIOWrapper(file, "utf-8", newline=""))
            next(records)
            total = sum(int(record[i]) for record in records for i in sum_indices)
    yield None, header, row_count, total


def _read_sheet_stats(
    storage: fs.FileSystem, path: str, summed: str
) -> Iterator[tuple]:
    with storage.open_input_file(path) as file:
        workbook = Workbook(file.read())
    for sheet_name, sheet_part in workbook.tabs:
        headers = workbook.headings(sheet_part)
        total = None
        if sum_indices := _places(headers, summed):
            rows = islice(workbook.rows(sheet_part), 1, None)
            total = sum(int(cells[i + 1]) for _, cells in rows for i in sum_indices)
        yield sheet_name, ",".join(headers), workbook.count_rows(sheet_part) - 1, total


def inspect_batches(
    batches: Iterable[pa.RecordBatch], folder_uri: str, summed: str
) -> Iterator[pa.RecordBatch]:
    """Yield a ``FILE_STATS_SCHEMA`` batch for each file listed as ``(owner, file_name)``."""
    storage, folder = open_storage(folder_uri)
    for owner, file_name in tuples(batches):
        read_stats = (
            _read_sheet_stats
            if file_name.lower().endswith(WORKBOOK_SUFFIXES)
            else _read_csv_stats
        )
        stats = read_stats(storage, path_in(folder, file_name), summed)
        columns = zip(*((owner, file_name, *row) for row in stats), strict=True)
        yield pa.record_batch(list(map(pa.array, columns, _FIELD_TYPES)), _FIELD_NAMES)
