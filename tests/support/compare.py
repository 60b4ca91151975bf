"""Helpers for comparing results as multisets of rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame

from markledger.sources.xlsx import Workbook


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count occurrences of each row, rounding floats to nine decimal places."""
    if isinstance(rows, DataFrame):
        rows = rows.collect()
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_rows(
    actual: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that both inputs contain the same rows with the same counts, ignoring order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows: {unexpected[:5]}\n"
            f"{len(missing)} missing rows: {missing[:5]}"
        )


def read_sheet_values(path: Path) -> list[list[list[str]]]:
    """Read a workbook's cell values as strings, grouped by sheet and row."""
    workbook = Workbook(path.read_bytes())
    return [
        [list(cells.values()) for _, cells in workbook.rows(part)]
        for _, part in workbook.tabs
    ]
