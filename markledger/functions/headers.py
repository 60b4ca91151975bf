"""Parsing of sheet header rows and sheet names.

A header row is an array of ``(col_idx, text, label)`` structs in column order, where ``label`` is
the normalised text. Because headers are stored as data, a single query plan of constant size
handles any number of sheets, regardless of their column layouts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from markledger.functions.numbers import to_number
from markledger.functions.text import (
    ColumnOrName,
    first_match,
    normalize_text,
    normalize_token,
    strip,
    string_array_literal,
    to_yes_no_flag,
)
from markledger.settings import Patterns, as_list

UNKNOWN_SEMESTER = -1

# Matches the semester in a sheet name, e.g. "Sem 4", "SEMESTER 4", "sem4".
_SEMESTER_IN_NAME = r"(?U)\bsem(?:ester)?\s*([0-9]+)\b"


def build_header_row(cells: ColumnOrName) -> Column:
    """Build a header row from a map of column index to text."""
    return F.transform(
        F.sort_array(F.map_entries(cells)),
        lambda cell: F.struct(
            cell["key"].alias("col_idx"),
            cell["value"].alias("text"),
            normalize_text(cell["value"]).alias("label"),
        ),
    )


def find_first_column(
    headers: ColumnOrName, predicate: Callable[[Column], Column]
) -> Column:
    """Return the index of the leftmost column whose header satisfies ``predicate``, or null."""
    return F.get(F.filter(headers, predicate), 0)["col_idx"]


def first_non_blank_header(headers: ColumnOrName) -> Column:
    """Return the leftmost non-blank header text, stripped."""
    return strip(
        F.get(F.filter(headers, lambda header: header["label"] != ""), 0)["text"]
    )


def _join_patterns(patterns: Patterns) -> str:
    return "|".join(f"(?:{pattern})" for pattern in as_list(patterns)) or "(?!)"


def find_column(
    headers: ColumnOrName, aliases: Sequence[str] = (), pattern: Patterns = None
) -> Column:
    """Return the index of the column that matches an alias or ``pattern``, or null if none does.

    Aliases are tried in order as substrings, and the leftmost matching header is used. If no alias
    matches, falls back to the leftmost header that contains ``pattern``, ignoring case.
    """
    candidates = []
    if aliases:
        alias_matches = F.transform(
            string_array_literal(" ".join(alias.lower().split()) for alias in aliases),
            lambda alias: find_first_column(
                headers, lambda header: header["label"].contains(alias)
            ),
        )
        candidates.append(F.get(F.array_compact(alias_matches), 0))
    if pattern:
        regex = f"(?iU){_join_patterns(pattern)}"
        candidates.append(
            find_first_column(
                headers, lambda header: strip(header["text"]).rlike(regex)
            )
        )
    return F.coalesce(*candidates, F.lit(None).cast("int"))


def _anchor_at_start(pattern: Patterns) -> str:
    return rf"(?iU)\A(?:{_join_patterns(pattern)})"


def is_subject_header(text: ColumnOrName, pattern: Patterns) -> Column:
    """Return whether ``pattern`` matches at the start of the stripped text, ignoring case."""
    return strip(text).rlike(_anchor_at_start(pattern))


def parse_subject_columns(headers: Column, pattern: Patterns) -> Column:
    """Return ``(col_idx, subject_code, credit)`` for each header that matches ``pattern``.

    The first matching pattern is used: group 1 is the subject code and group 2 is the credit.
    Headers with identical text are treated as copy-paste duplicates, and only the leftmost is kept.
    """
    *leading_regexes, last_regex = map(_anchor_at_start, as_list(pattern) or [None])

    def extract_group(text: Column, group_idx: int) -> Column:
        matches = (
            F.when(text.rlike(regex), F.regexp_extract(text, regex, group_idx))
            for regex in leading_regexes
        )
        return F.coalesce(*matches, F.regexp_extract(text, last_regex, group_idx))

    def is_subject(header: Column, index: Column) -> Column:
        is_first = F.array_position(headers["text"], header["text"]) == index + 1
        return is_subject_header(header["text"], pattern) & is_first

    def parse_header(header: Column) -> Column:
        text = strip(header["text"])
        return F.struct(
            header["col_idx"].alias("col_idx"),
            normalize_token(extract_group(text, 1)).alias("subject_code"),
            to_number(extract_group(text, 2)).alias("credit"),
        )

    return F.transform(F.filter(headers, is_subject), parse_header)


def semester_from_name(sheet_name: ColumnOrName) -> Column:
    """Extract the numeric semester from a sheet name, or return -1 if there is none."""
    semester = first_match(F.lower(sheet_name), _SEMESTER_IN_NAME, 1).try_cast("int")
    return F.coalesce(semester, F.lit(UNKNOWN_SEMESTER))


def arrear_flag_from_name(sheet_name: ColumnOrName, keywords: Sequence[str]) -> Column:
    """Return ``Y`` if the sheet name contains an arrear (re-sit) keyword, otherwise ``N``."""
    keyword_array = string_array_literal(keyword.lower() for keyword in keywords)
    return to_yes_no_flag(
        F.exists(keyword_array, lambda keyword: F.lower(sheet_name).contains(keyword))
    )
