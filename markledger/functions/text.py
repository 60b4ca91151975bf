"""String cleaning for manually entered text.

Whitespace always means Unicode whitespace, including tabs, line breaks and non-breaking spaces.
Nulls are propagated throughout.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Matches from the first non-whitespace character to the last. Unlike ``\s+$``, runs in linear time.
_TRIMMED_TEXT_PATTERN = r"(?Us)\S(?:.*\S)?"
_WHITESPACE_PATTERN = r"(?U)\s+"


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_extract(text, _TRIMMED_TEXT_PATTERN, 0)


def empty_to_null(text: ColumnOrName) -> Column:
    """Replace the empty string with null."""
    return F.nullif(text, F.lit(""))


def first_match(text: ColumnOrName, pattern: str, group: int = 0) -> Column:
    """Extract a group from the first regex match; null, not an empty string, if nothing matches."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def strip_to_null(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace, returning null if the result is empty."""
    return first_match(text, _TRIMMED_TEXT_PATTERN)


def normalize_text(text: ColumnOrName) -> Column:
    """Strip, lower-case and collapse whitespace to single spaces, e.g. to compare headers."""
    return F.lower(F.trim(F.regexp_replace(text, _WHITESPACE_PATTERN, " ")))


def normalize_token(text: ColumnOrName) -> Column:
    """Strip and upper-case, preserving internal whitespace."""
    return F.upper(strip(text))


def remove_whitespace(text: ColumnOrName) -> Column:
    """Remove all whitespace."""
    return F.regexp_replace(text, _WHITESPACE_PATTERN, "")


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, sent to the JVM in one call instead of several per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def string_array_literal(values: Iterable[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return collection_literal(list(values), "array<string>")


def is_one_of(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Return whether the stripped text is in ``values``, ignoring case."""
    return F.array_contains(
        string_array_literal(value.upper() for value in values), normalize_token(text)
    )


def translate(
    key: ColumnOrName, mapping: Mapping[str, str] | Mapping[str, int]
) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing. Evaluates the key once."""
    value_type = (
        "string" if any(isinstance(value, str) for value in mapping.values()) else "int"
    )
    return F.try_element_at(
        collection_literal(dict(mapping), f"map<string, {value_type}>"), key
    )


def join_sorted(items: ColumnOrName) -> Column:
    """Sort a string array by code point and join it with commas; null for an empty array."""
    return F.when(F.size(items) > 0, F.array_join(F.sort_array(items), ", "))


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Join the names whose condition is true with commas, in input order; null if none is true."""
    names = (F.when(condition, name) for name, condition in conditions.items())
    return empty_to_null(F.concat_ws(", ", *names))


def to_yes_no_flag(condition: Column) -> Column:
    """Return ``Y`` if the condition is true, or ``N`` if it is false or null."""
    return F.when(condition, "Y").otherwise("N")
