"""Numeric parsing, and rounding for reports."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from markledger.functions.text import ColumnOrName

# Stricter than Spark's cast, which also accepts "NaN", "Infinity", "7f" and "4d".
_DECIMAL_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)

AVERAGE_RANGE = (0, 10)


def is_finite(number: ColumnOrName) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(number) < math.inf


def to_number(text: ColumnOrName) -> Column:
    """Parse a finite decimal number with optional padding, sign and exponent; null if invalid."""
    # Use an array of at most one match: unlike a conditional, this evaluates the regex only once,
    # and the cast cannot fail.
    matches = F.regexp_extract_all(text, F.lit(_DECIMAL_PATTERN), 1).cast(
        "array<double>"
    )
    return F.get(F.array_remove(F.array_remove(matches, math.inf), -math.inf), 0)


def to_whole_number(text: ColumnOrName, data_type: str = "int") -> Column:
    """Parse a decimal number and truncate it toward zero; null if invalid or on overflow."""
    return to_number(text).try_cast(data_type)


def to_average(text: ColumnOrName) -> Column:
    """Parse a GPA or CGPA on the ten-point scale; null if invalid or out of range."""
    number = to_number(text)
    return F.when(number.between(*AVERAGE_RANGE), number)


def round_two_places(number: Column) -> Column:
    """Round to two decimal places by scaling by 100, rounding half to even and scaling back.

    This matches NumPy. Spark's ``bround`` converts through a decimal string and differs near ties.
    """
    return F.rint(number * 100) / 100


def percentage(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``part`` as a percentage of ``total`` to two decimals, or null if ``total`` is 0."""
    return round_two_places(F.try_divide(part, total) * 100)


def format_average(number: Column) -> Column:
    """Format a GPA as a string with exactly two decimal places."""
    return round_two_places(number).try_cast("decimal(9,2)").cast("string")
