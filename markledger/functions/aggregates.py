"""Aggregates that select a value by an explicit ordering, independent of partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from markledger.functions.text import ColumnOrName, strip_to_null


def first_non_blank(text: ColumnOrName, order_by: Column) -> Column:
    """Return the group's first non-blank value, stripped, or null if there is none."""
    value = strip_to_null(text)
    return F.min_by(value, F.when(value.isNotNull(), order_by))


def last_non_blank(text: ColumnOrName, order_by: Column, preferred: Column) -> Column:
    """Return the last non-blank value, stripped, among the group's ``preferred`` rows.

    Falls back to the other rows only if the group has no preferred rows. If the preferred rows
    are all blank, the result is null.
    """
    value = strip_to_null(text)
    return F.max_by(value, F.struct(preferred, value.isNotNull(), order_by))
