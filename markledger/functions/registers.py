"""Cleaning and validation of register numbers, kept as strings to preserve leading zeros."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from markledger.functions.text import ColumnOrName, is_one_of, normalize_token
from markledger.settings import DEFAULTS, Settings

# Suffix added when a spreadsheet coerces an id to a float.
_FLOAT_SUFFIX = r"\.0\z"


def normalize_register(text: ColumnOrName) -> Column:
    """Strip, upper-case and drop one trailing ``.0``."""
    return F.regexp_replace(normalize_token(text), _FLOAT_SUFFIX, "")


def is_numeric_register(register_no: Column) -> Column:
    """Return whether the id contains only digits, regardless of length."""
    return register_no.rlike(r"\A[0-9]+\z")


def is_valid_register(register_no: Column, settings: Settings = DEFAULTS) -> Column:
    """Return whether a stripped id cell is a valid register number, not a blank, footer or label."""
    return (
        register_no.rlike(rf"(?U)\A(?:{settings.register_value_regex})\z")
        & ~is_one_of(register_no, settings.blank_markers)
        & ~F.lower(register_no).contains("semester")
    )


def rejection_reason(register_no: Column, settings: Settings = DEFAULTS) -> Column:
    """Return the reason a stripped id cell fails validation, or null if it is valid."""
    without_suffix = F.regexp_replace(register_no, _FLOAT_SUFFIX, "")
    return (
        F.when(is_valid_register(register_no, settings), None)
        .when(
            register_no.isNull() | is_one_of(register_no, settings.blank_markers),
            "blank",
        )
        .when(F.lower(register_no).rlike(r"\Areg|semester"), "label")
        .when(is_valid_register(without_suffix, settings), "float_suffix")
        .when(is_numeric_register(register_no), "too_short")
        .otherwise("malformed")
    )
