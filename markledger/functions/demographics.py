"""Normalisation of free-text gender and community values into reporting categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from markledger.functions.text import (
    ColumnOrName,
    normalize_text,
    normalize_token,
    translate,
)

UNKNOWN = "Unknown"
MALE = "Male"
FEMALE = "Female"
OTHERS = "Others"

# Accepted spellings for each gender.
MALE_WORDS = ("M", "MALE", "BOY", "BOYS")
FEMALE_WORDS = ("F", "FEMALE", "GIRL", "GIRLS")

# Community codes, in priority order for substring matching.
COMMUNITY_CODES = ("OBC", "BC", "MBC", "SC", "ST", "SCA", "OC")


def fill_unknown(value: ColumnOrName) -> Column:
    """Replace null with ``Unknown``."""
    return F.coalesce(value, F.lit(UNKNOWN))


def normalize_gender(text: ColumnOrName) -> Column:
    """Map free text to ``Male``, ``Female`` or ``Unknown``."""
    gender_map = dict.fromkeys(MALE_WORDS, MALE) | dict.fromkeys(FEMALE_WORDS, FEMALE)
    return fill_unknown(translate(normalize_token(text), gender_map))


def fuzzy_community(text: ColumnOrName) -> Column:
    """Map text to a community code by exact match, falling back to the first substring match.

    This is the equity report's rule. For example, ``MBC/DNC`` maps to BC, while ``General``
    contains no code and is returned as ``GENERAL``.
    """
    name = F.translate(F.upper(normalize_text(text)), ".", "")
    exact_match = translate(
        name, {"": UNKNOWN} | {code: code for code in COMMUNITY_CODES}
    )
    substring_matches = (F.when(name.contains(code), code) for code in COMMUNITY_CODES)
    return fill_unknown(
        F.coalesce(
            exact_match, *substring_matches, F.when(name.contains("OTH"), OTHERS), name
        )
    )


def strict_community(text: ColumnOrName) -> Column:
    """Apply the status report's rule: upper-case, remove dots and map ``GENERAL`` to OC."""
    name = F.translate(normalize_token(text), ".", "")
    mapped = translate(name, {"": UNKNOWN, "OTHERS": OTHERS, "GENERAL": "OC"})
    return fill_unknown(F.coalesce(mapped, name))
