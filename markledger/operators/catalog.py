"""Read, join and audit the subject catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.functions.headers import find_column, build_header_row
from markledger.functions.numbers import to_number, to_whole_number
from markledger.functions.text import normalize_token, strip_to_null
from markledger.keys import COHORT_KEY
from markledger.relational import keep_last_per_key, lookup
from markledger.settings import DEFAULTS, Settings
from markledger.sources.workbooks import CATALOG, block_rows, is_kind

MAX_EDIT_DISTANCE = 2

# Codes up to this length are indexed by their deletion variants.
_MAX_SHORT_CODE_LENGTH = 24


def _deduplicate_listings(
    listings: DataFrame, scope: Sequence[str], order: Sequence[str]
) -> DataFrame:
    typed_listings = listings.select(
        *scope,
        normalize_token("subject_code").alias("subject_code"),
        strip_to_null("subject_name").alias("subject_name"),
        to_number("credit").alias("credit"),
        to_whole_number("semester").alias("catalog_semester"),
        *order,
    )
    valid_listings = typed_listings.where(F.col("subject_code") != "")
    return keep_last_per_key(valid_listings, [*scope, "subject_code"], order).drop(
        *order
    )


def clean_catalog(subject_catalog: DataFrame) -> DataFrame:
    """Return one typed row per subject code, keeping the last listing even if it has blanks."""
    return _deduplicate_listings(subject_catalog, scope=(), order=["line_id"])


def catalogs_from_workbooks(
    blocks: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each cohort's catalog from the first sheet of its catalog workbooks.

    Columns are matched by header. A file without a code column yields no rows; any other missing
    column is filled with nulls.
    """
    header_aliases = {
        "subject_code": settings.catalog_code_headers,
        "subject_name": settings.catalog_name_headers,
        "credit": settings.catalog_credit_headers,
        "semester": settings.catalog_semester_headers,
    }
    column_indexes = {
        f"{role}_col": find_column("headers", aliases)
        for role, aliases in header_aliases.items()
    }
    first_sheets = blocks.where(is_kind(CATALOG) & (F.col("sheet_idx") == 1))
    listings = (
        block_rows(
            first_sheets.withColumn(
                "headers", build_header_row("first_row")
            ).withColumns(column_indexes)
        )
        .where(F.col("row_idx") > 1)
        .withColumns(
            {role: F.try_element_at("cells", f"{role}_col") for role in header_aliases}
        )
    )
    return _deduplicate_listings(
        listings, scope=COHORT_KEY, order=["file_id", "row_idx"]
    )


def with_catalog(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``subject_name``, ``credit``, ``catalog_semester`` and the ``in_catalog`` flag.

    A catalog with a ``cohort_id`` column is joined per cohort; otherwise it applies to all cohorts.
    """
    join_keys = [key for key in (*COHORT_KEY, "subject_code") if key in catalog.columns]
    joined = lookup(rows, catalog.withColumn("in_catalog", F.lit(True)), join_keys)
    return joined.withColumn("in_catalog", F.col("in_catalog").isNotNull())


def find_catalog_gaps(attempts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Find attempted subjects with no catalog entry or credit, and count their occurrences."""
    counts_per_sheet = attempts.groupBy("subject_code", *COHORT_KEY, "sheet_id").count()
    gap_type = F.when(F.col("in_catalog"), "missing_credit").otherwise(
        "missing_subject"
    )
    return (
        with_catalog(counts_per_sheet, catalog)
        .where(F.col("credit").isNull())
        .groupBy("subject_code", gap_type.alias("gap"))
        .agg(
            F.sum("count").alias("attempts"),
            F.count("*").alias("sheets"),
            F.count_distinct(*COHORT_KEY).alias("cohorts"),
        )
    )


def _single_deletion_variants(strings: Column) -> Column:
    """Return the input strings plus every variant formed by deleting one character."""

    def generate_variants(text: Column) -> Column:
        positions = F.sequence(F.lit(1), F.length(text) + 1)
        return F.transform(
            positions, lambda pos: F.overlay(text, F.lit(""), pos, F.lit(1))
        )

    return F.array_distinct(F.flatten(F.transform(strings, generate_variants)))


def _fuzzy_join_keys(code: Column) -> Column:
    """Build blocking keys so that codes within ``MAX_EDIT_DISTANCE`` edits share at least one.

    Such codes become equal after at most that many deletions from each. Long codes have too many
    deletion variants to enumerate, so they are keyed by approximate length instead.
    """
    variants = F.array(code)
    for _ in range(MAX_EDIT_DISTANCE):
        variants = _single_deletion_variants(variants)
    length = F.length(code)
    length_keys = F.sequence(length - MAX_EDIT_DISTANCE, length).cast("array<string>")
    return F.concat(
        F.when(
            length <= _MAX_SHORT_CODE_LENGTH + MAX_EDIT_DISTANCE, variants
        ).otherwise(F.array()),
        F.when(length > _MAX_SHORT_CODE_LENGTH, length_keys).otherwise(F.array()),
    )


def suggest_codes(unknown_subjects: DataFrame, catalog: DataFrame) -> DataFrame:
    """Suggest the nearest catalog code within two edits of each unknown ``subject_code``.

    ``candidates`` counts the catalog codes at that distance, and ``suggestion`` is the first in
    sort order. Only codes that share a blocking key are compared, which cannot miss a match.
    """
    unknown_codes = unknown_subjects.select("subject_code")
    join_key = F.explode(_fuzzy_join_keys(F.col("subject_code"))).alias("key")
    catalog_keys = catalog.select(F.col("subject_code").alias("suggestion"), join_key)
    distance = F.nullif(
        F.levenshtein("subject_code", "suggestion", MAX_EDIT_DISTANCE), F.lit(-1)
    )
    candidate = F.when(F.col("distance").isNotNull(), F.col("suggestion"))
    by_distance = (
        unknown_codes.select("subject_code", join_key)
        .join(catalog_keys, "key", "left")
        .withColumn("distance", distance)
        .groupBy("subject_code", "distance")
        .agg(
            F.min(candidate).alias("suggestion"),
            F.count_distinct(candidate).alias("candidates"),
        )
    )
    nearest = keep_last_per_key(by_distance, ["subject_code"], [-F.col("distance")])
    return nearest.select("subject_code", "suggestion", "distance", "candidates")


def header_credit_conflicts(
    subject_columns: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Find subjects whose credit in any sheet header is missing or differs from the catalog."""
    header_credits = subject_columns.groupBy(
        "subject_code", F.col("credit").alias("header_credit")
    ).count()
    conflict_count = F.when(F.col("header_credit") == F.col("credit"), 0).otherwise(
        F.col("count")
    )
    return (
        with_catalog(header_credits, catalog)
        .groupBy("subject_code", "in_catalog", F.col("credit").alias("catalog_credit"))
        .agg(
            F.sum("count").alias("header_columns"),
            F.sum(conflict_count).alias("conflicting_columns"),
            F.min("header_credit").alias("min_header_credit"),
            F.max("header_credit").alias("max_header_credit"),
        )
        .where(F.col("conflicting_columns") > 0)
    )
