"""Read, clean, join and audit student demographics."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.functions.demographics import (
    FEMALE,
    MALE,
    UNKNOWN,
    fuzzy_community,
    normalize_gender,
    fill_unknown,
    strict_community,
)
from markledger.functions.headers import find_column, build_header_row
from markledger.functions.registers import normalize_register
from markledger.functions.text import (
    empty_to_null,
    join_matching_names,
    strip,
    translate,
)
from markledger.keys import COHORT_KEY, STUDENT_KEY
from markledger.relational import keep_last_per_key, lookup, with_computed_columns
from markledger.settings import DEFAULTS, Settings
from markledger.sources.workbooks import BIODATA, block_rows, is_kind

DEMOGRAPHICS = ("gender", "community")


def select_rows_with_id(biodata: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the cohort key, stripped id, ``extra_cols`` and demographics of rows with an id."""
    rows = biodata.select(
        *COHORT_KEY,
        strip("register_no").alias("register_no"),
        *extra_cols,
        *DEMOGRAPHICS,
    )
    return rows.where(F.col("register_no") != "")


def normalized(biodata: DataFrame) -> DataFrame:
    """Normalize gender and community to the categories used by the equity report."""
    return biodata.withColumns(
        {
            "gender": normalize_gender("gender"),
            "community": fuzzy_community("community"),
        }
    )


def clean_biodata(biodata: DataFrame, order: Sequence[str] = ("bio_id",)) -> DataFrame:
    """Deduplicate and normalize biodata, keeping each student's last row even if it has blanks."""
    return normalized(
        keep_last_per_key(
            select_rows_with_id(biodata, *order), STUDENT_KEY, order
        ).drop(*order)
    )


def normalize_status_biodata(biodata: DataFrame) -> DataFrame:
    """Normalize biodata for the status report, using strict communities and keeping duplicate ids.

    A trailing ``.0`` is stripped from ids. Rows without an id are kept, with unknown gender and
    community.
    """
    has_id = F.col("register_no").isNotNull()
    with_ids = biodata.withColumn(
        "register_no", empty_to_null(normalize_register("register_no"))
    )
    return with_ids.withColumns(
        {
            "gender": fill_unknown(F.when(has_id, normalize_gender("gender"))),
            "community": fill_unknown(F.when(has_id, strict_community("community"))),
        }
    )


def with_demographics(rows: DataFrame, biodata: DataFrame) -> DataFrame:
    """Add each student's gender and community from clean biodata; ``Unknown`` if unmatched."""
    return lookup(rows, biodata, STUDENT_KEY).fillna(UNKNOWN, list(DEMOGRAPHICS))


def _filter_first_sheets(blocks: DataFrame) -> DataFrame:
    """Keep the first-sheet blocks of biodata files, plus the marker rows for unreadable files."""
    return blocks.where(is_kind(BIODATA) & (F.col("sheet_idx") <= 1))


def _with_role_columns(blocks: DataFrame, settings: Settings) -> DataFrame:
    column_indexes = {
        "register_col": find_column(
            "headers",
            settings.biodata_register_headers,
            settings.biodata_register_header_regex,
        ),
        "gender_col": find_column("headers", settings.biodata_gender_headers),
        "community_col": find_column("headers", settings.biodata_community_headers),
    }
    return with_computed_columns(
        blocks.withColumn("headers", build_header_row("first_row")), column_indexes
    )


def validate_headers(blocks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Classify each biodata workbook as ``unreadable``, ``empty``, ``rejected`` or ``ok``.

    A file is rejected if its register, gender or community header is missing;
    ``missing_roles`` lists which ones.
    """
    role_columns = {role: F.col(f"{role}_col") for role in ("register", *DEMOGRAPHICS)}
    has_data_rows = F.coalesce(F.array_max(F.col("rows")["row_idx"]) > 1, F.lit(False))
    missing_roles = F.when(
        has_data_rows,
        join_matching_names({role: col.isNull() for role, col in role_columns.items()}),
    )
    status = (
        F.when(F.col("read_error").isNotNull(), "unreadable")
        .when(~has_data_rows, "empty")
        .when(missing_roles.isNotNull(), "rejected")
        .otherwise("ok")
    )
    first_blocks = _filter_first_sheets(blocks).where(F.col("block_no") == 0)
    return _with_role_columns(first_blocks, settings).select(
        "file_id",
        *COHORT_KEY,
        status.alias("status"),
        *(
            F.when(has_data_rows, col).alias(f"{role}_col")
            for role, col in role_columns.items()
        ),
        missing_roles.alias("missing_roles"),
    )


def _extract_biodata_rows(
    blocks: DataFrame, column_indexes: Sequence[Column]
) -> DataFrame:
    """Extract id, gender and community at the given column indexes, skipping the header row."""
    values = (
        F.try_element_at("cells", index).alias(name)
        for name, index in zip(
            ("register_no", *DEMOGRAPHICS), column_indexes, strict=True
        )
    )
    data_rows = block_rows(blocks).where(F.col("row_idx") > 1)
    return data_rows.select("file_id", "row_idx", *COHORT_KEY, *values)


def biodata_by_header(blocks: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse and clean biodata from the workbooks that have all three required headers."""
    required_cols = ["register_col", "gender_col", "community_col"]
    valid_blocks = _with_role_columns(_filter_first_sheets(blocks), settings).dropna(
        subset=required_cols
    )
    rows = _extract_biodata_rows(valid_blocks, [F.col(name) for name in required_cols])
    return clean_biodata(rows, order=["file_id", "row_idx"])


def parse_biodata_by_position(blocks: DataFrame) -> DataFrame:
    """Parse biodata from the first three columns of each workbook, ignoring the headers."""
    rows = _extract_biodata_rows(
        _filter_first_sheets(blocks), [F.lit(1), F.lit(2), F.lit(3)]
    )
    return normalize_status_biodata(
        rows.dropna(how="all", subset=["register_no", *DEMOGRAPHICS])
    )


def count_demographics(biodata: DataFrame) -> DataFrame:
    """Count each cohort's students by gender, by community, and in a crosstab of the two."""
    gender = F.col("gender")
    community = F.col("community")
    gender_label = F.coalesce(translate(gender, {FEMALE: "F", MALE: "M"}), gender)
    crosstab_block = "Community by Gender"
    block_labels = {
        "Gender Totals": gender_label,
        "Community Totals": community,
        crosstab_block: community,
    }
    report_rows = F.array(
        *(
            F.struct(F.lit(name).alias("block"), label.alias("label"))
            for name, label in block_labels.items()
        )
    )

    def crosstab_count(gender_value: str) -> Column:
        student_count = F.sum(
            F.when(gender == gender_value, F.col("count")).otherwise(0)
        )
        return F.when(F.col("block") == crosstab_block, student_count)

    return (
        biodata.groupBy(*COHORT_KEY, *DEMOGRAPHICS)
        .count()
        .select("*", F.inline(report_rows))
        .groupBy(*COHORT_KEY, "block", "label")
        .agg(
            F.sum("count").alias("students"),
            crosstab_count(FEMALE).alias("f"),
            crosstab_count(MALE).alias("m"),
        )
    )


def find_biodata_mismatches(entries: DataFrame, raw_biodata: DataFrame) -> DataFrame:
    """Find ids with marks but no biodata, biodata but no marks, or duplicate biodata rows.

    Cohorts with no entries in the feed are excluded, because their marks come from other sources.
    """
    entry_keys = entries.select(*STUDENT_KEY, F.lit(True).alias("is_entry"))
    biodata_keys = raw_biodata.select(
        *COHORT_KEY,
        strip("register_no").alias("register_no"),
        F.lit(False).alias("is_entry"),
    ).where(F.col("register_no") != "")
    mismatch_type = (
        F.when(F.col("biodata_rows") == 0, "no_biodata")
        .when(F.col("entries") == 0, "no_marks")
        .when(F.col("biodata_rows") > 1, "repeated")
    )
    mismatches = (
        entry_keys.unionByName(biodata_keys)
        .groupBy(*STUDENT_KEY)
        .agg(
            F.count_if("is_entry").alias("entries"),
            F.count_if(~F.col("is_entry")).alias("biodata_rows"),
        )
        .select(*STUDENT_KEY, mismatch_type.alias("problem"), "entries", "biodata_rows")
        .where(F.col("problem").isNotNull())
    )
    return lookup(
        mismatches, entries.select(*COHORT_KEY).distinct(), COHORT_KEY, "left_semi"
    )


def community_rule_differences(raw_biodata: DataFrame) -> DataFrame:
    """Find raw community values that the fuzzy and strict rules map to different categories."""
    value_counts = (
        raw_biodata.where(F.col("community").isNotNull())
        .groupBy(F.col("community").alias("raw_community"))
        .agg(
            F.count("*").alias("biodata_rows"),
            F.count_distinct(*COHORT_KEY).alias("cohorts"),
        )
    )
    return value_counts.select(
        "raw_community",
        fuzzy_community("raw_community").alias("fuzzy"),
        strict_community("raw_community").alias("strict"),
        "biodata_rows",
        "cohorts",
    ).where(F.col("fuzzy") != F.col("strict"))
