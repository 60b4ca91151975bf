"""Match sheet rows with a mistyped register number to students.

Three rules are tried in order, and the first to match exactly one student in the cohort wins: the
id's digits equal the register number, the names match, or the digits are a suffix of the number.
Each rule is a lookup on a unique match key, which avoids joining rows to every student in a cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.functions.headers import find_first_column
from markledger.functions.registers import is_valid_register, normalize_register
from markledger.functions.text import empty_to_null, normalize_text, strip
from markledger.keys import COHORT_KEY, STUDENT_KEY
from markledger.operators.tabular import rejected_rows
from markledger.relational import lookup
from markledger.settings import DEFAULTS, Settings
from markledger.sources.sheets import LandedSheets

NAME_HEADERS = ("name", "student name", "student")
# Shorter suffixes match too many register numbers by chance.
MIN_SUFFIX_LENGTH = 4

_ROW_KEY = ("sheet_id", "row_idx")
_MATCH_RULES = ("digits", "name", "suffix")


def find_mistyped_rows(
    sheets: LandedSheets, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rejected rows other than labels, with the match keys ``digits`` and ``name``."""
    name_col = find_first_column(
        "headers", lambda header: header["label"].isin(*NAME_HEADERS)
    )
    sheets_with_name_col = sheets.transform(
        lambda df: df.withColumn("name_col", name_col)
    )
    match_keys = {
        "digits": F.regexp_replace(normalize_register("raw_id"), "[^0-9]", ""),
        "name": normalize_text(F.try_element_at("cells", "name_col")),
    }
    rows = rejected_rows(sheets_with_name_col, settings, ["id_col", "name_col"]).where(
        F.col("reason") != "label"
    )
    return rows.withColumns(
        {name: empty_to_null(key) for name, key in match_keys.items()}
    )


def _unique_student_lookup(
    students: DataFrame, match_key: Column, rule: str
) -> DataFrame:
    """Map each ``match_key`` value unique to one student in a cohort to their register number."""
    register_ranges = students.groupBy(*COHORT_KEY, match_key.alias(rule)).agg(
        F.min("register_no").alias(f"by_{rule}"), F.max("register_no").alias("last")
    )
    return register_ranges.where(F.col(f"by_{rule}") == F.col("last")).drop("last")


def with_student_matches(
    rows: DataFrame,
    known_students: DataFrame,
    biodata: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add ``register_no`` and the ``matched_by`` rule; both are null without a unique match.

    Args:
        rows: the materialized output of ``find_mistyped_rows``.
        known_students: the students who have marks.
        biodata: the raw entries, so that any of a student's recorded names can match.
    """
    rows = rows.withColumn(
        "suffix", F.when(F.length("digits") >= MIN_SUFFIX_LENGTH, F.col("digits"))
    )
    biodata_students = biodata.select(
        *COHORT_KEY, strip("register_no").alias("register_no"), "student_name"
    )
    students = biodata_students.unionByName(
        known_students.select(*STUDENT_KEY), allowMissingColumns=True
    )
    suffix_lengths = rows.groupBy(*COHORT_KEY).agg(
        F.collect_set(F.length("suffix")).alias("lengths")
    )
    candidates = lookup(students, suffix_lengths, COHORT_KEY, "inner").where(
        is_valid_register(F.col("register_no"), settings)
    )
    suffix_candidates = candidates.withColumn("length", F.explode("lengths"))
    lookup_tables = (
        _unique_student_lookup(candidates, F.col("register_no"), "digits"),
        _unique_student_lookup(candidates, normalize_text("student_name"), "name"),
        _unique_student_lookup(
            suffix_candidates, F.right("register_no", "length"), "suffix"
        ),
    )
    for rule, lookup_table in zip(_MATCH_RULES, lookup_tables, strict=True):
        rows = lookup(rows, lookup_table, [*COHORT_KEY, rule])
    match_by_rule = {rule: F.col(f"by_{rule}") for rule in _MATCH_RULES}
    matched_rules = (
        F.when(register_no.isNotNull(), rule)
        for rule, register_no in match_by_rule.items()
    )
    result_cols = {
        "register_no": F.coalesce(*match_by_rule.values()),
        "matched_by": F.coalesce(*matched_rules),
    }
    return rows.withColumns(result_cols).drop(
        *_MATCH_RULES, *match_by_rule.values(), "name_col"
    )


def build_corrected_sheets(sheets: LandedSheets, matches: DataFrame) -> LandedSheets:
    """Build sheets containing only the headers and the matched rows, with their ids corrected.

    Rows are parsed independently of each other, so only these need to be reprocessed.
    """
    non_id_cells = F.map_filter("cells", lambda col_idx, _: col_idx != F.col("id_col"))
    cell = F.explode(F.map_concat(non_id_cells, F.create_map("id_col", "register_no")))
    matched = matches.dropna(subset="register_no")
    return LandedSheets(
        sheets.heads, matched.select(*_ROW_KEY, cell.alias("col_idx", "cell_text"))
    )


def recovery_impact(
    matches: DataFrame, restored: DataFrame, student_totals: DataFrame
) -> DataFrame:
    """Report each row's match, ``restored`` attempts and whether it disproves an all-clear flag."""
    is_failure = F.col("subject_code").isNotNull() & ~F.col("pass_flag")
    counts = restored.groupBy(*_ROW_KEY).agg(
        F.count("subject_code").alias("attempts"),
        F.count_if(is_failure).alias("failures"),
    )
    matches_with_counts = lookup(matches, counts, _ROW_KEY).fillna(
        0, ["attempts", "failures"]
    )
    false_clear = (F.col("failures") > 0) & F.col("all_clear").eqNullSafe(1)
    return lookup(matches_with_counts, student_totals, STUDENT_KEY).select(
        *_ROW_KEY,
        *STUDENT_KEY,
        "matched_by",
        "attempts",
        "failures",
        false_clear.alias("false_clear"),
    )
