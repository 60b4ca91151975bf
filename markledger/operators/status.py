"""Student statuses as declared by colleges, accepted without validation against grades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.functions.demographics import UNKNOWN
from markledger.functions.headers import find_first_column
from markledger.functions.registers import is_numeric_register, normalize_register
from markledger.functions.text import empty_to_null, normalize_token, translate
from markledger.keys import COHORT_KEY, STUDENT_KEY
from markledger.operators.backlog import student_backlogs
from markledger.operators.biodata import DEMOGRAPHICS
from markledger.settings import DEFAULTS, Settings
from markledger.sources.sheets import Sheets

ALL_CLEAR = "All Clear"
REAPPEAR = "Reappear"

# In ascending precedence: a student gets the highest status among their results.
STATUSES = (UNKNOWN, ALL_CLEAR, REAPPEAR)

# The views of the status summary, in display order, mapped to their grouping columns.
SUMMARY_GROUPINGS = {
    "Status totals": (),
    "Status by gender": ("gender",),
    "Status by community": ("community",),
    "Status by gender & community": ("gender", "community"),
}
ROLLUP_LABEL = "All"


def with_status_columns(sheet_headers: DataFrame) -> DataFrame:
    """Add ``id_col`` and ``result_col`` using the status report's header rules.

    They match the exact headers REGISTER NUMBER and RESULT. Both fall back to the leftmost header
    containing REGISTER and NUMBER, so students on a sheet without a result column are still
    listed, although their result value is meaningless.
    """

    def find_by_header(title: str) -> Column:
        return find_first_column(
            "headers", lambda header: normalize_token(header["text"]) == title
        )

    fallback = find_first_column(
        "headers",
        lambda header: header["label"].contains("register")
        & header["label"].contains("number"),
    )
    return sheet_headers.withColumns(
        {
            "id_col": F.coalesce(find_by_header("REGISTER NUMBER"), fallback),
            "result_col": F.coalesce(find_by_header("RESULT"), fallback),
        }
    )


def extract_declared_results(sheets: Sheets) -> DataFrame:
    """Extract ``register_no`` and ``raw_result`` from every sheet row with a numeric id."""

    def filter_status_sheets(sheet_headers: DataFrame) -> DataFrame:
        readable = sheet_headers.where(F.col("read_error").isNull())
        return with_status_columns(readable).where(F.col("id_col").isNotNull())

    register_no = normalize_register(F.try_element_at("cells", "id_col"))
    raw_result = empty_to_null(normalize_token(F.try_element_at("cells", "result_col")))
    return (
        sheets.transform(filter_status_sheets)
        .rows()
        .withColumns({"register_no": register_no, "raw_result": raw_result})
        .where(is_numeric_register(F.col("register_no")))
        .select(*sheets.key, "row_idx", *STUDENT_KEY, "raw_result")
    )


def with_precedence(
    declared_results: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Normalize the id and add ``precedence``, the index of the result's status in ``STATUSES``."""
    precedence_map = {
        verdict.upper(): STATUSES.index(ALL_CLEAR)
        for verdict in settings.clear_verdicts
    }
    precedence_map |= {
        verdict.upper(): STATUSES.index(REAPPEAR)
        for verdict in settings.reappear_verdicts
    }
    precedence = F.coalesce(
        translate(normalize_token("raw_result"), precedence_map), F.lit(0)
    )
    return declared_results.withColumns(
        {"register_no": normalize_register("register_no"), "precedence": precedence}
    )


def student_statuses(
    declared_results: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the highest-precedence status for each student with a numeric id."""
    return (
        with_precedence(declared_results, settings)
        .where(is_numeric_register(F.col("register_no")))
        .groupBy(*STUDENT_KEY)
        .agg(F.get(F.lit(list(STATUSES)), F.max("precedence")).alias("status"))
    )


def with_biodata_counts(statuses: DataFrame, biodata: DataFrame) -> DataFrame:
    """Join statuses to biodata, giving one row per student, gender and community.

    ``counted`` is the number of matching biodata rows, so a duplicated id counts twice. A student
    without biodata counts once, with unknown gender and community.
    """
    biodata_counts = biodata.groupBy(*STUDENT_KEY, *DEMOGRAPHICS).agg(
        F.count("*").alias("counted")
    )
    fill_values = {"gender": UNKNOWN, "community": UNKNOWN, "counted": 1}
    return statuses.join(biodata_counts, list(STUDENT_KEY), "left").fillna(fill_values)


def status_summary(statuses: DataFrame, biodata: DataFrame) -> DataFrame:
    """Count each cohort's statuses for each of the four ``SUMMARY_GROUPINGS``.

    Students are weighted as in :func:`with_biodata_counts`.
    """
    groupings = F.array(
        *(
            F.struct(
                F.lit(view).alias("view"),
                *(
                    (F.col(name) if name in group_cols else F.lit(ROLLUP_LABEL)).alias(
                        name
                    )
                    for name in DEMOGRAPHICS
                ),
            )
            for view, group_cols in SUMMARY_GROUPINGS.items()
        )
    )
    return (
        with_biodata_counts(statuses, biodata)
        .select(*COHORT_KEY, "status", "counted", F.inline(groupings))
        .groupBy(*COHORT_KEY, "view", "status", *DEMOGRAPHICS)
        .agg(F.sum("counted").alias("count"))
    )


def summary_order() -> list[Column]:
    """Return the sort columns for a cohort's status summary: view, status, then demographics."""
    view_position = F.array_position(F.lit(list(SUMMARY_GROUPINGS)), F.col("view"))
    return [view_position, F.col("status"), *map(F.col, DEMOGRAPHICS)]


def reconcile_statuses(attempts: DataFrame, statuses: DataFrame) -> DataFrame:
    """Reconcile three definitions of clear: never failed, no backlog, and declared clear."""
    backlogs = student_backlogs(attempts)
    status = F.col("status")
    all_clear = F.col("all_clear")
    backlog = F.col("backlog")
    finding = (
        F.when(all_clear.isNull(), "no_marks")
        .when(status.isNull() | (status == UNKNOWN), "undeclared")
        .when((status == ALL_CLEAR) & (backlog > 0), "declared_clear_with_backlog")
        .when((status == REAPPEAR) & (all_clear == 1), "declared_reappear_never_failed")
        .when((status == REAPPEAR) & (backlog == 0), "cleared_since")
        .otherwise("consistent")
    )
    return backlogs.join(statuses, list(STUDENT_KEY), "full").select(
        *STUDENT_KEY,
        all_clear,
        backlog,
        status.alias("declared_status"),
        finding.alias("finding"),
    )
