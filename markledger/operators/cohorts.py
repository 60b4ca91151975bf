"""Look up per-cohort attributes: the current semester, reporting semesters and college."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markledger.functions.demographics import UNKNOWN
from markledger.keys import COHORT_KEY, STUDENT_KEY
from markledger.operators.biodata import DEMOGRAPHICS
from markledger.relational import lookup
from markledger.settings import DEFAULT_SEMESTERS, DEFAULTS, Settings

# Approximate maximum number of students per page (hash bucket) of a cohort's biodata.
STUDENTS_PER_PAGE = 256


def _current_semester(settings: Settings) -> Column:
    fallback = settings.current_semester or DEFAULT_SEMESTERS
    return F.coalesce(F.nullif("current_semester", F.lit(0)), F.lit(fallback))


def is_current_sitting() -> Column:
    """Return whether a row is a regular (non-arrear) attempt in the ``current_semester``."""
    return (F.col("semester") == F.col("current_semester")) & (
        F.col("is_arrear") == "N"
    )


def with_current_semester(
    rows: DataFrame, cohorts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the cohort's ``current_semester``, falling back to the value in the settings."""
    joined = lookup(rows, cohorts.select(*COHORT_KEY, "current_semester"), COHORT_KEY)
    return joined.withColumn("current_semester", _current_semester(settings))


def with_cohort_label(rows: DataFrame, cohorts: DataFrame, label_col: str) -> DataFrame:
    """Add a string attribute of the cohort, such as its college, defaulting to ``Unknown``."""
    return lookup(rows, cohorts.select(*COHORT_KEY, label_col), COHORT_KEY).fillna(
        UNKNOWN, [label_col]
    )


def with_cohort_context(
    rows: DataFrame,
    cohorts: DataFrame,
    biodata: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Add ``current_semester`` and the cohort's ``biodata_rows`` count in a single join.

    Both are packed into one array column, so plan branches that need only one of them can still
    reuse the same subplan after column pruning.
    """
    biodata_markers = biodata.select(*COHORT_KEY, F.lit(1).alias("supplied"))
    context = (
        cohorts.select(*COHORT_KEY, "current_semester")
        .unionByName(biodata_markers, allowMissingColumns=True)
        .groupBy(*COHORT_KEY)
        .agg(F.array(F.max("current_semester"), F.count("supplied")).alias("_facts"))
    )
    context_columns = {
        "current_semester": F.col("_facts")[0].cast("int"),
        "biodata_rows": F.coalesce(F.col("_facts")[1], F.lit(0)),
    }
    return (
        lookup(rows, context, COHORT_KEY)
        .withColumns(context_columns)
        .withColumn("current_semester", _current_semester(settings))
        .drop("_facts")
    )


def with_recorded_demographics(rows: DataFrame, biodata: DataFrame) -> DataFrame:
    """Add gender and community to rows that already have the ``with_cohort_context`` columns.

    Null means the student is missing from the cohort's biodata and needs follow-up.
    ``Unknown`` means the cohort has supplied no biodata at all.
    """
    return _fill_missing_demographics(lookup(rows, biodata, STUDENT_KEY))


def _fill_missing_demographics(rows: DataFrame) -> DataFrame:
    fallback = F.when(F.col("biodata_rows") == 0, UNKNOWN)
    return rows.withColumns({name: F.coalesce(name, fallback) for name in DEMOGRAPHICS})


def with_paged_demographics(rows: DataFrame, biodata: DataFrame) -> DataFrame:
    """Add demographics like ``with_recorded_demographics``, keeping a class's rows co-located.

    Each row is joined to a page (hash bucket) of its cohort's biodata, and the student is looked
    up in that page's map. A single class fits in one page; a large cohort is split across as many
    as it needs.
    """
    num_pages = F.greatest(F.ceil(F.col("biodata_rows") / STUDENTS_PER_PAGE), F.lit(1))
    page_id = F.pmod(F.xxhash64("register_no"), num_pages)
    cohort_sizes = biodata.groupBy(*COHORT_KEY).agg(F.count("*").alias("biodata_rows"))
    map_entries = F.collect_list(F.struct("register_no", F.struct(*DEMOGRAPHICS)))
    biodata_pages = (
        lookup(biodata.dropna(subset="register_no"), cohort_sizes, COHORT_KEY)
        .groupBy(*COHORT_KEY, page_id.alias("_page"))
        .agg(F.map_from_entries(map_entries).alias("_students"))
    )
    joined = lookup(
        rows.withColumn("_page", page_id), biodata_pages, [*COHORT_KEY, "_page"]
    )
    enriched = joined.withColumn("_own", F.try_element_at("_students", "register_no"))
    return _fill_missing_demographics(enriched.select(*rows.columns, "_own.*"))


def _with_semester_config(
    rows: DataFrame, cohorts: DataFrame, settings: Settings
) -> DataFrame:
    """Add the cohort's configured semesters (``listed``) and semester count (``planned``)."""
    cohort_semesters = F.array_distinct(F.array_compact("semester_numbers"))
    default_semesters = F.lit(sorted(set(settings.semester_numbers))).cast("array<int>")
    totals = (F.col("total_semesters"), F.lit(settings.total_semesters))
    planned_count = F.coalesce(
        *(F.when(n > 0, n) for n in totals), _current_semester(settings)
    )
    return lookup(rows, cohorts, COHORT_KEY).select(
        *rows.columns,
        F.when(F.size(cohort_semesters) > 0, cohort_semesters)
        .otherwise(default_semesters)
        .alias("listed"),
        planned_count.alias("planned"),
    )


def _last_axis_semester(max_semester: Column) -> Column:
    return F.when(max_semester >= 1, max_semester).otherwise(DEFAULT_SEMESTERS)


def semester_axis(
    attempts: DataFrame, cohorts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the semester axis of each cohort's backlog report and count the entries outside it.

    The axis is the configured list if there is one. Otherwise it runs from 1 to the planned
    length of the programme or the highest observed semester, whichever is greater.
    """
    semester = F.col("semester")
    is_configured = F.size("listed") > 0
    is_on_axis = F.when(is_configured, F.array_contains("listed", semester)).otherwise(
        semester >= 1
    )
    per_cohort = (
        _with_semester_config(
            attempts.groupBy(*COHORT_KEY, "semester").count(), cohorts, settings
        )
        .groupBy(*COHORT_KEY, "listed")
        .agg(
            F.max(F.greatest("planned", semester)).alias("reach"),
            F.sum(F.when(is_on_axis, 0).otherwise(F.col("count"))).alias(
                "entries_off_axis"
            ),
        )
    )
    last_semester = _last_axis_semester(F.col("reach"))
    return per_cohort.select(
        *COHORT_KEY,
        is_configured.alias("configured"),
        F.when(is_configured, F.array_min("listed"))
        .otherwise(1)
        .alias("first_semester"),
        F.when(is_configured, F.array_max("listed"))
        .otherwise(last_semester)
        .alias("last_semester"),
        F.when(is_configured, F.size("listed"))
        .otherwise(last_semester)
        .alias("semester_count"),
        "entries_off_axis",
    )


def displayed_semesters(
    attempts: DataFrame, cohorts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cohort's sorted ``semesters``: its ``semester_axis`` without empty ranges.

    A semester is omitted if it has no rows and exceeds both the planned and the default programme
    length. A tab named "Even Sem 2025" therefore adds one semester rather than two thousand.
    """
    observed = F.collect_set(F.when(F.col("semester") >= 1, F.col("semester"))).alias(
        "seen"
    )
    last_semester = _last_axis_semester(F.greatest("planned", F.array_max("seen")))
    contiguous = F.sequence(
        F.lit(1),
        F.least(last_semester, F.greatest("planned", F.lit(DEFAULT_SEMESTERS))),
    )
    displayed = F.when(F.size("listed") > 0, F.col("listed")).otherwise(
        F.array_union(contiguous, "seen")
    )
    per_cohort = _with_semester_config(
        attempts.groupBy(*COHORT_KEY).agg(observed), cohorts, settings
    )
    return per_cohort.select(*COHORT_KEY, F.sort_array(displayed).alias("semesters"))
