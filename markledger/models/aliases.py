"""Suggest settings for headers that the parser does not recognise.

Each cell is reduced to a token shape. Recognised columns provide a shape distribution for each
role, and an unrecognised column is assigned the role with the most similar distribution, measured
by the Bhattacharyya coefficient. Header text is not used to infer the role.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from markledger.functions.headers import is_subject_header
from markledger.functions.text import normalize_token, translate
from markledger.keys import COHORT_KEY
from markledger.operators.layouts import with_roles
from markledger.relational import keep_last_per_key, lookup
from markledger.settings import DEFAULTS, Settings, as_list
from markledger.sources.sheets import Sheets
from markledger.storage import checkpoint_reliably

# Maps each role to the setting used to match its headers.
ROLE_SETTINGS = {
    "id": "register_header_regex",
    "subject": "subject_header_regex",
    "result": "result_headers",
    "gpa": "gpa_headers",
    "cgpa": "cgpa_headers",
    "reappear": "no_of_subjects_reappear_aliases",
}
_SINGLE_COLUMN_ROLES = tuple(role for role in ROLE_SETTINGS if role != "subject")

_COLUMN_KEY = ["sheet_id", "col_idx"]


def _token_shape(token: Column) -> Column:
    """Encode a token as its first and last character classes plus a length bucket.

    Very short tokens and single words are returned unchanged.
    """
    edge_chars = F.concat(F.left(token, F.lit(1)), F.right(token, F.lit(1)))
    edge_classes = F.regexp_replace(
        F.regexp_replace(edge_chars, r"\p{L}", "a"), "[0-9]", "9"
    )
    length = F.length(token)
    length_bucket = (
        F.when(length < 6, " short").when(length < 16, " medium").otherwise(" long")
    )
    is_word = (length <= 2) | token.rlike(r"\A[A-Z]{1,12}\z")
    return F.when(is_word, token).otherwise(F.concat(edge_classes, length_bucket))


def _columns_with_headers(sheets: Sheets, settings: Settings) -> DataFrame:
    """Return each column with a header, its ``role`` if known, and its sheet's assigned roles."""
    # The parser ignores duplicate subject columns, but their headers still count as recognised.
    is_subject = is_subject_header("text", settings.subject_header_regex)
    role = F.coalesce(
        F.when(is_subject, "subject"),
        *(
            F.when(F.col(f"{name}_col") == F.col("col_idx"), name)
            for name in _SINGLE_COLUMN_ROLES
        ),
    )
    assigned_roles = F.array(
        *(
            F.when(F.col(f"{name}_col").isNotNull(), name)
            for name in _SINGLE_COLUMN_ROLES
        )
    )
    # A first row with a single value is a title or a student id, not a header row.
    has_headers = F.size(F.array_remove(F.col("headers")["label"], "")) > 1
    return (
        with_roles(
            sheets.heads.where(F.col("read_error").isNull() & has_headers), settings
        )
        .select("*", F.array_compact(assigned_roles).alias("filled_roles"))
        .select("*", F.inline("headers"))
        .where(F.col("label") != "")
        .select(*_COLUMN_KEY, *COHORT_KEY, "label", "filled_roles", role.alias("role"))
    )


def _count_token_shapes(sheets: Sheets, settings: Settings) -> DataFrame:
    """Count each column's non-blank cells, in total (``cells``) and by shape (``counts``)."""
    token = normalize_token("cell_text")
    shape_counts = F.map_from_entries(F.collect_list(F.struct("shape", "count")))
    return (
        sheets.cells.where(
            (F.col("row_idx") > 1) & ~token.isin(list(settings.blank_markers))
        )
        .groupBy(*_COLUMN_KEY, _token_shape(token).alias("shape"))
        .count()
        .groupBy(*_COLUMN_KEY)
        .agg(shape_counts.alias("counts"), F.sum("count").alias("cells"))
    )


def _infer_roles(columns: DataFrame, min_similarity: float) -> DataFrame:
    """Infer each unrecognised column's best ``role`` among those still unassigned in its sheet."""
    shapes = columns.select("*", F.explode("counts").alias("shape", "count"))
    role_shape_counts = (
        shapes.dropna(subset=["role"])
        .groupBy("role", "shape")
        .agg(F.sum("count").alias("n"))
    )
    role_totals = role_shape_counts.groupBy("role").agg(F.sum("n").alias("total"))
    role_share = (F.col("n") / F.col("total")).alias("role_share")
    role_distributions = (
        lookup(role_shape_counts, role_totals, ["role"])
        .groupBy("shape")
        .agg(F.collect_list(F.struct("role", role_share)).alias("roles"))
    )
    overlap = F.sqrt(F.col("role_share") * F.col("count") / F.col("cells"))
    similarities = (
        lookup(
            shapes.where(F.col("role").isNull()).drop("role"),
            role_distributions,
            ["shape"],
        )
        .select("*", F.inline("roles"))
        .where(~F.array_contains("filled_roles", F.col("role")))
        .groupBy(*_COLUMN_KEY, *COHORT_KEY, "label", "role")
        .agg(F.sum(overlap).alias("likeness"))
        .where(F.col("likeness") >= min_similarity)
    )
    return keep_last_per_key(similarities, _COLUMN_KEY, ["likeness", "role"])


def _header_template(label: Column) -> Column:
    """Replace a header's subject code and numbers with placeholders, as in ``CODE [N]``."""
    without_code = F.regexp_replace(label, r"\b[a-z]+[0-9]+\b", "CODE")
    return F.regexp_replace(without_code, r"[0-9][0-9.]*", "N")


def _template_to_regex(template: Column) -> Column:
    pattern = F.regexp_replace(template, r"(\p{Punct})", r"\\$1")
    for placeholder, regex in {
        " ": r"\s*",
        "N": "([0-9.]+)",
        "CODE": "([a-z]+[0-9]+)",
    }.items():
        pattern = F.replace(pattern, F.lit(placeholder), F.lit(regex))
    # A subject pattern needs a second capture group even if the header has no credit value.
    empty_credit_group = F.when(
        template.contains("CODE") & ~template.contains("N"), "()"
    ).otherwise("")
    return F.concat(F.lit("^"), pattern, empty_credit_group, F.lit("$"))


def suggest_aliases(
    sheets: Sheets, settings: Settings = DEFAULTS, min_similarity: float = 0.6
) -> DataFrame:
    """Return one suggestion per unrecognised header template.

    Each row has the ``role`` most often inferred for columns with that header, the ``setting`` to
    extend, the alias or pattern to add, and supporting statistics. Sheets without an id column are
    skipped, since they are not tables and their first row is not a header.
    """
    columns = checkpoint_reliably(
        _columns_with_headers(sheets, settings).join(
            _count_token_shapes(sheets, settings), _COLUMN_KEY
        )
    )
    inferred_roles = _infer_roles(columns, min_similarity)
    sheet_roles = columns.select("sheet_id", "role").union(
        inferred_roles.select("sheet_id", "role")
    )
    votes = (
        inferred_roles.join(
            sheet_roles.where(F.col("role") == "id"), "sheet_id", "left_semi"
        )
        .groupBy(_header_template(F.col("label")).alias("header"), "role")
        .agg(
            F.min("label").alias("example"),
            F.count("*").alias("columns"),
            F.count_distinct(*COHORT_KEY).alias("cohorts"),
            F.round(F.avg("likeness"), 3).alias("likeness"),
        )
    )
    header = F.col("header")
    setting = translate("role", ROLE_SETTINGS)
    proposal = F.when(setting.endswith("_regex"), _template_to_regex(header)).otherwise(
        header
    )
    return keep_last_per_key(votes, ["header"], ["columns", "role"]).select(
        header,
        "role",
        setting.alias("setting"),
        proposal.alias("proposal"),
        "example",
        "columns",
        "cohorts",
        "likeness",
    )


def apply_alias_suggestions(settings: Settings, suggestions: Iterable[Row]) -> Settings:
    """Return ``settings`` extended with rows from ``suggest_aliases``, keeping existing matches."""
    for row in suggestions:
        extended = [*as_list(getattr(settings, row.setting)), row.proposal]
        settings = replace(settings, **{row.setting: extended})
    return settings
