"""Analysis configuration: sheet parsing and grading rules."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields

DEFAULT_SEMESTERS = 8

Patterns = str | Sequence[str] | None


@dataclass(frozen=True)
class Settings:
    """Options that a university can configure without code changes.

    Patterns are Java regular expressions. Header lists are tried in order, and each entry is
    matched as a substring of the header. Header and grade comparisons are case-insensitive.
    A header pattern may also be a list of patterns, each with its own capture groups.
    """

    # Matching rules for result sheet headers, student ids and sheet names.
    register_header_regex: Patterns = r"^reg(ister)?\s*\.?\s*(no|number)\b"
    register_value_regex: str = r"^[0-9]{6,}$"
    subject_header_regex: Patterns = r"^([A-Z]{2,}[0-9]{3,4})\s*\(\s*([0-9.]+)\s*\)$"
    result_headers: Sequence[str] = ("result",)
    result_header_regex: Patterns = None
    gpa_headers: Sequence[str] = ("gpa",)
    gpa_header_regex: Patterns = None
    cgpa_headers: Sequence[str] = ("cgpa",)
    cgpa_header_regex: Patterns = None
    no_of_subjects_reappear_aliases: Sequence[str] = (
        "no. of subjects reappear",
        "no of subjects reappear",
        "no.of subjects reappear",
        "subjects reappear",
        "arrears count",
        "no of arrears",
        "no. of arrears",
    )
    arrear_sheet_keywords: Sequence[str] = (
        "arrear",
        "backlog",
        "repeat",
        "supplementary",
    )

    # Matching rules for catalog and biodata workbook headers.
    catalog_code_headers: Sequence[str] = ("subject code", "code")
    catalog_name_headers: Sequence[str] = ("subject name", "name")
    catalog_credit_headers: Sequence[str] = ("credit",)
    catalog_semester_headers: Sequence[str] = ("semester", "sem")
    biodata_register_headers: Sequence[str] = (
        "register number",
        "register no",
        "reg no",
    )
    biodata_register_header_regex: Patterns = r"^reg"
    biodata_gender_headers: Sequence[str] = ("gender", "sex")
    biodata_community_headers: Sequence[str] = ("community", "category", "caste")

    # Grading scheme: passing grades, failing grades, values treated as blank, and grade points.
    pass_grades: Sequence[str] = (
        "O",
        "A+",
        "A",
        "B+",
        "B",
        "C",
        "S",
        "P",
        "PASS",
        "PASSED",
    )
    fail_grades: Sequence[str] = (
        "U",
        "UA",
        "RA",
        "F",
        "FAIL",
        "FAILED",
        "NP",
        "ABSENT",
        "AB",
        "WH",
        "WH1",
        "NR",
        "W",
        "I",
    )
    blank_markers: Sequence[str] = ("", "-", "NA", "N/A", "NULL", "NONE", "NAN")
    grade_points: Mapping[str, int] = field(
        default_factory=lambda: {"O": 10, "A+": 9, "A": 8, "B+": 7, "B": 6, "C": 5}
    )
    pass_points: int = 5
    first_class_cgpa: float = 7.0

    # Promotion thresholds: minimum percentage of attempted credits earned, and maximum backlog.
    promotion_credit_percent: float = 50.0
    promotion_max_backlog: int = 6

    # Declared result values that mark a student as all clear or as due to reappear.
    clear_verdicts: Sequence[str] = ("PASS",)
    reappear_verdicts: Sequence[str] = ("REAPPEAR", "ABSENT")

    # Default academic calendar for cohorts that do not define one. Zero and empty mean unset.
    default_exam_session: str = "Apr-May 2025"
    current_semester: int = DEFAULT_SEMESTERS
    total_semesters: int = 0
    semester_numbers: Sequence[int] = ()

    @classmethod
    def from_json(cls, text: str) -> Settings:
        """Parse a JSON object. Missing and null keys use their defaults; unknown keys are ignored.

        Raises:
            ValueError: if the text is not a JSON object, or a value has the wrong type.
        """
        config = json.loads(text)
        if not isinstance(config, dict):
            raise ValueError("the configuration must be a JSON object")
        defaults = cls()
        overrides = {
            f.name: config[f.name]
            for f in fields(cls)
            if config.get(f.name) is not None
        }
        for name, value in overrides.items():
            expected_type = _json_type_name(getattr(defaults, name))
            is_pattern_list = name.endswith("_header_regex") and isinstance(value, list)
            if _json_type_name(value) != expected_type and not is_pattern_list:
                raise ValueError(
                    f"setting {name!r} must be {expected_type}, not {value!r}"
                )
        return cls(**overrides)


def as_list(patterns: Patterns) -> list[str]:
    """Normalise ``None``, a single string or a sequence of strings to a list."""
    return (
        [patterns] if patterns and isinstance(patterns, str) else list(patterns or ())
    )


def _json_type_name(value: object) -> str:
    if value is None or isinstance(value, str):
        return "a string"
    if isinstance(value, Mapping):
        return "an object"
    return "a list" if isinstance(value, Sequence) else "a number"


DEFAULTS = Settings()
