"""Reference implementations of the queries in DuckDB SQL.

Each ``<name>.sql`` file is a single SELECT that can reference the stored tables, and the other
files as views. ``$name`` is a placeholder for a value in ``CONSTANTS``. A ``-- a := b`` directive
overrides ``a`` with ``b`` throughout the statement, so the same logic can run on a different input.
``FROM <name>`` inlines a file as an isolated subquery: overrides do not propagate in or out of it.

SQL cannot parse workbooks or CSV text, so statements that need their contents read
``DECODED_TABLES``, which the caller must provide.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from functools import cache
from importlib import resources
from string import Template

DECODED_TABLES = ("decoded_cells", "decoded_sheets", "decoded_records")

# Code points with the Unicode White_Space property.
_WHITESPACE_CODE_POINTS = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

CONSTANTS = {
    "padding": "concat({})".format(
        ", ".join(f"chr({point})" for point in _WHITESPACE_CODE_POINTS)
    ),
    "space": r"[\t-\r\x{85}\p{Z}]",
    "decimal": r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'",
    "passing": "'O', 'A+', 'A', 'B+', 'B', 'C', 'S', 'P', 'PASS', 'PASSED'",
    "failing": "'U', 'UA', 'RA', 'F', 'FAIL', 'FAILED', 'NP', 'ABSENT', 'AB', 'WH', 'WH1', 'NR', "
    "'W', 'I'",
    "blanks": "'', '-', 'NA', 'N/A', 'NULL', 'NONE', 'NAN'",
    "points": "WHEN 'O' THEN 10 WHEN 'A+' THEN 9 WHEN 'A' THEN 8 WHEN 'B+' THEN 7 "
    "WHEN 'B' THEN 6 WHEN 'C' THEN 5 ELSE 0",
}


@cache
def selects() -> dict[str, str]:
    """Return the text of each SQL file, keyed by name, with constants substituted."""
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): Template(file.read_text("utf-8")).substitute(
            CONSTANTS
        )
        for file in files
    }


def _referenced_tables(sql: str) -> list[str]:
    return re.findall(r"\b(?:FROM|JOIN)\s+([a-z_]+)\b", sql)


def _resolve_view_dependencies(
    name: str, definitions: Mapping[str, str]
) -> dict[str, str]:
    """Return the view ``name`` and its transitive dependencies in topological order."""
    resolved: dict[str, str] = {}

    def visit(view: str) -> None:
        if view in definitions and view not in resolved:
            for table in _referenced_tables(definitions[view]):
                visit(table)
            resolved[view] = definitions[view]

    visit(name)
    return resolved


def build_statement(name: str, **overrides: str) -> str:
    """Build a self-contained statement for ``name``, with its dependencies inlined as CTEs.

    Each entry in ``overrides`` acts as an additional ``-- a := b`` directive.
    """
    override_views = {
        view: f"SELECT * FROM {source}" for view, source in overrides.items()
    }
    views = _resolve_view_dependencies(name, selects() | override_views)
    ctes = ",\n".join(f"{view} AS (\n{sql}\n)" for view, sql in views.items())
    directives = dict(re.findall(r"^-- (\w+) := (\w+)$", ctes, re.MULTILINE))
    if directives.keys() - overrides.keys():
        return build_statement(name, **(directives | overrides))
    ctes = re.sub(
        r"FROM <(\w+)>", lambda match: f"FROM ({build_statement(match[1])})", ctes
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def build_standalone_statements(names: Iterable[str]) -> dict[str, str]:
    """Build the statements in ``names`` that depend only on the stored tables."""
    definitions = selects()
    statements = {name: build_statement(name) for name in names if name in definitions}
    return {
        name: sql
        for name, sql in statements.items()
        if set(_referenced_tables(sql)).isdisjoint(DECODED_TABLES)
    }
