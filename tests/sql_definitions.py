"""Load the SQL definitions that serve as independent reference implementations of the tables and reports.

Definitions are written for DuckDB and stored in a ``sql`` directory next to the Spark code, one file per result. The
tests compare each job's output with its definition. A definition references feed extracts and other definitions by
name. ``name__scope`` evaluates a definition with the extracts overridden by the CTEs in ``scope.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

import matinee

PACKAGE_FOLDER = Path(matinee.__file__).parent

# Macros available to the definitions. Their arguments must not contain parentheses.
SQL_MACROS = {
    "parse_time": r"""CASE WHEN regexp_full_match($1,
            '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)?)?')
        THEN try_cast(regexp_replace($1, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
            - coalesce(try_cast(ltrim(regexp_extract($1, '[+-]\d\d:\d\d$'), '+') || ':00' AS INTERVAL), INTERVAL 0 DAY)
        END""",
    "parse_date": r"try_cast(regexp_extract($1, '^(\d{4}-\d\d-\d\d)([T ]|$)', 1) AS DATE)",
    "money": "CAST($1 AS DECIMAL(18, 2))",
    "rounded": "(sign($1) * ((200 * abs($1))::HUGEINT + greatest($2, 1)) // (2 * greatest($2, 1)))::DOUBLE / 100",
}


def load_definitions(*extra_dirs: Path) -> dict[str, str]:
    """Load the SQL definitions from this package and ``extra_dirs``, keyed by name."""
    files = (
        file
        for directory in (PACKAGE_FOLDER, *extra_dirs)
        for file in sorted(directory.glob("*/sql/*.sql"))
    )
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def build_standalone_sql(name: str, *extra_dirs: Path) -> str:
    """Build a single statement that computes a definition from the extracts, with its dependencies as CTEs."""
    return re.sub(
        rf"\b({'|'.join(SQL_MACROS)})\(([^()]+)\)",
        _expand_macro,
        _build_statement(name, load_definitions(*extra_dirs)),
    )


def _build_statement(
    name: str, definitions: dict[str, str], scope: str | None = None
) -> str:
    ctes = {scope: definitions[scope]} if scope else {}

    def add_cte(cte_name: str) -> None:
        definition_name, _, inner_scope = cte_name.partition("__")
        if cte_name in ctes or definition_name not in definitions:
            return
        sql = (
            _build_statement(definition_name, definitions, inner_scope)
            if inner_scope
            else definitions[cte_name]
        )
        for dependency in (
            [] if inner_scope else re.findall(r"\b(?:FROM|JOIN) (\w+)", sql)
        ):
            add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS MATERIALIZED (\n{sql})"

    add_cte(name)
    return f"WITH {', '.join(ctes.values())}\nSELECT * FROM {name}"


def _expand_macro(call: re.Match) -> str:
    arguments = call[2].split(",")
    return re.sub(
        r"\$(\d)",
        lambda placeholder: f"({arguments[int(placeholder[1]) - 1].strip()})",
        f"({SQL_MACROS[call[1]]})",
    )
