"""Reference SQL for the queries, written for DuckDB over views named after the dump's tables.

The statements favor readability over scalability, so they serve as both a specification and an independent
test oracle. Each is stored in a `sql` directory next to the code it describes. A file can select from
another by name, and can include a snippet from `sql/snippets` as `$name`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


@cache
def _read_package_files(pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8").strip()
        for path in _PACKAGE_DIR.glob(pattern)
    }


def names() -> list[str]:
    """Return the names of all SQL definitions, including intermediate tables."""
    return sorted(_read_package_files("*/sql/*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a definition, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_ctes(name, ctes)
    clauses = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql}\n)" for table, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"


def _collect_ctes(name: str, ctes: dict[str, str]) -> None:
    snippets = _read_package_files("*/sql/snippets/*.sql")
    sql = re.sub(
        r"\$([a-z_]+)",
        lambda match: snippets[match[1]],
        _read_package_files("*/sql/*.sql")[name],
    )
    for table in re.findall(r"\b(?:FROM|JOIN) ([a-z_]+)", sql):
        if table in names() and table not in ctes:
            _collect_ctes(table, ctes)
    ctes[name] = sql
