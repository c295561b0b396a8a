"""Reference DuckDB SQL over the input tables, defining the expected output of jobs with exact results.

The statements are stored in `sql/` directories next to the jobs, each named for what it computes. They are
written for clarity, not speed, and the tests compare job output against them. A statement can reference another
by name after declaring the dependency in a `-- uses:` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load the SQL for `name` and its transitive dependencies, with dependencies first."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies = {}
    for dependency in re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE))
    ):
        dependencies |= _load_with_dependencies(dependency)
    return dependencies | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained query for `name`, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
