"""Load the DuckDB reference queries stored alongside the jobs, which define expected results independently of Spark.

A statement can include another with {{name}}, or with {{name: argument}} to substitute its $1 placeholder.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:: ((?:(?!\{\{).)*?))?}}", re.DOTALL)


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_includes(sql: str) -> str:
    """Replace each include with the statement it references, innermost first."""
    while _INCLUDE_PATTERN.search(sql):
        sql = _INCLUDE_PATTERN.sub(
            lambda match: f"({load_statement(*match.groups())})", sql
        )
    return sql


def load_statement(name: str, argument: str | None = None) -> str:
    """Load the package's `<name>.sql`, expand its includes and replace $1 with `argument`, if given."""
    sql = expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))
    return sql if argument is None else sql.replace("$1", argument)
