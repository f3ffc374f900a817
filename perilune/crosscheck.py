"""DuckDB reference SQL for validating query results on small datasets.

The statements are stored in `sql` directories next to the queries. They favor clarity, using range joins
and whole-table windows, and share no code with the Spark plans. `{{name}}` includes another statement
as a subquery, and `{{name(argument)}}` includes an expression with the argument substituted for `$1`.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?:\(([^{}]*)\))?\}\}")


def has_sql(name: str) -> bool:
    return name in _files()


def load_sql(name: str) -> str:
    """Load the named statement and expand its includes. It expects each table as a view of the same name."""

    def expand_include(match: re.Match) -> str:
        return f"(\n{load_sql(match[1]).replace('$1', match[2] or '')}\n)"

    return _INCLUDE_PATTERN.sub(
        expand_include, _files()[name].read_text(encoding="utf-8").strip()
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
