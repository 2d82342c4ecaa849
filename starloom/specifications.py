"""Reference SQL queries that specify each job's expected output, for tests and documentation.

They target DuckDB views named after the source tables, are not optimized for scale, and are stored
in the ``sql`` folder next to each job's code. ``{{name}}`` includes the query from another file.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_specification(name: str) -> bool:
    """Return whether a specification with the given name exists."""
    return name in _load_statements()


def get_specification(name: str) -> str:
    """Return the named specification as executable SQL, with includes expanded."""
    return expand_includes(_load_statements()[name])


def expand_includes(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named specification as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{get_specification(match[1])})", statement
    )


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
