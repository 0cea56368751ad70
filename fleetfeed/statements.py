"""Reference SQL queries for validating the results of the Spark jobs independently.

A job's query is in `<job>.sql`, next to its module. It runs in DuckDB against views named after
the archive's tables, and may use the definitions in `operators/parsing.sql`.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS = Path(__file__).parent / "operators" / "parsing.sql"


def statement_of(job: Callable) -> str | None:
    """Return the self-contained reference query for the job's default parameters, if any."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not path.exists():
        return None
    return with_definitions(path.read_text(encoding="utf-8"))


def with_definitions(query: str) -> str:
    """Prepend the shared SQL definitions (records, segments, reports, etc.) to `query`."""
    return f"{_DEFINITIONS.read_text(encoding='utf-8')}\nSELECT * FROM (\n{query}\n)"
