"""Reference SQL queries for validating job results against another engine.

The queries use the DuckDB dialect and are stored as ``sql/<job name>.sql`` next to each job's module.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_equivalent_sql(job: Callable) -> str | None:
    """Return the job's reference SQL, or None if it has none because its output is random or approximate."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
