"""Reference SQL queries that define each job's expected output, in DuckDB's dialect.

Each query is stored next to its job as `<job name>.sql` and reads a data directory's tables by name.
The queries are not designed to scale; the tests compare job output against their results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path


def read_job_sql(job: Callable) -> str:
    """Read the reference SQL query for a job function."""
    return _sql_file(job).read_text(encoding="utf-8")


def has_sql(job: Callable) -> bool:
    """Return whether the job has a reference query. Estimates, models and XML jobs have no SQL equivalent."""
    return _sql_file(job).exists()


def _sql_file(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
