"""Reference SQL queries that define each job's expected result.

Each job with an exact result has a ``<job>.sql`` beside it: one DuckDB query over the feeds,
written for clarity rather than scale. Spark never runs it; tests compare the job's output with it.
"""

from collections.abc import Callable
from importlib import resources


def with_shared_terms(query: str) -> str:
    """Build a complete statement from a query that uses the definitions in ``shared_terms.sql``."""
    terms_file = resources.files("sojourn.plans") / "shared_terms.sql"
    return f"{terms_file.read_text('utf-8')}SELECT * FROM (\n{query}\n)"


def load_job_sql(job: Callable) -> str | None:
    """Load a job's complete reference query, or return None if it has no exact SQL equivalent."""
    query_file = (
        resources.files(job.__module__.rpartition(".")[0]) / f"{job.__name__}.sql"
    )
    return (
        with_shared_terms(query_file.read_text("utf-8"))
        if query_file.is_file()
        else None
    )
