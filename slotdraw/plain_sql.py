"""Reference SQL implementations of the jobs (DuckDB dialect), used to cross-check results on small inputs.

Each job's query is in the ``sql`` directory next to its module. A ``$name`` placeholder expands to the common
table expressions in ``operators/sql/name.sql``.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files
from string import Template


def get_job_sql(job: Callable) -> str:
    """Return the reference query for ``job``. It reads from views named after the input tables."""
    cte_files = (files("slotdraw.operators") / "sql").iterdir()
    shared_ctes = {
        path.name.removesuffix(".sql"): path.read_text("utf-8").rstrip()
        for path in cte_files
    }
    query_file = (
        files(job.__module__.rpartition(".")[0]) / "sql" / f"{job.__name__}.sql"
    )
    return Template(query_file.read_text("utf-8")).substitute(shared_ctes)
