"""Job discovery and the reference SQL for each job.

The SQL uses the DuckDB dialect and favours readability over speed. Tests compare each job with its
reference query. `sql/<module>/<job>.sql` may use the input tables and `sql/shared_views.sql`.
"""

import inspect
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame

from blotter.plans import (
    checks,
    cleaning,
    demand,
    ingest,
    lookups,
    maintenance,
    measures,
    places,
    replays,
    reporting,
    star_schema,
    weapon_risk,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    ingest,
    cleaning,
    star_schema,
    maintenance,
    lookups,
    checks,
    demand,
    weapon_risk,
    places,
    reporting,
    measures,
    replays,
)


def get_all_jobs() -> dict[str, Job]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_sql_definition(job: Job) -> str | None:
    """Return the job's self-contained reference query, or None if it has no SQL equivalent."""
    sql_dir = files(__package__) / "sql"
    sql_file = sql_dir / job.__module__.rpartition(".")[2] / f"{job.__name__}.sql"
    if not sql_file.is_file():
        return None
    shared_sql = (sql_dir / "shared_views.sql").read_text(encoding="utf-8")
    return f"{shared_sql}SELECT * FROM (\n{sql_file.read_text(encoding='utf-8')})"
