"""Job registry, and the reference SQL that defines each job's result independently of Spark."""

import sys
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tallyhouse import streaming
from tallyhouse.plans import (
    access,
    finance,
    fuel,
    quality,
    recruitment,
    rental,
    sales,
    storage,
)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    fuel,
    rental,
    recruitment,
    finance,
    sales,
    quality,
    access,
    storage,
    streaming,
)
JOBS: dict[str, Job] = {
    job.__name__: job for module in JOB_MODULES for job in module.JOBS
}


def expected_sql(job: Job) -> str | None:
    """Return the DuckDB reference query for a job with default arguments, or None if it has none.

    The query is stored in the `sql` directory of the job's package and reads input tables by name.
    """
    if not (package := sys.modules[job.__module__].__package__):
        return None
    sql_file = resources.files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
