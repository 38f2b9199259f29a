"""Job registry: the public functions of each package's ``jobs`` module, keyed by name.

A job takes a SparkSession and an input directory and returns a DataFrame. Jobs that write tables
also take an ``output_dir``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from holdfast.engagement import jobs as engagement
from holdfast.ingest import jobs as ingest
from holdfast.models import jobs as models
from holdfast.monitoring import jobs as monitoring
from holdfast.plans import jobs as plans
from holdfast.retention import jobs as retention
from holdfast.streaming import jobs as streaming
from holdfast.warehouse import jobs as warehouse

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (
        plans,
        ingest,
        warehouse,
        retention,
        engagement,
        monitoring,
        streaming,
        models,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def summary(job_name: str) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(JOBS[job_name]).splitlines()[0]
