"""Ready-to-run jobs.

Each job takes a SparkSession and a directory containing the tables in `coaudience.sources.tables`,
and returns a DataFrame. All other parameters have defaults. Jobs that write output accept an
``output_path``, which defaults to scratch space that lasts for the lifetime of the application.

Most modules have a companion ``<module>_sql`` with equivalent reference queries for the tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from coaudience.plans import (
    activity,
    auditing,
    dumps,
    estimates,
    graph,
    models,
    overlap,
    similarity,
    streams,
    trends,
    updates,
)

MODULES = (
    overlap,
    dumps,
    activity,
    auditing,
    similarity,
    trends,
    updates,
    streams,
    graph,
    estimates,
    models,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in MODULES
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
