"""Registry of jobs by name. Each takes a session and a dump directory and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse import history, models, plans, quality, reports, streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name)
    for package in (plans, quality, history, reports, streaming, models)
    for name in package.__all__
}
