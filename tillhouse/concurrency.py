"""Run independent Spark jobs concurrently to improve cluster utilization."""

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from typing import Generic, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tillhouse.schema import Table

_log = logging.getLogger(__name__)

Result = TypeVar("Result")


class TablesFailedError(RuntimeError):
    """Raised when one or more tables fail, after all other tables have finished."""

    def __init__(self, errors: Mapping[Table, Exception]):
        super().__init__(
            "; ".join(f"{table.name}: {error}" for table, error in errors.items())
        )
        self.errors = dict(errors)


@dataclass(frozen=True)
class TableResults(Generic[Result]):
    """Per-table return values and exceptions from a concurrent run."""

    results: dict[Table, Result]
    errors: dict[Table, Exception]

    def results_or_raise(self) -> dict[Table, Result]:
        """Return the results, or raise `TablesFailedError` if any table failed."""
        if self.errors:
            raise TablesFailedError(self.errors) from next(iter(self.errors.values()))
        return self.results


def for_each_table(
    spark: SparkSession, tables: Sequence[Table], func: Callable[[Table], Result]
) -> TableResults[Result]:
    """Run `func` on all tables concurrently, isolating failures per table."""
    futures = _submit_and_wait(spark, [partial(func, table) for table in tables])
    table_results = TableResults({}, {})
    for table, future in zip(tables, futures):
        try:
            table_results.results[table] = future.result()
        except Exception as error:
            _log.error("%s failed: %s", table.name, error)
            table_results.errors[table] = error
    return table_results


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run all steps and return their results in order, or raise the first failed step's error."""
    return [future.result() for future in _submit_and_wait(spark, steps)]


def _submit_and_wait(
    spark: SparkSession, steps: Sequence[Callable[[], Result]]
) -> list[Future]:
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        return [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
