"""Shared utilities for jobs that incrementally merge dumps into a stored table."""

from collections.abc import Mapping
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame

from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import StoredTable


class OutOfOrderError(ValueError):
    """Raised when a dump is older than the table state it would be merged into."""


class TableState(Protocol):
    """A table as of a load date, such as a `StoredTable` or an `IncrementalLoad` wrapping one."""

    def load_date(self) -> date | None:
        """Return the latest ingested load date."""

    def read(self) -> DataFrame:
        """Return the rows as of the latest ingested load date."""

    def replace(self, df: DataFrame, load_date: date) -> None:
        """Replace the current state with `df` as of `load_date`."""


class IncrementalLoad:
    """Tracks the dumps a stored table must ingest to catch up with its source.

    Each table version records its source dumps and their row counts. If a dump arrives late or its
    row count changes, loads are replayed from the latest version before that dump. Readers keep
    seeing the published rows until the replay reaches the published load date.

    Attributes:
        pending: the load dates to ingest, oldest first.
    """

    def __init__(self, stored: StoredTable, deliveries: Mapping[date, int]):
        self._stored = stored
        self._shown_date = stored.load_date()
        self._delivered = {str(day): row_count for day, row_count in deliveries.items()}
        manifests = stored.notes()
        version = max(
            filter(lambda name: self._agrees_with(manifests[name]), manifests),
            default=None,
        )
        self._taken = manifests.get(version, {})
        self._rows = stored.read_version(version)
        self.pending = sorted(day for day in deliveries if str(day) not in self._taken)
        replay_dates = (
            next(reversed(manifests.values()), {}).keys() - self._taken.keys()
        )
        if missing_dates := sorted(replay_dates - self._delivered.keys()):
            raise OutOfOrderError(
                f"a late dump calls for a replay of {', '.join(missing_dates)}, which the source now lacks"
            )

    def load_date(self) -> date | None:
        """Return the latest ingested load date."""
        return max(map(date.fromisoformat, self._taken), default=None)

    def read(self) -> DataFrame:
        """Return the rows as of the latest ingested load date."""
        return self._rows

    def replace(self, df: DataFrame, load_date: date) -> None:
        """Replace the current state with `df`, which covers all deliveries through `load_date`."""
        self._taken = self._taken | self._delivered_through(str(load_date))
        if self._shown_date and load_date < self._shown_date:
            self._rows = materialize(df)
        else:
            self._stored.replace(df, load_date, notes=self._taken)
            self._rows = self._stored.read()

    def _agrees_with(self, manifest: Mapping[str, int]) -> bool:
        return (
            bool(manifest)
            and self._delivered_through(max(manifest)).items() <= manifest.items()
        )

    def _delivered_through(self, end_date: str) -> dict[str, int]:
        return {
            day: row_count
            for day, row_count in self._delivered.items()
            if day <= end_date
        }


def validate_load_order(state: TableState, load_date: date) -> None:
    """Raise `OutOfOrderError` if `load_date` is earlier than the table's latest load date."""
    if (last_load_date := state.load_date()) and load_date < last_load_date:
        raise OutOfOrderError(
            f"the table is at {last_load_date}, which is after {load_date}"
        )
