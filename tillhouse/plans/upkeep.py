"""Storage maintenance: delete old versions and compact small files."""

import logging
import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tillhouse.concurrency import for_each_table
from tillhouse.operators.frames import create_literal_df
from tillhouse.schema import ALL_TABLES, Table
from tillhouse.sources.layers import FileWarehouse
from tillhouse.sources.tables import DatedTable

_log = logging.getLogger(__name__)

_COMPACTION_COLUMNS = (
    "load_date date, files_before bigint, files_after bigint, bytes_after bigint"
)
# Small files inflate the size estimate and may coalesce unevenly, so one pass may not be enough.
_MAX_REWRITES = 4


def clean_up(warehouse: FileWarehouse, versions_to_keep: int = 1) -> list[str]:
    """Complete any interrupted swap and delete this run's uncommitted and superseded writes.

    Returns the paths of such writes from other runs, which are left to the storage owner.

    Args:
        versions_to_keep: number of superseded versions to retain per table.
    """

    def clean_up_table(table: Table) -> list[str]:
        stored_table = warehouse.stored(table)
        stored_table.show_current()
        return stored_table.discard_unused(versions_to_keep)

    leftover_paths = for_each_table(
        warehouse.spark, ALL_TABLES, clean_up_table
    ).results_or_raise()
    return [path for paths in leftover_paths.values() for path in paths]


def compact(snapshots: DatedTable, target_bytes: int = 128 << 20) -> DataFrame:
    """Rewrite each date partition that has too many or oversized files, without changing its data.

    Each partition is overwritten atomically, so an interruption cannot lose or duplicate rows.
    Already compacted partitions are skipped. Superseded files are deleted if this run wrote them;
    otherwise they are retained and their paths logged.

    Returns one row per `load_date` with its `files_before`, `files_after` and `bytes_after`.
    """
    report_rows = [
        (day, *_compact_date(snapshots, day, target_bytes)) for day in snapshots.dates()
    ]
    for path in snapshots.discard_unused():
        _log.info("no longer needed: %s", path)
    return create_literal_df(snapshots.spark, report_rows, _COMPACTION_COLUMNS)


def _compact_date(
    snapshots: DatedTable, load_date: date, target_bytes: int
) -> tuple[int, ...]:
    initial_sizes = file_sizes = snapshots.file_sizes(load_date)
    for attempt in range(_MAX_REWRITES):
        if _is_compacted(file_sizes, target_bytes):
            break
        num_files = max(round(sum(file_sizes) / target_bytes), 1)
        df = snapshots.read_date(load_date)
        # Coalesce small files to avoid a shuffle; only splitting or rebalancing needs one.
        can_coalesce = attempt == 0 and max(file_sizes) <= target_bytes
        df = df.coalesce(num_files) if can_coalesce else df.repartition(num_files)
        # Preserve the label so the snapshot stays linked to the same bronze write.
        label = snapshots.label(load_date) or None
        snapshots.replace_date(load_date, df, label)
        file_sizes = snapshots.file_sizes(load_date)
    return len(initial_sizes), len(file_sizes), sum(file_sizes)


def _is_compacted(file_sizes: Sequence[int], target_bytes: int) -> bool:
    """Return whether the file sizes are within tolerance of the target.

    No file may exceed twice the target, and files must average at least half the target, allowing
    for one extra file.
    """
    max_files = 1 + math.floor(2 * sum(file_sizes) / target_bytes)
    return (
        len(file_sizes) <= max_files and max(file_sizes, default=0) <= 2 * target_bytes
    )
