"""Dumps are read one load date at a time, and stored tables never expose uncommitted writes."""

from pathlib import Path

import duckdb
import pytest

from tests.comparing import collect_sorted_rows
from tests.tables import (
    inject_read_failure,
    march,
    build_valid_tables,
    write_partitioned_sources,
    write_sources,
)
from tillhouse.operators.frames import create_literal_df
from tillhouse.schema import ORDERS
from tillhouse.sources import scratch, tables
from tillhouse.sources.dumps import DumpFolder, MissingDumpError
from tillhouse.sources.files import Folder
from tillhouse.sources.tables import DatedTable, NotStoredError, StoredTable


@pytest.mark.parametrize("write", [write_sources, write_partitioned_sources])
def test_dumps_are_found_in_flat_and_partitioned_layouts(spark, tmp_path, write):
    source = DumpFolder(spark, write(tmp_path, build_valid_tables(1, 3)))
    assert source.load_dates(ORDERS) == [march(1), march(3)]
    assert source.dump(ORDERS).rows.columns == list(ORDERS.columns)
    assert source.dump(ORDERS).rows.count() == 3
    assert source.earliest_dump(ORDERS).rows.count() == 1
    with pytest.raises(MissingDumpError):
        source.dump(ORDERS, march(2))


def test_partitioned_dump_reads_only_its_date_partition(spark, tmp_path):
    source = DumpFolder(
        spark, write_partitioned_sources(tmp_path, build_valid_tables(1, 3))
    )
    files = source.dump(ORDERS).rows.inputFiles()
    assert {Path(file).parent.name for file in files} == {"load_date=2024-03-03"}


def test_table_can_be_overwritten_with_rows_derived_from_itself(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3), march(1))
    previous_snapshot = table.read()
    table.replace(table.read().filter("id > 0"), march(2))
    assert (collect_sorted_rows(table.read()), table.load_date()) == (
        [(1,), (2,)],
        march(2),
    )
    assert previous_snapshot.count() == 3


def test_failed_write_preserves_existing_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(2), march(1))
    with pytest.raises(Exception, match="made to fail"):
        table.replace(inject_read_failure(spark.range(5)), march(2))
    assert (table.read().count(), table.load_date()) == (2, march(1))

    # A failed write is indistinguishable from one in progress until a later write commits.
    assert table.unused_folders() == []
    table.replace(spark.range(1))
    assert len(table.unused_folders()) == 2


def test_files_without_commit_marker_are_not_readable_as_table(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(InterruptedError), table.new_version() as version:
        spark.range(5).write.parquet(f"{table.root}/{version}")
        raise InterruptedError
    with pytest.raises(NotStoredError):
        table.read()


def read_rows_ignoring_versions(path: Path) -> list[tuple]:
    """Return sorted rows from all Parquet files under a path, ignoring table versioning."""
    return sorted(duckdb.sql(f"SELECT * FROM '{path}/**/*.parquet'").fetchall())


def test_external_readers_see_only_latest_committed_write(spark, tmp_path):
    table = StoredTable.named(spark, str(tmp_path), "things")
    table.replace(spark.range(5))
    table.replace(table.read().filter("id > 2"))
    with pytest.raises(InterruptedError), table.new_version() as version:
        spark.range(9).write.parquet(f"{table.root}/{version}/rows")
        raise InterruptedError
    spark_rows = collect_sorted_rows(spark.read.parquet(f"{tmp_path}/things"))
    assert (
        spark_rows == read_rows_ignoring_versions(tmp_path / "things") == [(3,), (4,)]
    )


def test_external_readers_see_no_duplicates_after_partition_overwrite(spark, tmp_path):
    table = DatedTable.named(spark, str(tmp_path), "things")
    df = create_literal_df(
        spark, [(7, march(1)), (8, march(2))], "id bigint, load_date date"
    )
    table.replace_partitions([], df)
    table.replace_date(march(2), spark.range(1))
    assert read_rows_ignoring_versions(tmp_path / "things") == [
        (0, march(2)),
        (7, march(1)),
    ]
    assert table.discard_unused() == []
    assert (
        read_rows_ignoring_versions(tmp_path)
        == collect_sorted_rows(table.read())
        == [(0, march(2)), (7, march(1))]
    )


@pytest.mark.parametrize("renames", [0, 1])
def test_interrupted_version_swap_is_readable_and_recoverable(spark, tmp_path, renames):
    table = StoredTable.named(spark, str(tmp_path), "things")
    table.replace(spark.range(1))
    original_rename = Folder.rename
    allowed_renames = iter([True] * renames)

    def rename_or_raise(*args):
        if not next(allowed_renames, False):
            raise InterruptedError
        original_rename(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "rename", rename_or_raise)
        table.replace(spark.range(1, 2))
    reopened = StoredTable.named(spark, str(tmp_path), "things")
    reopened.discard_unused()
    assert collect_sorted_rows(reopened.read()) == [(1,)]
    reopened.show_current()
    assert read_rows_ignoring_versions(tmp_path / "things") == [(1,)]


def test_cleanup_deletes_only_versions_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    table = StoredTable.named(spark, str(tmp_path), "things")
    table.replace(spark.range(0, 1))
    monkeypatch.setattr(tables, "_own_versions", set())
    for row_id in (1, 2, 3):
        table.replace(spark.range(row_id, row_id + 1))
    [skipped_path] = table.discard_unused(keep=1)
    assert "write_id=000001" in skipped_path
    assert [table.read_version(version).first().id for version in table.notes()] == [
        0,
        2,
        3,
    ]


def test_unmanaged_directory_at_table_path_is_not_overwritten(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/things")
    with pytest.raises(FileExistsError):
        StoredTable.named(spark, str(tmp_path), "things").replace(spark.range(5))
    assert read_rows_ignoring_versions(tmp_path / "things") == [(0,)]


def test_date_partitions_are_overwritten_independently_even_with_empty_input(
    spark, tmp_path
):
    table = DatedTable(spark, str(tmp_path))
    dates = [march(1), march(2), march(3), None]
    schema = "id bigint, load_date date"
    table.replace_partitions(
        dates, create_literal_df(spark, [(7, day) for day in dates], schema)
    )
    untouched_files = table.read_date(None).inputFiles()

    table.replace_date(march(1), spark.range(1))
    table.replace_date(march(2), spark.range(0))
    table.replace_partitions([march(3)], create_literal_df(spark, [], schema))

    assert collect_sorted_rows(table.read()) == [(0, march(1)), (7, None)]
    assert set(table.dates()) == set(dates)
    assert table.read_date(None).inputFiles() == untouched_files
    with pytest.raises(NotStoredError):
        table.read_date(march(4))


def test_column_missing_from_partition_reads_as_null(spark, tmp_path):
    table = DatedTable(spark, str(tmp_path))
    table.replace_date(march(1), spark.range(1))
    table.replace_date(march(2), spark.range(1).selectExpr("id", "'T1' AS till"))
    assert collect_sorted_rows(table.read().select("load_date", "till")) == [
        (march(1), None),
        (march(2), "T1"),
    ]
    assert table.read_date(march(1)).columns == ["id"]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(type(session.conf), "get", lambda *_: None)
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(session, "step")
