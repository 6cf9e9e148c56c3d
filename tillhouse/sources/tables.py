"""Versioned file-based tables with atomic overwrites.

Spark's overwrite mode deletes before it writes, so a job that fails in between leaves readers
with no data. Here every write goes to a new version folder and commits by creating an empty
marker file. Only then is its data published: renames swap it with the data at the table's
`plain_path`, where any reader finds only the current rows::

    fct_orders/part-*.parquet                                     data from write 7
    _versions/fct_orders/write_id=000006-90b1e7aa/rows/part-*     superseded
    _versions/fct_orders/write_id=000007-3fa2c1d8/_contents.json
    _versions/fct_orders/_finished/write_id=000007-3fa2c1d8.2024-07-01

Readers in this module use the commit markers, so they stay correct even if a writer fails between
renames. A table without a `plain_path` never moves files, so its readers survive any overwrite.

A run deletes only its own writes. `unused_folders` lists what else a retention policy may delete.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.sources.files import Folder
from tillhouse.sources.scratch import scratch_folder

# Commit markers are stored separately so they can be found without listing data files.
_MARKER_DIR = "_finished"
_CONTENTS_FILE = "_contents.json"
_UNPARTITIONED_DIR = "rows"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_FILES_PER_TASK = 8

# The source of a write, recorded in its commit marker: a run date, batch ID or another write's ID.
Label = date | int | str | None
PartitionValue = date | int | None

# Paths of the versions that this process created and is no longer writing to.
_own_versions: set[str] = set()


class NotStoredError(LookupError):
    """Raised when the requested table or date partition has no committed write."""


class Versions:
    """Manages the numbered version folders under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._folder = Folder(spark, root)

    def finished(self) -> dict[str, str]:
        """Map each committed version to its label, oldest first."""
        paths = self._folder.glob(f"{_MARKER_DIR}/write_id=*")
        marker_parts = (
            path.removeprefix(f"{_MARKER_DIR}/").partition(".") for path in paths
        )
        return {version: label for version, _, label in marker_parts}

    @contextmanager
    def new_version(self, label: Label = None) -> Iterator[str]:
        """Yield a new version's folder name, and commit the version unless the block raises."""
        latest_version = max(self._folder.glob("write_id=*"), default="write_id=0")
        next_number = (
            int(latest_version.removeprefix("write_id=").partition("-")[0]) + 1
        )
        # The random suffix prevents collisions between concurrent writers.
        version = f"write_id={next_number:06}-{uuid.uuid4().hex[:8]}"
        try:
            yield version
            self._folder.write_text(_marker_path(version, label), "")
        finally:
            _own_versions.add(f"{self.root}/{version}")

    def current_folders(self) -> list[str]:
        """Return the folders currently visible to readers, relative to `root`."""
        return list(self.finished())[-1:]

    def unused_folders(self, keep: int = 0) -> list[str]:
        """Return the folders of superseded and abandoned writes, relative to `root`.

        Writes that started after the latest committed one may still be running and are excluded.

        Args:
            keep: the number of most recent superseded versions to retain.
        """
        committed = self.finished()
        used = self._used_versions()
        latest = max(committed, default="")
        versions = self._folder.glob("write_id=*")
        unused = [
            version for version in versions if version < latest and version not in used
        ]
        retained = [version for version in reversed(unused) if version in committed][
            :keep
        ]
        return [version for version in unused if version not in retained]

    def discard_unused(self, keep: int = 0) -> list[str]:
        """Delete this run's aborted writes and unused folders; return other runs' unused paths."""
        labels, skipped_paths = self.finished(), []
        aborted = filter(
            self._is_own, set(self._folder.glob("write_id=*")) - labels.keys()
        )
        for folder in sorted({*aborted, *self.unused_folders(keep)}):
            if not self._is_own(version_of(folder)):
                skipped_paths.append(f"{self.root}/{folder}")
                continue
            if folder in labels:
                self._folder.delete(_marker_path(folder, labels[folder] or None))
            self._folder.delete(folder)
        return skipped_paths

    def _used_versions(self) -> set[str]:
        return set(map(version_of, self.current_folders()))

    def _is_own(self, version: str) -> bool:
        return f"{self.root}/{version}" in _own_versions


class VersionedRows(Versions):
    """A versioned table with one or more data folders per version, stored as Parquet by default.

    Args:
        columns: the schema as DDL. If set, a table that was never written reads as empty.
        plain_path: where the current data is published for readers that are not version-aware.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: str | None = None,
        *,
        plain_path: str | None = None,
    ):
        super().__init__(spark, root)
        self.plain_path = plain_path and Folder(spark, plain_path).uri()
        self._columns = columns
        self._known_contents: dict[str, dict] = {}

    @classmethod
    def named(
        cls, spark: SparkSession, folder: str | None, name: str, *settings, **options
    ):
        """Return the table published at `folder/name`, using a new scratch folder by default."""
        folder = folder or scratch_folder(spark, name)
        root = f"{folder}/_versions/{name}"
        plain_path = f"{folder}/{name}"
        return cls(spark, root, *settings, plain_path=plain_path, **options)

    def read(self) -> DataFrame:
        """Read the table's current rows."""
        return self._read(self.current_folders())

    def current_folders(self) -> list[str]:
        """Return the latest committed folder for each partition."""
        return list(
            {
                partition_of(folder): folder for folder in self._finished_folders()
            }.values()
        )

    def notes(self) -> dict[str, dict]:
        """Return the writer-supplied metadata of each retained version, oldest first."""
        return {
            version: manifest["notes"] for version, manifest in self._contents().items()
        }

    def unused_folders(self, keep: int = 0) -> list[str]:
        """Return unused folders, including superseded ones in versions still partly in use."""
        superseded = self._folders_at_home().intersection(self._finished_folders())
        superseded.difference_update(self.current_folders())
        used = () if keep else self._used_versions()
        return super().unused_folders(keep) + sorted(
            f for f in superseded if version_of(f) in used
        )

    def show_current(self) -> None:
        """Publish the current data to `plain_path`. Runs after every write and is idempotent."""
        if self.plain_path is None:
            return
        current = set(self.current_folders())
        unpublished = self._folders_at_home()
        stale = {
            path: old
            for path, old in self._shown(unpublished).items()
            if old not in current
        }
        to_publish = {
            self._plain_path_of(folder): folder for folder in current & unpublished
        }
        for path in stale | to_publish:
            if path in stale and self._folder.exists(path):
                self._folder.rename(path, stale[path])
            if path in to_publish:
                self._folder.rename(to_publish[path], path)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        """Read the given folders, published or not, filling missing columns with nulls."""
        if not folders:
            if self._columns is None:
                raise NotStoredError(f"{self.plain_path or self.root} holds no table")
            return create_literal_df(self.spark, [], self._columns)
        schema = self._schema_of(folders)
        return union_all(
            self._load(self.spark.read.option("basePath", base), paths, schema).drop(
                "write_id"
            )
            for base, paths in self._places(folders).items()
        )

    def _places(self, folders: Sequence[str]) -> dict[str, list[str]]:
        """Resolve folders to their current paths, grouped by base path (`root` or `plain_path`)."""
        unpublished = self._folders_at_home()
        paths_by_base = defaultdict(list)
        for folder in folders:
            if folder in unpublished or self.plain_path is None:
                paths_by_base[self.root].append(f"{self.root}/{folder}")
            else:
                paths_by_base[self.plain_path].append(self._plain_path_of(folder))
        return paths_by_base

    def _schema_of(self, folders: Sequence[str]) -> StructType:
        fields = {}
        for version in sorted(set(map(version_of, folders))):
            schema = StructType.fromJson(self._known_contents[version]["schema"])
            fields |= {field.name: field for field in schema}
        return StructType(list(fields.values()))

    @contextmanager
    def _writing(
        self, schema: StructType, label: Label = None, notes: Mapping | None = None
    ) -> Iterator[str]:
        with self.new_version(label) as version:
            yield version
            folders = self._folder.glob(f"{version}/[^_.]*")
            # Store the schema, since an empty partitioned write leaves no file to infer it from.
            manifest = {
                "schema": schema.jsonValue(),
                "folders": folders,
                "notes": notes or {},
            }
            self._folder.write_text(f"{version}/{_CONTENTS_FILE}", json.dumps(manifest))
        self.show_current()

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.parquet(path)

    def _load(
        self, reader: DataFrameReader, paths: list[str], schema: StructType
    ) -> DataFrame:
        return reader.schema(schema).parquet(*paths)

    def _contents(self) -> dict[str, dict]:
        """Return each committed version's manifest. Manifests are immutable, so they are cached."""
        existing_versions = set(self._folder.glob("write_id=*"))
        versions = [
            version for version in self.finished() if version in existing_versions
        ]
        for version in set(versions) - self._known_contents.keys():
            manifest_json = self._folder.read_text(f"{version}/{_CONTENTS_FILE}")
            self._known_contents[version] = json.loads(manifest_json)
        return {version: self._known_contents[version] for version in versions}

    def _finished_folders(self) -> list[str]:
        return [
            folder
            for manifest in self._contents().values()
            for folder in manifest["folders"]
        ]

    def _folders_at_home(self) -> set[str]:
        return set(self._folder.glob("write_id=*/[^_.]*"))

    def _shown(self, unpublished: set[str]) -> dict[str, str]:
        """Map each published path to the latest folder moved there from its version folder."""
        published = [
            folder for folder in self._finished_folders() if folder not in unpublished
        ]
        return (
            {self._plain_path_of(folder): folder for folder in published}
            if self.plain_path
            else {}
        )

    def _plain_path_of(self, folder: str) -> str:
        return self.plain_path

    def _used_versions(self) -> set[str]:
        current = self.current_folders()
        stale_published = [
            folder
            for path, folder in self._shown(self._folders_at_home()).items()
            if folder not in current and self._folder.exists(path)
        ]
        return set(map(version_of, current + stale_published))


class StoredTable(VersionedRows):
    """A table that is fully overwritten on each write."""

    def replace(
        self,
        df: DataFrame,
        label: Label = None,
        partition_by: Sequence[str] = (),
        notes: Mapping | None = None,
    ) -> None:
        """Overwrite the table with `df`, which may be derived from the table itself."""
        with self._writing(df.schema, label, notes) as version:
            writer = df.write.partitionBy(list(partition_by))
            self._save(writer, f"{self.root}/{version}/{_UNPARTITIONED_DIR}")

    def read_version(self, version: str | None) -> DataFrame:
        """Read a version listed by `notes`, or the table before its first write if None."""
        return self._read(
            [f for f in self._finished_folders() if version_of(f) == version]
        )

    def label(self) -> str:
        """Return the label of the latest committed version, or an empty string."""
        return next(reversed(self.finished().values()), "")

    def load_date(self) -> date | None:
        """Return the load date of the latest committed version, if any."""
        return date.fromisoformat(label) if (label := self.label()) else None

    def _load(
        self, reader: DataFrameReader, paths: list[str], schema: StructType
    ) -> DataFrame:
        return super()._load(reader.option("basePath", paths[0]), paths, schema)


class PartitionedTable(VersionedRows):
    """A table partitioned by one column, whose partitions are overwritten independently."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: str | None = None,
        partition_by: str = "load_date",
        *,
        plain_path: str | None = None,
    ):
        super().__init__(spark, root, columns, plain_path=plain_path)
        self.partition_by = partition_by

    def read_partitions(self, values: Iterable[PartitionValue]) -> DataFrame:
        """Read the given partitions, if they exist, without listing other partitions' files."""
        return self._read(self._folders_of(values))

    def replace_partitions(
        self,
        values: Iterable[PartitionValue],
        df: DataFrame,
        label: Label = None,
        notes: Mapping | None = None,
    ) -> None:
        """Atomically overwrite the partitions in `df` and truncate any others in `values`."""
        with self._writing(df.schema, label, notes) as version:
            folders = {f"{version}/{self._partition_name(value)}" for value in values}
            if not 0 < len(folders) <= _MAX_FILES_PER_TASK:
                # Avoid every task writing a small file to every partition. Rebalancing coalesces
                # a small partition into one file and still splits a large one across tasks.
                df = df.hint("rebalance", self.partition_by)
            self._save(
                df.write.partitionBy(self.partition_by), f"{self.root}/{version}"
            )
            for folder in folders.difference(self._folder.glob(f"{version}/*=*")):
                self._folder.make_folder(folder)

    def _folders_of(self, values: Iterable[PartitionValue]) -> list[str]:
        partitions = set(map(self._partition_name, values))
        return [
            folder
            for folder in self.current_folders()
            if partition_of(folder) in partitions
        ]

    def _partition_name(self, value: PartitionValue) -> str:
        return f"{self.partition_by}={_NULL_PARTITION if value is None else value}"

    def _plain_path_of(self, folder: str) -> str:
        return f"{super()._plain_path_of(folder)}/{partition_of(folder)}"


class DatedTable(PartitionedTable):
    """A date-partitioned table that can also be read and written one partition at a time."""

    def dates(self) -> list[date | None]:
        """Return the committed partition dates in ascending order."""
        return sorted(
            map(date_of, self.current_folders()), key=lambda value: value or date.min
        )

    def write_id(self, partition_date: date | None) -> str | None:
        """Return the ID of the write that produced a partition, or None if it does not exist."""
        versions = map(version_of, self._folders_of([partition_date]))
        return next((version.removeprefix("write_id=") for version in versions), None)

    def label(self, partition_date: date | None) -> str | None:
        """Return the label a partition was written with, or None if it does not exist."""
        versions = map(version_of, self._folders_of([partition_date]))
        return next((self.finished()[version] for version in versions), None)

    def read_date(self, partition_date: date | None) -> DataFrame:
        """Read one date partition, without the partition column."""
        if not (folders := self._folders_of([partition_date])):
            raise NotStoredError(
                f"{self.plain_path or self.root} holds nothing for {partition_date}"
            )
        return self._read(folders).drop(self.partition_by)

    def file_sizes(self, partition_date: date | None) -> list[int]:
        """Return the size in bytes of each data file in a date partition."""
        path_groups = self._places(self._folders_of([partition_date])).values()
        folders = [Folder(self.spark, path) for paths in path_groups for path in paths]
        return [size for folder in folders for size in folder.sizes("[^_.]*")]

    def replace_date(
        self, partition_date: date | None, df: DataFrame, label: Label = None
    ) -> None:
        """Overwrite one partition with `df`, which omits the partition column and may be empty."""
        schema = StructType([*df.schema, StructField(self.partition_by, DateType())])
        with self._writing(schema, label) as version:
            self._save(
                df.write,
                f"{self.root}/{version}/{self._partition_name(partition_date)}",
            )


def version_of(folder: str) -> str:
    """Extract the version name from a table folder's relative path."""
    return folder.partition("/")[0]


def partition_of(folder: str) -> str:
    """Extract the `column=value` name from a partition folder's path."""
    return folder.rpartition("/")[2]


def date_of(folder: str) -> date | None:
    """Parse the date from a partition folder's path, returning None for the null partition."""
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else date.fromisoformat(value)


def _marker_path(version: str, label: Label) -> str:
    return (
        f"{_MARKER_DIR}/{version}"
        if label is None
        else f"{_MARKER_DIR}/{version}.{label}"
    )
