"""A streaming sink table with exactly-once appends per micro-batch."""

from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.dates import month_start
from tillhouse.operators.joins import fits_broadcast
from tillhouse.sources.tables import PartitionedTable, date_of, partition_of, version_of

# Number of folders in one partition and tier that triggers compaction into one next-tier folder.
FOLDERS_PER_MERGE = 4


class BatchTable(PartitionedTable):
    """An append-only table with one version per batch. Batches replayed on restart are skipped.

    Late rows must never be dropped, so no watermark could evict rows from Spark's state store,
    and `dropDuplicates` would keep a second copy of the whole result on the executors. Each batch
    is instead deduplicated against the stored rows in its date partitions. Those are prefiltered
    by the batch's row hashes, so only actual duplicates are shuffled with the batch.

    Earlier batches undergo tiered compaction. Both the folders per partition and the rewrites per
    row therefore grow logarithmically, and partitions that receive no more rows are not rewritten.

    Args:
        partition_by: the date column to partition each batch by.
        id_column: a numeric column whose min/max range is used to skip files of earlier batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        columns: str,
        partition_by: str,
        id_column: str,
        *,
        plain_path: str | None = None,
    ):
        super().__init__(spark, root, columns, partition_by, plain_path=plain_path)
        self.id_column = id_column

    def current_folders(self) -> list[str]:
        """Return all committed folders that have not been replaced by a compaction."""
        replaced = {
            folder
            for metadata in self.notes().values()
            for folder in metadata["replaces"]
        }
        return [folder for folder in self._finished_folders() if folder not in replaced]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed."""
        if not self._has(batch_id):
            self._merge_earlier_batches()
            self._write(df, batch_id)

    def append_unseen(self, df: DataFrame, batch_id: int) -> None:
        """Append the distinct rows not found in earlier batches, using null-safe equality."""
        if not self._has(batch_id):
            self._merge_earlier_batches()
            self._write(
                self._unseen(df) if self.finished() else df.distinct(), batch_id
            )

    def batch_dates(self, batch_id: int) -> list[date | None]:
        """Return the partition dates that the latest batch appended to."""
        return [date_of(folder) for folder in self._batch_folders(batch_id)]

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows appended by the latest batch."""
        return self._read(self._batch_folders(batch_id))

    def read_other_batches(
        self, batch_id: int, dates: Iterable[date | None]
    ) -> DataFrame:
        """Read the given date partitions, excluding rows from the latest batch."""
        excluded = set(self._batch_folders(batch_id))
        return self._read(
            [folder for folder in self._folders_of(dates) if folder not in excluded]
        )

    def possible_copies(self, df: DataFrame) -> DataFrame:
        """Return a superset of the stored rows that duplicate a row in `df`.

        Only rows whose ID is null or within the stored range can be duplicates. If there are too
        many hashes to broadcast, all stored rows in the batch's range are returned.
        """
        id_col = F.col(self.id_column)
        metadata = self.notes()
        is_candidate = self._is_between(
            [bound for entry in metadata.values() for bound in entry["ids"]]
        )
        candidates_df = df.filter(is_candidate)
        stats_df = candidates_df.groupBy(self.partition_by).agg(
            F.count("*"), F.min(id_col), F.max(id_col)
        )
        partition_stats = stats_df.collect()
        bounds = [bound for _, _, *min_max in partition_stats for bound in min_max]
        existing_df = self.read_partitions(row[0] for row in partition_stats).filter(
            self._is_between(bounds)
        )
        hashes_df = candidates_df.select(F.xxhash64(*df.columns).alias("row_hash"))
        if not fits_broadcast(
            hashes_df, most_rows=sum(row[1] for row in partition_stats)
        ):
            return existing_df
        hash_matches = F.xxhash64(*df.columns) == F.col("row_hash")
        return existing_df.join(F.broadcast(hashes_df), hash_matches, "left_semi")

    def _unseen(self, df: DataFrame) -> DataFrame:
        # Cast to the table schema, since hashes only match when the types do.
        df = df.to(StructType.fromDDL(self._columns))
        # Aggregate instead of anti-joining so that duplicates are combined before the shuffle.
        return (
            df.withColumn("is_seen", F.lit(False))
            .unionByName(self.possible_copies(df).withColumn("is_seen", F.lit(True)))
            .groupBy(*df.columns)
            .agg(F.bool_or("is_seen").alias("is_seen"))
            .filter(~F.col("is_seen"))
            .drop("is_seen")
        )

    def _merge_earlier_batches(self) -> None:
        for tier in count():
            metadata, current = self.notes(), self.current_folders()
            folders = [
                folder
                for folder in current
                if metadata[version_of(folder)]["tier"] == tier
            ]
            folder_counts = Counter(map(partition_of, folders))
            to_compact = [
                folder
                for folder in folders
                if folder_counts[partition_of(folder)] >= FOLDERS_PER_MERGE
            ]
            if not to_compact:
                return
            # Include folders replaced by earlier compactions, whose metadata may be deleted first.
            replaced_folders = [
                f
                for f in self._finished_folders()
                if f in to_compact or f not in current
            ]
            self._write(self._read(to_compact), None, tier + 1, replaced_folders)
            self.discard_unused()

    def _write(
        self,
        df: DataFrame,
        batch_id: int | None,
        tier: int = 0,
        replaced_folders: Sequence[str] = (),
    ) -> None:
        observation = Observation()
        metadata = {"tier": tier, "replaces": list(replaced_folders)}
        df = df.observe(observation, F.min(self.id_column), F.max(self.id_column))
        with self._writing(
            StructType.fromDDL(self._columns), batch_id, metadata
        ) as version:
            self._save(
                df.write.partitionBy(self.partition_by), f"{self.root}/{version}"
            )
            metadata["ids"] = list(observation.get.values())

    def _is_between(self, bounds: Sequence[int | None]) -> Column:
        """Build a predicate matching IDs that are null or between the min and max of `bounds`."""
        id_col = F.col(self.id_column)
        non_null_bounds = [bound for bound in bounds if bound is not None]
        return id_col.isNull() | id_col.between(
            min(non_null_bounds, default=0), max(non_null_bounds, default=0)
        )

    def _plain_path_of(self, folder: str) -> str:
        return f"{super()._plain_path_of(folder)}/{version_of(folder)}"

    def _has(self, batch_id: int) -> bool:
        return str(batch_id) in self.finished().values()

    def _batch_folders(self, batch_id: int) -> list[str]:
        versions = [
            version
            for version, label in self.finished().items()
            if label == str(batch_id)
        ]
        return [
            folder
            for folder in self.current_folders()
            if version_of(folder) in versions
        ]


def monthly_table(
    spark: SparkSession, folder: str, name: str, id_column: str, other_columns_ddl: str
) -> BatchTable:
    """Return a `BatchTable` of the given columns, partitioned by the `month` from `with_month`."""
    schema_ddl = f"{id_column} bigint, {other_columns_ddl}, month date"
    return BatchTable.named(spark, folder, name, schema_ddl, "month", id_column)


def with_month(df: DataFrame, date_column: str) -> DataFrame:
    """Add a `month` column containing `date_column` truncated to the start of the month."""
    return df.withColumn("month", month_start(date_column))
