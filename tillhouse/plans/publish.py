"""Atomically publish a star schema that satisfies all primary and foreign key constraints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.concurrency import for_each_table
from tillhouse.operators.frames import union_all
from tillhouse.operators.keys import deduplicate_by_key
from tillhouse.quality.keys import audit_keys, find_orphans
from tillhouse.schema import ALL_TABLES, Table, foreign_keys_of
from tillhouse.sources.scratch import scratch_folder
from tillhouse.sources.tables import NotStoredError, StoredTable, Versions
from tillhouse.star import StarSchema

_VERDICTS = ("key_rejects", "orphan_rejects", "published_rows")
_KEY_REJECT, _ORPHAN_REJECT, _PUBLISHED = _VERDICTS


class KeyAuditError(RuntimeError):
    """The staged tables failed the key audit, so nothing was published."""


class Release:
    """A folder containing all nine tables, each partitioned into published and rejected rows."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, table: Table) -> DataFrame:
        """Return the published rows of a table."""
        validated_df = self._stored(table).read()
        return validated_df.filter(F.col("verdict") == _PUBLISHED).drop(
            "verdict", "reason"
        )

    def rejects(self, table: Table) -> DataFrame:
        """Return the rejected rows of a table, each with its `reason`."""
        return (
            self._stored(table)
            .read()
            .filter(F.col("verdict") != _PUBLISHED)
            .drop("verdict")
        )

    def summary(self) -> DataFrame:
        """Return the input, rejected and published row counts for each table."""
        count_exprs = [
            F.count("*").alias("gold_rows"),
            *[
                F.count_if(F.col("verdict") == verdict).alias(verdict)
                for verdict in _VERDICTS
            ],
        ]
        return union_all(
            self._stored(table)
            .read()
            .agg(F.lit(table.name).alias("table_name"), *count_exprs)
            for table in ALL_TABLES
        )

    def write(self, table_dfs: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        """Validate and write the tables in dependency order, and return their valid rows."""
        valid_dfs: dict[Table, DataFrame] = {}

        def write_table(table: Table) -> DataFrame:
            validated_df = _validate_rows(table_dfs[table], table, valid_dfs)
            self._stored(table).replace(validated_df, partition_by=["verdict"])
            return self.read(table)

        while ready_tables := _tables_with_parents_in(valid_dfs):
            valid_dfs |= for_each_table(
                self.spark, ready_tables, write_table
            ).results_or_raise()
        return valid_dfs

    def _stored(self, table: Table) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{table.warehouse_name}")


class PublishedStarSchema(Versions):
    """Versioned releases under one folder. A single marker file commits all tables of a release."""

    def current(self) -> Release:
        """Return the latest release. Its tables stay consistent regardless of later releases."""
        if not (folders := self.current_folders()):
            raise NotStoredError(f"nothing has been published to {self.root}")
        return Release(self.spark, f"{self.root}/{folders[0]}")

    def publish(self, table_dfs: Mapping[Table, DataFrame]) -> Release:
        """Stage a new release and commit it only if the key audit passes (write-audit-publish)."""
        with self.new_version() as version:
            release = Release(self.spark, f"{self.root}/{version}")
            audit_rows = audit_keys(release.write(table_dfs)).collect()
            if failed_keys := [
                f"{row.table_name}.{row.column_name}"
                for row in audit_rows
                if row.violations
            ]:
                raise KeyAuditError(", ".join(failed_keys))
        return release


def publish_valid_star(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Publish the latest dumps, quarantining and counting rows that violate a key constraint.

    Intended for consumers that assume referential integrity. Dimension rows with a null key are
    rejected, as are all but the lowest-sorting row of each duplicate key. Rows whose parent is not
    published are also rejected, so rejections cascade to the fact tables. Rejected rows are stored
    with their reason.

    Returns one row per table, where `gold_rows` is the sum of `key_rejects`, `orphan_rejects`
    and `published_rows`.
    """
    published_star = PublishedStarSchema(
        spark, target_dir or scratch_folder(spark, "published")
    )
    return published_star.publish(
        StarSchema(spark, source_dir).tables(ALL_TABLES)
    ).summary()


def _validate_rows(
    df: DataFrame, table: Table, parent_dfs: Mapping[Table, DataFrame]
) -> DataFrame:
    """Check key constraints, adding a `verdict` to every row and a `reason` to rejected rows."""
    deduplicated_df = deduplicate_by_key(df, table) if table.primary_key else df
    flagged_df, orphan_flags = find_orphans(deduplicated_df, table, parent_dfs)
    orphan_reason = F.concat_ws(
        ",",
        *[
            F.when(is_orphan, f"unknown_{column}")
            for column, is_orphan in orphan_flags.items()
        ],
    )
    validated_df = flagged_df.select(
        *df.columns, F.nullif(orphan_reason, F.lit("")).alias("reason")
    ).withColumn(
        "verdict", F.when(F.isnull("reason"), _PUBLISHED).otherwise(_ORPHAN_REJECT)
    )
    if not table.primary_key:
        return validated_df
    key_reason = F.when(F.isnull(table.primary_key), "null_key").otherwise(
        "repeated_key"
    )
    key_rejects_df = df.exceptAll(deduplicated_df)
    return validated_df.unionByName(
        key_rejects_df.withColumns(
            {"reason": key_reason, "verdict": F.lit(_KEY_REJECT)}
        )
    )


def _tables_with_parents_in(written_dfs: Mapping[Table, DataFrame]) -> list[Table]:
    return [
        table
        for table in ALL_TABLES
        if table not in written_dfs
        and all(fk.dimension in written_dfs for fk in foreign_keys_of(table))
    ]
