"""An incremental corpus index, stored as levels of sparse suffix arrays.

A full suffix array takes several times the space of its text. To find duplicate substrings of
`min_bytes`, it is enough to sort the suffixes that start at anchors (Grabowski and Raniszewski,
2015): identical substrings of that length contain the same anchor, so their sampled suffixes share
a prefix of a quarter of `min_bytes`. If a suffix has no match, every window in its run is unique.

Each batch gets its own array, which is merge-joined against the stored levels. Levels of the same
size class are then merged (Bentley and Saxe, 1980), so there are O(log n) levels and each entry is
rewritten O(log n) times. A level is a table bucketed and sorted by suffix prefix, so scans and
merges run bucket by bucket without a shuffle. Suffixes with the same prefix are aggregated into one
entry with a count, so duplicates do not skew bucket sizes.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.documents import DOCUMENT_KEY, DOCUMENT_KEY_SCHEMA
from tillhouse.llm.hashing import AnchorRuns, RollingHash, group_windows_by_anchor
from tillhouse.llm.tasks import flat_map_texts
from tillhouse.operators.frames import union_all
from tillhouse.session import shuffle_partitions
from tillhouse.sources.files import Folder

# Start position of a run of windows. In a level, it is only meaningful when `occurrences` is 1.
POSITION_COLUMNS = (*DOCUMENT_KEY, "start")
_POSITION_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start int"
_LEVEL_SCHEMA = f"prefix binary, occurrences bigint, {_POSITION_SCHEMA}"


class IndexLevel(NamedTuple):
    """A stored suffix array and the number of suffixes it represents."""

    name: str
    suffixes: int


class SampledSuffixes(NamedTuple):
    """Anchor runs for a batch of texts, with the prefix of the suffix at each run's anchor."""

    runs: AnchorRuns
    offsets: np.ndarray
    prefixes: pa.Array


class SuffixIndex:
    """A suffix index persisted in a folder. An existing index keeps its original settings.

    A batch is committed by writing its log entry as the final step, so an interrupted `add` is
    safe to retry. Concurrent writers are not supported.

    Args:
        buckets: the number of buckets per level. Defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_bytes: int = 200,
        buckets: int | None = None,
    ):
        self._spark = spark
        self._path = folder
        self._folder = Folder(spark, folder)
        self.min_bytes = min_bytes
        self._buckets = buckets or shuffle_partitions(spark)
        self.levels: list[IndexLevel] = []
        self._scans: list[str] = []
        log_files = self._folder.glob("log/*.json")
        self._next_entry = len(log_files)
        # Skip empty log entries, which are left behind when a writer crashes mid-write.
        if latest_state := next(
            filter(None, map(self._folder.read_text, reversed(log_files))), None
        ):
            self.min_bytes, self._buckets, levels, self._scans = json.loads(
                latest_state
            )
            self.levels = [IndexLevel(*level) for level in levels]

    def add(self, docs: DataFrame) -> None:
        """Add a batch of documents that have not been indexed yet."""
        new_level = self._sort_suffixes(docs)
        if not new_level.suffixes:
            return
        scans = [*self._scans, self._merge_scan(new_level)] if self.levels else []
        levels = self._merge_equal_sizes(new_level)
        # With a single level, the occurrence counts make the scan results redundant.
        scans = scans if len(levels) > 1 else []
        state = json.dumps([self.min_bytes, self._buckets, levels, scans])
        self._folder.write_text(f"log/{self._next_entry:09d}.json", state)
        self.levels, self._scans, self._next_entry = levels, scans, self._next_entry + 1

    def unmatched(self) -> DataFrame:
        """Return the start offsets of unmatched runs as `unique_runs`, per `DOCUMENT_KEY`."""
        singletons = (
            self._entries().filter(F.col("occurrences") == 1).select(*POSITION_COLUMNS)
        )
        matched = self._read(_POSITION_SCHEMA, self._scans).withColumnRenamed(
            "start", "matched"
        )
        unique_starts = F.array_except(
            F.collect_list("start"), F.collect_list("matched")
        )
        return (
            union_all([singletons, matched])
            .groupBy(*DOCUMENT_KEY)
            .agg(unique_starts.alias("unique_runs"))
        )

    def frequent_prefixes(self, threshold: int) -> DataFrame:
        """Return each `prefix` that occurs more than `threshold` times within a single level."""
        return (
            self._entries()
            .filter(F.col("occurrences") > threshold)
            .select("prefix")
            .distinct()
        )

    def _sort_suffixes(self, docs: DataFrame) -> IndexLevel:
        suffixes = flat_map_texts(
            docs,
            partial(_build_suffix_rows, min_bytes=self.min_bytes),
            "prefix binary, occurrences bigint, start int",
        )
        entries = suffixes.groupBy("prefix").agg(
            F.sum("occurrences").alias("occurrences"),
            *[F.min(column).alias(column) for column in POSITION_COLUMNS],
        )
        if self._buckets != shuffle_partitions(self._spark):
            entries = entries.repartition(self._buckets, "prefix")
        name = self._write_level(entries)
        num_suffixes = (
            self._read(_LEVEL_SCHEMA, [name]).agg(F.sum("occurrences")).first()[0]
        )
        return IndexLevel(name, num_suffixes or 0)

    def _merge_scan(self, new_level: IndexLevel) -> str:
        """Join the new level to each stored level and write the matched singletons' positions."""
        name = f"matches_{uuid.uuid4().hex}"
        sides = [F.struct(f"{side}.*") for side in ("new", "old")]
        with self._bucketed([new_level, *self.levels]) as (new_df, *stored_dfs):
            joined_dfs = [_merge_join(new_df, old_df, "inner") for old_df in stored_dfs]
            entries = union_all(
                df.select(F.inline(F.array(*sides))) for df in joined_dfs
            )
            positions = entries.filter(F.col("occurrences") == 1).select(
                *POSITION_COLUMNS
            )
            positions.write.parquet(f"{self._path}/{name}")
        return name

    def _merge_equal_sizes(self, new_level: IndexLevel) -> list[IndexLevel]:
        """Run size-tiered compaction, merging the new level until its size class is unique."""
        by_size_class = {level.suffixes.bit_length(): level for level in self.levels}
        while old_level := by_size_class.pop(new_level.suffixes.bit_length(), None):
            with self._bucketed([new_level, old_level]) as (new_df, old_df):
                merged = _merge_join(new_df, old_df, "full").select(
                    "prefix",
                    (F.zeroifnull("new.occurrences") + F.zeroifnull("old.occurrences")),
                    *[
                        F.coalesce(f"old.{column}", f"new.{column}")
                        for column in POSITION_COLUMNS
                    ],
                )
                name = self._write_level(merged.toDF(*new_df.columns))
            new_level = IndexLevel(name, new_level.suffixes + old_level.suffixes)
        return sorted(
            [*by_size_class.values(), new_level], key=lambda level: -level.suffixes
        )

    def _write_level(self, entries: DataFrame) -> str:
        name = f"level_{uuid.uuid4().hex}"
        writer = entries.write.bucketBy(self._buckets, "prefix").sortBy("prefix")
        writer.saveAsTable(
            name, "parquet", path=f"{self._path}/{name}", compression="zstd"
        )
        self._spark.sql(f"DROP TABLE {name}")
        return name

    @contextmanager
    def _bucketed(self, levels: Sequence[IndexLevel]) -> Iterator[list[DataFrame]]:
        """Temporarily register levels as tables, as Spark only reads bucketing from the catalog."""
        with ExitStack() as stack:
            for level in levels:
                location = f"{self._path}/{level.name}".replace("'", r"\'")
                self._spark.sql(
                    f"CREATE TABLE IF NOT EXISTS {level.name} ({_LEVEL_SCHEMA}) USING parquet "
                    f"CLUSTERED BY (prefix) SORTED BY (prefix) INTO {self._buckets} BUCKETS "
                    f"LOCATION '{location}'"
                )
                stack.callback(self._spark.sql, f"DROP TABLE {level.name}")
            yield [self._spark.table(level.name) for level in levels]

    def _entries(self) -> DataFrame:
        return self._read(_LEVEL_SCHEMA, [level.name for level in self.levels])

    def _read(self, schema: str, names: Sequence[str]) -> DataFrame:
        return self._spark.read.schema(schema).parquet(
            *[f"{self._path}/{name}" for name in names]
        )


def get_anchor_width(min_bytes: int) -> int:
    """Return the anchor width, which is also the prefix length used to sort sampled suffixes."""
    return max(min_bytes // 4, 1)


def sample_suffixes(texts: Sequence[bytes], min_bytes: int) -> SampledSuffixes:
    """Group all `min_bytes` windows into anchor runs, with `offsets` relative to each text."""
    anchor_width = get_anchor_width(min_bytes)
    content = np.frombuffer(b"".join(texts).ljust(anchor_width), np.uint8)
    bounds = np.cumsum([0, *map(len, texts)])
    runs = group_windows_by_anchor(
        RollingHash(content).sliding(anchor_width), bounds, min_bytes, anchor_width
    )
    prefix_buffer = pa.py_buffer(
        sliding_window_view(content, anchor_width)[runs.anchors].ravel()
    )
    prefixes = pa.Array.from_buffers(
        pa.binary(anchor_width), len(runs.anchors), [None, prefix_buffer]
    )
    return SampledSuffixes(
        runs, runs.starts - bounds[runs.owners], prefixes.cast(pa.binary())
    )


def _merge_join(new_df: DataFrame, old_df: DataFrame, how: str) -> DataFrame:
    return new_df.alias("new").hint("merge").join(old_df.alias("old"), "prefix", how)


def _build_suffix_rows(texts: Sequence[bytes], min_bytes: int) -> tuple:
    runs, offsets, prefixes = sample_suffixes(texts, min_bytes)
    return runs.owners, prefixes, 1 + runs.recur, offsets
