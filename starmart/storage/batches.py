"""Parquet tables written in numbered batches, with idempotent writes for crash recovery.

Each write attempt uses its own folder, ``batch_no=7/attempt=<random>``, and is committed only once
Spark writes its ``_SUCCESS`` marker. Nothing is renamed, overwritten or deleted, so failed attempts
are simply ignored, even on object stores. Each table supports one writer at a time.
"""

import re
from collections.abc import Iterable, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from starmart.operators.columns import create_literal_df, union_by_name
from starmart.operators.groups import dedupe_last
from starmart.schemas import LONG, struct_of
from starmart.storage import files

BATCH_COLUMN = "batch_no"

_MAX_LOOKUPS = 8
_SUCCESS_MARKER_PATTERN = re.compile(rf"(.*/{BATCH_COLUMN}=(\d+)/attempt=\w+)/_SUCCESS")


class BatchTable:
    """An append-only table with atomic, idempotent batch writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: dict[str, DataType],
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.columns = columns
        self._partition_by = list(partition_by) or None

    def batches(self, batch_ids: Iterable[int] | None = None) -> dict[int, str]:
        """Map committed batch ids to their folders. Small lookups avoid a full listing."""
        requested = None if batch_ids is None else set(batch_ids)
        id_globs = (
            ["*"] if requested is None or len(requested) > _MAX_LOOKUPS else requested
        )
        patterns = (
            f"{BATCH_COLUMN}={id_glob}/attempt=*/_SUCCESS" for id_glob in id_globs
        )
        markers = (
            m
            for pattern in patterns
            for m in files.glob_paths(self.spark, self.path, pattern)
        )
        committed = {
            int(match[2]): match[1]
            for match in map(_SUCCESS_MARKER_PATTERN.fullmatch, markers)
        }
        return {
            n: folder
            for n, folder in committed.items()
            if requested is None or n in requested
        }

    def next_batch(self) -> int:
        """Return the highest committed batch id plus one, or 1 for a new table."""
        return max(self.batches(), default=0) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return bool(self.batches([batch_id]))

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Store the rows as this batch, unless it is already stored."""
        if not self.has(batch_id):
            writer = df.select(*self.columns).write
            writer = writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            attempt_path = (
                f"{self.path}/{BATCH_COLUMN}={batch_id}/attempt=a{uuid4().hex}"
            )
            writer.parquet(
                attempt_path,
                partitionBy=self._partition_by,
                compression=files.STORED_CODEC,
            )

    def read_batches(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given committed batches (all by default), including the ``batch_no`` column.

        The result is a snapshot: later appends do not change it.
        """
        folders = list(map(files.literal, self.batches(batch_ids).values()))
        columns = {**self.columns, BATCH_COLUMN: LONG}
        if not folders:
            return create_literal_df(self.spark, [], columns)
        reader = self.spark.read.schema(struct_of(columns)).option(
            "basePath", self.path
        )
        return reader.parquet(*folders).select(*columns)

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Return the result of ``read_batches`` without the ``batch_no`` column."""
        return self.read_batches(batch_ids).drop(BATCH_COLUMN)


class HistoryTable:
    """A table of consecutive batches starting at 0, partitioned by one column.

    Tiered compaction merges every ``fan_in`` runs at one level into a single run at the next.
    Reading the full history therefore opens a logarithmic number of runs, with no full listing.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: dict[str, DataType],
        by: str,
        fan_in: int = 8,
    ):
        self._spark = spark
        self._path = path
        self._columns = columns
        self._by, self._fan_in = by, fan_in

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append the next batch and compact any runs it completes. Replays are idempotent."""
        level, run_id = 0, batch_id
        while True:
            self._level(level).append(df.hint("rebalance", self._by), run_id)
            if (run_id + 1) % self._fan_in:
                return
            df = self._level(level).read(range(run_id + 1 - self._fan_in, run_id + 1))
            level, run_id = level + 1, run_id // self._fan_in

    def batch(self, batch_id: int) -> DataFrame:
        """Read a single batch."""
        return self._level(0).read([batch_id])

    def before(self, batch_id: int) -> DataFrame:
        """Read all batches before ``batch_id``."""
        dfs = []
        while batch_id or not dfs:
            dfs.append(
                self._level(len(dfs)).read(
                    range(batch_id - batch_id % self._fan_in, batch_id)
                )
            )
            batch_id //= self._fan_in
        return union_by_name(dfs)

    def _level(self, level: int) -> BatchTable:
        return BatchTable(
            self._spark, f"{self._path}/level_{level}", self._columns, [self._by]
        )


class KeyedTable:
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Reads return the latest row per key. Once ``compact_after`` change batches have accumulated,
    they are compacted into a new snapshot to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: dict[str, DataType],
        key: Sequence[str],
        compact_after: int = 20,
    ):
        self._snapshots = BatchTable(spark, f"{path}/snapshots", columns)
        self._changes = BatchTable(spark, f"{path}/changes", columns)
        self._key = key
        self._compact_after = compact_after

    def next_batch(self) -> int:
        """Return the batch id for the next upsert, starting at 1 for a new table."""
        return self._changes.next_batch()

    def upsert(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert one row per key. Batch ids must increase; committed batches are skipped."""
        self._changes.append(updates_df, batch_id)
        _, pending_ids = self._current()
        if len(pending_ids) >= self._compact_after:
            self._snapshots.append(self.read(), max(pending_ids))

    def read(self) -> DataFrame:
        """Return the latest row per key. Later upserts do not change the result."""
        snapshot_ids, pending_ids = self._current()
        df = self._changes.read_batches(pending_ids)
        if snapshot_ids:
            df = df.unionByName(self._snapshots.read_batches(snapshot_ids))
        if len(snapshot_ids) + len(pending_ids) > 1:
            df = dedupe_last(df, self._key, BATCH_COLUMN)
        return df.select(*self._changes.columns)

    def _current(self) -> tuple[list[int], list[int]]:
        """Return the batch ids of the latest snapshot, if any, and of the changes after it."""
        snapshot_ids = sorted(self._snapshots.batches())[-1:]
        return snapshot_ids, [
            n for n in self._changes.batches() if n > max(snapshot_ids, default=-1)
        ]
