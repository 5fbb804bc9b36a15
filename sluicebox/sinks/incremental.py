"""Incrementally loaded tables that can recover from an interruption at any point.

Each table writes data first and commits it afterwards, and readers see only committed data. An
interrupted write is therefore invisible and is retried on the next run.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sluicebox import storage
from sluicebox.functions.base import named
from sluicebox.functions.dates import ISO_DATE
from sluicebox.operators.bloom import split_by_keys
from sluicebox.sources.files import CsvFormat

log = logging.getLogger(__name__)

# Exceptions raised by a Spark action when its job fails.
JOB_ERRORS = (PySparkException, Py4JJavaError)
# Compact only once the accumulated changes reach this fraction of the snapshot size.
COMPACTION_THRESHOLD = 0.1
# Stop bisecting after this many failed writes, as the failure is not limited to a few partitions.
MAX_FAILED_WRITES = 24


@dataclass(frozen=True)
class BatchTable:
    """An append-only Parquet table with one directory per batch ID."""

    spark: SparkSession
    path: str

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        folders = storage.list_committed_dirs(self.spark, self.path)
        return sorted(int(folder.removeprefix("_batch=")) for folder in folders)

    def append(
        self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        """Write a batch unless it is already committed."""
        if not storage.exists(self.spark, f"{self._folder(batch_id)}/_SUCCESS"):
            writer = df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            )
            writer.parquet(
                self._folder(batch_id), mode="overwrite", partitionBy=list(partition_by)
            )

    def read(
        self, schema: StructType | None = None, batch_ids: Sequence[int] | None = None
    ) -> DataFrame:
        """Read the given batches or all committed ones, merging schemas if ``schema`` is unset."""
        batch_ids = self.batches() if batch_ids is None else batch_ids
        if not batch_ids:
            return self.spark.createDataFrame([], schema or StructType())
        reader = self.spark.read.option("basePath", self.path)
        reader = (
            reader.schema(schema) if schema else reader.option("mergeSchema", "true")
        )
        return reader.parquet(*map(self._folder, batch_ids)).drop("_batch")

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total size of the given batches in bytes."""
        return sum(
            storage.get_directory_size(self.spark, self._folder(batch_id))
            for batch_id in batch_ids
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/_batch={batch_id}"


class MergedTable:
    """A keyed merge-on-read table maintained through incremental upserts.

    ``merge`` reduces rows to one per value of ``keys``, and must give the same result regardless of
    how the rows were batched (e.g. latest version or sum). Each increment is reduced and stored
    separately. Reads merge only the changed keys; the rest of the snapshot is not shuffled.
    Every ``compact_after`` increments, the changes are compacted into a new snapshot if they have
    reached COMPACTION_THRESHOLD of the current snapshot's size, which bounds write amplification.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        compact_after: int = 16,
    ):
        self._changes = BatchTable(spark, f"{path}/changes")
        self._snapshots = BatchTable(spark, f"{path}/snapshots")
        self._schema = schema
        self._keys = list(keys)
        self._merge = merge
        self._compact_after = compact_after

    def progress(self) -> int | None:
        """Return the last committed batch ID, or None if there is none."""
        return max(self._changes.batches() + self._snapshots.batches(), default=None)

    def upsert(self, increment: DataFrame, batch_id: int) -> None:
        """Upsert an increment, skipping it if ``batch_id`` is at or below the last committed ID."""
        last_batch_id = self.progress()
        if last_batch_id is not None and batch_id <= last_batch_id:
            return
        self._changes.append(self._merge(increment), batch_id)
        snapshot_ids, change_ids = self._parts()
        compaction_due = len(change_ids) % self._compact_after == 0
        if compaction_due and self._changes.size(
            change_ids
        ) >= COMPACTION_THRESHOLD * self._snapshots.size(snapshot_ids):
            self._snapshots.append(self.read(), batch_id)

    def read(self) -> DataFrame:
        """Return the latest snapshot merged with any subsequent changes."""
        snapshot_ids, change_ids = self._parts()
        if not change_ids:
            return self._snapshots.read(self._schema, snapshot_ids)
        updates = self._changes.read(self._schema, change_ids)
        if not snapshot_ids:
            return self._merge(updates) if len(change_ids) > 1 else updates
        snapshot = self._snapshots.read(self._schema, snapshot_ids)
        changed, unchanged = split_by_keys(
            snapshot, self._keys, updates.select(self._keys)
        )
        return unchanged.unionByName(self._merge(updates.unionByName(changed)))

    def _parts(self) -> tuple[list[int], list[int]]:
        snapshot_ids = self._snapshots.batches()[-1:]
        return snapshot_ids, [
            n
            for n in self._changes.batches()
            if not snapshot_ids or n > snapshot_ids[0]
        ]


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by day, in which completed partitions are never rewritten.

    Completed days are tracked in a ledger alongside the data, so an empty day can be marked
    complete while a partially written one is not.
    """

    spark: SparkSession
    path: str
    day_column: str
    csv: CsvFormat | None = None

    def done_days(self) -> set[date]:
        """Return the days that were fully loaded."""
        return set(
            map(date.fromisoformat, re.findall(ISO_DATE, "\n".join(self._ledger())))
        )

    def runs(self) -> int:
        """Return the number of runs recorded in the ledger."""
        return len(self._ledger())

    def pending(self, days: Iterable[date]) -> list[date]:
        """Return the dates in ``days`` that are not yet complete, in ascending order."""
        return sorted(set(days) - self.done_days())

    def load(
        self, rows: DataFrame, days: Iterable[date], rebalance: bool = True
    ) -> list[date]:
        """Load the pending dates in ``days`` and return those that failed.

        ``rebalance`` is passed to :func:`replace_partitions`.
        """
        pending_days = self.pending(days)
        if not pending_days:
            return []
        pending_df = rows.filter(self._is_one_of(pending_days))
        failed = replace_partitions(
            pending_df, self.path, self.day_column, self.csv, rebalance
        )
        entry = "\n".join(day.isoformat() for day in pending_days if day not in failed)
        storage.write_text(
            self.spark, f"{self.path}/_ledger/run-{self.runs() + 1}", entry
        )
        return failed

    def read(self, schema: StructType) -> DataFrame:
        """Read the rows of all completed days."""
        completed_days = self.done_days()
        if not completed_days:
            return self.spark.createDataFrame([], schema)
        options = self.csv.read_options() if self.csv else {}
        df = self.spark.read.load(
            self.path, "csv" if self.csv else "parquet", schema, **options
        )
        return df.filter(self._is_one_of(completed_days)).select(*schema.names)

    def _ledger(self) -> list[str]:
        return storage.read_text_files(self.spark, f"{self.path}/_ledger/run-*")

    def _is_one_of(self, days: Iterable[date]) -> Column:
        return named(self.day_column).isin([day.isoformat() for day in days])


def replace_partitions(
    df: DataFrame,
    path: str,
    column: str,
    csv: CsvFormat | None = None,
    rebalance: bool = True,
) -> list:
    """Overwrite the partitions present in ``df`` and return the partition values that failed.

    All partitions are written in one job. On failure, they are bisected and retried to isolate the
    failing ones, so one bad day or tenant does not block the others. If the target is unwritable or
    MAX_FAILED_WRITES is reached, all unwritten partitions are reported as failed.

    Disable ``rebalance`` to avoid a shuffle when rows are already clustered by partition.
    """

    def try_write(rows: DataFrame) -> bool:
        options = (csv.write_options() if csv else {}) | {
            "partitionOverwriteMode": "dynamic"
        }
        # Rebalancing limits the files per partition while letting Spark split large partitions.
        writer = (rows.hint("rebalance", column) if rebalance else rows).write
        try:
            writer.save(
                path, "csv" if csv else "parquet", "overwrite", column, **options
            )
        except JOB_ERRORS:
            log.exception("could not write to %s", path)
            return False
        return True

    if try_write(df):
        return []
    partition_values = sorted(row[0] for row in df.select(column).distinct().collect())
    if not try_write(df.limit(0)):
        return partition_values

    failed = []
    retry_queue = [partition_values]
    failure_budget = MAX_FAILED_WRITES
    while retry_queue:
        group = retry_queue.pop(0)
        if len(group) <= 1 or failure_budget <= 0:
            failed += group
            continue
        for half in (group[: len(group) // 2], group[len(group) // 2 :]):
            if not try_write(df.filter(F.col(column).isin(half))):
                retry_queue.append(half)
                failure_budget -= 1
    return sorted(failed)
