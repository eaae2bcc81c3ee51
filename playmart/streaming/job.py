"""Base class for streaming jobs that read Parquet files and apply each batch to stored tables exactly once.

Late events must not be dropped, and some arrive months late. That rules out watermarks, and without them
Spark's state store would grow unbounded on the executors. Jobs therefore keep their state in stored
tables, partitioned by day, month or key bucket. Each batch reads only the affected days or buckets, appends
to or rewrites those partitions, and commits them together with its batch ID and the ID of the checkpoint that
assigned it.
"""

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.errors import InputRefused
from playmart.files import Folder
from playmart.operators.relational import union_all
from playmart.scratch import ScratchScope
from playmart.sources.extracts import open_tables
from playmart.sources.store import Transaction, Snapshot, TableStore
from playmart.sources.table import Table, Tables

MAX_WRITES = 24
"""Compaction threshold: a partition is compacted once it consists of more than this many writes."""


class StreamJob(ABC):
    """Incrementally updates the tables under ``root`` from files that arrive in ``<landing_dir>/<input>/``.

    ``source`` provides the initial state and the lookup tables. The stream's checkpoint is also stored under
    ``root``, since it is only valid together with these tables.
    """

    NAME: ClassVar[str]
    INPUTS: ClassVar[tuple[Table, ...]]

    def __init__(self, spark: SparkSession, source: str | Tables, root: str) -> None:
        self.spark = spark
        self.store = TableStore(spark, root)
        self._source = source
        self._checkpoint = f"{self.store.root}/_streams/{self.NAME}"
        self._id_mark = f"{self.NAME}.checkpoint"

    def start(
        self,
        landing_dir: str,
        trigger_interval: str | None = None,
        max_files_per_batch: int | None = None,
    ) -> StreamingQuery:
        """Start or resume the stream.

        With a ``trigger_interval`` such as '1 minute', it runs until stopped. Otherwise it processes all
        available files and terminates.

        Raises:
            InputRefused: The checkpoint doesn't match the one the stored tables were written with.
        """
        marks = self.store.snapshot().marks
        self._check_checkpoint(marks)
        if self.NAME not in marks:
            with ScratchScope(), self.store.change() as txn:
                self._prepare(txn, open_tables(self.spark, self._source))
                txn.marks[self.NAME] = -1
        options = (
            {"maxFilesPerTrigger": max_files_per_batch} if max_files_per_batch else {}
        )
        events = union_all(
            self.spark.readStream.schema(table.ddl)
            .options(**options)
            .parquet(f"{landing_dir}/{table.name}")
            for table in self.INPUTS
        )
        writer = events.writeStream.foreachBatch(self.apply_batch)
        writer = (
            writer.trigger(processingTime=trigger_interval)
            if trigger_interval
            else writer.trigger(availableNow=True)
        )
        return writer.option("checkpointLocation", self._checkpoint).start()

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently. A batch that Spark replays on restart is skipped if already committed."""
        with ScratchScope(), self.store.change() as txn:
            if txn.marks[self.NAME] != batch_id:
                self._apply(txn, batch, open_tables(self.spark, self._source))
                for name in txn:
                    txn.compact(name, MAX_WRITES)
                txn.marks |= {self.NAME: batch_id, self._id_mark: self._checkpoint_id()}

    def accept_new_checkpoint(self) -> None:
        """Allow the stream to restart after its checkpoint was lost. Reprocessed events are not double-counted."""
        with self.store.change() as txn:
            if txn.marks.pop(self._id_mark, None):
                txn.marks[self.NAME] = -1

    def result(self) -> DataFrame:
        """Return the job's output as of the last committed batch."""
        return self._result(self.store.snapshot())

    @abstractmethod
    def _prepare(self, txn: Transaction, source: Tables) -> None:
        """Write the initial state, before any events are processed."""

    @abstractmethod
    def _apply(self, txn: Transaction, batch: DataFrame, source: Tables) -> None:
        """Write one micro-batch's changes. With multiple inputs, each row has nulls in the other inputs' columns."""

    def _checkpoint_id(self) -> str:
        checkpoint = Folder(self.spark, self._checkpoint)
        return (
            json.loads(checkpoint.read_text("metadata"))["id"]
            if checkpoint.has("metadata")
            else ""
        )

    def _check_checkpoint(self, marks: Mapping[str, int | str]) -> None:
        """Reject a different or stale checkpoint, which would assign an already committed batch ID to new events."""
        if not (expected_id := marks.get(self._id_mark)):
            return
        has_last_batch = Folder(self.spark, f"{self._checkpoint}/offsets").has(
            str(marks[self.NAME])
        )
        if expected_id != self._checkpoint_id() or not has_last_batch:
            raise InputRefused(
                f"{self._checkpoint} does not match the stored tables; restore it or accept a new one"
            )

    def _result(self, snapshot: Snapshot) -> DataFrame:
        return snapshot[self.NAME]
