"""Group large numbers of small records by key, packing many per row because row overhead exceeds the record size."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playmart.llm.arrays import Batches, changes, lengths_to_offsets, runs

Records = Iterator[np.ndarray]
Producer = Callable[[Batches], Records]

_BUFFER_BYTES = 16 << 20
_MAX_BUCKETS_PER_TASK = 16


def buffer_records(
    chunks: Iterable[np.ndarray], target_bytes: int = _BUFFER_BYTES
) -> Records:
    """Concatenate consecutive record arrays into arrays of about ``target_bytes`` bytes."""
    buffer, buffered_bytes = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes >= target_bytes:
            merged = joined(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
    if buffered_bytes:
        yield joined(buffer)


def joined(chunks: list[np.ndarray]) -> np.ndarray:
    """Concatenate record arrays as raw bytes, which is much faster than copying field by field."""
    return np.concatenate([chunk.view(np.uint8) for chunk in chunks]).view(
        chunks[0].dtype
    )


@dataclass(frozen=True)
class RecordBuckets:
    """Partitions records of one ``dtype`` by an unsigned ``key`` into ``count`` buckets that each fit in memory."""

    dtype: np.dtype
    key: Callable[[np.ndarray], np.ndarray]
    count: int
    tasks: int

    @classmethod
    def at_least(
        cls,
        dtype: np.dtype,
        key: Callable[[np.ndarray], np.ndarray],
        count: int,
        tasks: int,
    ) -> Self:
        """Round the bucket and task counts up so that every task gets the same, bounded number of buckets."""
        tasks = max(tasks, -(-count // _MAX_BUCKETS_PER_TASK))
        return cls(dtype, key, -(-count // tasks) * tasks, tasks)

    def fill(self, df: DataFrame, producer: Producer) -> DataFrame:
        """Pack and shuffle the records ``producer`` generates from ``df``, making each bucket's rows contiguous."""
        packed = df.mapInArrow(
            partial(self._pack, producer), "bucket int, records binary"
        )
        return packed.repartitionById(self.tasks, "bucket").sortWithinPartitions(
            "bucket"
        )

    def each(self, batches: Batches) -> Records:
        """Yield one record array per bucket from a partition of the output of ``fill``."""
        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_pylist(), batch["records"], strict=True)
        )
        for _, bucket_rows in groupby(rows, itemgetter(0)):
            yield joined(
                [
                    np.frombuffer(records.as_buffer(), self.dtype)
                    for _, records in bucket_rows
                ]
            )

    def _pack(self, producer: Producer, batches: Batches) -> Batches:
        for records in buffer_records(producer(batches)):
            buckets = (self.key(records) % self.count).astype(
                np.min_scalar_type(self.count)
            )
            order = np.argsort(buckets, kind="stable")
            starts, sizes = runs(changes(buckets[order]))
            offsets = pa.py_buffer(
                (lengths_to_offsets(sizes) * self.dtype.itemsize).astype(np.int32)
            )
            data = pa.py_buffer(records.take(order).view(np.uint8))
            packed = pa.Array.from_buffers(
                pa.binary(), len(starts), [None, offsets, data]
            )
            yield pa.record_batch(
                {"bucket": buckets[order[starts]].astype(np.int32), "records": packed}
            )
