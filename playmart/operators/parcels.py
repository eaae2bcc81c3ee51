"""Shuffle large tables of integers and dates in a compressed columnar format.

A row-based shuffle of such data is several times its size on disk. So each task serializes its rows into Parquet
blobs (``parcel``), and Spark groups these by bucket (``lot``): a subset of a table partition that fits in one task.

Functions that run on executors are nested, so that executors don't need this package installed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_LOT = 1_000_000
"""Approximate number of rows that a task holds in memory at once."""


@dataclass(frozen=True)
class PartitionBuckets:
    """Splits a table's partitions into buckets by their row counts, ``sizes``, which never affect the result.

    Rows are assigned to buckets by a hash of their first two columns, which together should be nearly unique.
    """

    sizes: dict[int | None, int]

    @classmethod
    def of(cls, partition_values: DataFrame) -> Self | None:
        """Count rows per partition from a single-column DataFrame. Return ``None`` if too few to be worth encoding."""
        sizes = dict(partition_values.toDF("part").groupBy("part").count().collect())
        return cls(sizes) if sum(sizes.values()) > 2 * ROWS_PER_LOT else None

    def gather(self, df: DataFrame, partition: Column) -> DataFrame:
        """Repartition ``df`` so that each task holds only a few values of ``partition``."""

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for blob in batch["parcel"]:
                    yield from pq.ParquetFile(blob.as_buffer()).read(
                        use_threads=False
                    ).to_batches()

        return self._parcels(df, partition, lambda table: table).mapInArrow(
            deserialize, df.schema.toNullable()
        )

    def add_up(self, df: DataFrame, partition: Column, sum_col: str) -> DataFrame:
        """Sum the bigint column ``sum_col``, grouping by all other columns. Partition the result as in ``gather``."""
        columns = df.columns
        group_by = df.drop(sum_col).columns

        def sum_by_key(table: pa.Table) -> pa.Table:
            summed = table.group_by(group_by, use_threads=False).aggregate(
                [(sum_col, "sum")]
            )
            return summed.rename_columns({f"{sum_col}_sum": sum_col}).select(columns)

        def merge_sums(bucket: pa.Table) -> pa.Table:
            partial_sums = (
                pq.ParquetFile(blob.as_buffer()).read(use_threads=False)
                for blob in bucket["parcel"]
            )
            return sum_by_key(pa.concat_tables(partial_sums))

        return (
            self._parcels(df, partition, sum_by_key)
            .groupBy("lot")
            .applyInArrow(merge_sums, df.schema.toNullable())
        )

    def _parcels(
        self, df: DataFrame, partition: Column, combine: Callable[[pa.Table], pa.Table]
    ) -> DataFrame:
        columns, bucket_size = df.columns, ROWS_PER_LOT
        encoding = {
            "compression": "zstd",
            "use_dictionary": False,
            "column_encoding": "BYTE_STREAM_SPLIT",
        }

        def flush(buffer: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(buffer).combine_chunks()
            table = table.sort_by([(name, "ascending") for name in ("_lot", *columns)])
            buckets = np.unique(
                table["_lot"].to_numpy(), return_index=True, return_counts=True
            )
            for bucket_id, start, size in zip(*buckets, strict=True):
                sink = pa.BufferOutputStream()
                bucket_table = combine(table.slice(start, size).select(columns))
                pq.write_table(
                    bucket_table,
                    sink,
                    write_statistics=False,
                    store_schema=False,
                    **encoding,
                )
                yield pa.record_batch(
                    {"lot": [bucket_id], "parcel": [sink.getvalue().to_pybytes()]}
                )

        def serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            buffer = []
            for batch in batches:
                buffer.append(batch)
                if sum(map(len, buffer)) >= bucket_size:
                    yield from flush(buffer)
                    buffer = []
            if buffer:
                yield from flush(buffer)

        splits = {
            key or 0: ceil(size / bucket_size)
            for key, size in self.sizes.items()
            if size > bucket_size
        } or {0: 1}
        key = F.coalesce(partition, F.lit(0))
        num_buckets = F.coalesce(
            F.try_element_at(
                F.map_from_arrays(F.lit([*splits]), F.lit([*splits.values()])), key
            ),
            F.lit(1),
        )
        bucketed = df.withColumn(
            "_lot",
            F.shiftleft(key.cast("long"), 32)
            + F.pmod(F.xxhash64(*columns[:2]), num_buckets),
        )
        # Without an explicit count, Spark would coalesce partitions by compressed size and give a task too many rows.
        num_partitions = (
            sum(self.sizes.values()) // bucket_size
            + df.sparkSession.sparkContext.defaultParallelism
        )
        return bucketed.mapInArrow(serialize, "lot bigint, parcel binary").repartition(
            num_partitions, "lot"
        )
