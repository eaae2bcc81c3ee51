"""Row-block storage and exact arithmetic for integer vectors.

Integer arithmetic keeps results independent of the order in which tasks aggregate values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm import arrays
from playmart.llm.arrays import Batches
from playmart.scratch import materialize

MAX_MODEL_COMPONENTS = 1 << 24
"""Limit on the total components of centroids and codebooks, since they are sent to every executor."""

_COMPONENTS_PER_BLOCK = 1 << 21
_BYTES_PER_TASK = 32 << 20


def quantize_embeddings(embeddings: DataFrame, scale: int) -> DataFrame:
    """Set ``vector`` to ``floor(scale * x)`` for each component of ``embedding``.

    Rows are dropped if their embedding is null or has a null or non-finite component. A finite component that
    overflows a 64-bit integer when scaled fails the job.
    """

    def is_finite(x: Column) -> Column:
        return F.abs(x) < float("inf")

    def quantize(x: Column) -> Column:
        overflows = is_finite(x) & (F.abs(x) >= 2.0**63 / scale)
        return F.when(
            overflows, F.raise_error("a scaled component exceeds 64 bits")
        ).otherwise(F.floor(x * scale))

    components = F.col("embedding").cast("array<double>")
    return embeddings.where(F.forall(components, is_finite)).withColumn(
        "vector", F.transform(components, quantize)
    )


def narrowest_int_dtype(bound: int) -> np.dtype:
    """Return the narrowest dtype for integers of magnitude up to ``bound``, using Python ints beyond 64 bits."""
    return np.min_scalar_type(-bound - 1)


def squared_distances(
    points: np.ndarray, centroids: np.ndarray, bound: int
) -> np.ndarray:
    """Return the exact squared distance from each point to each centroid, given a ``VectorBlocks.distance_bound``."""
    # Doubles multiply much faster and represent every integer below 2**53 exactly.
    points, centroids = (
        matrix.astype(np.float64 if bound < 2**53 else narrowest_int_dtype(bound))
        for matrix in (points, centroids)
    )
    distances = points @ (-2 * centroids.T)
    distances += (points * points).sum(axis=1, keepdims=True)
    distances += (centroids * centroids).sum(axis=1)
    return distances.astype(narrowest_int_dtype(bound))


@dataclass(frozen=True)
class VectorBlocks:
    """Materialized vectors, stored as one matrix per block of rows and zero-padded to a common ``width``.

    Attributes:
        rows: The number of vectors.
        longest: The maximum vector length.
        width: The maximum length, rounded up so that vectors split into equal subvectors.
        largest: The maximum absolute value of a component, at least 1.
    """

    rows: int
    longest: int
    width: int
    largest: int
    _vectors: DataFrame
    _blocks: DataFrame

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        passthrough_cols: Sequence[str],
        num_subvectors: int,
        block_rows: int,
    ) -> "VectorBlocks":
        """Materialize ``vector`` and ``passthrough_cols``, skipping rows whose vector is null or contains a null."""
        valid_vectors = vectors.where("forall(vector, x -> x IS NOT NULL)")
        rows = valid_vectors.select(
            F.struct(*passthrough_cols).alias("kept"),
            F.col("vector").cast("array<long>"),
        )
        stat_exprs = (
            "count(*)",
            "max(size(vector))",
            "min(array_min(vector))",
            "max(array_max(vector))",
        )
        count, max_length, min_value, max_value = (
            value or 0 for value in rows.selectExpr(*stat_exprs).first()
        )
        width = max(1, -(-max_length // num_subvectors)) * num_subvectors
        max_magnitude = max(1, -min_value, max_value)
        pack = partial(
            _pack,
            max(1, min(block_rows, _COMPONENTS_PER_BLOCK // width)),
            width,
            narrowest_int_dtype(max_magnitude),
        )
        blocks = rows.mapInArrow(
            pack,
            rows.selectExpr(
                "array(kept) AS kept", "X'' AS components"
            ).schema.toNullable(),
        )
        blocks_with_ids = materialize(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )
        return cls(
            count, max_length, width, max_magnitude, valid_vectors, blocks_with_ids
        )

    @property
    def distance_bound(self) -> int:
        """An upper bound on the squared distance between vectors or their means."""
        return self.width * (2 * self.largest) ** 2

    @property
    def sum_type(self) -> np.dtype:
        """A dtype wide enough for any count or sum of the vectors."""
        return narrowest_int_dtype(self.rows * self.largest)

    @property
    def partitions(self) -> int:
        """The number of partitions needed to fit the vectors in task memory, and at least the default parallelism."""
        total_bytes = (
            self.rows * self.width * narrowest_int_dtype(self.largest).itemsize
        )
        return max(
            -(-total_bytes // _BYTES_PER_TASK),
            self._blocks.sparkSession.sparkContext.defaultParallelism,
        )

    def first(self, count: int, order_by: Column) -> np.ndarray:
        """Return up to the first ``count`` vectors by ``order_by``. Nulls sort last, and ties are broken by vector."""
        if count * self.width > MAX_MODEL_COMPONENTS:
            raise ValueError(
                f"{count} vectors of {self.width} components are too many to send to every executor"
            )
        rows = (
            self._vectors.orderBy(order_by.asc_nulls_last(), "vector")
            .limit(count)
            .select("vector")
            .collect()
        )
        padded = [vector + [0] * (self.width - len(vector)) for (vector,) in rows]
        return np.array(padded, narrowest_int_dtype(self.largest)).reshape(
            -1, self.width
        )

    def matrices(self) -> RDD[tuple[int, np.ndarray]]:
        """Return each block's ID and matrix of vectors."""
        unpack = partial(_unpack_vectors, self.width, narrowest_int_dtype(self.largest))
        return self._blocks.select("block", "components").rdd.mapValues(unpack)

    def per_row(self, results: RDD[tuple], **columns: str) -> DataFrame:
        """Explode per-block results into one row per vector, with its passthrough columns.

        Each result is a block ID followed by one list for each of ``columns``.
        """
        schema = ", ".join(
            [
                "block long",
                *(f"{name} array<{data_type}>" for name, data_type in columns.items()),
            ]
        )
        results_df = self._blocks.sparkSession.createDataFrame(
            results, schema, verifySchema=False
        )
        joined = self._blocks.select("block", "kept").join(results_df, "block")
        return joined.select(F.inline(F.arrays_zip("kept", *columns))).select(
            "kept.*", *columns
        )


def _pack(block_rows: int, width: int, kind: np.dtype, batches: Batches) -> Batches:
    for block in _rebatch(batches, block_rows):
        matrix = np.zeros((len(block), width), kind)
        lengths = np.diff(arrays.list_offsets(block["vector"]))
        matrix[np.arange(width) < lengths[:, None]] = (
            block["vector"].flatten().to_numpy()
        )
        passthrough = arrays.list_array(block["kept"], np.array([0, len(block)]))
        yield pa.record_batch({"kept": passthrough, "components": [matrix.tobytes()]})


def _unpack_vectors(width: int, kind: np.dtype, components: bytes) -> np.ndarray:
    return np.frombuffer(components, kind).reshape(-1, width)


def _rebatch(batches: Batches, batch_size: int) -> Batches:
    buffer, remaining = [], batch_size
    for batch in batches:
        while len(batch) >= remaining:
            yield pa.concat_batches([*buffer, batch[:remaining]])
            buffer = []
            batch = batch[remaining:]
            remaining = batch_size
        buffer.append(batch)
        remaining -= len(batch)
    if remaining < batch_size:
        yield pa.concat_batches(buffer)
