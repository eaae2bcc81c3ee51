"""Lloyd's k-means, sharded by dimension.

Vectors are split into *tiles*, each covering one block of rows and one *shard* of the dimensions. Tiles are written
once, partitioned by shard and bucketed by block, and never shuffled again. Each iteration computes partial distances
from every tile's rows to its shard's slice of the centroids, then sums them per block. The resulting cluster
assignments are joined back to the tiles to compute each shard's new centroid slice.
"""

from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.files import Folder
from playmart.llm import arrays
from playmart.llm.arrays import Batches
from playmart.llm.vectors import VectorBlocks, narrowest_int_dtype, squared_distances
from playmart.operators.relational import union_all
from playmart.scratch import ScratchScope, new_scratch_path
from playmart.sources.external import passing_name

NumberedBlock = tuple[int, np.ndarray]
Tile = tuple[int, int, bytes]

_TOTALS_SCHEMA = "shard long, cluster long, column long, n long, total decimal(38)"


@dataclass(frozen=True)
class ClusteringResult:
    """Final ``centroids`` indexed by cluster id, and ``members``: each ``vec_id``, its ``cluster`` and squared ``distance``."""

    centroids: list[list[int]]
    members: DataFrame


def cluster_vectors(
    vectors: DataFrame,
    k: int,
    rounds: int,
    seed: int = 0,
    shards: int = 4,
    distances_per_block: int = 1 << 17,
) -> ClusteringResult:
    """Group the rows of ``vectors`` (``vec_id`` and an integer ``vector``) into ``k`` clusters.

    Centroids are initialized to the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``. Each round assigns
    every vector to its nearest centroid, breaking ties by lowest cluster id, and updates each centroid to the mean
    of its vectors, rounded down. Empty clusters keep their centroid. Vectors are reassigned after the last round.
    Results are exact and independent of ``shards`` and ``distances_per_block``. Overflow fails the job only if
    a final distance exceeds 64 bits.

    Rows whose vector is null or contains a null are skipped. Shorter vectors, including empty ones, are
    zero-padded. Duplicate rows count separately, rows with a null id are chosen last as initial centroids, and
    other columns are ignored. With fewer than ``k`` vectors there is one centroid per vector, so empty input has none.
    """
    if k < 1 or shards < 1 or rounds < 0:
        raise ValueError("k and shards must be positive, and rounds not negative")
    spark = vectors.sparkSession
    with ScratchScope() as scope, passing_name(spark) as table_name:
        blocks = VectorBlocks.of(vectors, ["vec_id"], shards, distances_per_block // k)
        initial_centroids = blocks.first(
            k, F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
        )
        centroids = _Centroids(
            np.stack(np.hsplit(initial_centroids, shards)),
            blocks.distance_bound,
            blocks.sum_type,
        )
        scope.written.append(Folder(spark, path := new_scratch_path(spark, "tiles")))
        tiles = _Tiles.write(
            spark,
            blocks.matrices().flatMap(centroids.cut),
            shards,
            blocks.partitions,
            table_name,
            path,
        )
        for _ in range(rounds):
            prev_centroids, distances = centroids, tiles.distances(centroids)
            centroids = prev_centroids.moved_to(
                tiles.means(prev_centroids, distances).toArrow()
            )
            distances.cleanShuffleDependencies()
            if np.array_equal(prev_centroids.slices, centroids.slices):
                break
        members_df = scope.keep(
            blocks.per_row(
                tiles.distances(centroids).map(_find_nearest_centroids),
                cluster="int",
                distance="long",
            )
        )
    return ClusteringResult(
        np.hstack(centroids.slices)[:, : blocks.longest].tolist(), members_df
    )


@dataclass(frozen=True)
class _Centroids:
    """Per-shard centroid ``slices`` and the executor-side operations that use them."""

    slices: np.ndarray
    distance_bound: int
    sum_type: np.dtype

    def cut(self, block: NumberedBlock) -> list[Tile]:
        """Split a block into tiles, each tagged with its shard and block id."""
        block_id, matrix = block
        return [
            (shard, block_id, tile.tobytes())
            for shard, tile in enumerate(np.hsplit(matrix, len(self.slices)))
        ]

    def partial_distances(self, tile: Tile) -> NumberedBlock:
        """Return a tile's block id and the squared distances from its rows to its shard's centroid slice."""
        shard, block_id, components = tile
        return block_id, squared_distances(
            self._matrix(components), self.slices[shard], self.distance_bound
        )

    def clusters(self, distances: np.ndarray) -> bytes:
        """Return the id of each row's nearest centroid, packed as bytes."""
        return distances.argmin(axis=1).astype(self._cluster_type).tobytes()

    def totals(self, assigned_tiles: Batches) -> Batches:
        """Compute partial counts and sums of tile rows per shard, cluster and column."""
        _, k, width = self.slices.shape
        counts = np.zeros((len(self.slices), k), np.int64)
        sums = np.zeros(self.slices.shape, self.sum_type)
        for tile in (row for batch in assigned_tiles for row in batch.to_pylist()):
            clusters = np.frombuffer(tile["clusters"], self._cluster_type)
            order = np.argsort(clusters, kind="stable")
            run_starts, run_lengths = arrays.runs(arrays.changes(clusters[order]))
            group_index = (tile["shard"], clusters[order[run_starts]])
            counts[group_index] += run_lengths
            sums[group_index] += np.add.reduceat(
                self._matrix(tile["components"])[order].astype(self.sum_type),
                run_starts,
            )
        shard, cluster, column = np.nonzero(counts[:, :, None].repeat(width, axis=2))
        total = pa.array(sums[shard, cluster, column].tolist(), pa.decimal128(38))
        key_columns = {"shard": shard, "cluster": cluster, "column": column}
        yield pa.record_batch(
            key_columns | {"n": counts[shard, cluster], "total": total}
        )

    def moved_to(self, means: pa.Table) -> "_Centroids":
        """Return a copy updated with the ``mean`` of each ``shard``, ``cluster`` and ``column`` in ``means``."""
        slices = self.slices.copy()
        slices[
            tuple(means[name].to_numpy() for name in ("shard", "cluster", "column"))
        ] = means["mean"].to_numpy()
        return replace(self, slices=slices)

    @property
    def _cluster_type(self) -> np.dtype:
        return narrowest_int_dtype(self.slices.shape[1])

    def _matrix(self, components: bytes) -> np.ndarray:
        return np.frombuffer(components, self.slices.dtype).reshape(
            -1, self.slices.shape[2]
        )


@dataclass(frozen=True)
class _Tiles:
    """Materialized tiles: ``shards`` has one DataFrame per shard, and ``all`` is their union. No task spans two shards."""

    shards: list[DataFrame]
    all: RDD[Tile]
    partitions: int

    @classmethod
    def write(
        cls,
        spark: SparkSession,
        tiles: RDD[Tile],
        shards: int,
        num_partitions: int,
        table_name: str,
        path: str,
    ) -> Self:
        """Write ``tiles`` to the external table ``table_name``, in about ``num_partitions`` files."""
        num_buckets = -(-num_partitions // shards)
        tiles_df = spark.createDataFrame(
            tiles, "shard int, block long, components binary", verifySchema=False
        )
        writer = (
            tiles_df.repartition(num_buckets, "block")
            .write.partitionBy("shard")
            .bucketBy(num_buckets, "block")
        )
        writer.saveAsTable(table_name, "parquet", path=path)
        shard_dfs = [
            spark.table(table_name)
            .where(F.col("shard") == shard)
            .select(*tiles_df.columns)
            for shard in range(shards)
        ]
        return cls(shard_dfs, union_all(shard_dfs).rdd, num_partitions)

    def distances(self, centroids: _Centroids) -> RDD[NumberedBlock]:
        """Return the squared distance from every row to every centroid, keyed by block id."""
        return self.all.map(centroids.partial_distances).reduceByKey(
            np.add, self.partitions
        )

    def means(self, centroids: _Centroids, distances: RDD[NumberedBlock]) -> DataFrame:
        """Assign rows to clusters and return the floored ``mean`` per ``shard``, non-empty ``cluster`` and ``column``."""
        spark = self.shards[0].sparkSession
        assignments = distances.mapValues(centroids.clusters)
        assignments_df = spark.createDataFrame(
            assignments, "block long, clusters binary", verifySchema=False
        )
        joined_df = union_all(
            shard_df.join(assignments_df.hint("shuffle_hash"), "block").drop("block")
            for shard_df in self.shards
        )
        totals_df = joined_df.mapInArrow(centroids.totals, _TOTALS_SCHEMA)
        mean = F.expr("(sum(total) - pmod(sum(total), sum(n))) div sum(n) AS mean")
        return totals_df.groupBy("shard", "cluster", "column").agg(mean)


def _find_nearest_centroids(block: NumberedBlock) -> tuple[int, list[int], list[int]]:
    block_id, distances = block
    return (
        block_id,
        distances.argmin(axis=1).tolist(),
        distances.min(axis=1).astype(np.int64).tolist(),
    )
