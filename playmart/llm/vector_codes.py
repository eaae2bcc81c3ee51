"""Product quantization (Jégou, Douze and Schmid, 2011), trained with Lloyd's algorithm on partitioned subvectors.

Each vector is split into subvectors, and each *position* has a codebook of centroids. Subvectors are partitioned by
*cluster key*: their position, their nearest centroid, and a salt, which is the vector's block ID. Salting limits
skew, as a key never has more members than a block has rows. Centroids are updated from per-key sums. Only the
subvectors whose nearest centroid changed are then shuffled, and all others stay in their partition.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from operator import add, itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.files import Folder
from playmart.llm import arrays
from playmart.llm.frames import nested_literal
from playmart.llm.vectors import VectorBlocks, squared_distances
from playmart.scratch import ScratchScope, get_shared_dir

MAX_CODEBOOK_SIZE = 256
MAX_SALT_ROWS = 1 << 16

ClusterKey = tuple[int, int, int]
ClusterBlock = tuple[ClusterKey, bytes]
Assignments = tuple[int, np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QuantizationResult:
    """The ``codebooks``, indexed by position and centroid, and the ``codes`` of the vectors.

    ``codes`` has the passthrough columns, ``code`` with one byte per position, and ``error``: the squared distance
    between the vector and its reconstruction.
    """

    codebooks: list[list[list[int]]]
    codes: DataFrame

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its ``code``."""

        def lookup_centroid(codebook: Column, position: Column) -> Column:
            return codebook[
                F.conv(F.hex(F.substring(code, position + 1, 1)), 16, 10).cast("int")
            ]

        return F.flatten(
            F.transform(
                nested_literal(self.codebooks, "array<array<array<long>>>"),
                lookup_centroid,
            )
        )


def compress_vectors(
    vectors: DataFrame,
    parts: int,
    entries: int,
    rounds: int,
    keep: Sequence[str] = ("vec_id",),
    salt_rows: int = MAX_SALT_ROWS,
) -> QuantizationResult:
    """Train codebooks on all rows of ``vectors`` (``vec_id`` and an integer ``vector``) and encode the vectors.

    The codebooks are initialized from the ``entries`` vectors with the smallest IDs, each split into ``parts`` equal
    contiguous subvectors. Each round assigns every subvector to its nearest centroid (the lowest index on a tie) and
    updates each centroid to the mean of its subvectors, rounded down. Centroids of empty clusters are unchanged.
    A final assignment follows the last round. All arithmetic is exact, regardless of how many rows share a salt.
    The job fails only if a reconstruction error overflows 64 bits.

    Rows whose vector is null or contains a null are skipped. Vectors, including empty ones, are zero-padded to the
    maximum length and then to a multiple of ``parts``. Duplicate rows each count, null IDs sort last, and columns
    other than ``keep`` are ignored. With fewer than ``entries`` vectors, each codebook has one centroid per vector,
    so empty input yields none.
    """
    if (
        parts < 1
        or rounds < 0
        or not 0 < entries <= MAX_CODEBOOK_SIZE
        or not 0 < salt_rows <= MAX_SALT_ROWS
    ):
        raise ValueError(
            f"need parts, 1 to {MAX_CODEBOOK_SIZE} entries, 1 to {MAX_SALT_ROWS} salt_rows, and rounds from 0"
        )
    spark = vectors.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    with ScratchScope() as scope:
        blocks = VectorBlocks.of(vectors, keep, parts, salt_rows)
        initial_centroids = np.stack(
            np.hsplit(blocks.first(entries, F.col("vec_id")), parts)
        )
        codebooks = _Codebooks.of(initial_centroids, blocks)
        cluster_blocks = (
            blocks.matrices().flatMap(codebooks.deal).partitionBy(blocks.partitions)
        )
        if rounds:
            codebooks = codebooks.moved(cluster_blocks)
        last_checkpoint = None
        for _ in range(1, rounds):
            reassigned = cluster_blocks.map(
                codebooks.sort_out, preservesPartitioning=True
            )
            reassigned.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
            cluster_blocks = merge_reassigned_vectors(reassigned)
            codebooks = codebooks.moved(cluster_blocks)
            reassigned.unpersist()
            if last_checkpoint:
                last_checkpoint.remove()
            scope.written.append(
                last_checkpoint := Folder(spark, reassigned.getCheckpointFile())
            )
        assignments = cluster_blocks.map(codebooks.choose).groupByKey(blocks.partitions)
        codes = blocks.per_row(
            assignments.map(codebooks.assemble), code="binary", error="long"
        )
        return QuantizationResult(codebooks.entries.tolist(), scope.keep(codes))


def merge_reassigned_vectors(
    reassigned: RDD[tuple[ClusterKey, tuple[bytes, list[ClusterBlock]]]],
) -> RDD[ClusterBlock]:
    """Merge each key's unchanged and incoming members. They are co-partitioned, so only the latter are shuffled."""
    num_partitions = reassigned.getNumPartitions()
    unchanged = reassigned.mapValues(itemgetter(0)).filter(itemgetter(1))
    incoming = reassigned.values().flatMap(itemgetter(1)).partitionBy(num_partitions)
    return unchanged.union(incoming).reduceByKey(add, num_partitions)


@dataclass(frozen=True)
class _Codebooks:
    """The centroids (``entries``) by position. Cluster members are serialized as records of dtype ``member``."""

    entries: np.ndarray
    member: np.dtype
    distance_bound: int
    sum_type: np.dtype

    @staticmethod
    def of(entries: np.ndarray, blocks: "VectorBlocks") -> "_Codebooks":
        """Initialize codebooks for the vectors in ``blocks``, with ``entries`` as the centroids."""
        member_dtype = np.dtype(
            [("row", np.uint16), ("part", entries.dtype, entries.shape[2:])]
        )
        return _Codebooks(entries, member_dtype, blocks.distance_bound, blocks.sum_type)

    def deal(self, block: tuple[int, np.ndarray]) -> Iterator[ClusterBlock]:
        """Split a block's vectors into subvectors and assign each to its initial cluster."""
        salt, matrix = block
        members = np.empty(len(matrix), self.member)
        members["row"] = np.arange(len(matrix))
        for position, subvectors in enumerate(np.hsplit(matrix, len(self.entries))):
            members["part"] = subvectors
            yield from self._by_owner(position, salt, members).items()

    def sort_out(
        self, cluster_block: ClusterBlock
    ) -> tuple[ClusterKey, tuple[bytes, list[ClusterBlock]]]:
        """Split a cluster block into unchanged members and reassigned members grouped by their new key."""
        key, members = cluster_block
        position, _, salt = key
        groups = self._by_owner(position, salt, np.frombuffer(members, self.member))
        return key, (groups.pop(key, b""), list(groups.items()))

    def moved(self, cluster_blocks: RDD[ClusterBlock]) -> "_Codebooks":
        """Return codebooks with each non-empty cluster's centroid updated to its mean across all salts."""
        totals = cluster_blocks.map(self._totals).reduceByKey(np.add, len(self.entries))
        centroids = self.entries.copy()
        for index, mean in totals.mapValues(
            lambda total: total[1:] // total[0]
        ).collect():
            centroids[index] = mean
        return replace(self, entries=centroids)

    def choose(self, cluster_block: ClusterBlock) -> tuple[int, Assignments]:
        """Return the position and the members' row indices, nearest centroids and distances, keyed by salt."""
        (position, _, salt), packed = cluster_block
        members = np.frombuffer(packed, self.member)
        distances = self._distances(position, members)
        return salt, (
            position,
            members["row"],
            distances.argmin(axis=1).astype(np.uint8),
            distances.min(axis=1),
        )

    def assemble(
        self, block: tuple[int, Iterable[Assignments]]
    ) -> tuple[int, list[bytes], list[int]]:
        """Return the block ID with the code and reconstruction error of each row."""
        salt, assignments = block[0], list(block[1])
        shape = (
            sum(len(rows) for _, rows, *_ in assignments) // len(self.entries),
            len(self.entries),
        )
        codes = np.empty(shape, np.uint8)
        errors = np.empty(shape, assignments[0][3].dtype)
        for position, rows, nearest, distances in assignments:
            codes[rows, position], errors[rows, position] = nearest, distances
        return (
            salt,
            list(map(bytes, codes)),
            errors.sum(axis=1).astype(np.int64).tolist(),
        )

    def _distances(self, position: int, members: np.ndarray) -> np.ndarray:
        return squared_distances(
            members["part"], self.entries[position], self.distance_bound
        )

    def _by_owner(
        self, position: int, salt: int, members: np.ndarray
    ) -> dict[ClusterKey, bytes]:
        nearest = self._distances(position, members).argmin(axis=1).astype(np.uint8)
        order = np.argsort(nearest, kind="stable")
        nearest, members = nearest[order], members[order]
        return {
            (position, int(nearest[start]), salt): members[
                start : start + count
            ].tobytes()
            for start, count in zip(*arrays.runs(arrays.changes(nearest)), strict=True)
        }

    def _totals(
        self, cluster_block: ClusterBlock
    ) -> tuple[tuple[int, int], np.ndarray]:
        """Return the member count followed by the members' sum, keyed by position and centroid index."""
        (position, centroid_index, _), members = cluster_block
        subvectors = np.frombuffer(members, self.member)["part"].astype(self.sum_type)
        return (position, centroid_index), np.array(
            [len(subvectors), *subvectors.sum(axis=0)], self.sum_type
        )
