"""Exact top-k inner product search using the three-phase uniform threshold (TPUT) algorithm of Cao and Wang (2004).

An inner product is the sum of partial scores over slices of the dimensions. Each slice of each candidate shard
yields one *list* of partial scores. A single task holds all of a shard's lists for one block of queries.

1. Take the top entries of each list. Their exact scores give a cutoff, a lower bound on the k-th best score.
2. Send the cutoff and a uniform threshold to all lists, which report the entries at or above the threshold.
   Unreported entries are below it, which gives an upper bound on each total score. A task emits only the
   candidates whose upper bound reaches the cutoff.
3. Raise the cutoff using the known totals, then compute exact scores for the few candidates whose total is
   unknown and whose upper bound still reaches it.

The cutoff divided by the number of slices would be a safe threshold, but every candidate reported with it has an
upper bound that reaches the cutoff. As in the paper, the threshold is set lower to tighten the bounds.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import arrays
from playmart.llm.arrays import Batches
from playmart.llm.frames import written_steps
from playmart.llm.vectors import narrowest_int_dtype
from playmart.operators.relational import skew_join, spread, top_per_group
from playmart.scratch import materialize

COMPONENTS_PER_SHARD = 1 << 19

_FIRST_DEPTH_PER_RESULT = 8
# Fraction by which the threshold is lowered from the per-slice cutoff (cutoff / slices).
_THRESHOLD_MARGIN = 0.75
_SCORES_PER_BATCH = 1 << 21
_ENTRY_SCHEMA = "query long, row long, vec_id long, score long, is_exact boolean"

# Output of a shard scan: query indices, candidate indices, scores or upper bounds, and a mask of exact scores.
ScanResult = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    slices: int = 2,
    shard_size: int = COMPONENTS_PER_SHARD,
) -> DataFrame:
    """Return up to ``k`` top candidates per query, with columns ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need an integer ``vec_id`` and a ``vector`` of integers; other columns are ignored. Ties are broken
    by ascending id, and a query never matches its own id. Shorter vectors are zero-padded. Identical rows are
    deduplicated, but distinct vectors that share an id are all included. Rows with a null id, vector or component
    are dropped, and an empty input gives an empty result. Scores are exact, and a 64-bit overflow while computing
    one fails the job. A shard holds about ``shard_size`` vector components, and a query block a quarter of that.
    """
    if k < 1 or slices < 1:
        raise ValueError("k and slices must be positive")
    with written_steps(candidates.sparkSession) as scope:
        # Identical vectors tie, so only the k smallest ids can qualify. Keep one extra, as self-matches are excluded.
        eligible = top_per_group(
            _filter_valid_vectors(candidates), ["vector"], ["vec_id"], k + 1
        ).drop("place")
        search = _TopKSearch(
            _Side.of(_filter_valid_vectors(queries), shard_size // 4),
            _Side.of(eligible, shard_size),
            slices,
        )

        initial_scores = search.entries(
            search.queries.rows, partial(_Lists.best_heads, k=k)
        )
        cutoffs = materialize(_compute_cutoffs(initial_scores, k, slices))

        queries_with_cutoffs = search.queries.rows.join(
            cutoffs.withColumnRenamed("query", "row"), "row"
        )
        bounds = materialize(search.entries(queries_with_cutoffs, _Lists.within_reach))

        resolved = bounds.where("is_exact").drop("is_exact")
        new_cutoffs = (
            _top_k_per_query(resolved, k)
            .where(F.col("place") == k)
            .selectExpr("query", "score AS raised")
        )
        unresolved = skew_join(
            bounds.where("NOT is_exact"), new_cutoffs, "query", "left"
        ).where("score < raised IS NOT TRUE")
        top_k = _top_k_per_query(
            resolved.unionByName(
                search.exact_scores(unresolved.select("query", "row"))
            ),
            k,
        )
        with_query_ids = top_k.join(
            search.queries.rows.selectExpr("row AS query", "vec_id AS query_id"),
            "query",
        )
        return scope.keep(
            with_query_ids.selectExpr("query_id", "place AS rank", "vec_id", "score")
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    return typed_df.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    ).distinct()


def _top_k_per_query(scores: DataFrame, k: int) -> DataFrame:
    return top_per_group(scores, ["query"], [F.desc("score"), "vec_id"], k)


def _compute_cutoffs(initial_scores: DataFrame, k: int, slices: int) -> DataFrame:
    """Return the score and id of each query's k-th best phase 1 candidate, and the ``threshold`` for its lists."""
    cutoff_aggs = (
        F.expr("min(score) AS cutoff"),
        F.expr("max_by(vec_id, place) AS cutoff_id"),
    )
    slice_cutoff = F.expr(f"cutoff div {slices}")
    threshold = slice_cutoff - F.floor(F.abs(slice_cutoff) * _THRESHOLD_MARGIN)
    return (
        _top_k_per_query(initial_scores, k)
        .groupBy("query")
        .agg(*cutoff_aggs)
        .withColumn("threshold", threshold)
    )


@dataclass(frozen=True)
class _Side:
    """Materialized vectors with a unique ``row`` id, and the number of ``groups`` to partition them into."""

    rows: DataFrame
    groups: int

    @classmethod
    def of(cls, vectors: DataFrame, group_size: int) -> "_Side":
        indexed_df = materialize(
            vectors.withColumn("row", F.monotonically_increasing_id())
        )
        num_components = indexed_df.agg(F.sum(F.size("vector") + 1)).first()[0] or 0
        return cls(indexed_df, num_components // max(1, group_size) + 1)


@dataclass(frozen=True)
class _TopKSearch:
    queries: _Side
    candidates: _Side
    slices: int

    def entries(
        self, queries: DataFrame, report: Callable[["_Lists"], ScanResult]
    ) -> DataFrame:
        """Compute partial scores for every (query block, shard) pair and return the entries ``report`` selects."""
        blocks = _pack_and_replicate(
            queries, "block", self.queries.groups, "shard", self.candidates.groups
        )
        shards = _pack_and_replicate(
            self.candidates.rows,
            "shard",
            self.candidates.groups,
            "block",
            self.queries.groups,
        )
        return blocks.join(shards, ["block", "shard"]).mapInArrow(
            partial(_scan_shards, self.slices, report), _ENTRY_SCHEMA
        )

    def exact_scores(self, pairs: DataFrame) -> DataFrame:
        """Add the candidate's ``vec_id`` and the exact ``score`` to each (``query``, ``row``) pair."""
        query_vectors = self.queries.rows.selectExpr("row AS query", "vector AS asked")
        score = "aggregate(zip_with(asked, vector, (a, b) -> coalesce(a * b, 0)), 0L, (total, x) -> total + x) AS score"
        joined = skew_join(
            skew_join(pairs, self.candidates.rows, "row"), query_vectors, "query"
        )
        return joined.selectExpr("query", "row", "vec_id", score)


@dataclass(frozen=True)
class _Lists:
    """A shard's partial ``scores``, indexed by (slice, query, candidate). Candidates are sorted by ``ids``."""

    scores: np.ndarray
    queries: pa.StructArray
    ids: np.ndarray

    def best_heads(self, k: int) -> ScanResult:
        """Compute exact scores for the top candidates of each list and return the best ``k`` per query."""
        is_not_self = self.ids != self._per_query("vec_id")
        masked_scores = np.where(is_not_self, self.scores, self.scores.min() - 1)
        query_idx, row_idx = np.nonzero(
            _top_k_mask(masked_scores, _FIRST_DEPTH_PER_RESULT * k).any(axis=0)
            & is_not_self
        )
        totals = self.scores[:, query_idx, row_idx].sum(axis=0).astype(np.int64)
        order = np.lexsort((row_idx, ~totals, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        return (
            query_idx[top_k],
            row_idx[top_k],
            totals[top_k],
            np.ones(len(top_k), bool),
        )

    def within_reach(self) -> ScanResult:
        """Return candidates whose upper bound reaches the cutoff, or exceeds it if they would lose the tie-break."""
        threshold, cutoff = (
            self._per_query(name).astype(self.scores.dtype)
            for name in ("threshold", "cutoff")
        )
        is_reported = self.scores >= threshold
        bounds = np.where(is_reported, self.scores, threshold - 1).sum(axis=0)
        meets_cutoff = np.where(
            self.ids > self._per_query("cutoff_id"), bounds > cutoff, bounds >= cutoff
        )
        query_idx, row_idx = np.nonzero(
            meets_cutoff & (self.ids != self._per_query("vec_id"))
        )
        return (
            query_idx,
            row_idx,
            bounds[query_idx, row_idx].astype(np.int64),
            is_reported[:, query_idx, row_idx].all(axis=0),
        )

    def _per_query(self, name: str) -> np.ndarray:
        return self.queries.field(name).to_numpy()[:, None]


def _pack_and_replicate(
    vectors: DataFrame,
    group_col: str,
    num_groups: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Collect each hash group into one row and replicate it for every group on the other side of the join."""
    grouped = vectors.groupBy(
        F.expr(f"pmod(xxhash64(row), {num_groups}) AS {group_col}")
    )
    packed = grouped.agg(
        F.collect_list(F.struct(*vectors.columns)).alias(f"{group_col}_rows")
    )
    return spread(
        packed.withColumn(
            replica_col, F.expr(f"explode(sequence(0L, {num_replicas - 1}))")
        ),
        "block",
        "shard",
    )


def _scan_shards(
    slices: int, report: Callable[[_Lists], ScanResult], batches: Batches
) -> Batches:
    for batch in batches:
        for block, shard in zip(batch["block_rows"], batch["shard_rows"], strict=True):
            queries = block.values
            candidates = shard.values.sort(by="vec_id")
            query_matrix, candidate_matrix = _to_padded_matrices(
                queries, candidates, slices
            )
            candidate_slices = [
                np.ascontiguousarray(candidate_matrix[:, i::slices].T)
                for i in range(slices)
            ]
            ids = candidates.field("vec_id").to_numpy()
            for chunk in arrays.slices(
                np.full(len(queries), slices * len(ids)), _SCORES_PER_BATCH
            ):
                partial_scores = np.stack(
                    [
                        query_matrix[chunk, i::slices].copy() @ candidate_slices[i]
                        for i in range(slices)
                    ]
                )
                query_idx, row_idx, scores, is_exact = report(
                    _Lists(partial_scores, queries[chunk], ids)
                )
                pairs = {
                    "query": queries[chunk].field("row").take(query_idx),
                    "row": candidates.field("row").take(row_idx),
                }
                yield pa.record_batch(
                    pairs
                    | {"vec_id": ids[row_idx], "score": scores, "is_exact": is_exact}
                )


def _to_padded_matrices(
    queries: pa.StructArray, candidates: pa.StructArray, slices: int
) -> list[np.ndarray]:
    """Zero-pad vectors to equal width. Use float64 for faster matmul if it represents all scores and bounds exactly."""
    vector_arrays = [queries.field("vector"), candidates.field("vector")]
    lengths = [np.diff(arrays.list_offsets(vectors)) for vectors in vector_arrays]
    width = max(int(sizes.max()) for sizes in lengths)
    matrices = [np.zeros((len(vectors), width), np.int64) for vectors in vector_arrays]
    for matrix, vectors, sizes in zip(matrices, vector_arrays, lengths, strict=True):
        matrix[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    # The cutoff may come from a shard with much larger vectors. The thresholds sum to less than twice its magnitude.
    cutoff = (
        _max_magnitude(queries.field("cutoff").to_numpy())
        if "cutoff" in queries.type.names
        else 0
    )
    bound = (
        max(1, width) * math.prod(map(_max_magnitude, matrices)) + 2 * cutoff + slices
    )
    return [
        matrix.astype(np.float64 if bound < 2**53 else narrowest_int_dtype(bound))
        for matrix in matrices
    ]


def _max_magnitude(values: np.ndarray) -> int:
    return max(-int(values.min(initial=-1)), int(values.max(initial=1)))


def _top_k_mask(scores: np.ndarray, depth: int) -> np.ndarray:
    """Return a mask of the top ``depth`` entries along the last axis, breaking ties by lowest index."""
    kth_idx = max(0, scores.shape[-1] - depth)
    kth_score = np.partition(scores, kth_idx)[..., [kth_idx]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    return is_above | is_tied & (
        is_tied.cumsum(axis=-1) <= depth - is_above.sum(axis=-1, keepdims=True)
    )
