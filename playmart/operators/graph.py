"""Iterative graph algorithms. Each iteration is materialized, so losing an executor recomputes at most one."""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.concurrency import run_concurrently
from playmart.operators.relational import skew_join, union_all
from playmart.operators.salting import explode_salts, assign_salt
from playmart.scratch import ScratchScope, materialize

LINKS_PER_SALT = 20_000
LINKS_PER_PARTITION = 2_000_000

_FINEST_TOLERANCE = 1e-9


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node of its connected component. Roots themselves are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Long chains take a logarithmic number of iterations, the number of edges
    never grows, and a node's neighbours are only aggregated, never collected into a list.
    """
    with ScratchScope() as scope:
        oriented = edges.selectExpr(
            f"greatest({src_col}, {dst_col}) AS node",
            f"least({src_col}, {dst_col}) AS root",
        )
        links = materialize(oriented.where("node != root").distinct())
        while not _is_star_forest(links):
            links = _small_star(_large_star(links))
        return scope.keep(links)


def _min_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.expr("min(root) AS lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each link's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    parents = _min_neighbour(links).withColumnRenamed("node", "root")
    return materialize(
        skew_join(links, parents, "root", "left").selectExpr(
            "node", "coalesce(lowest, root) AS root"
        )
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    joined = skew_join(links, _min_neighbour(links), "node")
    return materialize(
        joined.selectExpr(
            "if(root = lowest, node, root) AS node", "lowest AS root"
        ).distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    violations = (
        endpoints.groupBy("id")
        .agg(F.expr("max(is_leaf) AND count(*) > 1 AS is_tangled"))
        .where("is_tangled")
    )
    return violations.count() == 0


def bipartite_pagerank(
    memberships: DataFrame,
    item_col: str,
    group_col: str,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    links_per_salt: int = LINKS_PER_SALT,
) -> DataFrame:
    """Return each item's ``degree`` and its PageRank ``score``, within a relative ``tolerance``.

    With probability ``damping`` the random walk moves to a random group of the current item and then to a
    random item of that group; otherwise it teleports to any item. Scores are aggregated per group, so no
    item pairs are generated. The memberships are partitioned once per direction, with hot items and
    groups salted, and are not shuffled again.

    The transition matrix has real eigenvalues in [0, 1], which allows Chebyshev acceleration: the error more than
    halves per iteration on any graph. Iteration stops once the residual guarantees the tolerance for every item.
    """
    if not (0 < damping < 1 and tolerance >= _FINEST_TOLERANCE):
        raise ValueError(
            f"the walk converges only for 0 < damping < 1 and a tolerance of {_FINEST_TOLERANCE} or more"
        )
    with ScratchScope() as scope:
        links = materialize(
            memberships.selectExpr(
                f"{item_col} AS item", f"{group_col} AS grp"
            ).distinct()
        )
        degrees, group_sizes = run_concurrently(
            links.sparkSession,
            lambda: materialize(
                links.groupBy("item").agg(F.expr("count(*) AS degree"))
            ),
            lambda: materialize(links.groupBy("grp").agg(F.expr("count(*) AS size"))),
        )
        item_count, link_count = degrees.selectExpr(
            "greatest(count(*), 1)", "coalesce(sum(degree), 1)"
        ).first()
        outward = links.join(degrees, "item").select(
            "item", "grp", assign_salt("degree", "grp", links_per_salt)
        )
        inward = links.join(group_sizes, "grp").select(
            "item", "grp", assign_salt("size", "item", links_per_salt)
        )
        partitions = max(
            links.sparkSession.sparkContext.defaultParallelism,
            link_count // LINKS_PER_PARTITION,
        )
        with _cached_by_key(outward, "item", partitions) as outward, _cached_by_key(
            inward, "grp", partitions
        ) as inward:
            initial = degrees.withColumn(
                "score",
                F.col("degree") * (damping * item_count / link_count) + (1 - damping),
            )
            scores = _RandomWalk(outward, inward, damping, links_per_salt).solve(
                initial, tolerance
            )
        return scope.keep(
            scores.selectExpr(
                f"item AS {item_col}", "degree", f"score / {item_count} AS score"
            )
        )


@contextmanager
def _cached_by_key(links: DataFrame, key: str, partitions: int) -> Iterator[DataFrame]:
    cached = (
        links.repartition(partitions, key, "salt")
        .sortWithinPartitions(key, "salt")
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()


@dataclass(frozen=True)
class _RandomWalk:
    """PageRank solver over salted item-to-group and group-to-item links, with scores scaled to a mean of 1."""

    outward: DataFrame
    inward: DataFrame
    damping: float
    links_per_salt: int

    def solve(self, initial_scores: DataFrame, tolerance: float) -> DataFrame:
        """Iterate from ``initial_scores`` (``item``, ``degree``, ``score``) until within the relative tolerance."""
        step_size = 2 / (2 - self.damping)
        spectral_radius = self.damping / (2 - self.damping)
        convergence_rate = spectral_radius / (1 + math.sqrt(1 - spectral_radius**2))
        weights = _chebyshev_weights(spectral_radius)
        target_error = tolerance / (1 + tolerance)

        state = self._with_residual(
            initial_scores.selectExpr("*", "score AS score_before")
        )
        while (error := self._error_bound(state)) > target_error:
            for weight in islice(
                weights, math.ceil(math.log(target_error / error, convergence_rate))
            ):
                score_expr = f"{weight}D * (score + {step_size}D * residual) + {1 - weight}D * score_before AS score"
                state = self._with_residual(
                    state.selectExpr(
                        "item", "degree", score_expr, "score AS score_before"
                    )
                )
        return state

    def _with_residual(self, state: DataFrame) -> DataFrame:
        """Add ``residual``, the change in each score after one step of the random walk."""
        outflow = state.select(
            "item",
            F.expr("score / degree AS flow"),
            explode_salts("degree", self.links_per_salt),
        )
        grouped = self.outward.join(outflow, ["item", "salt"]).groupBy("grp")
        group_flow = grouped.agg(
            F.expr("avg(flow) AS flow"), F.expr("count(*) AS size")
        )
        salted_group_flow = group_flow.select(
            "grp", "flow", explode_salts("size", self.links_per_salt)
        )
        inflow = self.inward.join(salted_group_flow, ["grp", "salt"]).select(
            "item", "flow"
        )
        state_aggs = (
            F.expr(f"max({name}) AS {name}")
            for name in ("degree", "score", "score_before")
        )
        residual = F.expr(
            f"{1 - self.damping}D + {self.damping}D * sum(flow) - max(score) AS residual"
        )
        return materialize(
            union_all([inflow, state]).groupBy("item").agg(residual, *state_aggs)
        )

    def _error_bound(self, state: DataFrame) -> float:
        """Return an upper bound on the relative error of the scores.

        Scores proportional to degree are stationary under the walk, so residual per degree bounds error per degree.
        """
        bound = state.selectExpr(
            "max(abs(residual) / degree) * max(degree / greatest(score, 1e-9D))"
        ).first()[0]
        return (bound or 0.0) / (1 - self.damping)


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield weight
