import random

import numpy as np
import pytest

from playmart.operators import similarity
from playmart.operators.graph import connected_components, bipartite_pagerank
from tests.support import make_df, collect_sorted_rows


def test_connected_components_handles_long_shuffled_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(100, 220), 120)
    components = {
        100: list(zip(chain, chain[1:])),
        300: [(350, leaf) for leaf in range(300, 400)],
        -3: [(-1, -2), (-2, -3), (-3, -1), (-1, -2)],
    }
    edges_df = make_df(
        spark,
        "a bigint, b bigint",
        [(7, 7), *(edge for edges in components.values() for edge in edges)],
    )
    expected = {
        (node, root)
        for root, edges in components.items()
        for edge in edges
        for node in edge
        if node != root
    }
    assert collect_sorted_rows(connected_components(edges_df, "a", "b")) == sorted(
        expected
    )


def test_pagerank_matches_exact_solution(spark):
    rng = random.Random(2)
    hub_edges = {(0, group) for group in range(40)} | {
        (n % 40, rng.randrange(40)) for n in range(80)
    }
    large_group_edges = {(item, 99) for item in range(20, 70)}
    path_edges = {
        (item + offset, 100 + item) for item in range(69, 85) for offset in (0, 1)
    }
    edges = sorted(
        hub_edges
        | large_group_edges
        | path_edges
        | {(86, 200), (87, 201), (88, 201), (88, 202)}
    )

    incidence_matrix = np.zeros((89, 203))
    incidence_matrix[tuple(zip(*edges))] = 1
    incidence_matrix = incidence_matrix[:, incidence_matrix.any(axis=0)]
    transition_matrix = (incidence_matrix / incidence_matrix.sum(axis=0)) @ (
        incidence_matrix.T / incidence_matrix.sum(axis=1)
    )
    expected_scores = np.linalg.solve(
        np.eye(89) - 0.85 * transition_matrix, np.full(89, 0.15 / 89)
    )

    scores_df = bipartite_pagerank(
        make_df(spark, "i bigint, g bigint", edges + edges[:5]),
        "i",
        "g",
        links_per_salt=8,
    )
    _, degrees, actual_scores = zip(*collect_sorted_rows(scores_df))
    assert list(degrees) == list(incidence_matrix.sum(axis=1))
    assert actual_scores == pytest.approx(expected_scores, rel=1e-3)


@pytest.mark.parametrize("options", [{"damping": 1.0}, {"tolerance": 0.0}])
def test_pagerank_rejects_non_convergent_parameters(spark, options):
    with pytest.raises(ValueError, match="converges"):
        bipartite_pagerank(
            make_df(spark, "i bigint, g bigint", []), "i", "g", **options
        )


def brute_force_most_similar(edges, k):
    incidence_matrix = np.zeros(np.max(edges, axis=0) + 1)
    incidence_matrix[tuple(zip(*edges))] = 1
    cooccurrences = incidence_matrix @ incidence_matrix.T
    degrees = incidence_matrix.sum(axis=1)
    jaccard_scores = (
        cooccurrences
        / np.maximum(degrees[:, None] + degrees - cooccurrences, 1)
        * (cooccurrences >= 2)
    )
    np.fill_diagonal(jaccard_scores, 0)
    return [
        (item, rank, neighbor, cooccurrences[item, neighbor], item_scores[neighbor])
        for item, item_scores in enumerate(jaccard_scores)
        for rank, neighbor in enumerate(
            np.argsort(-item_scores, kind="stable")[:k], start=1
        )
        if item_scores[neighbor]
    ]


def collect_similar_items(spark, edges, k, **options):
    similar_items_df = similarity.most_similar(
        make_df(spark, "i bigint, g bigint", edges), "i", "g", k, **options
    )
    return collect_sorted_rows(
        similar_items_df, "item", "place", "other", "shared", "similarity"
    )


@pytest.mark.parametrize(
    ("small_group", "either_ordering"),
    [(1000, "windows"), (8, "windows"), (0, "windows"), (8, "slices")],
    ids=["all small", "mixed", "all large", "hit songs"],
    indirect=["either_ordering"],
)
def test_most_similar_matches_brute_force_for_any_group_size_threshold(
    spark, small_group, either_ordering
):
    rng = random.Random(4)
    group_sizes = [90, 88, 70, 30, 30, *(rng.randint(1, 8) for _ in range(40))]
    edges = [
        (item, group)
        for group, size in enumerate(group_sizes)
        for item in rng.sample(range(90), size)
    ]
    assert collect_similar_items(
        spark, edges + edges[:9], 3, small_group=small_group
    ) == brute_force_most_similar(edges, 3)


def test_large_overlapping_groups_generate_few_candidate_pairs(spark, monkeypatch):
    rng = random.Random(5)
    candidate_counts = []
    original_unordered = similarity._unordered

    def record_candidate_count(pairs_df):
        candidate_counts.append(pairs_df.count())
        return original_unordered(pairs_df)

    monkeypatch.setattr(similarity, "_unordered", record_candidate_count)
    edges = [
        (item, group) for group in range(20) for item in rng.sample(range(2000), 1000)
    ]
    assert collect_similar_items(spark, edges, 5) == brute_force_most_similar(edges, 5)
    # Without pruning, these groups would generate about ten million pairs.
    assert sum(candidate_counts) < 300_000
