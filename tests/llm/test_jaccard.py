import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playmart.llm.jaccard import (
    NEAR_DUPLICATE,
    near_duplicate_classes,
    drop_near_duplicate_docs,
)
from playmart.llm.minhash import Similarity, find_candidate_pairs
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def brute_force_clusters(rows, similarity=NEAR_DUPLICATE):
    def get_shingles(words):
        size = similarity.shingle_words
        return {
            tuple(words[start : start + size])
            for start in range(max(1, len(words) - size + 1))
        }

    shingles = {
        doc_id: get_shingles(words)
        for doc_id, text in rows
        if (words := (text or "").lower().split())
    }
    degrees, clusters = Counter(), {doc_id: doc_id for doc_id, _ in rows}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and Fraction(
            overlap, len(shingles[a]) + len(shingles[b]) - overlap
        ) >= Fraction(str(similarity.threshold)):
            degrees.update((a, b))
            min_id, max_id = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: min_id if cluster_id == max_id else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return sorted(
        (doc_id, cluster_id, degrees[doc_id]) for doc_id, cluster_id in clusters.items()
    )


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["one", "two"])
    return " ".join(words)


@pytest.mark.parametrize(
    ("similarity", "nodes_per_block"),
    [(NEAR_DUPLICATE, 1024), (Similarity(3, 0.7), 6)],
    ids=["whole", "in blocks"],
)
def test_clusters_and_degrees_match_brute_force(spark, similarity, nodes_per_block):
    rng = random.Random(1)
    sliding_window_words = make_random_text(1, 400).split()
    long_text = make_random_text(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two words",
        long_text,
        apply_random_edits(long_text, 500, rng),
    ]
    texts += [
        apply_random_edits(make_random_text(3, 150), rng.randrange(5), rng)
        for _ in range(80)
    ]
    texts += [
        " ".join(sliding_window_words[start : start + 100])
        for start in range(0, 300, 8)
    ]
    texts += [
        f"{make_random_text(4, 60)} {make_random_text(seed, 15)}"
        for seed in range(10, 50)
    ]
    rows = list(zip(rng.sample(range(-500, 2**40), len(texts)), texts))
    clusters = near_duplicate_classes(
        documents(spark, rows + rows[-70:]), similarity, nodes_per_block
    )
    assert collect_sorted_rows(clusters) == brute_force_clusters(rows, similarity)


def test_threshold_is_inclusive_and_smallest_id_is_kept(spark):
    first_words = make_random_text(5, 14).split()
    second_words = make_random_text(6, 23).split()
    rows = [
        (2, " ".join(first_words)),
        (1, " ".join(first_words[:12])),
        (3, " ".join(second_words)),
        (4, " ".join(second_words[:19])),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*rows, (None, rows[0][1]), (5, None), (6, None)])
    )
    assert collect_sorted_rows(drop_near_duplicate_docs(docs)) == collect_sorted_rows(
        docs.where("NOT doc_id <=> 2")
    )


def test_empty_table_has_no_clusters(spark):
    assert collect_sorted_rows(near_duplicate_classes(documents(spark, []))) == []


def test_pair_is_pruned_exactly_when_posterior_falls_below_tolerance():
    similarities = np.linspace(0, 1, 200_001)

    def compute_posterior(num_matches, num_compared):
        density = similarities**num_matches * (1 - similarities) ** (
            num_compared - num_matches
        )
        return density[similarities >= 0.8].sum() / density.sum()

    for step, min_matches in enumerate(NEAR_DUPLICATE.least_matches(), start=1):
        assert (
            compute_posterior(min_matches - 1, 32 * step)
            < NEAR_DUPLICATE.tolerance
            <= compute_posterior(min_matches, 32 * step)
        )


def test_pairs_sharing_only_a_passage_are_pruned_before_exact_comparison():
    texts = [
        f"{make_random_text(0, 60)} {make_random_text(seed, 60)}"
        for seed in range(1, 40)
    ]
    _, signatures = NEAR_DUPLICATE.signatures(pa.array([*texts, f"{texts[0]} more"]))
    pairs = find_candidate_pairs(
        signatures, 40, np.arange(NEAR_DUPLICATE.bands), NEAR_DUPLICATE.least_matches()
    )
    assert np.argwhere(pairs).tolist() == [[0, 39]]
