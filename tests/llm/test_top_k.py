import random
from operator import mul

import pytest

from playmart.llm import top_k
from playmart.llm.top_k import top_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support import collect_sorted_rows


def vectors(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def brute_force_top_k(queries, candidates, k):
    results = []
    for query_id, query_vector in queries:
        neg_scores = [
            (-sum(map(mul, query_vector, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(neg_scores)[:k], start=1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    ("slices", "spread"), [(2, 100), (3, 1), (2, 2**27)], ids=["plain", "ties", "large"]
)
def test_results_match_brute_force(spark, slices, spread):
    rng = random.Random(spread)
    rows = [(n, [rng.randint(-spread, spread) for _ in range(7)]) for n in range(600)]
    rows += [(n, rows[0][1]) for n in range(600, 900)] + [
        (901, [0] * 7),
        (902, []),
        (903, [spread, -spread]),
    ]
    rows += [(904, [2**33, 1]), (905, [1] * 9000)]
    queries = rows[:900:45] + rows[-5:]
    invalid_rows = [(None, [1] * 7), (950, None), (951, [spread, None])]
    queries_df, candidates_df = (
        with_conflicting_columns(vectors(spark, side + invalid_rows + side[:3]))
        for side in (queries, rows)
    )
    assert collect_sorted_rows(
        top_inner_products(queries_df, candidates_df, 3, slices, shard_size=600)
    ) == brute_force_top_k(queries, rows, 3)


@pytest.fixture
def reports(monkeypatch):
    """Record the (total, bound-only) counts of entries emitted by the shard tasks in each phase."""
    counts = []
    original_entries = top_k._TopKSearch.entries

    def spy_entries(search, queries, report):
        entries_df = original_entries(search, queries, report)
        counts.append(
            tuple(entries_df.selectExpr("count(*)", "count_if(NOT is_exact)").first())
        )
        return entries_df

    monkeypatch.setattr(top_k._TopKSearch, "entries", spy_entries)
    return counts


@pytest.mark.parametrize(
    ("centre", "sign"),
    [(0, 1), (90, 1), (90, -1)],
    ids=["centred", "positive", "negative"],
)
def test_prunes_entries_within_each_shard(spark, reports, centre, sign):
    rng = random.Random(centre)
    rows = [(n, [round(rng.gauss(centre, 30)) for _ in range(32)]) for n in range(6000)]
    queries = [(n, [sign * x for x in vector]) for n, vector in rows[::200]] + [
        (-1, [0] * 32)
    ]
    result_df = top_inner_products(
        vectors(spark, queries), vectors(spark, rows), 5, shard_size=100_000
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, rows, 5)
    (local_top_k_count, _), (candidate_count, bound_only_count) = reports
    assert local_top_k_count == len(queries) * 2 * 5
    assert candidate_count < len(queries) * 2 * 5
    assert bound_only_count > 0 or centre


def test_finds_global_top_k_missing_from_per_slice_top_k(spark):
    unbalanced_rows = [
        (n, [1000 + n, -900 - n][:: 1 if n % 2 else -1]) for n in range(1, 61)
    ]
    rows = [*unbalanced_rows, (70, [60, 60]), (71, [300, -170]), (72, [300, -250])]
    result_df = top_inner_products(
        vectors(spark, [(0, [1, 1])]), vectors(spark, rows), 2
    )
    assert collect_sorted_rows(result_df) == [(0, 1, 71, 130), (0, 2, 70, 120)]


def test_shared_threshold_handles_shards_with_small_and_large_norms(spark):
    rows = [(n, [n, -n % 7]) for n in range(1, 20)] + [
        (20 + n, [2**61 + n, -n]) for n in range(4)
    ]
    queries = [(0, [3, 2]), (30, [-3, 1]), (31, [1, 1])]
    result_df = top_inner_products(
        vectors(spark, queries), vectors(spark, rows), 2, shard_size=6
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, rows, 2)


def test_returns_all_candidates_when_fewer_than_k_even_with_negative_scores(spark):
    vectors_df = vectors(spark, [(1, [1, 1]), (2, [-3, 0]), (3, [0, -2])])
    assert collect_sorted_rows(
        top_inner_products(vectors_df.where("vec_id = 1"), vectors_df, 5)
    ) == [(1, 1, 3, -2), (1, 2, 2, -3)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = vectors(spark, [(1, [1])])
    empty_df = vectors(spark, [])
    assert (
        collect_sorted_rows(top_inner_products(non_empty_df, empty_df, 5))
        == collect_sorted_rows(top_inner_products(empty_df, non_empty_df, 5))
        == []
    )


def test_raises_on_int64_score_overflow(spark):
    vectors_df = vectors(spark, [(1, [2**40]), (2, [2**40])])
    with pytest.raises(Exception, match="OverflowError"):
        top_inner_products(vectors_df, vectors_df, 1)
