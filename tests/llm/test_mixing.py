"""Tests for source mixing. All documents are synthetic."""

import hashlib
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import groupby

import pytest

from playmart.llm import queries
from playmart.llm.mixing import plan_mix, assign_cyclic_weights
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows


def documents(spark, rows):
    return make_df(spark, "doc_id bigint, source string, text string", rows)


def make_weights_df(spark, weights):
    return make_df(spark, "source string, weight double", weights.items())


def count_words(row):
    return len(re.findall("[^ \t\n\v\f\r]+", row[2] or ""))


def rank_of(row):
    hash_input = ":".join(
        str(value) for value in (0, row[0], row[2]) if value is not None
    )
    return hashlib.md5(hash_input.encode()).hexdigest()[:15]


def allocate_budget(sizes, weights, budget, max_epochs):
    targets = dict.fromkeys(sizes, 0)
    uncapped_sources = {source for source in sizes if weights.get(source)}
    unallocated = Fraction(budget) * sum(sizes.values())
    while unallocated and uncapped_sources:
        words_per_weight = unallocated / sum(
            weights[source] for source in uncapped_sources
        )
        unallocated = 0
        for source in list(uncapped_sources):
            targets[source] += words_per_weight * weights[source]
            if (excess := targets[source] - max_epochs * sizes[source]) >= 0:
                targets[source] -= excess
                unallocated += excess
                uncapped_sources.remove(source)
    return targets


def reference_mixture(rows, weights, budget, max_epochs):
    """Return per-source word targets and per-row copy counts by scanning each source's documents in hash order."""
    sizes, copies = Counter(), {}
    for row in rows:
        sizes[row[1]] += count_words(row)
    targets = allocate_budget(sizes, weights, budget, max_epochs)
    for source, target in targets.items():
        epochs, remaining_words = divmod(
            int(target + Fraction(1, 2)), sizes[source] or 1
        )
        for _, (row, *duplicates) in groupby(
            sorted((row for row in rows if row[1] == source), key=rank_of), rank_of
        ):
            size = count_words(row) * (1 + len(duplicates))
            copies[row] = epochs + (2 * remaining_words >= size) if size else 0
            remaining_words -= size
    return targets, copies


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    sources = ["web"] * 12 + ["books", "books", "", None, "é", "unweighted"]
    rows = [(n, rng.choice(sources), "word " * rng.randint(1, 60)) for n in range(1500)]
    rows += [
        (2000 + n, "odd", text)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "a\xa0b\vc\x1fd"])
    ]
    return (
        rows
        + rows[:20]
        + [(None, "web", "no id"), (None, "web", "none too"), (3000, "blank", " ")]
    )


@pytest.mark.parametrize("bucket_bits", [3, 12])
def test_histogram_sampling_matches_sort_based_reference(spark, corpus, bucket_bits):
    weights = {"web": 2, "books": 3, "": 1, None: 1, "é": 1, "odd": 1, "blank": 4}
    budgets = (0.125, 0.75, 1.5)
    docs = with_conflicting_columns(documents(spark, corpus).repartition(bucket_bits))
    mix = plan_mix(
        docs, make_weights_df(spark, weights), budgets, 3, bucket_bits=bucket_bits
    )
    expected_plans = [
        reference_mixture(corpus, weights, budget, 3) for budget in budgets
    ]

    allocations = mix.allotments().collect()
    assert Counter(
        (row.doc_id, row.source, row.size, *row.copies) for row in allocations
    ) == Counter(
        (*row[:2], count_words(row), *(copies[row] for _, copies in expected_plans))
        for row in corpus
    )
    for row in allocations:
        assert row.targets == pytest.approx(
            [float(targets[row.source]) for targets, _ in expected_plans]
        )
        assert row.copies == sorted(row.copies) and row.copies[-1] <= 3

    sampled_docs = mix.take(docs, 2)
    assert sampled_docs.dtypes == docs.dtypes
    expected = Counter(row for row in corpus for _ in range(expected_plans[2][1][row]))
    assert (
        Counter(collect_sorted_rows(sampled_docs, "doc_id", "source", "text"))
        == expected
    )


def test_excess_budget_of_capped_source_is_redistributed_by_weight(spark):
    rows = [
        (n, "a" if n < 10 else "b" if n < 60 else None, "one two") for n in range(100)
    ]
    docs = documents(spark, rows)
    allocations = plan_mix(
        docs, assign_cyclic_weights(docs, (3, 1, 2)), [1.5, 9, 0], 2
    ).allotments()
    source_totals = (
        allocations.selectExpr("source", "targets", "size * copies[0] AS taken")
        .groupBy("source", "targets")
        .sum()
    )
    # Of the 300-word budget, "a" is capped at 40. Two thirds of the remainder exceeds the null source's cap of 160.
    assert collect_sorted_rows(source_totals) == [
        (None, [160, 160, 0], 160),
        ("a", [40, 40, 0], 40),
        ("b", [100, 200, 0], 100),
    ]


def test_sample_is_within_half_a_document_of_target_and_depends_on_seed(spark):
    docs = documents(
        spark,
        [(n, "web", "w " * (200_000 if n == 7 else 1 + n % 900)) for n in range(2000)],
    )
    samples = []
    for seed in (1, 2):
        allocations = (
            plan_mix(docs, make_weights_df(spark, {"web": 1}), [0.5], 1, seed)
            .allotments()
            .collect()
        )
        assert (
            abs(
                sum(row.size * row.copies[0] for row in allocations)
                - allocations[0].targets[0]
            )
            <= 100_000
        )
        samples.append({row.doc_id for row in allocations if row.copies[0]})
    assert 100 < len(samples[0] & samples[1]) < min(map(len, samples)) - 100


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark, [(1, source, "") for source in (None, "🙂", "Ａ", "a", "Z", "", "a")]
    )
    assert dict(assign_cyclic_weights(docs, (3, 1, 2)).collect()) == {
        "": 3,
        "Z": 1,
        "a": 2,
        "Ａ": 3,
        "🙂": 1,
        None: 2,
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", None), (2, None, "")]], ids=["no rows", "no words"]
)
def test_empty_corpus_samples_no_documents(spark, tmp_path, rows):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(queries.mixed_sources(spark, tmp_path)) == [
        (row[0], 0, 0, 0, 0, 0, 0) for row in rows
    ]
