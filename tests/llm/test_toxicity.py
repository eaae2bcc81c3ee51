"""All insults and their obfuscated variants in these tests are synthetic."""

import random
from statistics import mean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.regression import IsotonicRegression

from playmart.llm.toxicity import THRESHOLD, fit_toxicity
from playmart.llm.toxicity_features import Lexicon, features
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted_rows

INSULTS = ["blorket", "snarfle", "grumbit"]
VOCABULARY = make_random_text(0, 300).split()


def text(seed, is_toxic):
    rng = random.Random(seed)
    words = rng.choices(VOCABULARY, k=rng.randint(10, 80))
    words += rng.choices(INSULTS, k=is_toxic * rng.randint(1, 3))
    return " ".join(rng.sample(words, len(words)))


def labels(spark, rows):
    return with_conflicting_columns(make_df(spark, "doc_id bigint, toxic int", rows))


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, int(n % 6 == 0)) for n in range(600)]
    docs_df = documents(
        spark,
        [
            *((n, text(n, label)) for n, label in label_rows),
            (700, None),
            (None, "blorket"),
        ],
    )
    edge_case_labels = [*label_rows[:9], (700, 0), (None, 1), (1, None)]
    return fit_toxicity(
        with_conflicting_columns(docs_df),
        labels(spark, label_rows + edge_case_labels),
        trees=4,
    )


def test_classifies_unseen_texts_including_obfuscated_insults(spark, model):
    rows = [(n, text(n, n % 2)) for n in range(1000, 1100)]
    obfuscated_insults = ["BL0RK3T!!", "s.n.a.r.f.l.e", "gruuuumbit", "(well,snarfle)"]
    rows += [
        (2001 + 2 * n, f"{text(n, False)} {insult}")
        for n, insult in enumerate(obfuscated_insults)
    ]
    rows += [(3001, f"{text(1, False)} " * 5000 + "blorket " * 5000)]
    scores = collect_sorted_rows(
        model.score(documents(spark, rows)), "document.doc_id", "score"
    )
    assert [(doc_id, int(score >= THRESHOLD)) for doc_id, score in scores] == [
        (n, n % 2) for n, _ in rows
    ]
    assert all(0 <= score <= 1 for _, score in scores)


def test_filter_preserves_non_toxic_edge_case_rows(spark, model):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "fine"),
        (None, "fine"),
        (99, text(99, True)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = model.without_toxic(docs_df)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        docs_df.where("NOT doc_id <=> 99")
    )
    assert collect_sorted_rows(model.score(documents(spark, []))) == []


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)]], ids=["no labels", "one kind"])
def test_scores_are_zero_without_positive_labels(spark, marks):
    docs_df = documents(spark, [(1, "blorket"), (2, None)])
    assert collect_sorted_rows(
        fit_toxicity(docs_df, labels(spark, marks)).score(docs_df), "score"
    ) == [(0.0,), (0.0,)]


def pool_adjacent_violators(examples):
    """Return the calibrated value of each raw score."""
    pools = []
    for raw in sorted({raw for raw, _ in examples}):
        scores, pool_labels = [raw], [
            label for score, label in examples if score == raw
        ]
        while pools and mean(pools[-1][1]) > mean(pool_labels):
            prev_scores, prev_labels = pools.pop()
            scores, pool_labels = prev_scores + scores, prev_labels + pool_labels
        pools.append((scores, pool_labels))
    return {raw: mean(pool_labels) for scores, pool_labels in pools for raw in scores}


def test_calibration_matches_pool_adjacent_violators(
    spark, monkeypatch, many_partitions
):
    calibration_rows = []
    original_fit = IsotonicRegression.fit

    def spy_fit(estimator, examples_df):
        calibration_rows.extend(examples_df.select("raw", "label").collect())
        return original_fit(estimator, examples_df)

    monkeypatch.setattr(IsotonicRegression, "fit", spy_fit)
    rng = random.Random(4)
    docs_df = documents(spark, [(n, text(n, n % 3 == 0)) for n in range(1500)])
    noisy_labels = [(n, int((n % 3 == 0) != (rng.random() < 0.1))) for n in range(1500)]
    calibration = fit_toxicity(
        docs_df, labels(spark, noisy_labels), trees=4
    ).calibration
    expected = pool_adjacent_violators(calibration_rows)
    assert len(set(expected.values())) > 2
    assert {raw: calibration.predict(raw) for raw in expected} == pytest.approx(
        expected
    )


def test_features_match_hand_computed_values():
    lexicon = Lexicon(
        pa.array(["blorket", "blork-"], pa.large_string()),
        np.array([[1.0, 1.0], [0.0, 0.0]]),
    )
    texts = pa.array(
        ["YOU utter bl0rket, why?!", "blorket blorkets", "you", None, "you blorket"]
    )
    actual = {
        name: values.tolist()
        for name, values in features(texts, lexicon, np.array([0, 0, 0, 0, 1])).items()
    }
    assert actual["density_0.9"] == [0.25, 0.5, 0, 0, 0]
    assert actual["stem_density"] == [0.25, 1, 0, 0, 0]
    assert actual["second_person_proximity"] == [0.5, 0, 0, 0, 0]
    assert (
        actual["capitals_rate"]
        == actual["obfuscation_rate"]
        == actual["exclamation_rate"]
        == [0.25, 0, 0, 0, 0]
    )
    assert actual["punctuation_rate"] == [0.75, 0, 0, 0, 0]


def test_features_match_python_reference():
    rng = random.Random(2)
    weights = {"blorket": 0.95, "snarfle": 0.7, "grumbit": 0.4}
    token_to_word = {
        "YOU": "you",
        "your": "your",
        "bl0rket": "blorket",
        "Snarfle!": "snarfle",
        "(grumbit?)": "grumbit",
    }
    texts = [
        rng.choices([*token_to_word, *VOCABULARY[:9]], k=rng.randint(1, 30))
        for _ in range(200)
    ]
    lexicon = Lexicon(
        pa.array(list(weights), pa.large_string()), np.array([list(weights.values())])
    )
    actual = features(
        pa.array(map(" ".join, texts)), lexicon, np.zeros(len(texts), int)
    )
    for text_index, tokens in enumerate(texts):
        words = [token_to_word.get(token, token) for token in tokens]
        pronoun_positions = [
            pos for pos, word in enumerate(words) if word in ("you", "your")
        ]
        hits = [
            (
                weights[word],
                min(
                    (abs(pos - pronoun_pos) for pronoun_pos in pronoun_positions),
                    default=np.inf,
                ),
            )
            for pos, word in enumerate(words)
            if word in weights
        ]
        expected = {
            "strongest": max((weight for weight, _ in hits), default=0),
            "density_0.6": sum(weight >= 0.6 for weight, _ in hits) / len(words),
            "weighted_density": sum(weight**4 for weight, _ in hits) / len(words),
            "second_person_proximity": max(
                (weight**4 / distance for weight, distance in hits), default=0
            ),
            "addressed_hits": sum(
                weight >= 0.6 and distance <= 4 for weight, distance in hits
            ),
            "second_person_rate": len(pronoun_positions) / len(words),
            "capitals_rate": tokens.count("YOU") / len(tokens),
            "punctuation_rate": sum(
                char in "()!?" for token in tokens for char in token
            )
            / len(tokens),
            "obfuscation_rate": tokens.count("bl0rket") / len(tokens),
        }
        assert {name: actual[name][text_index] for name in expected} == pytest.approx(
            expected
        )
