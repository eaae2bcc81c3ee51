"""Tests for language identification. The languages are synthetic: random words over overlapping alphabets."""

import math
import random
from itertools import combinations
from statistics import fmean

import numpy as np
import pytest

from playmart.llm.language import PENALTY, _Texts, fit_language_model
from tests.llm.corpus import documents, make_random_text, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

ALPHABETS = {"aa": "aeinrst", "bb": "aeouklm", "cc": "eiäößsch", "dd": "абвгде"}


def make_training_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "text string, lang string", rows))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (make_random_text(seed, 300, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(20)
    ]
    return fit_language_model(
        make_training_df(
            spark,
            [*rows, *rows[:3], (None, "aa"), ("text", None), ("12 !", "wordless")],
        )
    )


def test_identifies_single_language_of_unseen_text_despite_foreign_word(spark, model):
    assert model.languages == tuple(ALPHABETS)
    langs = [*ALPHABETS] * 10
    rows = [
        (n, f"{make_random_text(100 + n, 4 + 5 * n, ALPHABETS[lang]).title()} kolumak")
        for n, lang in enumerate(langs)
    ]
    predictions = collect_sorted_rows(model.identify(documents(spark, rows)))
    assert [(lang, mixture) for _, lang, _, mixture in predictions] == [
        (lang, [(lang, 1.0)]) for lang in langs
    ]
    assert all(0.9 < score <= 1 for _, _, score, _ in predictions)


@pytest.mark.parametrize("words", [200, 200_000])
def test_recovers_language_proportions_of_mixed_text(spark, model, words):
    proportions = {"cc": 0.1, "aa": 0.3, "dd": 0.6}
    text = " ".join(
        make_random_text(7, int(words * proportion), ALPHABETS[lang])
        for lang, proportion in proportions.items()
    )
    ((_, lang, score, mixture),) = collect_sorted_rows(
        model.identify(documents(spark, [(1, text)]))
    )
    assert (lang, score) == ("dd", pytest.approx(0.6, abs=0.02))
    assert dict(mixture) == pytest.approx(proportions, abs=0.02)


def best_of_all_sets(words):
    """Run EM on every language subset, given per-word likelihoods, and return the best subset's mixture weights."""
    fits = []
    for subset in (
        subset for size in (1, 2, 3) for subset in combinations(range(3), size)
    ):
        weights = [(lang in subset) / len(subset) for lang in range(3)]
        for _ in range(30):
            marginals = [math.sumprod(weights, word) for word in words]
            weights = [
                weight
                * fmean(
                    word[lang] / marginal for word, marginal in zip(words, marginals)
                )
                for lang, weight in enumerate(weights)
            ]
        fits.append(
            (
                sum(map(math.log, marginals))
                - len(subset) * (PENALTY + math.log(len(words)) / 2),
                weights,
            )
        )
    return max(fits)[1]


def test_mixtures_match_exhaustive_search_over_language_subsets():
    rng, texts = random.Random(3), []
    for _ in range(60):
        sampling_weights = [rng.random() ** 3 for _ in range(3)]
        word_langs = rng.choices(range(3), sampling_weights, k=rng.choice([1, 12, 150]))
        texts.append(
            [
                [
                    1 if lang == true_lang else math.exp(-rng.uniform(3, 8))
                    for lang in range(3)
                ]
                for true_lang in word_langs
            ]
        )
    likelihoods = np.array([word for text in texts for word in text], np.float32).T
    mixture_weights, _ = _Texts(
        likelihoods, np.array(list(map(len, texts)))
    ).best_mixtures(PENALTY)
    assert set((mixture_weights > 0).sum(axis=1)) == {1, 2, 3}
    assert mixture_weights == pytest.approx(
        np.array(list(map(best_of_all_sets, texts))), abs=1e-3
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = [(None, None), (1, ""), (1, ""), (2, "12 ½ 🙂 \u0301"), (3, "語")]
    *undetermined_rows, (_, lang, score, _) = collect_sorted_rows(
        model.identify(with_conflicting_columns(documents(spark, rows)))
    )
    assert undetermined_rows == [(doc_id, "und", 0.0, []) for doc_id, _ in rows[:4]]
    assert lang in ALPHABETS and score < 0.9
    assert collect_sorted_rows(model.identify(documents(spark, []))) == []


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0)), ([("same", "zz"), ("same", "yy")], ("yy", 0.5))],
    ids=["nothing", "tie"],
)
def test_predictions_with_empty_or_ambiguous_training_data(spark, rows, expected):
    predictions = fit_language_model(make_training_df(spark, rows)).identify(
        documents(spark, [(1, "same")])
    )
    assert collect_sorted_rows(predictions, "lang_pred", "score") == [expected]


def test_fit_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="at most 2 languages"):
        fit_language_model(
            make_training_df(spark, [("text", lang) for lang in ALPHABETS]),
            cell_bits=25,
        )
