"""Identify each document's languages and their proportions using a mixture model.

Each language is modelled as a distribution over byte n-grams, estimated from all labelled text. Each word is assumed
to be drawn from one of the document's languages. Expectation-maximisation (EM) estimates their proportions, and
a language is added to the mixture only if it improves the log-likelihood by more than a penalty. The approach
follows Lui, Lau and Baldwin, "Automatic Detection and Language Identification of Multilingual Documents" (2014).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm import arrays
from playmart.llm.arrays import Batches
from playmart.llm.words import Words, split_terms

UNDETERMINED = "und"
PENALTY = 20.0

_NGRAM_ORDERS = 4
# The model is broadcast, so cap its size at 256 MB.
_MAX_MODEL_CELLS = 1 << 26
# Interpolation weight of the background distribution (the average over all languages).
_SMOOTHING = 1e-3
# Maximum log-likelihood that a single word, such as a name or a loanword, can count against a language.
_MAX_WORD_EVIDENCE = 8.0
_ITERATIONS = 8
_CHUNK_BYTES = 2 << 20
_LIKELIHOOD_BYTES = 16 << 20

_RESULT_SCHEMA = (
    "lang_pred string, score double, mixture array<struct<lang: string, share: double>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted ``languages``, each with a row of hashed n-gram log probabilities in ``log_chances``."""

    languages: tuple[str, ...]
    log_chances: Broadcast

    def identify(self, docs: DataFrame, penalty: float = PENALTY) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score`` and ``mixture`` for each row, based on its full ``text``.

        The mixture lists each selected ``lang`` by descending ``share`` of the words, and ``lang_pred`` is the
        top language, with ties broken alphabetically. The score is that language's share, or its posterior
        probability if it is the only one. Each additional language is penalised by ``penalty`` plus half the log
        of the word count. Null texts and texts without letters get ``und``, a score of 0 and an empty mixture, as
        do all texts if the model is empty. Ids may be null or duplicated, and other columns are ignored.
        """
        texts = docs.select(
            "doc_id", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text")
        )
        return texts.mapInArrow(
            partial(self._identify, penalty),
            f"doc_id {texts.dtypes[0][1]}, {_RESULT_SCHEMA}",
        )

    def _identify(self, penalty: float, batches: Batches) -> Batches:
        names = pa.array([*self.languages, UNDETERMINED])
        for chunk in arrays.text_chunks(
            batches, min(_CHUNK_BYTES, _LIKELIHOOD_BYTES // len(names))
        ):
            words = _tokenize(chunk["text"])
            is_scorable = (words.lengths > 0) & bool(self.languages)
            shares = np.zeros((len(chunk), len(names)))
            scores = np.zeros(len(chunk))
            if is_scorable.any():
                likelihoods = self._word_likelihoods(words.vocabulary).take(
                    words.ids, axis=1
                )
                texts = _Texts(likelihoods, words.lengths[is_scorable])
                shares[is_scorable, :-1], scores[is_scorable] = texts.best_mixtures(
                    penalty
                )
            order = np.argsort(-shares, axis=1, kind="stable")
            shares = np.take_along_axis(shares, order, axis=1)
            entries = pa.StructArray.from_arrays(
                [names.take(order[shares > 0]), shares[shares > 0]], ["lang", "share"]
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "lang_pred": names.take(
                        np.where(is_scorable, order[:, 0], len(self.languages))
                    ),
                    "score": scores,
                    "mixture": arrays.list_array(
                        entries, arrays.lengths_to_offsets((shares > 0).sum(axis=1))
                    ),
                }
            )

    def _word_likelihoods(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's likelihood per language, relative to its most likely language."""
        log_probs = self.log_chances.value
        totals = np.zeros((len(log_probs), len(vocabulary)), np.float32)
        for buckets, counts in _hash_ngrams(vocabulary, log_probs.shape[1]):
            starts = arrays.lengths_to_offsets(counts)[:-1][counts > 0]
            totals[:, counts > 0] += np.add.reduceat(
                log_probs.take(buckets, axis=1), starts, axis=1
            )
        # Every byte is counted once per n-gram order, so average over the orders instead of summing.
        return np.exp(
            np.maximum(
                (totals - totals.max(axis=0)) / _NGRAM_ORDERS, -_MAX_WORD_EVIDENCE
            )
        )


def fit_language_model(docs: DataFrame, cell_bits: int = 18) -> LanguageModel:
    """Fit a model from the n-gram counts of ``docs`` (``text``, ``lang``), pre-aggregating before the shuffle.

    Each language's n-grams are hashed into ``2**cell_bits`` buckets. The default allows up to 256 languages;
    exceeding the limit raises ``ValueError``. Rows with nulls are dropped, duplicate rows are all counted, and other
    columns are ignored. Languages with no words are omitted, and empty input produces an empty model.
    """
    labelled = docs.select("text", "lang").dropna()
    size = 1 << cell_bits
    max_langs = _MAX_MODEL_CELLS >> cell_bits
    names = (
        docs.select("lang")
        .dropna()
        .distinct()
        .orderBy("lang")
        .limit(max_langs + 1)
        .toArrow()["lang"]
        .to_pylist()
    )
    if len(names) > max_langs:
        raise ValueError(
            f"a model holds at most {max_langs} languages; lower cell_bits for more"
        )
    partial_counts = labelled.mapInArrow(
        partial(_count_ngrams, names, size), "cell long, seen double"
    )
    totals = partial_counts.groupBy("cell").agg(F.sum("seen").alias("seen")).toArrow()

    counts = np.zeros((len(names), size), np.float32)
    counts.flat[totals["cell"].to_numpy()] = totals["seen"].to_numpy()
    has_ngrams = counts.any(axis=1)
    probs = counts[has_ngrams] / counts[has_ngrams].sum(axis=1, keepdims=True)
    background = (probs.sum(axis=0) + 1 / size) / (len(probs) + 1)
    log_probs = np.log((1 - _SMOOTHING) * probs + _SMOOTHING * background)
    languages = tuple(
        name for name, is_observed in zip(names, has_ngrams, strict=True) if is_observed
    )
    return LanguageModel(languages, docs.sparkSession.sparkContext.broadcast(log_probs))


def _count_ngrams(names: list[str], size: int, batches: Batches) -> Batches:
    counts = np.zeros((len(names), size))
    for batch in batches:
        for lang in batch["lang"].unique().to_pylist():
            lang_counts = counts[names.index(lang)]
            for chunk in arrays.text_chunks(
                [batch.filter(pc.equal(batch["lang"], lang))], 2 * _CHUNK_BYTES
            ):
                words = _tokenize(chunk["text"])
                term_freqs = np.bincount(words.ids, minlength=len(words.vocabulary))
                for buckets, ngrams_per_word in _hash_ngrams(words.vocabulary, size):
                    lang_counts += np.bincount(
                        buckets, np.repeat(term_freqs, ngrams_per_word), size
                    )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "seen": counts.flat[cells]})


def _tokenize(texts: pa.Array) -> Words:
    """Split ``texts`` into lowercase terms, excluding numbers."""
    terms = split_terms(texts)
    data, offsets = arrays.to_utf8_buffers(terms.vocabulary)
    is_number = data[offsets[:-1]] - np.uint8(ord("0")) < 10
    return Words(pc.utf8_lower(terms.vocabulary), terms.ids, terms.offsets).only(
        ~is_number
    )


def _hash_ngrams(
    vocabulary: pa.Array, size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram order, yield the hash buckets of the space-padded words' n-grams and the count per word."""
    space, empty = (pa.scalar(text, vocabulary.type) for text in (" ", ""))
    data, offsets = arrays.to_utf8_buffers(
        pc.binary_join_element_wise(space, vocabulary, space, empty)
    )
    ngrams = np.zeros(len(data), np.uint32)
    within_word = np.ones(len(data), bool)
    for order in range(_NGRAM_ORDERS):
        ngrams[: len(data) - order] = ngrams[: len(data) - order] << 8 | data[order:]
        # Multiplicative hashing with 2**32 divided by the golden ratio.
        yield ngrams[within_word] * np.uint32(
            0x9E3779B1
        ) >> 33 - size.bit_length(), np.diff(offsets) - order
        within_word[np.maximum(offsets[1:] - order - 1, offsets[:-1])] = False


@dataclass(frozen=True)
class _Texts:
    """Word ``likelihoods``, one row per language, for a batch of non-empty texts with word counts ``lengths``."""

    likelihoods: np.ndarray
    lengths: np.ndarray

    def best_mixtures(self, penalty: float) -> tuple[np.ndarray, np.ndarray]:
        """Select the best set of languages for each text and return its row of shares and its score.

        Languages are added by descending share in the full mixture. No subset can exceed the full mixture's maximum
        likelihood, so the search stops early for a text once another language cannot outweigh its penalty.
        """
        num_languages = len(self.likelihoods)
        monolingual_loglik = self._per_text(np.log(self.likelihoods))
        best_loglik = monolingual_loglik.max(axis=0)
        shares = (
            np.arange(num_languages)[:, None] == monolingual_loglik.argmax(axis=0)
        ).astype(float)
        scores = 1 / np.exp(monolingual_loglik - best_loglik).sum(axis=0)

        full_mixture, _, upper_bound = self._fit(np.ones(monolingual_loglik.shape))
        ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
        cost = penalty + np.log(self.lengths) / 2
        for num_added in range(1, num_languages):
            if not len(
                active := np.flatnonzero(upper_bound - num_added * cost > best_loglik)
            ):
                break
            mixture, loglik, _ = self._only(active)._fit(
                full_mixture[:, active] * (ranks[:, active] <= num_added)
            )
            is_better = (loglik := loglik - num_added * cost[active]) > best_loglik[
                active
            ]
            active = active[is_better]
            mixture = mixture[:, is_better]
            best_loglik[active], shares[:, active], scores[active] = (
                loglik[is_better],
                mixture,
                mixture.max(axis=0),
            )
        return shares.T, scores

    def _fit(self, shares: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Run EM. Return the shares, their log-likelihood, and an upper bound on its maximum (by concavity)."""
        gradient = 1
        for _ in range(_ITERATIONS):
            shares = shares * gradient
            shares /= shares.sum(axis=0)
            # Clip negligible shares to avoid floating-point underflow, which slows down the arithmetic.
            weights = np.maximum(shares, 1e-20).astype(np.float32)
            word_probs = np.einsum(
                "lw,lw->w", weights.repeat(self.lengths, axis=1), self.likelihoods
            )
            gradient = self._per_text(self.likelihoods / word_probs)
        loglik = self._per_text(np.log(word_probs))
        return shares, loglik, loglik + gradient.max(axis=0) - self.lengths

    def _per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            values, arrays.lengths_to_offsets(self.lengths)[:-1], axis=-1
        ).astype(float)

    def _only(self, indices: np.ndarray) -> "_Texts":
        word_indices = arrays.concat_ranges(
            arrays.lengths_to_offsets(self.lengths)[indices], self.lengths[indices]
        )
        return _Texts(
            self.likelihoods.take(word_indices, axis=1), self.lengths[indices]
        )
