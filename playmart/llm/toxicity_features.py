"""Dense text features for the ``toxicity`` model."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from playmart.llm import arrays
from playmart.llm.words import Words, split_words

# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    du dich dir dein deine deinen deiner euch euer
    tu toi te ton ta tes vous votre vos
    tú ti tus usted ustedes vosotros
""".split()

# Minimum lexicon weights for a word to count as a definite, likely or possible insult.
TIERS = (0.9, 0.6, 0.35)

_STEM_LETTERS = 5
_NEAR_WORDS = 4

# Punctuation to trim from both ends of a token, and leetspeak substitutions for letters.
_OUTER_MARKS = ".,;:!?\"'()[]{}<>«»„“”‘’…¿¡-_*#%&|"
_LEETSPEAK_MAP = str.maketrans("013457@$!", "oieastasi")

_LETTERS = regex.compile(r"[\p{L}\p{M}]+")
_SYMBOL_RUN = regex.compile(r"[@$!]{3,}")
_REPEATED_LETTERS = regex.compile(r"([a-z])\1\1+")
_SPELLED_OUT = regex.compile(r"\p{L}(?:[._*-]\p{L}){2,}")
_OBFUSCATION = regex.compile(r"\p{L}[013457@$!*]+\p{L}|^[013457@$]\p{L}{3}|([a-z])\1\1")


class TokenizedTexts:
    """A batch of texts as raw ``tokens`` and normalized ``words`` (lowercased, deobfuscated, letters only)."""

    def __init__(self, texts: pa.Array) -> None:
        self.tokens = split_words(texts)
        trimmed = pc.utf8_lower(pc.utf8_trim(self.tokens.vocabulary, _OUTER_MARKS))
        needs_cleaning = ~_to_numpy_mask(pc.utf8_is_alpha(trimmed)) | _is_elongated(
            trimmed
        )
        deobfuscated = [
            _deobfuscate(token) for token in trimmed.filter(needs_cleaning).to_pylist()
        ]
        self.is_disguised = np.zeros(len(trimmed), bool)
        self.is_disguised[needs_cleaning] = [
            was_obfuscated for _, was_obfuscated in deobfuscated
        ]

        singletons = arrays.list_array(trimmed, np.arange(len(trimmed) + 1))
        word_lists = pa.concat_arrays(
            [
                singletons,
                pa.array([words for words, _ in deobfuscated], singletons.type),
            ]
        )
        list_idx = np.where(
            needs_cleaning,
            len(trimmed) + np.cumsum(needs_cleaning) - 1,
            np.arange(len(trimmed)),
        )
        self.words = self.tokens.replaced(Words.of_lists(word_lists.take(list_idx)))

    def stems(self) -> Words:
        """Return each word's fixed-length prefix with a trailing hyphen, so that inflected forms share a stem."""
        prefixes = pc.utf8_slice_codeunits(self.words.vocabulary, 0, _STEM_LETTERS)
        stems = pc.utf8_replace_slice(
            prefixes, _STEM_LETTERS, _STEM_LETTERS, "-"
        ).dictionary_encode()
        return Words(
            stems.dictionary,
            stems.indices.to_numpy().take(self.words.ids),
            self.words.offsets,
        )


@dataclass(frozen=True)
class Lexicon:
    """Words and stems with ``weights`` from 0 to 1. Each row of weights is a *view*, fitted on one set of labels."""

    terms: pa.Array
    weights: np.ndarray

    def hits(
        self, words: Words, views: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the position, text index and weight of each lexicon match in ``words``."""
        term_idx = (
            pc.index_in(words.vocabulary, self.terms)
            .fill_null(-1)
            .to_numpy()
            .take(words.ids)
        )
        positions = np.flatnonzero(term_idx >= 0)
        text_idx = np.searchsorted(words.offsets, positions, "right") - 1
        return positions, text_idx, self.weights[views[text_idx], term_idx[positions]]


def features(
    texts: pa.Array, lexicon: Lexicon, views: np.ndarray
) -> dict[str, np.ndarray]:
    """Return feature arrays keyed by name, using each text's lexicon view. Null texts are treated as empty."""
    tokenized = TokenizedTexts(texts)
    return _lexicon_features(tokenized, lexicon, views) | _style_features(tokenized)


def _lexicon_features(
    tokenized: TokenizedTexts, lexicon: Lexicon, views: np.ndarray
) -> dict[str, np.ndarray]:
    num_texts = len(views)
    word_counts = np.maximum(tokenized.words.lengths, 1)
    positions, text_idx, weights = lexicon.hits(tokenized.words, views)
    result = {
        "words": tokenized.words.lengths,
        "strongest": np.zeros(num_texts),
        "second_person_proximity": np.zeros(num_texts),
    }
    np.maximum.at(result["strongest"], text_idx, weights)
    for tier in TIERS:
        result[f"hits_{tier}"] = np.bincount(
            text_idx[weights >= tier], minlength=num_texts
        )
        result[f"density_{tier}"] = result[f"hits_{tier}"] / word_counts
    result["weighted_density"] = (
        np.bincount(text_idx, weights**4, num_texts) / word_counts
    )
    _, stem_text_idx, stem_weights = lexicon.hits(tokenized.stems(), views)
    result["stem_density"] = (
        np.bincount(stem_text_idx, stem_weights**4, num_texts) / word_counts
    )

    is_second_person = _to_numpy_mask(
        pc.is_in(tokenized.words.vocabulary, pa.array(SECOND_PERSON, pa.large_string()))
    )
    distances = _distances(
        positions,
        text_idx,
        np.flatnonzero(is_second_person[tokenized.words.ids]),
        tokenized.words.offsets,
    )
    np.maximum.at(result["second_person_proximity"], text_idx, weights**4 / distances)
    result["addressed_hits"] = np.bincount(
        text_idx[(distances <= _NEAR_WORDS) & (weights >= TIERS[1])],
        minlength=num_texts,
    )
    result["second_person_rate"] = tokenized.words.total(is_second_person) / word_counts
    return result


def _style_features(tokenized: TokenizedTexts) -> dict[str, np.ndarray]:
    tokens = tokenized.tokens
    token_counts = np.maximum(tokenized.tokens.lengths, 1)
    vocabulary = tokens.vocabulary
    lengths = pc.utf8_length(vocabulary).to_numpy()
    per_token = {
        "capitals_rate": _to_numpy_mask(pc.utf8_is_upper(vocabulary)) & (lengths > 2),
        "exclamation_rate": pc.count_substring(vocabulary, "!").to_numpy(),
        "question_rate": pc.count_substring(vocabulary, "?").to_numpy(),
        "punctuation_rate": lengths
        - pc.utf8_length(pc.utf8_trim(vocabulary, _OUTER_MARKS)).to_numpy(),
        "obfuscation_rate": tokenized.is_disguised,
    }
    return {
        name: tokens.total(values) / token_counts for name, values in per_token.items()
    }


def _distances(
    positions: np.ndarray,
    text_idx: np.ndarray,
    targets: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return each position's distance to the nearest other target in the same text, or infinity if there is none."""
    targets = np.concatenate([[-1], targets, offsets[-1:]])
    prev_targets = targets[np.searchsorted(targets, positions) - 1]
    next_targets = targets[np.searchsorted(targets, positions, "right")]
    prev_distances = np.where(
        prev_targets >= offsets[text_idx], positions - prev_targets, np.inf
    )
    return np.minimum(
        prev_distances,
        np.where(
            next_targets < offsets[text_idx + 1], next_targets - positions, np.inf
        ),
    )


def _deobfuscate(token: str) -> tuple[list[str], bool]:
    """Return a token's normalized words and whether it was obfuscated, as in ``1d10t``, ``f.o.o.l`` or ``stuuupid``."""
    if _SPELLED_OUT.fullmatch(token):
        return [token[::2]], True
    token = _SYMBOL_RUN.sub(" ", token)
    if not _OBFUSCATION.search(token):
        return _LETTERS.findall(token), False
    return (
        _LETTERS.findall(_REPEATED_LETTERS.sub(r"\1", token.translate(_LEETSPEAK_MAP))),
        True,
    )


def _is_elongated(tokens: pa.Array) -> np.ndarray:
    data, offsets = arrays.to_utf8_buffers(tokens)
    triple_starts = np.flatnonzero((data[2:] == data[1:-1]) & (data[2:] == data[:-2]))
    token_idx = np.searchsorted(offsets, triple_starts, "right") - 1
    return (
        np.bincount(
            token_idx[triple_starts + 3 <= offsets[token_idx + 1]],
            minlength=len(tokens),
        )
        > 0
    )


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
