"""Vectorized tokenization of texts into dictionary-encoded words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex

from playmart.llm.arrays import (
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    from_utf8_buffers,
    segment_sums,
    to_utf8_buffers,
)

_BETWEEN, _INSIDE, _ALONE = range(3)

# A matching character is part of a word; one that matches the capture group is a single-character word.
_WORD_CHARACTER = regex.compile(r"\S")
_TERM_CHARACTER = regex.compile(
    r"([\p{Han}\p{Hiragana}\p{Katakana}])|[\p{L}\p{M}\p{N}]"
)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order, as indices into a ``vocabulary`` of distinct words."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> Words:
        """Dictionary-encode a flat array of ``words``, with ``offsets`` marking the text boundaries."""
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def of_lists(cls, word_lists: pa.Array) -> Words:
        """Dictionary-encode an Arrow array with one list of words per text."""
        return cls.of(word_lists.flatten(), list_offsets(word_lists))

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, indexed by vocabulary ID, over the words of each text."""
        nonzero_indices = np.flatnonzero(values.astype(bool)[self.ids])
        return segment_sums(
            values[self.ids[nonzero_indices]],
            np.searchsorted(nonzero_indices, self.offsets),
        )

    def only(self, mask: np.ndarray) -> Words:
        """Filter the words by a boolean ``mask`` over the vocabulary."""
        indices = np.flatnonzero(mask[self.ids])
        return Words(
            self.vocabulary, self.ids[indices], np.searchsorted(indices, self.offsets)
        )

    def replaced(self, replacements: Words) -> Words:
        """Replace each word with zero or more words; ``replacements`` has one text per vocabulary entry."""
        counts = replacements.lengths[self.ids]
        ids = replacements.ids[concat_ranges(replacements.offsets[self.ids], counts)]
        return Words(
            replacements.vocabulary, ids, lengths_to_offsets(counts)[self.offsets]
        )


@dataclass(frozen=True)
class Terms(Words):
    """Words with an ``is_attached`` flag, set if at most one space or hyphen separates a word from the previous one."""

    is_attached: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on whitespace. A null text yields no words."""
    data, offsets = to_utf8_buffers(texts)
    in_word, is_boundary = _classify_bytes(data, _WORD_CHARACTER)
    return _extract_words(data, offsets, in_word, is_boundary)[0]


def split_terms(texts: pa.Array) -> Terms:
    """Split texts into runs of letters, complete numbers such as ``1,250.5``, and single ideographs."""
    data, offsets = to_utf8_buffers(texts)
    in_word, is_boundary = _classify_bytes(data, _TERM_CHARACTER)
    is_digit = data - np.uint8(ord("0")) < 10
    between_digits = np.flatnonzero(is_digit[:-2] & is_digit[2:]) + 1
    within_text = ~np.isin(between_digits, offsets) & ~np.isin(
        between_digits + 1, offsets
    )
    is_digit[
        between_digits[np.isin(data[between_digits], list(b".,")) & within_text]
    ] = True
    is_boundary[1:-1] |= is_digit[1:] != is_digit[:-1]
    in_word |= is_digit
    words, starts = _extract_words(data, offsets, in_word, is_boundary)
    is_attached = in_word[starts - 1] | in_word.take(starts - 2, mode="clip") & np.isin(
        data[starts - 1], list(b" -")
    )
    is_attached[words.offsets[:-1][words.lengths > 0]] = False
    return Terms(words.vocabulary, words.ids, words.offsets, is_attached)


def _classify_bytes(
    data: np.ndarray, pattern: regex.Pattern
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the bytes that belong to a word and of the offsets that force a word boundary."""
    in_word = (_classify_code_points(np.arange(256), pattern) != _BETWEEN).take(data)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    code_points, widths = _decode_code_points(data, lead_offsets)
    unique_code_points, inverse = np.unique(code_points, return_inverse=True)
    classes = _classify_code_points(unique_code_points, pattern)[inverse]
    in_word[concat_ranges(lead_offsets, widths)] = np.repeat(
        classes != _BETWEEN, widths
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[lead_offsets[classes == _ALONE]] = is_boundary[
        (lead_offsets + widths)[classes == _ALONE]
    ] = True
    return in_word, is_boundary


def _classify_code_points(
    code_points: np.ndarray, pattern: regex.Pattern
) -> np.ndarray:
    matches = (pattern.match(chr(code_point)) for code_point in code_points.tolist())
    return np.array(
        [
            _BETWEEN if not match else _ALONE if match.lastindex else _INSIDE
            for match in matches
        ],
        np.uint8,
    )


def _decode_code_points(
    data: np.ndarray, lead_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Decode the multibyte UTF-8 sequences at ``lead_offsets``; return their code points and byte widths."""
    lead_bytes = data[lead_offsets].astype(np.int64)
    widths = 2 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    code_points = lead_bytes & 0x7F >> widths
    for i in (1, 2, 3):
        code_points = np.where(
            i < widths,
            code_points << 6 | data.take(lead_offsets + i, mode="clip") & 0x3F,
            code_points,
        )
    return code_points, widths


def _extract_words(
    data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray, is_boundary: np.ndarray
) -> tuple[Words, np.ndarray]:
    """Return the words and their starting byte offsets."""
    is_boundary[offsets] = True
    is_boundary[1:-1] |= in_word[1:] != in_word[:-1]
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries[:-1]]
    words = from_utf8_buffers(
        data[in_word], lengths_to_offsets(np.diff(boundaries)[is_word])
    )
    starts = boundaries[:-1][is_word]
    return Words.of(words, np.searchsorted(starts, offsets)), starts
