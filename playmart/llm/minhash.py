"""Executor-side kernels for ``jaccard``: compute MinHash signatures, then prune and verify candidate pairs."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from playmart.llm import arrays
from playmart.llm.arrays import lengths_to_offsets, concat_ranges
from playmart.llm.words import Words, split_words

# MinHash values are truncated to 16 bits, so each band packs into 64 bits.
VALUES_PER_BAND = 4
BAND_BYTES = 8

_VALUES_PER_STEP = 32
_PAIRS_PER_BATCH = 1 << 16


@dataclass(frozen=True)
class Similarity:
    """Match criterion: Jaccard similarity of at least ``threshold`` over shingles of ``shingle_words`` words.

    A pair is skipped by LSH or pruned only when its probability of being similar is below ``tolerance``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-7

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0.4 <= self.threshold < 1
            or not 0 < self.tolerance < 1
        ):
            raise ValueError(
                "shingles need a word, the threshold must be from 0.4 to below 1, the tolerance below 1"
            )

    @property
    def bands(self) -> int:
        """Number of bands that keeps the miss rate at the threshold within ``tolerance``, rounded up to whole steps."""
        min_bands = math.log(self.tolerance) / math.log1p(
            -(self.threshold**VALUES_PER_BAND)
        )
        bands_per_step = _VALUES_PER_STEP // VALUES_PER_BAND
        return math.ceil(min_bands / bands_per_step) * bands_per_step

    def least_matches(self) -> list[int]:
        """Return the minimum cumulative number of matching values a pair needs to pass each pruning step.

        Under a uniform prior, m matches in n values give the similarity a Beta(m + 1, n - m + 1) posterior.
        Its mass above the threshold t equals the Binomial(n + 1, t) CDF at m.
        """
        sample_sizes = range(
            _VALUES_PER_STEP, self.bands * VALUES_PER_BAND + 1, _VALUES_PER_STEP
        )
        posteriors = (
            accumulate(_binomial_pmf(n + 1, m, self.threshold) for m in range(n))
            for n in sample_sizes
        )
        return [
            sum(prob < self.tolerance for prob in posterior) for posterior in posteriors
        ]

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's word count and MinHash signature."""
        words = split_words(pc.utf8_lower(texts))
        padded, starts, offsets = self._shingle_starts(words)
        word_hashes = np.append(arrays.string_hashes(words.vocabulary), np.uint64(0))[
            padded
        ]
        shingles = (
            arrays.mix(arrays.window_hashes(word_hashes, self.shingle_words)[starts])
            >> 32
        ).astype(np.uint32)
        seeds = np.arange(1, self.bands * VALUES_PER_BAND + 1, dtype=np.uint64)
        multipliers = arrays.mix(seeds).astype(np.uint32) | 1
        minhashes = [
            np.minimum.reduceat(shingles * multiplier, offsets[:-1])
            for multiplier in multipliers
        ]
        return words.lengths, np.stack(minhashes, axis=1).astype(np.uint16)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as collision-free ids, along with the per-text offsets."""
        padded, starts, offsets = self._shingle_starts(
            split_words(pc.utf8_lower(texts))
        )
        shingle_ids, covered = padded, 1
        while covered < self.shingle_words:
            step = min(covered, self.shingle_words - covered)
            pairs = pa.array(shingle_ids[:-step] << 32 | shingle_ids[step:])
            shingle_ids = pairs.dictionary_encode().indices.to_numpy().astype(np.int64)
            covered = covered + step
        return _deduplicate_lists(
            arrays.parent_indices(offsets), shingle_ids[starts], len(texts)
        )

    def are_similar(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Test exact Jaccard similarity for pairs of the sets at ``offsets``. Pairs must be sorted by ``left``."""
        sizes = np.diff(offsets)
        total = sizes[left] + sizes[right]
        diff_sizes = _symmetric_difference_sizes(
            shingles[offsets[0] : offsets[-1]], offsets - offsets[0], left, right
        )
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return (total - diff_sizes) * threshold.denominator >= (
            total + diff_sizes
        ) * threshold.numerator

    def _shingle_starts(
        self, words: Words
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pad short texts to one shingle. Return the word ids, shingle start positions, and their per-text offsets."""
        lengths = np.maximum(words.lengths, self.shingle_words)
        text_offsets = lengths_to_offsets(lengths)
        padded = np.full(text_offsets[-1], len(words.vocabulary))
        padded[concat_ranges(text_offsets[:-1], words.lengths)] = words.ids
        counts = lengths - self.shingle_words + 1
        return (
            padded,
            concat_ranges(text_offsets[:-1], counts),
            lengths_to_offsets(counts),
        )


def find_candidate_pairs(
    signatures: np.ndarray, split: int, bands: np.ndarray, min_matches: list[int]
) -> np.ndarray:
    """Return the adjacency matrix of row pairs that first collide in one of ``bands`` and pass every pruning step.

    Rows before ``split`` are paired with the remaining rows, or with each other if none remain.
    """
    num_rows = len(signatures)
    right_block_start = split % num_rows
    band_keys = signatures.view(np.uint64)
    is_tile_band = np.zeros(band_keys.shape[1], bool)
    is_tile_band[bands] = True
    steps = signatures.reshape(num_rows, -1, _VALUES_PER_STEP)
    candidates = np.zeros((num_rows, num_rows), bool)
    batch_size = max(1, _PAIRS_PER_BATCH // num_rows)
    for left_start in range(0, split, batch_size):
        right_start = max(left_start, right_block_start)
        collisions = (
            band_keys[left_start : min(split, left_start + batch_size), None]
            == band_keys[right_start:]
        )
        left, right = is_tile_band[collisions.argmax(axis=2)].nonzero()
        left = left + left_start
        right = right + right_start
        is_candidate = left < right
        matches = np.zeros(len(left), np.int64)
        for step, required_matches in enumerate(min_matches):
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate] + (
                steps[left, step] == steps[right, step]
            ).sum(axis=1)
            if not (is_candidate := matches >= required_matches).any():
                break
        candidates[left[is_candidate], right[is_candidate]] = True
    return candidates


def connected_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest index in its connected component, given edges (``left``, ``right``)."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def _binomial_pmf(trials: int, successes: int, prob: float) -> float:
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(successes + 1)
        - math.lgamma(trials - successes + 1)
    )
    return math.exp(
        log_coefficient
        + successes * math.log(prob)
        + (trials - successes) * math.log1p(-prob)
    )


def _deduplicate_lists(
    parents: np.ndarray, values: np.ndarray, num_lists: int
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(parents << 32 | values)
    keys = keys[arrays.changes(keys)]
    return keys & 2**32 - 1, np.searchsorted(keys, np.arange(num_lists + 1) << 32)


def _symmetric_difference_sizes(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the size of the symmetric difference of each pair of sets.

    Each set is first delta-encoded against the values present in a majority of sets. This preserves all
    pairwise differences and makes the sets of near duplicates very small.
    """
    num_sets = len(offsets) - 1
    _, values, doc_freqs = np.unique(values, return_inverse=True, return_counts=True)
    parents = arrays.parent_indices(offsets)
    is_majority = 2 * doc_freqs > num_sets
    is_majority_entry = is_majority[values]
    is_missing = np.ones((num_sets, is_majority.sum()), bool)
    is_missing[
        parents[is_majority_entry],
        (np.cumsum(is_majority) - 1)[values[is_majority_entry]],
    ] = False
    missing_rows, missing_cols = is_missing.nonzero()
    deltas = np.append(
        values[~is_majority_entry], is_majority.nonzero()[0][missing_cols]
    )
    values, offsets = _deduplicate_lists(
        np.append(parents[~is_majority_entry], missing_rows), deltas, num_sets
    )

    sizes = np.diff(offsets)
    overlaps = np.zeros(len(left), np.int64)
    in_left_set = np.zeros(len(doc_freqs), bool)
    for start, length in zip(*arrays.runs(arrays.changes(left)), strict=True):
        left_set = values[offsets[left[start]] : offsets[left[start] + 1]]
        right_ids = right[start : start + length]
        in_left_set[left_set] = True
        matches = in_left_set[
            values[concat_ranges(offsets[right_ids], sizes[right_ids])]
        ].nonzero()[0]
        overlaps[start : start + length] = np.diff(
            np.searchsorted(matches, lengths_to_offsets(sizes[right_ids]))
        )
        in_left_set[left_set] = False
    return sizes[left] + sizes[right] - 2 * overlaps
