"""NumPy and Arrow helpers for code that runs on executors.

A list of lists is stored as one flat array and its *offsets*: list ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Odd multipliers with well-distributed bits, from the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[starts[i], starts[i] + lengths[i])`` into one flat array."""
    ends = np.cumsum(lengths, dtype=np.int64)
    shifts = np.repeat(starts - ends + lengths, lengths)
    return shifts + np.arange(len(shifts))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    return np.bincount(parent_indices(offsets), values, len(offsets) - 1)


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of elements that differ from the previous one in any of ``keys``. The first is always true."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs marked by ``is_run_start``."""
    starts = is_run_start.nonzero()[0]
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:]
    ends[-1:] = len(is_run_start)
    return starts, ends - starts


def mix(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def window_hashes(hashes: np.ndarray, width: int, current_width: int = 1) -> np.ndarray:
    """Hash each sliding window of ``width`` elements, given the hashes of windows of ``current_width`` elements."""
    while current_width < width:
        step = min(current_width, width - current_width)
        combined = hashes[:-step] * _HASH_MULTIPLIER
        combined ^= combined >> np.uint64(32)
        combined += hashes[step:]
        combined *= _MIX_MULTIPLIER
        hashes = combined
        current_width = current_width + step
    return hashes


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of ``texts``. Nulls are treated as empty strings."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from UTF-8 bytes and offsets, without copying."""
    return pa.Array.from_buffers(
        pa.large_string(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def string_hashes(texts: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across machines."""
    data, offsets = to_utf8_buffers(texts)
    indexed_bytes = (concat_ranges(1, np.diff(offsets)) << 8 | data).view(np.uint64)
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(mix(indexed_bytes))]
    )
    return mix(np.diff(prefix_sums[offsets]))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of Arrow lists into ``lists.flatten()``."""
    return lengths_to_offsets(pc.list_value_length(lists).to_numpy())


def slices(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split items into balanced contiguous slices whose total size exceeds ``target_size`` by at most one item."""
    offsets = lengths_to_offsets(sizes)
    num_slices = max(1, -(-offsets[-1] // target_size))
    boundaries = np.searchsorted(
        offsets, np.arange(num_slices) * (offsets[-1] / num_slices)
    )
    return [
        slice(start, stop)
        for start, stop in pairwise(sorted({*boundaries.tolist(), len(sizes)}))
    ]


def text_chunks(batches: Iterable[pa.RecordBatch], target_bytes: int) -> Batches:
    """Split batches on row boundaries into chunks with about ``target_bytes`` bytes in the ``text`` column."""
    for batch in batches:
        for row_slice in slices(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), target_bytes
        ):
            yield batch[row_slice]
