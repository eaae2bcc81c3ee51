"""Executor-side kernels for ``repeats``: split texts into fragments, compare them, and merge the matches.

A *window* is a substring of the minimum repeat length. Its *anchor* is its minimizer: the substring of a
fixed, shorter length with the lowest hash. Identical windows therefore have the same anchor regardless of
position. A *fragment* is a run of consecutive windows that share an anchor.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from playmart.llm import arrays
from playmart.llm.arrays import (
    Batches,
    changes,
    mix,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from playmart.llm.packing import Records, joined
from playmart.llm.suffix_array import suffix_arrays

# A run of ``windows`` windows at byte offset ``start``. ``version`` distinguishes texts with the same id.
_LOCATION_FIELDS = [
    ("doc_id", "i8"),
    ("version", "i4"),
    ("start", "i4"),
    ("windows", "u1"),
]
ANCHOR_DTYPE = np.dtype([*_LOCATION_FIELDS, ("anchor", "u8")])
# A match either marks its windows as duplicates or points to identical ones at offset ``source`` of the same text.
MATCH_DTYPE = np.dtype([*_LOCATION_FIELDS, ("source", "i4")])
MARKED, UNDECIDED = -1, -2

MAX_WINDOWS = 23

_SCAN_BYTES = 1 << 16
_SORT_BYTES = 200_000
_MAX_SORT_BATCH_SIZE = 16
_RECUT_FRAGMENTS = 10_000


def to_match_records(
    locations: np.ndarray, source: np.ndarray | int = MARKED
) -> np.ndarray:
    """Return a match record for each record in ``locations``."""
    return convert_records(locations, MATCH_DTYPE, source=source)


def convert_records(
    locations: np.ndarray, dtype: np.dtype, **fields: np.ndarray | int
) -> np.ndarray:
    """Convert records to ``dtype``, copying the location fields, setting ``fields`` and zeroing the rest."""
    records = np.zeros(len(locations), dtype)
    for name, values in (
        {name: locations[name] for name, _ in _LOCATION_FIELDS} | fields
    ).items():
        records[name] = values
    return records


def document_key(records: np.ndarray) -> np.ndarray:
    """Return a hash of each record's ``doc_id``."""
    return mix(records["doc_id"].astype(np.uint64))


def shared_anchor_mask(records: np.ndarray) -> np.ndarray:
    """Return a mask of the records whose anchor occurs in more than one document."""
    order, starts, sizes = _group_by_anchor(records)
    doc_ids = records["doc_id"][order]
    is_shared = np.empty(len(records), bool)
    mismatch_cumsum = lengths_to_offsets(doc_ids != np.repeat(doc_ids[starts], sizes))
    is_shared[order] = np.repeat(
        mismatch_cumsum[starts + sizes] > mismatch_cumsum[starts], sizes
    )
    return is_shared


@dataclass(frozen=True)
class Fragmenter:
    """Extracts and compares fragments for windows of ``length`` bytes."""

    length: int

    @property
    def dtype(self) -> np.dtype:
        """Record dtype of a fragment with zero-padded content. A resolved fragment is a match with no content."""
        return np.dtype(
            [("content", "u8", self._width // 8), ("anchor", "u8"), *MATCH_DTYPE.descr]
        )

    @property
    def _width(self) -> int:
        return -(-(self.length + MAX_WINDOWS - 1) // 8) * 8

    @property
    def _anchor_lengths(self) -> tuple[int, int, int]:
        shortest = max(8, self.length - MAX_WINDOWS + 1)
        return shortest, (shortest + self.length + 1) // 2, self.length

    def scan(self, batches: Batches, dtype: np.dtype) -> Records:
        """Split rows of ``doc_id``, ``version``, ``start`` and ``text`` into fragments or anchor-only records."""
        for batch in batches:
            origins = {
                name: batch[name].to_numpy() for name in ("doc_id", "version", "start")
            }
            yield from self._cut(
                *arrays.to_utf8_buffers(batch["text"]),
                origins,
                self._anchor_lengths[0],
                dtype,
            )

    def recut(self, fragments: np.ndarray, anchor_length: int) -> Records:
        """Split ``fragments`` into shorter ones using longer, more selective anchors."""
        for batch_start in range(0, len(fragments), _RECUT_FRAGMENTS):
            batch = fragments[batch_start : batch_start + _RECUT_FRAGMENTS]
            yield joined(
                list(
                    self._cut(*self._bytes_of(batch), batch, anchor_length, self.dtype)
                )
            )

    def combine(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate fragments, keeping the lowest ``doc_id``. Return them and matches for the duplicates."""
        digests = fragments["anchor"] + fragments["windows"]
        for column in fragments["content"].T:
            digests = mix(digests + column)
        fragments = fragments.take(np.lexsort((fragments["doc_id"], digests)))
        is_new_content = changes(fragments["windows"], *fragments["content"].T)
        starts, sizes = runs(is_new_content)
        is_later_doc = fragments["doc_id"] > np.repeat(
            fragments["doc_id"][starts], sizes
        )
        is_first_in_text = is_new_content | changes(
            fragments["doc_id"], fragments["version"]
        )
        starts, sizes = runs(is_first_in_text)
        sources = np.where(
            is_later_doc, MARKED, np.repeat(fragments["start"][starts], sizes)
        )
        keep_mask = is_first_in_text & ~is_later_doc
        return fragments.compress(keep_mask), to_match_records(
            fragments, sources
        ).compress(~keep_mask)

    def thinned(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Apply ``combine`` only to anchor groups that are too large to suffix-sort together."""
        order, _, sizes = _group_by_anchor(fragments)
        is_oversized = np.repeat(sizes > _MAX_SORT_BATCH_SIZE, sizes)
        distinct, matches = self.combine(fragments.take(order[is_oversized]))
        return joined([fragments.take(order[~is_oversized]), distinct]), matches

    def compare(self, fragments: np.ndarray) -> Records:
        """Yield matches that mark every window in ``fragments`` that also occurs there under a lower ``doc_id``.

        Each anchor's fragments are deduplicated across documents, then concatenated and suffix-sorted.
        Oversized groups are split using longer anchors to keep every sort input small.
        """
        for next_length in (*self._anchor_lengths[1:], None):
            fragments, matches = self.combine(fragments)
            yield matches
            order, starts, sizes = _group_by_anchor(fragments)
            is_oversized = (sizes > _MAX_SORT_BATCH_SIZE) & (next_length is not None)
            sortable_groups = np.flatnonzero((sizes > 1) & ~is_oversized)
            sortable_groups = sortable_groups[np.argsort(sizes[sortable_groups])]
            for chunk in arrays.slices(
                sizes[sortable_groups] * self._width, _SORT_BYTES
            ):
                members = order[
                    concat_ranges(
                        starts[sortable_groups[chunk]], sizes[sortable_groups[chunk]]
                    )
                ]
                yield self._later_windows(
                    fragments.take(members), sizes[sortable_groups[chunk]]
                )
            if not is_oversized.any():
                return
            fragments = joined(
                list(
                    self.recut(
                        fragments.take(order[np.repeat(is_oversized, sizes)]),
                        next_length,
                    )
                )
            )

    def _later_windows(
        self, fragments: np.ndarray, group_sizes: np.ndarray
    ) -> np.ndarray:
        """Mark windows also seen under a lower ``doc_id``. Duplicates are adjacent in their group's suffix array."""
        data, offsets = self._bytes_of(fragments)
        suffixes = suffix_arrays(data, offsets[lengths_to_offsets(group_sizes)])
        parents = np.full(len(data), -1, np.int32)
        parents[concat_ranges(offsets[:-1], fragments["windows"])] = np.repeat(
            np.arange(len(fragments)), fragments["windows"]
        )
        suffixes = suffixes[parents.take(suffixes) >= 0]
        windows = (
            sliding_window_view(data, self.length)[suffixes]
            .view(f"S{self.length}")
            .ravel()
        )
        starts, sizes = runs(changes(windows))
        doc_ids = fragments["doc_id"][parents[suffixes]]
        duplicates = np.sort(
            suffixes[doc_ids > np.repeat(np.minimum.reduceat(doc_ids, starts), sizes)]
        )
        run_starts, run_lengths = runs(changes(duplicates - np.arange(len(duplicates))))
        fragment_indices = parents[duplicates[run_starts]]
        matches = to_match_records(fragments).take(fragment_indices)
        matches["start"] += duplicates[run_starts] - offsets[fragment_indices]
        matches["windows"] = run_lengths
        return matches

    def _bytes_of(self, fragments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = fragments["windows"].astype(np.int64) + self.length - 1
        padded = np.ascontiguousarray(fragments["content"]).view(np.uint8)
        return padded[np.arange(self._width) < sizes[:, None]], lengths_to_offsets(
            sizes
        )

    def _cut(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        origins: np.ndarray | dict,
        anchor_length: int,
        dtype: np.dtype,
    ) -> Records:
        content_masks = (
            np.arange(self._width)
            < np.arange(MAX_WINDOWS + 1)[:, None] + self.length - 1
        )
        for chunk_start in range(0, len(data) - self.length + 1, _SCAN_BYTES):
            chunk = data[chunk_start : chunk_start + _SCAN_BYTES + self.length - 1]
            text_indices, starts, windows, anchors = self._runs_of_windows(
                chunk, offsets - chunk_start, anchor_length
            )
            records = np.empty(len(starts), dtype)
            records["doc_id"], records["version"] = (
                origins["doc_id"][text_indices],
                origins["version"][text_indices],
            )
            records["start"] = (
                origins["start"][text_indices]
                + chunk_start
                + starts
                - offsets[text_indices]
            )
            records["windows"], records["anchor"] = windows, anchors
            if "content" in dtype.names:
                padded = np.concatenate([chunk, np.zeros(self._width, np.uint8)])
                content = (
                    sliding_window_view(padded, self._width)[starts]
                    * content_masks[windows]
                )
                records["content"], records["source"] = (
                    content.view(np.uint64),
                    UNDECIDED,
                )
            yield records

    def _runs_of_windows(
        self, data: np.ndarray, offsets: np.ndarray, anchor_length: int
    ) -> tuple[np.ndarray, ...]:
        """Return each fragment's text index, start offset, window count and nonzero anchor."""
        eight_bytes = np.ndarray(len(data) - 7, np.uint64, data, strides=(1,)).copy()
        minima = _sliding_minimum(
            arrays.window_hashes(eight_bytes, anchor_length, 8),
            self.length - anchor_length + 1,
        )
        is_start = changes(minima)
        is_start[offsets[slice(*np.searchsorted(offsets, [0, len(minima)]))]] = True
        starts, windows = runs(is_start)
        if (too_long := windows > MAX_WINDOWS).any():
            num_splits = (windows[too_long] - 1) // MAX_WINDOWS
            is_start[
                np.repeat(starts[too_long], num_splits)
                + concat_ranges(1, num_splits) * MAX_WINDOWS
            ] = True
            starts, windows = runs(is_start)
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        windows = np.minimum(
            windows, offsets[text_indices + 1] - self.length + 1 - starts
        )
        valid = np.flatnonzero(windows > 0)
        return (
            text_indices[valid],
            starts[valid],
            windows[valid],
            np.maximum(mix(minima[starts[valid]]), 1),
        )

    def spans(self, matches: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Merge matches into maximal byte spans, one row per text. Requires all matches for each text."""
        matches = matches.take(np.lexsort((matches["version"], matches["doc_id"])))
        is_first_in_text = changes(matches["doc_id"], matches["version"])
        # Pack the text index into the high 32 bits so the intervals of all texts can be merged in one pass.
        base = np.cumsum(is_first_in_text) - 1 << 32
        starts = base + matches["start"]
        windows = matches["windows"].astype(np.int64)
        is_marked = matches["source"] == MARKED
        duplicates = concat_ranges(starts[~is_marked], windows[~is_marked])
        sources = concat_ranges(
            (base + matches["source"])[~is_marked], windows[~is_marked]
        )
        starts, ends = _merge_intervals(
            starts[is_marked], (starts + windows)[is_marked]
        )
        while (
            to_mark := np.searchsorted(starts, sources, "right")
            > np.searchsorted(ends, sources, "right")
        ).any():
            starts, ends = _merge_intervals(
                np.append(starts, duplicates[to_mark]),
                np.append(ends, duplicates[to_mark] + 1),
            )
            duplicates = duplicates[~to_mark]
            sources = sources[~to_mark]
        starts, ends = _merge_intervals(starts, ends + self.length - 1)

        first_spans, span_counts = runs(changes(starts >> 32))
        texts = matches.compress(is_first_in_text).take(starts[first_spans] >> 32)
        spans = pa.StructArray.from_arrays(
            [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
        )
        columns = {name: texts[name].copy() for name in ("doc_id", "version")}
        yield pa.record_batch(
            columns
            | {"spans": arrays.list_array(spans, lengths_to_offsets(span_counts))}
        )


def _group_by_anchor(records: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort ``records`` by anchor, and each group's start and size in that order."""
    order = np.argsort(records["anchor"])
    return order, *runs(changes(records["anchor"][order]))


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[is_gap[:-1]], ends[is_gap[1:]]
