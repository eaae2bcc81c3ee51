"""Suffix array construction by grouping (GSACA), based on Baier, "Linear-time Suffix Sorting" (2016).

Phase 1 groups suffixes by their longest Lyndon prefix, processing the groups in descending order and
linking each suffix to its previous smaller suffix. Phase 2 follows those links to induce the order
within each group. The algorithm needs no lexicographic renaming or recursion.

Both phases are sequential within a text, so they are vectorized across many short texts: each step is
a single array operation over the whole batch.
"""

import numpy as np

from playmart.llm.arrays import changes, concat_ranges, runs


def suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of all texts, as positions in ``data``."""
    lengths = np.diff(offsets)
    # Terminate each text with a sentinel smaller than any byte, and add one more before the first text.
    sentinels = offsets + np.arange(len(offsets))
    is_sentinel = np.zeros(sentinels[-1] + 1, bool)
    is_sentinel[sentinels] = True
    text_ids = np.repeat(np.arange(len(offsets)), np.concatenate([[1], lengths + 1]))
    symbols = text_ids * 257
    symbols[~is_sentinel] += data.astype(np.int64) + 1

    groups = _SuffixGroups(symbols)
    first_slots = sentinels[:-1] + 1
    last_slots = sentinels[1:]
    previous_smaller = _group_by_lyndon_prefix(
        groups, is_sentinel, first_slots, last_slots
    )
    order = _emit_groups(
        groups.group_of, previous_smaller, is_sentinel, first_slots, last_slots
    )
    return (order - text_ids)[~is_sentinel[order]]


class _SuffixGroups:
    """Ordered suffix groups. Each covers a contiguous range of suffix array slots and uses the first as its id."""

    def __init__(self, symbols: np.ndarray) -> None:
        count = len(symbols)
        self.group_of, self.ending_at, self._size, self._listed_at, self._listed = (
            np.zeros((5, count), np.int64)
        )
        # Member lists are written once, in text order. Suffixes that have changed group are skipped on read.
        self._lists = np.empty(2 * count, np.int64)
        self._used = 0
        order = np.sort(symbols << 32 | np.arange(count)) & 2**32 - 1
        starts, sizes = runs(changes(symbols[order]))
        self._open(starts, order, starts, sizes)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes in ``groups``, in text order within each group."""
        counts = self._listed[groups]
        candidates = self._lists[concat_ranges(self._listed_at[groups], counts)]
        return candidates[self.group_of[candidates] == groups.repeat(counts)]

    def promote(self, suffixes: np.ndarray, run_lengths: np.ndarray) -> None:
        """Split ``suffixes`` into new groups directly above their current ones, by ascending ``run_lengths``."""
        keys = self.group_of[suffixes] << 32 | run_lengths
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts, num_moved = runs(changes(keys >> 32))
        old_groups = keys[starts] >> 32
        num_remaining = self._size[old_groups] = self._size[old_groups] - num_moved
        self.ending_at[old_groups + np.maximum(num_remaining, 1) - 1] = old_groups
        starts, sizes = runs(changes(keys))
        self._open(
            concat_ranges(old_groups + num_remaining, num_moved)[starts],
            suffixes[order],
            starts,
            sizes,
        )

    def _open(
        self,
        groups: np.ndarray,
        suffixes: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self.group_of[suffixes] = groups.repeat(sizes)
        self.ending_at[groups + sizes - 1] = groups
        self._size[groups] = self._listed[groups] = sizes
        self._listed_at[groups] = self._used + starts
        self._lists[self._used : self._used + len(suffixes)] = suffixes
        self._used += len(suffixes)


def _group_by_lyndon_prefix(
    groups: _SuffixGroups, is_sentinel: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Refine each text's ``groups`` from slot ``high`` down to ``low`` and return the previous smaller suffix array.

    Unprocessed suffixes are kept in a doubly linked list. Once all higher groups are unlinked, the nearest
    suffix to the left in a different group is the previous smaller suffix. Its Lyndon prefix is extended by
    the group's prefix once for each consecutive group member that follows it.
    """
    positions = np.arange(len(is_sentinel))
    left = positions - 1
    right = positions + 1
    previous_smaller = np.zeros_like(positions)
    while (is_active := high > low).any():
        low = low[is_active]
        current_groups = groups.ending_at[high[is_active]]
        members = groups.members(current_groups)
        left_neighbours = left[members]
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = left_neighbours[1:] != members[:-1]
        run_starts, run_lengths = runs(is_run_start)
        predecessors = left_neighbours[run_starts]
        successors = right[members[run_starts + run_lengths - 1]]
        previous_smaller[members] = predecessors.repeat(run_lengths)
        right[predecessors], left[successors] = successors, predecessors
        in_text = ~is_sentinel[predecessors]
        groups.promote(predecessors[in_text], run_lengths[in_text])
        high = current_groups - 1
    return previous_smaller


def _emit_groups(
    group_of: np.ndarray,
    previous_smaller: np.ndarray,
    is_sentinel: np.ndarray,
    slot: np.ndarray,
    last_slot: np.ndarray,
) -> np.ndarray:
    """Fill each text's suffix array slots in ascending order, starting with its sentinel.

    The suffixes whose Lyndon prefix ends just before an emitted suffix are its predecessor and the
    predecessor's chain of previous smaller suffixes. Each is the smallest remaining suffix in its group.
    """
    order = np.zeros_like(group_of)
    next_free = np.arange(len(group_of))
    is_placed = is_sentinel.copy()
    order[slot] = last_slot
    cursor = last_slot - 1
    while len(slot):
        is_pending = ~is_placed[cursor]
        suffixes = cursor[is_pending]
        groups = group_of[suffixes]
        free_slots = next_free[groups]
        order[free_slots], next_free[groups], is_placed[suffixes] = (
            suffixes,
            free_slots + 1,
            True,
        )
        cursor[is_pending] = previous_smaller[suffixes]
        chain_ended = is_placed[cursor]
        slot = slot + chain_ended
        if not (is_active := slot <= last_slot).all():
            slot, last_slot, cursor, chain_ended = (
                array[is_active] for array in (slot, last_slot, cursor, chain_ended)
            )
        cursor = np.where(chain_ended, order[slot] - 1, cursor)
    return order
