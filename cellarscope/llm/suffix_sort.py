"""Deep-shallow suffix sorting, based on Manzini and Ferragina (2004).

Multikey quicksort orders the suffixes by their leading bytes, which resolves most of them. The
remaining ties share a long prefix, and each tied group is sorted with a blind trie, which fully
compares a suffix against only one other. Both phases are vectorized across all groups.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cellarscope.llm import arrays

SHALLOW_BYTES = 16

_LEADING_ZEROS = np.array([8 - value.bit_length() for value in range(256)])


def sort_suffixes(
    text: np.ndarray, starts: np.ndarray, depth: int, buckets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by bucket, then by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long.

    Returns:
        The suffix array, as indices into ``starts``, and a mask marking the entries that differ
        from the previous one.
    """
    order = np.argsort(buckets)
    run_starts = arrays.run_start_mask(buckets[order])
    windows = arrays.uint64_windows(text, ">")
    rng = np.random.default_rng(0)
    shallow_depth = min(SHALLOW_BYTES, depth - depth % 8)
    for offset in range(0, shallow_depth, 8):
        tied = np.flatnonzero(arrays.duplicate_run_mask(run_starts))
        symbols = windows[starts[order[tied]] + offset].astype(np.uint64)
        _partition_by_pivots(order, run_starts, tied, symbols, rng)

    tied = np.flatnonzero(arrays.duplicate_run_mask(run_starts))
    if len(tied) and depth > shallow_depth:
        tails = sliding_window_view(text, depth - shallow_depth)[
            starts[order[tied]] + shallow_depth
        ]
        ranks = _PatriciaTries(tails, run_starts[tied], rng).ranks()
        perm = np.argsort(ranks, kind="stable")
        order[tied], run_starts[tied] = order[tied[perm]], arrays.run_start_mask(
            ranks[perm]
        )
    return order, run_starts


def _partition_by_pivots(
    order: np.ndarray,
    run_starts: np.ndarray,
    positions: np.ndarray,
    symbols: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Run one multikey quicksort level: three-way partition groups until only equal symbols tie.

    The partition equal to the pivot drops out of the loop and is split on the next symbol.
    """
    while len(positions):
        group_starts = np.flatnonzero(run_starts[positions])
        sizes = np.diff(group_starts, append=len(positions))
        pivots = np.repeat(symbols[group_starts + rng.integers(1 << 30) % sizes], sizes)
        sides = (symbols >= pivots).astype(np.int8) + (symbols > pivots)
        partition_ids = np.repeat(3 * np.arange(len(group_starts)), sizes) + sides
        counts = np.bincount(partition_ids, minlength=3 * len(group_starts))
        offsets = np.cumsum(counts) - counts
        perm = np.empty(len(positions), np.int64)
        for side in range(3):
            perm[arrays.ranges(offsets[side::3], counts[side::3])] = np.flatnonzero(
                sides == side
            )
        order[positions] = order[positions[perm]]
        run_starts[positions[offsets[counts > 0]]] = True
        needs_split = (sides[perm] != 1) & arrays.duplicate_run_mask(
            run_starts[positions]
        )
        positions = positions[needs_split]
        symbols = symbols[perm[needs_split]]


class _PatriciaTries:
    """One binary Patricia trie per group of strings. A node stores only the bit it branches on.

    ``_slots`` starts with the root of each trie. A slot holds ``~string_id`` for a leaf, or the
    index of the first of two child slots for an internal node.
    """

    def __init__(
        self, strings: np.ndarray, run_starts: np.ndarray, rng: np.random.Generator
    ):
        self._strings = strings
        self._trie = np.cumsum(run_starts) - 1
        self._twin = np.arange(len(strings))
        self._n_tries = self._n_slots = int(run_starts.sum())
        self._slots, self._bits = np.zeros((2, 2 * len(strings)), np.int64)
        self._slots[: self._n_tries] = ~np.flatnonzero(run_starts)
        pending = self._insert_some(np.flatnonzero(~run_starts))
        rng.shuffle(pending)
        while len(pending):
            pending = self._insert_some(pending)

    def ranks(self) -> np.ndarray:
        """Return the left-to-right rank of each string's leaf. Equal strings share a leaf."""
        frontier = self._slots[: self._n_tries].copy()
        while len(internal := np.flatnonzero(frontier >= 0)):
            nodes = frontier[internal]
            frontier[internal] = self._slots[nodes + 1]
            frontier = np.insert(frontier, internal, self._slots[nodes])
        ranks = np.empty(len(self._strings), np.int64)
        ranks[~frontier] = np.arange(len(frontier))
        return ranks[self._twin]

    def _insert_some(self, pending: np.ndarray) -> np.ndarray:
        """Map duplicates to their leaves, insert at most one string per edge, return the rest."""
        bit_limits = np.full(len(pending), 8 * self._strings.shape[1])
        leaves = ~self._slots[self._descend(pending, bit_limits)]
        xor = self._strings[pending] ^ self._strings[leaves]
        byte_index = (xor != 0).argmax(axis=1)
        diff = xor[np.arange(len(pending)), byte_index]
        self._twin[pending[diff == 0]] = leaves[diff == 0]
        pending = pending[diff != 0]
        bits = (8 * byte_index + _LEADING_ZEROS[diff])[diff != 0]

        edges, selected = np.unique(self._descend(pending, bits), return_index=True)
        nodes = self._n_slots + 2 * np.arange(len(edges))
        sides = self._bit(pending[selected], bits[selected])
        self._slots[nodes + sides] = ~pending[selected]
        self._slots[nodes + 1 - sides] = self._slots[edges]
        self._slots[edges], self._bits[nodes] = nodes, bits[selected]
        self._n_slots += 2 * len(edges)
        return np.delete(pending, selected)

    def _descend(self, string_ids: np.ndarray, bit_limits: np.ndarray) -> np.ndarray:
        """Return the slot each string reaches via nodes that branch before its bit limit."""
        slots = self._trie[string_ids]
        active = np.arange(len(string_ids))
        while len(active):
            nodes = self._slots[slots[active]]
            can_descend = (nodes >= 0) & (self._bits[nodes] < bit_limits[active])
            active = active[can_descend]
            nodes = nodes[can_descend]
            slots[active] = nodes + self._bit(string_ids[active], self._bits[nodes])
        return slots

    def _bit(self, string_ids: np.ndarray, bits: np.ndarray) -> np.ndarray:
        return self._strings[string_ids, bits >> 3] >> (7 - (bits & 7)) & 1
