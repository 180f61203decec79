"""Vectorized word splitting and n-gram hashing. Words are delimited by ASCII whitespace."""

import numpy as np

from cellarscope.llm.arrays import GOLDEN_RATIO_64, counts_to_offsets, ranges, mix64


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def split_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end position of every word, and the per-text word offsets."""
    in_word = ~is_whitespace(data)
    mid_word = np.zeros(len(data) + 1, bool)
    mid_word[1:-1] = in_word[:-1] & in_word[1:]
    mid_word[offsets] = False
    starts = np.flatnonzero(in_word & ~mid_word[:-1])
    return (
        starts,
        np.flatnonzero(in_word & ~mid_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def hash_windows(
    word_hashes: np.ndarray, offsets: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a hash of each sliding window of ``window_size`` words, and the per-text offsets.

    A text with fewer words yields a single window, and a text with no words yields none.
    """
    n_words = np.diff(offsets)
    padding = window_size - 1
    starts = offsets[:-1] + padding * np.arange(len(n_words))
    size = len(word_hashes) + padding * len(n_words)
    padded = np.zeros(size + padding, np.uint64)
    padded[ranges(starts, n_words)] = word_hashes
    hashes = padded[:size].copy()
    for step in range(1, window_size):
        hashes *= GOLDEN_RATIO_64
        hashes += padded[step : step + size]
    n_windows = np.maximum(n_words - padding, n_words > 0)
    return mix64(hashes[ranges(starts, n_windows)]), counts_to_offsets(n_windows)
