"""Group the sliding windows of texts by an anchor substring that identical windows share.

A *window* is a fixed-length prefix of a suffix. Its *anchor* is a shorter substring chosen by
content alone: a minimiser (Roberts et al., 2004). Adjacent windows usually share an anchor, and a
run of such windows is an *excerpt*. The ``places`` field holds byte offsets into the concatenated
texts.
"""

from dataclasses import dataclass
from hashlib import sha256
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from cellarscope.llm import arrays
from cellarscope.llm.suffix_sort import sort_suffixes

MAX_ANCHOR_BYTES = 32
# NumPy dtypes of the excerpts that represent whole texts.
WHOLE_TEXT_TYPES = np.uint32, np.int32, np.int32, np.int64, (np.uint8, 32)

_POSITIONS_PER_BATCH = 1 << 16


class Excerpts(NamedTuple):
    """A columnar batch of excerpts.

    Attributes:
        keys: 32 bits of the hash used to bucket each excerpt.
        windows: Number of windows in each excerpt.
        places: Byte offset of each excerpt's first window.
        owners: Document id of each excerpt.
        content: Bytes of each excerpt, as a zero-padded row.
    """

    keys: np.ndarray
    windows: np.ndarray
    places: np.ndarray
    owners: np.ndarray
    content: np.ndarray

    def take(self, selection: np.ndarray | slice) -> "Excerpts":
        """Select excerpts by index array, boolean mask or slice."""
        return Excerpts(*(column[selection] for column in self))

    def first_equals(self) -> np.ndarray:
        """Return the index of each excerpt's first occurrence with the lowest document id."""
        count, width = self.content.shape
        starts = width * np.arange(count)
        buckets = self.keys.astype(np.int64) << 16 | self.windows
        return _find_first_occurrences(
            self.content.ravel(), starts, width, buckets, self.owners
        )

    def repeated_windows(
        self, window_bytes: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find runs of windows that also occur in a document with a lower id.

        Returns:
            The excerpt index, byte offset and window count of each run.
        """
        row_indices = arrays.offsets_to_row_indices(
            arrays.counts_to_offsets(self.windows)
        )
        window_offsets = arrays.ranges(0, self.windows)
        doc_ids = self.owners[row_indices]
        starts = row_indices * self.content.shape[1] + window_offsets
        first_indices = _find_first_occurrences(
            self.content.ravel(), starts, window_bytes, self.keys[row_indices], doc_ids
        )
        is_duplicate = doc_ids[first_indices] < doc_ids
        run_starts = np.flatnonzero(
            arrays.run_start_mask(2 * row_indices + is_duplicate)
        )
        run_lengths = np.diff(run_starts, append=len(row_indices))[
            is_duplicate[run_starts]
        ]
        run_starts = run_starts[is_duplicate[run_starts]]
        return (
            row_indices[run_starts],
            self.places[row_indices[run_starts]] + window_offsets[run_starts],
            run_lengths,
        )


@dataclass(frozen=True)
class AnchorConfig:
    """Settings for grouping windows of ``window_bytes`` bytes into excerpts."""

    window_bytes: int

    @property
    def anchor_bytes(self) -> int:
        """Anchor length in bytes, long enough that unrelated texts rarely share an anchor."""
        return min(MAX_ANCHOR_BYTES, self.window_bytes - 8)

    @property
    def max_windows(self) -> int:
        """Maximum number of windows per excerpt; the average is about half this."""
        return self.window_bytes - self.anchor_bytes + 1

    @property
    def width(self) -> int:
        """Maximum excerpt length in bytes."""
        return self.window_bytes + self.max_windows - 1

    @property
    def column_types(self) -> tuple:
        """NumPy dtypes of the :class:`Excerpts` columns."""
        return np.uint32, np.int16, np.int32, np.int64, (np.uint8, self.width)

    def find(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return each excerpt's offset, window count and anchor hash. Excerpts never span texts."""
        byte_ngrams = arrays.uint64_windows(text)
        sizes = np.diff(offsets)
        n_windows = np.maximum(sizes - self.window_bytes + 1, 0)
        mask_run_lengths = np.column_stack([n_windows, sizes - n_windows]).ravel()
        is_window_start = np.repeat(
            np.tile([True, False], len(sizes)), mask_run_lengths
        )

        batches = [np.zeros((3, 0), np.int64)]
        step = _POSITIONS_PER_BATCH - self.max_windows + 1
        for base in range(0, len(text) - self.window_bytes + 1, step):
            anchors = _minimisers(
                byte_ngrams[base : base + _POSITIONS_PER_BATCH], self.max_windows
            )
            anchors[~is_window_start[base : base + len(anchors)]] = -1
            run_starts = np.flatnonzero(arrays.run_start_mask(anchors))
            runs = [
                base + run_starts,
                np.diff(run_starts, append=len(anchors)),
                base + anchors[run_starts],
            ]
            batches.append(np.array(runs)[:, anchors[run_starts] >= 0])

        starts, window_counts, anchors = np.concatenate(batches, axis=1)
        hashes = np.zeros(len(anchors), np.uint64)
        for offset in range(0, self.anchor_bytes, 8):
            hashes = arrays.mix64(
                hashes + byte_ngrams[anchors + min(offset, self.anchor_bytes - 8)]
            )
        return starts, window_counts, hashes

    def content(
        self, text: np.ndarray, starts: np.ndarray, window_counts: np.ndarray
    ) -> np.ndarray:
        """Extract the bytes of each excerpt as a zero-padded row."""
        padded = np.concatenate([text, np.zeros(self.width, np.uint8)])
        rows = sliding_window_view(padded, self.width)[starts]
        rows *= np.arange(self.width) < (window_counts + self.window_bytes - 1)[:, None]
        return rows

    def whole_texts(
        self, text: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
    ) -> Excerpts:
        """Build one excerpt per text with at least one window, using its SHA-256 as the content."""
        window_counts = np.diff(offsets) - self.window_bytes + 1
        row_indices = np.flatnonzero(window_counts > 0)
        digests = b"".join(
            sha256(text[offsets[i] : offsets[i + 1]]).digest() for i in row_indices
        )
        content = np.frombuffer(digests, WHOLE_TEXT_TYPES[-1])
        span_columns = (
            column[row_indices].astype(np.int32) for column in (window_counts, offsets)
        )
        return Excerpts(
            content.view(np.uint32)[:, 0], *span_columns, doc_ids[row_indices], content
        )


def _minimisers(byte_ngrams: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum hash in each sliding window of ``width`` positions.

    Supports at most 65,536 input positions.
    """
    hashes = ((byte_ngrams * arrays.GOLDEN_RATIO_64) >> np.uint64(48)).astype(np.uint32)
    minima = hashes << np.uint32(16) | np.arange(len(byte_ngrams), dtype=np.uint32)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & np.uint32(0xFFFF)).view(np.int32)


def _find_first_occurrences(
    text: np.ndarray,
    starts: np.ndarray,
    prefix_bytes: int,
    buckets: np.ndarray,
    doc_ids: np.ndarray,
) -> np.ndarray:
    """Map each suffix to the first index with the lowest document id in its suffix-array run."""
    order, is_run_start = sort_suffixes(text, starts, prefix_bytes, buckets)
    run_starts = np.flatnonzero(is_run_start)
    run_ids = np.cumsum(is_run_start) - 1
    has_min_id = (
        doc_ids[order] == np.minimum.reduceat(doc_ids[order], run_starts)[run_ids]
    )
    first_indices = np.empty_like(order)
    first_indices[order] = np.minimum.reduceat(
        np.where(has_min_id, order, len(order)), run_starts
    )[run_ids]
    return first_indices
