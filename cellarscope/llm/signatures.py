"""MinHash signatures, and an inverted-index similarity join over the texts within one task."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellarscope.llm import arrays
from cellarscope.llm.words import hash_windows, split_words

_SHINGLES_PER_BATCH = 1 << 15
_LISTS_PER_SKIP = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of words per shingle. Texts are ASCII-lowercased first, and a text
            with fewer words becomes a single shingle.
        threshold: Minimum Jaccard similarity between two shingle sets.
        coordinates: Signature length.
        miss_rate: Maximum probability that a pair exactly at the threshold has too few collisions
            to become a candidate. The probability drops steeply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.min_collisions < 1
        ):
            raise ValueError(
                "No signature of this length can find such near copies that surely"
            )

    @property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates for a candidate pair."""
        n, p = self.coordinates, self.threshold
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_rate for probability in cdf)

    @property
    def prefix_length(self) -> int:
        """Number of coordinates guaranteed to include a collision with every candidate."""
        return self.coordinates - self.min_collisions + 1

    def is_met(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Check the Jaccard threshold exactly, given intersection sizes and summed set sizes."""
        ratio = Fraction(str(self.threshold)).limit_denominator(10**6)
        return ratio.denominator * overlap >= ratio.numerator * (size_sums - overlap)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as a flat array with offsets."""
        data, offsets = arrays.flatten_bytes(pc.ascii_lower(texts))
        starts, ends, offsets = split_words(data, offsets)
        word_hashes = arrays.hash_spans(data, starts, ends)
        shingles, offsets = hash_windows(word_hashes, offsets, self.shingle_words)
        order, run_starts = arrays.group_hashes_by_row(
            shingles, arrays.offsets_to_row_indices(offsets)
        )
        keep_mask = np.zeros(len(shingles), bool)
        keep_mask[order[run_starts]] = True
        return shingles[keep_mask], arrays.counts_to_offsets(keep_mask)[offsets]

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a 64-bit key per text and coordinate, combining the coordinate and its MinHash."""
        seeds = arrays.mix64(
            np.arange(1, self.coordinates + 1, dtype=np.uint64) * arrays.GOLDEN_RATIO_64
        )
        min_hashes = np.zeros((self.coordinates, len(offsets) - 1), np.uint64)
        nonempty_rows = np.flatnonzero(np.diff(offsets))
        for batch in arrays.batch_slices(
            np.diff(offsets)[nonempty_rows], _SHINGLES_PER_BATCH
        ):
            rows = nonempty_rows[batch]
            hashes = shingles[offsets[rows[0]] : offsets[rows[-1] + 1]]
            starts = offsets[rows] - offsets[rows[0]]
            for coordinate, multiplier in enumerate(seeds | np.uint64(1)):
                min_hashes[coordinate, rows] = np.minimum.reduceat(
                    hashes * multiplier, starts
                )
        return arrays.mix64(np.ascontiguousarray(min_hashes.T) + seeds)


class PostingLists:
    """Inverted index from signature key (coordinate and value) to texts, as one sorted array."""

    def __init__(self, signatures: np.ndarray):
        self._n = len(signatures)
        _, list_ids, self._lengths = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        list_ids = list_ids.reshape(signatures.shape)
        self._lists = np.take_along_axis(
            list_ids, np.argsort(self._lengths[list_ids]), axis=1
        )
        self._postings = np.sort(
            (list_ids * self._n + np.arange(self._n)[:, None]).ravel()
        )
        self._texts = self._postings % self._n
        self._begins = arrays.counts_to_offsets(self._lengths)

    def colliding(
        self, row: int, min_collisions: int, eligible: np.ndarray
    ) -> np.ndarray:
        """Return eligible texts that share at least ``min_collisions`` posting lists with ``row``.

        Follows Li, Lu and Lu (2008). The shortest lists (the prefix) are merged in full, since any
        match must appear in one of them. The long lists are probed by binary search, only for
        candidates that can still reach ``min_collisions``.
        """
        n_short = self._lists.shape[1] - min_collisions + 1
        short = self._lists[row, :n_short]
        long = self._lists[row, n_short:]
        counts = np.bincount(
            self._texts[arrays.ranges(self._begins[short], self._lengths[short])]
        )
        candidates = np.flatnonzero((counts > 0) & eligible[: len(counts)])
        counts = counts[candidates]
        while len(candidates) and len(long):
            keys = long[:_LISTS_PER_SKIP, None] * self._n + candidates
            long = long[_LISTS_PER_SKIP:]
            positions = np.searchsorted(self._postings, keys)
            counts = counts + (self._postings.take(positions, mode="clip") == keys).sum(
                axis=0
            )
            can_match = counts + len(long) >= min_collisions
            candidates = candidates[can_match]
            counts = counts[can_match]
        return candidates


def union_near_duplicates(
    texts: pa.Array, labels: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Merge the clusters of near-duplicate texts, keeping the lowest cluster label.

    Texts already in the same cluster are not compared, so a group of duplicates costs one
    comparison per member. Every match is verified against the full shingle sets.
    """
    shingles, offsets = similarity.shingle_sets(texts)
    index = PostingLists(similarity.signatures(shingles, offsets))
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    sizes = np.diff(offsets)
    max_overlap = np.diff(arrays.counts_to_offsets(counts[shingle_ids] > 1)[offsets])
    labels = labels.copy()
    in_query = np.zeros(len(counts), bool)
    min_collisions = similarity.min_collisions

    for row in range(len(texts)):
        eligible = similarity.is_met(
            np.minimum(max_overlap, max_overlap[row]), sizes + sizes[row]
        )
        eligible &= labels != labels[row]
        eligible[:row] = False
        candidates = (
            index.colliding(row, min_collisions, eligible) if eligible.any() else ()
        )
        if not len(candidates):
            continue
        query_shingles = shingle_ids[offsets[row] : offsets[row + 1]]
        in_query[query_shingles] = True
        hits = in_query[
            shingle_ids[arrays.ranges(offsets[candidates], sizes[candidates])]
        ]
        in_query[query_shingles] = False
        overlap = np.add.reduceat(
            hits, arrays.counts_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[similarity.is_met(overlap, sizes[candidates] + sizes[row])]
        labels_to_merge = labels[np.append(matches, row)]
        labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
