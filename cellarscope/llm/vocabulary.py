"""Byte-level BPE vocabulary and rank-based encoding of pre-tokens."""

import base64
import heapq
import os
from collections.abc import Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cellarscope.llm import arrays

# Shorter pre-tokens are encoded as a vectorized batch, one merge each per iteration; longer ones
# are encoded individually with a heap.
LONG_PRETOKEN_LENGTH = 128

_NO_MERGE = np.iinfo(np.int32).max


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Vocabulary(NamedTuple):
    """A BPE vocabulary in which each token's rank is also its ID.

    Attributes:
        tokens: Token bytes indexed by ID; null for unused IDs.
        byte_ids: Token ID of each single byte.
        pairs: Sorted ``left << 32 | right`` keys of all token pairs that concatenate to a token.
        merged: ID of the merged token for each entry in ``pairs``.
    """

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a vocabulary file with a Base64-encoded token, a space and a rank on each line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}
        )

    @classmethod
    def from_ranks(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Build a vocabulary from a token-to-rank map, which must include all 256 single bytes."""
        tokens = [None] * (max(ranks.values()) + 1)
        merges = [(2**63 - 1, _NO_MERGE)]
        for token, rank in ranks.items():
            tokens[rank] = token
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    merges.append(
                        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
                    )
        pairs, merged = np.array(sorted(merges)).T
        byte_ids = np.array([ranks[bytes([value])] for value in range(256)], np.int32)
        return cls(
            pa.array(tokens, pa.binary()),
            byte_ids,
            pairs.copy(),
            merged.astype(np.int32),
        )

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """Encode each non-empty pre-token as little-endian 32-bit token IDs.

        A pre-token found in the vocabulary maps directly to its ID. Otherwise, the adjacent pair
        with the lowest merge rank is merged, leftmost first, until no mergeable pair remains.
        """
        data, offsets = arrays.flatten_bytes(pretokens)
        starts, lengths = offsets[:-1], np.diff(offsets)
        output_ids = np.full(len(data), -1, "<i4")
        output_ids[starts] = (
            pc.index_in(pretokens, self.tokens).fill_null(-1).to_numpy()
        )
        needs_bpe = output_ids[starts] < 0
        is_short = needs_bpe & (lengths < LONG_PRETOKEN_LENGTH)
        is_long = needs_bpe & (lengths >= LONG_PRETOKEN_LENGTH)
        self._merge_side_by_side(data, starts[is_short], lengths[is_short], output_ids)
        for start, end in zip(starts[is_long], offsets[1:][is_long]):
            output_ids[start:end] = self._merge_by_heap(data[start:end])
        is_token_start = output_ids >= 0
        return arrays.to_binary_array(
            output_ids[is_token_start],
            arrays.counts_to_offsets(is_token_start)[offsets],
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        positions = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[positions] == pairs, self.merged[positions], _NO_MERGE
        )

    def _merge_side_by_side(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        output_ids: np.ndarray,
    ) -> None:
        # Append a sentinel to each pre-token to prevent merges across boundaries.
        sizes = lengths + 1
        positions = arrays.ranges(starts, sizes)
        tokens = self.byte_ids[data.take(positions, mode="clip")]
        tokens[np.cumsum(sizes) - 1] = _NO_MERGE
        ranks = self._rank(tokens, np.roll(tokens, -1))
        while len(sizes):
            keys = ranks.astype(np.int64) << 32 | np.arange(len(ranks))
            min_keys = np.minimum.reduceat(keys, np.cumsum(sizes) - sizes)
            can_merge = min_keys >> 32 != _NO_MERGE
            keep_mask = np.repeat(can_merge, sizes)
            finished = np.flatnonzero(~keep_mask & (tokens != _NO_MERGE))
            output_ids[positions[finished]] = tokens[finished]

            left = min_keys[can_merge] & 0xFFFFFFFF
            tokens[left] = ranks[left]
            ranks[left] = self._rank(tokens[left], tokens[left + 2])
            ranks[left - 1] = self._rank(tokens[left - 1], tokens[left])
            keep_mask[left + 1] = False
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
            positions = positions[keep_mask]
            sizes = sizes[can_merge] - 1

    def _merge_by_heap(self, pretoken: np.ndarray) -> list[int]:
        tokens = [*self.byte_ids[pretoken].tolist(), _NO_MERGE]
        next_pos = list(range(1, len(pretoken) + 2))
        prev_pos = list(range(-1, len(pretoken)))
        heap = []

        def push_if_mergeable(left: int, right: int) -> None:
            pair = tokens[left] << 32 | tokens[right]
            pos = self.pairs.searchsorted(pair)
            if self.pairs[pos] == pair:
                heapq.heappush(heap, (int(self.merged[pos]), left, pair))

        for pos in range(len(pretoken) - 1):
            push_if_mergeable(pos, pos + 1)
        while heap:
            rank, left, pair = heapq.heappop(heap)
            right = next_pos[left]
            if tokens[left] << 32 | tokens[right] == pair:
                tokens[left], tokens[right] = rank, -1
                next_pos[left] = next_pos[right]
                prev_pos[next_pos[left]] = left
                push_if_mergeable(prev_pos[left], left)
                push_if_mergeable(left, next_pos[left])
        return tokens[:-1]
