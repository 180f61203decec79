"""A size-bounded cache for the results of a per-word transform."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BYTES = 32 << 20


class MemoizedTransform:
    """Memoizes a binary-to-binary column transform so each distinct value is computed only once.

    The cache stops growing at ``MAX_BYTES``, by which point it contains all frequent words.
    """

    def __init__(self, function: Callable[[pa.Array], pa.Array]):
        self._function = function
        self._words = self._results = pa.array([], pa.binary())

    def __call__(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary
        n_cached = len(self._words)
        matches = pc.index_in(self._words, distinct).fill_null(-1).to_numpy()
        result_indices = np.full(len(distinct), -1, np.int32)
        result_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = distinct.filter(result_indices < 0)
        result_indices[result_indices < 0] = n_cached + np.arange(len(cache_misses))

        results = pa.concat_arrays([self._results, self._function(cache_misses)])
        if self._words.nbytes + cache_misses.nbytes + results.nbytes <= MAX_BYTES:
            self._words, self._results = (
                pa.concat_arrays([self._words, cache_misses]),
                results,
            )
        return results.take(result_indices).take(encoded.indices)
