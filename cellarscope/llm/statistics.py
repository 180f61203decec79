"""Per-document text counts, and the features derived from them for quality models."""

from string import ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellarscope.llm import arrays
from cellarscope.llm.frames import AliasedFrame, text_udf
from cellarscope.llm.words import hash_windows, split_words

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_marks",
)

# Square roots stabilize the variance of proportions. The smoothing constants shrink the statistics
# of very short texts, which are mostly noise, towards those of ordinary prose.
STATISTICS = {
    "word_length": "ln(({word_chars} + 110) / ({n_words} + 20))",
    "symbols": "sqrt({n_symbols} / ({word_chars} + 100))",
    "capitals": "sqrt(({n_capitals} + 2) / ({word_chars} + 100))",
    "marks": "sqrt(({n_marks} + 3) / ({word_chars} + 100))",
    "digits": "sqrt({n_digits} / ({word_chars} + 100))",
    "variety": "ln({n_distinct_words} + 20) / ln({n_words} + 20)",
    "repeated_words": "sqrt({n_repeat_words} / ({n_words} + 20))",
    "repeated_lines": "sqrt({n_dup_lines} / ({n_lines} + 5))",
}

_CHAR_CLASSES = {"n_marks": punctuation, "n_symbols": SYMBOLS}
_CHAR_CLASSES |= {"n_capitals": ascii_uppercase, "n_digits": digits}
_OTHER = len(_CHAR_CLASSES)
_UNCOUNTED = len(_CHAR_CLASSES) + 1


def with_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add count columns computed over each full text. All counts are 0 for null or empty text.

    - ``n_words``, ``n_distinct_words``: total and distinct words, split on ASCII whitespace.
    - ``word_chars``: code points in words.
    - ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_marks``: characters in ``#*$%&|<>``, A-Z,
      0-9 and the remaining ASCII punctuation, respectively.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words in five-word windows that occur more than once in the text.

    Words, windows and lines are compared by 64-bit hash. No shuffle is required.
    """
    rows = AliasedFrame(docs)
    counts_udf = text_udf(_compute_counts, ", ".join(f"{name} long" for name in COUNTS))
    counts_df = rows.frame.withColumn("counts", counts_udf(rows.text(text_col)))
    return rows.finish(counts_df.select("*", "counts.*"), *COUNTS)


def statistic_exprs(rows: AliasedFrame) -> list[str]:
    """Return ``STATISTICS`` as SQL expressions over the columns from :func:`with_statistics`."""
    column_names = {name: rows.name(name) for name in COUNTS}
    return [formula.format(**column_names) for formula in STATISTICS.values()]


def _compute_counts(texts: pa.Array) -> pa.Array:
    data, offsets = arrays.flatten_bytes(texts)
    starts, ends, word_offsets = split_words(data, offsets)
    word_hashes = arrays.hash_spans(data, starts, ends)
    line_hashes, line_offsets = _hash_nonblank_lines(data, offsets, starts)
    counts = _count_characters(data, offsets) | {
        "n_words": np.diff(word_offsets),
        "n_distinct_words": _count_distinct(word_hashes, word_offsets),
        "n_repeat_words": _count_repeat_words(word_hashes, word_offsets),
        "n_lines": np.diff(line_offsets),
        "n_dup_lines": np.diff(line_offsets)
        - _count_distinct(line_hashes, line_offsets),
    }
    return pa.StructArray.from_arrays(
        [pa.array(counts[name]) for name in COUNTS], COUNTS
    )


def _count_characters(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    byte_to_class = np.full(256, _OTHER, np.uint8)
    for class_id, characters in enumerate(_CHAR_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_id
    byte_to_class[[32, *range(9, 14), *range(0x80, 0xC0)]] = _UNCOUNTED
    n_texts = len(offsets) - 1
    n_classes = _UNCOUNTED + 1
    bins = np.repeat(
        np.arange(n_texts) * n_classes, np.diff(offsets)
    ) + byte_to_class.take(data)
    counts = np.bincount(bins, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )
    return dict(zip(_CHAR_CLASSES, counts.T)) | {
        "word_chars": counts[:, :_UNCOUNTED].sum(axis=1)
    }


def _hash_nonblank_lines(
    data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    newlines = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([offsets[1:], newlines]))
    has_words = np.searchsorted(word_starts, starts) < np.searchsorted(
        word_starts, ends
    )
    starts, ends = starts[has_words], ends[has_words]
    return arrays.hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def _count_distinct(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    rows = arrays.offsets_to_row_indices(offsets)
    order, run_starts = arrays.group_hashes_by_row(hashes, rows)
    return np.bincount(rows[order[run_starts]], minlength=len(offsets) - 1)


def _count_repeat_words(word_hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    window_hashes, window_offsets = hash_windows(word_hashes, offsets, REPEAT_WINDOW)
    rows = arrays.offsets_to_row_indices(window_offsets)
    order, run_starts = arrays.group_hashes_by_row(window_hashes, rows)
    repeated_windows = order[arrays.duplicate_run_mask(run_starts)]
    window_starts = (
        repeated_windows + (offsets - window_offsets)[rows[repeated_windows]]
    )
    is_covered = np.zeros(len(word_hashes), bool)
    for step in range(REPEAT_WINDOW):
        is_covered[window_starts + step] = True
    return np.diff(arrays.counts_to_offsets(is_covered)[offsets])
