"""Synthetic corpora and pure-Python reference implementations of the corpus operators."""

import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")

# Syllables for three synthetic test languages.
SYLLABLES = {
    "aa": "ka lo mi ra tu ne sa vi po do la ri".split(),
    "bb": "sch ung ei ter lich ver keit ö st pf zu ge".split(),
    "cc": "на ко ли ст ра ве то ми ду же по сь".split(),
}

# Synthetic edge cases: null, blank, no letters, multi-byte characters, control bytes, a huge word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 !!",
    "a\x00b \x00",
    "Ünï cödé  日本語のテキスト 😀😀 é İ",
    "it's we'll <|endoftext|> they're\n\n\n  end  ",
    "a" * 40_000,
    "one two three four five " * 3000,
]


def generate_prose(seed: int, n_words: int = 120, lang: str = "aa") -> str:
    """Generate synthetic text with sentences and line breaks."""
    rng, words = random.Random(seed), []
    for i in range(n_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        separator = "." + rng.choice("  \n") if i % 11 == 10 else " "
        words.append((word.capitalize() if i % 11 == 0 else word) + separator)
    return "".join(words).strip()


def generate_corrupted_text(seed: int, lang: str = "aa") -> str:
    """Generate synthetic text corrupted in one of four ways, selected by the seed."""
    words = generate_prose(seed, lang=lang).split()
    return [
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        " | ".join(words),
        " ".join(word for word in words[:4] for _ in range(30)),
    ][seed % 4]


def create_documents_df(spark, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text[, lang[, source]])`` tuples."""
    padded_rows = [
        (*row, "aa", "web")[:4] if len(row) != 3 else (*row, "web") for row in rows
    ]
    return spark.createDataFrame(
        [(*row, row[1] and len(row[1]) or 0) for row in padded_rows], DOCUMENT_SCHEMA
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows with edge-case texts, null and extreme IDs, a duplicate row and a reused ID."""
    duplicate_id_rows = [
        (None, generate_prose(1)),
        (None, None),
        (50, generate_prose(2)),
        (50, generate_prose(2)),
        (50, generate_prose(3)),
    ]
    return [
        *enumerate(EDGE_CASE_TEXTS),
        *duplicate_id_rows,
        (-(2**62), generate_prose(4)),
        (2**62, generate_prose(1)),
    ]


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns with edge-case names and types, some colliding with internal column names."""
    names = dict.fromkeys(("_0", "_1", "key", "block", "salt", "a.b", *names))
    return df.select(
        "*",
        *[F.lit("extra").alias(name) for name in (*names, "twice", "twice")],
        F.create_map(F.lit("k"), F.lit(1)).alias("mapping"),
        F.lit("2020-01-02 03:04:05").cast("timestamp").alias("seen_at"),
    )


def assert_extra_columns_pass_through(
    operator, df: DataFrame, *internal_cols: str
) -> None:
    """Assert extra columns don't affect results and are preserved unless outputs replace them."""
    baseline_df = operator(df)
    output_cols = [name for name in baseline_df.columns if name not in df.columns]
    result_df = operator(with_extra_columns(df, *internal_cols, *output_cols))
    assert to_multiset(result_df.select(baseline_df.columns)) == to_multiset(
        baseline_df
    )
    assert result_df.columns.count("twice") == 2
    passthrough_cols = {"_0", "key", "a.b", *internal_cols} - set(output_cols)
    assert {row[name] for row in result_df.collect() for name in passthrough_cols} == {
        "extra"
    }


def to_multiset(rows) -> Counter:
    """Convert rows to a multiset for order-independent comparison."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(repr(tuple(row)) for row in rows)


def reference_text_counts(text: str | None) -> tuple:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def shingles(text: str | None, width: int) -> set:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def reference_near_duplicate_labels(rows: list[tuple], width: int) -> list[tuple]:
    """Return each row's ID, shingle count, component and keep flag using all-pairs Jaccard."""
    shingle_sets, labels = [shingles(text, width) for _, text in rows], list(
        range(len(rows))
    )
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            old_label, new_label = labels[a], labels[b]
            labels = [new_label if label == old_label else label for label in labels]
    min_doc_ids = {}
    for (doc_id, _), label in zip(rows, labels):
        if doc_id is not None:
            min_doc_ids[label] = min(min_doc_ids.get(label, doc_id), doc_id)
    return [
        (
            doc_id,
            len(shingle_set),
            min_doc_ids.get(label),
            doc_id == min_doc_ids.get(label),
        )
        for (doc_id, _), shingle_set, label in zip(rows, shingle_sets, labels)
    ]


def reference_remove_repeats(rows: list[tuple], width: int = 50) -> list[tuple]:
    """Return each row's ID, removed spans and remaining bytes by indexing all byte windows."""
    ranked_docs = [
        (float("inf") if i is None else i, (text or "").encode()) for i, text in rows
    ]
    min_rank_by_window, results = {}, []
    for rank, data in sorted(ranked_docs):
        for offset in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[offset : offset + width], rank)
    for (doc_id, _), (rank, data) in zip(rows, ranked_docs):
        removal_mask = bytearray(len(data))
        for offset in range(len(data) - width + 1):
            if min_rank_by_window[data[offset : offset + width]] < rank:
                removal_mask[offset : offset + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                spans,
                bytes(b for b, is_removed in zip(data, removal_mask) if not is_removed),
            )
        )
    return results
