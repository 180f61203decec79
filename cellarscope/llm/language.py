"""Language identification by cross-parsing, based on Ziv and Merhav (1993).

Each text is greedily parsed into the longest phrases that occur in a language's exemplar text. The
predicted language is the one that encodes the text in the fewest bits. The exemplar's suffix
automaton accepts exactly its substrings, so parsing costs one table lookup per byte and language.
"""

import math
import unicodedata
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarscope.llm import arrays
from cellarscope.llm.frames import AliasedFrame, lot, text_udf
from cellarscope.runtime import collect_bounded, create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256
MAX_MODEL_BYTES = 1 << 30
PASSAGE_CHARS = 128
# Segment size in bytes for vectorised parsing. Each segment starts a new phrase.
SEGMENT_LENGTH = 512
# Cost of a phrase on top of its offset in the exemplar: its length, or one literal byte.
PHRASE_BITS = 8

_PADDING, _UNKNOWN = 0, 1


class LanguageModel:
    """Language classifier with one suffix automaton per language.

    Args:
        exemplars: Exemplar text for each language. Exemplars without letters are skipped.
    """

    def __init__(self, exemplars: Mapping[str, str]):
        self.languages, self._automata = [], []
        for language in sorted(exemplars):
            symbols, _, has_letter = normalise_texts(pa.array([exemplars[language]]))
            if has_letter[0]:
                bits_per_phrase = math.log2(len(symbols)) + PHRASE_BITS
                self.languages.append(language)
                self._automata.append((*build_parsing_table(symbols), bits_per_phrase))
            if sum(table.nbytes for _, table, _ in self._automata) > MAX_MODEL_BYTES:
                raise ValueError(
                    "The automata are too large to broadcast; use shorter exemplars"
                )

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``lang_pred`` and ``score`` columns, based only on each document's full text.

        The score is the fraction of bits the best language saves over the second best, or over
        encoding every byte as a literal if that is cheaper. It is near 0 for mixed or unknown
        languages. Ties go to the first language in sorted order. Null texts and texts without
        letters get ``und`` and 0, as do all texts if the model is empty. No shuffle is required.
        """
        broadcast_automata = docs.sparkSession.sparkContext.broadcast(self._automata)
        labels = [*self.languages, UNDETERMINED]

        def predict_batch(texts: pa.Array) -> pa.Array:
            label_indices, scores = _predict_languages(texts, broadcast_automata.value)
            columns = [pa.array(labels).take(label_indices), pa.array(scores)]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        rows = AliasedFrame(docs)
        predict_udf = text_udf(
            predict_batch, "lang_pred string, score double", max_bytes=2 << 20
        )
        predictions = rows.frame.withColumn("verdict", predict_udf(rows.text(text_col)))
        return rows.finish(predictions.select("*", "verdict.*"), "lang_pred", "score")


def fit_language_model(
    labelled_docs: DataFrame,
    exemplar_chars: int = 32_768,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Build each language's exemplar from distinct passages sampled uniformly from its texts.

    Rows with a null language or no text are ignored, and passages are deduplicated. Sampling is
    hash-based, so it is independent of partitioning. Fails on more than ``MAX_LANGUAGES`` labels.

    Args:
        exemplar_chars: Maximum number of characters to sample per language. An automaton takes
            about 300 bytes per character.
    """
    rows = AliasedFrame(labelled_docs)
    max_passages = max(1, exemplar_chars // PASSAGE_CHARS)
    texts = rows.frame.select(
        rows[lang_col].cast("string").alias("lang"), rows.text(text_col).alias("text")
    ).filter("lang IS NOT NULL AND text != ''")
    texts = texts.withColumn(
        "n_passages", F.ceil(F.length("text") / PASSAGE_CHARS).cast("int")
    )
    totals = collect_bounded(
        texts.groupBy("lang").sum("n_passages"), MAX_LANGUAGES, "languages"
    )

    # Oversample by 4x, since some of the sampled passages will be duplicates.
    rates = [(lang, 4 * max_passages / total) for lang, total in totals]
    rates = create_local_df(
        labelled_docs.sparkSession, rates, "lang string, rate double"
    )
    passage_indices = F.expr("sequence(0, n_passages - 1)")
    sampled_indices = F.filter(
        passage_indices, lambda index: lot("seed", index) < F.col("rate")
    )
    sampled = (
        texts.join(F.broadcast(rates), "lang")
        .withColumn("seed", F.xxhash64("text"))
        .withColumn("place", F.explode(sampled_indices))
        .selectExpr(
            "lang",
            f"substr(text, place * {PASSAGE_CHARS} + 1, {PASSAGE_CHARS}) AS text",
        )
        .distinct()
    )
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text")
    )
    passages = sampled.withColumn("rank", rank).filter(F.col("rank") <= max_passages)
    exemplars = passages.groupBy("lang").agg(
        F.array_join(F.sort_array(F.collect_list("text")), " ")
    )
    return LanguageModel(dict(exemplars.collect()))


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise texts to lowercase letters and combining marks, with one space around each word.

    Returns:
        The UTF-8 bytes, the text offsets, and a mask of the texts that contain a letter.
    """
    data, offsets = arrays.flatten_bytes(texts)
    # NUL-terminate each text so that its boundaries can be recovered after re-encoding.
    delimiters = np.tile(np.frombuffer(b" \0 ", np.uint8), len(offsets))
    delimited = np.insert(
        np.where(data == 0, 32, data), np.repeat(offsets, 3), delimiters
    )[2:-1]
    code_points = np.frombuffer(
        delimited.tobytes().decode().encode("utf-32-le"), np.uint32
    )

    counts = np.bincount(code_points)
    char_map = np.full(len(counts), 32, np.uint32)
    is_letter = np.zeros(len(counts), bool)
    for code in np.flatnonzero(counts).tolist():
        category = unicodedata.category(chr(code))[0]
        if category in "LM" or code == 0:
            char_map[code], is_letter[code] = ord(chr(code).lower()[0]), category == "L"
    starts = np.append(0, np.flatnonzero(code_points == 0)[:-1])
    has_letter = np.logical_or.reduceat(is_letter.take(code_points), starts)

    code_points = char_map.take(code_points)
    code_points = code_points[(code_points != 32) | arrays.run_start_mask(code_points)]
    symbols = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    ends = np.flatnonzero(symbols == 0)
    return symbols[symbols != 0], np.append(0, ends - np.arange(len(ends))), has_letter


def build_parsing_table(exemplar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the exemplar's suffix automaton table, where missing transitions start a new phrase.

    Returns:
        The byte-to-column lookup and the flattened table. Each entry is twice the offset of the
        next state's row, plus 1 if the byte starts a phrase. Row 0 is the state between phrases.
    """
    alphabet = np.unique(exemplar)
    byte_to_column = np.full(256, _UNKNOWN, np.int32)
    byte_to_column[0] = _PADDING
    byte_to_column[alphabet] = np.arange(len(alphabet)) + 2
    states = _build_suffix_automaton(byte_to_column[exemplar].tolist())
    width = len(alphabet) + 2

    table = np.ones((len(states) + 1, width), np.int32)
    table[:, _PADDING] = 0
    for column, target in states[0].items():
        table[:, column] += 2 * width * (target + 1)
    for row, transitions in enumerate(states, start=1):
        for column, target in transitions.items():
            table[row, column] = 2 * width * (target + 1)
    return byte_to_column, table.ravel()


def _build_suffix_automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions, using the online construction of Blumer et al. (1985)."""
    states, links, lengths, last = [{}], [-1], [0], 0

    def add_state(transitions: dict, link: int, length: int) -> int:
        states.append(transitions)
        links.append(link)
        lengths.append(length)
        return len(states) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in states[state]:
            states[state][symbol] = last
            state = links[state]
        if state < 0:
            continue
        target = states[state][symbol]
        if lengths[target] == lengths[state] + 1:
            links[last] = target
            continue
        clone = add_state(dict(states[target]), links[target], lengths[state] + 1)
        links[target] = links[last] = clone
        while state >= 0 and states[state][symbol] == target:
            states[state][symbol] = clone
            state = links[state]
    return states


def count_phrases(
    symbols: np.ndarray, offsets: np.ndarray, automata: list[tuple]
) -> np.ndarray:
    """Count the phrases in each text (columns) for each :func:`build_parsing_table` (rows)."""
    segment_offsets = arrays.counts_to_offsets(-(-np.diff(offsets) // SEGMENT_LENGTH))
    padding = np.diff(segment_offsets) * SEGMENT_LENGTH - np.diff(offsets)
    padded = np.insert(symbols, np.repeat(offsets[1:], padding), 0)
    symbols_by_position = np.ascontiguousarray(padded.reshape(-1, SEGMENT_LENGTH).T)
    counts = []
    for byte_to_column, table, *_ in automata:
        entries, phrase_counts = np.zeros((2, segment_offsets[-1]), np.int32)
        for current_symbols in symbols_by_position:
            entries = table.take((entries >> 1) + byte_to_column.take(current_symbols))
            phrase_counts += entries & 1
        counts.append(np.diff(arrays.counts_to_offsets(phrase_counts)[segment_offsets]))
    return np.array(counts)


def _predict_languages(
    texts: pa.Array, automata: list[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's language index (``len(automata)`` if undetermined) and score."""
    if not automata:
        return np.zeros(len(texts), int), np.zeros(len(texts))
    symbols, offsets, has_letter = normalise_texts(texts)
    bits_per_phrase = np.array([bits for _, _, bits in automata])
    bits = count_phrases(symbols, offsets, automata) * bits_per_phrase[:, None]
    best_idx = bits.argmin(axis=0)
    best, second = np.sort(
        np.vstack([bits, np.diff(offsets) * bits_per_phrase[best_idx]]), axis=0
    )[:2]
    return np.where(has_letter, best_idx, len(automata)), has_letter * (
        1 - best / second
    )
