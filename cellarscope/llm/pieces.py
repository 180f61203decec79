"""Tokenize documents or prompt-response examples and split them into sequence-length chunks."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cellarscope.llm import arrays
from cellarscope.llm.frames import AliasedFrame
from cellarscope.llm.memo import MemoizedTransform
from cellarscope.llm.words import is_whitespace

_BATCH_BYTES = 10 << 20
_WORDS_PER_CALL = 256


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int = 1024,
    eos_id: int = 0,
    text_col: str = "text",
    prompt_col: str | None = None,
) -> DataFrame:
    """Tokenize documents into one row per chunk of at most ``max_tokens`` token ids.

    A document is encoded as its prompt, its text, and ``eos_id``. Prompt tokens are excluded from
    the loss. A null text or prompt is treated as empty, so every row yields at least one chunk.
    Duplicate rows are chunked separately. Special-token strings are encoded as ordinary text.

    Args:
        tokenizer_path: Path to a ``tokenizers`` JSON file, which is read only on the driver.

    Returns:
        The input columns except the text and prompt, plus ``start`` (the chunk's token offset in
        the document), ``length``, ``n_loss`` (number of trailing tokens that contribute to the
        loss), ``doc_tokens``, and ``token_ids`` as little-endian unsigned 32-bit integers.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder_state = {"arguments": (tokenizer_json, _token_bytes(tokenizer_json))}
    broadcast_state = docs.sparkSession.sparkContext.broadcast(encoder_state)

    @F.arrow_udf("pieces array<binary>, doc_tokens long, prompt_tokens long")
    def tokenize(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        # Workers reuse broadcast values across tasks, which preserves the encoder's word cache.
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = TextEncoder(
                *broadcast_state.value["arguments"]
            )
        encoder = broadcast_state.value["encoder"]
        for batch in batches:
            sizes = sum(np.diff(arrays.flatten_bytes(column)[1]) for column in batch)
            for row_slice in arrays.batch_slices(sizes, _BATCH_BYTES):
                yield _chunk_token_ids(
                    *(encoder.encode(column[row_slice]) for column in batch),
                    max_tokens,
                    eos_id
                )

    aliased = AliasedFrame(docs)
    prompt = aliased.text(prompt_col) if prompt_col else F.lit("")
    # With a non-outer explode, Spark would run the UDF a second time to filter out empty arrays.
    chunks_df = (
        aliased.frame.withColumn("cut", tokenize(prompt, aliased.text(text_col)))
        .select(*aliased.columns, "cut.*")
        .select("*", F.posexplode_outer("pieces").alias("number", "token_ids"))
        .withColumn("start", F.col("number").cast("long") * max_tokens)
        .withColumn("length", F.expr("octet_length(token_ids) DIV 4"))
        .withColumn(
            "n_loss",
            F.expr("least(length, greatest(start + length - prompt_tokens, 0))"),
        )
    )
    output_cols = ("start", "length", "n_loss", "doc_tokens", "token_ids")
    return aliased.finish(chunks_df, *output_cols, without=(text_col, prompt_col))


class TextEncoder:
    """Runs a tokenizer over a column of texts.

    A plain byte-level tokenizer never merges across word boundaries, so each distinct word is
    encoded once and cached. Other tokenizers receive the full texts.

    Args:
        tokenizer_json: The tokenizer serialized as JSON.
        token_bytes: Byte length of each token for a plain byte-level tokenizer, otherwise None.
    """

    def __init__(self, tokenizer_json: str, token_bytes: np.ndarray | None):
        # Spark gives a task one core; the library's own threads would only compete for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = token_bytes
        self._ids_of_words = MemoizedTransform(self._encode_words)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if self._token_bytes is None:
            return self._run(texts)
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, id_offsets = arrays.flatten_bytes(
            self._ids_of_words(arrays.to_binary_array(data, boundaries))
        )
        return ids.view("<u4"), id_offsets[np.searchsorted(boundaries, offsets)] // 4

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # Batch adjacent words into one call if the pre-tokenizer splits them at the same boundary.
        data, offsets = arrays.flatten_bytes(words)
        is_batch_boundary = ~_word_end_mask(data)[offsets]
        is_batch_boundary[::_WORDS_PER_CALL] = True
        ids, _ = self._run(
            arrays.to_binary_array(data, offsets[is_batch_boundary]).cast(pa.string())
        )
        token_starts = arrays.counts_to_offsets(self._token_bytes[ids])
        return arrays.to_binary_array(ids, np.searchsorted(token_starts, offsets))

    def _run(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [np.zeros(0, "<u4")]
        for text in texts.to_pylist():
            [encoding] = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            id_arrays.append(np.array(encoding.ids, "<u4"))
        return np.concatenate(id_arrays), np.cumsum([len(ids) for ids in id_arrays])


def _token_bytes(tokenizer_json: str) -> np.ndarray | None:
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    if (
        config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or model.get("type") != "BPE"
        or model.get("continuing_subword_prefix")
        or model.get("end_of_word_suffix")
        or not all(token["special"] for token in config.get("added_tokens", ()))
    ):
        return None
    lengths = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    lengths[list(model["vocab"].values())] = [len(token) for token in model["vocab"]]
    return lengths


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions that are pre-token boundaries regardless of context.

    These occur before ASCII whitespace that follows a non-whitespace character, and between a
    lowercase ASCII letter and a period or comma.
    """
    is_non_space = (data > 32) & (data < 128)
    # No character from U+00C0 to U+07FF is whitespace; their leading byte is at least 0xC3.
    is_non_space[1:] |= data[:-1] >= 0xC3
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = is_non_space[:-1] & is_whitespace(data[1:])
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_punctuation = (data == ord(".")) | (data == ord(","))
    is_word_end[1:-1] |= is_letter[:-1] & is_punctuation[1:]
    return is_word_end


def _chunk_token_ids(
    prompts: tuple, texts: tuple, max_tokens: int, eos_id: int
) -> pa.Array:
    prompt_tokens = np.diff(prompts[1])
    text_tokens = np.diff(texts[1])
    doc_tokens = prompt_tokens + text_tokens + 1
    doc_offsets = arrays.counts_to_offsets(doc_tokens)
    token_types = np.tile(np.arange(3, dtype=np.int8), len(doc_tokens))
    counts = np.column_stack([prompt_tokens, text_tokens, np.ones_like(doc_tokens)])
    token_types = np.repeat(token_types, counts.ravel())
    ids = np.full(doc_offsets[-1], eos_id, "<u4")
    ids[token_types == 0], ids[token_types == 1] = prompts[0], texts[0]

    n_chunks = -(-doc_tokens // max_tokens)
    chunk_starts = np.repeat(doc_offsets[:-1], n_chunks) + max_tokens * arrays.ranges(
        0, n_chunks
    )
    chunks = arrays.to_binary_array(ids, np.append(chunk_starts, doc_offsets[-1]))
    return pa.StructArray.from_arrays(
        [
            arrays.to_list_array(chunks, arrays.counts_to_offsets(n_chunks)),
            doc_tokens,
            prompt_tokens,
        ],
        ["pieces", "doc_tokens", "prompt_tokens"],
    )
