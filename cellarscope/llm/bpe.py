"""Byte-level BPE encoding over overlapping chunks, and decoding.

Long texts are split into slightly overlapping chunks that are pre-tokenised in parallel. A scan
that starts mid-word soon resynchronises with a full-text scan: once they share a boundary, all
later boundaries match. Chunk scans are merged at these shared boundaries and the resulting
pre-tokens are encoded, so the token ids are identical to those from a single full-text scan.

Token ids are stored as a binary column of little-endian unsigned 32-bit integers, which
``numpy.frombuffer(ids, "<u4")`` reads without a copy.
"""

from collections.abc import Callable, Iterable
from typing import TypeAlias

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarscope.llm import arrays
from cellarscope.llm.frames import AliasedFrame, text_udf
from cellarscope.llm.vocabulary import Vocabulary

# Pre-tokenisation pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# A string alias, because the class itself cannot be serialised with the functions that use it.
Splitter: TypeAlias = "regex.Pattern"

# Truncating a chunk can change this many trailing pre-tokens: "'re" cut after "'r" gives two.
_UNSTABLE_TAIL_PRETOKENS = 2
_BATCH_BYTES = 4 << 20


def encode_texts(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    chunk_chars: int = 16_384,
    overlap: int = 128,
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each full text, adding ``token_ids`` and ``n_tokens``, without special tokens.

    Null or empty texts produce no ids, and duplicate rows are preserved. Invalid UTF-8 is replaced
    first. Only texts longer than one chunk are shuffled; the rest stay in their input partition.
    Neither ``chunk_chars`` nor ``overlap`` affects the result.

    Args:
        pattern: Pre-tokenisation regex. It must match every character and not use lookbehind.
    """
    if chunk_chars < 1 or overlap < 1:
        raise ValueError("Chunks and their overlap need at least one character")
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))
    splitter = regex.compile(pattern)

    def encode_short_texts(texts: pa.Array) -> pa.Array:
        boundaries = [
            scan_chunk(splitter, text, True)[1:] for text in texts.to_pylist()
        ]
        return _encode_pretokens(texts, boundaries, Vocabulary(*broadcast_vocab.value))

    @F.arrow_udf("binary")
    def encode_long_texts(texts: pa.Array, scans: pa.Array) -> pa.Array:
        encoded = []
        for batch in arrays.batch_slices(
            np.diff(arrays.flatten_bytes(texts)[1]), _BATCH_BYTES
        ):
            boundaries = [
                merge_chunk_boundaries(
                    splitter,
                    text,
                    (np.frombuffer(scan, "<i4") for scan in text_scans),
                    chunk_chars,
                )
                for text, text_scans in zip(
                    texts[batch].to_pylist(), scans[batch].to_pylist()
                )
            ]
            encoded.append(
                _encode_pretokens(
                    texts[batch], boundaries, Vocabulary(*broadcast_vocab.value)
                )
            )
        return pa.concat_arrays(encoded)

    rows = AliasedFrame(docs)
    text = rows.text(text_col)
    is_long = F.coalesce(F.length(rows[text_col]) > chunk_chars, F.lit(False))
    short_df = rows.frame.filter(~is_long).withColumn(
        "token_ids", text_udf(encode_short_texts, "binary", _BATCH_BYTES)(text)
    )
    scanned_df = _scan_in_chunks(
        rows, is_long, text_col, splitter, chunk_chars, overlap
    )
    long_df = scanned_df.withColumn("token_ids", encode_long_texts(text, "scans")).drop(
        "scans"
    )
    encoded_df = short_df.unionByName(long_df).withColumn(
        "n_tokens", F.expr("octet_length(token_ids) DIV 4")
    )
    return rows.finish(encoded_df, "token_ids", "n_tokens")


def decode_ids(
    encoded_df: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column of concatenated token bytes, which may not be valid UTF-8.

    Null or empty input decodes to no bytes, as does an out-of-vocabulary id.
    """
    broadcast_tokens = encoded_df.sparkSession.sparkContext.broadcast(vocabulary.tokens)

    def decode(column: pa.Array) -> pa.Array:
        data, offsets = arrays.flatten_bytes(column)
        if (offsets % 4).any():
            raise ValueError("Token ids take four bytes each")
        ids = data.view("<u4")
        tokens = broadcast_tokens.value.take(
            pa.array(ids, mask=ids >= len(broadcast_tokens.value))
        )
        return arrays.concat_binary_rows(tokens, offsets // 4)

    rows = AliasedFrame(encoded_df)
    decoded_df = rows.frame.withColumn(
        "decoded", text_udf(decode, "binary")(rows[ids_col])
    )
    return rows.finish(decoded_df, "decoded")


def scan_chunk(splitter: Splitter, chunk: str, is_last: bool) -> np.ndarray:
    """Return a chunk's pre-token boundaries from 0, omitting any that truncation could change."""
    pretokens = splitter.findall(chunk)
    if not is_last:
        del pretokens[-_UNSTABLE_TAIL_PRETOKENS:]
    return arrays.counts_to_offsets(
        np.fromiter(map(len, pretokens), np.int64, len(pretokens))
    )


def merge_chunk_boundaries(
    splitter: Splitter, text: str, scans: Iterable[np.ndarray], chunk_chars: int
) -> np.ndarray:
    """Merge per-chunk boundaries into the pre-token end offsets of the full text.

    A chunk's scan is used from the last confirmed boundary if it contains that boundary. Otherwise,
    such as inside a word longer than the overlap, the text is scanned until the boundaries align.
    """
    parts, position = [], 0
    for chunk_index, scan in enumerate(scans):
        scan = scan.astype(np.int64) + chunk_index * chunk_chars
        while position < scan[-1] and scan[scan.searchsorted(position)] != position:
            position = splitter.match(text, position).end()
            parts.append([position])
        parts.append(scan[scan > position])
        position = max(position, int(scan[-1]))
    return np.concatenate(parts)


def _scan_in_chunks(
    rows: AliasedFrame,
    is_long: Column,
    text_col: str,
    splitter: Splitter,
    chunk_chars: int,
    overlap: int,
) -> DataFrame:
    """Return the long-text rows with ``scans``, their per-chunk boundaries computed in parallel."""

    def split_into_chunks(text: str) -> list[str]:
        starts = range(0, len(text), chunk_chars)
        return [text[start : start + chunk_chars + overlap] for start in starts]

    def find_boundaries(chunk: str) -> bytes:
        return (
            scan_chunk(splitter, chunk, len(chunk) <= chunk_chars)
            .astype("<i4")
            .tobytes()
        )

    text_alias = rows.name(text_col)
    other_cols = [column for column in rows.columns if column != text_alias]
    chunks_df = (
        rows.frame.filter(is_long)
        .withColumns({"part": F.spark_partition_id(), "key": rows.row_key()})
        .withColumn(
            "chunks",
            _per_text_udf(split_into_chunks, "array<string>")(rows.text(text_col)),
        )
        .select(
            "part",
            "key",
            *other_cols,
            F.posexplode_outer("chunks").alias("number", "chunk"),
        )
        .withColumns(
            {
                column: F.when(F.col("number") == 0, F.col(column))
                for column in other_cols
            }
        )
        .repartition("part", "key", "number")
        .withColumn("scan", _per_text_udf(find_boundaries, "binary")("chunk"))
        .withColumn("chunk", F.substring("chunk", 1, chunk_chars))
    )
    grouped_df = chunks_df.groupBy("part", "key").agg(
        F.sort_array(F.collect_list(F.struct("number", "chunk", "scan"))).alias(
            "chunks"
        ),
        *[F.first(column, ignorenulls=True).alias(column) for column in other_cols],
    )
    text = F.array_join("chunks.chunk", "").alias(text_alias)
    return grouped_df.select(*other_cols, text, F.col("chunks.scan").alias("scans"))


def _per_text_udf(func: Callable, return_type: str) -> Callable:
    return text_udf(lambda texts: pa.array(map(func, texts.to_pylist())), return_type)


def _encode_pretokens(
    texts: pa.Array, ends: list[np.ndarray], vocabulary: Vocabulary
) -> pa.Array:
    """Encode texts given pre-token ends in code points, running BPE once per distinct pre-token."""
    data, offsets = arrays.flatten_bytes(texts)
    char_to_byte = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    counts = np.array([len(text_ends) for text_ends in ends])
    char_ends = np.concatenate(ends) + np.repeat(
        np.searchsorted(char_to_byte, offsets[:-1]), counts
    )
    pretokens = arrays.to_binary_array(
        data, np.append(0, char_to_byte[char_ends])
    ).dictionary_encode()
    ids = vocabulary.encode(pretokens.dictionary).take(pretokens.indices)
    return arrays.concat_binary_rows(ids, arrays.counts_to_offsets(counts))
