"""Exact substring deduplication across documents using a partitioned suffix array.

Identical windows have identical anchors (see ``excerpts``), so the suffix array can be partitioned
into buckets that are sorted independently. An exact duplicate of an earlier document is removed in
full and adds no new suffixes, so these are filtered out first by SHA-256. Five steps follow:

1. Blocks of documents emit the anchors of all remaining texts.
2. Buckets count the anchors. A suffix whose anchor is unique to one document cannot match.
3. Blocks sort and deduplicate the remaining excerpts and send each to its anchor's bucket. For hot
   (very frequent) anchors, each window is partitioned by its own hash instead.
4. Buckets sort the suffixes. In a run of equal windows, all but the first document's are repeats.
5. Blocks remove the repeats.

Shorter hashes only determine where a suffix is sorted; the sort compares the actual bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarscope.llm import arrays
from cellarscope.llm.excerpts import WHOLE_TEXT_TYPES, AnchorConfig, Excerpts
from cellarscope.llm.frames import AliasedFrame, make_table_builder
from cellarscope.llm.parcels import (
    KeyCounter,
    choose_partition_count,
    cogroup_messages,
    apply_per_group,
    decode_messages,
    encode_messages,
)

_ROW_BYTES = 100
_SUFFIXES_PER_BATCH = 1 << 18
# A marker flags the windows at a position as repeats, or points to a position to copy flags from.
_MARKER_TYPES = np.int32, np.int32, np.int32
_REPEAT = -1
_OUTPUT_SCHEMA = (
    "removed_spans array<struct<start: long, end: long>>, kept_bytes binary"
)


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 6 << 20,
    hot_documents: int = 4096,
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Matching uses the original UTF-8 bytes of each text. Matches never span document boundaries,
    and repetition within a document is not removed. A null text is treated as empty. Rows with the
    same id are not deduplicated against each other, and null ids sort last. Every row is returned.

    Args:
        min_bytes: Minimum match length, from 16 to 1024.
        whole_characters: Keep partially matched characters so that ``kept_bytes`` is valid
            UTF-8.
        block_bytes: Target number of text bytes that a task holds at a time.
        hot_documents: Anchors in more documents than this are spread across buckets to avoid skew.
            Neither this nor ``block_bytes`` affects the result.

    Returns:
        The documents with ``removed_spans`` (maximal removed ranges as ``start`` and ``end`` byte
        offsets) and ``kept_bytes`` (the remaining bytes, concatenated).
    """
    if not 16 <= min_bytes <= 1024:
        raise ValueError("min_bytes must be from 16 to 1024")
    spark = docs.sparkSession
    aliased = AliasedFrame(docs)
    row_size = F.coalesce(F.octet_length(aliased[text_col]), F.lit(0)) + _ROW_BYTES
    total_bytes = aliased.frame.agg(F.sum(row_size)).first()[0] or 0
    anchor_config = AnchorConfig(min_bytes)
    n_blocks = choose_partition_count(spark, total_bytes, block_bytes)
    counter = KeyCounter.sized_for(spark, 2 * total_bytes / anchor_config.max_windows)
    job = _SubstringDedupJob(
        aliased.name(id_col),
        aliased.name(text_col),
        anchor_config,
        hot_documents,
        n_blocks,
        counter,
    )
    schema, build_table = make_table_builder(aliased, _OUTPUT_SCHEMA)

    def deduplicate_block(number: int, block: pa.Table, markers: pa.Table) -> pa.Table:
        return build_table(
            block.sort_by("key"), *job.cut(block, markers, whole_characters)
        )

    blocks_df = aliased.frame.withColumn("key", aliased.row_key())
    blocks_df = blocks_df.withColumn(
        "block", F.pmod("key", F.lit(n_blocks)).cast("int")
    )
    duplicates_df = apply_per_group(
        apply_per_group(blocks_df, "block", job.post_digests),
        "address",
        _find_exact_duplicates,
    )
    counts_df = counter.tally(
        cogroup_messages(blocks_df, duplicates_df, job.post_anchors)
    )
    excerpts_df = cogroup_messages(blocks_df, counts_df, job.post_excerpts)
    markers_df = apply_per_group(excerpts_df, "address", job.find_repeats).union(
        duplicates_df
    )
    return aliased.finish(
        cogroup_messages(blocks_df, markers_df, deduplicate_block, schema),
        "removed_spans",
        "kept_bytes",
    )


@dataclass(frozen=True)
class _SubstringDedupJob:
    """Executor-side steps of substring deduplication."""

    id_col: str
    text_col: str
    anchoring: AnchorConfig
    hot_documents: int
    n_buckets: int
    counter: KeyCounter

    def post_digests(self, number: int, block: pa.Table) -> pa.Table:
        """Emit each distinct text's digest, plus local markers for its duplicates in the block."""
        texts = self.anchoring.whole_texts(*self._open(block))
        first_idx = texts.first_equals()
        duplicates = texts.take(texts.owners[first_idx] < texts.owners)
        distinct = texts.take(np.unique(first_idx))
        markers = _encode_markers(~number, duplicates.places, duplicates.windows)
        return pa.concat_tables(
            [
                markers,
                encode_messages(number, distinct.keys % self.n_buckets, *distinct),
            ]
        )

    def post_anchors(
        self, number: int, block: pa.Table, duplicate_markers: pa.Table
    ) -> pa.Table:
        """Step 1: emit each anchor once per document, skipping exact duplicates of earlier ones."""
        text, offsets, _ = self._open(block)
        positions, _, anchors = self.anchoring.find(text, offsets)
        is_new = ~_markers_to_repeat_mask(duplicate_markers, len(text))[positions]
        positions = positions[is_new]
        anchors = anchors[is_new]
        rows = arrays.offsets_to_row_indices(np.searchsorted(positions, offsets))
        order, group_starts = arrays.group_hashes_by_row(anchors, rows)
        return self.counter.post(number, anchors[order[group_starts]])

    def post_excerpts(
        self, number: int, block: pa.Table, anchor_counts: pa.Table
    ) -> pa.Table:
        """Step 3: emit each distinct excerpt, plus local markers for its duplicates."""
        (text, offsets, ids), messages = self._open(block), []

        def emit_distinct(
            positions, window_counts, hashes, is_eligible=True
        ) -> np.ndarray:
            """Emit eligible first occurrences and return a mask of all first occurrences."""
            doc_ids = ids[np.searchsorted(offsets, positions, "right") - 1]
            downcast = (
                hashes.astype(np.uint32),
                window_counts.astype(np.int16),
                positions.astype(np.int32),
            )
            excerpts = Excerpts(
                *downcast,
                doc_ids,
                self.anchoring.content(text, positions, window_counts),
            )
            first_idx = excerpts.first_equals()
            is_first = first_idx == np.arange(len(first_idx))
            sources = np.where(
                doc_ids[first_idx] < doc_ids, _REPEAT, positions[first_idx]
            )
            marker_columns = [
                column[~is_first] for column in (positions, window_counts, sources)
            ]
            should_emit = is_first & is_eligible
            buckets = (hashes[should_emit] >> np.uint64(32)) % np.uint64(self.n_buckets)
            messages.append(_encode_markers(~number, *marker_columns))
            messages.append(
                encode_messages(number, buckets, *excerpts.take(should_emit))
            )
            return is_first

        positions, window_counts, anchors = self.anchoring.find(text, offsets)
        doc_freqs = self.counter.totals(anchor_counts, anchors)
        positions, window_counts, anchors = (
            column[doc_freqs > 1] for column in (positions, window_counts, anchors)
        )
        is_hot = doc_freqs[doc_freqs > 1] > self.hot_documents
        hot_idx = np.flatnonzero(
            emit_distinct(positions, window_counts, anchors, ~is_hot) & is_hot
        )
        hot_idx = hot_idx[np.argsort(anchors[hot_idx], kind="stable")]
        for batch in arrays.batch_slices(window_counts[hot_idx], _SUFFIXES_PER_BATCH):
            window_starts = arrays.ranges(
                positions[hot_idx[batch]], window_counts[hot_idx[batch]]
            )
            hashes = arrays.hash_spans(
                text, window_starts, window_starts + self.anchoring.window_bytes
            )
            emit_distinct(window_starts, np.ones_like(window_starts), hashes)
        return pa.concat_tables(messages)

    def find_repeats(self, number: int, parcels: pa.Table) -> pa.Table:
        """Step 4: sort a bucket's suffixes and send repeat markers back to the blocks."""
        if number < 0:
            return _forward_local_markers(parcels)
        block_ids, *columns = decode_messages(parcels, *self.anchoring.column_types)
        excerpts = Excerpts(*columns)

        # Identical excerpts are resolved by their first suffix; only the earliest is checked further.
        is_duplicate = excerpts.owners[excerpts.first_equals()] < excerpts.owners
        markers = [
            _encode_markers(
                block_ids[is_duplicate],
                excerpts.places[is_duplicate],
                excerpts.windows[is_duplicate],
            )
        ]
        candidates = np.flatnonzero(~is_duplicate)
        candidates = candidates[np.argsort(excerpts.keys[candidates])]
        candidates = candidates[
            arrays.duplicate_run_mask(arrays.run_start_mask(excerpts.keys[candidates]))
        ]

        key_offsets = np.append(
            np.flatnonzero(arrays.run_start_mask(excerpts.keys[candidates])),
            len(candidates),
        )
        suffixes_per_key = np.diff(
            arrays.counts_to_offsets(excerpts.windows[candidates])[key_offsets]
        )
        for batch in arrays.batch_slices(suffixes_per_key, _SUFFIXES_PER_BATCH):
            batch_idx = candidates[key_offsets[batch.start] : key_offsets[batch.stop]]
            rows, *runs = excerpts.take(batch_idx).repeated_windows(
                self.anchoring.window_bytes
            )
            markers.append(_encode_markers(block_ids[batch_idx[rows]], *runs))
        return pa.concat_tables(markers)

    def cut(self, block: pa.Table, markers: pa.Table, whole_characters: bool) -> tuple:
        """Step 5: remove the repeats and return each document's removed spans and kept bytes."""
        text, offsets, _ = self._open(block)
        edges = np.flatnonzero(
            np.diff(
                _markers_to_repeat_mask(markers, len(text)), prepend=False, append=False
            )
        )
        starts = edges[::2]
        ends = edges[1::2] + self.anchoring.window_bytes - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        is_span_start = arrays.run_start_mask(rows)
        is_span_start[1:] |= starts[1:] > ends[:-1]
        starts = starts[is_span_start]
        ends = ends[np.roll(is_span_start, -1)]
        rows = rows[is_span_start]
        if whole_characters:
            is_continuation_byte = np.append(text & 0xC0 == 0x80, False)
            for _ in range(3):
                starts = starts + is_continuation_byte[starts]
                ends = ends - is_continuation_byte[ends]

        lengths = np.diff(
            np.column_stack([starts, ends]).ravel(), prepend=0, append=len(text)
        )
        kept_bytes = text[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
        span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
        removed_before = arrays.counts_to_offsets(ends - starts)[span_offsets]
        relative_bounds = [starts - offsets[rows], ends - offsets[rows]]
        spans = arrays.to_list_array(
            pa.StructArray.from_arrays(relative_bounds, ["start", "end"]), span_offsets
        )
        return spans, arrays.to_binary_array(kept_bytes, offsets - removed_before)

    def _open(self, block: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a block's text bytes, offsets and ids, sorted by key for a deterministic order."""
        block = block.select(["key", self.id_col, self.text_col]).sort_by("key")
        ids = block[self.id_col].cast(pa.int64()).fill_null(np.iinfo(np.int64).max)
        return *arrays.flatten_bytes(block[self.text_col]), ids.to_numpy()


def _find_exact_duplicates(number: int, parcels: pa.Table) -> pa.Table:
    """Emit markers for texts in a bucket that exactly duplicate a document with a smaller id."""
    if number < 0:
        return _forward_local_markers(parcels)
    block_ids, *columns = decode_messages(parcels, *WHOLE_TEXT_TYPES)
    texts = Excerpts(*columns)
    is_duplicate = texts.owners[texts.first_equals()] < texts.owners
    return _encode_markers(
        block_ids[is_duplicate], texts.places[is_duplicate], texts.windows[is_duplicate]
    )


def _forward_local_markers(parcels: pa.Table) -> pa.Table:
    """Route local markers, sent to the negative address ``~block_id``, back to their block."""
    return parcels.set_column(0, "address", pc.bit_wise_not(parcels["address"]))


def _encode_markers(
    addresses: np.ndarray | int,
    positions: np.ndarray,
    window_counts: np.ndarray,
    sources: np.ndarray | int = _REPEAT,
) -> pa.Table:
    addresses, *columns = np.broadcast_arrays(
        addresses, positions, window_counts, sources
    )
    return encode_messages(
        0,
        addresses,
        *(column.astype(dtype) for column, dtype in zip(columns, _MARKER_TYPES)),
    )


def _markers_to_repeat_mask(markers: pa.Table, n_positions: int) -> np.ndarray:
    """Return a mask of the byte positions in a block where a repeated window starts."""
    _, positions, window_counts, sources = decode_messages(markers, *_MARKER_TYPES)
    is_repeat = np.zeros(n_positions, bool)
    is_resolved = sources == _REPEAT
    is_repeat[arrays.ranges(positions[is_resolved], window_counts[is_resolved])] = True
    target_idx, source_idx = (
        arrays.ranges(starts[~is_resolved], window_counts[~is_resolved])
        for starts in (positions, sources)
    )
    # Two passes: an excerpt can reference another whose hot-anchor windows are references too.
    for _ in range(2):
        is_repeat[target_idx] |= is_repeat[source_idx]
    return is_repeat
