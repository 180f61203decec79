"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

1. Identical texts are collapsed into one *node* with one signature.
2. Each (coordinate, value) key is counted across the corpus. A node is indexed under its rarest
   keys, its *prefix*, so any two nodes with enough collisions share a posting list. Most nodes
   share none and are filtered out. The remaining nodes are the *vertices*.
3. Each vertex is compared with its *hub*, the most typical vertex in its posting lists, within a
   *tile*: a bounded set of texts joined by one task. This merges even very large duplicate groups
   with linear work.
4. Vertices that still share a posting list with another group are compared in further tiles, one
   per candidate pair of blocks. Posting lists are never truncated, so no edges are lost to skew.

Each tile counts collisions, verifies candidates against the full shingle sets, and returns at most
one edge per text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarscope.llm import arrays
from cellarscope.llm.components import connected_components
from cellarscope.llm.frames import (
    AliasedFrame,
    with_salted_aggregate,
    salt_column,
    text_udf,
)
from cellarscope.llm.parcels import (
    KeyCounter,
    choose_partition_count,
    cogroup_messages,
    apply_per_group,
)
from cellarscope.llm.signatures import SimilarityConfig, union_near_duplicates
from cellarscope.runtime import checkpoint

BLOCK_BYTES = 1 << 20

_KEYS_PER_BLOCK = 1 << 19
_BLOCKS_PER_SHARD = 1 << 10


def label_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the connected component's smallest id) and ``kept``.

    Texts without words, including null and empty texts, never match. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null. ``kept`` is true when a row's
    id equals its ``component_id``, including for all duplicates of that row.

    Args:
        block_bytes: Approximate text size of a block (half a tile). Does not affect the result.
    """
    rows = AliasedFrame(docs)
    keyed = _with_node_keys(rows, id_col, text_col)
    groups = _group_near_duplicates(
        keyed, rows[id_col], rows.text(text_col), similarity, block_bytes
    )
    output_exprs = "n_shingles", "keeper.id AS component_id"
    # Salting handles skew from duplicate texts; the checkpoint lets AQE handle duplicate rows.
    groups = checkpoint(
        groups.selectExpr("node", "explode(salts) AS salt", *output_exprs)
    )
    labelled = keyed.join(groups.hint("merge"), ["node", "salt"])
    labelled = labelled.withColumn(
        "kept", rows[id_col].eqNullSafe(F.col("component_id"))
    )
    return rows.finish(labelled, "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep only the row with the smallest id in each :func:`label_near_duplicates` group.

    Ties on id are broken by the text digest. If both are equal, one arbitrary row is kept.
    """
    rows = AliasedFrame(docs)
    keyed = _with_node_keys(rows, id_col, text_col)
    groups = _group_near_duplicates(
        keyed, rows[id_col], rows.text(text_col), similarity, block_bytes
    )
    return rows.finish(
        _select_representative_rows(keyed, groups.filter("node = keeper.node"))
    )


def _with_node_keys(rows: AliasedFrame, id_col: str, text_col: str) -> DataFrame:
    """Add ``node``, a 128-bit digest of the text, or of the id if the text has no words.

    Also adds ``id_hash`` and ``salt``, which are derived from the id to distinguish exact duplicates.
    """
    text = rows.text(text_col)
    id_text = F.coalesce(rows[id_col].cast("string"), F.lit(""))
    fallback_key = F.concat(F.lit(b"\xff"), id_text.cast("binary"))
    content = F.when(text.rlike(r"\S"), text.cast("binary")).otherwise(fallback_key)
    node = F.unhex(F.substring(F.sha2(content, 256), 1, 32))
    salt = salt_column(rows.frame.sparkSession, rows[id_col])
    return rows.frame.withColumns(
        {"node": node, "id_hash": F.xxhash64(rows[id_col]), "salt": salt}
    )


def _select_representative_rows(keyed: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the row that matches each node's ``id``.

    Including the id in the join key spreads identical texts across partitions, and repeated rows
    are deduplicated before the shuffle.
    """
    join_keys = ["node", "id_hash"]
    representatives = nodes.withColumn("id_hash", F.xxhash64("id")).hint("merge")
    return keyed.dropDuplicates(join_keys).join(representatives, join_keys)


def _group_near_duplicates(
    keyed: DataFrame,
    doc_id: Column,
    text: Column,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return each ``node`` with its minimum ``id``, ``n_shingles``, ``salts`` and ``keeper``.

    ``keeper`` identifies the representative of the node's near-duplicate group.
    """

    def compute_signatures(texts: pa.Array) -> pa.Array:
        shingles, offsets = similarity.shingle_sets(texts)
        signatures = similarity.signatures(shingles, offsets)
        columns = [
            np.diff(offsets),
            arrays.to_binary_array(signatures, np.arange(len(offsets))),
        ]
        return pa.StructArray.from_arrays(columns, ["n_shingles", "signature"])

    size_bytes = F.octet_length(text) + 8 * similarity.coordinates
    hashed = keyed.withColumn(
        "signed",
        text_udf(compute_signatures, "n_shingles long, signature binary")(text),
    )
    nodes = checkpoint(
        hashed.select(
            "node", "signed.*", "salt", size_bytes.alias("weight"), doc_id.alias("id")
        )
        .groupBy("node", "n_shingles", "signature", "weight")
        .agg(F.min("id").alias("id"), F.collect_set("salt").alias("salts"))
    )
    vertices = checkpoint(
        _build_prefix_postings(nodes.filter("n_shingles > 0").drop("salts"), similarity)
    )
    texts = _select_representative_rows(keyed, vertices.select("node", "id", "vertex"))
    roots = _find_components(
        vertices, texts.select("vertex", text.alias("text")), similarity, block_bytes
    )

    sort_key = F.struct(F.col("id").isNull().alias("lacks_id"), "id", "node")
    members = _with_roots(vertices, roots).select("node", "id", "root")
    representatives = with_salted_aggregate(
        members, "root", "node", "keeper", F.min, sort_key
    ).select("node", "keeper")
    groups = nodes.drop("signature", "weight").join(
        representatives.hint("merge"), "node", "left"
    )
    return groups.withColumn("keeper", F.coalesce("keeper", sort_key))


def _build_prefix_postings(nodes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes whose prefix has keys shared with other nodes, along with those ``keys``.

    ``vertex`` is an eight-byte sort key followed by the node's digest. It orders the most typical
    nodes first, meaning those whose coordinates are the most widely shared.
    """
    spark = nodes.sparkSession
    n_keys = nodes.count() * similarity.coordinates
    counter = KeyCounter.sized_for(spark, n_keys)

    def extract_keys(block: pa.Table) -> np.ndarray:
        return arrays.flatten_bytes(block["signature"])[0].view(np.uint64)

    def select_prefixes(_: int, block: pa.Table, responses: pa.Table) -> pa.Table:
        keys = extract_keys(block).reshape(len(block), -1)
        counts = counter.totals(responses, keys.ravel()).reshape(keys.shape)
        candidates = np.flatnonzero(
            (counts > 1).sum(axis=1) >= similarity.min_collisions
        )
        keys, counts = keys[candidates], counts[candidates]
        rarest = np.lexsort((keys, counts))[:, : similarity.prefix_length]
        keys, counts = (
            np.take_along_axis(values, rarest, axis=1) for values in (keys, counts)
        )
        posting_keys = pa.array(keys[counts > 1].view(np.int64))
        rarity = (1 / counts).sum(axis=1).astype(">f8")
        table = block.select(["node", "id", "weight"]).take(candidates)
        sort_keys = arrays.to_binary_array(rarity, np.arange(len(candidates) + 1))
        return table.append_column(
            "vertex", pc.binary_join_element_wise(sort_keys, table["node"], b"")
        ).append_column(
            "keys",
            arrays.to_list_array(
                posting_keys, arrays.counts_to_offsets((counts > 1).sum(axis=1))
            ),
        )

    n_blocks = choose_partition_count(spark, n_keys, _KEYS_PER_BLOCK)
    blocks = nodes.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(n_blocks)).cast("int")
    )
    messages = apply_per_group(
        blocks,
        "block",
        lambda block_id, block: counter.post(block_id, extract_keys(block)),
    )
    id_type = nodes.schema["id"].dataType.simpleString()
    schema = f"node binary, id {id_type}, weight int, vertex binary, keys array<long>"
    return cogroup_messages(blocks, counter.tally(messages), select_prefixes, schema)


def _find_components(
    vertices: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_bytes: int,
) -> DataFrame:
    """Return the connected components of the near-duplicate graph."""
    texts = checkpoint(texts)
    n_blocks = 1 + (vertices.agg(F.sum("weight")).first()[0] or 0) // block_bytes

    def assign_blocks(df: DataFrame, *group_cols: Column) -> DataFrame:
        """Add ``block``, packing small groups together and splitting large ones across blocks."""
        df = df.withColumn("group", F.xxhash64(*group_cols))
        with_totals = with_salted_aggregate(
            df, "group", "vertex", "total", F.sum, "weight"
        )
        split_id = F.pmod(
            F.xxhash64("vertex", "group"), F.ceil(F.col("total") / block_bytes)
        )
        block = F.pmod(F.xxhash64("group", split_id), F.lit(n_blocks))
        return checkpoint(with_totals.withColumn("block", block).drop("group", "total"))

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("vertex")
        roots = pc.unique(tile["root"]).sort()
        before = pc.index_in(tile["root"], roots).to_numpy()
        after = union_near_duplicates(tile["text"].combine_chunks(), before, similarity)
        old, new = np.unique(np.array([before, after])[:, before != after], axis=1)
        return pa.table({"vertex": roots.take(old), "root": roots.take(new)})

    def join_tiles(assignments: DataFrame) -> DataFrame:
        tiles = assignments.join(texts.hint("merge"), "vertex").groupBy("tile")
        return tiles.applyInArrow(join_tile, "vertex binary, root binary")

    postings = vertices.select("vertex", "weight", F.explode("keys").alias("key"))
    with_hubs = (
        with_salted_aggregate(postings, "key", "vertex", "hub", F.min, "vertex")
        .groupBy("vertex", "weight")
        .agg(F.min("hub").alias("hub"), F.collect_list("key").alias("keys"))
    )
    hub_blocks = assign_blocks(with_hubs, F.col("hub"))
    assignments = hub_blocks.selectExpr(
        "block AS tile", "explode(array(vertex, hub)) AS vertex"
    )
    roots = connected_components(
        join_tiles(assignments.distinct().withColumn("root", F.col("vertex")))
    )

    # Assign vertices that did not match their hub to separate blocks, so few blocks mix groups.
    vertex_blocks = assign_blocks(
        _with_roots(hub_blocks, roots), F.col("hub"), F.col("root") <= F.col("hub")
    )
    return connected_components(
        roots.union(join_tiles(assign_candidate_tiles(vertex_blocks, n_blocks)))
    )


def _with_roots(vertices: DataFrame, roots: DataFrame) -> DataFrame:
    joined = vertices.join(roots.hint("merge"), "vertex", "left")
    return joined.withColumn("root", F.coalesce("root", "vertex"))


def assign_candidate_tiles(vertex_blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each vertex one ``tile`` per block where it shares a posting list with another group.

    Args:
        vertex_blocks: Each ``vertex`` with its group's ``root``, its ``block`` and its posting
            list ``keys``.
    """
    postings = vertex_blocks.select(
        "vertex", "root", "block", F.explode("keys").alias("key")
    )
    other_group_blocks = F.expr(
        "filter(blocks, b -> b.low != root OR b.high != root).block"
    )
    candidates = (
        postings.join(_find_candidate_blocks(postings).hint("merge"), ["key", "block"])
        .groupBy("vertex", "root", "block", "shelf")
        .agg(
            F.array_distinct(F.flatten(F.collect_set(other_group_blocks))).alias(
                "partners"
            )
        )
        .withColumn("partner", F.explode("partners"))
    )
    tile = F.least("block", "partner") * n_blocks + F.greatest("block", "partner")
    return candidates.select("vertex", "root", tile.alias("tile"))


def _find_candidate_blocks(postings: DataFrame) -> DataFrame:
    """For each posting list and block, find the list's ``blocks`` that contain another group.

    Results are sharded by ``shelf`` to bound the row size. Blocks that contain only the list's
    dominant group are never joined with each other, so a very large group costs one step per pair
    of dominant and non-dominant blocks.
    """
    key_window = Window.partitionBy("key")
    range_window = Window.partitionBy("key", "low", "high")
    root_ranges = (
        postings.groupBy("key", "block")
        .agg(F.min("root").alias("low"), F.max("root").alias("high"))
        .withColumn(
            "is_mixed", F.min("low").over(key_window) < F.max("high").over(key_window)
        )
        .filter("is_mixed")
        .withColumn(
            "n_pure", F.count_if(F.col("low") == F.col("high")).over(range_window)
        )
        .withColumn("usual", F.max(F.struct("n_pure", "low")).over(key_window))
        .withColumn("is_usual", F.expr("low = usual.low AND high = usual.low"))
        .selectExpr("key", "is_usual", "struct(block, low, high) AS own")
    )
    non_dominant = root_ranges.filter("NOT is_usual").selectExpr("key", "own AS other")
    forward = "struct(own, other)"
    reverse = "named_struct('own', other, 'other', own)"
    return (
        root_ranges.join(non_dominant.hint("merge"), "key")
        .filter("other.low < own.high OR other.high > own.low")
        .selectExpr(
            "key",
            f"inline(if(is_usual, array({forward}, {reverse}), array({forward})))",
        )
        .selectExpr(
            "key", "own.block", f"other.block DIV {_BLOCKS_PER_SHARD} AS shelf", "other"
        )
        .groupBy("key", "block", "shelf")
        .agg(F.sort_array(F.collect_list("other")).alias("blocks"))
    )
