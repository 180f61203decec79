"""FracMinHash sketches: the shingle hashes of a text below a fixed fraction of the hash range.

Every text is sampled with the same hash threshold. Unlike fixed-size sketches, these can therefore
estimate the containment of a short text in a long one, and the sketch of a collection is the union
of its members' sketches. This module uses only built-in Spark functions.
"""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarscope.llm.frames import (
    AliasedFrame,
    lot,
    get_shuffle_partitions,
    to_valid_utf8,
)

_ARCS_PER_TASK, _KEYS_PER_ARC = 4, 20


def sketch(text: Column, shingle_words: int = 5, fraction: float = 0.125) -> Column:
    """Return a text's sorted, distinct 63-bit shingle hashes below ``fraction`` of the hash range.

    Shingles are lowercased word n-grams; a text shorter than ``shingle_words`` is one shingle. If
    no hash is below the threshold, the minimum hash is kept, so only texts without words, including
    null and empty texts, have an empty sketch.
    """
    max_hash = _max_hash(fraction)

    def hash_shingles(words: Column) -> Column:
        n_shingles = F.greatest(F.size(words) - (shingle_words - 1), F.lit(1))
        hashes = F.transform(
            F.sequence(F.lit(1), n_shingles),
            lambda start: F.shiftrightunsigned(
                F.xxhash64(F.slice(words, start, shingle_words)), 1
            ),
        )
        return F.when(F.size(words) > 0, _let(hashes, sample_hashes)).otherwise(
            F.array()
        )

    def sample_hashes(hashes: Column) -> Column:
        threshold = F.greatest(F.lit(max_hash), F.array_min(hashes))
        sampled = _let(
            threshold, lambda limit: F.filter(hashes, lambda value: value <= limit)
        )
        return F.sort_array(F.array_distinct(sampled))

    return _let(F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0), hash_shingles)


def sketch_to_hex(hashes: Column) -> Column:
    """Serialise a sketch as a string of 16 hexadecimal digits per hash."""
    return F.lower(
        F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    )


def merge(left: Column, right: Column, fraction: float = 0.125) -> Column:
    """Merge two sketches into the sketch of the union of their texts' shingles."""
    max_hash = _max_hash(fraction)
    union = F.sort_array(F.array_union(left, right))
    return F.filter(union, lambda value, index: (value <= max_hash) | (index == 0))


def containment(part: Column, whole: Column) -> Column:
    """Estimate the fraction of ``part``'s shingles found in ``whole``; 1 if ``part`` is empty."""
    return _size_ratio(F.array_intersect(part, whole), part)


def resemblance(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity of two texts; 1 if and only if their sketches are equal."""
    return _size_ratio(F.array_intersect(left, right), F.array_union(left, right))


def with_sketch(
    docs: DataFrame,
    shingle_words: int = 5,
    fraction: float = 0.125,
    text_col: str = "text",
) -> DataFrame:
    """Add a ``sketch`` column computed by :func:`sketch`. Equal texts get equal sketches."""
    rows = AliasedFrame(docs)
    hashes = sketch(rows.text(text_col), shingle_words, fraction)
    return rows.finish(rows.frame.withColumn("sketch", hashes), "sketch")


def measure_edit_response(
    docs: DataFrame,
    shingle_words: int = 5,
    fraction: float = 0.125,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Measure how well sketch settings distinguish a half-rewritten text from an unrelated one.

    The last half of each text, rounded down, is replaced with as many leading code points of the
    next document in descending id order, wrapping around from the last to the first. Null ids sort
    last, ties are broken by a hash of the text, a single document is paired with itself, and null
    text is treated as empty. The texts are shuffled once.

    Returns:
        The documents with ``sketch``, ``edited_text``, ``edited_sketch``, the Jaccard similarities
        ``near_edited`` and ``near_next``, and the containment scores ``in_edited`` and ``in_next``.
    """
    rows = AliasedFrame(docs)
    text = rows.text(text_col)
    sort_key = F.struct(
        rows[id_col].cast("long").alias("id"), F.xxhash64(text).alias("tie")
    )
    sketched_df = rows.frame.withColumns(
        {"key": sort_key, "sketch": sketch(text, shingle_words, fraction)}
    )
    paired_df = _with_predecessor(
        sketched_df, next_text=rows[text_col], next_sketch=F.col("sketch")
    )

    half_length = F.shiftright(F.length(text), 1)
    replacement = F.left(to_valid_utf8(F.col("next_text")), half_length)
    edited_text = F.concat(F.left(text, F.length(text) - half_length), replacement)
    edited_df = paired_df.withColumn("edited_text", edited_text).withColumn(
        "edited_sketch", sketch(F.col("edited_text"), shingle_words, fraction)
    )
    metrics = {
        f"{prefix}_{other}": metric(F.col("sketch"), F.col(f"{other}_sketch"))
        for prefix, metric in (("near", resemblance), ("in", containment))
        for other in ("edited", "next")
    }
    output_cols = ("sketch", "edited_text", "edited_sketch", *metrics)
    return rows.finish(edited_df.withColumns(metrics), *output_cols)


def _with_predecessor(df: DataFrame, **values: Column) -> DataFrame:
    """Add ``values`` from the previous row in ``key`` order; the first row wraps to the last.

    Sampled keys split the circular key space into balanced ranges (arcs), each a window partition.
    The last row of each range is copied into the next as the predecessor of its first row.
    """
    n_ranges = _ARCS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    is_sampled = lot("key") * df.count() < n_ranges * _KEYS_PER_ARC
    sample = F.array_union(
        F.collect_set(F.when(is_sampled, F.col("key"))), F.array(F.min("key"))
    )
    sorted_sample = F.sort_array(F.array_compact(sample))
    boundary_keys = df.agg(
        F.filter(sorted_sample, lambda _, index: index % _KEYS_PER_ARC == 0)
    ).first()[0]
    bounds_json = F.lit(json.dumps([key.asDict() for key in boundary_keys]))
    upper_bounds = F.from_json(bounds_json, "array<struct<id: long, tie: long>>")

    search_steps = F.lit(
        [1 << power for power in range(len(boundary_keys).bit_length(), -1, -1)]
    )
    range_index = F.aggregate(
        search_steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(upper_bounds, acc + step - 1) < F.col("key"), acc + step
        ).otherwise(acc),
    )
    is_boundary = F.get(upper_bounds, F.col("arc")) == F.col("key")
    bucketed_df = (
        df.withColumn("arc", range_index)
        .withColumn(
            "lent", F.explode(F.when(is_boundary, F.lit([0, 1])).otherwise(F.lit([0])))
        )
        .withColumn("arc", F.col("arc") + F.col("lent"))
    )
    window = Window.partitionBy(F.col("arc") % max(len(boundary_keys), 1)).orderBy(
        F.desc("arc"), "key"
    )
    lag_cols = {name: F.lag(value).over(window) for name, value in values.items()}
    return bucketed_df.withColumns(lag_cols).filter("lent = 0").drop("arc", "lent")


def _size_ratio(subset: Column, superset: Column) -> Column:
    return F.coalesce(F.try_divide(F.size(subset), F.size(superset)), F.lit(1.0))


def _max_hash(fraction: float) -> int:
    if not 0 < fraction <= 1:
        raise ValueError("The fraction must be above 0 and at most 1")
    return int(fraction * 2**63) - 1


def _let(value: Column, func) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often a lambda references it."""
    return F.transform(F.array(value), func)[0]
