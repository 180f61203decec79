"""Exact and sketch-based approximate quartiles for multiple features at once.

Quartiles use the nearest-rank method, without interpolation: the quantile at level p of n values
has ascending rank ceil(p * n), counting duplicates separately. All features must be finite.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarscope.functions.geometry import array_from_exprs, feature_name, vector
from cellarscope.functions.sql_text import number, quoted
from cellarscope.operators.joins import GroupTable

QUARTILE_LEVELS = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A KLL sketch of this size retains about 50,000 values. Its rank error is below 0.02% with 99%
# confidence, well within the documented 0.1% bound.
SKETCH_SIZE = 16384
_MERGE_LANES = 1024

# Integer bucket id, non-decreasing in the value: 128 buckets per power of two, starting from the
# smallest positive double.
_BUCKET = "int(coalesce(signum(value) * (log2(abs(value)) + 1075) * 128, 0))"


def exact_quartiles(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute exact ``n``, ``q1``, ``median``, ``q3`` and ``iqr`` per group and ``feature``.

    To avoid a global sort, cumulative bucket counts locate the bucket containing each quartile,
    and only the distinct values in those buckets are ranked. 32-bit floats map to fewer than
    100,000 buckets of fewer than 100,000 distinct values each, which bounds both window sizes
    regardless of the row count.
    """
    group_keys = [*by, "position"]
    values_df = df.select(
        *by, F.posexplode(vector(features)).alias("position", "value")
    )
    candidates_df = _candidates(values_df, by)
    cum_count = F.sum("copies").over(
        Window.partitionBy(*group_keys, "bucket").orderBy("value")
    )
    ranked_df = candidates_df.repartition(*group_keys).withColumn(
        "in_bucket", cum_count
    )
    quartile_exprs = [
        F.expr(
            f"min(if(before + in_bucket >= {quantile_rank_expr(level, 'n')}, value, NULL)) AS {name}"
        )
        for name, level in QUARTILE_LEVELS.items()
    ]
    return _format_quartiles(
        ranked_df.groupBy(*group_keys, "n").agg(*quartile_exprs), features, by
    )


def approximate_quartiles(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`exact_quartiles`, but with a rank error of up to 0.1% of ``n``.

    Only fixed-size sketches are shuffled, regardless of cardinality.
    """
    columns = [f"double({quoted(name)})" for name in features]
    sketch_exprs = [
        f"kll_sketch_agg_double({column}, {SKETCH_SIZE})" for column in columns
    ]
    # Batch queries merge sketches in two stages so that no task receives one from every
    # partition. Streaming queries can aggregate only once, and have few partitions.
    salt_cols = (
        []
        if df.isStreaming
        else [(F.spark_partition_id() % _MERGE_LANES).alias("lane")]
    )
    sketches_df = df.groupBy(*by, *salt_cols).agg(
        F.count("*").alias("n"), array_from_exprs(sketch_exprs).alias("sketches")
    )
    per_feature_df = sketches_df.filter("n > 0").select(
        *by, "n", F.posexplode("sketches").alias("position", "sketch")
    )
    if salt_cols:
        per_feature_df = per_feature_df.groupBy(*by, "position").agg(
            F.sum("n").alias("n"),
            F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        )
    quartiles_df = per_feature_df.withColumns(
        {
            name: F.expr(f"kll_sketch_get_quantile_double(sketch, {number(level)})")
            for name, level in QUARTILE_LEVELS.items()
        }
    )
    return _format_quartiles(quartiles_df, features, by)


def quantile_rank_expr(level: float, count: str) -> str:
    """Build SQL for the 1-based ascending rank of the ``level`` quantile of ``count`` values."""
    return f"ceil({count} * {number(level)})"


def _candidates(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Find the buckets that contain a quartile, then compute value counts for only those."""
    group_keys = [*by, "position"]
    bucketed_df = values_df.withColumn("bucket", F.expr(_BUCKET))
    keys = [*group_keys, "bucket"]
    target_buckets_df = _quartile_buckets(bucketed_df, group_keys)
    # Each feature has at most three quartile buckets, but the number of groups is unbounded.
    if by:
        join_key = F.struct(*keys).alias("cell")
        lookup_df = target_buckets_df.select(
            join_key, "n", "before", F.col("size").alias("n_total")
        )
        matched_df = GroupTable(lookup_df, "cell").attach(
            bucketed_df.select("*", join_key)
        )
    else:
        matched_df = bucketed_df.join(F.broadcast(target_buckets_df), keys)
    return matched_df.groupBy(*keys, "n", "before", "value").agg(
        F.count("*").alias("copies")
    )


def _quartile_buckets(bucketed_df: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Return the buckets containing a quartile; ``before`` counts the values in lower buckets."""
    window = Window.partitionBy(*group_keys)
    sizes_df = bucketed_df.groupBy(*group_keys, "bucket").agg(
        F.count("*").alias("size")
    )
    offsets_df = sizes_df.withColumns(
        {
            "n": F.sum("size").over(window),
            "before": F.sum("size").over(window.orderBy("bucket")) - F.col("size"),
        }
    )
    ranks = [quantile_rank_expr(level, "n") for level in QUARTILE_LEVELS.values()]
    return offsets_df.filter(
        " OR ".join(f"{rank} - before BETWEEN 1 AND size" for rank in ranks)
    )


def _format_quartiles(
    df: DataFrame, features: Sequence[str], by: Sequence[str]
) -> DataFrame:
    double_cols = [F.expr(f"double({name}) AS {name}") for name in QUARTILE_LEVELS]
    name = feature_name(features, "position").alias("feature")
    return df.select(*by, name, "n", *double_cols).withColumn("iqr", F.expr("q3 - q1"))
