"""Top-N selection and random sampling, over a whole table or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellarscope.operators.joins import GroupTable, group_sizes


def deterministic_uniform(row_id: str, seed: int) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on the row id and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), row_id), 11) / float(2**53)


def top_rows(df: DataFrame, order_by: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with a 1-based ``rank_no``. Only those rows are ranked."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))


def top_rows_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with a 1-based ``rank_no``.

    For limits up to 1000, Spark applies the window group limit before the shuffle, so each task
    sends only a few rows even for a large group.
    """
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(F.col("rank_no") <= limit)


def extremes_per_group(
    df: DataFrame, key: str, value: str, row_id: str, limit: int
) -> DataFrame:
    """Return each group's bottom and top ``limit`` rows by value, breaking ties by lowest id.

    Adds ``rank_no`` and a ``largest`` flag that marks the top rows. To avoid a full sort, a first
    pass hashes each group into buckets. The ``limit``-th lowest bucket minimum and ``limit``-th
    highest bucket maximum act as thresholds that prune rows before ranking.
    """
    buckets_df = df.groupBy(key, F.pmod(F.xxhash64(row_id), F.lit(4 * limit))).agg(
        F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high")
    )
    thresholds_df = buckets_df.groupBy(key).agg(
        F.sum("n").alias("n_total"),
        F.get(F.sort_array(F.collect_list("low")), limit - 1).alias("_low"),
        F.get(F.sort_array(F.collect_list("high"), asc=False), limit - 1).alias(
            "_high"
        ),
    )
    flags = F.array(
        F.when(F.col(value) > F.col("_low"), None).otherwise(False),
        F.when(F.col(value) < F.col("_high"), None).otherwise(True),
    )
    joined_df = GroupTable(thresholds_df, key).attach(df)
    candidates_df = joined_df.withColumn("largest", F.explode(flags)).filter(
        "largest IS NOT NULL"
    )
    order_by = [F.when(F.col("largest"), -F.col(value)).otherwise(F.col(value)), row_id]
    ranked_df = top_rows_per_group(candidates_df, [key, "largest"], order_by, limit)
    return ranked_df.drop("n_total", "_low", "_high")


def sample_per_group(
    df: DataFrame, key: str, row_id: str, size: int, seed: int = 1
) -> DataFrame:
    """Sample up to ``size`` rows from each group, uniformly and without replacement.

    Adds a 1-based ``draw_no`` and ``weight``, the group size divided by its sample size.
    ``row_id`` must be unique; the sample depends only on the row ids and the seed.
    """
    joined_df = GroupTable(group_sizes(df, key), key).attach(df)
    joined_df = joined_df.withColumn("_draw", deterministic_uniform(row_id, seed))
    # Prefilter on the random value to sort fewer rows. Too few remain with probability below 1e-40.
    candidates_df = joined_df.filter(F.col("_draw") * F.col("n_total") < 2 * size + 200)
    sampled_df = top_rows_per_group(candidates_df, [key], ["_draw", row_id], size)
    weight = F.col("n_total") / F.least("n_total", F.lit(size))
    weighted_df = sampled_df.withColumnRenamed("rank_no", "draw_no").withColumn(
        "weight", weight
    )
    return weighted_df.drop("n_total", "_draw")
