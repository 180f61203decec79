"""Data profiling of grades and measurements, for exploring a table before fitting models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarscope.functions.geometry import array_from_exprs, feature_name
from cellarscope.functions.sql_text import quoted
from cellarscope.functions.validity import finite_or_null, is_finite
from cellarscope.operators.joins import GroupTable, join_null_safe
from cellarscope.operators.ranking import top_rows
from cellarscope.runtime import checkpoint, create_local_df
from cellarscope.schema import GRADE

PREVIEW_ROWS = 20


def preview(
    df: DataFrame, row_id: str | None = None, rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the rows with the lowest ids, or arbitrary rows from a partial scan without an id."""
    if row_id is None:
        return df.limit(rows)
    # Only the id column is fully scanned. Predicate pushdown then skips nearly all other data.
    max_id = df.select(row_id).orderBy(row_id).limit(rows).agg(F.max(row_id)).first()[0]
    return df.filter(F.col(row_id) <= max_id).orderBy(row_id).limit(rows)


def count_grades(df: DataFrame, grade: str = GRADE) -> DataFrame:
    """Count rows per grade as ``n``, treating null and NaN as separate grades."""
    return df.groupBy(grade).agg(F.count("*").alias("n"))


def filter_graded(df: DataFrame, grade: str = GRADE) -> DataFrame:
    """Drop rows with a null or NaN grade, which belong to no grade slice."""
    return df.filter(F.col(grade).isNotNull() & ~F.isnan(grade))


def slice_sizes(df: DataFrame, grade: str = GRADE) -> DataFrame:
    """Return ``n`` per grade slice, with slice count ``n_grades`` and row total ``n_graded``."""
    sizes_df = checkpoint(count_grades(filter_graded(df, grade), grade))
    totals_df = sizes_df.agg(
        F.struct(F.count("*").alias("n_grades"), F.sum("n").alias("n_graded"))
    )
    return sizes_df.withColumn("totals", totals_df.scalar()).select(
        grade, "n", "totals.*"
    )


def grade_shares(df: DataFrame, key: str, grade: str = GRADE) -> DataFrame:
    """Return ``n`` and ``group_share`` per group and grade, with the grade's ``overall_share``."""
    counts_df = checkpoint(df.groupBy(key, grade).agg(F.count("*").alias("n")))
    groups_df = counts_df.groupBy(key).agg(F.sum("n").alias("in_group"))
    grades = counts_df.groupBy(grade).agg(
        F.count("*").alias("n_total"), F.sum("n").alias("in_grade")
    )
    grades = GroupTable(grades, grade)
    total_rows = grades.frame.agg(F.sum("in_grade")).scalar()
    return grades.attach(join_null_safe(counts_df, groups_df, [key])).select(
        key,
        grade,
        "n",
        (F.col("n") / F.col("in_group")).alias("group_share"),
        (F.col("in_grade") / total_rows).alias("overall_share"),
    )


def count_invalid(
    df: DataFrame, features: Sequence[str], selected: Sequence[str]
) -> DataFrame:
    """Count each feature's invalid values, which exclude rows from fitting, in one aggregation.

    ``n_null``, ``n_nan`` and ``n_infinite`` count them by type, and ``n_sole`` counts rows where
    only this feature is invalid. ``n_rows``, ``n_usable_selected`` and ``n_usable_all`` are
    table-level counts.
    """
    n_invalid = sum((~is_finite(name)).cast("int") for name in features)
    count_exprs = [
        f"struct(count_if({name} IS NULL) AS n_null, count_if(isnan({name})) AS n_nan,"
        f" count_if(abs({name}) = float('inf')) AS n_infinite,"
        f" count_if(_faults = 1 AND coalesce(abs({name}) >= float('inf'), true)) AS n_sole)"
        for name in map(quoted, features)
    ]
    totals_df = df.withColumn("_faults", n_invalid).agg(
        array_from_exprs(count_exprs).alias("kinds"),
        F.struct(
            F.count("*").alias("n_rows"),
            F.count_if(is_finite(*selected)).alias("n_usable_selected"),
            F.count_if(F.col("_faults") == 0).alias("n_usable_all"),
        ).alias("table"),
    )
    name = feature_name(features, "position")
    return totals_df.select(
        "table", F.posexplode("kinds").alias("position", "kind")
    ).select(
        name.alias("feature"),
        name.isin(*selected).alias("selected"),
        "kind.*",
        "table.*",
    )


def describe_by_grade(
    df: DataFrame, features: Sequence[str], grade: str = GRADE
) -> DataFrame:
    """Compute ``n``, ``mean``, ``stddev``, ``min_value`` and ``max_value`` per grade and feature.

    Non-finite grades are excluded. Each feature is aggregated independently over its finite values.
    """
    finite_df = df.withColumns({name: finite_or_null(name) for name in features})
    summary_exprs = [
        f"struct(count({name}) AS n, avg({name}) AS mean, stddev_samp({name}) AS stddev,"
        f" min({name}) AS min_value, max({name}) AS max_value)"
        for name in map(quoted, features)
    ]
    by_grade = finite_df.filter(is_finite(grade)).groupBy(grade)
    summary_df = by_grade.agg(array_from_exprs(summary_exprs).alias("summaries"))
    return summary_df.select(
        grade, F.posexplode("summaries").alias("position", "summary")
    ).select(grade, feature_name(features, "position").alias("feature"), "summary.*")


def rank_by_grade_effect(
    df: DataFrame, features: Sequence[str], grade: str = GRADE
) -> DataFrame:
    """Rank features by ``grade_share``, the fraction of variance explained by grade (eta squared).

    Also returns ``n`` and the Pearson ``correlation`` with the grade. All statistics derive from
    the per-grade profiles, so the table is scanned once. Ties keep the order of ``features``.
    """
    sums_df = _sums_of_squares(describe_by_grade(df, features, grade), grade)
    ss_total = F.when(F.col("varies"), F.col("between") + F.col("within"))
    names_df = create_local_df(
        df.sparkSession, enumerate(features), "position int, feature string"
    )
    effects_df = names_df.join(F.broadcast(sums_df), "feature", "left").select(
        "position",
        "feature",
        F.coalesce("n", F.lit(0)).alias("n"),
        F.try_divide("joint", F.sqrt(ss_total * F.col("of_grade"))).alias(
            "correlation"
        ),
        F.try_divide("between", ss_total).alias("grade_share"),
    )
    # Treat shares that differ only by floating-point error as ties.
    order_by = [F.round("grade_share", 12).desc_nulls_last(), "position"]
    return top_rows(effects_df, order_by, len(features)).drop("position")


def _sums_of_squares(profiles_df: DataFrame, grade: str) -> DataFrame:
    """Compute each feature's sums of squares and cross-products about the grand means."""
    stats_df = checkpoint(
        profiles_df.filter("n > 0").withColumn("level", F.col(grade).cast("double"))
    )
    n = F.col("n")

    def grand_mean(column: str) -> Column:
        weighted_mean = F.sum(n * F.col(column)) / F.sum(n)
        mean = F.when(F.min(column) == F.max(column), F.min(column)).otherwise(
            weighted_mean
        )
        return mean.alias(f"overall_{column}")

    means_df = stats_df.groupBy("feature").agg(grand_mean("mean"), grand_mean("level"))
    mean_diff = F.expr("mean - overall_mean")
    grade_diff = F.expr("level - overall_level")
    by_feature = stats_df.join(F.broadcast(means_df), "feature").groupBy("feature")
    return by_feature.agg(
        F.sum(n).alias("n"),
        (F.min("min_value") < F.max("max_value")).alias("varies"),
        F.sum(n * mean_diff * mean_diff).alias("between"),
        F.sum((n - 1) * F.coalesce(F.col("stddev") ** 2, F.lit(0.0))).alias("within"),
        F.sum(n * grade_diff * grade_diff).alias("of_grade"),
        F.sum(n * mean_diff * grade_diff).alias("joint"),
    )
