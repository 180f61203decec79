"""Data profiling for stored samples: grade distributions and measurement quality."""

from pyspark.sql import DataFrame, SparkSession

from cellarscope.functions.grades import (
    BAND_SCHEMES,
    grade_band,
    grade_partition_key,
    grade_class,
)
from cellarscope.operators.profile import (
    count_grades,
    count_invalid,
    describe_by_grade,
    grade_shares,
    filter_graded,
    preview,
    rank_by_grade_effect,
    slice_sizes,
)
from cellarscope.runtime import new_run_dir
from cellarscope.schema import FIELDS, GRADE, MEASUREMENTS, SELECTED_FEATURES
from cellarscope.sources.catalog import read_table
from cellarscope.sources.outputs import ExportedTable, OutputFolder


def write_grade_partitions(samples: DataFrame, output_dir: str) -> ExportedTable:
    """Overwrite the ``slices`` table, partitioned by grade, and return its path and rows."""
    output = OutputFolder(samples.sparkSession, output_dir)
    graded_samples = filter_graded(samples).withColumn("grade", grade_partition_key())
    return output.hand_over("slices", graded_samples, partition_by=["grade"])


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 samples ordered by ``sample_id``."""
    return preview(
        _read_samples(spark, data_dir).select("sample_id", *FIELDS), "sample_id"
    )


def grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored samples per grade."""
    return count_grades(_read_samples(spark, data_dir))


def grade_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition samples by grade and return each partition's row count and the number of grades."""
    export = write_grade_partitions(
        _read_samples(spark, data_dir), new_run_dir(spark, "grade-slices")
    )
    return slice_sizes(export.rows)


def threshold_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each sample as ``'low'`` (below grade 6) or ``'high'`` (grade 6 and above)."""
    return _read_samples(spark, data_dir).select(
        "sample_id", GRADE, grade_class().alias("side")
    )


def grade_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's grade band under each of the six band schemes."""
    band_columns = [
        grade_band(scheme).alias(f"band{scheme}") for scheme in BAND_SCHEMES
    ]
    return _read_samples(spark, data_dir).select("sample_id", GRADE, *band_columns)


def winery_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count samples by winery and grade, with each grade's per-winery and overall share."""
    shares = grade_shares(_read_samples(spark, data_dir), "winery_id")
    return shares.withColumnRenamed("group_share", "winery_share")


def grade_feature_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min and max of each measurement by grade."""
    return describe_by_grade(_read_samples(spark, data_dir), MEASUREMENTS)


def feature_grade_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank measurements by the share of variance explained by grade and flag the selected ones."""
    ranking = rank_by_grade_effect(_read_samples(spark, data_dir), MEASUREMENTS)
    return ranking.withColumn("selected", ranking["feature"].isin(*SELECTED_FEATURES))


def feature_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each measurement's invalid values and the samples they exclude from fitting."""
    return count_invalid(
        _read_samples(spark, data_dir), MEASUREMENTS, SELECTED_FEATURES
    )


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lab_samples")
