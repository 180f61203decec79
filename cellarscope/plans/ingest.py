"""Ingest delimited export files as typed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarscope.functions.validity import is_finite
from cellarscope.operators.features import get_invalid_rows, usable
from cellarscope.operators.joins import GroupTable, group_sizes
from cellarscope.operators.profile import count_grades, preview
from cellarscope.runtime import cached, checkpoint, run_concurrently, new_run_dir
from cellarscope.schema import FIELDS, GRADE, MEASUREMENTS
from cellarscope.sources.catalog import get_table_path
from cellarscope.sources.exports import (
    Exports,
    read_exports,
    parse_typed_rows,
    with_parsed_fields,
)
from cellarscope.sources.outputs import OutputFolder

_MAX_LISTED_FILES = 2000


def profile_exports(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Profile the export files and return the number of lines per grade.

    Writes ``schema`` (the declared columns), ``preview`` (20 typed rows) and ``grade_counts``.
    """
    output = OutputFolder(spark, output_dir)
    parsed_df = with_parsed_fields(read_exports(spark, input_path).lines).select(
        *FIELDS
    )
    output.journal("schema").add(parsed_df.schema.jsonValue())
    output.write_all(
        {"preview": preview(parsed_df), "grade_counts": count_grades(parsed_df)}
    )
    return output.read("grade_counts")


def ingest_exports(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Incrementally load new files and return the line counts for every file loaded so far.

    Lines whose eleven measurements are finite are appended to ``accepted``. The others go to
    ``quarantine``, with their raw text and first invalid measurement. A file is committed once
    it is in ``files``, which is written last: a load interrupted before that is fully superseded
    by the next one, so retries never duplicate lines.
    """
    output = OutputFolder(spark, output_dir)
    manifest = output.table("files")
    exports = read_exports(spark, input_path)
    if manifest.exists():
        exports = _filter_unloaded_exports(exports, manifest.read())

    batch_id = manifest.writes()
    with cached(parse_typed_rows(exports.lines, MEASUREMENTS), fill=True) as parsed_df:
        valid_df = usable(parsed_df, MEASUREMENTS).select("file_id", *FIELDS)
        invalid_df = get_invalid_rows(parsed_df, MEASUREMENTS).select(
            "file_id", "raw_line", "bad_feature"
        )
        accepted_df, quarantined_df = run_concurrently(
            spark,
            lambda: output.table("accepted").append(valid_df, batch_id),
            lambda: output.table("quarantine").append(invalid_df, batch_id),
        )
    manifest.append(_account(exports.files, accepted_df, quarantined_df), batch_id)
    return manifest.read()


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every data line of the export files into its ``file_id`` and twelve floats."""
    exports = read_exports(spark, get_table_path(data_dir, "lab_lines"))
    return with_parsed_fields(exports.lines).select("file_id", *FIELDS)


def load_and_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the export files into a new run directory and return the line count per grade."""
    output_dir = new_run_dir(spark, "profile")
    return profile_exports(spark, get_table_path(data_dir, "lab_lines"), output_dir)


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the export files and return the accepted and quarantined line counts per file."""
    output_dir = new_run_dir(spark, "ingest")
    return ingest_exports(spark, get_table_path(data_dir, "lab_lines"), output_dir)


def _filter_unloaded_exports(exports: Exports, loaded_files: DataFrame) -> Exports:
    new_files = checkpoint(exports.files.join(loaded_files, "file_id", "left_anti"))
    if new_files.count() <= _MAX_LISTED_FILES:
        # The IN predicate is pushed down to the scan, which then skips already loaded files.
        is_new = F.col("file_id").isin([row.file_id for row in new_files.collect()])
        return Exports(new_files, exports.lines.filter(is_new))
    line_counts = group_sizes(exports.lines, "file_id").join(new_files, "file_id")
    return Exports(
        new_files,
        GroupTable(line_counts, "file_id").attach(exports.lines).drop("n_total"),
    )


def _account(
    files: DataFrame, accepted_df: DataFrame, quarantined_df: DataFrame
) -> DataFrame:
    """Count total, accepted, quarantined and ungraded lines per file in the written tables."""
    accepted_flags = accepted_df.select(
        "file_id", F.expr("true AS accepted"), is_finite(GRADE).alias("graded")
    )
    quarantined_flags = quarantined_df.selectExpr("file_id", "false", "NULL")
    outcomes = accepted_flags.union(quarantined_flags).union(
        files.selectExpr("file_id", "NULL", "NULL")
    )
    return outcomes.groupBy("file_id").agg(
        F.count("accepted").alias("n_lines"),
        F.count_if("accepted").alias("n_accepted"),
        F.count_if(~F.col("accepted")).alias("n_quarantined"),
        F.count_if(~F.col("graded")).alias("n_ungraded"),
    )
