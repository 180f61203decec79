"""Command-line interface for the jobs that process export files."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cellarscope.plans.ingest import ingest_exports, profile_exports
from cellarscope.plans.maintenance import load_model
from cellarscope.plans.presets import SUPPORTED_K
from cellarscope.plans.studies import run_cluster_study, run_scaled_study
from cellarscope.sources.exports import stream_exports_from_folder
from cellarscope.sources.outputs import OutputFolder
from cellarscope.streaming.file_ingest import count_ingested_rows, start_file_ingest


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active or a new SparkSession and show the first rows of its result."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    job(SparkSession.builder.appName("cellarscope").getOrCreate(), **options).show(
        truncate=False
    )


def _run_watch(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    model_dir: str,
    interval: str | None,
) -> DataFrame:
    lines_df = stream_exports_from_folder(spark, input_path)
    model = load_model(spark, model_dir)
    start_file_ingest(lines_df, model, output_dir, interval).awaitTermination()
    return count_ingested_rows(spark, output_dir)


def _read_output_table(spark: SparkSession, output_dir: str, table: str) -> DataFrame:
    output = OutputFolder(spark, output_dir)
    print(*output.folders(table), sep="\n")
    return output.read(table)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cellarscope", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, job, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(job=job)
        return subparser

    def add_file_command(name: str, job, summary: str) -> argparse.ArgumentParser:
        subparser = add_command(name, job, summary)
        subparser.add_argument("input_path", help="an export file, or a folder of them")
        subparser.add_argument("output_dir", help="the folder for the job's tables")
        return subparser

    add_file_command(
        "profile", profile_exports, "preview the files and count their grades"
    )
    add_file_command(
        "ingest", ingest_exports, "load new files and quarantine bad lines"
    )
    points_parser = add_file_command(
        "points", run_scaled_study, "cluster scaled features, make plot tables"
    )

    study_parser = add_file_command(
        "study", run_cluster_study, "cluster, and compare with the grades"
    )
    study_parser.add_argument(
        "--k", type=int, choices=SUPPORTED_K, default=2, help="number of clusters"
    )
    study_parser.add_argument(
        "--scale",
        dest="scale_data",
        action="store_true",
        help="cluster robust-scaled features",
    )
    study_parser.add_argument(
        "--all-features",
        dest="select_features",
        action="store_false",
        help="use all eleven",
    )
    for job_parser in (study_parser, points_parser):
        job_parser.add_argument(
            "--mllib", dest="use_mllib", action="store_true", help="fit with MLlib"
        )

    watch_parser = add_file_command(
        "watch", _run_watch, "cluster files as they appear, each exactly once"
    )
    watch_parser.add_argument(
        "model_dir", help="a folder with a saved model, such as a study's output"
    )
    watch_parser.add_argument(
        "--interval", help="keep running and look this often, e.g. '1 minute'"
    )

    show_parser = add_command(
        "show",
        _read_output_table,
        "print a written table's Parquet folders and first rows",
    )
    show_parser.add_argument("output_dir")
    show_parser.add_argument("table")
    return parser
