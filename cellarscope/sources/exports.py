"""Readers for delimited export files, stored in a folder or as a table of lines.

Blank lines are skipped, and each file's first non-blank line is dropped as its header, regardless
of content. Fields map to the declared schema by position: missing or malformed fields become null
and extra fields are dropped, so a malformed line never fails a job.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cellarscope.functions.validity import is_finite
from cellarscope.runtime import checkpoint
from cellarscope.schema import FIELD_SCHEMA, FIELDS
from cellarscope.sources.catalog import (
    FILES_PER_BATCH,
    SCHEMAS,
    read_table,
    stream_table,
)

# The export format: semicolon-delimited, with quotes inside a quoted field escaped by doubling.
CSV_OPTIONS = {"sep": ";", "escape": '"', "mode": "PERMISSIVE"}

# Spark's CSV parser fails on a line with more fields than this, even in permissive mode.
_PARSER_MAX_FIELDS = 20480
_DECLARED_FIELDS_PATTERN = rf'^(?:(?:"[^"]*+")*+[^;]*+;?){{{len(FIELDS)}}}'

# These Unicode noncharacters should never occur in text, so the CSV source does not split lines.
_RAW_LINE_CSV_OPTIONS = {
    "sep": chr(0xFFFF),
    "quote": chr(0xFFFE),
    "escape": chr(0xFFFE),
}
_FILE_PATH_AS_ID = "_metadata.file_path AS file_id"


@dataclass(frozen=True)
class Exports:
    """A set of export files.

    Attributes:
        files: ``file_id`` of every file, including those without data lines.
        lines: ``file_id`` and ``raw_line`` of every data line, and ``line_no`` if the input has it.
    """

    files: DataFrame
    lines: DataFrame


def read_exports(spark: SparkSession, path: str) -> Exports:
    """Read ``path`` as a table of lines if it ends in ``.parquet``, otherwise as text files."""
    if str(path).rstrip("/").endswith(".parquet"):
        return read_exports_from_table(
            spark.read.schema(SCHEMAS["lab_lines"]).parquet(str(path))
        )
    return read_exports_from_folder(spark, str(path))


def read_exports_from_folder(spark: SparkSession, path: str) -> Exports:
    """Read one text file or all files under a folder, using each file's path as its id."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return Exports(
        listing.selectExpr(_FILE_PATH_AS_ID), _read_data_lines(spark.read, path)
    )


def read_exports_from_table(lines: DataFrame) -> Exports:
    """Read exports stored as rows of ``file_id``, ``line_no`` and ``raw_line``.

    Lines beyond the highest header line number cannot be headers. Only the few lines up to that
    number are anti-joined with the headers, so most of the text is never shuffled, regardless of
    file count or size skew.
    """
    return Exports(
        lines.select("file_id").distinct(), _drop_headers(lines, stored=lines)
    )


def stream_exports_from_table(
    spark: SparkSession, data_dir: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the data lines of ``lab_lines`` for a single pass over the available data.

    Headers come from the current snapshot of the table, so an export may be split across its
    Parquet files in any way. Recreate the stream to ingest exports added after that snapshot.
    """
    lines = stream_table(spark, data_dir, "lab_lines", files_per_batch)
    return _drop_headers(lines, stored=read_table(spark, data_dir, "lab_lines"))


def get_skipped_lines(lines: DataFrame) -> DataFrame:
    """Return ``file_id``, ``line_no`` and ``status`` (blank or header) for each skipped line."""
    blanks = lines.filter(_is_blank()).select(
        "file_id", "line_no", F.lit("blank").alias("status")
    )
    return blanks.unionByName(
        _find_headers(lines).withColumn("status", F.lit("header"))
    )


def stream_exports_from_folder(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the data lines of files as they arrive under a folder."""
    return _read_data_lines(
        spark.readStream.option("maxFilesPerTrigger", files_per_batch), folder
    )


def with_parsed_fields(lines: DataFrame) -> DataFrame:
    """Parse ``raw_line`` and add its twelve fields as typed columns."""
    line = F.col("raw_line")
    safe_line = F.when(F.octet_length(line) < _PARSER_MAX_FIELDS, line).otherwise(
        F.regexp_extract(line, _DECLARED_FIELDS_PATTERN, 0)
    )
    # The generator blocks predicate pushdown, so each line is parsed once rather than once per
    # field referenced by a downstream filter.
    return lines.select(
        "*", F.inline(F.array(F.from_csv(safe_line, FIELD_SCHEMA, CSV_OPTIONS)))
    )


def parse_typed_rows(lines: DataFrame, features: Sequence[str]) -> DataFrame:
    """Apply :func:`with_parsed_fields`, keeping raw text only for rows with an invalid feature.

    This keeps the result small for caching.
    """
    raw_line_if_invalid = F.when(~is_finite(*features), F.col("raw_line"))
    return with_parsed_fields(lines).withColumn("raw_line", raw_line_if_invalid)


def read_delimited(
    spark: SparkSession, path: str, schema: str = FIELD_SCHEMA, separator: str = ";"
) -> DataFrame:
    """Read delimited files with a header as typed rows, without keeping the raw text."""
    options = {**CSV_OPTIONS, "sep": separator}
    return spark.read.schema(schema).options(header=True, **options).csv(path)


def _is_blank() -> Column:
    return F.btrim("raw_line", F.lit(" \t")) == ""


def _find_headers(lines: DataFrame) -> DataFrame:
    return (
        lines.filter(~_is_blank())
        .groupBy("file_id")
        .agg(F.min("line_no").alias("line_no"))
    )


def _drop_headers(lines: DataFrame, stored: DataFrame) -> DataFrame:
    non_blank = lines.filter(~_is_blank())
    headers = checkpoint(_find_headers(stored))
    in_header_range = F.col("line_no") <= (
        headers.agg(F.max("line_no")).first()[0] or 0
    )
    leading_data = non_blank.filter(in_header_range).join(
        headers, ["file_id", "line_no"], "left_anti"
    )
    return (
        non_blank.filter(~in_header_range)
        .unionByName(leading_data)
        .select("file_id", "line_no", "raw_line")
    )


def _read_data_lines(
    reader: DataFrameReader | DataStreamReader, path: str
) -> DataFrame:
    reader = reader.options(
        header=True, recursiveFileLookup=True, **_RAW_LINE_CSV_OPTIONS
    )
    return (
        reader.schema("raw_line string")
        .csv(path)
        .selectExpr(_FILE_PATH_AS_ID, "raw_line")
    )
