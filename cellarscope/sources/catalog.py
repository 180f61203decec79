"""The laboratory's Parquet tables. Their schemas are declared, never inferred."""

from pyspark.sql import DataFrame, SparkSession

from cellarscope.schema import FIELD_SCHEMA, MEASUREMENTS, build_ddl

SCHEMAS = {
    "lab_samples": f"sample_id bigint, winery_id bigint, tested_at timestamp_ntz, {FIELD_SCHEMA}",
    "lab_arrivals": (
        "message_id bigint, sample_id bigint, revision int, winery_id bigint,"
        f" tested_at timestamp_ntz, sent_at timestamp_ntz, {FIELD_SCHEMA}"
    ),
    "lab_lines": "file_id bigint, line_no bigint, raw_line string",
    "given_centers": f"center_id bigint, style string, {build_ddl(MEASUREMENTS, 'double')}",
    "center_colors": "center_id bigint, red double, green double, blue double",
    "run_settings": "setting_id bigint, k int, scale_data boolean, select_features boolean",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Limit the files per micro-batch, so that little work is lost if a job stops during a backlog.
FILES_PER_BATCH = 1000


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a folder of them."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream that picks up newly added files."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file stream source rejects a single file's path, but accepts a glob that matches it.
    return reader.parquet(get_table_path(data_dir, "{" + name + "}"))
