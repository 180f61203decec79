"""Read and write plain Parquet folders on any file system that Spark supports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cellarscope.functions.sql_text import quoted

_SUCCESS_MARKER_CONFIG_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def write_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to a new folder with a ``_SUCCESS`` marker, and read the rows back."""
    # Avoid small files: Spark would otherwise split a local relation into one file per core.
    output_df = df.coalesce(1) if df.isLocal() else df
    output_df.write.option(_SUCCESS_MARKER_CONFIG_KEY, True).parquet(
        folder, partitionBy=list(partition_by)
    )
    written = scan_parquet(df.sparkSession, [folder], df.schema)
    if partition_by and not written.inputFiles():
        # An empty partitioned write creates no data files, so add one to preserve the schema.
        written.write.parquet(folder, mode="append")
    return written


def scan_parquet(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet folders, preserving the declared position and type of partition columns."""
    return (
        spark.read.schema(schema)
        .parquet(*folders)
        .selectExpr(*map(quoted, schema.names))
    )


def get_hadoop_filesystem(spark: SparkSession, folder: str) -> tuple:
    """Return the Hadoop ``FileSystem`` for a folder, and the Hadoop ``Path`` class."""
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    return (
        path_class(folder).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        ),
        path_class,
    )
