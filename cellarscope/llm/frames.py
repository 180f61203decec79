"""DataFrame helpers shared by the corpus operators."""

from collections import Counter
from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellarscope.llm.arrays import batch_slices

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class AliasedFrame:
    """An input DataFrame with positional column aliases to avoid clashes with temporary columns.

    Attributes:
        frame: The DataFrame with its columns renamed.
        columns: The column aliases.
    """

    def __init__(self, df: DataFrame):
        self._names = df.columns
        self.columns = [f"_{index}" for index in range(len(self._names))]
        self.frame = df.toDF(*self.columns)

    def name(self, column: str) -> str:
        """Return the alias of an input column."""
        for normalise in (str, str.lower):
            for name, alias in zip(self._names, self.columns):
                if normalise(name) == normalise(column):
                    return alias
        raise ValueError(f"No column {column!r} among {self._names}")

    def __getitem__(self, column: str) -> Column:
        return F.col(self.name(column))

    def text(self, column: str) -> Column:
        """Return an input column converted with :func:`to_valid_utf8`."""
        return to_valid_utf8(self[column])

    def finish(
        self, df: DataFrame, *output_cols: str, without: tuple = ()
    ) -> DataFrame:
        """Restore the input column names and append the outputs, dropping same-named inputs."""
        excluded_names = {name.lower() for name in (*output_cols, *without) if name}
        passthrough_cols = [
            F.col(column).alias(name)
            for name, column in zip(self._names, self.columns)
            if name.lower() not in excluded_names
        ]
        return df.select(*passthrough_cols, *output_cols)

    def row_key(self) -> Column:
        """Return a 64-bit hash that identifies each row within a partition, including duplicates.

        The key depends on the row's content and the number of identical rows before it, so a
        retried task generates the same keys regardless of input order.
        """
        string_cols = [F.col(column).cast("string") for column in self.columns]
        content_hash = F.xxhash64(
            *string_cols, *[value.isNull() for value in string_cols]
        )
        return F.xxhash64(
            content_hash, F.arrow_udf(_count_prior_duplicates, "long")(content_hash)
        )


def _count_prior_duplicates(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    seen = Counter()
    for hashes in batches:
        prior_counts = []
        for value in hashes.to_numpy().tolist():
            prior_counts.append(seen[value])
            seen[value] += 1
        yield pa.array(prior_counts, pa.int64())


def make_table_builder(
    rows: AliasedFrame, output_ddl: str
) -> tuple[StructType, Callable[..., pa.Table]]:
    """Return the input schema extended with ``output_ddl``, and a task-side Arrow table builder."""
    schema = StructType([*rows.frame.schema, *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)
    passthrough_cols = rows.columns

    def build_table(table: pa.Table, *columns) -> pa.Table:
        return pa.table(
            [*table.select(passthrough_cols).columns, *columns], schema.names
        ).cast(arrow_schema)

    return schema, build_table


def text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int = 1 << 20
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that processes a string or binary column about ``max_bytes`` at a time."""

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in batches:
            sizes = pc.binary_length(values).fill_null(0).to_numpy()
            for batch_slice in batch_slices(sizes, max_bytes):
                yield func(values[batch_slice])

    return F.arrow_udf(apply_in_slices, return_type)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(8 << 20))


def lot(*columns: str | Column) -> Column:
    """Hash the column values to a deterministic pseudo-random number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2**53


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def salt_column(spark: SparkSession, value: str | Column) -> Column:
    """Compute a salt by hashing the value modulo the number of shuffle partitions."""
    return F.pmod(F.xxhash64(value), F.lit(get_shuffle_partitions(spark)))


def with_salted_aggregate(
    df: DataFrame,
    key: str,
    salt_by: str,
    output_col: str,
    agg_func: Callable,
    value: str | Column,
) -> DataFrame:
    """Add each group's ``agg_func`` (sum, min or max) of ``value`` to every row in the group.

    Unlike a window aggregate, this salts each group by ``salt_by`` to avoid skew, so the final
    aggregation handles only one partial result per salt. Keys must not be null.
    """
    salted_df = df.withColumn("salt", salt_column(df.sparkSession, salt_by))
    partial_df = salted_df.groupBy(key, "salt").agg(agg_func(value).alias(output_col))
    totals_df = partial_df.withColumn(
        output_col, agg_func(output_col).over(Window.partitionBy(key))
    )
    return salted_df.join(totals_df.hint("merge"), [key, "salt"]).drop("salt")


def to_valid_utf8(text: Column) -> Column:
    """Convert text to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
