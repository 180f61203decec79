"""Join helpers for large tables that choose broadcast or sort-merge by the other side's size."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarscope.runtime import checkpoint

# Each limit corresponds to tens of megabytes, as a group row is at most a few hundred bytes.
MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_KEYS = 2_000_000


def anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose numeric join key is not in ``other``.

    ``other`` should be cheap to count. If its keys fit in a broadcast, ``df`` is not shuffled.
    """
    return _filter_by_keys(df, other, key, "left_anti")


def semi_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``other``; the complement of :func:`anti_join`."""
    return _filter_by_keys(df, other, key, "left_semi")


def _filter_by_keys(df: DataFrame, other: DataFrame, key: str, how: str) -> DataFrame:
    keys_df = other.select(key)
    strategy = "broadcast" if keys_df.count() <= MAX_BROADCAST_KEYS else "merge"
    return df.join(keys_df.hint(strategy), key, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named key columns using null-safe equality."""
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined_df = left.join(
        right.withColumnsRenamed(aliases), reduce(and_, conditions), how
    )
    return joined_df.drop(*aliases.values())


class GroupTable:
    """A lookup table with one row per group, for skew-aware joins back to a large table.

    If the lookup table is small enough, all of it is broadcast. Otherwise only the skewed groups
    are, and their number is bounded by their share of the total rows. Their rows avoid the
    shuffle, and the rest use a sort-merge join, which is balanced because no skewed keys remain.

    Args:
        df: The key, the group's row count as ``n_total``, and any additional columns.
            It is computed once and checkpointed to the shared directory.
        key: The name of the join key column. Null keys form their own group.
        width: Row size as a multiple of a typical row, for rows over a few hundred bytes.
    """

    def __init__(self, df: DataFrame, key: str, width: Column | None = None):
        self.frame = checkpoint(df)
        self.key = key
        self._width = F.lit(1) if width is None else width
        totals = self.frame.agg(
            F.count("*"), F.sum("n_total"), F.sum(self._width)
        ).first()
        self.groups, self._rows, self._size = (total or 0 for total in totals)

    def attach(self, rows: DataFrame, keep_others: bool = False) -> DataFrame:
        """Join the group columns onto ``rows``, dropping unmatched rows by default.

        Args:
            keep_others: Use a left join, keeping unmatched rows with nulls in the group columns.
        """
        broadcast_df, merge_df = self._split()
        how = "left" if keep_others else "inner"
        if merge_df is None:
            return join_null_safe(rows, broadcast_df, [self.key], how)
        unmatched_df = join_null_safe(rows, broadcast_df, [self.key], "left_anti")
        matched_df = join_null_safe(rows, broadcast_df, [self.key])
        return matched_df.unionByName(
            join_null_safe(unmatched_df, merge_df, [self.key], how)
        )

    def exclude(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key matches none of the groups."""
        broadcast_df, merge_df = self._split()
        df = join_null_safe(rows, broadcast_df, [self.key], "left_anti")
        return (
            df
            if merge_df is None
            else join_null_safe(df, merge_df, [self.key], "left_anti")
        )

    def _split(self) -> tuple[DataFrame, DataFrame | None]:
        if self._size <= MAX_BROADCAST_ROWS:
            return F.broadcast(self.frame), None
        is_skewed = F.col("n_total") / self._width > self._rows / MAX_BROADCAST_ROWS
        return F.broadcast(self.frame.filter(is_skewed)), self.frame.filter(
            ~is_skewed
        ).hint("merge")


def group_sizes(df: DataFrame, key: str, *extra_aggs: Column) -> DataFrame:
    """Return each group's key, row count as ``n_total``, and any additional aggregates."""
    return df.groupBy(key).agg(F.count("*").alias("n_total"), *extra_aggs)


def large_groups(df: DataFrame, key: str, max_rows: int) -> GroupTable:
    """Return the groups with more than ``max_rows`` rows, which are too large for one task."""
    return GroupTable(group_sizes(df, key).filter(F.col("n_total") > max_rows), key)
