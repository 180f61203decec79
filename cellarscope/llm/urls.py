"""URL allowlist and blocklist matching against memory-mapped arrays of sorted digests.

Spark shards and sorts the rules by 64-bit xxHash and writes one Arrow file per shard. Each executor
fetches the files once and its workers memory-map them, so large rule lists use no heap and the URLs
are never shuffled. A lookup is a binary search on the digests, verified against the full string.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarscope.llm.arrays import run_start_mask
from cellarscope.llm.frames import AliasedFrame, lower_ascii
from cellarscope.runtime import new_run_dir

MAX_INDEX_BYTES = 16 << 30

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_BYTES_PER_RULE = 13


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, between the first ``://`` and a ``/``, ``?`` or ``#``.

    The result is empty if the URL is null or has no ``://``. Any port or username is retained.
    """
    return lower_ascii(F.coalesce(F.regexp_extract(url, _URL_PATTERN, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """Extract the path, without query or fragment; empty if the URL is null or has no ``://``."""
    return F.coalesce(F.regexp_extract(url, _URL_PATTERN, 2), F.lit(""))


@dataclass(frozen=True)
class UrlIndex:
    """A sharded index of URL rules written by :func:`build_url_index`.

    Attributes:
        files: Paths of the shard files in the shared directory.
        max_labels: Maximum number of dot-separated labels in any rule's host.
        path_lengths: Distinct lengths of the rule paths.
    """

    files: tuple[str, ...]
    max_labels: int
    path_lengths: tuple[int, ...]

    def judge(
        self, pages: DataFrame, default: str = "allow", url_col: str = "url"
    ) -> DataFrame:
        """Add ``host``, ``path``, the matched ``rule`` and its ``verdict`` (allow or block).

        A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
        longest rule takes precedence, with ties broken by the longer host. If no rule matches, as
        for a null or malformed URL, the rule is null and the verdict is ``default``.
        """
        names = [file.rpartition("/")[2] for file in self.files]
        for file in self.files:
            pages.sparkSession.sparkContext.addFile(file)

        @F.arrow_udf("rule string, blocks boolean")
        def match_rules(candidates: pa.Array) -> pa.Array:
            streams = [
                pa.ipc.open_stream(pa.memory_map(SparkFiles.get(name)))
                for name in names
            ]
            return match_longest_rules(
                candidates, [stream.read_next_batch() for stream in streams]
            )

        rows = AliasedFrame(pages)
        url = rows.text(url_col)
        parsed_df = rows.frame.withColumns(
            {"host": url_host(url), "path": url_path(url)}
        )
        matched_df = parsed_df.withColumn(
            "found", match_rules(self._candidates())
        ).select("*", "found.*")
        verdict = F.when(F.col("blocks"), "block").when(~F.col("blocks"), "allow")
        result_df = matched_df.withColumn("verdict", verdict.otherwise(default))
        return rows.finish(result_df, "host", "path", "rule", "verdict")

    def _candidates(self) -> Column:
        """Build the candidate rules to look up for a URL, with digests, longest host first."""
        lengths = F.filter(
            F.lit(list(self.path_lengths)), lambda n: n <= F.length("path")
        )

        def append_path_prefixes(host: Column) -> Column:
            return F.transform(lengths, lambda n: F.concat(host, F.left("path", n)))

        host_suffixes = [
            F.substring_index("host", ".", -n) for n in range(self.max_labels, 0, -1)
        ]
        return F.transform(
            F.array_distinct(F.concat(*map(append_path_prefixes, host_suffixes))),
            lambda rule: F.struct(rule.alias("rule"), F.xxhash64(rule).alias("digest")),
        )


def build_url_index(
    rules: DataFrame, folder: str | None = None, shard_bytes: int = 32 << 20
) -> UrlIndex:
    """Write rules to shards sorted by digest, rejecting rule lists over ``MAX_INDEX_BYTES``.

    Args:
        rules: DataFrame with ``host``, ``path`` and ``verdict``. A null path is treated as empty
            and matches all paths. For duplicate rules, block overrides allow. Rows that cannot
            match any URL (no host, or a path that does not start with ``/``) or whose verdict is
            neither allow nor block are ignored.
        folder: A new directory accessible to all executors. Defaults to one under the shared
            directory.
    """
    spark = rules.sparkSession
    valid_df = rules.select(
        lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    ).filter(
        "host RLIKE '^[^/]+$' AND left(path, 1) IN ('', '/') AND verdict IN ('allow', 'block')"
    )
    valid_df = valid_df.withColumn("rule", F.concat("host", "path"))
    size, max_labels, path_lengths = valid_df.agg(
        F.sum(F.octet_length("rule") + _BYTES_PER_RULE),
        F.max(F.size(F.split("host", r"\."))),
        F.sort_array(F.collect_set(F.length("path"))),
    ).first()
    if not size:
        return UrlIndex((), 1, (0,))
    if size > MAX_INDEX_BYTES:
        raise ValueError(
            f"The rules take {size} bytes; at most {MAX_INDEX_BYTES} go to executors"
        )

    folder = folder or new_run_dir(spark, "url-index")
    n_shards = -(-size // shard_bytes)
    entries_df = (
        valid_df.groupBy("rule")
        .agg(F.bool_or(F.col("verdict") == "block").alias("blocks"))
        .withColumn("digest", F.xxhash64("rule"))
        .withColumn("shard", F.pmod("digest", F.lit(n_shards)))
    )
    shards_df = entries_df.groupBy("shard").applyInArrow(
        lambda table: _serialise(table, n_shards), "content binary"
    )
    # The text format writes each value's bytes unchanged; Arrow never reads the trailing newline.
    writer = shards_df.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(folder, compression="none")
    # Skip empty files: the first task writes a file even if its partition has no shard.
    files_df = (
        spark.read.format("binaryFile").load(folder).filter("length > 0").select("path")
    )
    return UrlIndex(
        tuple(row.path for row in files_df.collect()), max_labels, tuple(path_lengths)
    )


def _serialise(entries: pa.Table, n_shards: int) -> pa.Table:
    shard = (
        entries.select(["digest", "rule", "blocks"]).sort_by("digest").combine_chunks()
    )
    shard = shard.replace_schema_metadata({"shards": str(n_shards)})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, shard.schema) as writer:
        writer.write_table(shard)
    return pa.table({"content": [sink.getvalue().to_pybytes()]})


def match_longest_rules(candidates: pa.Array, shards: list[pa.RecordBatch]) -> pa.Array:
    """Return each row's longest candidate in the index (first on ties) and whether it blocks."""
    flattened = candidates.flatten()
    rules = flattened.field("rule")
    digests = flattened.field("digest").to_numpy()
    is_match, is_blocked = np.zeros((2, len(flattened)), bool)
    for shard in shards:
        keys = shard["digest"].to_numpy()
        n_shards = int(shard.schema.metadata[b"shards"])
        probes = np.flatnonzero(digests % n_shards == keys[0] % n_shards)
        positions = np.searchsorted(keys, digests[probes])
        # Hash collisions are possible, so check every entry with the same digest.
        while len(probes):
            in_run = (positions < len(keys)) & (
                keys.take(positions, mode="clip") == digests[probes]
            )
            probes = probes[in_run]
            positions = positions[in_run]
            is_equal = np.array(
                pc.equal(shard["rule"].take(positions), rules.take(probes)), bool
            )
            is_match[probes[is_equal]] = True
            is_blocked[probes[is_equal]] = np.array(
                shard["blocks"].take(positions[is_equal]), bool
            )
            probes = probes[~is_equal]
            positions = positions[~is_equal] + 1

    hits = np.flatnonzero(is_match)
    rows = pc.list_parent_indices(candidates).to_numpy()[hits]
    order = np.lexsort((-pc.utf8_length(rules.take(hits)).to_numpy(), rows))
    longest_hits = order[run_start_mask(rows[order])]
    match_indices = np.full(len(candidates), -1)
    match_indices[rows[longest_hits]] = hits[longest_hits]
    match_indices = pa.array(match_indices, mask=match_indices < 0)
    columns = [rules.take(match_indices), pa.array(is_blocked).take(match_indices)]
    return pa.StructArray.from_arrays(columns, ["rule", "blocks"])
