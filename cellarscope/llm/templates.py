"""Main text extraction from web pages, with per-site template removal.

Every element subtree is hashed, Spark counts how many pages of a host contain each hash, and
recurring subtrees are removed. This detects menus and notices regardless of their markup. It misses
content that varies between pages, such as ads and comments, and finds nothing on hosts with only
one or two pages, so elements that the markup identifies as boilerplate are removed as well.
"""

from collections.abc import Container
from itertools import accumulate, compress
from operator import mul
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cellarscope.llm.frames import AliasedFrame, text_udf
from cellarscope.llm.markup import PROSE_TAGS, ParsedPage, Subtree
from cellarscope.llm.urls import url_host
from cellarscope.operators.joins import GroupTable, group_sizes
from cellarscope.runtime import checkpoint

MAX_LINK_DENSITY = 0.8

_CONTENT_TAGS = ("article", "main")
_DIGESTS_PER_ROW = 32


class RecurrenceThreshold(NamedTuple):
    """Minimum number and fraction of a host's pages that must contain a subtree."""

    pages: int
    share: float

    def is_met(self) -> Column:
        """Return the threshold predicate on a subtree's ``n_pages`` and its host's ``n_total``."""
        return F.col("n_pages") >= F.greatest(
            F.lit(self.pages), self.share * F.col("n_total")
        )


def find_templates(
    pages: DataFrame,
    layout: RecurrenceThreshold = RecurrenceThreshold(3, 0.01),
    prose: RecurrenceThreshold = RecurrenceThreshold(8, 0.6),
    url_col: str = "url",
    html_col: str = "html",
) -> GroupTable:
    """Find the subtrees that recur across the pages of each host.

    Pages are deduplicated by main text, so a duplicated article is not mistaken for a template.
    Pages without a host are ignored. The ``share`` thresholds bound the size of each host's digest
    arrays to its average number of subtrees per page divided by ``share``.

    Args:
        layout: Threshold for treating a container outside the article as part of the template.
        prose: Threshold for paragraphs and anything inside the article. It is stricter because
            articles quote one another.

    Returns:
        One row per ``host``, with its row count ``n_total`` and the digest arrays ``layout`` and
        ``prose``.
    """
    rows = AliasedFrame(pages)
    digest_udf = text_udf(_digest_pages, "content long, digests array<long>")
    pages_df = rows.frame.withColumn("host", url_host(rows.text(url_col))).filter(
        "host != ''"
    )
    deduped_df = checkpoint(
        pages_df.select("host", digest_udf(rows.text(html_col)).alias("outline"))
        .groupBy("host", "outline.content")
        .agg(F.min("outline.digests").alias("digests"), F.count("*").alias("copies"))
    )
    hosts_df = group_sizes(deduped_df, "host", F.sum("copies").alias("n_rows"))
    counts_df = (
        deduped_df.select("host", F.explode("digests").alias("digest"))
        .groupBy("host", "digest")
        .agg(F.count("*").alias("n_pages"))
        .filter(F.col("n_pages") >= min(layout.pages, prose.pages))
    )
    digest_aggs = [
        F.collect_list(F.when(threshold.is_met(), F.col("digest"))).alias(name)
        for name, threshold in (("layout", layout), ("prose", prose))
    ]
    recurring_df = (
        GroupTable(hosts_df, "host")
        .attach(counts_df)
        .filter(layout.is_met() | prose.is_met())
    )
    templates_df = recurring_df.groupBy("host").agg(
        F.first("n_rows").alias("n_total"), *digest_aggs
    )
    return GroupTable(
        templates_df,
        "host",
        1 + (F.size("layout") + F.size("prose")) / _DIGESTS_PER_ROW,
    )


def extract_main_text(
    pages: DataFrame,
    templates: GroupTable | None = None,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add ``text`` (each page's article blocks joined by newlines) and ``n_template``.

    The full HTML is parsed, even if long or malformed. Null or empty HTML yields empty text, pages
    with a null or malformed URL have no template, and duplicate rows get the same text. Pages are
    shuffled only if the templates are too large to broadcast; those of large hosts never are.

    Args:
        templates: Output of :func:`find_templates`. Computed from ``pages`` by default.

    Returns:
        The pages with ``text`` and ``n_template``, the number of blocks removed as recurring.
    """
    if templates is None:
        templates = find_templates(pages, url_col=url_col, html_col=html_col)
    rows = AliasedFrame(pages)
    pages_df = rows.frame.withColumn("host", url_host(rows.text(url_col)))
    # Salt the join key of pages without a host to avoid skew. These keys never match a real host.
    salted_key = F.concat(F.lit("/"), F.xxhash64(rows[url_col], rows[html_col]))
    keyed_df = pages_df.withColumn(
        "host", F.coalesce(F.nullif("host", F.lit("")), salted_key)
    )
    extract_udf = F.arrow_udf(_extract_text_batch, "text string, n_template long")
    extracted_df = templates.attach(keyed_df, keep_others=True).withColumn(
        "main", extract_udf(rows.text(html_col), "host", "layout", "prose")
    )
    return rows.finish(extracted_df.select("*", "main.*"), "text", "n_template")


def main_text(
    page: ParsedPage, layout: Container[int] = (), prose: Container[int] = ()
) -> tuple[str, int]:
    """Return a page's main text and the number of its blocks that belong to the site template."""
    boilerplate = _find_boilerplate(page)
    full_text = _RemainingText(page, [])
    article = _find_article(page, _RemainingText(page, boilerplate))

    def is_template(tree: Subtree) -> bool:
        if article and tree.holds(article):
            return False
        may_be_content = (
            article.holds(tree) if article else full_text.is_mostly_in(tree)
        )
        return tree.digest in (
            prose if may_be_content or tree.tag in PROSE_TAGS else layout
        )

    template_trees = list(filter(is_template, page.subtrees))
    remaining = _RemainingText(page, boilerplate + template_trees)
    if article:
        # Keep the article's heading even when it is nested in a header element.
        heading = next(
            (t for t in page.subtrees if t.tag == "h1" and article.holds(t)), None
        )
        if heading and heading not in template_trees:
            remaining.is_kept[heading.start] = True
        keep_mask = remaining.is_kept
    else:
        article = _guess_article(page, remaining)
        blocks = zip(remaining.is_kept, page.link_shares)
        keep_mask = [
            is_kept and density <= MAX_LINK_DENSITY for is_kept, density in blocks
        ]
    span = slice(article.start, article.stop) if article else slice(None)
    text = "\n".join(compress(page.blocks[span], keep_mask[span]))
    return text, _RemainingText(page, template_trees).is_kept.count(False)


class _RemainingText:
    """The text blocks left on a page after removing the given subtrees."""

    def __init__(self, page: ParsedPage, removed_trees: list[Subtree]):
        depth_deltas = [0] * (len(page.blocks) + 1)
        for tree in removed_trees:
            depth_deltas[tree.start] += 1
            depth_deltas[tree.stop] -= 1
        self.is_kept = [depth == 0 for depth in accumulate(depth_deltas[:-1])]
        self._before = [0, *accumulate(map(mul, map(len, page.blocks), self.is_kept))]

    def size_in(self, tree: Subtree) -> int:
        return self._before[tree.stop] - self._before[tree.start]

    def is_mostly_in(self, tree: Subtree) -> bool:
        return 2 * self.size_in(tree) > self._before[-1]


def _find_boilerplate(page: ParsedPage) -> list[Subtree]:
    """Return subtrees marked up as boilerplate, except forms or layouts that wrap the article."""
    full_text = _RemainingText(page, [])
    landmarks = [
        tree for tree in page.subtrees if tree.tag == "h1" or tree.kind == "main"
    ]
    landmarks = (
        landmarks or [tree for tree in page.subtrees if tree.kind == "article"][:1]
    )

    def wraps_article(tree: Subtree) -> bool:
        may_be_content = tree.tag in _CONTENT_TAGS or full_text.is_mostly_in(tree)
        return (
            tree.tag != "header" and may_be_content and any(map(tree.holds, landmarks))
        )

    return [
        tree
        for tree in page.subtrees
        if tree.kind == "furniture" and not wraps_article(tree)
    ]


def _find_article(page: ParsedPage, text: _RemainingText) -> Subtree | None:
    """Return the subtree marked up as ``article`` with the most text, falling back to ``main``."""
    for name in _CONTENT_TAGS:
        candidates = [tree for tree in page.subtrees if name in (tree.kind, tree.tag)]
        if any(map(text.size_in, candidates)):
            return max(candidates, key=text.size_in)
    return None


def _guess_article(page: ParsedPage, text: _RemainingText) -> Subtree | None:
    """Return the smallest subtree that strictly contains the main heading and most of the text."""
    heading = next(
        (t for t in page.subtrees if t.tag == "h1" and text.size_in(t)), None
    )
    ancestors = [
        t
        for t in page.subtrees
        if heading and t.holds(heading) and not heading.holds(t)
    ]
    return next(filter(text.is_mostly_in, ancestors), None)


def _digest_pages(htmls: pa.Array) -> pa.Array:
    content_hashes, digests = [], []
    for page in map(ParsedPage, htmls.to_pylist()):
        content_hashes.append(xxh3_64_intdigest(main_text(page)[0].encode()) >> 1)
        digests.append(sorted({tree.digest for tree in page.subtrees}))
    columns = [
        pa.array(content_hashes, pa.int64()),
        pa.array(digests, pa.list_(pa.int64())),
    ]
    return pa.StructArray.from_arrays(columns, ["content", "digests"])


def _extract_text_batch(
    htmls: pa.Array, hosts: pa.Array, layouts: pa.Array, proses: pa.Array
) -> pa.Array:
    template_cache, results = {}, []
    for row, host in enumerate(hosts.to_pylist()):
        if host not in template_cache:
            template_cache[host] = [
                set(column[row].as_py() or ()) for column in (layouts, proses)
            ]
        results.append(main_text(ParsedPage(htmls[row].as_py()), *template_cache[host]))
    return pa.array(results, pa.struct({"text": pa.string(), "n_template": pa.int64()}))
