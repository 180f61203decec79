"""Tests for URL rule matching against a sorted digest index."""

import random
import re

import pyarrow as pa
import pytest

from cellarscope.llm import urls
from cellarscope.llm.queries import URL_RULES, url_verdicts
from cellarscope.llm.urls import build_url_index, match_longest_rules
from tests.llm.support import assert_extra_columns_pass_through, to_multiset

RULE_SCHEMA = "host string, path string, verdict string"

# Synthetic URLs, some of them deliberately malformed.
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/de/",
    "http://",
    "http://net",
    "http://net/",
    "http://net/",
    "HTTP://A.Example.NET/en/x?y=/z#f",
    "http://badexample.net/en/",
    "http://example.net/EN/",
    "http://example.net?x=/en/",
    "http://example.net:80/en/",
    "http://É.org/fr/\n#://b.net/",
    "a://b://c.net/",
    "http://" + "a." * 20_000 + "net/" + "p" * 50_000,
]


def reference_verdict(url: str | None, rules) -> tuple:
    parts = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (parts[1].encode().lower().decode(), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(None, "allow"))[-2:]


def test_handles_edge_case_urls_and_tables(spark):
    index = build_url_index(spark.createDataFrame(URL_RULES, RULE_SCHEMA))
    pages = spark.createDataFrame([(url,) for url in EDGE_CASE_URLS], "url string")
    assert to_multiset(index.judge(pages)) == to_multiset(
        (url, *reference_verdict(url, URL_RULES)) for url in EDGE_CASE_URLS
    )
    assert index.judge(pages.limit(0)).count() == 0
    assert_extra_columns_pass_through(index.judge, pages, "found", "blocks")
    empty_index = build_url_index(spark.createDataFrame([], RULE_SCHEMA))
    assert {row[-2:] for row in empty_index.judge(pages, "block").collect()} == {
        (None, "block")
    }


def test_matches_rules_across_multiple_shards(spark):
    rng = random.Random(2)

    def generate_host_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "cc", "é"], k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=4)))[: rng.randint(0, 5)]

    host_paths = sorted({generate_host_path() for _ in range(300)})
    rules = [(*host_path, rng.choice(["allow", "block"])) for host_path in host_paths]
    page_urls = ["http://" + "".join(generate_host_path()) for _ in range(2000)]
    index = build_url_index(spark.createDataFrame(rules, RULE_SCHEMA), shard_bytes=1000)
    assert len(index.files) > 3
    verdicts = index.judge(
        spark.createDataFrame([(url,) for url in page_urls], "url string")
    )
    assert to_multiset(verdicts) == to_multiset(
        (url, *reference_verdict(url, rules)) for url in page_urls
    )


def test_more_tasks_than_shards(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    index = build_url_index(session.createDataFrame(URL_RULES, RULE_SCHEMA))
    pages = session.createDataFrame([("http://a.net/",)], "url string")
    assert len(index.files) == 1 and index.judge(pages).first().verdict == "block"


def test_handles_edge_case_rules_and_enforces_index_size_limit(spark, monkeypatch):
    rules = [("A.test", None, "allow"), ("a.test", "", "block"), ("b.test", "/", None)]
    rules = spark.createDataFrame(
        [*rules, (None, "/", "block"), ("b.te", "st", "block")], RULE_SCHEMA
    )
    pages = spark.createDataFrame([("x://a.test",), ("x://b.test/",)], "url string")
    verdicts = build_url_index(rules).judge(pages).select("rule", "verdict")
    assert to_multiset(verdicts) == to_multiset([("a.test", "block"), (None, "allow")])
    monkeypatch.setattr(urls, "MAX_INDEX_BYTES", 10)
    with pytest.raises(ValueError, match="at most 10"):
        build_url_index(rules)


def test_resolves_hash_collisions_by_comparing_full_strings():
    shard = {
        "digest": [7, 7, 9],
        "rule": ["a/", "b/", "c/"],
        "blocks": [False, True, True],
    }
    probes = [("b/", 7), ("a/", 7), ("z/", 7), ("z/", 9), ("c/", 11)]
    candidates = pa.array(
        [[{"rule": rule, "digest": digest}] for rule, digest in probes]
    )
    matches = match_longest_rules(
        candidates, [pa.record_batch(shard, metadata={"shards": "1"})]
    )
    assert matches.field("rule").to_pylist() == ["b/", "a/", None, None, None]
    assert matches.field("blocks").to_pylist() == [True, False, None, None, None]


def test_query_matches_reference_implementation(spark, corpus, corpus_dir):
    expected = [
        (i, *reference_verdict(url, URL_RULES))
        for i, url in corpus("pages", "page_id", "url")
    ]
    assert to_multiset(url_verdicts(spark, corpus_dir)) == to_multiset(expected)
