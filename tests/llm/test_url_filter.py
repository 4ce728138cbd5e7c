from __future__ import annotations

import random

import duckdb
import pytest
from pyspark.errors import SparkRuntimeException

from tapehouse.definitions import build_definition_sql
from tapehouse.llm.queries import URL_RULES, url_trie_filter
from tapehouse.llm.url_filter import (
    BLOCK,
    MAX_TRIE_BYTES,
    RULES_SCHEMA,
    drop_blocked,
    classify_urls,
)
from tests.llm.corpora import sort_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"


def run_reference_sql(pages_df, rules_df) -> list[tuple]:
    conn = duckdb.connect()
    conn.register("pages", pages_df.toArrow())
    conn.register("url_rules", rules_df.toArrow())
    return sort_rows(conn.sql(build_definition_sql("url_verdicts")).fetchall())


@pytest.mark.parametrize("max_trie_bytes", [MAX_TRIE_BYTES, 0])
def test_edge_case_urls_get_expected_verdicts(spark, max_trie_bytes):
    long_host = "a." * 50_000 + "net"
    long_path = "/es" * 50_000
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/1", "", "", None, "allow"),
        ("http://example.com", "example.com", "", None, "allow"),
        ("http://example.com?q=/en/", "example.com", "", None, "allow"),
        ("http://example.com/en", "example.com", "/en", "com/", "allow"),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        (
            "http://É.EXAMPLE.Com/en/#x?y",
            "É.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
        (
            "://a.www.example.com/en/x://y\n",
            "a.www.example.com",
            "/en/x://y\n",
            "www.example.com/en/",
            "allow",
        ),
        ("http://example.net:80/fr/", "example.net:80", "/fr/", None, "allow"),
        ("http://net/fr/?", "net", "/fr/", "net/fr/", "block"),
        (f"http://{long_host}{long_path}", long_host, long_path, "net/es/", "block"),
    ]
    cases.append(cases[7])
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(None, case[0]) for case in cases], PAGES_SCHEMA)
    )
    classified_df = classify_urls(
        pages_df,
        spark.createDataFrame(URL_RULES, RULES_SCHEMA),
        max_trie_bytes=max_trie_bytes,
    )
    assert sort_rows(classified_df.collect()) == sort_rows(
        (None, *case[1:]) for case in cases
    )


@pytest.mark.parametrize("max_trie_bytes", [MAX_TRIE_BYTES, 0])
def test_overlapping_and_tied_rules_match_reference_sql(spark, max_trie_bytes):
    rng = random.Random(1)

    def make_host_and_path(max_labels: int, max_path_length: int) -> tuple[str, str]:
        path = "/" + "".join(rng.choices("xy/", k=max_path_length))
        return (
            ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels))),
            path[: rng.randint(0, max_path_length)],
        )

    rules_df = spark.createDataFrame(
        [
            (*make_host_and_path(3, 5), rng.choice(["allow", "block"]))
            for _ in range(120)
        ],
        RULES_SCHEMA,
    )
    pages_df = spark.createDataFrame(
        [
            (page_id, "s://" + "".join(make_host_and_path(4, 8)))
            for page_id in range(1_500)
        ],
        PAGES_SCHEMA,
    )
    assert sort_rows(
        classify_urls(pages_df, rules_df, max_trie_bytes=max_trie_bytes).collect()
    ) == run_reference_sql(pages_df, rules_df)


def test_sample_data_verdicts_match_reference_sql(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    expected = run_reference_sql(
        spark.read.parquet(f"{data_dir}/pages.parquet"),
        spark.createDataFrame(URL_RULES, RULES_SCHEMA),
    )
    assert sort_rows(url_trie_filter(spark, data_dir).collect()) == expected


def test_allowlist_keeps_only_matching_pages_and_preserves_columns(spark):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(
            [(1, "http://a.org"), (2, "http://b.org/"), (3, None)], PAGES_SCHEMA
        )
    )
    rules_df = spark.createDataFrame(
        [("A.org", None, "allow"), (None, "/", "allow")], RULES_SCHEMA
    )
    assert (
        drop_blocked(pages_df, rules_df, default=BLOCK).collect()
        == pages_df.filter("page_id = 1").collect()
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(SparkRuntimeException, match="verdict must be"):
        classify_urls(
            spark.createDataFrame([], PAGES_SCHEMA),
            spark.createDataFrame([("org", "/", "deny")], RULES_SCHEMA),
        )


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        classify_urls(
            spark.createDataFrame([], PAGES_SCHEMA),
            spark.createDataFrame([], RULES_SCHEMA),
        ).collect()
        == []
    )
