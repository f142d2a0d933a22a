"""Tests for URL rule matching against a brute-force reference. All URLs are fictitious."""

from __future__ import annotations

import random
import re

import duckdb
from pyspark.sql import functions as F

from spokehouse.crosscheck import crosscheck_sql
from spokehouse.llm import queries, urls
from tests.llm.support import CONFLICTING_COLUMN_NAMES, read_stored_rows, write_corpus
from tests.support import assert_same_rows, create_df


def test_site_rules_patterns_and_edge_case_urls(spark, medium_dir, tmp_path):
    cases = {
        "https://WWW.Example.ORG/en/17?x=/es/#top": ("example.org/en/1", "block"),
        "https://example.org/EN/1": ("org/", "allow"),
        "https://notexample.org/es/": ("org/", "allow"),
        "https://casino.example.org/": ("org/", "allow"),
        "https://example.org": (None, "allow"),
        "ftp://com/de/\n": ("com/de/", "block"),
        "http://a.com:80/de/": (None, "allow"),
        "http://a.net/b.com/de/?next=http://c.com/de/": (None, "allow"),
        "http://best-casino.example.net/": (None, "block"),
        "http://ads.example.net/": (None, "block"),
        "http://roads.example.net/ads": (None, "allow"),
        "http://alphabets.example.net/casino": (None, "allow"),
        "http://É.example.net/blog/WP-Admin/" + "x" * 100_000: (None, "block"),
        "example.org/es/": (None, "allow"),
        "": (None, "allow"),
        None: (None, "allow"),
    }
    rows = [*enumerate(cases, -len(cases))] * 2 + [
        (None, None),
        *read_stored_rows(medium_dir, "pages", "page_id", "url"),
    ]
    corpus_dir = write_corpus(tmp_path, pages=rows)
    verdicts_df = queries.page_verdicts(spark, corpus_dir)
    assert_same_rows(
        verdicts_df.filter("page_id < 0").select("rule", "verdict"),
        [*cases.values()] * 2,
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
        assert_same_rows(
            verdicts_df.drop("verdict", "pattern"),
            connection.sql(crosscheck_sql("page_site_rules")).fetchall(),
        )


def test_rule_index_matches_brute_force_without_broadcast(spark, as_if_huge):
    rng = random.Random(4)

    def make_random_text(*extra_fragments, length):
        return "".join(
            rng.choices(["a", "b", "ab", "7", ".", "-", *extra_fragments], k=length)
        )

    rules = [
        urls.pattern_rule(
            "block", rng.choice(["", "/"]) + make_random_text("*", "B", length=4)
        )
        for _ in range(60)
    ]
    rules += [
        urls.site_rule(
            rng.choice(["allow", "block"]),
            f"{make_random_text(length=1)}/{make_random_text('/', length=2)}",
        )
        for _ in range(60)
    ]
    addresses = [
        f"{make_random_text(length=6)}/{make_random_text('/', 'A', length=6)}"
        for _ in range(1500)
    ]

    def find_best_match(address):
        matches = [
            (rule.is_site, len(rule.name), rule.verdict, rule.name)
            for rule in rules
            if re.search(rule.regex, address)
        ]
        return max(matches, default=("allow", None))[-2:]

    pages_df = create_df(
        spark,
        [(page_id, f"x://{address}") for page_id, address in enumerate(addresses)],
        "page_id bigint, url string",
    )
    classified_df = urls.classify_urls(
        pages_df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit(1))),
        urls.rule_table(spark, rules),
    )
    expected = [
        (page_id, *find_best_match(address))
        for page_id, address in enumerate(addresses)
    ]
    assert_same_rows(classified_df.select("page_id", "verdict", "rule"), expected)


def test_rule_is_candidate_only_for_urls_with_its_rarest_token(spark):
    addresses_df = create_df(
        spark,
        [("example.org/en/",)] * 50 + [("example.org/es/",), ("es.net/",)],
        "address string",
    )
    candidates_df = urls.candidate_rules(
        addresses_df,
        urls.rule_table(spark, [urls.site_rule("block", "example.org/es/")]),
    )
    assert_same_rows(
        candidates_df.select("address"), [("example.org/es/",), ("es.net/",)]
    )
