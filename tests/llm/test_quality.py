"""Tests for text statistics against a Python reference, and for rule cascade ordering and short-circuiting."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from spokehouse.llm import quality, queries
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenize_whitespace,
    read_stored_rows,
    build_ngrams,
    write_corpus,
)
from tests.support import assert_same_rows, get_final_plan


def compute_quality_stats(text):
    words = tokenize_whitespace(text)
    lines = [line for line in (text or "").split("\n") if tokenize_whitespace(line)]
    ngram_counts = Counter(build_ngrams(words, 8))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(build_ngrams(words, 8))
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_statistics_and_verdicts_on_samples_and_edge_cases(spark, small_dir, tmp_path):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "b\n", "a\r\n", "😀\x0b"], [9, 5, 1, 1], k=size))
        for size in range(0, 120, 3)
    ]
    texts += [
        f"{generate_text(15)} {generate_text(length, 1)} {generate_text(15)}"
        for length in (69, 70)
    ] + [generate_text(19), generate_text(20), "a " * 9]
    rows = [
        *read_stored_rows(small_dir, "documents", "doc_id", "text"),
        *enumerate(texts, 5000),
        *make_edge_case_rows(),
    ]
    actual = queries.document_quality(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert_same_rows(
        [row[:-1] for row in actual],
        [(doc_id, *compute_quality_stats(text)) for doc_id, text in rows],
    )

    labels = dict(read_stored_rows(small_dir, "labels", "doc_id", "quality"))
    labeled_rows = [row for row in actual if row.doc_id in labels]
    assert all(
        row.kept for row in labeled_rows if labels[row.doc_id] and not row.base_failed
    )
    assert sum(row.kept for row in labeled_rows if not labels[row.doc_id]) <= 1
    filtered_df = quality.filter_by_quality(create_documents_df(spark, rows)).select(
        "doc_id"
    )
    assert_same_rows(filtered_df, [(row.doc_id,) for row in actual if row.kept])


def test_each_style_rule_rejects_violating_text(spark):
    words = generate_text(60).split()
    # Deliberately corrupted texts, keyed by the rule they violate.
    texts = {
        "symbols": " | ".join(words),
        "repeated_lines": "\n".join(words[:10] + words[:1] * 20),
        "capitals": generate_text(60).upper(),
        "few_letters": " ".join(map(str, range(1000, 1060))),
        "word_length": " ".join(word * 8 for word in words),
        "garbled": "\ufffd ".join(words),
        None: f"{generate_text(60)} R&D costs $5, says NASA. " + "漢字 " * 30,
    }
    docs_df = create_documents_df(spark, enumerate(texts.values()))
    assert_same_rows(
        docs_df.select(
            "doc_id", quality.first_failed_rule(docs_df, quality.STYLE_RULES)
        ),
        enumerate(texts),
    )

    # The last text passes every style rule but is rejected because 30 of its 95 words are repeated.
    assessed_df = quality.assess_documents(
        create_documents_df(spark, enumerate([*texts.values(), generate_text(60)]))
    )
    assert_same_rows(
        assessed_df.select("doc_id", "kept"), enumerate([False] * len(texts) + [True])
    )


def test_uppercase_ratio_is_relative_to_full_text(spark):
    docs_df = create_documents_df(
        spark, [(1, "A " * 6 + "- " * 20 + "a" * 5), (2, "a" * 3 + "A " * 6), (3, "12")]
    )
    exceeds_uppercase_ratio = quality.STYLE_RULES["capitals"](F.col("text"))
    assert_same_rows(
        docs_df.select("doc_id", exceeds_uppercase_ratio),
        [(1, False), (2, True), (3, False)],
    )


def test_rules_are_ordered_by_rejection_rate_per_cost(spark):
    def slow_rule(text):
        return (
            F.aggregate(
                F.sequence(F.lit(1), F.lit(3000)), text, lambda acc, _: F.sha2(acc, 256)
            )
            != text
        )

    rules = {
        "never": lambda text: text == "?",
        "slow": slow_rule,
        "cheap": lambda text: text < "i",
    }
    plan = quality.plan_cascade(
        create_documents_df(
            spark, [(doc_id, generate_text(3, doc_id)) for doc_id in range(300)]
        ),
        rules,
    )
    assert [(rule.name, round(2 * rule.rejection_rate)) for rule in plan] == [
        ("cheap", 1),
        ("slow", 2),
        ("never", 0),
    ]


def test_cascade_short_circuits_without_shuffle(spark, tmp_path):
    def raising_rule(text):
        return F.when(text == "poison", F.raise_error("evaluated")).otherwise(False)

    rules = {"fragile": raising_rule, "short": lambda text: F.length(text) < 9}
    failed_rule = quality.first_failed_rule(
        create_documents_df(spark, [(1, "tiny")]), rules
    )
    docs_df = spark.read.parquet(
        write_corpus(tmp_path, documents=[(1, "poison"), (2, "long enough")])
        + "/documents.parquet"
    )
    filtered_df = docs_df.filter(failed_rule.isNull()).select("doc_id")
    assert_same_rows(filtered_df, [(2,)])
    assert "Exchange" not in get_final_plan(filtered_df)
