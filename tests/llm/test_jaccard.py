"""Tests for the Jaccard similarity join, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from spokehouse.llm import jaccard, queries, shingle_sets
from tests.llm.support import (
    ascii_lower,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    tokenize_whitespace,
    read_stored_rows,
    build_ngrams,
)
from tests.support import assert_same_rows


def build_shingles(text, shingle_size=5):
    words = tokenize_whitespace(ascii_lower(text))
    return frozenset(
        build_ngrams(words, min(shingle_size, len(words))) if words else []
    )


def meets_jaccard_threshold(a, b, min_percent=75):
    overlap = len(a & b)
    return overlap > 0 and 100 * overlap >= min_percent * (len(a) + len(b) - overlap)


def find_connected_components(rows):
    doc_shingles = [build_shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if components[a] is not components[b] and meets_jaccard_threshold(
            doc_shingles[a], doc_shingles[b]
        ):
            merged = components[a] | components[b]
            for i in merged:
                components[i] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (row[0], len(shingles), component_id)
        for row, shingles, component_id in zip(rows, doc_shingles, component_ids)
    ]


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_text(
            rng.randint(0, 1), rng.random()
        ).split()
    return " ".join(words)


def test_components_match_reference_on_sample_documents(spark, small_dir):
    expected = find_connected_components(
        read_stored_rows(small_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(queries.near_duplicate_components(spark, small_dir), expected)


def test_components_match_reference_on_edge_cases_across_blocks_and_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(shingle_sets, "BUCKET_BYTES", 20_000)
    monkeypatch.setattr(jaccard, "TILE_ROWS", 16)
    chain_words = generate_text(400, "chain").split()
    boundary_words = generate_text(44, "edge").split()
    texts = [
        apply_random_edits(generate_text(120, group), 1 + variant % 6, variant)
        for group in range(2)
        for variant in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [" ".join(boundary_words[:length]) for length in (44, 34, 26)]
    texts += [
        f"{generate_text(60, 'passage')} {generate_text(20, seed)}"
        for seed in range(30)
    ]
    texts += ["One two", "one\n\tTWO ", "two one", "É", "é"]
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, texts[0])]
    result_df = jaccard.cluster_near_duplicates(
        create_documents_df(spark, rows)
    ).select("doc_id", "n_shingles", "component_id")
    assert_same_rows(result_df, find_connected_components(rows))


@pytest.mark.parametrize("fan_out_bits", [0, 2])
def test_relayed_and_direct_bucket_lookups_return_same_ordered_sets(
    spark, monkeypatch, fan_out_bits
):
    monkeypatch.setattr(shingle_sets, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(shingle_sets, "BUCKET_BYTES", 20_000)
    texts = [
        f"{generate_text(12, 'passage')} {apply_random_edits(generate_text(90, seed % 60), 1, seed)}"
        for seed in range(150)
    ]
    docs = create_documents_df(spark, [*enumerate(texts), *make_edge_case_rows()])
    direct_rows = shingle_sets.ordered_shingle_sets(docs, 5, 75).collect()
    assert sum(bool(row.tokens) for row in direct_rows) >= len(texts)
    monkeypatch.setattr(shingle_sets, "FAN_OUT_BITS", fan_out_bits)
    assert_same_rows(shingle_sets.ordered_shingle_sets(docs, 5, 75), direct_rows)


def test_large_near_duplicate_cluster_needs_about_one_verification_per_document(spark):
    rows = [
        (doc_id, apply_random_edits(generate_text(200), 2, doc_id))
        for doc_id in range(1200)
    ]
    verified_pairs = []
    original_verify = jaccard._verify

    def verify_spy(pairs, *args):
        verified_pairs.extend(pairs.select("a", "b").collect())
        return original_verify(pairs, *args)

    with mock.patch.object(jaccard, "_verify", verify_spy):
        assert {
            row.component_id
            for row in jaccard.cluster_near_duplicates(
                create_documents_df(spark, rows)
            ).collect()
        } == {0}
    assert len(set(verified_pairs)) == len(verified_pairs) < 2 * len(rows)


def test_finds_all_similar_pairs_of_distinct_sets_at_custom_threshold(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.choices("abcd", k=rng.randint(1, 14))))
        for doc_id in range(150)
    ]
    representative_ids = {
        build_shingles(text, 2): doc_id for doc_id, text in reversed(rows)
    }
    pairs, members = jaccard.similar_pairs(
        create_documents_df(spark, rows), min_percent=55, shingle_words=2
    )
    assert_same_rows(
        members,
        [
            (doc_id, representative_ids[build_shingles(text, 2)])
            for doc_id, text in rows
        ],
    )
    expected_pairs = [
        (a, b)
        for a, b in combinations(representative_ids, 2)
        if meets_jaccard_threshold(a, b, 55)
    ]
    assert_same_rows(
        pairs,
        [
            (
                *sorted([representative_ids[a], representative_ids[b]]),
                len(a & b) / len(a | b),
            )
            for a, b in expected_pairs
        ],
    )


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    text = generate_text(100)
    docs = create_documents_df(
        spark,
        [(5, text), (5, text), (7, text + " more"), (None, text), (8, None), (9, None)],
    )
    deduplicated_df = jaccard.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "row_key"),
        [(5, text, "extra"), (8, None, "extra"), (9, None, "extra")],
    )


@given(
    st.sets(st.integers(0, 40), min_size=1),
    st.sets(st.integers(0, 40), max_size=8),
    st.integers(1, 100),
)
def test_filters_never_reject_similar_pairs(a, changes, min_percent):
    b = (a ^ changes) or a
    tokens = [np.array(sorted(token_set)) for token_set in (a, b)]
    assert jaccard.suffix_bound(*tokens) >= len(a & b)
    expected = len(a & b) if meets_jaccard_threshold(a, b, min_percent) else None
    assert (
        jaccard.overlap_if_similar(tokens[0], len(a), tokens[1], len(b), min_percent)
        == expected
    )


def test_rejects_invalid_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        jaccard.cluster_near_duplicates(create_documents_df(spark, []), min_percent=0)
