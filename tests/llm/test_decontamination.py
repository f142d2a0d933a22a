"""Tests for benchmark contamination detection, checked against a brute-force n-gram lookup."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from unittest import mock

import pytest

from spokehouse.llm import bloom, decontamination, queries
from spokehouse.llm.decontamination import drop_contaminated, find_leaks
from tests.llm.support import (
    tokenize_alphanumeric,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    build_ngrams,
    write_corpus,
)
from tests.support import assert_same_rows, create_df

ITEM_SCHEMA = "item_id bigint, text string"


def find_contamination(rows, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_alphanumeric(text)
        for ngram in build_ngrams(words, min(10, len(words))) if words else []:
            item_ids_by_ngram[ngram].add(item_id)
    for doc_id, text in rows:
        words = tokenize_alphanumeric(text)
        matched_positions = set()
        matched_ids = set()
        for n in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(build_ngrams(words, n)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + n))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        digest = hashlib.sha256(
            ",".join(sorted(map(str, matched_ids))).encode()
        ).hexdigest()
        yield doc_id, len(words), len(matched_positions), len(
            matched_ids
        ), digest, bool(matched_positions)


def test_matches_reference_with_short_periodic_and_duplicate_items(
    spark, small_dir, tmp_path
):
    item_words = generate_text(30, "item").split()
    items = [
        (1002, " ".join(item_words)),
        (10_000, " ".join(item_words[5:17])),
        (1003, "Zq"),
        (1004, "xx, yy; ZZ"),
    ]
    items += [
        (1005, "ab " * 12),
        (1006, generate_text(7, "seven")),
        (1007, "?!"),
        (1008, None),
        (None, "uu vv"),
        items[2],
    ]
    texts = [
        " ".join(item_words[:9]),
        "-".join(item_words[3:20]).upper(),
        " ".join(item_words[:10] + ["x"] + item_words[10:21]),
        "ab " * 40,
    ]
    texts += [
        "ab " * 9,
        "xx yy",
        "zz zq xx\nyy.zz",
        "ZQé",
        generate_text(7, "seven"),
        generate_text(6, "seven"),
        "uu vv",
    ]
    rows = [
        *read_stored_rows(small_dir, "documents", "doc_id", "text"),
        *enumerate(texts, 5000),
        *make_edge_case_rows(),
        (5001, texts[1]),
    ]
    items += read_stored_rows(small_dir, "benchmark", "item_id", "text")
    result_df = queries.benchmark_contamination(
        spark, write_corpus(tmp_path, documents=rows, benchmark=items)
    )
    assert_same_rows(result_df, find_contamination(rows, items))


def test_no_false_negatives_when_benchmark_exceeds_broadcast_and_bloom_limits(
    spark, as_if_huge, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_ADDRESS_BITS", 6)
    items = create_df(
        spark,
        [(item_id, generate_text(15, item_id)) for item_id in range(40)],
        ITEM_SCHEMA,
    )
    docs = create_documents_df(
        spark,
        [
            (1, generate_text(12, 3)),
            (1, generate_text(9, 3)),
            (None, generate_text(50, 39)),
            (None, None),
        ],
    )
    clean_df = drop_contaminated(docs, items)
    assert clean_df.columns == docs.columns
    assert_same_rows(
        clean_df.select("doc_id", "text", "_salt"),
        [(1, generate_text(9, 3), "extra"), (None, None, "extra")],
    )


def test_containment_matches_edited_item_but_not_scattered_fragments(spark):
    words = generate_text(60).split()
    edited = words[:30] + ["inserted"] + words[30:]
    scattered = [
        word
        for start in range(0, 60, 15)
        for word in words[start : start + 19] + generate_text(40, start + 1).split()
    ]
    docs = create_documents_df(
        spark,
        [(1, " ".join(edited)), (2, " ".join(scattered)), (3, " ".join(words[:52]))],
    )
    result_df = find_leaks(
        docs,
        create_df(spark, [(7, " ".join(words))], ITEM_SCHEMA),
        window_words=None,
        min_percent=80,
    )
    assert_same_rows(
        result_df.select("doc_id", "n_hit", "item_ids"),
        [(1, 61, [7]), (2, 0, []), (3, 52, [7])],
    )


def test_shared_instruction_is_verified_once_per_document(spark, as_if_huge):
    instruction = generate_text(14, "instruction")
    item_ids = list(range(200))
    items = create_df(
        spark,
        [
            (item_id, f"{instruction} {generate_text(12, item_id)}")
            for item_id in item_ids
        ],
        ITEM_SCHEMA,
    )
    rows = [
        (doc_id, f"{generate_text(5, -doc_id)} {instruction}")
        for doc_id in range(1, 51)
    ]
    docs = create_documents_df(
        spark,
        [
            *rows,
            (51, generate_text(10, 7)),
            (52, f"{generate_text(10, 7)} and {generate_text(10, 9)}"),
        ],
    )
    with mock.patch.object(
        decontamination, "_verified", wraps=decontamination._verified
    ) as verify_spy:
        result_df = find_leaks(docs, items).select("doc_id", "n_hit", "item_ids")
    assert_same_rows(
        result_df,
        [
            *((doc_id, 14, item_ids) for doc_id, _ in rows),
            (51, 10, [7]),
            (52, 20, [7, 9]),
        ],
    )
    assert verify_spy.call_args.args[0].count() == 5 * len(rows) + 3


@pytest.mark.parametrize(
    "settings", [{"min_percent": 0}, {"window_words": 0}, {"shingle_words": 0}]
)
def test_rejects_invalid_settings(spark, settings):
    with pytest.raises(ValueError):
        drop_contaminated(
            create_documents_df(spark, []),
            create_df(spark, [], ITEM_SCHEMA),
            **settings,
        )


def test_empty_benchmark_reports_no_contamination(spark):
    result_df = find_leaks(
        create_documents_df(spark, [(1, "a b")]), create_df(spark, [], ITEM_SCHEMA)
    )
    assert_same_rows(result_df.drop("row_key"), [(1, 2, 0, [], [])])
