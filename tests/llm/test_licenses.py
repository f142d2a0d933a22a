"""Tests for the suffix automaton, license name detection and matching of modified license notices."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from spokehouse.llm import queries
from spokehouse.llm.license_templates import LICENSE_NAMES, LICENSE_NOTICES
from spokehouse.llm.licenses import scan_licenses
from spokehouse.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import (
    tokenize_alphanumeric,
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import assert_same_rows

NOTICES = dict(sorted(LICENSE_NOTICES, key=lambda notice: len(notice[1])))


@given(st.lists(st.text("abc", max_size=10), max_size=4), st.text("abcd", max_size=15))
def test_matching_statistics_and_occurrences_equal_substring_search(templates, text):
    automaton = SuffixAutomaton(templates)
    for end, (length, state) in enumerate(automaton.matching_statistics(text), 1):
        suffix_matches = [
            (
                template_id,
                stop,
                max(
                    size
                    for size in range(stop + 1)
                    if text[:end].endswith(template[stop - size : stop])
                ),
            )
            for template_id, template in enumerate(templates)
            for stop in range(len(template) + 1)
        ]
        assert length == max((size for *_, size in suffix_matches), default=0)
        assert sorted(automaton.occurrences(state, length, 2)) == [
            match for match in suffix_matches if match[2] >= 2
        ]


def test_counts_every_license_name_mention(spark, medium_dir, tmp_path):
    texts = [
        "CC-BY cc by cc\nBY",
        "the MIT",
        "License apache",
        "licenseé MIT Licenses",
        *NOTICES.values(),
        "cc by " * 5000,
    ]
    rows = [
        *read_stored_rows(medium_dir, "documents", "doc_id", "text"),
        *enumerate(texts, 5000),
        *make_edge_case_rows(),
    ]
    names = [(label, tokenize_alphanumeric(name)) for label, name in LICENSE_NAMES]
    expected = []
    for doc_id, text in rows:
        words = tokenize_alphanumeric(text)
        mentions = {
            pos: label
            for label, name in names
            for pos in range(len(words))
            if words[pos : pos + len(name)] == name
        }
        position_bounds = min(mentions, default=None), max(mentions, default=None)
        expected.append(
            (
                doc_id,
                len(words),
                len(mentions),
                *position_bounds,
                ",".join(sorted(set(mentions.values()))),
            )
        )
    actual = queries.document_licenses(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in actual
    )
    assert all(
        0.5 <= row.score <= 1 if row.labels else row.score == 0 for row in actual
    )


def test_chains_runs_across_edits_but_not_large_gaps_or_reordering(spark):
    words = tokenize_alphanumeric(NOTICES["mit"])
    runs = [" ".join(words[start : start + 9]) for start in range(0, len(words), 10)]
    texts = [
        f"{generate_text(7)} {' changed '.join(runs)} {generate_text(5)}",
        f" {generate_text(20)} ".join(runs),
        " x ".join(runs[::-1]),
    ]
    notices_by_doc = dict(
        scan_licenses(
            create_documents_df(spark, enumerate([*texts, *NOTICES.values()]))
        )
        .select("doc_id", "notices")
        .collect()
    )
    matched_count = len(" ".join(runs).split())
    assert [tuple(notice) for notice in notices_by_doc[0]] == [
        (7, 7 + len(words), "mit", matched_count, matched_count / len(words))
    ]
    assert notices_by_doc[1] == notices_by_doc[2] == []
    assert [
        [(notice.label, notice.coverage) for notice in notices_by_doc[3 + i]]
        for i in range(len(NOTICES))
    ] == [[(label, 1)] for label in NOTICES]
