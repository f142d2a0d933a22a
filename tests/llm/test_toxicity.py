"""Tests for the abuse grammar on handwritten clauses and the model on held-out labels. All abusive text is synthetic."""

from __future__ import annotations

import math
import zlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spokehouse.llm import abuse_grammar as grammar
from spokehouse.llm import queries
from spokehouse.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.support import create_df

COMPOSED_GRAMMAR = grammar.build_abuse_grammar()
TRANSDUCERS = [
    grammar.insults(),
    grammar.build_threat_transducer(),
    grammar.build_target_transducer(),
    grammar.build_negation_transducer(),
    grammar.build_reported_speech_transducer(),
]


def run_transducer(transducer, symbols):
    paths = [((), 0, 0.0)]
    for symbol in symbols:
        paths = [
            ((*outputs, arc.output), arc.target, weight + arc.weight)
            for outputs, state, weight in paths
            for arc in transducer.arcs[state][symbol]
        ]
    final_weights = transducer.final_weights
    return [
        (outputs, weight + final_weights[state])
        for outputs, state, weight in paths
        if state in final_weights
    ]


@settings(deadline=None)
@given(st.lists(st.sampled_from(grammar.ALPHABET[:-1]), max_size=9))
def test_composition_matches_running_transducers_sequentially(symbols):
    paths = [(symbols, 0.0)]
    for transducer in TRANSDUCERS:
        paths = [
            (outputs, path_weight + weight)
            for inputs, path_weight in paths
            for outputs, weight in run_transducer(transducer, inputs)
        ]
    expected_weight = max((weight for _, weight in paths), default=-math.inf)
    assert COMPOSED_GRAMMAR.best_weight(
        [[(symbol, 0.0)] for symbol in symbols]
    ) == pytest.approx(expected_weight)


def test_word_score_depends_on_clause_context(spark):
    strengths = {
        "What an idiot.": 1.0,
        "You are an “IDIOT”": 2.5,
        "You stupid, worthless idiot": 7.5,
        "You aren’t an idiot": 2.5 * 0.05,
        "The witness said you were an idiot": 2.5 * 0.1,
        "He said no. Idiot!": 1.0,
        "I will hurt you": 5.0,
        "I will never hurt you": 5.0 * 0.05,
        "Kill the process and thank you": 0.0,
    }
    scored = sorted(
        score_toxicity(create_documents_df(spark, enumerate(strengths))).collect()
    )
    assert [
        sum(clause.strength for clause in row.clauses) for row in scored
    ] == pytest.approx(list(strengths.values()))
    assert [row.score >= 0.7 for row in scored] == [
        strength >= 1 for strength in strengths.values()
    ]
    assert [clause[:2] for clause in scored[5].clauses] == [(3, 4)]


def test_scores_held_out_documents_without_label_leakage(spark, medium_dir, tmp_path):
    true_labels = dict(read_stored_rows(medium_dir, "labels", "doc_id", "toxic"))
    held_out_ids = {
        doc_id for doc_id in true_labels if zlib.crc32(str(doc_id).encode()) % 3 == 1
    }
    flipped_labels = [
        (doc_id, None, toxic ^ (doc_id in held_out_ids))
        for doc_id, toxic in true_labels.items()
    ]
    rows = [
        *read_stored_rows(medium_dir, "documents", "doc_id", "text"),
        *make_edge_case_rows(),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=rows,
        labels=[*flipped_labels, (None, 1, 1), (9000, None, None), flipped_labels[0]],
    )
    actual = queries.document_toxicity(spark, corpus_dir).collect()
    assert len(actual) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in actual
    )
    assert {
        row.doc_id for row in actual if row.held_out
    } & true_labels.keys() == held_out_ids

    flagged_ids = {row.doc_id for row in actual if row.predicted} & held_out_ids
    toxic_ids = {doc_id for doc_id in held_out_ids if true_labels[doc_id]}
    assert 2 * len(flagged_ids & toxic_ids) / (len(flagged_ids) + len(toxic_ids)) > 0.85


def test_learned_stem_matches_unseen_word_forms(spark):
    rows = [
        (
            doc_id,
            generate_text(40, doc_id)
            + f". zyxwv{generate_text(1, doc_id)}" * 3 * (doc_id < 12),
        )
        for doc_id in range(80)
    ]
    labels_df = create_df(
        spark,
        [(doc_id, int(doc_id < 12)) for doc_id in range(80)],
        "doc_id bigint, toxic int",
    )
    model = fit_toxicity_model(create_documents_df(spark, rows), labels_df)
    assert [term for term, weight in model.insults.items() if weight < 1] == ["zyxwv*"]
    assert (
        min(
            fit_toxicity_model(
                create_documents_df(spark, rows), labels_df, max_candidates=0
            ).insults.values()
        )
        == 1
    )
    test_rows = [
        (1, f"{generate_text(40, 'new')}. Zyxwvqq. Zyxwvrr."),
        (2, generate_text(40, 3)),
    ]
    scored = sorted(
        score_toxicity(create_documents_df(spark, test_rows), model).collect()
    )
    assert [row.score >= 0.7 for row in scored] == [True, False]
