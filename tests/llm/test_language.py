"""Tests for language identification on held-out documents, the FTRL optimizer and score calibration."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spokehouse.llm import queries
from spokehouse.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from spokehouse.llm.language import fit_language_model, identify_languages, ngram_counts
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    read_stored_rows,
    write_corpus,
)
from tests.support import assert_same_rows


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_identifies_held_out_languages_without_label_leakage(
    spark, medium_dir, tmp_path
):
    rows = read_stored_rows(medium_dir, "documents", "doc_id", "text", "lang")
    masked_rows = [
        (doc_id, text, "hidden" if is_held_out(doc_id) else lang)
        for doc_id, text, lang in rows
    ]
    predictions = queries.document_languages(
        spark, write_corpus(tmp_path, documents=[*masked_rows, *make_edge_case_rows()])
    ).collect()
    assert len(predictions) == len(rows) + len(make_edge_case_rows())
    assert all(
        row.held_out == is_held_out(row.doc_id) and 0 <= row.score <= 1
        for row in predictions
    )

    true_labels = {doc_id: lang for doc_id, _, lang in rows}
    held_out_rows = [
        row for row in predictions if row.held_out and row.doc_id in true_labels
    ]
    accuracy = np.mean(
        [row.lang_pred == true_labels[row.doc_id] for row in held_out_rows]
    )
    assert accuracy > 0.98
    assert np.mean([row.score for row in held_out_rows]) == pytest.approx(
        accuracy, abs=0.02
    )
    expected_undetermined = [
        (doc_id, 0.0)
        for doc_id, text, *_ in [*rows, *make_edge_case_rows()]
        if not any(map(str.isalpha, text or ""))
    ]
    assert_same_rows(
        [(row.doc_id, row.score) for row in predictions if row.lang_pred == "und"],
        expected_undetermined,
    )


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("fr", ("fr", 1.0))]
)
def test_handles_unlabeled_or_single_language_corpus(spark, lang, expected):
    docs = create_documents_df(spark, [(1, "bonjour")]).withColumn("lang", F.lit(lang))
    assert_same_rows(
        identify_languages(docs, fit_language_model(docs, passes=1)), [(1, *expected)]
    )


def test_features_are_case_insensitive_and_independent_of_adjacent_rows():
    single = ngram_counts(pa.array(["Été, 😀"]))
    batched = ngram_counts(pa.array(["x", "été. 7", "y"]))
    for name in ("features", "values"):
        assert (
            getattr(batched, name)[batched.rows == 1].tolist()
            == getattr(single, name).tolist()
        )


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    optimizer = Ftrl(l1=3.0)
    state = np.zeros((2, 200, 3))
    for _ in range(60):
        labels = rng.integers(3, size=8)
        features = np.column_stack([labels, rng.integers(3, 200, size=8)]).ravel()
        optimizer.learn(
            state,
            SparseRows(8, np.repeat(np.arange(8), 2), features, np.ones(16)),
            labels,
        )
    weights = optimizer.weights(state)
    assert softmax(weights[:3]).diagonal().min() > 0.9
    assert not weights[3:].any()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(1)
    logits = rng.normal(scale=2, size=(20_000, 4))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.05)
