"""Toxicity scoring based on abusive clauses rather than isolated words.

A lexicon maps each word to a class. Each clause that contains an insult or a violent verb is matched against the
weighted grammar, and the strengths of the matches are summed. A small logistic model converts that sum and its
density to a probability. Labelled data extends the lexicon and fits the model; without labels, both use defaults.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.abuse_grammar import (
    INSULT,
    VIOLENCE,
    WORD,
    WORD_CLASSES,
    build_abuse_grammar,
)
from spokehouse.llm.batches import (
    lengths_to_offsets,
    lookup_indices,
    run_starts,
    slice_batches,
    to_list_array,
)
from spokehouse.llm.corpus import sample_per_class, select_texts
from spokehouse.llm.expressions import all_matches, let
from spokehouse.llm.lexicon import MAX_CANDIDATES, learn_insults
from spokehouse.llm.shipping import broadcast
from spokehouse.llm.transducers import Transducer
from spokehouse.llm.words import ALPHANUMERIC, Words
from spokehouse.sources.scratch import ScratchDir

CLAUSE_ENDS = bytes(byte in b".!?;\n" for byte in range(256))

# Non-ASCII spaces, quotes and other punctuation, which would otherwise be treated as letters.
WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"

# The intercept, followed by the coefficients for log1p(strength) and log1p(strength per 100 words).
DEFAULT_COEFFICIENTS = (-4.0, 2.5, 1.0)
PRIOR_PRECISION = 0.25
FITTING_STEPS = 500

CLAUSES_SCHEMA = "doc_id bigint, n_words bigint, clauses array<struct<start: bigint, end: bigint, strength: double>>"


def _seed_insults() -> dict[str, float]:
    return dict.fromkeys(WORD_CLASSES[INSULT].split(), 1.0)


@dataclass(frozen=True)
class ToxicityModel:
    """An insult lexicon (words and ``stem*`` prefixes, with weights up to 1) and logistic regression coefficients."""

    insults: Mapping[str, float] = field(default_factory=_seed_insults)
    coefficients: tuple[float, float, float] = DEFAULT_COEFFICIENTS


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_class: int = 4000,
    max_candidates: int = MAX_CANDIDATES,
) -> ToxicityModel:
    """Fit a model on ``(doc_id, toxic)`` labels, sampling at most ``rows_per_class`` documents from each class.

    New insults are selected from the ``max_candidates`` terms most associated with the toxic class.
    Null labels and ids are ignored, and a document with conflicting labels is treated as toxic.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    with ScratchDir(docs.sparkSession) as scratch:
        sample = F.broadcast(
            sample_per_class(doc_labels, "toxic", "doc_id", rows_per_class)
        )
        texts = (
            select_texts(docs)
            .join(sample, "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.min("text").alias("text"))
        )
        deduped = texts.groupBy(_min_hash(F.col("text")).alias("example"), "toxic").agg(
            F.min("text").alias("text")
        )
        examples = scratch.store(
            deduped.repartition(docs.sparkSession.sparkContext.defaultParallelism)
        )

        insults = learn_insults(examples, _seed_insults(), max_candidates)
        keyed_by_label = examples.select(
            F.col("toxic").cast("bigint").alias("doc_id"), "text"
        )
        rows = (
            find_abusive_clauses(keyed_by_label, insults)
            .select("doc_id", *_features())
            .collect()
        )
    training_data = np.array(sorted(rows), float).reshape(
        -1, 1 + len(DEFAULT_COEFFICIENTS)
    )
    return ToxicityModel(
        insults, _fit_coefficients(training_data[:, 1:], training_data[:, 0])
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel()
) -> DataFrame:
    """Return ``(doc_id, n_words, clauses, score)``, with a document-level toxicity score between 0 and 1.

    All texts without an abusive clause, including null and empty texts, get the same low score. Duplicate
    rows are scored separately.
    """
    log_odds = sum(
        weight * feature for weight, feature in zip(model.coefficients, _features())
    )
    return find_abusive_clauses(docs, model.insults).withColumn(
        "score", F.round(1 / (1 + F.exp(-log_odds)), 9)
    )


def find_abusive_clauses(docs: DataFrame, insults: Mapping[str, float]) -> DataFrame:
    """Return ``(doc_id, n_words, clauses)``, listing each match as ``(start, end, strength)`` with word offsets."""
    lexicon = {
        word: (symbol, 0.0)
        for symbol, words in WORD_CLASSES.items()
        if symbol != INSULT
        for word in words.split()
    }
    lexicon |= {term: (INSULT, math.log(weight)) for term, weight in insults.items()}
    grammar = broadcast(docs.sparkSession, build_abuse_grammar())

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            normalized = pc.replace_substring_regex(
                pc.utf8_lower(batch["text"]), WIDE_PUNCTUATION, " "
            )
            words = Words.split(normalized, ALPHANUMERIC)
            clauses = _match_clauses(
                words, *_classify_words(words, lexicon), grammar.value
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": words.counts(),
                    "clauses": clauses,
                }
            )

    return select_texts(docs).mapInArrow(match_batches, CLAUSES_SCHEMA)


def _classify_words(
    words: Words, lexicon: Mapping[str, tuple[int, float]]
) -> tuple[np.ndarray, np.ndarray]:
    """Look up each word's class and weight by exact match, then by longest stem, defaulting to ``WORD``."""
    terms = pa.array(list(lexicon))
    encoded = pc.dictionary_encode(words.strings())
    term_indices = lookup_indices(encoded.dictionary, terms)
    for length in sorted(
        {len(term) - 1 for term in lexicon if term.endswith("*")}, reverse=True
    ):
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(encoded.dictionary, 0, length), "*", ""
        )
        term_indices = np.where(
            term_indices < 0, lookup_indices(stems, terms), term_indices
        )
    symbols, weights = map(np.array, zip(*lexicon.values(), (WORD, 0.0)))
    term_indices = term_indices[encoded.indices.to_numpy()]
    return symbols[term_indices], weights[term_indices]


def _match_clauses(
    words: Words, symbols: np.ndarray, weights: np.ndarray, grammar: Transducer
) -> pa.Array:
    """Run the grammar on clauses containing an insult or a violent verb, and return the matches for each text."""
    delimiter_offsets = np.flatnonzero(
        np.frombuffer(words.data.tobytes().translate(CLAUSE_ENDS), bool)
    )
    boundaries = np.sort(
        np.concatenate([words.starts.searchsorted(delimiter_offsets), words.bounds])
    )
    end_indices = boundaries.searchsorted(
        np.flatnonzero((symbols == INSULT) | (symbols == VIOLENCE)), side="right"
    )
    end_indices = end_indices[run_starts(end_indices)]
    starts, ends = boundaries[end_indices - 1], boundaries[end_indices]

    def score_clause(start: int, end: int) -> float:
        tokens = zip(symbols[start:end].tolist(), weights[start:end].tolist())
        lattice = (
            [(symbol, weight), (WORD, 0.0)] if weight else [(symbol, 0.0)]
            for symbol, weight in tokens
        )
        return math.exp(grammar.best_weight(lattice))

    strengths = np.fromiter(map(score_clause, starts.tolist(), ends.tolist()), float)
    starts, ends, strengths = (
        values[strengths > 0] for values in (starts, ends, strengths)
    )
    text_indices = words.owners(starts)
    fields = [
        starts - words.bounds[text_indices],
        ends - words.bounds[text_indices],
        strengths,
    ]
    counts = np.bincount(text_indices, minlength=len(words.bounds) - 1)
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "end", "strength"]),
        lengths_to_offsets(counts),
    )


def _min_hash(text: Column) -> Column:
    """Return the MinHash of a text's word trigrams. Near-duplicates usually have the same value."""

    def min_trigram_hash(words: Column) -> Column:
        hashes = F.transform(
            words,
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
        )
        return F.zeroifnull(F.array_min(hashes))

    return let(all_matches(text, r"\S+"), min_trigram_hash)


def _features() -> list[Column]:
    strength = F.aggregate("clauses.strength", F.lit(0.0), lambda acc, x: acc + x)
    return [
        F.lit(1.0),
        F.log1p(strength),
        F.log1p(100 * strength / F.greatest("n_words", F.lit(1))),
    ]


def _fit_coefficients(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression with a Gaussian prior centred on the default coefficients.

    Each step lowers the loss by minimising the Jaakkola-Jordan quadratic bound, so separable data still converges.
    """
    prior = coefficients = np.array(DEFAULT_COEFFICIENTS)
    for _ in range(FITTING_STEPS):
        margins = np.maximum(np.abs(features @ coefficients), 1e-6)
        hessian = (features.T * np.tanh(margins / 2) / (2 * margins)) @ features
        rhs = features.T @ (labels - 0.5) + PRIOR_PRECISION * prior
        coefficients = np.linalg.solve(
            hessian + PRIOR_PRECISION * np.eye(len(prior)), rhs
        )
    return tuple(coefficients.tolist())
