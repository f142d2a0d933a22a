"""Learn a lexicon of insulting words and stems from texts labelled toxic or clean."""

from __future__ import annotations

from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import lookup_indices
from spokehouse.llm.expressions import all_matches

# A stem ends in a "*" wildcard and matches every word with that prefix.
STEM_LENGTHS = (4, 5, 6, 7)

# Minimum log-likelihood ratio in favour of toxic texts, and minimum class-balanced precision, for a candidate term.
MIN_EVIDENCE = 5.0
MIN_PRECISION = 0.85

# Only this many top candidates are considered, which bounds the model size and the data collected to the driver.
MAX_CANDIDATES = 2000

# A toxic text is covered once it has this many insults. A term's coverage gain must exceed this for it to be selected.
INSULTS_PER_TEXT = 3


def learn_insults(
    examples: DataFrame, seeds: Collection[str], max_candidates: int = MAX_CANDIDATES
) -> dict[str, float]:
    """Learn a term-to-precision mapping from ``(example, text, toxic)`` rows, keeping seeds the data does not refute.

    Many terms correlate with toxicity only because a few toxic texts resemble each other. Terms are therefore
    selected greedily, by their coverage of toxic texts not yet covered by the seeds and previously selected terms.
    """
    class_counts = dict(examples.groupBy("toxic").count().collect())
    lexicon = dict.fromkeys(seeds, 1.0)
    if len(class_counts) < 2:
        return lexicon

    terms_df = examples.select(
        "example", "toxic", _extract_terms(F.col("text")).alias("terms")
    )
    scored_df = _score_terms(
        terms_df, class_counts[True], class_counts[False]
    ).withColumn("is_seed", F.col("term").isin(list(seeds)))
    is_candidate = (F.col("evidence") >= MIN_EVIDENCE) & (
        F.col("precision") >= MIN_PRECISION
    )
    longest_first = F.length(F.rtrim("term", F.lit("*"))).desc()
    ranked_df = scored_df.filter(is_candidate | F.col("is_seed"))
    ranked_df = ranked_df.orderBy(
        F.desc("is_seed"), F.desc("evidence"), longest_first, "term"
    )
    candidates = {}
    for row in ranked_df.take(len(seeds) + max_candidates):
        if not row["is_seed"] and len(candidates) < max_candidates:
            candidates[row["term"]] = row["precision"]
        elif (
            row["is_seed"]
            and row["clean"] >= INSULTS_PER_TEXT
            and row["precision"] < 0.5
        ):
            del lexicon[row["term"]]

    terms = [*lexicon, *candidates]
    occurrences = (
        terms_df.filter("toxic")
        .select("example", F.explode("terms").alias("term"))
        .filter(F.col("term").isin(terms))
    )
    entries = occurrences.groupBy("example", "term").count().toArrow()
    example_ids, example_indices = np.unique(
        entries["example"].to_numpy(), return_inverse=True
    )
    counts = np.zeros((len(terms), len(example_ids)), np.int32)
    counts[
        lookup_indices(entries["term"].combine_chunks(), np.array(terms, str)),
        example_indices,
    ] = entries["count"].to_numpy()
    precisions = np.array([*lexicon.values(), *candidates.values()])
    for term_index in _greedy_set_cover(terms, counts, precisions, len(lexicon)):
        lexicon[terms[term_index]] = float(precisions[term_index])
    return lexicon


def _extract_terms(text: Column) -> Column:
    """Return the words of a text and their stems, once per occurrence."""
    lowercased = F.lower(text)
    stems = [
        all_matches(lowercased, rf"(?<![\p{{L}}\p{{N}}])\p{{L}}{{{length}}}")
        for length in STEM_LENGTHS
    ]
    wildcard_stems = F.transform(
        F.concat(*stems), lambda stem: F.concat(stem, F.lit("*"))
    )
    return F.concat(all_matches(lowercased, r"[\p{L}\p{M}\p{N}]+"), wildcard_stems)


def _score_terms(terms_df: DataFrame, num_toxic: int, num_clean: int) -> DataFrame:
    """Return each term's document frequency per class, ``precision`` and log-likelihood ratio (``evidence``)."""
    toxic, clean = F.col("toxic"), F.col("clean")
    doc_terms = terms_df.select(
        "toxic", F.explode(F.array_distinct("terms")).alias("term")
    )
    counts = doc_terms.groupBy("term").agg(
        F.count_if(toxic).alias("toxic"), F.count_if(~toxic).alias("clean")
    )

    def log_likelihood_term(count: Column, class_size: int) -> Column:
        return F.zeroifnull(
            count * F.ln(count / (toxic + clean) * (num_toxic + num_clean) / class_size)
        )

    toxic_rate = toxic / num_toxic
    clean_rate = (clean + 0.5) / num_clean
    log_likelihood_ratio = log_likelihood_term(toxic, num_toxic) + log_likelihood_term(
        clean, num_clean
    )
    return counts.withColumns(
        {
            "precision": toxic_rate / (toxic_rate + clean_rate),
            "evidence": log_likelihood_ratio,
        }
    )


def _greedy_set_cover(
    terms: Sequence[str], counts: np.ndarray, precisions: np.ndarray, num_seeds: int
) -> list[int]:
    """Select term indices from a term-document count matrix until no term adds enough coverage.

    The first ``num_seeds`` terms are preselected.
    """
    uncovered = np.full(counts.shape[1], INSULTS_PER_TEXT, counts.dtype)

    def update_coverage(term_index: int) -> None:
        term_counts = counts[term_index].copy()
        np.maximum(uncovered - term_counts, 0, out=uncovered)
        # Avoid double-counting a covered word through one of its stems.
        related = [
            i
            for i, term in enumerate(terms)
            if _subsumes(term, terms[term_index]) or _subsumes(terms[term_index], term)
        ]
        counts[related] = np.maximum(counts[related] - term_counts, 0)

    for seed_index in range(num_seeds):
        update_coverage(seed_index)
    selected = []
    while True:
        gains = np.minimum(counts, uncovered).sum(axis=1)
        scores = np.where(
            gains > INSULTS_PER_TEXT, gains * (precisions - MIN_PRECISION), -1
        )
        if scores.max(initial=-1) < 0:
            return selected
        selected.append(int(scores.argmax()))
        update_coverage(selected[-1])


def _subsumes(pattern: str, term: str) -> bool:
    return pattern == term or (pattern.endswith("*") and term.startswith(pattern[:-1]))
