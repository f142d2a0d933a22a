"""Language identification using calibrated, sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample per language
using iterative parameter mixing (McDonald et al., NAACL 2010): shards run FTRL in parallel, and their updates are
averaged after each pass. Features are hashed, so the model size does not depend on the corpus.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.batches import (
    from_list_array,
    lookup_indices,
    slice_batches,
    to_list_array,
    value_counts,
)
from spokehouse.llm.corpus import sample_per_class, select_texts, sanitised_text
from spokehouse.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from spokehouse.llm.shipping import broadcast
from spokehouse.sources.scratch import ScratchDir

UNDETERMINED = "und"
LETTER = r"\p{L}"

LONGEST_NGRAM = 3
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
HASH_FACTOR = np.uint32(0x9E3779B1)

# Each language adds 2 MB to the state that is broadcast during training, and half that to the model.
MAX_LANGUAGES = 256

# Slices are small enough for a row index and a feature index to be packed into 32 bits.
SLICE_BYTES = 1 << 17
BATCH_ROWS = 16

# Each training text is augmented with an excerpt of at most this length, so the model also learns short texts.
EXCERPT_CHARS = 40

# One in this many sampled texts is held out from training for temperature calibration.
CALIBRATION_ONE_IN = 5


@dataclass(frozen=True)
class LanguageModel:
    """Weights per hashed n-gram and language, with the inverse document frequencies and the temperature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, texts: pa.Array) -> np.ndarray:
        """Return each text's calibrated logits per language."""
        return tf_idf(texts, self.idf).times(self.weights) / self.temperature


def fit_language_model(
    labelled_df: DataFrame,
    rows_per_language: int = 1500,
    passes: int = 3,
    num_shards: int = 6,
    optimiser: Ftrl = Ftrl(),
) -> LanguageModel:
    """Train a model on ``(text, lang)`` rows, skipping rows with a null language or no letters.

    At most ``rows_per_language`` distinct texts per language are used to fit the weights and the temperature.
    """
    texts_df = labelled_df.select(
        sanitised_text().alias("text"), F.col("lang").cast("string")
    )
    texts_df = texts_df.filter(F.col("lang").isNotNull() & F.col("text").rlike(LETTER))
    with ScratchDir(labelled_df.sparkSession) as scratch:
        examples = scratch.store(
            _prepare_examples(
                sample_per_class(texts_df, "lang", "text", rows_per_language)
            )
        )
        languages = tuple(
            sorted(
                lang
                for (lang,) in examples.select("lang")
                .distinct()
                .take(MAX_LANGUAGES + 1)
            )
        )
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
        state = np.zeros((2, FEATURES, len(languages)), np.float32)
        model = LanguageModel(
            languages, _inverse_document_frequencies(texts_df), optimiser.weights(state)
        )
        if not languages:
            return model
        for _ in range(passes):
            state = _run_parameter_mixing_pass(
                examples.filter(~F.col("calibrates")),
                languages,
                model.idf,
                state,
                optimiser,
                num_shards,
            )
        model = replace(model, weights=np.asfortranarray(optimiser.weights(state)))
        return replace(
            model,
            temperature=_calibrate_temperature(examples.filter("calibrates"), model),
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)``: the most likely language of each full text and its probability.

    Texts that are null or contain no letters get ``und`` and a score of 0, as do all texts if the model has no
    languages. Ties go to the language that sorts first. Duplicate rows each get a prediction.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = pa.array([UNDETERMINED, *broadcast_model.value.languages])
        for batch in slice_batches(batches, SLICE_BYTES):
            probs = np.zeros((len(batch), len(labels)))
            if broadcast_model.value.languages:
                has_letter = batch["has_letter"].to_numpy(zero_copy_only=False)
                probs[has_letter, 1:] = softmax(
                    broadcast_model.value.logits(batch["text"])
                )[has_letter]
            predictions = labels.take(probs.argmax(axis=1))
            scores = probs.max(axis=1).round(6)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "lang_pred": predictions, "score": scores}
            )

    texts_df = select_texts(docs).withColumn("has_letter", F.col("text").rlike(LETTER))
    return texts_df.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed character n-grams in each text, lower-casing letters and treating the rest as spaces."""
    padding = " " * (LONGEST_NGRAM - 1)
    padded = pc.binary_join_element_wise(padding, texts, " ", "")
    code_points = np.frombuffer(
        ("".join(padded.to_pylist()) + padding).encode("utf-32-le"), np.uint32
    )
    fold_table = np.zeros(int(code_points.max()) + 1, np.uint32)
    fold_table[code_points] = 1
    unique_code_points = np.flatnonzero(fold_table)
    fold_table[unique_code_points] = [
        _folded(chr(code_point)) for code_point in unique_code_points.tolist()
    ]
    code_points = fold_table[code_points]

    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS,
        pc.utf8_length(padded).to_numpy(),
    )
    keys = np.empty((LONGEST_NGRAM, len(row_bits)), np.uint32)
    hashes = np.zeros_like(row_bits)
    for offset, ngram_keys in enumerate(keys):
        hashes ^= code_points[offset : offset + len(row_bits)]
        hashes *= HASH_FACTOR
        np.bitwise_or(row_bits, hashes >> 32 - FEATURE_BITS, out=ngram_keys)
    unique_keys, counts = value_counts(keys.ravel())
    unique_keys = unique_keys.astype(np.int64)
    return SparseRows(
        len(texts), unique_keys >> FEATURE_BITS, unique_keys & FEATURES - 1, counts
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return an L2-normalised TF-IDF vector for each text, using sublinear term frequencies."""
    counts = ngram_counts(texts)
    values = (1 + np.log(counts.values.astype(np.float32))) * idf[counts.features]
    return counts._replace(
        values=values / np.sqrt(np.bincount(counts.rows, values**2))[counts.rows]
    )


def _folded(character: str) -> int:
    return ord(
        character.lower()[0] if unicodedata.category(character)[0] in "LM" else " "
    )


def _inverse_document_frequencies(texts_df: DataFrame) -> np.ndarray:
    """Compute smoothed IDF by summing per-task document frequencies. An extra entry holds the total text count."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(FEATURES + 1)
        for batch in slice_batches(batches, SLICE_BYTES):
            np.add.at(doc_freqs, ngram_counts(batch["text"]).features, 1.0)
            doc_freqs[FEATURES] += len(batch)
        yield from _to_sparse_table(doc_freqs).to_batches()

    doc_freqs = _sum_sparse_entries(
        texts_df.select("text").mapInArrow(
            count_doc_freqs, "cell bigint, value double"
        ),
        FEATURES + 1,
    )
    return (1 + np.log((1 + doc_freqs[FEATURES]) / (1 + doc_freqs[:FEATURES]))).astype(
        np.float32
    )


def _to_sparse_table(array: np.ndarray) -> pa.Table:
    indices = np.flatnonzero(array)
    return pa.table(
        {"cell": indices, "value": array.ravel()[indices].astype(np.float64)}
    )


def _sum_sparse_entries(entries: DataFrame, size: int) -> np.ndarray:
    sums = entries.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["cell"].to_numpy(), sums["value"].to_numpy(), size)


def _prepare_examples(sample: DataFrame) -> DataFrame:
    """Augment the sample with an excerpt of each text, and flag the calibration holdout."""
    seed = F.xxhash64("text", "lang")
    start = F.pmod(seed, F.greatest(F.length("text") - EXCERPT_CHARS, F.lit(1))) + 1
    excerpt = F.substring(
        "text", start, F.pmod(F.shiftright(seed, 32), F.lit(EXCERPT_CHARS)) + 1
    )
    is_holdout = (F.col("place") % CALIBRATION_ONE_IN == 0).alias("calibrates")
    examples = sample.select(
        "lang", is_holdout, F.explode(F.array("text", excerpt)).alias("text")
    )
    return examples.filter(F.col("text").rlike(LETTER))


def _run_parameter_mixing_pass(
    examples: DataFrame,
    languages: tuple[str, ...],
    idf: np.ndarray,
    state: np.ndarray,
    optimiser: Ftrl,
    num_shards: int,
) -> np.ndarray:
    """Train on each shard starting from ``state``, and return ``state`` plus the mean update across shards."""
    broadcast_params = examples.sparkSession.sparkContext.broadcast((idf, state))

    def train_shard(shard: pa.Table) -> pa.Table:
        idf_weights, initial_state = broadcast_params.value
        shard_state = initial_state.copy()
        for batch in shard.sort_by("order").to_batches(BATCH_ROWS):
            labels = lookup_indices(batch["lang"], pa.array(languages))
            optimiser.learn(shard_state, tf_idf(batch["text"], idf_weights), labels)
        return _to_sparse_table((shard_state - initial_state) / num_shards)

    hashed_df = examples.withColumn("order", F.xxhash64("lang", "text"))
    sharded_df = hashed_df.withColumn(
        "shard", F.pmod("order", F.lit(num_shards))
    ).repartitionByRange(num_shards, "shard")
    mean_update = _sum_sparse_entries(
        sharded_df.groupBy("shard").applyInArrow(
            train_shard, "cell bigint, value double"
        ),
        state.size,
    )
    broadcast_params.destroy()
    return state + mean_update.reshape(state.shape).astype(np.float32)


def _calibrate_temperature(examples: DataFrame, model: LanguageModel) -> float:
    broadcast_model = broadcast(examples.sparkSession, model)

    def compute_logits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            logits = broadcast_model.value.logits(batch["text"])
            labels = lookup_indices(
                batch["lang"], pa.array(broadcast_model.value.languages)
            )
            logit_lists = to_list_array(
                logits.ravel(), np.arange(0, logits.size + 1, logits.shape[1])
            )
            yield pa.record_batch({"label": labels, "logits": logit_lists})

    logits_table = examples.mapInArrow(
        compute_logits, "label int, logits array<double>"
    ).toArrow()
    broadcast_model.destroy()
    logits, _ = from_list_array(logits_table["logits"])
    return fit_temperature(
        logits.reshape(-1, len(model.languages)), logits_table["label"].to_numpy()
    )
