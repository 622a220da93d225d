"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

The model is trained with FTRL-Proximal and L1/L2 regularisation (McMahan et al., KDD 2013), which yields sparse
weights. Scores are calibrated by temperature scaling on a held-out set (Guo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct

from marketsignals.llm.arrays import SparseRows, build_count_matrix
from marketsignals.llm.sampling import MAX_SAMPLE_BYTES, sample_rows, collect_sample
from marketsignals.llm.texts import (
    SPACE,
    letter_codes,
    releasing_memory,
    row_slices,
    slice_bounds,
    make_text_udf,
    sanitize_text,
)
from marketsignals.operators.skew import repartition_small_input

UNDETERMINED = "und"

# Fibonacci hashing multiplier: the odd number nearest to 2^32 divided by the golden ratio.
_HASH_FACTOR = np.uint32(0x9E3779B9)
# Counting n-grams uses about 60 bytes per character, so slices are smaller than for word-level processing.
_SLICE_BYTES = 256 << 10
_CALIBRATION_STRIDE = 8
_TEMPERATURES = np.geomspace(0.02, 20, 200)


@dataclass(frozen=True)
class LanguageSettings:
    """Feature extraction, optimiser and sampling settings for language identification.

    Attributes:
        max_order: Maximum n-gram length in characters; the minimum is 1.
        hash_bits: N-grams are hashed into ``2 ** hash_bits`` features.
        max_examples: Maximum number of untruncated labelled texts to train on, balanced across languages.
        max_example_bytes: Limit on the total text size of the training sample.
        min_updates: Minimum number of updates. Small samples get extra epochs; at least two epochs always run.
        learning_rate: Scale factor for the per-coordinate learning rates.
        smoothing: Learning rate smoothing term, which keeps a weight's first updates small.
        l1: L1 regularisation strength, which controls sparsity.
        l2: L2 regularisation strength.
    """

    max_order: int = 3
    hash_bits: int = 18
    max_examples: int = 8000
    max_example_bytes: int = MAX_SAMPLE_BYTES
    min_updates: int = 3000
    learning_rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01


def count_ngrams(texts: pa.Array, settings: LanguageSettings) -> SparseRows:
    """Count the hashed character n-grams in each text, collapsing each run of non-letters to one space."""
    codes, lengths = letter_codes(texts)
    row_ids = np.repeat(np.arange(len(texts), dtype=np.uint32), lengths)
    keep_mask = np.ones(len(codes), bool)
    keep_mask[1:] = (
        (codes[1:] != SPACE) | (codes[:-1] != SPACE) | (row_ids[1:] != row_ids[:-1])
    )
    codes = codes[keep_mask]
    row_ids = row_ids[keep_mask]
    hashes = np.zeros(len(codes) + 1, np.uint32)
    ngram_rows = []
    features = []
    for offset in range(min(settings.max_order, len(codes))):
        hashes = (hashes[:-1] + codes[offset:]) * _HASH_FACTOR
        same_row = row_ids[offset:] == row_ids[: len(hashes)]
        ngram_rows.append(row_ids[offset:][same_row])
        features.append(hashes[same_row] >> np.uint32(32 - settings.hash_bits))
    return build_count_matrix(
        np.concatenate(ngram_rows),
        np.concatenate(features),
        len(texts),
        1 << settings.hash_bits,
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Its size is bounded by the hashed feature count times the language count."""

    settings: LanguageSettings
    languages: Sequence[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return unit-length TF-IDF vectors with log-scaled term frequencies."""
        counts = count_ngrams(texts, self.settings)
        return counts.normalised(
            (1 + np.log(counts.values.astype(np.float32)))
            * self.idf.take(counts.columns)
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        class_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            vectors = self.vectors(texts)
            probs = _softmax(
                np.column_stack([vectors.dot(row) for row in self.weights])
                / self.temperature
            )
            has_letter = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            class_ids = np.where(has_letter, probs.argmax(axis=1), class_ids)
            scores = probs.max(axis=1) * has_letter
        labels = pa.array([*self.languages, UNDETERMINED]).take(class_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def predict(self, text: Column | str) -> Column:
        """Return a struct of the full text's most likely language (``lang_pred``) and its probability (``score``).

        Null texts and texts without letters get ``und`` and 0, as do all texts if the model had no training data.
        Ties resolve to the language whose name sorts first.
        """
        return make_text_udf(
            self._predict, "lang_pred string, score double", _SLICE_BYTES
        )(text)


def _compute_idf(labelled_df: DataFrame, settings: LanguageSettings) -> np.ndarray:
    """Compute smoothed inverse document frequencies over all labelled texts."""
    n_features = 1 << settings.hash_bits

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # An extra feature, present in every text, tracks the total document count.
        counts = np.zeros(n_features + 1, np.int64)
        for batch in row_slices(batches, _SLICE_BYTES):
            counts[:n_features] += np.bincount(
                count_ngrams(batch["text"], settings).columns, minlength=n_features
            )
            counts[n_features] += len(batch)
        yield pa.record_batch(
            {"feature": np.flatnonzero(counts), "texts": counts[counts > 0]}
        )

    counts_df = repartition_small_input(labelled_df.select("text")).mapInArrow(
        count_doc_freqs, "feature long, texts long"
    )
    totals = counts_df.groupBy("feature").agg(F.sum("texts").alias("texts")).toArrow()
    counts = np.zeros(n_features + 1)
    counts[np.asarray(totals["feature"])] = np.asarray(totals["texts"])
    return (1 + np.log((1 + counts[n_features]) / (1 + counts[:n_features]))).astype(
        np.float32
    )


def fit_ftrl(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: np.ndarray,
    n_classes: int,
    settings: LanguageSettings,
) -> np.ndarray:
    """Fit softmax weights of shape (features, classes) with FTRL-Proximal on (feature indices, values) examples."""
    linear_accum = np.zeros((1 << settings.hash_bits, n_classes), np.float32)
    grad_norms = np.zeros_like(linear_accum)

    def compute_weights(linear: np.ndarray, norm: np.ndarray) -> np.ndarray:
        thresholded = np.clip(linear, -settings.l1, settings.l1) - linear
        return thresholded / (
            (settings.smoothing + norm) / settings.learning_rate + settings.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(max(2, -(-settings.min_updates // len(examples)))):
        for i in rng.permutation(len(examples)):
            features, values = examples[i]
            linear, norm = linear_accum.take(features, axis=0), grad_norms.take(
                features, axis=0
            )
            weights = compute_weights(linear, norm)
            errors = _softmax(values @ weights)
            errors[labels[i]] -= 1
            gradient = np.outer(values, errors)
            grad_norms[features] = new_norm = np.sqrt(norm * norm + gradient * gradient)
            linear_accum[features] = (
                linear + gradient - (new_norm - norm) / settings.learning_rate * weights
            )
    return compute_weights(linear_accum, grad_norms)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss.

    Label smoothing prevents a perfectly classified sample from pushing every score to 1.
    """
    smoothing = 1 / (len(labels) + 2)
    targets = (
        smoothing / logits.shape[1] + (1 - smoothing) * np.eye(logits.shape[1])[labels]
    )
    losses = [
        -(targets * np.log(_softmax(logits / t) + 1e-300)).sum() for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


@releasing_memory()
def fit_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Fit a language classifier on the rows of ``docs(text, lang)`` that have a label and at least one letter.

    Document frequencies are computed over all such rows. The weights and temperature are fitted on a deduplicated
    sample bounded by ``settings``. No other columns are read.
    """
    labelled_df = docs.select(
        sanitize_text("text").alias("text"), col("lang").cast("string").alias("lang")
    )
    labelled_df = labelled_df.filter("lang IS NOT NULL")
    has_letter = col("text").rlike(r"\p{L}")
    sample_df = (
        sample_rows(labelled_df, ["text", "lang"], settings.max_examples, col("lang"))
        .filter(has_letter)
        .distinct()
    )
    sample = collect_sample(
        sample_df,
        settings.max_examples,
        octet_length("text"),
        settings.max_example_bytes,
    )
    if not sample.num_rows:
        return LanguageModel(settings, [], np.empty(0), np.empty(0))

    languages, labels = np.unique(np.asarray(sample["lang"]), return_inverse=True)
    idf = _compute_idf(labelled_df.filter(has_letter), settings)
    model = LanguageModel(settings, languages.tolist(), idf, np.empty(0))
    texts = sample["text"].chunk(0)
    examples = [
        row
        for bounds in slice_bounds(texts, _SLICE_BYTES)
        for row in model.vectors(texts[bounds]).each()
    ]
    held_out = np.zeros(len(labels), bool)
    for class_id in range(len(languages)):
        held_out[
            np.flatnonzero(labels == class_id)[
                _CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE
            ]
        ] = True

    train_examples = [examples[i] for i in np.flatnonzero(~held_out)]
    weights = fit_ftrl(train_examples, labels[~held_out], len(languages), settings)
    logits = np.array(
        [examples[i][1] @ weights[examples[i][0]] for i in np.flatnonzero(held_out)],
        np.float64,
    )
    temperature = fit_temperature(logits, labels[held_out]) if held_out.any() else 1.0
    return replace(
        model, weights=np.ascontiguousarray(weights.T), temperature=temperature
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and ``score`` per row, including duplicates and null ids; see ``predict``."""
    predictions_df = repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", model.predict("text").alias("language")
    )
    return predictions_df.select("doc_id", "language.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows classified as one of ``languages`` (default: any known language) with at least ``min_score``.

    A model with no known languages cannot classify texts, so it keeps every row that contains a letter.
    """
    if not model.languages:
        return docs.filter(sanitize_text("text").rlike(r"\p{L}"))
    allowed = [
        lang
        for lang in model.languages
        if lang != UNDETERMINED and (languages is None or lang in languages)
    ]
    predictions_df = repartition_small_input(docs).select(
        struct("*").alias("row"), model.predict("text").alias("language")
    )
    passes_filter = col("language.lang_pred").isin(allowed) & (
        col("language.score") >= min_score
    )
    return predictions_df.filter(passes_filter).select("row.*")
