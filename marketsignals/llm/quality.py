"""Text quality scoring with weak supervision, requiring no manual labels.

Heuristic labellers vote on every text, and expectation-maximisation estimates their reliability from their
agreement (Dawid and Skene, 1979). The resulting soft labels train a linear scorer on hashed words and word shapes,
which smooths the rules' hard thresholds and also learns from features that the rules ignore.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length

from marketsignals.llm.arrays import (
    SparseRows,
    build_count_matrix,
    mix_hash,
    sigmoid,
    positions_within_rows,
)
from marketsignals.llm.labellers import (
    ABSTAIN,
    BAD,
    GOOD,
    PROSE_LABELLERS,
    Labeller,
    cast_votes,
    word_shapes,
)
from marketsignals.llm.sampling import MAX_SAMPLE_BYTES, sample_rows, collect_sample
from marketsignals.llm.texts import (
    TokenizedTexts,
    hash_words,
    slice_bounds,
    split_words,
    make_text_udf,
    sanitize_text,
)
from marketsignals.operators.skew import repartition_small_input

# Vote pattern counts are collected to the driver, and there can be up to 3 ** MAX_LABELLERS patterns.
MAX_LABELLERS = 12

_TOLERANCE = 1e-7
_MAX_STEPS = 100_000


@dataclass(frozen=True)
class QualitySettings:
    """Labeller, scorer and sampling settings for the quality model.

    Attributes:
        labellers: Heuristic labelling functions. Their reliability is estimated on all texts.
        hash_bits: The scorer has ``2 ** hash_bits`` weights.
        max_examples: Maximum number of untruncated, soft-labelled texts to train the scorer on.
        max_example_bytes: Limit on the total text size of the training sample.
        min_updates: Small samples get extra epochs to reach about this many updates; at least three epochs always run.
        learning_rate: AdaGrad base learning rate.
    """

    labellers: Sequence[Labeller] = PROSE_LABELLERS
    hash_bits: int = 18
    max_examples: int = 10_000
    max_example_bytes: int = MAX_SAMPLE_BYTES
    min_updates: int = 10_000
    learning_rate: float = 0.5

    def __post_init__(self) -> None:
        if not 0 < len(self.labellers) <= MAX_LABELLERS:
            raise ValueError(f"expected 1 to {MAX_LABELLERS} labellers")


@dataclass(frozen=True)
class LabelModel:
    """Bad/good class priors (``shares``) and vote likelihoods (``chances``) by true class, labeller and vote.

    Abstentions tend to be correlated, so they are treated as uninformative, with likelihood 1 in both classes.
    """

    shares: np.ndarray
    chances: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that each text is good, given its votes."""
        log_ratios = np.log(self.chances[1] / self.chances[0])[
            np.arange(votes.shape[1]), votes
        ]
        return sigmoid(np.log(self.shares[1] / self.shares[0]) + log_ratios.sum(axis=1))

    @property
    def accuracies(self) -> np.ndarray:
        """The estimated accuracy of each labeller, excluding abstentions."""
        joint = self.shares[:, None, None] * self.chances
        return (joint[0, :, BAD] + joint[1, :, GOOD]) / joint[:, :, [BAD, GOOD]].sum(
            axis=(0, 2)
        )


def fit_label_model(votes: np.ndarray, counts: np.ndarray) -> LabelModel:
    """Run expectation-maximisation over distinct vote patterns. Those with a bad vote start with a low posterior."""
    one_hot_votes = np.eye(3)[votes]
    posterior = 0.25 ** (votes == BAD).sum(axis=1)
    # Pseudocounts assume better-than-chance labellers, which keeps the classes identifiable when data is scarce.
    pseudocounts = np.array([[[1.0, 0.0, 1.0]], [[0.01, 0.0, 2.0]]])
    for _ in range(_MAX_STEPS):
        class_counts = np.stack([1 - posterior, posterior]) * counts
        vote_counts = np.tensordot(class_counts, one_hot_votes, axes=1) + pseudocounts
        vote_counts[:, :, ABSTAIN] = vote_counts[:, :, BAD] + vote_counts[:, :, GOOD]
        model = LabelModel(
            (class_counts.sum(axis=1) + 1) / (counts.sum() + 2),
            vote_counts / vote_counts[:, :, [ABSTAIN]],
        )
        previous = posterior
        posterior = model.posterior(votes)
        if np.allclose(posterior, previous, rtol=0, atol=_TOLERANCE):
            return model
    raise ArithmeticError(f"the label model did not converge in {_MAX_STEPS:,} steps")


def _extract_features(words: TokenizedTexts, hash_bits: int) -> SparseRows:
    """Build hashed features from words, word shape bigrams, and those bigrams crossed with a log2 length bucket."""
    shapes = word_shapes(words).astype(np.uint64)
    row_ids = words.rows
    bigrams = shapes << np.uint64(8) | np.roll(shapes, 1) * (
        positions_within_rows(words.lengths) > 0
    )
    length_buckets = np.frexp(words.lengths)[1].astype(np.uint64)[row_ids] << np.uint64(
        16
    )
    hashes = np.concatenate(
        [
            hash_words(words.distinct)[words.codes],
            mix_hash(bigrams),
            mix_hash(bigrams | length_buckets),
        ]
    )
    counts = build_count_matrix(
        np.tile(row_ids, 3),
        hashes >> np.uint64(64 - hash_bits),
        len(words.lengths),
        1 << hash_bits,
    )
    return counts.normalised(np.sqrt(counts.values.astype(np.float32)))


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the linear scorer trained on its soft labels."""

    settings: QualitySettings
    label_model: LabelModel
    weights: np.ndarray

    def _score(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(split_words(texts), self.settings.hash_bits)
        return pa.array(sigmoid(features.dot(self.weights)) * (features.lengths > 0))

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is good prose. Null and blank texts score 0."""
        return make_text_udf(self._score, "double")(text)


def _fit_scorer(
    texts: pa.Array, label_model: LabelModel, settings: QualitySettings
) -> np.ndarray:
    """Fit logistic regression weights on soft labels with AdaGrad."""
    examples = []
    for bounds in slice_bounds(texts):
        words = split_words(texts[bounds])
        labels = label_model.posterior(cast_votes(words, settings.labellers))
        examples += zip(
            _extract_features(words, settings.hash_bits).each(), labels, strict=True
        )
    weights = np.zeros(1 << settings.hash_bits)
    grad_sq_sums = np.full(1 << settings.hash_bits, 0.01)
    rng = np.random.default_rng(0)
    for _ in range(max(3, settings.min_updates // len(examples)) if examples else 0):
        for i in rng.permutation(len(examples)):
            (features, values), label = examples[i]
            gradient = (sigmoid(weights[features] @ values) - label) * values
            grad_sq_sums[features] += gradient * gradient
            weights[features] -= (
                settings.learning_rate * gradient / np.sqrt(grad_sq_sums[features])
            )
    return weights


def fit_quality_model(
    docs: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Fit a quality model using only the ``text`` column.

    Duplicate texts all count towards the label model, but are deduplicated in the scorer's training sample. A model
    fitted on an empty table scores every non-blank text 0.5.
    """
    texts_df = docs.select(sanitize_text("text").alias("text"))
    # Encode each text's votes as one base-3 integer to use as the grouping key.
    place_values = 3 ** np.arange(len(settings.labellers))
    pattern_udf = make_text_udf(
        lambda batch: pa.array(
            cast_votes(split_words(batch), settings.labellers) @ place_values
        ),
        "long",
    )
    pattern_counts = (
        repartition_small_input(texts_df)
        .groupBy(pattern_udf("text").alias("pattern"))
        .count()
        .toArrow()
        .sort_by("pattern")
    )
    votes = np.asarray(pattern_counts["pattern"])[:, None] // place_values % 3
    label_model = fit_label_model(votes, np.asarray(pattern_counts["count"]))

    sample_df = sample_rows(texts_df, ["text"], settings.max_examples).distinct()
    sample = collect_sample(
        sample_df,
        settings.max_examples,
        octet_length("text"),
        settings.max_example_bytes,
    )
    return QualityModel(
        settings,
        label_model,
        _fit_scorer(sample["text"].combine_chunks(), label_model, settings),
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``kept`` (``score >= threshold``) for every row, including duplicates."""
    scored_df = repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", model.score("text").alias("score")
    )
    return scored_df.withColumn("kept", col("score") >= threshold)
