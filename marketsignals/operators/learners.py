"""Models shared across symbols: gradient-boosted returns, next-day direction from text, and article sentiment.

The two text models are tables with one row per training term and no minimum frequency. They are fitted with
an aggregation and applied with ``sum_term_weights``. The single row with a null term holds the intercepts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count_if,
    exp,
    expr,
    lit,
    sqrt,
    struct,
    when,
)

from marketsignals.functions.text import normalize_words
from marketsignals.operators.articles import NEWS_DAY_KEY
from marketsignals.operators.bars import BAR_KEYS
from marketsignals.operators.pooled import SIGNALS, TARGET
from marketsignals.operators.skew import join_lookup, repartition_small_input
from marketsignals.operators.term_batches import count_terms, slice_text_batches
from marketsignals.operators.term_weights import sum_term_weights
from marketsignals.operators.terms import Documents, aggregate_term_counts
from marketsignals.settings import DEFAULT_STUDY, StudySettings
from marketsignals.sources.scratch import materialize
from marketsignals.sources.tables import small_table

# Editor-assigned labels. Prediction ties are broken in favour of the label listed first.
SENTIMENT_LABELS = {0: "neutral", 1: "positive", -1: "negative"}

_MIN_TASK_EXAMPLES = 20_000
_MAX_TASK_EXAMPLES = 1_000_000
_TASKS_TO_FILL_FIRST = 64


def fit_boosted_trees(
    train: DataFrame, num_trees: int = 10, max_depth: int = 3, seed: int = 42
) -> PipelineModel:
    """Fit gradient-boosted trees to the next return. Returns are mostly noise, so use a few shallow trees.

    MLlib samples split points per partition. The examples are first repartitioned and sorted by key, so the
    model does not depend on other rows in the source table, its file layout or the cluster.
    """
    num_examples = train.count()
    num_partitions = max(
        1,
        min(_TASKS_TO_FILL_FIRST, num_examples // _MIN_TASK_EXAMPLES),
        num_examples // _MAX_TASK_EXAMPLES,
    )
    train = train.repartition(num_partitions, *BAR_KEYS).sortWithinPartitions(*BAR_KEYS)
    regressor = GBTRegressor(
        labelCol=TARGET,
        maxIter=num_trees,
        maxDepth=max_depth,
        stepSize=0.3,
        minInstancesPerNode=20,
        seed=seed,
    )
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(SIGNALS), outputCol="features"),
            regressor,
        ]
    ).fit(train)


def predict_returns(examples: DataFrame, model: PipelineModel) -> DataFrame:
    """Compute ``predicted_return`` for each example, alongside its actual return."""
    return model.transform(examples).select(
        *BAR_KEYS, "split", TARGET, col("prediction").alias("predicted_return")
    )


def build_direction_examples(
    daily_documents: Documents, examples: DataFrame
) -> Documents:
    """Inner-join daily documents to the return examples, adding ``split`` and the ``went_up`` label."""
    labels = examples.selectExpr(
        "symbol", "trade_date AS news_date", "split", f"{TARGET} > 0 AS went_up"
    )
    return daily_documents.transform(lambda df: df.join(labels, list(NEWS_DAY_KEY)))


def _partial_newton_stats(train: Documents, base_rate: float) -> DataFrame:
    """Return partial sums of each term's ``gradient`` and ``curvature``, pre-aggregating texts on the map side."""
    keys = list(train.keys)
    stop_words = train.stop_words
    ngrams = train.ngrams
    residual = (col("went_up").cast("double") - base_rate).alias("surprise")

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            term_counts = count_terms(batch["text"], stop_words, ngrams)
            feature_values = 1 / np.sqrt(
                np.bincount(term_counts.rows)[term_counts.rows]
            )
            gradient = np.bincount(
                term_counts.columns,
                feature_values
                * batch["surprise"].fill_null(0).to_numpy()[term_counts.rows],
            )
            sums = {
                "gradient": gradient.astype(float),
                "curvature": np.bincount(
                    term_counts.columns, feature_values**2
                ).astype(float),
            }
            yield pa.record_batch({"term": term_counts.terms(), **sums})

    partial_sums = train.texts.select("text", residual).mapInArrow(
        aggregate_batches, "term string, gradient double, curvature double"
    )
    if train.long_counts is None:
        return partial_sums
    terms = train.long_counts.select(*keys, "term")
    document_stats = terms.groupBy(*keys).agg((1 / sqrt(F.count("*"))).alias("value"))
    document_stats = materialize(
        document_stats.join(train.rows.select(*keys, residual), keys), "train-days"
    )
    long_document_terms = join_lookup(terms, document_stats, keys, salt_by=["term"])
    return partial_sums.union(
        long_document_terms.selectExpr("term", "value * surprise", "value * value")
    )


def fit_direction_model(train: Documents, l2_penalty: float = 20.0) -> DataFrame:
    """Fit each term's log-odds ``weight`` for a price rise with one diagonal Newton step of ridge logistic regression.

    Each day is an L2-normalized binary term vector, so high-volume news days carry no extra weight.
    """
    num_positive, num_examples = train.rows.agg(
        count_if("went_up"), F.count("*")
    ).first()
    base_rate = (num_positive + 0.5) / (num_examples + 1)
    weight = F.sum("gradient") / (
        base_rate * (1 - base_rate) * F.sum("curvature") + l2_penalty
    )
    intercept = small_table(
        train.rows.sparkSession,
        [(None, log(base_rate / (1 - base_rate)))],
        "term string, weight double",
    )
    return (
        _partial_newton_stats(train, base_rate)
        .groupBy("term")
        .agg(weight.alias("weight"))
        .union(intercept)
    )


def predict_direction(daily_documents: Documents, model: DataFrame) -> DataFrame:
    """Predict ``up_probability`` for each day, alongside its actual outcome."""
    log_odds = model.filter("term IS NULL").first().weight + expr(
        "weight / sqrt(greatest(terms, 1))"
    )
    scored = sum_term_weights(daily_documents, model).withColumnRenamed(
        "news_date", "trade_date"
    )
    return scored.select(
        *BAR_KEYS,
        "split",
        "went_up",
        (1 / (1 + exp(-log_odds))).alias("up_probability"),
    )


def build_sentiment_examples(
    articles: DataFrame, settings: StudySettings = DEFAULT_STUDY
) -> Documents:
    """Build one document per article. Labelled articles are ``train`` until the fit period ends, then ``holdout``.

    Stop words are kept because bigrams such as 'not good' carry sentiment.
    """
    labelled_split = when(col("news_date") < settings.fit.end, "train").otherwise(
        "holdout"
    )
    split = when(col("tone_label").isin(*SENTIMENT_LABELS), labelled_split).otherwise(
        "unlabelled"
    )
    examples = repartition_small_input(articles, "article_id").select(
        "article_id",
        split.alias("split"),
        "tone_label",
        normalize_words("text_for_nlp").alias("text"),
    )
    return Documents(examples.distinct(), ["article_id"])


def fit_sentiment_model(train: Documents, smoothing: float = 3.0) -> DataFrame:
    """Fit multinomial naive Bayes on binary term features, returning one log-weight column per observed class.

    Each term's ``smoothing`` pseudocount is split across classes in proportion to their sizes, so rare terms
    are not biased towards minority classes.
    """
    term_counts = materialize(aggregate_term_counts(train, "tone_label"), "tone-terms")
    article_counts = dict(train.rows.groupBy("tone_label").count().collect())
    class_totals = dict(
        term_counts.groupBy("tone_label").agg(F.sum("document_count")).collect()
    )
    observed_labels = {
        label: name
        for label, name in SENTIMENT_LABELS.items()
        if label in article_counts
    } or {0: SENTIMENT_LABELS[0]}
    weights = []
    for label, name in observed_labels.items():
        count = F.sum(
            when(col("tone_label") == label, col("document_count")).otherwise(0)
        )
        weights.append(
            F.log(
                count * (sum(class_totals.values()) / class_totals.get(label, 1))
                + smoothing
            ).alias(name)
        )
    model = term_counts.groupBy("term").agg(*weights)
    intercepts = (
        None,
        *(log(article_counts.get(label, 1)) for label in observed_labels),
    )
    return model.union(
        small_table(
            model.sparkSession, [intercepts], ", ".join(map(" ".join, model.dtypes))
        )
    )


def predict_sentiment(examples: Documents, model: DataFrame) -> DataFrame:
    """Return each article's ``predicted_tone``, which is always neutral if the model was fitted without labels."""
    intercepts = model.filter("term IS NULL").first()
    class_scores = [
        struct(
            (col(name) + intercepts[name]).alias("odds"),
            lit(-rank).alias("rank"),
            lit(label).alias("tone"),
        )
        for rank, (label, name) in enumerate(SENTIMENT_LABELS.items())
        if name in model.columns
    ]
    prediction = array_max(array(*class_scores))["tone"].alias("predicted_tone")
    return sum_term_weights(examples, model).select(
        "article_id", "split", "tone_label", prediction
    )
