"""Train models shared by all symbols. Each model is saved to ``model`` and reloaded for scoring."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, when

from marketsignals.jobs.reporting import JobResult, finish_job
from marketsignals.operators import learners, pooled
from marketsignals.operators.bars import BAR_KEYS
from marketsignals.operators.terms import Documents
from marketsignals.sources.scratch import materialize
from marketsignals.sources.tables import small_table, write_table

_SPLITS = ("train", "holdout")


def _train_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(col("split") == "train")


def _save_and_reload(model: PipelineModel, output: str) -> PipelineModel:
    model.write().overwrite().save(f"{output}/model")
    return PipelineModel.load(f"{output}/model")


def _means_by_split(
    predictions: DataFrame, metric_name: str, value: Column
) -> dict[str, float | None]:
    means = (
        avg(when(col("split") == split, value)).alias(f"{split}_{metric_name}")
        for split in _SPLITS
    )
    return predictions.agg(*means).first().asDict()


def train_pooled_models(examples: DataFrame, output: str) -> DataFrame:
    """Fit next-day return models with and without news, write the coefficients, and return the errors per split."""
    examples = materialize(examples, "examples")
    models = pooled.fit_pooled_models(examples)
    rows = [
        (model, term, value)
        for model, coefficients in models.items()
        for term, value in coefficients.items()
    ]
    coefficients = small_table(
        examples.sparkSession, rows, "model string, term string, coefficient double"
    )
    write_table(coefficients, f"{output}/model")
    return pooled.score_pooled_models(examples, models)


def train_boosted_returns(examples: DataFrame, output: str) -> JobResult:
    """Fit gradient-boosted trees on the train split, score all examples, and report the MSE per split."""
    examples = materialize(examples, "examples")
    if _train_rows(examples).isEmpty():
        return finish_job(
            output,
            examples.selectExpr(
                *BAR_KEYS, "split", pooled.TARGET, "0D AS predicted_return"
            ).limit(0),
            {},
        )
    model = _save_and_reload(learners.fit_boosted_trees(_train_rows(examples)), output)
    predictions = learners.predict_returns(examples, model)
    squared_error = (col("predicted_return") - col(pooled.TARGET)) ** 2
    return finish_job(
        output, predictions, _means_by_split(predictions, "mse", squared_error)
    )


def train_direction_classifier(
    documents: Documents, examples: DataFrame, output: str
) -> JobResult:
    """Train a classifier on daily news text to predict whether the next close is higher, and report ROC AUC."""
    daily_examples = learners.build_direction_examples(documents, examples).stored()
    train = daily_examples.transform(_train_rows)
    if train.rows.isEmpty():
        empty_predictions = examples.selectExpr(
            *BAR_KEYS, "split", "false AS went_up", "0D AS up_probability"
        ).limit(0)
        return finish_job(output, empty_predictions, {})
    model = write_table(learners.fit_direction_model(train), f"{output}/model")
    predictions = write_table(
        learners.predict_direction(daily_examples, model), f"{output}/predictions"
    )

    labelled = predictions.withColumn("label", col("went_up").cast("double"))
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="up_probability", numBins=0
    )
    report = _means_by_split(labelled, "up_share", col("label"))
    for split in _SPLITS:
        has_both_classes = 0 < (report[f"{split}_up_share"] or 0) < 1
        report[f"{split}_auc"] = (
            evaluator.evaluate(labelled.filter(col("split") == split))
            if has_both_classes
            else None
        )
    return finish_job(output, predictions, report)


def train_tone_scorer(articles: DataFrame, output: str) -> JobResult:
    """Train a sentiment model on the editors' tone labels, score every article, and report the accuracy per split."""
    examples = learners.build_sentiment_examples(articles).stored()
    model = write_table(
        learners.fit_sentiment_model(examples.transform(_train_rows)), f"{output}/model"
    )
    predictions = write_table(
        learners.predict_sentiment(examples, model), f"{output}/predictions"
    )
    is_correct = (col("predicted_tone") == col("tone_label")).cast("double")
    return finish_job(
        output, predictions, _means_by_split(predictions, "accuracy", is_correct)
    )
