"""Model study jobs: fit, store and score closing-price models for each symbol."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, map_keys

from marketsignals.jobs.reporting import JobResult, finish_job
from marketsignals.operators import study
from marketsignals.operators.news_joins import daily_news_features
from marketsignals.operators.regression import MODEL_SCHEMA, ModelSpec
from marketsignals.operators.sentiment_rules import compound_scorer, polarity_scorer
from marketsignals.operators.skew import collect_bounded
from marketsignals.operators.terms import collect_stop_words
from marketsignals.settings import DEFAULT_STUDY, StudySettings
from marketsignals.sources.csv_files import write_news_csv
from marketsignals.sources.keyed_table import KeyedTable
from marketsignals.sources.news_files import read_articles
from marketsignals.sources.scratch import materialize
from marketsignals.sources.tables import read_validated_parquet, table_path, write_table
from marketsignals.sources.word_list_files import (
    read_polarity_file,
    read_stop_word_file,
    read_valence_file,
)

_MAX_MODEL_FEATURES = 1_000


@dataclass(frozen=True)
class WordLists:
    """Paths to the lexicon and stop word tables used to compute news features."""

    polarity_lexicon: str
    valence_lexicon: str
    stop_words: str

    @classmethod
    def in_folder(cls, data_dir: str) -> WordLists:
        return cls(
            *(
                table_path(data_dir, name)
                for name in ("polarity_lexicon", "valence_lexicon", "stop_words")
            )
        )


def import_word_lists(
    spark: SparkSession,
    polarity_path: str,
    valence_path: str,
    output: str,
    stop_words: str | None = None,
) -> WordLists:
    """Import the polarity, valence and stop word files as tables under ``output``."""
    table_paths = WordLists.in_folder(output)
    write_table(read_polarity_file(spark, polarity_path), table_paths.polarity_lexicon)
    write_table(read_valence_file(spark, valence_path), table_paths.valence_lexicon)
    write_table(read_stop_word_file(spark, stop_words), table_paths.stop_words)
    return table_paths


def read_study_rows(
    spark: SparkSession,
    prices: str,
    news: str,
    words: WordLists,
    settings: StudySettings = DEFAULT_STUDY,
    symbol: str | None = None,
) -> DataFrame:
    """Build the study dataset with all news features. ``news`` is the path to an article table or a CSV corpus.

    ``symbol`` is the default for news without a symbol column.
    """
    bars, articles = read_validated_parquet(spark, prices, "price_bars"), read_articles(
        spark, news, symbol
    )
    if not any(file.endswith(".parquet") for file in articles.inputFiles()):
        # The articles are read several times, so materialize them to avoid reparsing the CSV.
        articles = materialize(articles, "articles")
    scorers = [
        polarity_scorer(
            read_validated_parquet(spark, words.polarity_lexicon, "polarity_lexicon")
        ),
        compound_scorer(
            read_validated_parquet(spark, words.valence_lexicon, "valence_lexicon")
        ),
    ]
    stop_words = collect_stop_words(
        read_validated_parquet(spark, words.stop_words, "stop_words")
    )
    return study.study_rows(
        bars,
        daily_news_features(articles, scorers, stop_words, settings.text),
        settings,
    )


def evaluate_models(
    dataset: DataFrame, specs: Sequence[ModelSpec], output: str
) -> DataFrame:
    """Write the models' test and holdout predictions with the actual closes, and return their metrics."""
    return study.compute_model_metrics(
        write_table(study.fit_and_score(dataset, specs), output)
    )


def run_study(
    spark: SparkSession,
    prices: str,
    news: str,
    words: WordLists,
    output: str,
    settings: StudySettings = DEFAULT_STUDY,
    symbol: str | None = None,
) -> JobResult:
    """Fit and score the nine models for each symbol. See ``read_study_rows`` for the inputs.

    Writes ``predictions``, ``comparisons`` and ``metrics`` as Parquet, and ``summary`` as CSV in model order.
    """
    dataset = read_study_rows(spark, prices, news, words, settings, symbol)
    predictions = write_table(
        study.fit_and_score(dataset, study.build_study_model_specs(settings)),
        f"{output}/predictions",
    )
    write_table(study.compare_predictions(predictions), f"{output}/comparisons")
    metrics = write_table(
        study.compute_indexed_metrics(predictions), f"{output}/metrics"
    )
    write_news_csv(
        study.summarize_models(metrics), f"{output}/summary", ["symbol", "model_no"]
    )
    return finish_job(output, metrics, {"rows": metrics.count()})


class ModelStore:
    """Linear models keyed by symbol. Saving replaces all models for the given symbols and leaves the rest unchanged."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = path
        self._table = KeyedTable(spark, path, MODEL_SCHEMA, ["symbol"])

    def save(self, models: DataFrame, training_data: DataFrame | None = None) -> None:
        """Upsert ``models``. Symbols in ``training_data`` have their old models removed even if they have no new ones."""
        if training_data is not None:
            models = models.unionByName(
                training_data.select("symbol").distinct(), allowMissingColumns=True
            )
        self._table.upsert(uuid4().hex, models)

    def read(self) -> DataFrame:
        """Return the current models. Raises if nothing was ever saved, since the path is likely mistyped."""
        if not self._table.applied_batches():
            raise FileNotFoundError(f"no models have been saved at {self._path}")
        return self._table.read().filter("model IS NOT NULL")

    def features(self) -> list[str]:
        """Return the sorted names of the feature columns used by any stored model."""
        names = self.read().select(explode(map_keys("coefficients"))).distinct()
        return sorted(
            row[0]
            for row in collect_bounded(names, _MAX_MODEL_FEATURES, "model features")
        )

    def score(self, dataset: DataFrame) -> DataFrame:
        """Score the test and holdout splits of a study dataset. Raises if a model's feature is missing."""
        return study.score_models(dataset, self.read(), self.features()).drop(
            "train_rows"
        )
