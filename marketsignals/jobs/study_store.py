"""Incremental study store that refits only the symbols affected by corrected bars or late-arriving news."""

from __future__ import annotations

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    collect_list,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from marketsignals.operators import study
from marketsignals.operators.bars import OHLCV_COLUMNS, select_bars
from marketsignals.operators.regression import MODEL_SCHEMA
from marketsignals.operators.skew import fits_broadcast, join_lookup
from marketsignals.settings import DEFAULT_STUDY, StudySettings
from marketsignals.sources.keyed_table import KeyedTable
from marketsignals.sources.scratch import materialize

_MODEL_KEY = ["symbol", "model"]
_METRICS = [
    f"{split}_{name}"
    for split in study.SCORED_SPLITS
    for name in ("r2", "mse", "rmse", "mae")
]
_SCHEMA = (
    f"{MODEL_SCHEMA}, input_digest bigint, {', '.join(f'{name} double' for name in _METRICS)}, "
    "holdout array<struct<trade_date: date, close_price: double, predicted_close: double>>"
)


class StudyStore:
    """Stores one row per symbol and model, with its coefficients, metrics and ``holdout`` predictions.

    All three are committed atomically, so an interrupted refresh leaves the last complete study intact. Each symbol
    stores a digest of its input bars and articles. Changing the word lists or settings requires a new store.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        build_news_features: Callable[[DataFrame], DataFrame],
        settings: StudySettings = DEFAULT_STUDY,
    ) -> None:
        self._current = KeyedTable(spark, f"{path}/current", _SCHEMA, ["symbol"])
        self._first = KeyedTable(spark, f"{path}/first", _SCHEMA, ["symbol"], buckets=1)
        self._news_features = build_news_features
        self._settings = settings

    def initialize(self, bars: DataFrame, news: DataFrame) -> None:
        """Fit the initial study and save a baseline snapshot, unless one already exists."""
        if not self._first.applied_batches():
            self.refresh(bars, news)
            self._first.upsert("first", self.read())

    def refresh(self, bars: DataFrame, news: DataFrame) -> None:
        """Refit and upsert symbols whose input changed since the last refresh. Requires all bars and all articles."""
        changed_digests = self._digests(bars, news).join(
            self._current.read(), ["symbol", "input_digest"], "left_anti"
        )
        changed_digests = materialize(changed_digests, "changed-symbols")
        if changed_digests.isEmpty():
            return
        symbols = changed_digests.select("symbol")
        bars = bars.join(symbols, "symbol", "left_semi")
        # The initial run covers all symbols, so there is no need to filter and materialize the news.
        if self._current.applied_batches():
            news = join_lookup(
                news, symbols, ["symbol"], "left_semi", salt_by=["article_id"]
            )
            news = (
                news if fits_broadcast(symbols) else materialize(news, "changed-news")
            )
        dataset = study.study_rows(bars, self._news_features(news), self._settings)
        # A symbol with no fitted models gets a tombstone row (null model) that replaces its old rows.
        self._current.upsert(
            uuid4().hex, changed_digests.join(self._fit(dataset), "symbol", "left")
        )

    def read(self) -> DataFrame:
        """Return the study as of the last completed refresh."""
        return self._current.read().filter("model IS NOT NULL")

    def read_first(self) -> DataFrame:
        """Return the baseline snapshot of the initial study."""
        return self._first.read()

    def _digests(self, bars: DataFrame, news: DataFrame) -> DataFrame:
        bar_json = to_json(struct("trade_date", *OHLCV_COLUMNS))
        bar_hashes = select_bars(bars, self._settings.period).select(
            "symbol", xxhash64(bar_json).alias("digest")
        )
        news_hashes = news.select("symbol", xxhash64("article_id")).distinct()
        return (
            bar_hashes.union(news_hashes)
            .groupBy("symbol")
            .agg(bit_xor("digest").alias("input_digest"))
        )

    def _fit(self, dataset: DataFrame) -> DataFrame:
        models = materialize(
            study.fit_models(
                dataset, study.build_study_model_specs(self._settings), scored=True
            ),
            "models",
        )
        predictions = study.extract_predictions(models)
        daily_predictions = sort_array(
            collect_list(struct("trade_date", "close_price", "predicted_close"))
        )
        holdout = (
            study.select_holdout_predictions(predictions)
            .groupBy(*_MODEL_KEY)
            .agg(daily_predictions.alias("holdout"))
        )
        metrics = study.compute_model_metrics(predictions).select(
            *_MODEL_KEY, *_METRICS
        )
        return (
            models.drop("predictions")
            .join(metrics, _MODEL_KEY, "left")
            .join(holdout, _MODEL_KEY, "left")
        )
