"""Streaming jobs for daily price bars and their revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
)

from marketsignals.functions.prices import open_close_diff
from marketsignals.jobs.prices import FEATURE_SCHEMA
from marketsignals.operators.articles import select_dated_articles
from marketsignals.operators.bars import (
    BAR_KEYS,
    select_bars_with_close,
    is_valid_revision,
    get_latest_revisions,
    trading_day_window,
    with_finite_prices,
    with_price_features,
)
from marketsignals.operators.regression import ModelSpec, predict
from marketsignals.operators.study import MODELS
from marketsignals.settings import DEFAULT_STUDY, STUDY_PERIOD, Period, StudySettings
from marketsignals.sources.keyed_table import KeyedTable
from marketsignals.sources.scratch import materialize
from marketsignals.sources.tables import SCHEMAS
from marketsignals.streaming.runner import (
    AVAILABLE_NOW,
    RunningJob,
    Trigger,
    start_appending,
    start_foreach_batch,
    start_upserts,
)

REVISED_BAR_SCHEMA = f"{SCHEMAS['price_bars']}, revision_id bigint, revisions bigint, lowest_close double, highest_close double"
SCORED_BAR_SCHEMA = (
    f"{SCHEMAS['price_bars']}, predicted_close double, running_mae double"
)
PENDING_ARTICLE_SCHEMA = (
    "article_id bigint, symbol string, published_at timestamp_ntz, trade_date date"
)
ARTICLE_BAR_SCHEMA = f"{PENDING_ARTICLE_SCHEMA}, close_price double, volume bigint, open_close_diff double"
JOIN_SALT_BUCKETS = 4


def _recompute_features(
    stored_df: DataFrame, batch_df: DataFrame, period: Period
) -> DataFrame:
    """Recompute all feature rows for symbols with new bars, adding the earliest new date as ``stale_from``."""
    incoming_bars = select_bars_with_close(batch_df, period)
    existing_bars = stored_df.select(*incoming_bars.columns).join(
        batch_df.select("symbol").distinct(), "symbol", "left_semi"
    )
    # Bars are unique on each side, so rows per symbol are bounded by the calendar and all steps can share one shuffle.
    merged_bars = (
        incoming_bars.withColumn("is_new", lit(True))
        .union(existing_bars.withColumn("is_new", lit(False)))
        .repartition("symbol")
        .groupBy(*incoming_bars.columns)
        .agg(bool_and("is_new").alias("is_new"))
        .withColumn(
            "stale_from",
            expr("min(IF(is_new, trade_date, NULL))").over(
                Window.partitionBy("symbol")
            ),
        )
    )
    return with_price_features(merged_bars.dropna(subset=["stale_from"]), period)


def maintain_price_features(
    bars: DataFrame,
    output: str,
    period: Period = STUDY_PERIOD,
    trigger: Trigger = AVAILABLE_NOW,
) -> RunningJob:
    """Incrementally update ``features``. A late bar is inserted by date and its symbol's later rows are recomputed."""
    features_table = KeyedTable(
        bars.sparkSession, f"{output}/features", FEATURE_SCHEMA, BAR_KEYS
    )

    def compute_feature_updates(batch_df: DataFrame) -> DataFrame:
        return _recompute_features(
            features_table.read(near=batch_df), batch_df, period
        ).filter("trade_date >= stale_from")

    return RunningJob(
        [start_upserts(bars, output, features_table, trigger, compute_feature_updates)],
        features_table.read,
    )


def maintain_predictions(
    bars: DataFrame,
    models: DataFrame,
    output: str,
    spec: ModelSpec = MODELS["ema"],
    settings: StudySettings = DEFAULT_STUDY,
    trigger: Trigger = AVAILABLE_NOW,
) -> RunningJob:
    """Score incoming holdout bars with one stored price model and maintain the running MAE per symbol.

    The ``predictions`` table also stores earlier bars, unscored, because the features depend on them.
    """
    predictions_table = KeyedTable(
        bars.sparkSession, f"{output}/predictions", SCORED_BAR_SCHEMA, BAR_KEYS
    )
    model_df = models.filter(col("model") == spec.name)

    def compute_prediction_updates(batch_df: DataFrame) -> DataFrame:
        features_df = _recompute_features(
            predictions_table.read(near=batch_df), batch_df, settings.period
        )
        features_df = features_df.withColumn(
            "sample", when(settings.holdout.contains("trade_date"), spec.sample)
        )
        scored_df = predict(
            features_df, model_df, spec.features, how="left"
        ).withColumnRenamed("prediction", "predicted_close")
        running_mae = expr("avg(abs(predicted_close - close_price))").over(
            trading_day_window()
        )
        return scored_df.withColumn("running_mae", running_mae).filter(
            "trade_date >= stale_from"
        )

    def read_predictions() -> DataFrame:
        scored_df = predictions_table.read().filter(col("predicted_close").isNotNull())
        return scored_df.select(
            *BAR_KEYS, "close_price", "predicted_close", "running_mae"
        )

    return RunningJob(
        [
            start_upserts(
                bars, output, predictions_table, trigger, compute_prediction_updates
            )
        ],
        read_predictions,
    )


def maintain_latest_revisions(
    revisions: DataFrame, output: str, trigger: Trigger = AVAILABLE_NOW
) -> RunningJob:
    """Upsert the latest revision of each bar into ``bars`` and append invalid revisions to ``quarantine``."""
    bars_table = KeyedTable(
        revisions.sparkSession, f"{output}/bars", REVISED_BAR_SCHEMA, BAR_KEYS
    )
    queries = [
        start_upserts(get_latest_revisions(revisions), output, bars_table, trigger),
        start_appending(
            revisions.filter(~is_valid_revision()), output, "quarantine", trigger
        ),
    ]
    return RunningJob(queries, bars_table.read)


def pair_articles_with_bars(
    news: DataFrame,
    bars: DataFrame,
    output: str,
    salts: int = JOIN_SALT_BUCKETS,
    trigger: Trigger = AVAILABLE_NOW,
) -> RunningJob:
    """Join articles to bars on symbol and date, regardless of arrival order, and append the matches to ``pairs``.

    Lateness is unbounded, so a stream-stream join would keep every row in state indefinitely. Instead, bars and
    unmatched articles are stored in the ``bars`` and ``waiting`` tables, and each micro-batch is joined against them.

    A live batch mostly covers one day, so a symbol with many articles is a hot join key. The join is salted: each
    bar is replicated ``salts`` times and its articles are distributed across the replicas.
    """
    articles = select_dated_articles(news).selectExpr(
        "article_id", "symbol", "published_at", "news_date AS trade_date"
    )
    valid_bars = (
        with_finite_prices(bars)
        .dropna(subset=["close_price"])
        .select(
            *BAR_KEYS,
            "close_price",
            "volume",
            open_close_diff().alias("open_close_diff"),
        )
    )
    spark = news.sparkSession
    bars_table = KeyedTable(
        spark, f"{output}/bars", valid_bars.schema.toDDL(), BAR_KEYS
    )
    pending_table = KeyedTable(
        spark, f"{output}/waiting", PENDING_ARTICLE_SCHEMA, ["trade_date", "article_id"]
    )
    pairs_table = KeyedTable(
        spark, f"{output}/pairs", ARTICLE_BAR_SCHEMA, ["article_id"]
    )

    def join_with_salt(
        articles_df: DataFrame, bars_df: DataFrame, how: str
    ) -> DataFrame:
        salted_articles = articles_df.withColumn(
            "salt", pmod(F.hash("article_id"), salts)
        )
        replicated_bars = bars_df.withColumn(
            "salt", explode(sequence(lit(0), lit(salts - 1)))
        )
        return salted_articles.join(replicated_bars, [*BAR_KEYS, "salt"], how).drop(
            "salt"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Idempotent: each table commits a batch once, and each step yields the same rows when replayed after a restart.
        batch_df = materialize(batch_df, "arrived")
        new_bars = (
            batch_df.filter("is_bar")
            .select(valid_bars.columns)
            .dropDuplicates(list(BAR_KEYS))
        )
        new_articles = batch_df.filter("is_bar IS NULL").select(articles.columns)
        bars_table.upsert(batch_id, new_bars)
        joined_df = materialize(
            join_with_salt(new_articles, bars_table.read(near=new_articles), "left"),
            "tried",
        )
        matched_df = join_with_salt(
            pending_table.read(near=new_bars), new_bars, "inner"
        )
        matched_df = matched_df.unionByName(
            joined_df.filter("close_price IS NOT NULL")
        ).repartition("article_id")
        pairs_table.upsert(
            batch_id,
            matched_df.join(
                pairs_table.read(), "article_id", "left_anti"
            ).dropDuplicates(["article_id"]),
        )
        pending_table.upsert(
            batch_id,
            joined_df.filter("close_price IS NULL").select(articles.columns).distinct(),
        )

    combined_stream = articles.unionByName(
        valid_bars.withColumn("is_bar", lit(True)), allowMissingColumns=True
    )
    return RunningJob(
        [start_foreach_batch(combined_stream, output, process_batch, trigger)],
        pairs_table.read,
    )
