"""Queries for daily price bars and other time series."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from marketsignals.functions.prices import finite_or_null
from marketsignals.jobs.prices import PriceStore, quarantine_invalid_bars
from marketsignals.operators import bars, diagnostics, forecasting
from marketsignals.operators.series import with_rolling_features
from marketsignals.operators.splits import with_stable_split
from marketsignals.settings import STUDY_PERIOD
from marketsignals.sources.scratch import scratch_path
from marketsignals.sources.tables import read_table


def scan_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated bars for the study period, replacing NaN and infinite prices with null."""
    return bars.select_bars(read_table(spark, data_dir, "price_bars"), STUDY_PERIOD)


def price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily price ranges, volume change, lagged closes, and simple and exponential moving averages."""
    return bars.compute_price_features(
        read_table(spark, data_dir, "price_bars")
    ).select(*bars.PRICE_FEATURE_COLUMNS)


def long_series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute relative changes, lags and moving averages over a few very long series, one per event type."""
    events = read_table(spark, data_dir, "events").withColumn(
        "value", finite_or_null("value")
    )
    # The file row index only breaks ties between duplicates, spreading them across tasks to avoid skew.
    valid_events = events.withColumn("place", col("_metadata.row_index")).dropna(
        subset=["event_type", "ts", "value"]
    )
    series = with_rolling_features(
        valid_events,
        "value",
        keys=["event_type"],
        order=["ts", "event_id", "value", "place"],
    )
    change_pct = (try_divide("value", "lag_1") - 1).alias("change_pct")
    return series.select(
        "event_type",
        "row_no",
        "event_id",
        "value",
        change_pct,
        "lag_1",
        "lag_5",
        *bars.SMA_FEATURES,
        *bars.EMA_FEATURES,
    )


def audit_price_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count duplicates, gaps, missing values and invalid prices per symbol, quarantining invalid bars in ``output``."""
    quarantine_path = output or scratch_path(spark, "quarantine")
    return quarantine_invalid_bars(
        read_table(spark, data_dir, "price_bars"), quarantine_path
    )


def upsert_price_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert corrected, late-arriving and new bars into the store at ``output`` and return the merged bars."""
    store = PriceStore(spark, output or scratch_path(spark, "prices"))
    store.initialize(read_table(spark, data_dir, "price_bars"))
    store.apply_revisions(uuid4().hex, read_table(spark, data_dir, "bar_revisions"))
    return store.bars.read().drop("fetched_at")


def refresh_price_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored price features, starting from each symbol's earliest revised bar."""
    store = PriceStore(spark, output or scratch_path(spark, "prices"))
    store.initialize(read_table(spark, data_dir, "price_bars"))
    store.refresh_features()
    store.apply_revisions(uuid4().hex, read_table(spark, data_dir, "bar_revisions"))
    store.refresh_features()
    return store.read_features()


def approx_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign bars to an approximate 80/20 train/test split that stays stable as data is added."""
    return with_stable_split(
        bars.select_bars_with_close(read_table(spark, data_dir, "price_bars"))
    ).select(*bars.BAR_KEYS, "split")


def naive_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the naive previous-close forecast, the baseline any model should beat."""
    return forecasting.evaluate_naive_forecast(price_features(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations among each symbol's price features and closing price."""
    return diagnostics.compute_feature_correlations(price_features(spark, data_dir))
