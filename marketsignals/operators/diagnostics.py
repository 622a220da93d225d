"""Exploratory reports on the relationships between features, news and returns, before modelling."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    signum,
    when,
)

from marketsignals.functions.prices import simple_return
from marketsignals.functions.stats import (
    VARIATION_TOLERANCE,
    correlation,
    has_variation,
)
from marketsignals.functions.times import floor_month
from marketsignals.operators.bars import BAR_KEYS, PRICE_FEATURES, trading_day_window
from marketsignals.operators.rows import explode_variants, is_complete
from marketsignals.settings import FIT_PERIOD, Period


def compute_feature_correlations(
    features: DataFrame,
    columns: Sequence[str] = ("close_price", *PRICE_FEATURES),
    period: Period = FIT_PERIOD,
) -> DataFrame:
    """Compute pairwise Pearson correlations of ``columns`` per symbol, over complete rows in the period.

    Values are mean-centred and aggregated into one row of cross products per symbol, which is then unpivoted.
    """
    names = sorted(columns)
    complete = features.filter(period.contains("trade_date") & is_complete(names))
    centred = complete.selectExpr(
        "symbol", *(f"{c} - avg({c}) OVER (PARTITION BY symbol) AS {c}" for c in names)
    )
    moments = centred.groupBy("symbol").agg(
        count("*").alias("rows_used"),
        *(has_variation(name).alias(f"{name}_varies") for name in names),
        *(
            expr(f"sum({a} * {b}) AS {a}_by_{b}")
            for a, b in combinations_with_replacement(names, 2)
        ),
    )
    pairs = [
        f"'{a}', '{b}', IF({a}_varies AND {b}_varies, {a}_by_{b} / sqrt({a}_by_{a}) / sqrt({b}_by_{b}), NULL)"
        for a, b in combinations(names, 2)
    ]
    unpivot_expr = f"stack({len(pairs)}, {', '.join(pairs)}) AS (feature_a, feature_b, correlation)"
    return (
        moments.filter(col("rows_used") >= 2)
        .selectExpr("symbol", "rows_used", unpivot_expr)
        .select("symbol", "feature_a", "feature_b", "rows_used", "correlation")
    )


def _daily_return() -> Column:
    return simple_return(
        lag("close_price").over(trading_day_window()), col("close_price")
    )


def compute_sentiment_lead_lag(
    bars_with_news: DataFrame,
    scorers: Sequence[str] = ("polarity", "compound"),
    max_shift: int = 5,
) -> DataFrame:
    """Correlate mean sentiment on news days with the return ``shift`` trading days later, per symbol and scorer."""
    shifts = range(-max_shift, max_shift + 1)
    shifted_returns = array(
        *(lead("day_return", shift).over(trading_day_window()) for shift in shifts)
    )
    pairs = (
        bars_with_news.withColumn("day_return", _daily_return())
        .withColumn("nearby", shifted_returns)
        .filter(col("article_count") > 0)
        .select("*", posexplode("nearby").alias("place", "shifted_return"))
        .filter(col("shifted_return").isNotNull())
    )
    correlations = pairs.groupBy(
        "symbol", (col("place") - max_shift).alias("shift")
    ).agg(
        count("*").alias("pairs"),
        *(correlation(f"{name}_avg", "shifted_return").alias(name) for name in scorers),
    )
    by_scorer = explode_variants(
        {"scorer": lit(name), "correlation": col(name)} for name in scorers
    )
    return correlations.select("*", by_scorer).select(
        "symbol", "scorer", "shift", "pairs", "correlation"
    )


def detect_news_bursts(
    bars_with_news: DataFrame,
    lookback_days: int = 20,
    min_articles: int = 3,
    factor: int = 3,
    horizons: Sequence[int] = (1, 5),
) -> DataFrame:
    """Find trading days whose article count is at least ``factor`` times the trailing average.

    Each row includes the same-day return and the forward return for each of ``horizons``.
    """
    lookback_window = trading_day_window().rowsBetween(-lookback_days, -1)
    has_history = row_number().over(trading_day_window()) > lookback_days
    future_closes = {
        f"return_after_{days}": lead("close_price", days).over(trading_day_window())
        for days in horizons
    }
    daily_stats = bars_with_news.select(
        *BAR_KEYS,
        "article_count",
        when(has_history, avg("article_count").over(lookback_window)).alias(
            "usual_count"
        ),
        "compound_avg",
        _daily_return().alias("day_return"),
        *(
            simple_return(col("close_price"), close).alias(name)
            for name, close in future_closes.items()
        ),
    )
    article_count = col("article_count")
    return daily_stats.filter(
        (article_count >= min_articles) & (article_count >= factor * col("usual_count"))
    )


def compute_scorer_agreement(scored_articles: DataFrame) -> DataFrame:
    """Measure agreement between articles' ``polarity`` and ``compound`` scores, per source and month."""
    polarity_sign, compound_sign = (
        when(F.abs(name) >= VARIATION_TOLERANCE, signum(name)).otherwise(0.0)
        for name in ("polarity", "compound")
    )
    return scored_articles.groupBy(
        "source", floor_month("news_date").alias("month_start")
    ).agg(
        count("*").alias("articles"),
        count_if(polarity_sign == compound_sign).alias("same_sign"),
        count_if(polarity_sign * compound_sign < 0).alias("opposite_sign"),
        avg("polarity").alias("polarity_avg"),
        avg("compound").alias("compound_avg"),
        correlation("polarity", "compound").alias("correlation"),
    )


def aggregate_topic_sentiment(scored_articles: DataFrame) -> DataFrame:
    """Compute the article count, share of monthly articles and mean sentiment per symbol, month and topic."""
    # Also count every article under a null topic to get the monthly total in the same pass.
    topic = explode(array_append("topics", lit(None))).alias("topic")
    monthly = (
        scored_articles.select(
            "symbol", topic, floor_month("news_date").alias("month_start"), "compound"
        )
        .groupBy("symbol", "topic", "month_start")
        .agg(count("*").alias("articles"), avg("compound").alias("compound_avg"))
    )
    share = col("articles") / F.max("articles").over(
        Window.partitionBy("symbol", "month_start")
    )
    with_share = monthly.select(
        "symbol",
        "topic",
        "month_start",
        "articles",
        share.alias("share"),
        "compound_avg",
    )
    return with_share.filter(col("topic").isNotNull())
