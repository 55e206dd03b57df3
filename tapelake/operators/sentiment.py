"""Compute headline sentiment and mention intensity, and compare them with market returns."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.functions.dates import in_date_range
from tapelake.functions.lexicons import NEGATIVE_TERMS, POSITIVE_TERMS
from tapelake.functions.text import contains_any
from tapelake.operators.indicators import (
    SHORT_WINDOW_SESSIONS,
    trailing_window,
    with_daily_return,
)
from tapelake.operators.joins import broadcast_if_small

# Sentiment display labels, in display order.
POSITIVE, NEUTRAL, NEGATIVE = SENTIMENTS = ("Positif", "Neutre", "Négatif")
COUNT_COLUMNS = {
    POSITIVE: "positive_count",
    NEUTRAL: "neutral_count",
    NEGATIVE: "negative_count",
}

SAMPLE_SIZE = 50_000
_PILOT_SAMPLE_DIVISOR = 32


def with_sentiment(
    news: DataFrame,
    positive_terms: Sequence[str] = POSITIVE_TERMS,
    negative_terms: Sequence[str] = NEGATIVE_TERMS,
    whole_word: bool = False,
) -> DataFrame:
    """Add each headline's `sentiment`. Positive terms take precedence over negative terms."""
    sentiment = (
        F.when(contains_any("news", positive_terms, whole_word), POSITIVE)
        .when(contains_any("news", negative_terms, whole_word), NEGATIVE)
        .otherwise(NEUTRAL)
    )
    return news.withColumn("sentiment", sentiment)


def sentiment_distribution(labeled_mentions: DataFrame) -> DataFrame:
    """Count headlines per symbol and sentiment. Sentiments with no headlines are omitted."""
    position = F.array_position(F.lit(list(SENTIMENTS)), F.col("sentiment")).cast("int")
    return (
        labeled_mentions.groupBy("symbol", "sentiment")
        .agg(F.count("*").alias("headline_count"))
        .select("symbol", "sentiment", position.alias("position"), "headline_count")
    )


def daily_sentiment(labeled_mentions: DataFrame) -> DataFrame:
    """Count each symbol's daily mentions by sentiment, with the total relative to its daily peak."""
    counts = (
        F.count_if(F.col("sentiment") == label).alias(name)
        for label, name in COUNT_COLUMNS.items()
    )
    total = sum(map(F.col, COUNT_COLUMNS.values()))
    return (
        labeled_mentions.filter(F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .agg(*counts)
        .withColumn(
            "intensity", total / F.max(total).over(Window.partitionBy("symbol"))
        )
    )


def sample_mentions(
    mentions: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a deterministic uniform sample of `size` headlines per symbol, or all if fewer exist.

    Each mention gets a hash-based sample key, and the lowest keys are kept. High keys are
    filtered out before the shuffle, so even a hot symbol sorts little more than `size` rows.
    Hot symbols are detected from a small pilot sample of the headlines.
    """
    # Oversample by ten standard deviations: the probability of keeping too few is below 1e-20.
    oversample_size = size + 10 * math.sqrt(size) + 100
    sample_key = F.xxhash64(F.lit(seed), "symbol", "seq") / 2.0**64 + 0.5
    pilot_sample = mentions.filter(F.hash("seq") % _PILOT_SAMPLE_DIVISOR == 0)
    pilot_count = F.count("*")
    count_lower_bound = (
        _PILOT_SAMPLE_DIVISOR * (pilot_count - 10 * F.sqrt(pilot_count))
    ).alias("count")
    hot_symbols = (
        pilot_sample.groupBy("symbol")
        .agg(count_lower_bound)
        .filter(F.col("count") > oversample_size)
    )
    sample_fraction = F.coalesce(oversample_size / F.col("count"), F.lit(1.0))
    sample_window = Window.partitionBy("symbol").orderBy(sample_key, "seq")
    return (
        mentions.join(broadcast_if_small(hot_symbols), "symbol", "left")
        .filter(sample_key <= sample_fraction)
        .withColumn("rank", F.row_number().over(sample_window))
        .filter(F.col("rank") <= size)
        .select(*mentions.columns)
    )


def sentiment_shares(labeled_mentions: DataFrame) -> DataFrame:
    """Return the labeled headline count and the share of each sentiment per symbol."""

    def compute_share(sentiment: str) -> Column:
        return F.avg((F.col("sentiment") == sentiment).cast("int"))

    return labeled_mentions.groupBy("symbol").agg(
        F.count("*").alias("sample_size"),
        compute_share(POSITIVE).alias("positive_share"),
        compute_share(NEUTRAL).alias("neutral_share"),
        compute_share(NEGATIVE).alias("negative_share"),
    )


def mention_intensity(
    mentions: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Normalize daily mention counts by the symbol's all-time peak, then filter by date range."""
    max_daily_mentions = F.max("mention_count").over(Window.partitionBy("symbol"))
    return (
        mentions.filter(F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .agg(F.count("*").alias("mention_count"))
        .withColumn("intensity", F.col("mention_count") / max_daily_mentions)
        .filter(in_date_range(F.col("date"), start, end))
    )


def attention_vs_returns(sessions: DataFrame, intensity: DataFrame) -> DataFrame:
    """Build two chart series per symbol: smoothed mention intensity and daily return."""
    joined = sessions.select("symbol", "date", "close").join(
        intensity, ["symbol", "date"], "left"
    )
    return _chart_series(
        with_daily_return(joined).fillna({"intensity": 0}), "intensity"
    )


def finance_share_vs_returns(gold: DataFrame) -> DataFrame:
    """Build two chart series per Gold symbol: smoothed finance news ratio and daily return."""
    filled = gold.fillna(0, ["finance_news_ratio", "daily_return_pct"])
    return _chart_series(filled, "finance_news_ratio")


def _chart_series(sessions: DataFrame, metric_col: str) -> DataFrame:
    return sessions.select(
        "symbol",
        "date",
        F.avg(metric_col)
        .over(trailing_window(SHORT_WINDOW_SESSIONS))
        .alias("sentiment_ma"),
        F.col("daily_return_pct").alias("market_return"),
    ).unpivot(["symbol", "date"], ["sentiment_ma", "market_return"], "series", "value")
