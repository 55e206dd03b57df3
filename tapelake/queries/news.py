"""Queries for headline sentiment, symbol mentions and their relationship to prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.operators import digest, mentions, sentiment
from tapelake.operators.news import compute_daily_news_stats
from tapelake.plans import market
from tapelake.queries import derived
from tapelake.sources.landing import Inputs, Landing


def daily_top_headlines(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each day's first 25 distinct titles as one wide row."""
    return digest.expand_title_columns(
        digest.collect_daily_titles(derived.raw_news(Landing.of(spark, inputs)))
    )


def daily_news_kpis(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the daily news count, mean title length and finance share, including weekends."""
    return compute_daily_news_stats(derived.clean_news(Landing.of(spark, inputs)))


def headline_sentiment(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Classify each cleaned headline as positive, negative or neutral by keyword."""
    news = derived.clean_news(Landing.of(spark, inputs))
    return sentiment.with_sentiment(news).select("seq", "date", "sentiment")


def symbol_mentions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Match symbols to headlines by substring. The default symbol matches every headline."""
    landing = Landing.of(spark, inputs)
    mentions_df = derived.symbol_headlines(landing, derived.clean_news(landing))
    return mentions_df.select("symbol", "seq", "date")


def symbol_word_mentions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Match each symbol to the headlines that contain it as a whole word."""
    landing = Landing.of(spark, inputs)
    symbols = mentions.get_distinct_symbols(landing.read("securities"))
    mentions_df = mentions.find_word_mentions(derived.clean_news(landing), symbols)
    return mentions_df.select("symbol", "seq", "date")


def sentiment_distribution(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute exact counts of positive, neutral and negative headlines per symbol."""
    landing = Landing.of(spark, inputs)
    # Classify headlines before joining to symbols so that mention rows need not carry the text.
    classified_news = sentiment.with_sentiment(derived.clean_news(landing))
    return sentiment.sentiment_distribution(
        derived.symbol_headlines(landing, classified_news)
    )


def sentiment_share_estimate(
    spark: SparkSession, inputs: Inputs, sample_size: int = sentiment.SAMPLE_SIZE
) -> DataFrame:
    """Estimate each symbol's sentiment distribution from a uniform sample of its headlines."""
    landing = Landing.of(spark, inputs)
    mentions_df = derived.symbol_headlines(landing, derived.clean_news(landing))
    sample = sentiment.sample_mentions(
        mentions_df.select("symbol", "seq", "news"), sample_size
    )
    return sentiment.sentiment_shares(sentiment.with_sentiment(sample))


def mention_intensity(
    spark: SparkSession,
    inputs: Inputs,
    start: date | None = date(2025, 1, 1),
    end: date | None = date(2026, 6, 30),
) -> DataFrame:
    """Return each company's daily mention count, normalised by its all-time daily maximum."""
    landing = Landing.of(spark, inputs)
    news = derived.clean_news(landing)
    securities = landing.read("securities")
    mentions_df = mentions.find_company_mentions(
        news, securities, landing.default_symbol
    )
    return sentiment.mention_intensity(mentions_df, start, end)


def sentiment_vs_market(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each company's smoothed mention intensity and adjusted returns as two chart series."""
    landing = Landing.of(spark, inputs)
    sessions = market.adjusted_sessions(landing)
    intensity = mention_intensity(spark, inputs, start=None, end=None)
    company_sessions = sessions.filter(F.col("symbol") != landing.default_symbol)
    return sentiment.attention_vs_returns(company_sessions, intensity)


def gold_sentiment_vs_market(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the smoothed finance share of all news and the Gold returns as two chart series."""
    return sentiment.finance_share_vs_returns(
        derived.market_kpis(Landing.of(spark, inputs))
    )
