"""Headline deduplication, cleaning, text features and daily statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.functions.dates import parse_day
from tapelake.functions.lexicons import FINANCE_TERMS
from tapelake.functions.text import contains_any, has_content, squeeze
from tapelake.operators.ranking import first_per_key, reduce_by_key_range

HEADLINE_KEY = ("news", "date")


def distinct_headlines(
    headlines: DataFrame, order: Sequence[str] = ("seq",)
) -> DataFrame:
    """Deduplicate on exact date and title, keeping the first row by `order`."""
    return first_per_key(headlines, HEADLINE_KEY, order)


def get_new_headlines(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return incoming rows whose (date, title) is not in `existing`, using null-safe equality."""
    existing_keys = existing.select(
        F.col("date").alias("known_date"), F.col("news").alias("known_news")
    )
    same_day = F.col("date").eqNullSafe(F.col("known_date"))
    same_title = F.col("news").eqNullSafe(F.col("known_news"))
    return incoming.join(existing_keys.distinct(), same_day & same_title, "left_anti")


def clean_headlines(
    headlines: DataFrame,
    finance_terms: Sequence[str] = FINANCE_TERMS,
    whole_word: bool = False,
    in_date_ranges: bool = False,
) -> DataFrame:
    """Parse dates, normalize whitespace, drop blanks and duplicates, and add text features.

    Rows with an unparseable date are kept with a quality score of 0. With `in_date_ranges`, the
    output is range-partitioned so that each task gets consecutive dates.
    """
    normalized = headlines.filter(has_content(F.col("news"))).select(
        "seq",
        parse_day("date").alias("date"),
        F.trim(squeeze("news")).alias("news"),
        "forum",
    )
    if in_date_ranges:
        deduplicated = reduce_by_key_range(
            normalized, ["date", "news"], distinct_headlines
        )
    else:
        deduplicated = distinct_headlines(normalized)
    return deduplicated.withColumns(
        {
            "headline_length": F.length("news"),
            "word_count": F.size(F.split("news", " ")),
            "has_finance_keyword": contains_any("news", finance_terms, whole_word),
            "quality_score": F.col("date").isNotNull().cast("double"),
        }
    )


def compute_daily_news_stats(news: DataFrame) -> DataFrame:
    """Aggregate cleaned news by date into a headline count, mean length and finance ratio."""
    return (
        news.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(
            F.count("seq").alias("news_count"),
            F.avg("headline_length").alias("avg_headline_length"),
            F.avg(F.col("has_finance_keyword").cast("int")).alias("finance_news_ratio"),
        )
    )
