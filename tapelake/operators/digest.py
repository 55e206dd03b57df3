"""The labelled digest: each session's next-open label joined to that day's first headlines."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.functions.dates import parse_day
from tapelake.functions.lexicons import FINANCE_TERMS
from tapelake.functions.numbers import ratio_or_zero
from tapelake.functions.text import contains_any, has_content, squeeze, strip, unwrap
from tapelake.operators.indicators import with_next_open_label
from tapelake.operators.joins import broadcast_if_small
from tapelake.operators.news import distinct_headlines
from tapelake.operators.prices import ARRIVAL_ORDER, SESSION_KEY
from tapelake.operators.ranking import first_per_key, top_per_key
from tapelake.session import repartition_by_keys

TITLES_PER_DAY = 25

# Placeholder for a missing title in exports that serialized every value as a string.
MISSING_TITLE = "nan"


class Digest(NamedTuple):
    """A digest normalized into two DataFrames; inner join them on `date` to get its rows.

    `days` is a lookup table: all symbols share a day's titles, which are far larger than a
    session row.
    """

    sessions: DataFrame
    days: DataFrame


def collect_first_titles(news: DataFrame, limit: int = TITLES_PER_DAY) -> DataFrame:
    """Collect each day's first `limit` headlines by arrival into `titles`. Expects distinct input."""
    is_valid = F.col("news") != MISSING_TITLE
    dated_news = news.filter(F.col("date").isNotNull()).select("date", "seq", "news")
    # Sort missing titles last instead of filtering them first, so that a plan that also needs
    # all of the news can reuse the same scan and shuffle.
    first_titles = top_per_key(dated_news, ["date"], [~is_valid, "seq"], limit).filter(
        is_valid
    )
    ranked_titles = F.sort_array(F.collect_list(F.struct("rank", "news")))
    return first_titles.groupBy("date").agg(
        ranked_titles.getField("news").alias("titles")
    )


def collect_daily_titles(
    headlines: DataFrame, limit: int = TITLES_PER_DAY
) -> DataFrame:
    """Collect each day's first `limit` distinct Bronze titles, stripped but not cleaned."""
    non_blank = headlines.filter(has_content(F.col("news"))).select(
        "seq", parse_day("date").alias("date"), strip("news").alias("news")
    )
    return collect_first_titles(distinct_headlines(non_blank), limit)


def expand_title_columns(df: DataFrame, num_columns: int = TITLES_PER_DAY) -> DataFrame:
    """Replace `titles` with the columns `top1`, `top2` and so on, padded with empty strings."""
    columns = [
        f"coalesce(get(titles, {index}), '') AS top{index + 1}"
        for index in range(num_columns)
    ]
    return df.selectExpr("*", *columns).drop("titles")


def get_session_opens(bars: DataFrame) -> DataFrame:
    """Return the open of each symbol's first Bronze bar per day, regardless of data quality."""
    dated_bars = bars.filter(F.col("date").isNotNull()).select(
        *SESSION_KEY, *ARRIVAL_ORDER, "open"
    )
    return first_per_key(dated_bars, SESSION_KEY, ARRIVAL_ORDER).drop(*ARRIVAL_ORDER)


def label_sessions(bars: DataFrame, drop_unlabeled: bool = False) -> DataFrame:
    """Compute the next-open label for each Bronze session."""
    sessions = repartition_by_keys(get_session_opens(bars), "symbol")
    return with_next_open_label(sessions, drop_unlabeled).select(*SESSION_KEY, "label")


def build_labelled_digest(
    bars: DataFrame, headlines: DataFrame, limit: int = TITLES_PER_DAY
) -> Digest:
    """Label every Bronze session and pair it with that day's titles.

    Labels are computed before the join, so the next session counts even if its day has no news.
    """
    return with_titles(label_sessions(bars), headlines, limit)


def with_titles(
    labels: DataFrame, headlines: DataFrame, limit: int = TITLES_PER_DAY
) -> Digest:
    """Pair labelled sessions with daily Bronze titles. Days without news drop out when joined."""
    return Digest(labels, broadcast_if_small(collect_daily_titles(headlines, limit)))


def get_titles_by_day(digest: DataFrame) -> DataFrame:
    """Return one row of titles per day, taken from the first symbol since all symbols share them."""
    first_symbols = digest.groupBy("date").agg(F.min("symbol").alias("symbol"))
    return digest.join(broadcast_if_small(first_symbols), list(SESSION_KEY)).select(
        "date", "titles"
    )


def clean_titles(
    daily_titles: DataFrame, finance_terms: Sequence[str] = FINANCE_TERMS
) -> DataFrame:
    """Strip legacy wrappers from `titles`, normalize whitespace and add summary statistics."""
    cleaned = F.array_remove(
        F.transform("titles", lambda title: squeeze(unwrap(title))), ""
    )
    title_count = F.size("titles")
    finance_titles = F.filter(
        "titles", lambda title: contains_any(title, finance_terms)
    )
    return daily_titles.withColumn("titles", cleaned).withColumns(
        {
            "headline_count": title_count,
            "avg_length": ratio_or_zero(
                F.length(F.array_join("titles", "")), title_count
            ),
            "finance_ratio": ratio_or_zero(F.size(finance_titles), title_count),
            "quality_score": (title_count > 0).cast("double"),
        }
    )


def clean_digest(
    digest: DataFrame, finance_terms: Sequence[str] = FINANCE_TERMS
) -> Digest:
    """Clean a labelled digest. All symbols share a day's titles, so each day is cleaned once."""
    daily_titles = clean_titles(get_titles_by_day(digest), finance_terms)
    return Digest(
        digest.select(*SESSION_KEY, "label"), broadcast_if_small(daily_titles)
    )
