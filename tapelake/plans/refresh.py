"""Incremental updates: merge new data into Bronze and rebuild only the affected partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tapelake.operators.posts import history_posts
from tapelake.operators.prices import bars_from_pages
from tapelake.plans import bronze, gold, silver
from tapelake.plans.monitoring import Latencies, build_timed
from tapelake.sources.lake import Lake
from tapelake.sources.tables import (
    BRONZE_DIGEST,
    BRONZE_NEWS,
    BRONZE_PRICES,
    GOLD_KPIS,
    SILVER_DIGEST,
    SILVER_NEWS,
    SILVER_PRICES,
    Table,
)


def daily_update(lake: Lake, pages: DataFrame, news: Table = BRONZE_NEWS) -> Latencies:
    """Merge newly fetched bars and posts into Bronze, then refresh Silver and Gold.

    The periods to rebuild are derived from the API pages, not from the rows that were new to
    Bronze, so an interrupted update can be completed by rerunning it. The first update after a
    full load also removes that load's duplicates, and rebuilds downstream tables if any were bars.
    """
    price_periods, news_periods = [], []
    bars = bars_from_pages(pages)
    posts = history_posts(pages)
    merges = {
        BRONZE_PRICES: lambda: price_periods.extend(
            bronze.upsert_bars(lake, bars, bronze.PAGES)
        ),
        news: lambda: news_periods.extend(bronze.append_posts(lake, posts, news)),
    }
    return {
        **build_timed(lake, merges),
        **refresh_downstream(lake, price_periods, news_periods, news),
    }


def refresh_downstream(
    lake: Lake,
    price_periods: Sequence[str] = (),
    news_periods: Sequence[str] = (),
    news: Table = BRONZE_NEWS,
) -> Latencies:
    """Propagate changed Bronze periods to Silver, Gold and, if present, the digests.

    A table is fully rebuilt if it is missing or one of its inputs was overwritten.
    """
    first_stage = {
        SILVER_PRICES: lambda: silver.build_prices(lake, price_periods),
        SILVER_NEWS: lambda: silver.build_news(lake, news_periods, news),
    }
    second_stage = {
        GOLD_KPIS: lambda: gold.refresh_kpis(lake, price_periods, news_periods)
    }
    if lake.exists(BRONZE_DIGEST):
        changed = sorted({*price_periods, *news_periods})
        digest_periods = []
        first_stage[BRONZE_DIGEST] = lambda: digest_periods.extend(
            bronze.refresh_digest(lake, changed, news)
        )
        second_stage[SILVER_DIGEST] = lambda: silver.build_digest(lake, digest_periods)
    return {**build_timed(lake, first_stage), **build_timed(lake, second_stage)}
