"""Layer DataFrames, read from the lake if one is configured or derived lazily from raw inputs."""

from pyspark.sql import DataFrame

from tapelake.operators import digest, kpis, mentions, prices
from tapelake.plans import silver
from tapelake.sources.landing import Landing
from tapelake.sources.tables import BRONZE_NEWS, BRONZE_PRICES, GOLD_KPIS, SILVER_PRICES


def vendor_bars(landing: Landing) -> DataFrame:
    """Return Bronze prices."""
    if landing.lake:
        return landing.stored(BRONZE_PRICES)
    return prices.bars_from_vendor_lines(landing.read("day_aggs"))


def scored_bars(landing: Landing) -> DataFrame:
    """Return Silver prices."""
    if landing.lake:
        return landing.stored(SILVER_PRICES)
    return prices.score_bars(vendor_bars(landing))


def raw_news(landing: Landing) -> DataFrame:
    """Return Bronze news."""
    return landing.stored(BRONZE_NEWS) if landing.lake else landing.read("headlines")


def clean_news(landing: Landing) -> DataFrame:
    """Return Silver news."""
    return silver.read_best_available_news(landing.lake, landing)


def symbol_headlines(landing: Landing, news: DataFrame) -> DataFrame:
    """Return one row per headline and matching symbol, filtered to the selected symbols."""
    mentions_df = mentions.get_symbol_headlines(
        news, landing.read("securities"), landing.default_symbol
    )
    return landing.wanted(mentions_df)


def digest_labels(landing: Landing) -> DataFrame:
    """Return the digest labels, including sessions on days without news."""
    return digest.label_sessions(vendor_bars(landing))


def digest_titles(landing: Landing) -> DataFrame:
    """Return the Silver digest titles, one row per day."""
    return digest.clean_titles(digest.collect_daily_titles(raw_news(landing)))


def market_kpis(landing: Landing) -> DataFrame:
    """Return the Gold daily market KPIs."""
    if landing.lake:
        return landing.stored(GOLD_KPIS)
    return kpis.daily_market_kpis(scored_bars(landing), clean_news(landing))
