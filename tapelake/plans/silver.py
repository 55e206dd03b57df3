"""Jobs that build deduplicated, cleaned and quality-scored Silver tables from Bronze."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tapelake.operators.digest import clean_digest
from tapelake.operators.news import clean_headlines
from tapelake.operators.prices import score_bars
from tapelake.operators.ranking import reduce_by_key_range
from tapelake.sources.lake import Lake, WriteLayout
from tapelake.sources.landing import Landing
from tapelake.sources.tables import (
    BRONZE_DIGEST,
    BRONZE_NEWS,
    BRONZE_PRICES,
    SILVER_DIGEST,
    SILVER_NEWS,
    SILVER_PRICES,
    Table,
)


def build_prices(lake: Lake, periods: Sequence[str] | None = None) -> None:
    """Rebuild Silver prices, either fully or for the changed Bronze periods."""

    def clean(bars: DataFrame) -> tuple[DataFrame, WriteLayout]:
        return reduce_by_key_range(bars, ["date", "symbol"], score_bars), WriteLayout(
            in_date_ranges=True
        )

    _rebuild_table(lake, BRONZE_PRICES, clean, SILVER_PRICES, periods)


def build_news(
    lake: Lake, periods: Sequence[str] | None = None, source: Table = BRONZE_NEWS
) -> None:
    """Rebuild Silver news, either fully or for the changed Bronze periods."""

    def clean(headlines: DataFrame) -> tuple[DataFrame, WriteLayout]:
        return clean_headlines(headlines, in_date_ranges=True), WriteLayout(
            in_date_ranges=True
        )

    _rebuild_table(lake, source, clean, SILVER_NEWS, periods)


def build_digest(lake: Lake, periods: Sequence[str] | None = None) -> None:
    """Rebuild the Silver digest, either fully or for the changed Bronze periods."""

    def clean(digest: DataFrame) -> tuple[DataFrame, WriteLayout]:
        sessions, daily_df = clean_digest(digest)
        return sessions, WriteLayout(per_day=daily_df)

    _rebuild_table(lake, BRONZE_DIGEST, clean, SILVER_DIGEST, periods)


def read_best_available_news(
    lake: Lake | None, landing: Landing | None = None
) -> DataFrame:
    """Return cleaned news from Silver, falling back to Bronze and then to the archive."""
    if lake is not None and lake.exists(SILVER_NEWS):
        return lake.read(SILVER_NEWS)
    use_bronze = landing is None or (lake is not None and lake.exists(BRONZE_NEWS))
    return clean_headlines(
        lake.read(BRONZE_NEWS) if use_bronze else landing.read("headlines")
    )


def _rebuild_table(
    lake: Lake,
    source: Table,
    clean: Callable[[DataFrame], tuple[DataFrame, WriteLayout]],
    target: Table,
    periods: Sequence[str] | None,
) -> None:
    """Rebuild `target` from `source`, either fully or for the given periods.

    Cleaning has no dependencies across dates, so each partition can be rebuilt independently.
    """
    if periods is None or not lake.is_built_from(target, [source]):
        df, layout = clean(lake.read(source))
        lake.replace(target, df, inputs=[source], layout=layout)
    elif periods:
        df, layout = clean(lake.read(source, periods))
        lake.replace_partitions(target, df, expected=periods, layout=layout)
