"""The end-to-end lakehouse pipeline and its stages.

Stages share only persisted tables, persisted metrics and the batch id. Each overwrites its own
tables, so a scheduler can run them as separate tasks and safely retry one that failed.
"""

from dataclasses import dataclass
from datetime import date

from tapelake.ml.validation import HOLDOUT_YEAR
from tapelake.operators.posts import history_posts, filter_requested_pages
from tapelake.plans import bronze, gold, monitoring, silver, training, warehousing
from tapelake.plans.monitoring import Latencies
from tapelake.session import run_concurrently
from tapelake.sources.csv_files import read_legacy_news, read_legacy_prices
from tapelake.sources.lake import Lake
from tapelake.sources.landing import Landing
from tapelake.sources.tables import (
    BRONZE_DAY_AGGS,
    BRONZE_DIGEST,
    BRONZE_NEWS,
    BRONZE_PRICES,
    GOLD_KPIS,
    SILVER_DIGEST,
    SILVER_NEWS,
    SILVER_PRICES,
    Table,
)
from tapelake.sources.warehouse import Warehouse


@dataclass(frozen=True)
class BronzeOptions:
    """Options for loading Bronze.

    By default, existing tables are reused and missing ones are loaded from the vendor files and
    the news archive. `refresh` instead reloads prices from their highest-priority source and news
    from the API pages fetched between `news_from` and `news_to`. `keep_vendor_lines` also stores
    all raw vendor lines.
    """

    refresh: bool = False
    keep_vendor_lines: bool = False
    news_from: date | None = None
    news_to: date | None = None


def build_bronze(
    lake: Lake, landing: Landing, options: BronzeOptions = BronzeOptions()
) -> Latencies:
    """Load prices and news concurrently, then build the digest."""

    def load_prices() -> None:
        if options.refresh:
            inputs = map(landing.read_if_present, ("day_aggs", "api_pages"))
            bronze.refresh_prices(lake, *inputs)
        elif lake.exists(BRONZE_PRICES):
            bronze.refresh_lineage(lake, BRONZE_PRICES)
        else:
            bronze.load_prices_from_files(lake, landing.read("day_aggs"))

    def load_news() -> None:
        if options.refresh:
            pages = filter_requested_pages(
                landing.read("api_pages"), options.news_from, options.news_to
            )
            bronze.load_posts(lake, history_posts(pages))
        elif lake.exists(BRONZE_NEWS):
            bronze.refresh_lineage(lake, BRONZE_NEWS)
        else:
            bronze.load_news_archive(lake, landing.read("headlines"))

    loaders = {BRONZE_PRICES: load_prices, BRONZE_NEWS: load_news}
    if options.keep_vendor_lines:
        loaders[BRONZE_DAY_AGGS] = lambda: bronze.load_vendor_lines(
            lake, landing.read("day_aggs")
        )
    return {
        **monitoring.build_timed(lake, loaders),
        **monitoring.build_timed(
            lake, {BRONZE_DIGEST: lambda: bronze.build_digest(lake)}
        ),
    }


def build_silver(lake: Lake, news_table: Table = BRONZE_NEWS) -> Latencies:
    """Check that all inputs exist, then build the three Silver tables concurrently."""
    for table in (BRONZE_PRICES, news_table, BRONZE_DIGEST):
        lake.required_folder(table)
    builders = {
        SILVER_PRICES: lambda: silver.build_prices(lake),
        SILVER_NEWS: lambda: silver.build_news(lake, source=news_table),
        SILVER_DIGEST: lambda: silver.build_digest(lake),
    }
    return monitoring.build_timed(lake, builders)


def build_gold(lake: Lake) -> Latencies:
    """Build the Gold table."""
    return monitoring.build_timed(lake, {GOLD_KPIS: lambda: gold.build_kpis(lake)})


def build_layers(
    lake: Lake, landing: Landing, options: BronzeOptions = BronzeOptions()
) -> Latencies:
    """Build Bronze, Silver and Gold sequentially."""
    return {
        **build_bronze(lake, landing, options),
        **build_silver(lake),
        **build_gold(lake),
    }


def prices_to_silver(lake: Lake, landing: Landing) -> None:
    """Load the vendor files into Bronze and build quality-scored Silver prices."""
    bronze.load_prices_from_files(lake, landing.read("day_aggs"))
    silver.build_prices(lake)


def news_to_silver(lake: Lake, landing: Landing) -> None:
    """Load the news archive into Bronze and build cleaned Silver news."""
    bronze.load_news_archive(lake, landing.read("headlines"))
    silver.build_news(lake)


def build_through_gold(lake: Lake, landing: Landing) -> None:
    """Populate an empty lake like `build_layers`, skipping the digests (unused by Gold)."""
    run_concurrently(
        lake.spark,
        lambda: prices_to_silver(lake, landing),
        lambda: news_to_silver(lake, landing),
    )
    gold.build_kpis(lake)


def migrate_legacy(
    lake: Lake,
    prices_path: str,
    news_path: str,
    news_target: str = BRONZE_NEWS.name,
    symbol: str | None = None,
) -> Latencies:
    """Load directories of legacy CSV files into Bronze and build all downstream layers.

    News is written to the Bronze table `news_target`; other news tables are left unchanged.
    `symbol` is the default for price files that do not specify one. Prices and news must have at
    least one date in common.
    """
    news_table = bronze.news_table(news_target)
    raw_prices = read_legacy_prices(lake.spark, prices_path, symbol)
    headlines = read_legacy_news(lake.spark, news_path)
    loaders = {
        BRONZE_PRICES: lambda: bronze.load_legacy_prices(lake, raw_prices),
        news_table: lambda: bronze.load_legacy_news(lake, headlines, news_table),
    }
    return {
        **monitoring.build_timed(lake, loaders),
        **monitoring.build_timed(
            lake, {BRONZE_DIGEST: lambda: bronze.build_digest(lake, news_table)}
        ),
        **build_silver(lake, news_table),
        **build_gold(lake),
    }


def run_bronze_stage(
    lake: Lake, landing: Landing, options: BronzeOptions = BronzeOptions()
) -> None:
    """Run Bronze as a standalone task and record its metrics for the run report."""
    monitoring.record_metrics(lake, build_bronze(lake, landing, options))


def silver_stage(lake: Lake) -> None:
    """Run Silver as a standalone task and record its metrics for the run report."""
    monitoring.record_metrics(lake, build_silver(lake))


def gold_stage(lake: Lake) -> None:
    """Run Gold as a standalone task and record its metrics for the run report."""
    monitoring.record_metrics(lake, build_gold(lake))


def run_pipeline(
    lake: Lake,
    landing: Landing,
    options: BronzeOptions = BronzeOptions(),
    year: int = HOLDOUT_YEAR,
    warehouse: Warehouse | None = None,
    row_options: training.RowOptions = training.RowOptions(),
) -> None:
    """Run Bronze, Silver, Gold, training, publishing and reporting under one batch id."""
    monitoring.record_metrics(lake, build_layers(lake, landing, options))
    training.train_listed(lake, landing, year=year, options=row_options)
    warehousing.publish(lake, warehouse)
    monitoring.write_report(lake)
