"""Bronze ingestion from vendor files, API pages and archives."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.functions.dates import parse_day, to_utc_date
from tapelake.operators import inventory, posts, prices
from tapelake.operators.news import distinct_headlines
from tapelake.operators.prices import OHLCV, SESSION_KEY
from tapelake.operators.ranking import union_all
from tapelake.plans import bronze, lakehouse
from tapelake.queries import derived
from tapelake.queries.scratch import create_scratch_run
from tapelake.session import scratch_folder
from tapelake.sources.csv_files import csv_writer, read_csv
from tapelake.sources.landing import Inputs, Landing
from tapelake.sources.tables import (
    BRONZE_DAY_AGGS,
    BRONZE_DIGEST,
    BRONZE_FORUM_NEWS,
    BRONZE_NEWS,
    BRONZE_PRICES,
)


def bronze_prices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load Bronze prices from vendor files, keeping the first row per file and uppercase ticker."""
    lake, landing = create_scratch_run(spark, inputs)
    bronze.load_prices_from_files(lake, landing.read("day_aggs"))
    return lake.read(BRONZE_PRICES).drop("position")


def bronze_prices_from_pages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load Bronze prices from the complete bars in accepted price API pages."""
    lake, landing = create_scratch_run(spark, inputs)
    bronze.load_prices_from_pages(lake, landing.read("api_pages"))
    return lake.read(BRONZE_PRICES).drop("file_name")


def rejected_bar_pages(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the price API pages that must be refetched because of an invalid status or body."""
    return prices.rejected_bar_pages(Landing.of(spark, inputs).read("api_pages"))


def bronze_prices_fallback(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Seed Bronze prices from the warehouse, then refresh from each symbol's best `source`."""
    lake, landing = create_scratch_run(spark, inputs)
    bronze.load_prices_from_warehouse(lake, landing.read("ohlcv"))
    bronze.refresh_prices(
        lake.new_run(), landing.read("day_aggs"), landing.read("api_pages")
    )
    bronze_df = lake.read(BRONZE_PRICES, lineage=True)
    return bronze_df.select(*SESSION_KEY, *OHLCV, F.col("source_file").alias("source"))


def bars_upsert(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load Bronze prices from vendor files, then upsert the bars from API pages."""
    lake, landing = create_scratch_run(spark, inputs)
    lake.replace(BRONZE_PRICES, derived.vendor_bars(landing), bronze.FILES)
    incoming_bars = prices.bars_from_pages(landing.read("api_pages"))
    bronze.upsert_bars(lake.new_run(), incoming_bars, bronze.PAGES)
    bronze_df = lake.read(BRONZE_PRICES, lineage=True)
    return _with_origin(bronze_df).select(*SESSION_KEY, *OHLCV, "adj_close", "origin")


def bronze_restamp(
    spark: SparkSession,
    inputs: Inputs,
    first_batch: str = "run-1",
    second_batch: str = "run-2",
) -> DataFrame:
    """Load Bronze news in one batch, then refresh only its lineage columns in a second batch."""
    lake, landing = create_scratch_run(spark, inputs)
    bronze.load_news_archive(lake.new_run(first_batch), landing.read("headlines"))
    bronze.refresh_lineage(lake.new_run(second_batch), BRONZE_NEWS)
    bronze_df = lake.read(BRONZE_NEWS, lineage=True)
    return bronze_df.select(
        *BRONZE_NEWS.columns, "batch_id", "source_file", "layer", "ingestion_ts"
    )


def bronze_digest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the Bronze digest: each session's next-open label with that day's first 25 titles."""
    lake, landing = create_scratch_run(spark, inputs)
    lakehouse.build_bronze(lake, landing)
    return lake.read(BRONZE_DIGEST)


def bronze_refresh_run(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Seed a lake with warehouse bars, refresh all of Bronze and return per-table statistics."""
    lake, landing = create_scratch_run(spark, inputs)
    bronze.load_prices_from_warehouse(lake, landing.read("ohlcv"))
    options = lakehouse.BronzeOptions(refresh=True, keep_vendor_lines=True)
    refresh_run = lake.new_run()
    lakehouse.build_bronze(refresh_run, landing, options)
    date_cols_by_table = {
        BRONZE_DAY_AGGS: to_utc_date("bar_time"),
        BRONZE_PRICES: F.col("date"),
        BRONZE_NEWS: parse_day("date"),
        BRONZE_DIGEST: F.col("date"),
    }
    batch_id = F.coalesce(F.max("batch_id"), F.lit(refresh_run.batch_id)).alias(
        "batch_id"
    )
    return union_all(
        lake.read(table, lineage=True)
        .withColumn("date", date_col)
        .agg(F.lit(table.name).alias("table_name"), *inventory.date_extent(), batch_id)
        for table, date_col in date_cols_by_table.items()
    )


def news_history_ingest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load valid, deduplicated posts for the requested days from archived pages into Bronze."""
    return _ingest_posts(spark, inputs, posts.history_posts)


def news_recent_ingest(
    spark: SparkSession, inputs: Inputs, limit: int = 1000
) -> DataFrame:
    """Load only each forum's most recent posts into Bronze news."""
    return _ingest_posts(spark, inputs, partial(posts.recent_posts, limit=limit)).drop(
        "forum"
    )


def news_capped_ingest(
    spark: SparkSession, inputs: Inputs, max_per_day: int = 25, max_total: int = 1500
) -> DataFrame:
    """Load Bronze news from archived pages, limiting posts per forum and day, and in total."""
    select_capped_posts = partial(
        posts.history_posts, max_per_day=max_per_day, max_total=max_total
    )
    return _ingest_posts(spark, inputs, select_capped_posts)


def news_append(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the news archive into Bronze, then append new posts deduplicated by date and title."""
    lake, landing = create_scratch_run(spark, inputs)
    bronze.load_news_archive(lake, landing.read("headlines"))
    fetched_posts = posts.history_posts(landing.read("api_pages"))
    bronze.append_posts(lake.new_run(), fetched_posts)
    bronze_df = lake.read(BRONZE_NEWS, lineage=True)
    return _with_origin(bronze_df).select("date", "news", "forum", "origin")


def news_resume(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resume ingestion after each forum table's latest stored date and return the new posts."""
    lake, landing = create_scratch_run(spark, inputs)
    bronze.load_forum_archive(lake, landing.read("headlines"))
    resume_run = lake.new_run()
    bronze.resume_forums(resume_run, landing.read("api_pages"))
    new_posts = lake.read(BRONZE_FORUM_NEWS, lineage=True).filter(
        F.col("batch_id") == resume_run.batch_id
    )
    return new_posts.select(
        "source_table", parse_day("date").alias("date"), "news", "forum"
    )


def news_merge(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Merge the forum tables into the main Bronze news table and return the result."""
    lake, landing = create_scratch_run(spark, inputs)
    bronze.load_forum_archive(lake, landing.read("headlines"))
    bronze.merge_news(lake.new_run())
    return lake.read(BRONZE_NEWS).select("seq", "date", "news", "forum", "source_table")


def news_csv_roundtrip(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write deduplicated news to a CSV backup and read it back.

    Values are preserved, except that empty strings become null.
    """
    headlines = Landing.of(spark, inputs).read("headlines").drop("source_table")
    backup_path = scratch_folder(spark, "news-backup")
    csv_writer(distinct_headlines(headlines)).save(backup_path)
    return read_csv(spark, backup_path, dict(headlines.dtypes))


def missing_sessions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the dates to backfill: weekdays in the news date range that have no vendor file."""
    landing = Landing.of(spark, inputs)
    news_dates = landing.read("headlines").select(parse_day("date").alias("date"))
    date_range = inventory.date_range(news_dates, derived.vendor_bars(landing))
    return inventory.missing_vendor_files(landing.read("day_aggs"), date_range)


def _ingest_posts(
    spark: SparkSession, inputs: Inputs, choose_posts: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    lake, landing = create_scratch_run(spark, inputs)
    bronze.load_posts(lake, choose_posts(landing.read("api_pages")))
    return lake.read(BRONZE_NEWS).select(
        parse_day("date").alias("date"), "news", "forum"
    )


def _with_origin(bronze_df: DataFrame) -> DataFrame:
    is_from_api = F.col("source_file") == bronze.PAGES
    return bronze_df.withColumn(
        "origin", F.when(is_from_api, "incoming").otherwise("stored")
    )
