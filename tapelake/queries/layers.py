"""Queries for the Silver and Gold layers and end-to-end pipeline runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.operators.ranking import union_all
from tapelake.operators.reports import flatten_metrics
from tapelake.plans import lakehouse, monitoring, refresh, silver
from tapelake.queries import derived
from tapelake.queries.scratch import create_scratch_run
from tapelake.sources.landing import Inputs, Landing
from tapelake.sources.tables import (
    BRONZE_PRICES,
    GOLD_KPIS,
    SILVER_DIGEST,
    SILVER_NEWS,
    SILVER_PRICES,
    Table,
)
from tapelake.sources.views import run_sql
from tapelake.sources.warehouse import Warehouse

OVERVIEW_TABLES = {
    "silver_stock": SILVER_PRICES,
    "silver_news": SILVER_NEWS,
    "gold_kpis": GOLD_KPIS,
}
OVERVIEW_STATEMENT = " UNION ALL ".join(
    f"""SELECT '{alias}' AS table_alias, count(*) AS row_count,
               min(date) AS first_date, max(date) AS last_date
        FROM {alias}""" for alias in OVERVIEW_TABLES
)


def silver_prices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build Silver prices, keeping the first bar per symbol and day and flagging invalid prices."""
    lake, landing = create_scratch_run(spark, inputs)
    lakehouse.prices_to_silver(lake, landing)
    return lake.read(SILVER_PRICES)


def silver_news(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build Silver news: clean, deduplicate by day and title, add features and score quality."""
    lake, landing = create_scratch_run(spark, inputs)
    lakehouse.news_to_silver(lake, landing)
    return lake.read(SILVER_NEWS)


def silver_digest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build the Silver digest: strip legacy title wrappers and add count, length and topic."""
    lake, landing = create_scratch_run(spark, inputs)
    lakehouse.build_bronze(lake, landing)
    silver.build_digest(lake)
    return lake.read(SILVER_DIGEST)


def gold_daily_kpis(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build Gold: each session's return, volatility and direction, with daily news metrics."""
    lake, landing = create_scratch_run(spark, inputs)
    lakehouse.build_through_gold(lake, landing)
    return lake.read(GOLD_KPIS)


def gold_preview(spark: SparkSession, inputs: Inputs, limit: int = 100) -> DataFrame:
    """Return the latest Gold rows in display order: by date descending, then by symbol."""
    kpis = derived.market_kpis(Landing.of(spark, inputs))
    return kpis.orderBy(F.desc("date"), "symbol").limit(limit)


def daily_gold_refresh(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build a lake, merge in the fetched API pages with the daily update and return Gold."""
    lake, landing = create_scratch_run(spark, inputs)
    lakehouse.build_through_gold(lake, landing)
    refresh.daily_update(lake.new_run(), landing.read("api_pages"))
    return lake.read(GOLD_KPIS)


def sql_over_layers(
    spark: SparkSession,
    inputs: Inputs,
    statement: str = OVERVIEW_STATEMENT,
    tables: Mapping[str, Table] = OVERVIEW_TABLES,
) -> DataFrame:
    """Run SQL against aliased lake tables. By default, return their row counts and date ranges."""
    lake = Landing.of(spark, inputs).lake
    if lake is None:
        lake, landing = create_scratch_run(spark, inputs)
        lakehouse.build_through_gold(lake, landing)
    return run_sql(
        spark, statement, {alias: lake.view(table) for alias, table in tables.items()}
    )


def lakehouse_full_run(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the full pipeline on an empty lake and return the table metrics from the saved report.

    Like any full run, this publishes to the warehouse database if the session configures one.
    """
    lake, landing = create_scratch_run(spark, inputs)
    lakehouse.run_pipeline(lake, landing, warehouse=Warehouse.configured(spark))
    return flatten_metrics(monitoring.batch_report(lake)).select(
        "layer", "table_name", "data_type", "row_count", "quality_score", "batch_id"
    )


def lakehouse_staged_run(
    spark: SparkSession, inputs: Inputs, batch_id: str = "staged-1"
) -> DataFrame:
    """Simulate a pipeline restart and reconcile each symbol's row counts across the layers.

    The stages run as separate tasks. Silver stops after writing its price table and is then
    rerun, which must not drop or duplicate any rows.
    """
    lake, landing = create_scratch_run(spark, inputs)
    lakehouse.run_bronze_stage(lake.new_run(batch_id), landing)
    silver.build_prices(lake.new_run(batch_id))
    lakehouse.silver_stage(lake.new_run(batch_id))
    lakehouse.gold_stage(lake.new_run(batch_id))

    tables_by_counter = {
        "bronze_rows": BRONZE_PRICES,
        "silver_rows": SILVER_PRICES,
        "digest_rows": SILVER_DIGEST,
        "gold_rows": GOLD_KPIS,
    }
    tagged_df = union_all(
        lake.read(table, lineage=True).select(
            "symbol", "batch_id", F.lit(name).alias("counter")
        )
        for name, table in tables_by_counter.items()
    )
    count_exprs = (
        F.count_if(F.col("counter") == name).alias(name) for name in tables_by_counter
    )
    return (
        tagged_df.groupBy("symbol", "batch_id")
        .agg(*count_exprs)
        .select("symbol", *tables_by_counter, "batch_id")
    )
