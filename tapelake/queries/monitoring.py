"""Latency, size, cost and quality metrics for table writes and previous runs."""

from pyspark.sql import DataFrame, SparkSession

from tapelake.operators import reports
from tapelake.plans import bronze, lakehouse, monitoring, silver
from tapelake.queries.scratch import create_scratch_run
from tapelake.sources.landing import Inputs, Landing
from tapelake.sources.tables import (
    BRONZE_NEWS,
    BRONZE_PRICES,
    METRICS_HISTORY,
    SILVER_NEWS,
    SILVER_PRICES,
)


def table_metrics(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build prices and news through to Gold, record per-table metrics and write the report."""
    lake, landing = create_scratch_run(spark, inputs)
    bronze_builders = {
        BRONZE_PRICES: lambda: bronze.load_prices_from_files(
            lake, landing.read("day_aggs")
        ),
        BRONZE_NEWS: lambda: bronze.load_news_archive(lake, landing.read("headlines")),
    }
    silver_builders = {
        SILVER_PRICES: lambda: silver.build_prices(lake),
        SILVER_NEWS: lambda: silver.build_news(lake),
    }
    latencies = {
        **monitoring.build_timed(lake, bronze_builders),
        **monitoring.build_timed(lake, silver_builders),
        **lakehouse.build_gold(lake),
    }
    monitoring.record_metrics(lake, latencies)
    monitoring.write_report(lake)
    return monitoring.batch_metrics(lake).select(
        "layer",
        "table_name",
        "data_type",
        "row_count",
        "quality_score",
        "latency_ms",
        "storage_bytes",
        "storage_mb",
        "cost_usd",
    )


def latest_reports(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the parseable reports, deduplicated by batch and sorted newest first."""
    return reports.sort_newest_first(
        reports.deduplicate_reports(_read_reports(spark, inputs))
    )


def metrics_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Append the table metrics from every report to the history table and return it."""
    lake, landing = create_scratch_run(spark, inputs)
    monitoring.append_history(lake, reports.parse_reports(landing.read("run_reports")))
    return lake.read(METRICS_HISTORY, lineage=True)


def layer_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute total latency, storage and cost, and mean quality score, per run and layer."""
    deduplicated_reports = reports.deduplicate_reports(_read_reports(spark, inputs))
    return reports.layer_totals(reports.flatten_metrics(deduplicated_reports))


def layer_health(
    spark: SparkSession, inputs: Inputs, gold_table_exists: bool = True
) -> DataFrame:
    """Return each run's Bronze, Silver and Gold health status and main row counts."""
    return reports.layer_health(
        reports.deduplicate_reports(_read_reports(spark, inputs)), gold_table_exists
    )


def _read_reports(spark: SparkSession, inputs: Inputs) -> DataFrame:
    landing = Landing.of(spark, inputs)
    files = (
        monitoring.report_files(landing.lake)
        if landing.lake
        else landing.read("run_reports")
    )
    return reports.parse_reports(files)
