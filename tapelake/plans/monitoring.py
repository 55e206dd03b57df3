"""Table build metrics, run reports and metrics history."""

import time
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.errors import MissingInputError
from tapelake.operators import reports
from tapelake.operators.ranking import last_per_key, union_all
from tapelake.session import run_concurrently
from tapelake.sources import filesystem
from tapelake.sources.json_files import read_documents
from tapelake.sources.lake import Lake, partition_folder
from tapelake.sources.tables import (
    GOLD,
    METRICS_HISTORY,
    RUN_REPORTS,
    SILVER,
    STAGE_METRICS,
    Table,
)

STORAGE_USD_PER_GIB = 0.023

Latencies = Mapping[Table, float]
"""Build duration per table, in milliseconds."""


def build_timed(
    lake: Lake, builders: Mapping[Table, Callable[[], object]]
) -> Latencies:
    """Run independent table builds concurrently and return the duration of each."""

    def time_build(build: Callable[[], object]) -> float:
        start_time = time.perf_counter()
        build()
        return round((time.perf_counter() - start_time) * 1000, 2)

    jobs = (partial(time_build, build) for build in builders.values())
    return dict(zip(builders, run_concurrently(lake.spark, *jobs)))


def measure_tables(lake: Lake, latencies: Latencies) -> DataFrame:
    """Return size, cost and quality metrics per table. A missing or empty table scores 0."""

    def measure_table(table: Table, latency_ms: float) -> DataFrame:
        folder = lake.folder(table)
        size_bytes = filesystem.size_in_bytes(lake.spark, folder) if folder else 0
        return lake.read_or_empty(table).agg(
            F.lit(table.layer).alias("layer"),
            F.lit(table.name).alias("table_name"),
            F.lit(table.data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.zeroifnull(F.avg(_row_quality(table))).alias("quality_score"),
            F.lit(float(latency_ms)).alias("latency_ms"),
            F.lit(size_bytes).cast("bigint").alias("storage_bytes"),
        )

    storage_bytes = F.col("storage_bytes")
    return union_all(measure_table(*item) for item in latencies.items()).withColumns(
        {
            "storage_mb": F.round(storage_bytes / 2**20, 4),
            "cost_usd": F.round(storage_bytes / 2**30 * STORAGE_USD_PER_GIB, 6),
        }
    )


def _row_quality(table: Table) -> Column:
    if table.layer == SILVER:
        return F.col("quality_score")
    if table.layer == GOLD and "close" in table.columns:
        return F.col("close").isNotNull().cast("double")
    return F.lit(1.0)


def record_metrics(lake: Lake, latencies: Latencies) -> None:
    """Compute table metrics and store them under the batch id for downstream stages."""
    metrics = measure_tables(lake, latencies)
    lake.append(STAGE_METRICS, metrics.withColumn("batch_id", F.lit(lake.batch_id)))


def batch_metrics(lake: Lake) -> DataFrame:
    """Return the current batch's metrics, keeping the latest per table if a stage was rerun."""
    metrics = lake.read(STAGE_METRICS, [lake.batch_id], lineage=True)
    return last_per_key(metrics, ["layer", "table_name"], ["recorded_at"]).drop(
        "recorded_at"
    )


def write_report(lake: Lake) -> None:
    """Write the current batch's JSON report and append its table metrics to the history."""
    now = datetime.now(timezone.utc).isoformat()
    lake.replace_partitions(
        RUN_REPORTS, reports.compose_reports(batch_metrics(lake), now)
    )
    append_history(lake, batch_report(lake))


def report_run(lake: Lake, latencies: Latencies) -> None:
    """Record full-table metrics for each table the run built or updated, then write the report."""
    record_metrics(lake, latencies)
    write_report(lake)


def run_history(lake: Lake) -> DataFrame:
    """Return table metrics and deltas for every run, using only the lake's parseable reports."""
    return reports.run_history(
        reports.deduplicate_reports(reports.parse_reports(report_files(lake)))
    )


def report_files(lake: Lake) -> DataFrame:
    """Return the path and text of every report in the lake."""
    return read_documents(lake.spark, lake.required_folder(RUN_REPORTS))


def batch_report(lake: Lake) -> DataFrame:
    """Read and parse the current batch's report file."""
    folder = partition_folder(
        RUN_REPORTS, lake.required_folder(RUN_REPORTS), lake.batch_id
    )
    if not filesystem.exists(lake.spark, folder):
        raise MissingInputError(
            f"Batch {lake.batch_id} has no report; no stage has measured it."
        )
    return reports.parse_reports(read_documents(lake.spark, folder))


def append_history(lake: Lake, parsed_reports: DataFrame) -> None:
    """Append the reports' table metrics to the history without deduplicating."""
    lake.append(METRICS_HISTORY, reports.flatten_metrics(parsed_reports))
