"""Parse JSON monitoring reports into run lists, layer totals and health checks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.operators.json_documents import DocumentSchema, with_parsed_document
from tapelake.operators.ranking import first_per_key, with_row_number

# Minimum quality score that every table must reach for its layer to be healthy.
HEALTHY_SCORE_THRESHOLD = 0.8
DEFAULT_DATA_TYPE = "aggregated"

# The batch id is read as a variant, because a string field would also accept a number.
REPORT_SCHEMA = DocumentSchema(
    "layers",
    "layer string, table string, data_type string, latency_ms double, storage_mb double,"
    " estimated_cost_usd double, quality struct<row_count double, quality_score double>",
    ("batch_id variant", "generated_at string"),
)

# Row counts included in the health check, as output column -> table name.
COUNTED_TABLES = {
    "price_rows": "stock_prices",
    "news_rows": "news",
    "gold_rows": "daily_market_kpis",
}


def parse_reports(files: DataFrame) -> DataFrame:
    """Parse one report per file, skipping any whose `body` is not a JSON object with a batch id."""
    batch_id = F.col("document.batch_id")
    return (
        with_parsed_document(files, "body", REPORT_SCHEMA)
        .filter(F.schema_of_variant(batch_id) == "STRING")
        .select(
            "file_path",
            batch_id.cast("string").alias("batch_id"),
            F.coalesce("document.generated_at", F.lit("")).alias("generated_at"),
            F.coalesce("document.layers", F.array()).alias("metrics"),
        )
        .filter(F.col("batch_id") != "")
    )


def deduplicate_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by batch id, keeping the one whose file path sorts first."""
    return first_per_key(reports, ["batch_id"], ["file_path"])


def sort_newest_first(reports: DataFrame) -> DataFrame:
    """Rank reports by descending `generated_at` and flag the first as current."""
    summaries = reports.select(
        "batch_id", "file_path", "generated_at", F.size("metrics").alias("table_count")
    )
    numbered = with_row_number(
        summaries, [F.desc("generated_at"), "file_path"], "position"
    )
    return numbered.withColumn("is_current", F.col("position") == 1)


def flatten_metrics(reports: DataFrame) -> DataFrame:
    """Explode each report into one row per table metrics entry."""
    metrics = F.posexplode("metrics").alias("position", "metric")
    return reports.select("file_path", "batch_id", metrics).select(
        "file_path",
        "position",
        "batch_id",
        "metric.layer",
        F.col("metric.table").alias("table_name"),
        F.coalesce("metric.data_type", F.lit(DEFAULT_DATA_TYPE)).alias("data_type"),
        "metric.latency_ms",
        "metric.storage_mb",
        F.col("metric.estimated_cost_usd").alias("cost_usd"),
        _quality_score(F.col("metric")).alias("quality_score"),
        _row_count(F.col("metric")).alias("row_count"),
    )


def _quality_score(metric: Column) -> Column:
    return F.zeroifnull(metric["quality"]["quality_score"])


def _row_count(metric: Column) -> Column:
    return F.zeroifnull(metric["quality"]["row_count"].try_cast("bigint"))


def layer_totals(metrics: DataFrame) -> DataFrame:
    """Sum latency, storage and cost per batch and layer, with the unweighted mean quality score."""
    # Use decimals: means of rounded scores often hit a rounding tie, which doubles round either way.
    mean_score = F.avg(F.col("quality_score").try_cast("decimal(30, 18)"))
    return (
        metrics.filter(F.col("layer").isNotNull())
        .fillna(0, ["latency_ms", "storage_mb", "cost_usd", "quality_score"])
        .groupBy("batch_id", "layer")
        .agg(
            F.count("*").cast("int").alias("table_count"),
            F.sum("latency_ms").alias("total_latency_ms"),
            F.round(F.sum("storage_mb"), 4).alias("total_storage_mb"),
            F.round(F.sum("cost_usd"), 6).alias("total_cost_usd"),
            F.round(mean_score, 4).cast("double").alias("avg_quality_score"),
        )
    )


def layer_health(
    reports: DataFrame,
    gold_table_exists: bool = True,
    score_threshold: float = HEALTHY_SCORE_THRESHOLD,
) -> DataFrame:
    """Return each report's layer health flags and the row counts of the main tables.

    A layer without metrics is unhealthy, except for Gold when a Gold table exists.
    """

    def is_healthy(layer: str, default: bool = False) -> Column:
        layer_metrics = F.filter("metrics", lambda metric: metric["layer"] == layer)
        min_score = F.array_min(F.transform(layer_metrics, _quality_score))
        return F.coalesce(min_score >= score_threshold, F.lit(default))

    def get_table_row_count(table: str) -> Column:
        return _row_count(
            F.get(F.filter("metrics", lambda metric: metric["table"] == table), 0)
        )

    return reports.select(
        "batch_id",
        is_healthy("bronze").alias("bronze_ok"),
        is_healthy("silver").alias("silver_ok"),
        is_healthy("gold", gold_table_exists).alias("gold_ok"),
        *(
            get_table_row_count(table).alias(name)
            for name, table in COUNTED_TABLES.items()
        ),
    )


def run_history(
    reports: DataFrame, score_threshold: float = HEALTHY_SCORE_THRESHOLD
) -> DataFrame:
    """Return row count, change since the previous measurement and layer health per run and table."""
    runs = sort_newest_first(reports).select(
        "batch_id", F.col("position").alias("age"), "is_current"
    )
    table_key = ["layer", "table_name"]
    table_metrics = first_per_key(
        flatten_metrics(reports), ["batch_id", *table_key], ["position"]
    )
    previous_row_count = F.lag("row_count").over(
        Window.partitionBy(*table_key).orderBy(F.desc("age"))
    )
    min_score = F.min("quality_score").over(Window.partitionBy("batch_id", "layer"))
    return table_metrics.join(runs, "batch_id").select(
        "batch_id",
        *table_key,
        "row_count",
        "quality_score",
        (F.col("row_count") - previous_row_count).alias("row_change"),
        (min_score >= score_threshold).alias("layer_ok"),
        "is_current",
    )


def compose_reports(metrics: DataFrame, generated_at: str) -> DataFrame:
    """Nest each batch's metrics, one entry per lake table, into the stored report schema."""
    entry = F.struct(
        "layer",
        F.col("table_name").alias("table"),
        "data_type",
        "latency_ms",
        "storage_bytes",
        "storage_mb",
        F.col("cost_usd").alias("estimated_cost_usd"),
        F.struct("row_count", "quality_score").alias("quality"),
    )
    entries = metrics.groupBy("batch_id").agg(
        F.sort_array(F.collect_list(entry)).alias("layers")
    )
    totals = layer_totals(metrics)
    totals_struct = F.struct(*totals.drop("batch_id", "layer").columns)
    totals_by_layer = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("layer", totals_struct)))
    )
    summaries = totals.groupBy("batch_id").agg(totals_by_layer.alias("summary"))
    return entries.join(summaries, "batch_id").withColumn(
        "generated_at", F.lit(generated_at)
    )
