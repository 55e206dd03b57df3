"""Table catalogue defining the schema, key and partitioning of every stored table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapelake.functions.dates import parse_day, to_local_timestamp

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
ML = "ml"
MONITORING = "monitoring"

# Per-layer lineage columns that record which run wrote each row and when.
LINEAGE_COLUMNS = {
    BRONZE: {
        "ingestion_ts": "timestamp",
        "source_file": "string",
        "batch_id": "string",
        "layer": "string",
    },
    SILVER: {"processed_ts": "timestamp", "batch_id": "string", "layer": "string"},
    GOLD: {"computed_at": "timestamp", "batch_id": "string", "layer": "string"},
    ML: {"trained_at": "timestamp", "batch_id": "string"},
    MONITORING: {"recorded_at": "timestamp"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


class Grain(IntEnum):
    """Partition granularity for daily tables. Intraday tables are partitioned by hour.

    Each value is the length of the ISO date prefix used as the partition value, such as `2026-03`.
    """

    YEAR = 4
    MONTH = 7
    DAY = 10


@dataclass(frozen=True)
class Partitioning:
    """A table's partition column and a function that builds its string-valued expression."""

    column: str
    value: Callable[[Grain], Column]


UNDATED = "undated"
SYMBOL_BUCKETS = 32


def _by_day(get_date: Callable[[], Column]) -> Partitioning:
    return Partitioning(
        "period",
        lambda grain: F.coalesce(
            get_date().cast("string").substr(1, grain.value), F.lit(UNDATED)
        ),
    )


def _by_hour(get_timestamp: Callable[[], Column]) -> Partitioning:
    """Partition by hour to limit how much data a streaming job rewrites per micro-batch."""
    return Partitioning(
        "period",
        lambda _: F.translate(
            F.substring_index(get_timestamp().cast("string"), ":", 1), " ", "T"
        ),
    )


BY_DATE = _by_day(lambda: F.col("date"))
BY_DATE_TEXT = _by_day(lambda: parse_day("date"))
BY_BUCKET_START = _by_hour(lambda: to_local_timestamp("bucket_start", "UTC"))
BY_LOCAL_TIME = _by_hour(lambda: F.col("local_time"))
BY_YEAR = Partitioning("period", lambda _: BY_DATE.value(Grain.YEAR))
BY_SOURCE_TABLE = Partitioning("table", lambda _: F.col("source_table"))
BY_BATCH = Partitioning("batch", lambda _: F.col("batch_id"))
BY_SYMBOL = Partitioning(
    "bucket", lambda _: F.pmod(F.hash("symbol"), F.lit(SYMBOL_BUCKETS)).cast("string")
)


@dataclass(frozen=True, eq=False)
class Table:
    """A table definition. Rows with the same `key` must map to the same partition."""

    layer: str
    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    data_type: str = "aggregated"
    file_format: str = "parquet"

    @property
    def lineage(self) -> Mapping[str, str]:
        return LINEAGE_COLUMNS.get(self.layer, {})

    @property
    def file_order(self) -> list[str]:
        """The sort columns within each partition, which let filters skip most row groups."""
        return [
            name for name in ("symbol", "date", "local_time") if name in self.columns
        ]

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"


_SESSION_COLUMNS = {"symbol": "string", "date": "date"}
_SESSION_KEY = ("symbol", "date")
_PRICE_COLUMNS = {
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
}
_BAR_COLUMNS = {**_SESSION_COLUMNS, **_PRICE_COLUMNS, "volume": "bigint"}
_NEWS_COLUMNS = {
    "seq": "bigint",
    "source_table": "string",
    "date": "string",
    "news": "string",
    "forum": "string",
}
_DIGEST_COLUMNS = {**_SESSION_COLUMNS, "label": "int", "titles": "array<string>"}
_CANDLE_COLUMNS = {**_PRICE_COLUMNS, "volume": "double", "adj_close": "double"}

# State stored with each candle to merge later trades and detect replayed micro-batches.
_TRADE_SORT_KEY_TYPE = "struct<trade_time: timestamp, seq: bigint, position: int>"
_MERGE_STATE_COLUMNS = {
    "trade_count": "bigint",
    "first_trade": _TRADE_SORT_KEY_TYPE,
    "last_trade": _TRADE_SORT_KEY_TYPE,
    "micro_batch": "string",
}

BRONZE_DAY_AGGS = Table(
    BRONZE,
    "day_aggs",
    {
        "seq": "bigint",
        "file_name": "string",
        "ticker": "string",
        "bar_time": "timestamp",
        **_PRICE_COLUMNS,
        "volume": "double",
    },
    data_type="structured",
)
BRONZE_PRICES = Table(
    BRONZE,
    "stock_prices",
    {
        "seq": "bigint",
        "position": "int",
        "file_name": "string",
        **_BAR_COLUMNS,
        "adj_close": "double",
    },
    _SESSION_KEY,
    BY_DATE,
    "structured",
)
BRONZE_NEWS = Table(BRONZE, "news", _NEWS_COLUMNS, (), BY_DATE_TEXT, "unstructured")
# Stores each `news_<forum>` source table as one partition, so a single job handles all forums.
BRONZE_FORUM_NEWS = Table(
    BRONZE, "forum_news", _NEWS_COLUMNS, (), BY_SOURCE_TABLE, "unstructured"
)
BRONZE_DIGEST = Table(
    BRONZE, "news_combined", _DIGEST_COLUMNS, _SESSION_KEY, BY_DATE, "hybrid"
)
BRONZE_INTRADAY_CANDLES = Table(
    BRONZE,
    "intraday_candles",
    {
        "symbol": "string",
        "bucket_start": "timestamp",
        "local_time": "string",
        **_CANDLE_COLUMNS,
        **_MERGE_STATE_COLUMNS,
    },
    ("symbol", "bucket_start"),
    BY_BUCKET_START,
    "structured",
)
BRONZE_DAILY_CANDLES = Table(
    BRONZE,
    "daily_candles",
    {**_SESSION_COLUMNS, **_CANDLE_COLUMNS, **_MERGE_STATE_COLUMNS},
    _SESSION_KEY,
    BY_DATE,
    "structured",
)
BRONZE_ARRIVAL_CANDLES = Table(
    BRONZE,
    "arrival_candles",
    {"symbol": "string", "local_time": "string", **_CANDLE_COLUMNS},
    ("symbol", "local_time"),
    BY_LOCAL_TIME,
    "structured",
)

SILVER_PRICES = Table(
    SILVER,
    "stock_prices",
    {
        "seq": "bigint",
        **_BAR_COLUMNS,
        "adj_close": "double",
        "is_null_price": "boolean",
        "is_invalid_ohlc": "boolean",
        "quality_score": "double",
    },
    _SESSION_KEY,
    BY_DATE,
    "structured",
)
SILVER_NEWS = Table(
    SILVER,
    "news",
    {
        "seq": "bigint",
        "date": "date",
        "news": "string",
        "forum": "string",
        "headline_length": "int",
        "word_count": "int",
        "has_finance_keyword": "boolean",
        "quality_score": "double",
    },
    ("date", "news"),
    BY_DATE,
    "unstructured",
)
SILVER_DIGEST = Table(
    SILVER,
    "news_combined",
    {
        **_DIGEST_COLUMNS,
        "headline_count": "int",
        "avg_length": "double",
        "finance_ratio": "double",
        "quality_score": "double",
    },
    _SESSION_KEY,
    BY_DATE,
    "hybrid",
)

GOLD_KPIS = Table(
    GOLD,
    "daily_market_kpis",
    {
        **_BAR_COLUMNS,
        "daily_return_pct": "double",
        "volatility_5d": "double",
        "news_count": "int",
        "avg_headline_length": "double",
        "finance_news_ratio": "double",
        "market_direction": "string",
    },
    _SESSION_KEY,
    BY_DATE,
)
GOLD_NEWS_KPIS = Table(
    GOLD,
    "daily_news_kpis",
    {
        "date": "date",
        "news_count": "bigint",
        "avg_headline_length": "double",
        "finance_news_ratio": "double",
    },
    ("date",),
    BY_YEAR,
)

_HYPERPARAMETER_COLUMNS = {"max_features": "int", "min_df": "int", "c": "double"}
_PERIOD_TYPE = "struct<first_date: date, last_date: date>"
_SCORE_NAMES = ("accuracy", "precision", "recall", "f1")

ML_MODELS = Table(
    ML,
    "models",
    {
        "symbol": "string",
        "train_rows": "bigint",
        **_HYPERPARAMETER_COLUMNS,
        "intercept": "double",
        "terms": "array<struct<term: string, idf: double, coefficient: double>>",
        "numerics": "array<struct<feature: string, mean: double, deviation: double,"
        " coefficient: double>>",
        "recipe": "string",
    },
    ("symbol",),
)
ML_PREDICTIONS = Table(
    ML,
    "predictions",
    {
        **_SESSION_COLUMNS,
        "holdout_year": "int",
        "label": "int",
        "probability_up": "double",
        "predicted_label": "int",
        "correct": "boolean",
        "train_rows": "bigint",
    },
    ("symbol",),
    BY_SYMBOL,
)
ML_METRICS = Table(
    ML,
    "metrics",
    {
        "symbol": "string",
        "status": "string",
        "holdout_year": "int",
        "train_rows": "bigint",
        "holdout_rows": "bigint",
        "total_rows": "bigint",
        "train_period": _PERIOD_TYPE,
        "holdout_period": _PERIOD_TYPE,
        "total_period": _PERIOD_TYPE,
        "prediction_years": "array<int>",
        "tuned": "boolean",
        "converged": "boolean",
        **_HYPERPARAMETER_COLUMNS,
        **{score: "double" for score in _SCORE_NAMES},
        **{f"train_{score}": "double" for score in _SCORE_NAMES},
    },
    ("symbol",),
    file_format="json",
)

_METRIC_COLUMNS = {
    "batch_id": "string",
    "layer": "string",
    "table_name": "string",
    "data_type": "string",
    "latency_ms": "double",
    "storage_mb": "double",
    "cost_usd": "double",
    "quality_score": "double",
    "row_count": "bigint",
}

STAGE_METRICS = Table(
    MONITORING,
    "stage_metrics",
    {**_METRIC_COLUMNS, "storage_bytes": "bigint"},
    partitioning=BY_BATCH,
)
METRICS_HISTORY = Table(
    MONITORING,
    "metrics_history",
    {"file_path": "string", "position": "int", **_METRIC_COLUMNS},
)
RUN_REPORTS = Table(
    MONITORING,
    "reports",
    {
        "batch_id": "string",
        "generated_at": "string",
        "layers": "array<struct<layer: string, table: string, data_type: string,"
        " latency_ms: double, storage_bytes: bigint, storage_mb: double,"
        " estimated_cost_usd: double, quality: struct<row_count: bigint, quality_score: double>>>",
        "summary": "map<string, struct<table_count: int, total_latency_ms: double,"
        " total_storage_mb: double, total_cost_usd: double, avg_quality_score: double>>",
    },
    partitioning=BY_BATCH,
    file_format="json",
)
REJECTED_PAGES = Table(
    MONITORING,
    "rejected_pages",
    {
        "seq": "bigint",
        "subject": "string",
        "fetched_at": "timestamp",
        "reason": "string",
    },
)

# Warehouse market data tables. For these, `layer` is the database schema name.
WAREHOUSE_OHLCV = Table(
    "stocks",
    "ohlcv",
    {
        "seq": "bigint",
        "act_symbol": "string",
        "date": "date",
        **_PRICE_COLUMNS,
        "volume": "bigint",
    },
)
WAREHOUSE_TABLES = (
    WAREHOUSE_OHLCV,
    Table(
        "stocks",
        "stock_splits",
        {
            "act_symbol": "string",
            "ex_date": "string",
            "to_factor": "double",
            "for_factor": "double",
        },
    ),
    Table(
        "stocks",
        "dividends",
        {"act_symbol": "string", "ex_date": "date", "amount": "double"},
    ),
    Table(
        "stocks",
        "securities",
        {"act_symbol": "string", "security_name": "string", "split_alias": "string"},
    ),
    Table(
        "options",
        "option_chain",
        {
            "act_symbol": "string",
            "date": "date",
            "expiration": "date",
            "strike": "double",
            "call_put": "string",
            "bid": "double",
            "ask": "double",
        },
    ),
    Table(
        "earnings",
        "earnings_calendar",
        {"act_symbol": "string", "date": "date", "moment": "string"},
    ),
)

CATALOGUE = {
    str(table): table
    for table in (
        BRONZE_DAY_AGGS,
        BRONZE_PRICES,
        BRONZE_NEWS,
        BRONZE_FORUM_NEWS,
        BRONZE_DIGEST,
        BRONZE_INTRADAY_CANDLES,
        BRONZE_DAILY_CANDLES,
        BRONZE_ARRIVAL_CANDLES,
        SILVER_PRICES,
        SILVER_NEWS,
        SILVER_DIGEST,
        GOLD_KPIS,
        GOLD_NEWS_KPIS,
        ML_MODELS,
        ML_PREDICTIONS,
        ML_METRICS,
        STAGE_METRICS,
        METRICS_HISTORY,
        RUN_REPORTS,
        REJECTED_PAGES,
        *WAREHOUSE_TABLES,
    )
}
