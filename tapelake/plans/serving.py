"""Read-only serving views over stored tables. They do not rebuild layers or train models."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.functions.dates import in_date_range
from tapelake.ml.datasets import NUMERIC_FEATURES
from tapelake.ml.solver import Hyperparameters
from tapelake.operators import mentions, profiles, sentiment
from tapelake.operators.prices import SESSION_KEY
from tapelake.plans import market, silver
from tapelake.sources.lake import Lake
from tapelake.sources.landing import Landing
from tapelake.sources.tables import GOLD_KPIS, ML_METRICS, ML_MODELS, ML_PREDICTIONS

_GOLD_KPI_COLUMNS = ("daily_return_pct", "market_direction", "finance_news_ratio")
_STORED_METRICS = (
    "holdout_year",
    "holdout_rows",
    *Hyperparameters._fields,
    "accuracy",
    "f1",
)
_FEATURE_LABELS = ("return", "volatility", "news_count", "finance_ratio")


def symbol_timeline(
    lake: Lake, landing: Landing, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Return one row per symbol and date with a session, Gold row, mention, dividend or earnings.

    `landing` provides the warehouse tables and the requested symbols, which are normalised as
    usual. The symbol and date filters remove rows without changing values. The Gold columns are
    null if the Gold table does not exist.
    """
    if landing.symbols is not None:
        symbols = profiles.normalize_requests(landing.symbols, landing.default_symbol)
        landing = replace(landing, symbols=symbols)

    def read_events(table_name: str, date_col: str, flag_col: str) -> DataFrame:
        events = profiles.normalize_symbol_column(landing.read(table_name))
        return events.select(
            "symbol", F.col(date_col).alias("date"), F.lit(True).alias(flag_col)
        )

    news = sentiment.with_sentiment(silver.read_best_available_news(lake))
    symbol_news = mentions.get_symbol_headlines(
        news, landing.read("securities"), landing.default_symbol
    )
    has_gold = lake.exists(GOLD_KPIS)
    gold = (
        lake.view(GOLD_KPIS, start, end) if has_gold else lake.read_or_empty(GOLD_KPIS)
    )
    adjusted = market.adjusted_sessions(landing, start=start, end=end)
    facts = adjusted.select(*SESSION_KEY, F.col("close").alias("adjusted_close"))
    for source_df in (
        gold.select(
            *SESSION_KEY, F.col("close").alias("gold_close"), *_GOLD_KPI_COLUMNS
        ),
        sentiment.daily_sentiment(symbol_news),
        read_events("dividends", "ex_date", "has_dividend"),
        read_events("earnings_calendar", "date", "has_earnings"),
    ):
        facts = facts.unionByName(source_df, allowMissingColumns=True)
    # Each column comes from one source, so a single aggregation replaces four outer joins.
    filtered = landing.wanted(facts).filter(
        F.isnotnull("date") & in_date_range(F.col("date"), start, end)
    )
    agg_exprs = (F.max(name).alias(name) for name in facts.drop(*SESSION_KEY).columns)
    defaults = {"has_dividend": False, "has_earnings": False, "intensity": 0}
    defaults |= dict.fromkeys(sentiment.COUNT_COLUMNS.values(), 0)
    return filtered.groupBy(*SESSION_KEY).agg(*agg_exprs).fillna(defaults)


def forecast_page(
    lake: Lake,
    symbols: Sequence[str] | None = None,
    threshold: float = 0.5,
    year: int | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return stored model metrics, backtested up signals and feature importances per symbol.

    `symbols` defaults to all symbols for which training was attempted. For a symbol without a
    model, only `has_model` is populated. The year and date filters affect only `prediction_rows`
    and `up_count`.
    """
    tables = [
        lake.read(ML_METRICS),
        *map(lake.read_or_empty, (ML_MODELS, ML_PREDICTIONS)),
    ]
    symbols_df = tables[0].select("symbol")
    if symbols is not None:
        names = sorted({symbol.strip().upper() for symbol in symbols})
        symbols_df = lake.spark.createDataFrame(
            [(name,) for name in names], "symbol string"
        )
        tables = [df.filter(F.col("symbol").isin(names)) for df in tables]
    metrics, models, predictions = tables

    in_range = in_date_range(F.col("date"), start, end)
    if year is not None:
        in_range &= F.col("holdout_year") == year
    signals = predictions.groupBy("symbol").agg(
        F.sort_array(F.collect_set("holdout_year")).alias("prediction_years"),
        F.count_if(in_range).alias("prediction_rows"),
        F.count_if(in_range & (F.col("probability_up") >= threshold)).alias("up_count"),
    )

    def compute_importance(features: Column, label: str) -> Column:
        total = F.aggregate(
            features, F.lit(0.0), lambda acc, x: acc + F.abs(x.coefficient)
        )
        return total.alias(f"{label}_importance")

    def compute_numeric_importance(feature: str, label: str) -> Column:
        return compute_importance(
            F.filter("numerics", lambda x: x.feature == feature), label
        )

    numeric_cols = map(compute_numeric_importance, NUMERIC_FEATURES, _FEATURE_LABELS)
    importances = models.select(
        "symbol", compute_importance(F.col("terms"), "text"), *numeric_cols
    )
    trained = metrics.filter(F.col("status") == "trained")
    summaries = (
        trained.select("symbol", F.lit(True).alias("has_model"), *_STORED_METRICS)
        .join(signals, "symbol", "left")
        .join(importances, "symbol")
    )
    return symbols_df.join(summaries, "symbol", "left").fillna({"has_model": False})
