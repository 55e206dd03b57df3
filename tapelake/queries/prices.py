"""Split-adjusted price histories and indicators for every symbol in the warehouse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.operators import indicators, splits, summaries
from tapelake.operators.prices import SESSION_KEY, deduplicate_warehouse_bars
from tapelake.plans import market
from tapelake.sources.landing import Inputs, Landing

RANGE_START = date(2025, 1, 2)
RANGE_END = date(2025, 12, 31)


def splits_dedupe(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Deduplicate splits by symbol and ratio, including those of the symbol's other share class."""
    return market.split_events(Landing.of(spark, inputs))


def split_effective_dates(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each split's effective date: the first session traded at the post-split price."""
    landing = Landing.of(spark, inputs)
    sessions = deduplicate_warehouse_bars(landing.read("ohlcv"))
    return splits.with_effective_dates(sessions, market.split_events(landing))


def split_adjusted_ohlcv(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return every session with prices and volume adjusted for all later splits."""
    return market.adjusted_sessions(Landing.of(spark, inputs))


def price_history(
    spark: SparkSession,
    inputs: Inputs,
    start: date | None = RANGE_START,
    end: date | None = RANGE_END,
) -> DataFrame:
    """Return adjusted bars and daily returns in an inclusive range. Later splits still apply."""
    sessions = market.adjusted_sessions(Landing.of(spark, inputs), start=start, end=end)
    return summaries.price_history(sessions.drop("factor"), start, end)


def period_summary(
    spark: SparkSession,
    inputs: Inputs,
    start: date | None = RANGE_START,
    end: date | None = RANGE_END,
) -> DataFrame:
    """Return each symbol's last adjusted close, change and session count in an inclusive range."""
    return summaries.period_summary(price_history(spark, inputs, start, end))


def return_volatility(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute adjusted daily returns and their five-session rolling standard deviation."""
    return indicators.with_return_volatility(_closes(spark, inputs)).drop("close")


def period_performance(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute one-day to one-year performance for each session with a close."""
    return indicators.with_performance(_priced_closes(spark, inputs)).drop("close")


def rsi_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the 14-session RSI and its changes for each session with a close."""
    return indicators.with_rsi(_priced_closes(spark, inputs)).drop("close")


def up_down_days(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the balance of up and down days over six periods for each session with a close."""
    return indicators.with_up_down_days(_priced_closes(spark, inputs)).drop("close")


def yearly_summary(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate change, high, low, mean volume and session count by symbol and calendar year."""
    return summaries.yearly_summary(split_adjusted_ohlcv(spark, inputs))


def monthly_resample(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Resample to month-end close and monthly volume per symbol, keeping a year's empty months."""
    return summaries.monthly_resample(split_adjusted_ohlcv(spark, inputs))


def _closes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return split_adjusted_ohlcv(spark, inputs).select(*SESSION_KEY, "close")


def _priced_closes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    return _closes(spark, inputs).filter(F.col("close").isNotNull())
