"""Technical indicators computed over each symbol's trading sessions.

Inputs have one row per symbol and date, so window size is bounded by the number of dates. Periods
count sessions, not calendar days. All windows use the same partitioning and ordering, so they
share one shuffle and sort.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapelake.functions.numbers import growth_pct, return_pct

# The number of sessions in each period.
PERIODS = {"1D": 1, "5D": 5, "1M": 21, "3M": 63, "6M": 126, "1Y": 252}

RSI_SESSIONS = 14
SHORT_WINDOW_SESSIONS = 5


def symbol_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date."""
    return Window.partitionBy("symbol").orderBy("date")


def trailing_window(length: int) -> WindowSpec:
    """Return a rolling window of up to `length` sessions, ending at the current row."""
    return symbol_window().rowsBetween(1 - length, Window.currentRow)


def period_column_name(prefix: str, period: str) -> str:
    """Return the column name for an indicator over the given period."""
    return f"{prefix}_{period.lower()}"


def with_daily_return(sessions: DataFrame) -> DataFrame:
    """Add `daily_return_pct`. It is null on the first session or if either close is missing."""
    prev_close = F.lag("close").over(symbol_window())
    return sessions.withColumn(
        "daily_return_pct", return_pct(F.col("close"), prev_close)
    )


def with_volatility(sessions: DataFrame, column: str) -> DataFrame:
    """Add `volatility_5d`, the five-session rolling sample standard deviation of `column`."""
    stddev = F.stddev_samp(column).over(trailing_window(SHORT_WINDOW_SESSIONS))
    return sessions.withColumn("volatility_5d", stddev)


def with_return_volatility(sessions: DataFrame) -> DataFrame:
    """Add the daily return and its five-session volatility."""
    return with_volatility(with_daily_return(sessions), "daily_return_pct")


def with_next_open_label(
    sessions: DataFrame, drop_unlabeled: bool = False
) -> DataFrame:
    """Add `label`: 1 if the next session opens higher, else 0.

    If that is unknown, as on the last session, the label is 0, or `drop_unlabeled` drops the row.
    """
    opens_higher = F.lead("open").over(symbol_window()) > F.col("open")
    labelled = sessions.withColumn("label", opens_higher.cast("int"))
    return (
        labelled.dropna(subset=["label"])
        if drop_unlabeled
        else labelled.fillna({"label": 0})
    )


def with_performance(sessions: DataFrame) -> DataFrame:
    """Add `perf_1d` to `perf_1y`: the percentage change in the close over each period."""
    return sessions.withColumns(
        {
            period_column_name("perf", period): growth_pct(
                F.col("close"), F.lag("close", length).over(symbol_window())
            )
            for period, length in PERIODS.items()
        }
    )


def with_rsi(sessions: DataFrame, length: int = RSI_SESSIONS) -> DataFrame:
    """Add the relative strength index `rsi` and its changes `change_5d` to `change_1y`.

    Gains and losses are rolling sums, without smoothing. Closes must not be null.
    """
    price_change = F.col("_move")
    window = trailing_window(length)
    gain = F.sum(F.greatest(price_change, F.lit(0.0))).over(window)
    loss = F.sum(F.greatest(-price_change, F.lit(0.0))).over(window)
    rsi = F.coalesce(100 - 100 / (1 + F.try_divide(gain, loss)), F.lit(100.0))
    rsi_changes = {
        period_column_name("change", period): F.col("rsi")
        - F.lag("rsi", offset).over(symbol_window())
        for period, offset in PERIODS.items()
        if offset > 1
    }
    return (
        sessions.withColumn("_move", _close_change())
        .withColumn("rsi", F.when(F.row_number().over(symbol_window()) > length, rsi))
        .withColumns(rsi_changes)
        .drop("_move")
    )


def with_up_down_days(sessions: DataFrame) -> DataFrame:
    """Add `net_1d` to `net_1y`: up sessions minus down sessions. Closes must not be null.

    Each is the difference of two running totals, so a long period costs no more than a short one.
    """
    cumulative_window = symbol_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    net_counts = {
        period_column_name("net", period): (
            F.col("_total")
            - F.coalesce(F.lag("_total", length).over(symbol_window()), F.lit(0))
        ).cast("int")
        for period, length in PERIODS.items()
    }
    return (
        sessions.withColumn("_step", F.signum(_close_change()).try_cast("int"))
        .withColumn("_total", F.sum("_step").over(cumulative_window))
        .withColumns(net_counts)
        .drop("_step", "_total")
    )


def _close_change() -> Column:
    return F.col("close") - F.lag("close").over(symbol_window())
