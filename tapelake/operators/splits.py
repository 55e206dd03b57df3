"""Derive stock split events from announcements and build split-adjusted price histories.

Splits and sessions are unioned per symbol and processed with cumulative windows in reverse date
order. This replaces two range joins with a single shuffle, which downstream windows reuse.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapelake.functions.dates import parse_day
from tapelake.functions.numbers import finite_or_null
from tapelake.operators.prices import PRICES, SESSION_KEY
from tapelake.session import repartition_by_keys

# Relative tolerance for matching the ratio of two consecutive closes to a split ratio.
JUMP_TOLERANCE = 0.08


def split_events(
    announcements: DataFrame, securities: DataFrame, max_gap_days: int | None = None
) -> DataFrame:
    """Return one split event per symbol and ratio, using the latest announced ex-date.

    A symbol also inherits the splits recorded under its `split_alias`. If `max_gap_days` is set,
    announcements with the same ratio whose ex-dates are further apart remain separate events.
    """
    to_factor = finite_or_null(F.col("to_factor"))
    for_factor = finite_or_null(F.col("for_factor"))
    direct_splits = (
        announcements.filter((to_factor > 0) & (for_factor > 0))
        .select(
            F.col("act_symbol").alias("symbol"),
            F.try_divide("to_factor", "for_factor").alias("ratio"),
            parse_day("ex_date").alias("ex_date"),
        )
        .filter(
            F.col("symbol").isNotNull()
            & F.col("ex_date").isNotNull()
            & (F.col("ratio") != 1)
        )
    )
    aliases = securities.select("act_symbol", "split_alias").dropna().distinct()
    alias_splits = (
        direct_splits.distinct()
        .join(aliases, F.col("symbol") == F.col("split_alias"))
        .select(F.col("act_symbol").alias("symbol"), "ratio", "ex_date")
    )
    all_splits = direct_splits.unionByName(alias_splits)
    if max_gap_days is None:
        return all_splits.groupBy("symbol", "ratio").agg(
            F.max("ex_date").alias("ex_date")
        )
    next_ex_date = F.lead("ex_date").over(
        Window.partitionBy("symbol", "ratio").orderBy("ex_date")
    )
    return (
        all_splits.distinct()
        .withColumn("gap", F.datediff(next_ex_date, "ex_date"))
        .filter(F.col("gap").isNull() | (F.col("gap") > max_gap_days))
        .drop("gap")
    )


def with_effective_dates(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Add each split's `effective_date`, the first session that trades at the post-split price.

    This is the first session with a close on or after the ex-date, or the next one if the price
    drops by the split ratio between the two. Falls back to the ex-date if no such session exists.
    """
    return (
        _union_sessions_and_splits(sessions.select(*SESSION_KEY, "close"), events)
        .filter("is_split")
        .select("symbol", "ratio", "ex_date", F.col("date").alias("effective_date"))
    )


def adjust_for_splits(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Back-adjust each session by the cumulative `factor` of all subsequent splits.

    Prices are divided by the factor and volume is multiplied by it, so turnover is unchanged.
    """
    cumulative_ratio = F.product("ratio").over(_reverse_cumulative_window())
    factor = F.col("factor")
    adjusted_cols = {name: F.try_divide(name, factor) for name in PRICES}
    adjusted_cols["volume"] = F.col("volume") * factor
    value_cols = [name for name in sessions.columns if name not in SESSION_KEY]
    return (
        _union_sessions_and_splits(sessions, events)
        .withColumn("factor", F.coalesce(cumulative_ratio, F.lit(1.0)))
        .filter(~F.col("is_split"))
        .select(
            *SESSION_KEY,
            "factor",
            *(adjusted_cols.get(name, F.col(name)).alias(name) for name in value_cols),
        )
    )


def _reverse_cumulative_window() -> WindowSpec:
    """Return a window over the current and later rows. A split predates its same-day session."""
    return (
        Window.partitionBy("symbol")
        .orderBy(F.desc("date"), "is_split")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _union_sessions_and_splits(sessions: DataFrame, events: DataFrame) -> DataFrame:
    """Union sessions and splits, setting each split's `date` to its effective date."""
    merged = sessions.withColumn("is_split", F.lit(False)).unionByName(
        events.withColumns({"is_split": F.lit(True), "date": F.col("ex_date")}),
        allowMissingColumns=True,
    )
    lookahead_window = _reverse_cumulative_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    has_close = F.col("close").isNotNull()

    def get_next_session_value(name: str) -> Column:
        return F.last(F.when(has_close, F.col(name)), ignorenulls=True).over(
            lookahead_window
        )

    ratio = F.col("ratio")
    first_close = F.col("first_close")
    second_close = F.col("second_close")
    relative_error = F.try_divide(
        F.abs(F.try_divide(first_close, second_close) - ratio), ratio
    )
    is_delayed = (
        (first_close > 0) & (second_close > 0) & (relative_error < JUMP_TOLERANCE)
    )
    effective_date = F.coalesce(
        F.when(is_delayed, F.col("second_date")), "first_date", "ex_date"
    )
    return (
        repartition_by_keys(merged, "symbol")
        .withColumns(
            {
                "first_date": get_next_session_value("date"),
                "first_close": get_next_session_value("close"),
            }
        )
        .withColumns(
            {
                "second_date": get_next_session_value("first_date"),
                "second_close": get_next_session_value("first_close"),
            }
        )
        .withColumn(
            "date", F.when(F.col("is_split"), effective_date).otherwise(F.col("date"))
        )
    )
