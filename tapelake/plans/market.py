"""Base views over the warehouse's market tables, shared by most analytics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.functions.dates import in_date_range
from tapelake.operators import splits, universe
from tapelake.operators.prices import SESSION_KEY, deduplicate_warehouse_bars
from tapelake.operators.ranking import top_per_key
from tapelake.sources.landing import Landing


def split_events(landing: Landing, max_gap_days: int | None = None) -> DataFrame:
    """Return each symbol's splits, including those recorded under its other share class."""
    raw_splits = landing.read("stock_splits")
    securities = landing.read("securities")
    return landing.wanted(splits.split_events(raw_splits, securities, max_gap_days))


def listed_symbols(landing: Landing, group: str | None = None) -> DataFrame:
    """Return the valid symbols in `group` (default: all). An unknown group yields no rows."""
    entries = landing.read("universe")
    if group is not None:
        entries = entries.filter(F.col("group_key") == group)
    return landing.wanted(universe.listed_symbols(entries))


def adjusted_sessions(
    landing: Landing,
    symbols: DataFrame | None = None,
    start: date | None = None,
    end: date | None = None,
    max_gap_days: int | None = None,
) -> DataFrame:
    """Return split-adjusted sessions in an inclusive date range, optionally filtered by symbol.

    The date filter is pushed down to the scan. Outside the range, only closes of symbols with
    splits are read. The nearest two on each side give the same split dates as the full history.
    """
    bars = landing.read("ohlcv")
    events = split_events(landing, max_gap_days)
    day = F.col("date")

    def get_nearest_closes(predicate: Column, order: Column) -> DataFrame:
        with_splits = bars.filter(predicate).join(
            events, bars.act_symbol == events.symbol, "left_semi"
        )
        closes = (
            deduplicate_warehouse_bars(with_splits)
            .select(*SESSION_KEY, "close")
            .dropna()
        )
        return top_per_key(closes, ["symbol"], [order], 2).drop("rank")

    sessions = deduplicate_warehouse_bars(bars.filter(in_date_range(day, start, end)))
    if start is not None:
        sessions = sessions.unionByName(
            get_nearest_closes(day < start, day.desc()), True
        )
    if end is not None:
        sessions = sessions.unionByName(get_nearest_closes(day > end, day.asc()), True)
    if symbols is not None:
        # Spark pushes a short list down to the scan, and applies a long one after skewed symbols
        # have been deduplicated.
        sessions = sessions.join(symbols, "symbol", "left_semi")
    return splits.adjust_for_splits(sessions, events).filter(
        in_date_range(day, start, end)
    )
