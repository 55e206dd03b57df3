"""Read changed periods with the lookback and lookahead needed to recompute window functions."""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.operators.ranking import top_per_key, union_all
from tapelake.session import materialize, run_concurrently
from tapelake.sources.tables import UNDATED

# Maximum number of symbols to push down as a filter, which lets the scan skip most sorted files.
_MAX_FILTER_SYMBOLS = 1000

SessionReader = Callable[[Sequence[str]], DataFrame]
"""A function that reads the sessions in the given periods, one row per symbol and date."""


def read_with_context(
    read: SessionReader,
    stored_periods: Sequence[str],
    changed_periods: Sequence[str],
    symbols: DataFrame,
    context_size: int,
) -> DataFrame:
    """Read each symbol's sessions in `changed_periods`, plus `context_size` more on each side.

    `has_past` flags rows whose `context_size` preceding sessions are all included, where they
    exist, and `has_future` does the same for following sessions. A trading halt can put an
    adjacent session any number of periods away, so the search expands, but only for symbols that
    still need more rows.
    """
    symbols = materialize(symbols)

    def with_flags(df: DataFrame, has_past: bool, has_future: bool) -> DataFrame:
        return df.withColumns(
            {"has_past": F.lit(has_past), "has_future": F.lit(has_future)}
        )

    def read_boundary(periods: list[str], at_start: bool) -> DataFrame:
        to_scan, order = (
            (periods, F.asc("date")) if at_start else (periods[::-1], F.desc("date"))
        )
        return with_flags(
            _read_nearest_sessions(read, to_scan, order, symbols, context_size),
            at_start,
            not at_start,
        )

    changed_df = read(changed_periods).join(symbols, "symbol", "left_semi")
    jobs = []
    all_periods = sorted({*stored_periods, *changed_periods} - {UNDATED})
    for is_changed, group in groupby(all_periods, set(changed_periods).__contains__):
        unchanged_periods = [] if is_changed else list(group)
        if unchanged_periods and unchanged_periods[0] != all_periods[0]:
            jobs.append(partial(read_boundary, unchanged_periods, at_start=True))
        if unchanged_periods and unchanged_periods[-1] != all_periods[-1]:
            jobs.append(partial(read_boundary, unchanged_periods, at_start=False))
    sessions = union_all(
        [
            with_flags(changed_df, True, True),
            *run_concurrently(changed_df.sparkSession, *jobs),
        ]
    )
    flags = (F.bool_or(name).alias(name) for name in ("has_past", "has_future"))
    return materialize(sessions.groupBy(*changed_df.columns).agg(*flags))


def _read_nearest_sessions(
    read: SessionReader,
    periods: list[str],
    order: Column,
    symbols: DataFrame,
    count: int,
) -> DataFrame:
    """Read each symbol's first `count` sessions by `order`. `periods` must be in the same order."""
    sessions, batch_size = read([]), 1
    while periods and (pending := symbols.limit(_MAX_FILTER_SYMBOLS + 1).collect()):
        batch = read(periods[:batch_size])
        periods = periods[batch_size:]
        batch_size = 8 * batch_size
        if len(pending) <= _MAX_FILTER_SYMBOLS:
            batch = batch.filter(
                F.col("symbol").isin([symbol for (symbol,) in pending])
            )
        candidates = sessions.unionByName(batch.join(symbols, "symbol", "left_semi"))
        ranked = materialize(top_per_key(candidates, ["symbol"], [order], count))
        symbols = symbols.join(
            ranked.filter(F.col("rank") == count), "symbol", "left_anti"
        )
        sessions = ranked.drop("rank")
    return sessions
