"""Queries for the sector heatmap and its underlying symbol lists and indicators.

`group`, `measurement` and `period` each select a single value, or all values if None. An unknown
value raises an error.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tapelake.functions.dates import get_month_ends
from tapelake.operators import heatmap, summaries, universe
from tapelake.operators.heatmap import LOOKBACK_DAYS, select_views
from tapelake.operators.ranking import union_all
from tapelake.plans import market
from tapelake.session import materialize
from tapelake.sources.landing import Inputs, Landing

AS_OF = date(2026, 7, 1)
REPLAYED_DAYS = get_month_ends(date(2023, 10, 1), date(2026, 6, 30))


def universe_load(
    spark: SparkSession, inputs: Inputs, group: str | None = None
) -> DataFrame:
    """Load the validated symbol lists with defaults applied, numbered by sector and symbol."""
    return universe.ordered_members(_read_universe_entries(spark, inputs, group))


def lookback_panel(
    spark: SparkSession,
    inputs: Inputs,
    group: str | None = None,
    as_of: date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the listed symbols' split-adjusted closes and volume over the lookback window."""
    symbols = universe.listed_symbols(_read_universe_entries(spark, inputs, group))
    start = as_of - timedelta(days=lookback_days)
    adjusted_sessions = market.adjusted_sessions(
        Landing.of(spark, inputs), symbols, start
    )
    return heatmap.build_lookback_panel(adjusted_sessions, as_of, lookback_days)


def symbol_metrics(
    spark: SparkSession,
    inputs: Inputs,
    group: str | None = None,
    measurement: str | None = None,
    period: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute each listed symbol's latest performance, RSI and balance of up and down days."""
    panel = lookback_panel(spark, inputs, group, as_of)
    return heatmap.compute_symbol_metrics(panel, select_views(measurement, period))


def metric_bands(spark: SparkSession, inputs: Inputs, as_of: date = AS_OF) -> DataFrame:
    """Return each heatmap value with its colour band and colour scale bounds."""
    return heatmap.with_metric_bands(symbol_metrics(spark, inputs, as_of=as_of))


def market_carpet(
    spark: SparkSession,
    inputs: Inputs,
    group: str | None = None,
    measurement: str | None = None,
    period: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Build the heatmap, with one sized and labelled tile per group member and view."""
    members = universe.group_members(_read_universe_entries(spark, inputs, group))
    metrics = materialize(
        symbol_metrics(spark, inputs, group, measurement, period, as_of)
    )
    return heatmap.build_all_tiles(members, metrics, select_views(measurement, period))


def sector_average(
    spark: SparkSession,
    inputs: Inputs,
    group: str | None = None,
    measurement: str | None = None,
    period: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Rank sectors by mean metric value within each group and view."""
    members = universe.group_members(_read_universe_entries(spark, inputs, group))
    metrics = symbol_metrics(spark, inputs, group, measurement, period, as_of)
    return heatmap.compute_sector_averages(heatmap.build_metric_tiles(members, metrics))


def sector_hierarchy(
    spark: SparkSession,
    inputs: Inputs,
    group: str | None = None,
    measurement: str = "performance",
    period: str = "1D",
    as_of: date = AS_OF,
) -> DataFrame:
    """Build one view's treemap nodes for each size mode, with symbols nested under sectors."""
    members = universe.group_members(_read_universe_entries(spark, inputs, group))
    metrics = symbol_metrics(spark, inputs, group, measurement, period, as_of)
    return heatmap.build_sector_hierarchy(heatmap.build_metric_tiles(members, metrics))


def sector_heatmap_history(
    spark: SparkSession,
    inputs: Inputs,
    as_of: Sequence[date] = REPLAYED_DAYS,
    groups: Sequence[str] | None = None,
    measurement: str | None = None,
    period: str | None = None,
    size_mode: str = "market_cap",
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute each sector's unweighted and size-weighted mean value for each `as_of` date."""
    entries = union_all(
        _read_universe_entries(spark, inputs, group)
        for group in dict.fromkeys(groups or [None])
    )
    start = min(as_of, default=AS_OF) - timedelta(lookback_days)
    end = max(as_of, default=AS_OF)
    symbols = universe.listed_symbols(entries)
    sessions = market.adjusted_sessions(Landing.of(spark, inputs), symbols, start, end)
    panel = sessions.select("symbol", "date", "close").dropna()
    historical_metrics = heatmap.compute_historical_metrics(
        panel, as_of, select_views(measurement, period), lookback_days
    )
    return heatmap.compute_sector_history(
        universe.group_members(entries), historical_metrics, size_mode
    )


def carpet_coverage(
    spark: SparkSession, inputs: Inputs, as_of: date = AS_OF
) -> DataFrame:
    """Count the members with recent prices in every group."""
    entries = _read_universe_entries(spark, inputs, None)
    panel = lookback_panel(spark, inputs, as_of=as_of)
    return heatmap.compute_group_coverage(
        universe.group_labels(entries), universe.group_members(entries), panel
    )


def trailing_trend(
    spark: SparkSession, inputs: Inputs, as_of: date = AS_OF
) -> DataFrame:
    """Flag whether each listed symbol rose over the twelve months ending at its latest session."""
    return summaries.trailing_trend(lookback_panel(spark, inputs, as_of=as_of))


def _read_universe_entries(
    spark: SparkSession, inputs: Inputs, group: str | None
) -> DataFrame:
    return universe.filter_by_group(Landing.of(spark, inputs).read("universe"), group)
