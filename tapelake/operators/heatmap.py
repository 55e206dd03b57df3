"""The sector heatmap: a value, size and label for each listed symbol in each view."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.errors import UnknownNameError
from tapelake.operators import indicators
from tapelake.operators.indicators import (
    PERIODS,
    RSI_SESSIONS,
    symbol_window,
    period_column_name,
)
from tapelake.operators.joins import broadcast_if_small

LOOKBACK_DAYS = 400
SIZE_MODES = ("equal", "price", "market_cap")
MIN_PRICE_SIZE = 1.0
MIN_MARKET_CAP_SIZE = 0.1
NO_VALUE_LABEL = "\N{EM DASH}"

# Maps each measurement to the prefix of its indicator columns.
MEASUREMENTS = {"performance": "perf", "rsi": "change", "up_down_days": "net"}

# Oversold and overbought RSI thresholds (inclusive).
RSI_LOW, RSI_HIGH = 30.0, 70.0
RSI_TOLERANCE = 1e-9

# The absolute value at which the colour scale saturates, per period.
SCALE_LIMITS = {"1D": 3.0, "5D": 5.0, "1M": 8.0, "3M": 15.0, "6M": 15.0, "1Y": 25.0}


@dataclass(frozen=True)
class HeatmapView:
    """The measurement and period used to colour the heatmap."""

    measurement: str
    period: str

    def __post_init__(self) -> None:
        if self.measurement not in MEASUREMENTS or self.period not in PERIODS:
            raise UnknownNameError(
                f"There is no view {self.measurement!r} over {self.period!r}."
            )

    @property
    def column(self) -> str:
        """The indicator column to display. The 1D RSI view shows the RSI level, not its change."""
        if (self.measurement, self.period) == ("rsi", "1D"):
            return "rsi"
        return period_column_name(MEASUREMENTS[self.measurement], self.period)

    @property
    def reach(self) -> int:
        """The number of preceding sessions the indicator depends on."""
        lag_sessions = 0 if self.column == "rsi" else PERIODS[self.period]
        return lag_sessions + (RSI_SESSIONS if self.measurement == "rsi" else 0)


def select_views(
    measurement: str | None = None, period: str | None = None
) -> tuple[HeatmapView, ...]:
    """Return the views with the given measurement and period; None matches all values."""
    return tuple(
        HeatmapView(view_measurement, view_period)
        for view_measurement in ([measurement] if measurement else MEASUREMENTS)
        for view_period in ([period] if period else PERIODS)
    )


ALL_VIEWS = select_views()


def build_lookback_panel(
    adjusted_prices: DataFrame, as_of: date, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Select recent sessions with a close. Prices are pre-adjusted, independent of the lookback."""
    is_recent = F.col("date") >= as_of - timedelta(days=lookback_days)
    recent_prices = adjusted_prices.filter(is_recent & F.col("close").isNotNull())
    return recent_prices.select("symbol", "date", "close", "volume")


def compute_symbol_metrics(
    panel: DataFrame, views: Sequence[HeatmapView] = ALL_VIEWS
) -> DataFrame:
    """Return one row per symbol and view, with the indicator value at the symbol's last session."""
    latest = (
        panel.withColumns(
            {
                "prev_close": F.lag("close").over(symbol_window()),
                "is_last": F.lead("date").over(symbol_window()).isNull(),
            }
        )
        .transform(_with_indicators)
        .filter("is_last")
    )
    values = _explode_views(views, [F.col(view.column) for view in views])
    change = F.when(
        F.col("measurement") == "performance", F.col("close") - F.col("prev_close")
    )
    return latest.select("symbol", values, "date", "close", "prev_close").select(
        "symbol",
        "measurement",
        "period",
        "metric_value",
        F.col("date").alias("last_date"),
        F.col("close").alias("last_close"),
        "prev_close",
        change.alias("change_abs"),
    )


def compute_historical_metrics(
    panel: DataFrame,
    as_of_dates: Sequence[date],
    views: Sequence[HeatmapView] = ALL_VIEWS,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Compute point-in-time metrics per symbol, view and `as_of` date, over that date's lookback.

    Indicators are computed once over the full history, not once per date. The first and last
    sessions of each lookback window then determine whether it has enough sessions for a value.
    """
    session_date = F.col("date")
    as_of = F.col("as_of")

    def is_lookback_boundary(end_date: Column) -> Column:
        def in_lookback(day: Column) -> Column:
            return F.coalesce(
                day.between(F.date_sub(end_date, lookback_days), end_date), F.lit(False)
            )

        return in_lookback(session_date) & ~(
            in_lookback(F.col("day_before")) & in_lookback(F.col("day_after"))
        )

    def diff_from_first(name: str) -> Column:
        return F.col(name) - F.first(name).over(
            Window.partitionBy("symbol", as_of).orderBy(session_date)
        )

    def get_metric_value(view: HeatmapView) -> Column:
        partial_net = F.when(F.col("moves") > 0, F.col("net"))
        full_value = F.when(F.col("moves") >= view.reach, F.col(view.column))
        return (
            full_value.otherwise(partial_net)
            if view.measurement == "up_down_days"
            else full_value
        )

    direction = F.signum(F.col("close") - F.lag("close").over(symbol_window()))
    helper_columns = {
        "day_before": F.lag(session_date).over(symbol_window()),
        "day_after": F.lead(session_date).over(symbol_window()),
        "moves": F.row_number().over(symbol_window()),
        "step": F.zeroifnull(direction),
    }
    end_dates = F.lit(sorted(set(as_of_dates))).cast("array<date>")
    return (
        _with_indicators(panel.withColumns(helper_columns))
        .withColumn("net", F.sum("step").over(symbol_window()))
        .withColumn("as_of", F.explode(F.filter(end_dates, is_lookback_boundary)))
        .withColumns({name: diff_from_first(name) for name in ("moves", "net")})
        .filter(F.isnull("day_after") | (F.col("day_after") > as_of))
        .select(
            "symbol",
            as_of,
            session_date,
            "close",
            _explode_views(views, [*map(get_metric_value, views)]),
        )
        .withColumnsRenamed({"date": "last_date", "close": "last_close"})
        .dropna(subset=["metric_value"])
    )


def _with_indicators(panel: DataFrame) -> DataFrame:
    return indicators.with_up_down_days(
        indicators.with_rsi(indicators.with_performance(panel))
    )


def _explode_views(views: Sequence[HeatmapView], values: Sequence[Column]) -> Column:
    """Unpivot `values` into `measurement`, `period` and `metric_value`, one row per view."""
    stack_args = []
    for view, value in zip(views, values, strict=True):
        stack_args += [
            F.lit(view.measurement),
            F.lit(view.period),
            value.cast("double"),
        ]
    return F.stack(F.lit(len(views)), *stack_args).alias(
        "measurement", "period", "metric_value"
    )


def with_metric_bands(metrics: DataFrame) -> DataFrame:
    """Return each non-null metric with its colour band and its view's colour scale bounds."""
    value = F.col("metric_value")
    period = F.col("period")
    is_rsi = F.col("measurement") == "rsi"
    band = (
        F.when(is_rsi & (value >= RSI_HIGH - RSI_TOLERANCE), "high")
        .when(is_rsi & (value <= RSI_LOW + RSI_TOLERANCE), "low")
        .when(is_rsi, "middle")
        .when(value > 0, "up")
        .when(value < 0, "down")
        .otherwise("flat")
    )

    def lookup_by_period(mapping: dict[str, float]) -> Column:
        return F.create_map(
            *(F.lit(item) for pair in mapping.items() for item in pair)
        )[period]

    is_rsi_level = is_rsi & (period == "1D")
    scale_limit = F.when(
        F.col("measurement") == "up_down_days", lookup_by_period(PERIODS)
    ).otherwise(lookup_by_period(SCALE_LIMITS))
    return metrics.filter(value.isNotNull()).select(
        "symbol",
        "measurement",
        "period",
        "metric_value",
        band.alias("band"),
        F.when(is_rsi_level, RSI_LOW).otherwise(-scale_limit).alias("scale_min"),
        F.when(is_rsi_level, RSI_HIGH).otherwise(scale_limit).alias("scale_max"),
    )


def build_metric_tiles(members: DataFrame, metrics: DataFrame) -> DataFrame:
    """Build one tile, with sizes and a label, per group member and view with a non-null metric."""
    return _select_tile_columns(
        members.join(metrics.filter(F.col("metric_value").isNotNull()), "symbol")
    )


def build_all_tiles(
    members: DataFrame, metrics: DataFrame, views: Sequence[HeatmapView] = ALL_VIEWS
) -> DataFrame:
    """Build the metric tiles, plus placeholders for groups where no member has recent prices."""
    active_groups = (
        members.join(metrics.select("symbol").distinct(), "symbol")
        .select("group_key")
        .distinct()
    )
    placeholders = members.join(
        broadcast_if_small(active_groups), "group_key", "left_anti"
    ).select(
        "*",
        _explode_views(views, [F.lit(None)] * len(views)),
        F.lit(None).cast("double").alias("last_close"),
    )
    return build_metric_tiles(members, metrics).unionByName(
        _select_tile_columns(placeholders)
    )


def _select_tile_columns(df: DataFrame) -> DataFrame:
    unit = F.when(F.col("measurement") == "performance", "%").otherwise("")
    label = F.when(F.col("metric_value").isNull(), NO_VALUE_LABEL).otherwise(
        F.format_string("%+.2f%s", "metric_value", unit)
    )
    return df.select(
        "group_key",
        "measurement",
        "period",
        "symbol",
        "name",
        "sector",
        "metric_value",
        "last_close",
        *(_tile_size(mode).alias(f"size_{mode}") for mode in SIZE_MODES),
        label.alias("label"),
    )


def _tile_size(mode: str) -> Column:
    if mode not in SIZE_MODES:
        raise UnknownNameError(f"There is no size mode {mode!r} among {SIZE_MODES}.")
    if mode == "price":
        return F.greatest("last_close", F.lit(MIN_PRICE_SIZE))
    return (
        F.lit(1.0)
        if mode == "equal"
        else F.greatest("market_cap_b", F.lit(MIN_MARKET_CAP_SIZE))
    )


def compute_sector_history(
    members: DataFrame, metrics: DataFrame, size_mode: str = "market_cap"
) -> DataFrame:
    """Compute each sector's unweighted and size-weighted mean per date, group and view.

    `metrics` is the output of `compute_historical_metrics`.
    """
    size = _tile_size(size_mode)
    value = F.col("metric_value")
    return (
        members.join(metrics, "symbol")
        .groupBy("as_of", "group_key", "measurement", "period", "sector")
        .agg(
            F.count("*").alias("symbol_count"),
            F.max("last_date").alias("last_date"),
            F.avg(value).alias("avg_metric"),
            (F.sum(size * value) / F.sum(size)).alias("weighted_metric"),
        )
    )


def compute_sector_averages(tiles: DataFrame) -> DataFrame:
    """Rank the sectors in each group and view by the unweighted mean of their tile values."""
    view_keys = ["group_key", "measurement", "period"]
    # Round so that floating-point summation order cannot break ties between equal means.
    rank_window = Window.partitionBy(*view_keys).orderBy(
        F.round("avg_metric", 6).desc(), "sector"
    )
    return (
        tiles.filter(F.col("metric_value").isNotNull())
        .groupBy(*view_keys, "sector")
        .agg(
            F.count("*").alias("symbol_count"),
            F.avg("metric_value").alias("avg_metric"),
        )
        .withColumn("position", F.row_number().over(rank_window))
    )


def build_sector_hierarchy(tiles: DataFrame) -> DataFrame:
    """Build treemap nodes from the tiles of a single view, for each size mode.

    A sector node has an empty `symbol`, the total size of its tiles and their size-weighted mean.
    """
    stack_args = [
        arg for mode in SIZE_MODES for arg in (F.lit(mode), F.col(f"size_{mode}"))
    ]
    unpivoted = tiles.filter(F.col("metric_value").isNotNull()).select(
        "*", F.stack(F.lit(len(SIZE_MODES)), *stack_args).alias("size_mode", "size")
    )
    sector_keys = ["group_key", "size_mode", "sector"]
    is_sector = F.grouping("symbol") == 1
    weighted_mean = F.sum(F.col("size") * F.col("metric_value")) / F.sum("size")
    return (
        unpivoted.groupingSets(
            [sector_keys, [*sector_keys, "symbol"]], *sector_keys, "symbol"
        )
        .agg(
            F.when(is_sector, "sector").otherwise("symbol").alias("level"),
            F.sum("size").alias("size_value"),
            F.when(is_sector, weighted_mean)
            .otherwise(F.max("metric_value"))
            .alias("metric_value"),
        )
        .fillna({"symbol": ""})
    )


def compute_group_coverage(
    groups: DataFrame, members: DataFrame, panel: DataFrame
) -> DataFrame:
    """Return each group's member count, the number with recent prices and the date range covered."""
    date_ranges = panel.groupBy("symbol").agg(
        F.min("date").alias("first"), F.max("date").alias("last")
    )
    coverage = (
        members.join(date_ranges, "symbol", "left")
        .groupBy("group_key")
        .agg(
            F.count("*").alias("symbols_total"),
            F.count("first").alias("symbols_with_data"),
            F.min("first").alias("data_from"),
            F.max("last").alias("data_to"),
        )
    )
    count_columns = ["symbols_total", "symbols_with_data"]
    return groups.join(coverage, "group_key", "left").fillna(0, count_columns)
