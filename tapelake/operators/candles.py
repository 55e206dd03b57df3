"""Trade decoding and event-time candle aggregation. All operators support batch and streaming."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.errors import ConfigurationError
from tapelake.functions.dates import (
    floor_to_seconds,
    instant_of_epoch_millis,
    to_local_timestamp,
)
from tapelake.operators.json_documents import DocumentSchema, with_parsed_document
from tapelake.operators.prices import OHLCV, PRICES

# Mode names that select one candle per exchange day.
DAY_MODES = ("day", "daily", "1d", "d")

ALLOWED_LATENESS_SECONDS = 15 * 60
CLOCK_SKEW_SECONDS = 60

# Trade fields: price (p), timestamp in epoch milliseconds (t) and size (v).
TRADE_FRAME_SCHEMA = DocumentSchema(
    "data", "p double, t double, v double", ("type string",)
)


@dataclass(frozen=True)
class Buckets:
    """The candle interval: a fixed number of `seconds`, or one exchange day if None."""

    seconds: int | None = 60

    def __post_init__(self) -> None:
        if self.seconds is not None and self.seconds < 1:
            raise ConfigurationError("A candle must last at least one second.")

    @classmethod
    def of_mode(cls, mode: str, seconds: int = 60) -> "Buckets":
        """Return daily buckets if `mode` is in `DAY_MODES`, otherwise buckets of `seconds`."""
        return cls(None if mode.strip().lower() in DAY_MODES else seconds)

    @property
    def is_daily(self) -> bool:
        return self.seconds is None

    @property
    def column(self) -> str:
        """The name of the bucket key column."""
        return "date" if self.is_daily else "bucket_start"

    def of(self, timestamp: Column | str) -> Column:
        """Return a timestamp's bucket. Intraday buckets use UTC, since local times can repeat."""
        if self.is_daily:
            return to_local_timestamp(timestamp).cast("date")
        return floor_to_seconds(timestamp, self.seconds)


MINUTES, DAYS = Buckets(60), Buckets(None)


def decode_trades(frames: DataFrame) -> DataFrame:
    """Parse the feed's JSON frames into one row per trade with a price and a timestamp.

    Other frames are dropped. The frame's `seq` and the trade's `position` define arrival order.
    """
    trades = F.posexplode("document.data").alias("position", "trade")
    return (
        with_parsed_document(frames, "payload", TRADE_FRAME_SCHEMA)
        .filter(F.col("document.type") == "trade")
        .select("seq", "symbol", "received_at", trades)
        .select(
            "seq",
            "position",
            F.upper("symbol").alias("symbol"),
            instant_of_epoch_millis(F.col("trade.t")).alias("trade_time"),
            F.col("trade.p").alias("price"),
            F.coalesce("trade.v", F.lit(0.0)).alias("size"),
            "received_at",
        )
        .dropna(subset=["trade_time", "price"])
    )


def delay_seconds() -> Column:
    """Return the delay between a trade's event time and its receipt, in seconds."""
    return (F.unix_micros("received_at") - F.unix_micros("trade_time")) / 1e6


def rejection_reason(lateness_seconds: int = ALLOWED_LATENESS_SECONDS) -> Column:
    """Return why to reject a trade before watermarking: `late`, `ahead` (future-dated) or null."""
    delay = delay_seconds()
    return F.when(delay > lateness_seconds, "late").when(
        delay < -CLOCK_SKEW_SECONDS, "ahead"
    )


def with_display_columns(candles: DataFrame) -> DataFrame:
    """Add `adj_close` and, for intraday candles, the start time in the exchange's time zone."""
    display_columns = {"adj_close": F.col("close")}
    if "bucket_start" in candles.columns:
        display_columns["local_time"] = to_local_timestamp("bucket_start").cast(
            "string"
        )
    return candles.withColumns(display_columns)


def trades_to_partial_candles(trades: DataFrame, bucket: Column) -> DataFrame:
    """Convert each trade to a single-trade partial candle for `merge_candles`."""
    sort_key = F.struct("trade_time", "seq", "position")
    return trades.select(
        "symbol",
        bucket,
        *(F.col("price").alias(name) for name in PRICES),
        F.col("size").alias("volume"),
        F.lit(1).cast("bigint").alias("trade_count"),
        sort_key.alias("first_trade"),
        sort_key.alias("last_trade"),
    )


def merge_candles(
    partials: DataFrame, keys: Sequence[str], whole: Column | None = None
) -> DataFrame:
    """Merge partial candles by `keys`. Results can be merged again, in any order and grouping.

    `whole` flags a candle that already includes the others; its totals are used as they are to
    avoid double counting.
    """

    def aggregate_total(name: str) -> Column:
        if whole is None:
            return F.sum(name)
        return F.coalesce(F.max(F.when(whole, F.col(name))), F.sum(name))

    return partials.groupBy(*keys).agg(
        F.min_by("open", "first_trade").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last_trade").alias("close"),
        aggregate_total("volume").alias("volume"),
        aggregate_total("trade_count").alias("trade_count"),
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
    )


def build_event_time_candles(
    trades: DataFrame, buckets: Buckets = MINUTES
) -> DataFrame:
    """Build one candle per symbol and bucket, breaking timestamp ties by arrival order."""
    partials = trades_to_partial_candles(
        trades, buckets.of("trade_time").alias(buckets.column)
    )
    return merge_candles(partials, ["symbol", buckets.column])


def build_watermarked_candles(
    trades: DataFrame,
    seconds: int = 60,
    lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
) -> DataFrame:
    """Build candles with a watermark, so that a stream emits each one once, when it is final.

    Trades with a `rejection_reason` are filtered out first, since a future-dated trade would
    advance the watermark past valid ones. The watermark itself then never has to drop a trade.
    """
    on_time_trades = trades.filter(rejection_reason(lateness_seconds).isNull())
    watermarked = on_time_trades.withWatermark(
        "trade_time", f"{lateness_seconds + CLOCK_SKEW_SECONDS} seconds"
    )
    partials = trades_to_partial_candles(
        watermarked, F.window("trade_time", f"{seconds} seconds")
    )
    candles = merge_candles(partials, ["symbol", "window"])
    return candles.select(
        "symbol", F.col("window.start").alias("bucket_start"), *OHLCV, "trade_count"
    )


def with_late_counts(
    candles: DataFrame, late_trades: DataFrame, buckets: Buckets
) -> DataFrame:
    """Add each bucket's `late_count`. Buckets with only late trades appear with null prices."""
    late_counts = late_trades.groupBy(
        "symbol", buckets.of("trade_time").alias(buckets.column)
    ).agg(F.count("*").alias("late_count"))
    joined = candles.join(late_counts, ["symbol", buckets.column], "full")
    return joined.fillna(0, ["trade_count", "late_count"])
