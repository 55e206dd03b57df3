"""Candle aggregation in arrival order: each symbol has one open candle, which is completed by a
trade from any other bucket, earlier or later.

This aggregation is sequential, and the feed may be heavily skewed towards one symbol. Trades are
therefore split into chunks of consecutive `seq` values and processed in three parallel stages:

1. `compute_local_chunk_states` aggregates each chunk of each symbol independently.
2. `compute_chunk_end_states` accumulates the chunks' end states, only a few rows per symbol.
3. `build_running_candles` merges each trade's local state with its chunk's starting state.

A state is a symbol's open `candle` and its cumulative trade count, `trade_no`. The final states
of one batch are the `open_candles` of the next.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapelake.operators.candles import Buckets
from tapelake.session import repartition_by_keys

_CARRYOVER_CHUNK = -1


def compute_local_chunk_states(
    trades: DataFrame, buckets: Buckets, seq_boundaries: Sequence[int]
) -> DataFrame:
    """Compute the state after each trade within its chunk, ignoring earlier chunks."""
    chunk_window = Window.partitionBy("symbol", "chunk").orderBy("seq", "position")
    candle_window = Window.partitionBy("symbol", "chunk", "candle_no").orderBy(
        "seq", "position"
    )
    starts_candle = ~F.col("bucket").eqNullSafe(F.lag("bucket").over(chunk_window))
    price = F.col("price")
    return (
        repartition_by_keys(_with_chunk(trades, seq_boundaries), "symbol", "chunk")
        .withColumn("bucket", buckets.of("trade_time"))
        .withColumns(
            {"starts": starts_candle, "trade_no": F.row_number().over(chunk_window)}
        )
        .withColumn(
            "candle_no", F.count_if("starts").over(_cumulative_window(chunk_window))
        )
        .withColumns({"open": price, "high": price, "low": price, "close": price})
        .withColumnRenamed("size", "volume")
        .select(
            "symbol",
            "chunk",
            "seq",
            "trade_no",
            _cumulative_candle(candle_window).alias("candle"),
        )
    )


def compute_chunk_end_states(
    local_states: DataFrame, open_candles: DataFrame | None = None
) -> DataFrame:
    """Compute the cumulative state at each chunk's end, starting from `open_candles` if given."""
    chunk_ends = local_states.groupBy("symbol", "chunk").agg(
        F.min_by("candle.bucket", "trade_no").alias("first_bucket"),
        F.max_by("candle", "trade_no").alias("candle"),
        F.max("trade_no").alias("trade_no"),
    )
    if open_candles is not None:
        carryover = open_candles.withColumn("chunk", F.lit(_CARRYOVER_CHUNK))
        chunk_ends = chunk_ends.unionByName(carryover, allowMissingColumns=True)
    symbol_window = Window.partitionBy("symbol").orderBy("chunk")
    candle_window = Window.partitionBy("symbol", "candle_no").orderBy("chunk")
    continues_candle = F.col("first_bucket") == F.lag("bucket").over(symbol_window)
    return (
        chunk_ends.select("symbol", "chunk", "first_bucket", "trade_no", "candle.*")
        .withColumn(
            "started", F.col("candle_no") - F.when(continues_candle, 1).otherwise(0)
        )
        .withColumns(
            {
                "candle_no": F.sum("started").over(_cumulative_window(symbol_window)),
                "trade_no": F.sum("trade_no").over(_cumulative_window(symbol_window)),
                "next_chunk": F.lead("chunk").over(symbol_window),
                "goes_on": F.col("bucket")
                == F.lead("first_bucket").over(symbol_window),
            }
        )
        .withColumn("candle", _cumulative_candle(candle_window))
        .select("symbol", "next_chunk", "goes_on", "trade_no", "candle")
    )


def get_final_states(end_states: DataFrame) -> DataFrame:
    """Return each symbol's state after its last trade."""
    return end_states.filter(F.col("next_chunk").isNull()).select(
        "symbol", "trade_no", "candle"
    )


def build_running_candles(local_states: DataFrame, end_states: DataFrame) -> DataFrame:
    """Return the open `candle` after each trade and the candle it completed (`finished`), if any."""
    start_states = end_states.select(
        "symbol",
        F.col("next_chunk").alias("chunk"),
        F.col("trade_no").alias("trades_before"),
        F.col("candle").alias("carried"),
        "goes_on",
    )
    chunk_window = Window.partitionBy("symbol", "chunk").orderBy("trade_no")
    prev_candle = F.when(F.col("trade_no") == 1, F.col("carried")).otherwise(
        _merge_carryover_candle("previous")
    )
    completes_candle = F.col("before.candle_no") != F.col("candle.candle_no")
    return (
        local_states.withColumn("previous", F.lag("candle").over(chunk_window))
        .join(start_states, ["symbol", "chunk"], "left")
        .select(
            "symbol",
            "seq",
            (F.col("trade_no") + F.zeroifnull("trades_before")).alias("trade_no"),
            prev_candle.alias("before"),
            _merge_carryover_candle("candle").alias("candle"),
        )
        .withColumn("finished", F.when(completes_candle, F.col("before")))
        .drop("before")
    )


def get_completed_candles(
    running_candles: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return the candles completed by a subsequent trade.

    If `limit` is set, each symbol's output stops at the end of the feed frame (`seq`) that
    completes its candle number `limit`.
    """
    completed = running_candles.filter(F.col("finished").isNotNull()).select(
        "symbol", "seq", "finished.*"
    )
    if limit is not None:
        cutoffs = completed.filter(F.col("candle_no") == limit).select(
            "symbol", F.col("seq").alias("last_seq")
        )
        within_cutoff = (F.col("candle_no") <= limit) | (
            F.col("seq") == F.col("last_seq")
        )
        completed = (
            completed.join(cutoffs, "symbol", "left")
            .filter(within_cutoff)
            .drop("last_seq")
        )
    return completed.drop("seq")


def build_log_lines(running_candles: DataFrame) -> DataFrame:
    """Build one log line per trade: the candle it completed, or else the updated open candle."""
    return running_candles.withColumn("line", F.coalesce("finished", "candle")).select(
        "symbol", F.col("trade_no").alias("line_no"), "line.*"
    )


def _with_chunk(trades: DataFrame, seq_boundaries: Sequence[int]) -> DataFrame:
    if not seq_boundaries:
        return trades.withColumn("chunk", F.lit(0))
    splits = [-math.inf, *sorted(set(map(float, seq_boundaries))), math.inf]
    chunked = Bucketizer(splits=splits, inputCol="seq", outputCol="chunk").transform(
        trades
    )
    return chunked.withColumn("chunk", F.col("chunk").cast("int"))


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _cumulative_candle(candle_window: WindowSpec) -> Column:
    """Aggregate the window's rows, up to and including the current one, into an OHLCV candle."""
    frame = _cumulative_window(candle_window)
    return F.struct(
        "candle_no",
        "bucket",
        F.first("open").over(frame).alias("open"),
        F.max("high").over(frame).alias("high"),
        F.min("low").over(frame).alias("low"),
        "close",
        F.sum("volume").over(frame).alias("volume"),
    )


def _merge_carryover_candle(candle_col: str) -> Column:
    """Renumber a chunk-local candle and merge it with the `carried` candle if it continues it."""
    local = F.col(candle_col)
    carryover = F.col("carried")
    prefix = F.when(F.col("goes_on") & (local["candle_no"] == 1), carryover)
    candle_no = local["candle_no"] + F.zeroifnull(
        carryover["candle_no"] - F.col("goes_on").cast("int")
    )
    return F.struct(
        candle_no.alias("candle_no"),
        local["bucket"].alias("bucket"),
        F.coalesce(prefix["open"], local["open"]).alias("open"),
        F.greatest(prefix["high"], local["high"]).alias("high"),
        F.least(prefix["low"], local["low"]).alias("low"),
        local["close"].alias("close"),
        (F.zeroifnull(prefix["volume"]) + local["volume"]).alias("volume"),
    )
