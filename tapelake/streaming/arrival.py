"""Streaming candles in arrival order, with each symbol's open candle kept as state across batches.

A per-key stateful function would route all trades of a hot symbol through one Python task. These
jobs instead aggregate each batch in parallel chunks and store the open candles in a small table.
Frames must be delivered in `seq` order across batches.
"""

from abc import abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.errors import ConfigurationError
from tapelake.operators import arrival
from tapelake.operators.candles import (
    DAYS,
    MINUTES,
    Buckets,
    decode_trades,
    with_display_columns,
)
from tapelake.operators.prices import OHLCV
from tapelake.operators.ranking import last_per_key, quantile_boundaries
from tapelake.session import cached, run_concurrently, task_count
from tapelake.sources import filesystem
from tapelake.sources.lake import Lake
from tapelake.sources.tables import BRONZE_ARRIVAL_CANDLES, to_ddl
from tapelake.streaming.batch_log import BatchLog
from tapelake.streaming.candles import TRADE_FEED
from tapelake.streaming.jobs import MicroBatchJob

_OHLCV_COLUMNS = dict.fromkeys(OHLCV, "double")
_DONE_MARKER = "_DONE_"


class ArrivalOrderJob(MicroBatchJob):
    """Aggregates trades into candles in arrival order. Subclasses define the output and the sink.

    Batches alternate between two state directories, so a retried batch can still read the state
    it started from.
    """

    def __init__(self, lake: Lake, name: str, buckets: Buckets) -> None:
        super().__init__(lake, name)
        self.buckets = buckets
        self.bucket_type = "date" if buckets.is_daily else "timestamp"

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        spark = self.lake.spark
        previous_states = self._states(batch_no - 1) if batch_no else None
        boundaries = quantile_boundaries(batch_df, "seq", task_count(spark))
        trades = decode_trades(self.wanted_frames(batch_df, previous_states))
        chunks = arrival.compute_local_chunk_states(trades, self.buckets, boundaries)
        state_dir = self._slot(batch_no)
        with (
            cached(chunks, keep_partitioning=True) as local_states,
            cached(
                arrival.compute_chunk_end_states(local_states, previous_states)
            ) as end_states,
        ):
            output_df = self.of_trades(
                arrival.build_running_candles(local_states, end_states)
            )
            run_concurrently(
                spark,
                lambda: self._emit(output_df, batch_no),
                lambda: arrival.get_final_states(end_states).write.parquet(
                    state_dir, mode="overwrite"
                ),
            )
        filesystem.create_marker(spark, f"{state_dir}/{_DONE_MARKER}{batch_no}")

    def shutdown(self) -> None:
        """Flush the open candles under the next batch number. That batch overwrites them if it runs."""
        completed_batches = [
            int(name.removeprefix(_DONE_MARKER))
            for state_dir in (self._slot(0), self._slot(1))
            for name in filesystem.list_names(self.lake.spark, state_dir)
            if name.startswith(_DONE_MARKER)
        ]
        if completed_batches:
            self._emit(
                self.of_open_candles(self._states(max(completed_batches))),
                max(completed_batches) + 1,
            )

    def wanted_frames(self, frames: DataFrame, states: DataFrame | None) -> DataFrame:
        """Return the frames to process. By default, none are filtered out."""
        return frames

    def of_trades(self, running_candles: DataFrame) -> DataFrame:
        """Return the output rows for a batch's trades."""
        return arrival.get_completed_candles(running_candles)

    def of_open_candles(self, states: DataFrame) -> DataFrame:
        """Return the output rows for the candles still open at shutdown."""
        return states.select("symbol", "candle.*")

    @abstractmethod
    def write(self, df: DataFrame, batch_no: int) -> None:
        """Write the output rows to the sink. Implementations must be idempotent."""

    def _emit(self, df: DataFrame, batch_no: int) -> None:
        self.write(df.withColumnRenamed("bucket", self.buckets.column), batch_no)

    def _slot(self, batch_no: int) -> str:
        return f"{self.folder}/open_candles/{batch_no % 2}"

    def _states(self, batch_no: int) -> DataFrame:
        candle_ddl = to_ddl(
            {"candle_no": "bigint", "bucket": self.bucket_type, **_OHLCV_COLUMNS}
        )
        schema = f"symbol string, trade_no bigint, candle struct<{candle_ddl}>"
        return self.lake.spark.read.schema(schema).parquet(self._slot(batch_no))


class ArrivalLogJob(ArrivalOrderJob):
    """Appends each completed candle to a log.

    With a `limit`, processing of a symbol stops after the frame that completes that many candles,
    and its open candle is discarded. If `symbols` is also set, the job terminates once all of
    them have reached the limit, even on an unbounded feed.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        buckets: Buckets = MINUTES,
        limit: int | None = None,
        symbols: Sequence[str] | None = None,
    ) -> None:
        super().__init__(lake, name, buckets)
        self.limit = limit
        self.symbols = (
            None if symbols is None else sorted({symbol.upper() for symbol in symbols})
        )
        columns = {
            "symbol": "string",
            "candle_no": "bigint",
            buckets.column: self.bucket_type,
            **_OHLCV_COLUMNS,
            "is_partial": "boolean",
        }
        self.log = BatchLog(lake.spark, f"{self.folder}/candles", columns)

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        super().process(batch_df, batch_no)
        is_bounded = self.limit is not None and self.symbols is not None
        if is_bounded and self._stopped(self._states(batch_no)).count() == len(
            self.symbols
        ):
            self.request_stop()

    def wanted_frames(self, frames: DataFrame, states: DataFrame | None) -> DataFrame:
        frames = frames.withColumn("symbol", F.upper("symbol"))
        if self.symbols is not None:
            frames = frames.filter(F.col("symbol").isin(self.symbols))
        if self.limit is None or states is None:
            return frames
        return frames.join(self._stopped(states), "symbol", "left_anti")

    def of_trades(self, running_candles: DataFrame) -> DataFrame:
        return arrival.get_completed_candles(running_candles, self.limit).withColumn(
            "is_partial", F.lit(False)
        )

    def of_open_candles(self, states: DataFrame) -> DataFrame:
        partial_df = (
            super().of_open_candles(states).withColumn("is_partial", F.lit(True))
        )
        return (
            partial_df
            if self.limit is None
            else partial_df.filter(F.col("candle_no") <= self.limit)
        )

    def write(self, df: DataFrame, batch_no: int) -> None:
        self.log.write(df, batch_no)

    def _stopped(self, states: DataFrame) -> DataFrame:
        return states.filter(F.col("candle.candle_no") > self.limit).select("symbol")


class ArrivalTableJob(ArrivalOrderJob):
    """Upserts completed candles into Bronze by local time, keeping the latest candle per key.

    A partial candle started by a late trade can therefore overwrite a full one; `CandleJob` merges them.
    """

    def __init__(self, lake: Lake, name: str, buckets: Buckets = MINUTES) -> None:
        if buckets.is_daily:
            raise ConfigurationError(
                "The arrival-order table holds intraday candles only."
            )
        super().__init__(lake, name, buckets)

    def write(self, df: DataFrame, batch_no: int) -> None:
        latest_df = last_per_key(
            with_display_columns(df), BRONZE_ARRIVAL_CANDLES.key, ["candle_no"]
        )
        self.lake.upsert(BRONZE_ARRIVAL_CANDLES, latest_df, TRADE_FEED)


class RunningCandleJob(ArrivalOrderJob):
    """Appends one CSV row per trade: the running candle, or the candle that the trade completed."""

    def __init__(self, lake: Lake, name: str, buckets: Buckets = DAYS) -> None:
        super().__init__(lake, name, buckets)
        columns = {
            "symbol": "string",
            "line_no": "bigint",
            buckets.column: self.bucket_type,
        }
        self.log = BatchLog(
            lake.spark, f"{self.folder}/csv", {**columns, **_OHLCV_COLUMNS}, as_csv=True
        )

    def of_trades(self, running_candles: DataFrame) -> DataFrame:
        return arrival.build_log_lines(running_candles)

    def of_open_candles(self, states: DataFrame) -> DataFrame:
        return states.select(
            "symbol", (F.col("trade_no") + 1).alias("line_no"), "candle.*"
        )

    def write(self, df: DataFrame, batch_no: int) -> None:
        self.log.write(df, batch_no)
