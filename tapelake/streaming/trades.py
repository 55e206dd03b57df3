"""Streaming jobs that use Spark's built-in file sink for exactly-once writes."""

import json
from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tapelake.operators.candles import (
    build_watermarked_candles,
    decode_trades,
    rejection_reason,
)
from tapelake.operators.prices import OHLCV
from tapelake.sources import filesystem
from tapelake.sources.lake import Lake, empty_dataframe
from tapelake.sources.landing import INPUT_SCHEMAS
from tapelake.streaming.jobs import StreamJob

# 9999-12-31 12:00:00 UTC in epoch milliseconds.
_MAX_TIMESTAMP_MS = 253_402_257_600_000


class AppendJob(StreamJob):
    """Transforms trade frames into immutable rows and appends them as Parquet."""

    folder_columns: tuple[str, ...] = ()

    @abstractmethod
    def transform(self, frames: DataFrame) -> DataFrame:
        """Return the rows to append."""

    def writer(self, source: DataFrame) -> DataStreamWriter:
        sink = (
            self.transform(source)
            .writeStream.format("parquet")
            .option("path", self._output)
        )
        return sink.partitionBy(*self.folder_columns)

    def result(self) -> DataFrame:
        """Return all rows appended so far."""
        spark = self.lake.spark
        empty_df = self.transform(
            empty_dataframe(spark, INPUT_SCHEMAS["trade_messages"])
        )
        if not filesystem.exists(spark, self._output):
            return empty_df
        return spark.read.schema(empty_df.schema).parquet(self._output)

    @property
    def _output(self) -> str:
        return f"{self.folder}/output"


class TradeJob(AppendJob):
    """Stores the individual trades decoded from the feed."""

    def __init__(self, lake: Lake, name: str = "trades") -> None:
        super().__init__(lake, name)

    def transform(self, frames: DataFrame) -> DataFrame:
        return decode_trades(frames)


class ClosedCandleJob(AppendJob):
    """Appends each candle once the watermark passes it, for consumers that cannot handle updates.

    Output is never rewritten, and only open candles are kept in state. Rejected trades are written
    to separate `outcome` partitions in the same commit.
    """

    folder_columns = ("outcome",)

    def __init__(
        self, lake: Lake, name: str = "closed_candles", seconds: int = 60
    ) -> None:
        super().__init__(lake, name)
        self.seconds = seconds

    def transform(self, frames: DataFrame) -> DataFrame:
        trades = decode_trades(frames)
        candles_df = build_watermarked_candles(trades, self.seconds).withColumn(
            "outcome", F.lit("candle")
        )
        rejected_df = trades.withColumn("outcome", rejection_reason()).dropna(
            subset=["outcome"]
        )
        return candles_df.unionByName(rejected_df, allowMissingColumns=True)

    def with_end_of_feed(self, recorded_df: DataFrame) -> DataFrame:
        """Append a sentinel that advances the watermark past all real candles. Its candle never closes."""
        payload = json.dumps(
            {"type": "trade", "data": [{"p": 0, "t": _MAX_TIMESTAMP_MS}]}
        )
        sentinel_df = recorded_df.sparkSession.range(1, numPartitions=1).select(
            F.lit(2**63 - 1).alias("seq"),
            F.lit("").alias("symbol"),
            F.timestamp_millis(F.lit(_MAX_TIMESTAMP_MS)).alias("received_at"),
            F.lit(payload).alias("payload"),
        )
        return recorded_df.unionByName(sentinel_df)

    def candles(self) -> DataFrame:
        """Return the candles closed so far."""
        closed_df = self.result().filter("outcome = 'candle'")
        return closed_df.select("symbol", "bucket_start", *OHLCV, "trade_count")

    def rejected_trades(self) -> DataFrame:
        """Return the trades excluded from candles, with the rejection reason in `outcome`."""
        rejected_df = self.result().filter("outcome != 'candle'")
        return rejected_df.drop("bucket_start", *OHLCV, "trade_count")
