"""Streaming candle aggregation by event time.

The stored candles are the job's only state. Each micro-batch is aggregated into partial candles,
which are merged into the affected partitions. As a result, arbitrarily late trades are included,
open candles are always persisted, and memory usage does not grow over the life of the stream.
"""

import dataclasses
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapelake.errors import ConfigurationError
from tapelake.functions.numbers import whole_part
from tapelake.operators import candles
from tapelake.operators.candles import ALLOWED_LATENESS_SECONDS, DAYS, MINUTES, Buckets
from tapelake.operators.prices import OHLCV
from tapelake.plans import bronze
from tapelake.plans.refresh import refresh_downstream
from tapelake.session import cached, run_concurrently
from tapelake.sources import filesystem
from tapelake.sources.lake import Lake
from tapelake.sources.tables import BRONZE_DAILY_CANDLES, BRONZE_INTRADAY_CANDLES, Table
from tapelake.streaming.batch_log import BatchLog
from tapelake.streaming.jobs import MicroBatchJob

# Source name recorded in the lineage of streamed rows.
TRADE_FEED = "trade_feed"

_TRADE_COLUMNS = {
    "seq": "bigint",
    "position": "int",
    "symbol": "string",
    "trade_time": "timestamp",
    "price": "double",
    "size": "double",
    "received_at": "timestamp",
}


def candle_table(buckets: Buckets) -> Table:
    """Return the Bronze table for a candle interval. Each interval has its own table."""
    if buckets.is_daily:
        return BRONZE_DAILY_CANDLES
    if buckets == MINUTES:
        return BRONZE_INTRADAY_CANDLES
    name = f"{BRONZE_INTRADAY_CANDLES.name}_{buckets.seconds}s"
    return dataclasses.replace(BRONZE_INTRADAY_CANDLES, name=name)


class CandleJob(MicroBatchJob):
    """Upserts candles into Bronze, appends each candle update to CSV files, or does both."""

    def __init__(
        self,
        lake: Lake,
        name: str,
        buckets: Buckets = MINUTES,
        to_table: bool = True,
        to_csv: bool = False,
    ) -> None:
        if not (to_table or to_csv):
            raise ConfigurationError(
                "A candle stream needs a sink: the table, CSV files or both."
            )
        super().__init__(lake, name)
        self.buckets = buckets
        self.table = candle_table(buckets)
        self.to_table, self.to_csv = to_table, to_csv
        csv_columns = {
            name: self.table.columns[name]
            for name in (*self.table.key, *OHLCV, "adj_close")
        }
        self.csv = BatchLog(lake.spark, f"{self.folder}/csv", csv_columns, as_csv=True)

    @property
    def store(self) -> Lake:
        """The lake that stores the running candles: in Bronze, or next to the checkpoint if CSV-only."""
        lake = self.lake
        if self.to_table:
            return lake
        return Lake(lake.spark, self.folder, lake.batch_id, lake.run_time, lake.grain)

    def start(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the stream. Raise if another checkpoint owns the table, to avoid double-counting trades."""
        spark = self.lake.spark
        owners_dir = f"{self.store.home(self.table)}/_FED_BY"
        ownership_marker = f"{self.checkpoint}/_FEEDS_{self.table}"
        owners = filesystem.list_names(spark, owners_dir)
        if owners and not (
            owners == [self.name] and filesystem.exists(spark, ownership_marker)
        ):
            raise ConfigurationError(
                f"{self.table} is fed from the checkpoint of {owners[0]!r}."
            )
        filesystem.create_marker(spark, ownership_marker)
        filesystem.create_marker(spark, f"{owners_dir}/{self.name}")
        return super().start(source, every)

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        self.merge(candles.decode_trades(batch_df), batch_no)

    def merge(self, trades: DataFrame, batch_no: int) -> None:
        """Merge trades into the stored candles. Candles tagged with this batch already include them."""
        table = self.table
        store = self.store
        key_columns = list(self.table.key)
        batch_tag = f"{self.name}/{batch_no}"
        has_batch_tag = F.col("micro_batch") == batch_tag
        with cached(
            candles.build_event_time_candles(trades, self.buckets)
        ) as partial_df:
            partitions = store.partitions_of(table, partial_df)
            if not partitions:
                return
            stored_df = store.read_or_empty(table, partitions, lineage=True)
            keys_df = partial_df.select(*key_columns)
            combined_df = stored_df.join(keys_df, key_columns, "left_semi").unionByName(
                partial_df, True
            )
            merged_df = candles.with_display_columns(
                candles.merge_candles(combined_df, key_columns, whole=has_batch_tag)
            )
            updates_df = store.stamp(
                table, merged_df.withColumn("micro_batch", F.lit(batch_tag)), TRADE_FEED
            )
            unchanged_df = stored_df.join(keys_df, key_columns, "left_anti")
            store.replace_partitions(table, unchanged_df.unionByName(updates_df))
        self.deliver(
            lambda: store.read(table, partitions).filter(has_batch_tag), batch_no
        )

    def deliver(self, read_changed: Callable[[], DataFrame], batch_no: int) -> None:
        """Send the candles changed by this batch downstream."""
        if self.to_csv:
            self.csv.write(read_changed(), batch_no)

    def stored_candles(self) -> DataFrame:
        """Return all stored candles, including open ones."""
        return self.store.read_or_empty(self.table)


class OnTimeCandleJob(CandleJob):
    """Quarantines late trades, so a candle is final once the allowed lateness has passed.

    An unbounded feed then rewrites only its latest partitions. Lateness is measured from each
    frame's receipt time rather than a watermark, so it does not depend on batch boundaries.
    """

    def __init__(
        self,
        lake: Lake,
        name: str,
        buckets: Buckets = MINUTES,
        lateness_seconds: int = ALLOWED_LATENESS_SECONDS,
    ) -> None:
        super().__init__(lake, name, buckets)
        self.lateness_seconds = lateness_seconds
        self.late_trades = BatchLog(
            lake.spark, f"{self.folder}/late_trades", _TRADE_COLUMNS
        )

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        is_late = candles.delay_seconds() > self.lateness_seconds
        with cached(candles.decode_trades(batch_df)) as trades:
            run_concurrently(
                self.lake.spark,
                lambda: self.late_trades.write(trades.filter(is_late), batch_no),
                lambda: self.merge(trades.filter(~is_late), batch_no),
            )


class LiveGoldJob(CandleJob):
    """Upserts running daily candles as daily bars and propagates the changes to Gold."""

    def __init__(self, lake: Lake, name: str = "live_gold") -> None:
        super().__init__(lake, name, DAYS)

    def deliver(self, read_changed: Callable[[], DataFrame], batch_no: int) -> None:
        bars = read_changed().withColumns(
            {
                "seq": F.col("last_trade.seq"),
                "position": F.col("last_trade.position"),
                "file_name": F.lit(None).cast("string"),
                "volume": whole_part(F.col("volume")),
            }
        )
        refresh_downstream(self.lake, bronze.upsert_bars(self.lake, bars, TRADE_FEED))

    def shutdown(self) -> None:
        """Ensure that the Silver and Gold tables exist even if the feed contained no trades."""
        bronze.deduplicate_bars(self.lake)
        refresh_downstream(self.lake)
