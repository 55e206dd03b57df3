"""Queries that replay a recorded feed through streaming jobs in batches and return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.operators.candles import DAYS, Buckets, with_late_counts
from tapelake.operators.prices import OHLCV, SESSION_KEY
from tapelake.operators.ranking import last_per_key, union_all
from tapelake.plans import bronze
from tapelake.queries import derived
from tapelake.queries.scratch import create_scratch_run
from tapelake.session import run_concurrently
from tapelake.sources.landing import Inputs
from tapelake.sources.tables import (
    BRONZE_ARRIVAL_CANDLES,
    BRONZE_PRICES,
    GOLD_KPIS,
    GOLD_NEWS_KPIS,
)
from tapelake.streaming.arrival import ArrivalLogJob, ArrivalTableJob, RunningCandleJob
from tapelake.streaming.candles import CandleJob, LiveGoldJob, OnTimeCandleJob
from tapelake.streaming.news import NewsKpiJob
from tapelake.streaming.replay import replay
from tapelake.streaming.trades import ClosedCandleJob, TradeJob


def trades_decode(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Decode the feed's JSON frames into trades. Malformed frames do not fail the stream."""
    lake, landing = create_scratch_run(spark, inputs)
    job = TradeJob(lake)
    replay(landing.read("trade_messages"), job)
    return job.result().drop("received_at")


def minute_candles_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return Bronze minute candles aggregated by event time, including all late trades."""
    lake, landing = create_scratch_run(spark, inputs)
    job = CandleJob(lake, "minute_candles")
    replay(landing.read("trade_messages"), job)
    return job.stored_candles().select(
        "symbol", "bucket_start", "local_time", *OHLCV, "adj_close"
    )


def daily_candles_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return Bronze daily candles in New York time, including the day in progress."""
    lake, landing = create_scratch_run(spark, inputs)
    job = CandleJob(lake, "daily_candles", DAYS)
    replay(landing.read("trade_messages"), job)
    return job.stored_candles().select(*SESSION_KEY, *OHLCV, "adj_close")


def candle_fanout_stream(
    spark: SparkSession, inputs: Inputs, mode: str = "minute", seconds: int = 300
) -> DataFrame:
    """Return one stream's candles from both of its sinks: the Bronze table and CSV files."""
    lake, landing = create_scratch_run(spark, inputs)
    job = CandleJob(lake, "fanout", Buckets.of_mode(mode, seconds), to_csv=True)
    replay(landing.read("trade_messages"), job)
    candles_by_sink = {
        "table": job.stored_candles(),
        "csv": last_per_key(job.csv.read(), job.table.key, ["batch_no"]),
    }
    return union_all(
        df.select(F.lit(sink).alias("sink"), *job.table.key, *OHLCV)
        for sink, df in candles_by_sink.items()
    )


def on_time_candles_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return minute candles of trades received within 15 minutes, with late-trade counts."""
    lake, landing = create_scratch_run(spark, inputs)
    job = OnTimeCandleJob(lake, "on_time_candles")
    replay(landing.read("trade_messages"), job, order=F.unix_micros("received_at"))
    candles = with_late_counts(
        job.stored_candles(), job.late_trades.read(), job.buckets
    )
    return candles.select("symbol", "bucket_start", *OHLCV, "trade_count", "late_count")


def closed_candles_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return minute candles finalized by the watermark, with rejected-trade counts."""
    lake, landing = create_scratch_run(spark, inputs)
    job = ClosedCandleJob(lake)
    replay(landing.read("trade_messages"), job, order=F.unix_micros("received_at"))
    candles = with_late_counts(
        job.candles(), job.rejected_trades(), Buckets(job.seconds)
    )
    return candles.withColumnRenamed("late_count", "rejected_count")


def arrival_order_candles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return arrival-order minute candles, flushing each symbol's open candle at shutdown."""
    lake, landing = create_scratch_run(spark, inputs)
    job = ArrivalLogJob(lake, "arrival_candles")
    replay(landing.read("trade_messages"), job)
    return job.log.read().drop("batch_no")


def first_candles_stream(
    spark: SparkSession, inputs: Inputs, limit: int = 10
) -> DataFrame:
    """Return each symbol's first `limit` candles in arrival order, ignoring its later frames."""
    lake, landing = create_scratch_run(spark, inputs)
    job = ArrivalLogJob(lake, "first_candles", limit=limit)
    replay(landing.read("trade_messages"), job)
    return job.log.read().drop("is_partial", "batch_no")


def arrival_order_candle_table(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the Bronze table of arrival-order candles, keeping the latest per local minute."""
    lake, landing = create_scratch_run(spark, inputs)
    replay(landing.read("trade_messages"), ArrivalTableJob(lake, "arrival_table"))
    return lake.read_or_empty(BRONZE_ARRIVAL_CANDLES)


def running_day_candles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the CSV log of each symbol's running daily candle after every trade."""
    lake, landing = create_scratch_run(spark, inputs)
    job = RunningCandleJob(lake, "running_day")
    replay(landing.read("trade_messages"), job)
    return job.log.read().drop("batch_no")


def news_kpis_stream(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return daily news KPIs, updated incrementally as headlines arrive."""
    lake, landing = create_scratch_run(spark, inputs)
    replay(landing.read("headlines"), NewsKpiJob(lake))
    return lake.read_or_empty(GOLD_NEWS_KPIS)


def live_gold_refresh(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return Gold KPIs over stored history and live daily candles. `is_live` flags live rows."""
    lake, landing = create_scratch_run(spark, inputs)
    run_concurrently(
        spark,
        lambda: lake.replace(BRONZE_PRICES, derived.vendor_bars(landing), bronze.FILES),
        lambda: bronze.load_news_archive(lake, landing.read("headlines")),
    )
    job = LiveGoldJob(lake.new_run())
    replay(landing.read("trade_messages"), job)
    live_sessions = job.stored_candles().select(
        *SESSION_KEY, F.lit(True).alias("is_live")
    )
    gold_kpis = lake.read(GOLD_KPIS).drop("volume")
    return gold_kpis.join(live_sessions, list(SESSION_KEY), "left").fillna(
        {"is_live": False}
    )
