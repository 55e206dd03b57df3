"""Test streaming jobs against a Python reference on synthetic trades, with restarts and replays."""

import random
from datetime import timedelta
from itertools import groupby
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import StreamingQueryException

from tapelake.errors import ConfigurationError
from tapelake.operators import candles
from tapelake.operators.candles import DAYS, Buckets
from tapelake.operators.prices import OHLCV
from tapelake.sources.landing import Landing
from tapelake.sources.tables import (
    BRONZE_ARRIVAL_CANDLES,
    BRONZE_DAILY_CANDLES,
    BRONZE_INTRADAY_CANDLES,
    GOLD_KPIS,
    GOLD_NEWS_KPIS,
)
from tapelake.streaming.arrival import ArrivalLogJob, ArrivalTableJob, RunningCandleJob
from tapelake.streaming.candles import (
    CandleJob,
    LiveGoldJob,
    OnTimeCandleJob,
    candle_table,
)
from tapelake.streaming.news import NewsKpiJob
from tapelake.streaming.replay import replay
from tapelake.streaming.trades import ClosedCandleJob, TradeJob
from tests.builders import (
    day,
    make_trade_frame,
    make_headlines_df,
    parse_utc_timestamp,
    make_landing_df,
    load_bronze,
    values,
    make_vendor_row,
)
from tests.faults import crash_while_publishing, rewritten_partitions


def minute_of(at: str):
    return parse_utc_timestamp(at).replace(second=0)


def to_market_date(at: str):
    return parse_utc_timestamp(at).astimezone(ZoneInfo("America/New_York")).date()


@pytest.fixture(scope="module")
def feed() -> list[tuple]:
    """Return (symbol, trades) frames spanning New York midnight, with some trades a minute late."""
    rng, frames = random.Random(5), []
    for step in range(90):
        now = parse_utc_timestamp("2025-11-03 04:58") + timedelta(seconds=2 * step)
        times = [
            now - timedelta(minutes=rng.random() < 0.06) for _ in range(step % 3 + 1)
        ]
        trades = [
            (f"{ts:%F %T}", rng.randint(1, 99), rng.randint(1, 9)) for ts in times
        ]
        frames.append(
            ("EARLY" if step == 0 else rng.choice(["HOT", "HOT", "COLD"]), trades)
        )
    return frames


def feed_to_rows(feed: list[tuple]) -> list[tuple]:
    return [
        make_trade_frame(symbol.lower(), "2025-11-03 05:01", *trades)
        for symbol, trades in feed
    ]


def group_trades_by_symbol(feed: list[tuple]) -> dict[str, list[tuple]]:
    symbols = sorted({symbol for symbol, _ in feed})
    return {
        s: [trade for symbol, trades in feed if symbol == s for trade in trades]
        for s in symbols
    }


def compute_ohlcv(trades: list[tuple]) -> tuple:
    prices = [price for _, price, _ in trades]
    return (
        prices[0],
        max(prices),
        min(prices),
        prices[-1],
        sum(size for *_, size in trades),
    )


def group_consecutive_trades(trades: list[tuple], bucket_fn) -> list[tuple]:
    groups = groupby(trades, lambda trade: bucket_fn(trade[0]))
    return [(bucket, list(group)) for bucket, group in groups]


def inject_batch_failure(job, failing_batch_no: int) -> None:
    """Fail the first attempt at the given batch, after its writes but before its commit."""
    original_process = job.process
    pending_failures = {failing_batch_no}

    def process_and_fail_once(batch_df, batch_no):
        original_process(batch_df, batch_no)
        if batch_no in pending_failures:
            pending_failures.clear()
            raise RuntimeError("the application died before the batch was committed")

    job.process = process_and_fail_once


def run_batches_with_replay(job, rows: list[tuple], landing_dir: Path) -> None:
    """Run three micro-batches, stopping the job after each. The second fails and is replayed."""
    input_df = make_landing_df(job.input_name, rows)
    inject_batch_failure(job, 1)
    landing = Landing(input_df.sparkSession, str(landing_dir))
    for batch_no in range(3):
        batch_df = input_df.filter(
            f"floor((seq / 10 - 1) * 3 / {len(rows)}) = {batch_no}"
        )
        batch_df.write.parquet(
            str(landing_dir / f"{job.input_name}.parquet"), mode="append"
        )
        if batch_no == 1:
            with pytest.raises(StreamingQueryException, match="application died"):
                job.run(landing.stream(job.input_name))
        job.run(landing.stream(job.input_name))


def test_event_time_candles_count_trades_exactly_once_in_both_sinks(
    lake, feed, tmp_path
):
    job = CandleJob(lake, "candles", to_csv=True)
    run_batches_with_replay(job, feed_to_rows(feed), tmp_path)
    expected = [
        (symbol, minute, *compute_ohlcv(group))
        for symbol, trades in group_trades_by_symbol(feed).items()
        for minute, group in group_consecutive_trades(
            sorted(trades, key=lambda trade: trade[0]), minute_of
        )
    ]
    stored_df = lake.read(BRONZE_INTRADAY_CANDLES, lineage=True)
    assert values(stored_df, "symbol", "bucket_start", *OHLCV) == expected
    assert set(values(stored_df, "batch_id", "source_file")) == {
        ("first", "trade_feed")
    }
    csv_rows = values(job.csv.read(), "symbol", "bucket_start", "batch_no", *OHLCV)
    assert len({row[:3] for row in csv_rows}) == len(csv_rows)
    assert list({row[:2]: row[:2] + row[3:] for row in csv_rows}.values()) == expected


def test_replay_resumes_after_failure_and_is_idempotent(lake, feed):
    frames_df = make_landing_df("trade_messages", feed_to_rows(feed))
    job = CandleJob(lake, "backfill", DAYS)
    inject_batch_failure(job, 0)
    with pytest.raises(StreamingQueryException, match="application died"):
        replay(frames_df, job, batches=2)
    for _ in range(2):
        replay(frames_df, job, batches=2)
        trade_count = sum(values(job.stored_candles(), "trade_count"))
        assert trade_count == sum(len(trades) for _, trades in feed)


def test_crash_during_candle_publish_preserves_earlier_trades(lake, feed):
    frames_df = make_landing_df("trade_messages", feed_to_rows(feed))
    job = CandleJob(lake, "candles")
    with crash_while_publishing(2), pytest.raises(
        StreamingQueryException, match="died"
    ):
        replay(frames_df, job, batches=2)
    replay(frames_df, job, batches=2)
    expected_df = candles.build_event_time_candles(candles.decode_trades(frames_df))
    assert values(job.stored_candles(), *expected_df.columns) == values(expected_df)


def test_candle_table_rejects_writes_from_second_stream(lake):
    frames_df = make_landing_df(
        "trade_messages", [make_trade_frame("A", "2026-01-02", ("2026-01-02", 1, 7))]
    )
    replay(frames_df, CandleJob(lake, "first"))
    new_checkpoint_job = CandleJob(lake, "first")
    new_checkpoint_job.checkpoint += "-new"
    for other_job in (
        CandleJob(lake, "second"),
        OnTimeCandleJob(lake, "on_time"),
        new_checkpoint_job,
    ):
        with pytest.raises(ConfigurationError, match="'first'"):
            replay(frames_df, other_job)
    assert values(lake.read(BRONZE_INTRADAY_CANDLES), "volume") == [7]


def test_batches_respect_byte_limit_and_rewrite_only_affected_partitions(
    spark, lake, tmp_path
):
    times = [f"2026-01-02 1{hour}:00" for hour in range(4)]
    rows = [make_trade_frame("A", ts, (ts, 1, 1)) for ts in times]
    job = CandleJob(lake, "replayed", to_table=False, to_csv=True)
    replay(make_landing_df("trade_messages", rows), job, batches=1, batch_bytes=1)
    assert values(job.csv.read(), "batch_no") == [0, 1, 2, 3]

    def ingest_frames(frames: list[tuple]) -> None:
        landing_path = f"{tmp_path}/trade_messages.parquet"
        make_landing_df("trade_messages", frames).write.parquet(landing_path, "append")
        CandleJob(lake, "live").run(
            Landing(spark, str(tmp_path)).stream("trade_messages")
        )

    ingest_frames(rows)
    with rewritten_partitions(lake, BRONZE_INTRADAY_CANDLES) as rewritten:
        ingest_frames(rows[-1:])
    assert rewritten == {"2026-01-02T13"}


def test_arrival_candles_keep_state_across_batches_and_restarts(lake, feed, tmp_path):
    job = ArrivalLogJob(lake, "arrival")
    run_batches_with_replay(job, feed_to_rows(feed), tmp_path)
    groups = {
        symbol: group_consecutive_trades(trades, minute_of)
        for symbol, trades in group_trades_by_symbol(feed).items()
    }
    assert values(job.log.read().drop("batch_no")) == [
        (
            symbol,
            candle_no,
            minute,
            *compute_ohlcv(group),
            candle_no == len(groups[symbol]),
        )
        for symbol in groups
        for candle_no, (minute, group) in enumerate(groups[symbol], 1)
    ]


def test_arrival_table_keeps_latest_candle_per_local_minute(lake, tmp_path):
    times = ["05:30:01", "05:31:00", "05:31:30", "06:30:02", "06:30:03", "06:32:00"]
    rows = [
        make_trade_frame("A", "2025-11-02", (f"2025-11-02 {ts}", n, 1))
        for n, ts in enumerate(times)
    ]
    run_batches_with_replay(ArrivalTableJob(lake, "table"), rows, tmp_path)
    assert values(
        lake.read(BRONZE_ARRIVAL_CANDLES), "local_time", "open", "close", "volume"
    ) == [
        ("2025-11-02 01:30:00", 3, 4, 2),
        ("2025-11-02 01:31:00", 1, 2, 2),
        ("2025-11-02 01:32:00", 5, 5, 1),
    ]


def test_running_log_has_one_row_per_trade_and_one_at_shutdown(lake, feed, tmp_path):
    job = RunningCandleJob(lake, "running")
    run_batches_with_replay(job, feed_to_rows(feed), tmp_path)
    expected = []
    for symbol, trades in group_trades_by_symbol(feed).items():
        snapshots, open_trades = [], []
        for trade in trades:
            date_changed = open_trades and to_market_date(trade[0]) != to_market_date(
                open_trades[0][0]
            )
            snapshot = open_trades if date_changed else [*open_trades, trade]
            open_trades = [trade] if date_changed else snapshot
            snapshots.append(snapshot)
        for row_no, snapshot in enumerate([*snapshots, open_trades], 1):
            expected.append(
                (
                    symbol,
                    row_no,
                    to_market_date(snapshot[0][0]),
                    *compute_ohlcv(snapshot),
                )
            )
    assert values(job.log.read().drop("batch_no")) == expected


def test_per_symbol_candle_limit_applies_at_frame_boundary(lake):
    def make_minute_frame(symbol: str, *minutes: int) -> tuple:
        return make_trade_frame(
            symbol, "2026-01-02", *((f"2026-01-02 15:0{n}", n, 1) for n in minutes)
        )

    rows = [
        make_minute_frame("A", 1, 2),
        make_minute_frame("B", 1, 2),
        make_minute_frame("A", 3, 4, 5),
        make_minute_frame("A", 6),
    ]
    job = ArrivalLogJob(lake, "first", limit=2)
    replay(
        make_landing_df("trade_messages", [*rows, *[make_minute_frame("A", 7, 8)] * 4]),
        job,
        batches=2,
    )
    assert values(job.log.read(), "symbol", "close") == [
        ("A", 1),
        ("A", 2),
        ("A", 3),
        ("A", 4),
        ("B", 1),
        ("B", 2),
    ]


def test_long_running_job_stops_when_all_symbols_reach_candle_limit(
    spark, lake, feed, tmp_path
):
    make_landing_df("trade_messages", feed_to_rows(feed)).write.parquet(
        str(tmp_path / "trade_messages.parquet")
    )
    job = ArrivalLogJob(lake, "bounded", limit=1, symbols=["hot", "cold"])
    job.run(Landing(spark, str(tmp_path)).stream("trade_messages"), every="1 second")
    assert values(job.log.read().filter("candle_no = 1"), "symbol") == ["COLD", "HOT"]


def test_late_trades_are_quarantined_exactly_once(lake, tmp_path):
    rows = [
        make_trade_frame(
            "A",
            "2026-01-02 15:15:00",
            ("2026-01-02 15:00", 1, 1),
            ("2036-01-02 15:00", 5, 1),
        ),
        make_trade_frame("A", "2026-01-02 15:15:00.001", ("2026-01-02 15:00", 2, 1)),
        make_trade_frame(
            "A",
            "2026-01-02 15:15:30",
            ("2026-01-02", 3, 1),
            ("2026-01-02 15:00:40", 4, 1),
        ),
    ]
    job = OnTimeCandleJob(lake, "on_time")
    run_batches_with_replay(job, rows, tmp_path)
    candles_df = candles.with_late_counts(
        job.stored_candles(), job.late_trades.read(), job.buckets
    )
    actual = values(
        candles_df, "bucket_start", "open", "close", "trade_count", "late_count"
    )
    assert [row[1:] for row in actual] == [
        (None, None, 0, 1),
        (1, 4, 2, 1),
        (5, 5, 1, 0),
    ]


def test_future_dated_trade_does_not_close_candles_early(spark, lake, tmp_path):
    rows = [
        make_trade_frame(
            "A",
            "2026-01-02 15:00:10",
            ("2026-01-02 15:00", 1, 1),
            ("2036-01-02 15:00", 9, 1),
        ),
        make_trade_frame("A", "2026-01-02 15:05", ("2026-01-02 15:05", 7, 1)),
        make_trade_frame("A", "2026-01-02 15:14", ("2026-01-02 15:00:30", 2, 1)),
        make_trade_frame(
            "A",
            "2026-01-02 15:17",
            ("2026-01-02 15:17", 3, 1),
            ("2026-01-02 15:01", 4, 1),
        ),
    ]
    live_job = ClosedCandleJob(lake, "live")
    replay_job = ClosedCandleJob(lake, "recorded")
    frames_df = make_landing_df("trade_messages", rows)
    for seq in values(frames_df, "seq"):
        frames_df.filter(f"seq = {seq}").write.parquet(
            f"{tmp_path}/trade_messages.parquet", "append"
        )
        live_job.run(Landing(spark, str(tmp_path)).stream("trade_messages"))
    assert values(live_job.candles()) == [
        ("A", parse_utc_timestamp("2026-01-02 15:00"), 1, 2, 1, 2, 2, 2)
    ]

    replay(frames_df, replay_job, batches=4)
    assert values(replay_job.candles(), "close", "trade_count") == [
        (2, 2),
        (3, 1),
        (7, 1),
    ]
    assert values(replay_job.rejected_trades(), "price", "outcome") == [
        (4, "late"),
        (9, "ahead"),
    ]


def test_live_candles_upsert_stored_bars_despite_batch_failure(lake, tmp_path):
    history = [
        make_vendor_row("A", "2026-05-29", 10),
        make_vendor_row("A", "2026-06-01", 99),
    ]
    load_bronze(lake, history, make_headlines_df(("2026-06-02", "Merger")))
    trades = [
        ("A", "06-01 15:00", 11),
        ("A", "06-02 15:00", 30),
        ("A", "06-01 19:00", 20),
    ]
    rows = [
        make_trade_frame(symbol, "2026-06-02", (f"2026-{ts}", price, 0.5))
        for symbol, ts, price in trades
    ]
    run_batches_with_replay(LiveGoldJob(lake), rows, tmp_path)
    assert values(
        lake.read(GOLD_KPIS), "open", "volume", "daily_return_pct", "news_count"
    ) == [(10, 100, None, 0), (11, 1, 100, 0), (30, 0, 50, 1)]


def test_titles_are_deduplicated_regardless_of_lateness(lake, tmp_path):
    titles = [("2026-01-02", "Stock"), ("2026-03-02", "Rain"), ("2026-01-02", "Sun")]
    titles += [(None, "Undated"), ("2026-01-02", " Stock "), ("2026-03-02", "")]
    rows = [("news", *title, "porch") for title in titles]
    run_batches_with_replay(NewsKpiJob(lake), rows, tmp_path)
    assert values(lake.read(GOLD_NEWS_KPIS)) == [
        (day("2026-01-02"), 2, 4.0, 0.5),
        (day("2026-03-02"), 1, 4.0, 0.0),
    ]


def test_daily_candle_spans_25_hours_when_dst_ends(spark):
    times = [
        "2025-11-02 03:59:59",
        "2025-11-02 04:00",
        "2025-11-03 04:59:59",
        "2025-11-03 05:00",
    ]
    frames_df = make_landing_df(
        "trade_messages",
        [make_trade_frame("A", times[-1], *((ts, 1, 1) for ts in times))],
    )
    daily_df = candles.build_event_time_candles(candles.decode_trades(frames_df), DAYS)
    assert [
        (date.day, volume) for date, volume in values(daily_df, "date", "volume")
    ] == [(1, 1), (2, 2), (3, 1)]


def test_configuration_selects_sinks_and_tables(lake):
    with pytest.raises(ConfigurationError, match="needs a sink"):
        CandleJob(lake, "nowhere", to_table=False)
    for mode in ("day", "daily", "1d", " D "):
        assert candle_table(Buckets.of_mode(mode)) is BRONZE_DAILY_CANDLES
    assert candle_table(Buckets.of_mode("anything")) is BRONZE_INTRADAY_CANDLES

    job = CandleJob(lake, "csv_only", to_table=False, to_csv=True)
    replay(
        make_landing_df(
            "trade_messages",
            [make_trade_frame("A", "2026-01-02", ("2026-01-02", 1, None))],
        ),
        job,
    )
    assert values(job.csv.read(), "close", "volume") == [(1, 0)]
    assert not lake.exists(BRONZE_INTRADAY_CANDLES)


@pytest.mark.parametrize(
    "payloads", [[], ['{"type": "ping"}', '{"type": "trade", "da', None]]
)
def test_feed_without_trades_produces_empty_results(lake, payloads):
    frames_df = make_landing_df(
        "trade_messages",
        [("A", parse_utc_timestamp("2026-01-02"), payload) for payload in payloads],
    )
    trade_job = TradeJob(lake)
    candle_job = CandleJob(lake, "table")
    log_job = RunningCandleJob(lake, "log")
    for job in (trade_job, candle_job, log_job):
        replay(frames_df, job, batches=1)
    for result_df in (
        trade_job.result(),
        candle_job.stored_candles(),
        log_job.log.read(),
    ):
        assert result_df.isEmpty()
