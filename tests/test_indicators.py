import pytest

from tapelake.operators import indicators, summaries
from tests.builders import make_closes_df, day, table, values


def collect_series(df, symbol: str, column: str) -> list:
    return [
        value
        for ticker, _, value in values(df, "symbol", "date", column)
        if ticker == symbol
    ]


def test_returns_are_null_when_either_close_is_null_or_previous_close_is_zero(spark):
    df = indicators.with_return_volatility(
        make_closes_df(A=[10, 11, None, 10, 0, 5, 10])
    )
    assert collect_series(df, "A", "daily_return_pct") == [
        None,
        10.0,
        None,
        None,
        -100.0,
        None,
        100.0,
    ]
    volatility = collect_series(df, "A", "volatility_5d")
    assert volatility[:4] == [None] * 4
    assert volatility[4:] == pytest.approx([77.7817, 77.7817, 141.4214], abs=1e-4)


def test_performance_requires_full_window(spark):
    df = indicators.with_performance(make_closes_df(A=[100, 0, 1, 1, 1, 125, 1]))
    assert collect_series(df, "A", "perf_5d") == [None] * 5 + [25.0, None]


def test_rsi_starts_on_the_fifteenth_session(spark):
    df = indicators.with_rsi(
        make_closes_df(
            UP=range(20),
            DOWN=range(20, 0, -1),
            FLAT=[3] * 20,
            MIXED=[10, 13, 12] + [12] * 17,
        )
    )
    assert (
        collect_series(df, "UP", "rsi")
        == collect_series(df, "FLAT", "rsi")
        == [None] * 14 + [100.0] * 6
    )
    assert collect_series(df, "DOWN", "rsi")[14] == 0.0
    assert collect_series(df, "MIXED", "rsi")[14:17] == [75.0, 0.0, 100.0]
    assert collect_series(df, "MIXED", "change_5d") == [None] * 19 + [25.0]


def test_up_down_days_allow_partial_window(spark):
    df = indicators.with_up_down_days(make_closes_df(A=[1, 2, 3, 3, 2, 1, 0, -1]))
    assert collect_series(df, "A", "net_1d") == [None, 1, 1, 0, -1, -1, -1, -1]
    assert collect_series(df, "A", "net_5d") == [None, 1, 2, 2, 1, 0, -2, -4]


def test_missing_next_open_is_labeled_zero_or_dropped(spark):
    opens_df = make_closes_df(A=[1, 2, 2, None, 3]).withColumnRenamed("close", "open")
    assert collect_series(indicators.with_next_open_label(opens_df), "A", "label") == [
        1,
        0,
        0,
        0,
        0,
    ]
    labeled_df = indicators.with_next_open_label(opens_df, drop_unlabeled=True)
    assert collect_series(labeled_df, "A", "label") == [1, 0]


def test_period_change_is_zero_for_zero_first_close_and_null_for_null_first_close(
    spark,
):
    summary_df = summaries.period_summary(
        make_closes_df(A=[0, None], B=[None, 2], C=[4, 1, 5])
    )
    assert values(summary_df) == [
        ("A", None, 0.0, 2),
        ("B", 2.0, None, 2),
        ("C", 5.0, 25.0, 3),
    ]


def test_monthly_resample_keeps_empty_months_only_within_a_year(spark):
    bars = [
        ("2024-09-02", 1.0),
        ("2024-11-01", 2.0),
        ("2024-11-04", None),
        ("2025-02-03", 3.0),
    ]
    sessions_df = table(
        "symbol string, date date, close double, volume double",
        [("A", day(date), close, 5.0) for date, close in bars],
    )
    assert values(
        summaries.monthly_resample(sessions_df), "month_end", "close", "volume"
    ) == [
        (day("2024-09-30"), 1.0, 5.0),
        (day("2024-10-31"), None, 0.0),
        (day("2024-11-30"), 2.0, 10.0),
        (day("2025-02-28"), 3.0, 5.0),
    ]


def test_trailing_trend_ending_on_leap_day_starts_on_february_28(spark):
    bars = [("2023-02-27", 1.0), ("2023-02-28", 9.0), ("2024-02-29", 5.0)]
    rows = [("A", day(date), close) for date, close in bars]
    sessions_df = table("symbol string, date date, close double", rows)
    assert values(summaries.trailing_trend(sessions_df)) == [
        ("A", day("2023-02-28"), day("2024-02-29"), 9.0, 5.0, 2, False)
    ]
