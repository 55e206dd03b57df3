import random
from datetime import timedelta

import pytest

from tapelake.operators import splits
from tapelake.plans import market
from tapelake.sources.landing import Landing
from tests.builders import make_closes_df, day, make_landing_df, table, values


def make_split_events_df(*rows):
    parsed_rows = [(symbol, ratio, day(ex_date)) for symbol, ratio, ex_date in rows]
    return table("symbol string, ratio double, ex_date date", parsed_rows)


def test_announcements_are_deduplicated_to_latest_per_ratio(spark):
    announcements_df = make_landing_df(
        "stock_splits",
        [
            ("A", "2020-01-02", 2.0, 1.0),
            ("A", "2024-06-01", 4.0, 2.0),
            ("A", "2024-06-20 00:00:00", 2.0, 1.0),
            ("A", "2024-07-01", 3.0, 3.0),
            ("A", "2024-07-01", 3.0, 0.0),
            ("A", "2024-07-01", float("nan"), 1.0),
            ("A", "TBA", 5.0, 1.0),
            (None, "2024-07-01", 5.0, 1.0),
        ],
    )
    aliases_df = make_landing_df(
        "securities", [("B", None, "A"), ("B", None, "A"), ("C", None, "B")]
    )
    latest_ex_date = day("2024-06-20")
    assert values(splits.split_events(announcements_df, aliases_df)) == [
        ("A", 2.0, latest_ex_date),
        ("B", 2.0, latest_ex_date),
    ]
    separate_events_df = splits.split_events(
        announcements_df, aliases_df, max_gap_days=90
    ).filter("symbol = 'A'")
    assert values(separate_events_df, "ex_date") == [day("2020-01-02"), latest_ex_date]


def test_split_effective_date_aligns_with_price_drop(spark):
    sessions_df = make_closes_df(
        "2024-01-01",
        ONTIME=[400, 100, 102],
        LATE=[400, 400, None, 107],
        NOJUMP=[400, 400, 109],
        UNPRICED=[400, None, 100],
        ZERO=[400, 400, 0],
        ENDED=[400],
    )
    symbols = ["ONTIME", "LATE", "NOJUMP", "UNPRICED", "ZERO", "ENDED", "NOBARS"]
    events_df = splits.with_effective_dates(
        sessions_df, make_split_events_df(*((s, 4.0, "2024-01-02") for s in symbols))
    )
    assert {row.symbol: row.effective_date.day for row in events_df.collect()} == {
        "ONTIME": 2,
        "LATE": 4,
        "NOJUMP": 2,
        "UNPRICED": 3,
        "ZERO": 2,
        "ENDED": 2,
        "NOBARS": 2,
    }


def test_adjustment_factor_is_product_of_later_split_ratios(spark):
    sessions_df = make_closes_df("2024-01-01", A=[1135.1, 571.5, 2235.55, 109.03])
    adjusted_df = splits.adjust_for_splits(
        sessions_df,
        make_split_events_df(("A", 2.0, "2024-01-01"), ("A", 20.0, "2024-01-04")),
    )
    _, factors, prices = zip(*values(adjusted_df, "date", "factor", "close"))
    assert factors == (40.0, 20.0, 20.0, 1.0)
    assert prices == pytest.approx((28.3775, 28.575, 111.7775, 109.03))


def test_split_adjustment_matches_reference_implementation_on_random_histories(spark):
    rng, start = random.Random(3), day("2024-01-01")
    bars, announcements, expected = [], [], {}
    for symbol in map(str, range(150)):
        dates = sorted(start + timedelta(offset) for offset in rng.sample(range(12), 7))
        history = {date: rng.choice([None, 0.0, 1.0, 2.0, 4.0, 8.0]) for date in dates}
        bars += [(symbol, date, close, 64) for date, close in history.items()]
        expected |= {(symbol, date): 1.0 for date in dates}
        for ratio in rng.sample([0.5, 2.0, 4.0], rng.randrange(4)):
            effective_date = start + timedelta(rng.randrange(-2, 14))
            announcements.append((symbol, ratio, str(effective_date)))
            candidate_dates = [
                date
                for date in dates
                if date >= effective_date and history[date] is not None
            ]
            if candidate_dates:
                prices = [history[date] for date in candidate_dates[:2]]
                matches_ratio = (
                    len(prices) == 2 and all(prices) and prices[0] / prices[1] == ratio
                )
                effective_date = (
                    candidate_dates[1] if matches_ratio else candidate_dates[0]
                )
            for date in dates:
                expected[symbol, date] *= ratio if date < effective_date else 1
    sessions_df = table("symbol string, date date, close double, volume bigint", bars)
    adjusted_rows = splits.adjust_for_splits(
        sessions_df, make_split_events_df(*announcements)
    ).collect()
    assert {(row.symbol, row.date): row.factor for row in adjusted_rows} == expected
    turnover = {
        (r.symbol, r.date): r.close and r.close * r.volume for r in adjusted_rows
    }
    assert turnover == {
        (symbol, date): close and close * 64 for symbol, date, close, _ in bars
    }


def test_split_adjustment_over_date_range_matches_full_history(spark, tmp_path):
    rng = random.Random(3)
    first_date = day("2026-01-01")
    bars, announcements = [], []
    for symbol in map(str, range(300)):
        for offset in rng.sample(range(20), rng.randint(1, 8)):
            close = rng.choice([None, 1.0, 2.0, 4.0])
            bars.append(
                (symbol, first_date + timedelta(offset), 1.0, 1.0, 1.0, close, 1)
            )
        announcements += [
            (symbol, str(first_date + timedelta(rng.randrange(20))), n, 1)
            for n in (2, 4)
        ]
    for name, rows in {
        "ohlcv": bars,
        "stock_splits": announcements,
        "securities": [],
    }.items():
        make_landing_df(name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    landing = Landing(spark, str(tmp_path))
    start = day("2026-01-08")
    end = day("2026-01-14")
    expected = [
        row
        for row in values(market.adjusted_sessions(landing))
        if start <= row[1] <= end
    ]
    assert values(market.adjusted_sessions(landing, start=start, end=end)) == expected
