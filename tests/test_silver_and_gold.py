import random

import pytest

from tapelake.errors import MissingInputError
from tapelake.operators import digest, news, prices
from tapelake.plans import bronze, lakehouse, refresh, silver
from tapelake.sources.tables import BRONZE_DIGEST, GOLD_KPIS, SILVER_DIGEST
from tests.builders import (
    make_bar_page,
    day,
    make_headlines_df,
    make_landing_df,
    load_bronze,
    make_post_page,
    table,
    values,
    make_vendor_row,
)
from tests.faults import rewritten_partitions


def score_vendor_lines(*lines):
    return prices.score_bars(
        prices.bars_from_vendor_lines(make_landing_df("day_aggs", lines))
    )


@pytest.mark.parametrize(
    "job",
    [
        silver.build_prices,
        silver.build_news,
        lakehouse.silver_stage,
        lakehouse.gold_stage,
    ],
)
def test_job_raises_on_missing_input(lake, job):
    with pytest.raises(MissingInputError, match="is missing from the lake"):
        job(lake)


def test_invalid_bars_are_flagged_not_dropped(spark):
    bars_df = score_vendor_lines(
        make_vendor_row("ABOVE", "2026-01-02", 5, high=4, low=1),
        make_vendor_row("CROSSED", "2026-01-02", None, high=1, low=2),
        make_vendor_row("NOHIGH", "2026-01-02", 5, high=None),
        make_vendor_row("ODDOPEN", "2026-01-02", 5, open=50),
        make_vendor_row("REVISED", "2026-01-02", "nan"),
        make_vendor_row("REVISED", "2026-01-02", 5, "again.csv.gz"),
    )
    assert values(
        bars_df, "symbol", "is_null_price", "is_invalid_ohlc", "quality_score"
    ) == [
        ("ABOVE", False, True, 0.0),
        ("CROSSED", True, True, 0.0),
        ("NOHIGH", False, False, 1.0),
        ("ODDOPEN", False, False, 1.0),
        ("REVISED", True, False, 0.0),
    ]


def test_headlines_are_deduplicated_after_normalization(spark):
    cleaned_df = news.clean_headlines(
        make_headlines_df(
            ("2026-01-02T09:00", "\tNew\N{NO-BREAK SPACE} window 🚀\n"),
            ("2026-01-02", "New window 🚀"),
            ("2026-02-30", "nan"),
            (None, "nan"),
            ("2026-01-02", "\N{EM SPACE}"),
            ("2026-01-02", None),
        )
    )
    assert values(cleaned_df) == [
        (10, day("2026-01-02"), "New window 🚀", "porch", 12, 3, True, 1.0),
        (30, None, "nan", "porch", 3, 1, False, 0.0),
    ]


def test_clean_titles_strips_quoting_and_preserves_order(spark):
    raw_titles = ["b' Bond\t\tsale'", '"', "Rain", '"Rain"']
    digest_df = table("titles array<string>", [(raw_titles,), (["b''"],)])
    assert values(digest.clean_titles(digest_df)) == [
        ([], 0, 0.0, 0.0, 0.0),
        ([" Bond sale", "Rain", "Rain"], 3, 6.0, 1 / 3, 1.0),
    ]


def test_bar_with_invalid_revision_is_removed_from_gold(lake):
    lines = [
        make_vendor_row("A", f"2026-0{month}-05", 10 * month) for month in (1, 2, 3)
    ]
    load_bronze(lake, lines, make_headlines_df())
    refresh.refresh_downstream(lake)
    invalid_df = make_landing_df(
        "day_aggs", [make_vendor_row("A", "2026-02-05", "nan")]
    )
    periods = bronze.upsert_bars(
        lake, prices.bars_from_vendor_lines(invalid_df), bronze.FILES
    )
    refresh.refresh_downstream(lake, periods)
    assert values(lake.read(GOLD_KPIS), "close", "daily_return_pct") == [
        (10, None),
        (30, 200),
    ]


def rebuild_from_bronze(lake) -> None:
    bronze.build_digest(lake)
    lakehouse.build_silver(lake)
    lakehouse.build_gold(lake)


def collect_derived_rows(lake) -> list:
    return [
        values(lake.read(lake_table))
        for lake_table in (GOLD_KPIS, BRONZE_DIGEST, SILVER_DIGEST)
    ]


def test_historical_bar_update_rewrites_only_affected_partitions(lake):
    dates = [
        f"2025-{month:02d}-{day_of_month:02d}"
        for month in range(1, 13)
        for day_of_month in (5, 6, 7)
    ]
    trading_dates = [date for date in dates if not "2025-04" < date < "2025-08"]
    lines = [
        make_vendor_row("HALTED", date, 10 + index**2)
        for index, date in enumerate(trading_dates)
    ]
    lines += [make_vendor_row("OTHER", date, 5) for date in dates]
    load_bronze(lake, lines, make_headlines_df(*((date, "Title") for date in dates)))
    rebuild_from_bronze(lake)
    with (
        rewritten_partitions(lake, GOLD_KPIS) as gold_partitions,
        rewritten_partitions(lake, BRONZE_DIGEST) as digest_partitions,
    ):
        refresh.daily_update(
            lake,
            make_landing_df("api_pages", [make_bar_page("HALTED", {"2025-03-05": 1})]),
        )
    assert gold_partitions == {"2025-03", "2025-08"} and digest_partitions == {
        "2025-02",
        "2025-03",
    }
    incremental_rows = collect_derived_rows(lake)
    rebuild_from_bronze(lake)
    assert incremental_rows == collect_derived_rows(lake)


def test_incremental_updates_of_sparse_histories_match_full_rebuild(lake):
    rng = random.Random(1)
    dates = [
        f"2025-{month:02d}-{day_of_month:02d}"
        for month in range(1, 13)
        for day_of_month in (5, 6)
    ]
    lines = [
        make_vendor_row(f"S{symbol_index}", date, rng.choice(["nan", *range(1, 9)]))
        for symbol_index in range(20)
        for date in rng.sample(dates, symbol_index + 1)
    ]
    load_bronze(
        lake,
        lines,
        make_headlines_df(*((date, "Stock") for date in rng.sample(dates, 16))),
    )
    rebuild_from_bronze(lake)
    for revised_dates in (
        dates[2:4] + dates[10:12] + dates[16:17],
        dates[:1] + dates[-3:] + ["2026-02-05"],
    ):
        pages = [
            make_bar_page(f"S{n}", {rng.choice(revised_dates): 4.5})
            for n in range(0, 24, 2)
        ]
        pages.append(make_post_page("porch", rng.choice(dates), ("1", "Rain", 1)))
        refresh.daily_update(lake, make_landing_df("api_pages", pages))
    incremental_rows = collect_derived_rows(lake)
    rebuild_from_bronze(lake)
    assert incremental_rows == collect_derived_rows(lake)
