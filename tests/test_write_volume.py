"""Test the shuffles, sorts and partition rewrites that jobs perform when writing tables."""

import re
from collections import defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapelake.operators import joins, prices, ranking
from tapelake.plans import bronze, refresh, silver
from tapelake.sources.lake import Lake
from tapelake.sources.tables import (
    BRONZE_DIGEST,
    BRONZE_NEWS,
    BRONZE_PRICES,
    SILVER_DIGEST,
    SILVER_NEWS,
    SILVER_PRICES,
)
from tests.builders import (
    day,
    make_headlines_df,
    make_landing_df,
    load_bronze,
    make_post_page,
    values,
    make_vendor_row,
)
from tests.faults import rewritten_partitions
from tests.test_scale import get_physical_plan, settings

DAYS = ("2026-01-05", "2026-01-06", "2026-02-05")


@pytest.fixture
def loaded(lake) -> Lake:
    vendor_rows = [
        make_vendor_row(symbol, date, 5) for date in DAYS for symbol in "CAB"
    ]
    vendor_rows.append(make_vendor_row("A", DAYS[0], 6, "again.csv.gz"))
    load_bronze(
        lake,
        vendor_rows,
        make_headlines_df(*((date, f"Rain {date}") for date in DAYS * 2)),
    )
    return lake


@pytest.fixture
def written(monkeypatch) -> dict:
    """Capture the physical plan of each written DataFrame, keyed by target table."""
    plans = defaultdict(list)
    original_writer = Lake._writer

    def capture_plan(lake, table, *args):
        writer = original_writer(lake, table, *args)
        plans[table].append(get_physical_plan(writer._df))
        return writer

    monkeypatch.setattr(Lake, "_writer", capture_plan)
    return plans


def open_parquet_files(lake, table) -> list[pq.ParquetFile]:
    return [
        pq.ParquetFile(file) for file in Path(lake.folder(table)).rglob("*.parquet")
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_titles_are_joined_to_sessions_after_last_shuffle(
    loaded, written, monkeypatch, broadcast
):
    if not broadcast:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    with settings(loaded.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        bronze.build_digest(loaded)
        silver.build_digest(loaded)
        silver.build_digest(loaded, bronze.refresh_digest(loaded, ["2026-02"]))
    expected = [
        (symbol, day(date), [f"Rain {date}"]) for symbol in "ABC" for date in DAYS
    ]
    for table in (BRONZE_DIGEST, SILVER_DIGEST):
        assert values(loaded.read(table), "symbol", "date", "titles") == expected
        last_operators = [
            re.search("Join|Exchange|Sort ", plan)[0] for plan in written[table]
        ]
        assert last_operators == ["Join", "Join"]
        if broadcast:
            symbols_per_file = [
                file.read()["symbol"].to_pylist()
                for file in open_parquet_files(loaded, table)
            ]
            assert sorted(map("".join, symbols_per_file)) == ["AABBCC", "ABC"]


def test_deduplication_and_write_partitioning_share_one_shuffle(loaded, written):
    bronze.load_legacy_news(
        loaded, make_headlines_df(*((date, "Rain") for date in (*DAYS, None) * 2))
    )
    silver.build_prices(loaded)
    silver.build_news(loaded)
    for table in (BRONZE_NEWS, SILVER_NEWS, SILVER_PRICES):
        assert [plan.count("Exchange") for plan in written[table]] == [1]
    assert values(loaded.read(SILVER_NEWS), "seq") == [10, 20, 30, 40]
    assert values(loaded.read(SILVER_PRICES), "close") == [5] * 9


def test_hot_key_is_partially_aggregated_before_shuffle(lake, written, monkeypatch):
    monkeypatch.setattr(ranking, "HOT_KEY_ROWS", 50)
    bronze.load_news_archive(
        lake, make_headlines_df(*[(DAYS[0], "Rain")] * 60, (DAYS[0], "Sun"))
    )
    silver.build_news(lake)
    [plan] = written[SILVER_NEWS]
    assert "partial_min_by" in plan.rpartition("Exchange")[2]
    assert values(lake.read(SILVER_NEWS), "seq", "news") == [(10, "Rain"), (610, "Sun")]


def test_constant_lineage_columns_are_not_shuffled(lake, written):
    bronze.load_news_archive(
        lake.new_run("nightly"), make_headlines_df(*((date, "Rain") for date in DAYS))
    )
    [plan] = written[BRONZE_NEWS]
    assert plan.rindex("nightly") < plan.index("Sort") < plan.index("Exchange")
    stored_df = lake.read(BRONZE_NEWS, lineage=True)
    lineage = values(stored_df, "batch_id", "source_file", "layer")
    assert lineage == [("nightly", "archive", "bronze")] * 3


def test_tables_use_zstd_unless_session_overrides_codec(loaded):
    def get_codecs() -> set[str]:
        files = open_parquet_files(loaded, BRONZE_NEWS)
        return {file.metadata.row_group(0).column(0).compression for file in files}

    assert get_codecs() == {"ZSTD"}
    loaded.spark.conf.set("spark.sql.parquet.compression.codec", "snappy")
    try:
        bronze.refresh_lineage(loaded, BRONZE_NEWS)
    finally:
        loaded.spark.conf.unset("spark.sql.parquet.compression.codec")
    assert get_codecs() == {"SNAPPY"}


def test_deduplicating_headlines_does_not_rebuild_downstream_partitions(loaded):
    refresh.refresh_downstream(loaded)
    pages_df = make_landing_df(
        "api_pages", [make_post_page("porch", DAYS[2], ("1", "Sun", 1))]
    )
    with rewritten_partitions(loaded, SILVER_NEWS) as rewritten:
        refresh.daily_update(loaded.new_run(), pages_df)
    assert rewritten == {"2026-02"}
    for table in (BRONZE_NEWS, SILVER_NEWS):
        assert values(loaded.read(table), "seq") == [10, 20, 30, 31]


def test_first_upsert_after_load_writes_prices_once(loaded, written):
    bars_df = prices.bars_from_vendor_lines(
        make_landing_df("day_aggs", [make_vendor_row("A", DAYS[2], 7)])
    )
    assert bronze.upsert_bars(loaded.new_run("second"), bars_df, bronze.PAGES) == [
        "2026-02"
    ]
    assert [plan.count("Exchange") for plan in written[BRONZE_PRICES]] == [1]
    stored_df = loaded.read(BRONZE_PRICES, lineage=True).filter("symbol = 'A'")
    assert values(stored_df, "date", "close", "batch_id", "source_file") == [
        (day(DAYS[0]), 6, "first", "files"),
        (day(DAYS[1]), 5, "first", "files"),
        (day(DAYS[2]), 7, "second", "pages"),
    ]
