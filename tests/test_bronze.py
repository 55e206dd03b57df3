import json

import pytest

from tapelake.errors import EmptyResultError, MissingInputError
from tapelake.operators import posts, prices
from tapelake.plans import bronze
from tapelake.queries import ingest
from tapelake.sources.tables import (
    BRONZE_DIGEST,
    BRONZE_FORUM_NEWS,
    BRONZE_NEWS,
    BRONZE_PRICES,
    REJECTED_PAGES,
)
from tests.builders import (
    make_bar_page,
    day,
    make_headlines_df,
    make_landing_df,
    make_post_page,
    table,
    values,
    make_vendor_row,
)
from tests.faults import crash_while_publishing, rewritten_partitions


def test_keeps_first_row_per_file_and_uppercase_ticker(lake):
    vendor_df = make_landing_df(
        "day_aggs",
        [
            make_vendor_row("AAA", "2026-01-02", "nan"),
            make_vendor_row("AAA", "2026-01-02", 5),
            make_vendor_row("AAA", "2026-01-02", 6, "2026-01-02.r1.csv.gz"),
            make_vendor_row("BBB", "2026-01-02", 7, window_start="unknown"),
            *(make_vendor_row(ticker, "2026-01-02", 8) for ticker in ("Ccc", "", None)),
        ],
    )
    bronze.load_prices_from_files(lake, vendor_df)
    assert values(lake.read(BRONZE_PRICES), "symbol", "date", "close") == [
        ("AAA", day("2026-01-02"), None),
        ("AAA", day("2026-01-02"), 6.0),
        ("BBB", None, 7.0),
    ]
    assert values(prices.bars_from_vendor_lines(vendor_df, ["bbb"]), "close") == [7.0]


def test_invalid_pages_are_rejected_and_produce_no_bars(lake):
    incomplete_body = json.loads(
        make_bar_page("", {"2026-01-02": 1, "2026-01-05": 2})[-1]
    )
    del incomplete_body["results"][0]["h"]
    page_metadata = make_bar_page("aaa", {})[:-1]
    pages = [
        (*page_metadata, json.dumps(incomplete_body)),
        make_bar_page("BBB", {"2026-01-02": 3}, status="DELAYED"),
        make_bar_page("CCC", {"2026-01-02": 4}, status="ok"),
        (*page_metadata, "<html>"),
    ]
    bronze.load_prices_from_pages(lake, make_landing_df("api_pages", pages))
    actual = values(lake.read(BRONZE_PRICES), "symbol", "position", "close", "volume")
    assert actual == [("AAA", 1, 2.0, 7), ("BBB", 0, 3.0, 7)]
    assert values(lake.read(REJECTED_PAGES), "reason") == [
        "status ok",
        "unreadable body",
    ]


def test_empty_or_missing_input_raises(lake):
    empty_pages_df = make_landing_df("api_pages", [])
    with pytest.raises(EmptyResultError):
        bronze.load_prices_from_files(
            lake, make_landing_df("day_aggs", [make_vendor_row("a", "2026-01-02", 1)])
        )
    with pytest.raises(EmptyResultError):
        bronze.load_prices_from_pages(lake, empty_pages_df)
    with pytest.raises(EmptyResultError):
        bronze.load_posts(lake, posts.history_posts(empty_pages_df))
    with pytest.raises(MissingInputError):
        bronze.refresh_prices(lake, None, None)
    with pytest.raises(MissingInputError):
        bronze.refresh_lineage(lake, BRONZE_NEWS)


def test_refresh_uses_highest_priority_source_per_symbol(lake):
    warehouse_bars = [
        (symbol, day("2025-01-02"), 1.0, 1.0, 1.0, 1.0, 1) for symbol in "ABC"
    ]
    bronze.load_prices_from_warehouse(lake, make_landing_df("ohlcv", warehouse_bars))
    vendor_df = make_landing_df("day_aggs", [make_vendor_row("A", "2026-01-02", 3)])
    pages_df = make_landing_df(
        "api_pages", [make_bar_page(symbol, {"2026-01-05": 2}) for symbol in "AB"]
    )
    bronze.refresh_prices(lake, vendor_df, pages_df)
    assert values(
        lake.read(BRONZE_PRICES, lineage=True), "symbol", "close", "source_file"
    ) == [("A", 3.0, "files"), ("B", 2.0, "pages"), ("C", 1.0, "stored")]


def test_posts_are_deduplicated_by_id_and_by_title(spark):
    pages = [
        make_post_page("b", "2026-06-01", ("x", "Edited", 20), ("", "No id", 1)),
        make_post_page(
            "b", "2026-06-01", (None, "No id either", 2), ("z", "Next day", 86_400)
        ),
        make_post_page("b", "2026-06-01", ("x", " Original\t", 10), ("y", " ", 3)),
        make_post_page("a", "2026-06-01", ("x", "No id", 50)),
    ]
    history_df = posts.history_posts(make_landing_df("api_pages", pages))
    expected = [("No id", "a"), ("No id either", "b"), ("Original", "b")]
    assert values(history_df, "news", "forum") == expected


def test_post_limits_apply_before_title_deduplication(spark):
    pages_df = make_landing_df(
        "api_pages",
        [
            make_post_page(
                "a", "2026-06-01", ("1", "Same", 1), ("2", "Same", 2), ("3", "Third", 3)
            ),
            make_post_page("a", "2026-06-02", ("4", "Fourth", 1), ("5", "Fifth", 2)),
        ],
    )
    assert values(posts.history_posts(pages_df, 2, 3), "news") == ["Fourth", "Same"]
    assert values(posts.recent_posts(pages_df, 3), "news") == [
        "Fifth",
        "Fourth",
        "Third",
    ]
    second_day_df = posts.filter_requested_pages(
        pages_df, start=day("2026-06-02"), forums=["a"]
    )
    assert values(posts.history_posts(second_day_df), "news") == ["Fifth", "Fourth"]


def test_append_inserts_only_new_posts_after_existing_rows(lake):
    bronze.load_news_archive(
        lake, make_headlines_df(("2026-06-01", "Known"), (None, None), (None, None))
    )
    page = make_post_page("a", "2026-06-01", ("1", "New", 1), ("2", "Known", 2))
    for _ in range(2):
        incoming_df = posts.history_posts(make_landing_df("api_pages", [page]))
        bronze.append_posts(lake, incoming_df)
        actual = [
            row[1:] for row in values(lake.read(BRONZE_NEWS), "seq", "news", "forum")
        ]
        assert actual == [("Known", "porch"), (None, "porch"), ("New", "a")]


def test_only_first_upsert_after_load_rewrites_other_partitions(lake):
    duplicate_rows = [
        make_vendor_row("A", "2026-01-02", 1),
        make_vendor_row("A", "2026-01-02", 2, "again.csv.gz"),
    ]
    undated_row = make_vendor_row("B", "2026-01-02", 3, window_start="unknown")
    bronze.load_prices_from_files(
        lake, make_landing_df("day_aggs", [*duplicate_rows, undated_row])
    )
    incoming_df = prices.bars_from_pages(
        make_landing_df("api_pages", [make_bar_page("A", {"2026-06-01": 4})])
    )
    bronze.upsert_bars(lake, incoming_df, bronze.PAGES)
    with rewritten_partitions(lake, BRONZE_PRICES) as rewritten:
        bronze.upsert_bars(lake, incoming_df, bronze.PAGES)
    assert rewritten == {"2026-06"} and values(lake.read(BRONZE_PRICES), "close") == [
        2,
        4,
    ]


def test_refresh_reports_zero_row_count_for_empty_vendor_table(spark, tmp_path):
    pages = [
        make_bar_page("A", {"2026-06-01": 4}),
        make_post_page("a", "2026-06-01", ("1", "New", 1)),
    ]
    for name, rows in {"day_aggs": [], "ohlcv": [], "api_pages": pages}.items():
        make_landing_df(name, rows).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert values(
        ingest.bronze_refresh_run(spark, str(tmp_path)), "table_name", "row_count"
    ) == [("day_aggs", 0), ("news", 1), ("news_combined", 1), ("stock_prices", 1)]


def test_append_creates_missing_table(lake):
    page = make_post_page("a", "2026-06-01", ("1", "New", 1))
    incoming_df = posts.history_posts(make_landing_df("api_pages", [page]))
    assert bronze.append_posts(lake, incoming_df) == ["2026-06"]
    assert values(lake.read(BRONZE_NEWS), "date", "news") == [("2026-06-01", "New")]


def test_each_forum_resumes_after_its_last_ingested_date(lake):
    archive = [
        ("news_a", "2026-06-02 09:00", "Stored", "A"),
        ("news_a", "2027-02-30", "Odd", "A"),
    ]
    bronze.load_forum_archive(lake, make_landing_df("headlines", archive))
    pages = [
        make_post_page(
            forum, f"2026-06-0{day_num}", (str(day_num), f"Day {day_num}", 1)
        )
        for forum, day_num in [("A", 1), ("A", 2), ("A", 3), ("b/c", 1)]
    ]
    with crash_while_publishing(2), pytest.raises(OSError, match="died"):
        bronze.resume_forums(lake, make_landing_df("api_pages", pages))
    for _ in range(2):
        bronze.resume_forums(lake, make_landing_df("api_pages", pages))
        assert values(lake.read(BRONZE_FORUM_NEWS), "source_table", "news") == [
            ("news_a", "Day 3"),
            ("news_a", "Odd"),
            ("news_a", "Stored"),
            ("news_b/c", "Day 1"),
        ]


def test_merge_news_resolves_duplicates_in_table_name_order(lake):
    with pytest.raises(MissingInputError):
        bronze.merge_news(lake)
    archive = [
        ("news_b", None, "Shared", "b"),
        ("news_a", None, "Shared", "a"),
        ("news_b", "2026-06-01", "Also main", "b"),
        ("news", "2026-06-01", "Also main", "main"),
        ("newsletter", "2026-06-01", "Not news", "other"),
    ]
    bronze.load_forum_archive(lake, make_landing_df("headlines", archive))
    for _ in range(2):
        bronze.merge_news(lake)
        assert values(lake.read(BRONZE_NEWS), "forum") == ["a", "main"]
    with pytest.raises(MissingInputError, match="news_c"):
        bronze.merge_news(lake, ["news_c"])
    bronze.merge_news(lake, ["news_a"], bronze.news_table("only_a"))
    assert values(lake.read(bronze.news_table("only_a")), "forum") == ["a"]
    assert values(lake.read(BRONZE_NEWS), "forum") == ["a", "main"]
    bronze.merge_news(lake, ["news_b"])
    assert values(lake.read(BRONZE_NEWS), "forum") == ["b", "b"]


def test_digest_computes_labels_before_dropping_sessions_without_news(lake):
    open_prices = {"2026-01-02": 5, "2026-01-05": 6, "2026-01-06": 4}
    vendor_rows = [
        make_vendor_row("A", date, price) for date, price in open_prices.items()
    ]
    bronze.load_prices_from_files(lake, make_landing_df("day_aggs", vendor_rows))
    with pytest.raises(MissingInputError):
        bronze.build_digest(lake)
    bronze.load_news_archive(
        lake, make_headlines_df(("2026-01-03", "Weekend"), ("2026-01-05", "nan"))
    )
    with pytest.raises(EmptyResultError, match="share no date"):
        bronze.build_digest(lake)

    titles = [title for n in range(30, 0, -1) for title in (f"T{n}", f" T{n} ", "nan")]
    same_day_headlines = [("2026-01-02", title) for title in titles]
    bronze.load_news_archive(
        lake, make_headlines_df(*same_day_headlines, ("2026-01-06", "NaN"))
    )
    bronze.build_digest(lake)
    assert values(lake.read(BRONZE_DIGEST)) == [
        ("A", day("2026-01-02"), 1, [f"T{n}" for n in range(30, 5, -1)]),
        ("A", day("2026-01-06"), 0, ["NaN"]),
    ]
