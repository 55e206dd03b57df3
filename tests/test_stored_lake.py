"""End-to-end tests for a lake built and updated via the CLI, and the queries served from it."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tapelake.cli import QUERIES, main
from tapelake.errors import ConfigurationError, EmptyResultError
from tapelake.plans import bronze, lakehouse, monitoring, serving
from tapelake.queries import heatmap, pages, prices, sql
from tapelake.sources.lake import Lake
from tapelake.sources.landing import Landing
from tapelake.sources.tables import (
    BRONZE_NEWS,
    BRONZE_PRICES,
    CATALOGUE,
    GOLD_KPIS,
    ML_PREDICTIONS,
    RUN_REPORTS,
    SILVER_DIGEST,
)
from tests.builders import day, make_headlines_df, values
from tests.comparison import assert_matches_sql
from tests.test_scale import get_physical_plan

SQL = sql.load_statements()


@pytest.fixture(scope="module")
def stored(spark, small_data, tmp_path_factory) -> Lake:
    root = str(tmp_path_factory.mktemp("lake"))
    path_args = ["--lake", root, "--landing", small_data]
    assert (
        main(["run", *path_args, "--batch-id", "run-1", "--stop-words", "english"]) == 0
    )
    assert main(["update", *path_args, "--batch-id", "run-2", "--report"]) == 0
    return Lake(spark, root)


def test_tables_written_by_cli_match_reference_sql(stored, small_data):
    assert_matches_sql(stored.read(GOLD_KPIS), SQL["daily_gold_refresh"], small_data)
    merged_dfs = {
        "bars_upsert": stored.read(BRONZE_PRICES).drop("seq", "position", "file_name"),
        "news_append": stored.read(BRONZE_NEWS).drop("seq", "source_table"),
    }
    for name, df in merged_dfs.items():
        assert_matches_sql(
            df, f"SELECT * EXCLUDE origin FROM ({SQL[name]})", small_data
        )


def test_run_history_is_built_from_valid_reports(spark, stored, small_data):
    # Simulate a truncated report file.
    Path(stored.folder(RUN_REPORTS), "batch=run-1", "cut.json").write_text(
        '{"batch_id": "run-3", '
    )
    history_df = monitoring.run_history(stored)
    assert values(history_df) == values(pages.lake_run_history(spark, small_data))
    first_run_df = history_df.filter(
        "batch_id = 'run-1' AND row_change IS NULL AND NOT is_current"
    )
    statement = f"SELECT * EXCLUDE data_type FROM ({SQL['table_quality']})"
    assert (
        assert_matches_sql(
            first_run_df.select(history_df.columns[1:5]), statement, small_data
        )
        == 7
    )
    previous_counts = {
        (row.layer, row.table_name): row.row_count for row in first_run_df.collect()
    }
    current_rows = history_df.filter("is_current").collect()
    assert len(current_rows) == 7
    for row in current_rows:
        row_count = stored.read(CATALOGUE[f"{row.layer}.{row.table_name}"]).count()
        assert (row.batch_id, row.row_count, row.layer_ok) == ("run-2", row_count, True)
        assert row.row_change == row_count - previous_counts[row.layer, row.table_name]


def test_symbol_and_date_filters_return_subset_of_timeline(spark, stored, small_data):
    landing = Landing(spark, small_data, lake=stored)
    timeline_df = pages.lake_symbol_timeline(spark, landing)
    other_symbol = values(
        stored.read(GOLD_KPIS).filter("symbol RLIKE '^[A-Y]+$'"), "symbol"
    )[0]
    start, end = day("2025-03-01"), day("2026-06-15")
    filtered_landing = replace(
        landing, symbols=[f" {other_symbol.lower()}", "not valid"]
    )
    in_range_df = timeline_df.filter(F.col("date").between(start, end))
    expected_df = in_range_df.filter(F.col("symbol").isin(other_symbol, "ZIDX"))
    assert (
        values(pages.lake_symbol_timeline(spark, filtered_landing, start, end))
        == values(expected_df)
        != []
    )


def test_timeline_does_not_require_silver_or_gold(spark, lake, small_data):
    bronze.load_news_archive(
        lake, make_headlines_df(("2020-01-01", " Rally "), ("2020-01-01", "Rally"))
    )
    landing = Landing(spark, small_data, symbols=["?"], default_symbol="ALL")
    assert values(serving.symbol_timeline(lake, landing)) == [
        ("ALL", day("2020-01-01"), *[None] * 5, 1, 0, 0, 1.0, False, False)
    ]


def test_forecast_page_accepts_symbols_threshold_and_year(stored):
    predictions_df = stored.read(ML_PREDICTIONS).filter(
        "symbol = 'ZIDX' AND holdout_year = 2025"
    )
    page_df = serving.forecast_page(
        stored, ["zidx", "UNKNOWN"], threshold=0.55, year=2025
    )
    assert values(page_df, "symbol", "has_model", "prediction_rows", "up_count") == [
        ("UNKNOWN", False, None, None),
        (
            "ZIDX",
            True,
            predictions_df.count(),
            predictions_df.filter("probability_up >= 0.55").count(),
        ),
    ]
    assert len(values(page_df, "prediction_years")[1]) > 1


@pytest.mark.parametrize(
    "name",
    [
        "lake_forecast_page",
        "prediction_slice",
        "signal_counts",
        "feature_importance",
        "gold_preview",
        "daily_news_kpis",
        "sql_over_layers",
        "layer_health",
    ],
)
def test_query_reads_only_from_lake_without_model_training(spark, stored, name):
    result_df = QUERIES[name](spark, Landing(spark, None, lake=stored))
    assert "InArrow" not in get_physical_plan(result_df) and not result_df.isEmpty()


def test_symbol_and_date_filters_are_pushed_down(spark, small_data):
    landing = Landing(spark, small_data, symbols=["ZIDX"])
    for df, lower_bound in [
        (prices.price_history(spark, landing), "2025-01-02"),
        (heatmap.lookback_panel(spark, landing), "2025-05-27"),
    ]:
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        assert any(
            "EqualTo(act_symbol,ZIDX)" in line
            and f"GreaterThanOrEqual(date,{lower_bound})" in line
            for line in plan.splitlines()
            if line.startswith("PushedFilters")
        )


def test_query_command_accepts_lake_symbols_and_parameters(
    spark, stored, tmp_path, capsys
):
    command = [
        "query",
        "prediction_slice",
        "--lake",
        stored.root,
        "--symbols",
        "zidx",
        "--set",
    ]
    output_path = str(tmp_path / "slice")
    assert (
        main(
            [*command, "year=2025", "start=none", "end=today", "--output", output_path]
        )
        == 0
    )
    assert set(values(spark.read.parquet(output_path), "symbol", "holdout_year")) == {
        ("ZIDX", 2025)
    }
    assert main([*command, "year=soon"]) == main([*command, "month=1"]) == 1
    assert main(["query", "silver_prices", "--lake", stored.root]) == 1
    assert capsys.readouterr().err.count("error: ") == 3


def test_migrates_legacy_files_into_named_news_table(lake, tmp_path):
    prices_file = tmp_path / "prices.csv"
    news_file = tmp_path / "news.csv"
    prices_file.write_text(
        "Date,Open,High,Low,Close,Volume\n2016-07-01,1,2,1,2,5\n2016-07-05,3,3,3,n/a,5\n"
    )
    news_file.write_bytes(b'News,Date\n"Stock ""up""\r\nagain",2016-07-01\n')
    bronze.load_news_archive(lake, make_headlines_df(("2016-07-01", "Untouched")))
    input_args = [
        "--prices",
        str(prices_file),
        "--news",
        str(news_file),
        "--symbol",
        "A",
    ]
    for _ in range(2):
        assert (
            main(
                [
                    "migrate",
                    "--lake",
                    lake.root,
                    *input_args,
                    "--news-table",
                    "old_news",
                ]
            )
            == 0
        )
    assert values(lake.read(bronze.news_table("old_news")), "news") == [
        'Stock "up"\r\nagain'
    ]
    assert values(lake.read(BRONZE_NEWS), "news") == ["Untouched"]
    assert values(lake.read(GOLD_KPIS), "close", "finance_news_ratio") == [(2, 1)]
    assert values(lake.read(SILVER_DIGEST), "label") == [1]

    news_file.write_text("date,news\n2020-01-01,Other day\n")
    with pytest.raises(EmptyResultError, match="share no date"):
        lakehouse.migrate_legacy(lake, str(prices_file), str(news_file), symbol="A")
    with pytest.raises(ConfigurationError):
        bronze.news_table("stock_prices")
