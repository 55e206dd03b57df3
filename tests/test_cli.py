from tapelake.cli import main
from tapelake.sources.lake import Lake
from tapelake.sources.tables import (
    BRONZE_DAILY_CANDLES,
    BRONZE_NEWS,
    GOLD_KPIS,
    METRICS_HISTORY,
    ML_METRICS,
)
from tests.builders import make_bar_page, make_landing_df, make_post_page, values


def test_stages_run_as_separate_tasks_with_shared_batch_id(spark, small_data, tmp_path):
    root = str(tmp_path / "lake")
    run_args = ["--lake", root, "--batch-id", "nightly", "--grain", "year"]
    assert main(["bronze", *run_args, "--landing", small_data]) == 0
    for stage in ("silver", "gold", "publish", "report"):
        assert main([stage, *run_args]) == 0
    train_args = ["--landing", small_data, "--no-tune", "--symbols", "zidx", "x"]
    assert main(["train", *run_args, *train_args]) == 0
    lake = Lake(spark, root)
    assert values(lake.read(METRICS_HISTORY), "batch_id") == ["nightly"] * 7
    statuses = values(lake.read(ML_METRICS), "symbol", "status")
    assert statuses == [("X", "no_data"), ("ZIDX", "trained")]
    main(
        [
            "score",
            *run_args,
            "--landing",
            small_data,
            "--output",
            str(tmp_path / "scores"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "scores")), "symbol") == ["ZIDX"]
    assert (
        main(["score", *run_args, "--landing", small_data, "--feature-lag", "1"]) == 1
    )

    query = "SELECT DISTINCT batch_id FROM kpis"
    output = str(tmp_path / "result")
    main(
        [
            "sql",
            *run_args,
            query,
            "--table",
            "kpis",
            "gold.daily_market_kpis",
            "--output",
            output,
        ]
    )
    assert values(spark.read.parquet(output)) == ["nightly"]


def test_api_pages_are_ingested_merged_and_propagated_to_gold(lake, tmp_path):
    pages = [
        make_bar_page("A", {"2026-06-01": 5, "2026-06-02": 6}),
        make_post_page("porch", "2026-06-01", ("1", "First", 1), ("2", "Second", 2)),
        make_post_page("cellar", "2026-06-02", ("3", "Third", 1)),
    ]
    make_landing_df("api_pages", pages).write.parquet(
        str(tmp_path / "api_pages.parquet")
    )
    path_args = ["--lake", lake.root, "--landing", str(tmp_path)]
    main(["news", *path_args, "--news-to", "2026-06-01", "--max-per-day", "1"])
    assert values(lake.read(BRONZE_NEWS), "news") == ["First"]
    main(["news", *path_args, "--resume", "--forums", "cellar"])
    main(["merge-news", "--lake", lake.root])
    assert values(lake.read(BRONZE_NEWS), "seq", "news") == [(1, "First"), (2, "Third")]
    main(["update", *path_args])
    assert values(lake.read(GOLD_KPIS), "close", "news_count") == [(5, 2), (6, 1)]


def test_import_reports_row_counts(lake, tmp_path, capsys):
    (tmp_path / "exports" / "rates").mkdir(parents=True)
    (tmp_path / "exports" / "rates" / "treasury.csv").write_text(
        "date,pct\n2026-01-02,4.25\n"
    )
    main(["import", "--lake", lake.root, "--exports", str(tmp_path / "exports")])
    assert capsys.readouterr().out == "rates.treasury: 1 rows\n"


def test_streaming_job_replays_recorded_data(spark, small_data, tmp_path):
    path_args = ["--lake", str(tmp_path), "--landing", small_data]
    assert (
        main(["stream", "candles", *path_args, "--mode", "day", "--replay", "1"]) == 0
    )
    assert not Lake(spark, str(tmp_path)).read(BRONZE_DAILY_CANDLES).isEmpty()


def test_handled_error_prints_message_and_returns_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["gold", "--lake", str(tmp_path)]) == 1
    assert "silver.stock_prices is missing" in capsys.readouterr().err
