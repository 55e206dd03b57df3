"""Compare each built-in query that can be expressed in SQL with its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tapelake.cli import QUERIES
from tapelake.queries import ingest, layers, monitoring, news, sql
from tests.builders import values
from tests.comparison import assert_matches_sql, run_duckdb

SQL = sql.load_statements()


@pytest.fixture(scope="module")
def comparisons(request, spark, medium_data):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""

    def compare(name: str) -> int:
        return assert_matches_sql(
            QUERIES[name](spark, medium_data), SQL[name], medium_data
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    query_names = [item.callspec.params["name"] for item in selected_tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(compare, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & SQL.keys()))
def test_query_matches_reference_sql(comparisons, name):
    assert comparisons[name].result() > 0


def test_full_run_reports_every_table_in_one_batch(spark, small_data):
    report_df = layers.lakehouse_full_run(spark, small_data)
    assert (
        assert_matches_sql(report_df.drop("batch_id"), SQL["table_quality"], small_data)
        == 7
    )
    assert len(set(values(report_df, "batch_id"))) == 1


def test_table_metrics_match_stored_tables(spark, small_data):
    metrics_df = monitoring.table_metrics(spark, small_data)
    statement = (
        f"SELECT * FROM ({SQL['table_quality']}) WHERE table_name <> 'news_combined'"
    )
    assert_matches_sql(metrics_df.select(metrics_df.columns[:5]), statement, small_data)
    for row in metrics_df.collect():
        assert row.latency_ms > 0 and row.storage_bytes > 0
        assert row.storage_mb == pytest.approx(row.storage_bytes / 2**20, abs=5e-5)
        assert row.cost_usd == pytest.approx(
            row.storage_bytes / 2**30 * 0.023, abs=5e-7
        )


def test_metrics_history_keeps_every_measurement(spark, medium_data):
    history_df = monitoring.metrics_history(spark, medium_data)
    assert_matches_sql(
        history_df.drop("recorded_at"), SQL["report_metrics"], medium_data
    )
    assert history_df.filter(F.col("recorded_at").isNull()).isEmpty()


def test_restamp_changes_only_lineage_columns(spark, small_data):
    restamped_df = ingest.bronze_restamp(spark, small_data)
    statement = """
        SELECT *, 'run-2' AS batch_id, 'lakehouse' AS source_file, 'bronze' AS layer FROM headlines
    """
    assert_matches_sql(restamped_df.drop("ingestion_ts"), statement, small_data)
    [ingestion_ts] = set(values(restamped_df, "ingestion_ts"))
    assert ingestion_ts is not None


def test_bronze_refresh_replaces_four_tables_in_one_batch(spark, medium_data):
    extents_df = ingest.bronze_refresh_run(spark, medium_data)
    assert_matches_sql(
        extents_df.drop("batch_id"), SQL["refreshed_bronze_extents"], medium_data
    )
    assert len(set(values(extents_df, "batch_id"))) == 1


def test_sentiment_shares_are_exact_below_sample_size(spark, medium_data):
    shares_df = news.sentiment_share_estimate(spark, medium_data)
    assert_matches_sql(shares_df, SQL["sentiment_shares"], medium_data)


def test_sentiment_shares_are_within_tolerance_above_sample_size(spark, medium_data):
    exact = {
        r["symbol"]: r
        for r in run_duckdb(SQL["sentiment_shares"], medium_data).to_pylist()
    }
    estimates = news.sentiment_share_estimate(
        spark, medium_data, sample_size=4000
    ).collect()
    assert len(estimates) == len(exact) and exact["ZIDX"]["sample_size"] > 8000
    for row in estimates:
        assert row.sample_size == min(4000, exact[row.symbol]["sample_size"])
        for share_col in ("positive_share", "neutral_share", "negative_share"):
            assert row[share_col] == pytest.approx(
                exact[row.symbol][share_col], abs=0.025
            )
