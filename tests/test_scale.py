"""Tests for the query plan properties that determine scalability on a large cluster."""

import math
import re
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.cli import QUERIES
from tapelake.ml import datasets, features
from tapelake.operators import joins, profiles
from tapelake.queries import sql
from tests.builders import make_closes_df, values
from tests.comparison import assert_matches_sql


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict):
    original_conf = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@pytest.fixture
def nothing_fits_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(datasets, "BROADCAST_TEXT_BYTES", -1)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def test_splits_and_indicators_share_one_shuffle_and_prune_columns(spark, small_data):
    plan = get_physical_plan(QUERIES["rsi_series"](spark, small_data))
    assert len(re.findall(r"Exchange hashpartitioning\(symbol#\d+, \d+\)", plan)) == 1
    assert (
        "ReadSchema: struct<seq:bigint,act_symbol:string,date:date,close:double>"
        in plan
    )


def test_term_weights_require_no_shuffle_or_sort(spark):
    sessions_df = make_closes_df(A=[1, 2, 3], B=[1, 2, 3]).withColumn(
        "split", F.lit("train")
    )
    texts_df = sessions_df.selectExpr("date", "'rain rain' AS headline_text").distinct()
    weights_df = features.compute_symbol_weights(
        datasets.TrainingSet(sessions_df, texts_df)
    )
    assert not re.search(
        "Exchange|Sort|Window", get_physical_plan(weights_df).partition("InArrow")[0]
    )
    l2_norm = math.hypot(1 + math.log(2), 1)
    expected = [1 / l2_norm] * 6 + [(1 + math.log(2)) / l2_norm] * 6
    assert values(weights_df, "weight") == pytest.approx(expected)


@pytest.mark.parametrize(
    "name",
    ["market_carpet", "symbol_mentions", "bronze_prices_fallback", "tfidf_weights"],
)
def test_results_are_unchanged_without_broadcasts(
    spark, small_data, nothing_fits_a_broadcast, name
):
    result_df = QUERIES[name](spark, small_data)
    assert "Broadcast" not in get_physical_plan(result_df)
    assert_matches_sql(result_df, sql.load_statements()[name], small_data)


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    spark, nothing_fits_a_broadcast
):
    symbol_col = F.concat(F.lit("S"), "id")
    requests_df = spark.range(60_000, numPartitions=8).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 > 0, symbol_col).alias("symbol"),
    )
    securities_df = spark.range(1000).select(
        symbol_col.alias("act_symbol"), F.lit("Name").alias("security_name")
    )
    skew_join_conf = {
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with settings(spark, skew_join_conf):
        resolved_df = profiles.resolve_requests(requests_df, securities_df)
        assert len(resolved_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(resolved_df)
