import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pytest import approx

from tapelake.errors import ConfigurationError
from tapelake.llm import queries, sharding
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    get_physical_plan,
    with_conflicting_columns,
    make_documents_df,
)


def assert_exact_shards(sharded_df, num_rows: int, num_shards: int) -> None:
    assert values(sharded_df, "shard", "slot") == sorted(
        (i % num_shards, i // num_shards) for i in range(num_rows)
    )


@pytest.mark.parametrize(("total", "shards"), [(0, 4), (3, 16), (17, 1), (5003, 3)])
def test_shards_have_exact_sizes_and_contiguous_slots(spark, total, shards):
    sharded_df = sharding.assign_shards(spark.range(total), shards, key="id")
    assert values(sharded_df, "id") == list(range(total))
    assert_exact_shards(sharded_df, total, shards)


def test_shard_assignment_depends_on_seed_not_partitioning(spark):
    df = spark.range(4000)
    assignments = values(sharding.assign_shards(df, 4, key="id"))
    assert values(sharding.assign_shards(df.repartition(5), 4, key="id")) == assignments
    reseeded_assignments = values(sharding.assign_shards(df, 4, key="id", seed=1))
    correlations = np.corrcoef(
        np.hstack([assignments, np.array(reseeded_assignments)[:, 1:]]).T
    )
    assert np.abs(correlations - np.eye(5)).max() < 0.06


def test_communication_matrix_preserves_marginals_and_is_hypergeometric():
    rng = np.random.default_rng(1)
    source_sizes = np.array([2, 0, 5, 3])
    target_sizes = np.array([6, 4])
    samples = [
        sharding.communication_matrix(source_sizes, target_sizes, rng)
        for _ in range(4000)
    ]
    assert all(
        (m.sum(axis=1) == source_sizes).all() and (m.sum(axis=0) == target_sizes).all()
        for m in samples
    )
    for count, frequency in Counter(matrix[2, 1] for matrix in samples).items():
        expected_probability = (
            math.comb(4, count) * math.comb(6, 5 - count) / math.comb(10, 5)
        )
        assert frequency / 4000 == approx(expected_probability, abs=0.025)


def test_communication_matrix_scales_to_100_billion_rows():
    sizes = np.full(10, 10**10)
    matrix = sharding.communication_matrix(sizes, sizes, np.random.default_rng(2))
    assert (matrix.sum(axis=0) == sizes).all() and (matrix.sum(axis=1) == sizes).all()
    assert matrix.std() == approx(math.sqrt(10**9 * 0.9 * 0.9), rel=0.25)


def test_assigns_slots_to_null_and_duplicate_rows_and_preserves_columns(spark):
    rows = [(None, None), (None, None), (1, "same"), (1, "same"), (1, "x" * 300_000)]
    docs = with_conflicting_columns(make_documents_df(rows)).selectExpr(
        "*", "'old' AS shard"
    )
    sharded_df = sharding.assign_shards(docs, 2)
    assert sharded_df.columns == [*docs.columns, "slot"]
    assert values(sharded_df, "doc_id", "text") == rows
    assert_exact_shards(sharded_df, 5, 2)
    assert_extra_columns_unchanged(sharded_df)
    with pytest.raises(ConfigurationError):
        sharding.assign_shards(docs, 0)


def test_skewed_key_is_spread_across_source_partitions(spark, monkeypatch):
    original_communication_matrix = sharding.communication_matrix
    source_sizes = []

    def spy_communication_matrix(sizes, *args):
        source_sizes.extend(sizes)
        return original_communication_matrix(sizes, *args)

    monkeypatch.setattr(sharding, "communication_matrix", spy_communication_matrix)
    skewed_df = spark.range(6000).selectExpr("if(id % 3 = 0, NULL, id) AS doc_id")
    sharded_df = sharding.assign_shards(skewed_df, 4)
    assert max(source_sizes) < 1.5 * np.mean(source_sizes)
    assert values(sharded_df, "doc_id") == values(skewed_df)
    assert_exact_shards(sharded_df, 6000, 4)
    assert values(sharding.assign_shards(skewed_df.repartition(5), 4)) == values(
        sharded_df
    )


def test_duplicate_rows_are_assigned_to_shards_independently(spark):
    sharded_df = sharding.assign_shards(
        spark.range(4000).selectExpr("id DIV 2 AS doc_id"), 4
    )
    colocated_df = sharded_df.groupBy("doc_id", "shard").count().where("count = 2")
    assert colocated_df.count() / 2000 == approx(1 / 4, abs=0.04)


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = sharding.assign_shards(documents(*EDGE_CASE_TEXTS), 3)
    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    reloaded_df = spark.read.parquet(str(tmp_path / "shards"))
    assert values(reloaded_df, *sharded_df.columns) == values(sharded_df)


def test_manifest_covers_every_document_and_uses_no_python_udfs(spark, tmp_path):
    documents(*EDGE_CASE_TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    manifest = queries.document_shards(spark, str(tmp_path))
    encoded = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    assert values(manifest, "doc_id", "size", "text_crc32", "law", "grown_shard") == [
        (n, len(data) + 1, zlib.crc32(data), "rows", None)
        for n, data in enumerate(encoded)
    ]
    assert not re.search(
        "Python|Arrow|Pandas|RDD|SinglePartition", get_physical_plan(manifest)
    )


def test_manifest_sizes_and_checksums_are_computed_after_sharding(
    spark, tmp_path, monkeypatch
):
    original_assign_shards = sharding.assign_shards

    def assign_and_corrupt(df, shards):
        # Simulate corruption during sharding by dropping the first character of every text.
        sharded_df = original_assign_shards(df, shards)
        return sharded_df.withColumn("text", sharded_df["text"].substr(2, 99))

    monkeypatch.setattr(sharding, "assign_shards", assign_and_corrupt)
    documents("one", "three").write.parquet(str(tmp_path / "documents.parquet"))
    assert values(
        queries.document_shards(spark, str(tmp_path)), "size", "text_crc32"
    ) == [(3, zlib.crc32(b"ne")), (5, zlib.crc32(b"hree"))]
