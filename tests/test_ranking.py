import random

import pytest
from pyspark.sql import functions as F

from tapelake.operators import ranking
from tests.builders import table, values


@pytest.fixture(scope="module")
def skewed() -> list[tuple]:
    """Return skewed data in which one hot key accounts for about half of the rows."""
    rng = random.Random(1)
    scores = rng.sample(range(10**6), 4000)
    return [(rng.choice(["hot", f"key{rng.randrange(40)}"]), score) for score in scores]


def collect_ranks(rows: list[tuple]) -> list[tuple]:
    ranked_rows, counts = [], {}
    for key, score in sorted(rows, key=lambda row: -row[1]):
        counts[key] = counts.get(key, 0) + 1
        ranked_rows.append((key, score, counts[key]))
    return sorted(ranked_rows)


@pytest.mark.parametrize("order", [["seq"], ["page", "seq"]])
def test_deduplication_preserves_whole_row_and_groups_null_keys(spark, order):
    df = table(
        "key string, page int, seq int, value string",
        [("a", 1, 2, "later"), ("a", 1, 1, None), (None, 2, 4, "y"), (None, 1, 3, "x")],
    )
    first = ranking.first_per_key
    last = ranking.last_per_key
    assert values(first(df, ["key"], order), "key", "value") == [
        (None, "x"),
        ("a", None),
    ]
    assert values(last(df, ["key"], order), "key", "value") == [
        (None, "y"),
        ("a", "later"),
    ]


@pytest.mark.parametrize("limit", [3, 1500])
def test_top_per_key_is_exact_with_and_without_salting(spark, skewed, limit):
    df = table("key string, score int", skewed)
    top_df = ranking.top_per_key(df, ["key"], [F.desc("score")], limit)
    assert values(top_df) == [row for row in collect_ranks(skewed) if row[2] <= limit]


def test_assigns_row_numbers_per_key_across_range_partitions(spark, skewed):
    df = table("key string, score int", skewed)
    assert values(
        ranking.with_row_number(df, [F.desc("score")], "n", ["key"])
    ) == collect_ranks(skewed)


def test_assigns_global_row_numbers(spark):
    numbered_df = ranking.with_row_number(spark.range(300_000), [F.desc("id")], "n")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert numbered_df.filter(F.col("id") + F.col("n") == 300_000).count() == 300_000


def test_row_numbers_and_quantiles_handle_empty_input(spark):
    empty_df = table("score int", [])
    assert ranking.with_row_number(empty_df, ["score"], "n").isEmpty()
    assert ranking.quantile_boundaries(empty_df, "score", 4) == []
