"""Skew-tolerant deduplication, ranking and row numbering by an explicit sort order."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.operators.joins import broadcast_if_small
from tapelake.session import materialize, task_count

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

# `monotonically_increasing_id` stores a row's index within its partition in the low 33 bits.
IDS_PER_PARTITION = 2**33

# Approximate row count at which a key is too large for one task, and its expected sample count.
HOT_KEY_ROWS = 500_000
_HOT_KEY_SAMPLE_SIZE = 50


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by `order` for each key. Null keys are treated as equal.

    Partial aggregation removes duplicates before the shuffle, so hot keys do not cause skew.
    The `order` columns must be unique and non-null within a key.
    """
    return _deduplicate_by_key(rows, keys, order, F.min_by)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by `order` for each key. See `first_per_key` for requirements."""
    return _deduplicate_by_key(rows, keys, order, F.max_by)


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    grouped = rows.groupBy(*keys)
    if len(order) == 1:
        # One aggregate per column allows column pruning and hash aggregation of numeric columns.
        deduplicated = grouped.agg(
            *(agg_func(name, order[0]).alias(name) for name in value_cols)
        )
    else:
        deduplicated = grouped.agg(
            agg_func(F.struct(*value_cols), F.struct(*order)).alias("picked")
        )
        deduplicated = deduplicated.select(*keys, "picked.*")
    return deduplicated.select(*rows.columns)


def reduce_by_key_range(
    rows: DataFrame, keys: Sequence[str], reduce_func: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `reduce_func`, which groups by `keys`, and return rows range-partitioned by `keys`.

    Both steps normally share one shuffle. If sampling detects a hot key, the rows are reduced
    before repartitioning, which adds a second shuffle. The result is the same either way.
    """
    sampled = rows.select(*keys).sample(
        min(_HOT_KEY_SAMPLE_SIZE / HOT_KEY_ROWS, 1.0), seed=0
    )
    if (
        sampled.groupBy(*keys)
        .count()
        .filter(F.col("count") > _HOT_KEY_SAMPLE_SIZE)
        .isEmpty()
    ):
        return reduce_func(rows.repartitionByRange(*keys))
    return reduce_func(rows).repartitionByRange(*keys)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows by `order` for each key, with a 1-based `rank` column.

    Spark pushes a small limit below the shuffle automatically. A larger limit is first applied
    to salted subgroups, so that no single task sorts all rows of a hot key.
    """

    def rank_and_limit(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn("rank", rank).filter(F.col("rank") <= limit)

    spark = rows.sparkSession
    if limit > int(spark.conf.get(_GROUP_LIMIT_SETTING)):
        salt = F.pmod(F.xxhash64(*rows.columns), F.lit(task_count(spark)))
        rows = rank_and_limit(rows, *keys, salt)
    return rank_and_limit(rows, *keys)


def with_row_number(
    rows: DataFrame, order: Sequence[Column | str], name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number by `order`, either globally or within each non-null key.

    `row_number` would sort an entire group in one task. Instead, this sorts within range
    partitions and offsets each partition by the row count of the preceding partitions.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_range": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    size_by_partition = dict(partitioned.groupBy("_range").count().collect())
    sizes = (
        size_by_partition.get(index, 0)
        for index in range(max(size_by_partition, default=0))
    )
    partition_offsets = F.expr(
        f"array({', '.join(f'{n}L' for n in accumulate(sizes, initial=1))})"
    )
    row_number = partition_offsets[F.col("_range")] + F.col("_id") % IDS_PER_PARTITION
    numbered = partitioned.withColumn(name, row_number).drop("_range", "_id")
    if not keys:
        return numbered
    key_offsets = numbered.groupBy(*keys).agg(F.min(name).alias("_start"))
    return (
        numbered.join(broadcast_if_small(key_offsets), list(keys))
        .withColumn(name, F.col(name) - F.col("_start") + 1)
        .drop("_start")
    )


def quantile_boundaries(
    rows: DataFrame, column: Column | str, num_buckets: int
) -> list:
    """Return sorted boundaries that split the rows into at most `num_buckets` balanced ranges."""
    if num_buckets < 2:
        return []
    fractions = F.expr(
        f"array({', '.join(f'{index} / {num_buckets}' for index in range(1, num_buckets))})"
    )
    boundaries = rows.agg(
        F.percentile_approx(column, fractions, accuracy=max(100, 4 * num_buckets))
    ).first()[0]
    return sorted(set(boundaries or ()))
