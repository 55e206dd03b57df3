"""Uniform shuffling into shards of exact sizes, using a hypergeometric communication matrix.

Under a uniformly random permutation, the row counts sent from each source partition to each target
follow a multivariate hypergeometric distribution. These counts are sampled first, from partition
sizes alone. Each source is then permuted and split accordingly, the splits are exchanged, and each
target is permuted again. No global sort is needed, and rows are processed only by built-in
DataFrame functions.

A shard consists of several target partitions, called segments, so no task holds a whole shard.
"""

import json
import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.errors import ConfigurationError
from tapelake.llm.documents import row_hash
from tapelake.operators.ranking import with_row_number
from tapelake.session import materialize

# Bounds the broadcast matrix, which has fewer than twice this many cells for any row count.
MAX_CELLS = 2**22


def assign_shards(
    rows: DataFrame, shards: int, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Assign each row a 0-based `shard` and a consecutive 0-based `slot` within that shard.

    Shard sizes differ by at most one, with larger shards first. The result depends on the rows and
    the seed, not on file layout or cluster, so task retries are deterministic. Rows are hashed by
    `key` into source partitions, and hot keys are redistributed across all of them. Rows with null
    or duplicate keys, and duplicate rows, each get their own slot. An empty input returns no rows.
    Existing `shard` and `slot` columns are replaced.
    """
    if not 1 <= shards <= MAX_CELLS:
        raise ConfigurationError(f"The number of shards must be from 1 to {MAX_CELLS}.")
    row_count = rows.count()
    num_sources = max(
        1,
        min(
            math.ceil(row_count ** (1 / 3)), math.isqrt(MAX_CELLS), MAX_CELLS // shards
        ),
    )
    segments_per_shard = math.ceil(num_sources / shards)
    source_df, source_sizes = _assign_source_partitions(rows, key, seed, num_sources)
    segment_sizes = np.array(
        [
            _even_parts(size, segments_per_shard)
            for size in _even_parts(row_count, shards)
        ]
    )
    matrix = communication_matrix(
        source_sizes, segment_sizes.ravel(), np.random.default_rng(seed)
    )

    def permute_within(partition_col: str) -> Column:
        sort_key = F.xxhash64(F.lit(seed), F.lit(partition_col), "source", "rank")
        return _row_index_in_partition(partition_col, sort_key, "source", "rank")

    # Duplicate rows share a hash, so number them first to permute them independently.
    permuted_df = (
        source_df.repartitionById(num_sources, F.col("source"))
        .withColumn("rank", _row_index_in_partition("source", "hash"))
        .withColumn("rank", permute_within("source"))
    )
    shuffled_df = (
        _with_segment(permuted_df, matrix)
        .repartitionById(segment_sizes.size, F.col("segment"))
        .withColumn("place", permute_within("segment"))
    )

    slot_offsets = _array_literal(
        (segment_sizes.cumsum(axis=1) - segment_sizes).ravel(), "array<bigint>"
    )
    row = F.col("row").withField(
        "shard", F.floor(F.col("segment") / segments_per_shard).cast("int")
    )
    row = row.withField("slot", slot_offsets[F.col("segment")] + F.col("place"))
    return shuffled_df.select(row.alias("row")).select("row.*")


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder, partitioned by `shard` with each file sorted by `slot`."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        folder
    )


def communication_matrix(
    source_sizes: np.ndarray, target_sizes: np.ndarray, random: np.random.Generator
) -> np.ndarray:
    """Sample the row counts exchanged in a uniform shuffle, indexed by `[source, target]`."""
    remaining_capacity = target_sizes.astype(np.int64)
    matrix = np.zeros((len(source_sizes), len(remaining_capacity)), np.int64)
    for source, size in enumerate(source_sizes):
        matrix[source] = _sample_hypergeometric(remaining_capacity, size, random)
        remaining_capacity -= matrix[source]
    return matrix


def _sample_hypergeometric(
    population: np.ndarray, sample_size: int, random: np.random.Generator
) -> np.ndarray:
    """Return per-category counts for `sample_size` items drawn without replacement.

    Items are added or removed by independent Bernoulli trials until the total matches. All items
    are treated alike, so the distribution is exact. Unlike NumPy's sampler, this supports more than
    10**9 items.
    """
    sampled = np.zeros_like(population)
    while delta := sample_size - sampled.sum():
        pool = population - sampled if delta > 0 else sampled
        sampled += np.sign(delta) * random.binomial(pool, abs(delta) / pool.sum())
    return sampled


def _assign_source_partitions(
    rows: DataFrame, key: str, seed: int, num_sources: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each `row` with its `hash` and `source` partition, along with the partition sizes.

    Rows of skewed partitions (over twice the mean size) are spread round-robin across all sources.
    """

    def to_source_id(value: Column) -> Column:
        return F.pmod(value, F.lit(num_sources)).cast("int").alias("source")

    hash_col = row_hash(seed).alias("hash")
    source_df = rows.select(
        F.struct("*").alias("row"), hash_col, to_source_id(F.xxhash64(key))
    )
    row_counts = dict(source_df.groupBy("source").count().collect())
    sizes = np.array([row_counts.get(source, 0) for source in range(num_sources)])
    is_skewed = sizes > 2 * sizes.mean()
    if not is_skewed.any():
        return source_df, sizes

    in_skewed_source = F.col("source").isin(np.flatnonzero(is_skewed).tolist())
    # Checkpoint to keep the generated ids stable. They let range partitioning split duplicate rows.
    skewed_df = materialize(
        source_df.filter(in_skewed_source).withColumn(
            "copy", F.monotonically_increasing_id()
        )
    )
    numbered_df = with_row_number(skewed_df, ["hash", "copy"], "turn")
    rebalanced_df = numbered_df.select("row", "hash", to_source_id(F.col("turn") - 1))
    added_counts = _even_parts(sizes[is_skewed].sum(), num_sources)
    return (
        source_df.filter(~in_skewed_source).union(rebalanced_df),
        np.where(is_skewed, 0, sizes) + added_counts,
    )


def _row_index_in_partition(partition_col: str, *order: Column | str) -> Column:
    return F.row_number().over(Window.partitionBy(partition_col).orderBy(*order)) - 1


def _with_segment(rows: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Add each row's target `segment` by an unrolled binary search of its source's offsets."""
    rank_offsets = _array_literal(
        matrix.cumsum(axis=1) - matrix, "array<array<bigint>>"
    )
    offsets_df = rows.sparkSession.range(1).select(
        F.posexplode(rank_offsets).alias("source", "cuts")
    )
    rows = rows.join(F.broadcast(offsets_df), "source").withColumn("segment", F.lit(0))
    for bit in reversed(range((matrix.shape[1] - 1).bit_length())):
        probe = F.col("segment") + 2**bit
        should_advance = F.get("cuts", probe) <= F.col("rank")
        rows = rows.withColumn(
            "segment", F.when(should_advance, probe).otherwise(F.col("segment"))
        )
    return rows.drop("cuts")


def _even_parts(total: int, num_parts: int) -> list[int]:
    return [
        total // num_parts + (part < total % num_parts) for part in range(num_parts)
    ]


def _array_literal(values: np.ndarray, data_type: str) -> Column:
    """Build an array literal that is sent to the JVM in one call rather than one per element."""
    return F.from_json(F.lit(json.dumps(values.tolist())), data_type)
