"""Near-duplicate detection using SimHash fingerprints and pivot-based filtering.

A pivot distance table holds each fingerprint's Hamming distance to a set of reference fingerprints.
By the triangle inequality, two fingerprints' distances to a pivot differ by at most their distance
to each other. Pairs whose difference exceeds the threshold are pruned before the exact comparison.

A single table for the whole corpus would still have quadratically many pairs to prune. Large sets
of fingerprints are therefore split into overlapping buckets (cells) such that every close pair
shares a bucket, and each bucket gets its own table. Identical fingerprints are deduplicated first.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tapelake.errors import ConfigurationError
from tapelake.llm.batches import map_texts
from tapelake.llm.components import connected_components, compute_spanning_edges
from tapelake.llm.documents import attach, document_key, row_hash
from tapelake.operators.joins import broadcast_if_small
from tapelake.operators.ranking import union_all
from tapelake.session import materialize, repartition_by_keys

HASH_SEED = 42
NUM_PIVOTS = 32
MAX_BUCKET_ROWS = 1024


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash by strict bitwise majority over the shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. Each shingle's words are
    joined by spaces, and repeated shingles count every time. Text shorter than a shingle forms a
    single shingle. Null text and text without words have fingerprint 0.
    """
    return map_texts(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "long"
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its group.

    Groups are connected components of fingerprints within Hamming distance `max_distance`. Texts
    without words are matched like any others. All rows are returned, including those with null or
    duplicate ids. `component_id` is null only if every id in the component is null.
    """
    groups_df = _with_canonical_keys(docs, shingle_words, max_distance)
    return groups_df.select(
        "key.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one unmodified row per group: the one with the smallest id, nulls last.

    Ties are broken by hashes of the text and of the whole row.
    """
    groups_df = _with_canonical_keys(docs, shingle_words, max_distance)
    duplicate_keys_df = (
        groups_df.groupBy("key")
        .agg(
            F.bool_and(F.col("key") == F.col("leader")).alias("fact"),
            F.count("*").alias("rows"),
        )
        .filter(~F.col("fact") | (F.col("rows") > 1))
    )
    flagged_df, is_canonical_col = attach(docs, duplicate_keys_df)
    # Nearly all keys are unique, so only shuffle the rows that share a canonical key.
    tied_groups = (
        flagged_df.filter(F.col(is_canonical_col))
        .drop(is_canonical_col)
        .groupBy(document_key())
    )
    deduplicated_df = tied_groups.agg(
        F.min_by(F.struct("*"), row_hash()).alias("row")
    ).select("row.*")
    return (
        flagged_df.filter(F.isnull(is_canonical_col))
        .drop(is_canonical_col)
        .union(deduplicated_df)
    )


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    num_pivots: int = NUM_PIVOTS,
    cell_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return spanning edges (`node` to smaller `parent`) over close, distinct fingerprints."""
    if not 0 <= max_distance < 64 or cell_rows < 2**max_distance or num_pivots < 1:
        raise ConfigurationError(
            "Cells must hold 2 ** max_distance rows, and tables need a pivot."
        )
    bucketed_df = _bucket_fingerprints(
        fingerprints.select("fingerprint"), max_distance, cell_rows
    )
    pivots = np.random.default_rng(HASH_SEED).integers(
        2**64, size=num_pivots, dtype=np.uint64
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket_ids, hashes in _rebatch_by_bucket(batches):
            node, parent = compute_spanning_edges(
                *_find_close_pairs(bucket_ids, hashes, pivots, max_distance)
            )
            yield pa.record_batch({"node": node, "parent": parent})

    partitioned_df = repartition_by_keys(bucketed_df, "cell").sortWithinPartitions(
        "cell"
    )
    return partitioned_df.mapInArrow(find_edges, "node long, parent long")


def _with_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its group's smallest key as `leader`."""
    if shingle_words < 1:
        raise ConfigurationError("A shingle needs at least one word.")
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        docs.select(document_key().alias("key"), fingerprint_col)
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    roots_df = connected_components(link_fingerprints(distinct_df, max_distance))

    def with_root(df: DataFrame) -> DataFrame:
        joined_df = df.join(roots_df.toDF("fingerprint", "root"), "fingerprint", "left")
        return joined_df.withColumn("root", F.coalesce("root", "fingerprint"))

    canonical_keys_df = (
        with_root(distinct_df).groupBy("root").agg(F.min("first").alias("leader"))
    )
    return (
        with_root(fingerprints_df)
        .join(materialize(canonical_keys_df), "root")
        .drop("root")
    )


def _bucket_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Replicate fingerprints into buckets of at most `cell_rows` rows, identified by `cell`.

    The bits that vary within an oversized bucket are divided into `max_distance + 1` bands. A close
    pair must match on at least one band, so the bucket is split once per band, by that band's
    value. Each split fixes at least one more bit, so this terminates even for dense clusters.
    """
    # Start with a single bucket. A literal would make Spark plan the join below as a nested loop.
    pending_df = fingerprints.withColumn("cell", F.col("fingerprint").bitwiseAND(0))
    completed_dfs = []
    varying_bits = (
        F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint")).alias("varying")
    )
    while True:
        stats_df = pending_df.groupBy("cell").agg(
            F.count("*").alias("rows"), varying_bits
        )
        band_masks = _split_bit_mask(F.col("varying"), max_distance + 1).alias("parts")
        oversized_df = broadcast_if_small(
            stats_df.filter(F.col("rows") > cell_rows).select("cell", band_masks)
        )
        if not oversized_df.count():
            return union_all([*completed_dfs, pending_df])
        joined_df = pending_df.join(oversized_df, "cell", "left")
        completed_dfs.append(joined_df.filter(F.isnull("parts")).drop("parts"))
        exploded_df = joined_df.withColumn("part", F.explode("parts"))
        sub_bucket_id = F.xxhash64(
            "cell", "part", F.col("fingerprint").bitwiseAND(F.col("part"))
        )
        pending_df = materialize(
            exploded_df.select("fingerprint", sub_bucket_id.alias("cell"))
        )


def _split_bit_mask(mask: Column, num_bands: int) -> Column:
    """Distribute the set bits of `mask` round-robin into an array of `num_bands` masks."""
    single_bits = F.expr("transform(sequence(0, 63), bit -> shiftleft(1L, bit))")
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(mask) != 0)

    def build_band_mask(band: int) -> Column:
        band_bits = F.filter(set_bits, lambda _, index: index % num_bands == band)
        return F.aggregate(
            band_bits, F.lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.array(*map(build_band_mask, range(num_bands)))


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup batches sorted by `cell` into 2 x n (cell, fingerprint) arrays of whole buckets."""
    buffered = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered, [batch["cell"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        complete_buckets, buffered = np.hsplit(
            rows, [np.searchsorted(rows[0], rows[0, -1])]
        )
        yield complete_buckets
    yield buffered


def _find_close_pairs(
    bucket_ids: np.ndarray,
    fingerprints: np.ndarray,
    pivots: np.ndarray,
    max_distance: int,
) -> np.ndarray:
    """Return same-bucket pairs within `max_distance` as a 2 x n array, pruning with the pivots."""
    hashes = fingerprints.view(np.uint64)
    pivot_dists = np.bitwise_count(hashes[:, None] ^ pivots).astype(np.int8)
    order = np.lexsort((pivot_dists[:, 0], bucket_ids))
    bucket_ids = bucket_ids[order]
    hashes = hashes[order]
    pivot_dists = pivot_dists[order]
    # After sorting, each row is directly followed by the candidates that pass the first pivot.
    pairs = [np.empty((2, 0), np.uint64)]
    left = np.arange(len(hashes))
    for offset in count(1):
        left = left[left + offset < len(hashes)]
        in_range = pivot_dists[left + offset, 0] - pivot_dists[left, 0] <= max_distance
        left = left[in_range & (bucket_ids[left + offset] == bucket_ids[left])]
        if not len(left):
            return np.hstack(pairs).view(np.int64)
        candidates = left[
            np.abs(pivot_dists[left] - pivot_dists[left + offset]).max(axis=1)
            <= max_distance
        ]
        candidate_pairs = np.stack([hashes[candidates], hashes[candidates + offset]])
        pairs.append(
            candidate_pairs[
                :,
                np.bitwise_count(candidate_pairs[0] ^ candidate_pairs[1])
                <= max_distance,
            ]
        )


def _compute_fingerprints(texts: Sequence[bytes], shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(texts):
        words = text.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        hashes = np.fromiter(
            map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        majority_bits[row] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return pa.array(np.packbits(majority_bits).view("<i8"))
