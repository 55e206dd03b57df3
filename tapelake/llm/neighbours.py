"""Approximate nearest neighbour search by cosine similarity, with a vantage-point tree per shard.

For unit vectors, Euclidean distance is a metric that ranks pairs as cosine similarity does. Each
node splits its rows at the median distance from a vantage point, and the triangle inequality gives
a lower bound on a query's distance to each half. That bound is multiplied by `relaxation` before
it is compared with the query's current k-th distance. Factor 1 is an exact search; larger factors
prune more and may miss a neighbour, though never one that many times nearer than the k-th result.

The vectors are shuffled only once. Queries are broadcast in blocks of bounded size, and each task
searches its partition one shard at a time, keeping a running top k across trees. Partitions are
searched in groups of increasing size, and a task emits a row only if it outranks the query's k-th
result from earlier groups. Each group therefore shuffles a few dozen rows per query, regardless of
its partition count.
"""

import math
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.errors import ConfigurationError
from tapelake.operators.ranking import top_per_key, union_all
from tapelake.session import materialize

# Vector components per shard or query block: 32 MiB in double precision.
PART_COMPONENTS = 2**22
LEAF_ROWS = 64
# Size of the first partition group, and the per-group growth factor of total partitions searched.
WAVE_GROWTH = 16

# Floating-point tolerances for a cosine from a matrix product and for a distance derived from it.
_COSINE_SLACK, _DISTANCE_SLACK = 1e-12, 1e-6
_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"


class Vectors(NamedTuple):
    """Vector ids in ascending order, with their values and Euclidean norms."""

    ids: np.ndarray
    values: np.ndarray
    norms: np.ndarray

    def take(self, rows: np.ndarray) -> "Vectors":
        """Select rows by index array or boolean mask."""
        return Vectors(self.ids[rows], self.values[rows], self.norms[rows])

    def directions(self) -> np.ndarray:
        """Return the vectors normalized to unit length."""
        return self.values / self.norms[:, None]


class _Node(NamedTuple):
    vantage: np.ndarray
    # (min distance, max distance, subtree) for the inner and the outer half.
    halves: list[tuple[float, float, "_Node | int"]]


class VantagePointTree:
    """A vantage-point tree over one shard, with vectorized traversal for a block of queries."""

    def __init__(self, rows: Vectors, leaf_size: int = LEAF_ROWS) -> None:
        self.rows = rows
        self.points = rows.directions()
        self.leaves = []
        self.root = self._grow(np.arange(len(rows.ids)), leaf_size)

    def _grow(self, indices: np.ndarray, leaf_size: int) -> _Node | int:
        if len(indices) <= leaf_size:
            self.leaves.append(indices)
            return len(self.leaves) - 1
        # Pick the point farthest from the centroid for the widest spread of distances.
        points = self.points[indices]
        vantage = points[np.argmin(points @ points.mean(axis=0))].copy()
        distance = _cosine_to_euclidean(points @ vantage)
        halves = [
            (
                distance[half[0]],
                distance[half[-1]],
                self._grow(indices[half], leaf_size),
            )
            for half in np.array_split(np.argsort(distance, kind="stable"), 2)
        ]
        return _Node(vantage, halves)

    def search(self, top_k: "Nearest", relaxation: float) -> None:
        """Search each query's own leaf for an initial radius, then other leaves within range."""
        all_queries = np.arange(len(top_k.points))
        initial_leaf = np.empty(len(all_queries), int)

        def traverse(
            node: _Node | int, query_idx: np.ndarray, backtrack: bool
        ) -> Iterator[tuple]:
            if not len(query_idx):
                return
            if not isinstance(node, _Node):
                yield node, query_idx
                return
            distance = _cosine_to_euclidean(top_k.points[query_idx] @ node.vantage)
            inside = distance <= node.halves[0][1]
            for in_half, (min_dist, max_dist, child) in zip(
                (inside, ~inside), node.halves
            ):
                bound = (
                    np.maximum(min_dist - distance, distance - max_dist)
                    - _DISTANCE_SLACK
                )
                visit_mask = (
                    bound * relaxation <= top_k.radius(query_idx)
                    if backtrack
                    else in_half
                )
                yield from traverse(child, query_idx[visit_mask], backtrack)

        for leaf, query_idx in traverse(self.root, all_queries, backtrack=False):
            initial_leaf[query_idx] = leaf
            top_k.offer(query_idx, self.rows.take(self.leaves[leaf]))
        for leaf, query_idx in traverse(self.root, all_queries, backtrack=True):
            top_k.offer(
                query_idx[initial_leaf[query_idx] != leaf],
                self.rows.take(self.leaves[leaf]),
            )


class Nearest:
    """The running top-k neighbours of each query in a block, and the number of pairs compared.

    `threshold_score` and `threshold_id` give each query's k-th result from earlier searches, which
    new candidates must outrank.
    """

    def __init__(
        self,
        queries: Vectors,
        k: int,
        threshold_score: np.ndarray | float = -np.inf,
        threshold_id: np.ndarray | int = 0,
    ) -> None:
        self.queries = queries
        self.points = queries.directions()
        self.k = k
        self.compared = 0
        self.bar_score = np.reshape(threshold_score, (-1, 1))
        self.bar_id = np.reshape(threshold_id, (-1, 1))
        self.scores = np.full((len(queries.ids), k), self.bar_score)
        self.ids = np.full(self.scores.shape, self.bar_id, np.int64)

    def radius(self, query_idx: np.ndarray) -> np.ndarray:
        """Return each query's k-th neighbour distance, or infinity until k have been found."""
        return _cosine_to_euclidean(self.scores[query_idx, -1])

    def offer(self, query_idx: np.ndarray, rows: Vectors) -> None:
        """Score candidate rows against the given queries and update their top k."""
        # Chunk the queries to bound memory: if all rows tie, every pair is rescored individually.
        chunk_size = max(1, PART_COMPONENTS // rows.values.size)
        for start in range(0, len(query_idx), chunk_size):
            self._compare(query_idx[start : start + chunk_size], rows)

    def _compare(self, query_idx: np.ndarray, rows: Vectors) -> None:
        approx_scores = self.points[query_idx] @ rows.directions().T
        approx_scores[self.queries.ids[query_idx, None] == rows.ids] = -np.inf
        self.compared += approx_scores.size
        cutoff = np.maximum(self.scores[query_idx, -1], -1)
        if approx_scores.shape[1] > self.k:
            cutoff[cutoff == -1] = np.partition(approx_scores[cutoff == -1], -self.k)[
                :, -self.k
            ]
        query_pos, row_pos = np.nonzero(
            approx_scores >= cutoff[:, None] - _COSINE_SLACK
        )

        # Matrix product rounding depends on position. Rescore each pair so that equal vectors tie.
        left = self.queries.take(query_idx[query_pos])
        right = rows.take(row_pos)
        exact_scores = (left.values * right.values).sum(axis=1) / (
            left.norms * right.norms
        )
        updated_idx = np.unique(query_idx[query_pos])
        query_keys = np.concatenate(
            [np.repeat(updated_idx, self.k), query_idx[query_pos]]
        )
        scores = np.concatenate([self.scores[updated_idx].ravel(), exact_scores])
        ids = np.concatenate([self.ids[updated_idx].ravel(), right.ids])
        order = np.lexsort((ids, -scores, query_keys))
        top_idx = order[
            np.searchsorted(query_keys[order], updated_idx)[:, None] + np.arange(self.k)
        ]
        self.scores[updated_idx], self.ids[updated_idx] = scores[top_idx], ids[top_idx]

    def to_batch(self) -> pa.RecordBatch:
        """Return one row per (query, neighbour) pair that outranks the query's threshold."""
        is_new = (self.scores != self.bar_score) | (self.ids != self.bar_id)
        query_ids = np.repeat(self.queries.ids, is_new.sum(axis=1))
        columns = {
            "query_id": query_ids,
            "vec_id": self.ids[is_new],
            "score": self.scores[is_new],
        }
        return pa.record_batch(columns)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    relaxation: float = 1.0,
    part_components: int = PART_COMPONENTS,
) -> DataFrame:
    """Return each query's top `k` as `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own id, and ties go
    to the smaller id. Rows with a null id are ignored, as are vectors that are null, empty or zero
    or have a null or non-finite component. Only vectors of the same dimension are compared.
    Duplicate ids within a dimension keep the lexicographically smallest embedding. An empty input
    returns no rows.
    """
    if k < 1 or relaxation < 1:
        raise ConfigurationError("Both k and the relaxation must be at least 1.")
    corpus_df = materialize(
        _deduplicate_by_id(_filter_valid_vectors(vectors)).sortWithinPartitions(
            "length", "vec_id"
        )
    )
    query_df = materialize(_deduplicate_by_id(_filter_valid_vectors(queries)))
    # Besides each query vector, a task stores a score and an id per neighbour.
    total_components = query_df.agg(F.sum(F.col("length") + 2 * k)).first()[0] or 0
    num_blocks = max(1, math.ceil(total_components / part_components))
    results = []
    for block_id in range(num_blocks):
        block = query_df.where(
            F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)) == block_id
        )
        top_k_df = vectors.sparkSession.createDataFrame(
            [], f"{_NEIGHBOUR_SCHEMA}, rank int"
        ).limit(0)
        for group_df in _iter_partition_groups(corpus_df):
            top_k_df = _update_top_k(
                top_k_df, block, group_df, k, relaxation, part_components
            )
        results.append(top_k_df)
    return union_all(results).select("query_id", "rank", "vec_id", "score")


def _iter_partition_groups(df: DataFrame) -> Iterator[DataFrame]:
    """Yield growing partition ranges. `df` must be checkpointed so its partitions are stable."""
    start, stop = 0, WAVE_GROWTH
    while start < df.rdd.getNumPartitions():
        yield df.where(F.spark_partition_id().between(start, stop - 1))
        start, stop = stop, stop * WAVE_GROWTH


def _update_top_k(
    top_k_df: DataFrame,
    block: DataFrame,
    group_df: DataFrame,
    k: int,
    relaxation: float,
    shard_components: int,
) -> DataFrame:
    """Search one partition group for a block of queries and merge the results into `top_k_df`."""
    thresholds_df = top_k_df.where(F.col("rank") == k).select(
        "query_id", "score", "vec_id"
    )
    query_df = block.join(
        thresholds_df.toDF("vec_id", "bar_score", "bar_id"), "vec_id", "left"
    )
    broadcast_queries = group_df.sparkSession.sparkContext.broadcast(
        query_df.toArrow().sort_by("vec_id")
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for dim, dim_batches in groupby(
            _split_by_dimension(batches), lambda batch: batch["length"][0]
        ):
            queries = broadcast_queries.value.filter(pc.field("length") == dim)
            if not len(queries):
                continue
            threshold_score = queries["bar_score"].fill_null(-np.inf).to_numpy()
            threshold_id = queries["bar_id"].fill_null(0).to_numpy()
            top_k = Nearest(read_vectors(queries), k, threshold_score, threshold_id)
            for shard in _iter_shards(
                dim_batches, max(1, shard_components // dim.as_py())
            ):
                tree = VantagePointTree(
                    _limit_duplicate_vectors(read_vectors(shard), k + 1)
                )
                tree.search(top_k, relaxation)
            yield top_k.to_batch()

    candidates_df = group_df.mapInArrow(
        search_partition, _NEIGHBOUR_SCHEMA
    ).unionByName(top_k_df.drop("rank"))
    updated_df = materialize(
        top_per_key(candidates_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    )
    broadcast_queries.unpersist()
    return updated_df


def _split_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches sorted by vector dimension so that each holds a single dimension."""
    for batch in batches:
        for dim in batch["length"].unique():
            yield batch.filter(pc.equal(batch["length"], dim))


def _iter_shards(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of `rows` rows each. The last table may be smaller."""
    buffered = []
    for batch in batches:
        remaining = pa.Table.from_batches([*buffered, batch])
        while len(remaining) >= rows:
            yield remaining[:rows]
            remaining = remaining[rows:]
        buffered = remaining.to_batches()
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered)


def recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if `exact_df` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(*join_keys).join(
        retrieved_df.select(*join_keys, F.lit(1).alias("hit")), join_keys, "left"
    )
    return joined_df.agg(
        F.coalesce(F.avg(F.coalesce("hit", F.lit(0))), F.lit(1.0))
    ).first()[0]


def read_vectors(table: pa.Table) -> Vectors:
    """Load vectors sorted by id, scaling each by a power of two to avoid overflow in the cosine."""
    table = table.sort_by("vec_id")
    flat = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    values = flat.reshape(len(table), -1)
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return Vectors(
        table["vec_id"].to_numpy(), values, np.sqrt((values * values).sum(axis=1))
    )


def _limit_duplicate_vectors(rows: Vectors, max_copies: int) -> Vectors:
    """Keep the first `max_copies` of each vector. Duplicates tie, so later ids miss the top k."""
    vector_bytes = pd.Series([row.tobytes() for row in rows.values], dtype=object)
    return rows.take(
        vector_bytes.groupby(vector_bytes, sort=False).cumcount().to_numpy()
        < max_copies
    )


def _cosine_to_euclidean(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so a finite maximum rules both out.
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    dim = F.size("embedding")
    is_finite = (min_value > -math.inf) & (max_value < math.inf)
    has_no_nulls = F.size(F.array_compact("embedding")) == dim
    valid_df = rows.where(
        F.isnotnull("vec_id")
        & is_finite
        & has_no_nulls
        & ((min_value != 0) | (max_value != 0))
    )
    return valid_df.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").alias("embedding"),
        dim.alias("length"),
    )


def _deduplicate_by_id(rows: DataFrame) -> DataFrame:
    """Keep one row per dimension and id. Map-side aggregation stops a hot id filling a shard."""
    return rows.groupBy("length", "vec_id").agg(F.min("embedding").alias("embedding"))
