"""Look up each document's hashes in a table of any size and sum the values per document.

A join would shuffle one row with the document key for every hash. Instead, hashes are shuffled as
arrays, one per document block and table bucket, and only their sums are returned. A task holds one
bucket in memory and streams the requests against it, regardless of how often a hash is requested.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.llm.batches import to_list_array, offsets

REQUEST_SCHEMA = (
    "bucket long, kind long, keys array<long>, sizes array<int>, hashes array<long>,"
    " sums array<double>"
)
# Row kinds, in processing order within a bucket: table entries, lookup requests, precomputed sums.
_ENTRIES, _WANTED, _SETTLED = range(3)


def build_requests(
    keys: np.ndarray,
    sums: np.ndarray,
    sizes: np.ndarray,
    hashes: np.ndarray,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Build requests for a block of documents, each with a key, partial `sums` and `sizes` hashes."""
    yield _build_request_batch(
        np.zeros(1, np.int64),
        _SETTLED,
        keys=_to_singleton_list_array(keys),
        sums=_to_singleton_list_array(sums),
    )
    if not len(hashes):
        return
    bucket = hashes % buckets
    doc_idx = np.repeat(np.arange(len(keys)), sizes)
    pairs, pair_counts = np.unique(bucket * len(keys) + doc_idx, return_counts=True)
    bucket_ids, starts, n_keys = np.unique(
        pairs // len(keys), return_index=True, return_counts=True
    )
    yield _build_request_batch(
        bucket_ids,
        _WANTED,
        keys=to_list_array(keys[pairs % len(keys)], n_keys),
        sizes=to_list_array(pair_counts.astype(np.int32), n_keys),
        hashes=to_list_array(
            hashes[np.argsort(bucket, kind="stable")],
            np.add.reduceat(pair_counts, starts),
        ),
    )


def lookup_and_sum(
    requests: DataFrame, table: DataFrame, buckets: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Add the looked-up values to the partial sums for each `key` and return them as `sum_cols`.

    The table has a column of unique hashes, followed by value columns for the leading sums. Hashes
    missing from the table contribute zero. Documents with the same key are summed together.
    """
    n_values = len(table.columns) - 1
    entries = table.mapInArrow(
        lambda batches: (_pack_entries(b, buckets) for b in batches), REQUEST_SCHEMA
    )
    # Route sums back by source partition, not by block: a retried task may form different blocks.
    source_partition = F.spark_partition_id()
    bucket = F.when(F.col("kind") == _SETTLED, F.col("source") % buckets).otherwise(
        F.col("bucket")
    )
    output_schema = ", ".join(["key long", *(f"{name} double" for name in sum_cols)])
    return (
        requests.withColumn("source", source_partition)
        .withColumn("bucket", bucket)
        .unionByName(entries, allowMissingColumns=True)
        .repartitionById(buckets, F.col("bucket").cast("int"))
        .sortWithinPartitions("bucket", "kind")
        .mapInArrow(
            lambda batches: _resolve_requests(batches, n_values, len(sum_cols)),
            "source int, keys array<long>, sums array<double>",
        )
        .repartition("source")
        .mapInArrow(
            lambda batches: (_sum_by_key(batch, sum_cols) for batch in batches),
            output_schema,
        )
        .groupBy("key")
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
    )


def _pack_entries(batch: pa.RecordBatch, buckets: int) -> pa.RecordBatch:
    hashes, *values = (column.to_numpy() for column in batch.columns)
    order = np.argsort(hashes % buckets)
    bucket_ids, sizes = np.unique(hashes % buckets, return_counts=True)
    sums = to_list_array(np.column_stack(values)[order].ravel(), sizes * len(values))
    return _build_request_batch(
        bucket_ids, _ENTRIES, hashes=to_list_array(hashes[order], sizes), sums=sums
    )


def _resolve_requests(
    batches: Iterator[pa.RecordBatch], n_values: int, n_sums: int
) -> Iterator[pa.RecordBatch]:
    # A missing hash gets index -1, which selects the all-zero last row of `values`.
    index = pd.Index([], np.int64)
    values = np.zeros((1, n_values))
    for (_, kind), group in groupby(_split_by_bucket_and_kind(batches), itemgetter(0)):
        group_batches = map(itemgetter(1), group)
        if kind == _ENTRIES:
            entries = pa.Table.from_batches(group_batches)
            index = pd.Index(_flatten_column(entries, "hashes"))
            values = np.append(
                _flatten_column(entries, "sums"), np.zeros(n_values)
            ).reshape(-1, n_values)
        elif kind == _SETTLED:
            yield from (
                batch.select(["source", "keys", "sums"]) for batch in group_batches
            )
        else:
            for batch in group_batches:
                entry_idx = index.get_indexer(_flatten_column(batch, "hashes"))
                sizes = _flatten_column(batch, "sizes")
                sums = np.zeros((len(sizes), n_sums))
                starts = offsets(sizes)[:-1]
                for column in range(n_values):
                    sums[:, column] = np.add.reduceat(values[entry_idx, column], starts)
                packed = to_list_array(
                    sums.ravel(),
                    pc.list_value_length(batch["keys"]).to_numpy() * n_sums,
                )
                yield batch.select(["source", "keys"]).append_column(
                    batch.field("sums"), packed
                )


def _split_by_bucket_and_kind(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    """Split batches wherever bucket or kind changes, yielding ((bucket, kind), slice) pairs."""
    for batch in batches:
        bucket = batch["bucket"].to_numpy()
        kind = batch["kind"].to_numpy()
        boundaries = np.flatnonzero(np.diff(bucket) | np.diff(kind)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield (bucket[start], kind[start]), batch[start:stop]


def _sum_by_key(batch: pa.RecordBatch, sum_cols: Sequence[str]) -> pa.RecordBatch:
    codes, keys = pd.factorize(_flatten_column(batch, "keys"))
    sums = _flatten_column(batch, "sums").reshape(-1, len(sum_cols)).T
    return pa.record_batch(
        [keys, *(np.bincount(codes, values) for values in sums)], ["key", *sum_cols]
    )


def _build_request_batch(
    buckets: np.ndarray, kind: int, **columns: pa.ListArray
) -> pa.RecordBatch:
    """Build a batch matching `REQUEST_SCHEMA`. Omitted list columns default to empty lists."""
    dtypes = {
        "keys": np.int64,
        "sizes": np.int32,
        "hashes": np.int64,
        "sums": np.float64,
    }
    defaults = {
        name: to_list_array(np.zeros(0, dtype), np.zeros_like(buckets))
        for name, dtype in dtypes.items()
    }
    sort_keys = {"bucket": buckets, "kind": np.full_like(buckets, kind)}
    return pa.record_batch(sort_keys | defaults | columns)


def _to_singleton_list_array(values: np.ndarray) -> pa.ListArray:
    return to_list_array(values.ravel(), [values.size])


def _flatten_column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    return pc.list_flatten(table[name]).to_numpy()
