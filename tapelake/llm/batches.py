"""Helpers for the array code that runs inside tasks.

Texts reach that code as UTF-8 bytes, a slice at a time, so a task's working memory follows the
slice and the longest single text rather than the partition.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2**20


def iter_text_chunks(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts in order, in lists of about `SLICE_BYTES`. A null becomes an empty text."""
    for part in iter_array_chunks(texts, pc.binary_length(texts)):
        yield part.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_array_chunks(values: pa.Array, sizes: pa.Array) -> Iterator[pa.Array]:
    """Consecutive parts of `values` whose `sizes` add up to about `SLICE_BYTES`."""
    ends = np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)
    cuts = np.flatnonzero(np.diff(ends // SLICE_BYTES)) + 1
    for start, stop in pairwise([0, *cuts.tolist(), len(values)]):
        yield values[start:stop]


def map_texts(
    text: Column | str, function: Callable[[list[bytes]], pa.Array], result_type: str
) -> Column:
    """A column of what `function` returns for each text. Other columns stay in the JVM."""

    def per_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(part) for part in iter_text_chunks(texts)])

    return F.arrow_udf(per_batch, result_type)(text)


def to_struct_array(**fields) -> pa.StructArray:
    """Equally long arrays as one array of structs."""
    return pa.record_batch(fields).to_struct_array()


def to_list_array(values, lengths: np.ndarray) -> pa.ListArray:
    """Cut `values` into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(offsets(lengths), values)


def offsets(lengths) -> np.ndarray:
    """Where each of some consecutive runs starts, and last where they end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def places(lengths: np.ndarray) -> np.ndarray:
    """For consecutive runs of the given lengths, each element's index within its run."""
    bounds = offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def find_sorted(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The index in the ascending `keys` of each wanted value, or -1, by binary search."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)


def extend_ngram_hashes(runs: np.ndarray, following: np.ndarray) -> np.ndarray:
    """From the 64-bit hashes of some word runs and of one more word each, those of the two."""
    mixed = runs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed += following.view(np.uint64)
    return mixed.view(np.int64)
