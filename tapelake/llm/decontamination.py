"""Detect benchmark contamination with a size-partitioned MinHash containment search.

An item's containment in a document is the fraction of its distinct shingles found in that document.
MinHash estimates Jaccard similarity instead, which is near zero when the sizes differ greatly.
Items are therefore partitioned by size, and for each partition a document is split into overlapping
windows of comparable size. The item and window sizes convert the containment threshold into a
minimum Jaccard similarity, which determines how many hash functions the partition needs. An item
that shares any MinHash value with any window is a candidate, and its containment in the full text
is computed exactly. An item shorter than the shingle width is treated as a single shorter shingle
and matched against n-grams of the same length.

Documents are searched without a shuffle. Items are sent to the tasks in blocks sized in bytes.
"""

import math
import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tapelake.errors import ConfigurationError
from tapelake.llm.batches import (
    extend_ngram_hashes,
    find_sorted,
    map_texts,
    offsets,
    places,
)
from tapelake.llm.documents import attach, document_key
from tapelake.operators.ranking import union_all
from tapelake.session import materialize

# Target size of the item texts and signatures indexed for one pass over the documents.
BLOCK_BYTES = 2**25
_SIGNATURE_BYTES = 512
# False negative rate for an item at the threshold whose shingles are scattered across the document.
MISS_PROBABILITY = 1e-6

_WORD_PATTERN = re.compile(r"[^\W_]+")
_MAX_FILTER_BITS = 24
_MATCH_TYPE = "struct<item_id: long, containment: double>"


class Shingles:
    """The 32-bit shingle hashes of a batch of tokenized texts, stored in one flat array."""

    def __init__(self, tokenized_texts: Sequence[list[str]], width: int) -> None:
        lengths = np.array([len(words) for words in tokenized_texts], int)
        self.counts = np.maximum(lengths - width + 1, 0)
        self.starts = offsets(lengths)[:-1]
        hashes = map(xxh3_64_intdigest, chain.from_iterable(tokenized_texts))
        ngram_hashes = token_hashes = np.fromiter(hashes, np.uint64, lengths.sum())
        for length in range(1, width):
            ngram_hashes = extend_ngram_hashes(ngram_hashes[:-1], token_hashes[length:])
        self.hashes = ngram_hashes.astype(np.uint32)

    def distinct(self, row: int) -> np.ndarray:
        """Return the sorted, distinct shingle hashes of one text."""
        return np.unique(
            self.hashes[self.starts[row] : self.starts[row] + self.counts[row]]
        )

    def tiles(self, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Split the selected texts into tiles of `size` shingles.

        Return each tile's text index and a hash matrix with one column per tile. A text's last
        tile is padded with its last shingle.
        """
        n_tiles = -(-self.counts[rows] // size)
        tile_rows = np.repeat(rows, n_tiles)
        idx = np.minimum(
            places(n_tiles) * size + np.arange(size)[:, None],
            self.counts[tile_rows] - 1,
        )
        return tile_rows, self.hashes[self.starts[tile_rows] + idx]


class SizePartition:
    """MinHash signatures of the items with `min_size` to `max_size` distinct shingles."""

    def __init__(
        self,
        items: Shingles,
        rows: np.ndarray,
        min_size: int,
        max_size: int,
        threshold: float,
    ) -> None:
        self.tile = max_size
        self.least_shingles = max(math.floor(threshold * min_size), 1)
        # A window spans two tiles. The item's MinHash occurs in the document with probability
        # `threshold`, and is also a window's MinHash if no other shingle there hashes lower.
        min_jaccard = threshold * min_size / (min_size + 2 * self.tile)
        n_hashes = math.ceil(math.log(MISS_PROBABILITY) / math.log1p(-min_jaccard))
        rng = np.random.default_rng(max_size)
        self.multipliers = rng.integers(2**32, size=n_hashes, dtype=np.uint32) | 1

        tile_rows, tiles = items.tiles(rows, self.tile)
        first_tiles = np.searchsorted(tile_rows, rows)
        signatures = [
            np.minimum.reduceat(mins, first_tiles) for mins in self._minima(tiles)
        ]
        keys = (np.arange(n_hashes)[:, None] << 32 | np.array(signatures)).ravel()
        order = np.argsort(keys)
        self.keys = keys[order]
        self.items = np.tile(rows.astype(np.int32), n_hashes)[order]
        # Nearly every lookup misses, so this Bloom-style filter avoids most binary searches.
        self.maybe = np.zeros(
            2 ** min(len(keys).bit_length() + 8, _MAX_FILTER_BITS), bool
        )
        self.maybe[keys & (len(self.maybe) - 1)] = True

    def _minima(self, tiles: np.ndarray) -> Iterator[np.ndarray]:
        permuted = np.empty_like(tiles)
        for multiplier in self.multipliers:
            yield np.multiply(tiles, multiplier, out=permuted).min(axis=0)

    def candidates(self, docs: Shingles) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (document index, item indices) where a window shares a MinHash with the items."""
        tile_rows, tiles = docs.tiles(
            np.flatnonzero(docs.counts >= self.least_shingles), self.tile
        )
        last_tiles = np.flatnonzero(np.diff(tile_rows))
        hits = []
        for hash_idx, tile_mins in enumerate(self._minima(tiles)):
            window_mins = np.minimum(
                tile_mins, np.append(tile_mins[1:], tile_mins[-1:])
            )
            window_mins[last_tiles] = tile_mins[last_tiles]
            window_idx = np.flatnonzero(
                self.maybe.take(window_mins & (len(self.maybe) - 1))
            )
            keys = hash_idx << 32 | window_mins[window_idx].astype(np.int64)
            start, stop = np.searchsorted(self.keys, [keys, keys + 1])
            hits.append(np.stack([tile_rows[window_idx], start, stop])[:, start < stop])
        hits = np.unique(np.hstack(hits), axis=1)
        rows, row_starts = np.unique(hits[0], return_index=True)
        for row, (_, start, stop) in zip(rows, np.hsplit(hits, row_starts[1:])):
            yield row, self.items[np.repeat(start, stop - start) + places(stop - start)]


class ShingleWidthGroup:
    """Items with the same shingle width, partitioned by size at power-of-two boundaries."""

    def __init__(
        self, ids: list, texts: list[bytes], width: int, threshold: float
    ) -> None:
        self.ids = ids
        self.texts = texts
        self.width = width
        self.threshold = threshold
        tokenized_texts = list(map(_split_words, texts))
        items = Shingles(tokenized_texts, width)
        sizes = np.array(
            [len(_shingle_set(words, width)) for words in tokenized_texts], int
        )
        exponents = np.frexp(sizes)[1]
        groups = (
            np.flatnonzero(exponents == exponent) for exponent in np.unique(exponents)
        )
        self.partitions = [
            SizePartition(items, rows, sizes[rows].min(), sizes[rows].max(), threshold)
            for rows in groups
        ]
        item_hashes = [items.distinct(row) for row in range(len(texts))]
        self.hashes = np.concatenate([items.hashes[:0], *item_hashes])
        self.sizes = sizes
        self.bounds = offsets([len(hashes) for hashes in item_hashes])

    def _within_reach(self, items: np.ndarray, doc_hashes: np.ndarray) -> np.ndarray:
        """Return the candidates whose containment upper bound meets the threshold.

        A missing hash implies a missing shingle. A prefix shared by thousands of questions makes
        them all candidates, so they are pruned in one vectorized pass.
        """
        lengths = self.bounds[items + 1] - self.bounds[items]
        item_hashes = self.hashes[
            np.repeat(self.bounds[items], lengths) + places(lengths)
        ]
        n_missing = np.add.reduceat(
            find_sorted(doc_hashes, item_hashes) < 0, offsets(lengths)[:-1], dtype=int
        )
        return items[
            (self.sizes[items] - n_missing) / self.sizes[items] >= self.threshold
        ]

    def search(
        self, tokenized_texts: Sequence[list[str]]
    ) -> Iterator[tuple[int, int, float]]:
        """Yield (text index, item id, exact containment) for each match."""
        docs = Shingles(tokenized_texts, self.width)
        candidates = {}
        for partition in self.partitions:
            for row, items in partition.candidates(docs):
                candidates.setdefault(row, []).append(np.unique(items))
        for row, doc_candidates in candidates.items():
            items = self._within_reach(
                np.concatenate(doc_candidates), docs.distinct(row)
            )
            doc_shingles = (
                _shingle_set(tokenized_texts[row], self.width) if len(items) else set()
            )
            for item in items:
                item_shingles = _shingle_set(_split_words(self.texts[item]), self.width)
                if (
                    containment := len(item_shingles & doc_shingles)
                    / len(item_shingles)
                ) >= self.threshold:
                    yield row, self.ids[item], containment


class BenchmarkIndex:
    """Index over a block of benchmark items, with `width` capped at each item's word count."""

    def __init__(
        self, ids: list, texts: list[bytes], width: int, threshold: float
    ) -> None:
        widths = np.array([min(len(_split_words(text)), width) for text in texts], int)
        self.groups = []
        for group_width in np.unique(widths[widths > 0]).tolist():
            rows = np.flatnonzero(widths == group_width)
            group_ids = [ids[row] for row in rows]
            group_texts = [texts[row] for row in rows]
            self.groups.append(
                ShingleWidthGroup(group_ids, group_texts, group_width, threshold)
            )

    def search(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the matching item ids and their exact containment for each text."""
        tokenized_texts = list(map(_split_words, texts))
        matches = [[] for _ in texts]
        for group in self.groups:
            for row, item_id, containment in group.search(tokenized_texts):
                matches[row].append((item_id, containment))
        match_type = pa.struct({"item_id": pa.int64(), "containment": pa.float64()})
        return pa.array(matches, pa.list_(match_type))


def with_benchmark_leaks(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a `leaks` array column with the `item_id` and `containment` of each matching item.

    `items` must have `item_id` and `text` columns. Texts are tokenized into case-folded runs of
    letters and digits, so matching ignores spacing, punctuation and case. An item shorter than a
    shingle matches any text that contains all its words consecutively. Null texts and texts without
    words never match. Duplicate documents each get a result, and duplicate items count once. An
    existing `leaks` column is replaced.
    """
    joined, leaks_col = attach(
        docs, _find_leaks(docs, items, shingle_words, threshold, block_bytes)
    )
    empty_array = F.array().cast(f"array<{_MATCH_TYPE}>")
    return joined.withColumn("leaks", F.coalesce(leaks_col, empty_array)).drop(
        leaks_col
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Drop rows in which `with_benchmark_leaks` finds an item, leaving the rest unchanged."""
    joined, leaks_col = attach(
        docs, _find_leaks(docs, items, shingle_words, threshold, BLOCK_BYTES)
    )
    return joined.filter(F.isnull(leaks_col)).drop(leaks_col)


def _find_leaks(
    docs: DataFrame, items: DataFrame, width: int, threshold: float, block_bytes: int
) -> DataFrame:
    """Return each contaminated document's `key`, with its sorted matches in `fact`."""
    if width < 1 or not 0 < threshold <= 1:
        raise ConfigurationError(
            "Shingles need a word, and the threshold must be in (0, 1]."
        )
    benchmark = items.select(
        F.col("item_id").cast("long"), F.col("text").cast("binary")
    )
    benchmark = benchmark.filter(F.isnotnull("text")).distinct()
    total_bytes = (
        benchmark.agg(F.sum(F.length("text") + _SIGNATURE_BYTES)).first()[0] or 0
    )
    n_blocks = max(1, math.ceil(total_bytes / block_bytes))
    results = []
    for block_id in range(n_blocks):
        block = benchmark.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id
        ).toArrow()
        index = BenchmarkIndex(
            block["item_id"].to_pylist(), block["text"].to_pylist(), width, threshold
        )
        matches = map_texts("text", index.search, f"array<{_MATCH_TYPE}>")
        keyed = docs.select(document_key().alias("key"), "text")
        results.append(
            materialize(keyed.select("key", F.explode(matches).alias("match")))
        )
    return (
        union_all(results)
        .groupBy("key")
        .agg(F.sort_array(F.collect_set("match")).alias("fact"))
    )


def _split_words(text: bytes) -> list[str]:
    return _WORD_PATTERN.findall(text.decode(errors="replace").casefold())


def _shingle_set(words: list[str], width: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[start:] for start in range(width))))
