"""Text scoring with a word-level probabilistic suffix tree.

Each node is a context, an n-gram of preceding tokens, and its parent is the same context without
the oldest token. A context is retained if it is frequent and its next-token distribution diverges
from its parent's. Each token is predicted from the longest retained suffix of its history.

Counts cover all training texts, so the tree is a table that grows with the corpus. It stores one
`lift` per n-gram (column `run`): the log10 factor by which the n-gram, as a context and as a
context plus successor, changes the parent's prediction. Lifts accumulate from the root to the
longest retained suffix, so a text's score is its base score plus the lifts of all its n-grams. The
most frequent n-grams are broadcast; the rest are looked up through a shuffle, for one subset of
the texts per pass.

Texts are split on ASCII whitespace, with A to Z lowercased, and end with a boundary token. The same
token precedes each text. Tokens and n-grams are identified by 64-bit hashes.
"""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tapelake.errors import ConfigurationError
from tapelake.llm import lookups
from tapelake.llm.batches import (
    extend_ngram_hashes,
    to_list_array,
    offsets,
    iter_text_chunks,
)
from tapelake.llm.documents import document_key
from tapelake.operators.ranking import union_all
from tapelake.session import materialize, shared_folder
from tapelake.sources.filesystem import temporary_folder

# A space can never be a word, so it marks text boundaries.
_BOUNDARY_TOKEN = b" "
_BOUNDARY_HASH = np.uint64(xxh3_64_intdigest(_BOUNDARY_TOKEN)).astype(np.int64)
# Number of tokens a task pre-aggregates before emitting their counts.
_BLOCK_TOKENS = 2**20
# Target number of tokens per hash bucket when aggregating counts.
_BUCKET_TOKENS = 2**19
# Number of most frequent words that are shuffled as two-byte IDs instead of hashes.
_NUMBERED_WORDS = 2**16 - 1
# Target number of rare n-grams, or bytes of text, per lookup bucket.
_BUCKET_RUNS, _BUCKET_TEXT_BYTES = 2**20, 2**27
# Score texts in several passes so that only one pass's lookups are on disk at a time.
_NUM_PASSES = 4
# Columns summed per text. A rare n-gram contributes to the first three.
_SUM_COLUMNS = ("n_known", "log_counts", "lift", "n_tokens", "copies")
# A fuller filter passes more false positives to the exact count or lookup; results are unaffected.
_MAX_FILTER_CELLS = 2**22
_BLOOM_FILTER_SHIFTS = (46, 52, 58)
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class NgramBloomFilter:
    """A Bloom filter over a table of `size` n-grams, each setting three bits of one 64-bit cell."""

    def __init__(self, ngrams: DataFrame, size: int) -> None:
        self.size = size
        self.cells = np.zeros(
            min(2 ** (size // 3).bit_length(), _MAX_FILTER_CELLS), np.int64
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(run, {shift}) & 63))"
            for shift in _BLOOM_FILTER_SHIFTS
        )
        cell = F.col("run").bitwiseAND(len(self.cells) - 1).alias("cell")
        with _shuffle_cleanup_enabled(ngrams.sparkSession):
            cell_masks = (
                ngrams.groupBy(cell)
                .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
                .toArrow()
            )
        self.cells[cell_masks["cell"].to_numpy()] = cell_masks["bits"].to_numpy()

    def may_hold(self, ngrams: np.ndarray) -> np.ndarray:
        """Test each n-gram for membership. False positives can occur, but false negatives cannot."""
        masks = np.bitwise_or.reduce(
            [1 << (ngrams >> shift & 63) for shift in _BLOOM_FILTER_SHIFTS]
        )
        return self.cells[ngrams & (len(self.cells) - 1)] & masks == masks


@dataclass(frozen=True)
class SuffixTree:
    """Broadcast state: `log_count` and `lift` of common n-grams, and a Bloom filter of the rest."""

    depth: int
    common: pd.DataFrame
    rare: NgramBloomFilter

    def walk(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score a token block against the common n-grams and collect the rare candidates.

        Returns each text's `_SUM_COLUMNS` over common n-grams, the number of n-grams to look up
        for each text, and the hashes of those n-grams.
        """
        # One row per token, and one column per length of the n-grams ending at that token.
        hashes = np.zeros((len(tokens), self.depth + 1), np.int64)
        lift = np.zeros(len(tokens))
        is_rare = np.zeros(hashes.shape, bool)
        log_counts = np.zeros(len(tokens))
        ends = np.arange(1, len(tokens))
        for context_len, (ngrams, in_one_text) in enumerate(
            _iter_ngrams(tokens, self.depth + 1)
        ):
            ends = ends[ends >= context_len]
            ends = ends[in_one_text[ends - context_len]]
            common_idx = self.common.index.get_indexer(ngrams[ends - context_len])
            maybe_in_tree = common_idx >= 0
            hits = ends[maybe_in_tree]
            misses = ends[~maybe_in_tree]
            common_idx = common_idx[maybe_in_tree]
            lift[hits] += self.common["lift"].to_numpy()[common_idx]
            if context_len == 0:
                log_counts[hits] = self.common["log_count"].to_numpy()[common_idx]
            hashes[misses, context_len] = candidates = ngrams[misses - context_len]
            is_rare[misses, context_len] = maybe_in_tree[~maybe_in_tree] = (
                self.rare.may_hold(candidates)
            )
            # An n-gram can only be in the tree if its suffix is.
            ends = ends[maybe_in_tree]

        boundaries = np.flatnonzero(tokens == _BOUNDARY_HASH)
        starts = boundaries[:-1]
        per_token = (log_counts > 0, log_counts, lift)
        sums = [
            np.add.reduceat(values[1:], starts, dtype=float) for values in per_token
        ]
        n_rare = np.add.reduceat(
            is_rare[1:].ravel(), starts * (self.depth + 1), dtype=int
        )
        sums = np.column_stack([*sums, np.diff(boundaries), np.ones(len(starts))])
        return sums, n_rare, hashes[is_rare]


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted tree with its full n-gram table, token count and vocabulary size.

    `runs` has a row for every training word, retained context and frequent successor of a retained
    context, with the n-gram hash `run`, its `length`, count `n`, `lift` and `is_context` flag.
    `rare_runs` is the subset of rows that is not broadcast.
    """

    tree: SuffixTree
    runs: DataFrame
    rare_runs: DataFrame
    tokens: int
    vocabulary: int


def fit(
    docs: DataFrame,
    depth: int = 3,
    min_count: int = 5,
    penalty: float = 0.5,
    smoothing: float = 5.0,
    broadcast_runs: int = 2**20,
) -> SuffixTreeModel:
    """Learn contexts of up to `depth` tokens from the `text` column, treating null as empty.

    A successor is frequent if it follows its context at least `min_count` times, regardless of
    corpus size. A context is retained if its count times its Kullback-Leibler divergence from its
    parent exceeds `penalty` times ln(tokens) per frequent successor, or if it has a retained child.
    Its distribution is smoothed with `smoothing` pseudo-counts from the parent's. The root uses
    add-one smoothing, with a single count for all unseen words. Rows are not deduplicated, and
    empty input gives an empty vocabulary. At most `broadcast_runs` n-grams are broadcast; this
    limit does not affect scores.
    """
    if depth < 0 or min_count < 1 or smoothing <= 0:
        raise ConfigurationError(
            "Depth must not be negative; count and smoothing must be above 0."
        )
    texts, n = docs.select("text"), F.col("n")
    with _temporary_tables(docs.sparkSession) as checkpoint:
        partial_counts = texts.mapInArrow(_count_words, "run long, n long")
        word_counts = checkpoint(partial_counts.groupBy("run").agg(F.sum(n).alias("n")))
        totals = word_counts.agg(
            F.coalesce(F.sum(n), F.lit(0)), F.count("*"), F.count_if(n >= min_count)
        )
        n_tokens, vocab_size, n_frequent = totals.first()
        root_prob = (n + 1) / (n_tokens + vocab_size + 1)
        prev_level = word_counts.where(n >= min_count).withColumns(
            {"suffix": F.lit(0), "total": F.lit(n_tokens), "p": root_prob}
        )
        levels = []
        buckets = math.ceil(n_tokens / _BUCKET_TOKENS)
        word_index = _get_most_frequent_words(prev_level, n_tokens)
        while n_frequent and len(levels) < depth:
            bloom_filter = NgramBloomFilter(prev_level, n_frequent)
            frequent_ngrams = _find_frequent_ngrams(
                texts, len(levels) + 2, bloom_filter, word_index, buckets, min_count
            )
            prev_level = checkpoint(
                _smooth(checkpoint(frequent_ngrams), prev_level, smoothing)
            )
            levels.append(prev_level)
            n_frequent = prev_level.count()

        lift_dfs = _prune(
            levels, penalty * math.log(max(n_tokens, 1)), smoothing, checkpoint
        )
        unigrams = word_counts.selectExpr(
            "1 AS length", "run", "n", "0D AS lift", "false AS is_context"
        )
        ngrams = _materialize(
            union_all([unigrams, *lift_dfs])
            .groupBy("length", "run", "n")
            .agg(F.sum("lift").alias("lift"), F.max("is_context").alias("is_context"))
        )
    tree, rare_ngrams = _split_by_frequency(ngrams, len(levels), broadcast_runs)
    return SuffixTreeModel(tree, ngrams, rare_ngrams, n_tokens, vocab_size)


def score(docs: DataFrame, model: SuffixTreeModel) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

    Both scores are log10 probabilities of the whole text: `score` under the full tree, `base_score`
    under its root alone. Known tokens are those seen in training. A null text is treated as empty,
    which counts as one token. Rows with null or duplicate IDs are scored independently.
    """
    keyed_docs = docs.select("doc_id", "text", F.xxhash64(document_key()).alias("key"))
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = (
        max(model.tree.rare.size // _BUCKET_RUNS, text_bytes // _BUCKET_TEXT_BYTES) + 1
    )
    broadcast_tree = docs.sparkSession.sparkContext.broadcast(model.tree)
    score_partition = partial(_score_blocks, tree=broadcast_tree, buckets=buckets)
    rare_scores = _compute_ngram_scores(model.rare_runs)
    n_passes = _NUM_PASSES if model.tree.rare.size else 1
    pass_results = []
    for pass_idx in range(n_passes):
        texts = keyed_docs.where(F.pmod("key", n_passes) == pass_idx).select(
            "key", "text"
        )
        requests = texts.mapInArrow(score_partition, lookups.REQUEST_SCHEMA)
        pass_results.append(
            _materialize(
                lookups.lookup_and_sum(requests, rare_scores, buckets, _SUM_COLUMNS)
            )
        )

    # Rows with the same ID and text share a key and were summed together, so divide by their count.
    n_known, log_counts, lift, n_tokens = (
        F.col(name) / F.col("copies") for name in _SUM_COLUMNS[:-1]
    )
    base_score = log_counts - n_tokens * math.log10(model.tokens + model.vocabulary + 1)
    return keyed_docs.join(union_all(pass_results), "key", "left").select(
        "doc_id",
        n_tokens.cast("long").alias("n_tokens"),
        n_known.cast("long").alias("n_known"),
        base_score.alias("base_score"),
        (base_score + lift).alias("score"),
    )


def _score_blocks(
    batches: Iterator[pa.RecordBatch], tree: Broadcast, buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's sums over common n-grams and its lookup requests for rare ones."""
    for batch in batches:
        keys = batch["key"].to_numpy()
        for tokens in _iter_token_blocks([batch]):
            sums, n_rare, rare_hashes = tree.value.walk(tokens)
            block_keys, keys = np.split(keys, [len(sums)])
            yield from lookups.build_requests(
                block_keys, sums, n_rare, rare_hashes, buckets
            )


def _materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame with shuffle cleanup, so shuffle files do not accumulate on disk."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        # A DataFrame reads the setting when it is created, so create a new one.
        return materialize(rows.select("*"))


@contextmanager
def _temporary_tables(
    spark: SparkSession,
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like `_materialize` that writes compressed tables, deleted on exit."""
    with temporary_folder(spark, shared_folder(spark)) as folder:

        def checkpoint(rows: DataFrame) -> DataFrame:
            path = f"{folder}/{uuid.uuid4().hex}"
            with _shuffle_cleanup_enabled(spark):
                rows.write.parquet(path, compression="zstd")
            return spark.read.schema(rows.schema).parquet(path)

        yield checkpoint


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _get_most_frequent_words(word_counts: DataFrame, n_tokens: int) -> pd.Index:
    """Return the words to dictionary-encode. A minimum relative frequency bounds the sort size."""
    ranked = word_counts.where(F.col("n") > n_tokens >> 22).orderBy(F.desc("n"), "run")
    return pd.Index(
        ranked.limit(_NUMBERED_WORDS).select("run").toArrow()["run"].to_numpy()
    )


def _find_frequent_ngrams(
    texts: DataFrame,
    length: int,
    shorter: NgramBloomFilter,
    numbered: pd.Index,
    buckets: int,
    min_count: int,
) -> DataFrame:
    """Return each frequent n-gram `run`, its count `n`, and its `context` and `suffix` (n-1)-grams.

    Most n-grams turn out to be rare, so counts are shuffled as arrays rather than one row each.
    An n-gram is encoded as 1-based word IDs, where 0 refers to the next hash in `others`.
    """

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        word_ids, unencoded_hashes, counts = (
            pc.list_flatten(bucket[name]).to_numpy()
            for name in ("numbers", "others", "n")
        )
        word_hashes = np.append(0, numbered)[word_ids.view(np.uint16)]
        word_hashes[word_ids == 0] = unencoded_hashes
        sub_ngrams = word_hashes.reshape(-1, length).T.copy()
        while len(sub_ngrams) > 2:
            sub_ngrams = extend_ngram_hashes(sub_ngrams[:-1], sub_ngrams[1:])
        context, suffix = sub_ngrams
        unique_ngrams, codes, unique_idx = _factorize_ngrams(
            extend_ngram_hashes(context, suffix)
        )
        totals = np.zeros(len(unique_ngrams), np.int64)
        np.add.at(totals, codes, counts.astype(np.int64))
        columns = {
            "run": unique_ngrams,
            "context": context[unique_idx],
            "suffix": suffix[unique_idx],
            "n": totals,
        }
        return pa.table(columns).filter(totals >= min_count)

    count_partition = partial(
        _count_ngrams,
        length=length,
        shorter=shorter,
        numbered=numbered,
        buckets=buckets,
    )
    packed_schema = (
        "bucket long, numbers array<short>, others array<long>, n array<int>"
    )
    return (
        texts.mapInArrow(count_partition, packed_schema)
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket, "run long, context long, suffix long, n long")
    )


def _smooth(ngrams: DataFrame, shorter: DataFrame, smoothing: float) -> DataFrame:
    """Add each n-gram's context `total` and `parent`, and its last token's smoothed probability `p`."""
    parent_stats = shorter.selectExpr(
        "run AS suffix", "n AS parent_n", "total AS parent_total", "p AS parent_p"
    )
    contexts = shorter.selectExpr("run AS context", "n AS total", "suffix AS parent")
    smoothed_prob = (F.col("n") + smoothing * F.col("parent_p")) / (
        F.col("total") + smoothing
    )
    return (
        ngrams.join(parent_stats, "suffix")
        .join(contexts, "context")
        .withColumn("p", smoothed_prob)
    )


def _prune(
    levels: Sequence[DataFrame],
    successor_penalty: float,
    smoothing: float,
    checkpoint: Callable[[DataFrame], DataFrame],
) -> Iterator[DataFrame]:
    """Prune bottom-up, yielding the lifts of retained contexts and their frequent successors."""
    n, total, parent_total, n_infrequent = map(
        F.col, ("n", "total", "parent_total", "others")
    )
    gain = n * F.log(n / total * parent_total / F.col("parent_n")) - successor_penalty
    # Pool all infrequent successors of a context into one extra outcome.
    infrequent_ratio = (
        n_infrequent / total * parent_total / (parent_total - F.col("parent_n"))
    )
    diverges = (
        F.col("gain")
        + F.when(n_infrequent > 0, n_infrequent * F.log(infrequent_ratio)).otherwise(0)
        > 0
    )
    infrequent_weight = F.when(
        n_infrequent > 0, n_infrequent / (1 - F.col("parent_p"))
    ).otherwise(0)
    backoff = F.log10((infrequent_weight + smoothing) / (total + smoothing)).alias(
        "backoff"
    )

    retained = None
    for length, level in reversed(list(enumerate(levels, 1))):
        contexts = level.groupBy("context", "parent", "total", "parent_total").agg(
            (total - F.sum(n)).alias("others"),
            F.sum("parent_n").alias("parent_n"),
            F.sum("parent_p").alias("parent_p"),
            F.sum(gain).alias("gain"),
        )
        if retained is None:
            contexts = contexts.where(diverges)
        else:
            required_parents = retained.selectExpr(
                "parent AS context", "true AS needed"
            ).distinct()
            contexts = contexts.join(required_parents, "context", "left").where(
                diverges | F.col("needed")
            )
        retained = checkpoint(contexts.select("context", "parent", "total", backoff))
        yield retained.selectExpr(
            f"{length} AS length",
            "context AS run",
            "total AS n",
            "backoff AS lift",
            "true AS is_context",
        )
        # A frequent successor has its own probability, so cancel out its context's backoff weight.
        successors = level.join(
            retained.select("context", "backoff"), "context"
        ).selectExpr(
            f"{length + 1} AS length",
            "run",
            "n",
            "log10(p / parent_p) - backoff AS lift",
            "false AS is_context",
        )
        yield checkpoint(successors)


def _split_by_frequency(
    ngrams: DataFrame, depth: int, max_common: int
) -> tuple[SuffixTree, DataFrame]:
    """Split the n-grams into a tree to broadcast and a table of rare n-grams.

    The count threshold is the lowest power of two that leaves at most `max_common` common n-grams.
    """
    bit_length = F.length(F.bin("n"))
    histogram = sorted(ngrams.groupBy(bit_length).count().collect(), reverse=True)
    min_bits, n_ngrams = 64, 0
    for n_bits, count in histogram:
        n_ngrams += count
        if n_ngrams <= max_common:
            min_bits = n_bits
    common = _compute_ngram_scores(ngrams.where(bit_length >= min_bits))
    rare = ngrams.where(bit_length < min_bits)
    common = common.drop("known").toArrow().to_pandas().set_index("run")
    return (
        SuffixTree(depth, common, NgramBloomFilter(rare, n_ngrams - len(common))),
        rare,
    )


def _compute_ngram_scores(ngrams: DataFrame) -> DataFrame:
    """Return each n-gram's score terms: its `lift` and, for unigrams, `known` and `log_count`."""
    return ngrams.selectExpr(
        "run",
        "double(length = 1) AS known",
        "if(length = 1, log10(n + 1), 0) AS log_count",
        "lift",
    )


def _hash_tokens(texts: Sequence[bytes]) -> np.ndarray:
    """Hash all words into one array, with a boundary token before, between and after the texts."""
    words = [_BOUNDARY_TOKEN]
    for text in texts:
        words += text.lower().split()
        words.append(_BOUNDARY_TOKEN)
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words)).view(
        np.int64
    )


def _iter_token_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    buffer = []
    for batch in batches:
        for texts in iter_text_chunks(batch["text"]):
            buffer.append(_hash_tokens(texts)[1:])
            if sum(map(len, buffer)) >= _BLOCK_TOKENS:
                block = np.concatenate([[_BOUNDARY_HASH], *buffer])
                buffer = []
                yield block
    if buffer:
        yield np.concatenate([[_BOUNDARY_HASH], *buffer])


def _iter_ngrams(
    tokens: np.ndarray, max_length: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length from 1, yield n-grams by start position and a mask of those in one text."""
    ngrams = tokens
    in_one_text = np.ones(len(tokens) - 1, bool)
    yield ngrams, np.ones(len(tokens), bool)
    for length in range(2, max_length + 1):
        ngrams = extend_ngram_hashes(ngrams[:-1], ngrams[1:])
        yield ngrams, in_one_text
        in_one_text = in_one_text[:-1] & (tokens[length - 1 : -1] != _BOUNDARY_HASH)


def _factorize_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique n-grams, each input's code, and one input index per unique n-gram."""
    codes, unique_ngrams = pd.factorize(ngrams)
    unique_idx = np.empty(len(unique_ngrams), np.int64)
    unique_idx[codes] = np.arange(len(ngrams))
    return unique_ngrams, codes, unique_idx


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for tokens in _iter_token_blocks(batches):
        word_hashes, counts = np.unique(tokens[1:], return_counts=True)
        yield pa.record_batch({"run": word_hashes, "n": counts})


def _count_ngrams(
    batches: Iterator[pa.RecordBatch],
    length: int,
    shorter: NgramBloomFilter,
    numbered: pd.Index,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each block's candidate n-gram counts, grouped by bucket.

    An n-gram can only be frequent if both its context and its suffix are.
    """
    for tokens in _iter_token_blocks(batches):
        *_, (sub_ngrams, _), (ngrams, in_one_text) = _iter_ngrams(tokens, length)
        maybe_frequent = shorter.may_hold(sub_ngrams)
        candidate_idx = np.flatnonzero(
            in_one_text & maybe_frequent[:-1] & maybe_frequent[1:]
        )
        unique_ngrams, codes, unique_idx = _factorize_ngrams(ngrams[candidate_idx])
        counts = np.bincount(codes)
        bucket_ids = unique_ngrams % buckets
        # Sort by count within each bucket, since adjacent equal counts compress well.
        order = np.argsort(bucket_ids << 32 | counts)
        token_idx = (candidate_idx[unique_idx[order], None] + np.arange(length)).ravel()
        word_ids = (numbered.get_indexer(tokens) + 1).astype(np.int16)[token_idx]
        nonempty_buckets, bucket_sizes = np.unique(bucket_ids, return_counts=True)
        unencoded_idx = np.flatnonzero(word_ids == 0)
        n_unencoded = np.diff(
            np.searchsorted(unencoded_idx, offsets(bucket_sizes * length))
        )
        yield pa.record_batch(
            {
                "bucket": nonempty_buckets,
                "numbers": to_list_array(word_ids, bucket_sizes * length),
                "others": to_list_array(tokens[token_idx[unencoded_idx]], n_unencoded),
                "n": to_list_array(counts[order].astype(np.int32), bucket_sizes),
            }
        )
