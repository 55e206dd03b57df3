"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with counts of the bytes that followed them. A byte is
encoded in the longest matching context. If it was never seen in that context, an escape is encoded
and the model backs off to the next shorter context, excluding the bytes that the escape ruled out
(method C with exclusion). The model is static, so a text's code length is an exact sum over its
bytes. The predicted language is the one with the shortest code length.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.errors import ConfigurationError
from tapelake.llm.batches import (
    SLICE_BYTES,
    find_sorted,
    map_texts,
    offsets,
    to_struct_array,
    iter_text_chunks,
)
from tapelake.operators.ranking import top_per_key
from tapelake.session import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# An n-gram is a context plus the next byte, packed into a signed 64-bit integer, last byte lowest.
MAX_ORDER = 6
# Bits allowed above a language's limit, so one name or key cannot get a short text rejected.
SPARE_BITS = 256

_LETTER_PATTERN = regex.compile(r"\p{L}")


class ContextTree:
    """Static PPM model for one language, built from sorted n-grams and counts at each order."""

    def __init__(
        self, counts_by_order: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> None:
        self.levels = []
        # The empty context backs off to a uniform distribution over all 256 bytes.
        backoff_ngrams = np.arange(256)
        backoff_probs = np.full(256, 1 / 256)
        for order, (ngrams, counts) in enumerate(counts_by_order):
            contexts, starts, n_distinct = np.unique(
                ngrams >> 8, return_index=True, return_counts=True
            )
            total = np.add.reduceat(counts, starts) + n_distinct
            probs = counts / np.repeat(total, n_distinct)
            backoff_idx = find_sorted(
                backoff_ngrams, ngrams & _ngram_mask(max(order - 1, 0))
            )
            # An escape excludes this context's bytes, so renormalize the lower-order probabilities.
            remaining_mass = 1 - np.add.reduceat(backoff_probs[backoff_idx], starts)
            escape_bits = np.log2(
                np.where(n_distinct < 256, remaining_mass * total / n_distinct, 1)
            )
            self.levels.append((ngrams, -np.log2(probs), contexts, escape_bits))
            backoff_ngrams, backoff_probs = ngrams, probs

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given its context."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for order in reversed(range(len(self.levels))):
            known_ngrams, known_bits, contexts, escape_bits = self.levels[order]
            suffixes = ngrams[pending] & _ngram_mask(order)
            idx = find_sorted(known_ngrams, suffixes)
            matched = idx >= 0
            bits[pending[matched]] += known_bits[idx[matched]]
            pending = pending[~matched]
            idx = find_sorted(contexts, suffixes[~matched] >> 8)
            bits[pending[idx >= 0]] += escape_bits[idx[idx >= 0]]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """Per-language context trees, sorted by language name, and bits-per-byte limits."""

    order: int
    trees: Mapping[str, ContextTree]
    limits: Mapping[str, float] = field(default_factory=dict)

    def code_lengths(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return total code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for rows, starts, ngrams in _iter_ngrams(texts, self.order):
            codes, distinct = pd.factorize(ngrams, sort=True, size_hint=2**16)
            for column, tree in enumerate(self.trees.values()):
                bits[rows, column] += np.add.reduceat(
                    tree.code_lengths(distinct)[codes], starts
                )
        return bits

    def classify(self, texts: Sequence[bytes]) -> pa.StructArray:
        """Return the predicted language, its probability and the bits per byte for each text."""
        langs = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        bits_per_byte = np.full(len(texts), np.nan)
        rows = [
            i
            for i, text in enumerate(texts)
            if _LETTER_PATTERN.search(text.decode(errors="replace"))
        ]
        if rows and self.trees:
            bits = self.code_lengths([texts[row] for row in rows])
            min_bits = bits.min(axis=1)
            langs[rows] = np.array(list(self.trees), object)[bits.argmin(axis=1)]
            score[rows] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[rows] = min_bits / [len(texts[row]) for row in rows]
        return to_struct_array(
            lang=pa.array(langs, pa.string()),
            score=score,
            bits_per_byte=pa.array(bits_per_byte, from_pandas=True),
        )


def fit(
    labelled: DataFrame,
    order: int = 4,
    sample_documents: int = 1000,
    max_grams: int = 2_000_000,
) -> LanguageModel:
    """Fit a model with contexts of up to `order` bytes on `text` where `lang` is not null.

    Each language is trained on the full texts of at most `sample_documents` ids, sampled by a hash
    of `doc_id`. Null and empty texts add no counts. The model is sent to every task, so the rarest
    contexts are pruned until the trees hold at most `max_grams` n-grams in total.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ConfigurationError(f"The order must be from 0 to {MAX_ORDER}.")
    masks = F.array(*(F.lit(_ngram_mask(k)).cast("long") for k in range(order + 1)))
    by_context = Window.partitionBy("lang", "order", F.shiftright("gram", 8))
    # A context is never more frequent than its suffix, so pruning only removes whole branches.
    magnitude = F.when(
        F.col("order") > 0, F.length(F.bin(F.sum("n").over(by_context)))
    ).otherwise(64)
    counts = materialize(
        _sample_per_language(labelled, sample_documents)
        .mapInArrow(
            partial(_count_ngrams, order=order), "lang string, gram long, n long"
        )
        .select("lang", "gram", "n", F.posexplode(masks).alias("order", "mask"))
        .groupBy("lang", "order", F.col("gram").bitwiseAND(F.col("mask")).alias("gram"))
        .agg(F.sum("n").alias("n"))
        .withColumn("magnitude", magnitude)
    )
    min_magnitude, total_ngrams = 64, 0
    for level, ngram_count in sorted(
        counts.groupBy("magnitude").count().collect(), reverse=True
    ):
        total_ngrams += ngram_count
        if total_ngrams <= max_grams:
            min_magnitude = level
    pruned_counts = (
        counts.where(F.col("magnitude") >= min_magnitude)
        .drop("magnitude")
        .toArrow()
        .to_pandas()
    )
    trees = {
        lang: ContextTree(
            [
                (group["gram"].to_numpy(), group["n"].to_numpy())
                for _, group in lang_counts.groupby("order")
            ]
        )
        for lang, lang_counts in pruned_counts.sort_values("gram").groupby("lang")
    }
    return LanguageModel(order, trees)


def identify_language(text: Column | str, model: LanguageModel) -> Column:
    """Classify the full text and return a struct of `lang`, `score` and `bits_per_byte`.

    The score is the language's posterior probability under a uniform prior. Ties are broken by
    language name. The result is `und` with score 0 if the text is null or has no letters, or if
    the model is empty.
    """
    fields = "lang: string, score: double, bits_per_byte: double"
    return map_texts(text, model.classify, f"struct<{fields}>")


def calibrate(
    model: LanguageModel,
    held_out: DataFrame,
    margin: float = 1.25,
    min_documents: int = 20,
) -> LanguageModel:
    """Return a copy of the model with per-language limits computed from all labelled held-out rows.

    Each limit is `margin` times the 99th percentile of bits per byte over the language's correctly
    classified texts. Fewer than `min_documents` such texts is too small a sample to set a limit.
    """
    labelled = held_out.where(F.isnotnull("lang"))
    predictions = labelled.select(
        F.col("lang").cast("string"), identify_language("text", model).alias("found")
    )
    # Rounding bounds the number of distinct values that an exact percentile has to hold.
    p99 = F.percentile(F.round("found.bits_per_byte", 2), 0.99)
    limits = (
        predictions.where(F.col("lang") == F.col("found.lang"))
        .groupBy("lang")
        .agg((margin * p99).alias("limit"), F.count("found.bits_per_byte").alias("n"))
        .where(F.col("n") >= min_documents)
    )
    return replace(model, limits=dict(limits.select("lang", "limit").collect()))


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 12.0,
) -> DataFrame:
    """Keep rows whose predicted language scores at least `min_score`, without modifying them.

    A text in an unseen script still gets a prediction, but escapes at every byte, so
    `max_bits_per_byte` rejects it. An unseen language in a known script is rejected when it exceeds
    the limit from `calibrate` by more than `SPARE_BITS`. An empty model cannot score texts, so it
    keeps every text that contains a letter.
    """
    if not model.trees:
        return docs.where(F.col("text").rlike(_LETTER_PATTERN.pattern))
    prediction = identify_language("text", model)
    limit = F.lit(max_bits_per_byte)
    if model.limits:
        lang_limits = F.create_map(
            *(F.lit(part) for pair in model.limits.items() for part in pair)
        )
        tolerance = F.try_divide(F.lit(SPARE_BITS), F.octet_length("text"))
        limit = F.least(
            limit, F.try_element_at(lang_limits, prediction["lang"]) + tolerance
        )
    return docs.where(
        (prediction["score"] >= min_score) & (prediction["bits_per_byte"] <= limit)
    )


def _sample_per_language(labelled: DataFrame, documents: int) -> DataFrame:
    """Sample each language's texts by lowest `doc_id` hash, prefiltering to avoid a full sort."""
    sample_key = (F.xxhash64("doc_id") / 2.0**64 + 0.5).alias("draw")
    docs = labelled.where(F.isnotnull("lang")).select(
        F.col("lang").cast("string"), "text", sample_key
    )

    def filter_by_limit(limits: DataFrame) -> DataFrame:
        return docs.join(F.broadcast(limits), "lang").where(
            F.col("draw") <= F.col("limit")
        )

    oversample_fraction = (
        (2 * documents + 100) / F.approx_count_distinct("draw")
    ).alias("limit")
    languages = materialize(docs.groupBy("lang").agg(oversample_fraction))
    if languages.count() > MAX_LANGUAGES:
        raise ConfigurationError(
            f"The labels name more than {MAX_LANGUAGES} languages."
        )
    candidates = filter_by_limit(languages).select("lang", "draw").distinct()
    sampled = top_per_key(candidates, ["lang"], ["draw"], documents)
    return filter_by_limit(
        sampled.groupBy("lang").agg(F.max("draw").alias("limit"))
    ).select("lang", "text")


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            for texts in iter_text_chunks(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                for _, _, ngrams in _iter_ngrams(texts, order):
                    ngram, n = np.unique(ngrams, return_counts=True)
                    yield pa.record_batch(
                        {"lang": pa.repeat(lang, len(n)), "gram": ngram, "n": n}
                    )


def _iter_ngrams(
    texts: Sequence[bytes], order: int
) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    """Generate one n-gram per byte, left-padding each text with newlines.

    Yield (text indices, start offsets, n-grams) for each chunk. Long texts span several chunks.
    """
    padded = [b"\n" * order + text for text in texts]
    for offset in range(0, max(map(len, texts), default=0), SLICE_BYTES):
        rows = [row for row, text in enumerate(texts) if len(text) > offset]
        slices = [padded[row][offset : offset + SLICE_BYTES + order] for row in rows]
        starts = offsets([len(text_slice) for text_slice in slices])[:-1]
        data = b"".join([bytes(7), *slices])
        byte_windows = np.ndarray(len(data) - 7, ">i8", data, strides=(1,))
        ngrams = np.delete(
            byte_windows & _ngram_mask(order), starts[:, None] + np.arange(order)
        )
        yield rows, starts - order * np.arange(len(rows)), ngrams


def _ngram_mask(order: int) -> int:
    return 256 ** (order + 1) - 1
