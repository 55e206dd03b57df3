"""Table-level queries over the corpus operators, each a function `(spark, folder) -> DataFrame`.

The folder contains `documents` (doc_id, text, lang), `benchmark` (item_id, text), `embeddings`
(vec_id, embedding) and `pages` (page_id, url), each stored as `<name>.parquet`.
"""

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.llm import (
    bpe,
    decontamination,
    language_id,
    line_dedup,
    neighbours,
    pii,
    sharding,
    simhash,
    suffix_tree,
    url_filter,
)
from tapelake.llm.batches import to_struct_array

TOKENIZER_FILE = "word_bpe_49k.json"
# PII types that are reported regardless of context words.
BASE_PII_KINDS = ("email", "ip", "card", "phone")
# Explicit allow and block rules, keyed by host and path prefix.
URL_RULES = {
    "net/": url_filter.BLOCK,
    "example.net/en/": url_filter.ALLOW,
    "example.com/de/": url_filter.BLOCK,
    "org/fr/": url_filter.ALLOW,
}


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table_name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as text, mod `num_folds`, is `fold`. False for nulls."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def fit_language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Fit a language identification model on the documents' labels, holding out one third."""
    return language_id.fit(docs.filter(~in_fold(1, 3)))


def fit_calibrated_language_model(docs: DataFrame) -> language_id.LanguageModel:
    """Fit a model with `fit_language_model` and calibrate its thresholds on the held-out third."""
    return language_id.calibrate(fit_language_model(docs), docs.filter(in_fold(1, 3)))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language, its probability and a held-out flag."""
    docs = read_table(spark, folder, "documents")
    prediction = language_id.identify_language("text", fit_language_model(docs))
    return docs.select("doc_id", prediction.alias("found")).select(
        "doc_id",
        in_fold(1, 3).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        "found.score",
        "found.bits_per_byte",
    )


def document_shards(
    spark: SparkSession, folder: str, num_shards: int = 16
) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, with its size and checksum.

    Documents are never split, and size and checksum are computed after the shuffle. Shards are
    balanced by row count, not bytes. Adding a shard reshuffles all rows, so `grown_shard` is null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return sharding.assign_shards(
        read_table(spark, folder, "documents"), num_shards
    ).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model and a unigram baseline.

    One seventh of the documents is held out of training.
    """
    docs = read_table(spark, folder, "documents")
    is_held_out = in_fold(2, 7)
    model = suffix_tree.fit(docs.filter(~is_held_out))
    return suffix_tree.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove from each document the three-line passages that occur earlier in the corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.with_deduplicated_lines(docs)


def pii_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the base PII types."""

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    def filter_spans(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", pii.find_spans("text").alias("found")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("found")).alias("spans"),
        F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("max_score"),
    )


def embedding_neighbours(
    spark: SparkSession, folder: str, relaxation: float = 1.5
) -> DataFrame:
    """Find the five nearest neighbours by cosine for each vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 50 == 0)
    return neighbours.find_nearest_neighbours(
        vectors, queries, k=5, relaxation=relaxation
    )


def tokenize(docs: DataFrame, tokenizer: bpe.Tokenizer, keep_ids: bool) -> DataFrame:
    """Return `doc_id`, `n_tokens`, digests of token ids and decoded text, and optionally ids."""
    fields = "n_tokens: long, ids_sha256: string, decoded_sha256: string"

    def summarize(token_ids: pa.ListArray, decoded: pa.StringArray) -> pa.StructArray:
        offsets = token_ids.offsets.to_numpy()
        flat_ids = token_ids.values.to_numpy().astype("<u4")
        return to_struct_array(
            n_tokens=np.diff(offsets).astype(np.int64),
            ids_sha256=_sha256_digests(
                flat_ids[start:stop] for start, stop in pairwise(offsets)
            ),
            decoded_sha256=_sha256_digests(decoded.cast(pa.binary()).to_pylist()),
            **({"token_ids": token_ids} if keep_ids else {}),
        )

    result_type = f"struct<{fields}{', token_ids: array<int>' if keep_ids else ''}>"
    tokens = bpe.round_trip("text", tokenizer, summarize, result_type)
    return docs.select("doc_id", tokens.alias("tokens")).select("doc_id", "tokens.*")


def document_tokens(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = bpe.load_tokenizer(TOKENIZER_FILE, tokenizer_folder)
    return tokenize(read_table(spark, folder, "documents"), tokenizer, keep_ids=False)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, maximum containment and matched benchmark ids."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.with_benchmark_leaks(
        docs, read_table(spark, folder, "benchmark")
    ).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.coalesce(F.array_max("leaks.containment"), F.lit(0.0)).alias("containment"),
        F.col("leaks.item_id").alias("item_ids"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page by URL rule, falling back to a tree model trained on weak labels."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    model = url_filter.fit(url_filter.generate_weak_labels(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, model).drop("url")


def _sha256_digests(buffers) -> pa.StringArray:
    return pa.array([sha256(buffer).hexdigest() for buffer in buffers], pa.string())
