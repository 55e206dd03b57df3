"""Five-stage pipeline from raw documents to token ids. Each stage reads the previous one's output.

Every stage is a function `(spark, docs, sf_dir) -> DataFrame`, where `sf_dir` is the input table
directory. All but the last preserve the input columns, including any beyond `doc_id`, `text` and
`lang`. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.llm import bpe, decontamination, language_id, line_dedup, queries, simhash
from tapelake.session import scratch_folder

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22


def _configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a size.

    Both the JVM and the Python worker hold each batch and its result outside the executor heap.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or do not confidently match a known language.

    The model is trained on labeled rows. Unlabeled rows are scored and filtered too.
    """
    _configure_arrow_batch_size(spark)
    return language_id.filter_by_language_score(
        docs, queries.fit_calibrated_language_model(docs)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first occurrence, and drop texts left blank.

    Null and empty input texts are kept. `n_chars` is recomputed if the column exists.
    """
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row in each SimHash cluster. Texts with no words form one cluster."""
    _configure_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that contain at least 80% of a benchmark item's five-word shingles.

    Null and empty texts are kept.
    """
    _configure_arrow_batch_size(spark)
    benchmark_df = queries.read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs, benchmark_df, shingle_words=5, threshold=0.8
    )


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, plus digests of the ids and of the decoded text.

    A null text produces no tokens.
    """
    _configure_arrow_batch_size(spark)
    return queries.tokenize(
        docs, bpe.load_tokenizer(queries.TOKENIZER_FILE), keep_ids=True
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each stage's output to shared storage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    tmp_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{tmp_dir}/{name}")
        docs = spark.read.parquet(f"{tmp_dir}/{name}")
    return docs
