"""Feature tables: terms, vocabularies, TF-IDF weights and standardised market features."""

from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapelake.ml import solver, tasks
from tapelake.ml.datasets import NUMERIC_FEATURES, TrainingSet
from tapelake.ml.solver import (
    DEFAULT_HYPERPARAMETERS,
    TERM_SEPARATOR,
    Hyperparameters,
    TermIndex,
)
from tapelake.operators.joins import broadcast_if_small
from tapelake.session import materialize, repartition_by_keys, task_count

# Pickle these modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(solver)
cloudpickle.register_pickle_by_value(tasks)

_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Symbols with the same training days share a TF-IDF computation. The cap avoids oversized tasks.
_SYMBOLS_PER_COHORT = 16

SCALED_FEATURE_NAMES = dict(
    zip(
        NUMERIC_FEATURES,
        ("z_return", "z_volatility", "z_news_count", "z_finance_ratio"),
    )
)


def extract_daily_terms(dataset: TrainingSet) -> DataFrame:
    """Tokenise each day's text into unigram and bigram `terms`, removing stop words first."""
    tokens = F.regexp_extract_all(F.lower("headline_text"), F.lit(_TOKEN_PATTERN), 0)
    words = F.filter(tokens, lambda token: ~token.isin(list(dataset.stop_words)))
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.zip_with(
        "words", next_words, lambda left, right: F.concat(left, F.lit(" "), right)
    )
    return dataset.texts.withColumn("words", words).select(
        "date", F.concat("words", F.array_compact(bigrams)).alias("terms")
    )


def count_terms(dataset: TrainingSet) -> DataFrame:
    """Compute the term frequency (`tf`) for each date and term."""
    # With a plain `explode`, Spark would tokenise each text again to check for an empty array.
    return (
        extract_daily_terms(dataset)
        .select("date", F.explode_outer("terms").alias("term"))
        .where(F.col("term").isNotNull())
        .groupBy("date", "term")
        .agg(F.count("*").cast("int").alias("tf"))
    )


def group_sessions_with_terms(
    dataset: TrainingSet, by: str
) -> tuple[GroupedData, TermIndex]:
    """Group the sessions that have text and return them with an index for term lookups.

    Term counts are broadcast when small enough, so a task does not receive a copy per session.
    """
    # One delimited string per day transfers to Python much faster than an array of short strings.
    entries = F.sort_array(F.collect_list(F.concat_ws(TERM_SEPARATOR, "term", "tf")))
    packed = F.array_join(entries, TERM_SEPARATOR).alias("terms")
    dates = dataset.texts.select("date")
    daily_terms = dates.join(
        count_terms(dataset).groupBy("date").agg(packed), "date", "left"
    ).fillna("")
    if not dataset.texts_fit_broadcast:
        return _repartition_and_group(
            dataset.attach(dataset.sessions, daily_terms), by
        ), TermIndex(dataset.text_day)
    terms_by_day = dict(daily_terms.select(F.unix_date("date"), "terms").collect())
    index = TermIndex(
        dataset.text_day, daily_terms.sparkSession.sparkContext.broadcast(terms_by_day)
    )
    return (
        _repartition_and_group(
            dataset.attach(dataset.sessions, dataset.per_day(dates)), by
        ),
        index,
    )


def _repartition_and_group(df: DataFrame, by: str) -> GroupedData:
    # Group costs are skewed, so use twice the usual number of partitions to balance the load.
    return df.repartition(2 * task_count(df.sparkSession), by).groupBy(by)


def vocabulary(
    train_set: TrainingSet,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
    by: str = "symbol",
) -> DataFrame:
    """Return the most frequent terms and their smoothed `idf` for each value of `by`.

    Every row is a document, so a day's text counts once for each row of that day. Each group
    is processed in a single task, with its size bounded by the number of calendar days.
    """
    doc_counts = (
        train_set.documents(by).groupBy(by, "date").agg(F.count("*").alias("copies"))
    )
    groups, index = group_sessions_with_terms(
        replace(train_set, sessions=doc_counts, text_day="date"), by
    )
    stats_schema = StructType.fromDDL(
        "term string, doc_freq long, term_count long, documents long"
    )

    def select_group_terms(table: pa.Table) -> pa.Table:
        return tasks.select_frequent_terms(table, by, index, params)

    top_terms = groups.applyInArrow(
        select_group_terms,
        StructType([doc_counts.schema[by], *stats_schema]).toNullable(),
    )
    idf = F.log((1 + F.col("documents")) / (1 + F.col("doc_freq"))) + 1
    return top_terms.select(by, "term", "doc_freq", "term_count", idf.alias("idf"))


def tfidf_weights(
    dataset: TrainingSet,
    vocab: DataFrame,
    by: str = "symbol",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Compute the `tf` and TF-IDF `weight` of each session's `vocab` terms, keyed by `by` and date.

    Term frequency is sublinear, and each day's weights are L2-normalised. Sessions are cogrouped
    with vocabularies before expanding to one row per term, to avoid shuffling or sorting the
    expanded rows. The output includes the `vocab` columns and the session columns in `carry`.
    """
    documents = dataset.documents(by, *carry).dropna(subset=[by])
    groups, index = group_sessions_with_terms(
        replace(dataset, sessions=documents, text_day="date"), by
    )
    day_schema = documents.drop(by).schema
    weight_schema = StructType.fromDDL("tf int, weight double")
    schema = StructType([*vocab.schema, *day_schema, *weight_schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def compute_group_weights(group_docs: pa.Table, group_vocab: pa.Table) -> pa.Table:
        if not len(group_docs) or not len(group_vocab):
            return arrow_schema.empty_table()
        return tasks.compute_term_weights(
            group_docs, group_vocab, index, day_schema.names
        ).cast(arrow_schema)

    return groups.cogroup(_repartition_and_group(vocab, by)).applyInArrow(
        compute_group_weights, schema
    )


def build_symbol_vocabularies(
    dataset: TrainingSet, params: Hyperparameters = DEFAULT_HYPERPARAMETERS
) -> DataFrame:
    """Build each symbol's vocabulary from its `train` rows, once per distinct set of days."""
    sessions, deduplicated = _deduplicate_by_day_set(dataset)
    symbols = sessions.select("symbol", "day_set").distinct()
    return symbols.join(
        _fit_vocabulary(deduplicated, params, "day_set"), "day_set"
    ).drop("day_set")


def compute_symbol_weights(
    dataset: TrainingSet, params: Hyperparameters = DEFAULT_HYPERPARAMETERS
) -> DataFrame:
    """Compute each session's TF-IDF weights using its symbol's vocabulary.

    Weights are computed once per cohort, then exploded to the cohort's symbols.
    """
    sessions = materialize(dataset.documents("symbol", "split"))
    symbol_rank = F.row_number().over(Window.partitionBy("day_set").orderBy("symbol"))
    cohort = F.xxhash64("day_set", F.ceil(symbol_rank / _SYMBOLS_PER_COHORT)).alias(
        "cohort"
    )
    cohort_days = (
        sessions.join(_hash_day_sets(sessions).select("symbol", cohort), "symbol")
        .groupBy("cohort", "date", "split")
        .agg(F.collect_list("symbol").alias("symbols"))
    )
    cohort_dataset = replace(
        dataset, sessions=materialize(cohort_days), text_day="date"
    )
    vocab = _fit_vocabulary(cohort_dataset, params, "cohort").select(
        "cohort", "term", "idf"
    )
    weights = tfidf_weights(cohort_dataset, vocab, "cohort", carry=["symbols"])
    return weights.select(
        F.explode("symbols").alias("symbol"), "date", "term", "tf", "weight"
    )


def _hash_day_sets(sessions: DataFrame) -> DataFrame:
    train_dates = F.sort_array(
        F.collect_list(F.when(F.col("split") == "train", F.col("date")))
    )
    return sessions.groupBy("symbol").agg(F.xxhash64(train_dates).alias("day_set"))


def _deduplicate_by_day_set(dataset: TrainingSet) -> tuple[DataFrame, TrainingSet]:
    """Return sessions with a hash of their symbol's training days, and a deduplicated dataset."""
    sessions = materialize(dataset.documents("symbol", "split"))
    sessions = sessions.join(broadcast_if_small(_hash_day_sets(sessions)), "symbol")
    deduplicated = repartition_by_keys(sessions.drop("symbol").distinct(), "day_set")
    return sessions, replace(dataset, sessions=deduplicated, text_day="date")


def _fit_vocabulary(
    dataset: TrainingSet, params: Hyperparameters, by: str
) -> DataFrame:
    train_set = dataset.with_sessions(dataset.sessions.where(F.col("split") == "train"))
    return vocabulary(train_set, params, by)


def mean_and_stddev(
    column: Column, window: WindowSpec | None = None
) -> tuple[Column, Column]:
    """Return the mean and population standard deviation for standardising a column.

    A constant column returns its value and 1, so it scales to exactly 0.
    """
    min_value, max_value, mean, stddev = (
        aggregate(column) if window is None else aggregate(column).over(window)
        for aggregate in (F.min, F.max, F.avg, F.stddev_pop)
    )
    is_constant = min_value == max_value
    return F.when(is_constant, min_value).otherwise(mean), F.when(
        is_constant, 1.0
    ).otherwise(stddev)


def with_scaled_features(split_df: DataFrame) -> DataFrame:
    """Add z-scores of the market features, using statistics from each symbol's training rows."""
    scaled_columns = {}
    for feature, scaled_name in SCALED_FEATURE_NAMES.items():
        train_values = F.when(F.col("split") == "train", F.col(feature))
        mean, stddev = mean_and_stddev(train_values, Window.partitionBy("symbol"))
        scaled_columns[scaled_name] = F.try_divide(F.col(feature) - mean, stddev)
    return split_df.withColumns(scaled_columns)
