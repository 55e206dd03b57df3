"""A pooled model for all symbols, trained with MLlib since its data grows with the symbol count."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tapelake.ml.datasets import NUMERIC_FEATURES, TrainingSet
from tapelake.ml.evaluation import predicted_label
from tapelake.ml.features import mean_and_stddev, tfidf_weights, vocabulary
from tapelake.ml.solver import DEFAULT_HYPERPARAMETERS, MAX_ITERATIONS, Hyperparameters
from tapelake.ml.validation import HOLDOUT_YEAR, MIN_TRAIN_ROWS
from tapelake.operators.joins import broadcast_if_small
from tapelake.session import materialize

_OUTPUT_COLUMNS = ("symbol", "date", "label", "probability_up")


def fit_predict_pooled(
    dataset: TrainingSet,
    year: int = HOLDOUT_YEAR,
    params: Hyperparameters = DEFAULT_HYPERPARAMETERS,
) -> DataFrame:
    """Fit on all rows before `year` and predict the rows in `year`, including unseen symbols.

    Returns an empty DataFrame if the training data has too few rows, only one class or an
    empty vocabulary.
    """
    sessions = materialize(dataset.sessions.withColumn("pool", F.lit(0)))
    dataset = dataset.with_sessions(sessions)
    session_year = F.year("date")
    train_df = sessions.filter(session_year < year)
    stats = train_df.agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("label") == 1).alias("ups"),
        *(
            F.array(*mean_and_stddev(F.col(name))).alias(name)
            for name in NUMERIC_FEATURES
        ),
    ).first()
    vocab = materialize(vocabulary(dataset.with_sessions(train_df), params, by="pool"))
    # Safe to collect: the vocabulary has at most `max_features` terms.
    sorted_terms = sorted(row.term for row in vocab.select("term").collect())
    if stats.rows < MIN_TRAIN_ROWS or stats.ups in (0, stats.rows) or not sorted_terms:
        empty_df = sessions.limit(0).withColumn(
            "probability_up", F.lit(None).cast("double")
        )
        return empty_df.select(*_OUTPUT_COLUMNS, predicted_label())

    features_df = _with_feature_vector(dataset, vocab, sorted_terms, stats)
    class_count = F.when(F.col("label") == 1, stats.ups).otherwise(
        stats.rows - stats.ups
    )
    # MLlib divides the loss by the sum of the weights, which here equals the row count.
    model = LogisticRegression(
        regParam=1 / (params.c * stats.rows),
        standardization=False,
        weightCol="weight",
        maxIter=MAX_ITERATIONS,
        tol=1e-7,
    ).fit(
        features_df.filter(session_year < year).withColumn(
            "weight", stats.rows / (2.0 * class_count)
        )
    )
    return (
        model.transform(features_df.filter(session_year == year))
        .withColumn("probability_up", vector_to_array("probability")[1])
        .select(*_OUTPUT_COLUMNS, predicted_label())
    )


def _with_feature_vector(
    dataset: TrainingSet, vocab: DataFrame, sorted_terms: list[str], stats: Row
) -> DataFrame:
    """Add a `features` vector of TF-IDF weights (computed once per day) and numeric z-scores."""
    indexed_vocab = vocab.withColumn(
        "index", F.array_position(F.lit(sorted_terms), F.col("term"))
    )
    daily_dataset = dataset.with_sessions(
        dataset.texts.selectExpr(f"date AS {dataset.text_day}", "0 AS pool")
    )
    weights = (
        tfidf_weights(daily_dataset, indexed_vocab, by="pool")
        .groupBy("date")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("index", "weight"))).alias(
                "weights"
            )
        )
    )
    indexes = F.sequence(F.lit(1), F.lit(len(sorted_terms)))
    dense_weights = F.transform(
        indexes, lambda index: F.coalesce(F.col("weights")[index], F.lit(0.0))
    )
    daily_vectors = dataset.texts.join(weights, "date", "left").select(
        "date", dense_weights.alias("text")
    )
    z_scores = (
        (F.col(name) - stats[name][0]) / stats[name][1] for name in NUMERIC_FEATURES
    )
    joined_df = dataset.attach(dataset.sessions, broadcast_if_small(daily_vectors))
    return joined_df.withColumn(
        "features", array_to_vector(F.concat("text", F.array(*z_scores)))
    )
