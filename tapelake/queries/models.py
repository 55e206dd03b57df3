"""Queries for next-open direction models: training sets, fitting, evaluation and scoring."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.functions.lexicons import STOP_WORDS
from tapelake.ml import datasets, evaluation, features, per_symbol, pooled, validation
from tapelake.ml.datasets import TrainingSet
from tapelake.ml.evaluation import SCORE_NAMES
from tapelake.ml.solver import Hyperparameters
from tapelake.ml.validation import HOLDOUT_YEAR
from tapelake.operators.ranking import union_all
from tapelake.plans import lakehouse, training
from tapelake.queries import derived
from tapelake.queries.scratch import create_scratch_run
from tapelake.session import materialize
from tapelake.sources.landing import Inputs, Landing
from tapelake.sources.tables import ML_METRICS, ML_MODELS, ML_PREDICTIONS

_TRAINING_STATUS_COLUMNS = (
    "symbol",
    "status",
    "holdout_year",
    "train_rows",
    "holdout_rows",
)


def training_set_symbol(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build labelled rows for every symbol from adjusted warehouse bars and daily headlines."""
    return _build_training_set(spark, inputs).rows()


def training_set_gold(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Build labelled rows from Gold and the Silver digest. Prices are not split-adjusted."""
    landing = Landing.of(spark, inputs)
    labels = derived.digest_labels(landing)
    titles = derived.digest_titles(landing)
    return datasets.from_gold(derived.market_kpis(landing), labels, titles).rows()


def temporal_split(
    spark: SparkSession, inputs: Inputs, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Split each symbol's rows into earlier training years and one holdout year."""
    return validation.temporal_split(
        _build_training_set(spark, inputs).sessions, year
    ).select(
        "symbol", "date", "label", "split", "holdout_year", "train_rows", "eligible"
    )


def time_series_folds(
    spark: SparkSession, inputs: Inputs, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return five expanding-window validation folds per symbol, none trained on future data."""
    split_df = validation.with_split(_build_training_set(spark, inputs).sessions, year)
    return validation.compute_fold_bounds(validation.with_folds(split_df))


def tfidf_vocabulary(
    spark: SparkSession, inputs: Inputs, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return the 300 most frequent unigrams and bigrams in each eligible symbol's training rows."""
    return features.build_symbol_vocabularies(
        _eligible_training_set(spark, inputs, year)
    )


def tfidf_weights(
    spark: SparkSession, inputs: Inputs, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Compute L2-normalised TF-IDF weights for daily headlines using each symbol's vocabulary."""
    return features.compute_symbol_weights(_eligible_training_set(spark, inputs, year))


def numeric_scaling(
    spark: SparkSession, inputs: Inputs, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Standardise the four market features by per-symbol training mean and standard deviation."""
    scaled_df = features.with_scaled_features(
        _eligible_training_set(spark, inputs, year).sessions
    )
    return scaled_df.select(
        "symbol", "date", "split", *features.SCALED_FEATURE_NAMES.values()
    )


def direction_model(
    spark: SparkSession, inputs: Inputs, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Return class-balanced logistic regression coefficients for each symbol's training years."""
    return evaluation.coefficients(
        per_symbol.holdout_models(_build_training_set(spark, inputs), year)
    )


def grid_search(
    spark: SparkSession, inputs: Inputs, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Score 60 hyperparameter sets per symbol by time-series cross-validation and flag the best."""
    return per_symbol.grid_search(_build_training_set(spark, inputs), year)


def classification_metrics(
    spark: SparkSession, inputs: Inputs, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Compute each model's confusion matrix and scores on the training and holdout splits."""
    return evaluation.split_metrics(
        per_symbol.holdout_models(_build_training_set(spark, inputs), year)
    )


def feature_importance(
    spark: SparkSession, inputs: Inputs, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Compute each model's feature importance for all terms combined and each market feature.

    Uses the saved models if `inputs` specifies a lake.
    """
    landing = Landing.of(spark, inputs)
    if landing.lake:
        return evaluation.feature_importance(landing.stored(ML_MODELS))
    models = per_symbol.holdout_models(_build_training_set(spark, inputs), year)
    return evaluation.feature_importance(models)


def holdout_predictions(
    spark: SparkSession, inputs: Inputs, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Store and return each symbol's holdout predictions from a model trained on prior years."""
    models = per_symbol.holdout_models(_build_training_set(spark, inputs), year)
    return _stored_predictions(models, inputs).drop("train_rows")


def walk_forward_predictions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the stored backtest, where each symbol's yearly models train on all prior years."""
    landing = Landing.of(spark, inputs)
    if landing.lake:
        return landing.stored(ML_PREDICTIONS)
    return _stored_predictions(
        per_symbol.yearly_models(_build_training_set(spark, inputs)), inputs
    )


def prediction_slice(
    spark: SparkSession,
    inputs: Inputs,
    year: int | None = HOLDOUT_YEAR,
    start: date | None = date(2026, 2, 2),
    end: date | None = date(2026, 4, 30),
) -> DataFrame:
    """Filter the stored backtest by year and date range, and list each symbol's available years."""
    return evaluation.prediction_slice(
        walk_forward_predictions(spark, inputs), year, start, end
    )


def signal_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the backtest's up signals at each confidence threshold."""
    return evaluation.signal_counts(walk_forward_predictions(spark, inputs))


def lookahead_audit(
    spark: SparkSession,
    inputs: Inputs,
    symbols: Sequence[str] | None = None,
    feature_lags: Sequence[int] = (0, 1),
    stop_words: Sequence[str] = STOP_WORDS,
    max_gap_days: int | None = None,
) -> DataFrame:
    """Compute each symbol's yearly backtest scores at each feature lag.

    Lag 0 uses the close that falls within the label window, while lag 1 uses only data available
    before the open. The score difference is therefore look-ahead bias and is not tradable.
    `stop_words` may be `"english"`. Stock splits with the same ratio are treated as separate events
    if more than `max_gap_days` apart.
    """
    landing = Landing.of(spark, inputs)
    if symbols is not None:
        landing = replace(landing, symbols=[symbol.upper() for symbol in symbols])
    options = training.RowOptions(stop_words, max_gap_days=max_gap_days)
    dataset = training.build_warehouse_training_set(
        landing.lake, landing, options=options
    )
    dataset = dataset.with_sessions(materialize(dataset.sessions))

    def evaluate_lag(lag: int) -> DataFrame:
        predictions = evaluation.predictions(
            per_symbol.yearly_models(dataset.lagged(lag))
        )
        scores = evaluation.yearly_skill(predictions)
        return scores.select(
            "symbol", F.lit(lag).alias("feature_lag"), *scores.columns[1:]
        )

    return union_all(map(evaluate_lag, sorted(set(feature_lags))))


def saved_model_scoring(
    spark: SparkSession, inputs: Inputs, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Fit each symbol's model on all its rows, save and reload it, then predict the next open."""
    lake, _ = create_scratch_run(spark, inputs)
    dataset = _build_training_set(spark, inputs)
    dataset = dataset.with_sessions(materialize(dataset.sessions))
    training.save_production_models(lake, dataset, year)
    return training.score_latest(lake.new_run(), dataset).withColumnRenamed(
        "train_rows", "production_rows"
    )


def pooled_direction_model(
    spark: SparkSession, inputs: Inputs, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Predict one year with a model pooled across all symbols, which also covers new listings."""
    return pooled.fit_predict_pooled(_build_training_set(spark, inputs), year)


def train_listed_symbols(
    spark: SparkSession,
    inputs: Inputs,
    symbols: Sequence[str] | None = None,
    year: int = HOLDOUT_YEAR,
) -> DataFrame:
    """Tune, evaluate and save a model for each given symbol, defaulting to the training group."""
    lake, landing = create_scratch_run(spark, inputs)
    training.train_listed(lake, landing, symbols, year)
    return lake.read(ML_METRICS).select(
        *_TRAINING_STATUS_COLUMNS,
        "tuned",
        *Hyperparameters._fields,
        *SCORE_NAMES,
        "train_accuracy"
    )


def train_gold_models(
    spark: SparkSession, inputs: Inputs, year: int = HOLDOUT_YEAR
) -> DataFrame:
    """Build the layers, then train and save untuned models from them without the warehouse."""
    lake, landing = create_scratch_run(spark, inputs)
    lakehouse.build_layers(lake, landing)
    training.train_from_gold(lake, year)
    return lake.read(ML_METRICS).select(
        *_TRAINING_STATUS_COLUMNS, *SCORE_NAMES, "train_accuracy"
    )


def _build_training_set(spark: SparkSession, inputs: Inputs) -> TrainingSet:
    landing = Landing.of(spark, inputs)
    return training.build_warehouse_training_set(landing.lake, landing)


def _eligible_training_set(
    spark: SparkSession, inputs: Inputs, year: int
) -> TrainingSet:
    dataset = _build_training_set(spark, inputs)
    return dataset.with_sessions(
        validation.temporal_split(dataset.sessions, year).filter("eligible")
    )


def _stored_predictions(models: DataFrame, inputs: Inputs) -> DataFrame:
    lake, _ = create_scratch_run(models.sparkSession, inputs)
    lake.replace(ML_PREDICTIONS, evaluation.predictions(models))
    return lake.read(ML_PREDICTIONS)
