"""Jobs that train, evaluate, save and apply one direction model per symbol."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.errors import ConfigurationError
from tapelake.functions.lexicons import FINANCE_TERMS, STOP_WORDS
from tapelake.functions.text import contains_any
from tapelake.ml import datasets, evaluation, per_symbol, scoring
from tapelake.ml.datasets import TrainingSet
from tapelake.ml.evaluation import SCORE_NAMES
from tapelake.ml.solver import DEFAULT_HYPERPARAMETERS, Hyperparameters
from tapelake.ml.validation import (
    HOLDOUT_YEAR,
    MIN_TRAIN_ROWS,
    MIN_TUNING_ROWS,
    with_split,
)
from tapelake.operators.digest import get_titles_by_day
from tapelake.operators.ranking import last_per_key
from tapelake.plans import market, silver
from tapelake.session import materialize, run_concurrently
from tapelake.sources.lake import Lake
from tapelake.sources.landing import Landing
from tapelake.sources.tables import (
    GOLD_KPIS,
    ML_METRICS,
    ML_MODELS,
    ML_PREDICTIONS,
    SILVER_DIGEST,
)

# Default symbol group to train when no symbols are specified.
TRAINING_GROUP = "popular"


@dataclass(frozen=True)
class RowOptions:
    """Preprocessing options. A saved model can only score rows built with the same options.

    `stop_words` may be `"english"`. `feature_lag` takes each row's text and features from an
    earlier row. `whole_word` prevents finance terms from matching inside words. Stock splits with
    the same ratio are treated as separate events if more than `max_gap_days` apart. The last two
    options do not apply to Gold, whose values are already computed.
    """

    stop_words: str | Sequence[str] = STOP_WORDS
    feature_lag: int = 0
    whole_word: bool = False
    max_gap_days: int | None = None

    def finish(self, dataset: TrainingSet) -> TrainingSet:
        """Apply the stop words and feature lag, and record all options in the dataset's recipe."""
        dataset = dataset.with_stop_words(self.stop_words).lagged(self.feature_lag)
        recipe = {**asdict(self), "stop_words": sorted(set(dataset.stop_words))}
        return replace(dataset, recipe=json.dumps(recipe))


def train_listed(
    lake: Lake,
    landing: Landing,
    symbol_names: Sequence[str] | None = None,
    year: int = HOLDOUT_YEAR,
    tune: bool = True,
    refit_on_all: bool = True,
    options: RowOptions = RowOptions(),
) -> None:
    """Train on split-adjusted warehouse bars for the given symbols, or for `TRAINING_GROUP`."""
    if symbol_names is None:
        symbols = market.listed_symbols(landing, TRAINING_GROUP)
    else:
        symbols = lake.spark.createDataFrame(
            [(name.upper(),) for name in symbol_names], "symbol string"
        )
    dataset = build_warehouse_training_set(lake, landing, symbols, options)
    train_models(lake, dataset, symbols, year, tune, refit_on_all)


def train_from_gold(
    lake: Lake,
    year: int = HOLDOUT_YEAR,
    tune: bool = False,
    refit_on_all: bool = True,
    options: RowOptions = RowOptions(),
) -> None:
    """Train a model for every symbol from the lake's Gold table and Silver digest."""
    train_models(
        lake, build_gold_training_set(lake, options), None, year, tune, refit_on_all
    )


def train_models(
    lake: Lake,
    dataset: TrainingSet,
    symbols: DataFrame | None = None,
    year: int = HOLDOUT_YEAR,
    tune: bool = True,
    refit_on_all: bool = True,
) -> None:
    """Train and upsert each symbol's model, with walk-forward predictions and JSON metrics.

    Tuning uses only the years before the holdout year, and the scores come from a model trained on
    those years. If a symbol cannot be trained, its metrics record the reason and any existing model
    is retained.
    """
    dataset = dataset.with_sessions(materialize(dataset.sessions))
    best_params = (
        per_symbol.grid_search(dataset, year).filter("is_best") if tune else None
    )
    models = materialize(per_symbol.yearly_models(dataset, best_params, refit_on_all))
    summary = materialize(
        _summarize(with_split(dataset.sessions, year), models, symbols, tune)
    )

    trained_symbols = summary.filter(F.col("status") == "trained").select(
        "symbol", "holdout_year"
    )
    models = models.join(trained_symbols, "symbol")
    block = F.col("block")
    production_models = models.filter(
        block.isNull() if refit_on_all else block == F.col("holdout_year")
    )
    run_concurrently(
        lake.spark,
        lambda: lake.upsert(ML_MODELS, production_models),
        lambda: lake.upsert(ML_PREDICTIONS, evaluation.predictions(models)),
        lambda: lake.upsert(ML_METRICS, summary),
    )


def save_production_models(
    lake: Lake, dataset: TrainingSet, year: int = HOLDOUT_YEAR
) -> None:
    """For each symbol that can be evaluated, save an untuned model fitted on all its rows."""
    models = per_symbol.holdout_models(dataset, year, refit_on_all=True)
    has_holdout_model = F.count("block").over(Window.partitionBy("symbol")) > 0
    production_models = models.withColumn(
        "keep", has_holdout_model & F.col("block").isNull()
    ).filter("keep")
    lake.upsert(ML_MODELS, materialize(production_models.select(*ML_MODELS.columns)))


def score_latest(lake: Lake, dataset: TrainingSet) -> DataFrame:
    """Predict the next open's direction from each symbol's latest session using saved models."""
    latest_sessions = materialize(last_per_key(dataset.sessions, ["symbol"], ["date"]))
    models = lake.read(ML_MODELS)
    recipe_mismatches = models.filter(F.col("recipe") != dataset.recipe).join(
        latest_sessions, "symbol", "left_semi"
    )
    if mismatch := recipe_mismatches.select("symbol", "recipe").first():
        raise ConfigurationError(
            f"{mismatch.symbol}'s model needs rows built with {mismatch.recipe}."
        )
    return scoring.score(models, dataset.with_sessions(latest_sessions))


def build_warehouse_training_set(
    lake: Lake | None,
    landing: Landing,
    symbols: DataFrame | None = None,
    options: RowOptions = RowOptions(),
) -> TrainingSet:
    """Build a training set from warehouse bars and the best available news source.

    Includes all symbols unless `symbols` is given.
    """
    news = silver.read_best_available_news(lake, landing)
    if options.whole_word:
        news = news.withColumn(
            "has_finance_keyword", contains_any("news", FINANCE_TERMS, True)
        )
    adjusted_sessions = market.adjusted_sessions(
        landing, symbols, max_gap_days=options.max_gap_days
    )
    return options.finish(datasets.build_training_set(adjusted_sessions, news))


def build_gold_training_set(
    lake: Lake, options: RowOptions = RowOptions()
) -> TrainingSet:
    """Build a training set for all symbols from the stored Gold table and Silver digest."""
    if options.whole_word or options.max_gap_days is not None:
        raise ConfigurationError(
            "Gold's rows take no options for finance terms or splits."
        )
    gold = lake.read(GOLD_KPIS)
    digest = lake.read(SILVER_DIGEST)
    return options.finish(datasets.from_gold(gold, digest, get_titles_by_day(digest)))


def _summarize(
    split_df: DataFrame, models: DataFrame, symbols: DataFrame | None, tune: bool
) -> DataFrame:
    """Return one row per symbol with its training status, row counts and date ranges.

    Trained symbols also have hyperparameters and scores.
    """
    split_stats = _sizes_and_periods(split_df)
    # A symbol counts as trained only if the default min_df would also yield a non-empty vocabulary.
    holdout_models = models.join(
        split_stats.select("symbol", "holdout_year"), "symbol"
    ).filter(
        (F.col("block") == F.col("holdout_year"))
        & (F.col("top_doc_freq") >= DEFAULT_HYPERPARAMETERS.min_df)
    )

    def get_split_score(split_name: str, score_name: str) -> Column:
        return F.max(F.when(F.col("split") == split_name, F.col(score_name)))

    scores = (
        evaluation.split_metrics(holdout_models, ["symbol", *Hyperparameters._fields])
        .groupBy("symbol", *Hyperparameters._fields)
        .agg(
            *(get_split_score("holdout", name).alias(name) for name in SCORE_NAMES),
            *(
                get_split_score("train", name).alias(f"train_{name}")
                for name in SCORE_NAMES
            ),
        )
    )
    model_stats = models.groupBy("symbol").agg(
        F.sort_array(F.collect_set("block")).alias("years"),
        F.bool_and("converged").alias("converged"),
    )
    is_trained = F.col("accuracy").isNotNull()
    status = (
        F.when(F.col("total_rows") == 0, "no_data")
        .when(F.col("train_rows") < MIN_TRAIN_ROWS, "too_small")
        .when(is_trained, "trained")
        .otherwise("unfit")
    )
    symbol_stats = (
        split_stats
        if symbols is None
        else symbols.distinct().join(split_stats, "symbol", "left")
    )
    return (
        symbol_stats.fillna(0, ["train_rows", "holdout_rows", "total_rows"])
        .join(scores, "symbol", "left")
        .join(model_stats, "symbol", "left")
        .withColumns(
            {
                "status": status,
                "tuned": F.when(
                    is_trained, F.lit(tune) & (F.col("train_rows") >= MIN_TUNING_ROWS)
                ),
                "prediction_years": F.when(is_trained, F.col("years")),
            }
        )
    )


def _sizes_and_periods(split_df: DataFrame) -> DataFrame:
    date_cols_by_split = {
        "train": F.when(F.col("split") == "train", F.col("date")),
        "holdout": F.when(F.col("split") == "holdout", F.col("date")),
        "total": F.col("date"),
    }
    agg_exprs = []
    for split_name, date_col in date_cols_by_split.items():
        period = F.struct(
            F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")
        )
        agg_exprs += [
            F.count(date_col).alias(f"{split_name}_rows"),
            period.alias(f"{split_name}_period"),
        ]
    return split_df.groupBy("symbol").agg(
        F.max("holdout_year").alias("holdout_year"), *agg_exprs
    )
