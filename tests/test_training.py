"""Test model training on synthetic histories with a known signal and edge cases."""

import json
import random
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pytest import approx

from tapelake.errors import MissingInputError
from tapelake.ml import datasets, features, pooled, validation
from tapelake.ml.datasets import NUMERIC_FEATURES, TrainingSet
from tapelake.ml.solver import Hyperparameters
from tapelake.operators.news import clean_headlines
from tapelake.plans import training
from tapelake.sources.tables import ML_METRICS, ML_MODELS, ML_PREDICTIONS
from tests.builders import make_closes_df, day, make_headlines_df, table, values
from tests.faults import rewritten_partitions
from tests.plain_model import ReferenceModel, group_by_symbol, lagged, split_by_year

NEW_YEAR = day("2026-01-01")


def make_headline_text(offset: int) -> str:
    """Return a day's headline text. For offsets below -300, each word occurs on at most two days."""
    if offset < -300:
        return f"word{-offset // 2}"
    rng = random.Random(offset)
    noise = " ".join(f"topic{rng.randrange(40)}" for _ in range(4))
    return (
        "a ? the"
        if offset % 25 == 0
        else f"{rng.choice(['Rally', 'Slump'])} of {noise}"
    )


def generate_history(symbol: str, offsets: range, **overrides) -> list[dict]:
    """Generate a row per day offset from NEW_YEAR. "Rally" days get label 1, with 10% label noise."""
    rng = random.Random(symbol)
    return [
        {
            "symbol": symbol,
            "date": NEW_YEAR + timedelta(offset),
            "label": int(
                make_headline_text(offset).startswith("Rally") != (rng.random() < 0.1)
            ),
            **{name: rng.gauss(0, 1) for name in NUMERIC_FEATURES},
            "headline_text": make_headline_text(offset),
            **overrides,
        }
        for offset in offsets
    ]


def make_training_set(rows: list[dict]) -> TrainingSet:
    numeric_schema = ", ".join(f"{name} double" for name in NUMERIC_FEATURES)
    sessions = [tuple(row.values())[:-1] for row in rows]
    texts = {(row["date"], row["headline_text"]) for row in rows}
    return TrainingSet(
        table(f"symbol string, date date, label int, {numeric_schema}", sessions),
        table("date date, headline_text string", texts),
    )


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    outlier_rows = generate_history("OUTLIER", range(-90, 5))
    outlier_rows[3]["daily_return_pct"], outlier_rows[-1]["volatility_5d"] = 1e9, -1e9
    return [
        *generate_history("SIGNAL", range(-300, 60)),
        *generate_history("ROWS49", range(-49, 5)),
        *generate_history("ROWS50", range(-50, 5)),
        *generate_history("ROWS79", range(-79, 5), news_count=0.1),
        *generate_history("ROWS80", range(-80, 5)),
        *generate_history("ONELABEL", range(-90, 5), label=1),
        *generate_history("NOTERMS", range(-460, -360)),
        *generate_history("GOESON", range(-60, 370)),
        *outlier_rows,
    ]


def test_training_period_precedes_validation_in_every_fold(spark, rows):
    split_df = validation.with_split(
        make_training_set(group_by_symbol(rows)["ROWS80"]).sessions
    )
    folds = sorted(
        validation.compute_fold_bounds(validation.with_folds(split_df)).collect()
    )
    assert [row.train_rows for row in folds] == [15, 28, 41, 54, 67]
    assert [row.valid_rows for row in folds] == [13] * 5
    assert all(row.train_end < row.valid_start for row in folds)
    assert folds[-1].valid_end == NEW_YEAR - timedelta(1)


def test_training_records_status_per_symbol_and_saves_usable_models(lake, rows):
    dataset = make_training_set(rows)
    histories = group_by_symbol(rows)
    symbols_df = table(
        "symbol string", [(symbol,) for symbol in [*histories, "NOROWS"]]
    )
    training.train_models(lake, dataset, symbols_df)
    files = Path(lake.folder(ML_METRICS)).glob("*.json")
    records = [
        json.loads(line) for file in files for line in file.read_text().splitlines()
    ]
    metrics = {record["symbol"]: record for record in records}
    assert {
        symbol: (record["status"], record.get("tuned"))
        for symbol, record in metrics.items()
    } == {
        "NOROWS": ("no_data", None),
        "ROWS49": ("too_small", None),
        **dict.fromkeys(["ONELABEL", "NOTERMS"], ("unfit", None)),
        **dict.fromkeys(["ROWS50", "ROWS79", "GOESON"], ("trained", False)),
        **dict.fromkeys(["ROWS80", "SIGNAL", "OUTLIER"], ("trained", True)),
    }
    assert metrics["SIGNAL"]["accuracy"] > 0.8
    assert metrics["GOESON"]["prediction_years"] == [2026, 2027]
    assert list(metrics["GOESON"]["train_period"].values()) == [
        "2025-11-02",
        "2025-12-31",
    ]

    trained_symbols = {
        symbol for symbol, record in metrics.items() if record["status"] == "trained"
    }
    predictions_df = lake.read(ML_PREDICTIONS, lineage=True)
    assert set(values(predictions_df, "symbol", "batch_id")) == {
        (symbol, "first") for symbol in trained_symbols
    }
    scored_rows = training.score_latest(lake.new_run(), dataset).collect()
    assert {row.symbol for row in scored_rows} == trained_symbols
    for row in scored_rows:
        history = histories[row.symbol]
        params = map(metrics[row.symbol].get, Hyperparameters._fields)
        assert row.probability_up == approx(
            ReferenceModel(history, *params).probabilities(history[-1:])[0]
        )


def test_retraining_one_symbol_preserves_other_models(lake, rows):
    histories = group_by_symbol(rows)
    training.save_production_models(
        lake, make_training_set(histories["ROWS50"] + histories["ROWS80"])
    )
    single_symbol_dataset = make_training_set(histories["ROWS80"])
    training.train_models(
        lake.new_run("second"), single_symbol_dataset, tune=False, refit_on_all=False
    )
    assert values(lake.read(ML_METRICS), "converged") == [True]
    assert values(
        lake.read(ML_MODELS, lineage=True), "symbol", "train_rows", "batch_id"
    ) == [("ROWS50", 55, "first"), ("ROWS80", 80, "second")]


def test_retraining_one_symbol_rewrites_one_predictions_partition(lake, rows):
    training.train_models(lake, make_training_set(rows), tune=False)
    with rewritten_partitions(lake, ML_PREDICTIONS) as rewritten:
        training.train_models(
            lake, make_training_set(group_by_symbol(rows)["ROWS80"]), tune=False
        )
    assert len(rewritten) == 1 < len(lake.stored_partitions(ML_PREDICTIONS))


def test_vocabulary_is_computed_once_for_symbols_with_same_training_days(spark):
    rows = [
        row
        for symbol in "ABCD"
        for row in generate_history(symbol, range(-70 if symbol == "D" else -60, 3))
    ]
    dataset = make_training_set(rows)
    split_dataset = dataset.with_sessions(validation.temporal_split(dataset.sessions))
    assert (
        features._deduplicate_by_day_set(split_dataset)[1].sessions.count() == 63 + 73
    )
    terms = values(features.build_symbol_vocabularies(split_dataset), "symbol", "term")
    assert terms == sorted(
        (symbol, term)
        for symbol, history in group_by_symbol(rows).items()
        for term in ReferenceModel(split_by_year(history)[0]).terms
    )


def test_model_trained_on_lagged_features_scores_lagged_features(lake, rows):
    history = group_by_symbol(rows)["SIGNAL"]
    dataset = make_training_set(history).lagged(1)
    lagged_rows = lagged(history, 1)
    training.save_production_models(lake, dataset)
    expected = ReferenceModel(lagged_rows).probabilities(lagged_rows[-1:])
    assert values(training.score_latest(lake, dataset), "probability_up") == approx(
        expected
    )


def test_train_from_gold_raises_when_input_tables_are_missing(lake):
    with pytest.raises(MissingInputError, match="gold.daily_market_kpis"):
        training.train_from_gold(lake)


def test_pooled_model_predicts_symbol_without_training_history(spark, rows):
    dataset = make_training_set(
        group_by_symbol(rows)["SIGNAL"] + generate_history("NEW", range(60))
    )
    predictions = pooled.fit_predict_pooled(dataset).filter("symbol = 'NEW'").collect()
    assert len(predictions) == 60
    assert sum(row.label == row.predicted_label for row in predictions) > 0.75 * 60


@pytest.mark.parametrize("symbol", ["ROWS49", "ONELABEL", "NOTERMS"])
def test_pooled_model_returns_no_predictions_without_usable_training_rows(
    spark, rows, symbol
):
    dataset = make_training_set(
        group_by_symbol(rows)[symbol] + generate_history("NEW", range(5))
    )
    assert pooled.fit_predict_pooled(dataset).isEmpty()


def test_bigrams_are_built_after_removing_stop_words_and_short_tokens(spark):
    texts_df = table(
        "date date, headline_text string",
        [(NEW_YEAR, "Café of the X 市场, café_2 CAFÉ")],
    )
    dataset = TrainingSet(make_closes_df(), texts_df)
    custom_stop_words_dataset = replace(dataset, stop_words=["café", "café_2", "市场"])
    assert values(features.count_terms(custom_stop_words_dataset), "term") == [
        "of",
        "of the",
        "the",
    ]
    assert {"the", "because", "themselves"} < set(
        dataset.with_stop_words("english").stop_words
    )
    assert dict(values(features.count_terms(dataset), "term", "tf")) == {
        "café": 2,
        "市场": 1,
        "café_2": 1,
        "café 市场": 1,
        "市场 café_2": 1,
        "café_2 café": 1,
    }


def test_features_can_be_lagged_and_large_text_is_not_broadcast(spark, monkeypatch):
    sessions_df = make_closes_df("2026-01-01", A=[100, 110, 99]).selectExpr(
        "*", "close AS open"
    )
    titles = [("2026-01-03", title) for title in ("Rain", "NaN", "Stock")]
    news_df = clean_headlines(make_headlines_df(("2026-01-02", "Sun"), *titles))
    dataset = datasets.build_training_set(sessions_df, news_df)
    monkeypatch.setattr(datasets, "BROADCAST_TEXT_BYTES", 10)
    lagged_dataset = datasets.build_training_set(sessions_df, news_df).lagged(1)
    assert dataset.texts_fit_broadcast and not lagged_dataset.texts_fit_broadcast
    columns = ("date", "headline_text", "news_count", "daily_return_pct")
    assert values(dataset.rows(), *columns) == [
        (day("2026-01-02"), "Sun", 1, 10.0),
        (day("2026-01-03"), "Rain Stock", 3, -10.0),
    ]
    assert values(lagged_dataset.rows(), *columns) == [
        (day("2026-01-03"), "Sun", 1, 10.0)
    ]
