"""Executor-side functions that process one symbol's rows and return Arrow tables.

Rows with the same `block` value are evaluated together by a model trained on all earlier rows.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tapelake.ml.solver import (
    DesignMatrix,
    DocumentTermMatrix,
    SymbolHistory,
    Hyperparameters,
    TermIndex,
    logistic,
)


def select_frequent_terms(
    days: pa.Table, by: str, index: TermIndex, params: Hyperparameters
) -> pa.Table:
    """Build one group's vocabulary, counting each day as `copies` documents."""
    matrix = DocumentTermMatrix(days, index)
    copies = days["copies"].to_numpy()
    entry_weights = copies.astype(float)[matrix.entry_row]
    doc_freq = np.bincount(matrix.entry_term, entry_weights)
    term_counts = np.bincount(matrix.entry_term, entry_weights * matrix.entry_count)
    top_ids = matrix.rank(doc_freq, term_counts, params.min_df)[: params.max_features]
    columns = {
        by: pa.repeat(days[by][0], len(top_ids)),
        "term": pa.array(index.terms[top_ids], pa.string()),
        "doc_freq": doc_freq[top_ids].astype(np.int64),
        "term_count": term_counts[top_ids].astype(np.int64),
        "documents": np.full(len(top_ids), copies.sum()),
    }
    return pa.table(columns)


def compute_term_weights(
    days: pa.Table, terms: pa.Table, index: TermIndex, day_columns: Sequence[str]
) -> pa.Table:
    """Return one row per day and vocabulary term in its text, with `tf` and TF-IDF `weight`."""
    row_indices, term_ids, counts = index.entries(days)
    positions = index.places(terms["term"].to_pylist())[term_ids]
    matched = np.flatnonzero(positions >= 0)
    row_indices, positions, counts = (
        row_indices[matched],
        positions[matched],
        counts[matched],
    )
    tfidf = (1 + np.log(counts)) * terms["idf"].to_numpy()[positions]
    columns = {
        **{name: terms[name].take(positions) for name in terms.column_names},
        **{name: days[name].take(row_indices) for name in day_columns},
        "tf": counts.astype(np.int32),
        "weight": tfidf / np.sqrt(np.bincount(row_indices, tfidf * tfidf))[row_indices],
    }
    return pa.table(columns)


def fit_blocks(
    history: SymbolHistory, schema: pa.Schema, min_rows: int, refit_on_all: bool
) -> pa.Table:
    """Fit one model per eligible block and, optionally, one on all rows with a null `block`."""
    rows = history.rows
    params = Hyperparameters(
        *(rows[name][0].as_py() for name in Hyperparameters._fields)
    )
    windows = history.blocks() + (
        [(None, len(rows), len(rows))] if refit_on_all else []
    )
    models = [schema.empty_table()]
    for block, start, stop in windows:
        if start < min_rows:
            continue
        design = DesignMatrix(history, start, stop, [params])
        if design.fittable().all():
            fields = {
                "symbol": rows["symbol"][0].as_py(),
                "block": block,
                **params._asdict(),
            }
            models.append(
                _to_single_row_table({**fields, **_fit_model(history, design)}, schema)
            )
    return pa.concat_tables(models)


def _fit_model(history: SymbolHistory, design: DesignMatrix) -> dict:
    solution, converged = design.fit()
    term_coefs, numeric_coefs, [intercept] = np.split(
        solution[0], [len(design.terms), -1]
    )
    probability = logistic(design.margins(solution, slice(None)))[0]
    scores = _to_struct_array(
        date=history.rows["date"].combine_chunks()[: len(probability)],
        label=history.labels[: len(probability)],
        probability_up=probability,
    )
    train_rows = len(design.labels)
    return {
        "train_rows": train_rows,
        "intercept": intercept,
        "terms": _to_struct_array(
            term=design.terms, idf=design.idf, coefficient=term_coefs
        ),
        "numerics": _to_struct_array(
            feature=history.features,
            mean=design.mean,
            deviation=design.deviation,
            coefficient=numeric_coefs,
        ),
        "converged": converged,
        "top_doc_freq": design.doc_freq.max(),
        "train_scores": scores[:train_rows],
        "block_scores": scores[train_rows:],
    }


def validate_blocks(
    history: SymbolHistory, schema: pa.Schema, param_grid: Sequence[Hyperparameters]
) -> pa.Table:
    """Count true positives, false positives and false negatives per block and grid entry.

    An entry whose model cannot be fitted always predicts 0.
    """
    blocks, counts = history.blocks(), []
    if not blocks:
        return schema.empty_table()
    for _, start, stop in blocks:
        design = DesignMatrix(history, start, stop, param_grid)
        predicted = np.tile(design.fittable()[:, None], stop - start)
        if predicted.any():
            predicted &= (
                design.margins(design.fit(until_decided=True)[0], slice(start, stop))
                > 0
            )
        predicted = predicted[design.model_of_setting]
        actual = history.labels[start:stop] == 1
        outcomes = [predicted & actual, predicted & ~actual, ~predicted & actual]
        counts.append(np.sum(outcomes, axis=2))
    columns = {
        "symbol": pa.repeat(history.rows["symbol"][0], len(blocks) * len(param_grid)),
        "block": np.repeat([block for block, _, _ in blocks], len(param_grid)),
        **{
            name: np.tile(values, len(blocks))
            for name, values in zip(Hyperparameters._fields, zip(*param_grid))
        },
        **dict(zip(("tp", "fp", "fn"), np.hstack(counts))),
    }
    return pa.table(columns, schema=schema)


def _to_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def _to_single_row_table(fields: dict, schema: pa.Schema) -> pa.Table:
    def to_column(value):
        is_list = isinstance(value, pa.Array)
        return pa.ListArray.from_arrays([0, len(value)], value) if is_list else [value]

    return pa.table(
        {name: to_column(value) for name, value in fields.items()}, schema=schema
    )
