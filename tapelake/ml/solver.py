"""NumPy logistic regression solver that fits one symbol's models within a single task.

A symbol has one row per session and at most a few hundred terms, too little data to justify
distributed training. Instead, symbols are fitted in parallel, and all hyperparameter
combinations for a training window are solved as one batch, with one matrix row per model.
"""

import logging
from collections.abc import Sequence
from functools import cached_property
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

MAX_ITERATIONS = 3000
TOLERANCE = 1e-7
TERM_SEPARATOR = ","
_EPSILON = 1e-300
_INITIAL_STEPS = 6
# Skip the second Newton step if the first changes every margin by less than this.
_SMALL_STEP_THRESHOLD = 0.05
# Size limit of each task's LRU cache of text matrices, reused by symbols with the same days.
_MAX_CACHE_BYTES = 64 * 2**20


class Hyperparameters(NamedTuple):
    """Maximum vocabulary size, minimum document frequency and inverse regularisation strength."""

    max_features: int
    min_df: int
    c: float


DEFAULT_HYPERPARAMETERS = Hyperparameters(max_features=300, min_df=3, c=0.1)


class TermIndex:
    """Assigns term IDs within a task. Parsed days are cached because symbols share them.

    Each day is encoded as a delimited string of alternating terms and counts. It is read from
    `broadcast_terms`, keyed by epoch day, or from the `terms` column if there is no broadcast.
    """

    def __init__(self, text_day: str, broadcast_terms: Broadcast | None = None) -> None:
        self.text_day = text_day
        self._shared = broadcast_terms
        self.terms = np.empty(0, object)
        self.alphabetical_rank = np.empty(0, int)
        self.kept_inputs: dict[tuple, TextInputs] = {}
        self._ids: dict[str, int] = {}
        self._days: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def entries(self, rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the rows' term counts in sparse COO format: row indices, term IDs and counts."""
        days = rows[self.text_day].cast(pa.int32()).to_numpy().tolist()
        for row, day in enumerate(days):
            if day not in self._days:
                packed = (
                    self._shared.value[day]
                    if self._shared
                    else rows["terms"][row].as_py()
                )
                fields = packed.split(TERM_SEPARATOR)
                ids = [
                    self._ids.setdefault(term, len(self._ids)) for term in fields[:-1:2]
                ]
                self._days[day] = np.array(ids, int), np.array(fields[1::2], float)
        if len(self._ids) > len(self.terms):
            self.terms = np.array(list(self._ids), object)
            self.alphabetical_rank = (
                pc.rank(pa.array(self.terms)).to_numpy().astype(int)
            )
        ids, counts = zip(*(self._days[day] for day in days))
        row_indices = np.repeat(np.arange(len(days)), list(map(len, ids)))
        return row_indices, np.concatenate(ids), np.concatenate(counts)

    def places(self, terms: Sequence[str]) -> np.ndarray:
        """Map each term ID to its position in `terms`, or -1 if absent."""
        positions = np.full(len(self._ids) + 1, -1)
        positions[[self._ids.get(term, -1) for term in terms]] = np.arange(len(terms))
        return positions[:-1]


class DocumentTermMatrix:
    """A sparse matrix of term counts, with one row per document."""

    def __init__(self, rows: pa.Table, index: TermIndex) -> None:
        self.rows, self.index = rows, index
        self.entry_row, self.entry_term, self.entry_count = index.entries(rows)

    def rank(self, doc_freq: np.ndarray, total: np.ndarray, min_df: int) -> np.ndarray:
        """Return the IDs of terms meeting `min_df`, by descending count and then alphabetically."""
        ids = np.flatnonzero(doc_freq >= max(min_df, 1))
        sort_keys = self.index.alphabetical_rank[ids] - total[ids].astype(int) * len(
            self.index.terms
        )
        return ids[np.argsort(sort_keys)]


class SymbolHistory(DocumentTermMatrix):
    """One symbol's features and labels as arrays, sorted by date."""

    def __init__(
        self, rows: pa.Table, features: Sequence[str], index: TermIndex
    ) -> None:
        super().__init__(rows.sort_by("date"), index)
        self.features, self.labels = features, self.rows["label"].to_numpy()
        self.numeric = np.column_stack(
            [self.rows[name].to_numpy() for name in features]
        )
        self._counted = 0, 0, 0

    def blocks(self) -> list[tuple[int, int, int]]:
        """Return each `block` value with its start row (inclusive) and stop row (exclusive)."""
        block_ids = self.rows["block"].fill_null(-1).to_numpy()
        spans = zip(*np.unique(block_ids, return_index=True, return_counts=True))
        return [
            (int(block), int(start), int(start + length))
            for block, start, length in spans
            if block >= 0
        ]

    def ranked_terms(self, rows: int, min_df: int) -> tuple[np.ndarray, np.ndarray]:
        """Rank terms meeting `min_df` in the first `rows` rows, most frequent first.

        Returns their IDs and document frequencies.
        """
        end = np.searchsorted(self.entry_row, rows)
        num_terms = len(self.index.terms)
        # Training windows expand, so update the previous window's counts incrementally.
        start, doc_freq, total = self._counted if self._counted[0] <= end else (0, 0, 0)
        term_ids = self.entry_term[start:end]
        counts = self.entry_count[start:end]
        doc_freq = doc_freq + np.bincount(term_ids, minlength=num_terms)
        total = total + np.bincount(term_ids, counts, minlength=num_terms)
        self._counted = end, doc_freq, total
        ranked_ids = self.rank(doc_freq, total, min_df)
        return ranked_ids, doc_freq[ranked_ids]

    @cached_property
    def _sublinear(self) -> np.ndarray:
        return 1 + np.log(self.entry_count)

    def log_counts(self, rows: int, term_ids: np.ndarray) -> np.ndarray:
        """Return a dense matrix of sublinear frequencies of `term_ids` in the first `rows` rows."""
        end = np.searchsorted(self.entry_row, rows)
        num_columns = len(term_ids)
        # Out-of-vocabulary terms map to an extra column that is dropped from the result.
        term_to_column = np.full(len(self.index.terms), num_columns)
        term_to_column[term_ids] = np.arange(num_columns)
        flat_indices = term_to_column.take(self.entry_term[:end])
        flat_indices += self.entry_row[:end] * (num_columns + 1)
        matrix = np.zeros((rows, num_columns + 1))
        matrix.ravel()[flat_indices] = self._sublinear[:end]
        return matrix[:, :num_columns]


class TextInputs:
    """TF-IDF features for a history's first `stop` rows, fitted on its first `train_rows`.

    Vocabularies overlap, so all models share one text matrix. Each model has a row in `chosen`,
    its vocabulary mask, and a row in `row_scale`, its L2 normalisation factors.
    """

    def __init__(
        self,
        history: SymbolHistory,
        train_rows: int,
        stop: int,
        param_grid: Sequence[Hyperparameters],
    ) -> None:
        term_ids, doc_freq = history.ranked_terms(
            train_rows, min(p.min_df for p in param_grid)
        )
        vocab_configs = {(p.max_features, p.min_df) for p in param_grid}
        selections = np.zeros((len(vocab_configs), len(term_ids)), bool)
        for selected, (max_features, min_df) in zip(selections, vocab_configs):
            selected[np.flatnonzero(doc_freq >= min_df)[:max_features]] = True
        used = np.flatnonzero(selections.any(axis=0))
        masks = {
            config: selected[used].tobytes()
            for config, selected in zip(vocab_configs, selections)
        }
        self.terms = history.index.terms[term_ids[used]]
        self.doc_freq = doc_freq[used]
        self.idf = np.log((1 + train_rows) / (1 + self.doc_freq)) + 1

        # Deduplicate the grid: entries with the same vocabulary and regularisation share a model.
        model_keys = [(masks[p.max_features, p.min_df], p.c) for p in param_grid]
        unique_keys = list(dict.fromkeys(model_keys))
        self.model_of_setting = [unique_keys.index(key) for key in model_keys]
        vocabularies = list(dict.fromkeys(masks.values()))
        vocab_indices = [vocabularies.index(mask) for mask, _ in unique_keys]
        vocab_masks = np.array(
            [np.frombuffer(mask, bool) for mask in vocabularies], float
        )
        self.chosen = vocab_masks[vocab_indices]
        self.c = np.array([c for _, c in unique_keys])

        self.text = history.log_counts(stop, term_ids[used])
        self.text *= self.idf
        norms = np.sqrt(vocab_masks @ np.square(self.text).T)
        self.row_scale = (1 / np.where(norms > 0, norms, 1))[vocab_indices]
        self.nbytes = self.text.nbytes + self.chosen.nbytes + self.row_scale.nbytes

    @classmethod
    def of(
        cls,
        history: SymbolHistory,
        train_rows: int,
        stop: int,
        param_grid: Sequence[Hyperparameters],
    ) -> "TextInputs":
        """Return cached inputs for the same days, window and grid, or build them on a miss."""
        days = history.rows[history.index.text_day][:stop]
        cache = history.index.kept_inputs
        key = days.to_numpy().tobytes(), train_rows, tuple(param_grid)
        inputs = cache[key] = cache.pop(key, None) or cls(
            history, train_rows, stop, param_grid
        )
        while sum(entry.nbytes for entry in cache.values()) > _MAX_CACHE_BYTES:
            del cache[next(iter(cache))]
        return inputs


class DesignMatrix:
    """All features for a history's first `stop` rows, fitted on its first `train_rows`."""

    def __init__(
        self,
        history: SymbolHistory,
        train_rows: int,
        stop: int,
        param_grid: Sequence[Hyperparameters],
    ) -> None:
        self.labels = history.labels[:train_rows]
        inputs = TextInputs.of(history, train_rows, stop, param_grid)
        self.terms = inputs.terms
        self.doc_freq = inputs.doc_freq
        self.idf = inputs.idf
        self.text = inputs.text
        self.chosen = inputs.chosen
        self.row_scale = inputs.row_scale
        self.c = inputs.c
        self.model_of_setting = inputs.model_of_setting

        numeric = history.numeric[:train_rows]
        is_constant = numeric.min(axis=0) == numeric.max(axis=0)
        self.mean = np.where(is_constant, numeric[0], numeric.mean(axis=0))
        self.deviation = np.where(is_constant, 1, numeric.std(axis=0))
        scaled = (history.numeric[:stop] - self.mean) / self.deviation
        self.dense = np.column_stack([scaled, np.ones(stop)])

    def fittable(self) -> np.ndarray:
        """Return a mask of models with a non-empty vocabulary, both classes and finite features."""
        has_both_classes = 0 < self.labels.sum() < len(self.labels)
        return (
            self.chosen.any(axis=1) & has_both_classes & np.isfinite(self.dense).all()
        )

    def margins(self, coefficients: np.ndarray, rows: slice) -> np.ndarray:
        """Compute log-odds from coefficients ordered as terms, numeric features and intercept."""
        term_coefs, dense_coefs = np.hsplit(coefficients, [len(self.terms)])
        text_margins = term_coefs @ self.text[rows].T * self.row_scale[:, rows]
        return text_margins + dense_coefs @ self.dense[rows].T

    def fit(self, until_decided: bool = False) -> tuple[np.ndarray, bool]:
        """Minimise `c` times the class-balanced log-loss plus half the squared coefficient norm.

        Uses conjugate gradient for the term coefficients and Newton's method for the dense ones.
        With `until_decided`, a model stops early once its predicted labels for all rows after the
        training window provably match those of the exact optimum.
        Returns the coefficients and whether they converged within `MAX_ITERATIONS`.
        """
        train_rows, labels = len(self.labels), self.labels
        text = self.text[:train_rows]
        dense = self.dense[:train_rows]
        weight = np.outer(self.c, self._balance)
        scale = self.row_scale
        vocab_masks = self.chosen
        penalty = np.append(np.ones(dense.shape[1] - 1), 0)
        term_coefs, direction, prev_term_grad = np.zeros((3, *vocab_masks.shape))
        dense_coefs = self._start()
        margins = dense_coefs @ self.dense.T
        prev_grad_sq_norm = np.full(len(vocab_masks), np.inf)
        solution = np.hstack([term_coefs, dense_coefs])
        model_ids = np.arange(len(vocab_masks))
        for _ in range(MAX_ITERATIONS):
            loss_grad, loss_hess = _log_loss_derivatives(
                margins[:, :train_rows], labels, weight
            )
            term_grad = (
                loss_grad * scale[:, :train_rows]
            ) @ text * vocab_masks + term_coefs
            grad_sq_norm = np.vecdot(term_grad, term_grad)
            dense_grad = loss_grad @ dense + dense_coefs * penalty
            done = grad_sq_norm + np.vecdot(dense_grad, dense_grad) < TOLERANCE**2
            if until_decided:
                done |= self._decided(margins, grad_sq_norm, dense_grad, loss_hess)
            if done.any():
                solution[model_ids[done]] = np.hstack(
                    [term_coefs[done], dense_coefs[done]]
                )
                if done.all():
                    return solution, True
                select_active = itemgetter(np.flatnonzero(~done))
                model_ids, weight, scale, vocab_masks = map(
                    select_active, (model_ids, weight, scale, vocab_masks)
                )
                term_coefs, dense_coefs, margins = map(
                    select_active, (term_coefs, dense_coefs, margins)
                )
                loss_grad, loss_hess, term_grad, grad_sq_norm = map(
                    select_active, (loss_grad, loss_hess, term_grad, grad_sq_norm)
                )
                direction, prev_term_grad = map(
                    select_active, (direction, prev_term_grad)
                )
                prev_grad_sq_norm = select_active(prev_grad_sq_norm)
            beta = np.maximum(
                (grad_sq_norm - np.vecdot(term_grad, prev_term_grad))
                / prev_grad_sq_norm,
                0,
            )
            direction = beta[:, None] * direction - term_grad
            prev_term_grad = term_grad
            prev_grad_sq_norm = grad_sq_norm + _EPSILON

            # Take up to two Newton steps, jointly over the step size and the dense coefficients,
            # damped just enough that the loss cannot increase.
            margin_direction = direction @ self.text.T * scale
            train_direction = margin_direction[:, :train_rows]
            direction_sq_norm = np.vecdot(direction, direction)
            penalty_slope = np.vecdot(term_coefs, direction)
            total_step = 0
            for is_second_step in (False, True):
                if is_second_step:
                    loss_grad, loss_hess = _log_loss_derivatives(
                        margins[:, :train_rows], labels, weight
                    )
                hess_direction = loss_hess * train_direction
                dense_grad = loss_grad @ dense + dense_coefs * penalty
                cross_hess = hess_direction @ dense
                solved_grad, solved_cross = self._solve(
                    loss_hess, penalty + _EPSILON, dense_grad, cross_hess
                )
                slope = (
                    np.vecdot(loss_grad, train_direction)
                    + penalty_slope
                    + total_step * direction_sq_norm
                )
                curvature = (
                    np.vecdot(hess_direction, train_direction)
                    + direction_sq_norm
                    - np.vecdot(cross_hess, solved_cross)
                )
                step = (
                    (np.vecdot(cross_hess, solved_grad) - slope)
                    / (curvature + _EPSILON)
                )[:, None]
                dense_step = -solved_grad - step * solved_cross
                margin_delta = step * margin_direction + dense_step @ self.dense.T
                max_delta = (
                    np.abs(margin_delta[:, :train_rows]).max(axis=1, keepdims=True)
                    + _EPSILON
                )
                damping = np.log1p(max_delta) / max_delta
                margins += damping * margin_delta
                dense_coefs += damping * dense_step
                total_step += (damping * step)[:, 0]
                if max_delta.max() < _SMALL_STEP_THRESHOLD:
                    break
            term_coefs += total_step[:, None] * direction
        logging.getLogger(__name__).warning(
            "A fit of %d rows did not converge.", train_rows
        )
        solution[model_ids] = np.hstack([term_coefs, dense_coefs])
        return solution, False

    @cached_property
    def _balance(self) -> np.ndarray:
        return len(self.labels) / (2 * np.bincount(self.labels)[self.labels])

    @cached_property
    def _products(self) -> np.ndarray:
        dense = self.dense[: len(self.labels)]
        return (dense[:, :, None] * dense[:, None]).reshape(len(dense), -1)

    @cached_property
    def _lengths(self) -> np.ndarray:
        """Upper bound on each row's feature norm. The intercept's 1 covers the unit-norm text."""
        return np.linalg.norm(self.dense, axis=1)

    def _solve(
        self, loss_hess: np.ndarray, penalty: np.ndarray, *rhs: np.ndarray
    ) -> np.ndarray:
        """Solve `H x = rhs` with each model's Hessian over the numeric features and intercept."""
        hessians = (loss_hess @ self._products).reshape(
            len(loss_hess), len(penalty), -1
        ) + np.diag(penalty)
        return np.linalg.solve(hessians, np.array(rhs).transpose(1, 2, 0)).transpose(
            2, 0, 1
        )

    def _start(self) -> np.ndarray:
        """Initialise dense coefficients from a rough fit without text, or zeros if those fit better."""
        c, c_indices = np.unique(self.c, return_inverse=True)
        weight = np.outer(c, self._balance)
        dense = self.dense[: len(self.labels)]
        coefs = np.zeros((len(c), dense.shape[1]))
        penalty = np.ones(dense.shape[1])
        for _ in range(_INITIAL_STEPS):
            loss_grad, loss_hess = _log_loss_derivatives(
                coefs @ dense.T, self.labels, weight
            )
            coefs -= self._solve(loss_hess, penalty, loss_grad @ dense + coefs)[0]
        loss_deltas = np.logaddexp(0, coefs @ dense.T * (1 - 2 * self.labels)) - np.log(
            2
        )
        is_better = np.vecdot(weight, loss_deltas) + np.vecdot(coefs, coefs) / 2 < 0
        return (coefs * is_better[:, None])[c_indices]

    def _decided(
        self,
        margins: np.ndarray,
        size: np.ndarray,
        dense_grad: np.ndarray,
        loss_hess: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of models whose validation margins cannot change sign before convergence.

        `size` is the squared norm of the term gradient. With the L2 penalty, the gradient norm
        bounds the coefficients' distance to the optimum, and the loss curvature bounds the
        intercept's. As long as no training margin moves by more than ln 1.25, that curvature
        changes by at most a factor of 1.25.
        """
        train_rows, slack = len(self.labels), 1.25
        curvature = loss_hess.sum(axis=1) / slack + _EPSILON
        mean_norm_bound = slack * loss_hess @ self._lengths[:train_rows] / curvature
        numeric_grad = dense_grad[:, :-1]
        intercept_grad = np.abs(dense_grad[:, -1])
        coef_bound = (
            np.sqrt(size + np.vecdot(numeric_grad, numeric_grad))
            + mean_norm_bound * intercept_grad
        )
        intercept_bound = mean_norm_bound * coef_bound + intercept_grad / curvature
        is_bound_valid = coef_bound * self._lengths[
            :train_rows
        ].max() + intercept_bound < np.log(slack)
        margin_bound = (
            np.outer(coef_bound, self._lengths[train_rows:]) + intercept_bound[:, None]
        )
        return is_bound_valid & (np.abs(margins[:, train_rows:]) > margin_bound).all(
            axis=1
        )


def logistic(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities, clipping to avoid overflow."""
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


def _log_loss_derivatives(
    margins: np.ndarray, labels: np.ndarray, weight: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and second derivatives of each row's weighted log-loss w.r.t. its margin."""
    probability = logistic(margins)
    return weight * (probability - labels), weight * probability * (1 - probability)
