"""Naive reference implementation of the direction model, used to verify the production model."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np

from tapelake.functions.lexicons import STOP_WORDS
from tapelake.ml.datasets import NUMERIC_FEATURES


def group_by_symbol(rows: list[dict]) -> dict[str, list[dict]]:
    grouped = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["date"]):
        grouped[row["symbol"]].append(row)
    return dict(grouped)


def split_by_year(rows: list[dict], year: int = 2026) -> tuple[list[dict], list[dict]]:
    years = {row["date"].year for row in rows}
    year = year if year in years else max(years)
    train_rows = [row for row in rows if row["date"].year < year]
    return train_rows, [row for row in rows if row["date"].year == year]


def lagged(rows: list[dict], lag: int) -> list[dict]:
    pairs = zip(rows, rows[lag:])
    return [
        {**previous, "date": row["date"], "label": row["label"]}
        for previous, row in pairs
    ]


@cache
def terms_of(text: str) -> Counter:
    words = [
        word for word in re.findall(r"\w\w+", text.lower()) if word not in STOP_WORDS
    ]
    return Counter(words + [" ".join(bigram) for bigram in zip(words, words[1:])])


class ReferenceModel:
    """Logistic regression on TF-IDF and numeric features, fitted with Newton's method.

    `coefficients` is None if there are too few rows, only one class or an empty vocabulary.
    """

    def __init__(
        self, rows: list[dict], max_features=300, min_df=3, c=0.1, min_rows=50
    ):
        doc_freq, term_freq = Counter(), Counter()
        for row in rows:
            doc_freq.update(terms_of(row["headline_text"]).keys())
            term_freq.update(terms_of(row["headline_text"]))
        candidates = [term for term in term_freq if doc_freq[term] >= min_df]
        self.terms = sorted(candidates, key=lambda term: (-term_freq[term], term))[
            :max_features
        ]
        self.idf = [
            math.log((1 + len(rows)) / (1 + doc_freq[term])) + 1 for term in self.terms
        ]
        labels = np.array([row["label"] for row in rows])
        self.coefficients = None
        if len(rows) < min_rows or len(set(labels)) < 2 or not self.terms:
            return

        numeric = np.array(
            [[row[name] for name in NUMERIC_FEATURES] for row in rows], float
        )
        self.mean = numeric.mean(axis=0)
        self.deviation = np.where(np.ptp(numeric, axis=0) > 0, numeric.std(axis=0), 1)
        inputs = self.inputs(rows)
        weight = (
            c
            * len(rows)
            / (2 * np.where(labels == 1, labels.sum(), (1 - labels).sum()))
        )
        penalty = np.diag([1.0] * (inputs.shape[1] - 1) + [0.0])

        def loss(coefficients: np.ndarray) -> float:
            margins = inputs @ coefficients
            log_loss = np.logaddexp(0, margins) - labels * margins
            return weight @ log_loss + coefficients @ penalty @ coefficients / 2

        self.coefficients = np.zeros(inputs.shape[1])
        for _ in range(50):
            prob_up = 1 / (1 + np.exp(-inputs @ self.coefficients))
            gradient = (
                inputs.T @ (weight * (prob_up - labels)) + penalty @ self.coefficients
            )
            if np.abs(gradient).max() < 1e-9:
                return
            hessian = (inputs.T * (weight * prob_up * (1 - prob_up))) @ inputs + penalty
            step = np.linalg.solve(hessian, gradient)
            # Backtrack, since a full Newton step can overshoot with extreme outliers.
            while loss(self.coefficients - step) > loss(self.coefficients) + 1e-9:
                step /= 2
            self.coefficients -= step
        raise AssertionError("Newton's method did not converge")

    def inputs(self, rows: list[dict]) -> np.ndarray:
        term_index = {term: index for index, term in enumerate(self.terms)}
        tfidf = np.zeros((len(rows), len(self.terms)))
        for vector, row in zip(tfidf, rows):
            for term, count in terms_of(row["headline_text"]).items():
                if term in term_index:
                    vector[term_index[term]] = (1 + math.log(count)) * self.idf[
                        term_index[term]
                    ]
            vector /= np.linalg.norm(vector) or 1
        numeric = np.array(
            [[row[name] for name in NUMERIC_FEATURES] for row in rows], float
        )
        return np.column_stack(
            [tfidf, (numeric - self.mean) / self.deviation, np.ones(len(rows))]
        )

    def probabilities(self, rows: list[dict]) -> np.ndarray:
        return 1 / (1 + np.exp(-self.inputs(rows) @ self.coefficients))

    def named_coefficients(self) -> dict[tuple[str, str], float]:
        names = [("term", term) for term in self.terms]
        names += [("numeric", name) for name in NUMERIC_FEATURES] + [
            ("intercept", "intercept")
        ]
        return dict(zip(names, self.coefficients))

    def scores(self, rows: list[dict]) -> dict[str, float]:
        confusion = Counter(
            zip(self.probabilities(rows) > 0.5, (row["label"] for row in rows))
        )
        tp, fp, fn, tn = (confusion[pair] for pair in [(1, 1), (1, 0), (0, 1), (0, 0)])
        return {
            "tp": tp,
            "fp": fp,
            "fn": fn,
            "tn": tn,
            "accuracy": (tp + tn) / len(rows),
            "precision": tp / (tp + fp) if tp else 0,
            "recall": tp / (tp + fn) if tp else 0,
            "f1": 2 * tp / (2 * tp + fp + fn) if tp else 0,
        }


def cross_validate_f1(
    rows: list[dict], max_features: int, min_df: int, c: float
) -> float:
    fold_size, f1_sum = len(rows) // 6, 0
    for fold in range(5):
        start = len(rows) - (5 - fold) * fold_size
        model = ReferenceModel(rows[:start], max_features, min_df, c, min_rows=0)
        if model.coefficients is not None:
            f1_sum += model.scores(rows[start : start + fold_size])["f1"]
    return f1_sum / 5
