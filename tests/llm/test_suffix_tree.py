import math
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pytest import approx

from tapelake.llm import queries, suffix_tree
from tests.builders import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    make_documents_df,
)

BOUNDARY_TOKEN = " "


def tokenize(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowercased), BOUNDARY_TOKEN]


class ReferenceSuffixTree:
    """Reference suffix tree model that stores the counts for every context in dictionaries."""

    def __init__(self, texts, depth=3, least=5, penalty=0.5, smoothing=5.0):
        self.next = defaultdict(Counter)
        self.depth = depth
        self.smoothing = smoothing
        for history, token in (step for text in texts for step in self.steps(text)):
            for start in range(len(history) + 1):
                self.next[history[start:]][token] += 1
        self.frequent = {
            context: [token for token, n in counts.items() if n >= least]
            for context, counts in self.next.items()
        }
        self.cost = penalty * math.log(self.next[()].total())
        retained = [
            context for context in self.next if context and self.diverges(context)
        ]
        self.states = {
            context[start:] for context in retained for start in range(len(context))
        }

    def steps(self, text):
        tokens = (BOUNDARY_TOKEN, *tokenize(text))
        return [
            (tokens[max(i - self.depth, 0) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def diverges(self, context) -> bool:
        counts = self.next[context]
        parent_counts = self.next[context[1:]]
        frequent = self.frequent[context]
        count_pairs = [(counts[token], parent_counts[token]) for token in frequent]
        count_pairs.append(
            [
                counter.total() - sum(map(counter.get, frequent))
                for counter in (counts, parent_counts)
            ]
        )
        gain = sum(
            n * math.log(n / counts.total() * parent_counts.total() / m)
            for n, m in count_pairs
            if n
        )
        return bool(frequent) and gain > self.cost * len(frequent)

    def probability(self, context, token) -> float:
        counts = self.next.get(context)
        if not context:
            return (counts[token] + 1) / (counts.total() + len(counts) + 1)
        backoff_prob = self.probability(context[1:], token)
        if context not in self.states:
            return backoff_prob
        if token in self.frequent[context]:
            return (counts[token] + self.smoothing * backoff_prob) / (
                counts.total() + self.smoothing
            )
        remaining_mass = [
            1
            - sum(
                self.probability(state, other_token)
                for other_token in self.frequent[context]
            )
            for state in (context, context[1:])
        ]
        return backoff_prob * remaining_mass[0] / remaining_mass[1]

    def score(self, text) -> float:
        return sum(math.log10(self.probability(*step)) for step in self.steps(text))


def generate_phrase_text(seed: int) -> str:
    """Mix random words with fixed phrases in which a word can depend on the previous three."""
    rng = random.Random(seed)
    phrases = [
        "a b c x",
        "d b c y",
        "e c z",
        "p q",
        "q p",
        *"a b c r s".split(),
        generate_text(seed, 2),
    ]
    return " ".join(rng.choices(phrases, k=rng.randint(0, 25)))


@pytest.mark.parametrize(
    ("min_count", "broadcast_runs", "filter_cells"),
    [(5, 2**20, 2**22), (40, 20, 2**22), (5, 0, 1)],
)
def test_scores_match_reference(
    spark, monkeypatch, min_count, broadcast_runs, filter_cells
):
    monkeypatch.setattr(suffix_tree, "_MAX_FILTER_CELLS", filter_cells)
    monkeypatch.setattr(suffix_tree, "_BUCKET_TOKENS", 500)
    training_texts = [
        generate_phrase_text(seed) for seed in range(150)
    ] + EDGE_CASE_TEXTS
    test_texts = (
        [generate_phrase_text(seed) for seed in range(140, 170)]
        + EDGE_CASE_TEXTS
        + ["A b C unseen x"]
    )
    docs = documents(*training_texts).repartition(5)
    model = suffix_tree.fit(docs, min_count=min_count, broadcast_runs=broadcast_runs)
    assert len(model.tree.common) <= broadcast_runs
    reference = ReferenceSuffixTree(training_texts, least=min_count)
    length_counts = Counter(map(len, reference.states))
    assert Counter(values(model.runs.filter("is_context"), "length")) == length_counts
    assert ("a", "b", "c") in reference.states and ("r", "s") not in reference.states
    scores = values(suffix_tree.score(documents(*test_texts), model), "doc_id", "score")
    assert [score for _, score in scores] == approx(
        [reference.score(text) for text in test_texts]
    )
    for context in reference.states:
        outcomes = [*reference.next[()], "unseen"]
        assert sum(
            reference.probability(context, token) for token in outcomes
        ) == approx(1)


def test_scores_are_unaffected_by_unindexed_words_bucket_count_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(suffix_tree, "_NUMBERED_WORDS", 3)
    monkeypatch.setattr(suffix_tree, "_BUCKET_RUNS", 50)
    training_texts = [generate_phrase_text(seed) for seed in range(150)]
    model = suffix_tree.fit(documents(*training_texts), broadcast_runs=10)
    reference = ReferenceSuffixTree(training_texts)
    rows = [
        (None, None),
        *[(1, training_texts[5])] * 3,
        *enumerate(training_texts[:30], 2),
    ]
    scored_rows = values(
        suffix_tree.score(make_documents_df(rows), model), "doc_id", "n_known", "score"
    )
    assert scored_rows == [
        (doc_id, len(tokenize(text)), approx(reference.score(text)))
        for doc_id, text in rows
    ]


def test_scoring_checkpoints_document_totals_not_rare_ngrams(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(suffix_tree, "shared_folder", lambda _: str(tmp_path))
    rng = random.Random(0)
    texts = [
        " ".join(f"w{rng.randrange(5000)}" for _ in range(20_000)) for _ in range(10)
    ]
    model = suffix_tree.fit(documents(*texts), depth=1, broadcast_runs=0)
    assert not list(tmp_path.iterdir())
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_dirs = set(checkpoint_dir.iterdir())
    scored_df = suffix_tree.score(documents(*texts), model)
    assert values(scored_df, "n_known") == [20_001] * 10
    new_files = [
        file
        for new_dir in set(checkpoint_dir.iterdir()) - existing_dirs
        for file in new_dir.iterdir()
    ]
    assert 0 < sum(file.stat().st_size for file in new_files) < 20_000


def test_learns_phrase_at_min_count_in_large_corpus(spark):
    model = suffix_tree.fit(documents(*["a " * 500_000] * 12, *["k l m n"] * 5))
    [scored_row] = suffix_tree.score(documents("k l m n"), model).collect()
    # Five of the 17 texts start with "k". Longer contexts match their parents and are pruned.
    assert scored_row.score == approx(
        math.log10(5 / (17 + 5) * (5 / (5 + 5)) ** 4), abs=1e-4
    )


def test_scores_rows_with_null_ids_duplicate_ids_and_long_texts(spark):
    rows = [
        (None, "a b"),
        (None, None),
        (1, "a b"),
        (1, "a b"),
        (2, "a b c " * 400_000),
    ]
    docs = with_conflicting_columns(make_documents_df(rows))
    scored_df = suffix_tree.score(docs, suffix_tree.fit(docs))
    assert values(scored_df, "doc_id", "n_tokens", "n_known") == [
        (None, 1, 1),
        (None, 3, 3),
        (1, 3, 3),
        (1, 3, 3),
        (2, 1_200_001, 1_200_001),
    ]
    assert all(-100 < score < 0 for score in values(scored_df, "score"))


def test_empty_model_treats_all_tokens_as_unknown(spark):
    model = suffix_tree.fit(documents())
    assert values(suffix_tree.score(documents("a b", None), model)) == [
        (0, 3, 0, 0, 0),
        (1, 1, 0, 0, 0),
    ]
    assert suffix_tree.score(documents(), model).isEmpty()


def test_word_counts_are_exact_and_contexts_improve_held_out_likelihood(
    spark, medium_data
):
    docs = queries.read_table(spark, medium_data, "documents")
    tokens = {doc_id: tokenize(text) for doc_id, text in values(docs, "doc_id", "text")}
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in tokens}
    counts = Counter(
        token for doc_id in tokens if not held_out[doc_id] for token in tokens[doc_id]
    )
    total = counts.total()
    rows = queries.document_likelihoods(spark, medium_data).collect()
    assert len(rows) == len(tokens)
    for row in rows:
        frequencies = np.array([counts[token] for token in tokens[row.doc_id]])
        assert row[1:5] == (
            held_out[row.doc_id],
            len(frequencies),
            np.count_nonzero(frequencies),
            total,
        )
        smoothed_probs = (frequencies + 1) / (total + len(counts) + 1)
        assert row.base_score == approx(np.log10(smoothed_probs).sum(), 1e-12)
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.85
