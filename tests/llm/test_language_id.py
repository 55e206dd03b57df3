import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pytest import approx

from tapelake.errors import ConfigurationError
from tapelake.llm import language_id, queries
from tests.builders import table, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"
TRAINING_ROWS = [
    (n, generate_text(n, 200, lang), lang) for n, lang in enumerate(["aa", "bb"] * 3)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (None, None, "aa"),
        (7, "", "bb"),
        (8, "unlabelled", None),
        (9, None, "textless"),
    ]
    return language_id.fit(table(SCHEMA, TRAINING_ROWS + edge_cases), order=3)


def reference_code_length(training_texts: list[str], text: bytes, order: int) -> float:
    """Compute the code length in bits, byte by byte, using PPM method C with exclusion."""
    context_counts = defaultdict(Counter)
    for data in (b"\n" * order + sample.encode() for sample in training_texts):
        for pos in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[pos - length : pos]][data[pos]] += 1
    bits, data = 0.0, b"\n" * order + text
    for pos in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            if counts := context_counts.get(data[pos - length : pos]):
                total = len(counts) + sum(
                    n for byte, n in counts.items() if byte not in excluded
                )
                bits -= math.log2(counts.get(data[pos], len(counts)) / total)
                if data[pos] in counts:
                    break
                excluded |= counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def test_code_lengths_match_reference(model):
    texts = [
        text.encode()
        for text in (
            generate_text(90),
            "",
            generate_text(91, lang="bb"),
            "Z",
            "\0🚀 kalo" * 3,
        )
    ]
    assert list(model.trees) == ["aa", "bb"]
    for column, lang in enumerate(model.trees):
        training_texts = [text for _, text, label in TRAINING_ROWS if label == lang]
        expected = [reference_code_length(training_texts, text, 3) for text in texts]
        assert model.code_lengths(texts)[:, column] == approx(expected)


def test_pruned_trees_respect_max_grams_and_probabilities_sum_to_one(spark):
    pruned_model = language_id.fit(table(SCHEMA, TRAINING_ROWS), max_grams=400)
    levels = [level for tree in pruned_model.trees.values() for level in tree.levels]
    assert 100 < sum(len(level[0]) for level in levels) <= 400
    for context in (b"kalo", b" ver", b"\0\0\0a", b"????"):
        ngrams = int.from_bytes(context, "big") << 8 | np.arange(256)
        for tree in pruned_model.trees.values():
            assert np.exp2(-tree.code_lengths(ngrams)).sum() == approx(1)


def test_slicing_long_text_preserves_code_lengths(model, monkeypatch):
    text = (generate_text(1, 300) + " " + generate_text(2, 900, "bb")).encode()
    unsliced_lengths = model.code_lengths([b"ka", text])
    monkeypatch.setattr(language_id, "SLICE_BYTES", 100)
    assert model.code_lengths([b"ka", text]) == approx(unsliced_lengths)
    assert model.classify([text]).field("lang").to_pylist() == ["bb"]


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    docs = documents(
        *EDGE_CASE_TEXTS[:4],
        generate_text(50),
        generate_text(50),
        generate_text(51, 400_000, "bb"),
    )
    predictions_df = docs.select(
        "doc_id", language_id.identify_language("text", model).alias("found")
    )
    assert [
        row[1:] for row in values(predictions_df, "doc_id", "found.lang", "found.score")
    ] == [*[("und", 0)] * 4, ("aa", 1), ("aa", 1), ("bb", 1)]
    filtered_df = language_id.filter_by_language_score(
        with_conflicting_columns(docs), model
    )
    assert values(filtered_df, "doc_id") == [4, 5, 6]
    assert_extra_columns_unchanged(filtered_df)


def test_filter_rejects_unknown_script_and_evaluates_udf_once(spark, model):
    filtered_df = language_id.filter_by_language_score(
        documents("市场今天上涨了很多", generate_text(52) + " 市场"), model
    )
    assert values(filtered_df, "doc_id") == [1]
    assert get_physical_plan(filtered_df.limit(9)).count("per_batch(") == 1


def test_language_ties_are_broken_alphabetically(spark):
    tied_model = language_id.fit(table(SCHEMA, [(1, "same", lang) for lang in "cba"]))
    [prediction] = tied_model.classify([b"same"]).to_pylist()
    assert (prediction["lang"], prediction["score"]) == ("a", approx(1 / 3))
    assert language_id.filter_by_language_score(documents("same"), tied_model).isEmpty()


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    empty_model = language_id.fit(table(SCHEMA, []))
    assert empty_model.classify([b"text"]).field("lang").to_pylist() == ["und"]
    assert values(
        language_id.filter_by_language_score(documents("text", "1", None), empty_model),
        "doc_id",
    ) == [0]
    with pytest.raises(ConfigurationError):
        language_id.fit(table(SCHEMA, []), order=7)


def test_training_sample_is_capped_per_language(spark):
    rows = [(n, "x", "common") for n in range(50)] + [(50, "y", "rare")]
    sampled_model = language_id.fit(table(SCHEMA, rows), order=0, sample_documents=7)
    assert np.diag(sampled_model.code_lengths([b"x", b"y"])) == approx(
        [math.log2(8 / 7), 1]
    )


def test_identifies_language_of_held_out_documents(spark, medium_data):
    docs = queries.read_table(spark, medium_data, "documents")
    rows = queries.document_languages(spark, medium_data).join(docs, "doc_id").collect()
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98
