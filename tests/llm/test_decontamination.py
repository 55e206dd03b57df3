import random
import re

import pytest

from tapelake.llm import decontamination, queries, sql
from tests.builders import table, values
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    with_corpus_tables,
    generate_text,
    with_conflicting_columns,
    make_documents_df,
)


def make_benchmark_df(*texts):
    return table("item_id bigint, text string", enumerate(texts))


def shingles(text: str) -> set:
    words = re.findall(r"\w+", text.lower())
    return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}


def collect_leaks(df) -> list[tuple]:
    return values(df.selectExpr("doc_id", "inline(leaks)"))


@pytest.mark.parametrize("block_bytes", [decontamination.BLOCK_BYTES, 20_000])
def test_leaks_match_brute_force_for_all_item_sizes(spark, block_bytes):
    rng = random.Random(7)
    items = [
        generate_text(f"item {n}", num_words)
        for n, num_words in enumerate([5, 6, 9, 14, 33, 70, 600] * 6)
    ]
    texts = []
    for seed in range(400):
        words = rng.choice(items).split()
        words = words[: round(len(words) * rng.uniform(0.75, 1.05))]
        # An item's shingles count toward containment wherever they appear in the document.
        words.insert(
            rng.choice([0, len(words) // 2]), generate_text(f"gap {seed}", 300)
        )
        texts.append(f"{generate_text(seed, rng.randint(0, 900))} {' '.join(words)}")
    benchmark_shingles = list(map(shingles, items))
    expected = [
        (doc_id, item_id, containment)
        for doc_id, doc_shingles in enumerate(map(shingles, texts))
        for item_id, item_shingles in enumerate(benchmark_shingles)
        if (containment := len(item_shingles & doc_shingles) / len(item_shingles))
        >= 0.8
    ]
    assert (
        100 < len(expected) < 300
        and min(containment for *_, containment in expected) == 0.8
    )
    tables = documents(*texts), make_benchmark_df(*items)
    assert (
        collect_leaks(
            decontamination.with_benchmark_leaks(*tables, block_bytes=block_bytes)
        )
        == expected
    )


def test_detects_leak_at_end_of_long_text_ignoring_case_and_punctuation(spark):
    item = generate_text(1, 14, "bb")
    text = f"{generate_text(2, 400_000)}\n{item.upper().replace(' ', '!! | ')}"
    assert collect_leaks(
        decontamination.with_benchmark_leaks(documents(text), make_benchmark_df(item))
    ) == [(0, 0, 1)]


def test_shared_phrase_does_not_make_every_item_a_candidate(monkeypatch):
    items = [
        f"which of the following statements is true {generate_text(n, 20)}"
        for n in range(2000)
    ]
    index = decontamination.BenchmarkIndex(
        list(range(2000)), [item.encode() for item in items], 5, 0.8
    )
    original_shingle_set = decontamination._shingle_set
    calls = []

    def spy_shingle_set(words, width):
        calls.append(words)
        return original_shingle_set(words, width)

    monkeypatch.setattr(decontamination, "_shingle_set", spy_shingle_set)
    texts = [
        f"{generate_text('a')} which of the following statements is true",
        f"{generate_text('b')} {items[7]}",
    ]
    matches = index.search([text.encode() for text in texts]).to_pylist()
    assert matches == [[], [{"item_id": 7, "containment": 1}]]
    assert len(calls) == 2


def test_short_items_match_in_longer_texts_and_items_without_words_never_match(spark):
    docs_df = documents(*EDGE_CASE_TEXTS, "one of the two words in a longer text")
    result_df = decontamination.with_benchmark_leaks(
        docs_df, make_benchmark_df(None, "", "...", "ONE", "two words")
    )
    assert result_df.count() == docs_df.count()
    assert collect_leaks(result_df) == [(4, 3, 1), (5, 4, 1), (7, 3, 1), (7, 4, 1)]


def test_short_items_require_contiguous_match_in_spark_and_sql(
    spark, tmp_path, small_data
):
    # All benchmark items, including the question, are synthetic.
    items = [
        "a1",
        "b1 b2",
        "c1 c2 c3",
        "d1 d2 d3 d4",
        "市场今天上涨了，原因是什么？",
        generate_text("item", 9),
    ]
    texts = [
        f"{generate_text(n, 500)} {item} {generate_text(-n, 500 * (n % 2))}"
        for n, item in enumerate(items)
    ]
    documents(*texts, "a11 b2 b1 c1 c2 x c3 d1 d2", "d3 d4").toPandas().to_parquet(
        tmp_path / "documents.parquet"
    )
    make_benchmark_df(*items).toPandas().to_parquet(tmp_path / "benchmark.parquet")
    result_df = queries.benchmark_leaks(spark, str(tmp_path))
    assert values(result_df.selectExpr("doc_id", "explode(item_ids)")) == [
        (n, n) for n in range(6)
    ]
    assert_matches_sql(
        result_df, with_corpus_tables(sql.BENCHMARK_LEAKS, tmp_path), small_data
    )


def test_drops_only_contaminated_rows_when_ids_are_null_or_duplicated(spark):
    item = generate_text(3, 20)
    rows = [
        (None, item),
        (None, "clean"),
        (1, item),
        (1, item),
        (1, "clean"),
        (2, None),
        (2, None),
    ]
    docs_df = with_conflicting_columns(make_documents_df(rows))
    benchmark_df = make_benchmark_df(item)
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id", "text") == [
        (None, "clean"),
        (1, "clean"),
        (2, None),
        (2, None),
    ]
    assert_extra_columns_unchanged(clean_df)
    assert collect_leaks(
        decontamination.with_benchmark_leaks(docs_df, benchmark_df.union(benchmark_df))
    ) == [(None, 0, 1), (1, 0, 1), (1, 0, 1)]


def test_empty_inputs_produce_no_leaks(spark):
    assert (
        decontamination.drop_contaminated(
            documents(generate_text(1)), make_benchmark_df()
        ).count()
        == 1
    )
    assert decontamination.with_benchmark_leaks(
        documents(), make_benchmark_df(generate_text(1))
    ).isEmpty()


def test_benchmark_leaks_query_matches_reference_sql(spark, medium_data):
    result_df = queries.benchmark_leaks(spark, medium_data)
    assert_matches_sql(
        result_df, with_corpus_tables(sql.BENCHMARK_LEAKS, medium_data), medium_data
    )
    assert any(values(result_df, "contaminated"))
