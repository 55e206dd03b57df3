from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tapelake.llm import bpe, queries
from tests.builders import table, values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_text("item", 30)
BANNER = "\n".join(generate_text(f"banner {line}", 5) for line in range(3))


@pytest.fixture
def folder(spark, tmp_path) -> str:
    table("item_id bigint, text string", [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, folder):
    clean_texts = {
        n: generate_text(n, 2000, "aa" if n % 2 else "bb") for n in range(12)
    }
    clean_texts[12] = f"{generate_text(12)}\n{BANNER}"
    dirty_texts = {
        20: "123 456",
        21: None,
        22: f"{BANNER}\n{generate_text(22)}",
        23: BANNER,
        24: clean_texts[1] + " ka",
        25: clean_texts[2],
        26: f"{generate_text(26)} {BENCHMARK_ITEM}",
    }
    rows = [
        (
            n,
            text,
            ("aa" if n % 2 else "bb") if n < 12 else None,
            "web",
            text and len(text),
        )
        for n, text in (clean_texts | dirty_texts).items()
    ]
    table(SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")
    expected_texts = clean_texts | {22: generate_text(22)}
    tokenizer = bpe.load_tokenizer(queries.TOKENIZER_FILE)
    token_ids = tokenizer.encode(
        [text.encode() for text in expected_texts.values()]
    ).to_pylist()
    assert values(corpus_pipeline.run(spark, folder), "doc_id", "token_ids") == list(
        zip(expected_texts, token_ids)
    )


def test_drops_only_languages_missing_from_training(spark, medium_data):
    docs = queries.read_table(spark, medium_data, "documents").withColumn(
        "truth", F.col("lang")
    )
    docs = docs.withColumn("lang", F.nullif("lang", F.lit("es")))
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, medium_data)
    counts_before, counts_after = (
        Counter(values(df, "truth")) for df in (docs, filtered_df)
    )
    assert counts_after["es"] < 0.1 * counts_before["es"]
    assert all(
        counts_after[lang] > 0.98 * counts_before[lang] for lang in ("de", "en", "fr")
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_extra_columns_and_empty_input(
    spark, folder, name, stage
):
    texts = [*EDGE_CASE_TEXTS, BANNER, f"{BANNER}\n{generate_text(1, 50_000)}"]
    rows = [(n, text, "aa", None, None) for n, text in enumerate(texts)]
    docs = table(SCHEMA, [*rows, *rows[3:6], (None,) * 5]).drop("source")
    docs = with_conflicting_columns(
        docs.withColumn("n_chars", F.length("text").cast("long"))
    )
    result = stage(spark, docs, folder)
    if name == "bpe_encoding":
        assert result.count() == docs.count()
    else:
        assert result.dtypes == docs.dtypes
        assert result.filter("NOT n_chars <=> length(text)").isEmpty()
        assert_extra_columns_unchanged(result)
    assert stage(spark, table(SCHEMA, []), folder).collect() == []
