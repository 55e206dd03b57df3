import random
import re

import pytest

from tapelake.llm import line_dedup, queries, sql
from tapelake.operators import joins
from tests.builders import values
from tests.comparison import assert_matches_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    documents,
    with_corpus_tables,
    get_physical_plan,
    with_conflicting_columns,
    make_documents_df,
)


def reference_dedup(texts: list[str], window_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines, duplicate_indices = text.split("\n"), set()
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        for window in zip(*(nonblank_indices[start:] for start in range(window_size))):
            dedup_key = tuple(lines[i].strip() for i in window)
            if dedup_key in seen:
                duplicate_indices.update(range(window[0], window[-1] + 1))
            seen.add(dedup_key)
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        results.append((doc_id, deduped_text, len(duplicate_indices)))
    return results


@pytest.mark.parametrize(("size", "broadcast_bytes"), [(3, 2**20), (3, -1), (1, 2**20)])
def test_line_dedup_matches_reference(spark, monkeypatch, size, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    lines = [*"abcdefé", "", " ", "a\r", " b"]
    texts = ["\n".join(rng.choices(lines, k=rng.randint(0, 20))) for _ in range(80)]
    result = line_dedup.with_deduplicated_lines(documents(*texts).repartition(4), size)
    assert values(result) == reference_dedup(texts, size)


def test_null_short_and_blank_texts_are_not_deduplicated(spark):
    texts = [*EDGE_CASE_TEXTS, "a\nb", "\n\n\n\n"] * 2
    assert values(line_dedup.with_deduplicated_lines(documents(*texts))) == [
        (doc_id, text, 0) for doc_id, text in enumerate(texts)
    ]
    assert line_dedup.drop_duplicate_lines(documents(*texts)).count() == len(texts)
    assert line_dedup.with_deduplicated_lines(documents()).isEmpty()


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    rows = [(None, "a\nb\nc\nown"), (5, "a\nb\nc"), (5, "a\nb\nc"), (6, "a\nb\nc\n")]
    docs = with_conflicting_columns(make_documents_df(rows))
    deduped_df = line_dedup.drop_duplicate_lines(docs)
    assert deduped_df.columns == docs.columns
    assert values(deduped_df, "doc_id", "text") == [
        (None, "own"),
        (5, "a\nb\nc"),
        (5, "a\nb\nc"),
    ]
    assert_extra_columns_unchanged(deduped_df)


def test_removes_duplicate_lines_within_long_document(spark):
    text = "\n".join(f"a\nb\nc\nline {number}" for number in range(50_000))
    assert values(
        line_dedup.with_deduplicated_lines(documents(text))
    ) == reference_dedup([text], 3)


def test_query_matches_sql_and_uses_no_python_udfs(spark, medium_data):
    result = queries.deduplicated_lines(spark, medium_data)
    assert not re.search(
        "Python|Arrow|Pandas|SinglePartition", get_physical_plan(result)
    )
    assert_matches_sql(
        result, with_corpus_tables(sql.DEDUPLICATED_LINES, medium_data), medium_data
    )
    assert sum(values(result, "lines_removed")) > 0
