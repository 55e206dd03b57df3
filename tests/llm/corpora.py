"""Builders for small test corpora. All text in these tests is synthetic."""

import random
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import table

# Syllables of two synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi tu ren sha ko ni wa pel".split(),
    "bb": "ßt ölz grü ach ver ung dra pfe tz ein".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "12 ... !",
    "one",
    "Two WORDS",
    "nul\0byte é 🚀\x0bend\xa0it",
]
# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMN_NAMES = (
    "key key_0 FACT fact_0 row rows rank source draw hash first last n word cell root leader"
    " fingerprint segment place cuts match features label probability query domain a.b"
).split()


def generate_text(seed, num_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def documents(*texts) -> DataFrame:
    """Build a documents DataFrame with sequential IDs starting at 0."""
    return make_documents_df(enumerate(texts))


def make_documents_df(rows) -> DataFrame:
    return table("doc_id bigint, text string", rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the conflicting columns, each with its own name as its value, plus a map column."""
    extra_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("attributes")
    )


def assert_extra_columns_unchanged(df: DataFrame) -> None:
    rows = df.collect()
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def with_corpus_tables(query: str, data_dir: str) -> str:
    """Wrap a query with CTEs for the corpus tables in `data_dir`."""
    table_names = ("documents", "benchmark", "embeddings", "pages")
    ctes = ", ".join(
        f"{name} AS (FROM '{Path(data_dir, name)}.parquet')" for name in table_names
    )
    return f"WITH {ctes} SELECT * FROM ({query})"


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
