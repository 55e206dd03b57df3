"""Shared helpers for operators on document tables.

A document table has `doc_id` and `text` columns, plus any others. Operators compute their results
on narrow rows keyed by document and join them back at the end, so texts are shuffled at most once
and intermediate columns cannot collide with the caller's.
"""

import string
from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.operators.joins import broadcast_if_small


def document_key() -> Column:
    """Return the document join and sort key: `doc_id` (nulls last), then a hash of `text`.

    Rows with the same id and text are the same document. Rows that share only an id are not.
    """
    return F.struct(
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


def attach(docs: DataFrame, results: DataFrame) -> tuple[DataFrame, str]:
    """Left-join `fact` onto `docs` by `key`, returning the DataFrame and the new column's name."""
    key_col = unique_column_name(docs, "key")
    fact_col = unique_column_name(docs, "fact")
    lookup = broadcast_if_small(
        results.select(F.col("key").alias(key_col), F.col("fact").alias(fact_col))
    )
    return (
        docs.join(lookup, document_key() == F.col(key_col), "left").drop(key_col),
        fact_col,
    )


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a column name that is not already in `df`, ignoring case."""
    existing = {name.lower() for name in df.columns}
    return next(
        name for name in (f"{prefix}_{n}" for n in count()) if name not in existing
    )


def row_hash(*salt: int) -> Column:
    """Hash an entire row, regardless of its column types."""
    return F.xxhash64(*map(F.lit, salt), F.struct("*").cast("string"))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if a lambda reads it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
