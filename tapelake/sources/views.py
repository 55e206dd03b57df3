"""Run SQL against DataFrames registered as temporary views."""

from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    statement: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Plan a SQL statement with `tables` as temporary views and `:name` parameters bound.

    The views exist only while the statement is analysed and never replace an existing view.
    """
    with ExitStack() as stack:
        for alias, df in tables.items():
            df.createTempView(alias)
            stack.callback(spark.catalog.dropTempView, alias)
        return spark.sql(statement, args=dict(parameters or {}))
