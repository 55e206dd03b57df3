"""Readers that load directories of JSON documents into the landing input schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.errors import MissingInputError
from tapelake.sources import filesystem

_SYMBOL_LISTS_SCHEMA = """
    groups map<string, struct<
        label: string,
        symbols: array<struct<symbol: string, name: string, sector: string, market_cap_b: double>>
    >>
"""


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file_path` and unparsed `body` of every JSON file under `path`."""
    if not filesystem.exists(spark, path):
        raise MissingInputError(f"There is nothing at {path}.")
    files = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    return files.select("_metadata.file_path", F.col("value").alias("body"))


def read_symbol_lists(spark: SparkSession, path: str) -> DataFrame:
    """Read and flatten JSON files whose `groups` map each key to a `label` and `symbols` list."""
    groups = F.from_json("body", _SYMBOL_LISTS_SCHEMA, {"mode": "FAILFAST"})["groups"]
    return (
        read_documents(spark, path)
        .select(F.explode(groups).alias("group_key", "group"))
        .select(
            "group_key",
            F.col("group.label").alias("group_label"),
            F.inline_outer("group.symbols"),
        )
        .select(F.monotonically_increasing_id().alias("seq"), "*")
    )
