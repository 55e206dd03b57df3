"""Symbol universe: group membership, sector and market capitalization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.errors import UnknownNameError
from tapelake.functions.numbers import finite_or_null
from tapelake.functions.text import matches_fully, strip
from tapelake.operators.joins import broadcast_if_small
from tapelake.operators.ranking import first_per_key, with_row_number

# Validation pattern for listed symbols, and defaults for missing fields.
LISTED_SYMBOL_PATTERN = r"[A-Z0-9.\-]{1,10}"
DEFAULT_SECTOR = "Autre"
DEFAULT_MARKET_CAP_B = 1.0


def filter_by_group(universe: DataFrame, group: str | None) -> DataFrame:
    """Return the entries of `group`, or all entries if it is None. Raise if it does not exist."""
    if group is None:
        return universe
    entries = universe.filter(F.col("group_key") == group)
    if entries.isEmpty():
        raise UnknownNameError(f"There is no symbol group {group!r}.")
    return entries


def group_labels(universe: DataFrame) -> DataFrame:
    """Return each group's label from its first entry, falling back to the group key."""
    label = F.coalesce(F.min_by("group_label", "seq"), "group_key")
    return universe.groupBy("group_key").agg(label.alias("group_label"))


def group_members(universe: DataFrame) -> DataFrame:
    """Return the first valid entry per group and symbol, filling missing fields with defaults."""
    market_cap = F.nullif(finite_or_null(F.col("market_cap_b")), F.lit(0.0))
    return first_per_key(
        _valid_entries(universe), ["symbol", "group_key"], ["seq"]
    ).select(
        "group_key",
        "symbol",
        F.coalesce("name", "symbol").alias("name"),
        F.coalesce("sector", F.lit(DEFAULT_SECTOR)).alias("sector"),
        F.coalesce(market_cap, F.lit(DEFAULT_MARKET_CAP_B)).alias("market_cap_b"),
    )


def listed_symbols(universe: DataFrame) -> DataFrame:
    """Return the distinct valid symbols in the universe."""
    return _valid_entries(universe).select("symbol").distinct()


def ordered_members(universe: DataFrame) -> DataFrame:
    """Return members with their group label, numbered within each group by sector and symbol."""
    numbered = with_row_number(
        group_members(universe), ["sector", "symbol"], "position", ["group_key"]
    )
    return numbered.join(
        broadcast_if_small(group_labels(universe)), "group_key"
    ).select(
        "group_key",
        "symbol",
        "group_label",
        "name",
        "sector",
        "market_cap_b",
        F.col("position").cast("int").alias("position"),
    )


def _valid_entries(universe: DataFrame) -> DataFrame:
    entries = universe.withColumn("symbol", strip(F.upper("symbol")))
    return entries.filter(matches_fully(F.col("symbol"), LISTED_SYMBOL_PATTERN))
