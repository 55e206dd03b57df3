"""Security profiles: names, dividends, earnings dates and option contracts."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.functions.text import matches_fully, strip
from tapelake.operators.joins import broadcast_if_small
from tapelake.operators.mentions import DEFAULT_SYMBOL
from tapelake.operators.ranking import top_per_key
from tapelake.operators.summaries import period_summary

# A requested symbol must match this pattern to be looked up.
REQUESTED_SYMBOL_PATTERN = r"[A-Z0-9.]{1,12}"


def normalize_symbol_column(df: DataFrame) -> DataFrame:
    """Drop warehouse rows with a null `act_symbol` and rename the column to `symbol`."""
    return df.filter(F.col("act_symbol").isNotNull()).withColumnRenamed(
        "act_symbol", "symbol"
    )


def recent_dividends(dividends: DataFrame, limit: int = 6) -> DataFrame:
    """Return the latest dividends per symbol, including announced future dividends."""
    dated = normalize_symbol_column(dividends).filter(F.col("ex_date").isNotNull())
    latest = top_per_key(
        dated, ["symbol"], [F.desc("ex_date"), F.desc_nulls_last("amount")], limit
    )
    return latest.select("symbol", F.col("rank").alias("position"), "ex_date", "amount")


def recent_earnings(calendar: DataFrame, limit: int = 8) -> DataFrame:
    """Return the latest earnings dates per symbol, including scheduled future dates."""
    dated = normalize_symbol_column(calendar).filter(F.col("date").isNotNull())
    latest = top_per_key(
        dated, ["symbol"], [F.desc("date"), F.asc_nulls_last("moment")], limit
    )
    return latest.select("symbol", F.col("rank").alias("position"), "date", "moment")


def quoted_option_counts(option_chain: DataFrame) -> DataFrame:
    """Return each symbol's latest quote date and that date's contract count, ignoring null dates."""
    return (
        normalize_symbol_column(option_chain)
        .filter(F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .count()
        .groupBy("symbol")
        .agg(
            F.max("date").alias("latest_date"),
            F.max_by("count", "date").alias("contract_count"),
        )
    )


def latest_option_counts(option_chain: DataFrame, securities: DataFrame) -> DataFrame:
    """Return option counts for all symbols in either table, or 0 for those without dated quotes."""
    symbols = (
        normalize_symbol_column(option_chain)
        .select("symbol")
        .union(normalize_symbol_column(securities).select("symbol"))
    )
    return (
        symbols.distinct()
        .join(quoted_option_counts(option_chain), "symbol", "left")
        .fillna({"contract_count": 0})
    )


def security_names(securities: DataFrame) -> DataFrame:
    """Return the lexicographically smallest security name for each symbol."""
    return (
        normalize_symbol_column(securities)
        .groupBy("symbol")
        .agg(F.min("security_name").alias("filed_name"))
    )


def with_security_name(df: DataFrame, names: DataFrame) -> DataFrame:
    """Add `security_name` from the `security_names` lookup, falling back to the symbol."""
    return df.join(names, "symbol", "left").select(
        *df.columns, F.coalesce("filed_name", "symbol").alias("security_name")
    )


def resolve_requests(
    requests: DataFrame, securities: DataFrame, default_symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Normalize each requested `symbol`, using the default if invalid, and add its security name."""
    normalized = strip(F.upper("symbol"))
    symbol = F.when(
        matches_fully(normalized, REQUESTED_SYMBOL_PATTERN), normalized
    ).otherwise(default_symbol)
    names = broadcast_if_small(security_names(securities))
    return with_security_name(requests.withColumn("symbol", symbol), names)


def normalize_requests(symbols: Iterable[str | None], default_symbol: str) -> list[str]:
    """Normalize and deduplicate a few symbols for a scan filter, using `resolve_requests` rules."""
    normalized = ((symbol or "").strip().upper() for symbol in symbols)
    return sorted(
        {
            s if re.fullmatch(REQUESTED_SYMBOL_PATTERN, s) else default_symbol
            for s in normalized
        }
    )


def symbol_overview(
    sessions: DataFrame,
    securities: DataFrame,
    dividends: DataFrame,
    earnings_calendar: DataFrame,
    option_chain: DataFrame,
) -> DataFrame:
    """Summarize each traded symbol. Each source is reduced to one row per symbol before joining."""
    latest_dividend = recent_dividends(dividends, 1).select(
        "symbol",
        F.col("ex_date").alias("dividend_date"),
        F.col("amount").alias("dividend_amount"),
    )
    latest_earnings = (
        normalize_symbol_column(earnings_calendar)
        .groupBy("symbol")
        .agg(F.max("date").alias("earnings_date"))
    )
    return (
        with_security_name(period_summary(sessions), security_names(securities))
        .join(latest_dividend, "symbol", "left")
        .join(latest_earnings, "symbol", "left")
        .join(quoted_option_counts(option_chain), "symbol", "left")
        .select(
            "symbol",
            "security_name",
            "last_close",
            "change_pct",
            "session_count",
            "dividend_date",
            "dividend_amount",
            "earnings_date",
            F.coalesce("contract_count", F.lit(0)).alias("option_contracts"),
        )
    )
