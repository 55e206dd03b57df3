"""Match symbols to the headlines that mention them.

Testing every symbol against every headline would require a cross join. Instead, candidate
substrings are extracted from each headline and equi-joined to the symbols.
"""

from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.operators.joins import broadcast_if_small

# The index fund used as a market proxy, so every headline applies to it.
DEFAULT_SYMBOL = "ZIDX"

# Letters, numbers and dots, with no leading or trailing dot.
_WORD_PATTERN = r"[\p{L}\p{N}](?:[\p{L}\p{N}.]*[\p{L}\p{N}])?"

# The maximum number of symbol prefixes that tasks search for, and the prefix lengths to try.
MAX_LEADS = 500_000
_PREFIX_LENGTHS = (12, 6, 4, 2)


def get_distinct_symbols(securities: DataFrame) -> DataFrame:
    """Return the distinct non-empty symbols of the securities, in upper case."""
    non_empty = securities.filter(F.col("act_symbol") != "")
    return non_empty.select(F.upper("act_symbol").alias("symbol")).distinct()


def find_substring_mentions(news: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return one row per symbol and headline with a case-insensitive substring match."""
    return _match_symbol_candidates(news, symbols, _candidate_substrings(symbols))


def find_word_mentions(news: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return one row per symbol and headline with a case-insensitive whole-word match."""
    return _match_symbol_candidates(
        news, symbols, F.regexp_extract_all(F.upper("news"), F.lit(_WORD_PATTERN), 0)
    )


def find_company_mentions(
    news: DataFrame, securities: DataFrame, default_symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return the substring mentions of every security except `default_symbol`."""
    companies = get_distinct_symbols(securities).filter(
        F.col("symbol") != default_symbol
    )
    return find_substring_mentions(news, companies)


def get_symbol_headlines(
    news: DataFrame, securities: DataFrame, default_symbol: str = DEFAULT_SYMBOL
) -> DataFrame:
    """Return the headlines that mention each symbol. `default_symbol` matches every headline."""
    symbols = get_distinct_symbols(securities)
    default_df = news.sparkSession.range(1, numPartitions=1).select(
        F.lit(default_symbol)
    )
    candidates = F.array_append(_candidate_substrings(symbols), default_symbol)
    return _match_symbol_candidates(news, symbols.union(default_df), candidates)


def _match_symbol_candidates(
    news: DataFrame, symbols: DataFrame, candidates: Column
) -> DataFrame:
    exploded = news.select(F.explode(F.array_distinct(candidates)).alias("symbol"), "*")
    return exploded.join(broadcast_if_small(symbols), "symbol", "left_semi")


def _candidate_substrings(symbols: DataFrame) -> Column:
    """Return the substrings of a headline that match some symbol's prefix and length.

    An Aho-Corasick automaton finds them in one pass, regardless of the number of symbols. Unless
    the prefixes had to be truncated, every candidate is an exact match.
    """
    automaton = ahocorasick.Automaton()
    for prefix, lengths in _collect_symbol_prefixes(symbols).items():
        automaton.add_word(
            prefix, [(1 - len(prefix), 1 - len(prefix) + length) for length in lengths]
        )
    if not len(automaton):
        return F.array().cast("array<string>")
    automaton.make_automaton()

    def extract_candidates(title: str) -> list[str]:
        matches = automaton.iter(title)
        return [
            title[match_end + start : match_end + stop]
            for match_end, offsets in matches
            for start, stop in offsets
        ]

    @F.arrow_udf("array<string>")
    def extract_candidates_udf(titles: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_candidates, titles.fill_null("").to_pylist()),
            pa.list_(pa.string()),
        )

    return extract_candidates_udf(F.upper("news"))


def _collect_symbol_prefixes(symbols: DataFrame) -> dict[str, list[int]]:
    """Map prefixes to symbol lengths, using the longest prefixes that fit in `MAX_LEADS` rows."""

    def select_prefixes(length: int) -> DataFrame:
        return symbols.select(
            F.substring("symbol", 1, length), F.length("symbol")
        ).distinct()

    attempts = (
        select_prefixes(length).limit(MAX_LEADS + 1).collect()
        for length in _PREFIX_LENGTHS
    )
    rows = next((rows for rows in attempts if len(rows) <= MAX_LEADS), None)
    lengths_by_prefix = defaultdict(list)
    for prefix, length in select_prefixes(1).collect() if rows is None else rows:
        lengths_by_prefix[prefix].append(length)
    return lengths_by_prefix
