"""Parse, deduplicate and score daily bars from vendor files, API pages and legacy files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.functions.dates import (
    instant_of_epoch_millis,
    epoch_nanos_to_timestamp,
    parse_day,
    to_utc_date,
)
from tapelake.functions.numbers import finite_or_null, parse_decimal, whole_part
from tapelake.operators.joins import broadcast_if_small
from tapelake.operators.json_documents import DocumentSchema, with_parsed_document
from tapelake.operators.ranking import first_per_key, last_per_key, union_all

PRICES = ("open", "high", "low", "close")
OHLCV = (*PRICES, "volume")
SESSION_KEY = ("symbol", "date")
ARRIVAL_ORDER = ("seq", "position")

# Price API response statuses that indicate usable results.
ACCEPTED_STATUSES = ("OK", "DELAYED")

# Result fields: timestamp in epoch milliseconds, open, high, low, close and volume.
BAR_PAGE_SCHEMA = DocumentSchema(
    "results",
    "t double, o double, h double, l double, c double, v double",
    ("status string",),
)


def parse_vendor_lines(lines: DataFrame) -> DataFrame:
    """Cast the string columns of vendor files. All rows are kept; invalid values become null."""
    return lines.select(
        "seq",
        "file_name",
        F.nullif("ticker", F.lit("")).alias("ticker"),
        epoch_nanos_to_timestamp(F.col("window_start").try_cast("bigint")).alias(
            "bar_time"
        ),
        *(parse_decimal(F.col(name)).alias(name) for name in OHLCV),
    )


def bars_from_vendor_lines(
    lines: DataFrame, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Return the first bar per file and upper-case ticker, even if its values are invalid."""
    ticker = F.col("ticker")
    lines = lines.filter((ticker != "") & (ticker == F.upper(ticker)))
    if symbols is not None:
        lines = lines.filter(ticker.isin([symbol.upper() for symbol in symbols]))
    first_lines = first_per_key(
        parse_vendor_lines(lines), ["ticker", "file_name"], ["seq"]
    )
    return _select_bar_columns(
        first_lines,
        symbol=ticker,
        date=to_utc_date("bar_time"),
        volume=whole_part(F.col("volume")),
        position=F.lit(0),
    )


def bars_from_pages(pages: DataFrame) -> DataFrame:
    """Extract one bar per complete result from accepted pages, without deduplicating."""
    results = F.posexplode("document.results").alias("position", "bar")
    bars = (
        _parse_bar_pages(pages)
        .filter(_rejection_reason().isNull())
        .select("seq", "subject", results)
        .withColumns({name: F.col("bar")[field] for name, field in zip(OHLCV, "ohlcv")})
        .withColumn("bar_time", instant_of_epoch_millis(F.col("bar.t")))
        .dropna(subset=["bar_time", *OHLCV])
    )
    return _select_bar_columns(
        bars,
        symbol=F.upper("subject"),
        date=to_utc_date("bar_time"),
        volume=whole_part(F.col("volume")),
        file_name=F.lit(None).cast("string"),
    )


def rejected_bar_pages(pages: DataFrame) -> DataFrame:
    """Return the bar pages rejected for their status or body, with the rejection reason."""
    checked_pages = _parse_bar_pages(pages).select(
        "seq", "subject", "fetched_at", _rejection_reason().alias("reason")
    )
    return checked_pages.dropna(subset=["reason"])


def _parse_bar_pages(pages: DataFrame) -> DataFrame:
    return with_parsed_document(
        pages.filter(F.col("endpoint") == "bars"), "body", BAR_PAGE_SCHEMA
    )


def _rejection_reason() -> Column:
    """Return a page's rejection reason, or null if accepted. A missing status is accepted."""
    status = F.col("document.status")
    return F.when(F.col("document").isNull(), "unreadable body").when(
        ~status.isin(*ACCEPTED_STATUSES), F.concat(F.lit("status "), status)
    )


def bars_from_warehouse(ohlcv: DataFrame) -> DataFrame:
    """Convert warehouse rows with a non-null symbol to bars, leaving their values unchanged."""
    return _select_bar_columns(
        ohlcv.filter(F.col("act_symbol").isNotNull()),
        symbol=F.col("act_symbol"),
        position=F.lit(0),
        file_name=F.lit(None).cast("string"),
    )


def bars_from_legacy_cells(raw_bars: DataFrame) -> DataFrame:
    """Normalize legacy bars. They are deduplicated, so the ordering columns can be constant."""
    metadata_cols = {
        "seq": F.lit(0),
        "position": F.lit(0),
        "file_name": F.lit(None).cast("string"),
    }
    return normalize_legacy_bars(raw_bars).withColumns(metadata_cols)


def _select_bar_columns(df: DataFrame, **columns: Column) -> DataFrame:
    return df.withColumns(columns).select(
        *ARRIVAL_ORDER,
        "file_name",
        *SESSION_KEY,
        *OHLCV,
        F.col("close").alias("adj_close"),
    )


def merge_sources_by_priority(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Take each symbol's bars from the first source that contains it, recorded in `source`.

    Each source is anti-joined against only the distinct symbols of higher-priority sources,
    so the bars of the highest-priority source are never shuffled.
    """
    selected_dfs, seen_symbol_dfs = [], []
    for name, bars in sources.items():
        source_bars = bars.withColumn("source", F.lit(name))
        if seen_symbol_dfs:
            seen_symbol_dfs = [
                broadcast_if_small(union_all(seen_symbol_dfs).distinct())
            ]
            source_bars = source_bars.join(seen_symbol_dfs[0], "symbol", "left_anti")
        selected_dfs.append(source_bars)
        seen_symbol_dfs.append(bars.select("symbol"))
    return union_all(selected_dfs)


def latest_bars(bars: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Return the last bar to arrive per symbol and date, dropping bars with a null date."""
    return last_per_key(bars.filter(F.col("date").isNotNull()), SESSION_KEY, order)


def score_bars(bars: DataFrame) -> DataFrame:
    """Keep the first bar per symbol and date and score its quality, without correcting values."""
    high = F.col("high")
    low = F.col("low")
    close = F.col("close")
    is_null_price = close.isNull()
    is_invalid = F.coalesce((high < low) | (close > high) | (close < low), F.lit(False))
    projected_bars = bars.select(*ARRIVAL_ORDER, *SESSION_KEY, *OHLCV, "adj_close")
    return (
        first_per_key(projected_bars, SESSION_KEY, ARRIVAL_ORDER)
        .drop("position")
        .withColumns(
            {
                "is_null_price": is_null_price,
                "is_invalid_ohlc": is_invalid,
                "quality_score": (~is_null_price & ~is_invalid).cast("double"),
            }
        )
    )


def filter_quality_rows(df: DataFrame) -> DataFrame:
    """Keep Silver rows with a quality score of 1 and a non-null date."""
    return df.filter((F.col("quality_score") == 1) & F.col("date").isNotNull())


def deduplicate_warehouse_bars(ohlcv: DataFrame) -> DataFrame:
    """Deduplicate warehouse bars by symbol and date, keeping the first to arrive.

    With at most one row per date, downstream windows partitioned by symbol are bounded in size.
    """
    bars = ohlcv.filter(
        F.col("act_symbol").isNotNull() & F.col("date").isNotNull()
    ).select(
        "seq",
        F.col("act_symbol").alias("symbol"),
        "date",
        *(finite_or_null(F.col(name)).alias(name) for name in PRICES),
        "volume",
    )
    return first_per_key(bars, SESSION_KEY, ["seq"]).drop("seq")


def normalize_legacy_bars(raw_bars: DataFrame) -> DataFrame:
    """Parse the string columns of legacy price files and keep the first bar per symbol and date."""
    volume = F.col("volume")
    bars = raw_bars.select(
        "seq",
        F.col("act_symbol").alias("symbol"),
        parse_day("date").alias("date"),
        *(parse_decimal(F.col(name)).alias(name) for name in PRICES),
        F.coalesce(volume.try_cast("bigint"), whole_part(parse_decimal(volume))).alias(
            "volume"
        ),
        parse_decimal(F.col("adj_close")).alias("adj_close"),
    ).filter((F.col("symbol") != "") & F.col("date").isNotNull())
    return first_per_key(bars, SESSION_KEY, ["seq"]).drop("seq")
