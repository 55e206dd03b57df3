"""Bronze ingestion jobs: load raw prices, news and the labelled digest with lineage columns."""

import dataclasses
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.errors import ConfigurationError, MissingInputError
from tapelake.operators import digest, news, posts, prices
from tapelake.operators.indicators import with_next_open_label
from tapelake.operators.ranking import reduce_by_key_range, union_all
from tapelake.plans.surroundings import read_with_context
from tapelake.session import materialize, run_concurrently
from tapelake.sources.lake import Lake, WriteLayout
from tapelake.sources.tables import (
    BRONZE_DAY_AGGS,
    BRONZE_DIGEST,
    BRONZE_FORUM_NEWS,
    BRONZE_NEWS,
    BRONZE_PRICES,
    CATALOGUE,
    REJECTED_PAGES,
    UNDATED,
    Table,
)

log = logging.getLogger(__name__)

# Values of the `source_file` lineage column.
FILES, PAGES, STORED = "files", "pages", "stored"
ARCHIVE = "archive"
WAREHOUSE = "warehouse"
LAKEHOUSE = "lakehouse"
MERGE = "merge"
DIGEST = "digest"
LEGACY = "legacy"

_MERGE_ORDER = ("source_table", "seq")
_NO_REPEATS = "no-repeats"
_SEQ_UP_TO = "seq-up-to-"


def news_table(name: str) -> Table:
    """Return the main news table, or a copy of its definition with the given name."""
    if name == BRONZE_NEWS.name:
        return BRONZE_NEWS
    table = dataclasses.replace(BRONZE_NEWS, name=name)
    if not name.isidentifier() or str(table) in CATALOGUE:
        raise ConfigurationError(f"{name!r} cannot name a news table.")
    return table


def refresh_lineage(lake: Lake, table: Table) -> None:
    """Rewrite a table's existing rows with the current run's lineage."""
    lake.replace(table, lake.read(table), LAKEHOUSE)


def load_vendor_lines(lake: Lake, lines: DataFrame) -> None:
    """Overwrite the raw all-ticker table with parsed lines from the vendor files."""
    lake.replace(BRONZE_DAY_AGGS, prices.parse_vendor_lines(lines), FILES)


def load_prices_from_files(
    lake: Lake, lines: DataFrame, symbols: Sequence[str] | None = None
) -> None:
    """Overwrite Bronze prices with bars from the vendor files, optionally filtered by symbol."""
    bars = prices.bars_from_vendor_lines(lines, symbols)
    lake.replace(BRONZE_PRICES, bars, FILES, if_empty="the vendor files hold no bar")


def load_prices_from_pages(lake: Lake, pages: DataFrame) -> None:
    """Overwrite Bronze prices with bars from landed API pages, and record the rejected pages."""

    def report_rejected() -> None:
        lake.replace(REJECTED_PAGES, prices.rejected_bar_pages(pages))
        if num_rejected := lake.read(REJECTED_PAGES).count():
            log.warning(
                "%d bar pages were rejected; %s lists them.",
                num_rejected,
                REJECTED_PAGES,
            )

    bars = prices.bars_from_pages(pages)
    run_concurrently(
        lake.spark,
        report_rejected,
        lambda: lake.replace(
            BRONZE_PRICES, bars, PAGES, if_empty="the pages hold no bar"
        ),
    )


def load_prices_from_warehouse(lake: Lake, ohlcv: DataFrame) -> None:
    """Overwrite Bronze prices with warehouse bars to bootstrap a lake from existing history."""
    lake.replace(BRONZE_PRICES, prices.bars_from_warehouse(ohlcv), WAREHOUSE)


def load_legacy_prices(lake: Lake, raw_prices: DataFrame) -> None:
    """Overwrite Bronze prices with the first bar per symbol and date from legacy files."""
    lake.replace(BRONZE_PRICES, prices.bars_from_legacy_cells(raw_prices), LEGACY)


def refresh_prices(
    lake: Lake, lines: DataFrame | None, pages: DataFrame | None
) -> None:
    """Reload each symbol from its highest-priority source: vendor files, API pages, then Bronze."""
    sources = {}
    if lines is not None:
        sources[FILES] = prices.bars_from_vendor_lines(lines)
    if pages is not None:
        sources[PAGES] = prices.bars_from_pages(pages)
    if lake.exists(BRONZE_PRICES):
        sources[STORED] = lake.read(BRONZE_PRICES)
    if not sources:
        raise MissingInputError(
            "There are no vendor files, pages or stored prices to load."
        )
    merged = prices.merge_sources_by_priority(sources)
    lake.replace(
        BRONZE_PRICES, merged, F.col("source"), if_empty="no source holds a bar"
    )


def deduplicate_bars(lake: Lake) -> None:
    """Keep the latest bar per symbol and date in newly loaded prices, dropping null dates."""
    if _has_duplicate_or_undated_bars(lake):
        _overwrite_with_latest_bars(lake, lake.read(BRONZE_PRICES, lineage=True))


def upsert_bars(lake: Lake, bars: DataFrame, source: str) -> list[str]:
    """Upsert the latest incoming bar per symbol and date, and return those bars' periods."""
    latest = prices.latest_bars(bars)
    if not _has_duplicate_or_undated_bars(lake):
        return lake.upsert(BRONZE_PRICES, latest, source)
    incoming = materialize(lake.stamp(BRONZE_PRICES, latest, source))
    _overwrite_with_latest_bars(lake, lake.read(BRONZE_PRICES, lineage=True), incoming)
    return lake.partitions_of(BRONZE_PRICES, incoming)


def load_news_archive(lake: Lake, headlines: DataFrame) -> None:
    """Overwrite Bronze news with all rows from an archive."""
    lake.replace(BRONZE_NEWS, headlines, ARCHIVE)


def load_forum_archive(lake: Lake, headlines: DataFrame) -> None:
    """Restore the main and forum news tables from an archive, routing rows by `source_table`."""
    is_main = F.col("source_table") == BRONZE_NEWS.name
    run_concurrently(
        lake.spark,
        lambda: load_news_archive(lake, headlines.filter(is_main)),
        lambda: lake.replace(BRONZE_FORUM_NEWS, headlines.filter(~is_main), ARCHIVE),
    )


def load_posts(lake: Lake, incoming: DataFrame) -> None:
    """Overwrite Bronze news with posts parsed from API pages."""
    df = posts.to_bronze_news(incoming, F.lit(BRONZE_NEWS.name), _max_seq(lake))
    lake.replace(BRONZE_NEWS, df, PAGES, if_empty="the pages hold no usable post")


def append_posts(
    lake: Lake, incoming: DataFrame, table: Table = BRONZE_NEWS
) -> list[str]:
    """Append new posts, deduplicated by date and title, and return all incoming posts' periods.

    Existing duplicates are removed beforehand, keeping the first occurrence. After that, only the
    partitions covered by the incoming posts are compared.
    """
    _deduplicate_headlines(lake, table)
    df = _assign_seq(lake, table, incoming, F.lit(table.name))
    periods = lake.partitions_of(table, df)
    lake.append(
        table, news.get_new_headlines(df, lake.read_or_empty(table, periods)), PAGES
    )
    return periods


def resume_forums(lake: Lake, pages: DataFrame) -> None:
    """Append posts dated after each forum's latest stored date. Earlier gaps are not backfilled."""
    new_posts = posts.get_incremental_posts(
        pages, lake.read_or_empty(BRONZE_FORUM_NEWS)
    )
    df = _assign_seq(lake, BRONZE_FORUM_NEWS, new_posts, F.col("source_table"))
    lake.append(BRONZE_FORUM_NEWS, df, PAGES)


def merge_news(
    lake: Lake, names: Sequence[str] | None = None, target: Table = BRONZE_NEWS
) -> None:
    """Overwrite `target` with deduplicated headlines from the named news tables (default: all).

    Duplicates resolve to the table whose name sorts first, which is recorded in `source_table`.
    """
    forum_tables = lake.stored_partitions(BRONZE_FORUM_NEWS)
    found = {name for name in forum_tables if name.startswith(posts.FORUM_TABLE_PREFIX)}
    if lake.exists(BRONZE_NEWS):
        found.add(BRONZE_NEWS.name)
    sources = found if names is None else set(names)
    if not sources or sources - found:
        raise MissingInputError(
            f"Cannot merge {sorted(sources)}: the tables are {sorted(found)}."
        )
    dfs = [lake.read_or_empty(BRONZE_FORUM_NEWS, sorted(sources))]
    if BRONZE_NEWS.name in sources:
        dfs.append(
            lake.read(BRONZE_NEWS).withColumn("source_table", F.lit(BRONZE_NEWS.name))
        )
    lake.replace(target, news.distinct_headlines(union_all(dfs), _MERGE_ORDER), MERGE)


def load_legacy_news(
    lake: Lake, headlines: DataFrame, target: Table = BRONZE_NEWS
) -> None:
    """Overwrite `target` with legacy main and forum news, deduplicated as in `merge_news`."""
    name = F.col("source_table")
    is_news = (name == BRONZE_NEWS.name) | name.startswith(posts.FORUM_TABLE_PREFIX)
    deduplicate = partial(news.distinct_headlines, order=_MERGE_ORDER)
    merged = reduce_by_key_range(
        headlines.filter(is_news), ["date", "news"], deduplicate
    )
    lake.replace(target, merged, LEGACY, layout=WriteLayout(in_date_ranges=True))


def build_digest(lake: Lake, news_source: Table = BRONZE_NEWS) -> None:
    """Fully rebuild the labelled digest from Bronze prices and news."""
    inputs = (BRONZE_PRICES, news_source)
    df, daily_df = digest.build_labelled_digest(*map(lake.read, inputs))
    layout = WriteLayout(per_day=daily_df)
    lake.replace(
        BRONZE_DIGEST, df, DIGEST, "prices and news share no date", inputs, layout
    )


def refresh_digest(
    lake: Lake, periods: Sequence[str], news_source: Table = BRONZE_NEWS
) -> list[str]:
    """Rebuild the digest for changed Bronze periods and return all potentially affected periods.

    A bar also determines the previous session's label, so that session's partition is rewritten
    if its label changed.
    """
    if not lake.is_built_from(BRONZE_DIGEST, (BRONZE_PRICES, news_source)):
        build_digest(lake, news_source)
        return lake.stored_partitions(BRONZE_DIGEST)
    if not periods:
        return []

    def read_opens(partitions: Sequence[str]) -> DataFrame:
        return digest.get_session_opens(lake.read(BRONZE_PRICES, partitions))

    key = list(prices.SESSION_KEY)
    symbols = read_opens(periods).select("symbol").distinct()
    sessions = read_with_context(
        read_opens, lake.stored_partitions(BRONZE_PRICES), periods, symbols, 1
    )
    labels = materialize(
        with_next_open_label(sessions).filter("has_future").select(*key, "label")
    )
    prior_periods = sorted(
        set(lake.partitions_of(BRONZE_DIGEST, labels)) - set(periods)
    )
    inverted = labels.withColumn("label", 1 - F.col("label"))
    stale = lake.read(BRONZE_DIGEST, prior_periods).join(
        inverted, labels.columns, "left_semi"
    )
    to_rewrite = [*periods, *lake.partitions_of(BRONZE_DIGEST, stale)]
    unchanged = lake.read(BRONZE_DIGEST, to_rewrite, lineage=True).join(
        labels, key, "left_anti"
    )
    labelled = labels.unionByName(unchanged.drop("titles"), allowMissingColumns=True)
    df, daily_df = digest.with_titles(labelled, lake.read(news_source, to_rewrite))
    lake.replace_partitions(
        BRONZE_DIGEST, df, DIGEST, to_rewrite, WriteLayout(per_day=daily_df)
    )
    return sorted({*periods, *prior_periods})


def _has_duplicate_or_undated_bars(lake: Lake) -> bool:
    """Check whether a full load left duplicate or undated bars for the next merge to remove."""
    if not lake.exists(BRONZE_PRICES) or _NO_REPEATS in lake.notes(BRONZE_PRICES):
        return False
    has_undated = UNDATED in lake.stored_partitions(BRONZE_PRICES)
    if has_undated or _periods_with_duplicates(lake, BRONZE_PRICES, prices.SESSION_KEY):
        return True
    lake.add_note(BRONZE_PRICES, _NO_REPEATS)
    return False


def _overwrite_with_latest_bars(lake: Lake, *batches: DataFrame) -> None:
    """Overwrite prices with the latest bar per symbol and date. Later batches take precedence."""
    bars = union_all(
        batch.withColumn("delivery", F.lit(i)) for i, batch in enumerate(batches)
    )
    deduplicate = partial(prices.latest_bars, order=("delivery", *prices.ARRIVAL_ORDER))
    deduplicated = reduce_by_key_range(bars, ["date", "symbol"], deduplicate)
    lake.replace(BRONZE_PRICES, deduplicated, layout=WriteLayout(in_date_ranges=True))
    lake.add_note(BRONZE_PRICES, _NO_REPEATS)


def _deduplicate_headlines(lake: Lake, table: Table) -> None:
    """Remove duplicate headlines on the first merge after a full load, which retains them.

    Downstream layers also keep the first occurrence, so the table version is preserved and no
    downstream rebuild is triggered.
    """
    if not lake.exists(table) or _NO_REPEATS in lake.notes(table):
        return
    key = ["date", "news"]
    if periods := _periods_with_duplicates(lake, table, key):
        existing = lake.read(table, periods, lineage=True)
        deduplicated = reduce_by_key_range(existing, key, news.distinct_headlines)
        lake.replace_partitions(
            table, deduplicated, layout=WriteLayout(in_date_ranges=True)
        )
    lake.add_note(table, _NO_REPEATS)


def _periods_with_duplicates(lake: Lake, table: Table, key: Sequence[str]) -> list[str]:
    """Return periods with duplicate key hashes. A hash collision only causes a false positive."""
    grouped = lake.read(table).groupBy(
        lake.partition_name(table).alias("name"), F.xxhash64(*key)
    )
    duplicates = grouped.count().filter(F.col("count") > 1)
    return sorted(name for (name,) in duplicates.select("name").distinct().collect())


def _assign_seq(
    lake: Lake, table: Table, incoming: DataFrame, source_table: Column
) -> DataFrame:
    """Convert posts to news rows, advancing the table's `seq` high-water mark before the write."""
    last_seq = _max_seq(lake, table)
    df = posts.to_bronze_news(incoming, source_table, last_seq)
    if lake.exists(table):
        lake.add_note(table, f"{_SEQ_UP_TO}{last_seq + df.count()}")
    return df


def _max_seq(lake: Lake, target: Table = BRONZE_NEWS) -> int:
    """Return the highest `seq` across the news tables, so `seq` stays unique when merging them."""

    def get_high_water_mark(table: Table) -> int:
        seq_notes = [note for note in lake.notes(table) if note.startswith(_SEQ_UP_TO)]
        if not seq_notes:
            seq_notes = [
                f"{_SEQ_UP_TO}{lake.read(table).agg(F.max('seq')).first()[0] or 0}"
            ]
            lake.add_note(table, seq_notes[0])
        return max(int(note.removeprefix(_SEQ_UP_TO)) for note in seq_notes)

    existing_tables = filter(lake.exists, {BRONZE_NEWS, BRONZE_FORUM_NEWS, target})
    return max(map(get_high_water_mark, existing_tables), default=0)
