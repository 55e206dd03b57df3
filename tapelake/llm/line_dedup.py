"""Deduplicate passages across a corpus using sliding windows of lines.

Every window of consecutive lines (three by default) is hashed. Its first occurrence in the corpus,
ordered by `doc_id` and then position, is kept. Lines covered by later occurrences are merged into
ranges and removed. Only DataFrame functions are used, and grouping is on hashes rather than text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.errors import ConfigurationError
from tapelake.llm.documents import attach, document_key, evaluate_once
from tapelake.operators.joins import broadcast_if_small

_WHITESPACE_CHARS = " \t\v\f\r"


def with_deduplicated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Remove duplicate passages from `text` and add a `lines_removed` count, keeping all rows.

    Lines are split on line feeds and compared after trimming ASCII whitespace. Windows skip blank
    lines, which are removed only inside a duplicate range. Duplicates within a single text are also
    removed. Null texts and texts shorter than a window are unchanged, and a text that loses every
    line becomes empty. Rows with the same id and text count as one document and get the same
    result; null ids sort last. An existing `lines_removed` column is replaced.
    """
    joined, ranges_col = attach(docs, _find_duplicate_ranges(docs, window))
    ranges = F.col(ranges_col)
    n_removed = F.aggregate(
        ranges, F.lit(0), lambda acc, x: acc + x["last"] - x["first"] + 1
    )
    updates = {
        "text": _remove_line_ranges(F.col("text"), ranges),
        "lines_removed": F.coalesce(n_removed, F.lit(0)).cast("long"),
    }
    return joined.withColumns(updates).drop(ranges_col)


def drop_duplicate_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Deduplicate like `with_deduplicated_lines`, but add no column and drop newly blank rows."""
    joined, ranges_col = attach(docs, _find_duplicate_ranges(docs, window))
    deduped = joined.withColumn(
        "text", _remove_line_ranges(F.col("text"), F.col(ranges_col))
    )
    return deduped.filter(F.isnull(ranges_col) | F.col("text").rlike(r"\S")).drop(
        ranges_col
    )


def _find_duplicate_ranges(docs: DataFrame, window_size: int) -> DataFrame:
    """Return the `key` of each document with duplicates and its line ranges to remove in `fact`."""
    if window_size < 1:
        raise ConfigurationError("A window needs at least one line.")
    keyed = docs.select(document_key().alias("key"), "text")
    windows = keyed.select(
        "key", F.inline(_hash_line_windows(F.col("text"), window_size))
    )
    position = F.struct("key", "first")
    # Partial aggregation runs before the shuffle, so a passage in every document causes no skew.
    duplicates = (
        windows.groupBy("hash", "check")
        .agg(F.min(position).alias("origin"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .drop("n")
    )
    return (
        windows.join(broadcast_if_small(duplicates), ["hash", "check"])
        .filter(position != F.col("origin"))
        .groupBy("key")
        .agg(F.sort_array(F.collect_set(F.struct("first", "last"))).alias("covered"))
        .select("key", evaluate_once(F.col("covered"), _merged).alias("fact"))
    )


def _hash_line_windows(text: Column, window_size: int) -> Column:
    """Return two 64-bit hashes and the `first` and `last` line indices for each window."""
    lines = F.transform(
        F.split(text, "\n"),
        lambda line, i: F.struct(
            i.alias("at"), F.btrim(line, F.lit(_WHITESPACE_CHARS)).alias("line")
        ),
    )
    hashed = F.transform(
        F.filter(lines, lambda entry: entry["line"] != ""),
        lambda entry: F.struct(
            entry["at"].alias("at"), F.xxhash64(entry["line"]).alias("hash")
        ),
    )

    def build_window(line_hashes: Column, start: Column) -> Column:
        hashes = [line_hashes[start + offset]["hash"] for offset in range(window_size)]
        return F.struct(
            F.xxhash64(*hashes).alias("hash"),
            F.xxhash64(F.lit(window_size), *hashes).alias("check"),
            line_hashes[start]["at"].alias("first"),
            line_hashes[start + window_size - 1]["at"].alias("last"),
        )

    def build_all_windows(line_hashes: Column) -> Column:
        starts = F.slice(
            line_hashes, 1, F.greatest(F.size(line_hashes) - window_size + 1, F.lit(0))
        )
        return F.transform(starts, lambda _, start: build_window(line_hashes, start))

    return evaluate_once(hashed, build_all_windows)


def _merged(covered: Column) -> Column:
    """Merge overlapping or adjacent windows. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(right["first"] > left["last"] + 1, F.lit(True))

    range_starts = F.filter(
        covered, lambda window, i: has_gap(F.get(covered, i - 1), window)
    )
    range_ends = F.filter(
        covered, lambda window, i: has_gap(window, F.get(covered, i + 1))
    )
    return F.zip_with(
        range_starts,
        range_ends,
        lambda start, end: F.struct(
            start["first"].alias("first"), end["last"].alias("last")
        ),
    )


def _remove_line_ranges(text: Column, ranges: Column) -> Column:
    """Return the text with the given inclusive line ranges removed."""

    def get_gap_lines(lines: Column, gap_idx: Column) -> Column:
        start = F.coalesce(F.get(ranges, gap_idx - 1)["last"] + 1, F.lit(0))
        stop = F.coalesce(F.get(ranges, gap_idx)["first"], F.size(lines))
        return F.transform(
            F.array_repeat(start, stop - start), lambda base, i: lines[base + i]
        )

    def concat_remaining_lines(lines: Column) -> Column:
        gaps = F.transform(
            F.sequence(F.lit(0), F.size(ranges)), lambda i: get_gap_lines(lines, i)
        )
        return F.concat_ws("\n", F.flatten(gaps))

    return F.when(ranges.isNull(), text).otherwise(
        evaluate_once(F.split(text, "\n"), concat_remaining_lines)
    )
