"""Transform landed JSON pages of forum posts into Bronze news rows."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapelake.functions.dates import day_of_epoch_seconds, in_date_range, parse_day
from tapelake.functions.text import strip
from tapelake.operators.joins import broadcast_if_small
from tapelake.operators.json_documents import DocumentSchema, with_parsed_document
from tapelake.operators.ranking import first_per_key, with_row_number, top_per_key

FORUM_TABLE_PREFIX = "news_"
POST_ORDER = ("subject", "created_utc", "seq", "position")

POST_PAGE_SCHEMA = DocumentSchema(
    "data", "id string, title string, created_utc double, forum string"
)


def filter_requested_pages(
    pages: DataFrame,
    start: date | None = None,
    end: date | None = None,
    forums: Sequence[str] | None = None,
) -> DataFrame:
    """Return the pages that were fetched for the given date range and forums."""
    pages = pages.filter(in_date_range(F.col("request_day"), start, end))
    return (
        pages if forums is None else pages.filter(F.col("subject").isin(list(forums)))
    )


def decode_posts(pages: DataFrame) -> DataFrame:
    """Parse pages into one row per post with a title and timestamp, skipping malformed pages."""
    posts = F.posexplode("document.data").alias("position", "post")
    return (
        with_parsed_document(
            pages.filter(F.col("endpoint") == "posts"), "body", POST_PAGE_SCHEMA
        )
        .select("seq", "subject", "request_day", posts)
        .select(
            "seq",
            "position",
            "subject",
            "request_day",
            "post.id",
            "post.created_utc",
            day_of_epoch_seconds(F.col("post.created_utc")).alias("date"),
            strip("post.title").alias("news"),
            F.coalesce("post.forum", "subject").alias("forum"),
        )
        .filter((F.col("news") != "") & (F.col("created_utc") != 0))
    )


def history_posts(
    pages: DataFrame, max_per_day: int | None = None, max_total: int | None = None
) -> DataFrame:
    """Return the posts for the requested dates, deduplicated by date and title.

    `max_per_day` keeps each forum's earliest posts per day, and `max_total` caps the total,
    earliest dates first. Both apply before titles are deduplicated, so fewer rows may remain.
    """
    posts = _get_requested_posts(pages)
    if max_per_day is not None:
        posts = top_per_key(posts, ["subject", "date"], POST_ORDER, max_per_day).drop(
            "rank"
        )
    if max_total is not None:
        ranked = with_row_number(posts, ["date", *POST_ORDER], "rank")
        posts = ranked.filter(F.col("rank") <= max_total).drop("rank")
    return first_per_key(posts, ["date", "news"], POST_ORDER)


def recent_posts(pages: DataFrame, limit: int = 1000) -> DataFrame:
    """Return each forum's latest posts across all request dates, deduplicated by date and title."""
    posts = _deduplicate_by_id(decode_posts(pages), ["subject"], ["seq", "position"])
    latest_posts = top_per_key(
        posts, ["subject"], [F.desc("created_utc"), "seq", "position"], limit
    )
    return first_per_key(latest_posts.drop("rank"), ["date", "news"], POST_ORDER)


def get_incremental_posts(pages: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the posts dated after the latest date stored in each forum's `source_table`."""
    high_water_marks = (
        existing.select("source_table", "date")
        .distinct()
        .groupBy("source_table")
        .agg(F.max(parse_day("date")).alias("last_day"))
    )
    new_pages = (
        pages.withColumn("source_table", forum_table_name("subject"))
        .join(broadcast_if_small(high_water_marks), "source_table", "left")
        .filter(F.col("last_day").isNull() | (F.col("request_day") > F.col("last_day")))
    )
    posts = _get_requested_posts(new_pages).withColumn(
        "source_table", forum_table_name("subject")
    )
    return first_per_key(posts, ["source_table", "date", "news"], POST_ORDER)


def forum_table_name(forum: Column | str) -> Column:
    """Return the name of a forum's news table."""
    return F.concat(F.lit(FORUM_TABLE_PREFIX), F.lower(forum))


def to_bronze_news(
    posts: DataFrame, source_table: Column, seq_offset: int = 0
) -> DataFrame:
    """Convert posts to the Bronze news schema, with sequence numbers starting after `seq_offset`."""
    return with_row_number(posts, ["date", *POST_ORDER], "number").select(
        (F.col("number") + seq_offset).alias("seq"),
        source_table.alias("source_table"),
        F.col("date").cast("string").alias("date"),
        "news",
        "forum",
    )


def _get_requested_posts(pages: DataFrame) -> DataFrame:
    posts = decode_posts(pages).filter(F.col("date") == F.col("request_day"))
    return _deduplicate_by_id(
        posts, ["subject", "date"], ["created_utc", "seq", "position"]
    )


def _deduplicate_by_id(
    posts: DataFrame, group_keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the first post per id and group. Posts without an id are keyed by `seq` and `position`."""
    dedup_key = F.when(F.col("id") != "", F.concat(F.lit("id "), "id")).otherwise(
        F.concat_ws(" ", F.lit("at"), "seq", "position")
    )
    keyed_posts = posts.withColumn("id", dedup_key).drop("request_day")
    return first_per_key(keyed_posts, ["id", *group_keys], order).drop("id")
