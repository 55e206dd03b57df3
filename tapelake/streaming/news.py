"""Streaming news KPIs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.operators.news import (
    get_new_headlines,
    clean_headlines,
    compute_daily_news_stats,
)
from tapelake.operators.prices import filter_quality_rows
from tapelake.session import cached
from tapelake.sources.lake import Lake
from tapelake.sources.tables import GOLD_NEWS_KPIS, SILVER_NEWS
from tapelake.streaming.jobs import MicroBatchJob


class NewsKpiJob(MicroBatchJob):
    """Appends new headlines to Silver and recomputes the daily KPIs for the batch's date range.

    Duplicate titles can arrive arbitrarily late, so a state store would grow without bound. The job
    deduplicates against Silver instead. Both the append and the recomputation are idempotent.
    """

    input_name = "headlines"

    def __init__(self, lake: Lake, name: str = "news_kpis") -> None:
        super().__init__(lake, name)

    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(filter_quality_rows(clean_headlines(batch_df))) as headlines:
            min_date, max_date, partitions = headlines.agg(
                F.min("date"),
                F.max("date"),
                F.collect_set(self.lake.partition_name(SILVER_NEWS)),
            ).first()
            if not partitions:
                return

            def read_stored_headlines() -> DataFrame:
                stored_df = self.lake.read_or_empty(SILVER_NEWS, partitions)
                return stored_df.filter(F.col("date").between(min_date, max_date))

            self.lake.append(
                SILVER_NEWS, get_new_headlines(headlines, read_stored_headlines())
            )
        self.lake.upsert(
            GOLD_NEWS_KPIS, compute_daily_news_stats(read_stored_headlines())
        )
