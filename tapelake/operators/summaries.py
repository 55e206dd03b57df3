"""Filter and aggregate price histories that have one row per symbol and date."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapelake.functions.dates import in_date_range
from tapelake.functions.numbers import growth_pct
from tapelake.operators.indicators import with_daily_return


def price_history(
    sessions: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Filter sessions to an inclusive date range, then compute daily returns within that range."""
    return with_daily_return(sessions.filter(in_date_range(F.col("date"), start, end)))


def period_summary(sessions: DataFrame) -> DataFrame:
    """Return each symbol's last close, percent change from its first close and session count."""
    return sessions.groupBy("symbol").agg(
        F.max_by("close", "date").alias("last_close"),
        _period_change_pct().alias("change_pct"),
        F.count("*").alias("session_count"),
    )


def yearly_summary(sessions: DataFrame) -> DataFrame:
    """Return percent change, high, low, mean volume and session count per symbol and year."""
    return sessions.groupBy("symbol", F.year("date").alias("year")).agg(
        _period_change_pct().alias("change_pct"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.avg("volume").alias("avg_volume"),
        F.count("*").alias("session_count"),
    )


def _period_change_pct() -> Column:
    first_close = F.min_by("close", "date")
    last_close = F.max_by("close", "date")
    return F.when(first_close == 0, 0.0).otherwise(growth_pct(last_close, first_close))


def monthly_resample(sessions: DataFrame) -> DataFrame:
    """Resample to month-end close and total volume, filling gaps within a year with null and 0."""
    monthly_bars = sessions.groupBy(
        "symbol", F.trunc("date", "month").alias("month")
    ).agg(
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias(
            "close"
        ),
        F.sum("volume").alias("volume"),
    )
    year_window = Window.partitionBy("symbol", F.year("month")).orderBy("month")
    gap_months = F.month(F.lead("month").over(year_window)) - F.month("month") - 1
    has_sessions = F.col("offset") == 0
    return (
        monthly_bars.withColumn("gap", F.coalesce(gap_months, F.lit(0)))
        .withColumn("offset", F.explode(F.sequence(F.lit(0), "gap")))
        .select(
            "symbol",
            F.last_day(F.add_months("month", "offset")).alias("month_end"),
            F.when(has_sessions, F.col("close")).alias("close"),
            F.coalesce(F.when(has_sessions, F.col("volume")), F.lit(0.0)).alias(
                "volume"
            ),
        )
    )


def trailing_trend(sessions: DataFrame, months: int = 12) -> DataFrame:
    """Compute each symbol's price trend over the calendar `months` ending at its last session."""
    last_date = F.max("date").over(Window.partitionBy("symbol"))
    return (
        sessions.withColumn("span_start", F.add_months(last_date, -months))
        .filter(F.col("date") >= F.col("span_start"))
        .groupBy("symbol")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min_by("close", "date").alias("first_close"),
            F.max_by("close", "date").alias("last_close"),
            F.count("*").alias("session_count"),
        )
        .withColumn("is_up", F.col("last_close") >= F.col("first_close"))
    )
