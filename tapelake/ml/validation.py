"""Per-symbol temporal splits and cross-validation folds for out-of-sample evaluation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapelake.operators.indicators import symbol_window

HOLDOUT_YEAR = 2026
MIN_TRAIN_ROWS = 50
MIN_TUNING_ROWS = 80
FOLD_COUNT = 5


def with_split(sessions: DataFrame, year: int = HOLDOUT_YEAR) -> DataFrame:
    """Add `holdout_year`, `split`, the symbol's `train_rows` and whether it is `eligible`.

    A symbol without rows in `year` holds out its latest year. Earlier rows are `train`, and
    rows after the holdout year have a null split.
    """
    window = Window.partitionBy("symbol")
    session_year = F.year("date")
    holdout_year = F.col("holdout_year")
    requested_year = F.when(F.bool_or(session_year == year).over(window), year)
    split = F.when(session_year < holdout_year, "train").when(
        session_year == holdout_year, "holdout"
    )
    return (
        sessions.withColumn(
            "holdout_year", requested_year.otherwise(F.max(session_year).over(window))
        )
        .withColumns(
            {"split": split, "train_rows": F.count_if(split == "train").over(window)}
        )
        .withColumn("eligible", F.col("train_rows") >= MIN_TRAIN_ROWS)
    )


def temporal_split(sessions: DataFrame, year: int = HOLDOUT_YEAR) -> DataFrame:
    """Return each symbol's training and holdout rows, as assigned by `with_split`."""
    return with_split(sessions, year).filter(F.col("split").isNotNull())


def with_folds(split_df: DataFrame, fold_count: int = FOLD_COUNT) -> DataFrame:
    """Return training rows with their validation `fold`, for symbols with enough rows to tune on.

    Folds are equal in size, and the last one ends on the final training row. Rows before the
    first fold are used only for training and have a null fold.
    """
    fold_size = F.floor(F.col("train_rows") / (fold_count + 1))
    rows_after = F.col("train_rows") - F.row_number().over(symbol_window())
    fold = (fold_count - 1 - F.floor(F.try_divide(rows_after, fold_size))).cast("int")
    return (
        split_df.filter(
            (F.col("split") == "train") & (F.col("train_rows") >= MIN_TUNING_ROWS)
        )
        .withColumn("fold", fold)
        .withColumn("fold", F.when(F.col("fold") >= 0, F.col("fold")))
    )


def compute_fold_bounds(folds_df: DataFrame) -> DataFrame:
    """Return the training and validation row counts and date ranges for each symbol and fold."""
    train_window = (
        Window.partitionBy("symbol")
        .orderBy("valid_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        folds_df.groupBy("symbol", "fold")
        .agg(
            F.count("*").alias("valid_rows"),
            F.min("date").alias("valid_start"),
            F.max("date").alias("valid_end"),
        )
        .select(
            "symbol",
            "fold",
            F.sum("valid_rows").over(train_window).alias("train_rows"),
            "valid_rows",
            F.min("valid_start").over(train_window).alias("train_start"),
            F.max("valid_end").over(train_window).alias("train_end"),
            "valid_start",
            "valid_end",
        )
        .filter(F.col("fold").isNotNull())
    )
