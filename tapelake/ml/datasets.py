"""Training datasets of per-session market features, daily headlines and next-open labels."""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.errors import ConfigurationError
from tapelake.functions.lexicons import STOP_WORDS
from tapelake.functions.text import strip
from tapelake.operators.digest import MISSING_TITLE, collect_first_titles
from tapelake.operators.indicators import (
    symbol_window,
    with_next_open_label,
    with_return_volatility,
)
from tapelake.operators.joins import measure_size_bytes
from tapelake.operators.news import compute_daily_news_stats
from tapelake.operators.prices import SESSION_KEY
from tapelake.session import materialize

NUMERIC_FEATURES = (
    "daily_return_pct",
    "volatility_5d",
    "news_count",
    "finance_news_ratio",
)

# Pass this instead of a stop word list to use Spark's default English list.
ENGLISH = "english"

# Broadcast size threshold for the texts. They are about ten times larger once tokenised.
BROADCAST_TEXT_BYTES = 16 * 2**20

# There is one text per calendar day, so a few tasks can tokenise them at any scale.
_TEXT_PARTITIONS = 8


@dataclass(frozen=True)
class TrainingSet:
    """Training data stored as two tables, since all symbols share a day's text.

    `sessions` has one narrow row per symbol and date, and `texts` has one `headline_text` per date.
    Each text is therefore tokenised once, not once per symbol, and need not be shuffled.
    `text_day` names the column of `sessions` used as the join key to `texts`. `recipe` records the
    options used to build the dataset, and is saved with the models trained on it.
    """

    sessions: DataFrame
    texts: DataFrame
    texts_fit_broadcast: bool = False
    stop_words: Sequence[str] = STOP_WORDS
    text_day: str = "date"
    recipe: str = ""

    def per_day(self, rows: DataFrame) -> DataFrame:
        """Add a broadcast hint to rows derived from `texts`, if the texts are small enough."""
        return F.broadcast(rows) if self.texts_fit_broadcast else rows

    def with_sessions(self, sessions: DataFrame) -> "TrainingSet":
        """Return a copy with the given sessions and the same texts."""
        return replace(self, sessions=sessions)

    def with_stop_words(self, words: str | Sequence[str]) -> "TrainingSet":
        """Return a copy with the given stop words, or Spark's default list for `ENGLISH`."""
        words = [words] if isinstance(words, str) else [word.lower() for word in words]
        if words == [ENGLISH]:
            words = StopWordsRemover.loadDefaultStopWords(ENGLISH)
        return replace(self, stop_words=words)

    def lagged(self, rows: int) -> "TrainingSet":
        """Lag the text and features by `rows` sessions, keeping each row's date and label.

        Rows without enough history are dropped. A label spans open to next open, while a row's own
        features include the close in between, so only a lag of 1 or more avoids look-ahead bias.
        """
        if rows < 0:
            raise ConfigurationError("A feature lag cannot be negative.")
        if rows == 0:
            return self
        source_cols = {
            "text_date": self.text_day,
            **{name: name for name in NUMERIC_FEATURES},
        }
        lagged_cols = {
            name: F.lag(source, rows).over(symbol_window())
            for name, source in source_cols.items()
        }
        sessions = self.sessions.withColumns(lagged_cols).dropna(subset=["text_date"])
        return replace(self, sessions=sessions, text_day="text_date")

    def documents(self, *columns: str) -> DataFrame:
        """Select the given session columns, plus the `date` of each session's text."""
        return self.sessions.select(*columns, F.col(self.text_day).alias("date"))

    def attach(self, sessions: DataFrame, days: DataFrame) -> DataFrame:
        """Join sessions to the daily data derived from their texts."""
        return sessions.join(
            days.withColumnRenamed("date", self.text_day), self.text_day
        )

    def rows(self) -> DataFrame:
        """Join the sessions and texts into a single DataFrame."""
        joined_df = self.attach(self.sessions, self.per_day(self.texts))
        return joined_df.select(
            *SESSION_KEY, "label", "headline_text", *NUMERIC_FEATURES
        )


def build_training_set(adjusted_prices: DataFrame, news: DataFrame) -> TrainingSet:
    """Build a training set from split-adjusted sessions and cleaned news, using return volatility.

    Labels and windows are computed before the join, so they still include sessions without news.
    """
    sessions = with_next_open_label(with_return_volatility(adjusted_prices))
    return _join_sessions_with_texts(
        sessions,
        _build_daily_texts(collect_first_titles(news)).join(
            compute_daily_news_stats(news), "date"
        ),
    )


def from_gold(
    gold: DataFrame, labels: DataFrame, daily_titles: DataFrame
) -> TrainingSet:
    """Build a training set from Gold and the two Silver digest tables, using price volatility."""
    sessions = gold.join(labels.select(*SESSION_KEY, "label"), list(SESSION_KEY))
    return _join_sessions_with_texts(sessions, _build_daily_texts(daily_titles))


def _build_daily_texts(days: DataFrame) -> DataFrame:
    titles = F.filter(
        F.transform("titles", lambda title: strip(title)),
        lambda title: ~F.lower(title).isin("", MISSING_TITLE),
    )
    texts = days.select("date", F.array_join(titles, " ").alias("headline_text"))
    return texts.filter(F.col("headline_text") != "")


def _join_sessions_with_texts(sessions: DataFrame, days: DataFrame) -> TrainingSet:
    """Keep the sessions that have a text. `days` is materialized so news is aggregated only once."""
    days = materialize(days.repartition(_TEXT_PARTITIONS, "date"))
    can_broadcast = measure_size_bytes(days) <= BROADCAST_TEXT_BYTES
    training_set = TrainingSet(
        sessions, days.select("date", "headline_text"), can_broadcast
    )
    joined_df = sessions.join(training_set.per_day(days.drop("headline_text")), "date")
    return training_set.with_sessions(
        joined_df.select(*SESSION_KEY, "label", *NUMERIC_FEATURES)
        .withColumn("news_count", F.col("news_count").cast("int"))
        .fillna(0, list(NUMERIC_FEATURES))
    )
