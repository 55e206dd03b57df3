"""Batch scoring. Models are stored as table rows, so scoring is a join with no model UDF."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapelake.ml.datasets import NUMERIC_FEATURES, TrainingSet
from tapelake.ml.evaluation import predicted_label
from tapelake.ml.features import tfidf_weights
from tapelake.operators.prices import SESSION_KEY


def score(models: DataFrame, dataset: TrainingSet) -> DataFrame:
    """Score each session whose symbol has a model, using that model's vocabulary and scaling."""
    text_margins = (
        tfidf_weights(dataset, models.select("symbol", F.inline("terms")))
        .groupBy("symbol", F.col("date").alias(dataset.text_day))
        .agg(F.sum(F.col("weight") * F.col("coefficient")).alias("text_margin"))
    )
    margin = F.col("intercept") + F.zeroifnull("text_margin")
    for index, feature in enumerate(NUMERIC_FEATURES):
        fitted = F.col("numerics")[index]
        margin += (
            fitted["coefficient"]
            * (F.col(feature) - fitted["mean"])
            / fitted["deviation"]
        )
    return (
        dataset.sessions.select(
            *dict.fromkeys([*SESSION_KEY, dataset.text_day, *NUMERIC_FEATURES])
        )
        .join(models.select("symbol", "train_rows", "intercept", "numerics"), "symbol")
        .join(text_margins, ["symbol", dataset.text_day], "left")
        .withColumn("probability_up", 1 / (1 + F.exp(-margin)))
        .select(*SESSION_KEY, "train_rows", "probability_up", predicted_label())
    )
