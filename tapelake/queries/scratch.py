"""Temporary lakes for running a query's jobs."""

from pyspark.sql import SparkSession

from tapelake.errors import ConfigurationError
from tapelake.session import scratch_folder
from tapelake.sources.lake import Lake
from tapelake.sources.landing import Inputs, Landing
from tapelake.sources.tables import Grain

GRAIN_SETTING = "spark.tapelake.grain"


def create_scratch_run(spark: SparkSession, inputs: Inputs) -> tuple[Lake, Landing]:
    """Return a new, empty lake on shared storage and the landing inputs to populate it from.

    The lake is partitioned by month unless `spark.tapelake.grain` is set to `year` or `day`.
    """
    landing = Landing.of(spark, inputs)
    if landing.lake is not None:
        raise ConfigurationError(
            "This query builds a lake of its own and reads no stored one."
        )
    grain = Grain[spark.conf.get(GRAIN_SETTING, Grain.MONTH.name).upper()]
    return Lake(spark, scratch_folder(spark, "lake"), grain=grain), landing
