"""Spark session setup for tests."""

from pathlib import Path

from pyspark.sql import SparkSession

from tapelake.session import build_session


def start_session(base_dir: Path) -> SparkSession:
    """Start a local Spark session.

    The time zone is deliberately neither UTC nor New York, since results must not depend on it.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Australia/Lord_Howe",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(base_dir / "catalog"),
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("OFF")
    spark.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    return spark
