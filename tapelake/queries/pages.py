"""Page queries served from an existing lake, or from a scratch lake built if none is given."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapelake.plans import lakehouse, monitoring, refresh, serving, training
from tapelake.queries.scratch import create_scratch_run
from tapelake.sources.landing import Inputs, Landing


def lake_symbol_timeline(
    spark: SparkSession,
    inputs: Inputs,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return daily prices, Gold KPIs, news sentiment, dividends and earnings per symbol."""
    landing = Landing.of(spark, inputs)
    lake = landing.lake
    if lake is None:
        lake, _ = create_scratch_run(spark, landing)
        lakehouse.build_through_gold(lake, landing.for_all_symbols())
        refresh.daily_update(lake.new_run(), landing.read("api_pages"))
    return serving.symbol_timeline(lake, landing, start, end)


def lake_forecast_page(
    spark: SparkSession,
    inputs: Inputs,
    threshold: float = 0.5,
    year: int | None = None,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return saved scores, backtested up signals and feature importances per listed symbol."""
    landing = Landing.of(spark, inputs)
    lake = landing.lake
    if lake is None:
        lake, _ = create_scratch_run(spark, landing)
        training.train_listed(lake, landing.for_all_symbols(), landing.symbols)
    return serving.forecast_page(lake, landing.symbols, threshold, year, start, end)


def lake_run_history(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return per-run changes in table row counts and layer health from the lake's run reports."""
    landing = Landing.of(spark, inputs)
    lake = landing.lake
    if lake is None:
        lake, _ = create_scratch_run(spark, landing)
        first_run = lake.new_run("run-1")
        monitoring.report_run(first_run, lakehouse.build_layers(first_run, landing))
        second_run = lake.new_run("run-2")
        monitoring.report_run(
            second_run, refresh.daily_update(second_run, landing.read("api_pages"))
        )
    return monitoring.run_history(lake)
