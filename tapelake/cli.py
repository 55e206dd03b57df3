"""Command-line interface that exposes each job as an independently schedulable task."""

import argparse
import inspect
import logging
import signal
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from tapelake.errors import TapelakeError, UnknownNameError
from tapelake.functions.lexicons import STOP_WORDS
from tapelake.ml.validation import HOLDOUT_YEAR
from tapelake.operators import posts
from tapelake.operators.candles import Buckets
from tapelake.operators.mentions import DEFAULT_SYMBOL
from tapelake.parameters import parse_keyword_arguments, parse_date
from tapelake.plans import bronze, lakehouse, monitoring, refresh, training, warehousing
from tapelake.queries import (
    heatmap,
    ingest,
    layers,
    models,
    news,
    pages,
    prices,
    streams,
    warehouse,
)
from tapelake.queries import monitoring as monitoring_queries
from tapelake.session import build_session
from tapelake.sources.lake import Lake
from tapelake.sources.landing import BATCH_BYTES, Landing
from tapelake.sources.tables import CATALOGUE, ML_MODELS, Grain
from tapelake.sources.views import run_sql
from tapelake.sources.warehouse import Warehouse
from tapelake.streaming.arrival import ArrivalLogJob, ArrivalTableJob, RunningCandleJob
from tapelake.streaming.candles import CandleJob, LiveGoldJob, OnTimeCandleJob
from tapelake.streaming.jobs import StreamJob
from tapelake.streaming.news import NewsKpiJob
from tapelake.streaming.replay import replay
from tapelake.streaming.trades import ClosedCandleJob, TradeJob

Arguments = argparse.Namespace

QUERIES = {
    name: function
    for module in (
        ingest,
        layers,
        streams,
        prices,
        heatmap,
        news,
        models,
        pages,
        warehouse,
        monitoring_queries,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS: dict[str, Callable[[Lake, str, Arguments], StreamJob]] = {
    "trades": lambda lake, name, args: TradeJob(lake, name),
    "candles": lambda lake, name, args: CandleJob(
        lake, name, _build_buckets(args), args.table, args.csv
    ),
    "on-time-candles": lambda lake, name, args: OnTimeCandleJob(
        lake, name, _build_buckets(args)
    ),
    "closed-candles": lambda lake, name, args: ClosedCandleJob(
        lake, name, args.seconds
    ),
    "arrival-log": lambda lake, name, args: ArrivalLogJob(
        lake, name, _build_buckets(args), args.limit, args.symbols
    ),
    "arrival-table": lambda lake, name, args: ArrivalTableJob(
        lake, name, _build_buckets(args)
    ),
    "running-day": lambda lake, name, args: RunningCandleJob(lake, name),
    "live-gold": lambda lake, name, args: LiveGoldJob(lake, name),
    "news-kpis": lambda lake, name, args: NewsKpiJob(lake, name),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. On a `TapelakeError`, print the message and return exit code 1."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        args.command(SparkSession.getActiveSession() or build_session(), args)
    except TapelakeError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def run_all(spark: SparkSession, args: Arguments) -> None:
    """Run Bronze, Silver, Gold, training, publishing and the report."""
    lake = _create_lake(spark, args)
    database = Warehouse.configured(spark)
    options = (
        _build_bronze_options(args),
        args.year,
        database,
        _build_row_options(args),
    )
    lakehouse.run_pipeline(lake, _create_landing(spark, args), *options)
    monitoring.batch_metrics(lake).show(truncate=False)


def run_bronze(spark: SparkSession, args: Arguments) -> None:
    """Load or reuse the Bronze prices and news, and rebuild their digest."""
    lakehouse.run_bronze_stage(
        _create_lake(spark, args),
        _create_landing(spark, args),
        _build_bronze_options(args),
    )


def run_silver(spark: SparkSession, args: Arguments) -> None:
    """Rebuild Silver from stored Bronze."""
    lakehouse.silver_stage(_create_lake(spark, args))


def run_gold(spark: SparkSession, args: Arguments) -> None:
    """Rebuild Gold from stored Silver."""
    lakehouse.gold_stage(_create_lake(spark, args))


def run_train(spark: SparkSession, args: Arguments) -> None:
    """Tune, evaluate and save a direction model per symbol."""
    lake = _create_lake(spark, args)
    options = (args.year, args.tune, args.refit_on_all, _build_row_options(args))
    if args.from_gold:
        training.train_from_gold(lake, *options)
    else:
        training.train_listed(
            lake, _create_landing(spark, args), args.symbols, *options
        )


def run_score(spark: SparkSession, args: Arguments) -> None:
    """Predict each symbol's next open with its saved model."""
    lake = _create_lake(spark, args)
    if args.from_gold:
        dataset = training.build_gold_training_set(lake, _build_row_options(args))
    else:
        symbols_df = lake.read(ML_MODELS).select("symbol")
        dataset = training.build_warehouse_training_set(
            lake, _create_landing(spark, args), symbols_df, _build_row_options(args)
        )
    if args.symbols:
        is_selected = dataset.sessions["symbol"].isin(
            [symbol.upper() for symbol in args.symbols]
        )
        dataset = dataset.with_sessions(dataset.sessions.filter(is_selected))
    _write_or_show(training.score_latest(lake, dataset), args)


def run_publish(spark: SparkSession, args: Arguments) -> None:
    """Replace the warehouse database's copies of Silver and Gold."""
    warehousing.publish(_create_lake(spark, args), Warehouse.configured(spark))


def run_report(spark: SparkSession, args: Arguments) -> None:
    """Write the report of a batch whose stages ran separately."""
    monitoring.write_report(_create_lake(spark, args))


def run_update(spark: SparkSession, args: Arguments) -> None:
    """Merge newly fetched API pages into Bronze and refresh the affected downstream data."""
    lake = _create_lake(spark, args)
    pages_df = _create_landing(spark, args).read("api_pages")
    latencies = refresh.daily_update(lake, pages_df, bronze.news_table(args.news_table))
    if args.report:
        monitoring.report_run(lake, latencies)


def run_migrate(spark: SparkSession, args: Arguments) -> None:
    """Load legacy price and news CSV files, and build every layer from them."""
    lake = _create_lake(spark, args)
    latencies = lakehouse.migrate_legacy(
        lake, args.prices, args.news, args.news_table, args.symbol
    )
    monitoring.report_run(lake, latencies)


def run_news(spark: SparkSession, args: Arguments) -> None:
    """Ingest fetched posts: overwrite the news table, append to it, or resume per-forum loads."""
    lake = _create_lake(spark, args)
    pages_df = _create_landing(spark, args).read("api_pages")
    requested_df = posts.filter_requested_pages(
        pages_df, args.news_from, args.news_to, args.forums
    )
    if args.resume:
        bronze.resume_forums(lake, requested_df)
        return
    if args.newest:
        posts_df = posts.recent_posts(requested_df, args.newest)
    else:
        posts_df = posts.history_posts(requested_df, args.max_per_day, args.max_total)
    (bronze.append_posts if args.append else bronze.load_posts)(lake, posts_df)


def run_merge_news(spark: SparkSession, args: Arguments) -> None:
    """Merge the per-forum and main news tables into one table."""
    bronze.merge_news(
        _create_lake(spark, args), args.tables, bronze.news_table(args.news_table)
    )


def run_import(spark: SparkSession, args: Arguments) -> None:
    """Import CSV exports into the warehouse database, or into the lake if there is none."""
    target = Warehouse.configured(spark) or _create_lake(spark, args)
    options = (args.tables, args.dry_run, args.single_line)
    for table in warehousing.import_exports(target, args.exports, *options):
        print(table if args.dry_run else f"{table}: {target.read(table).count()} rows")


def run_stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on incoming files, or replay recorded data through it."""
    job = STREAMS[args.job](_create_lake(spark, args), args.name or args.job, args)
    landing = _create_landing(spark, args)
    if args.replay:
        replay(
            landing.read(job.input_name), job, args.replay, batch_bytes=args.batch_bytes
        )
    else:
        for signum in (signal.SIGINT, signal.SIGTERM):
            signal.signal(signum, lambda *_: job.request_stop())
        job.run(landing.stream(job.input_name, args.batch_bytes), args.every)


def run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query over a landing folder, a stored lake or both."""
    query = QUERIES[args.name]
    lake = Lake(spark, args.lake) if args.lake else None
    use_imported_tables = args.market_tables == "warehouse" or args.landing is None
    market_source = (
        (Warehouse.configured(spark) or lake) if use_imported_tables else None
    )
    symbols = args.symbols and [symbol.strip().upper() for symbol in args.symbols]
    inputs = Landing(
        spark, args.landing, market_source, lake, symbols, args.default_symbol
    )
    _write_or_show(
        query(spark, inputs, **parse_keyword_arguments(query, args.set)), args
    )


def run_statement(spark: SparkSession, args: Arguments) -> None:
    """Run SQL over stored tables."""
    lake, tables = _create_lake(spark, args), {}
    for alias, name in args.table:
        if name not in CATALOGUE:
            raise UnknownNameError(
                f"There is no table {name!r} among {sorted(CATALOGUE)}."
            )
        tables[alias] = lake.view(CATALOGUE[name], args.start, args.end)
    _write_or_show(run_sql(spark, args.statement, tables), args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    lake, market, date_range, ingestion, holdout, features, target, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(8)
    )
    lake.add_argument("--lake", required=True, help="the lake's root folder or URI")
    lake.add_argument(
        "--batch-id", help="ties separately run stages together; new by default"
    )
    lake.add_argument(
        "--grain",
        choices=[grain.name.lower() for grain in Grain],
        default="month",
        help="the period that a new lake is partitioned by",
    )
    market.add_argument(
        "--market-tables",
        choices=["landing", "warehouse"],
        default="landing",
        help="read bars, splits and securities as landed, or from where `import` put them",
    )
    landing = argparse.ArgumentParser(add_help=False, parents=[market])
    landing.add_argument("--landing", required=True, help="the folder of raw inputs")
    date_range.add_argument(
        "--news-from", type=parse_date, help="the first day of posts"
    )
    date_range.add_argument("--news-to", type=parse_date, help="the last day of posts")
    ingestion.add_argument(
        "--refresh", action="store_true", help="reload instead of reusing Bronze"
    )
    ingestion.add_argument(
        "--keep-vendor-lines", action="store_true", help="store all raw lines too"
    )
    holdout.add_argument(
        "--year", type=int, default=HOLDOUT_YEAR, help="the holdout year"
    )
    features.add_argument(
        "--stop-words", nargs="+", default=STOP_WORDS, help="words, or 'english'"
    )
    features.add_argument(
        "--feature-lag", type=int, default=0, help="1 removes the look-ahead"
    )
    features.add_argument(
        "--whole-word", action="store_true", help="match whole finance terms only"
    )
    features.add_argument(
        "--max-gap-days", type=int, help="keep equal splits further apart separate"
    )
    target.add_argument(
        "--news-table", default="news", help="the Bronze table that takes the news"
    )
    output.add_argument(
        "--output", help="a new folder for the whole result, as Parquet"
    )
    output.add_argument(
        "--rows", type=int, default=20, help="the rows shown without --output"
    )

    parser = argparse.ArgumentParser(prog="tapelake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        help_kwargs = {"help": handler.__doc__, "description": handler.__doc__}
        subparser = subparsers.add_parser(name, parents=list(parents), **help_kwargs)
        subparser.set_defaults(command=handler)
        return subparser.add_argument

    on_by_default = {"action": argparse.BooleanOptionalAction, "default": True}

    add_command("run", run_all, lake, landing, ingestion, date_range, holdout, features)
    add_command("bronze", run_bronze, lake, landing, ingestion, date_range)
    add_command("silver", run_silver, lake)
    add_command("gold", run_gold, lake)

    add_arg = add_command("train", run_train, lake, landing, holdout, features)
    add_arg("--symbols", nargs="+", help="train these instead of the training list")
    add_arg(
        "--from-gold", action="store_true", help="train every symbol of the Gold table"
    )
    add_arg(
        "--tune",
        help="choose each symbol's setting by cross-validation",
        **on_by_default,
    )
    add_arg(
        "--refit-on-all",
        help="save a model that includes the holdout year",
        **on_by_default,
    )

    add_arg = add_command("score", run_score, lake, landing, features, output)
    add_arg("--symbols", nargs="+", help="only these symbols")
    add_arg(
        "--from-gold",
        action="store_true",
        help="for models that were trained from Gold",
    )

    add_command("publish", run_publish, lake)
    add_command("report", run_report, lake)

    add_arg = add_command("update", run_update, lake, landing, target)
    add_arg(
        "--report",
        action="store_true",
        help="also measure the whole tables and save a report",
    )

    add_arg = add_command("migrate", run_migrate, lake, target)
    add_arg("--prices", required=True, help="a folder of legacy price files")
    add_arg("--news", required=True, help="a folder of legacy news files")
    add_arg("--symbol", help="the symbol of price files that name none")

    add_arg = add_command("news", run_news, lake, landing, date_range)
    add_arg("--forums", nargs="+", help="only these forums")
    add_arg("--newest", type=int, help="only this many of each forum's newest posts")
    add_arg("--max-per-day", type=int, help="the most posts per forum and day")
    add_arg("--max-total", type=int, help="the most posts overall")
    add_arg(
        "--append",
        action="store_true",
        help="add absent posts instead of replacing the table",
    )
    add_arg(
        "--resume",
        action="store_true",
        help="extend each forum's table after its last day",
    )

    add_arg = add_command("merge-news", run_merge_news, lake, target)
    add_arg("--tables", nargs="+", help="only these news tables")

    add_arg = add_command("import", run_import, lake)
    add_arg("--exports", required=True, help="a folder of <schema>/<table>.csv")
    add_arg("--tables", nargs="+", help="only these tables")
    add_arg(
        "--single-line",
        nargs="+",
        default=(),
        help="tables without line breaks in cells",
    )
    add_arg("--dry-run", action="store_true", help="list the tables and write nothing")

    add_arg = add_command("stream", run_stream, lake, landing)
    add_arg("job", choices=STREAMS)
    add_arg(
        "--name", help="names the checkpoint and output folders; the job by default"
    )
    add_arg("--every", help="keep running at an interval such as '1 minute'")
    add_arg(
        "--batch-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most file bytes per batch",
    )
    add_arg(
        "--replay",
        type=int,
        metavar="BATCHES",
        help="deliver a recording in so many or more",
    )
    add_arg("--mode", default="minute", help="'day' for day candles")
    add_arg("--seconds", type=int, default=60, help="the length of an intraday candle")
    add_arg(
        "--limit", type=int, help="the candles after which arrival-log stops a symbol"
    )
    add_arg(
        "--symbols",
        nargs="+",
        help="confine arrival-log to these, and end when all stop",
    )
    add_arg("--table", help="upsert candles into Bronze", **on_by_default)
    add_arg("--csv", action="store_true", help="append candles to CSV files")

    add_arg = add_command("query", run_query, market, output)
    add_arg("name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s")
    add_arg("--landing", help="the folder of raw inputs")
    add_arg("--lake", help="read the layers, models and reports that are stored here")
    add_arg("--symbols", nargs="+", help="only these symbols")
    add_arg(
        "--default-symbol",
        default=DEFAULT_SYMBOL,
        help="the one that all headlines concern",
    )
    add_arg(
        "--set",
        nargs="+",
        default=(),
        metavar="NAME=VALUE",
        help="the query's own parameters",
    )

    add_arg = add_command("sql", run_statement, lake, output)
    add_arg("statement")
    add_arg(
        "--table", nargs=2, action="append", default=[], metavar=("ALIAS", "LAYER.NAME")
    )
    add_arg("--start", type=parse_date, help="the first day that daily tables show")
    add_arg("--end", type=parse_date, help="the last day that daily tables show")
    return parser


def _create_lake(spark: SparkSession, args: Arguments) -> Lake:
    return Lake(spark, args.lake, args.batch_id, grain=Grain[args.grain.upper()])


def _create_landing(spark: SparkSession, args: Arguments) -> Landing:
    if args.market_tables == "landing":
        return Landing(spark, args.landing)
    return Landing(
        spark, args.landing, Warehouse.configured(spark) or _create_lake(spark, args)
    )


def _build_bronze_options(args: Arguments) -> lakehouse.BronzeOptions:
    return lakehouse.BronzeOptions(
        args.refresh, args.keep_vendor_lines, args.news_from, args.news_to
    )


def _build_row_options(args: Arguments) -> training.RowOptions:
    return training.RowOptions(
        *(getattr(args, f.name) for f in fields(training.RowOptions))
    )


def _build_buckets(args: Arguments) -> Buckets:
    return Buckets.of_mode(args.mode, args.seconds)


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows)
