"""Small inputs for tests. All symbols, prices and headlines in the tests are made up."""

import json
from datetime import date, datetime, timedelta, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapelake.plans import bronze
from tapelake.sources.lake import Lake
from tapelake.sources.landing import INPUT_SCHEMAS
from tapelake.sources.tables import to_ddl

day = date.fromisoformat


def parse_utc_timestamp(text: str) -> datetime:
    """A UTC instant from ISO text."""
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def to_epoch_millis(text: str) -> int:
    return round(parse_utc_timestamp(text).timestamp() * 1000)


def table(schema: str, rows) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    data = pa.Table.from_pylist(records, to_arrow_schema(struct))
    return SparkSession.active().createDataFrame(data, struct)


def make_landing_df(name: str, rows) -> DataFrame:
    """A landed input. Where it has a `seq`, the rows leave it out and are numbered in order."""
    if "seq" in INPUT_SCHEMAS[name]:
        rows = [(10 * (index + 1), *row) for index, row in enumerate(rows)]
    return table(to_ddl(INPUT_SCHEMAS[name]), rows)


def values(rows: DataFrame, *columns: str) -> list:
    """The rows, or some columns of them, as sorted tuples; a single column as plain values."""
    chosen = rows.select(*columns or rows.columns)
    records = [tuple(record.values()) for record in chosen.toArrow().to_pylist()]
    records.sort(key=lambda record: [(value is not None, value) for value in record])
    return [record[0] for record in records] if len(chosen.columns) == 1 else records


def make_vendor_row(
    ticker, on: str, close, file_name: str | None = None, **cells
) -> tuple:
    """A vendor line whose prices all equal `close`, but for the `cells` given."""
    line = {
        "file_name": file_name or f"{on}.csv.gz",
        "ticker": ticker,
        "volume": 100,
        **dict.fromkeys(("open", "close", "high", "low"), close),
        "window_start": to_epoch_millis(f"{on} 04:00") * 10**6,
        **cells,
    }
    return tuple(None if cell is None else str(cell) for cell in line.values())


def make_headlines_df(*dated_titles) -> DataFrame:
    return make_landing_df(
        "headlines", [("news", on, title, "porch") for on, title in dated_titles]
    )


def load_bronze(lake: Lake, vendor_lines: list[tuple], archive: DataFrame) -> None:
    """Load prices and news as the Bronze stage does."""
    bronze.load_prices_from_files(lake, make_landing_df("day_aggs", vendor_lines))
    bronze.load_news_archive(lake, archive)


def make_bar_page(subject: str, closes: dict, **fields) -> tuple:
    results = [
        {
            "t": to_epoch_millis(f"{on} 04:00"),
            "o": close,
            "h": close,
            "l": close,
            "c": close,
            "v": 7.9,
        }
        for on, close in closes.items()
    ]
    body = json.dumps({"results": results, **fields})
    return "bars", subject, None, parse_utc_timestamp("2026-07-01"), body


def make_post_page(subject: str, on: str, *posts: tuple) -> tuple:
    """A page of posts, each given by its id, its title and its second of the requested day."""
    data = [
        {
            "id": post_id,
            "title": title,
            "created_utc": to_epoch_millis(on) / 1000 + second,
        }
        for post_id, title, second in posts
    ]
    return (
        "posts",
        subject,
        day(on),
        parse_utc_timestamp("2026-07-01"),
        json.dumps({"data": data}),
    )


def make_trade_frame(symbol: str, received: str, *trades: tuple) -> tuple:
    """A frame of trades, each given by its time, its price and its size."""
    data = [
        {"t": to_epoch_millis(at), "p": price, "v": size} for at, price, size in trades
    ]
    return (
        symbol,
        parse_utc_timestamp(received),
        json.dumps({"type": "trade", "data": data}),
    )


def make_closes_df(start: str = "2024-01-01", **by_symbol) -> DataFrame:
    """Sessions on consecutive days from each symbol's list of closes."""
    rows = [
        (symbol, day(start) + timedelta(days=index), close)
        for symbol, series in by_symbol.items()
        for index, close in enumerate(series)
    ]
    return table("symbol string, date date, close double", rows)
