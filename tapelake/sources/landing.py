"""Read the raw inputs that the fetchers write to the landing zone."""

from collections.abc import Sequence
from contextlib import suppress
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapelake.errors import MissingInputError
from tapelake.operators.mentions import DEFAULT_SYMBOL
from tapelake.sources import filesystem
from tapelake.sources.csv_files import VENDOR_COLUMNS, read_vendor_files
from tapelake.sources.json_files import read_documents, read_symbol_lists
from tapelake.sources.lake import Lake
from tapelake.sources.tables import BRONZE_NEWS, WAREHOUSE_TABLES, Table, to_ddl
from tapelake.sources.warehouse import Warehouse

# Where present, `seq` is a unique sequence number in arrival order.
INPUT_SCHEMAS = {
    "trade_messages": {
        "seq": "bigint",
        "symbol": "string",
        "received_at": "timestamp",
        "payload": "string",
    },
    "day_aggs": {
        "seq": "bigint",
        "file_name": "string",
        **dict.fromkeys(VENDOR_COLUMNS, "string"),
    },
    "api_pages": {
        "seq": "bigint",
        "endpoint": "string",
        "subject": "string",
        "request_day": "date",
        "fetched_at": "timestamp",
        "body": "string",
    },
    "headlines": BRONZE_NEWS.columns,
    "universe": {
        "seq": "bigint",
        "group_key": "string",
        "group_label": "string",
        "symbol": "string",
        "name": "string",
        "sector": "string",
        "market_cap_b": "double",
    },
    "run_reports": {"file_path": "string", "body": "string"},
    **{table.name: table.columns for table in WAREHOUSE_TABLES},
}

# Maximum input size per micro-batch. Remaining files are deferred to later batches.
BATCH_BYTES = 2**30

# Symbol filter column for each input. Splits are excluded because they also apply to aliases.
_SYMBOL_COLUMNS = {
    "day_aggs": "ticker",
    **{
        table.name: "act_symbol"
        for table in WAREHOUSE_TABLES
        if table.name != "stock_splits"
    },
}

# Inputs that may also arrive in their original format, mapped to (relative path, reader).
_FILE_SOURCES = {
    "day_aggs": ("day_aggs", read_vendor_files),
    "universe": ("universe.json", read_symbol_lists),
    "run_reports": ("run_reports", read_documents),
}

_MARKET_TABLES = {table.name: table for table in WAREHOUSE_TABLES}


@dataclass(frozen=True)
class Landing:
    """A landing zone with a `<name>.parquet` file or directory for each input in `INPUT_SCHEMAS`.

    If `warehouse` (a database or a lake) is set, market tables are read from it. If `lake` is set,
    queries read its materialised tables instead of recomputing them. If `symbols` is set, reads are
    filtered to those symbols. `default_symbol` represents the overall market.
    """

    spark: SparkSession
    folder: str | None
    warehouse: Warehouse | Lake | None = None
    lake: Lake | None = None
    symbols: Sequence[str] | None = None
    default_symbol: str = DEFAULT_SYMBOL

    @classmethod
    def of(cls, spark: SparkSession, inputs: "Inputs") -> "Landing":
        """Create a `Landing` from a directory path, or return an existing instance unchanged."""
        return inputs if isinstance(inputs, cls) else cls(spark, inputs)

    def for_all_symbols(self) -> "Landing":
        """Return a copy without the symbol filter."""
        return replace(self, symbols=None)

    def read(self, name: str) -> DataFrame:
        """Read an input, raising `MissingInputError` if it does not exist."""
        df = self.read_if_present(name)
        if df is None:
            location = self.folder or "a landing folder, since none was given"
            raise MissingInputError(f"The input {name} has not landed in {location}.")
        return df

    def read_if_present(self, name: str) -> DataFrame | None:
        """Read an input, or return None if it does not exist."""
        df = self._find(name)
        if df is None or name not in _SYMBOL_COLUMNS:
            return df
        return self.wanted(df, _SYMBOL_COLUMNS[name])

    def stored(self, table: Table) -> DataFrame:
        """Read a lake table, applying the symbol filter if it has a `symbol` column."""
        df = self.lake.read(table)
        return self.wanted(df) if "symbol" in table.columns else df

    def wanted(self, df: DataFrame, symbol_col: str = "symbol") -> DataFrame:
        """Filter `df` to the configured symbols, if set."""
        return (
            df
            if self.symbols is None
            else df.filter(F.col(symbol_col).isin(list(self.symbols)))
        )

    def stream(self, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
        """Stream an input's Parquet files, oldest first, up to `batch_bytes` per micro-batch."""
        reader = self.spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name]))
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
        return reader.parquet(self._path(name, ".parquet"))

    def _find(self, name: str) -> DataFrame | None:
        if self.warehouse is not None and name in _MARKET_TABLES:
            return self.warehouse.read(_MARKET_TABLES[name])
        if self.folder is None:
            return None
        if filesystem.exists(self.spark, path := self._path(name, ".parquet")):
            return self.spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(path)
        if name in _FILE_SOURCES:
            relative_path, read_source = _FILE_SOURCES[name]
            with suppress(MissingInputError):
                return read_source(self.spark, self._path(relative_path))
        return None

    def _path(self, relative_path: str, suffix: str = "") -> str:
        return f"{str(self.folder).rstrip('/')}/{relative_path}{suffix}"


Inputs = str | Landing
"""Query inputs: a landing directory path or a `Landing` instance."""
