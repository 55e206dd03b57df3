"""CSV readers and writers for vendor deliveries, legacy files, exports and backups.

Each source declares whether quoted fields may contain line breaks. If so, each file is read by a
single task. Otherwise each line is one row, so large files are splittable and an unbalanced quote
corrupts only its own line.
"""

import csv
from collections import defaultdict
from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase

import pyarrow as pa
from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F

from tapelake.errors import MissingInputError, TapelakeError
from tapelake.operators.joins import broadcast_if_small
from tapelake.operators.ranking import IDS_PER_PARTITION, union_all
from tapelake.sources import filesystem
from tapelake.sources.tables import BRONZE_NEWS, to_ddl

VENDOR_COLUMNS = ("ticker", "volume", "open", "close", "high", "low", "window_start")
LEGACY_COLUMNS = ("act_symbol", "date", "open", "high", "low", "close", "volume")

_MAX_HEADER_LENGTH = 2**14
_IDS_PER_FILE = 2**40

# UTF-8 with a header and quotes escaped by doubling. Whitespace is kept; empty fields are null.
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer whose output round-trips through `read_csv`. Empty strings become null."""
    return df.write.format("csv").options(**_DIALECT, quoteAll=True)


def read_csv(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str],
    multi_line: bool = True,
    line_ending: str = "\n",
) -> DataFrame:
    """Read CSV files with an explicit schema. Headers must list `columns` in the same order."""
    reader = _reader(spark, multi_line, line_ending).options(enforceSchema=False)
    return reader.csv(path, schema=to_ddl(columns), mode="FAILFAST")


def read_export(
    spark: SparkSession,
    path: str,
    columns: Mapping[str, str] | None = None,
    multi_line: bool = True,
) -> DataFrame | None:
    """Read a table export, selecting `columns` by name. Return None if it has no rows.

    If `columns` is omitted, the schema is inferred, which costs an extra pass over the files.
    """
    first_line = spark.read.text(path, lineSep="\n").first()
    if first_line is None:
        return None
    header = first_line.value
    if columns is None:
        df = _reader(spark, multi_line, _detect_line_ending(header)).csv(
            path, inferSchema=True
        )
    else:
        file_schema = {
            name: columns.get(name, "string") for name in _parse_header(header)
        }
        df = read_csv(
            spark, path, file_schema, multi_line, _detect_line_ending(header)
        ).select(*columns)
    return None if df.isEmpty() else df


def read_vendor_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the vendor's daily gzip files, one row per line, with fields as strings."""
    dfs = _read_by_header(spark, folder, "*.csv.gz", VENDOR_COLUMNS, multi_line=False)
    return union_all(df.select("seq", "file_name", *VENDOR_COLUMNS) for df in dfs)


def read_legacy_prices(
    spark: SparkSession, folder: str, symbol: str | None = None
) -> DataFrame:
    """Read legacy price files, one row per line, with fields as strings.

    A missing `adj_close` column defaults to `close`. Single-security files may omit the symbol
    column if `symbol` is given.
    """
    required_columns = LEGACY_COLUMNS if symbol is None else LEGACY_COLUMNS[1:]
    defaults = {"adj_close": F.col("close"), "act_symbol": F.lit(symbol)}
    return union_all(
        _with_defaults(df, defaults).select("seq", *LEGACY_COLUMNS, "adj_close")
        for df in _read_by_header(
            spark, folder, "*.csv*", required_columns, multi_line=False
        )
    )


def read_legacy_news(spark: SparkSession, folder: str) -> DataFrame:
    """Read legacy news files into the Bronze news columns. Titles may span lines.

    Only `date` and `news` are required. `source_table` defaults to the main Bronze news table.
    """
    defaults = {
        "source_table": F.lit(BRONZE_NEWS.name),
        "forum": F.lit(None).cast("string"),
    }
    return union_all(
        _with_defaults(df, defaults).select(*BRONZE_NEWS.columns)
        for df in _read_by_header(
            spark, folder, "*.csv*", ("date", "news"), multi_line=True
        )
    )


def _reader(spark: SparkSession, multi_line: bool, line_ending: str) -> DataFrameReader:
    """Build a CSV reader. An explicit `lineSep` preserves other line breaks in quoted fields."""
    reader = spark.read.options(**_DIALECT, multiLine=multi_line)
    return reader.option("lineSep", line_ending) if multi_line else reader


def _read_by_header(
    spark: SparkSession,
    folder: str,
    pattern: str,
    required_columns: Sequence[str],
    multi_line: bool,
) -> list[DataFrame]:
    """Return one DataFrame per distinct header in the folder, with fields read as strings.

    Spark applies one schema by position to all files in a read, so files are grouped by header.
    If a file has no `seq` column, it is derived from the file path order and row position.
    """
    headers = _read_headers(spark, folder, pattern)
    paths_by_header = defaultdict(list)
    for path, header in headers.items():
        paths_by_header[header].append(path)

    def read_group(header: str, paths: list[str]) -> DataFrame:
        column_names = [
            field.strip().lower().replace(" ", "_") for field in _parse_header(header)
        ]
        if missing := sorted(set(required_columns) - set(column_names)):
            raise TapelakeError(f"The file {paths[0]} lacks the columns {missing}.")
        reader = _reader(spark, multi_line, _detect_line_ending(header))
        df = reader.csv(paths, schema=to_ddl(dict.fromkeys(column_names, "string")))
        # A file split has fewer lines than bytes, so its IDs never overlap the next split's.
        line_id = F.monotonically_increasing_id() % IDS_PER_PARTITION
        line_id += F.col("_metadata.file_block_start")
        df = df.withColumns({"path": _file_path(), "line": line_id})
        df = _with_defaults(df, {"file_name": F.substring_index("path", "/", -1)})
        if "seq" in column_names:
            return df.withColumn("seq", F.col("seq").try_cast("bigint"))
        file_ids = pa.table({"path": list(headers), "file": range(len(headers))})
        indexed_df = df.join(
            broadcast_if_small(spark.createDataFrame(file_ids)), "path", "left"
        )
        return indexed_df.withColumn(
            "seq", F.col("file") * _IDS_PER_FILE + F.col("line")
        )

    return [read_group(*group) for group in paths_by_header.items()]


def _read_headers(spark: SparkSession, folder: str, pattern: str) -> dict[str, str]:
    """Map each non-blank file's path to its header, in path order. Only a prefix is read."""

    def read_first_line(path: str) -> str:
        prefix = filesystem.read_bytes(spark, path, _MAX_HEADER_LENGTH)
        return prefix.lstrip().partition(b"\n")[0].decode(errors="replace")

    root = filesystem.qualify_path(spark, folder)
    files = filesystem.data_files(spark, folder)
    paths = [f"{root}/{file}" if file else root for file in files]
    paths = [path for path in paths if fnmatchcase(path.rpartition("/")[2], pattern)]
    first_lines = filesystem.map_concurrently(read_first_line, paths)
    headers = {path: line for path, line in zip(paths, first_lines) if line}
    if not headers:
        raise MissingInputError(f"There are no {pattern} files with lines in {folder}.")
    return headers


def _file_path() -> Column:
    """Return each row's source file path with Spark's percent-encoding decoded."""
    return F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))


def _detect_line_ending(header: str) -> str:
    return "\r\n" if header.endswith("\r") else "\n"


def _parse_header(line: str) -> list[str]:
    return next(
        csv.reader([line.removeprefix("\N{BYTE ORDER MARK}").partition("\r")[0]])
    )


def _with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    return df.withColumns(
        {name: defaults[name] for name in defaults.keys() - df.columns}
    )
