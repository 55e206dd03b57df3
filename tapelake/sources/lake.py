"""Read and write lake tables, which are stored as plain directories written by Spark.

Each table is stored under `<root>/<layer>/<name>/v<number>`. An overwrite writes the next version
and then commits it with a marker file. Readers use the latest committed version, so a job can
overwrite a table it reads from, and a failed job leaves the previous version active. Appends and
upserts are staged first and modify only the affected partitions of the current version. Concurrent
writes to the same table are not supported.
"""

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, timezone
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tapelake.errors import EmptyResultError, MissingInputError
from tapelake.functions.dates import in_date_range
from tapelake.session import cached
from tapelake.sources import filesystem, staging
from tapelake.sources.tables import BY_DATE, Grain, Table, to_ddl

_VERSION_PATTERN = re.compile(r"v\d{8}")
_COMPLETE_MARKER = "_COMPLETE"
_NOTES = "_NOTES"
_CHANGES = "changes"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
_PATH_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")

Source = str | Column | None
"""The `source_file` lineage value for Bronze rows: a constant string or a per-row expression."""


@dataclass(frozen=True)
class WriteLayout:
    """Describes the input layout when writing a date-partitioned table.

    `per_day` has one row per `date`, with the columns shared by all rows of that date. It is joined
    last to avoid shuffling and sorting the repeated values. Dates missing from it are dropped.
    Set `in_date_ranges` to skip the shuffle when the input is already range-partitioned by date.
    """

    per_day: DataFrame | None = None
    in_date_ranges: bool = False


class Lake:
    """Lake access for a single run. Writes are tagged with the run's batch ID and timestamp.

    `grain` applies to a new lake only. An existing one keeps the grain that it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        batch_id: str | None = None,
        run_time: datetime | None = None,
        grain: Grain = Grain.MONTH,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.batch_id = batch_id or str(uuid.uuid4())
        self.run_time = run_time or datetime.now(timezone.utc)
        stored_grains = (g for g in Grain if filesystem.exists(spark, self._marker(g)))
        self.grain = next(stored_grains, grain)

    def new_run(self, batch_id: str | None = None) -> "Lake":
        """Return a `Lake` for a run starting now, with the given batch ID or a generated one."""
        return Lake(self.spark, self.root, batch_id, grain=self.grain)

    def home(self, table: Table) -> str:
        """Return the table's root directory, which contains all of its versions."""
        return f"{self.root}/{table.layer}/{table.name}"

    def folder(self, table: Table) -> str | None:
        """Return the directory of the latest committed version, or None if there is none.

        Any commit interrupted by a crash is completed first.
        """
        staging.finish(self.spark, self.home(table))
        for version_dir in reversed(self._versions(table)):
            if filesystem.exists(self.spark, f"{version_dir}/{_COMPLETE_MARKER}"):
                return version_dir
        return None

    def required_folder(self, table: Table) -> str:
        """Like `folder`, but raise `MissingInputError` if the table does not exist."""
        version_dir = self.folder(table)
        if version_dir is None:
            raise MissingInputError(
                f"The table {table} is missing from the lake at {self.root}."
            )
        return version_dir

    def exists(self, table: Table) -> bool:
        return self.folder(table) is not None

    def superseded_folders(self, table: Table) -> list[str]:
        """List the directories of old versions and replaced files, kept until explicitly expired."""
        current_dir = self.folder(table) or ""
        changes_dir = f"{self.home(table)}/{_CHANGES}"
        replaced_dirs = [
            f"{changes_dir}/{name}"
            for name in filesystem.list_names(self.spark, changes_dir)
        ]
        return [
            path for path in self._versions(table) if path < current_dir
        ] + replaced_dirs

    def notes(self, table: Table) -> list[str]:
        """List the current version's metadata markers, which let later jobs skip a table scan."""
        version_dir = self.folder(table)
        return (
            filesystem.list_names(self.spark, f"{version_dir}/{_NOTES}")
            if version_dir
            else []
        )

    def add_note(self, table: Table, note: str) -> None:
        """Add a metadata marker that applies until the table is overwritten."""
        filesystem.create_marker(
            self.spark, f"{self.required_folder(table)}/{_NOTES}/{note}"
        )

    def is_built_from(self, table: Table, inputs: Sequence[Table]) -> bool:
        """Return whether the table exists and was built from the current versions of `inputs`."""
        return set(self._input_notes(inputs)) <= set(self.notes(table))

    def read(
        self,
        table: Table,
        partitions: Sequence[str] | None = None,
        lineage: bool = False,
    ) -> DataFrame:
        """Read the table or the given partitions. Raise `MissingInputError` for a missing table."""
        df = self._scan(
            table, self.required_folder(table), _columns(table, lineage), partitions
        )
        return df.drop(table.partitioning.column) if table.partitioning else df

    def read_or_empty(
        self,
        table: Table,
        partitions: Sequence[str] | None = None,
        lineage: bool = False,
    ) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the table does not exist."""
        if self.exists(table):
            return self.read(table, partitions, lineage)
        return empty_dataframe(self.spark, _columns(table, lineage))

    def view(
        self, table: Table, start: date | None = None, end: date | None = None
    ) -> DataFrame:
        """Read a table for ad hoc queries, including its lineage and partition columns.

        Tables partitioned by `date` are filtered from `start` to `end` with partition pruning.
        A downstream filter on a single date scans only one partition.
        """
        df = self._scan(
            table, self.required_folder(table), _columns(table, lineage=True)
        )
        if table.partitioning is not BY_DATE:
            return df
        period = F.col(BY_DATE.column)
        min_period, max_period = (
            day and day.isoformat()[: self.grain] for day in (start, end)
        )
        df = df.filter(
            in_date_range(period, min_period, max_period)
            & in_date_range(F.col("date"), start, end)
        )
        # Always true, but lets the optimiser infer a partition filter from a single-date filter.
        return df.filter(period == self.partition_name(table))

    def stored_partitions(self, table: Table) -> list[str]:
        """List the table's existing partition values."""
        version_dir = self.folder(table)
        return self._partitions_in(table, version_dir) if version_dir else []

    def partition_name(self, table: Table) -> Column:
        """Return the expression that computes a row's partition value."""
        return table.partitioning.value(self.grain)

    def partitions_of(self, table: Table, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of `df`."""
        partitions_df = df.select(self.partition_name(table)).distinct()
        return sorted(partition for (partition,) in partitions_df.collect())

    def replace(
        self,
        table: Table,
        df: DataFrame,
        source: Source = None,
        if_empty: str | None = None,
        inputs: Sequence[Table] = (),
        layout: WriteLayout = WriteLayout(),
    ) -> None:
        """Overwrite the table with `df` and record the versions of its upstream `inputs`.

        If `if_empty` is set, an empty result raises `EmptyResultError` with that message.
        """
        version_dirs = self._versions(table)
        next_version = int(version_dirs[-1][-8:]) + 1 if version_dirs else 1
        version_dir = f"{self.home(table)}/v{next_version:08d}"
        filesystem.create_marker(self.spark, self._marker(self.grain))
        self._writer(table, df, source, layout).save(version_dir)
        if (
            if_empty is not None
            and self._scan(table, version_dir, table.columns).isEmpty()
        ):
            raise EmptyResultError(f"{table} was not replaced: {if_empty}.")
        for note in self._input_notes(inputs):
            filesystem.create_marker(self.spark, f"{version_dir}/{_NOTES}/{note}")
        filesystem.create_marker(self.spark, f"{version_dir}/{_COMPLETE_MARKER}")

    def append(self, table: Table, df: DataFrame, source: Source = None) -> None:
        """Append `df` atomically, creating the table if it does not exist."""
        self._change(table, df, source, WriteLayout(), replacing=None)

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        source: Source = None,
        expected: Sequence[str] = (),
        layout: WriteLayout = WriteLayout(),
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any other `expected` partitions.

        The change is committed atomically after `df` is staged, so `df` may read from the table.
        """
        replacing = [_partition_folder_name(table, partition) for partition in expected]
        self._change(table, df, source, layout, replacing)

    def upsert(self, table: Table, df: DataFrame, source: Source = None) -> list[str]:
        """Upsert `df` on the table's key and return the affected partitions.

        Unmatched existing rows keep their lineage. An empty `df` leaves the data unchanged.
        """

        def merge_with_existing(
            updates_df: DataFrame, partitions: list[str] | None
        ) -> DataFrame:
            existing_df = self.read_or_empty(table, partitions, lineage=True)
            unchanged_df = existing_df.join(
                updates_df.select(*table.key), list(table.key), "left_anti"
            )
            return unchanged_df.unionByName(self.stamp(table, updates_df, source))

        if table.partitioning is None:
            self.replace(table, merge_with_existing(df, None))
            return []
        with cached(df) as updates_df:
            affected_partitions = self.partitions_of(table, updates_df)
            if affected_partitions:
                self.replace_partitions(
                    table, merge_with_existing(updates_df, affected_partitions)
                )
        return affected_partitions

    def stamp(self, table: Table, df: DataFrame, source: Source = None) -> DataFrame:
        """Conform `df` to the table schema and fill missing lineage with this run's values."""
        input_cols = df.columns
        lineage = (
            (F.coalesce(name, value) if name in input_cols else value).alias(name)
            for name, value in self._lineage(table, source).items()
        )
        return df.select(*_cast_columns(table, table.columns), *lineage)

    def _lineage(self, table: Table, source: Source) -> dict[str, Column]:
        if not isinstance(source, Column):
            source = F.lit(source).cast("string")
        values = {
            "source_file": source,
            "batch_id": self.batch_id,
            "layer": table.layer,
        }
        return {name: F.lit(values.get(name, self.run_time)) for name in table.lineage}

    def _marker(self, grain: Grain) -> str:
        return f"{self.root}/_PARTITIONED_BY_{grain.name}"

    def _versions(self, table: Table) -> list[str]:
        table_dir = self.home(table)
        names = filesystem.list_names(self.spark, table_dir)
        return [
            f"{table_dir}/{name}" for name in names if _VERSION_PATTERN.fullmatch(name)
        ]

    def _input_notes(self, inputs: Sequence[Table]) -> list[str]:
        return [
            f"from-{table}-{_basename(self.required_folder(table))}" for table in inputs
        ]

    def _partitions_in(self, table: Table, version_dir: str) -> list[str]:
        names = filesystem.list_names(self.spark, version_dir)
        prefix = _partition_folder_name(table, "")
        return [
            unquote(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        ]

    def _scan(
        self,
        table: Table,
        version_dir: str,
        columns: Mapping[str, str],
        partitions: Sequence[str] | None = None,
    ) -> DataFrame:
        paths = [version_dir]
        if table.partitioning is not None:
            columns = {**columns, table.partitioning.column: "string"}
        if partitions is not None:
            # Pass explicit partition paths so Spark does not list files in the other partitions.
            existing = sorted(
                set(partitions) & set(self._partitions_in(table, version_dir))
            )
            paths = [
                partition_folder(table, version_dir, partition)
                for partition in existing
            ]
        if not paths:
            return empty_dataframe(self.spark, columns)
        return self.spark.read.load(
            paths, table.file_format, to_ddl(columns), basePath=version_dir
        )

    def _change(
        self,
        table: Table,
        df: DataFrame,
        source: Source,
        layout: WriteLayout,
        replacing: Sequence[str] | None,
    ) -> None:
        version_dir = self.folder(table)
        if version_dir is None:
            self.replace(table, df, source, layout=layout)
            return
        table_dir = self.home(table)
        staging_dir = f"{_CHANGES}/{uuid.uuid4().hex}"
        self._writer(table, df, source, layout).save(f"{table_dir}/{staging_dir}")
        staging.publish(
            self.spark, table_dir, staging_dir, _basename(version_dir), replacing
        )

    def _writer(
        self, table: Table, df: DataFrame, source: Source, layout: WriteLayout
    ) -> DataFrameWriter:
        if table.partitioning is None:
            return _create_writer(table, self.stamp(table, df, source))
        partition_col = table.partitioning.column
        daily_df = layout.per_day
        partition_expr = self.partition_name(table).alias(partition_col)
        daily_cols = [] if daily_df is None else daily_df.drop("date").columns
        row_schema = {
            name: dtype
            for name, dtype in table.columns.items()
            if name not in daily_cols
        }
        # Constant lineage columns are added after the shuffle and sort.
        per_row_cols = (
            [*df.columns, "source_file"] if isinstance(source, Column) else df.columns
        )
        lineage = self._lineage(table, source)
        constant_cols = {
            name: value for name, value in lineage.items() if name not in per_row_cols
        }
        df = self.stamp(replace(table, columns=row_schema), df, source)
        df = df.select("*", partition_expr).drop(*constant_cols)
        if not layout.in_date_ranges:
            # Rebalance to avoid small files while still splitting skewed partitions across tasks.
            df = df.hint("rebalance", partition_col)
        df = df.sortWithinPartitions(partition_col, *table.file_order)
        if daily_df is not None:
            # Optimiser barrier: Spark would drop a sort directly below a join and sort afterwards.
            df = df.observe("sorted", F.count("*").alias("rows"))
            # With the partition column as the first key, a sort-merge join also needs no re-sort.
            df = df.join(
                daily_df.select(
                    *_cast_columns(table, daily_df.columns), partition_expr
                ),
                [partition_col, "date"],
            )
        df = df.withColumns(constant_cols).select(
            *_columns(table, lineage=True), partition_col
        )
        return _create_writer(table, df).partitionBy(partition_col)


def partition_folder(table: Table, version_dir: str, partition: str) -> str:
    """Return the path of a partition within a version directory."""
    return f"{version_dir}/{_partition_folder_name(table, partition)}"


def empty_dataframe(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create a DataFrame with the given schema that the optimiser recognises as empty."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def _partition_folder_name(table: Table, partition: str) -> str:
    escaped = _PATH_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", partition)
    return f"{table.partitioning.column}={escaped}"


def _columns(table: Table, lineage: bool) -> dict[str, str]:
    return {**table.columns, **(table.lineage if lineage else {})}


def _create_writer(table: Table, df: DataFrame) -> DataFrameWriter:
    """Create a writer for the table. Parquet uses Zstandard unless the session sets a codec."""
    writer = df.write.format(table.file_format)
    if table.file_format != "parquet":
        return writer
    return writer.option(
        "compression", df.sparkSession.conf.get(_CODEC_SETTING, "zstd")
    )


def _cast_columns(table: Table, names: Iterable[str]) -> list[Column]:
    return [
        F.expr(f"CAST(`{name}` AS {table.columns[name]}) AS `{name}`") for name in names
    ]


def _basename(path: str) -> str:
    return path.rpartition("/")[2]
