"""Read and write relational warehouse tables over JDBC."""

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from tapelake.errors import ConfigurationError, TapelakeError
from tapelake.session import is_local
from tapelake.sources.tables import Table
from tapelake.sources.views import run_sql

SETTINGS_PREFIX = "spark.tapelake.warehouse."
_JDBC_BATCH_SIZE = 5000
_MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Warehouse:
    """A JDBC database that stores each table `layer.name` as `layer_name`.

    `options`, such as `user` and `password`, are passed to Spark's JDBC source. `connections` caps
    the concurrent connections per table read or write. Arrays are stored as JSON strings.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    identifier_quote: str = '"'
    probe_query: str = "SELECT one FROM (VALUES (1)) AS probe (one)"

    @classmethod
    def configured(cls, spark: SparkSession) -> "Warehouse | None":
        """Create a `Warehouse` from `spark.tapelake.warehouse.url`, or return None if it is unset.

        Other settings under the same prefix become options. Spark redacts passwords in its logs.
        """
        options = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        url = options.pop("url", None)
        connections = options.pop("connections", cls.connections)
        return cls(spark, url, options, int(connections)) if url else None

    @classmethod
    def embedded(cls, spark: SparkSession, name: str | None = None) -> "Warehouse":
        """Create a `Warehouse` backed by in-memory Derby in the driver JVM, for local mode only."""
        if not is_local(spark):
            raise ConfigurationError(
                "Executors cannot reach an embedded database; give a URL."
            )
        url = f"jdbc:derby:memory:{name or uuid.uuid4().hex};create=true"
        # Disable predicate pushdown: Derby stores strings as CLOBs, which it cannot compare.
        return cls(spark, url, {"pushDownPredicate": "false"})

    def check_connection(self) -> None:
        """Raise `ConfigurationError` if the database is unreachable."""
        try:
            self._reader().option("query", self.probe_query).load()
        except (Py4JJavaError, PySparkException) as error:
            raise ConfigurationError(
                "The warehouse database cannot be reached."
            ) from error

    @staticmethod
    def name_of(table: Table) -> str:
        """Return the database table name.

        The name is validated because it may come from a file name and is interpolated into SQL.
        """
        table_name = f"{table.layer}_{table.name}"
        if not (table_name.isascii() and table_name.isidentifier()):
            raise ConfigurationError(f"{table_name!r} cannot name a database table.")
        return table_name

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite a database table with `df` using parallel batch inserts.

        If an executor is lost just after a task commits, the retry inserts duplicate rows. Data is
        therefore loaded into a staging table, which is rewritten if the row count does not match.
        The old table remains available until the staging table is swapped in.
        """
        staging_table = replace(table, name=f"{table.name}_loading")
        staging_name = self.name_of(staging_table)
        expected_count = df.count()
        encoded_df = df.withColumns(
            {column: F.to_json(column) for column in _array_columns(table)}
        )
        writer = encoded_df.write.format("jdbc").options(
            **{
                "batchsize": _JDBC_BATCH_SIZE,
                "numPartitions": self.connections,
                **self.options,
            }
        )
        for _ in range(_MAX_WRITE_ATTEMPTS):
            writer.save(mode="overwrite", url=self.url, dbtable=staging_name)
            if self.row_count(staging_table) == expected_count:
                self._rename(staging_name, self.name_of(table))
                return
        raise TapelakeError(
            f"The warehouse table {staging_name} does not hold its {expected_count} rows."
        )

    def row_count(self, table: Table) -> int:
        """Return the table's row count, computed in the database."""
        statement = f"SELECT COUNT(*) AS row_count FROM {self.name_of(table)}"
        return self._reader().option("query", statement).load().first()[0]

    def read(
        self, table: Table, partition_col: str | None = None, limit: int | None = None
    ) -> DataFrame:
        """Read a database table in parallel, range-partitioned on a numeric or date column.

        `partition_col` defaults to the first bigint or date column. The outer ranges are unbounded
        and the first includes nulls, so every row is read exactly once.
        """
        table_name = self.name_of(table)
        reader = self._reader().option("dbtable", table_name)
        candidate_cols = (
            col for col, dtype in table.columns.items() if dtype in ("bigint", "date")
        )
        partition_col = partition_col or next(candidate_cols, None)
        if partition_col is not None and limit is None:
            reader = reader.options(**self._ranges(table_name, partition_col))
        array_exprs = {
            col: F.from_json(col, table.columns[col]) for col in _array_columns(table)
        }
        df = reader.load()
        return (df if limit is None else df.limit(limit)).withColumns(array_exprs)

    def query(
        self,
        statement: str,
        tables: Mapping[str, Table],
        parameters: Mapping[str, object] | None = None,
    ) -> DataFrame:
        """Run SQL with bound `:name` parameters, pushing down filters and column selection."""
        relations = {alias: self.read(table) for alias, table in tables.items()}
        return run_sql(self.spark, statement, relations, parameters)

    def _rename(self, staging_name: str, target_name: str) -> None:
        """Swap in the staging table in a single transaction, which Spark's API does not support."""
        jvm = self.spark._jvm
        sql = jvm.org.apache.spark.sql
        jdbc = sql.execution.datasources.jdbc
        scala_options = jvm.PythonUtils.toScalaMap(dict(self.options))
        options = jdbc.JdbcOptionsInWrite(self.url, target_name, scala_options)
        connection_factory = sql.jdbc.JdbcDialects.get(
            self.url
        ).createConnectionFactory(options)
        is_derby = self.url.startswith("jdbc:derby:")
        rename_sql = (
            "RENAME TABLE {} TO {}" if is_derby else "ALTER TABLE {} RENAME TO {}"
        )
        with closing(connection_factory.apply(-1)) as connection:
            target_exists = jdbc.JdbcUtils.tableExists(connection, options)
            connection.setAutoCommit(False)
            try:
                if target_exists:
                    connection.createStatement().executeUpdate(
                        f"DROP TABLE {target_name}"
                    )
                connection.createStatement().executeUpdate(
                    rename_sql.format(staging_name, target_name)
                )
                connection.commit()
            finally:
                connection.rollback()

    def _reader(self) -> DataFrameReader:
        options = {"fetchsize": _JDBC_BATCH_SIZE, **self.options}
        return self.spark.read.format("jdbc").options(**options, url=self.url)

    def _ranges(self, table_name: str, partition_col: str) -> dict[str, object]:
        quoted_col = f"{self.identifier_quote}{partition_col}{self.identifier_quote}"
        bounds_query = f"SELECT MIN({quoted_col}) AS lowest, MAX({quoted_col}) AS highest FROM {table_name}"
        lower_bound, upper_bound = (
            self._reader().option("query", bounds_query).load().first()
        )
        if lower_bound is None:
            return {}
        return {
            "partitionColumn": partition_col,
            "lowerBound": lower_bound,
            "upperBound": upper_bound,
            "numPartitions": self.connections,
        }


def _array_columns(table: Table) -> list[str]:
    return [name for name, dtype in table.columns.items() if dtype.startswith("array")]
