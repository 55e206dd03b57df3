"""An idempotent, append-only sink for micro-batches."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tapelake.sources import filesystem
from tapelake.sources.csv_files import csv_writer, read_csv
from tapelake.sources.lake import empty_dataframe
from tapelake.sources.tables import to_ddl


@dataclass(frozen=True)
class BatchLog:
    """A Parquet or CSV log partitioned by micro-batch. A retried batch overwrites its partition."""

    spark: SparkSession
    folder: str
    columns: Mapping[str, str]
    as_csv: bool = False

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Overwrite this micro-batch's partition with `df`."""
        df = df.select(*self.columns)
        writer = csv_writer(df) if self.as_csv else df.write.format("parquet")
        writer.mode("overwrite").save(f"{self.folder}/batch_no={batch_no}")

    def read(self) -> DataFrame:
        """Return all logged rows, including the `batch_no` partition column."""
        columns = {**self.columns, "batch_no": "bigint"}
        if not filesystem.exists(self.spark, self.folder):
            return empty_dataframe(self.spark, columns)
        if self.as_csv:
            # CSV reads empty strings as null. Restoring them is safe: logged strings are never null.
            return read_csv(self.spark, self.folder, columns).fillna("")
        return self.spark.read.schema(to_ddl(columns)).parquet(self.folder)
