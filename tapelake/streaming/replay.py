"""Replay a recorded feed through a streaming job to backfill data or reproduce a run."""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame

from tapelake.session import task_count
from tapelake.sources import filesystem
from tapelake.sources.landing import BATCH_BYTES
from tapelake.streaming.jobs import StreamJob

_ROWS_PER_FILE = 100_000
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*c(\d+)\.")


def replay(
    recorded_df: DataFrame,
    job: StreamJob,
    batches: int = 3,
    order: Column | str = "seq",
    batch_bytes: int = BATCH_BYTES,
) -> None:
    """Replay all rows sorted by `order`, signal the end of the feed and shut the job down.

    The rows are split into roughly `batches` equal batches, or more if needed to keep each batch's
    files within `batch_bytes`. Each batch is moved into the job's inbox while the stream is stopped,
    so the job resumes from its checkpoint every time. A job name is tied to a single recording:
    replaying under the same name processes only the remaining data.
    """
    spark = recorded_df.sparkSession
    staging_dir = f"{job.folder}/waiting"
    inbox_dir = f"{job.folder}/inbox"
    if not filesystem.exists(spark, inbox_dir):
        (
            job.with_end_of_feed(recorded_df)
            .repartitionByRange(batches * task_count(spark), order)
            .sortWithinPartitions(order)
            .write.option("maxRecordsPerFile", _ROWS_PER_FILE)
            .parquet(staging_dir, mode="overwrite")
        )
        filesystem.create_marker(spark, inbox_dir)

    def drain_inbox() -> None:
        job.start(
            spark.readStream.schema(recorded_df.schema).parquet(inbox_dir)
        ).awaitTermination()

    delivered = filesystem.data_files(spark, inbox_dir)
    pending = filesystem.data_files(spark, staging_dir)
    if delivered:
        drain_inbox()
    for batch in _batch_files(
        pending, -(-(len(delivered) + len(pending)) // batches), batch_bytes
    ):
        for name in batch:
            filesystem.move(spark, f"{staging_dir}/{name}", f"{inbox_dir}/{name}")
        drain_inbox()
    job.shutdown()


def _batch_files(
    file_sizes: dict[str, int], max_files: int, max_bytes: int
) -> Iterator[list[str]]:
    """Yield batches of file names in write order. A file over `max_bytes` gets its own batch."""
    batch, total_bytes = [], 0
    for name in sorted(
        file_sizes,
        key=lambda name: [*map(int, _PART_FILE_PATTERN.match(name).groups())],
    ):
        if batch and (
            len(batch) == max_files or total_bytes + file_sizes[name] > max_bytes
        ):
            yield batch
            batch, total_bytes = [], 0
        batch.append(name)
        total_bytes += file_sizes[name]
    if batch:
        yield batch
