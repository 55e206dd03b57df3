"""Base classes that manage a streaming job's lake directory, checkpoint and trigger."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapelake.sources.lake import Lake

_POLL_SECONDS = 0.1


class StreamJob(ABC):
    """A stream that writes to a lake. Restarting it with the same name resumes from its checkpoint."""

    input_name = "trade_messages"

    def __init__(self, lake: Lake, name: str) -> None:
        self.lake = lake
        self.name = name
        self.folder = f"{lake.root}/streams/{name}"
        self.checkpoint = f"{self.folder}/checkpoint"
        self._stop_requested = False

    def start(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process the available data and stop, or trigger at the `every` interval, e.g. `1 minute`.

        The trigger interval also determines how long results are buffered before being written.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(source).option("checkpointLocation", self.checkpoint)
        return writer.trigger(**trigger).start()

    def run(self, source: DataFrame, every: str | None = None) -> None:
        """Start the job, block until it terminates or a stop is requested, then shut it down."""
        query = self.start(source, every)
        while not query.awaitTermination(_POLL_SECONDS):
            if self._stop_requested and not query.status["isTriggerActive"]:
                query.stop()
        self.shutdown()

    def request_stop(self) -> None:
        """Ask `run` to stop gracefully between batches. Safe to call from any thread or signal handler."""
        self._stop_requested = True

    @abstractmethod
    def writer(self, source: DataFrame) -> DataStreamWriter:
        """Apply the stream's transformations and configure its sink."""

    def with_end_of_feed(self, recorded_df: DataFrame) -> DataFrame:
        """Return the recorded feed with any end-of-feed sentinel that the job needs."""
        return recorded_df

    def shutdown(self) -> None:
        """Flush any pending output after the job has stopped. No-op by default."""


class MicroBatchJob(StreamJob):
    """A stream that processes each micro-batch as a batch job using `foreachBatch`.

    Spark retries the last batch after a failure, so `process` must be idempotent.
    """

    def writer(self, source: DataFrame) -> DataStreamWriter:
        return source.writeStream.foreachBatch(self._process_now)

    def _process_now(self, batch_df: DataFrame, batch_no: int) -> None:
        self.lake = self.lake.new_run(self.lake.batch_id)
        self.process(batch_df, batch_no)

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_no: int) -> None:
        """Process one micro-batch."""
