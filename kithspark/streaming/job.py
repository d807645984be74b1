"""Base class for streaming jobs.

No job sets a watermark: late rows are never dropped, and the final tables are the same for any
ordering and batching of the input. Spark retries an interrupted micro-batch with the same batch
id; every table write is labelled with that id, which gives exactly-once writes.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kithspark.plans.scratch import scratch_scope
from kithspark.sinks.table import Table


class StreamJob(ABC):
    """Incrementally maintain a ``result`` table, stored in one folder with the checkpoint and state.

    Subclasses define the ``source`` table to consume, and the result's ``schema`` and ``key``.
    """

    source: str
    schema: str
    key: tuple[str, ...] = ()
    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.result = self.table("result", self.schema, *self.key)

    def table(self, name: str, schema: str, *key: str) -> Table:
        """Return a table stored in the job's folder."""
        return Table(self.spark, f"{self.folder}/{name}", schema, key)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply any streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Update the tables from one micro-batch, passing ``label`` to every write."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or, if omitted, until available input is processed."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                self.apply(batch, f"batch{batch_id}")

        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .foreachBatch(process_batch)
        )
        triggered_writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process the input that has arrived since the last run and return the result table."""
        self.start(stream).awaitTermination()
        return self.result.read()
