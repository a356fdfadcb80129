"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from coinherit.parallel.scratch import materialize
from coinherit.sources.store import Store, Table


class StoreJob(ABC):
    """A streaming job that commits each micro-batch atomically to the `Store` in `folder`.

    Writes are idempotent: each commit records the batch ID, so batches replayed after a restart are skipped.
    """

    TABLES: dict[str, Table]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def follow(
        self, stream: DataFrame, trigger_interval: str = "1 minute"
    ) -> StreamingQuery:
        """Start and return a query that processes `stream` until it is stopped."""
        return (
            self._checkpointed(stream).trigger(processingTime=trigger_interval).start()
        )

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the results."""
        self._checkpointed(stream).trigger(availableNow=True).start().awaitTermination()
        return self.read()

    def store(self) -> Store:
        return Store(self.spark, self.folder, **self.TABLES)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results committed so far."""

    def _checkpointed(self, stream: DataFrame) -> DataStreamWriter:
        writer = self._prepare(stream).writeStream.foreachBatch(self._commit)
        return writer.option("checkpointLocation", f"{self.folder}/_checkpoint")

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        # Even a replayed batch must be evaluated once so Spark can rebuild its streaming state.
        batch, store = materialize(batch), self.store()
        if not store.has_batch(batch_id):
            with store.change(batch_id):
                self._apply(self._adopt(batch), store)

    def _adopt(self, batch: DataFrame) -> DataFrame:
        """Rebind the batch to the job's session, since a stateful stream's session disables AQE."""
        return self.spark.createDataFrame([], batch.schema).limit(0).union(batch)

    @abstractmethod
    def _prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the stream before its micro-batches are passed to `_apply`."""

    @abstractmethod
    def _apply(self, batch: DataFrame, store: Store) -> None:
        """Write one micro-batch to the store."""
