"""Helpers for running streaming queries that write to versioned tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from twinledger.settings import Settings
from twinledger.sources.bank import Bank
from twinledger.sources.schemas import Schema
from twinledger.sources.scratch import Scratch, resolve_output_folder
from twinledger.sources.versioned import VersionedTable


class StreamingJob:
    """Manages the sources, output folder and checkpoint of a named streaming query over a bank's data."""

    def __init__(
        self,
        name: str,
        spark: SparkSession,
        location: str,
        settings: Settings,
        output: str | None,
    ):
        self.bank = Bank(spark, location, settings.layout)
        self.folder = resolve_output_folder(spark, output, name)
        self._spark = spark
        self._name = name
        self._policy = settings.feeds
        self._tables: list[VersionedTable] = []

    def feed(self, books: Sequence[str]) -> DataFrame:
        return self.bank.feed(books, self._policy.max_batch_bytes)

    def table(
        self, name: str, schema: Schema, partition_by: str, **key_options: Sequence[str]
    ) -> VersionedTable:
        """Return a table in the output folder and register it for compaction between batches as needed."""
        self._tables.append(
            VersionedTable(
                self._spark,
                f"{self.folder}/{name}",
                schema,
                partition_by,
                **key_options,
            )
        )
        return self._tables[-1]

    def run(
        self,
        stream_df: DataFrame,
        batch_handler: Callable[[DataFrame, int, Scratch], None],
        output_mode: str = "append",
    ) -> None:
        """Call `batch_handler` with each micro-batch, its ID and scratch space until the query terminates.

        After a restart, an unfinished batch is replayed with the same ID, so the handler must be idempotent.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.bank.check_feeds()
            with Scratch(self._spark) as scratch:
                batch_handler(batch_df, batch_id, scratch)
            for table in self._tables:
                table.compact(self._policy.max_folders)

        trigger = (
            {"processingTime": self._policy.interval}
            if self._policy.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        writer.start(
            checkpointLocation=f"{self.folder}/_checkpoints/{self._name}"
        ).awaitTermination()


def is_batch_applied(table: VersionedTable, batch_id: int) -> bool:
    """Return whether the batch is already committed to a table that records `batch_id` in its commit metadata."""
    last_batch_id = table.stamp.get("batch_id", -1)
    if last_batch_id > batch_id:
        raise RuntimeError(
            f"batch {batch_id} came after batch {last_batch_id}: the checkpoint does not belong to this output"
        )
    return last_batch_id == batch_id
