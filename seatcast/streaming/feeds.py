"""Read a landing directory as a stream and write streams to tables with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from seatcast.sources import files
from seatcast.sources.schemas import TABLES
from seatcast.sources.stored_table import StoredTable


def read_feed(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the table's declared schema."""
    if any(name.endswith(".parquet") for name in files.list_names(spark, folder)):
        TABLES[table].conform(spark.read.parquet(folder))
    reader = spark.readStream.schema(TABLES[table].ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


@dataclass(frozen=True)
class LiveTable:
    """A running streaming query and a ``read`` function for its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def when_done(self) -> DataFrame:
        """Wait for the query to terminate, then read the table."""
        self.query.awaitTermination()
        return self.read()


def _build_stream_writer(
    stream: DataFrame, folder: str, interval: str | None
) -> DataStreamWriter:
    """Build a checkpointed writer that triggers every ``interval``.

    Without an interval, it processes all available files and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option(
        "checkpointLocation", f"{folder}/progress"
    ).trigger(**trigger)


def merge_stream(
    stream: DataFrame,
    compute_changes: Callable[[DataFrame, str], DataFrame],
    table: StoredTable,
    interval: str | None = None,
) -> LiveTable:
    """Merge ``compute_changes(batch, load_id)`` into ``table``, resuming from the last checkpoint.

    A micro-batch that is replayed after a restart has the same rows and the same load ID.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        load_id = f"batch-{batch_id}"
        if load_id in table.applied():
            # Already applied before a restart, but the batch must run to advance the stream's state.
            batch.write.format("noop").mode("append").save()
        else:
            table.apply(load_id, compute_changes(batch, load_id))

    writer = _build_stream_writer(stream, table.folder, interval).outputMode("update")
    return LiveTable(writer.foreachBatch(merge_batch).start(), table.read)


def append_stream(
    stream: DataFrame, folder: str, interval: str | None = None
) -> LiveTable:
    """Append each micro-batch to a Parquet table. The file sink's log prevents duplicate batches."""
    path = f"{folder}/rows"
    query = _build_stream_writer(stream, folder, interval).format("parquet").start(path)
    return LiveTable(
        query, lambda: stream.sparkSession.read.schema(stream.schema).parquet(path)
    )
