"""Run streaming queries that write a feed to a sink in micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from careops.plans.warehouse import Warehouse
from careops.sources.scratch import discarding_steps
from careops.sources.staging import stage
from careops.streaming.sinks import Sink


def start(
    warehouse: Warehouse,
    sink: Sink,
    *,
    interval: str | None = None,
    max_files_per_batch: int | None = None,
) -> StreamingQuery:
    """Start the streaming query for a sink, resuming from its last checkpoint.

    Args:
        warehouse: The warehouse that provides the raw feeds and stores the checkpoint alongside its tables.
        sink: The sink that processes each micro-batch.
        interval: The trigger interval, such as ``5 minutes``. If omitted, the query processes all currently available
            files and then stops.
        max_files_per_batch: The maximum number of files per micro-batch. Defaults to the warehouse setting.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with discarding_steps(warehouse.spark):
            sink.absorb(batch_df)

    files_per_batch = max_files_per_batch or warehouse.settings.files_per_batch
    staged_df = stage(sink.feed, warehouse.feeds.stream(sink.feed, files_per_batch))
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        staged_df.writeStream.foreachBatch(process_batch)
        .option(
            "checkpointLocation",
            warehouse.folder.path(f"_checkpoints/{sink.output.name}"),
        )
        .trigger(**trigger)
        .start()
    )


def process_available_files(
    warehouse: Warehouse, sink: Sink, *, max_files_per_batch: int | None = None
) -> DataFrame:
    """Process all available files and return the sink's output table."""
    start(warehouse, sink, max_files_per_batch=max_files_per_batch).awaitTermination()
    if not sink.output.exists():
        # No files have arrived yet. Process an empty batch to create the tables for downstream readers.
        sink.absorb(stage(sink.feed, warehouse.raw(sink.feed).filter("false")))
    return sink.output.read()
