"""Run a streaming query with a ``foreachBatch`` handler."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from kinledger.sources.storage import intermediate_scope
from kinledger.sources.tables import StreamWriteTracker
from kinledger.sources.warehouse import Warehouse

# Set this to an interval such as "5 minutes" to keep streams running. By default they stop once caught up.
TRIGGER_SETTING = "spark.kinledger.triggerInterval"


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's ``rows``, its batch ID (``number``), and the idempotency key for its writes (``tag``)."""

    rows: DataFrame
    number: int
    tag: str


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: Callable[[MicroBatch], None],
) -> None:
    """Call ``handler`` for each micro-batch, resuming from the warehouse checkpoint for ``name``.

    Spark commits a micro-batch only after ``handler`` returns, and a failed batch is replayed with the same tag.
    Tagged writes are idempotent, so no data is lost or duplicated. For aggregations, ``handler`` receives only
    the updated groups.
    """
    write_tracker = StreamWriteTracker()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with intermediate_scope(), write_tracker.micro_batch():
            handler(MicroBatch(batch_df, batch_id, f"{name}-{batch_id}"))

    interval = warehouse.spark.conf.get(TRIGGER_SETTING, None)
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    query = writer.start(
        checkpointLocation=warehouse.folder(f"checkpoints.{name}").path
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
