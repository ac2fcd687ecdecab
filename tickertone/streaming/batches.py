"""Micro-batch stream writers and a quarantine for batches that fail to write."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickertone.functions.sql import with_columns, literal
from tickertone.sources.staging import BatchId
from tickertone.sources.tables import Table, TableSpec

log = logging.getLogger(__name__)

TRIGGER_INTERVAL = "2 seconds"

BatchWriter = Callable[[DataFrame, BatchId], object]


def build_stream_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Build a writer that triggers every ``interval``, or uses ``availableNow`` if it is unset."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if interval:
        return writer.trigger(processingTime=interval)
    return writer.trigger(availableNow=True)


def for_each_batch(
    stream: DataFrame,
    write_batch: BatchWriter,
    checkpoint: str,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` on each micro-batch with a batch ID that is stable across retries.

    The batch ID includes the query ID, which survives restarts but changes with a new checkpoint.
    """

    def write_with_batch_id(batch_df: DataFrame, batch_number: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, BatchId(stream_id or checkpoint, batch_number))

    writer = build_stream_writer(stream, checkpoint, interval).outputMode(output_mode)
    return writer.foreachBatch(write_with_batch_id).start()


def write_noop(batch_df: DataFrame) -> None:
    """Evaluate a batch without output. Stateful queries only commit state for evaluated batches."""
    batch_df.write.format("noop").mode("append").save()


class BatchQuarantine:
    """A dead-letter table that stores failed batches for later replay into the target table."""

    def __init__(self, path: str, target: Table):
        metadata = {"stream_id": "string", "batch_id": "bigint", "error": "string"}
        self._target = target
        self.held = Table(
            target.spark, path, TableSpec({**target.spec.schema, **metadata})
        )

    def guard(self, write_batch: BatchWriter) -> BatchWriter:
        """Wrap the target's writer so that failed batches are quarantined and the stream continues.

        If the quarantine write also fails, the stream stops without losing data.
        """

        def write_or_quarantine(df: DataFrame, batch: BatchId) -> None:
            if self.held.has_batch(batch):
                return
            try:
                write_batch(df, batch)
            except Exception as error:
                self._target.finish_interrupted()
                if self._target.has_batch(batch):
                    raise
                log.warning("Quarantining batch %d: %s", batch.number, error)
                metadata = {
                    "stream_id": literal(batch.writer),
                    "batch_id": str(batch.number),
                }
                self.held.append(
                    with_columns(df, **metadata, error=literal(repr(error))), batch
                )

        return write_or_quarantine

    def replay(self, **overrides: str) -> None:
        """Append batches not yet replayed to the target, applying the column ``overrides``."""
        for stream_id, last_quarantined in self.held.last_batches().items():
            writer_id = f"replay of {stream_id}"
            last_replayed = self._target.last_batches().get(writer_id, -1)
            is_pending = f"batch_id BETWEEN {last_replayed + 1} AND {last_quarantined}"
            df = self.held.read().filter(
                f"stream_id = {literal(stream_id)} AND {is_pending}"
            )
            self._target.append(
                with_columns(df, **overrides), BatchId(writer_id, last_quarantined)
            )
