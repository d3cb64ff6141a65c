"""Running a foreachBatch stream with idempotent micro-batches."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from frugal.sources.parquet_table import ParquetTable


def file_stream(spark: SparkSession, folder: str, schema, files_per_batch: int = 1) -> DataFrame:
    """A Parquet file stream over ``folder``, ``files_per_batch`` files per micro-batch, oldest first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false").parquet(folder))


def already_done(marker: ParquetTable, epoch_id: int) -> bool:
    """True when ``epoch_id`` was committed before (the table records the last committed epoch)."""
    last = marker.props().get("last_epoch")
    return last is not None and int(last) >= epoch_id


def start(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
          every: str | None = None, name: str | None = None) -> StreamingQuery:
    """Start a foreachBatch stream: continuous with a processing-time trigger (``every='1 minute'``), or,
    with ``every=None``, processing what is available now and then stopping."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def run_to_end(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
               name: str | None = None) -> StreamingQuery:
    """Process everything available now, one micro-batch at a time, then stop."""
    query = start(stream, process, checkpoint, None, name)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
