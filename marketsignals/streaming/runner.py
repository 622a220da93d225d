"""Helpers for streaming from landing directories and writing streams with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from marketsignals.sources.keyed_table import KeyedTable
from marketsignals.sources.scratch import scratch_scope
from marketsignals.sources.tables import SCHEMAS

# Keyword arguments for DataStreamWriter.trigger, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, Any]
AVAILABLE_NOW: Trigger = {"availableNow": True}

FILES_PER_BATCH = 1_000


@dataclass(frozen=True)
class RunningJob:
    """A job's streaming queries, with a ``read`` callable that returns the current state of its output table."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the output table. If one fails, the others are stopped."""
        try:
            active_queries = list(self.queries)
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def read_landing_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream, using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path, recursiveFileLookup=True)


def _build_stream_writer(
    stream: DataFrame, checkpoint_path: str, trigger: Trigger
) -> DataStreamWriter:
    return stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def start_appending(
    stream: DataFrame, output: str, table_name: str, trigger: Trigger
) -> StreamingQuery:
    """Append the stream to the Parquet table ``<output>/<table_name>`` using Spark's exactly-once file sink."""
    return _build_stream_writer(
        stream, f"{output}/_checkpoints/{table_name}", trigger
    ).start(f"{output}/{table_name}", format="parquet")


def read_appended(stream: DataFrame, output: str, table_name: str) -> DataFrame:
    """Read the rows that ``start_appending`` has committed so far."""
    return stream.sparkSession.read.schema(stream.schema).parquet(
        f"{output}/{table_name}"
    )


def start_foreach_batch(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, int], None],
    trigger: Trigger,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` with each micro-batch and its ID. The last batch may be replayed after a restart."""

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    return (
        _build_stream_writer(stream, f"{output}/_checkpoints/batches", trigger)
        .outputMode(mode)
        .foreachBatch(run_batch)
        .start()
    )


def start_upserts(
    stream: DataFrame,
    output: str,
    table: KeyedTable,
    trigger: Trigger,
    transform: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Apply ``transform`` to each micro-batch and upsert the result into ``table``, committed under the batch ID."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            # Spark replays any batch missing from its commit log, and saves state only if the batch is fully consumed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(batch_id, transform(batch_df))

    return start_foreach_batch(stream, output, upsert_batch, trigger, mode="update")
