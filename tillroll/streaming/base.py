"""Base class for streaming jobs, and helpers for reading stored data as a stream."""

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.store import Batch, Table


class StreamJob(ABC):
    """A job that consumes a stream with the schema of the ``source`` input table and updates tables in ``folder``."""

    source = "order_feed"
    output_mode = "append"

    def __init__(self, folder: str):
        self.folder = folder

    def keep_versions(self, count: int) -> None:
        """Limit version retention in each of the job's tables for this run. See :meth:`Table.keep_versions`."""
        for table in vars(self).values():
            if isinstance(table, Table):
                table.keep_versions(count)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan whose output is passed to :meth:`process`."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch: Batch) -> None:
        """Write one micro-batch. Must be idempotent, as the same rows can be replayed after a restart."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its latest batch."""

    def start(self, stream: DataFrame, *, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval like ``"5 minutes"``, or else process available input and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The query ID is stored in the checkpoint, so a new checkpoint restarts batch IDs at 0 as a new writer.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.process(batch_df, Batch(query_id, batch_id))

        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(process_batch)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available input, then return."""
        self.start(stream).awaitTermination()


def read_inbox(
    spark: SparkSession, folder: str, schema: str, *, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that arrive in a folder as a stream."""
    # By default Spark silently skips files over a week older than the newest, which could drop late deliveries.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def replay(
    spark: SparkSession, path: str, schema: str, inbox: str, *, batches: int = 3
) -> DataFrame:
    """Replay a stored Parquet table in about ``batches`` micro-batches to backfill a streaming job.

    A table with enough files is read in place. Otherwise its rows are copied, unchanged, into more files in
    ``inbox``. The copy is made only once, so that a resumed job finds the files recorded in its checkpoint.
    """
    df = spark.read.schema(schema).parquet(path)
    inbox_table = Table(spark, inbox)
    if not inbox_table.exists() and len(df.inputFiles()) < max(batches, 2):
        Table(
            spark,
            inbox,
            write_options={"maxRecordsPerFile": math.ceil(df.count() / batches)},
        ).replace(df)
    if inbox_table.exists():
        (path,), df = inbox_table.folders(), inbox_table.read()
    return read_inbox(
        spark, path, schema, files_per_batch=math.ceil(len(df.inputFiles()) / batches)
    )
