"""Shared Structured Streaming setup: file source, trigger, state store and checkpoint location."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfrank.config import session_default
from shelfrank.schemas import Schema, to_ddl
from shelfrank.sources.files import is_file
from shelfrank.sources.scratch import materialize, temporary_checkpoints

STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Stream:
    """A streaming job that reads Parquet files from ``source`` and writes to the directory ``target``.

    ``every`` is the trigger interval, e.g. ``"1 minute"``; if unset, the job processes the available input
    and stops. The checkpoint is stored inside ``target`` so that it always stays with the output.
    """

    spark: SparkSession
    source: str
    target: str
    every: str | None = None
    files_per_batch: int | None = None

    def read(self, schema: Schema) -> DataFrame:
        """Return a streaming DataFrame over the source, which may be a directory or a single file."""
        reader = self.spark.readStream.schema(to_ddl(schema))
        if self.files_per_batch is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if not is_file(self.spark, self.source):
            return reader.parquet(self.source).select(*schema)
        # Spark streams a single file only if the path is a glob, and "{name}" matches exactly that name.
        parent, separator, name = self.source.rpartition("/")
        return reader.parquet(f"{parent}{separator}{{{name}}}").select(*schema)

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query with the configured trigger and checkpoint location.

        These jobs accept arbitrarily late data, so no watermark bounds their state. State is therefore
        kept in RocksDB rather than on the heap, unless the session configures a state store provider.
        """
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", f"{self.target}/_progress"
        )
        with session_default(self.spark, STATE_STORE_PROVIDER_KEY, ROCKSDB_PROVIDER):
            return writer.start()

    def for_each_batch(
        self, df: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes new and updated rows to ``handler``. A batch id may be replayed."""

        @temporary_checkpoints()
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Stateful operators must run exactly once per batch, however often the handler reads it.
            handler(materialize(batch_df), batch_id)

        return self.start(
            df.writeStream.outputMode("update").foreachBatch(process_batch)
        )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Use with ``for_each_batch``.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task; an aggregate combines them
    map-side first. ``current_timestamp`` is the same for all rows of a batch, including on replay.
    """
    is_new = F.min("arrived_at") == F.max("arrived_at")
    grouped = df.withColumn("arrived_at", current_timestamp()).groupBy(*df.columns)
    return grouped.agg(is_new.alias("is_new")).filter("is_new").drop("is_new")
