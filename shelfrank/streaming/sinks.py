"""Streaming Parquet sinks that write one ``batch=<id>`` partition per micro-batch.

Each partition is written atomically, and a batch replayed after a restart is skipped if its partition
already exists. Together, these give exactly-once writes.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from shelfrank.schemas import Schema, to_ddl
from shelfrank.sources.files import exists, list_partition_numbers, write_new_table
from shelfrank.sources.tables import read_table
from shelfrank.sources.user_buckets import user_bucket


@dataclass(frozen=True)
class AppendTable:
    """A sink that appends the rows of each batch."""

    path: str
    schema: Schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        batch_path = f"{self.path}/batch={batch_id}"
        if not exists(df.sparkSession, batch_path):
            self._store(df.select(*self.schema), batch_path)

    def read(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.path, self.schema)

    def _store(self, df: DataFrame, batch_path: str) -> None:
        write_new_table(df, batch_path)


@dataclass(frozen=True)
class UpsertTable(AppendTable):
    """A merge-on-read sink that upserts the rows of each batch by ``keys``.

    A batch writes only its changes, and readers take the latest row for each key. Every ``compact_every``-th
    batch writes a full snapshot, so readers merge at most that many batches. If ``n_buckets`` is set, rows are
    partitioned by user bucket, so readers can prune to the buckets they need.
    """

    keys: list[str]
    compact_every: int = 32
    n_buckets: int | None = None

    def write(self, df: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and batch_id % self.compact_every == 0:
            unchanged_df = self.read(df.sparkSession).join(df, self.keys, "left_anti")
            df = unchanged_df.unionByName(df.select(*self.schema))
        super().write(df, batch_id)

    def read(
        self, spark: SparkSession, buckets: Collection[int] | None = None
    ) -> DataFrame:
        batch_ids = list_partition_numbers(spark, self.path, "batch")
        if not batch_ids:
            columns = (
                lit(None).cast(sql_type).alias(name)
                for name, sql_type in self.schema.items()
            )
            return spark.range(0).select(*columns)
        last_snapshot_id = batch_ids[-1] - batch_ids[-1] % self.compact_every
        batch_paths = [
            f"{self.path}/batch={batch_id}"
            for batch_id in batch_ids
            if batch_id >= last_snapshot_id
        ]
        read_schema = to_ddl(self.schema | {"batch": "BIGINT", "bucket_no": "INT"})
        df = (
            spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*batch_paths)
        )
        if buckets is not None:
            df = df.filter(col("bucket_no").isin(*buckets))
        if len(batch_paths) == 1:
            return df.select(*self.schema)
        latest_row = max_by(struct(*self.schema), "batch").alias("newest")
        return df.groupBy(*self.keys).agg(latest_row).select("newest.*")

    def _store(self, df: DataFrame, batch_path: str) -> None:
        if self.n_buckets is None:
            write_new_table(df, batch_path)
        else:
            bucketed_df = df.select("*", user_bucket(self.n_buckets)).hint(
                "rebalance", "bucket_no"
            )
            write_new_table(bucketed_df, batch_path, "bucket_no")
