"""Corpus table readers, and helpers for running NumPy kernels over Arrow batches of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.frames import get_num_cores
from shelfrank.sources.files import resolve_hadoop_path

KEY_COLUMNS = ["id", "variant"]
MAX_ID = 2**63 - 1
SLICE_BYTES = 2**19  # arrays derived from this much text fit in the CPU cache
MEMORY_RELEASE_BYTES = 3 * 2**20
TASK_BYTES, ROW_GROUP_BYTES = (
    2**20,
    2**27,
)  # minimum file bytes per task, and typical Parquet row group size


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` table from ``NAME.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``. A single small file is repartitioned, since it may contain only one row group."""
    documents = read(spark, data_dir, "documents")
    file_system, path = resolve_hadoop_path(spark, f"{data_dir}/documents.parquet")
    status = file_system.getFileStatus(path)
    if status.isFile() and 2 * TASK_BYTES <= status.getLen() <= ROW_GROUP_BYTES:
        return documents.repartition(
            min(get_num_cores(documents), status.getLen() // TASK_BYTES)
        )
    return documents


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return documents.select(
        col("doc_id").cast("bigint"), _text_or_empty().alias("text")
    )


def key_columns() -> list[Column]:
    """Return the ``KEY_COLUMNS`` used to join results back to their rows, even with null or duplicate ids.

    ``id`` is the ``doc_id``, or ``MAX_ID`` if null. ``variant`` is a hash that distinguishes texts sharing an id.
    It uses 64 bits because one id may cover a large share of all texts, and 32-bit collisions become likely at
    around 70,000 texts.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(MAX_ID))
    return [doc_id.alias("id"), xxhash64(_text_or_empty()).alias("variant")]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Return the output of ``select_texts`` with the ``KEY_COLUMNS`` added."""
    return select_texts(documents).select("doc_id", *key_columns(), "text")


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with under ``max_bytes`` of text, not counting each slice's last row.

    Unused memory is periodically released to the OS. Otherwise a reused worker would retain the combined peak
    usage of the Arrow and NumPy allocators across all previous jobs.
    """
    for batch in filter(len, batches):
        sizes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64)
        split_points = (
            np.flatnonzero(np.diff((sizes.cumsum() - sizes) // max_bytes)) + 1
        )
        bytes_since_release = 0
        for start, stop in pairwise([0, *split_points, len(batch)]):
            yield batch.slice(start, stop - start)
            bytes_since_release += sizes[start:stop].sum()
            if bytes_since_release >= MEMORY_RELEASE_BYTES or stop == len(batch):
                pa.default_memory_pool().release_unused()
                pa.system_memory_pool().release_unused()
                bytes_since_release = 0


def to_record_batch(columns: dict, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def select_batch_columns(
    batch: pa.RecordBatch, names: Iterable[str], rows: np.ndarray | None = None
) -> dict:
    """Select the named columns from a batch, optionally at the given row indices."""
    return {
        name: batch[name] if rows is None else batch[name].take(rows) for name in names
    }


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    ddl: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to size-bounded slices of rows with non-null ``text``. It must return the ``ddl`` columns."""
    schema = ddl_to_arrow_schema(ddl)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            to_record_batch(kernel(batch), schema)
            for batch in slice_batches(batches, max_bytes)
        )

    return df.mapInArrow(apply_kernel, ddl)


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))
