"""Store a corpus as a single token ID stream, in grammar-compressed shards that support random access.

A store is a directory with two Parquet tables. ``shards`` has one row per shard of whole documents: their
``doc_ids`` and ``doc_tokens``, the four serialized ``Grammar`` arrays, and the shard's ``n_tokens`` and
``offset`` within its ``part``. A part is the output of one write task. ``parts`` records each part's offset and
length in the stream, and its ``files``.
"""

import zlib
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_set,
    greatest,
    least,
    lit,
    spark_partition_id,
    xxhash64,
)

from shelfrank.config import session_default
from shelfrank.llm.corpus import (
    ddl_to_arrow_schema,
    to_record_batch,
    slice_batches,
    select_texts,
)
from shelfrank.llm.grammar import Grammar, compress
from shelfrank.llm.tokenizing import ENCODE_BATCH_BYTES, broadcast_encoder
from shelfrank.llm.words import to_list_array, offsets
from shelfrank.sources.files import staged

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
GRAMMAR_COLUMNS = ("alphabet", "rules", "lengths", "sequence")
SHARD_SCHEMA = (
    "part int, offset bigint, n_tokens bigint, doc_ids array<bigint>, doc_tokens array<bigint>, "
    "alphabet binary, rules binary, lengths binary, sequence binary"
)
PART_SCHEMA = "part int, part_start bigint, part_tokens bigint, largest_shard bigint, files array<string>"
# Write one row group per shard so that writers and readers buffer few shards, and readers can seek to any shard.
PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": "65536",
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_tokens(
    documents: DataFrame,
    output_path: str,
    tokenizer_path: str,
    eos_id: int,
    shard_bytes: int = ENCODE_BATCH_BYTES,
) -> None:
    """Tokenize each document in full, append ``eos_id``, and write the tokens ordered by ``doc_id``.

    Each shard holds about ``shard_bytes`` of text, or more if a single document exceeds that size. The write is
    atomic, and ``output_path`` must not exist.

    Null or empty text is stored as just ``eos_id``. No rows are dropped: duplicate IDs are ordered by text hash,
    and null IDs sort last. Other columns are ignored, and empty input produces an empty store.
    """
    spark = documents.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    schema = ddl_to_arrow_schema(SHARD_SCHEMA)

    def compress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for shard in slice_batches(batches, shard_bytes):
            ids, counts = get_encoder().encode(shard["text"])
            ids = np.insert(ids, counts.cumsum(), eos_id)
            location = {
                "part": TaskContext.get().partitionId(),
                "offset": offset,
                "n_tokens": len(ids),
            }
            row = location | {
                "doc_ids": shard["doc_id"].to_pylist(),
                "doc_tokens": (counts + 1).tolist(),
            }
            yield pa.RecordBatch.from_pylist([row | compress(ids).to_bytes()], schema)
            offset += len(ids)

    sort_keys = [asc_nulls_last("doc_id"), "variant"]
    # Use the input partition ID as the last range key so that exact duplicates can be split across partitions.
    texts_df = select_texts(documents).withColumns(
        {"variant": xxhash64("text"), "origin": spark_partition_id()}
    )
    sorted_df = (
        texts_df.repartitionByRange(*sort_keys, "origin")
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    with staged(spark, output_path) as staging_dir, session_default(
        spark, ARROW_BATCH_BYTES_CONF, str(shard_bytes)
    ):
        sorted_df.mapInArrow(compress_shards, SHARD_SCHEMA).write.options(
            **PARQUET_OPTIONS
        ).parquet(f"{staging_dir}/shards")
        _summarize_parts(_read_shards(spark, f"{staging_dir}/shards")).write.parquet(
            f"{staging_dir}/parts"
        )


def read_tokens(spark: SparkSession, store_path: str) -> DataFrame:
    """Return one row per document with its ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``."""
    return _decode_shards(
        spark,
        store_path,
        "ids",
        "array<int>",
        lambda ids, bounds: to_list_array(bounds, ids.view(np.int32)),
    )


def audit_tokens(spark: SparkSession, store_path: str) -> DataFrame:
    """Like ``read_tokens``, but replace ``ids`` with ``ids_crc32``, their CRC-32 as little-endian 32-bit integers."""

    def compute_checksums(ids: np.ndarray, bounds: np.ndarray) -> list[int]:
        return [
            zlib.crc32(ids[start:stop]) for start, stop in pairwise(bounds.tolist())
        ]

    return _decode_shards(spark, store_path, "ids_crc32", "bigint", compute_checksums)


def read_token_range(
    spark: SparkSession, store_path: str, start: int, stop: int
) -> DataFrame:
    """Return the tokens in ``[start, stop)`` as one ``(start, ids)`` row per overlapping shard.

    Only files and row groups near the range are read, and only grammar rules that overlap it are expanded.
    An empty or out-of-bounds range returns no rows.
    """
    ddl = "start bigint, ids array<int>"
    schema = ddl_to_arrow_schema(ddl)

    def extract_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_grammars(batches):
            slice_start = max(start, shard["start"])
            ids = grammar.extract(
                slice_start - shard["start"],
                min(stop - shard["start"], shard["n_tokens"]),
            )
            yield to_record_batch(
                {"start": [slice_start], "ids": [ids.view(np.int32)]}, schema
            )

    overlapping_df = _with_global_offsets(
        _read_shards_for_range(spark, store_path, start, stop), store_path
    ).filter(_overlaps_range("start", "n_tokens", start, stop))
    return overlapping_df.select("start", "n_tokens", *GRAMMAR_COLUMNS).mapInArrow(
        extract_range, ddl
    )


def _read_shards(spark: SparkSession, *paths: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).parquet(*paths)


def _read_parts(spark: SparkSession, store_path: str) -> DataFrame:
    """Read the parts table. It has one row per write task, so it is small enough to collect or broadcast."""
    return spark.read.schema(PART_SCHEMA).parquet(f"{store_path}/parts")


def _summarize_parts(shards: DataFrame) -> DataFrame:
    parts = (
        shards.select("part", "n_tokens", "_metadata.file_name")
        .groupBy("part")
        .agg(
            F.sum("n_tokens").alias("part_tokens"),
            F.max("n_tokens").alias("largest_shard"),
            collect_set("file_name").alias("files"),
        )
    )
    return parts.withColumn(
        "part_start",
        F.sum("part_tokens").over(Window.orderBy("part")) - col("part_tokens"),
    )


def _read_shards_for_range(
    spark: SparkSession, store_path: str, start: int, stop: int
) -> DataFrame:
    """Read the shards that may overlap a range, using file pruning and predicate pushdown on Parquet statistics."""
    parts = sorted(
        _read_parts(spark, store_path)
        .filter(_overlaps_range("part_start", "part_tokens", start, stop))
        .collect()
    )
    if not parts:
        return spark.createDataFrame([], SHARD_SCHEMA)
    first = parts[0]
    last = parts[-1]
    part = col("part")
    offset = col("offset")
    from_start = (part > first.part) | (
        offset > start - first.part_start - first.largest_shard
    )
    before_stop = (part < last.part) | (offset < stop - last.part_start)
    files = (
        f"{store_path}/shards/{name}" for part_row in parts for name in part_row.files
    )
    return _read_shards(spark, *files).filter(from_start & before_stop)


def _overlaps_range(start_col: str, length_col: str, start: int, stop: int) -> Column:
    return greatest(start_col, lit(start)) < least(
        col(start_col) + col(length_col), lit(stop)
    )


def _with_global_offsets(shards: DataFrame, store_path: str) -> DataFrame:
    parts = broadcast(
        _read_parts(shards.sparkSession, store_path).select("part", "part_start")
    )
    return shards.join(parts, "part").withColumn(
        "start", col("part_start") + col("offset")
    )


def _iter_grammars(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row_index in range(len(batch)):
            [shard] = batch.slice(row_index, 1).to_pylist()
            yield shard, Grammar.from_bytes(*(shard[name] for name in GRAMMAR_COLUMNS))


def _decode_shards(
    spark: SparkSession,
    store_path: str,
    output_col: str,
    sql_type: str,
    value_fn: Callable,
) -> DataFrame:
    """Decompress each shard into document rows, computing ``output_col`` as ``value_fn(ids, document_offsets)``."""
    ddl = f"doc_id bigint, start bigint, n_tokens bigint, {output_col} {sql_type}"
    schema = ddl_to_arrow_schema(ddl)

    def decompress_shards(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_grammars(batches):
            bounds = offsets(shard["doc_tokens"])
            doc_columns = {
                "doc_id": shard["doc_ids"],
                "start": shard["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
            }
            yield to_record_batch(
                doc_columns
                | {output_col: value_fn(grammar.extract(0, shard["n_tokens"]), bounds)},
                schema,
            )

    return _with_global_offsets(
        _read_shards(spark, f"{store_path}/shards"), store_path
    ).mapInArrow(decompress_shards, ddl)
