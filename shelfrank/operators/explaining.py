"""Explain each recommendation with a "because you rated" book.

Ratings and recommendations are collected per user as lists of book labels, then cogrouped with the book vectors in
user blocks. Each vector is sent to a block once, however many of its users rated or were recommended that book.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfrank.config import Limits
from shelfrank.frames import get_num_cores, repartition_round_robin
from shelfrank.functions.draws import bucket
from shelfrank.functions.ratings import is_liked
from shelfrank.kernels.arrays import to_matrix
from shelfrank.kernels.contributions import (
    compute_gramian_update,
    find_top_contributions,
)
from shelfrank.model import Model, ALSParams
from shelfrank.operators.gramians import gramians
from shelfrank.operators.rating_blocks import BYTES_PER_RATING
from shelfrank.operators.skew import SALT_COLUMN, HotKeys, Lookups
from shelfrank.sources.scratch import materialize

BOOKS_PER_CHUNK = 10_000  # each chunk is stored as one row
CHUNK_BATCH_SIZE = 1024
RECOMMENDATION_KEY = ["user_id", "list_pos"]
EXPLANATION_SCHEMA = (
    "user_id BIGINT, list_pos INT, because_book_id BIGINT, because_label BIGINT, "
    "contribution DOUBLE, total_contribution DOUBLE"
)


def explain(
    model: Model, recs: DataFrame, triples: DataFrame, params: ALSParams = ALSParams()
) -> DataFrame:
    """Find the liked book that contributes most to the score of each ``(user_id, list_pos, book_id)`` in ``recs``.

    Adds ``because_book_id``, its ``contribution``, and the ``total_contribution`` of all liked books, which equals
    the score under a user vector refitted on ``triples``. All three are null for a user who liked no known
    book. Very long rating histories are split into chunks that share the sum of their Gramian updates.
    """
    recs = materialize(recs.select(*RECOMMENDATION_KEY, "book_id"))
    books = Lookups.measure({"book_id": materialize(model.known_labels().book)})
    (gramian,) = gramians(model.factors.book, [params.rank])
    reg = params.reg
    map_with_vectors = partial(_map_with_vectors, model.vectors("book"), params.rank)

    def explain_chunk(chunk: dict, vectors: dict) -> dict:
        rated = chunk["rated"].values
        shared_update = chunk["shared"].as_py()
        update = (
            compute_gramian_update(rated, vectors["rated"], reg)
            if shared_update is None
            else np.frombuffer(shared_update)
        )
        contributions = find_top_contributions(
            rated,
            vectors["rated"],
            vectors["offered"],
            gramian + update.reshape(gramian.shape),
        )
        positions = chunk["offered"].values.field("list_pos").to_numpy()
        return {
            "user_id": np.full(len(positions), chunk["user_id"].as_py()),
            "list_pos": positions,
            **contributions,
        }

    user_recs = (
        books.join(recs)
        .groupBy("user_id")
        .agg(_collect_sorted_structs("list_pos", "book_label").alias("offered"))
    )
    chunks = _chunk_user_ratings(
        triples, user_recs, books, params, map_with_vectors
    ).where(array_max("rated.n_liked") > 0)
    chunk_explanations = map_with_vectors(
        chunks, ["rated", "offered"], explain_chunk, EXPLANATION_SCHEMA
    )
    explanations = chunk_explanations.groupBy(*RECOMMENDATION_KEY).agg(
        min_by("because_book_id", struct(-col("contribution"), "because_label")).alias(
            "because_book_id"
        ),
        F.max("contribution").alias("contribution"),
        F.sum("total_contribution").alias("total_contribution"),
    )
    return recs.join(explanations, RECOMMENDATION_KEY, "left")


def _chunk_user_ratings(
    triples: DataFrame,
    users: DataFrame,
    books: Lookups,
    params: ALSParams,
    map_with_vectors: Callable,
) -> DataFrame:
    """Collect each user's ``rated`` books into bounded chunks, joined to that user's row in ``users``.

    For a user with several chunks, ``shared`` holds the Gramian update summed over all of them.
    """
    reg = params.reg
    weight = F.abs(col("rating") * float(params.alpha))

    def compute_chunk_update(chunk: dict, vectors: dict) -> dict:
        update = compute_gramian_update(chunk["rated"].values, vectors["rated"], reg)
        return {
            "user_id": [chunk["user_id"].as_py()],
            "shared": np.array([update.tobytes()], object),
        }

    def sum_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total += sum(map(np.frombuffer, batch["shared"].to_pylist()))
        yield pa.record_batch(
            {"user_id": batch["user_id"][:1], "shared": [total.tobytes()]}
        )

    pairs = triples.groupBy("user_id", "book_id").agg(
        F.sum(weight).alias("weight"),
        F.sum(when(is_liked(), 1 + weight).otherwise(0)).alias("confidence"),
        count_if(is_liked()).alias("n_liked"),
    )
    pairs = materialize(pairs)
    hot_keys = HotKeys.find(
        pairs,
        ["user_id"],
        min(BOOKS_PER_CHUNK, Limits.of(pairs.sparkSession).hot_key_rows),
    )

    def collect_chunks(df: DataFrame) -> DataFrame:
        rated = _collect_sorted_structs(
            "book_label", "book_id", "weight", "confidence", "n_liked"
        ).alias("rated")
        salted = hot_keys.salt(books.join(df), xxhash64("book_id")).withColumnRenamed(
            SALT_COLUMN, "piece"
        )
        return salted.groupBy("user_id", "piece").agg(rated)

    if not hot_keys:
        return (
            collect_chunks(pairs)
            .join(users, "user_id")
            .withColumn("shared", lit(None).cast("binary"))
        )
    chunk_updates = map_with_vectors(
        collect_chunks(hot_keys.separate(pairs)[0]),
        ["rated"],
        compute_chunk_update,
        "user_id BIGINT, shared BINARY",
    )
    user_updates = chunk_updates.groupBy("user_id").applyInArrow(
        sum_updates, chunk_updates.schema
    )
    return hot_keys.join(
        collect_chunks(pairs), users.join(user_updates, "user_id", "left")
    )


def _map_with_vectors(
    books: DataFrame,
    rank: int,
    pieces: DataFrame,
    lists: list[str],
    work: Callable[[dict, dict], dict],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to each chunk in ``pieces``, passing the book vectors for each array column in ``lists``."""
    pieces, labels = materialize(pieces), concat(
        *(f"{name}.book_label" for name in lists)
    )
    ((n_labels,),) = pieces.agg(F.sum(size(labels))).collect()
    vector_bytes = rank * (4 if dict(books.dtypes)["features"] == "array<float>" else 8)
    min_blocks = (
        (n_labels or 1)
        * (vector_bytes + BYTES_PER_RATING)
        / Limits.of(books.sparkSession).block_bytes
    )
    n_blocks = get_num_cores(books) * ceil(min_blocks / get_num_cores(books))
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_block(chunk_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        order = np.argsort(vector_table["book_label"].to_numpy())
        sorted_labels = vector_table["book_label"].to_numpy()[order]
        features = to_matrix(vector_table["features"])

        def lookup_vectors(book_list: pa.ListScalar) -> np.ndarray:
            indices = np.searchsorted(
                sorted_labels, book_list.values.field("book_label").to_numpy()
            )
            return features[order[indices]].astype("float64")

        results = [arrow_schema.empty_table()]
        for batch in filter(len, chunk_table.to_batches(CHUNK_BATCH_SIZE)):
            chunks = (
                dict(zip(batch.column_names, values)) for values in zip(*batch.columns)
            )
            outputs = [
                work(chunk, {name: lookup_vectors(chunk[name]) for name in lists})
                for chunk in chunks
            ]
            columns = {
                name: np.concatenate([output[name] for output in outputs])
                for name in arrow_schema.names
            }
            results.append(pa.table(columns).cast(arrow_schema))
        return pa.concat_tables(results)

    pieces = pieces.withColumn("block", bucket(struct("user_id", "piece"), n_blocks))
    blocks_by_book = pieces.select(
        "block", explode(labels).alias("book_label")
    ).groupBy("book_label")
    block_vectors = books.join(
        blocks_by_book.agg(collect_set("block").alias("blocks")), "book_label"
    )
    block_vectors = block_vectors.select(
        explode("blocks").alias("block"), "book_label", "features"
    )
    left, right = (
        repartition_round_robin(df, "block", n_blocks).groupBy("block")
        for df in (pieces, block_vectors)
    )
    return left.cogroup(right).applyInArrow(process_block, schema)


def _collect_sorted_structs(*columns: str) -> Column:
    return sort_array(collect_list(struct(*columns)))
