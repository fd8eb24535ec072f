"""Exact substring deduplication: remove passages that occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic, so the data is sharded by content. A window's
*anchor* is its minimizer, the smallest hash of its shorter word n-grams. Consecutive windows with the same anchor
form a *segment* (the ``pieces`` column). Equal windows have equal anchors, so a segment is sent only to its
anchor's shard, or skipped if no other document has that anchor. Hashes are used only for routing. Matches are
determined by backward search on the words themselves.

Segments with a frequent anchor are salted across several shards. Each of those shards also indexes the earliest
copy of every window that it shares with another shard.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from shelfrank.config import SHUFFLE_CLEANUP_CONF, SEED, Limits, session_default
from shelfrank.llm.corpus import (
    KEY_COLUMNS,
    select_batch_columns,
    select_keyed_texts,
    map_texts,
)
from shelfrank.llm.fm_index import FMIndex
from shelfrank.llm.sharing import filter_shared_key_rows
from shelfrank.llm.words import (
    CASE_SENSITIVE_TABLE,
    WordIndex,
    to_list_array,
    offsets,
    concat_ranges,
)
from shelfrank.operators.skew import HotKeys
from shelfrank.sources.scratch import materialize

MAX_PIECE_WINDOWS = 16  # caps segment length, since repetitive text can keep the same anchor indefinitely
MAX_ROUTES = (
    2**16
)  # per anchor, to bound each window's shard list; past this, each route gets more segments
HOT_ANCHOR_PIECES = (
    5_000  # above this many segments, even counting an anchor is split across tasks
)
HOT_ANCHOR_SAMPLE = 0.01  # fraction of documents sampled to detect hot anchors
PIECES = "id bigint, variant bigint, start int, shard int, text string"
CLEANED = "doc_id bigint, n_words bigint, n_removed bigint, removed array<struct<start: int, end: int>>, text string"


@dataclass(frozen=True)
class PassageConfig:
    """Passage deduplication settings. Only ``min_words`` affects the result; the others tune performance."""

    min_words: int = 13
    anchor_words: int = (
        6  # longer anchors match by chance less often, but produce more segments
    )
    shard_words: int = 500_000
    anchor_pieces: int = (
        1_000  # anchors with more segments than this are salted across several shards
    )

    def __post_init__(self):
        if not 1 <= self.anchor_words <= self.min_words:
            raise ValueError(
                "an anchor needs at least one word, and no more than a passage"
            )


def remove_repeated_passages(
    documents: DataFrame, passages: PassageConfig = PassageConfig()
) -> DataFrame:
    """Return each row's ``doc_id, n_words, n_removed``, the ``removed`` word spans, and the remaining ``text``.

    A word is removed if it is part of ``min_words`` consecutive words that also occur in an input document with a
    smaller id. Spans have a zero-based ``start`` and an exclusive ``end``. Remaining words are joined by spaces.

    A null or empty text has no words, and long texts are searched in full. Rows that share an id are not
    deduplicated against each other, and all are returned. Null ids sort last. Other columns are ignored, and
    empty input yields an empty result.
    """
    rows = select_keyed_texts(documents)
    rows_per_salt = min(
        HOT_ANCHOR_PIECES, Limits.of(documents.sparkSession).hot_key_rows
    )
    hot_keys = HotKeys.find(rows, KEY_COLUMNS, rows_per_salt)
    texts = _deduplicate_hot_rows(rows, hot_keys)
    with session_default(documents.sparkSession, SHUFFLE_CLEANUP_CONF, "true"):
        routes = materialize(_routes(texts, passages, rows_per_salt))
    n_routed_words = routes.agg(F.sum("n_words")).first()[0] or 0
    n_shards = max(1, math.ceil(n_routed_words / passages.shard_words))

    # Unless there are hot keys, all three joins reuse the same shuffle of the texts.
    segments = map_texts(
        texts.join(routes, KEY_COLUMNS), partial(_extract_segments, n_shards), PIECES
    )
    salted_routes = routes.withColumn(
        "pieces", F.filter("pieces", lambda segment: segment["is_dealt"])
    ).filter("size(pieces) > 0")
    windows = map_texts(
        texts.join(salted_routes, KEY_COLUMNS),
        partial(_extract_windows, n_shards, passages.min_words),
        "id bigint, shard int, text string",
    )
    window_shards = windows.groupBy("text").agg(
        F.min("id").alias("id"), collect_set("shard").alias("shards")
    )
    earliest_copies = window_shards.filter("size(shards) > 1").select(
        "id", explode("shards").alias("shard"), "text"
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        return _search_shard(shard, passages.min_words)

    shards = segments.unionByName(earliest_copies, allowMissingColumns=True).groupBy(
        "shard"
    )
    matches = shards.applyInArrow(
        search_shard, "id bigint, variant bigint, start int, end int"
    )
    matches_by_text = matches.groupBy(*KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("matches")
    )
    return map_texts(
        hot_keys.join(rows, matches_by_text, "left"), _remove_spans, CLEANED
    )


def _deduplicate_hot_rows(rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Deduplicate only the rows with hot keys. Identical rows would all send their segments to the same shards."""
    if not hot_keys:
        return rows
    hot_rows, other_rows = hot_keys.separate(rows)
    return other_rows.unionByName(hot_rows.dropDuplicates(KEY_COLUMNS))


def _routes(texts: DataFrame, passages: PassageConfig, rows_per_salt: int) -> DataFrame:
    """Return each text's segments (``pieces``) whose anchor occurs in another document, with their shard ``route``."""
    schema = "id bigint, variant bigint, start int, length int, anchor bigint"
    find_segments = partial(_find_candidate_segments, passages)
    sampled_segments = map_texts(
        texts.sample(HOT_ANCHOR_SAMPLE, SEED), find_segments, schema
    )
    hot_anchors = HotKeys.find(
        sampled_segments, ["anchor"], math.ceil(HOT_ANCHOR_SAMPLE * rows_per_salt)
    )
    shared_segments = filter_shared_key_rows(
        map_texts(texts, find_segments, schema), "anchor", "id", hot_anchors
    )
    n_routes = least(ceil(col("holders") / passages.anchor_pieces), lit(MAX_ROUTES))
    route = F.hash("anchor", pmod(xxhash64(*KEY_COLUMNS, "start"), n_routes))
    is_salted = col("is_hot") | (n_routes > 1)
    segment = struct(
        "start", "length", route.alias("route"), is_salted.alias("is_dealt")
    )
    return shared_segments.groupBy(*KEY_COLUMNS).agg(
        collect_set(segment).alias("pieces"), F.sum("length").alias("n_words")
    )


def _find_candidate_segments(passages: PassageConfig, batch: pa.RecordBatch) -> dict:
    words = WordIndex(batch["text"], CASE_SENSITIVE_TABLE)
    hashes = words.sequence_hashes(passages.anchor_words).view(np.int64)
    min_hashes = hashes.copy()
    for offset in range(1, passages.min_words - passages.anchor_words + 1):
        np.minimum(min_hashes[:-offset], hashes[offset:], out=min_hashes[:-offset])
    row_indices, window_starts = words.windows(passages.min_words)
    anchors = min_hashes[window_starts]
    is_run_start = np.ones(len(anchors), bool)
    is_run_start[1:] = (anchors[1:] != anchors[:-1]) | (
        row_indices[1:] != row_indices[:-1]
    )
    window_indices = np.arange(len(anchors))
    segment_starts = np.flatnonzero(
        (window_indices - np.maximum.accumulate(window_indices * is_run_start))
        % MAX_PIECE_WINDOWS
        == 0
    )
    return select_batch_columns(batch, KEY_COLUMNS, row_indices[segment_starts]) | {
        "start": window_starts[segment_starts]
        - words.bounds[row_indices[segment_starts]],
        "length": np.diff(segment_starts, append=len(anchors)) + passages.min_words - 1,
        "anchor": anchors[segment_starts],
    }


def _flatten_struct_lists(lists: pa.ListArray, *fields: str) -> list[np.ndarray]:
    """Flatten lists of structs into an array of parent list indices, followed by one array per requested field."""
    structs = lists.flatten()
    parent_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return [parent_indices, *(structs.field(name).to_numpy() for name in fields)]


def _extract_segments(n_shards: int, batch: pa.RecordBatch) -> dict:
    words = WordIndex(batch["text"], CASE_SENSITIVE_TABLE)
    row_indices, starts, lengths, routes = _flatten_struct_lists(
        batch["pieces"], "start", "length", "route"
    )
    phrases = words.phrases(words.bounds[row_indices] + starts, lengths)
    return select_batch_columns(batch, KEY_COLUMNS, row_indices) | {
        "start": starts,
        "shard": routes % n_shards,
        "text": phrases,
    }


def _extract_windows(n_shards: int, width: int, batch: pa.RecordBatch) -> dict:
    """Expand segments into windows, keeping the smallest id for each shard and window."""
    words = WordIndex(batch["text"], CASE_SENSITIVE_TABLE)
    row_indices, starts, lengths, routes = _flatten_struct_lists(
        batch["pieces"], "start", "length", "route"
    )
    window_counts = lengths - width + 1
    window_starts = concat_ranges(words.bounds[row_indices] + starts, window_counts)
    windows = select_batch_columns(
        batch, ["id"], np.repeat(row_indices, window_counts)
    ) | {
        "shard": np.repeat(routes % n_shards, window_counts),
        "text": words.phrases(window_starts, np.full(len(window_starts), width)),
    }
    min_ids = (
        pa.table(windows)
        .group_by(["shard", "text"], use_threads=False)
        .aggregate([("id", "min")])
    )
    return {
        name.removesuffix("_min"): min_ids[name].combine_chunks()
        for name in min_ids.column_names
    }


def _search_shard(shard: pa.Table, min_words: int) -> pa.Table:
    """Index a shard's distinct texts by their smallest id, then query the index with the rows that have a ``start``."""
    encoded_texts = shard["text"].combine_chunks().dictionary_encode()
    phrases = pc.split_pattern(encoded_texts.dictionary, " ")
    phrase_indices = encoded_texts.indices.to_numpy()
    vocabulary = phrases.flatten().dictionary_encode()
    symbols = vocabulary.indices.to_numpy() + 1
    bounds = phrases.offsets.to_numpy()
    ids, id_ranks = np.unique(shard["id"].to_numpy(), return_inverse=True)
    min_id_ranks = np.full(len(phrases), len(ids))
    np.minimum.at(min_id_ranks, phrase_indices, id_ranks)
    index = FMIndex(
        symbols, np.diff(bounds), min_id_ranks, len(vocabulary.dictionary), len(ids)
    )

    query_rows = np.flatnonzero(shard["start"].is_valid().to_numpy())
    starts = bounds[phrase_indices[query_rows]]
    ends = bounds[phrase_indices[query_rows] + 1]
    query_indices, match_starts, match_ends = index.long_matches(
        symbols, starts, ends, id_ranks[query_rows].astype(np.int32), min_words
    ).T
    matched = shard.select([*KEY_COLUMNS, "start"]).take(query_rows[query_indices])
    shift = matched["start"].to_numpy() - starts[query_indices]
    spans = {
        "start": (match_starts + shift).astype(np.int32),
        "end": (match_ends + shift).astype(np.int32),
    }
    return pa.table(select_batch_columns(matched, KEY_COLUMNS) | spans)


def _remove_spans(batch: pa.RecordBatch) -> dict:
    words = WordIndex(batch["text"], CASE_SENSITIVE_TABLE)
    row_indices, starts, ends = _flatten_struct_lists(batch["matches"], "start", "end")
    is_removed = np.zeros(len(words), bool)
    is_removed[concat_ranges(words.bounds[row_indices] + starts, ends - starts)] = True
    removed_indices = np.flatnonzero(is_removed)
    n_removed = np.diff(np.searchsorted(removed_indices, words.bounds))

    positions = removed_indices - np.repeat(words.bounds[:-1], n_removed)
    run_starts = np.flatnonzero(
        (np.diff(removed_indices, prepend=-2) > 1) | (positions == 0)
    )
    span_bounds = positions[run_starts], positions[run_starts] + np.diff(
        run_starts, append=len(removed_indices)
    )
    spans = pa.StructArray.from_arrays(
        [bound.astype(np.int32) for bound in span_bounds], ["start", "end"]
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_removed": n_removed,
        "removed": to_list_array(
            np.searchsorted(run_starts, offsets(n_removed)), spans
        ),
        "text": pc.binary_join(
            words.lists(np.flatnonzero(~is_removed), words.counts - n_removed), " "
        ),
    }
