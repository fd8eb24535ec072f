"""Detect benchmark passages in documents using a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A document that
contains the window contains all of its shingles, so the prefix filter needs only one token: the rarest.
Documents are joined to windows on those tokens alone. A candidate pair must leave room for the window on both
sides of the token, and is then verified word by word. Windows with the same token at the same offset are verified
together, with one lookup of the document's words, so a frequent token costs no more when many windows share it.

The texts are scanned twice and never shuffled. Only a fixed-size Bloom filter is broadcast to the scans, so the
benchmark can be arbitrarily large.
"""

from collections.abc import Iterator
from functools import reduce
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    inline,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    when,
)

from shelfrank.llm.corpus import (
    KEY_COLUMNS,
    ddl_to_arrow_schema,
    to_record_batch,
    select_batch_columns,
    key_columns,
    select_keyed_texts,
    map_texts,
    slice_batches,
)
from shelfrank.llm.words import (
    ALPHANUMERIC_TABLE,
    WordIndex,
    to_list_array,
    concat_ranges,
)
from shelfrank.operators.skew import lookup_join, salted_join
from shelfrank.sources.scratch import materialize, temporary_checkpoints

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
FILTER_SLOT_BITS = 20  # each Bloom filter has 2**20 slots of 64 bits (8 MiB)
FILTER_SHIFTS = (0, 6, 12)
PROBES = "array<struct<token: bigint, position: int, lead: int, context: string>>"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id, n_words, n_hit``, ``hit_words`` (positions), ``item_ids`` and ``contaminated`` for each row.

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A window is
    ``window_words`` consecutive words of an item (``item_id, text``), or all words of a shorter item. A document
    word is a hit if it falls within an occurrence of a window. ``item_ids`` are distinct, sorted strings.

    Null or empty text has no words, so such an item has no windows. An item with a null id produces hits but is
    not listed, and an id may have multiple texts. Each row of ``documents`` is evaluated on its own full text, even
    if its id is null or duplicated. Other columns are ignored. An empty benchmark produces no hits, and empty
    ``documents`` produce no rows.
    """
    return _compute_contamination(documents, benchmark, window_words).drop(*KEY_COLUMNS)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    contaminated_keys = (
        _compute_contamination(documents, benchmark, window_words)
        .filter("contaminated")
        .select(*KEY_COLUMNS)
        .distinct()
    )
    keyed_rows = documents.select(*key_columns(), struct("*").alias("row"))
    return lookup_join(
        keyed_rows, materialize(contaminated_keys), KEY_COLUMNS, "left_anti"
    ).select("row.*")


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    texts = select_keyed_texts(documents)
    with temporary_checkpoints():
        windows = materialize(_build_benchmark_windows(benchmark, window_words))
        widths = sorted(windows.agg(collect_set("width")).first()[0]) or [SHINGLE_WORDS]
        prefixes = materialize(_select_prefix_tokens(windows, texts, widths))
        probed = materialize(
            _probe_texts(texts, _build_bloom_filter(prefixes), widths, window_words - 1)
        )
        join_keys = ["window", "offset"]
        matches = materialize(
            lookup_join(
                _candidates(probed, prefixes),
                prefixes.select(*join_keys),
                join_keys,
                "left_semi",
            )
        )

        matched_words = matches.select(
            *KEY_COLUMNS,
            explode(sequence("start", col("start") + col("length") - 1)).alias("word"),
        )
        window_items = materialize(windows.select("window", "item_id").distinct())
        matched_items = lookup_join(
            matches.select(*KEY_COLUMNS, "window").distinct(), window_items, ["window"]
        ).select(*KEY_COLUMNS, "item_id")
        hits = (
            matched_words.unionByName(matched_items, allowMissingColumns=True)
            .groupBy(*KEY_COLUMNS)
            .agg(
                sort_array(collect_set("word")).alias("hit_words"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )
        hit_words = coalesce("hit_words", array())
        result = salted_join(
            probed.drop("probes"), materialize(hits), KEY_COLUMNS, "left"
        ).select(
            *KEY_COLUMNS,
            "doc_id",
            "n_words",
            size(hit_words).cast("bigint").alias("n_hit"),
            hit_words.alias("hit_words"),
            coalesce("item_ids", array()).alias("item_ids"),
            (size(hit_words) > 0).alias("contaminated"),
        )
        return materialize(result, keep=True)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each ``window`` of each item, with its ``length`` and its ``width``-word shingle hashes as ``tokens``."""

    def extract_windows(batch: pa.RecordBatch) -> dict:
        words = WordIndex(batch["text"], ALPHANUMERIC_TABLE)
        lengths = words.counts.clip(1, window_words)
        item_indices, starts = words.windows(lengths)
        lengths = lengths[item_indices]
        widths = np.minimum(lengths, SHINGLE_WORDS)
        shingle_counts = lengths - widths + 1
        hashes_by_width = np.stack(
            [words.sequence_hashes(width) for width in range(1, SHINGLE_WORDS + 1)]
        )
        tokens = hashes_by_width[
            np.repeat(widths - 1, shingle_counts), concat_ranges(starts, shingle_counts)
        ].view(np.int64)
        return select_batch_columns(batch, ["item_id"], item_indices) | {
            "window": words.phrases(starts, lengths),
            "length": lengths,
            "width": widths,
            "tokens": to_list_array(np.append(0, shingle_counts.cumsum()), tokens),
        }

    items = benchmark.select(
        col("item_id").cast("string"), col("text").cast("string")
    ).dropna(subset="text")
    return map_texts(
        items,
        extract_windows,
        "item_id string, window string, length int, width int, tokens array<bigint>",
    )


def _select_prefix_tokens(
    windows: DataFrame, texts: DataFrame, widths: list[int]
) -> DataFrame:
    """Select each distinct window's rarest ``token`` and its ``offset``, dropping windows that cannot match."""
    distinct_windows = windows.dropDuplicates(["window"])
    shingles = materialize(
        distinct_windows.select(
            "window", "length", posexplode("tokens").alias("offset", "token")
        )
    )
    token_counts = materialize(
        _count_tokens(texts, _build_bloom_filter(shingles), widths)
    )
    shingle_counts = lookup_join(shingles, token_counts, ["token"], "left").fillna(
        0, ["count"]
    )
    rarest = shingle_counts.groupBy("window", "length").agg(
        F.min(struct("count", "token", "offset")).alias("rarest")
    )
    return rarest.filter("rarest.count > 0").select(
        "window", "length", "rarest.token", "rarest.offset"
    )


def _count_tokens(
    texts: DataFrame, bloom_filter: Broadcast, widths: list[int]
) -> DataFrame:
    ddl = "token bigint, count bigint"
    schema = ddl_to_arrow_schema(ddl)

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            word_indexes = (
                WordIndex(batch_slice["text"], ALPHANUMERIC_TABLE)
                for batch_slice in slice_batches([batch])
            )
            tokens = np.concatenate(
                [
                    _probe_bloom_filter(words, bloom_filter.value, widths)[1]
                    for words in word_indexes
                ]
            )
            yield to_record_batch(
                dict(zip(schema.names, np.unique(tokens, return_counts=True))), schema
            )

    partial_counts = texts.select("text").mapInArrow(count_tokens, ddl)
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def _probe_texts(
    texts: DataFrame, bloom_filter: Broadcast, widths: list[int], context_words: int
) -> DataFrame:
    """Return each text's ``n_words`` and candidate prefix tokens, with up to ``context_words`` words on each side."""

    def probe(batch: pa.RecordBatch) -> dict:
        words = WordIndex(batch["text"], ALPHANUMERIC_TABLE)
        word_indices, tokens = _probe_bloom_filter(words, bloom_filter.value, widths)
        text_indices = np.searchsorted(words.bounds, word_indices, "right") - 1
        positions = word_indices - words.bounds[text_indices]
        n_preceding = np.minimum(positions, context_words)
        contexts = words.phrases(
            word_indices - n_preceding,
            n_preceding
            + np.minimum(
                words.bounds[text_indices + 1] - word_indices, context_words + 1
            ),
        )
        fields = [
            tokens,
            positions.astype(np.int32),
            n_preceding.astype(np.int32),
            contexts,
        ]
        probes = pa.StructArray.from_arrays(
            fields, ["token", "position", "lead", "context"]
        )
        probes_by_text = to_list_array(
            np.searchsorted(word_indices, words.bounds), probes
        )
        return select_batch_columns(batch, ["doc_id", *KEY_COLUMNS]) | {
            "n_words": words.counts,
            "probes": probes_by_text,
        }

    return map_texts(
        texts,
        probe,
        f"doc_id bigint, id bigint, variant bigint, n_words bigint, probes {PROBES}",
    )


def _candidates(probed: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Extract the document's ``window`` around each prefix token, once per distinct token offset and window length."""
    alignments = materialize(prefixes.select("token", "offset", "length").distinct())
    pairs = lookup_join(
        probed.select(*KEY_COLUMNS, "n_words", inline("probes")), alignments, ["token"]
    )
    start = col("position") - col("offset")
    length = col("length")
    in_bounds = (start >= 0) & (start + length <= col("n_words"))
    aligned_words = F.slice(
        split("context", " "), col("lead") - col("offset") + 1, length
    )
    window = when(in_bounds, array_join(aligned_words, " "))
    return pairs.filter(in_bounds).select(
        *KEY_COLUMNS, window.alias("window"), "offset", start.alias("start"), "length"
    )


def _build_bloom_filter(rows: DataFrame) -> Broadcast:
    """Broadcast a Bloom filter of the rows' tokens. A token's high bits select a slot; its low bits set three bits."""
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(token, {shift}) & 63))"
        for shift in FILTER_SHIFTS
    )
    slot = shiftrightunsigned("token", 64 - FILTER_SLOT_BITS).alias("slot")
    slot_masks = rows.groupBy(slot).agg(bit_or(expr(mask_expr)).alias("bits")).toArrow()
    slots = np.zeros(2**FILTER_SLOT_BITS, np.int64)
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return rows.sparkSession.sparkContext.broadcast(slots.view(np.uint64))


def _probe_bloom_filter(
    words: WordIndex, slots: np.ndarray, widths: list[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start word index and token of each shingle that passes the Bloom filter, in word order."""
    word_indices, tokens = [], []
    for width in widths:
        hashes = words.sequence_hashes(width)
        bits = slots.take((hashes >> (64 - FILTER_SLOT_BITS)).view(np.int64))
        passed = np.flatnonzero(
            reduce(and_, (bits >> (hashes >> shift & 63) for shift in FILTER_SHIFTS))
            & 1
            != 0
        )
        passed = passed[
            passed + width
            <= words.bounds[np.searchsorted(words.bounds, passed, "right")]
        ]
        word_indices.append(passed)
        tokens.append(hashes[passed].view(np.int64))
    order = np.argsort(np.concatenate(word_indices), kind="stable")
    return np.concatenate(word_indices)[order], np.concatenate(tokens)[order]
