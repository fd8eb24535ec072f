"""Exact top-k search between two DataFrames of vectors.

Candidates are partitioned into blocks, and each task multiplies one block by a subset of the queries. Pairs are
never materialized as rows: a task emits one short list per query, and ``finishing`` merges each query's lists.
Neither side is broadcast, so both can be arbitrarily large.

For dot products, candidates are blocked by descending norm. The first block gives each query a score threshold,
and by the Cauchy-Schwarz inequality, blocks whose norms are too small to reach it can be pruned (following
Teflioudi, Gemulla and Mykytiuk, SIGMOD 2015). For cosine similarity, candidates are clustered by direction into
cones. Each query searches its nearest cone first, then prunes distant cones using the triangle inequality for
angles.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    floor,
    greatest,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    try_divide,
    when,
    xxhash64,
)

from shelfrank.config import Limits
from shelfrank.frames import run_concurrently
from shelfrank.functions.draws import bucket
from shelfrank.functions.vectors import array_literal, is_zero, length
from shelfrank.kernels.arrays import to_list_column, to_matrix
from shelfrank.kernels.cones import (
    ConeIndex,
    cosines_to_angles,
    choose_axes,
    find_nearest_axes,
)
from shelfrank.kernels.lists import DEFERRED_FRACTION, merge_ranked_lists
from shelfrank.kernels.top_k import rank_batches, rank_tile
from shelfrank.operators.finishing import finish_lists
from shelfrank.operators.skew import lookup_join_all
from shelfrank.operators.tiles import Tiles, cogroup_tiles, count_visits_by_block
from shelfrank.sources.scratch import materialize, temporary_checkpoints

METRICS = ("dot", "cosine")
LISTS = "ids ARRAY<BIGINT>, scores ARRAY<DOUBLE>"
BAND_RATIO = 1.02  # Norms within this factor of each other are treated as equal
FEW_QUERIES = (
    1 / 16
)  # Fraction of a tile; with this few queries, the pass that orders candidates is not worth its cost
CONES_PER_BLOCK = 8
MAX_CONES = 2048
SAMPLED_PER_CONE = 16


def exact_top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: str = "dot",
    barred: DataFrame | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` candidates for each query as ``(id, ids, scores)``, ordered by descending score.

    Both inputs have the schema ``(id, features)`` and are scanned more than once. Ties are broken by ascending
    candidate ID, or by an optional ``tie`` column on the candidates, whose values must be unique.
    ``barred`` contains ``(id, candidate_id)`` pairs to exclude from the results. Zero vectors are ignored under
    ``cosine``. ``carried`` names array columns of the queries to pass through to the output, which avoids
    a separate join.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    tie_cols = [col("tie").cast("bigint")] if "tie" in candidates.columns else []
    queries = filter_searchable(queries, metric, *map(col, carried))
    candidates = filter_searchable(candidates, metric, *tie_cols)
    n_queries, n_candidates = run_concurrently(
        queries.sparkSession, [queries.count, candidates.count]
    )
    block_size = Limits.of(queries.sparkSession).tile_vectors
    n_blocks = max(1, ceil(n_candidates / block_size))

    if n_blocks == 1 or n_queries <= FEW_QUERIES * block_size:
        blocks = candidates.withColumn(
            "block", bucket(_get_tie_break_column(candidates), n_blocks)
        )
        strategy = _BlockSearch.every_block
    elif metric == "dot":
        blocks, max_norms = _assign_blocks_by_norm(candidates, n_candidates, block_size)
        blocks, tie_cutoff = _move_tie_winners_to_first_block(blocks, k)
        strategy = partial(
            _BlockSearch.longest_first, longest=max_norms, first_ties=tie_cutoff
        )
    else:
        blocks, cones = _assign_blocks_by_direction(candidates, n_blocks, block_size)
        strategy = partial(_BlockSearch.nearest_first, cones=cones)
    exclusions = (
        None if barred is None else _group_exclusions_by_block(barred, queries, blocks)
    )
    ranked_lists = strategy(
        _BlockSearch(
            queries, n_queries, blocks, n_blocks, exclusions, metric, k, carried
        )
    )
    return ranked_lists.select("id", "ids", "scores", *carried)


def filter_searchable(
    vectors: DataFrame, metric: str, *extra_cols: Column
) -> DataFrame:
    """Select the ``(id, features)`` rows that ``metric`` can score. Cosine similarity is undefined for zero vectors."""
    if metric not in METRICS:
        raise ValueError(f"metric must be one of {METRICS}, got {metric!r}")
    vectors = vectors.select(col("id").cast("bigint"), "features", *extra_cols)
    return vectors.filter(~is_zero("features")) if metric == "cosine" else vectors


def get_deferred_schema(queries: DataFrame) -> str:
    """Return the DDL for a query's intermediate state after its home (first) block has been searched."""
    return f"home INT, features {dict(queries.dtypes)['features']}, held BINARY, floor DOUBLE"


def merge_top_k(ranked_lists: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Merge ranked lists over disjoint candidate sets into one top-k list per ``keys`` group."""
    sorted_df = ranked_lists.repartition(*keys).sortWithinPartitions(*keys)
    return sorted_df.mapInArrow(
        lambda batches: merge_ranked_lists(batches, keys, k), ranked_lists.schema
    )


def exclude_self_matches(ranked_lists: DataFrame, k: int) -> DataFrame:
    """Remove each query's own ID from its ``k + 1`` self-search neighbors and keep the top ``k``."""
    neighbors = F.slice(
        F.filter(arrays_zip("ids", "scores"), lambda entry: entry["ids"] != col("id")),
        1,
        k,
    )
    return ranked_lists.select("id", neighbors.alias("others")).select(
        "id", "others.ids", "others.scores"
    )


def explode_ranked_lists(
    ranked_lists: DataFrame, query: str, candidate: str
) -> DataFrame:
    """Explode ranked lists into ``(<query>, list_pos, <candidate>, score)`` rows with 1-based positions."""
    exploded_df = ranked_lists.select("id", posexplode(arrays_zip("ids", "scores")))
    flat_df = exploded_df.select("id", col("pos") + 1, "col.ids", "col.scores")
    return flat_df.toDF(query, "list_pos", candidate, "score")


@dataclass(frozen=True)
class _BlockSearch:
    """Strategies for routing queries to candidate blocks. A *visit* is one query-block pair to score."""

    queries: DataFrame
    n_queries: int
    blocks: DataFrame
    n_blocks: int
    barred: DataFrame | None
    metric: str
    k: int
    carried: Sequence[str]

    @property
    def _carried_columns(self) -> list[str]:
        return [
            f"{name} {sql_type}"
            for name, sql_type in self.queries.dtypes
            if name in self.carried
        ]

    def every_block(self) -> DataFrame:
        """Search every block for every query, without pruning."""
        visits = self.queries.withColumn(
            "block", explode(sequence(lit(0), lit(self.n_blocks - 1)))
        )
        if self.n_blocks == 1:
            return self._rank(visits, [self.n_queries], *self._carried_columns)
        ranked_lists = merge_top_k(
            self._rank(visits.drop(*self.carried), [self.n_queries] * self.n_blocks),
            ["id"],
            self.k,
        )
        return (
            ranked_lists.join(self.queries.drop("features"), "id")
            if self.carried
            else ranked_lists
        )

    def longest_first(self, longest: np.ndarray, first_ties: int) -> DataFrame:
        """Search the first block, then only the blocks whose norm bound in ``longest`` could reach a query's top k.

        The first block contains all candidates whose tie-breaker is at most ``first_ties``.
        """
        # A zero query ties with candidates of any norm, but can skip later blocks once it has all the tie-break winners.
        zero_query_min_norm = when(col("last_tie") <= first_ties, np.inf).otherwise(0.0)
        min_norm = coalesce(try_divide("floor", "length"), zero_query_min_norm)
        n_remaining = F.size(
            F.filter(array_literal(longest[1:]), lambda max_norm: max_norm >= min_norm)
        )
        remaining_blocks = F.slice(
            array_literal(np.arange(1, self.n_blocks, dtype="int32")), 1, n_remaining
        )
        with temporary_checkpoints():
            deferred = self._hold(
                self.queries.withColumn("block", lit(0)),
                [self.n_queries] + [0] * (self.n_blocks - 1),
            )
            return self._finish(
                deferred, deferred.withColumn("blocks", remaining_blocks)
            )

    @temporary_checkpoints()
    def nearest_first(self, cones: ConeIndex) -> DataFrame:
        """Search the block of each query's nearest cone, then only the blocks whose cones could reach its top k."""

        @arrow_udf("int")
        def home_block(features: pa.Array) -> pa.Array:
            return pa.array(cones.home_blocks(to_matrix(features)), pa.int32())

        @arrow_udf("array<int>")
        def further_blocks(features: pa.Array, cosines: pa.Array) -> pa.Array:
            return to_list_column(
                cones.further_blocks(to_matrix(features), cosines.to_numpy())
            )

        home_visits = materialize(
            self.queries.withColumn("block", home_block("features"))
        )
        deferred = self._hold(
            home_visits, count_visits_by_block(home_visits, self.n_blocks)
        )
        remaining_blocks = array_remove(
            further_blocks("features", "floor"), col("home")
        ).alias("blocks")
        return self._finish(
            deferred,
            materialize(
                deferred.select("id", "features", "home", "floor", remaining_blocks)
            ),
        )

    def _hold(self, home_visits: DataFrame, n_visits: Sequence[int]) -> DataFrame:
        """Search each query's ``home`` block and materialize its norm (``length``) and deferred result list."""
        metric, k = self.metric, self.k
        tiles = self._tiles(
            home_visits.withColumn("home", col("block")),
            n_visits,
            DEFERRED_FRACTION * k,
        )
        ddl = f"id BIGINT, length DOUBLE, last_tie BIGINT, {get_deferred_schema(self.queries)}"
        ddl = ", ".join([ddl, *self._carried_columns])
        deferred = tiles.apply(
            lambda queries, block: [rank_tile(queries, block, metric, k, hold=True)],
            ddl,
        )
        return materialize(deferred, keep=True)

    def _finish(self, held: DataFrame, routed_queries: DataFrame) -> DataFrame:
        """Search each query's remaining ``blocks`` with ``floor`` as the score threshold, and merge with ``held``."""
        visits = routed_queries.select(
            "id", "features", "home", "floor", explode("blocks").alias("block")
        )
        extra_lists = self._rank(
            visits, count_visits_by_block(visits, self.n_blocks), "home INT"
        ).filter(F.size("ids") > 0)
        extra_lists = materialize(extra_lists, keep=True)
        return finish_lists(
            held,
            extra_lists,
            self.blocks,
            self.n_blocks,
            ["id"],
            self.metric,
            self.k,
            self.carried,
        )

    def _rank(
        self, visits: DataFrame, n_visits: Sequence[int], *kept: str
    ) -> DataFrame:
        """Return one ranked list per query-block pair, with the query ``id`` and the ``kept`` pass-through columns."""
        tie_fields = ["ties ARRAY<BIGINT>"] if "tie" in self.blocks.columns else []
        rank_fn = partial(rank_batches, metric=self.metric, k=self.k)
        return self._tiles(visits, n_visits, 1).apply(
            rank_fn, ", ".join(["id BIGINT", *kept, LISTS, *tie_fields])
        )

    def _tiles(
        self, visits: DataFrame, n_visits: Sequence[int], entries_per_visit: float
    ) -> Tiles:
        empty_array = array().cast("array<bigint>")
        if self.barred is None:
            visits = visits.withColumn("barred", empty_array)
        else:
            visits = visits.join(self.barred, ["id", "block"], "left")
            visits = visits.withColumn("barred", coalesce("barred", empty_array))
        return cogroup_tiles(visits, self.blocks, n_visits, entries_per_visit)


def _get_tie_break_column(candidates: DataFrame) -> str:
    return "tie" if "tie" in candidates.columns else "id"


def _group_exclusions_by_block(
    barred: DataFrame, queries: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Collect excluded candidate IDs as ``(id, block, barred)``. Grouping by block bounds the size of each array."""
    pairs = barred.select(col("id").cast("bigint"), col("candidate_id").cast("bigint"))
    block_lookup = blocks.select(col("id").alias("candidate_id"), "block")
    joined_df = lookup_join_all(
        pairs, {"id": queries.select("id"), "candidate_id": block_lookup}
    )
    return materialize(
        joined_df.groupBy("id", "block").agg(
            collect_set("candidate_id").alias("barred")
        )
    )


def _assign_blocks_by_norm(
    candidates: DataFrame, n_candidates: int, size: int
) -> tuple[DataFrame, np.ndarray]:
    """Add a ``block`` column in descending norm order, and return an upper bound on the norms in each block.

    A log-scale histogram of norms avoids a global sort; the entire float range spans roughly ten thousand
    bands. Order within a band is random, so blocks stay balanced even when many vectors have the same norm.
    """
    band = floor(log(BAND_RATIO, greatest(length("features"), lit(1e-60)))).cast("int")
    banded_df = materialize(candidates.withColumn("band", band))
    histogram = dict(banded_df.groupBy("band").count().collect())
    bands = np.arange(max(histogram), min(histogram) - 1, -1)
    band_sizes = np.array([histogram.get(band_id, 0) for band_id in bands])
    band_ends = np.cumsum(band_sizes)

    first_bands = bands[
        np.searchsorted(band_ends, np.arange(0, n_candidates, size), side="right")
    ]
    # The extra 0.01 of a band allows for rounding error in norms, logarithms and scores.
    return _assign_blocks_by_group(
        banded_df, max(histogram) - col("band"), band_sizes, size
    ), BAND_RATIO ** (first_bands + 1.01)


def _move_tie_winners_to_first_block(
    blocks: DataFrame, k: int
) -> tuple[DataFrame, int]:
    """Move the ``k`` candidates with the smallest tie-breakers to block 0, and return the largest of those values."""
    tie_col = col(_get_tie_break_column(blocks))
    ((tie_cutoff,),) = (
        blocks.select(tie_col).orderBy(tie_col).limit(k).agg(F.max(tie_col)).collect()
    )
    return (
        blocks.withColumn(
            "block", when(tie_col <= tie_cutoff, 0).otherwise(col("block"))
        ),
        tie_cutoff,
    )


def _assign_blocks_by_direction(
    candidates: DataFrame, n_blocks: int, size: int
) -> tuple[DataFrame, ConeIndex]:
    """Add a ``block`` column in cone order. Cone axes come from a bounded sample, but radii cover all candidates."""
    n_cones = min(MAX_CONES, CONES_PER_BLOCK * n_blocks)
    sample = (
        candidates.orderBy(xxhash64("id")).limit(SAMPLED_PER_CONE * n_cones).toArrow()
    )
    axes = choose_axes(to_matrix(sample["features"]), n_cones)

    @arrow_udf("struct<number: int, cosine: double>")
    def nearest_cone(features: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            find_nearest_axes(to_matrix(features), axes), ["number", "cosine"]
        )

    clustered_df = materialize(candidates.withColumn("cone", nearest_cone("features")))
    cone_stats = (
        clustered_df.groupBy("cone.number")
        .agg(count("*"), F.min("cone.cosine"))
        .collect()
    )
    cone_ids, counts, min_cosines = map(np.array, zip(*sorted(cone_stats)))
    positions = counts.cumsum()[:, None] - np.column_stack(
        [counts, counts // 2 + 1, np.ones_like(counts)]
    )
    cone_sizes = np.bincount(cone_ids, counts).astype("int64")
    blocks = _assign_blocks_by_group(
        clustered_df, col("cone.number"), cone_sizes, size
    ).drop("cone")
    return blocks, ConeIndex(
        axes[cone_ids], cosines_to_angles(min_cosines), positions // size
    )


def _assign_blocks_by_group(
    candidates: DataFrame, group_id: Column, group_sizes: np.ndarray, size: int
) -> DataFrame:
    """Add a ``block`` column by laying out groups in ``group_id`` order and hashing rows to offsets within each."""
    offset_in_group = pmod(
        xxhash64(_get_tie_break_column(candidates)),
        array_literal(group_sizes)[group_id],
    )
    position = (
        array_literal(np.cumsum(group_sizes) - group_sizes)[group_id] + offset_in_group
    )
    return candidates.withColumn("block", floor(position / size).cast("int"))
