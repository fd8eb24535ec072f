"""Cogroup queries with vector blocks into balanced, size-bounded tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, DataType, StructType

from shelfrank.config import Limits
from shelfrank.frames import get_num_cores, repartition_round_robin, get_max_tasks
from shelfrank.functions.draws import bucket
from shelfrank.functions.vectors import array_literal

MIN_VISITS_PER_TILE = (
    256  # Smaller tiles do not justify the cost of replicating the block
)
MAX_ENTRIES_PER_TILE = (
    2**23
)  # Total across all lists that a tile holds in memory at once
SMALL_REPLICATION_FACTOR = 4


@dataclass(frozen=True)
class Tiles:
    """Visits (query-block pairs) and block rows, both keyed by a ``tile`` column."""

    visits: DataFrame
    blocks: DataFrame
    n_tiles: int

    def apply(
        self, func: Callable[[pa.Table, pa.Table], Iterable[pa.Table]], schema: str
    ) -> DataFrame:
        """Apply ``func(visits, block)`` to each tile that has visits and cast its output to ``schema``.

        Output tables are streamed one at a time, so long lists do not require smaller tiles or more block replicas.
        """
        dfs = [self.visits, self.blocks]
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
        column_maps = [
            {f"{name}_{side}": name for name in df.drop("tile").columns}
            for side, df in enumerate(dfs)
        ]

        def pad_to_union_schema(source_side: int) -> DataFrame:
            columns = (
                (
                    col(name)
                    if side == source_side
                    else _placeholder_value(df.schema[name].dataType)
                ).alias(alias)
                for side, df in enumerate(dfs)
                for alias, name in column_maps[side].items()
            )
            return dfs[source_side].select(
                "tile", lit(source_side).alias("side"), *columns
            )

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            visits, block = _split_by_side(batches, column_maps)
            if visits.num_rows:
                for table in func(visits, block):
                    yield from table.select(arrow_schema.names).cast(
                        arrow_schema
                    ).to_batches()

        union_df = repartition_round_robin(
            pad_to_union_schema(0).union(pad_to_union_schema(1)), "tile", self.n_tiles
        )
        return union_df.groupBy("tile").applyInArrow(process_tile, schema)


def count_visits_by_block(visits: DataFrame, n_blocks: int) -> list[int]:
    counts_by_block = dict(visits.groupBy("block").count().collect())
    return [counts_by_block.get(block, 0) for block in range(n_blocks)]


def cogroup_tiles(
    visits: DataFrame,
    blocks: DataFrame,
    visit_counts: Sequence[int],
    entries_per_visit: float | np.ndarray,
) -> Tiles:
    """Cogroup into *tiles*, each holding all rows of one block and a subset of the ``visits`` to it.

    Both DataFrames need a ``block`` column, and ``visits`` also needs an ``id``. ``visit_counts`` is the number
    of visits per block. To handle skew, a hot block is replicated across as many tiles as its visits require;
    blocks without visits are dropped before the shuffle. ``entries_per_visit`` (a scalar or one value per block)
    is the number of list entries per visit that stay in memory for the lifetime of the tile.
    """
    target_visits = max(
        MIN_VISITS_PER_TILE, ceil(sum(visit_counts) / get_num_cores(visits))
    )
    max_visits = min(Limits.of(visits.sparkSession).tile_vectors, target_visits)
    visits_per_tile = np.minimum(
        max_visits, np.ceil(MAX_ENTRIES_PER_TILE / entries_per_visit)
    )
    tiles_by_block = np.ceil(np.divide(visit_counts, visits_per_tile)).astype("int32")
    end_offsets = np.cumsum(tiles_by_block, dtype="int32")

    n_tiles = array_literal(tiles_by_block)[col("block")]
    first_tile = array_literal(end_offsets - tiles_by_block)[col("block")]
    visit_tile = first_tile + bucket("id", n_tiles)
    block_tiles = explode(sequence(first_tile, first_tile + n_tiles - 1))
    blocks = blocks.where(n_tiles > 0)
    if (
        tiles_by_block.max() > SMALL_REPLICATION_FACTOR
    ):  # A block may be in a single file; parallelize its replication
        blocks = blocks.repartition(min(int(end_offsets[-1]), get_max_tasks(blocks)))
    return Tiles(
        visits.withColumn("tile", visit_tile),
        blocks.withColumn("tile", block_tiles),
        int(end_offsets[-1]),
    )


def _placeholder_value(data_type: DataType) -> Column:
    """Return a typed null, or an empty array for array types (Spark converts runs of null arrays to Arrow slowly)."""
    return (array() if isinstance(data_type, ArrayType) else lit(None)).cast(
        data_type.simpleString()
    )


def _split_by_side(
    batches: Iterable[pa.RecordBatch], column_maps: list[dict[str, str]]
) -> list[pa.Table]:
    """Split the unioned batches into one table per side, restoring each side's original columns."""
    parts = [[] for _ in column_maps]
    for batch in batches:
        for side, mapping in enumerate(column_maps):
            parts[side].append(
                batch.select(list(mapping))
                .filter(pc.equal(batch["side"], side))
                .rename_columns(mapping)
            )
    return [pa.Table.from_batches(parts.pop(0)).combine_chunks() for _ in column_maps]
