"""Merge top-k results across blocks without shuffling full lists.

Each query first searches its *home* block, which is expected to supply most of its results. That list is stored in
compact form, and its lowest score becomes the query's *threshold*. Other blocks return only *extra candidates* that
meet the threshold. These are merged in the home block, so the final list is never shuffled or checkpointed.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, size

from shelfrank.frames import union_all
from shelfrank.kernels.finishing import finish_tile
from shelfrank.kernels.lists import DEFERRED_FRACTION, LIST_TYPES
from shelfrank.operators.tiles import cogroup_tiles
from shelfrank.schemas import to_ddl

ENTRIES_PER_ROW = 4  # fixed overhead of a row, measured in list entries


def finish_lists(
    home_lists: DataFrame,
    candidates: DataFrame,
    blocks: DataFrame,
    n_blocks: int,
    keys: list[str],
    metric: str,
    k: int,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return one row per value of ``keys``, with its final list and the sums of the other ``candidates`` columns.

    ``home_lists`` has each query's ``home``, ``features`` and ``held`` list, and ``candidates`` has its ``home`` and
    list columns. Both are scanned twice. The ``carried`` array columns of ``home_lists`` pass through unchanged.
    """
    result_types = dict(candidates.drop("home").dtypes)
    sum_columns = [name for name in result_types if name not in (*keys, *LIST_TYPES)]
    empty_lists = (
        array().cast(sql_type).alias(name)
        for name, sql_type in result_types.items()
        if name in LIST_TYPES
    )
    home_types = dict(home_lists.dtypes)
    home_only_columns = {
        name: array().cast(home_types[name]) for name in ("features", *carried)
    }
    home_rows = home_lists.select(
        "home", *keys, *sum_columns, *home_only_columns, "held", *empty_lists
    )
    combined = union_all(
        [home_rows, candidates.withColumns(home_only_columns)]
    ).withColumnRenamed("home", "block")

    n_lists, n_entries = np.zeros((2, n_blocks), "int64")
    for block, *counts in (
        combined.groupBy("block")
        .agg(count("held"), F.sum(size("ids") + ENTRIES_PER_ROW))
        .collect()
    ):
        n_lists[block], n_entries[block] = counts
    tiles = cogroup_tiles(
        combined,
        blocks,
        n_lists,
        DEFERRED_FRACTION * k + n_entries / n_lists.clip(min=1),
    )
    merge_tile = partial(
        finish_tile, keys=keys, sums=sum_columns, carried=carried, metric=metric, k=k
    )
    return tiles.apply(
        merge_tile, to_ddl(result_types | {name: home_types[name] for name in carried})
    )
