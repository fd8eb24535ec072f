"""Restoring the held lists of one tile, and merging them with what other blocks add."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfrank.kernels.arrays import flatten, lengths_of, matrix, with_columns
from shelfrank.kernels.lists import (
    LIST_TYPES,
    best_first,
    held_numbers,
    list_columns,
    run_starts,
)
from shelfrank.kernels.top_k import Candidates

LISTS_AT_ONCE = 1024


def finish_tile(
    rows: pa.Table,
    block: pa.Table,
    keys: list[str],
    sums: list[str],
    carried: Sequence[str],
    metric: str,
    k: int,
) -> Iterator[pa.Table]:
    """One list per value of ``keys``, from its row with a ``held`` list and its rows with plain lists.

    The columns named by ``sums`` are added up, and those ``carried`` are taken from the held row.
    """
    candidates = Candidates(block, metric) if block.num_rows else None
    names = [name for name in rows.column_names if name in LIST_TYPES]
    sort_keys = rows.select(keys).append_column("is_extra", rows["held"].is_null())
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    for some in np.split(
        order, run_starts(sort_keys.take(order), keys)[LISTS_AT_ONCE::LISTS_AT_ONCE]
    ):
        part = rows.take(some)
        starts = run_starts(part, keys)
        homes = part.select([*keys, *carried, "features", "held"]).take(starts)
        queries, lists = matrix(homes["features"]), []
        flattened = (flatten(part[name]) for name in names)
        runs = zip(
            *(np.split(values, offsets[starts[1:]]) for values, offsets in flattened)
        )
        for query, length, held, run in zip(
            queries.astype("float64"), lengths_of(queries), homes["held"], runs
        ):
            entries = dict(zip(names, run))
            if candidates is not None:
                own = candidates.entries(query, length, held_numbers(held.as_py()))
                entries = {
                    name: np.concatenate([own[name], extra])
                    for name, extra in entries.items()
                }
            lists.append(best_first(entries, k))
        totals = {name: np.add.reduceat(part[name].to_numpy(), starts) for name in sums}
        yield with_columns(
            homes.select([*keys, *carried]), list_columns(lists) | totals
        )
