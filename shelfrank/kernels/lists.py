"""Ranked lists as parallel columns: ``ids``, ``scores`` and, where the id is not the tie-break, ``ties``.

A list over one block can also be *held*, as the numbers of its candidates in that block. That takes under an eighth of
the space, and the block can restore the rest.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from shelfrank.kernels.arrays import flatten, list_column

LIST_TYPES = {"ids": "int64", "scores": "float64", "ties": "int64"}
HELD_SHARE = 1 / 8
WIDE_GAP = 255
NO_TIE = np.iinfo("int64").max

RankedList = dict[str, np.ndarray]


def best_first(entries: RankedList, k: int) -> RankedList:
    """The ``k`` entries with the highest scores, equal scores by the smaller tie-break."""
    order = np.lexsort((entries.get("ties", entries["ids"]), -entries["scores"]))[:k]
    return {name: values[order] for name, values in entries.items()}


def kth_score(scores: np.ndarray, k: int) -> float:
    """The score that the best ``k`` reach."""
    return np.partition(scores, -k)[-k] if len(scores) >= k else -np.inf


def list_columns(lists: list[RankedList]) -> dict[str, pa.Array]:
    """One or more ranked lists as columns."""
    return {name: list_column([each[name] for each in lists]) for name in lists[0]}


def empty_lists(n_lists: int, with_ties: bool = False) -> dict[str, pa.Array]:
    names = [name for name in LIST_TYPES if with_ties or name != "ties"]
    return {
        name: list_column(np.empty((n_lists, 0), LIST_TYPES[name])) for name in names
    }


def held_columns(lists: list[RankedList], k: int) -> dict[str, pa.Array]:
    """The ``numbers`` of each list as ``held``, with the score and tie-break of a full list's last entry."""
    return {
        "held": pa.array([_pack(each["numbers"]) for each in lists], pa.binary()),
        "floor": pa.array(
            [
                each["scores"][-1] if len(each["numbers"]) == k else -np.inf
                for each in lists
            ]
        ),
        "last_tie": pa.array(
            [
                (
                    each.get("ties", each["ids"])[-1]
                    if len(each["numbers"]) == k
                    else NO_TIE
                )
                for each in lists
            ],
            pa.int64(),
        ),
    }


def nothing_held(n_lists: int) -> dict[str, pa.Array]:
    return held_columns(
        [dict.fromkeys(["ids", "numbers"], np.empty(0, "int64"))] * n_lists, 1
    )


def held_numbers(held: bytes) -> np.ndarray:
    n_gaps = int.from_bytes(held[1:5])
    gaps = np.frombuffer(held[5 : 5 + n_gaps], "uint8").astype("int64")
    gaps[gaps == WIDE_GAP] = np.frombuffer(held[5 + n_gaps :], f"<u{held[0]}")
    return gaps.cumsum()


def run_starts(rows: pa.RecordBatch | pa.Table, keys: list[str]) -> np.ndarray:
    """Where each run of rows with equal ``keys`` starts."""
    key_values = np.column_stack([rows[key].to_numpy() for key in keys])
    return np.flatnonzero(
        np.append(True, (key_values[1:] != key_values[:-1]).any(axis=1))
    )


def most_frequent(votes: pa.Array, k: int) -> dict[str, pa.Array]:
    """The ``k`` most frequent ids in each list of ``votes``, with their counts as scores."""
    values, offsets = flatten(votes)
    tallies = (
        np.unique(own, return_counts=True) for own in np.split(values, offsets[1:-1])
    )
    return list_columns(
        [best_first({"ids": ids, "scores": 1.0 * counts}, k) for ids, counts in tallies]
    )


def merge_lists(
    batches: Iterable[pa.RecordBatch], keys: list[str], k: int
) -> Iterator[pa.RecordBatch]:
    """Fold runs of rows with equal ``keys`` into one: lists are merged, any other columns added up.

    Only one batch and one unfinished list are held at a time, however many lists a key has.
    """
    unfinished = []
    for batch in batches:
        merged = _merge_runs(pa.concat_batches([*unfinished, batch]), keys, k)
        yield merged[:-1]
        unfinished = [merged[-1:]]
    yield from unfinished


def _pack(numbers: np.ndarray) -> bytes:
    """The gaps between the sorted numbers in one byte each, then the wide ones in full.

    One byte for the width of those and four for the number of gaps come first.
    """
    gaps = np.diff(np.sort(numbers), prepend=0)
    width = np.min_scalar_type(gaps.max(initial=0)).itemsize
    narrow = np.minimum(gaps, WIDE_GAP).astype("uint8")
    wide = gaps[gaps >= WIDE_GAP].astype(f"<u{width}")
    return bytes([width]) + len(gaps).to_bytes(4) + narrow.tobytes() + wide.tobytes()


def _merge_runs(rows: pa.RecordBatch, keys: list[str], k: int) -> pa.RecordBatch:
    starts = run_starts(rows, keys)
    names = [name for name in rows.schema.names if name in LIST_TYPES]
    flattened = (flatten(rows[name]) for name in names)
    runs = zip(
        *(np.split(values, offsets[starts[1:]]) for values, offsets in flattened)
    )

    columns = {key: rows[key].take(starts) for key in keys}
    columns |= list_columns([best_first(dict(zip(names, run)), k) for run in runs])
    for name in rows.schema.names - columns.keys():
        columns[name] = np.add.reduceat(rows[name].to_numpy(), starts)
    return pa.record_batch(columns, schema=rows.schema)
