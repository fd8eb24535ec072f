"""The best candidates for each query within one tile."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

from shelfrank.kernels.arrays import (
    flatten,
    lengths_of,
    matrix,
    positions,
    slices,
    unit_rows,
    with_columns,
)
from shelfrank.kernels.lists import (
    best_first,
    empty_lists,
    held_columns,
    kth_score,
    list_columns,
    nothing_held,
)
from shelfrank.kernels.screen import MIN_DIMS, Screen
from shelfrank.kernels.sweeps import Sweep, similar_groups, sweep_by_angle

QUERIES_PER_BATCH = 256
CANDIDATES_PER_STEP = 2048
MOST_PAIRS = (
    2**21
)  # of a query and a candidate, that a scan of several queries may hold
POOLED = 8  # candidates of which only the best is used to raise a query's bar


def rank_tile(
    queries: pa.Table, block: pa.Table, metric: str, k: int, hold: bool = False
) -> pa.Table:
    """All of ``rank_batches`` as one table."""
    return pa.concat_tables(rank_batches(queries, block, metric, k, hold))


def rank_batches(
    queries: pa.Table, block: pa.Table, metric: str, k: int, hold: bool = False
) -> Iterator[pa.Table]:
    """The queries ``(id, features, barred)`` of one tile, a few at a time, with their ``length`` and their lists.

    If the queries have a ``floor``, no lower score is listed. Many queries come out grouped by direction.
    """
    vectors = matrix(queries["features"])
    queries = queries.append_column("length", [lengths_of(vectors)])
    if not (queries.num_rows and block.num_rows):
        nothing = (
            nothing_held(len(vectors))
            if hold
            else empty_lists(len(vectors), "tie" in block.column_names)
        )
        yield with_columns(queries, nothing)
        return
    floors = (
        queries["floor"].to_numpy()
        if "floor" in queries.column_names
        else np.full(len(vectors), -np.inf)
    )
    barred_ids, offsets = flatten(queries["barred"])
    candidates = Candidates(block, metric, max_copies=k + np.diff(offsets).max())
    barred = np.split(positions(candidates.ids, barred_ids), offsets[1:-1])
    if vectors.shape[1] >= MIN_DIMS and np.isfinite(floors).any():
        candidates.screen_for(vectors)
    for group in similar_groups(vectors):
        start = 0
        size = QUERIES_PER_BATCH
        sweep = candidates.sweep_for(vectors[group])
        while start < len(group):
            batch = slice(start, start + size)
            rows = group[batch]
            own_barred = [barred[row] for row in rows]
            try:
                shortlists, tops = candidates.shortlists(
                    vectors[rows], own_barred, k, floors[rows], sweep.of(batch)
                )
            except TooManyPairs:
                size //= 2
                continue
            if hold and "floor" not in queries.column_names:
                lists = candidates.hold(vectors[rows], shortlists, tops, k)
            else:
                lists = candidates.rank(
                    vectors[rows], shortlists, k, floors[rows], hold
                )
            yield with_columns(queries.take(rows), lists)
            start += size


class TooManyPairs(Exception):
    """So many candidates score nearly alike that fewer queries must be scanned at a time."""


class Candidates:
    """The candidates ``(id, features)`` of one tile, longest first. A ``tie`` column is optional.

    A single-precision matrix product finds a shortlist, with ``slack`` for its rounding error. That
    shrinks with a candidate's length, so a few very long vectors do not blur the scores of all others. Only the
    shortlist is scored in double precision, pair by pair, so equal vectors tie exactly wherever they stand.
    Of many equal vectors only those that win the tie can be listed; ``max_copies`` leaves out the rest.
    """

    def __init__(self, table: pa.Table, metric: str, max_copies: int | None = None):
        self.has_ties = "tie" in table.column_names
        ties = table["tie" if self.has_ties else "id"].to_numpy()
        vectors = matrix(table["features"])
        lengths = lengths_of(vectors)
        order = np.lexsort((ties, -lengths))
        self.numbers = np.arange(
            len(order)
        )  # alike in all tiles of a block, and close together for long vectors
        if max_copies is not None:
            self.numbers = np.flatnonzero(
                _count_earlier_copies(vectors, lengths, order) < max_copies
            )
        order = order[self.numbers]
        self.ids = table["id"].to_numpy()[order]
        self.ties = ties[order]
        self.vectors = vectors[order]
        self.lengths = lengths[order]
        self.by_tie = np.lexsort((self.lengths, self.ties))

        self.by_cosine = metric == "cosine"
        scale = (
            self.lengths
            if self.by_cosine
            else np.full_like(self.lengths, self.lengths[0] or 1)
        )
        self.rough = np.divide(
            self.vectors, scale[:, None], out=np.empty(self.vectors.shape, "float32")
        )
        self.ceilings = (
            self.lengths / scale
        )  # no unit query scores more from this candidate on
        self.slack = 2 * (vectors.shape[1] + 2) * np.finfo("float32").eps
        self._errors = (self.slack * self.ceilings + np.finfo("float32").tiny).astype(
            "float32"
        )
        self._screen = None

    def screen_for(self, queries: np.ndarray) -> None:
        """Let scans try a cheap bound first, which suits queries that bring high floors."""
        if np.isfinite(self.lengths).all() and np.isfinite(queries).all():
            self._screen = Screen(self.rough, queries)

    def sweep_for(self, queries: np.ndarray) -> Sweep:
        """The order of a scan for similar queries: by angle, or by length alone where angles cannot help."""
        if (
            len(self.ids) > CANDIDATES_PER_STEP
            and np.isfinite(self.lengths).all()
            and np.isfinite(queries).all()
        ):
            return sweep_by_angle(
                queries, self.rough, self.ceilings, self._errors, CANDIDATES_PER_STEP
            )
        by_step = (self.ceilings + self._errors)[::CANDIDATES_PER_STEP]
        return Sweep(
            np.arange(len(self.ids)),
            np.broadcast_to(by_step, (len(queries), len(by_step))),
        )

    def shortlists(
        self,
        queries: np.ndarray,
        barred: Sequence[np.ndarray],
        k: int,
        floors: np.ndarray,
        sweep: Sweep,
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """For each query, the places of the candidates that may be its best outside its ``barred`` places.

        Beside them are their *tops*: the most that each can score, on the scale of the rough scores.
        """
        rows, *found = self._scan(queries, barred, k, floors, sweep)
        by_row = np.argsort(rows.astype("int16"), kind="stable")
        starts = np.searchsorted(rows[by_row], np.arange(1, len(queries)))
        shortlists, tops = (np.split(each[by_row], starts) for each in found)
        for row in np.flatnonzero(
            ~queries.any(axis=1)
        ):  # all scores are 0, so the tie-break alone decides
            shortlists[row] = np.setdiff1d(
                self.by_tie[: k + len(barred[row])], barred[row]
            )
            tops[row] = np.zeros(len(shortlists[row]))
        return shortlists, tops

    def hold(
        self,
        queries: np.ndarray,
        shortlists: Iterable[np.ndarray],
        tops: Iterable[np.ndarray],
        k: int,
    ) -> dict[str, pa.Array]:
        """The held columns of each shortlist's best ``k``. Only the rivals for the last place need true scores."""
        lists = []
        for query, length, shortlist, top in zip(
            queries.astype("float64"), lengths_of(queries), shortlists, tops
        ):
            is_safe = top - 2 * self._errors[shortlist] > kth_score(top, k)
            safe = shortlist[is_safe]
            rivals = shortlist[~is_safe]
            last = best_first(
                self.entries(query, length, rivals) | {"places": rivals}, k - len(safe)
            )
            lists.append(
                last | {"numbers": self.numbers[np.concatenate([safe, last["places"]])]}
            )
        return held_columns(lists, k)

    def rank(
        self,
        queries: np.ndarray,
        shortlists: Iterable[np.ndarray],
        k: int,
        floors: np.ndarray,
        hold: bool = False,
    ) -> dict[str, pa.Array]:
        """The list columns or the held ones: of each query's shortlist the best ``k`` that reach its floor."""
        lists = []
        for query, length, shortlist, floor in zip(
            queries.astype("float64"), lengths_of(queries), shortlists, floors
        ):
            entries = self.entries(query, length, shortlist) | (
                {"numbers": self.numbers[shortlist]} if hold else {}
            )
            lists.append(
                best_first(
                    entries, min(k, np.count_nonzero(entries["scores"] >= floor))
                )
            )
        return held_columns(lists, k) if hold else list_columns(lists)

    def entries(
        self, query: np.ndarray, query_length: float, places: np.ndarray
    ) -> dict[str, np.ndarray]:
        """The candidates at ``places`` with their true scores for a double-precision query."""
        scores = np.vecdot(self.vectors.take(places, axis=0), query)
        if self.by_cosine:
            scores /= query_length * self.lengths[places]
        return {"ids": self.ids[places], "scores": scores} | (
            {"ties": self.ties[places]} if self.has_ties else {}
        )

    def rough_floors(self, queries: np.ndarray, floors: np.ndarray) -> np.ndarray:
        """True scores on the scale of the rough ones, which lie between -1 and 1."""
        units = (
            np.ones(len(queries))
            if self.by_cosine
            else lengths_of(queries) * self.lengths[0]
        )
        return (floors / np.where(units > 0, units, 1)).clip(-2, 2)

    def _scan(
        self,
        queries: np.ndarray,
        barred: Sequence[np.ndarray],
        k: int,
        floors: np.ndarray,
        sweep: Sweep,
    ) -> tuple[np.ndarray, ...]:
        """The (query, candidate) pairs above the query's *bar*, a score that ``k`` candidates surely reach.

        Bars rise step by step, and a query drops out once no remaining vector of the ``sweep`` can clear its.
        """
        barred_rows = np.repeat(np.arange(len(queries)), [len(own) for own in barred])
        turns = np.full(
            len(self.ids) + 1, -1
        )  # the last stands for barred ids that are no candidates
        turns[sweep.places] = np.arange(len(self.ids))
        barred_steps, barred_columns = np.divmod(
            turns[np.concatenate(barred)], CANDIDATES_PER_STEP
        )
        directions = unit_rows(queries).astype("float32")
        sketches = (
            self._screen.sketch(directions)
            if self._screen and self._screen.pays
            else None
        )
        leaders = np.full((len(queries), k), -np.inf, "float32")
        bars = np.where(
            queries.any(axis=1), self.rough_floors(queries, floors), np.inf
        ).astype("float32")
        found = [(np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0, "float32"))]
        n_pairs = 0
        for number, step in enumerate(slices(len(self.ids), CANDIDATES_PER_STEP)):
            is_active = bars <= sweep.ceilings[:, number]
            if not is_active.any():
                break
            places = sweep.places[step]
            errors = self._errors[places]
            error = errors.max()
            if sketches is not None:
                tested = np.flatnonzero(is_active)
                is_active[tested] = self._screen.may_beat(
                    sketches[tested], places, bars[tested] - error
                )
                if not is_active.any():
                    continue
            active = np.flatnonzero(is_active)
            rough = directions[active] @ self.rough.take(places, axis=0).T
            applies = is_active[barred_rows] & (barred_steps == number)
            rough[
                np.searchsorted(active, barred_rows[applies]), barred_columns[applies]
            ] = -np.inf
            has_news = rough.max(axis=1) > bars[active] - error
            if not has_news.all():
                active, rough = active[has_news], rough[has_news]

            contenders = np.hstack(
                [leaders[active], _pool(rough) - error if number else rough - errors]
            )
            leaders[active] = np.partition(contenders, -k, axis=1)[:, -k:]
            bars[active] = np.maximum(bars[active], leaders[active, 0])
            rows, columns = np.divmod(
                np.flatnonzero(rough > bars[active, None] - error), rough.shape[1]
            )
            found.append(
                (active[rows], places[columns], rough[rows, columns] + errors[columns])
            )
            n_pairs += len(rows)
            if n_pairs > MOST_PAIRS and len(queries) > 1:
                found = [_above(found, bars)]
                n_pairs = len(found[0][0])
                if n_pairs > MOST_PAIRS // 2:
                    raise TooManyPairs
        return _above(found, bars)


def _above(
    found: list[tuple[np.ndarray, ...]], bars: np.ndarray
) -> tuple[np.ndarray, ...]:
    """The rows, places and scores of the pairs that are still above their bars."""
    rows, places, scores = map(np.concatenate, zip(*found))
    is_above = scores > bars[rows]
    return rows[is_above], places[is_above], scores[is_above]


def _pool(scores: np.ndarray) -> np.ndarray:
    n_pools = scores.shape[1] // POOLED
    return (
        scores[:, : n_pools * POOLED].reshape(len(scores), POOLED, n_pools).max(axis=1)
    )


def _count_earlier_copies(
    vectors: np.ndarray, lengths: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """For each place in ``order``, the number of equal vectors that stand right before it."""
    places = np.arange(len(order))
    suspects = places[1:][np.diff(lengths[order]) == 0]
    copies = suspects[
        (vectors[order[suspects]] == vectors[order[suspects - 1]]).all(axis=1)
    ]
    run_starts = places.copy()
    run_starts[copies] = 0
    return places - np.maximum.accumulate(run_starts)
