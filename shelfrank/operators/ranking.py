"""Evaluate ranked recommendation lists against held-out books.

Ground truth is kept as a table of pairs because the number of held-out books per user is unbounded. Only their
positions in the ranked list are collected, as *hits*: ``(user_label, n_truth, hits)``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    avg,
    col,
    collect_list,
    count,
    explode,
    flatten,
    get,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfrank.config import EVAL_TOP_K
from shelfrank.frames import build_report_rows
from shelfrank.functions.ranking import (
    average_precision,
    hits_within,
    precision,
    recall,
)
from shelfrank.operators.skew import N_SALTS_COLUMN, HotKeys
from shelfrank.schemas import LABEL_COLUMNS
from shelfrank.sources.scratch import materialize


def get_ground_truth_pairs(labelled: DataFrame) -> DataFrame:
    """Return the distinct ``(user_label, book_label)`` pairs of held-out rows, regardless of rating."""
    return materialize(labelled.select(*LABEL_COLUMNS).distinct())


def collect_ground_truth_lists(labelled: DataFrame) -> DataFrame:
    """Collect each user's held-out labels, ascending and with duplicates, as ``(user_label, truth, n_books)``.

    Intended for export to tools that expect lists. A user's entire list is one value, so it must fit in a task;
    the metrics in this module use ``get_ground_truth_pairs`` instead.
    """
    pair_counts = labelled.groupBy(*LABEL_COLUMNS).agg(
        count("*").cast("int").alias("n_rows")
    )
    books = sort_array(collect_list(struct("book_label", "n_rows")))
    book_labels = flatten(
        transform(books, lambda book: array_repeat(book["book_label"], book["n_rows"]))
    )
    return pair_counts.groupBy("user_label").agg(
        book_labels.alias("truth"), count("*").alias("n_books")
    )


def find_hits(ranked_lists: DataFrame, ground_truth: DataFrame, *by: str) -> DataFrame:
    """Find the hits of each user with both ground truth and a list ``(id, ids)``, or one list per value of ``by``."""
    ranked_lists = ranked_lists.select(col("id").alias("user_label"), *by, "ids")
    joined = HotKeys.find(ground_truth, ["user_label"]).join(ground_truth, ranked_lists)
    return _aggregate_hits(joined, array_position("ids", col("book_label")), by)


def find_hits_during_search(
    search: Callable[[DataFrame], DataFrame], ground_truth: DataFrame
) -> DataFrame:
    """Find hits like ``find_hits`` in the lists that ``search`` adds to ``(id, truth)``, without shuffling them.

    A user's ground truth is much smaller than their ranked list, so it is passed through the search. Users with too
    much ground truth for one row get an empty array instead, and their lists are joined to it afterwards.
    """
    hot_keys = HotKeys.find(ground_truth, ["user_label"])
    truth_array = collect_list(when(col(N_SALTS_COLUMN) == 1, col("book_label"))).alias(
        "truth"
    )
    ranked_lists = search(
        hot_keys.mark(ground_truth)
        .groupBy(col("user_label").alias("id"))
        .agg(truth_array)
    )
    positions = transform("truth", lambda book: array_position("ids", book)).alias(
        "places"
    )
    evaluated = materialize(
        ranked_lists.select(
            "id", positions, when(size("truth") == 0, col("ids")).alias("ids")
        )
    )
    hits = _aggregate_hits(
        evaluated.select(col("id").alias("user_label"), explode("places")),
        col("col"),
        (),
    )
    return (
        hits.union(
            find_hits(
                evaluated.dropna(subset=["ids"]), hot_keys.separate(ground_truth)[0]
            )
        )
        if hot_keys
        else hits
    )


def find_hits_in_shared_list(book_labels: Column, ground_truth: DataFrame) -> DataFrame:
    """Find the hits of each user with ground truth when all users get the same ranked list."""
    return _aggregate_hits(
        ground_truth, array_position(book_labels, col("book_label")), ()
    )


def user_metrics(k: int = EVAL_TOP_K) -> dict[str, Column]:
    """Return the metric expressions for one row of hits, keyed by name."""
    return {
        "n_hits": size("hits").cast("bigint"),
        "first_hit": get("hits", 0),
        f"precision_at_{k}": precision("hits", k),
        "average_precision": average_precision("hits", "n_truth"),
    }


def compute_ranking_metrics(
    hits: DataFrame, k: int = EVAL_TOP_K, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_users``, ``precision_at_<k>`` and ``mean_ap``, overall or grouped by the ``by`` columns."""
    return hits.groupBy(*by).agg(
        count("*").alias("n_users"),
        avg(precision(hits_within("hits", k), k)).alias(f"precision_at_{k}"),
        avg(average_precision("hits", "n_truth")).alias("mean_ap"),
    )


def compute_metrics_by_cutoff(hits: DataFrame, cutoffs: Sequence[int]) -> DataFrame:
    """Compute mean precision, recall and average precision from the same hits, one row per cutoff."""

    def build_metrics_row(cutoff: int) -> dict:
        hits_at_cutoff = hits_within("hits", cutoff)
        return {
            "cutoff": cutoff,
            "n_users": count("*"),
            "mean_precision": avg(precision(hits_at_cutoff, cutoff)),
            "mean_recall": avg(recall(hits_at_cutoff, "n_truth")),
            "mean_ap": avg(average_precision(hits_at_cutoff, "n_truth")),
        }

    return build_report_rows(hits, map(build_metrics_row, cutoffs))


def _aggregate_hits(
    ground_truth: DataFrame, position: Column, by: Sequence[str]
) -> DataFrame:
    hit_position = when(col("position") > 0, col("position").cast("int"))
    by_user = ground_truth.withColumn("position", position).groupBy("user_label", *by)
    return by_user.agg(
        count("*").alias("n_truth"),
        sort_array(collect_list(hit_position)).alias("hits"),
    )
