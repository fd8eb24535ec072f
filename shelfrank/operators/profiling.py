"""Profile the size, overlap and skew of the splits to help plan a training run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    get,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from shelfrank.frames import build_report_rows, union_all
from shelfrank.functions.ratings import has_ids, is_rated
from shelfrank.model import Splits
from shelfrank.operators.labels import count_by_id
from shelfrank.schemas import PAIR_COLUMNS, SIDES, SPLIT_NAMES

SPLIT_BITS = {"train": 1, "validation": 2, "test": 4, "all": 7}
SKETCH_BITS = 15  # 2^15 HyperLogLog registers give a standard error of 0.6%
QUANTILE_ACCURACY = 10_000  # relative rank error is at most 1 / QUANTILE_ACCURACY


def summarize_splits(splits: Splits) -> DataFrame:
    """Compute exact row, id and pair counts per split and for ``all``, including pairs shared between splits."""
    interactions = union_all(
        df.withColumn("bits", lit(SPLIT_BITS[name]))
        for name, df in splits.by_name().items()
    )
    row_counts = interactions.groupBy("bits").agg(
        count("*").alias("n_rows"),
        count_if(col("is_read") == 1).alias("n_reads"),
        count_if(is_rated()).alias("n_ratings"),
        count_if(col("is_reviewed") == 1).alias("n_reviews"),
    )
    # Compute the bitmask of splits that each user, book and pair occurs in with a single shuffle.
    has_user = col("user_id").isNotNull()
    has_book = col("book_id").isNotNull()
    id_counts = (
        interactions.groupingSets(
            [["user_id"], ["book_id"], PAIR_COLUMNS], *PAIR_COLUMNS
        )
        .agg(bit_or("bits").alias("bits"), (grouping_id() == 0).alias("is_pair"))
        .groupBy("bits")
        .agg(
            count_if(~col("is_pair") & has_user).alias("n_users"),
            count_if(~col("is_pair") & has_book).alias("n_books"),
            count_if(has_ids()).alias("n_pairs"),
            count_if(has_ids() & (bit_count("bits") > 1)).alias("n_shared_pairs"),
        )
    )
    counts = union_all([row_counts, id_counts])

    def build_split_totals(split_name: str) -> dict:
        in_split = col("bits").bitwiseAND(SPLIT_BITS[split_name]) != 0
        sums = {
            name: F.sum(when(in_split, col(name)))
            for name in counts.drop("bits").columns
        }
        return {"split_name": split_name, **sums}

    return build_report_rows(counts, map(build_split_totals, SPLIT_BITS)).fillna(0)


def estimate_matrix_size(splits: Splits) -> DataFrame:
    """Count rated rows and estimate their distinct users, books and pairs, per split and for ``all``.

    Uses one scan and shuffles only HyperLogLog sketches. ``all`` is the union of the three splits' sketches.
    """
    sketch_inputs = {
        "n_users": col("user_id"),
        "n_books": col("book_id"),
        "n_pairs": xxhash64(*PAIR_COLUMNS),
    }
    sketches = (
        splits.stacked()
        .filter(has_ids() & is_rated())
        .groupBy("split_name")
        .agg(
            count("*").alias("n_rows"),
            *(
                hll_sketch_agg(value, SKETCH_BITS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )

    def build_split_totals(split_name: str) -> dict:
        in_split = col("split_name").isin(
            list(SPLIT_NAMES) if split_name == "all" else [split_name]
        )
        split_values = {
            name: when(in_split, col(name)) for name in ["n_rows", *sketch_inputs]
        }
        estimates = {
            name: hll_sketch_estimate(hll_union_agg(split_values[name]))
            for name in sketch_inputs
        }
        return {
            "split_name": split_name,
            "n_rows": F.sum(split_values["n_rows"]),
            **estimates,
        }

    return build_report_rows(
        sketches, map(build_split_totals, [*SPLIT_NAMES, "all"])
    ).fillna(0)


def estimate_activity(
    df: DataFrame, percentiles: Sequence[int] = (10, 50, 90, 99, 100)
) -> DataFrame:
    """Estimate percentiles of the row count per user and per book. The 100th percentile is the exact maximum."""
    fractions = [percentile / 100 for percentile in percentiles]

    def build_percentile_row(side: str, index: int, percentile: int) -> dict:
        activity = when(col("side") == side, col("activity"))
        estimates = percentile_approx(activity, fractions, QUANTILE_ACCURACY)
        value = F.max(activity) if percentile == 100 else get(estimates, index)
        return {
            "side": side,
            "percent_point": percentile,
            "n_ids": count(activity),
            "activity": value,
        }

    report_rows = (
        build_percentile_row(side, index, percentile)
        for side in SIDES
        for index, percentile in enumerate(percentiles)
    )
    return build_report_rows(count_by_id(df, "activity"), report_rows)


def count_held_out_user_rows(splits: Splits) -> DataFrame:
    """Count the rows in each split for every validation or test user."""
    in_split = {name: col("split_name") == name for name in SPLIT_NAMES}
    return (
        splits.stacked()
        .filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            count_if(in_split["validation"]).alias("n_validation"),
            count_if(in_split["test"]).alias("n_test"),
            count_if(in_split["train"]).alias("n_train"),
            count_if(in_split["train"] & is_rated()).alias("n_train_rated"),
        )
        .filter(col("n_validation") + col("n_test") > 0)
    )
