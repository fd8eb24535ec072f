"""Split interactions into train, validation and test sets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from shelfrank.config import SEED, SPLIT_WEIGHTS
from shelfrank.frames import union_all
from shelfrank.functions.draws import portable_uniform, uniform
from shelfrank.operators.numbering import add_row_number, add_row_number_small_groups
from shelfrank.operators.skew import HotKeys
from shelfrank.schemas import PAIR_COLUMNS
from shelfrank.sources.scratch import materialize

USER_ROW_ORDER = ["book_id", "is_read", "rating", "is_reviewed"]


def assign_random_splits(
    df: DataFrame,
    output_column: str = "split_name",
    weights: Sequence[float] = SPLIT_WEIGHTS,
    seed: int = SEED,
    portable: bool = False,
    keys: Sequence[str] = PAIR_COLUMNS,
) -> DataFrame:
    """Add ``output_column`` with a random split, using the train, validation and test ``weights``.

    The assignment is a deterministic function of ``keys``, so a row never changes split as the table grows.
    ``portable`` selects an MD5-based hash that other engines can reproduce. Also supports streaming DataFrames.
    """
    if len(weights) != 3 or min(weights) < 0 or sum(weights) == 0:
        raise ValueError(
            f"expected three weights that are not negative and not all zero, got {weights}"
        )
    train_fraction, validation_fraction, _ = (
        weight / sum(weights) for weight in weights
    )
    random_value = (portable_uniform if portable else uniform)("split", seed, *keys)
    split = (
        when(col("_draw") < train_fraction, "train")
        .when(col("_draw") < train_fraction + validation_fraction, "validation")
        .otherwise("test")
    )
    return (
        df.withColumn("_draw", random_value)
        .withColumn(output_column, split)
        .drop("_draw")
    )


def assign_splits(
    df: DataFrame, weights: Sequence[float] = SPLIT_WEIGHTS, seed: int = SEED
) -> DataFrame:
    """Add each row's initial random split as ``drawn``, and its ``split_name`` after ``move_even_rows_to_train``.

    The initial split is keyed on the user-book pair and the row number within that pair, so the proportions hold
    however often a pair is repeated, and rows of other pairs never affect it. One shuffle by user serves both
    row numberings, except for hot users, whose rows are numbered using range partitioning.
    """

    def assign_initial_split(numbered: DataFrame) -> DataFrame:
        return assign_random_splits(
            numbered, "drawn", weights, seed, keys=[*PAIR_COLUMNS, "repeat"]
        ).drop("repeat")

    hot_keys = HotKeys.find(df, ["user_id"])
    hot_df, other_df = hot_keys.separate(df)
    assigned = assign_initial_split(
        add_row_number_small_groups(
            other_df.repartition("user_id"), PAIR_COLUMNS, USER_ROW_ORDER, "repeat"
        )
    )
    results = [
        _reassign_even_rows(
            add_row_number_small_groups(
                assigned, ["user_id", "drawn"], USER_ROW_ORDER, "row_pos"
            ),
            "drawn",
        )
    ]
    if hot_keys:
        assigned = materialize(
            assign_initial_split(
                add_row_number(
                    materialize(hot_df), PAIR_COLUMNS, USER_ROW_ORDER, "repeat"
                )
            )
        )
        results.append(move_even_rows_to_train(assigned, "drawn"))
    return union_all(results).drop("row_pos")


def add_user_row_number(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``row_pos``, a 1-based row number per user, ordered by book and then the other columns, nulls first."""
    return add_row_number(df, [*within, "user_id"], USER_ROW_ORDER, "row_pos")


def is_even_row() -> Column:
    return col("row_pos") % 2 == 0


def move_even_rows_to_train(df: DataFrame, origin: str) -> DataFrame:
    """Move every second held-out row of each user to train, so that the model can learn their preferences.

    The column ``origin`` holds each row's initial split. Adds ``row_pos`` and the final ``split_name``.
    Rows that are already in train are neither numbered nor shuffled.
    """
    in_train = col(origin) == "train"
    numbered = union_all(
        [
            df.filter(in_train),
            add_user_row_number(df.filter(~in_train), within=[origin]),
        ]
    )
    return _reassign_even_rows(numbered, origin)


def _reassign_even_rows(numbered: DataFrame, origin: str) -> DataFrame:
    return numbered.withColumn(
        "split_name", when(is_even_row(), "train").otherwise(col(origin))
    )
