"""Skew-safe ``row_number`` for groups of any size. A plain window would sort each entire group in one task."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from shelfrank.operators.skew import HotKeys
from shelfrank.sources.scratch import materialize


def add_row_number(
    df: DataFrame, keys: list[str], order_by: list[Column | str], output_column: str
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_column``. Null keys are grouped like any other value."""
    hot_keys = HotKeys.find(df, keys)
    if not hot_keys:
        return add_row_number_small_groups(df, keys, order_by, output_column)
    hot_df, other_df = hot_keys.separate(df)
    return add_row_number_small_groups(
        other_df, keys, order_by, output_column
    ).unionByName(add_row_number_large_groups(hot_df, keys, order_by, output_column))


def add_row_number_small_groups(
    df: DataFrame, keys: list[str], order_by: list[Column | str], output_column: str
) -> DataFrame:
    """Add row numbers like ``add_row_number``, for groups that each fit in one task."""
    return df.withColumn(
        output_column,
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by)).cast("bigint"),
    )


def add_row_number_large_groups(
    df: DataFrame, keys: list[str], order_by: list[Column | str], output_column: str
) -> DataFrame:
    """Add row numbers like ``add_row_number``, for a bounded number of groups that may each span many tasks.

    Range partitioning splits the groups into sorted runs, one per group and partition. A row's number is its
    position in its run plus the total length of the group's preceding runs.
    """
    # Use the input partition id as the last sort key so that a range boundary can fall between exact duplicates.
    partitioned = df.withColumn("_source", spark_partition_id()).repartitionByRange(
        *keys, *order_by, "_source"
    )
    position_columns = {
        "_part": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = materialize(
        partitioned.sortWithinPartitions(*keys, *order_by)
        .drop("_source")
        .withColumns(position_columns)
    )
    preceding_runs = (
        Window.partitionBy(*keys)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_preceding_rows = coalesce(F.sum("_length").over(preceding_runs), lit(0))
    run_offsets = (
        indexed.groupBy("_part", *keys)
        .agg(count("*").alias("_length"), F.min("_place").alias("_first"))
        .withColumn("_shift", n_preceding_rows + 1 - col("_first"))
    )
    join_condition = reduce(
        and_,
        (col(f"row.{key}").eqNullSafe(col(f"run.{key}")) for key in ["_part", *keys]),
    )
    # Safe to broadcast: there are fewer runs than groups plus partitions.
    joined = indexed.alias("row").join(
        broadcast(run_offsets).alias("run"), join_condition
    )
    input_columns = (f"row.{column}" for column in df.columns)
    return joined.select(
        *input_columns, (col("_place") + col("_shift")).alias(output_column)
    )
