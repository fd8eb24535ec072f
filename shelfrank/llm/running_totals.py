"""Distributed running totals over a whole table. An unpartitioned window would send all rows through one task."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfrank.sources.scratch import materialize


def add_exclusive_running_totals(
    df: DataFrame, order_by: list[Column | str], amounts: dict[str, Column]
) -> DataFrame:
    """Add a column for each of ``amounts`` with its sum over all preceding rows, ordered by ``order_by``.

    The table is range-partitioned and sorted. A row's total is the running total within its partition plus the
    sums of all earlier partitions, which are broadcast as one offset row per partition.
    """
    # Using the input partition id as the last sort key lets a range boundary fall between exact duplicates.
    partitioned = df.withColumn("_origin", spark_partition_id()).repartitionByRange(
        *order_by, "_origin"
    )
    position_columns = {
        "_part": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    indexed = materialize(
        partitioned.sortWithinPartitions(*order_by)
        .drop("_origin")
        .withColumns(position_columns)
    )

    def sum_preceding(amount: Column, window: WindowSpec) -> Column:
        return coalesce(
            F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    partition_sums = indexed.groupBy("_part").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    partition_offsets = (
        sum_preceding(col(name), Window.orderBy("_part")).alias(f"_{name}")
        for name in amounts
    )
    partition_window = Window.partitionBy("_part").orderBy("_place")
    totals = (
        (col(f"_{name}") + sum_preceding(amount, partition_window)).alias(name)
        for name, amount in amounts.items()
    )
    n_partitions = max(1, indexed.rdd.getNumPartitions())
    joined = indexed.repartitionById(n_partitions, "_part").join(
        broadcast(partition_sums.select("_part", *partition_offsets)), "_part"
    )
    return joined.select(*df.columns, *totals)
