"""Helpers for combining and partitioning DataFrames and running Spark actions concurrently."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import reduce
from operator import and_

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from shelfrank.schemas import SIDES

MAX_CONCURRENT_JOBS = 4
TASKS_PER_CORE = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(dfs: dict[str, DataFrame], source_col: str) -> DataFrame:
    """Union DataFrames, prepending a column with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(source_col), "*") for name, df in dfs.items()
    )


def union_user_and_book(build_df: Callable[[str], DataFrame]) -> DataFrame:
    """Union ``build_df("user")`` and ``build_df("book")``, adding a ``side`` column."""
    return union_with_source({side: build_df(side) for side in SIDES}, "side")


def combine_aggregates(*agg_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row aggregates into one row, without a join."""
    union_df = union_all(agg_dfs)
    return union_df.agg(*(F.max(name).alias(name) for name in union_df.columns))


def build_report_rows(df: DataFrame, row_specs: Iterable[dict]) -> DataFrame:
    """Build one row per dict of literals and aggregates. Unlike ``groupBy``, this emits rows for empty input."""
    structs = [struct(*_to_literal_columns(spec)) for spec in row_specs]
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def fill_missing_groups(grouped_df: DataFrame, keys: Sequence[dict]) -> DataFrame:
    """Return one row per dict of literals in ``keys``, in order, with the matching group's remaining columns.

    Missing groups get 0 for counts and null for all other measures.
    """
    measure_cols = [name for name in grouped_df.columns if name not in keys[0]]

    def build_row_spec(key: dict) -> dict:
        matches_key = reduce(
            and_, (col(name) == key[name] for name in grouped_df.columns if name in key)
        )
        return key | {
            name: F.max(when(matches_key, col(name))) for name in measure_cols
        }

    count_cols = [name for name, sql_type in grouped_df.dtypes if sql_type == "bigint"]
    return build_report_rows(grouped_df, map(build_row_spec, keys)).fillna(
        0, count_cols
    )


def get_num_cores(df: DataFrame) -> int:
    """Return the number of tasks the cluster can run concurrently (its default parallelism)."""
    return df.sparkSession.sparkContext.defaultParallelism


def get_max_tasks(df: DataFrame) -> int:
    """Return the task count beyond which a stage no longer benefits from more partitions."""
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, TASKS_PER_CORE * get_num_cores(df))


def repartition_round_robin(df: DataFrame, group_col: str, n_groups: int) -> DataFrame:
    """Assign zero-based group ids to partitions round-robin. Hash partitioning would skew a small number of tasks."""
    return df.repartitionById(max(1, min(n_groups, get_max_tasks(df))), group_col)


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        thread_targets = (
            inheritable_thread_target(spark)(action) for action in actions
        )
        futures = [pool.submit(copy_context().run, action) for action in thread_targets]
        return [future.result() for future in futures]


def _to_literal_columns(values: dict) -> list[Column]:
    return [lit(value).alias(name) for name, value in values.items()]
