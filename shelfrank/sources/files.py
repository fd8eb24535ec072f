"""Hadoop file system utilities and atomic writes."""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfrank.frames import run_concurrently


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def create_unique_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def require_paths_absent(spark: SparkSession, *targets: str) -> None:
    for target in targets:
        if exists(spark, target):
            raise FileExistsError(f"{target} already exists")


def list_partition_numbers(spark: SparkSession, parent: str, key: str) -> list[int]:
    """Return the values of the ``<key>=<number>`` partitions under ``parent`` in ascending order."""
    fs, hadoop_path = resolve_hadoop_path(spark, parent)
    if not fs.exists(hadoop_path):
        return []
    statuses = fs.globStatus(resolve_hadoop_path(spark, f"{parent}/{key}=*")[1]) or []
    values = (status.getPath().getName().removeprefix(f"{key}=") for status in statuses)
    return sorted(int(value) for value in values if value.isdecimal())


def list_entry_names(spark: SparkSession, directory: str) -> set[str]:
    """Return the names of the entries in ``directory``, or an empty set if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return {status.getPath().getName() for status in statuses}


def sibling_path(spark: SparkSession, path: str, name: str) -> str:
    """Return the fully qualified path of ``name`` in the parent directory of ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return f"{fs.makeQualified(hadoop_path).getParent().toString().rstrip('/')}/{name}"


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` to ``target``. Fails if ``target`` exists."""
    require_paths_absent(spark, target)
    fs, hadoop_path = resolve_hadoop_path(spark, target)
    fs.mkdirs(fs.makeQualified(hadoop_path).getParent())
    if not fs.rename(resolve_hadoop_path(spark, source)[1], hadoop_path):
        raise OSError(f"could not rename {source} to {target}")


@contextmanager
def hidden_folder(spark: SparkSession, neighbour: str) -> Iterator[str]:
    """Yield a new staging directory next to ``neighbour``, hidden from readers and deleted if the block fails."""
    path = sibling_path(spark, neighbour, f"_staging-{uuid.uuid4().hex}")
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    except Exception:
        fs.delete(hadoop_path, True)
        raise


@contextmanager
def staged(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging directory and rename it to ``target`` on success. Fails if ``target`` exists."""
    require_paths_absent(spark, target)
    with hidden_folder(spark, target) as staging_dir:
        yield staging_dir
        rename(spark, staging_dir, target)


def write_tables(output_dir: str, tables: dict[str, DataFrame]) -> None:
    """Write the tables concurrently as Parquet, each to ``<output_dir>/<name>``."""
    spark = next(iter(tables.values())).sparkSession
    run_concurrently(
        spark,
        [
            partial(df.write.parquet, f"{output_dir}/{name}")
            for name, df in tables.items()
        ],
    )


def write_new_table(
    df: DataFrame, target: str, partition_by: str | None = None
) -> None:
    """Write a Parquet table atomically. Fails without modifying anything if ``target`` exists."""
    with staged(df.sparkSession, target) as staging_dir:
        df.write.parquet(staging_dir, mode="append", partitionBy=partition_by)


def write_new_partitions(
    df: DataFrame, target: str, column: str, values: Iterable[str]
) -> None:
    """Like ``write_new_table``, but write a ``<column>=<value>`` partition for each of ``values`` in one pass."""
    spark = df.sparkSession
    with staged(spark, target) as staging_dir:
        df.write.parquet(staging_dir, mode="append", partitionBy=column)
        for partition_dir in (f"{staging_dir}/{column}={value}" for value in values):
            if not exists(
                spark, partition_dir
            ):  # Empty partitions must still be readable as tables
                df.drop(column).limit(0).write.parquet(partition_dir)
