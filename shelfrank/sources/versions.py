"""Versioned overwrites that never expose partial output or a mix of old and new data to readers.

Models and indexes are read only through this library. Overwriting one adds a ``version=<n + 1>``
directory, and readers use the highest version.

Tables are also read by external systems, so a table's directory contains only the current data. Previous
versions are archived to ``_earlier/<name>/version=<n>`` under the same parent directory.

Nothing is deleted: previous versions remain available for rollback until your own retention policy removes them.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from shelfrank.sources.files import (
    sibling_path,
    exists,
    hidden_folder,
    resolve_hadoop_path,
    list_entry_names,
    list_partition_numbers,
    rename,
    staged,
)

SUCCESS_MARKERS = (
    "_SUCCESS",
    "metadata/_SUCCESS",
)  # Written by Spark for tables and models, respectively
TABLE_ENTRY_PREFIXES = ("part-", "version=", "_", ".")


def versions(spark: SparkSession, root: str) -> list[int]:
    return list_partition_numbers(spark, root, "version")


def resolve_current_version(spark: SparkSession, root: str) -> str:
    """Return the path of the latest version under ``root``, or ``root`` itself if it is unversioned.

    If a run was killed between the two renames in ``replacing``, return the backup of the previous table.
    """
    if not exists(spark, root):
        return (
            backup_path
            if exists(spark, backup_path := _outgoing_path(spark, root))
            else root
        )
    version_numbers = versions(spark, root)
    return f"{root}/version={version_numbers[-1]}" if version_numbers else root


def new_version(spark: SparkSession, root: str) -> AbstractContextManager[str]:
    """Provide a staging directory that is committed as the current version when the ``with`` block succeeds."""
    return staged(spark, _next_version_path(spark, root))


@contextmanager
def replacing(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``root`` when the ``with`` block succeeds.

    Raises ``FileExistsError`` if ``root`` contains anything other than a single table or model.
    """
    has_success_marker = any(
        exists(spark, f"{root}/{marker}") for marker in SUCCESS_MARKERS
    )
    if not has_success_marker and not all(
        name.startswith(TABLE_ENTRY_PREFIXES) for name in list_entry_names(spark, root)
    ):
        raise FileExistsError(f"{root} holds something else than a table or a model")
    backup_path = _outgoing_path(spark, root)
    with hidden_folder(spark, root) as staging_dir:
        yield staging_dir
        if exists(spark, root):
            _archive_outgoing(spark, backup_path)
            rename(spark, root, backup_path)
        try:
            rename(spark, staging_dir, root)
        except BaseException:
            if exists(spark, backup_path):
                rename(spark, backup_path, root)
            raise
    _archive_outgoing(spark, backup_path)


def replace_table(df: DataFrame, root: str) -> DataFrame:
    """Overwrite the table at ``root`` with ``df`` and return the data read back from storage."""
    with replacing(df.sparkSession, root) as staging_dir:
        df.write.parquet(staging_dir, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(root)


def _next_version_path(spark: SparkSession, root: str) -> str:
    return f"{root}/version={max(versions(spark, root), default=0) + 1}"


def _outgoing_path(spark: SparkSession, root: str) -> str:
    return sibling_path(
        spark,
        root,
        f"_earlier/{resolve_hadoop_path(spark, root)[1].getName()}/outgoing",
    )


def _archive_outgoing(spark: SparkSession, backup_path: str) -> None:
    if exists(spark, backup_path):
        rename(
            spark,
            backup_path,
            _next_version_path(spark, backup_path.removesuffix("/outgoing")),
        )
