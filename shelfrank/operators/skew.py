"""Skew-safe joins for data in which one key holds a large share of all rows.

Adaptive query execution splits a skewed join only for some plan shapes, and never in a stateful streaming query,
so every join of interactions to a per-user or per-book table goes through this module.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    map_keys,
    map_values,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    FloatType,
    MapType,
    StringType,
    StructType,
)

from shelfrank.config import Limits
from shelfrank.frames import run_concurrently, get_max_tasks

SALT_COLUMN = "_salt"
N_SALTS_COLUMN = "_n_salts"
MAX_HOT_KEYS = 100_000  # caps the broadcast size; any omitted key holds under 1/100,000 of the rows
SAMPLED_ROWS_PER_SALT = 50


@dataclass(frozen=True)
class HotKeys:
    """The values of ``keys`` with too many rows for one task, and the number of salts for each.

    Keys are stored as hashes, which handles both null and composite keys. A hash collision only causes a key
    to be salted unnecessarily.
    """

    keys: list[str]
    salts: DataFrame | None

    @classmethod
    def find(
        cls, df: DataFrame, keys: list[str], rows_per_salt: int | None = None
    ) -> "HotKeys":
        """Estimate the hot keys from a sample. They are collected eagerly so that every use sees the same keys."""
        spark = df.sparkSession
        rows_per_salt = rows_per_salt or Limits.of(spark).hot_key_rows
        fraction = min(1.0, SAMPLED_ROWS_PER_SALT / rows_per_salt)
        salt_counts = (
            df.select(*keys)
            .sample(fraction, seed=0)
            .groupBy(xxhash64(*keys).alias("_key"))
            .agg(
                ceil(count("*") / (fraction * rows_per_salt))
                .cast("int")
                .alias(N_SALTS_COLUMN)
            )
            .filter(col(N_SALTS_COLUMN) > 1)
            .orderBy(desc(N_SALTS_COLUMN))
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )
        return cls(
            keys,
            (
                broadcast(spark.createDataFrame(salt_counts))
                if salt_counts.num_rows
                else None
            ),
        )

    def __bool__(self) -> bool:
        return self.salts is not None

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into the rows with a hot key and all other rows."""
        marked = self.mark(df)
        is_hot = col(N_SALTS_COLUMN) > 1
        return marked.filter(is_hot).select(*df.columns), marked.filter(~is_hot).select(
            *df.columns
        )

    def salt(self, df: DataFrame, salt_by: Column) -> DataFrame:
        """Add ``SALT_COLUMN``, computed as ``salt_by`` modulo the number of salts for the row's key."""
        salt = pmod(salt_by, col(N_SALTS_COLUMN)).cast("int") if self else lit(0)
        return self.mark(df).select(*df.columns, salt.alias(SALT_COLUMN))

    def join(
        self,
        df: DataFrame,
        table: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Shuffle join ``df`` to ``table``, salting the hot keys. Right and full outer joins are not supported."""
        join_keys = [*self.keys, *also_on]
        if not self:
            return df.join(table, join_keys, how)
        # Cap salts at the task count: each salt replicates the table's row, and extra salts add no parallelism.
        n_salts = least(N_SALTS_COLUMN, lit(get_max_tasks(df)))
        row_salt = pmod(row_hash(df), n_salts).cast("int")
        all_salts = explode(sequence(lit(0), n_salts - 1))
        salted = self.mark(df).select(*df.columns, row_salt.alias(SALT_COLUMN))
        replicated = self.mark(table).select(
            *table.columns, all_salts.alias(SALT_COLUMN)
        )
        return salted.join(replicated, [*join_keys, SALT_COLUMN], how).drop(SALT_COLUMN)

    def mark(self, df: DataFrame) -> DataFrame:
        """Add ``N_SALTS_COLUMN``, which is 1 unless the row's key is hot."""
        if not self:
            return df.withColumn(N_SALTS_COLUMN, lit(1))
        marked = df.withColumn("_key", xxhash64(*self.keys)).join(
            self.salts, "_key", "left"
        )
        return marked.fillna(1, [N_SALTS_COLUMN])


def row_hash(df: DataFrame) -> Column:
    """Return a hash that distinguishes rows with the same key, regardless of file layout.

    Hashes the atomic columns and the input partition id, which separates even exact duplicates across partitions.
    Unlike a random number, it sends the row to the same partition when a failed task is retried.
    """
    atomic_columns = (
        df[f"`{field.name}`"]
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    )
    return xxhash64(*atomic_columns, spark_partition_id())


def salted_join(
    df: DataFrame, table: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed ``df`` to a ``table`` of any size that has few rows per key, salting the hot keys."""
    return HotKeys.find(df, on).join(df, table, how)


def lookup_join(
    df: DataFrame, table: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join a skewed ``df`` to a ``table`` that has few rows per key. Join key types must match.

    Measures the table and broadcasts it if it is small enough. Otherwise falls back to a salted shuffle join.
    """
    if fits_broadcast(table):
        return df.join(broadcast(table), on, how)
    return salted_join(df, table, on, how)


@dataclass(frozen=True)
class Lookups:
    """Lookup tables indexed by join key, measured once and reused for any number of lookup joins."""

    tables: dict[str, DataFrame]
    large: list[str]

    @classmethod
    def measure(cls, tables: dict[str, DataFrame]) -> "Lookups":
        spark = next(iter(tables.values())).sparkSession
        broadcastable = run_concurrently(
            spark, [partial(fits_broadcast, table) for table in tables.values()]
        )
        return cls(
            tables,
            [key for key, is_small in zip(tables, broadcastable) if not is_small],
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to all tables. Hot keys are detected up front, so no join has to run to plan the next."""
        hot_key_jobs = [partial(HotKeys.find, df, [key]) for key in self.large]
        # Apply the shuffle joins first, while the rows are still narrow.
        for key, hot_keys in zip(
            self.large, run_concurrently(df.sparkSession, hot_key_jobs)
        ):
            df = hot_keys.join(df, self.tables[key], how)
        for key, table in self.tables.items():
            if key not in self.large:
                df = df.join(broadcast(table), key, how)
        return df


def lookup_join_all(
    df: DataFrame, tables: dict[str, DataFrame], how: str = "inner"
) -> DataFrame:
    """Join ``df`` like ``lookup_join`` to several tables, indexed by join key."""
    return Lookups.measure(tables).join(df, how)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's uncompressed size is within the broadcast limit."""
    return measure_table_bytes(table) <= Limits.of(table.sparkSession).broadcast_bytes


def measure_table_bytes(table: DataFrame) -> int:
    """Return the uncompressed size of the table's rows in bytes."""
    field_sizes = (
        _value_bytes(table[f"`{field.name}`"], field.dataType) for field in table.schema
    )
    return table.agg(F.sum(sum(field_sizes, lit(16)))).collect()[0][0] or 0


def _value_bytes(value: Column, data_type: DataType) -> Column:
    """Return a value's size: an 8-byte slot plus its variable-length payload, including nested values."""
    payload = zero = lit(0).cast("bigint")
    match data_type:
        case StringType() | BinaryType():
            payload = octet_length(value)
        case StructType():
            payload = sum(
                (
                    _value_bytes(value[field.name], field.dataType)
                    for field in data_type
                ),
                zero,
            )
        case MapType(keyType=key_type, valueType=value_type):
            typed_arrays = (map_keys(value), ArrayType(key_type)), (
                map_values(value),
                ArrayType(value_type),
            )
            payload = sum(
                (_value_bytes(*typed_array) for typed_array in typed_arrays), zero
            )
        case ArrayType(
            elementType=StringType()
            | BinaryType()
            | StructType()
            | MapType()
            | ArrayType() as element_type
        ):
            payload = aggregate(
                value,
                zero,
                lambda acc, element: acc + _value_bytes(element, element_type),
            )
        case ArrayType(elementType=element_type):
            payload = array_size(value) * (4 if element_type == FloatType() else 8)
    return 8 + coalesce(payload, zero)
