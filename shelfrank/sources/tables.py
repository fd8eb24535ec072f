"""Read Parquet tables with explicit schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfrank.frames import union_with_source
from shelfrank.model import Model, Sides, Splits
from shelfrank.schemas import INTERACTIONS_SCHEMA, TABLE_SCHEMAS, Schema, to_ddl
from shelfrank.sources.versions import resolve_current_version

SPLIT_TABLES = ("interactions", "validation_interactions", "test_interactions")


def read_table(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a Parquet file or directory, or the current version of a versioned table. 32-bit IDs are widened."""
    return (
        spark.read.schema(to_ddl(schema))
        .parquet(resolve_current_version(spark, path))
        .select(*schema)
    )


def read_input(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a user-supplied table, raising on missing columns, which Spark would otherwise fill with nulls."""
    actual_columns = spark.read.parquet(resolve_current_version(spark, path)).columns
    if missing_columns := [
        name for name in schema if name not in map(str.lower, actual_columns)
    ]:
        raise ValueError(
            f"{path} lacks the columns {missing_columns}; it has {actual_columns}"
        )
    return read_table(spark, path, schema)


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    return read_input(spark, path, INTERACTIONS_SCHEMA)


def read_id_maps(spark: SparkSession, user_map_path: str, book_map_path: str) -> Sides:
    paths = {"user": user_map_path, "book": book_map_path}
    return Sides.build(
        lambda side: read_input(spark, paths[side], TABLE_SCHEMAS[f"{side}_id_map"])
    )


@dataclass(frozen=True)
class DataFolder:
    """A directory containing a subset of the tables in ``schemas.TABLE_SCHEMAS``, each as ``<name>.parquet``."""

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def split_paths(self) -> list[str]:
        return [self.path(name) for name in SPLIT_TABLES]

    def splits(self) -> Splits:
        return Splits(*map(self.read, SPLIT_TABLES))

    def held_out(self) -> DataFrame:
        """Return the union of the validation and test sets, with a ``split_name`` column."""
        tables = {
            name: self.read(f"{name}_interactions") for name in ("validation", "test")
        }
        return union_with_source(tables, "split_name")

    def id_maps(self) -> Sides:
        return Sides.build(lambda side: self.read(f"{side}_id_map"))

    def labels(self) -> Sides:
        return Sides.build(lambda side: self.read(f"saved_{side}_labels"))

    def factors(self) -> Sides:
        return Sides.build(lambda side: self.read(f"saved_{side}_factors"))

    def model(self) -> Model:
        return Model(self.labels(), self.factors())
