"""Map the CSV export's numeric ids to public ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    lit,
    when,
)

from shelfrank.frames import union_user_and_book, union_all
from shelfrank.model import Model, Sides
from shelfrank.operators.labels import count_by_id
from shelfrank.operators.skew import lookup_join, lookup_join_all
from shelfrank.schemas import SIDES


def select_id_map(id_maps: Sides, side: str) -> DataFrame:
    """Return one side's id map as ``(csv_id, public_id)``, dropping rows with a null CSV id."""
    id_map = (
        id_maps[side].select(f"{side}_id_csv", f"{side}_id").toDF("csv_id", "public_id")
    )
    return id_map.filter(col("csv_id").isNotNull())


def get_public_id_lookup(id_maps: Sides, side: str) -> DataFrame:
    """Return ``(<side>_id, public_<side>_id)``, one row per CSV id, keeping the smallest public id on conflict."""
    by_csv_id = select_id_map(id_maps, side).groupBy(col("csv_id").alias(f"{side}_id"))
    return by_csv_id.agg(F.min("public_id").alias(f"public_{side}_id"))


def attach_public_ids(df: DataFrame, id_maps: Sides) -> DataFrame:
    """Add ``public_user_id`` and ``public_book_id`` without dropping or duplicating rows."""
    joined = lookup_join_all(
        df,
        {f"{side}_id": get_public_id_lookup(id_maps, side) for side in SIDES},
        "left",
    )
    return joined.select(*df.columns, "public_user_id", "public_book_id")


def get_vectors_with_ids(model: Model, id_maps: Sides, side: str) -> DataFrame:
    """Return every vector of one side as ``(id_label, entity_id, public_id, features)``; ids may be null."""
    ids = model.labels[side].join(
        get_public_id_lookup(id_maps, side), f"{side}_id", "left"
    )
    return (
        model.vectors(side)
        .join(ids, f"{side}_label", "left")
        .select(f"{side}_label", f"{side}_id", f"public_{side}_id", "features")
        .toDF("id_label", "entity_id", "public_id", "features")
    )


def audit_id_maps(id_maps: Sides, interactions: DataFrame) -> DataFrame:
    """Return ``(side, csv_id, problem, n_rows)`` for each violation of the one-to-one CSV id to public id mapping."""
    mappings = union_user_and_book(lambda side: select_id_map(id_maps, side))
    non_null_mappings = mappings.filter(col("public_id").isNotNull())
    shared_ids = (
        non_null_mappings.groupBy("side", "public_id")
        .agg((F.min("csv_id") != F.max("csv_id")).alias("is_shared"))
        .filter("is_shared")
    )
    audit_rows = union_all(
        [
            mappings.withColumn("is_mapped", lit(True)),
            lookup_join(non_null_mappings, shared_ids, ["side", "public_id"]),
            count_by_id(interactions, "n_rows").withColumnRenamed(
                "entity_id", "csv_id"
            ),
        ]
    )
    problem_conditions = {
        "missing": count("is_mapped") == 0,
        "no_public_id": (count("is_mapped") > 0) & (count("public_id") == 0),
        "conflict": F.min("public_id") != F.max("public_id"),
        "shared": count("is_shared") > 0,
    }
    problems = array_compact(
        array(
            *(when(condition, name) for name, condition in problem_conditions.items())
        )
    )
    problems_by_id = audit_rows.groupBy("side", "csv_id").agg(
        problems.alias("found"),
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
    )
    return problems_by_id.select(
        "side", "csv_id", explode("found").alias("problem"), "n_rows"
    )
