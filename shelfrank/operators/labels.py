"""Label encoding: map user and book ids to dense integer labels using lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    posexplode,
)

from shelfrank.frames import union_user_and_book
from shelfrank.model import Sides
from shelfrank.operators.numbering import add_row_number_large_groups
from shelfrank.operators.skew import lookup_join_all
from shelfrank.schemas import PAIR_COLUMNS, SIDES
from shelfrank.sources.scratch import materialize


def count_by_id(df: DataFrame, count_column: str = "n_triples") -> DataFrame:
    """Count rows per non-null user and book id in one pass, returning ``(side, entity_id, <count_column>)``."""
    side = lit(list(SIDES))[col("pos")]
    return (
        df.select(posexplode(array(*PAIR_COLUMNS)).alias("pos", "entity_id"))
        .filter(col("entity_id").isNotNull())
        .groupBy("pos", "entity_id")
        .agg(count("*").alias(count_column))
        .select(side.alias("side"), "entity_id", count_column)
    )


def fit_labels(triples: DataFrame) -> Sides:
    """Label each side's ids from 0 by descending frequency. Ties sort by id as a string, so 10 comes before 2."""
    return _split_by_side(_rank_by_frequency(count_by_id(triples)))


def extend_labels(labels: Sides, triples: DataFrame) -> Sides:
    """Append labels for unseen ids in ``fit_labels`` order, starting after each side's largest existing label."""
    existing = union_labels(labels)
    unseen = _rank_by_frequency(
        count_by_id(triples).join(existing, ["side", "entity_id"], "left_anti")
    )
    offsets = existing.groupBy("side").agg(
        (F.max("id_label") + 1).alias("first_free")
    )  # two rows, safe to broadcast
    new_labels = unseen.join(broadcast(offsets), "side", "left").withColumn(
        "id_label", col("id_label") + coalesce("first_free", lit(0))
    )
    return _split_by_side(existing.unionByName(new_labels.select(*existing.columns)))


def apply_labels(
    df: DataFrame, labels: Sides, keep_unlabelled: bool = False
) -> DataFrame:
    """Add ``user_label`` and ``book_label``. Rows missing either are dropped unless ``keep_unlabelled`` is set."""
    tables = {f"{side}_id": labels[side] for side in SIDES}
    labelled = lookup_join_all(df, tables, "left" if keep_unlabelled else "inner")
    return labelled.select(*df.columns, "user_label", "book_label")


def union_labels(labels: Sides) -> DataFrame:
    """Union the user and book label tables as ``(side, entity_id, id_label)``."""
    return union_user_and_book(
        lambda side: labels[side]
        .select(f"{side}_id", f"{side}_label")
        .toDF("entity_id", "id_label")
    )


def _rank_by_frequency(counts: DataFrame) -> DataFrame:
    ids = counts.withColumn("id_text", col("entity_id").cast("string"))
    ranked = add_row_number_large_groups(
        ids, ["side"], [desc("n_triples"), "id_text"], "place"
    )
    return ranked.select("side", "entity_id", (col("place") - 1).alias("id_label"))


def _split_by_side(df: DataFrame) -> Sides:
    materialized = materialize(df)
    return Sides.build(
        lambda side: materialized.filter(col("side") == side)
        .drop("side")
        .toDF(f"{side}_id", f"{side}_label")
    )
