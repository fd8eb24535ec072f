"""Load and save models in ``pyspark.ml`` format: an ``ALSModel`` plus a pipeline with one indexer per ID column.

Both operate directly on the underlying tables, because ``pyspark.ml`` objects hold all IDs in a single process.
"""

import time

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    posexplode,
    sort_array,
    struct,
)

from shelfrank.model import Model, Sides
from shelfrank.operators.labels import union_labels
from shelfrank.operators.numbering import add_row_number_large_groups
from shelfrank.schemas import SIDES
from shelfrank.sources.files import write_tables
from shelfrank.sources.records import write_json_record
from shelfrank.sources.scratch import materialize, temporary_checkpoints
from shelfrank.sources.versions import replacing

STAGE_METADATA_SCHEMA = "uid STRING, paramMap STRUCT<inputCol: STRING>"
FACTOR_TABLES = {"user": "userFactors", "book": "itemFactors"}


def load_mllib_model(spark: SparkSession, indexers_path: str, als_path: str) -> Model:
    """Load a saved ``ALSModel`` and its ``PipelineModel``, which has one ``StringIndexer`` per ID column."""
    stages_df = spark.read.json(
        f"{indexers_path}/stages/*/metadata", STAGE_METADATA_SCHEMA
    )
    stage_uid_by_column = {
        stage.paramMap.inputCol: stage.uid for stage in stages_df.collect()
    }

    def read_labels(side: str) -> DataFrame:
        if f"{side}_id" not in stage_uid_by_column:
            raise ValueError(f"{indexers_path} has no indexer for {side}_id")
        indexer_df = spark.read.parquet(
            f"{indexers_path}/stages/*_{stage_uid_by_column[f'{side}_id']}/data"
        )
        labels_df = indexer_df.select(
            posexplode(col("labelsArray")[0]).alias(f"{side}_label", f"{side}_id")
        )
        return labels_df.select(
            col(f"{side}_id").cast("bigint"), col(f"{side}_label").cast("bigint")
        )

    return Model(Sides.build(read_labels), extract_factors(ALSModel.load(als_path)))


def extract_factors(als_model: ALSModel) -> Sides:
    factor_dfs = als_model.userFactors, als_model.itemFactors
    return Sides(
        *(df.select(col("id").cast("bigint"), "features") for df in factor_dfs)
    )


@temporary_checkpoints()
def save_mllib_model(
    model: Model, rank: int, indexers_path: str, als_path: str
) -> None:
    """Overwrite both paths in the formats read by ``PipelineModel.load`` and ``ALSModel.load``.

    The saved models drop unknown IDs. An indexer labels each ID by its array index, so labels are renumbered
    from 0 in order, and factors without a label are omitted. The format stores each ID array in a single row,
    which must be written by a single task.
    """
    spark = model.labels.user.sparkSession
    numbered_df = materialize(
        add_row_number_large_groups(
            union_labels(model.labels), ["side"], ["id_label"], "place"
        )
    )

    def write_metadata(
        path: str, uid: str, class_name: str, params: dict, **extra_metadata
    ) -> None:
        base_metadata = {
            "timestamp": int(1000 * time.time()),
            "sparkVersion": spark.version,
            "defaultParamMap": {},
        }
        instance_metadata = {
            "class": f"org.apache.spark.ml.{class_name}",
            "uid": uid,
            "paramMap": params,
        }
        write_json_record(
            spark,
            instance_metadata | base_metadata | extra_metadata,
            f"{path}/metadata",
        )

    with replacing(spark, indexers_path) as indexers_dir, replacing(
        spark, als_path
    ) as als_dir:
        for i, side in enumerate(SIDES):
            side_df, stage_dir = (
                numbered_df.filter(col("side") == side),
                f"{indexers_dir}/stages/{i}_{side}_indexer",
            )
            ids = sort_array(collect_list(struct("place", "entity_id")))[
                "entity_id"
            ].cast("array<string>")
            write_tables(
                stage_dir, {"data": side_df.agg(array(ids).alias("labelsArray"))}
            )
            indexer_params = {
                "inputCol": f"{side}_id",
                "outputCol": f"{side}_label",
                "handleInvalid": "skip",
            }
            write_metadata(
                stage_dir,
                f"{side}_indexer",
                "feature.StringIndexerModel",
                indexer_params,
            )
            factors_df = side_df.join(
                model.factors[side].withColumnRenamed("id", "id_label"), "id_label"
            )
            write_tables(
                als_dir,
                {
                    FACTOR_TABLES[side]: factors_df.selectExpr(
                        "int(place - 1) AS id", "features"
                    )
                },
            )
        write_metadata(
            indexers_dir,
            "indexers",
            "PipelineModel",
            {"stageUids": [f"{side}_indexer" for side in SIDES]},
        )
        als_params = {
            "userCol": "user_label",
            "itemCol": "book_label",
            "coldStartStrategy": "drop",
        }
        write_metadata(
            als_dir, "factors", "recommendation.ALSModel", als_params, rank=rank
        )
