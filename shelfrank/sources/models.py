"""Save and load label mappings and models.

Saving supersedes the previous contents of the path (see ``versions``). A model is always saved together with its
label mappings, so an interrupted write cannot pair its factors with another model's labels. Loading also accepts
an unversioned directory of ``saved_<side>_labels.parquet`` and ``saved_<side>_factors.parquet`` tables.
"""

from dataclasses import asdict
from itertools import permutations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfrank.frames import union_all
from shelfrank.model import Model, ALSParams, Sides
from shelfrank.operators.labels import union_labels
from shelfrank.schemas import SIDES, TABLE_SCHEMAS
from shelfrank.sources.files import exists, write_tables
from shelfrank.sources.records import read_json_record, write_json_record
from shelfrank.sources.tables import DataFolder
from shelfrank.sources.versions import resolve_current_version, new_version


def save_labels(labels: Sides, path: str) -> None:
    """Save label mappings. If ``path`` holds a model, they must not conflict with it, and its factors are kept."""
    spark = labels.user.sparkSession
    if exists(spark, _open_model_folder(spark, path).path("saved_user_factors")):
        _validate_labels_match(labels, path)
        save_model(
            Model(labels, load_factors(spark, path)),
            path,
            load_hyperparameters(spark, path),
        )
    else:
        with new_version(spark, path) as staging_dir:
            write_tables(staging_dir, _tables_by_file_name("labels", labels))


def has_labels(spark: SparkSession, path: str) -> bool:
    model_folder = _open_model_folder(spark, path)
    return any(
        exists(spark, model_folder.path(f"saved_{side}_labels")) for side in SIDES
    )


def load_labels(spark: SparkSession, path: str) -> Sides:
    return _open_model_folder(spark, path).labels()


def save_model(model: Model, path: str, params: ALSParams | None = None) -> None:
    """Save the model's label mappings and factors, plus its training hyperparameters if provided."""
    spark = model.labels.user.sparkSession
    with new_version(spark, path) as staging_dir:
        write_tables(
            staging_dir,
            _tables_by_file_name("labels", model.labels)
            | _tables_by_file_name("factors", model.factors),
        )
        if params is not None:
            write_json_record(spark, asdict(params), f"{staging_dir}/setting.json")


def load_model(spark: SparkSession, path: str, labels_path: str | None = None) -> Model:
    """Load the model at ``path``, using the label mappings at ``labels_path`` if provided.

    Mappings that conflict with the model's own are rejected, because they would pair IDs with the wrong factors.
    """
    model_folder = _open_model_folder(spark, path)
    if labels_path in (None, path):
        return model_folder.model()
    labels = load_labels(spark, labels_path)
    _validate_labels_match(labels, path)
    return Model(labels, model_folder.factors())


def load_factors(spark: SparkSession, path: str) -> Sides:
    """Load the factors of the model at ``path``, without its label mappings."""
    return _open_model_folder(spark, path).factors()


def load_hyperparameters(spark: SparkSession, path: str) -> ALSParams | None:
    """Load the hyperparameters of the model at ``path``, or return ``None`` if none were saved."""
    params_path = f"{resolve_current_version(spark, path)}/setting.json"
    return (
        ALSParams(**read_json_record(spark, params_path))
        if exists(spark, params_path)
        else None
    )


def _validate_labels_match(labels: Sides, model_path: str) -> None:
    """Raise if the model's saved mappings assign an ID a different label, or a label to a different ID."""
    spark = labels.user.sparkSession
    if not has_labels(spark, model_path):
        return
    combined_df = union_labels(labels).union(
        union_labels(load_labels(spark, model_path))
    )
    conflict_checks = (
        combined_df.groupBy("side", key_col).agg(
            (F.min(value_col) != F.max(value_col)).alias("differs")
        )
        for key_col, value_col in permutations(["entity_id", "id_label"])
    )
    if union_all(conflict_checks).filter("differs").count():
        raise ValueError(
            f"the dictionaries belong to another model than that at {model_path}"
        )


def _open_model_folder(spark: SparkSession, path: str) -> DataFolder:
    return DataFolder(spark, resolve_current_version(spark, path))


def _tables_by_file_name(table_type: str, tables: Sides) -> dict[str, DataFrame]:
    dfs_by_file_name = {}
    for side in SIDES:
        table_name = f"saved_{side}_{table_type}"
        columns = [
            col(column).cast(sql_type)
            for column, sql_type in TABLE_SCHEMAS[table_name].items()
        ]
        dfs_by_file_name[f"{table_name}.parquet"] = tables[side].select(*columns)
    return dfs_by_file_name
