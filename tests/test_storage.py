"""Tests for atomic writes, model save/load round trips, and checkpoint cleanup."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col, raise_error

from shelfrank.frames import run_concurrently, union_all
from shelfrank.model import Model, ALSParams, Sides
from shelfrank.plans.ingest import import_mllib_model
from shelfrank.plans.publish import export_mllib_model, export_vectors, publish
from shelfrank.schemas import SIDES
from shelfrank.sources.files import rename
from shelfrank.sources.models import (
    load_model,
    load_hyperparameters,
    save_labels,
    save_model,
)
from shelfrank.sources.scratch import (
    materialize,
    get_checkpoint_dir,
    temporary_checkpoints,
    work_folder,
)
from shelfrank.sources.tables import DataFolder, read_table
from shelfrank.sources.versions import new_version, replace_table, versions
from tests.compare import assert_same_table


def test_failed_replace_preserves_previous_table_and_cleans_up_staging(spark, tmp_path):
    root = str(tmp_path / "table")
    replace_table(spark.range(3), root)
    with pytest.raises(Exception, match="stopped"):
        replace_table(
            spark.range(100).filter(assert_true(col("id") < 90, "stopped").isNull()),
            root,
        )
    assert [path.name for path in tmp_path.iterdir()] == ["table"]
    assert spark.read.parquet(root).count() == 3


@pytest.mark.parametrize("is_killed", [False, True])
def test_replace_interrupted_between_renames_loses_no_data(
    spark, tmp_path, monkeypatch, is_killed
):
    root = str(tmp_path / "table")

    def failing_rename(spark, source, target):
        if target == root and (is_killed or "_staging" in source):
            raise RuntimeError("stopped")
        rename(spark, source, target)

    replace_table(spark.range(3), root)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="stopped"):
        patch.setattr("shelfrank.sources.versions.rename", failing_rename)
        replace_table(spark.range(4), root)
    assert Path(root).exists() != is_killed
    assert read_table(spark, root, {"id": "BIGINT"}).count() == 3
    assert replace_table(spark.range(5), root).count() == 5
    assert spark.read.parquet(f"{tmp_path}/_earlier/table/version=1").count() == 3


def test_replace_rejects_non_table_directory(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    with pytest.raises(FileExistsError, match="something else"):
        replace_table(spark.range(3), str(tmp_path))


def test_parquet_reader_sees_only_latest_published_and_exported_tables(
    spark, odd_dir, tmp_path
):
    source, *id_maps = map(
        DataFolder(spark, odd_dir).path, ["interactions", "user_id_map", "book_id_map"]
    )
    for k in (5, 2):
        recommendations = publish(
            spark, source, *id_maps, odd_dir, f"{tmp_path}/lists", k
        ).toArrow()
        vectors = export_vectors(
            spark, odd_dir, *id_maps, f"{tmp_path}/vectors"
        ).user.toArrow()
    assert set(recommendations["list_pos"].to_pylist()) == {1, 2}
    assert vectors.num_rows == DataFolder(spark, odd_dir).factors().user.count()
    assert_same_table(spark.read.parquet(f"{tmp_path}/lists"), recommendations)
    assert_same_table(spark.read.parquet(f"{tmp_path}/vectors/user"), vectors)


def test_read_table_uses_latest_version_and_ignores_orphaned_staging(spark, tmp_path):
    root = str(tmp_path)
    spark.range(9).write.parquet(f"{root}/version=9")
    spark.range(50).write.parquet(f"{root}/_staging-of-a-killed-run")
    with new_version(spark, root) as staging_dir:
        spark.range(10).write.parquet(staging_dir, mode="append")
    assert versions(spark, root) == [9, 10]
    assert read_table(spark, root, {"id": "BIGINT"}).count() == 10


def test_saved_model_loads_intact_after_failed_save(spark, odd_dir, tmp_path):
    model = DataFolder(spark, odd_dir).model()
    path = str(tmp_path)
    save_model(model, path, ALSParams(reg=10, alpha=0.1, rank=100))
    other_labels = Sides.build(lambda side: model.labels[side].limit(1))
    failing_factors_df = model.factors.book.filter(raise_error("stopped").isNull())
    with pytest.raises(Exception, match="stopped"):
        save_model(
            Model(other_labels, Sides(model.factors.user, failing_factors_df)), path
        )

    loaded = load_model(spark, path)
    for side in SIDES:
        assert_same_table(loaded.labels[side], model.labels[side].toArrow())
        assert_same_table(loaded.factors[side], model.factors[side].toArrow())
    assert load_hyperparameters(spark, path) == ALSParams(reg=10, alpha=0.1, rank=100)
    assert load_hyperparameters(spark, odd_dir) is None


@pytest.mark.parametrize("column", ["user_id", "user_label"])
def test_load_model_rejects_labels_from_another_model(spark, odd_dir, tmp_path, column):
    labels = DataFolder(spark, odd_dir).labels()
    save_labels(
        Sides(
            labels.user.withColumn(column, col(column).bitwiseXOR(2**50)), labels.book
        ),
        str(tmp_path),
    )
    with pytest.raises(ValueError, match="another model"):
        load_model(spark, odd_dir, str(tmp_path))


def test_scope_exit_deletes_only_temporary_checkpoints_across_threads(spark):
    unscoped_df = materialize(spark.range(1))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(checkpoint_dir.iterdir())
    with temporary_checkpoints():
        temp_dfs = run_concurrently(spark, [lambda: materialize(unscoped_df)] * 2)
        retained_df = materialize(union_all(temp_dfs), keep=True)
        assert len(set(checkpoint_dir.iterdir()) - before) == 3
    assert len(set(checkpoint_dir.iterdir()) - before) == 1
    assert (unscoped_df.count(), retained_df.count()) == (1, 2)


def test_checkpoint_retained_by_inner_scope_is_deleted_on_outer_scope_exit(spark):
    materialize(spark.range(1))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    before = set(checkpoint_dir.iterdir())
    with temporary_checkpoints():
        with temporary_checkpoints():
            retained_df = materialize(spark.range(2), keep=True)
        assert retained_df.count() == 2
    assert set(checkpoint_dir.iterdir()) == before


def test_work_folders_are_unique_and_under_session_checkpoint_dir(spark):
    assert work_folder(spark) != work_folder(spark)
    assert work_folder(spark).startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
